"""Written tables, exports, restarts, upserts and streams."""

from __future__ import annotations

import glob
import os
import shutil
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from coedit.plans import jobs, maintenance, related, search
from coedit.plans.frames import HistoryFrames
from coedit.sources import tables
from coedit.streaming import counts
from coedit.streaming import jobs as streaming

from corpus import write_corpus


def rows(df):
    """Sorted rows, floats rounded: sums may differ in the last bit between runs."""
    def norm(v):
        return float(f"{v:.12g}") if isinstance(v, float) else v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_ndjson_round_trip_is_exact(spark, tiny_dir, scratch):
    back = jobs.ndjson_round_trip(spark, tiny_dir, scratch)
    assert rows(back) == rows(HistoryFrames(spark, tiny_dir).pruned)
    files = glob.glob(os.path.join(scratch, "pruned-json", "*.json.gz"))
    assert len(files) > 1


def test_positional_export(spark, tiny_dir, scratch):
    back = related.positional_page_export(spark, tiny_dir, scratch)
    pages = HistoryFrames(spark, tiny_dir).pages
    joined = back.withColumn("id", (F.col("position") + 1).cast("int")).join(
        pages.withColumnRenamed("title", "t"), "id")
    assert back.count() == pages.count() == joined.where(F.col("title") == F.col("t")).count()


def test_rank_slices(spark, tiny_dir, scratch):
    back = related.rank_slices_export(spark, tiny_dir, scratch)
    h = HistoryFrames(spark, tiny_dir)
    n = h.max_page_id + 1
    assert back.count() == 2 * 20 * n
    packed = h.packed_near.select(F.col("id").cast("long").alias("position"), "ps7")
    mine = back.where((F.col("variant") == "near") & (F.col("slot") == "ps7"))
    assert rows(mine.select("position", "ps")) == rows(packed)


def test_stage_tables_restart(spark, tiny_dir, scratch):
    first = rows(jobs.densify_history(spark, tiny_dir, scratch))
    stamp = {d: tables.committed_attempt(spark, os.path.join(scratch, d))
             for d in ("counts", "pages", "page_dictionary")}
    again = rows(jobs.densify_history(spark, tiny_dir, scratch))
    assert first == again
    assert stamp == {d: tables.committed_attempt(spark, os.path.join(scratch, d)) for d in stamp}


def test_blocks_resume_after_a_stop(spark, tiny_dir, scratch):
    full = rows(jobs.resume_top_similar_in_blocks(spark, tiny_dir, scratch, blocks=4))
    # A stop before publishing: drop the published table and one block, as a crash would leave it.
    shutil.rmtree(os.path.join(scratch, "top_similar"))
    shutil.rmtree(os.path.join(scratch, "blocks", "block=000002"))
    again = rows(jobs.resume_top_similar_in_blocks(spark, tiny_dir, scratch, blocks=4))
    assert again == full == rows(related.top_similar(spark, tiny_dir))


def test_apply_article_changes_is_idempotent(spark, small_dir, scratch):
    first = rows(maintenance.apply_article_changes(spark, small_dir, scratch))
    second = rows(maintenance.apply_article_changes(spark, small_dir, scratch))
    assert first == second
    changes = spark.read.parquet(os.path.join(small_dir, "article_changes.parquet"))
    deleted = maintenance.latest_changes(changes).where(F.col("action") == "delete").select("id")
    assert deleted.join(spark.createDataFrame(first, "id string, title string, lat double, "
                                                     "lng double"), "id").count() == 0


def test_upsert_counts_equals_one_build(spark, tiny_dir, scratch):
    merged = rows(maintenance.upsert_page_contributor_counts(spark, tiny_dir, scratch))
    again = rows(maintenance.upsert_page_contributor_counts(spark, tiny_dir, scratch))
    single = rows(maintenance.contributor_counts(HistoryFrames(spark, tiny_dir).pruned))
    assert merged == again == single


def _split_history(spark, tiny_dir, folder, parts=4):
    """The history table split into several files, copies at the end, to stream in batches."""
    table = pq.read_table(os.path.join(tiny_dir, "rev_records.parquet"))
    os.makedirs(folder)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    pq.write_table(table.slice(0, 50), os.path.join(folder, f"part-{parts:03d}.parquet"))
    return folder


def test_stream_pair_counts_equals_batch(spark, tiny_dir, scratch):
    source = _split_history(spark, tiny_dir, os.path.join(scratch, "incoming"))
    got = streaming.stream_pair_counts(spark, tiny_dir, os.path.join(scratch, "out"), source)
    want = maintenance.contributor_counts(HistoryFrames(spark, tiny_dir).pruned)
    assert rows(got) == rows(want)


def test_stream_daily_edits_counts_each_revision_once(spark, tiny_dir, scratch):
    source = _split_history(spark, tiny_dir, os.path.join(scratch, "incoming"))
    got = streaming.stream_daily_page_edits(spark, tiny_dir, os.path.join(scratch, "out"), source)
    distinct = spark.read.parquet(os.path.join(tiny_dir, "rev_records.parquet")) \
        .select("rrevid").distinct().count()
    assert got.agg(F.sum("edits")).first()[0] == distinct
    assert got.groupBy("rpageid", "day").count().where("count > 1").count() == 0


def test_batches_of_a_stream_follow_the_size_of_its_files(spark, tiny_dir, scratch, monkeypatch):
    source = os.path.join(scratch, "source")
    spark.read.parquet(os.path.join(tiny_dir, "rev_records.parquet")).repartition(4).write.parquet(source)

    def run(name):
        out = os.path.join(scratch, name)
        edits = streaming.stream_daily_page_edits(spark, tiny_dir, out, source)
        return rows(edits), len(tables.list_dirs(spark, os.path.join(out, "daily_edits_changes")))

    together, batches = run("together")
    assert batches == 1
    monkeypatch.setattr(counts, "BATCH_BYTES", 1)
    assert run("apart") == (together, 4)


def test_full_run_writes_every_export(spark, tiny_dir, scratch):
    out = jobs.related_pages_full_run(spark, tiny_dir, scratch)
    assert out.where(F.col("packed") != F.col("neighbor") * 256 + F.col("code")).count() == 0
    for name in ("counts", "pages", "ranked", "tops_wide", "packed_near", "packed_far",
                 "title_index"):
        assert tables.committed_attempt(spark, os.path.join(scratch, name)), name
    slices = glob.glob(os.path.join(scratch, "rank_slices", "attempt-*", "variant=*", "slot=*"))
    assert len(slices) == 40


def test_uncommitted_attempt_is_ignored(spark, scratch):
    path = os.path.join(scratch, "table")
    # A half-written attempt, as a stopped job leaves it: files but no commit marker.
    partial = os.path.join(path, "attempt-00000000000000-deadbeef")
    os.makedirs(partial)
    spark.range(3).write.parquet(os.path.join(partial, "data"))
    got = tables.stage_table(spark, path, lambda: spark.range(5))
    assert got.count() == 5
    done = tables.committed_attempt(spark, path)
    assert done is not None and "deadbeef" not in done
    assert tables.stage_table(spark, path, lambda: spark.range(7)).count() == 5


def test_arrow_streams_keep_order_across_files(spark, scratch):
    from coedit.sources.arrow_stream import read_arrow_streams, write_arrow_streams

    df = spark.range(0, 1000).select(F.col("id").cast("int").alias("id"),
                                     (F.col("id") * 3).alias("v"))
    path = os.path.join(scratch, "streams")
    write_arrow_streams(df, path, order_by="id", partitions=7)
    back = read_arrow_streams(spark, path)
    assert back.where(F.col("v") != F.col("position") * 3).count() == 0
    assert back.count() == 1000
    files = glob.glob(os.path.join(path, "attempt-*", "*.arrows"))
    assert len(files) > 1 and sorted(files) == sorted(files, key=lambda f: int(os.path.basename(f).split("-")[1]))


def test_an_export_follows_its_run(spark, scratch):
    from coedit.sources.arrow_stream import read_arrow_streams, write_arrow_streams

    def export(rows, identity=""):
        return write_arrow_streams(spark.range(rows).withColumn("v", F.lit(rows)), scratch, identity=identity)

    first = export(5, "one")
    assert export(5, "one") == first
    assert export(9, "two") != first
    assert read_arrow_streams(spark, scratch, "one").count() == 5
    assert read_arrow_streams(spark, scratch, "two").count() == 9
    time.sleep(1.1)  # Attempts are named by the second.
    export(3)
    assert read_arrow_streams(spark, scratch).count() == 3


def test_a_full_run_with_another_k_exports_anew(spark, scratch):
    data, out = write_corpus(spark, scratch + "/data"), scratch + "/out"
    for k in (2, 3):
        jobs.related_pages_full_run(spark, data, out, k=k)
    slices = glob.glob(os.path.join(out, "rank_slices", "attempt-*"))
    assert sorted(len(glob.glob(s + "/variant=*/slot=*")) for s in slices) == [4, 6]
    assert len(glob.glob(os.path.join(out, "packed_near_streams", "attempt-*"))) == 2


def test_stream_resumes_from_its_checkpoint(spark, tiny_dir, scratch):
    """Two runs over one source folder: files added after the first run count once."""
    table = pq.read_table(os.path.join(tiny_dir, "rev_records.parquet"))
    source = os.path.join(scratch, "incoming")
    os.makedirs(source)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(source, "part-000.parquet"))
    out = os.path.join(scratch, "out")
    streaming.stream_pair_counts(spark, tiny_dir, out, source)
    pq.write_table(table.slice(half), os.path.join(source, "part-001.parquet"))
    pq.write_table(table.slice(0, 40), os.path.join(source, "part-002.parquet"))
    got = streaming.stream_pair_counts(spark, tiny_dir, out, source)
    want = maintenance.contributor_counts(HistoryFrames(spark, tiny_dir).pruned)
    assert rows(got) == rows(want)


def test_feed_order_does_not_matter(spark, small_dir):
    geo = HistoryFrames(spark, small_dir).geo_articles
    changes = spark.read.parquet(os.path.join(small_dir, "article_changes.parquet"))
    shuffled = changes.repartition(5, "change_id").orderBy(F.col("change_id").desc())
    doubled = changes.unionByName(changes)
    first = rows(maintenance.apply_changes(geo, changes))
    assert rows(maintenance.apply_changes(geo, shuffled)) == first
    assert rows(maintenance.apply_changes(geo, doubled)) == first


def test_rerun_with_other_parameters_is_computed_anew(spark, tiny_dir, scratch):
    jobs.resume_top_similar_in_blocks(spark, tiny_dir, scratch, blocks=4, k=3)
    again = jobs.resume_top_similar_in_blocks(spark, tiny_dir, scratch, blocks=8, k=5)
    assert rows(again) == rows(related.top_similar(spark, tiny_dir).where("rank <= 5"))


def test_upsert_with_another_cutoff_counts_each_revision_once(spark, tiny_dir, scratch):
    maintenance.upsert_page_contributor_counts(spark, tiny_dir, scratch, "2020-01-01T00:00:00Z")
    later = maintenance.upsert_page_contributor_counts(spark, tiny_dir, scratch,
                                                       "2024-01-01T00:00:00Z")
    assert rows(later) == rows(maintenance.contributor_counts(
        HistoryFrames(spark, tiny_dir).pruned))


def test_searches_read_the_written_index(spark, scratch, monkeypatch):
    data, out = write_corpus(spark, scratch + "/data"), scratch + "/out"
    spark.createDataFrame([(1, "s", "alpha", None)], "query_id long, session string, typed string, "
                          "asked_at timestamp").write.parquet(data + "/title_queries.parquet")
    index = rows(search.build_title_index(spark, data, out))
    # The history is not to be read again, neither for the index nor for searches.
    monkeypatch.setattr(search, "HistoryFrames", None)
    assert rows(search.build_title_index(spark, data, out)) == index
    assert rows(search.autocomplete(spark, data, out_dir=out)) == [(1, 1, 1), (1, 2, 2)]
    assert rows(search.title_search_report(spark, data, out)) == [("alpha", 1, 1, 2)]


def test_temporary_tables_go_with_their_block(spark, scratch):
    kept = tables.cut_lineage(spark.range(5), "kept")
    with pytest.raises(RuntimeError), tables.temporary_tables(spark):
        lost = tables.cut_lineage(spark.range(3), "lost")
        tables.stage_table(spark, f"{scratch}/stage", lambda: lost)
        with tables.temporary_tables(spark):
            inner = tables.cut_lineage(spark.range(4), "inner")
        assert not os.path.exists(inner.inputFiles()[0].removeprefix("file://"))
        assert lost.count() == 3
        raise RuntimeError("the job failed")
    assert not os.path.exists(lost.inputFiles()[0].removeprefix("file://"))
    # What a restart can read back stays, and so do tables of other runs.
    assert tables.stage_table(spark, f"{scratch}/stage", lambda: None).count() == 3 and kept.count() == 5
