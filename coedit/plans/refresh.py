"""The monthly refresh: change feed in, page table, counts and rankings up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coedit.functions.scalar import contributor_key
from coedit.operators import encoding, ingest
from coedit.plans.frames import DEFAULT_K, DEFAULT_MIN_KM, HistoryFrames
from coedit.plans.maintenance import apply_changes
from coedit.session import work_dir
from coedit.sources import records, tables


def feed_edits(changes: DataFrame) -> DataFrame:
    """Every change but deletions as an edit, once however often it was delivered."""
    return (changes.where(F.col("action") != "delete").dropDuplicates(["change_id"])
            .select("change_id", "rpageid",
                    contributor_key("runm", "ruid", "ruip").alias("contributor")))


def _edit_counts(raw: DataFrame, changes: DataFrame, pages: DataFrame) -> DataFrame:
    """``(rpageid, contributor, old, count)``: edits before the feed, and with it."""
    log = encoding.union_shards(
        ingest.pruned_history(raw, pages),
        feed_edits(changes).join(pages.select(F.col("id").alias("rpageid")), "rpageid", "left_semi"))
    # Only edits of the history have a revision id.
    return log.groupBy("rpageid", "contributor").agg(F.count("rrevid").alias("old"),
                                                     F.count(F.lit(1)).alias("count"))


def _named_ranks(h: HistoryFrames) -> DataFrame:
    """Both rankings under raw page ids, which stay the same from month to month."""
    names = h.page_dict.select("id", "key")
    return (h.ranked.join(names.select(F.col("id").alias("page"), F.col("key").alias("from")), "page")
            .join(names.select(F.col("id").alias("neighbor"), F.col("key").alias("to")), "neighbor")
            .select("variant", F.col("from").alias("page"), "rank", F.col("to").alias("neighbor"),
                    "score", "cosine"))


def refresh_related_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          k: int = DEFAULT_K, min_km: float = DEFAULT_MIN_KM) -> DataFrame:
    """Near and far neighbours after the change feed, each with its rank before it.

    The feed is merged into the written page table, and its changes count as
    edits beside those of the history, which is read once for the rankings
    before and after.  Every stage is written under ``out_dir``; a rerun over
    the same input reads them back.
    """
    out = out_dir or work_dir(spark, "refresh")
    identity = tables.run_identity(spark, data_dir, k=k, min_km=min_km)

    def stage(name, build):
        return tables.stage_table(spark, f"{out}/{name}", build, identity=identity)

    old, new = (HistoryFrames(spark, data_dir, k, min_km) for _ in range(2))
    changes = records.read_article_changes(spark, data_dir)
    old.geo_articles = stage("geo_articles",
                             lambda: ingest.extract_geotagged_articles(old.articles))
    new.geo_articles = stage("refreshed_articles", lambda: apply_changes(old.geo_articles, changes))
    either = old.geo_articles.select("id").union(new.geo_articles.select("id")).distinct()
    edits = stage("edit_counts", lambda: _edit_counts(old.raw_revisions, changes, either))

    def counts_of(h, count):
        pages = h.geo_articles.select(F.col("id").alias("rpageid"))
        return (edits.where(F.col(count) > 0).join(pages, "rpageid", "left_semi")
                .select("rpageid", "contributor", F.col(count).alias("count")))

    old.raw_counts = counts_of(old, "old")
    new.raw_counts = stage("refreshed_counts", lambda: counts_of(new, "count"))
    before = stage("previous_ranks", lambda: _named_ranks(old)).select(
        "variant", "page", "neighbor", F.col("rank").alias("previous_rank"))
    after = stage("refreshed_ranks", lambda: _named_ranks(new))
    return after.join(before, ["variant", "page", "neighbor"], "left").select(
        "variant", "page", "rank", "neighbor", "score", "cosine", "previous_rank")
