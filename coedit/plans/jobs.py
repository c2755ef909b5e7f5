"""Whole jobs that write every stage as a table and can be restarted.

Each stage is written under ``out_dir/<table>`` through
:func:`coedit.sources.tables.stage_table`: a committed stage is read back
instead of recomputed, so a job stopped part-way resumes where it stopped
and a rerun over the same folder writes nothing new.  Later stages read the
written tables, which also cuts the lineage between stages.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coedit.functions.scalar import pack_neighbor
from coedit.operators import bounded, encoding, export, ingest, search, similarity
from coedit.operators.numbering import frequency_dictionary
from coedit.plans.frames import DEFAULT_K, DEFAULT_MIN_KM, HistoryFrames
from coedit.session import work_dir
from coedit.sources import tables, xml_dumps
from coedit.sources.arrow_stream import write_arrow_streams
from coedit.sources.ndjson import read_ndjson, write_ndjson

PRUNED_SCHEMA = T.StructType([
    T.StructField("rrevid", T.LongType()),
    T.StructField("rpageid", T.StringType()),
    T.StructField("edit_time", T.TimestampType()),
    T.StructField("contributor", T.StringType()),
])


@dataclass
class IngestTables:
    revisions: DataFrame
    unreadable: DataFrame
    articles: DataFrame
    geo_articles: DataFrame
    pruned: DataFrame


@dataclass
class DensifyTables:
    ingest: IngestTables
    page_dict: DataFrame
    user_dict: DataFrame
    pages: DataFrame
    counts: DataFrame


def run_ingest(spark: SparkSession, data_dir: str, out_dir: str,
               frames: HistoryFrames | None = None, identity: str | None = None) -> IngestTables:
    """Writes the ingest stages of ``data_dir``, or of ``frames`` that have this ``identity``."""
    h = frames or HistoryFrames(spark, data_dir)
    identity = identity or tables.run_identity(spark, data_dir)

    def stage(name, build):
        return tables.stage_table(spark, f"{out_dir}/{name}", build, identity=identity)

    revisions = stage("revisions", lambda: h.revisions)
    unreadable = stage("unreadable_edit_times",
                       lambda: ingest.unreadable_edit_times(h.raw_revisions))
    articles = stage("articles", lambda: h.articles)
    geo = stage("geo_articles", lambda: ingest.extract_geotagged_articles(articles))
    pruned = stage("pruned_revisions", lambda: ingest.prune_revisions(revisions, geo))
    return IngestTables(revisions, unreadable, articles, geo, pruned)


def run_densify(spark: SparkSession, data_dir: str, out_dir: str) -> DensifyTables:
    ing = run_ingest(spark, data_dir, out_dir)
    identity = tables.run_identity(spark, data_dir)

    def stage(name, build):
        return tables.stage_table(spark, f"{out_dir}/{name}", build, identity=identity)

    # One pass over the revisions; all else is built from its (page, contributor) rows.
    raw = stage("raw_counts", lambda: encoding.raw_pair_counts(ing.pruned))
    page_dict = stage("page_dictionary", lambda: frequency_dictionary(raw, "rpageid", "count"))
    user_dict = stage("user_dictionary", lambda: frequency_dictionary(raw, "contributor", "count"))
    pages = stage("pages", lambda: encoding.sort_pages(
        encoding.typed_pages(encoding.encode_articles(ing.geo_articles, page_dict))))
    counts = stage("counts", lambda: encoding.encode_counts(raw, page_dict, user_dict))
    return DensifyTables(ing, page_dict, user_dict, pages, counts)


def ingest_dumps(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """History records and article dump to geotagged articles and their revisions."""
    return run_ingest(spark, data_dir, out_dir or work_dir(spark, "ingest")).pruned


def ingest_xml_dumps(spark: SparkSession, history_dir: str, articles_dir: str,
                     out_dir: str | None = None) -> DataFrame:
    """The same job from the compressed XML dumps themselves.

    ``history_dir`` holds the history shards and ``articles_dir`` the article
    parts.  Gzip files do not split, so the history is turned into a table of
    records once and read from there by all later stages, in this run and after
    a restart.
    """
    out = out_dir or work_dir(spark, "ingest-xml")
    h = HistoryFrames(spark, history_dir)
    identity = tables.run_identity(spark, history_dir,
                                   articles=tables.run_identity(spark, articles_dir))
    h.raw_revisions = tables.stage_table(
        spark, f"{out}/rev_records",
        lambda: xml_dumps.read_revision_history(spark, history_dir), identity=identity)
    h.articles = xml_dumps.read_articles(spark, articles_dir).select(*ingest.ARTICLE_COLUMNS)
    return run_ingest(spark, history_dir, out, h, identity).pruned


def densify_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw history to the typed page table and the count matrix, every stage written."""
    return run_densify(spark, data_dir, out_dir or work_dir(spark, "densify")).counts


def ndjson_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      shards: int | None = None) -> DataFrame:
    """Pruned revisions written as gzip JSON-lines shards and read back by glob.

    Without ``shards`` there are as many as the session has shuffle partitions.
    """
    path = (out_dir or work_dir(spark, "ndjson")) + "/pruned-json"
    pruned = HistoryFrames(spark, data_dir).pruned
    write_ndjson(pruned, path, shards or int(spark.conf.get("spark.sql.shuffle.partitions")))
    return read_ndjson(spark, path, PRUNED_SCHEMA)


def _weights_stages(spark, out_dir, d: DensifyTables, center, width, identity):
    def stage(name, build):
        return tables.stage_table(spark, f"{out_dir}/{name}", build, identity=identity)

    factors = similarity.user_weight_factors(d.counts, center, width)
    cells = stage("weighted_cells", lambda: similarity.weighted_cells(d.counts, factors))
    inv = stage("inverse_norms",
                lambda: similarity.inverse_norms(cells.select("page", "user", "weight")))
    return cells, inv


def related_pages_full_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           k: int = DEFAULT_K, min_km: float = DEFAULT_MIN_KM) -> DataFrame:
    """Raw history and dump to every export: rankings, packed tables, slices, pages, index.

    Returns one row per non-empty slot of either variant with its packed value.
    """
    out = out_dir or work_dir(spark, "related-pages")
    h = HistoryFrames(spark, data_dir, k=k, min_km=min_km)
    d = run_densify(spark, data_dir, out)

    identity = tables.run_identity(spark, data_dir, k=k, min_km=min_km, center=h.center,
                                   width=h.width)

    def stage(name, build, partition_by=None):
        return tables.stage_table(spark, f"{out}/{name}", build, partition_by, identity)

    cells, inv = _weights_stages(spark, out, d, h.center, h.width, identity)
    inputs = stage("pair_inputs", lambda: similarity.pair_inputs(cells, inv, d.pages))
    ranked = stage("ranked", lambda: bounded.near_and_far(inputs, k, min_km), ["variant"])
    codes = stage("codes", lambda: export.log_code_neighbors(ranked))
    max_id = export.largest_id(d.pages)
    near_codes = codes.where(F.col("variant") == "near")
    far_codes = codes.where(F.col("variant") == "far")
    stage("tops_wide", lambda: export.tops_wide(near_codes, max_id, k))
    packed_near = stage("packed_near", lambda: export.packed_neighbors(near_codes, max_id, k))
    packed_far = stage("packed_far", lambda: export.packed_neighbors(far_codes, max_id, k))
    export.check_contiguous(packed_near, 0)
    write_arrow_streams(packed_near, f"{out}/packed_near_streams", order_by="id", identity=identity)
    write_arrow_streams(packed_far, f"{out}/packed_far_streams", order_by="id", identity=identity)
    export.export_rank_slices(packed_near, packed_far, f"{out}/rank_slices", k, identity)
    export.export_positional_pages(d.pages, f"{out}/positional_pages", identity)
    stage("title_index", lambda: search.build_title_index(d.pages))
    return (codes.where(F.col("code") != 0)
            .select("variant", "page", "rank", "neighbor", "code",
                    pack_neighbor("neighbor", "code").alias("packed")))


def resume_top_similar_in_blocks(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 blocks: int = 8, k: int = DEFAULT_K) -> DataFrame:
    """Top-k ranking computed in blocks of source pages, each committed on its own.

    A restart over the same ``out_dir`` skips committed blocks; the final
    table is published only once every block is committed.
    """
    out = out_dir or work_dir(spark, "blocked-top-similar")
    d = run_densify(spark, data_dir, out)
    h = HistoryFrames(spark, data_dir)
    # The block plan is part of the identity: blocks of another plan cover other pages.
    identity = tables.run_identity(spark, data_dir, k=k, blocks=blocks, center=h.center,
                                   width=h.width)
    cells, inv = _weights_stages(spark, out, d, h.center, h.width, identity)
    inputs = tables.stage_table(spark, f"{out}/pair_inputs",
                                lambda: similarity.pair_inputs(cells, inv), identity=identity)
    max_id = export.largest_id(d.pages)
    size = max(1, math.ceil(max_id / blocks))
    parts = []
    for b in range(math.ceil(max_id / size) if max_id else 0):
        lo, hi = b * size + 1, min(max_id, (b + 1) * size)
        path = f"{out}/blocks/block={b:06d}"
        tables.stage_table(spark, path, lambda s=F.col("page").between(lo, hi): bounded.top_pairs(
            inputs, k, sources=s).select("page", "rank", "neighbor", "score", "cosine"), identity=identity)
        parts.append(tables.committed_attempt(spark, path, identity))

    def publish():
        if not parts:
            return spark.createDataFrame([], "page int, rank int, neighbor int, score double, "
                                             "cosine double")
        return spark.read.parquet(*parts)

    return tables.stage_table(spark, f"{out}/top_similar", publish, identity=identity)
