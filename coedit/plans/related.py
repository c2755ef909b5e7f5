"""Named jobs from the count matrix to ranked, quantised and packed neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coedit.operators import bounded, export, similarity
from coedit.plans.frames import HistoryFrames
from coedit.plans.history import DEFAULT_TITLE, written
from coedit.session import work_dir
from coedit.sources import tables
from coedit.sources.arrow_stream import write_arrow_streams

APPROX_MAX_USER_PAGES = 1000


def sparse_dot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dot products of ordered pairs of distinct pages sharing a kept contributor."""
    return HistoryFrames(spark, data_dir).pairs.select("page", "neighbor", "dot")


def similarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score (scaled by the neighbour's norm only) and cosine of every pair."""
    return HistoryFrames(spark, data_dir).pairs.select("page", "neighbor", "dot", "score", "cosine")


def pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle distance of every candidate pair."""
    return HistoryFrames(spark, data_dir).pairs.select("page", "neighbor", "km")


RANKED_COLUMNS = ["page", "rank", "neighbor", "score", "cosine"]


def top_similar(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 20 most similar pages of every page, written as the ranked table."""
    return written(spark, "top_similar",
                   HistoryFrames(spark, data_dir).near.select(*RANKED_COLUMNS), out_dir)


def top_far_similar(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 20 most similar pages at least 500 km away, written as the ranked table."""
    return written(spark, "top_far_similar",
                   HistoryFrames(spark, data_dir).far.select(*RANKED_COLUMNS), out_dir)


def approx_top_similar(spark: SparkSession, data_dir: str,
                       max_user_pages: int = APPROX_MAX_USER_PAGES) -> DataFrame:
    """Top 20 with contributors of more than ``max_user_pages`` pages left out of the products.

    Bounds the pair explosion: a user of ``df`` pages adds ``df^2`` products.
    Those users still count in the norms, so scores only drop, by at most the
    left-out users' share.
    """
    h = HistoryFrames(spark, data_dir)
    inputs = tables.cut_lineage(similarity.pair_inputs(h.cells, h.inv_norms, max_user_pages=max_user_pages),
                                "approx-inputs")
    return bounded.top_pairs(inputs, h.k).select("page", "rank", "neighbor", "score")


def log_code_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    return HistoryFrames(spark, data_dir).codes


def pad_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    h = HistoryFrames(spark, data_dir)
    return export.pad_slots(h.codes, h.max_page_id, h.k)


def tops_wide(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Codes and neighbour ids of every page id, worst rank first, written as a table."""
    h = HistoryFrames(spark, data_dir)
    return written(spark, "tops_wide",
                   export.tops_wide(h.variant_codes("near"), h.max_page_id, h.k), out_dir)


def _packed_export(spark: SparkSession, name: str, packed: DataFrame,
                   out_dir: str | None) -> DataFrame:
    """Writes a packed table with its id, then again as id-less Arrow streams in id order."""
    folder = out_dir or work_dir(spark, name)
    table = written(spark, name, packed, folder)
    export.check_contiguous(table, 0)
    write_arrow_streams(table, f"{folder}/{name}_streams", order_by="id")
    return table


def packed_near_neighbors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _packed_export(spark, "packed_near", HistoryFrames(spark, data_dir).packed_near, out_dir)


def packed_far_neighbors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _packed_export(spark, "packed_far", HistoryFrames(spark, data_dir).packed_far, out_dir)


def unpack_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    h = HistoryFrames(spark, data_dir)
    near, far = h.both_packed
    return export.unpack_neighbors(near, "near", h.k).unionByName(export.unpack_neighbors(far, "far", h.k))


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact equi-depth edges of the positive near scores, with their codes."""
    return export.quantile_bins(HistoryFrames(spark, data_dir).near_table)


def quantile_bins_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based equi-depth edges, for inputs too large for exact order statistics."""
    return export.quantile_bins_approx(HistoryFrames(spark, data_dir).near)


def quantile_quantize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near scores rounded up to their equi-depth edge."""
    h = HistoryFrames(spark, data_dir)
    return export.quantile_quantize(h.near_table, export.quantile_bins(h.near_table))


def positional_page_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the page table as positional Arrow streams and reads it back."""
    h = HistoryFrames(spark, data_dir)
    path, identity = out_dir or work_dir(spark, "positional-pages"), tables.run_identity(spark, data_dir)
    export.export_positional_pages(h.pages, path, identity)
    return export.read_positional_pages(spark, path, identity)


def rank_slices_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the 40 rank slices of both packed tables and reads them back."""
    h = HistoryFrames(spark, data_dir)
    path, identity = out_dir or work_dir(spark, "rank-slices"), tables.run_identity(spark, data_dir, k=h.k)
    export.export_rank_slices(*h.both_packed, path, h.k, identity)
    return export.read_rank_slices(spark, path, identity)


def _titled(h: HistoryFrames) -> DataFrame:
    titles = h.pages.select(F.col("id").alias("neighbor"), F.col("title").alias("neighbor_title"))
    return h.ranked.join(titles, "neighbor", "left")


def neighbor_titles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ranked pair, near and far, with both titles, score, cosine and distance."""
    h = HistoryFrames(spark, data_dir)
    own = h.pages.select(F.col("id").alias("page"), F.col("title").alias("page_title"))
    return (_titled(h).join(own, "page", "left")
            .select("page", "page_title", "variant", "rank", "neighbor", "neighbor_title",
                    "score", "cosine", "km"))


def neighbors_for_title(spark: SparkSession, data_dir: str, title: str = DEFAULT_TITLE) -> DataFrame:
    """Near and far neighbours of the pages titled ``title``, with titles and distances.

    Only the matching pages are sources of the pair products, so the work is
    that of their own co-editors rather than of the whole matrix.
    """
    h = HistoryFrames(spark, data_dir)
    wanted = h.pages.where(F.col("title") == F.lit(title)).select(F.col("id").alias("page"))
    pairs = similarity.candidate_pairs(h.cells, h.inv_norms, h.pages, sources=wanted)
    ranked = similarity.rank_near_far(pairs, h.k, h.min_km)
    titles = h.pages.select(F.col("id").alias("neighbor"), F.col("title").alias("neighbor_title"))
    return (ranked.join(titles, "neighbor", "left")
            .select("page", "variant", "rank", "neighbor", "neighbor_title", "score", "km"))
