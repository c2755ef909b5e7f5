"""Named jobs that explain the rankings and test them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coedit.operators import encoding, review
from coedit.plans.frames import HistoryFrames
from coedit.sources.tables import cut_lineage

BACKTEST_CUTOFF = "2026-01-01T00:00:00Z"


def page_neighbor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributors that each ranked pair shares, to explain a neighbour in review."""
    h = HistoryFrames(spark, data_dir)
    return review.neighbor_overlap(h.ranked, h.counts)


def contributor_top_pages(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The pages with most of each contributor's weight, to spot bots and mass editors."""
    h = HistoryFrames(spark, data_dir)
    names = h.user_dict.select(F.col("id").alias("user"), F.col("key").alias("contributor"))
    return review.top_pages_of_users(h.counts, k).join(names, "user").select(
        "user", "rank", "contributor", "df", "page", "count", "share")


def far_neighbor_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances of far neighbours by region, to tune the distance threshold."""
    h = HistoryFrames(spark, data_dir)
    return review.distance_profile(h.far, h.pages)


def neighbor_backtest(spark: SparkSession, data_dir: str, cutoff: str = BACKTEST_CUTOFF) -> DataFrame:
    """Whether neighbours ranked from edits before ``cutoff`` foretell the pages edited later.

    Revisions without a readable time take no part.
    """
    h = HistoryFrames(spark, data_dir)
    pruned = cut_lineage(h.pruned.where("edit_time IS NOT NULL"), "timed-revisions")
    older = F.col("edit_time") < F.to_timestamp(F.lit(cutoff))
    before = h.limited_to(pruned.where(older))
    names = before.page_dict.select("id", "key")
    ranked = cut_lineage(
        before.near.select("page", "rank", "neighbor")
        .join(names.select(F.col("id").alias("page"), F.col("key").alias("from")), "page")
        .join(names.select(F.col("id").alias("neighbor"), F.col("key").alias("to")), "neighbor")
        .select(F.col("from").alias("page"), "rank", F.col("to").alias("neighbor")), "backtest-ranks")
    later = encoding.raw_pair_counts(pruned.where(~older))
    return review.later_edits(before.raw_counts.drop("count"), later.drop("count"), ranked)
