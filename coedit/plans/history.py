"""Named jobs from the raw history and article dump to the count matrix.

Each function takes a session and the folder holding the input tables
(``rev_records``, ``article_records``, ...) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coedit.operators import encoding, ingest, similarity, stats
from coedit.plans.frames import HistoryFrames
from coedit.session import work_dir
from coedit.sources import tables

DEFAULT_TITLE = "Velmora"
PROBE_IDS = [0, 1, 2, 3, 2147483647]


def written(spark: SparkSession, name: str, df: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Writes ``df`` as the table ``name`` under ``out_dir`` (a fresh work folder by
    default) and returns the table read back."""
    folder = out_dir or work_dir(spark, name)
    return spark.read.parquet(tables.write_table(df, f"{folder}/{name}"))


def ingest_revision_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per revision with its UTC edit time and contributor key."""
    h = HistoryFrames(spark, data_dir)
    folder = out_dir or work_dir(spark, "revision-history")
    written(spark, "unreadable_edit_times", ingest.unreadable_edit_times(h.raw_revisions), folder)
    return written(spark, "revisions", h.revisions, folder)


def unreadable_edit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output of the history ingest: revisions whose time cannot be read."""
    return ingest.unreadable_edit_times(HistoryFrames(spark, data_dir).raw_revisions)


def ingest_article_dump(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Page records of the split dump files."""
    return written(spark, "articles", HistoryFrames(spark, data_dir).articles, out_dir)


def extract_geotagged_articles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Main-namespace articles with a position from their first coord template."""
    return written(spark, "geo_articles", HistoryFrames(spark, data_dir).geo_articles, out_dir)


def invalid_coordinate_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Articles whose coordinate markup exists but gives no position."""
    bad = ingest.invalid_coordinate_pages(HistoryFrames(spark, data_dir).articles)
    return written(spark, "invalid_coordinate_pages", bad, out_dir)


def prune_revisions_to_geo_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Revisions of geotagged articles only."""
    return written(spark, "pruned_revisions", HistoryFrames(spark, data_dir).pruned, out_dir)


def page_frequency_dictionary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dense page ids by descending revision count."""
    return written(spark, "page_dictionary", HistoryFrames(spark, data_dir).page_dict, out_dir)


def user_frequency_dictionary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dense contributor ids by descending revision count."""
    return written(spark, "user_dictionary", HistoryFrames(spark, data_dir).user_dict, out_dir)


def encode_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pruned revisions under dense page and contributor ids."""
    return HistoryFrames(spark, data_dir).encoded


def encode_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geotagged articles with their dense id (null without revisions)."""
    return HistoryFrames(spark, data_dir).encoded_articles


def typed_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The page table: dense id, title, float coordinates."""
    return written(spark, "pages", encoding.sort_pages(HistoryFrames(spark, data_dir).pages), out_dir)


def pair_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Revisions per dense page and contributor."""
    return written(spark, "counts", HistoryFrames(spark, data_dir).counts, out_dir)


def edits_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return HistoryFrames(spark, data_dir).edits_per_page


def users_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return HistoryFrames(spark, data_dir).users_per_page


def total_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.total_pages(HistoryFrames(spark, data_dir).counts)


def edits_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.edits_per_user(HistoryFrames(spark, data_dir).counts)


def pages_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return HistoryFrames(spark, data_dir).pages_per_user


def matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    h = HistoryFrames(spark, data_dir)
    return stats.matrix_summary(h.counts, h.kept)


def idf_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    h = HistoryFrames(spark, data_dir)
    return stats.idf_curve(h.counts, h.pages_per_user)


def inverse_editor_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.inverse_editor_curve(HistoryFrames(spark, data_dir).users_per_page)


def lookup_title(spark: SparkSession, data_dir: str, title: str = DEFAULT_TITLE) -> DataFrame:
    return stats.lookup_title(HistoryFrames(spark, data_dir).pages, title)


def lookup_stats(spark: SparkSession, data_dir: str, page_ids: list[int] | None = None,
                 user_ids: list[int] | None = None) -> DataFrame:
    h = HistoryFrames(spark, data_dir)
    return stats.lookup_stats(
        spark,
        {"page": (h.users_per_page, "page", "users"), "user": (h.pages_per_user, "user", "df")},
        {"page": page_ids or PROBE_IDS, "user": user_ids or PROBE_IDS})


def page_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    h = HistoryFrames(spark, data_dir)
    return stats.page_activity_profile(h.pages, h.edits_per_page, h.users_per_page)


def user_weight_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return HistoryFrames(spark, data_dir).factors.select("user", "df", "idf", "bell", "factor")


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return HistoryFrames(spark, data_dir).weights


def inverse_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    return HistoryFrames(spark, data_dir).inv_norms


def drop_zero_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return HistoryFrames(spark, data_dir).kept


def zero_weight_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributors whose every weight rounds to zero in float32."""
    h = HistoryFrames(spark, data_dir)
    users = similarity.zero_weight_users(h.weights)
    keys = h.user_dict.select(F.col("id").alias("user"), "key")
    return (users.join(keys, "user").join(h.pages_per_user, "user")
            .select("user", "key", "df"))
