"""Dense integer keys and the page-by-contributor count matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coedit.functions.scalar import clamp_latitude
from coedit.operators.numbering import frequency_dictionary


def page_dictionary(pruned: DataFrame, weight: str | None = None) -> DataFrame:
    """Pages of the pruned revisions numbered 1..N by descending revision count.

    With ``weight``, the input is :func:`raw_pair_counts` and the counts add up.
    """
    return frequency_dictionary(pruned, "rpageid", weight)


def user_dictionary(pruned: DataFrame, weight: str | None = None) -> DataFrame:
    """Contributor keys numbered 1..N by descending revision count."""
    return frequency_dictionary(pruned, "contributor", weight)


def raw_pair_counts(pruned: DataFrame) -> DataFrame:
    """Revisions per (raw page id, contributor key), before any encoding.

    One shuffle of the revisions (partially aggregated in each task) gives a
    table the size of the matrix; both dictionaries and the encoded counts
    are then built from it, so no later step touches revision-sized data.
    """
    return pruned.groupBy("rpageid", "contributor").agg(F.count(F.lit(1)).alias("count"))


def encode_counts(raw_counts: DataFrame, page_dict: DataFrame, user_dict: DataFrame) -> DataFrame:
    """The count matrix under dense ids: the encoding joins run per cell, not per revision."""
    pages = page_dict.select(F.col("key").alias("rpageid"), F.col("id").alias("page"))
    users = user_dict.select(F.col("key").alias("contributor"), F.col("id").alias("user"))
    return (raw_counts.join(pages, "rpageid").join(users, "contributor")
            .select("page", "user", F.col("count").cast(T.IntegerType()).alias("count")))


def encode_revisions(pruned: DataFrame, page_dict: DataFrame, user_dict: DataFrame) -> DataFrame:
    """Replaces page and contributor keys by their dense ids.

    Adaptive execution broadcasts a dictionary that is small, which keeps a hot
    page's revisions where they are, and splits hot keys otherwise.
    """
    pages = page_dict.select(F.col("key").alias("rpageid"), F.col("id").alias("page"))
    users = user_dict.select(F.col("key").alias("contributor"), F.col("id").alias("user"))
    with_page = pruned.join(pages, "rpageid")
    return (with_page.join(users, "contributor")
            .select("rrevid", "page", "user", F.col("edit_time").alias("time")))


def encode_articles(geo_articles: DataFrame, page_dict: DataFrame) -> DataFrame:
    """Geotagged articles with their dense id, null for pages without revisions."""
    pages = page_dict.select(F.col("key").alias("raw_id"), "id")
    return (geo_articles.withColumnRenamed("id", "raw_id")
            .join(pages, "raw_id", "left")
            .select("raw_id", "id", "title", "lat", "lng"))


def typed_pages(encoded_articles: DataFrame) -> DataFrame:
    """Page table: dense id, title, float coordinates, latitude off the poles."""
    return (encoded_articles.where(F.col("id").isNotNull())
            .select(F.col("id").cast(T.IntegerType()).alias("id"), "title",
                    clamp_latitude("lat").cast(T.FloatType()).alias("lat"),
                    F.col("lng").cast(T.FloatType()).alias("lng")))


def sort_pages(pages: DataFrame) -> DataFrame:
    return pages.orderBy("id")


def pair_counts(encoded: DataFrame, page: str = "page", user: str = "user") -> DataFrame:
    """Revisions per (page, user); rows with a null key are left out.

    The input has one row per revision, so the row count is the number of
    distinct revisions.  Spark aggregates partially before the shuffle.
    """
    return (encoded.where(F.col(page).isNotNull() & F.col(user).isNotNull())
            .groupBy(page, user).agg(F.count(F.lit(1)).cast(T.IntegerType()).alias("count")))


def interaction_matrix(triples: DataFrame, page: str = "page", user: str = "user",
                       value: str = "count") -> DataFrame:
    """Sparse matrix from (row, column, value) triples; duplicates add up."""
    return triples.groupBy(page, user).agg(F.sum(value).alias(value))


def union_shards(*dfs: DataFrame) -> DataFrame:
    """Concatenates shards, keeping duplicates; missing columns become null."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
