"""Activity statistics of the interaction matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coedit.operators.numbering import global_positions


def edits_per_page(counts: DataFrame) -> DataFrame:
    """Row sums: revisions per page."""
    return counts.groupBy("page").agg(F.sum("count").cast("long").alias("edits"))


def users_per_page(counts: DataFrame) -> DataFrame:
    """Distinct contributors per page (cells per row)."""
    return counts.groupBy("page").agg(F.count(F.lit(1)).alias("users"))


def edits_per_user(counts: DataFrame) -> DataFrame:
    """Column sums: revisions per contributor."""
    return counts.groupBy("user").agg(F.sum("count").cast("long").alias("edits"))


def total_pages(counts: DataFrame) -> DataFrame:
    """One row: pages with at least one cell."""
    return counts.agg(F.count_distinct("page").alias("n"))


def matrix_summary(counts: DataFrame, kept: DataFrame) -> DataFrame:
    """Shape (largest id + 1, since id 0 is empty) and stored cells before and after dropping."""
    shape = counts.agg((F.max("page") + 1).cast("long").alias("page_rows"),
                       (F.max("user") + 1).cast("long").alias("user_columns"),
                       F.count(F.lit(1)).alias("cells"))
    kept_cells = kept.agg(F.count(F.lit(1)).alias("kept_cells"))
    # Both sides are single-row aggregates; a constant key pairs them.
    return (shape.withColumn("_one", F.lit(1))
            .join(kept_cells.withColumn("_one", F.lit(1)), "_one").drop("_one"))


def idf_curve(counts: DataFrame, df_by_user: DataFrame) -> DataFrame:
    """``total_pages / df`` per user, ascending, numbered from 0."""
    n = total_pages(counts).first()["n"]
    values = df_by_user.select(
        "user", (F.lit(float(n)) / F.col("df").cast("double")).alias("value"))
    return (global_positions(values, [F.col("value").asc(), F.col("user").asc()])
            .select("position", "value"))


def inverse_editor_curve(users: DataFrame) -> DataFrame:
    """``1 / users`` per page, ascending, numbered from 0."""
    values = users.select("page", (F.lit(1.0) / F.col("users")).alias("value"))
    return (global_positions(values, [F.col("value").asc(), F.col("page").asc()])
            .select("position", "value"))


def lookup_title(pages: DataFrame, title: str) -> DataFrame:
    """Pages whose title equals ``title`` exactly."""
    return pages.where(F.col("title") == F.lit(title))


def lookup_stats(spark: SparkSession, stats: dict[str, tuple[DataFrame, str, str]],
                 ids: dict[str, list[int]]) -> DataFrame:
    """The statistic of each requested ``(kind, id)``; an id without data gives 0.

    ``stats`` maps a kind to ``(frame, id column, value column)``.
    """
    out = None
    for kind, wanted in ids.items():
        frame, key, value = stats[kind]
        probe = spark.createDataFrame([(kind, int(i)) for i in wanted],
                                      T.StructType([T.StructField("kind", T.StringType()),
                                                    T.StructField("id", T.IntegerType())]))
        found = frame.select(F.col(key).cast("int").alias("id"), F.col(value).alias("_v"))
        part = (probe.join(found, "id", "left")
                .select("kind", "id", F.coalesce("_v", F.lit(0)).cast("long").alias("value")))
        out = part if out is None else out.unionByName(part)
    return out


def page_activity_profile(pages: DataFrame, edits: DataFrame, users: DataFrame) -> DataFrame:
    """Typed pages with their revision and contributor counts."""
    return (pages.join(edits.withColumnRenamed("page", "id"), "id", "left")
            .join(users.withColumnRenamed("page", "id"), "id", "left")
            .select("id", "title", "lat", "lng", "edits", "users"))
