"""Global positions in a total order, without funnelling rows through one task.

A ``row_number()`` over an unpartitioned window runs in a single task.  Here
the rows are range-partitioned on the sort key instead, so every task holds
one contiguous slice of the order, sorted within itself.  Each row gets its
place inside its task from ``monotonically_increasing_id`` (partition index
in the upper bits, row index in the lower 33).  The result is written once
to the shared checkpoint folder, which fixes the sampled range bounds, and
the per-task sizes (one small row per partition) turn into offsets that are
broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coedit.sources.tables import cut_lineage

_LOW_BITS = (1 << 33) - 1


def global_positions(df: DataFrame, order: list[Column], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the 0-based place of each row in ``order``.

    ``order`` should be a total order (end it with a unique key) for the
    positions to be reproducible; ties otherwise take adjacent positions in
    an unspecified order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = cut_lineage(df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                         .withColumn("_mid", F.monotonically_increasing_id()), "positions")
    tagged = (tagged.withColumn("_part", F.shiftright("_mid", 33))
              .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
               .withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
               .select("_part", "_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_mid", "_part", "_local", "_offset"))


def key_histogram(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Rows per key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def frequency_dictionary(df: DataFrame, key: str, weight: str | None = None) -> DataFrame:
    """``(key, n, id)``: ids 1..N by descending count, ties by key ascending.

    ``n`` counts rows per key, or sums ``weight`` when the input is already
    aggregated.  Keys compare as text by code point, so ids do not depend on
    input order or partitioning.
    """
    if weight is None:
        hist = key_histogram(df, key).withColumnRenamed(key, "key")
    else:
        hist = df.groupBy(F.col(key).alias("key")).agg(F.sum(weight).cast("long").alias("n"))
    order = [F.col("n").desc(), F.col("key").asc()]
    return (global_positions(hist, order, "pos")
            .select("key", "n", (F.col("pos") + 1).cast("int").alias("id")))
