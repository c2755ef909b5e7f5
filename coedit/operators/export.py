"""Quantised, padded and packed neighbour tables for compact exports.

Codes: ``log_code`` maps a score to 8 bits (smaller is more similar, 0 is
"no neighbour").  Slots: every page id from 0 to the largest gets exactly
``k`` slots per variant.  Packing: ``neighbor * 256 + code`` in an int32.
Wide tables list ranks worst first (``ps20 ... ps1``), so ``ps1`` is best.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coedit.functions.scalar import bin_edge_code, log_code, mask_empty, pack_neighbor
from coedit.operators.numbering import global_positions
from coedit.sources.arrow_stream import read_arrow_streams, write_arrow_streams

VARIANTS = ("near", "far")
DEFAULT_K = 20
DEFAULT_BUCKETS = 256


def log_code_neighbors(ranked: DataFrame) -> DataFrame:
    """Code of every ranked neighbour; the neighbour is 0 where the code is 0."""
    code = log_code("score")
    return ranked.select("variant", "page", "rank",
                         mask_empty("neighbor", code).cast(T.IntegerType()).alias("neighbor"),
                         code.alias("code"))


def largest_id(pages: DataFrame) -> int:
    """The largest page id (0 for an empty table)."""
    return int(pages.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])


def page_ids(spark: SparkSession, max_id: int) -> DataFrame:
    """Every id from 0 to ``max_id`` as ``page int``."""
    return spark.range(0, max_id + 1).select(F.col("id").cast(T.IntegerType()).alias("page"))


def pad_slots(codes: DataFrame, max_id: int, k: int = DEFAULT_K,
              variants: tuple[str, ...] = VARIANTS) -> DataFrame:
    """Exactly ``k`` slots per variant and id 0..max_id; empty slots are 0."""
    spark = codes.sparkSession
    grid = (page_ids(spark, max_id)
            .withColumn("variant", F.explode(F.array(*[F.lit(v) for v in variants])))
            .withColumn("rank", F.explode(F.sequence(F.lit(1), F.lit(k)))))
    return (grid.join(codes.where(F.col("rank") <= k), ["variant", "page", "rank"], "left")
            .select("variant", "page", "rank",
                    F.coalesce("neighbor", F.lit(0)).cast(T.IntegerType()).alias("neighbor"),
                    F.coalesce("code", F.lit(0)).cast(T.ShortType()).alias("code")))


def _wide(codes: DataFrame, max_id: int, k: int,
          columns: list[tuple[str, Column, T.DataType]]) -> DataFrame:
    """One row per id 0..max_id, one column per (prefix, rank), ranks k..1.

    The aggregation is keyed by page, which the ranking window has already
    partitioned on, so it adds no shuffle; the id range joins in afterwards.
    """
    aggs = []
    for prefix, value, _ in columns:
        for r in range(k, 0, -1):
            aggs.append(F.max(F.when(F.col("rank") == r, value)).alias(f"{prefix}{r}"))
    wide = codes.groupBy("page").agg(*aggs)
    names = [(f"{p}{r}", cast) for p, _, cast in columns for r in range(k, 0, -1)]
    ids = page_ids(codes.sparkSession, max_id)
    return (ids.join(wide, "page", "left")
            .select(F.col("page").alias("id"),
                    *[F.coalesce(F.col(n), F.lit(0)).cast(c).alias(n) for n, c in names]))


def tops_wide(codes: DataFrame, max_id: int, k: int = DEFAULT_K) -> DataFrame:
    """``id, sim20..sim1, page20..page1`` of one variant's codes."""
    return _wide(codes, max_id, k, [("sim", F.col("code"), T.ShortType()),
                                    ("page", F.col("neighbor"), T.IntegerType())])


def packed_neighbors(codes: DataFrame, max_id: int, k: int = DEFAULT_K) -> DataFrame:
    """``id, ps20..ps1``: packed neighbour and code, 0 for an empty slot."""
    return _wide(codes, max_id, k, [("ps", pack_neighbor("neighbor", "code"), T.IntegerType())])


def slot_columns(k: int = DEFAULT_K, prefix: str = "ps") -> list[str]:
    return [f"{prefix}{r}" for r in range(k, 0, -1)]


def unpack_neighbors(packed: DataFrame, variant: str, k: int = DEFAULT_K) -> DataFrame:
    """Packed wide rows back to ``(variant, page, rank, neighbor, code)``; zeros give no row."""
    long = packed.unpivot(["id"], slot_columns(k), "slot", "ps")
    return (long.where(F.col("ps") != 0)
            .select(F.lit(variant).alias("variant"), F.col("id").alias("page"),
                    F.substring("slot", 3, 3).cast(T.IntegerType()).alias("rank"),
                    F.floor(F.col("ps") / 256).cast(T.IntegerType()).alias("neighbor"),
                    F.pmod(F.col("ps"), F.lit(256)).cast(T.ShortType()).alias("code")))


def positive_scores(ranked: DataFrame) -> DataFrame:
    return ranked.where(F.col("score") > 0)


def quantile_bins(ranked: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact equi-depth edges of the positive scores at ``i / buckets``.

    Linear interpolation between order statistics; edge 0 is set to 0.  The
    scores are ordered by a distributed global numbering, and only the (at
    most ``2 * buckets``) needed order statistics are looked up.
    """
    spark = ranked.sparkSession
    x = positive_scores(ranked).select("score", "page", "rank")
    n = x.count()
    schema = "bin int, edge double, code short"
    if n == 0:
        return spark.createDataFrame([], schema)
    pos = global_positions(x, [F.col("score").asc(), F.col("page").asc(), F.col("rank").asc()])
    t = (F.col("bin").cast("double") / F.lit(float(buckets))) * F.lit(float(n - 1))
    bins = (spark.range(buckets).select(F.col("id").cast("int").alias("bin"))
            .withColumn("_t", t)
            .withColumn("_lo", F.floor("_t").cast("long"))
            .withColumn("_hi", F.least(F.col("_lo") + 1, F.lit(n - 1)))
            .withColumn("_frac", F.col("_t") - F.col("_lo")))
    vals = pos.select("position", "score")
    lo = vals.select(F.col("position").alias("_lo"), F.col("score").alias("_xlo"))
    hi = vals.select(F.col("position").alias("_hi"), F.col("score").alias("_xhi"))
    edges = (bins.join(lo, "_lo").join(hi, "_hi")
             .withColumn("edge", F.when(F.col("bin") == 0, F.lit(0.0)).otherwise(
                 F.col("_xlo") + F.col("_frac") * (F.col("_xhi") - F.col("_xlo")))))
    return edges.select("bin", "edge", bin_edge_code("edge").alias("code"))


def quantile_bins_approx(ranked: DataFrame, buckets: int = DEFAULT_BUCKETS,
                         accuracy: int = 10_000) -> DataFrame:
    """Approximate edges from mergeable quantile sketches (rank error ~ 1/accuracy)."""
    qs = [i / buckets for i in range(buckets)]
    arr = (positive_scores(ranked)
           .agg(F.percentile_approx("score", F.array(*[F.lit(q) for q in qs]), accuracy)
                .alias("_edges")))
    out = arr.select(F.posexplode("_edges").alias("bin", "_e"))
    edge = F.when(F.col("bin") == 0, F.lit(0.0)).otherwise(F.col("_e"))
    return out.select(F.col("bin").cast("int").alias("bin"), edge.alias("edge"),
                      bin_edge_code(edge).alias("code"))


def quantile_quantize(ranked: DataFrame, bins: DataFrame) -> DataFrame:
    """Each score replaced by the smallest edge at or above it, else the last edge.

    The edges (one per bucket, a fixed small number) become an array literal,
    so the scores are never shuffled.
    """
    edges = [r["edge"] for r in bins.orderBy("bin").select("edge").collect()]
    if not edges:
        return ranked.select("page", "rank", "score", F.lit(None).cast("double").alias("quantized"))
    arr = F.array(*[F.lit(float(e)) for e in edges])
    below = F.size(F.filter(arr, lambda e: e < F.col("score")))
    idx = F.least(below + 1, F.lit(len(edges)))
    return ranked.select("page", "rank", "score", F.element_at(arr, idx).alias("quantized"))


def check_contiguous(pages: DataFrame, first_id: int = 1) -> int:
    """Raises unless the ids are exactly ``first_id..first_id + n - 1``; returns n."""
    row = pages.agg(F.min("id").alias("lo"), F.max("id").alias("hi"),
                    F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("d")).first()
    n = int(row["n"])
    if n == 0:
        return 0
    if row["lo"] != first_id or row["hi"] != first_id + n - 1 or row["d"] != n:
        raise ValueError(f"ids are not contiguous from {first_id}: min {row['lo']}, "
                         f"max {row['hi']}, rows {n}, distinct {row['d']}")
    return n


def export_positional_pages(pages: DataFrame, path: str, identity: str = "") -> str:
    """Writes title, lat and lng as Arrow streams in id order, without the id.

    An export of the same run ``identity`` is reused.
    """
    check_contiguous(pages, 1)
    return write_arrow_streams(pages.select("id", "title", "lat", "lng"), path, order_by="id",
                               identity=identity)


def read_positional_pages(spark: SparkSession, path: str, identity: str = "") -> DataFrame:
    return read_arrow_streams(spark, path, identity).select("position", "title", "lat", "lng")


def rank_slices(near: DataFrame, far: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Both packed tables as ``(variant, slot, id, ps)``, one row per value."""
    cols = slot_columns(k)
    parts = [t.unpivot(["id"], cols, "slot", "ps").withColumn("variant", F.lit(v))
             for v, t in (("near", near), ("far", far))]
    return parts[0].unionByName(parts[1]).select("variant", "slot", "id", "ps")


def export_rank_slices(near: DataFrame, far: DataFrame, path: str, k: int = DEFAULT_K,
                       identity: str = "") -> str:
    """One single-column Arrow dataset per variant and slot, each in id order.

    An export of the same run ``identity`` is reused.
    """
    check_contiguous(near, 0)
    check_contiguous(far, 0)
    return write_arrow_streams(rank_slices(near, far, k), path, order_by="id",
                               group_by=["variant", "slot"], identity=identity)


def read_rank_slices(spark: SparkSession, path: str, identity: str = "") -> DataFrame:
    return read_arrow_streams(spark, path, identity).select("variant", "slot", "position", "ps")
