"""Mixing sources to target weights by repeating and dropping documents.

The words of every source are summed, each source gets a share of the whole
by its weight, and the ratio of the two is its repetition rate.  A document
is then taken ``floor(rate)`` times, and once more with a probability equal
to the rate's fraction.  That draw comes from a hash of the document's
identity, so reruns agree and no draw depends on how rows are partitioned.

Document sizes are heavy-tailed, so with few documents in a source a single
draw can miss the target by far.  Each source therefore tries several hash
seeds in one aggregation and keeps the one whose copies come nearest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coedit.llm.common import free_names, uniform, whole_row, word_count
from coedit.sources.tables import cut_lineage

CYCLED_WEIGHTS = (5, 2, 1)


def cycled_weights(totals: DataFrame, weights: tuple[int, ...] = CYCLED_WEIGHTS) -> DataFrame:
    """Gives the sources, in code point order with null last, the ``weights`` in turn.

    ``totals`` has one row per source, so the window over it stays small.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return totals.withColumn("weight", F.get(cycle, (place % len(weights)).cast("int")))


def source_totals(docs: DataFrame, source: str, size: str) -> DataFrame:
    """``(source, source_size)``, one row per source; null is a source too."""
    return docs.groupBy(F.col(source).alias("source")).agg(
        F.sum(size).cast("long").alias("source_size"))


def source_targets(weighted: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Adds ``target``: the size to take of each source.

    The targets share the size of all sources by ``weight``.  None exceeds
    ``max_repeats`` times its source's size; what a source cannot take is
    shared again by weight among the others until none is above.  Only the
    level, one number a round, reaches the driver.
    """
    weighted = cut_lineage(weighted, "source-totals")
    cap = F.col("source_size") * float(max_repeats)
    level, capped = 0.0, -1
    while True:
        full = cap <= F.col("weight") * level
        row = weighted.agg(
            F.sum("source_size").alias("total"), F.sum(F.when(full, cap)).alias("held"),
            F.sum(F.when(~full, F.col("weight"))).alias("open"),
            F.count(F.when(full, 1)).alias("n")).first()
        if row["n"] == capped or not row["open"]:
            break
        capped = row["n"]
        level = (row["total"] - (row["held"] or 0.0)) / row["open"]
    return weighted.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def _rate():
    return F.when(F.col("source_size") > 0,
                  F.col("target") / F.col("source_size")).otherwise(0.0)


def _with_targets(docs: DataFrame, targets: DataFrame, source: str) -> DataFrame:
    name, = free_names(docs, "mixed_source")
    return docs.join(targets.withColumnRenamed("source", name),
                     F.col(source).eqNullSafe(F.col(name))).drop(name)


def draw_seeds(docs: DataFrame, targets: DataFrame, source: str, size: str,
               identity: tuple[str, ...] = ("doc_id",), seed: int = 17,
               trials: int = 32) -> DataFrame:
    """Adds ``seed`` to ``targets``: of ``trials`` seeds, the one that comes nearest the target."""
    sized = _with_targets(
        docs.select(F.col(source).alias("from_source"), F.col(size).alias("size"),
                    F.struct(*[F.col(c) for c in identity]).alias("who")),
        targets, "from_source")
    fraction = _rate() - F.floor(_rate())
    taken = sized.groupBy("from_source").agg(*[
        F.sum(F.when(uniform(F.lit(seed + i), F.col("who")) < fraction, F.col("size"))
              .otherwise(0)).alias(f"taken_{i}") for i in range(trials)])
    open_words = F.col("target") - F.floor(_rate()) * F.col("source_size")
    nearest = F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"taken_{i}") - open_words).alias("miss"),
                 F.lit(seed + i).alias("seed")) for i in range(trials)]))
    return cut_lineage(_with_targets(taken, targets, "from_source").select(
        F.col("from_source").alias("source"), "source_size", "target",
        nearest["seed"].alias("seed")), "source-seeds")


def mix_copies(docs: DataFrame, targets: DataFrame, source: str = "source",
               identity: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``copies`` (how often the mix takes the row).

    ``targets`` comes from ``draw_seeds``.  Rows equal in ``identity`` share
    one draw.  Columns of the three names are replaced.  A source without any
    words has rate 0.
    """
    docs = docs.drop("source_size", "target", "copies")
    seed, = free_names(docs, "mix_seed")
    mixed = _with_targets(docs, targets.withColumnRenamed("seed", seed), source)
    extra = (uniform(F.col(seed), F.struct(*[F.col(c) for c in identity]))
             < _rate() - F.floor(_rate()))
    return mixed.withColumn("copies", F.floor(_rate()) + extra.cast("long")).drop(seed)


def repeat_rows(rows: DataFrame, copies: str = "copies") -> DataFrame:
    """Emits each row as often as ``copies`` says and drops that column."""
    turn, = free_names(rows, "turn")
    return (rows.where(F.col(copies) > 0)
            .withColumn(turn, F.explode(F.sequence(F.lit(1), F.col(copies).cast("int"))))
            .drop(turn, copies))


def mix_documents(docs: DataFrame, text: str = "text", source: str = "source",
                  key: str = "doc_id", weights: tuple[int, ...] = CYCLED_WEIGHTS) -> DataFrame:
    """The mix itself: each document as often as it is taken, in the columns of ``docs``.

    Size is the number of words.  An empty input gives an empty result.
    """
    wrapped = docs.select(whole_row(docs).alias("document"), F.col(key).alias("doc_id"),
                          F.col(source).alias("source"), F.col(text).alias("text"))
    sized = cut_lineage(wrapped.select("doc_id", "source",
                                       word_count(F.col("text")).alias("size")), "sized")
    targets = source_targets(cycled_weights(source_totals(sized, "source", "size"), weights))
    mixed = mix_copies(wrapped.drop("text"), draw_seeds(sized, targets, "source", "size"))
    return repeat_rows(mixed).select("document.*")
