"""The highest-scoring neighbours of every page without summing every pair.

Contributors of many pages cause most products, the square of their pages
each, yet their weights are small.  So products are first made for the others
only.  The k-th best of these partial scores is a score that a neighbour must
reach.  By the Cauchy-Schwarz inequality the contributors of many pages add no
more to a pair than the product of the lengths of their parts of both vectors.
Only pairs that can still reach the k-th score get their products, too:

* the pairs found so far that are within that bound;
* pairs that only busy contributors connect.  For each contributor, the k-th
  best neighbour it gives a page is known from a short list, which raises the
  score to reach, so only the upper end of its pages is joined.

These candidates are then looked up contributor by contributor.

The result is exact: the same pairs rank first as if all had been summed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coedit.operators.similarity import (RANK_DECIMALS, far_candidates, page_products, pair_km,
                                         pair_products, rank_near_far, rank_top, scored,
                                         squared_line, summed, with_points)
from coedit.sources.tables import cut_lineage

# Contributors of more pages than this come last.
MANY_PAGES = 128
# Up to so many products of busy contributors, making them all takes less time than avoiding them.
CHEAP_PRODUCTS = 20_000_000
# Scores that differ less than this may tie in the ranking.
SLACK = 2 * 10.0 ** -RANK_DECIMALS
# Lower values than this many halvings of 1 are not told apart.
LAST_STEP = 40
# Far neighbours that give a page its least score are sought in parts of the globe of this size.
PART_DEGREES = 15


def _with_rest(inputs: DataFrame, many_pages: int) -> DataFrame:
    """Adds ``rest``: the length of what busy contributors make up of a page's vector."""
    squares = F.when(F.col("df") > many_pages, F.col("weight") * F.col("weight"))
    # It only bounds scores, so a float, rounded up, will do; it goes with every product.
    length = F.sqrt(F.coalesce(F.sum(squares), F.lit(0.0))) * (1 + 1e-6)
    rest = inputs.groupBy("page").agg(length.cast("float").alias("rest"))
    return inputs.join(rest, "page")


def _step(value: Column) -> Column:
    """0 for values above a half, and one more for every halving, up to ``LAST_STEP``."""
    return F.when(value > 0, F.least(F.lit(LAST_STEP), F.greatest(F.lit(0), F.floor(-F.log2(value))))
                  ).otherwise(LAST_STEP).cast("int")


def _with_best_values(busy: DataFrame, k: int, min_km: float | None, tasks: int) -> DataFrame:
    """Adds ``most``, the highest ``value`` of the contributor, and ``kth``.

    At least ``k`` neighbours of the page have the value ``kth`` or a higher one.
    With ``min_km``, they are sought among the best pages of each part of the globe.
    """
    best = Window.partitionBy("user").orderBy(F.col("value").desc())
    if min_km is None:
        # One more than k, as the page may be among them.
        top = (busy.select("user", "value").withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= k + 1)
               .groupBy("user").agg(F.max("value").alias("most"), F.min("value").alias("kth"),
                                    F.count(F.lit(1)).alias("_n")))
        return (busy.join(top, "user")
                .withColumn("kth", F.when(F.col("_n") > k, F.col("kth")).otherwise(0.0)).drop("_n"))
    part = Window.partitionBy("user", *[F.floor(F.col(c) / PART_DEGREES) for c in ("lat", "lng")])
    points = with_points(busy)
    top = (points.select("user", "page", "value", "lat", "lng", "x", "y", "z")
           .withColumn("_r", F.row_number().over(part.orderBy(F.col("value").desc())))
           .where(F.col("_r") <= math.ceil(k / 4))
           .withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= 3 * k)
           .groupBy("user").agg(F.max("value").alias("most"), F.sort_array(
               F.collect_list(F.struct("value", "page", "x", "y", "z")), asc=False).alias("_top")))

    def is_far(other: Column) -> Column:
        line = sum((F.col(c) - other[c]) * (F.col(c) - other[c]) for c in "xyz")
        far = line.isNull() | (line >= F.lit(squared_line(min_km) * (1 + 1e-9) + 1e-15))
        return far & (other["page"] != F.col("page"))

    kth = F.get(F.filter("_top", is_far), F.lit(k - 1))["value"]
    # The lists are searched for every cell, which is too much for the few tasks that the cells would fill.
    return points.repartition(tasks, "user").join(top, "user").withColumn("kth", F.coalesce(kth, F.lit(0.0))).drop("_top", "x", "y", "z")


def _with_least(busy: DataFrame, found: DataFrame, k: int, min_km: float | None, tasks: int) -> DataFrame:
    """Adds ``least``, a score that ``k`` neighbours of the page reach, and ``need``.

    The page's busy contributors are taken from the one that may add most.  A
    neighbour that shares none before this one, and whose ``value`` is below
    ``need``, can't reach the ``least`` score even if it shares all that follow.
    """
    values = _with_best_values(busy.withColumn("value", F.col("weight") * F.col("inv_norm")), k, min_km, tasks)
    least = found.groupBy("page").agg(F.max("least").alias("_found"))
    adds = F.col("weight") * F.col("most")
    page = Window.partitionBy("page")
    after = page.orderBy(adds.desc(), "user").rowsBetween(1, Window.unboundedFollowing)
    return (values.join(least, "page", "left")
            .withColumn("least", F.greatest(F.coalesce("_found", F.lit(0.0)),
                                            F.max(F.col("weight") * F.col("kth")).over(page)) * (1 - 1e-9) - SLACK)
            .withColumn("need", (F.col("least") - F.coalesce(F.sum(adds).over(after), F.lit(0.0)) * (1 + 1e-9))
                        / F.col("weight"))
            .drop("_found", "kth"))


def _late_pairs(busy: DataFrame, min_km: float | None, tasks: int, sources: Column) -> DataFrame:
    """Pairs that busy contributors alone may bring to the ``least`` score of their page, with ``dot`` 0.

    Neighbours are joined by the step of their value, so those of too low a value are hardly ever met.
    The cells are few but meet often, so they are dealt to ``tasks`` tasks by page first.
    """
    kept = busy.drop("least", "need", "most").withColumn("step", _step(F.col("value")))
    open_cells = (busy.where(sources & (F.col("need") <= F.col("most"))).drop("value", "most")
                  .withColumn("step", F.explode(F.sequence(F.lit(0), _step(F.col("need"))))))
    bound = F.col("a_rest") * F.col("b_rest") * F.col("b_inv_norm")
    which = ((F.col("page") != F.col("neighbor")) & (F.col("a_step") == F.col("b_step"))
             & (F.col("b_value") >= F.col("a_need")) & (bound >= F.col("a_least")))
    return (pair_products(open_cells.repartition(tasks, "page"), kept, which, min_km)
            .withColumn("dot", F.lit(0.0)))


def _busy_products(pairs: DataFrame, busy: DataFrame) -> DataFrame:
    """The products of busy contributors for each of the ``pairs``, without values of their pages."""
    return (pairs.select("page", "neighbor").join(busy.select("page", "user", F.col("weight").alias("_wa")), "page")
            .join(busy.select(F.col("page").alias("neighbor"), "user", F.col("weight").alias("_wb")),
                  ["neighbor", "user"])
            .select("page", "neighbor", (F.col("_wa") * F.col("_wb")).alias("dot")))


def _reach() -> Column:
    """The highest score that a pair may have, from its products so far."""
    return (F.col("dot") + F.col("a_rest") * F.col("b_rest")) * F.col("b_inv_norm")


def _found_pairs(inputs: DataFrame, k: int, min_kms: Sequence[float | None], sources: Column) -> DataFrame:
    """Pairs of the other contributors that may be among the ``k`` best for any of ``min_kms``.

    ``least_<i>`` is the ``k``-th best score so far for the i-th of them, null where the pair is too near.
    """
    found = summed(page_products(inputs, sources))
    if None not in min_kms:
        found = found.where(pair_km().isNull() | (pair_km() >= min(min_kms)))
    if any(min_kms):
        found = found.withColumn("_km", pair_km())
    score = F.col("dot") * F.col("b_inv_norm")
    ranked = (Window.partitionBy("page").orderBy(score.desc())
              .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    least = {}
    for i, min_km in enumerate(min_kms):
        allowed = F.lit(True) if min_km is None else F.col("_km").isNull() | (F.col("_km") >= min_km)
        kth = F.nth_value(F.when(allowed, score), k, ignoreNulls=True).over(ranked)
        least[f"least_{i}"] = F.when(allowed, F.coalesce(kth, F.lit(0.0)))
    return (found.withColumns(least).drop("_km")
            .where(reduce(or_, [_reach() >= F.col(c) - SLACK for c in least])))


def candidate_pairs(inputs: DataFrame, k: int, min_kms: Sequence[float | None] = (None,),
                    many_pages: int = MANY_PAGES, cheap_products: int = CHEAP_PRODUCTS,
                    sources: Column | None = None) -> DataFrame:
    """Scores of all pairs that may be among the ``k`` best of their page, and of others.

    ``min_kms`` has the least distance of each ranking that the pairs are meant
    for, None for one of all neighbours; their products are made once.
    ``sources``, a condition on ``page``, limits the pages that get neighbours.

    If busy contributors make no more than ``cheap_products`` products, these
    are all pairs.
    """
    sources = F.lit(True) if sources is None else sources
    busy = F.col("df") > many_pages
    products = inputs.where(busy).agg(F.sum("df")).first()[0]
    if products is None or products <= cheap_products:
        return scored(summed(page_products(inputs, sources)))
    inputs = cut_lineage(_with_rest(inputs, many_pages), "bounded-inputs")
    found = cut_lineage(_found_pairs(inputs.where(~busy), k, min_kms, sources), "bounded-pairs")
    tasks = max(int(inputs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                math.ceil(products / cheap_products) if cheap_products else 0)
    open_pairs, late, reached = found, [], []
    for i, min_km in enumerate(min_kms):
        least = found.select("page", F.col(f"least_{i}").alias("least"))
        cells = cut_lineage(_with_least(inputs.where(busy), least, k, min_km, tasks), "bounded-cells")
        late.append(_late_pairs(cells, min_km, tasks, sources))
        # The busy contributors of a page may alone give it k better neighbours than those found.
        raised = cells.groupBy("page").agg(F.max("least").alias(f"_raised_{i}"))
        open_pairs = open_pairs.join(raised, "page", "left")
        enough = F.greatest(F.col(f"least_{i}") - SLACK, F.col(f"_raised_{i}"))
        reached.append(F.col(f"least_{i}").isNotNull() & (_reach() * (1 + 1e-9) >= enough))
    # Only the pairs themselves carry values of their pages from here on, and only those of their scores.
    open_pairs = open_pairs.where(reduce(or_, reached)).select(late[0].columns)
    pairs = reduce(DataFrame.unionByName, [open_pairs, *late]).drop("a_rest", "b_rest")
    pairs = cut_lineage(summed(pairs), "bounded-candidates")
    return scored(summed(pairs.unionByName(_busy_products(pairs, cells), allowMissingColumns=True)))


def top_pairs(inputs: DataFrame, k: int, min_km: float | None = None,
              many_pages: int = MANY_PAGES, cheap_products: int = CHEAP_PRODUCTS,
              sources: Column | None = None) -> DataFrame:
    """The ``k`` neighbours with the highest score of every page, with ``rank``.

    ``inputs`` are rows of :func:`coedit.operators.similarity.pair_inputs`.
    With ``min_km``, only pages at least that far apart, or of unknown
    distance, are neighbours.  ``sources``, a condition on ``page``, limits the
    pages that are ranked for.
    """
    pairs = candidate_pairs(inputs, k, (min_km,), many_pages, cheap_products, sources)
    return rank_top(pairs if min_km is None else far_candidates(pairs, min_km), k)


def near_and_far(inputs: DataFrame, k: int, min_km: float, many_pages: int = MANY_PAGES,
                 cheap_products: int = CHEAP_PRODUCTS) -> DataFrame:
    """Both rankings of :func:`top_pairs`, without and with ``min_km``, with a ``variant`` column.

    They share their products, so both take little more than the far one alone.
    """
    return rank_near_far(candidate_pairs(inputs, k, (None, min_km), many_pages, cheap_products), k, min_km)
