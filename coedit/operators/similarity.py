"""Weighted co-activity similarity between pages.

For counts ``c(p, u)`` of page ``p`` edited by user ``u``::

    df(u)      = pages u edited
    w(p, u)    = ln(1 + c) * (1 / df) * exp(-(df - center)^2 / width)
    norm(p)    = sqrt(sum_u w(p, u)^2)                 (before any cell is dropped)
    dot(p, q)  = sum_u w(p, u) * w(q, u)                (cells that survive float32)
    score(p,q) = dot(p, q) / norm(q)                    (only the neighbour's norm)
    cosine     = dot(p, q) / (norm(p) * norm(q))

The dot products are a self-join of the cells on the user.  A user with
``df`` pages yields ``df * (df - 1)`` products, so users are salted by
``df``: the left side of a user's cells is split into ``ceil(df / block)``
hash buckets and the right side is repeated once per bucket.  Each join
task then makes at most about ``block * df`` products, however prolific the
user.  Users with ``df = 1`` only pair a page with itself and are left out
of the join (not of the norms).  Per-page values that the ranking and the
distance need (inverse norm, coordinates) ride along with the cells, so the
pair table is shuffled once, by (page, neighbor), and never joined again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coedit.functions.scalar import (DEFAULT_CENTER, DEFAULT_WIDTH, EARTH_RADIUS_KM,
                                     bell_weight, haversine_km, inverse_df, log_tf, to_radians)

# Left-side pages per salt bucket of one user; bounds products per join task.
DEFAULT_BLOCK_PAGES = 2048
# Products that one task makes at most, a single page's aside, and that are worth a task of their own.
TASK_PRODUCTS = 2_000_000
LEAST_PRODUCTS = 100_000
# Ranking key precision: scores equal to 12 decimals tie, and ties go to
# the smaller neighbour id.
RANK_DECIMALS = 12
# Values of a page that go with its pairs; ``rest`` belongs to :mod:`coedit.operators.bounded`.
PAGE_VALUES = ("inv_norm", "lat", "lng", "rest")


def pages_per_user(counts: DataFrame, user: str = "user") -> DataFrame:
    """Document frequency: cells (distinct pages) per user."""
    return counts.groupBy(user).agg(F.count(F.lit(1)).alias("df"))


def user_weight_factors(counts: DataFrame, center: float = DEFAULT_CENTER,
                        width: float = DEFAULT_WIDTH, user: str = "user") -> DataFrame:
    """Per user: df, ``1/df``, the bell factor and their product."""
    return (pages_per_user(counts, user)
            .withColumn("idf", inverse_df("df"))
            .withColumn("bell", bell_weight("df", center, width))
            .withColumn("factor", F.col("idf") * F.col("bell")))


def weighted_cells(counts: DataFrame, factors: DataFrame, page: str = "page",
                   user: str = "user") -> DataFrame:
    """``(page, user, weight, df)`` for every cell; no cell is dropped."""
    joined = counts.join(factors.select(user, "df", "factor"), user)
    return joined.select(page, user, (log_tf("count") * F.col("factor")).alias("weight"), "df")


def tfidf_weights(counts: DataFrame, factors: DataFrame, page: str = "page",
                  user: str = "user") -> DataFrame:
    return weighted_cells(counts, factors, page, user).select(page, user, "weight")


def inverse_norms(weights: DataFrame, page: str = "page") -> DataFrame:
    """``1 / sqrt(sum w^2)`` per page, 0 when the sum is 0."""
    sq = F.sum(F.col("weight") * F.col("weight"))
    return (weights.groupBy(page).agg(sq.alias("_sq"))
            .select(page, F.when(F.col("_sq") == 0, F.lit(0.0))
                    .otherwise(F.lit(1.0) / F.sqrt("_sq")).alias("inv_norm")))


def survives_float(weight: Column | str = "weight") -> Column:
    w = F.col(weight) if isinstance(weight, str) else weight
    return w.cast(T.FloatType()) != 0


def drop_zero_weights(weights: DataFrame) -> DataFrame:
    """Cells whose weight is not 0 once narrowed to float32; values stay double."""
    return weights.where(survives_float())


def zero_weight_users(weights: DataFrame, user: str = "user") -> DataFrame:
    """Users all of whose weights round to 0 in float32."""
    return (weights.groupBy(user)
            .agg(F.max(survives_float().cast("int")).alias("_kept"))
            .where(F.col("_kept") == 0).select(user))


def _attributes(cells: DataFrame, inv: DataFrame, pages: DataFrame | None,
                page: str) -> DataFrame:
    attrs = inv.select(F.col(page).alias("_p"), "inv_norm")
    if pages is not None:
        attrs = attrs.join(pages.select(F.col("id").alias("_p"), "lat", "lng"), "_p", "left")
    return cells.join(attrs, F.col(page) == F.col("_p")).drop("_p")


def pair_inputs(cells: DataFrame, inv: DataFrame, pages: DataFrame | None = None,
                max_user_pages: int | None = None, block_pages: int = DEFAULT_BLOCK_PAGES,
                page: str = "page", user: str = "user") -> DataFrame:
    """The cells that take part in the products, with their per-page values.

    Keeps cells that survive float32 of users with ``df >= 2`` (and at most
    ``max_user_pages``), adds the page's inverse norm and, with ``pages``,
    its coordinates, and the user's number of salt buckets.  Both sides of
    the self-join read this table, so it is worth materialising once.
    """
    kept = cells.where(survives_float() & (F.col("df") >= 2))
    if max_user_pages is not None:
        kept = kept.where(F.col("df") <= max_user_pages)
    kept = _attributes(kept, inv, pages, page)
    buckets = F.greatest(F.lit(1), F.ceil(F.col("df") / F.lit(block_pages))).cast("int")
    cols = [F.col(page).alias("page"), F.col(user).alias("user"), "weight", "inv_norm",
            buckets.alias("buckets"), "df"]
    if pages is not None:
        cols += ["lat", "lng"]
    return kept.select(*cols)


def with_points(inputs: DataFrame) -> DataFrame:
    """Adds each page's place on the unit sphere."""
    lat, lng = to_radians("lat"), to_radians("lng")
    return inputs.withColumns({"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)})


def squared_line(km: float) -> float:
    """The square of the straight line between points of the unit sphere that lie ``km`` apart on the globe."""
    return (2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)) ** 2


def _not_surely_near(a: str, b: str, min_km: float) -> Column:
    """False for pages certain to be nearer than ``min_km``, from the straight line between them."""
    line = sum((F.col(a + c) - F.col(b + c)) * (F.col(a + c) - F.col(b + c)) for c in "xyz")
    return line.isNull() | (line >= F.lit(squared_line(min_km) * (1 - 1e-9) - 1e-15))


def pair_products(left: DataFrame, right: DataFrame, which: Column | None = None,
                  min_km: float | None = None) -> DataFrame:
    """``(page, neighbor, dot)`` of every shared user: a salted join of pages with pages.

    Both sides are rows of :func:`pair_inputs`.  Their values per page come
    along as ``a_<name>`` and ``b_<name>``; ``which`` may use them to choose the
    pairs.  Pairs certain to be nearer than ``min_km`` are left out.
    """
    if min_km is not None:
        left, right = with_points(left), with_points(right)
    own = ("page", "user", "weight", "buckets", "df")
    a = left.select(F.col("page"), F.col("user").alias("_ua"), F.col("weight").alias("_wa"),
                    F.pmod(F.xxhash64("page"), F.col("buckets")).cast("int").alias("_sa"),
                    *[F.col(c).alias(f"a_{c}") for c in left.columns if c not in own])
    b = right.select(F.col("page").alias("neighbor"), F.col("user").alias("_ub"),
                     F.col("weight").alias("_wb"),
                     F.explode(F.sequence(F.lit(0), F.col("buckets") - 1)).alias("_sb"),
                     *[F.col(c).alias(f"b_{c}") for c in right.columns if c not in own])
    on = (F.col("_ua") == F.col("_ub")) & (F.col("_sa") == F.col("_sb"))
    on &= F.col("page") != F.col("neighbor") if which is None else which
    if min_km is not None:
        on &= _not_surely_near("a_", "b_", min_km)
    return (a.join(b, on).withColumn("dot", F.col("_wa") * F.col("_wb"))
            .select("page", "neighbor", "dot", *[f"{side}_{c}" for c in PAGE_VALUES
                                                 if c in left.columns and c in right.columns for side in "ab"]))


def page_products(inputs: DataFrame, sources: Column | None = None) -> DataFrame:
    """The products of :func:`pair_products` for every pair, both ways, with each page's in one task.

    Every cell takes the list of its contributor's pages to the task of its own
    page, so lists are shuffled instead of products, and neither the sums nor a
    ranking of each page's pairs need another shuffle.  The lists are meant for
    contributors of no more than some thousand pages.  ``sources``, a condition
    on ``page``, limits the pages that get products.
    """
    sources = F.lit(True) if sources is None else sources
    values = [c for c in inputs.columns if c not in ("page", "user", "weight", "buckets", "df")]
    fields = {"neighbor": "page", "_wb": "weight"} | {f"b_{c}": c for c in values}
    listed = F.collect_list(F.struct(*[F.col(c).alias(f) for f, c in fields.items()]))
    cells = (inputs.withColumn("_others", listed.over(Window.partitionBy("user"))).where(sources)
             .select("page", F.col("weight").alias("_wa"), *[F.col(c).alias(f"a_{c}") for c in values],
                     *[F.col(f"_others.{f}").alias(f) for f in fields]))
    # One number: how many products there are.
    products = inputs.where(sources).agg(F.sum("df")).first()[0] or 0
    most = int(inputs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(1, math.ceil(products / TASK_PRODUCTS), min(most, math.ceil(products / LEAST_PRODUCTS)))
    return (cells.repartition(tasks, "page")
            .select("page", "_wa", *[f"a_{c}" for c in values], F.inline(F.arrays_zip(*fields)))
            .where(F.col("page") != F.col("neighbor")).withColumn("dot", F.col("_wa") * F.col("_wb"))
            .select("page", "neighbor", "dot", *[f"{side}_{c}" for c in PAGE_VALUES if c in values
                                                 for side in "ab"]))


def summed(products: DataFrame) -> DataFrame:
    """One row per pair, with its whole dot product."""
    carried = [c for c in products.columns if c not in ("page", "neighbor", "dot")]
    return products.groupBy("page", "neighbor").agg(
        F.sum("dot").alias("dot"), *[F.max(c).alias(c) for c in carried])


def both_ways(sums: DataFrame) -> DataFrame:
    """Every pair a second time, seen from its other page; the dot product is the same."""
    sides = [c[2:] for c in sums.columns if c.startswith("a_")]

    def way(page, neighbor, a, b):
        return F.struct(F.col(page).alias("page"), F.col(neighbor).alias("neighbor"), "dot",
                        *[F.col(f"{x}_{c}").alias(f"{side}_{c}") for c in sides
                          for x, side in ((a, "a"), (b, "b"))])

    return sums.select(F.explode(F.array(way("page", "neighbor", "a", "b"),
                                         way("neighbor", "page", "b", "a"))).alias("_way")).select("_way.*")


def pair_km() -> Column:
    """Great-circle distance of the two pages of a summed pair."""
    return haversine_km(to_radians("a_lat"), to_radians("a_lng"),
                        to_radians("b_lat"), to_radians("b_lng"), EARTH_RADIUS_KM)


def scored(sums: DataFrame) -> DataFrame:
    """``page, neighbor, dot, score, cosine`` of summed pairs, and ``km`` if they have coordinates."""
    out = [F.col("page"), F.col("neighbor"), F.col("dot"),
           (F.col("dot") * F.col("b_inv_norm")).alias("score"),
           (F.col("dot") * F.col("a_inv_norm") * F.col("b_inv_norm")).alias("cosine")]
    if "a_lat" in sums.columns:
        out.append(pair_km().alias("km"))
    return sums.select(*out)


def pairs_from_inputs(inputs: DataFrame, sources: DataFrame | None = None) -> DataFrame:
    """Scored pairs from :func:`pair_inputs`.

    Returns ``page, neighbor, dot, score, cosine`` and ``km`` when the inputs
    carry coordinates.  ``sources`` (a frame with a ``page`` column) limits
    the left side, for a run over some source pages only.
    """
    if sources is not None:
        left = inputs.join(sources.select("page").distinct(), "page", "left_semi")
        return scored(summed(pair_products(left, inputs)))
    return scored(both_ways(summed(pair_products(inputs, inputs, F.col("page") < F.col("neighbor")))))


def candidate_pairs(cells: DataFrame, inv: DataFrame, pages: DataFrame | None = None,
                    sources: DataFrame | None = None, max_user_pages: int | None = None,
                    block_pages: int = DEFAULT_BLOCK_PAGES, page: str = "page",
                    user: str = "user") -> DataFrame:
    """Scored pairs of distinct pages that share a kept user.

    ``cells`` are ``(page, user, weight, df)`` before dropping; ``inv`` the
    inverse norms.  Returns ``page, neighbor, dot, score, cosine`` and, with
    ``pages`` (``id, lat, lng`` in degrees), ``km``.  ``sources`` (a frame
    with a ``page`` column) limits the left side, ``max_user_pages`` leaves
    users of more pages out of the products.
    """
    inputs = pair_inputs(cells, inv, pages, max_user_pages, block_pages, page, user)
    return pairs_from_inputs(inputs, sources)


def _ranked(scored: DataFrame, k: int, *keys: str) -> DataFrame:
    """The ``k`` best rows of each ``keys``; scores compare as whole multiples of the last decimal."""
    w = Window.partitionBy(*keys).orderBy(F.col("_score").desc(), F.col("neighbor").asc())
    return (scored.withColumn("_score", F.rint(F.col("score") * 10.0 ** RANK_DECIMALS))
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).drop("_score"))


def rank_top(scored: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` neighbours per page; rank 1 is the best.

    The ``rank <= k`` filter over ``row_number`` lets Spark cut each page's
    rows to ``k`` inside every task before the shuffle to the window.
    """
    return _ranked(scored, k, "page")


def far_candidates(scored: DataFrame, min_km: float = 500.0) -> DataFrame:
    """Pairs at least ``min_km`` apart, or of unknown distance (filter before ranking)."""
    return scored.where(F.col("km").isNull() | (F.col("km") >= min_km))


def rank_near_far(scored: DataFrame, k: int = 20, min_km: float = 500.0) -> DataFrame:
    """Both rankings with a ``variant`` column, from one pass over the pairs."""
    is_far = F.col("km").isNull() | (F.col("km") >= min_km)
    variants = F.when(is_far, F.array(F.lit("near"), F.lit("far"))).otherwise(
        F.array(F.lit("near")))
    return _ranked(scored.withColumn("variant", F.explode(variants)), k, "variant", "page")
