"""Reports that explain the rankings and test them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coedit.functions.scalar import log_tf
from coedit.operators.stats import users_per_page

REGION_DEGREES = 10
BAND_KM = 100


def neighbor_overlap(ranked: DataFrame, counts: DataFrame) -> DataFrame:
    """Contributors that the two pages of each ranked pair share, as a number and as shares.

    Every pair is looked up once, whichever way and in whichever ranking it
    stands, and from the page with fewer contributors: each of them is sought
    on the other page.  A much-edited page is thus never expanded for each
    page that ranks it.
    """
    pairs = ranked.select(F.least("page", "neighbor").alias("a"),
                          F.greatest("page", "neighbor").alias("b")).distinct()
    users = users_per_page(counts)
    for side in ("a", "b"):
        pairs = pairs.join(users.select(F.col("page").alias(side),
                                        F.col("users").alias(f"users_{side}")), side)
    fewer = F.col("users_a") <= F.col("users_b")
    sought = (pairs.withColumns({"page": F.when(fewer, F.col("a")).otherwise(F.col("b")),
                                 "other": F.when(fewer, F.col("b")).otherwise(F.col("a"))})
              .join(counts.select("page", "user"), "page").drop("page"))
    shared = (sought.join(counts.select(F.col("page").alias("other"), "user"), ["other", "user"])
              .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"),
                                     F.max("users_a").alias("users_a"),
                                     F.max("users_b").alias("users_b")))
    first = F.col("page") == F.col("a")
    own = F.when(first, F.col("users_a")).otherwise(F.col("users_b"))
    others = F.when(first, F.col("users_b")).otherwise(F.col("users_a"))
    return (ranked.withColumns({"a": F.least("page", "neighbor"),
                                "b": F.greatest("page", "neighbor")})
            .join(shared, ["a", "b"])
            .select("variant", "page", "rank", "neighbor", "shared",
                    (F.col("shared") / own).alias("page_share"),
                    (F.col("shared") / others).alias("neighbor_share")))


def top_pages_of_users(counts: DataFrame, k: int = 20) -> DataFrame:
    """``(user, rank, df, page, count, share)``: each contributor's ``k`` most edited pages.

    ``share`` is the page's part of the contributor's weight over all pages;
    the factor that the contributor has on every page cancels out.
    """
    totals = counts.groupBy("user").agg(F.count(F.lit(1)).alias("df"),
                                        F.sum(log_tf("count")).alias("total"))
    order = Window.partitionBy("user").orderBy(F.col("count").desc(), "page")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(totals, "user").select(
        "user", "rank", "df", "page", "count", (log_tf("count") / F.col("total")).alias("share"))


def distance_profile(far: DataFrame, pages: DataFrame) -> DataFrame:
    """How many far neighbours lie in each band of distance, by the region of their page.

    Regions are cells of 10 by 10 degrees, so the windows see at most some
    hundred bands for each of 648 regions.
    """
    def corner(degrees):
        return (F.floor(degrees.cast("double") / REGION_DEGREES) * REGION_DEGREES).cast("int")

    lng = F.when(F.col("lng") == 180, F.lit(-180.0)).otherwise(F.col("lng"))
    regions = pages.select(F.col("id").alias("page"), corner(F.col("lat")).alias("region_lat"),
                           corner(lng).alias("region_lng"))
    bands = (far.select("page", (F.floor(F.col("km") / BAND_KM) * BAND_KM).cast("int").alias("km_from"))
             .join(regions, "page").groupBy("region_lat", "region_lng", "km_from")
             .agg(F.count(F.lit(1)).alias("neighbors")))
    region = Window.partitionBy("region_lat", "region_lng")
    total = F.sum("neighbors").over(region)
    return bands.select("region_lat", "region_lng", "km_from", "neighbors",
                        (F.col("neighbors") / total).alias("share"),
                        (F.sum("neighbors").over(region.orderBy("km_from")) / total)
                        .alias("share_up_to"))


def later_edits(old: DataFrame, new: DataFrame, ranked: DataFrame) -> DataFrame:
    """``(contributor, rpageid, old_pages, best_rank)``: pages that contributors came to later.

    ``old`` and ``new`` have distinct ``(rpageid, contributor)`` rows from
    before and after a moment, ``ranked`` neighbours ``(page, rank,
    neighbor)`` by raw ids.  ``best_rank`` is the best place of the new page
    among the neighbours of those the contributor had edited before.  Each old
    page leads to its few neighbours only, so the work grows with the edits.
    """
    keys = ["contributor", "rpageid"]
    known = old.groupBy("contributor").agg(F.count(F.lit(1)).alias("old_pages"))
    came = new.join(old, keys, "left_anti").join(known, "contributor")
    hinted = (old.join(came.select("contributor").distinct(), "contributor", "left_semi")
              .join(ranked, F.col("rpageid") == F.col("page"))
              .groupBy("contributor", F.col("neighbor").alias("rpageid"))
              .agg(F.min("rank").alias("best_rank")))
    return came.join(hinted, keys, "left").select(*keys, "old_pages", "best_rank")
