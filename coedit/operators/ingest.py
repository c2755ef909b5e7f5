"""From raw dump records to geotagged articles and their revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coedit.functions.coords import (STATUS_NONE, STATUS_OK, STATUS_OUT_OF_RANGE,
                                     STATUS_UNREADABLE, has_coord_missing, with_coord_position)
from coedit.functions.scalar import contributor_key, parse_edit_time

REVISION_COLUMNS = ["rrevid", "rpageid", "rpagens", "edit_time", "runm", "ruid", "ruip",
                    "contributor", "shard"]
ARTICLE_COLUMNS = ["rpageid", "rpagens", "title", "text", "rtime", "runm", "ruid", "ruip"]
SPLIT_DUMP_MARK = "xml-"
MAIN_NAMESPACE = "0"


def ingest_revision_history(raw: DataFrame) -> DataFrame:
    """One row per revision id, with its UTC edit time and contributor key.

    Records sharing an ``rrevid`` are copies of one revision, so one of them
    is kept.  Revisions whose time is missing or unreadable stay, with a null
    ``edit_time``.
    """
    return (raw.dropDuplicates(["rrevid"])
            .select("rrevid", "rpageid", "rpagens",
                    parse_edit_time("rtime").alias("edit_time"),
                    "runm", "ruid", "ruip",
                    contributor_key("runm", "ruid", "ruip").alias("contributor"),
                    "shard"))


def unreadable_edit_times(raw: DataFrame) -> DataFrame:
    """Side output: revisions whose edit time is missing or in no known form."""
    return (raw.where(parse_edit_time("rtime").isNull())
            .dropDuplicates(["rrevid"])
            .select("rrevid", "rpageid", "shard", "rtime"))


def ingest_article_dump(records: DataFrame, mark: str = SPLIT_DUMP_MARK) -> DataFrame:
    """Page records of the split dump files only (their names contain ``xml-``).

    The combined file repeats some pages and is not part of the dump.
    """
    return records.where(F.col("dump_file").contains(mark)).select(*ARTICLE_COLUMNS)


def filter_namespace(articles: DataFrame, ns: str = MAIN_NAMESPACE) -> DataFrame:
    return articles.where(F.col("rpagens") == ns)


def with_coordinates(articles: DataFrame) -> DataFrame:
    """Adds ``pos``: lat, lng and parse status of the first coord template."""
    return with_coord_position(articles, "text", "pos")


def extract_geotagged_articles(articles: DataFrame) -> DataFrame:
    """Main-namespace articles with a readable, in-range first coord template."""
    return (with_coordinates(filter_namespace(articles))
            .where(F.col("pos.status") == STATUS_OK)
            .select(F.col("rpageid").alias("id"), "title",
                    F.col("pos.lat").alias("lat"), F.col("pos.lng").alias("lng")))


def invalid_coordinate_pages(articles: DataFrame) -> DataFrame:
    """Main-namespace articles whose coordinate markup yields no position.

    ``unreadable`` and ``out_of_range`` describe a first coord template that
    does not give a position; ``missing`` marks pages without a template but
    with ``{{coord missing``.
    """
    pos = with_coordinates(filter_namespace(articles))
    reason = (F.when(F.col("pos.status").isin(STATUS_UNREADABLE, STATUS_OUT_OF_RANGE),
                     F.col("pos.status"))
              .when((F.col("pos.status") == STATUS_NONE) & has_coord_missing("text"),
                    F.lit("missing")))
    return (pos.select(F.col("rpageid").alias("id"), "title", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def project_revisions(revisions: DataFrame) -> DataFrame:
    """Keeps what the similarity needs of a revision: id, page, time and contributor key."""
    return revisions.select("rrevid", "rpageid", "edit_time", "contributor")


def page_key_set(geo_articles: DataFrame) -> DataFrame:
    """Distinct ids of the geotagged pages."""
    return geo_articles.select("id").distinct()


def prune_revisions(revisions: DataFrame, geo_articles: DataFrame) -> DataFrame:
    """Revisions of geotagged pages only (a semi-join on the raw page id)."""
    keys = page_key_set(geo_articles).withColumnRenamed("id", "rpageid")
    return project_revisions(revisions.join(keys, "rpageid", "left_semi"))


def pruned_history(raw: DataFrame, geo_articles: DataFrame) -> DataFrame:
    """The same rows as ``prune_revisions(ingest_revision_history(raw), geo)``, cheaper.

    Copies of a revision are identical, so the semi-join on the page can run
    before the deduplication: with a broadcast key set it filters each task's
    records in place, and only the geotagged pages' records reach the
    shuffle on ``rrevid``.
    """
    keys = page_key_set(geo_articles).withColumnRenamed("id", "rpageid")
    kept = raw.join(keys, "rpageid", "left_semi")
    return project_revisions(ingest_revision_history(kept))
