"""Incremental upkeep of written tables: feed upserts and count merges.

Tables here are versioned folders ``<table>/vNNNNN-<label>``, each written as
a committed attempt.  The current table is the highest committed version, so
an update is published in one step and readers never see a half-applied
merge.  The label names the batch a version merged, which makes a second
merge of the same batch a no-op.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coedit.functions.coords import STATUS_OK, with_coord_position
from coedit.functions.scalar import parse_edit_time
from coedit.operators import encoding
from coedit.plans.frames import HistoryFrames
from coedit.session import work_dir
from coedit.sources import records, tables

DEFAULT_CUTOFF = "2026-01-01T00:00:00Z"


def _versions(spark: SparkSession, path: str) -> list[tuple[int, str, str]]:
    out = []
    for name in tables.list_dirs(spark, path):
        if name.startswith("v") and "-" in name:
            attempt = tables.committed_attempt(spark, f"{path}/{name}")
            if attempt is not None:
                out.append((int(name[1:name.index("-")]), name[name.index("-") + 1:], attempt))
    return sorted(out)


def current_version(spark: SparkSession, path: str) -> tuple[int, str, DataFrame] | None:
    versions = _versions(spark, path)
    if not versions:
        return None
    number, label, attempt = versions[-1]
    return number, label, spark.read.parquet(attempt)


def merged_labels(spark: SparkSession, path: str) -> set[str]:
    return {label for _, label, _ in _versions(spark, path)}


def write_version(spark: SparkSession, path: str, number: int, label: str,
                  df: DataFrame) -> DataFrame:
    return tables.stage_table(spark, f"{path}/v{number:05d}-{label}", lambda: df)


# Article feed ----------------------------------------------------------------

def latest_changes(changes: DataFrame) -> DataFrame:
    """Each page's latest change: latest rtime, then logged_at, then change_id."""
    order = F.struct(parse_edit_time("rtime").alias("t"), F.col("logged_at").alias("l"),
                     F.col("change_id").alias("c"), "action", "rpagens", "title", "text")
    return (changes.groupBy("rpageid").agg(F.max(order).alias("_last"))
            .select(F.col("rpageid").alias("id"), "_last.action", "_last.rpagens",
                    "_last.title", "_last.text"))


def apply_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """The geotagged article table after the feed: deletes, edits, creations and moves."""
    last = latest_changes(changes)
    kept = existing.join(last.select("id"), "id", "left_anti")
    changed = last.where((F.col("action") != "delete") & (F.col("rpagens") == "0"))
    updated = (with_coord_position(changed, "text", "pos")
               .where(F.col("pos.status") == STATUS_OK)
               .select("id", "title", F.col("pos.lat").alias("lat"), F.col("pos.lng").alias("lng")))
    return kept.unionByName(updated)


def apply_article_changes(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Upserts the page-change feed into the geotagged article table.

    The first run writes the table from the dump as version 0; every run
    then merges the feed into the current version and publishes the next.
    The merge depends only on each page's latest change, so a repeated run
    publishes an identical table.
    """
    path = (out_dir or work_dir(spark, "geo-articles")) + "/geo_articles"
    current = current_version(spark, path)
    if current is None:
        base = write_version(spark, path, 0, "dump", HistoryFrames(spark, data_dir).geo_articles)
        current = (0, "dump", base)
    number, _, table = current
    merged = apply_changes(table, records.read_article_changes(spark, data_dir))
    return write_version(spark, path, number + 1, "feed", merged)


# Contributor counts ------------------------------------------------------------

def contributor_counts(revisions: DataFrame) -> DataFrame:
    return (revisions.groupBy("rpageid", "contributor")
            .agg(F.count_distinct("rrevid").alias("count")))


def merge_counts(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Adds a batch's counts: existing keys rise, new keys are inserted."""
    both = encoding.union_shards(table, contributor_counts(batch))
    return encoding.interaction_matrix(both, "rpageid", "contributor")


def upsert_page_contributor_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                   cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Count table built from revisions before ``cutoff``, then merged with the rest.

    The later batch holds revisions at or after the cutoff and those without
    a readable time.  Every merged batch is kept as a table, named in the
    version that merged it, and a revision of an earlier batch is left out.
    So no revision counts twice, whatever the cutoffs of later runs, and new
    ones are never missed.
    """
    path = (out_dir or work_dir(spark, "contributor-counts")) + "/counts"
    pruned = HistoryFrames(spark, data_dir).pruned
    moment = datetime.strptime(cutoff, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc)
    older = F.coalesce(F.col("edit_time") < F.lit(moment).cast("timestamp"), F.lit(False))
    for batch in (pruned.where(older), pruned.where(~older)):
        _merge_batch(spark, path, batch.select("rrevid", "rpageid", "contributor"))
    return current_version(spark, path)[2]


def _merge_batch(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Publishes the next version with those revisions of ``batch`` that none has merged."""
    batches = path + "-batches"
    merged = [f"{batches}/{label}" for label in merged_labels(spark, path)]
    if merged:
        batch = batch.join(spark.read.parquet(*merged).select("rrevid"), "rrevid", "left_anti")
    attempt = tables.write_table(batch, batches)
    new = spark.read.parquet(attempt)
    current = current_version(spark, path)
    if current is None:
        write_version(spark, path, 0, attempt.rsplit("/", 1)[1], contributor_counts(new))
    elif not new.isEmpty():
        write_version(spark, path, current[0] + 1, attempt.rsplit("/", 1)[1],
                      merge_counts(current[2], new))
