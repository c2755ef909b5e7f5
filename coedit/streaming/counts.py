"""Running counts over the history read as a stream of record files.

Records may arrive in any split into micro-batches, late, and more than
once.  Each query deduplicates on the revision id across the whole stream
(state kept in the checkpoint), counts per key with a stateful aggregation
in update mode, and appends every batch's changed counts to a changelog
table.  The current result is the latest count per key in the changelog.

A micro-batch may be replayed after a failure; its changelog rows are
written to a committed attempt folder per batch id, and readers take the
first committed attempt of each batch, so replays never double a count.
Stopping and restarting with the same folder resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coedit.functions.scalar import contributor_key, parse_edit_time
from coedit.sources import tables
from coedit.sources.records import REV_RECORD_SCHEMA


# Bytes of new files that one micro-batch reads, at least one file.
BATCH_BYTES = 1 << 30


def read_history_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """History record files under ``path`` as a stream, in batches of ``BATCH_BYTES``.

    Every batch updates all partitions of the state, so many small batches take
    far longer than a few large ones.  ``files_per_batch`` sets a number of files
    instead.

    ``path`` is the folder new files arrive in; a single file is watched
    through its folder with a filter on its name.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.schema(REV_RECORD_SCHEMA).option(*limit)
    if tables.path_is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def utc_day(ts):
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def pair_count_stream(stream: DataFrame, geo_ids: DataFrame) -> DataFrame:
    """Distinct revisions per (geotagged page, contributor key), as a streaming aggregate."""
    keys = geo_ids.select(F.col("id").alias("rpageid")).distinct()
    # Other pages' revisions are dropped first, so the state holds none of them.
    revisions = (stream.join(keys, "rpageid", "left_semi").dropDuplicates(["rrevid"])
                 .select("rpageid", contributor_key("runm", "ruid", "ruip").alias("contributor")))
    return (revisions.groupBy("rpageid", "contributor").agg(F.count(F.lit(1)).alias("count")))


def daily_edit_stream(stream: DataFrame) -> DataFrame:
    """Distinct revisions per (page, UTC day of edit time), as a streaming aggregate."""
    revisions = (stream.dropDuplicates(["rrevid"])
                 .select("rpageid", utc_day(parse_edit_time("rtime")).alias("day")))
    return revisions.groupBy("rpageid", "day").agg(F.count(F.lit(1)).alias("edits"))


def run_to_changelog(counts: DataFrame, out_dir: str, name: str) -> None:
    """Runs a streaming aggregate over all available input into a changelog table."""
    changelog = f"{out_dir}/{name}_changes"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        path = f"{changelog}/batch={batch_id:012d}"
        if tables.committed_attempt(batch.sparkSession, path) is None:
            tables.write_table(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), path)

    query = (counts.writeStream.outputMode("update")
             .option("checkpointLocation", f"{out_dir}/{name}_checkpoint")
             .foreachBatch(write_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_changelog(spark: SparkSession, out_dir: str, name: str, keys: list[str],
                   value: str, schema: str) -> DataFrame:
    """Latest value per key across all committed batches of a changelog."""
    changelog = f"{out_dir}/{name}_changes"
    attempts = [a for a in (tables.committed_attempt(spark, f"{changelog}/{b}")
                            for b in tables.list_dirs(spark, changelog)) if a]
    if not attempts:
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(*attempts)
    return (log.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))
            .select(*keys, value))
