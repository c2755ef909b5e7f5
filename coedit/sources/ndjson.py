"""JSON-lines shards: gzip-compressed, one object per line, nulls written out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_ndjson(df: DataFrame, path: str, shards: int | None = None) -> None:
    """Writes ``df`` as gzip JSON-lines shards, every field present.

    Times are written with microseconds and an explicit offset so a reader
    gets back the same instant in any time zone.
    """
    out = df.repartition(shards) if shards else df
    (out.write.mode("overwrite")
     .option("compression", "gzip")
     .option("ignoreNullFields", "false")
     .option("timestampFormat", TIMESTAMP_FORMAT)
     .json(path))


def read_ndjson(spark: SparkSession, path: str, schema: T.StructType | None = None,
                glob: str = "*.json*") -> DataFrame:
    """Reads every shard of a folder matching ``glob``; infers a schema if none is given."""
    reader = spark.read.option("timestampFormat", TIMESTAMP_FORMAT).option("pathGlobFilter", glob)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
