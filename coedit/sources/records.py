"""Readers of the parsed dump records, each with an explicit schema.

The record tables are Parquet, one folder or file per table under a data
folder: ``rev_records``, ``article_records``, ``article_changes`` and
``title_queries``.  Passing the schema keeps reads free of inference and
fails early when a column changes type.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REV_RECORD_SCHEMA = T.StructType([
    T.StructField("rrevid", T.LongType()),
    T.StructField("rparentid", T.LongType()),
    T.StructField("rpageid", T.StringType()),
    T.StructField("rpagens", T.StringType()),
    T.StructField("rtime", T.StringType()),
    T.StructField("runm", T.StringType()),
    T.StructField("ruid", T.StringType()),
    T.StructField("ruip", T.StringType()),
    T.StructField("rminor", T.BooleanType()),
    T.StructField("rcomment", T.StringType()),
    T.StructField("shard", T.IntegerType()),
])

ARTICLE_RECORD_SCHEMA = T.StructType([
    T.StructField("rpageid", T.StringType()),
    T.StructField("rpagens", T.StringType()),
    T.StructField("rtime", T.StringType()),
    T.StructField("runm", T.StringType()),
    T.StructField("ruid", T.StringType()),
    T.StructField("ruip", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("dump_file", T.StringType()),
])

ARTICLE_CHANGE_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("rpageid", T.StringType()),
    T.StructField("rpagens", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("rtime", T.StringType()),
    T.StructField("runm", T.StringType()),
    T.StructField("ruid", T.StringType()),
    T.StructField("ruip", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
])

TITLE_QUERY_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("session", T.StringType()),
    T.StructField("typed", T.StringType()),
    T.StructField("asked_at", T.TimestampType()),
])

LINEITEM_COLUMNS = T.StructType([
    T.StructField("l_orderkey", T.LongType()),
    T.StructField("l_partkey", T.LongType()),
])

ORDER_COLUMNS = T.StructType([
    T.StructField("o_orderkey", T.LongType()),
    T.StructField("o_custkey", T.LongType()),
])

EVENT_COLUMNS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("props", T.StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    """Path of a named table in a data folder (``name.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_rev_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rev_records", REV_RECORD_SCHEMA)


def read_article_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "article_records", ARTICLE_RECORD_SCHEMA)


def read_article_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "article_changes", ARTICLE_CHANGE_SCHEMA)


def read_title_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "title_queries", TITLE_QUERY_SCHEMA)


def read_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lineitem", LINEITEM_COLUMNS)


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "orders", ORDER_COLUMNS)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "events", EVENT_COLUMNS)
