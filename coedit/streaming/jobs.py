"""Named streaming jobs over the history records of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coedit.plans.frames import HistoryFrames
from coedit.session import work_dir
from coedit.sources.records import table_path
from coedit.streaming.counts import (daily_edit_stream, pair_count_stream, read_changelog,
                                     read_history_stream, run_to_changelog)


def stream_pair_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       source: str | None = None) -> DataFrame:
    """Revision counts per geotagged page and contributor, kept up to date from a stream.

    ``source`` is the folder the record files arrive in (the data folder's
    ``rev_records`` by default); the geotagged ids come from the article dump.
    """
    out = out_dir or work_dir(spark, "stream-pair-counts")
    stream = read_history_stream(spark, source or table_path(data_dir, "rev_records"))
    geo = HistoryFrames(spark, data_dir).geo_articles
    run_to_changelog(pair_count_stream(stream, geo), out, "pair_counts")
    return read_changelog(spark, out, "pair_counts", ["rpageid", "contributor"], "count",
                          "rpageid string, contributor string, count bigint")


def stream_daily_page_edits(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            source: str | None = None) -> DataFrame:
    """Running revisions per page and UTC day, late and repeated records included."""
    out = out_dir or work_dir(spark, "stream-daily-edits")
    stream = read_history_stream(spark, source or table_path(data_dir, "rev_records"))
    run_to_changelog(daily_edit_stream(stream), out, "daily_edits")
    return read_changelog(spark, out, "daily_edits", ["rpageid", "day"], "edits",
                          "rpageid string, day date, edits bigint")
