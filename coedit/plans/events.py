"""JSON member extraction over an event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coedit.functions.scalar import json_member_bigint
from coedit.sources import records


def json_fields(spark: SparkSession, data_dir: str, member: str = "k") -> DataFrame:
    """``event_id`` and the integer member ``member`` of the raw ``props`` JSON."""
    events = records.read_events(spark, data_dir)
    return events.select("event_id", json_member_bigint("props", member).alias(member))
