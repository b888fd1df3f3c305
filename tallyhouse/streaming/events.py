"""Daily counts of web events, kept current from the event stream.

Events arrive up to two weeks late and some are delivered twice. The stream keeps each event once, by id,
so a late event counts on its own day and a repeated delivery changes nothing. Distinct sessions and users
cannot be added up from batch to batch; they are counted from the kept events when asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import web
from tallyhouse.sources.exports import schema_of
from tallyhouse.streaming.state import LatestRows

# What the counts need of an event.
EVENT_SCHEMA = schema_of("id BIGINT, created_at TIMESTAMP_NTZ, event_type STRING, session_id STRING, user_id BIGINT")


class StreamedEvents:
    """Distinct web events as a stream has left them; state lies in ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.latest = LatestRows(spark, location, EVENT_SCHEMA, "id", "created_at", ["event_type", "session_id", "user_id"])

    def follow(self, folder: str, files_per_batch: int = 1) -> None:
        """Take in all events that have arrived in the Parquet files of ``folder``."""
        files = self.spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
        self.latest.start(files.parquet(folder)).awaitTermination()

    def daily_counts(self) -> DataFrame:
        """Per day and event type: distinct events, sessions and signed-in users."""
        return web.daily_event_counts(self.latest.rows())
