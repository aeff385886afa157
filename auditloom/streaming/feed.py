"""Streaming jobs that display, count and store the event feed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length
from pyspark.sql.streaming import DataStreamWriter

from auditloom import schemas
from auditloom.analytics.feed_health import BATCH_INTERVAL, batch_start
from auditloom.functions.headers import get_header
from auditloom.functions.times import parse_sender_timestamp
from auditloom.operators import audit, envelope
from auditloom.session import run_concurrently
from auditloom.sinks.batches import MicroBatchSink
from auditloom.sinks.daily import EventTable
from auditloom.sinks.database import Database
from auditloom.streaming.job import ALERT_INTERVAL, StreamJob
from auditloom.warehouse.audit_tables import (
    COMBINED_COLUMNS,
    AuditDatabase,
    AuditTables,
)
from auditloom.workspace import new_scratch_dir


def format_event_lines(events: DataFrame) -> DataFrame:
    """Format each raw event as a text ``line``, alongside its ``event_id``."""
    return envelope.decode(events).select(
        "event_id", envelope.render_event("Event").alias("line")
    )


def build_console_writer(df: DataFrame, num_rows: int = 10) -> DataStreamWriter:
    """Build a writer that prints the first ``num_rows`` rows of each micro-batch.

    It uses a new checkpoint, so the stream always starts from the beginning.
    """
    checkpoint_dir = new_scratch_dir(df.sparkSession, "preview")
    writer = df.writeStream.format("console")
    return writer.options(
        numRows=num_rows, truncate=False, checkpointLocation=checkpoint_dir
    )


class EventDump(StreamJob):
    """Formats events as text and writes them to ``lines``."""

    interval = ALERT_INTERVAL

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self._lines = MicroBatchSink(
            spark, f"{folder}/lines", "event_id bigint, line string"
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return format_event_lines(events)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._lines.write(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._lines.read()


class BatchCounts(StreamJob):
    """Counts events per tumbling window of arrival time.

    Counts are additive, so each micro-batch appends its partial counts to ``counts``. This needs
    no streaming state, and late events are always counted.
    """

    interval = ALERT_INTERVAL

    def __init__(
        self, spark: SparkSession, folder: str, window_size: int = BATCH_INTERVAL
    ):
        super().__init__(folder)
        schema = "batch_start timestamp, count bigint"
        self._counts = MicroBatchSink(spark, f"{folder}/counts", schema)
        self._width = window_size

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.select(batch_start(self._width))

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.write(batch_df.groupBy("batch_start").count(), batch_id)

    def read(self) -> DataFrame:
        return (
            self._counts.read()
            .groupBy("batch_start")
            .agg(F.sum("count").alias("n_events"))
        )


class AuditFeed(StreamJob):
    """Ingests deduplicated events into both audit tables."""

    def __init__(self, folder: str, tables: AuditTables | AuditDatabase):
        super().__init__(folder)
        self._tables = tables

    def prepare(self, events: DataFrame) -> DataFrame:
        return audit.build_audit_rows(envelope.decode(events)).select(*COMBINED_COLUMNS)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._tables.add(batch_df)

    def read(self) -> DataFrame:
        return self._tables.read()


class DatabaseFeed(AuditFeed):
    """Ingests deduplicated events into both audit tables of a relational database."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        database: Database,
        column_types: Mapping[str, Mapping[str, str]] | None = None,
    ):
        super().__init__(folder, AuditDatabase(spark, database, column_types))


class EventArchive(StreamJob):
    """Stores each raw event once: in ``archive`` if it is valid, otherwise in ``quarantine``.

    Events are partitioned by send date, or by arrival date if the timestamp cannot be parsed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        event_time = coalesce(
            parse_sender_timestamp(get_header("timestamp")), "received_at"
        )
        quarantine_schema = f"{schemas.RAW_EVENTS}, missing_headers array<string>"
        self.archive = EventTable(
            spark, f"{folder}/archive", schemas.RAW_EVENTS, event_time
        )
        self.quarantine = EventTable(
            spark, f"{folder}/quarantine", quarantine_schema, event_time
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return envelope.validate_headers(events)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.archive.add(batch_df.filter("valid")),
            lambda: self.quarantine.add(batch_df.filter("NOT valid")),
        )

    def read(self) -> DataFrame:
        """Summarize the stored events by area (archive or quarantine) and day."""
        archived_df = self.archive.read().withColumn("area", lit("archive"))
        quarantined_df = self.quarantine.read().withColumn("area", lit("quarantine"))
        return (
            archived_df.unionByName(quarantined_df.drop("missing_headers"))
            .groupBy("area", "day")
            .agg(
                count("*").alias("n_events"),
                coalesce(F.sum(octet_length("body")), lit(0)).alias("body_bytes"),
                F.min("event_id").alias("min_event_id"),
                F.max("event_id").alias("max_event_id"),
            )
        )
