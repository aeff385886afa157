"""Ingest spooled JSON Lines files into an event table or directly into the audit tables."""

from pyspark.sql import DataFrame, SparkSession

from auditloom.operators import audit, envelope
from auditloom.sinks.batches import MicroBatchSink
from auditloom.sinks.versioned import publish
from auditloom.sources import spool
from auditloom.streaming.job import StreamJob
from auditloom.warehouse.audit_tables import AuditTables
from auditloom.workspace import materialize


def ingest_spool(
    spark: SparkSession, spool_folder: str, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Publish valid spool lines to ``events`` and invalid ones to ``quarantine``; return both."""
    parsed_lines = materialize(spool.parse_lines(spool.read_lines(spark, spool_folder)))
    events = parsed_lines.filter("ok").select("event_id", "headers", "body")
    invalid_lines = parsed_lines.filter("NOT ok").select("line", "split.file_path")
    return publish(events, f"{folder}/events"), publish(
        invalid_lines, f"{folder}/quarantine"
    )


class SpoolBackfill(StreamJob):
    """Backfills the audit tables from :func:`auditloom.sources.spool.stream_lines`.

    The checkpoint tracks processed files, so each run reads only new ones. Lines are deduplicated
    by event id, keeping the first that produces an audit row.
    """

    def __init__(self, spark: SparkSession, folder: str, tables: AuditTables):
        super().__init__(folder)
        quarantine_schema = "line string, file_path string"
        self.quarantine = MicroBatchSink(
            spark, f"{folder}/quarantine", quarantine_schema
        )
        self._tables = tables

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_lines = materialize(spool.parse_lines(spool.with_line_order(batch_df)))
        self.quarantine.write(
            parsed_lines.filter("NOT ok").select("line", "split.file_path"), batch_id
        )
        audit_rows = audit.build_audit_rows(envelope.decode(parsed_lines.filter("ok")))
        self._tables.add_earliest(audit_rows, "line_order")

    def read(self) -> DataFrame:
        return self._tables.read()
