"""Streaming jobs that run until all available events have been processed."""

from pyspark.sql import DataFrame, SparkSession

from auditloom.operators.rules import RuleMatcher
from auditloom.plans.inputs import (
    load_active_catalog,
    load_active_matcher,
    load_rule_revisions,
)
from auditloom.sources.tables import read_table, stream_raw_logs
from auditloom.streaming.alerts import MonitoringAlerts, ProbeWatch, RevisionTags
from auditloom.streaming.feed import AuditFeed, BatchCounts, EventArchive, EventDump
from auditloom.streaming.incidents import (
    AlertIncidents,
    AlertThrottle,
    MissedHeartbeats,
)
from auditloom.streaming.logins import (
    CommandLogins,
    FailureWindows,
    LastLogins,
    OpenSessions,
)
from auditloom.streaming.monitoring import AlertConsole, ProbeLatency
from auditloom.warehouse.audit_tables import AuditTables
from auditloom.workspace import resolve_output_dir


def alert_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the main job: parse or tag each event and emit monitoring alerts as text lines."""
    job = MonitoringAlerts(
        spark, resolve_output_dir(spark, output), load_active_matcher(spark, data_dir)
    )
    return job.drain(stream_raw_logs(spark, data_dir)).drop("revision")


def alert_stream_whole_body(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit alerts for events whose body exactly matches a term in the latest valid rule file."""
    revision, catalog = load_rule_revisions(spark, data_dir).newest()
    matcher = RuleMatcher(catalog, whole_body=True)
    output_dir = resolve_output_dir(spark, output)
    job = MonitoringAlerts(spark, output_dir, matcher, parse=False, revision=revision)
    alerts = job.drain(stream_raw_logs(spark, data_dir))
    return alerts.select("event_id", "revision", "event", "line")


def alert_console_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit the first ten alerts of each 400 ms interval for the on-call operator's console."""
    matcher = load_active_matcher(spark, data_dir)
    job = AlertConsole(spark, resolve_output_dir(spark, output), matcher, quiet=True)
    return job.drain(stream_raw_logs(spark, data_dir))


def audit_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest one stream into the login and command audit tables, writing each event once."""
    output_dir = resolve_output_dir(spark, output)
    job = AuditFeed(
        output_dir, AuditTables(spark, f"{output_dir}/logins", f"{output_dir}/commands")
    )
    return job.drain(stream_raw_logs(spark, data_dir))


def monitoring_probe_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Record probe message arrivals as an end-to-end health check of the feed."""
    job = ProbeWatch(
        spark, resolve_output_dir(spark, output), load_active_catalog(spark, data_dir)
    )
    return job.drain(stream_raw_logs(spark, data_dir))


def probe_latency_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Measure the hourly delivery latency of probe messages, identified by exact body match."""
    catalog = load_active_catalog(spark, data_dir)
    job = ProbeLatency(
        spark, resolve_output_dir(spark, output), catalog, whole_body=True
    )
    return job.drain(stream_raw_logs(spark, data_dir))


def batch_counts_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the events that arrive in each 400 ms interval."""
    return BatchCounts(spark, resolve_output_dir(spark, output)).drain(
        stream_raw_logs(spark, data_dir)
    )


def raw_event_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every event's headers and body as text, for inspecting a feed."""
    return EventDump(spark, resolve_output_dir(spark, output)).drain(
        stream_raw_logs(spark, data_dir)
    )


def stream_event_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive each raw event once, quarantine those missing headers, and report what is stored."""
    return EventArchive(spark, resolve_output_dir(spark, output)).drain(
        stream_raw_logs(spark, data_dir)
    )


def stream_rule_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tag each event using the rule file revision in effect at its arrival time."""
    job = RevisionTags(
        spark, resolve_output_dir(spark, output), load_rule_revisions(spark, data_dir)
    )
    return job.drain(stream_raw_logs(spark, data_dir))


def stream_failure_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on sources with five or more failed logins in a ten-minute sliding window."""
    job = FailureWindows(spark, resolve_output_dir(spark, output))
    return job.drain(stream_raw_logs(spark, data_dir))


def stream_open_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of currently open SSH sessions."""
    return OpenSessions(spark, resolve_output_dir(spark, output)).drain(
        stream_raw_logs(spark, data_dir)
    )


def stream_command_logins(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join each command to its session's SSH logins and report unmatched commands."""
    job = CommandLogins(spark, resolve_output_dir(spark, output))
    return job.drain(stream_raw_logs(spark, data_dir))


def stream_last_login(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of each account's latest login, seeded from the login history."""
    history = read_table(spark, data_dir, "login_history")
    job = LastLogins(spark, resolve_output_dir(spark, output), history)
    return job.drain(stream_raw_logs(spark, data_dir))


def stream_alert_incidents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group alerts by rule and host into incidents that close after ten minutes of inactivity."""
    job = AlertIncidents(
        spark, resolve_output_dir(spark, output), load_active_matcher(spark, data_dir)
    )
    return job.drain(stream_raw_logs(spark, data_dir))


def stream_alert_throttle(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Notify at most once per 15 minutes for each rule and host, counting suppressed alerts."""
    job = AlertThrottle(
        spark, resolve_output_dir(spark, output), load_active_matcher(spark, data_dir)
    )
    return job.drain(stream_raw_logs(spark, data_dir))


def stream_missed_heartbeats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert when no probe message arrives from a host for more than six hours."""
    job = MissedHeartbeats(
        spark, resolve_output_dir(spark, output), load_active_catalog(spark, data_dir)
    )
    return job.drain(stream_raw_logs(spark, data_dir))
