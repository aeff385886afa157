"""Jobs that decode and parse events."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from auditloom.operators import envelope, extraction
from auditloom.operators.envelope import TEST_ACCOUNT_MARKER
from auditloom.operators.extraction import FIELDS
from auditloom.plans.inputs import load_decoded_logs


def decode_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each event to text with its standard headers, replacing invalid bytes with U+FFFD."""
    logs = load_decoded_logs(spark, data_dir)
    return logs.select(
        "event_id", "host", "timestamp", "syslogtag", "programname", "body"
    )


def validate_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each event for the headers required for parsing and list any that are missing."""
    validated = envelope.validate_headers(load_decoded_logs(spark, data_dir))
    return validated.select("event_id", "valid", "missing_headers")


def infer_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's program name and syslog tag, inferred from the message if missing."""
    inferred = envelope.infer_program(load_decoded_logs(spark, data_dir))
    return inferred.select("event_id", "programname", "syslogtag", "inferred")


def route_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event a parsing route: Windows, SSH command or SSH login."""
    return load_decoded_logs(spark, data_dir).select(
        "event_id", envelope.route().alias("route")
    )


def windows_noise(
    spark: SparkSession, data_dir: str, test_marker: str = TEST_ACCOUNT_MARKER
) -> DataFrame:
    """Flag Windows events that have no source address or come from the test account."""
    flagged = envelope.flag_windows_noise(
        load_decoded_logs(spark, data_dir), test_marker
    )
    return flagged.select("event_id", "no_addr", "test_account")


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's send time, or null if its timestamp header cannot be parsed."""
    return load_decoded_logs(spark, data_dir).select("event_id", "send_timestamp")


def parse_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event's SSH or Windows kind and fields, leaving nulls for unparsed events."""
    return extraction.parse_events(load_decoded_logs(spark, data_dir)).select(
        "event_id", "kind", *FIELDS
    )


def ssh_auth_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract account and source from SSH login, logout, failed-password and invalid-user logs."""
    return _load_events_by_kind(spark, data_dir, extraction.SSH_AUTH_KINDS).drop(
        "workstation"
    )


def dc_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract account, source and workstation from successful domain controller logins."""
    return _load_events_by_kind(spark, data_dir, extraction.DC_LOGIN_KINDS)


def dc_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract account, source and workstation from failed DC logins, excluding the test account."""
    return _load_events_by_kind(spark, data_dir, extraction.DC_FAILURE_KINDS)


def terminal_server_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract terminal server logins, logoffs and failures."""
    return _load_events_by_kind(spark, data_dir, extraction.TERMINAL_SERVER_KINDS)


def dc_machine_logoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract Windows machine account logoffs to distinguish them from user logoffs."""
    logoffs = extraction.extract_machine_logoffs(load_decoded_logs(spark, data_dir))
    return logoffs.select("event_id", "host", "usr")


def windows_logon_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract successful Windows logins with the logon ID that later events reference."""
    logins = extraction.extract_events(
        load_decoded_logs(spark, data_dir), extraction.WINDOWS_LOGIN_KINDS
    )
    return logins.select(
        "event_id", "kind", "usr", extraction.extract_logon_id().alias("logon_id")
    )


def recovered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover logins and commands that the audit skips because of missing program headers."""
    recovered = extraction.recover_events(load_decoded_logs(spark, data_dir))
    return recovered.select("event_id", "syslogtag", "kind", *FIELDS).distinct()


def _load_events_by_kind(
    spark: SparkSession, data_dir: str, kinds: Collection[str]
) -> DataFrame:
    parsed = extraction.extract_events(load_decoded_logs(spark, data_dir), kinds)
    return parsed.select("event_id", "kind", "usr", "ip", "workstation")
