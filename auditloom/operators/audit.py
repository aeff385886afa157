"""Build rows for the login and command audit tables."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower, when

from auditloom.functions.columns import case_when
from auditloom.operators import extraction

# The message types of the login table.
SESSION_START = "session start"
SESSION_END = "session end"
FAILED_LOGIN = "failed login"

START_KINDS = ("ssh_login", *extraction.WINDOWS_LOGIN_KINDS)
END_KINDS = ("ssh_logout", "ts_logoff")
FAILURE_KINDS = (
    "ssh_invalid_user",
    "ssh_failure",
    *extraction.DC_FAILURE_KINDS,
    "ts_failure",
)
LOGIN_KINDS = (*START_KINDS, *END_KINDS, *FAILURE_KINDS)
COMMAND_KIND = "ssh_command"
MESSAGE_TYPES = {
    SESSION_START: START_KINDS,
    SESSION_END: END_KINDS,
    FAILED_LOGIN: FAILURE_KINDS,
}

LOGIN_COLUMNS = (
    "event_id",
    "message_type",
    "host",
    "send_timestamp",
    "syslogtag",
    "local_user",
    "remote_ip",
    "existing_user",
)
COMMAND_COLUMNS = (
    "event_id",
    "command",
    "host",
    "send_timestamp",
    "local_user",
    "syslogtag",
)

# Key columns shared by all audit rows of one SSH session.
SESSION_KEY = ("host", "local_user", "syslogtag")


def build_audit_rows(
    logs: DataFrame, kinds: Collection[str] = extraction.KINDS
) -> DataFrame:
    """Convert decoded events to audit rows, with the target table in ``audit_table``.

    Windows host and user names are lower-cased because they are case-insensitive. Redelivered
    events are not deduplicated here, and the other input columns are preserved.
    """
    kind = col("kind")
    is_login = kind != COMMAND_KIND

    def normalize_case(column: str) -> Column:
        return when(kind.isin(*extraction.WINDOWS_KINDS), lower(column)).otherwise(
            col(column)
        )

    return extraction.extract_events(logs, kinds).withColumns(
        {
            "audit_table": when(is_login, "login").otherwise("command"),
            "message_type": case_when(
                (kind.isin(*type_kinds), message_type)
                for message_type, type_kinds in MESSAGE_TYPES.items()
            ),
            "host": normalize_case("host"),
            "local_user": normalize_case("usr"),
            "remote_ip": col("ip"),
            "existing_user": when(kind == "ssh_invalid_user", "N").when(is_login, "Y"),
        }
    )


def build_login_rows(
    logs: DataFrame, kinds: Collection[str] = LOGIN_KINDS
) -> DataFrame:
    """Return session starts, session ends and failed logins in the login table schema."""
    return build_audit_rows(logs, kinds).select(*LOGIN_COLUMNS)


def build_command_rows(logs: DataFrame) -> DataFrame:
    """Return SSH commands in the command table schema."""
    return build_audit_rows(logs, [COMMAND_KIND]).select(*COMMAND_COLUMNS)


def is_start() -> Column:
    """Whether a login row is a session start."""
    return col("message_type") == SESSION_START


def is_end() -> Column:
    """Return whether a login row is a session end."""
    return col("message_type") == SESSION_END


def is_failure() -> Column:
    """Return whether a login row is a failed login."""
    return col("message_type") == FAILED_LOGIN
