"""Classify SSH and Windows messages and extract their fields, in one pass without a shuffle.

:data:`MESSAGE_FORMATS` defines the known formats, and :func:`parse_events` turns them into column
expressions. Cheap substring checks select one format per event, so only that format's regexes run.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif, regexp_extract, when

from auditloom.functions.columns import all_of, built_once, evaluate_once, case_when
from auditloom.functions.text import contains_any
from auditloom.operators import envelope
from auditloom.operators.envelope import NO_ADDRESS_PHRASES, TEST_ACCOUNT_MARKER

FIELDS = ("usr", "ip", "workstation", "command")

# Field patterns of SSH, domain-controller (DC) and terminal-server (TS) messages. Windows values
# follow their label directly: skipping spaces would let a blank value capture the next label.
SSH_ACCEPTED = r"Accepted \S+ for (\S+)(?: from (\S+))?"
SSH_CLOSED = r"session closed for user (\S+)"
SSH_INVALID = r"Failed \S+ for invalid user (\S*)(?: from (\S+))?"
SSH_FAILED = r"Failed \S+ for (\S+)(?: from (\S+))?"
SSH_COMMAND = r"User (\S+) attempting to execute command (.*) on command line\z"
DC_LOGIN_USER = r"New Logon.*?Account Name:([A-Za-z0-9][^\s$]+)"
DC_FAILED_USER = r"Account For Which Logon Failed:.*?Account Name:(\S+)"
DC_ADDRESS = r"Source Network Address:[^\s\d]?(\d+(?:\.\d+){3})"
DC_WORKSTATION = r"Network Information: Workstation Name:(\S+)"
DC_LOGON_ID = r"New Logon:.*?Logon ID:(0x[0-9A-Fa-f]+)"
DC_MACHINE_LOGOFF = r"User Logoff:\s*User Name:([-.A-Za-z0-9]+)\$"
TS_LOGIN_USER = r"Successful\s++\S*\s*Logon:\s*User Name:(\S+)"
TS_USER = r"User Name:([^\s$]+)"
TS_ADDRESS = r"Source Network Address:(\S+)"
TS_WORKSTATION = r"Workstation Name:(\S+)"
TS_LOGON_ID = r"Logon ID:\(0x0,([^)]+)\)"

# Phrases that distinguish the domain-controller message formats.
DC_LOGGED_ON = "An account was successfully logged on"
DC_FAILED = "An account failed to log on"
DC_BLANK_WORKSTATION = "Network Information: Workstation Name: "


@dataclass(frozen=True)
class Capture:
    """A capture group of a regex's first match. Events missing a required capture are unparsed."""

    pattern: str
    group: int = 1
    required: bool = True


@dataclass(frozen=True)
class MessageFormat:
    """The route, match conditions and field captures for one kind of message.

    The body must contain one of ``phrases``, if any are given, and the ``qualifier``, if set.
    """

    kind: str
    route: str
    phrases: tuple[str, ...]
    captures: Mapping[str, Capture]
    qualifier: str | None = None
    needs_address: bool = False
    skips_test_account: bool = False


def _build_ssh_captures(pattern: str, needs_user: bool = True) -> dict[str, Capture]:
    return {
        "usr": Capture(pattern, 1, needs_user),
        "ip": Capture(pattern, 2, required=False),
    }


def _build_captures(**patterns: str) -> dict[str, Capture]:
    return {field: Capture(pattern) for field, pattern in patterns.items()}


# The first matching format is used, with no fallback to later formats if a field is missing.
MESSAGE_FORMATS = (
    MessageFormat("ssh_login", "ssh", ("Accepted",), _build_ssh_captures(SSH_ACCEPTED)),
    MessageFormat(
        "ssh_logout", "ssh", ("session closed",), _build_captures(usr=SSH_CLOSED)
    ),
    MessageFormat(
        "ssh_invalid_user",
        "ssh",
        ("Failed password",),
        _build_ssh_captures(SSH_INVALID, needs_user=False),
        qualifier="invalid user",
    ),
    MessageFormat(
        "ssh_failure", "ssh", ("Failed password",), _build_ssh_captures(SSH_FAILED)
    ),
    MessageFormat(
        "ssh_command",
        "command",
        (),
        {"usr": Capture(SSH_COMMAND), "command": Capture(SSH_COMMAND, 2)},
    ),
    MessageFormat(
        "dc_login",
        "windows",
        (DC_LOGGED_ON,),
        _build_captures(usr=DC_LOGIN_USER, ip=DC_ADDRESS),
        qualifier=DC_BLANK_WORKSTATION,
        needs_address=True,
    ),
    MessageFormat(
        "dc_ws_login",
        "windows",
        (DC_LOGGED_ON,),
        _build_captures(usr=DC_LOGIN_USER, ip=DC_ADDRESS, workstation=DC_WORKSTATION),
        needs_address=True,
    ),
    MessageFormat(
        "dc_failure",
        "windows",
        (DC_FAILED,),
        _build_captures(usr=DC_FAILED_USER, ip=DC_ADDRESS),
        qualifier=DC_BLANK_WORKSTATION,
        needs_address=True,
        skips_test_account=True,
    ),
    MessageFormat(
        "dc_ws_failure",
        "windows",
        (DC_FAILED,),
        _build_captures(usr=DC_FAILED_USER, ip=DC_ADDRESS, workstation=DC_WORKSTATION),
        needs_address=True,
        skips_test_account=True,
    ),
    MessageFormat(
        "ts_login",
        "windows",
        ("Successful Logon", "Successful Network Logon"),
        _build_captures(usr=TS_LOGIN_USER, ip=TS_ADDRESS, workstation=TS_WORKSTATION),
        needs_address=True,
    ),
    MessageFormat(
        "ts_logoff", "windows", ("User Logoff",), _build_captures(usr=TS_USER)
    ),
    MessageFormat(
        "ts_failure", "windows", ("Logon Failure",), _build_captures(usr=TS_USER)
    ),
)

KINDS = tuple(fmt.kind for fmt in MESSAGE_FORMATS)
SSH_AUTH_KINDS = tuple(fmt.kind for fmt in MESSAGE_FORMATS if fmt.route == "ssh")
WINDOWS_KINDS = tuple(fmt.kind for fmt in MESSAGE_FORMATS if fmt.route == "windows")
DC_LOGIN_KINDS = ("dc_login", "dc_ws_login")
DC_FAILURE_KINDS = ("dc_failure", "dc_ws_failure")
TERMINAL_SERVER_KINDS = ("ts_login", "ts_logoff", "ts_failure")
WINDOWS_LOGIN_KINDS = (*DC_LOGIN_KINDS, "ts_login")


def parse_events(logs: DataFrame, test_marker: str = TEST_ACCOUNT_MARKER) -> DataFrame:
    """Add ``kind`` and the :data:`FIELDS` to decoded events; all are null for unparsed events."""
    return _extract_fields(_detect_format(logs, test_marker), KINDS)


def extract_events(
    logs: DataFrame,
    kinds: Collection[str] = KINDS,
    test_marker: str = TEST_ACCOUNT_MARKER,
) -> DataFrame:
    """Return the :func:`parse_events` rows of the given kinds. No regex runs on other events."""
    if not kinds or not set(kinds) <= set(KINDS):
        raise ValueError(f"Expected some of {KINDS}, got {kinds}")
    candidates = _detect_format(logs, test_marker).filter(col("_layout").isin(*kinds))
    return _extract_fields(candidates, tuple(kinds)).filter(col("kind").isNotNull())


def filter_unparsed(logs: DataFrame) -> DataFrame:
    """Return the decoded events that :func:`parse_events` cannot parse."""
    return parse_events(logs).filter(col("kind").isNull()).drop("kind", *FIELDS)


def extract_logon_id() -> Column:
    """Extract the id that links a parsed Windows login to its logoff, or null if there is none."""
    kind = col("kind")
    logon_id = case_when(
        [
            (kind.isin(*DC_LOGIN_KINDS), regexp_extract("body", DC_LOGON_ID, 1)),
            (
                kind.isin("ts_login", "ts_logoff"),
                regexp_extract("body", TS_LOGON_ID, 1),
            ),
        ]
    )
    return nullif(logon_id, lit(""))


def extract_machine_logoffs(logs: DataFrame) -> DataFrame:
    """Return machine account logoffs, with the name in ``usr`` stripped of its trailing ``$``."""
    machine_name = regexp_extract("body", DC_MACHINE_LOGOFF, 1)
    return (
        extract_events(logs, ["ts_logoff"])
        .withColumn("usr", machine_name)
        .filter(col("usr") != "")
    )


def recover_events(logs: DataFrame) -> DataFrame:
    """Return events that parse only after their program and tag are inferred from the message."""
    missing_program = filter_unparsed(logs.filter(col("programname").isNull()))
    return extract_events(envelope.infer_program(missing_program).filter("inferred"))


def _detect_format(logs: DataFrame, test_marker: str) -> DataFrame:
    routed = logs.withColumn("_route", when(envelope.is_valid(), envelope.route()))
    return evaluate_once(routed, _layout=_select_format(test_marker)).drop("_route")


def _extract_fields(events: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    captures, kind, fields = _build_field_expressions(kinds)
    with_captures = evaluate_once(events, **captures)
    return evaluate_once(with_captures, kind=kind).withColumns(fields).drop("_layout")


@built_once
def _select_format(test_marker: str) -> Column:
    cases_by_route: dict[str, list[tuple[Column, str]]] = {}
    for fmt in MESSAGE_FORMATS:
        cases_by_route.setdefault(fmt.route, []).append(
            (_matches_format(fmt, test_marker), fmt.kind)
        )
    return case_when(
        (col("_route") == route, case_when(cases))
        for route, cases in cases_by_route.items()
    )


def _matches_format(fmt: MessageFormat, test_marker: str) -> Column:
    body = col("body")
    conditions = [contains_any(body, fmt.phrases)] if fmt.phrases else []
    if fmt.qualifier:
        conditions.append(body.contains(fmt.qualifier))
    if fmt.needs_address:
        conditions.append(~contains_any(body, NO_ADDRESS_PHRASES))
    if fmt.skips_test_account:
        conditions.append(~body.contains(test_marker))
    return all_of(conditions)


@built_once
def _build_field_expressions(
    kinds: tuple[str, ...],
) -> tuple[dict[str, Column], Column, dict[str, Column]]:
    """Build expressions for the raw captures, the validated kind and the final field values."""
    format_cases = [
        (col("_layout") == fmt.kind, fmt)
        for fmt in MESSAGE_FORMATS
        if fmt.kind in kinds
    ]
    captures = {}
    for field in FIELDS:
        cases = [
            (is_selected, regexp_extract("body", capture.pattern, capture.group))
            for is_selected, fmt in format_cases
            if (capture := fmt.captures.get(field))
        ]
        captures[field] = case_when(cases) if cases else lit(None).cast("string")
    is_complete = case_when(
        (is_selected, _has_required_captures(fmt)) for is_selected, fmt in format_cases
    )
    is_parsed = col("kind").isNotNull()
    fields = {
        field: when(is_parsed & (col(field) != ""), col(field)) for field in FIELDS
    }
    return captures, when(is_complete, col("_layout")), fields


def _has_required_captures(fmt: MessageFormat) -> Column:
    """Check that required fields are non-empty and patterns with only optional fields match."""
    required_patterns = {
        field: capture.pattern
        for field, capture in fmt.captures.items()
        if capture.required
    }
    unchecked_patterns = {capture.pattern for capture in fmt.captures.values()} - set(
        required_patterns.values()
    )
    non_empty_checks = [col(field) != "" for field in required_patterns]
    return all_of(
        non_empty_checks
        + [col("body").rlike(pattern) for pattern in sorted(unchecked_patterns)]
    )
