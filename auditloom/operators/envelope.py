"""Decode, validate and route events before their messages are parsed.

Every function works row by row, so it supports both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from auditloom.functions.columns import all_of, evaluate_once
from auditloom.functions.headers import (
    has_header,
    has_header_value,
    get_header,
    format_headers,
    put_headers,
)
from auditloom.functions.text import contains_any, decode_body
from auditloom.functions.times import parse_sender_timestamp

# Header keys that an event must have to be parsed.
REQUIRED_HEADERS = ("host", "timestamp", "syslogtag")

# Header values and message phrases used for routing.
WINDOWS_PROGRAM = "NT"
SSH_PROGRAM = "sshd"
COMMAND_PHRASE = "attempting to execute command"

# Phrases that mark a Windows event as noise: no source address, or the test account.
NO_ADDRESS_PHRASES = ("Source Network Address:-", "Source Network Address: -")
TEST_ACCOUNT_MARKER = "sambatestCS"

# Matches the first word with a colon. Anchoring at word starts avoids quadratic matching time on
# long words.
_PROGRAM_TAG_PATTERN = r"(?<!\S)(\S+):"
_PROCESS_ID_PATTERN = r"\[[0-9]+\]\z"


def decode(raw_events: DataFrame) -> DataFrame:
    """Decode the body to text, extract standard headers into columns and add ``send_timestamp``."""
    header_columns = {
        key: get_header(key) for key in (*REQUIRED_HEADERS, "programname")
    }
    return raw_events.withColumns(
        {
            "body": decode_body(col("body")),
            **header_columns,
            "send_timestamp": parse_sender_timestamp(get_header("timestamp")),
        }
    )


def is_valid() -> Column:
    """Return whether every required header key is present. The values are not validated."""
    return all_of(has_header(key) for key in REQUIRED_HEADERS)


def validate_headers(events: DataFrame) -> DataFrame:
    """Add ``valid`` and the list of ``missing_headers``."""
    missing = array(*(when(~has_header(key), key) for key in REQUIRED_HEADERS))
    return events.withColumns(
        {"valid": is_valid(), "missing_headers": array_compact(missing)}
    )


def infer_program(logs: DataFrame) -> DataFrame:
    """Infer the program and syslog tag from the body when the ``programname`` header is missing.

    Both the columns and the header map are updated, and ``inferred`` flags the affected rows.
    """
    extracted_tag = when(
        ~has_header("programname"), regexp_extract("body", _PROGRAM_TAG_PATTERN, 1)
    )
    tag = col("_tag")
    is_inferred = coalesce(tag != "", lit(False))
    inferred_headers = {
        "programname": regexp_replace(tag, _PROCESS_ID_PATTERN, ""),
        "syslogtag": tag,
    }
    updates = {
        name: when(is_inferred, value).otherwise(col(name))
        for name, value in {
            **inferred_headers,
            "headers": put_headers(**inferred_headers),
        }.items()
    }
    with_tag = evaluate_once(logs, _tag=extracted_tag)
    return with_tag.withColumns({**updates, "inferred": is_inferred}).drop("_tag")


def route() -> Column:
    """Return the event's message format family: ``windows``, ``command``, ``ssh`` or null."""
    ssh_route = when(col("body").contains(COMMAND_PHRASE), "command").otherwise("ssh")
    windows_route = when(has_header_value(WINDOWS_PROGRAM), "windows")
    return windows_route.when(has_header_value(SSH_PROGRAM), ssh_route)


def flag_windows_noise(
    logs: DataFrame, test_marker: str = TEST_ACCOUNT_MARKER
) -> DataFrame:
    """Filter to Windows events and add the ``no_addr`` and ``test_account`` flags."""
    body = col("body")
    return logs.filter(route() == "windows").withColumns(
        {
            "no_addr": contains_any(body, NO_ADDRESS_PHRASES),
            "test_account": contains_any(body, [test_marker]),
        }
    )


def render_event(label: str) -> Column:
    """Render a decoded event as unescaped text with the label, all headers and the full body."""
    return concat_ws(
        "", lit(f"{label}: header:"), format_headers(), lit(" body:"), "body"
    )
