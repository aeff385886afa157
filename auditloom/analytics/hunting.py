"""Threat hunting over stored events: indicator matching, log injection and alert context."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    instr,
    lit,
    lower,
    regexp_extract_all,
    substr,
    trim,
    try_element_at,
    unix_micros,
)

from auditloom.functions.addresses import extract_ipv4_addresses
from auditloom.functions.text import ascii_lower, contains_any
from auditloom.functions.times import MINUTE
from auditloom.operators import audit, envelope, extraction, processing
from auditloom.operators.rules import RuleMatcher
from auditloom.primitives.joins import lookup_join
from auditloom.primitives.ranges import summarize_ranges, sum_over_ranges
from auditloom.primitives.substrings import is_whole_name, substring_join
from auditloom.workspace import materialize

# The text preceding an attacker-controlled username, and the phrases that username could spoof.
_UNKNOWN_USER_PHRASE = "Failed password for invalid user"
_SPOOFED_PHRASES = ("Accepted", "session closed", envelope.COMMAND_PHRASE)
_SSH_PEER = r"from (\S+) port [0-9]+"

_EARLIEST, _LATEST = -(1 << 63), (1 << 63) - 1


def find_watchlist_matches(logs: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return distinct pairs of an event and an indicator ``term`` found literally in its body."""
    matches = substring_join(logs.select("event_id", "body"), indicators)
    return matches.select("event_id", "term").distinct()


def sweep_indicators(logs: DataFrame, indicators: DataFrame) -> DataFrame:
    """Count events and hosts matching each indicator as a whole name during its validity period.

    Matching is case-insensitive. A domain also matches its subdomains, but not other longer names.
    """
    join_keys = ["term", "valid_from", "valid_to"]
    normalized_indicators = indicators.withColumns(
        {
            "term": ascii_lower(trim("term")),
            "valid_from": coalesce(unix_micros("valid_from"), lit(_EARLIEST)),
            "valid_to": coalesce(unix_micros("valid_until") - 1, lit(_LATEST)),
        }
    ).filter("term != ''")
    events = logs.select(
        "event_id", "host", unix_micros("received_at").alias("at"), "body"
    )
    matches = (
        substring_join(events, normalized_indicators, lower_texts=True)
        .filter(is_whole_name())
        .select("term", "event_id", lower("host").alias("host"), "at")
        .distinct()
    )
    match_stats = summarize_ranges(
        normalized_indicators,
        matches,
        "term",
        between=("valid_from", "valid_to"),
        at="at",
        of="host",
    )
    return lookup_join(
        normalized_indicators, match_stats, join_keys, "inner"
    ).selectExpr(
        "indicator_id",
        "rule_field",
        "n_points AS n_events",
        "n_distinct AS n_hosts",
        "first_at AS first_seen",
        "last_at AS last_seen",
    )


def detect_ssh_log_injection(logs: DataFrame) -> DataFrame:
    """Find failed SSH logins whose username spoofs another message, and report how they parsed."""
    body = col("body")
    after_phrase = substr(
        body, instr(body, _UNKNOWN_USER_PHRASE) + len(_UNKNOWN_USER_PHRASE)
    )
    suspicious_events = logs.filter(
        body.contains(_UNKNOWN_USER_PHRASE)
        & contains_any(after_phrase, _SPOOFED_PHRASES)
        & envelope.is_valid()
        & envelope.route().isin("ssh", "command")
    )
    # sshd writes the real peer address after the username, so use the last match.
    peer_ip = try_element_at(regexp_extract_all(body, lit(_SSH_PEER), 1), lit(-1))
    parsed = extraction.parse_events(suspicious_events).withColumn("source_ip", peer_ip)
    return parsed.selectExpr(
        "event_id", "host", "kind AS read_as", "usr AS claimed_user", "source_ip"
    ).distinct()


def get_alert_context(
    logs: DataFrame, matcher: RuleMatcher, max_offset: int = 5 * MINUTE
) -> DataFrame:
    """Count the other events on each alert's host that arrived within ``max_offset`` of it."""
    kind = col("kind")
    flags = {
        "n_events": lit(True),
        "n_alerts": col("rule_name").isNotNull(),
        "n_failures": kind.isin(*audit.FAILURE_KINDS),
        "n_commands": kind == audit.COMMAND_KIND,
    }
    classified = processing.classify_events(logs, matcher).selectExpr(
        "event_id", "event AS rule_name", "lower(host) AS host", "kind", "received_at"
    )
    events = materialize(classified.distinct())
    received_us = unix_micros("received_at")
    context_counts = sum_over_ranges(
        events.dropna(subset="rule_name").drop("kind"),
        events.dropna(subset="host"),
        ["host"],
        between=(received_us - max_offset, received_us + max_offset),
        at=received_us,
        sums=flags,
    )
    self_count = col("host").isNotNull().cast("bigint")
    adjusted_counts = {
        name: col(name) - self_count for name in ("n_events", "n_alerts")
    }
    return context_counts.withColumns(adjusted_counts).select(
        "event_id", "rule_name", "host", *flags
    )


def find_frequent_addresses(
    logs: DataFrame, min_share: float = 0.002, epsilon: float = 0.0001
) -> DataFrame:
    """Return IP addresses with at least ``min_share`` of all address mentions in message bodies.

    Each task keeps a Misra-Gries summary, so at most ``1 / epsilon`` counters per task are shuffled
    regardless of cardinality. Counts are underestimated by at most ``epsilon`` times the number of
    mentions, and addresses within that margin of the threshold may also be reported.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _find_heavy_hitters(batches, capacity=int(1 / epsilon))

    mentions = logs.select(explode(extract_ipv4_addresses("body")).alias("address"))
    summaries = mentions.mapInArrow(summarize_partition, "address string, n bigint")
    counts = materialize(
        summaries.groupBy("address").agg(F.sum("n").alias("n_mentions"))
    )
    total = counts.select(F.sum("n_mentions")).scalar()
    return counts.dropna().filter(col("n_mentions") >= (min_share - epsilon) * total)


def _find_heavy_hitters(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Yield at most ``capacity`` counters, plus a null-address row holding the total decrement."""
    schema = pa.schema({"address": pa.string(), "n": pa.int64()})
    summary, total = schema.empty_table(), 0
    for batch in batches:
        total += len(batch)
        batch_counts = pa.table(pc.value_counts(batch["address"]).flatten(), schema)
        grouped = pa.concat_tables([summary, batch_counts]).group_by(
            "address", use_threads=False
        )
        summary = grouped.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
        if len(summary) > capacity:
            summary = summary.sort_by([("n", "descending")])
            decremented = pc.subtract(summary["n"], summary["n"][capacity])
            summary = pa.table([summary["address"], decremented], schema).filter(
                pc.field("n") > 0
            )
    yield from summary.to_batches()
    yield pa.record_batch(
        [[None], [total - (pc.sum(summary["n"]).as_py() or 0)]], schema
    )
