"""Attribution of IP addresses in alerts to user accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from auditloom.analytics.accounts import get_valid_session_starts
from auditloom.functions.addresses import extract_ipv4_addresses
from auditloom.functions.times import DAY
from auditloom.operators import audit, extraction
from auditloom.operators.rules import RuleMatcher
from auditloom.primitives.joins import selective_join
from auditloom.primitives.ordered import ordered_scan
from auditloom.primitives.ranges import summarize_ranges
from auditloom.workspace import materialize


def attribute_addresses(
    logs: DataFrame, matcher: RuleMatcher, history: DataFrame, lookback: int = DAY
) -> DataFrame:
    """Attribute each IP address in an alert's body to the account that last logged in from it.

    Logins up to ``lookback`` before the alert arrived are considered. ``workstation`` is their
    latest non-null value, and ``n_users`` shows whether several accounts share the address.
    """
    alerts = matcher.tag(extraction.filter_unparsed(logs), "rule_name").dropna(
        subset="rule_name"
    )
    address = explode(array_distinct(extract_ipv4_addresses("body"))).alias("address")
    received_us = unix_micros("received_at").alias("at")
    mentions = materialize(
        alerts.select("event_id", "rule_name", address, received_us).distinct()
    )
    alert_addresses = mentions.select("address").distinct()
    starts = materialize(
        selective_join(
            _merge_session_starts(logs, history), alert_addresses, ["address"]
        ).distinct()
    )

    # Logins have a null is_alert, so they sort before alerts with the same timestamp.
    events = mentions.withColumn("is_alert", lit(True))
    events = events.unionByName(starts, allowMissingColumns=True)
    forward_fill_cols = {
        "login": when(isnull("is_alert"), struct("at", "event_id", "local_user")),
        "named": when(isnotnull("workstation"), struct("at", "workstation")),
    }
    enriched = ordered_scan(
        events, ["address"], ["at", "is_alert", "event_id"], previous=forward_fill_cols
    )

    ranges = mentions.selectExpr("address", f"at - {lookback}L AS since", "at AS until")
    points = starts.select("address", "at", "local_user")
    user_counts = summarize_ranges(
        ranges, points, "address", between=("since", "until"), at="at", of="local_user"
    )
    user_counts = user_counts.selectExpr("address", "until AS at", "n_distinct")

    def get_field_if_recent(struct_col: str, field: str) -> Column:
        return when(
            col("at") - col(struct_col)["at"] <= lookback, col(struct_col)[field]
        )

    return (
        enriched.filter("is_alert")
        .join(user_counts, ["address", "at"], "left")
        .select(
            "event_id",
            "address",
            "rule_name",
            get_field_if_recent("login", "event_id").alias("login_event_id"),
            get_field_if_recent("login", "local_user").alias("local_user"),
            get_field_if_recent("named", "workstation").alias("workstation"),
            zeroifnull("n_distinct").alias("n_users"),
        )
    )


def _merge_session_starts(logs: DataFrame, history: DataFrame) -> DataFrame:
    """Merge newly parsed and stored session starts, preferring the new row per ``event_id``."""
    columns = ["event_id", "message_type", "send_timestamp", "local_user", "remote_ip"]
    incoming = audit.build_audit_rows(logs, audit.LOGIN_KINDS)
    incoming = materialize(incoming.select(*columns, "workstation"))
    stored = (
        get_valid_session_starts(history)
        .select(*columns)
        .join(incoming, "event_id", "left_anti")
    )
    return (
        get_valid_session_starts(incoming)
        .unionByName(stored, allowMissingColumns=True)
        .selectExpr(
            "event_id",
            "remote_ip AS address",
            "unix_micros(send_timestamp) AS at",
            "local_user",
            "workstation",
        )
    )
