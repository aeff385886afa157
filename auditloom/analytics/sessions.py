"""Login sessionization and session concurrency metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lower,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from auditloom.functions.times import elapsed_micros
from auditloom.operators import extraction
from auditloom.operators.audit import SESSION_KEY, is_end, is_start
from auditloom.primitives.ordered import ordered_scan


def build_login_sessions(logins: DataFrame) -> DataFrame:
    """Each session start, closed by the next row of its host, account and tag if that is an end."""
    session_events = (
        logins.filter(is_start() | is_end())
        .dropna(subset=[*SESSION_KEY, "send_timestamp"])
        .select(
            "event_id",
            *SESSION_KEY,
            "send_timestamp",
            "remote_ip",
            is_end().alias("is_end")
        )
    )
    paired = ordered_scan(
        session_events,
        SESSION_KEY,
        ["send_timestamp", "event_id"],
        following={"next": struct("event_id", "send_timestamp", "is_end")},
        distinct=True,
    )
    end_event = when(col("next.is_end"), col("next"))
    return paired.filter("NOT is_end").select(
        "event_id",
        "host",
        "local_user",
        "remote_ip",
        col("send_timestamp").alias("started_at"),
        end_event["event_id"].alias("end_event_id"),
        end_event["send_timestamp"].alias("ended_at"),
        elapsed_micros("send_timestamp", end_event["send_timestamp"]).alias(
            "duration_us"
        ),
    )


def build_windows_sessions(logs: DataFrame) -> DataFrame:
    """Pair each Windows login with the earliest logoff at or after it, by host and logon ID."""
    parsed = extraction.extract_events(
        logs, [*extraction.WINDOWS_LOGIN_KINDS, "ts_logoff"]
    )
    session_events = parsed.select(
        "event_id",
        lower("host").alias("host"),
        lower("usr").alias("local_user"),
        lower(extraction.extract_logon_id()).alias("logon_id"),
        col("send_timestamp").alias("started_at"),
        (col("kind") == "ts_logoff").alias("is_logoff"),
    )
    logoff = expr("struct(event_id AS end_event_id, started_at AS ended_at)")
    paired = ordered_scan(
        session_events.dropna().distinct(),
        ["host", "logon_id"],
        ["started_at", "is_logoff", "event_id"],
        following={"end": when(col("is_logoff"), logoff)},
    )
    logins = paired.filter("NOT is_logoff")
    return logins.select(
        "event_id", "host", "local_user", "logon_id", "started_at", "end.*"
    )


def compute_peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Compute each host's peak concurrency and total occupied time from completed sessions."""
    deltas = (
        sessions.filter("duration_us > 0").selectExpr(
            "host", "stack(2, started_at, 1, ended_at, -1) AS (at, step)"
        )
        # Equal deltas may sort in any order. The tiebreaker only lets a skewed timestamp be split.
        .withColumn("tie", spark_partition_id())
    )
    # Ends sort before starts at the same timestamp, so back-to-back sessions never overlap.
    concurrency = ordered_scan(
        deltas,
        ["host"],
        ["at", "step", "tie"],
        previous={"since": col("at")},
        running={"n_open": col("step")},
    )
    had_open_session = col("n_open") - col("step") > 0
    return concurrency.groupBy("host").agg(
        count_if(col("step") > 0).alias("n_sessions"),
        F.max("n_open").alias("peak"),
        min_by("at", struct(-col("n_open"), "at")).alias("peak_at"),
        F.sum(when(had_open_session, elapsed_micros("since", "at"))).alias(
            "occupied_us"
        ),
    )
