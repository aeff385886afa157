"""Detection and analysis of password-guessing attacks in the login audit table."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    expr,
    lit,
    row_number,
    unix_micros,
    when,
)

from auditloom.functions.times import DAY, MINUTE, elapsed_micros, slot, utc_day
from auditloom.operators.audit import is_failure, is_start
from auditloom.operators.rules import DEFAULT_SENSOR
from auditloom.primitives.episodes import aggregate_bucket_spans, label_episodes
from auditloom.primitives.graphs import connected_components
from auditloom.primitives.joins import lookup_join, selective_join
from auditloom.primitives.ranges import sum_over_ranges
from auditloom.primitives.similarity import find_similar_sets
from auditloom.workspace import materialize


def detect_brute_force_bursts(
    logins: DataFrame, max_gap: int = 5 * MINUTE, min_failures: int = 10
) -> DataFrame:
    """Find bursts of failed logins per source and host, each within ``max_gap`` of the previous."""
    key_cols = ["remote_ip", "host"]
    failures = logins.filter(is_failure()).dropna(subset=[*key_cols, "send_timestamp"])
    failures = failures.select(*key_cols, "event_id", "send_timestamp", "local_user")
    failures = materialize(failures.distinct())
    buckets = aggregate_bucket_spans(
        failures, key_cols, "send_timestamp", max_gap, count("*").alias("n")
    )
    burst_buckets = (
        label_episodes(buckets, key_cols, max_gap)
        .withColumn("size", F.sum("n").over(Window.partitionBy(*key_cols, "episode")))
        .filter(col("size") >= min_failures)
        .select(*key_cols, "cell", "episode")
    )
    bucketed_failures = failures.withColumn("cell", slot("send_timestamp", max_gap))
    return (
        lookup_join(bucketed_failures, burst_buckets, [*key_cols, "cell"], "inner")
        .groupBy(*key_cols, col("episode").alias("started_at"))
        .agg(
            F.max("send_timestamp").alias("ended_at"),
            count("*").alias("n_failures"),
            count_distinct("local_user").alias("n_users"),
        )
    )


def detect_password_spraying(
    logins: DataFrame, min_accounts: int = 10, max_avg_failures: int = 3
) -> DataFrame:
    """Find sources and days with failures on many existing accounts, but few per account.

    ``n_entered`` counts accounts with a session start within a day after their first failure. Only
    the last start of the same day and the first of the next are needed to determine this, so starts
    are aggregated together with failures, avoiding a join.
    """
    event_time = col("send_timestamp")
    day = utc_day("send_timestamp")
    is_known_user_failure = is_failure() & (col("existing_user") == "Y")
    attempts = logins.filter(is_known_user_failure | is_start()).select(
        "event_id",
        "remote_ip",
        "local_user",
        event_time,
        is_known_user_failure.alias("failed"),
    )
    days = when(col("failed"), array(day)).otherwise(array(day, date_sub(day, 1)))
    per_account = (
        attempts.dropna()
        .distinct()
        .withColumn("day", explode(days))
        .groupBy("remote_ip", "day", "local_user")
        .agg(
            count_if("failed").alias("n"),
            F.min(when(col("failed"), event_time)).alias("first_failure"),
            F.max(when(~col("failed") & (day == col("day")), event_time)).alias(
                "last_start"
            ),
            F.min(when(day > col("day"), event_time)).alias("next_start"),
        )
    )
    is_compromised = expr("last_start > first_failure") | (
        elapsed_micros("first_failure", "next_start") <= DAY
    )
    n_users = col("n_users")
    return (
        per_account.filter("n > 0")
        .groupBy("remote_ip", "day")
        .agg(
            count("*").alias("n_users"),
            F.sum("n").alias("n_failures"),
            count_if(is_compromised).alias("n_entered"),
        )
        .filter(
            (n_users >= min_accounts)
            & (col("n_failures") <= max_avg_failures * n_users)
        )
    )


def detect_success_after_failures(
    logins: DataFrame, lookback: int = 30 * MINUTE, min_failures: int = 5
) -> DataFrame:
    """Find session starts shortly after repeated failures for the same host, account and source."""
    key_cols = ["host", "local_user", "remote_ip"]
    output_cols = ["event_id", *key_cols, "send_timestamp"]
    attempts = (
        logins.filter(is_start() | is_failure())
        .select(*output_cols, "message_type")
        .dropna()
    )
    # Few sources have both repeated failures and a success, so prefilter to sort only their rows.
    is_candidate = (count_if(is_failure()) >= min_failures) & bool_or(is_start())
    candidates = (
        attempts.groupBy(*key_cols)
        .agg(is_candidate.alias("possible"))
        .filter("possible")
    )
    attempts = materialize(
        selective_join(attempts, candidates.select(*key_cols), key_cols).distinct()
    )
    event_time_us = unix_micros("send_timestamp")
    failure_counts = sum_over_ranges(
        attempts.filter(is_start()),
        attempts.filter(is_failure()),
        key_cols,
        between=(event_time_us - lookback, event_time_us - 1),
        at=event_time_us,
        sums={"n_failures": lit(1)},
    )
    flagged = failure_counts.filter(col("n_failures") >= min_failures)
    return flagged.select(
        *output_cols, "n_failures", col("first_at").alias("first_failure_at")
    )


def get_top_failure_sources(
    logins: DataFrame, rules: DataFrame, top_n: int = 10, sensor: str = DEFAULT_SENSOR
) -> DataFrame:
    """Return each day's ``top_n`` sources of failed logins, flagging those a rule already lists."""
    day = utc_day("send_timestamp").alias("day")
    failures = logins.filter(is_failure()).select("event_id", day, "remote_ip", "host")
    sources = materialize(
        failures.dropna(subset=["day", "remote_ip"])
        .distinct()
        .groupBy("day", "remote_ip")
        .agg(count("*").alias("n_failures"), count_distinct("host").alias("n_hosts"))
    )
    rank_window = Window.partitionBy("day").orderBy(desc("n_failures"), "remote_ip")
    ranked = sources.withColumn("place", row_number().over(rank_window))
    top_sources = ranked.filter(col("place") <= top_n)
    daily_totals = sources.groupBy("day").agg(F.sum("n_failures").alias("n_day"))
    sensor_rules = rules.filter(array_contains("sensors", sensor))
    listed_ips = sensor_rules.selectExpr(
        "explode(ips) AS remote_ip", "true AS listed"
    ).distinct()
    return (
        top_sources.join(daily_totals, "day")
        .join(listed_ips, "remote_ip", "left")
        .withColumn("day_share", col("n_failures") / col("n_day"))
        .select(
            "day", "place", "remote_ip", "n_failures", "n_hosts", "day_share", "listed"
        )
        .fillna(False, "listed")
    )


def cluster_attack_campaigns(logins: DataFrame, max_sources: int = 20) -> DataFrame:
    """Cluster sources connected by unknown usernames that at most ``max_sources`` sources tried.

    Each source is linked to the minimum source IP for each such username. This star graph yields
    the same connected components as linking every pair.
    """
    attempts = materialize(_get_unknown_user_attempts(logins).distinct())
    username_stats = attempts.groupBy("local_user").agg(
        count("*").alias("n"), F.min("remote_ip").alias("hub")
    )
    hubs = username_stats.filter(col("n").between(2, max_sources)).drop("n")
    edges = lookup_join(attempts, hubs, ["local_user"]).selectExpr(
        "remote_ip AS source", "coalesce(hub, remote_ip) AS target"
    )
    members = connected_components(edges).toDF("remote_ip", "campaign")
    campaign_sizes = members.groupBy("campaign").agg(count("*").alias("n_sources"))
    return members.join(campaign_sizes, "campaign").select(
        "remote_ip", "campaign", "n_sources"
    )


def find_similar_attack_sources(
    logins: DataFrame, min_jaccard: Fraction = Fraction(3, 5), min_usernames: int = 5
) -> DataFrame:
    """Find source pairs that tried similar sets of unknown usernames, by Jaccard similarity."""
    pairs = find_similar_sets(
        _get_unknown_user_attempts(logins).toDF("owner", "item"),
        min_jaccard,
        min_usernames,
    )
    return pairs.withColumnsRenamed({"first": "first_ip", "second": "second_ip"})


def _get_unknown_user_attempts(logins: DataFrame) -> DataFrame:
    attempts = logins.filter(is_failure() & (col("existing_user") == "N"))
    return attempts.select("remote_ip", "local_user").dropna()
