"""Account behavior profiles and anomalous login detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lag,
    lit,
    min_by,
    pmod,
    struct,
    try_divide,
    when,
)

from auditloom.analytics.networks import with_network
from auditloom.functions.times import (
    DAY,
    HOUR,
    elapsed_micros,
    floor_div,
    is_weekend,
    slot,
)
from auditloom.operators.audit import is_failure, is_start
from auditloom.primitives.joins import lookup_join
from auditloom.primitives.ordered import ordered_scan
from auditloom.workspace import materialize

# The first and the last working hour of a weekday, in UTC.
_WORKING_HOURS = (6, 19)


def get_valid_session_starts(logins: DataFrame) -> DataFrame:
    """The session starts that have an account and a time."""
    return logins.filter(is_start()).dropna(subset=["local_user", "send_timestamp"])


def account_profiles(logins: DataFrame, commands: DataFrame) -> DataFrame:
    """Aggregate activity counts, hosts, sources and login times per account that has logged in."""
    attempts = logins.filter(is_start() | is_failure()).dropna(subset="local_user")
    attempts = materialize(attempts.drop("syslogtag", "existing_user").distinct())
    hour = slot("send_timestamp", HOUR)
    is_off_hours = is_weekend(hour) | ~pmod(hour, 24).between(*_WORKING_HOURS)
    per_host = (
        attempts.filter(is_start())
        .groupBy("local_user", "host")
        .agg(
            count("*").alias("n"),
            count("send_timestamp").alias("n_timed"),
            count_if(is_off_hours).alias("n_off_hours"),
            F.max("send_timestamp").alias("last_login"),
        )
    )
    host_sort_key = when(isnotnull("host"), struct(-col("n"), "host"))
    off_hours_share = try_divide(F.sum("n_off_hours"), F.sum("n_timed"))
    session_stats = per_host.groupBy("local_user").agg(
        F.sum("n").alias("n_starts"),
        count("host").alias("n_hosts"),
        min_by("host", host_sort_key).alias("top_host"),
        F.max("last_login").alias("last_login"),
        coalesce(off_hours_share, lit(0.0)).alias("off_hours_share"),
    )
    access_stats = attempts.groupBy("local_user").agg(
        count_if(is_failure()).alias("n_failures"),
        count_distinct(when(is_start(), col("remote_ip"))).alias("n_sources"),
    )
    command_counts = commands.groupBy("local_user").agg(
        count_distinct("event_id").alias("n_commands")
    )
    profiles = session_stats.join(access_stats, "local_user").join(
        command_counts, "local_user", "left"
    )
    return profiles.fillna(0, "n_commands").select(
        "local_user",
        "n_starts",
        "n_failures",
        "n_commands",
        "n_hosts",
        "n_sources",
        "top_host",
        "last_login",
        "off_hours_share",
    )


def find_first_seen_logins(new_logins: DataFrame, history: DataFrame) -> DataFrame:
    """Accounts and hosts with new session starts but none in the history, with the earliest one."""
    key_cols = ["local_user", "host"]
    known_pairs = materialize(history.filter(is_start()).select(*key_cols).distinct())
    new_pairs = (
        get_valid_session_starts(new_logins)
        .dropna(subset="host")
        .select(*key_cols, "send_timestamp", "event_id", "remote_ip")
        .distinct()
        .groupBy(*key_cols)
        .agg(
            F.min(struct("send_timestamp", "event_id", "remote_ip")).alias("first"),
            count("*").alias("n_logins"),
        )
        .join(known_pairs, key_cols, "left_anti")
    )
    known_accounts = known_pairs.select(
        "local_user", lit(True).alias("has_history")
    ).distinct()
    return lookup_join(new_pairs, known_accounts, ["local_user"]).selectExpr(
        *key_cols,
        "first.event_id",
        "first.send_timestamp AS first_seen",
        "first.remote_ip",
        "n_logins",
        "has_history IS NULL AS new_account",
    )


def find_dormant_account_logins(
    logins: DataFrame, min_idle: int = 30 * DAY
) -> DataFrame:
    """Return session starts that occur at least ``min_idle`` after the account's previous one.

    A gap that long cannot fit inside a time bucket of width ``min_idle``, so only the first and
    last start of each bucket are compared.
    """
    start_struct = struct("send_timestamp", "event_id", "host", "remote_ip")
    buckets = (
        get_valid_session_starts(logins)
        .groupBy("local_user", slot("send_timestamp", min_idle).alias("slot"))
        .agg(F.min(start_struct).alias("first"), F.max("send_timestamp").alias("last"))
    )
    previous_login = lag("last").over(Window.partitionBy("local_user").orderBy("slot"))
    idle_us = elapsed_micros("previous_login", "first.send_timestamp")
    return (
        buckets.withColumn("previous_login", previous_login)
        .filter(idle_us >= min_idle)
        .select(
            "first.event_id",
            "local_user",
            "first.host",
            "first.remote_ip",
            "first.send_timestamp",
            "previous_login",
            floor_div(idle_us, DAY).cast("int").alias("idle_days"),
        )
    )


def detect_rapid_region_changes(
    logins: DataFrame, network_blocks: DataFrame, max_gap: int = HOUR
) -> DataFrame:
    """Return session starts that change region within ``max_gap`` of the account's previous one."""
    starts = get_valid_session_starts(logins).select(
        "event_id", "local_user", "send_timestamp", "remote_ip"
    )
    regions = with_network(
        starts.select("remote_ip").dropna().distinct(), network_blocks
    )
    regions = regions.select("remote_ip", "geo_region").dropna()
    transitions = ordered_scan(
        lookup_join(starts, regions, ["remote_ip"], "inner")
        .drop("remote_ip")
        .distinct(),
        ["local_user"],
        ["send_timestamp", "event_id"],
        previous={"previous": struct("event_id", "geo_region", "send_timestamp")},
    )
    return transitions.select(
        "event_id",
        "local_user",
        "geo_region",
        col("previous.event_id").alias("previous_event_id"),
        col("previous.geo_region").alias("previous_region"),
        elapsed_micros("previous.send_timestamp", "send_timestamp").alias("gap_us"),
    ).filter((col("geo_region") != col("previous_region")) & (col("gap_us") <= max_gap))
