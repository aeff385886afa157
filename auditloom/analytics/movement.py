"""Lateral movement analytics. A hop is a login from an IP address in the host inventory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, struct, unix_micros, when

from auditloom.analytics.accounts import get_valid_session_starts
from auditloom.analytics.attacks import detect_success_after_failures
from auditloom.analytics.commands import attribute_commands
from auditloom.analytics.inventory import with_source_host
from auditloom.functions.times import HOUR, elapsed_micros
from auditloom.operators.audit import is_start
from auditloom.primitives.graphs import earliest_arrival, find_roots, page_rank
from auditloom.primitives.joins import lookup_join, selective_join, skewed_join
from auditloom.primitives.ordered import ordered_scan
from auditloom.workspace import materialize


def find_host_hops(logins: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return logins between different hosts as ``(event_id, source, target, at)`` edges."""
    starts = logins.filter(is_start()).select(
        "event_id", "host", "send_timestamp", "remote_ip"
    )
    hops = with_source_host(starts.dropna(), inventory).selectExpr(
        "event_id",
        "source_host AS source",
        "lower(host) AS target",
        "send_timestamp AS at",
    )
    return hops.filter("source != target").distinct()


def trace_session_origins(
    logins: DataFrame,
    inventory: DataFrame,
    lookback: int = 12 * HOUR,
    fresh_starts: DataFrame | None = None,
) -> DataFrame:
    """For each session start, the first login of its chain of hops, and the number of hops.

    A hop's parent is the same account's latest earlier login on the machine it came from. A login
    whose ``event_id`` is in ``fresh_starts`` begins a chain of its own, wherever it came from.
    """
    starts = (
        get_valid_session_starts(logins)
        .dropna(subset="host")
        .selectExpr(
            "event_id",
            "lower(host) AS host",
            "local_user",
            "send_timestamp",
            "remote_ip",
        )
    )
    starts = materialize(starts.distinct())
    common_cols = ["event_id", "local_user", "send_timestamp"]
    outbound = with_source_host(starts, inventory).dropna(subset="source_host")
    # Outbound logins sort before inbound ones at the same timestamp, so parents are strictly earlier.
    host_events = starts.select(*common_cols, "host", lit(True).alias("arrives")).union(
        outbound.select(*common_cols, "source_host", lit(False))
    )
    events_with_parent = ordered_scan(
        host_events,
        ["host", "local_user"],
        ["send_timestamp", "arrives", "event_id"],
        previous={"parent": when(col("arrives"), struct("event_id", "send_timestamp"))},
    )
    is_recent = elapsed_micros("parent.send_timestamp", "send_timestamp") <= lookback
    edges = events_with_parent.filter(~col("arrives") & is_recent)
    if fresh_starts is not None:
        edges = edges.join(fresh_starts, "event_id", "left_anti")
    chains = find_roots(
        edges.selectExpr("event_id AS node", "parent.event_id AS parent")
    )
    chains = chains.toDF("event_id", "origin_event_id", "hops")

    origins = starts.selectExpr("event_id AS origin_event_id", "remote_ip AS origin_ip")
    chained_logins = skewed_join(chains, origins, ["origin_event_id"], "inner")
    root_logins = starts.join(chains, "event_id", "left_anti").selectExpr(
        "event_id", "event_id AS origin_event_id", "remote_ip AS origin_ip", "0 AS hops"
    )
    return root_logins.unionByName(chained_logins)


def find_compromised_session_commands(
    logins: DataFrame, commands: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Find commands in sessions that originate from a brute-forced login, directly or via hops.

    A command must match its login's syslog tag; an account-only match could be the legitimate user.
    The origin is the nearest brute-forced login, which may itself have come from another host.
    """
    compromised_logins = materialize(
        detect_success_after_failures(logins).select("event_id")
    )
    origins = trace_session_origins(logins, inventory, fresh_starts=compromised_logins)
    sessions = lookup_join(
        origins,
        compromised_logins.toDF("origin_event_id"),
        ["origin_event_id"],
        "left_semi",
    )
    sessions = sessions.withColumnRenamed("event_id", "login_event_id")
    attributed = attribute_commands(commands, logins).filter("matched_by = 'tag'")
    flagged = selective_join(attributed, sessions, ["login_event_id"])
    flagged_commands = selective_join(commands, flagged, ["event_id"])
    return flagged_commands.select(
        *commands.columns, "origin_event_id", "origin_ip", "hops"
    ).distinct()


def compute_lateral_exposure(logins: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute the earliest time each host was reachable via hops from a brute-forced host."""
    logins_by_host = detect_success_after_failures(logins).groupBy(
        lower("host").alias("node")
    )
    compromised_hosts = materialize(
        logins_by_host.agg(F.min(unix_micros("send_timestamp")).alias("at"))
    )
    hops = find_host_hops(logins, inventory).withColumn("at", unix_micros("at"))
    exposed_hosts = earliest_arrival(compromised_hosts, hops)
    return exposed_hosts.join(
        compromised_hosts.toDF("node", "broken_at"), "node", "left"
    ).selectExpr(
        "node AS host",
        "timestamp_micros(at) AS exposed_at",
        "at <=> broken_at AS direct",
    )


def compute_host_pagerank(logins: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute each host's PageRank in the hop graph, with its inbound and outbound hop counts."""
    hops = find_host_hops(logins, inventory)
    edges = hops.groupBy("source", "target").agg(count("*").alias("weight"))
    return page_rank(edges).selectExpr(
        "node AS host", "score", "weight_in AS n_in", "weight_out AS n_out"
    )
