"""Data quality reports over decoded events: completeness, latency and parse coverage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exists,
    isnull,
    lit,
    lower,
    percentile_approx,
    row_number,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from auditloom.analytics.inventory import get_current_registrations
from auditloom.functions.headers import sorted_headers
from auditloom.functions.times import (
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
    elapsed_micros,
    slot,
    slot_start,
    utc_day,
)
from auditloom.operators import envelope, extraction
from auditloom.primitives.joins import lookup_join
from auditloom.primitives.ordered import lower_medians, ordered_scan
from auditloom.workspace import materialize

BATCH_INTERVAL = 400 * MILLISECOND

_QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
_MAX_EXACT_DOUBLE_INT = 1 << 53


def batch_start(interval: int = BATCH_INTERVAL) -> Column:
    """Return the start of the epoch-aligned batch interval in which an event arrived."""
    return slot_start(slot("received_at", interval), interval).alias("batch_start")


def preview_batches(
    logs: DataFrame, limit: int = 10, interval: int = BATCH_INTERVAL
) -> DataFrame:
    """Return the first ``limit`` events of each batch interval, with a ``has_more`` flag."""
    batch_window = Window.partitionBy("batch_start")
    # Spark applies the row-number limit before the shuffle, so high-volume intervals stay small.
    ranked = (
        logs.select(batch_start(interval), "received_at", "event_id", "body")
        .withColumn(
            "place", row_number().over(batch_window.orderBy("received_at", "event_id"))
        )
        .filter(col("place") <= limit + 1)
    )
    has_more = (F.max("place").over(batch_window) > limit).alias("has_more")
    preview = ranked.select("batch_start", "place", "event_id", "body", has_more)
    return preview.filter(col("place") <= limit)


def compute_parse_coverage(logs: DataFrame) -> DataFrame:
    """Count parsed events and those dropped at each stage, per arrival day and program."""
    is_parsed = col("kind").isNotNull()
    stage = (
        when(is_parsed, "parsed")
        .when(~envelope.is_valid(), "invalid")
        .when(envelope.route().isNull(), "unrouted")
        .otherwise("unparsed")
    )
    events = extraction.parse_events(logs).select(
        "event_id",
        utc_day("received_at").alias("day"),
        "programname",
        stage.alias("stage"),
        (is_parsed & col("send_timestamp").isNull()).alias("undated"),
    )
    stages = ("invalid", "unrouted", "unparsed", "parsed")
    return (
        events.distinct()
        .groupBy("day", "programname")
        .agg(
            count("*").alias("n_events"),
            *(count_if(col("stage") == name).alias(f"n_{name}") for name in stages),
            count_if("undated").alias("n_undated"),
        )
    )


def find_resent_events(raw_events: DataFrame) -> DataFrame:
    """Find valid raw events that duplicate an earlier one's headers and body bytes under a new ID.

    Messages are compared by SHA-256 digest to avoid shuffling their bodies.
    """
    content = to_json(struct(sorted_headers().alias("headers"), "body"))
    digest = unhex(sha2(content, 256)).alias("digest")
    events = materialize(
        raw_events.filter(envelope.is_valid()).select(digest, "event_id", "received_at")
    )
    originals = (
        events.groupBy("digest")
        .agg(
            F.min(struct("received_at", "event_id")).alias("original"),
            (F.min("event_id") < F.max("event_id")).alias("resent"),
        )
        .filter("resent")
    )
    duplicates = lookup_join(events, originals, ["digest"], "inner").filter(
        "event_id != original.event_id"
    )
    return duplicates.select(
        "event_id",
        col("original.event_id").alias("original_id"),
        elapsed_micros("original.received_at", "received_at").alias("delay_us"),
    ).distinct()


def estimate_host_clock_skew(
    logs: DataFrame,
    skew_tolerance: int = 60 * SECOND,
    late_threshold: int = 10 * MINUTE,
) -> DataFrame:
    """Compute each host's exact median arrival delay and count events that far exceed it."""
    delay = elapsed_micros("send_timestamp", "received_at").alias("delay")
    events = (
        logs.select("event_id", lower("host").alias("host"), delay).dropna().distinct()
    )
    delay_counts = materialize(events.groupBy("host", "delay").count())
    medians = lower_medians(delay_counts, "host", "delay").toDF(
        "host", "n_events", "median_delay_us"
    )
    is_late = col("delay") - col("median_delay_us") > late_threshold
    return (
        lookup_join(delay_counts, medians, ["host"])
        .groupBy("host", "n_events", "median_delay_us")
        .agg(F.sum(when(is_late, col("count")).otherwise(0)).alias("n_late"))
        .withColumn("skewed", F.abs("median_delay_us") > skew_tolerance)
    )


def compute_host_log_coverage(logs: DataFrame, inventory: DataFrame) -> DataFrame:
    """Report logging status, gaps and sender IP mismatches per host in the logs or inventory."""
    events = logs.select(
        "event_id", lower("host").alias("host"), "received_at", "sender_ip"
    )
    lagged_events = ordered_scan(
        events.dropna(subset="host").distinct(),
        ["host"],
        ["received_at", "event_id"],
        previous={"previous_at": col("received_at")},
    )
    registered_hosts = materialize(
        get_current_registrations(inventory).withColumn("listed", lit(True))
    )
    activity = (
        lookup_join(lagged_events, registered_hosts, ["host"])
        .groupBy("host")
        .agg(
            count("*").alias("n_events"),
            F.max("received_at").alias("last_received_at"),
            F.max(elapsed_micros("previous_at", "received_at")).alias("longest_gap_us"),
            count_if(col("sender_ip") != col("host_ip")).alias("n_foreign"),
        )
    )
    status = when(isnull("n_events"), "silent").when(isnull("listed"), "unlisted")
    return (
        activity.join(registered_hosts, "host", "full")
        .withColumn("status", status.otherwise("logging"))
        .select("host", "status", "site", *activity.drop("host").columns)
        .fillna(0, ["n_events", "n_foreign"])
    )


def detect_host_volume_spikes(
    logs: DataFrame, min_events: int = 10, factor: int = 5, baseline_hours: int = 24
) -> DataFrame:
    """Find hours in which a host's event count exceeds ``factor`` times its trailing mean."""
    hour = slot("received_at", HOUR).alias("hour")
    events = (
        logs.select("event_id", lower("host").alias("host"), hour).dropna().distinct()
    )
    hourly_counts = events.groupBy("host", "hour").agg(count("*").alias("n_events"))
    baseline_window = (
        Window.partitionBy("host").orderBy("hour").rangeBetween(-baseline_hours, -1)
    )
    feed_start = logs.select(F.min("received_at")).scalar()
    n_events = col("n_events")
    n_before = col("n_before")
    return (
        hourly_counts.withColumn(
            "n_before", coalesce(F.sum(n_events).over(baseline_window), lit(0))
        )
        .filter(
            (n_events >= min_events) & (n_events * baseline_hours > factor * n_before)
        )
        .withColumn("hour_start", slot_start(col("hour"), HOUR))
        .filter(elapsed_micros(feed_start, "hour_start") >= baseline_hours * HOUR)
        .select(
            "host",
            "hour_start",
            n_events,
            (n_before / baseline_hours).alias("baseline"),
        )
    )


def compute_delay_quantiles(logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate delay quantiles per arrival day and program, within 1/``accuracy`` rank error."""
    group_key = struct(utc_day("received_at").alias("day"), "programname").alias(
        "group"
    )
    delays = logs.select(
        group_key, elapsed_micros("send_timestamp", "received_at").alias("delay")
    )
    sketch = percentile_approx("delay", list(_QUANTILES.values()), accuracy).alias(
        "quantiles"
    )
    summary = delays.groupBy("group").agg(count("delay").alias("n_rows"), sketch)
    summary = materialize(summary.filter("n_rows > 0"))
    if summary.filter(
        exists("quantiles", lambda q: F.abs(q) >= _MAX_EXACT_DOUBLE_INT)
    ).count():
        summary = _snap_to_observed_delays(summary, delays)
    quantiles = (col("quantiles")[i].alias(name) for i, name in enumerate(_QUANTILES))
    return summary.select("group.*", "n_rows", *quantiles)


def _snap_to_observed_delays(summary: DataFrame, delays: DataFrame) -> DataFrame:
    """Replace quantiles with observed delays; the sketch's doubles lose precision beyond 2**53."""
    delay = col("delay")
    observed_delays = (
        F.min(when(delay.cast("double") == col("quantiles")[i].cast("double"), delay))
        for i in range(len(_QUANTILES))
    )
    grouped = lookup_join(delays, summary, ["group"], "inner").groupBy(
        "group", "n_rows"
    )
    return grouped.agg(array(*observed_delays).alias("quantiles"))
