"""Login volume by day, site and host."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

from auditloom.analytics.inventory import with_site
from auditloom.functions.times import utc_day
from auditloom.operators.audit import is_failure, is_start

# 2**14 registers: a standard error of 0.8%, in at most 16 KiB per sketch.
_SKETCH_PRECISION = 14


def build_login_rollup(logins: DataFrame, inventory: DataFrame) -> DataFrame:
    """Roll up starts and failures by day, site and host. ``depth`` counts the grouping levels."""
    rollup_cols = ("day", "site", "host")
    attempts = logins.filter(is_start() | is_failure()).select(
        "event_id",
        utc_day("send_timestamp").alias("day"),
        "host",
        is_start().alias("entered"),
        when(is_start(), col("local_user")).alias("account"),
    )
    per_account = (
        attempts.distinct()
        .groupBy("day", "host", "account")
        .agg(count_if("entered").alias("n_starts"), count("*").alias("n_attempts"))
    )
    n_failures = F.sum("n_attempts") - F.sum("n_starts")
    return (
        with_site(per_account, inventory)
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("depth"),
            F.sum("n_starts").alias("n_starts"),
            n_failures.alias("n_failures"),
            count_distinct("account").alias("n_users"),
            (n_failures / F.sum("n_attempts")).alias("failure_share"),
        )
        .select(
            "depth", *rollup_cols, "n_starts", "n_failures", "n_users", "failure_share"
        )
    )


def build_source_sketches(logins: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of source IPs per host and day."""
    # Hash the address first, because the sketch skips empty strings.
    sketch = hll_sketch_agg(xxhash64("remote_ip"), _SKETCH_PRECISION).alias("sketch")
    valid_logins = logins.dropna(subset=["host", "remote_ip", "send_timestamp"])
    return valid_logins.groupBy("host", utc_day("send_timestamp").alias("day")).agg(
        sketch
    )


def estimate_distinct_sources(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sources from sketches per host and day, per host (null day) and overall."""
    merged_sketch = hll_union_agg("sketch").alias("sketch")
    rollups = (
        sketches.groupBy("host").agg(merged_sketch).rollup("host").agg(merged_sketch)
    )
    all_levels = sketches.unionByName(rollups, allowMissingColumns=True)
    return all_levels.select(
        "host", "day", hll_sketch_estimate("sketch").alias("n_sources")
    )
