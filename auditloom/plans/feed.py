"""Jobs that monitor log feed health."""

from pyspark.sql import DataFrame, SparkSession

from auditloom.analytics import feed_health
from auditloom.plans.inputs import load_decoded_logs
from auditloom.sources.tables import read_table


def preview_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten events of each 400 ms interval, as shown on an operator's console."""
    return feed_health.preview_batches(load_decoded_logs(spark, data_dir))


def parse_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parsed events per day and program, and report the stage where the rest are dropped."""
    return feed_health.compute_parse_coverage(load_decoded_logs(spark, data_dir))


def resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates redelivered under a new event ID, which inflate audit and alert counts."""
    return feed_health.find_resent_events(read_table(spark, data_dir, "raw_logs"))


def host_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's median delivery delay to detect clock skew and slow relays."""
    return feed_health.estimate_host_clock_skew(load_decoded_logs(spark, data_dir))


def host_log_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hosts with no logs, no inventory entry, long log gaps or a mismatched address."""
    inventory = read_table(spark, data_dir, "host_inventory")
    return feed_health.compute_host_log_coverage(
        load_decoded_logs(spark, data_dir), inventory
    )


def host_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours when a host's log volume exceeds five times its prior day's hourly mean."""
    return feed_health.detect_host_volume_spikes(load_decoded_logs(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 delivery delay per day and program."""
    return feed_health.compute_delay_quantiles(load_decoded_logs(spark, data_dir))
