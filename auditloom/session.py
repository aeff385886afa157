"""Spark session setup for command-line runs, and accessors for the library's session settings."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_BROADCAST_BYTES = "spark.auditloom.maxBroadcastBytes"
MIN_SLICE_ROWS = "spark.auditloom.minSliceRows"

_CONCURRENT_JOBS = 8
_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Streaming jobs checkpoint in every micro-batch, so Spark must clean up unreferenced checkpoints.
_START_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

# Keep streaming state off-heap, and use a timestamp type that supports Parquet statistics.
_PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": _STATE_STORE,
}


def get_session() -> SparkSession:
    """Return the active session, or create one using the ``spark-submit`` master and resources."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = (
        SparkSession.builder.appName("auditloom")
        .config(map=_START_SETTINGS)
        .getOrCreate()
    )
    submit_conf = spark.sparkContext.getConf()
    for name, value in _PREFERRED_SETTINGS.items():
        spark.conf.set(name, submit_conf.get(name, value))
    return spark


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured table size to broadcast, in bytes."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(32 << 20)))


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the minimum number of rows per slice when splitting a hot key."""
    return int(spark.conf.get(MIN_SLICE_ROWS, "2000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or the default parallelism if larger."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently to improve executor utilization."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
