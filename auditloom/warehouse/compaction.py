"""Deduplicate an append-only audit table and partition it into live and archive tiers."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, when

from auditloom.functions.times import utc_day
from auditloom.sinks.daily import DailyFolders
from auditloom.sinks.layout import to_struct_type, empty_frame
from auditloom.sinks.versioned import VersionedTable
from auditloom.storage import FileStore
from auditloom.workspace import materialize

_PARTITION_COLUMNS = ("tier", "day")
_REPORT_SCHEMA = (
    "tier string, day date, n_rows bigint, n_removed bigint, min_event_id bigint, "
    "max_event_id bigint"
)


class RowCountError(RuntimeError):
    """Raised when the rewritten files do not contain each source event exactly once."""


def compact(spark: SparkSession, path: str, cutoff: datetime) -> DataFrame:
    """Compact the audit table at ``path``, archiving the rows sent before ``cutoff``.

    Supports versioned tables and the daily partitions that batch and streaming jobs append to. For
    the latter, fully archived days are skipped. Each tier is written as a directory partitioned by
    day. Both tiers replace the old rows atomically, and only if the row counts reconcile.

    Returns the reconciliation report per tier and rewritten day. No other job may write to the
    table during compaction.
    """
    versioned_table = VersionedTable(spark, path, _PARTITION_COLUMNS)
    if versioned_table.exists():
        return _rewrite_partitions(
            versioned_table.read(), versioned_table.replacing, cutoff
        )
    if not FileStore(spark, path).exists():
        raise FileNotFoundError(f"No audit table at {path}")
    if (
        daily_table := DailyFolders.with_live_days(spark, path, "send_timestamp")
    ) is None:
        return empty_frame(spark, to_struct_type(_REPORT_SCHEMA))
    return _rewrite_partitions(
        daily_table.read_live_days(),
        lambda df: daily_table.replacing(df, ["event_id"]),
        cutoff,
    )


def _rewrite_partitions(
    df: DataFrame,
    stage_overwrite: Callable[[DataFrame], AbstractContextManager[DataFrame]],
    cutoff: datetime,
) -> DataFrame:
    tier = when(col("send_timestamp") < lit(cutoff), "archive").otherwise("live")
    source_df = df.withColumns({"tier": tier, "day": utc_day("send_timestamp")})
    with stage_overwrite(source_df.distinct()) as rewritten_df:
        report = materialize(_reconcile_row_counts(source_df, rewritten_df))
        if mismatches := report.filter("NOT n_rows <=> n_events").take(5):
            raise RowCountError(
                f"The table is left as it was; counts differ in {mismatches}"
            )
    return report.selectExpr(
        "part.*",
        "n_rows",
        "n_before - n_rows AS n_removed",
        "min_event_id",
        "max_event_id",
    )


def _reconcile_row_counts(source_df: DataFrame, rewritten_df: DataFrame) -> DataFrame:
    partition_key = struct(*_PARTITION_COLUMNS).alias("part")
    source_stats = source_df.groupBy(partition_key).agg(
        count("*").alias("n_before"), count_distinct("event_id").alias("n_events")
    )
    rewritten_stats = rewritten_df.groupBy(partition_key).agg(
        count("*").alias("n_rows"),
        F.min("event_id").alias("min_event_id"),
        F.max("event_id").alias("max_event_id"),
    )
    return source_stats.join(rewritten_stats, "part", "full")
