"""Sessionize each key's events into episodes separated by an inactivity gap.

Events are pre-aggregated into one span per time bucket, with buckets as wide as the maximum gap.
No gap within a bucket can exceed that limit, so only the spans need sorting. The number of spans
per key depends on the time range covered, not on the event count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from auditloom.functions.times import elapsed_micros, slot


def aggregate_bucket_spans(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: int,
    *aggregates: Column
) -> DataFrame:
    """Aggregate events by key and time bucket (``cell``), adding ``started_at`` and ``ended_at``."""
    return events.groupBy(*keys, slot(time_col, max_gap).alias("cell")).agg(
        F.min(time_col).alias("started_at"),
        F.max(time_col).alias("ended_at"),
        *aggregates
    )


def label_episodes(spans: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Add ``episode``, the start time of the episode that each span belongs to.

    Spans at most ``max_gap`` microseconds apart share an episode. Spans may overlap.
    """
    window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    previous_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_episode_start = coalesce(
        elapsed_micros(previous_max_end, "started_at") > max_gap, lit(True)
    )
    marked_spans = spans.withColumn(
        "episode", when(is_episode_start, col("started_at"))
    )
    return marked_spans.withColumn("episode", F.max("episode").over(window))


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: int, *aggregates: Column
) -> DataFrame:
    """Merge spans into one row per episode and compute the given aggregates."""
    episodes = label_episodes(spans, keys, max_gap).groupBy(
        *keys, col("episode").alias("started_at")
    )
    return episodes.agg(F.max("ended_at").alias("ended_at"), *aggregates)
