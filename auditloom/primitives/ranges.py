"""Aggregations over time ranges without a range join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    stack,
    struct,
    timestamp_micros,
    when,
)

from auditloom.primitives.joins import lookup_join
from auditloom.primitives.ordered import Measures, ordered_scan
from auditloom.workspace import materialize

_OPENING, _POINT, _CLOSING = -1, 0, 1


def sum_over_ranges(
    ranges: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    *,
    between: tuple[Column, Column],
    at: Column,
    sums: Measures,
) -> DataFrame:
    """For each distinct row of ``ranges``, sum the ``points`` with the same key that fall in it.

    ``between`` gives a range's inclusive bounds and ``at`` a point's time, in microseconds. The
    result also has ``first_at`` and ``last_at``, the earliest and latest timestamps of the matching
    points, or null if there are none. Ranges that end before they start are dropped.

    Joining ranges to points would produce a cross product for hot keys. Instead, the range bounds
    are sorted together with the points, and each total is the difference of two running sums.
    """
    start, end = between
    side, event_time = col("_side"), col("_at")
    bounds = ranges.filter(start <= end).select(
        *keys,
        struct("*").alias("_range"),
        stack(lit(2), start, lit(_OPENING), end, lit(_CLOSING)).alias("_at", "_side"),
    )
    measures = (value.cast("bigint").alias(name) for name, value in sums.items())
    point_events = points.select(
        *keys, at.alias("_at"), lit(_POINT).alias("_side"), *measures
    )
    scanned = ordered_scan(
        _union_bounds_and_points(bounds, point_events),
        keys,
        ["_at", "_side", "_tie"],
        previous={"last_at": when(side == _POINT, event_time)},
        following={"first_at": when(side == _POINT, event_time)},
        running={name: col(name) for name in sums},
    )
    first_at = F.max(when(side == _OPENING, col("first_at")))
    last_at = F.max(when(side == _CLOSING, col("last_at")))
    totals = (
        scanned.filter(side != _POINT)
        .groupBy("_range")
        .agg(
            *(F.sum(side * col(name)).alias(name) for name in sums),
            when(first_at <= last_at, timestamp_micros(first_at)).alias("first_at"),
            when(first_at <= last_at, timestamp_micros(last_at)).alias("last_at"),
        )
    )
    return totals.select("_range.*", *sums, "first_at", "last_at")


def summarize_ranges(
    ranges: DataFrame,
    points: DataFrame,
    key: str,
    *,
    between: tuple[str, str],
    at: str,
    of: str,
    max_join_ranges: int = 32,
) -> DataFrame:
    """Return ``n_points``, ``first_at``, ``last_at`` and ``n_distinct`` for each distinct range.

    ``ranges`` has a key and two bounds; ranges without points are omitted. ``n_distinct`` counts
    the distinct non-null values in column ``of``. Keys with up to ``max_join_ranges`` ranges use a
    plain join, whose fan-out is at most that number. Other keys are aggregated without that join.
    """
    start, end = between
    ranges = materialize(ranges.select(key, start, end).distinct())
    points = points.select(key, col(at).alias("_instant"), col(of).alias("_value"))
    hot_keys = materialize(
        ranges.groupBy(key).count().filter(col("count") > max_join_ranges)
    )
    max_range_count = hot_keys.agg(F.max("count")).collect()[0][0]

    def summarize_with_join(non_hot_ranges: DataFrame) -> DataFrame:
        joined = lookup_join(points, non_hot_ranges, [key], "inner")
        return (
            joined.filter(col("_instant").between(col(start), col(end)))
            .groupBy(key, start, end)
            .agg(
                count("*").alias("n_points"),
                timestamp_micros(F.min("_instant")).alias("first_at"),
                timestamp_micros(F.max("_instant")).alias("last_at"),
                count_distinct("_value").alias("n_distinct"),
            )
        )

    if max_range_count is None:
        return summarize_with_join(ranges)
    points = materialize(points)
    hot_ranges, hot_points = (
        lookup_join(rows, hot_keys, [key], "left_semi") for rows in (ranges, points)
    )
    totals = sum_over_ranges(
        hot_ranges,
        hot_points,
        [key],
        between=(col(start), col(end)),
        at=col("_instant"),
        sums={"n_points": lit(1)},
    )
    distinct_counts = _count_distinct_in_ranges(
        hot_ranges, hot_points, key, between, max_range_count.bit_length()
    )
    hot_summaries = totals.filter("n_points > 0").join(
        distinct_counts, [key, start, end]
    )
    return summarize_with_join(
        lookup_join(ranges, hot_keys, [key], "left_anti")
    ).unionByName(hot_summaries)


def _union_bounds_and_points(bounds: DataFrame, points: DataFrame) -> DataFrame:
    """Union bounds and points, adding a ``_tie`` tiebreaker so a hot timestamp can be split."""
    events = bounds.unionByName(points, allowMissingColumns=True)
    return events.withColumn("_tie", monotonically_increasing_id())


def _count_distinct_in_ranges(
    ranges: DataFrame,
    points: DataFrame,
    key: str,
    between: tuple[str, str],
    levels: int,
) -> DataFrame:
    """Count distinct values per range by counting only each value's first occurrence in it.

    Each key's ranges are numbered by start time. A point is its value's first occurrence in the
    enclosing ranges numbered above the ``opened`` count at the value's previous occurrence. As in a
    Fenwick tree, one number exceeds another at exactly one bit level where all higher bits agree.
    This turns the inequality into an equality key, at the cost of one row per level.
    """
    start, end = between
    range_starts = ranges.withColumns({"_instant": col(start), "_side": lit(_OPENING)})
    non_null_points = points.dropna().distinct().withColumn("_side", lit(_POINT))
    numbered = ordered_scan(
        _union_bounds_and_points(range_starts, non_null_points),
        [key],
        ["_instant", "_side", "_tie"],
        running={"opened": (col("_side") == _OPENING).cast("bigint")},
    )
    numbered = materialize(numbered)
    with_previous = ordered_scan(
        numbered.filter(col("_side") == _POINT),
        [key, "_value"],
        ["_instant"],
        previous={"opened_before": col("opened")},
    )

    def explode_levels(rows: DataFrame, index_col: str, bit: int) -> DataFrame:
        exploded = rows.withColumn("level", explode(sequence(lit(0), lit(levels))))
        exploded = exploded.withColumn(
            "digits", expr(f"shiftright(coalesce({index_col}, 0), level)")
        )
        return exploded.filter(f"digits % 2 = {bit}").withColumn(
            "digits", shiftright("digits", 1)
        )

    node_keys = [key, "level", "digits"]
    numbered_ranges = numbered.filter(col("_side") == _OPENING)
    partial_counts = sum_over_ranges(
        explode_levels(numbered_ranges, "opened", 1).select(*node_keys, start, end),
        explode_levels(with_previous, "opened_before", 0),
        node_keys,
        between=(col(start), col(end)),
        at=col("_instant"),
        sums={"n": lit(1)},
    )
    return partial_counts.groupBy(key, start, end).agg(F.sum("n").alias("n_distinct"))
