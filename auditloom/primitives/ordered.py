"""Skew-tolerant lag, lead and running sums per key.

A window partitioned by host or account sends all rows of a hot key through a single task. This
module splits hot keys into slices by sort order. Each slice is a regular window partition, and
values that cross slice boundaries are propagated through one summary row per slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    last,
    lit,
    max_by,
    min_by,
    rank,
    row_number,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import TimestampType

from auditloom.functions.columns import all_of
from auditloom.primitives.hot_keys import HotKeys
from auditloom.primitives.joins import lookup_join
from auditloom.workspace import materialize

Measures = Mapping[str, Column]


def ordered_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    previous: Measures | None = None,
    following: Measures | None = None,
    running: Measures | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add one column per measure, over a window partitioned by ``keys`` and sorted by ``order``.

    ``previous`` gives an expression's last preceding non-null value and ``following`` its next one;
    applied to a union of two tables, this implements an as-of join. ``running`` gives the sum up to
    and including the current row. ``order`` names integer or timestamp columns; nulls sort first.
    Tied rows cannot be split across slices, so end it with an ID. Null keys form one group.

    ``distinct`` deduplicates the rows before the scan, usually without an extra shuffle.
    """
    previous, following, running = previous or {}, following or {}, running or {}
    rows = materialize(rows)
    order_cols = [_as_integer(rows, name) for name in order]
    hot_keys = HotKeys(rows, keys, order_cols)
    if distinct and hot_keys and (running or hot_keys.has_oversized_tie()):
        # Deduplicate first if duplicates would inflate cross-slice sums or overload a single task.
        rows = materialize(rows.distinct())
        hot_keys = HotKeys(rows, keys, order_cols)

    measures = {**previous, **following, **running}
    sliced = rows.withColumn("_slice", hot_keys.slice_number()) if hot_keys else rows
    partition_keys = [*keys, "_slice"] if hot_keys else keys
    scan_input = (
        _deduplicate_sorted(sliced, partition_keys, order) if distinct else sliced
    )
    scanned = _scan_windows(
        scan_input.withColumns(measures),
        partition_keys,
        order,
        previous,
        following,
        running,
    )
    if not hot_keys:
        return scanned

    hot_rows = sliced.filter(hot_keys.is_hot()).withColumns(measures)
    slice_carries = _compute_slice_carry(
        hot_rows, keys, order, previous, following, running
    )

    # Safe to broadcast: at most two summary rows per split point, which scales with the task count.
    carry = col("_carry")
    same_slice = all_of(col(name).eqNullSafe(carry[name]) for name in [*keys, "_slice"])
    joined = scanned.join(broadcast(slice_carries), same_slice, "left")
    nearest = {name: coalesce(name, carry[name]) for name in (*previous, *following)}
    sums = {name: col(name) + coalesce(carry[name], lit(0)) for name in running}
    return joined.withColumns(nearest | sums).drop("_slice", "_carry")


def lower_medians(counts: DataFrame, key: str, value: str) -> DataFrame:
    """Return each key's ``total`` and exact ``median``, given the ``count`` of each integer value.

    If there are two middle values, the lower one is used.
    """
    counts = materialize(counts)
    cumulative = ordered_scan(counts, [key], [value], running={"up_to": col("count")})
    totals = counts.groupBy(key).agg(F.sum("count").alias("total"))
    upper_half = lookup_join(cumulative, totals, [key]).filter("2 * up_to >= total")
    return upper_half.groupBy(key, "total").agg(F.min(value).alias("median"))


def _deduplicate_sorted(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Drop duplicate rows using a window whose sort order the scan can reuse."""
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    window = Window.partitionBy(*keys).orderBy(*order, *other_cols)
    is_first = row_number().over(window) == rank().over(window)
    return rows.withColumn("_is_first", is_first).filter("_is_first").drop("_is_first")


def _scan_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    previous: Measures,
    following: Measures,
    running: Measures,
) -> DataFrame:
    """Replace each measure column with its lag, lead or running sum within the window partition."""
    window = Window.partitionBy(*keys).orderBy(*order)

    def frame_up_to(end: int) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, end)

    # Use lead because an unbounded following frame takes quadratic time.
    return rows.withColumns(
        {name: last(name, ignorenulls=True).over(frame_up_to(-1)) for name in previous}
        | {
            name: expr(f"lead(`{name}`) IGNORE NULLS").over(window)
            for name in following
        }
        | {name: coalesce(F.sum(name).over(frame_up_to(0)), lit(0)) for name in running}
    )


def _compute_slice_carry(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    previous: Measures,
    following: Measures,
    running: Measures,
) -> DataFrame:
    """Return one ``_carry`` struct per slice with the contributions of the key's other slices."""

    def sort_key_if_not_null(name: str) -> Column:
        return when(col(name).isNotNull(), struct(*order))

    summaries = sliced.groupBy(*keys, "_slice").agg(
        *(max_by(name, sort_key_if_not_null(name)).alias(name) for name in previous),
        *(min_by(name, sort_key_if_not_null(name)).alias(name) for name in following),
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in running),
    )
    with_slice_sums = summaries.withColumns(
        {f"_own_{name}": col(name) for name in running}
    )
    scanned = _scan_windows(
        with_slice_sums, keys, ["_slice"], previous, following, running
    )
    preceding_sums = ((col(name) - col(f"_own_{name}")).alias(name) for name in running)
    return scanned.select(
        struct(*keys, "_slice", *previous, *following, *preceding_sums).alias("_carry")
    )


def _as_integer(rows: DataFrame, name: str) -> Column:
    is_timestamp = isinstance(rows.schema[name].dataType, TimestampType)
    return unix_micros(name) if is_timestamp else col(name).cast("bigint")
