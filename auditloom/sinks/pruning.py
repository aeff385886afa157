"""Compute the time and ID ranges a batch covers, for partition pruning and data skipping.

A single min/max range is not enough: one old redelivery or one incorrect clock would widen it to
cover most of the table.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, timestamp_micros, unix_micros

from auditloom.functions.columns import any_of
from auditloom.functions.times import DAY
from auditloom.sinks.layout import partition_folder

Ranges = list[tuple[int, int]]

_MAX_BUCKETS = 4_096
_MAX_FILTER_RANGES = 32
_MIN_ID_BUCKET_BITS = 6
# 2**28 microseconds is about four minutes.
_MIN_TIME_BUCKET_BITS = 28
_MAX_TIME_MICROS = 1 << 62


@dataclass(frozen=True)
class Period:
    """The time ranges of a day-partitioned table that a batch can affect.

    ``spans`` holds ascending ranges in epoch microseconds. ``untimed`` indicates whether rows with
    a null timestamp are included.
    """

    spans: Ranges
    untimed: bool

    @classmethod
    def around(
        cls, df: DataFrame, time_col: Column | str, margin_us: int = 0
    ) -> "Period":
        """Build a period covering each row's ``time_col``, padded by ``margin_us`` microseconds."""
        spans, has_nulls = _compute_covering_ranges(
            df, unix_micros(time_col), _MIN_TIME_BUCKET_BITS
        )
        return cls(
            [(start - margin_us, end + margin_us) for start, end in spans], has_nulls
        )

    def onwards(self) -> "Period":
        """Return a contiguous, open-ended period with the same start."""
        return Period(
            [(start, _MAX_TIME_MICROS) for start, _ in self.spans[:1]], self.untimed
        )

    def touches(self, day_folder: str) -> bool:
        """Return whether a day partition overlaps the period."""
        if day_folder == partition_folder("day", None):
            return self.untimed
        day = int(np.datetime64(day_folder.removeprefix("day="), "D").astype(np.int64))
        return any(start // DAY <= day <= end // DAY for start, end in self.spans)

    def holds(self, time_col: Column) -> Column:
        """Build a pushdown filter that skips Parquet row groups outside the period."""
        spans = (
            [timestamp_micros(lit(bound)) for bound in span]
            for span in _coalesce_ranges(self.spans)
        )
        in_period = any_of(time_col.between(*span) for span in spans)
        return in_period | time_col.isNull() if self.untimed else in_period


def build_id_pruning_filter(df: DataFrame) -> Column:
    """Build a pushdown filter that skips Parquet row groups that cannot hold any ID in ``df``."""
    ranges, _ = _compute_covering_ranges(df, col("event_id"), _MIN_ID_BUCKET_BITS)
    return any_of(
        col("event_id").between(*bounds) for bounds in _coalesce_ranges(ranges)
    )


def _compute_covering_ranges(
    df: DataFrame, value: Column, bucket_bits: int
) -> tuple[Ranges, bool]:
    """Return a bounded number of ascending ranges covering all values, and whether any is null."""
    buckets = df.groupBy(shiftright(value, bucket_bits)).agg(F.min(value), F.max(value))
    ranges = [bucket[1:] for bucket in buckets.limit(_MAX_BUCKETS + 1).collect()]
    if len(ranges) > _MAX_BUCKETS:
        return _compute_covering_ranges(df, value, bucket_bits + 6)
    return sorted(set(ranges) - {(None, None)}), (None, None) in ranges


def _coalesce_ranges(ranges: Ranges) -> Ranges:
    """Merge ranges across all but the widest gaps to limit the size of the filter expression."""
    gaps = sorted((ranges[i - 1][1] - ranges[i][0], i) for i in range(1, len(ranges)))
    split_indexes = sorted(
        i for overlap, i in gaps[: _MAX_FILTER_RANGES - 1] if overlap < -1
    )
    groups = zip([0, *split_indexes], [*split_indexes, len(ranges)])
    return [
        (ranges[start][0], ranges[end - 1][1]) for start, end in groups if start < end
    ]
