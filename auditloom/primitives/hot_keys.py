"""Detect hot keys, which have too many rows for one task, from a bounded sample.

The sample only affects how work is partitioned, never the results.
"""

from collections.abc import Sequence
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, get, when, xxhash64

from auditloom.functions.columns import array_literal, bucket_index
from auditloom.session import get_min_slice_rows, get_shuffle_partitions

# Slices are hash-partitioned, so several per task are needed to balance the load.
_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 8
_MIN_SPLIT_POINTS = 2


class HotKeys:
    """The hot keys of a DataFrame and the split points that divide each into ordered slices.

    The sample size, and so the number of split points, scales with the shuffle partition count
    rather than the data. ``rows`` is read twice and should be materialized; ``order`` holds integer
    columns. Null keys are treated like any other. An instance is falsy if no key needs splitting.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[Column] = ()
    ):
        self._key = xxhash64(*keys)
        self._position = array(self._key, *order)
        self._cuts = _sample_split_points(rows.select(self._position))

    def __bool__(self) -> bool:
        return bool(self._cuts)

    def has_oversized_tie(self) -> bool:
        """Return whether more rows than fit a slice tie on key and order, so cannot be split."""
        return any(
            point == next_point
            for points in self._cuts.values()
            for point, next_point in pairwise(points)
        )

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return self._key.isin(*self._cuts)

    def n_slices(self) -> Column:
        """Return the number of slices for each row's key."""
        slice_counts = array_literal(
            [len(points) + 1 for points in self._cuts.values()], "bigint"
        )
        key_index = bucket_index(self._key, list(self._cuts), "bigint")
        return when(self.is_hot(), get(slice_counts, key_index - 1)).otherwise(1)

    def slice_number(self) -> Column:
        """Return each row's slice index, increasing in sort order; null unless its key is hot."""
        split_points = [point for points in self._cuts.values() for point in points]
        return when(
            self.is_hot(), bucket_index(self._position, split_points, "array<bigint>")
        )


def _sample_split_points(positions: DataFrame) -> dict[int, list[list[int | None]]]:
    """Map each hot key's hash to its split points, with hashes and points in ascending order."""
    spark = positions.sparkSession
    n_rows = positions.count()
    slice_rows = max(
        n_rows // (_SLICES_PER_TASK * get_shuffle_partitions(spark)),
        get_min_slice_rows(spark),
        1,
    )
    if n_rows <= _MIN_SPLIT_POINTS * slice_rows:
        return {}
    stride = min(_SAMPLES_PER_SLICE, slice_rows)
    sample = [
        position
        for (position,) in positions.sample(stride / slice_rows, seed=0).collect()
    ]
    sample.sort(key=lambda position: [(value is not None, value) for value in position])
    by_key = groupby(sample, key=lambda position: position[0])
    split_points = {key: list(group)[stride::stride] for key, group in by_key}
    return {
        key: points
        for key, points in split_points.items()
        if len(points) >= _MIN_SPLIT_POINTS
    }
