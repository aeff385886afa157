"""Aggregation, ranking and join helpers for count tables that grow with the corpus."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, log2

from auditloom.llm.arrays import HASH_MULTIPLIER, flatten
from auditloom.llm.memory import release_freed_memory
from auditloom.session import get_max_broadcast_bytes, get_shuffle_partitions

Batches = Iterator[pa.RecordBatch]

_BUCKETS_PER_TASK = 4
_HELD_ROWS = 1 << 20
_BINS_PER_OCTAVE = 16
# Arrays of these types are shuffled as binary values, which Spark copies in bulk.
_NUMPY_DTYPES = {"bigint": np.int64, "tinyint": np.int8}


def sum_counts(
    rows: DataFrame,
    count_partition: Callable[[Batches], Batches],
    key_types: dict[str, str],
    hash_keys: Callable[[pa.RecordBatch], np.ndarray],
) -> DataFrame:
    """Apply ``count_partition`` to each partition and sum the resulting counts ``n`` by key.

    ``key_types`` maps the columns before ``n`` to their types, and ``hash_keys`` must return equal
    hashes for equal keys. Keys rarely repeat within a task, so Spark's partial aggregation would
    not help. Counts are shuffled as one array per hash bucket, far cheaper than one row per key.
    """
    column_types = key_types | {"n": "bigint"}
    n_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(rows.sparkSession)

    def bucket_counts(batches: Batches) -> Batches:
        release_freed_memory()
        for counts in filter(len, count_partition(batches)):
            buckets = (hash_keys(counts) * HASH_MULTIPLIER >> 32) * n_buckets >> 32
            order = buckets.astype(np.min_scalar_type(n_buckets)).argsort(kind="stable")
            bucket_sizes = np.bincount(buckets.view(np.int64))
            nonempty_buckets, counts = np.flatnonzero(bucket_sizes), counts.take(order)
            offsets = np.append(0, bucket_sizes[nonempty_buckets].cumsum())
            packed = {
                name: _pack_values(counts[name], kind, offsets)
                for name, kind in column_types.items()
            }
            yield pa.record_batch({"bucket": nonempty_buckets} | packed)
        release_freed_memory()

    def unpack_batch(batch: pa.RecordBatch) -> pa.Table:
        return pa.table(
            {
                name: _unpack_values(batch[name], kind)
                for name, kind in column_types.items()
            }
        )

    def sum_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from sum_by_key(map(unpack_batch, batches), list(key_types)).to_batches()

    packed_schema = ", ".join(
        f"{name} binary" if kind in _NUMPY_DTYPES else f"{name} array<{kind}>"
        for name, kind in column_types.items()
    )
    output_schema = ", ".join(f"{name} {kind}" for name, kind in column_types.items())
    bucketed_df = rows.mapInArrow(bucket_counts, f"bucket bigint, {packed_schema}")
    return bucketed_df.groupBy("bucket").applyInArrow(sum_bucket, output_schema)


def frequency_bin() -> Column:
    """Return the 1-based log-scale bin of the count ``n``. There are few enough bins to collect."""
    return floor(log2("n") * _BINS_PER_OCTAVE) + 1


def hint_hash_join_if_small(table: DataFrame, n_bytes: int) -> DataFrame:
    """Add a shuffle hash join hint to a table of distinct keys if its partitions are small."""
    n_partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_small = n_bytes <= n_partitions * get_max_broadcast_bytes(table.sparkSession)
    return table.hint("shuffle_hash") if is_small else table


def sum_by_key(partial_counts: Iterable[pa.Table], keys: list[str]) -> pa.Table:
    """Sum ``n`` by key incrementally, so memory scales with distinct keys rather than tasks."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by(keys, use_threads=False)
        return groups.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})

    buffer, n_new_rows = [], 0
    for table in partial_counts:
        buffer.append(table)
        if (n_new_rows := n_new_rows + len(table)) >= max(_HELD_ROWS, len(buffer[0])):
            buffer, n_new_rows = [merge_counts(buffer)], 0
    return merge_counts(buffer)


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``values`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _pack_values(values: pa.Array, kind: str, offsets: np.ndarray) -> pa.Array:
    if kind in _NUMPY_DTYPES:
        return as_binary(np.asarray(values, _NUMPY_DTYPES[kind]), offsets)
    return pa.ListArray.from_arrays(offsets, values)


def _unpack_values(packed: pa.Array, kind: str) -> np.ndarray | pa.Array:
    return (
        flatten(packed)[0].view(_NUMPY_DTYPES[kind])
        if kind in _NUMPY_DTYPES
        else packed.flatten()
    )
