"""Skew-aware joins that broadcast when the measured size allows and salt hot keys otherwise."""

from collections.abc import Callable, Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from auditloom.primitives.hot_keys import HotKeys
from auditloom.session import (
    get_max_broadcast_bytes,
    get_min_slice_rows,
    get_shuffle_partitions,
)
from auditloom.workspace import materialize

Join = Callable[[DataFrame], DataFrame]

_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def fits_broadcast(rows: DataFrame, size_factor: int = 1) -> bool:
    """Check if materialized rows can be broadcast at ``size_factor`` times their JSON size."""
    if rows not in _size_cache:
        row_bytes = octet_length(to_json(struct("*"), {"ignoreNullFields": "false"}))
        _size_cache[rows] = rows.agg(F.sum(row_bytes)).collect()[0][0] or 0
    return _size_cache[rows] * size_factor <= get_max_broadcast_bytes(rows.sparkSession)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts``, whose keys may be heavily skewed, to a lookup table with few rows per key.

    Broadcasts the lookup table if its measured size allows, to avoid shuffling the facts; otherwise
    uses :func:`skewed_join`. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    return skewed_join(materialize(facts), lookup, keys, how)


def selective_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an inner :func:`lookup_join` optimized for the case where few fact rows match.

    If the lookup table is too large to broadcast, a bitmap of its keys filters out most facts
    before the shuffle. The bitmap's size depends on the broadcast limit, not on the table.
    """
    lookup = materialize(lookup)
    if not fits_broadcast(lookup):
        n_words = get_max_broadcast_bytes(lookup.sparkSession) // 16 + 1
        key_hash = xxhash64(*keys)
        word_index = pmod(shiftright(key_hash, 6), n_words)
        bit_mask = call_function("shiftleft", lit(1).cast("bigint"), pmod(key_hash, 64))
        aligned = _align_key_types(facts, lookup, keys)
        bitmap = aligned.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
        might_match = (word_index == col("_word")) & (
            col("_bits").bitwiseAND(bit_mask) != 0
        )
        facts = facts.join(broadcast(bitmap), might_match, "left_semi")
    return lookup_join(facts, lookup, keys, "inner")


def skewed_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join, salting hot keys of the materialized ``facts`` to spread them over tasks.

    The lookup rows of a hot key are replicated once per salt value.
    """
    return _build_salted_join(facts, keys, how)(lookup)


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join two DataFrames whose keys may be skewed on either or both sides.

    A hot key's cross product is split into tiles of bounded size that are distributed over tasks.
    Both sides are read twice and should be materialized.
    """
    tagged_keys = left.selectExpr(*keys, "true AS _left").union(
        right.selectExpr(*keys, "false")
    )
    tile_rows = max(get_min_slice_rows(left.sparkSession), 1)
    grid_sizes = tagged_keys.groupBy(*keys).agg(
        expr(f"ceil(count_if(_left) / {tile_rows}) AS _row"),
        expr(f"ceil(count_if(NOT _left) / {tile_rows}) AS _column"),
    )
    grid_sizes = materialize(grid_sizes.filter("_row * _column > 1"))
    if grid_sizes.count() == 0:
        return left.join(right, list(keys))
    tile_keys = [*keys, "_row", "_column"]

    def assign_tiles(rows: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        with_grid = lookup_join(rows, grid_sizes, keys).fillna(
            1, [salt_col, replica_col]
        )
        salted = with_grid.withColumn(salt_col, pmod(xxhash64(*rows.columns), salt_col))
        replicated = salted.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )
        return replicated.repartition(
            get_shuffle_partitions(rows.sparkSession), *tile_keys
        )

    joined = assign_tiles(left, "_row", "_column").join(
        assign_tiles(right, "_column", "_row"), tile_keys
    )
    return joined.drop("_row", "_column")


def prepare_iterative_join(facts: DataFrame, keys: Sequence[str]) -> Join:
    """Build a reusable inner join against fixed ``facts``, detecting their hot keys only once.

    Neither side is broadcast, however small, to avoid collecting it to the driver every iteration.
    """
    join = _build_salted_join(materialize(facts), keys, "inner")
    return lambda lookup: join(lookup.hint("merge"))


def _build_salted_join(facts: DataFrame, keys: Sequence[str], how: str) -> Join:
    hot_keys = HotKeys(facts, keys)
    if not hot_keys:
        return lambda lookup: facts.join(lookup, list(keys), how)
    n_salts = hot_keys.n_slices()
    # Row IDs of a checkpoint are stable across attempts, so a retried task assigns the same salts.
    salted = facts.withColumn(
        "_salt", pmod(xxhash64(monotonically_increasing_id()), n_salts)
    )

    def join(lookup: DataFrame) -> DataFrame:
        all_salts = explode(sequence(lit(0), n_salts - 1))
        replicated = _align_key_types(facts, lookup, keys).withColumn(
            "_salt", all_salts
        )
        return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")

    return join


def _align_key_types(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the lookup table's join keys to their types in ``facts``, as hashes depend on type."""
    key_types = facts.select(*keys).dtypes
    return lookup.withColumns(
        {key: col(key).try_cast(dtype) for key, dtype in key_types}
    )
