"""Column expressions and transformations shared by the corpus operators."""

from collections.abc import Callable
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from auditloom.llm.arrays import iter_chunks
from auditloom.primitives.joins import fits_broadcast
from auditloom.workspace import materialize

_SAMPLE_HASH_RANGE = 1 << 62


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def document_key() -> Column:
    """Build a document join key that works even when ids are null or shared by several texts."""
    return struct("doc_id", xxhash64(sanitized_text()).alias("text_hash"))


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_spare{suffix}") not in existing_names
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], result_type: str, chunk_bytes: int
) -> Column:
    """Apply ``func`` to the texts in chunks of ``chunk_bytes`` to bound memory usage."""

    @arrow_udf(result_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunks(texts, chunk_bytes)]
        )

    return apply(sanitized_text())


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns.

    The struct passes through a one-row generator, so downstream filters cannot re-evaluate it.
    """
    temp_name = unused_column_name(df)
    exploded_df = df.select("*", explode(array(struct_col)).alias(temp_name))
    field_names = exploded_df.schema[temp_name].dataType.names
    return exploded_df.withColumns(
        {field: col(temp_name)[field] for field in field_names}
    ).drop(temp_name)


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, based on the hash of ``key``."""
    sample_hash = pmod(xxhash64(key), _SAMPLE_HASH_RANGE)
    # Pre-filter to keep the sort input close to max_rows, regardless of the partition count.
    threshold = min(
        _SAMPLE_HASH_RANGE,
        _SAMPLE_HASH_RANGE * (max_rows + max_rows // 4 + 100) // max(df.count(), 1),
    )
    return df.filter(sample_hash < threshold).orderBy(sample_hash).limit(max_rows)


def filter_by_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Filter documents with a ``semi`` or ``anti`` join to ``keys_df`` on :func:`document_key`.

    The texts are shuffled only if the measured size of the keys is too large to broadcast.
    """
    key_name = unused_column_name(docs)
    keys_df = materialize(keys_df.toDF(key_name))
    keys_df = broadcast(keys_df) if fits_broadcast(keys_df) else keys_df
    return docs.join(keys_df, document_key() == col(key_name), how)
