"""Exact deduplication in three stages, to avoid data skew from large duplicate groups.

Rows are deduplicated first within a task's batch, then within each salted group of their digest,
and finally across salts. Digests only co-locate rows: every stage compares full texts, so a hash
collision cannot merge different texts.

Resolved rows drop their text before the next shuffle. Only hot digests get more than one salt, so
all others are resolved in the second stage and their texts are shuffled only once.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc,
    lit,
    pmod,
    posexplode,
    regexp_replace,
    row_number,
    sha2,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from auditloom.llm.arrays import iter_chunks
from auditloom.llm.documents import sanitized_text
from auditloom.session import get_shuffle_partitions

Normalizer = Callable[[Column], Column]

_LOCAL_COMBINE_BYTES = 16 << 20
# Adjacent ids tend to be in the same file. Giving them the same salt allows a map-side combine.
_IDS_PER_SALT_BITS = 12
_UNSALTED = -1
_SAMPLES_PER_TASK = 64
_HOT_KEY_MIN_SAMPLES = 4


def collapse_white_space(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return regexp_replace(text, r"(?! [^ \x09-\x0D])[ \x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of a string or binary column as lowercase hex."""
    return sha2(text, 256)


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Normalizer = collapse_white_space,
    digest: Normalizer = sha256,
    n_salts: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text ``digest`` per row.

    Rows are grouped by their text after ``normalize``; null is treated as empty. Exactly one row
    per group is ``kept``, one with the smallest id (nulls last). Fully identical rows are treated
    like any other duplicates. Only ``doc_id`` and ``text`` are read.
    """
    salted_df = _deduplicate_salted(
        docs.select("doc_id", "text"), normalize, digest, n_salts
    )
    unresolved_row = when(col("salt") != _UNSALTED, col("row"))
    resolved_df = _deduplicate_across_salts(
        salted_df.withColumn("row", unresolved_row), normalize
    )
    salt_window = Window.partitionBy("digest", "salt", "salt_winner")
    group_result = when(col("won_salt"), struct(col("winner").alias("keep_id"), "size"))
    members_df = resolved_df.withColumn(
        "outcome", F.max(group_result).over(salt_window)
    ).select(
        "outcome.*", "won", "digest", posexplode("members").alias("place", "doc_id")
    )
    return members_df.selectExpr(
        "doc_id", "keep_id", "size AS group_size", "won AND place = 0 AS kept", "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalize: Normalizer = collapse_white_space,
    digest: Normalizer = sha256,
    n_salts: int = 256,
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all columns unchanged."""
    survivors_df = _deduplicate_salted(docs, normalize, digest, n_salts).filter("won")
    # Both branches read the same shuffle files.
    unsalted_df = survivors_df.filter(col("salt") == _UNSALTED).select("row.*")
    hot_key_df = _deduplicate_across_salts(
        survivors_df.filter(col("salt") != _UNSALTED), normalize
    )
    return unsalted_df.union(hot_key_df.filter("won").select("row.*"))


def _deduplicate_salted(
    docs: DataFrame, normalize: Normalizer, digest: Normalizer, n_salts: int
) -> DataFrame:
    """Combine duplicates locally into ``members``, then flag one per salted group as ``won``."""
    content = normalize(sanitized_text())
    keyed_df = docs.select(struct("*").alias("row"), "doc_id", content.alias("content"))
    keyed_df = keyed_df.withColumn("digest", digest(col("content")))
    # The salt is deterministic per row, so a retried task sends each row to the same partition.
    id_block = shiftright(col("doc_id").cast("bigint"), _IDS_PER_SALT_BITS)
    is_hot_key = col("digest").isin(_sample_hot_keys(docs, digest(content)))
    salt = when(is_hot_key, pmod(xxhash64(id_block), n_salts)).otherwise(_UNSALTED)
    keyed_df = keyed_df.withColumn("salt", salt)

    schema = keyed_df.drop("content").withColumn("members", array("doc_id")).schema
    combined_df = keyed_df.mapInArrow(_combine_locally, schema.toNullable())
    combined_df = combined_df.withColumns({"size": size("members"), "won": lit(True)})
    return _combine_duplicates(combined_df, col("salt"), normalize)


def _deduplicate_across_salts(salted_df: DataFrame, normalize: Normalizer) -> DataFrame:
    """Deduplicate each digest's survivors across salts. Other rows stay in their salted group."""
    df = salted_df.withColumns({"salt_winner": col("winner"), "won_salt": col("won")})
    is_resolved = ~col("won") | (col("salt") == _UNSALTED)
    return _combine_duplicates(
        df, when(is_resolved, struct("salt", "salt_winner")), normalize
    )


def _sample_hot_keys(df: DataFrame, key: Column) -> list:
    """Find keys frequent enough to cause skew. The sample affects performance, not results."""
    n_samples = _SAMPLES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    sample_df = df.sample(min(n_samples / max(df.count(), 1), 1.0), seed=0)
    hot_keys_df = (
        sample_df.groupBy(key).count().filter(col("count") >= _HOT_KEY_MIN_SAMPLES)
    )
    return [row[0] for row in hot_keys_df.collect()]


def _combine_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep each chunk's lowest-id row per content and salt, and collect the group's sorted ids."""
    for input_batch in batches:
        for chunk in iter_chunks(input_batch["content"], _LOCAL_COMBINE_BYTES):
            batch = input_batch[chunk]
            keys = {
                "content": batch["content"].dictionary_encode().indices,
                "salt": batch["salt"],
            }
            table = pa.table(
                {**keys, "doc_id": batch["doc_id"], "at": np.arange(len(batch))}
            )
            grouped = table.sort_by("doc_id").group_by(list(keys), use_threads=False)
            groups = grouped.aggregate([("at", "first"), ("doc_id", "list")])
            deduplicated = batch.drop_columns("content").take(
                groups["at_first"].combine_chunks()
            )
            yield deduplicated.append_column(
                "members", groups["doc_id_list"].combine_chunks()
            )


def _combine_duplicates(
    df: DataFrame, partition_key: Column, normalize: Normalizer
) -> DataFrame:
    """Pick the id to keep (``winner``) and sum ``size`` per digest, partition key and content."""
    n_candidates = count("*").over(Window.partitionBy("digest", "venue"))
    candidates_df = df.withColumns({"venue": partition_key, "text": col("row.text")})
    # Most digests have a single row, whose text does not need to be normalized again.
    candidates_df = candidates_df.withColumn("rivals", n_candidates)
    candidates_df = candidates_df.withColumn(
        "content", when(col("rivals") > 1, normalize(sanitized_text()))
    )
    dedup_window = Window.partitionBy("digest", "venue", "content")
    dedup_window = dedup_window.orderBy(desc("won"), asc_nulls_last("doc_id"))
    unbounded_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    result_columns = {
        "winner": F.min("doc_id").over(unbounded_window),
        "size": F.sum(when(col("won"), col("size"))).over(unbounded_window),
        "won": col("won") & (row_number().over(dedup_window) == 1),
    }
    result_df = candidates_df.withColumns(result_columns).drop(
        "venue", "text", "rivals", "content"
    )
    return result_df.withColumn("row", when(col("won"), col("row")))
