"""Find benchmark passages in documents with a prefix-filtered set join.

Each benchmark item is split into sliding windows, each represented as a set of positional
shingles. A document span that contains ``needed`` of a window's ``n`` shingles must contain at
least one of any ``n - needed + 1`` of them. Only that prefix, ordered by ascending corpus
frequency, is joined to the documents. Length and position filters then prune the candidates, and
the rest are verified word by word, so hash collisions and filters cannot cause false matches.

The texts are scanned twice and never shuffled. A bounded-size bitmap filters out non-matching
shingles on the map side; the benchmark itself may be of any size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
)

from auditloom.functions.text import ascii_lower
from auditloom.llm import arrays
from auditloom.llm.documents import (
    document_key,
    filter_by_key,
    map_texts,
    sanitized_text,
)
from auditloom.primitives.joins import lookup_join
from auditloom.workspace import materialize

# A word is a run of digits, lowercase ASCII letters and non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_BYTES = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_MAX_BITMAP_BITS = 28
_CHUNK_BYTES = 2 << 20
_PROBES_PER_BATCH = 20_000


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching a benchmark item in a document.

    A window has ``window_words`` consecutive words; a shorter item is one window. It matches a
    document span of equal length with at least a ``min_containment`` fraction of its shingles at
    the same offsets. With the default of 1, the words must be identical.
    """

    window_words: int = 10
    shingle_words: int = 3
    min_containment: float = 1.0

    def __post_init__(self):
        if not (
            0 < self.shingle_words <= self.window_words
            and 0 < self.min_containment <= 1
        ):
            raise ValueError(f"No window can occur under {self}")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_spans``, ``n_hit`` and sorted ``item_ids`` per row.

    ``benchmark`` has ``item_id`` and ``text`` columns. Spans are maximal runs of matched words,
    zero-based and end-exclusive, and ``n_hit`` is their total length. ASCII case and punctuation
    are ignored. Null and empty texts have no words in either input. Duplicate documents each get
    an output row; duplicate items count once, and items with a null id can match but are omitted
    from ``item_ids``. No other columns are read.
    """
    windows_df = materialize(_build_benchmark_windows(benchmark, config))
    lengths_df, hits_df = _find_occurrences(docs, windows_df, config)
    hits_df = materialize(hits_df.distinct())
    item_hits_df = lookup_join(
        hits_df.select("key", "text").distinct(), windows_df, ["text"], "inner"
    )
    item_ids_df = item_hits_df.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return lengths_df.join(
        _merge_hit_spans(hits_df).join(item_ids_df, "key"), "key", "left"
    ).selectExpr(
        "key.doc_id",
        "n_words",
        "coalesce(hit_spans, array()) AS hit_spans",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a match; the rest are unchanged."""
    _, hits_df = _find_occurrences(
        docs, _build_benchmark_windows(benchmark, config), config
    )
    return filter_by_key(docs, hits_df.select("key").distinct(), "anti")


def _build_benchmark_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return the ``item_id`` and space-joined ``text`` of each item's distinct sliding windows."""
    words = regexp_extract_all(ascii_lower(sanitized_text()), lit(_WORD), 0).alias(
        "words"
    )
    items_df = benchmark.select("item_id", words)
    last_start = greatest(size("words") - config.window_words + 1, lit(1))
    exploded_df = items_df.withColumn("start", explode(sequence(lit(1), last_start)))
    text = array_join(F.slice("words", col("start"), config.window_words), " ")
    return (
        exploded_df.select("item_id", text.alias("text"))
        .filter("text != ''")
        .distinct()
    )


def _find_occurrences(
    docs: DataFrame, windows_df: DataFrame, config: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: ``n_words`` per row, and window, ``start`` and ``end`` per hit."""
    keyed_df = docs.select(document_key().alias("key"), sanitized_text().alias("text"))
    prefixes_df = materialize(_select_prefix_shingles(keyed_df, windows_df, config))
    probes_df = materialize(
        _ShingleFilter(prefixes_df).probes(keyed_df, config.window_words)
    )
    candidates_df = lookup_join(
        probes_df.filter("token IS NOT NULL"), prefixes_df, ["token"], "inner"
    )
    aligned_df = candidates_df.withColumn("start", col("position") - col("offset"))
    in_bounds_df = aligned_df.filter(
        "length <= n_words AND start BETWEEN 0 AND n_words - length"
    )
    hits_df = in_bounds_df.filter(_is_contained(config))
    lengths_df = probes_df.filter("token IS NULL").select("key", "n_words")
    return lengths_df, hits_df.selectExpr(
        "key", "text", "start", "start + length AS end"
    )


def _select_prefix_shingles(
    docs: DataFrame, windows_df: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Select each distinct window's rarest shingles, enough that any match must contain one."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        words, text_indices, word_hashes = _tokenize_and_hash(texts)
        tokens = np.zeros(len(texts), np.uint64)
        for width in range(1, config.shingle_words + 1):
            positions, ngram_hashes = arrays.hash_ngrams(
                word_hashes, text_indices, width
            )
            is_full_text = words.per_text[text_indices[positions]] == width
            tokens[text_indices[positions[is_full_text]]] = ngram_hashes[is_full_text]
        return pa.array(tokens.view(np.int64))

    tokenized_df = windows_df.selectExpr(
        "text AS window", "split(text, ' ') AS words"
    ).distinct()
    tokenized_df = tokenized_df.withColumn(
        "width", least(size("words"), lit(config.shingle_words))
    )
    n_shingles = size("words") - col("width") + 1
    exploded_df = tokenized_df.withColumn(
        "offset", explode(sequence(lit(0), n_shingles - 1))
    )
    exploded_df = exploded_df.withColumn(
        "text", expr("array_join(slice(words, offset + 1, width), ' ')")
    )
    min_matches = greatest(
        ceil(F.round(n_shingles * config.min_containment, 9)), lit(1)
    )
    shingles_df = exploded_df.select(
        map_texts(hash_shingles, "bigint", _CHUNK_BYTES).alias("token"),
        col("window").alias("text"),
        size("words").alias("length"),
        min_matches.alias("needed"),
        "width",
        "offset",
    )
    shingles_df = materialize(shingles_df)
    frequencies_df = lookup_join(
        shingles_df, _ShingleFilter(shingles_df).frequencies(docs), ["token"]
    )
    rarity_rank = row_number().over(
        Window.partitionBy("text").orderBy("frequency", "offset")
    )
    ranked_df = frequencies_df.withColumn("rarity", rarity_rank)
    return ranked_df.filter("rarity <= length - width - needed + 2").drop(
        "rarity", "frequency"
    )


def _is_contained(config: OverlapConfig) -> Column:
    """Check whether a candidate span has enough of the window's shingles at the same offsets."""
    span_start = config.window_words - col("offset")
    actual = F.slice(split("context", " "), span_start, col("length"))
    expected = split("text", " ")
    starts = sequence(lit(1), col("length") - col("width") + 1)

    def shingle_matches(start: Column) -> Column:
        return F.slice(actual, start, col("width")) == F.slice(
            expected, start, col("width")
        )

    return (actual == expected) | (
        size(F.filter(starts, shingle_matches)) >= col("needed")
    )


def _merge_hit_spans(hits_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent hits into ``hit_spans`` of ``n_hit`` words."""
    doc_window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = hits_df.select(
        "key", "start", "end", (col("start") > prev_max_end).alias("after_gap")
    )
    numbered_df = flagged_df.withColumn("span", count_if("after_gap").over(doc_window))
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    return (
        numbered_df.groupBy("key", "span")
        .agg(*bounds)
        .groupBy("key")
        .agg(
            sort_array(collect_list(struct("start", "end"))).alias("hit_spans"),
            F.sum(col("end") - col("start")).alias("n_hit"),
        )
    )


class _ShingleFilter:
    """Bitmap filter that tests document shingles against ``token`` hashes. No false negatives."""

    def __init__(self, tokens: DataFrame):
        n_tokens, self._widths = tokens.agg(count("*"), collect_set("width")).first()
        self._bits = min(n_tokens.bit_length() + 12, _MAX_BITMAP_BITS)
        bit_index = f"shiftrightunsigned(token, {64 - self._bits})"
        bitmap_words = tokens.groupBy(expr(f"{bit_index} DIV 64"))
        bitmap_words = bitmap_words.agg(
            expr(f"bit_or(shiftleft(1L, int({bit_index} % 64)))")
        ).toArrow()
        self._bitmap = np.zeros(1 << (self._bits - 6), np.uint64)
        self._bitmap[bitmap_words[0].to_numpy()] = (
            bitmap_words[1].to_numpy().view(np.uint64)
        )

    def frequencies(self, docs: DataFrame) -> DataFrame:
        """Return the corpus ``frequency`` of each ``token`` that passes the filter."""

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, _, _, tokens in self._scan(batches):
                yield pa.record_batch(list(np.unique_counts(tokens)), ["token", "n"])

        counts_df = docs.select("text").mapInArrow(
            count_tokens, "token bigint, n bigint"
        )
        return counts_df.groupBy("token").agg(F.sum("n").alias("frequency"))

    def probes(self, docs: DataFrame, window_words: int) -> DataFrame:
        """Return each ``token`` that passes the filter with its ``position`` and ``context`` words.

        Each document also emits one row with a null token to report its ``n_words``.
        """
        schema = docs.select("key").schema
        for name in ("n_words", "token", "position"):
            schema = schema.add(name, "long")
        context_offsets = np.arange(1 - window_words, window_words)

        def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, words, positions, tokens in self._scan(batches):
                nulls = pa.nulls(len(batch), pa.int64())
                doc_columns = {"key": batch["key"], "n_words": pa.array(words.per_text)}
                yield pa.record_batch(
                    doc_columns
                    | {
                        "token": nulls,
                        "position": nulls,
                        "context": nulls.cast(pa.string()),
                    }
                )
                vocabulary = words.spellings.cast(pa.string())
                for start in range(0, len(tokens), _PROBES_PER_BATCH):
                    probe_positions = positions[start : start + _PROBES_PER_BATCH]
                    text_indices = (
                        words.text_offsets.searchsorted(probe_positions, "right") - 1
                    )
                    context_ids = words.ids.take(
                        probe_positions[:, None] + context_offsets, mode="clip"
                    ).ravel()
                    list_offsets = np.arange(len(probe_positions) + 1) * len(
                        context_offsets
                    )
                    context = pa.ListArray.from_arrays(
                        list_offsets, vocabulary.take(context_ids)
                    )
                    yield pa.record_batch(
                        {
                            name: column.take(text_indices)
                            for name, column in doc_columns.items()
                        }
                        | {"token": tokens[start : start + _PROBES_PER_BATCH]}
                        | {
                            "position": probe_positions
                            - words.text_offsets[text_indices]
                        }
                        | {"context": pc.binary_join(context, " ")}
                    )

        return docs.mapInArrow(build_probes, schema.add("context", "string"))

    def _scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield each chunk, its words, and the positions and hashes of its candidate shingles."""
        for batch in batches:
            for chunk in arrays.iter_chunks(batch["text"], _CHUNK_BYTES):
                words, text_indices, word_hashes = _tokenize_and_hash(
                    batch["text"][chunk]
                )
                ngrams = [
                    arrays.hash_ngrams(word_hashes, text_indices, width)
                    for width in self._widths or [1]
                ]
                positions, tokens = map(np.concatenate, zip(*ngrams))
                bit_indices = tokens >> (64 - self._bits)
                is_candidate = (
                    self._bitmap.take((bit_indices >> 6).view(np.int64))
                    >> (bit_indices & 63)
                    & 1
                    == 1
                )
                yield batch[chunk], words, positions[is_candidate], tokens[
                    is_candidate
                ].view(np.int64)


def _tokenize_and_hash(
    texts: pa.Array,
) -> tuple[arrays.TokenizedTexts, np.ndarray, np.ndarray]:
    words = arrays.split_words(pc.ascii_lower(texts), _WORD_BYTES)
    return (
        words,
        arrays.parent_indices(words.text_offsets),
        arrays.hash_values(words.spellings)[words.ids],
    )
