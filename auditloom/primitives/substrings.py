"""Join texts to the terms they contain, for term lists of any size.

Shuffling every substring of every text is too expensive, as is holding millions of terms in each
task. The terms are therefore hashed into a Bloom filter of bounded size. Tasks scan their texts
with rolling hashes and emit only substrings that pass the filter, and an equi-join with the terms
removes false positives. A more saturated filter yields more candidates but the same result.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, octet_length
from pyspark.sql.types import BinaryType, StructField, StructType

from auditloom.primitives.joins import lookup_join
from auditloom.session import get_max_broadcast_bytes
from auditloom.workspace import materialize

_NAME_CHARACTER = "[A-Za-z0-9_-]"

# A bit array lacks a table's memory overhead, so it may exceed the broadcast limit by this factor.
_FILTER_SIZE_FACTOR = 4
_WORDS_PER_TERM = 8
_MIN_WORDS = 1 << 14
_CHUNK_BYTES = 1 << 17

# The multipliers are odd so that they are invertible modulo 2**64.
_HASH_BASE = 0x100000001B3
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def substring_join(
    texts: DataFrame,
    terms: DataFrame,
    text_col: str = "body",
    lower_texts: bool = False,
) -> DataFrame:
    """Return one row per input row, ``term`` found in its text, and distinct match context.

    The text column is replaced by ``term``, ``before`` and ``after``; the last two hold the one
    byte before and the two bytes after the match, for use by :func:`is_whole_name`.
    Terms are matched literally and may overlap. Null and empty terms are ignored. With
    ``lower_texts``, ASCII letters in the texts are lowercased first.
    """
    term_bytes = col("term").cast("binary").alias("term")
    terms = materialize(terms.filter(col("term") != "").select(term_bytes).distinct())
    broadcast_filters = texts.sparkSession.sparkContext.broadcast(
        _build_term_filters(terms)
    )
    match_fields = [
        StructField(name, BinaryType()) for name in ("term", "before", "after")
    ]
    schema = StructType(texts.drop(text_col).schema.fields + match_fields)

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_filters = [_TermFilter(*fields) for fields in broadcast_filters.value]
        for batch in batches:
            matches = [
                candidate
                for chunk in _iter_chunks(batch[text_col], lower_texts)
                for term_filter in term_filters
                for candidate in term_filter.candidates(chunk)
            ]
            if matches:
                row_indices, *match_values = zip(*matches)
                passthrough_cols = (
                    batch.drop_columns([text_col]).take(pa.array(row_indices)).columns
                )
                match_cols = [pa.array(values, pa.binary()) for values in match_values]
                yield pa.RecordBatch.from_arrays(
                    passthrough_cols + match_cols, schema.names
                )

    candidates = texts.filter(col(text_col) != "").mapInArrow(find_candidates, schema)
    verified = lookup_join(candidates, terms, ["term"], "left_semi")
    return verified.withColumn("term", col("term").cast("string"))


def is_whole_name() -> Column:
    """Return whether a :func:`substring_join` match is a whole name or a dotted name's suffix."""
    extends_left, extends_right = _adjacent_name_flags()
    return ~extends_left & ~extends_right


def is_partial_name() -> Column:
    """Return whether a :func:`substring_join` match starts or ends in the middle of a name.

    A term with a space, slash or dot at one end cannot split a name at that end.
    """
    extends_left, extends_right = _adjacent_name_flags()
    starts_in_name, ends_in_name = (
        col("term").rlike(pattern.format(_NAME_CHARACTER))
        for pattern in (r"\A{}", r"{}\z")
    )
    return (starts_in_name & extends_left) | (ends_in_name & extends_right)


def _adjacent_name_flags() -> tuple[Column, Column]:
    extends_left = col("before").cast("string").rlike(_NAME_CHARACTER)
    return extends_left, col("after").cast("string").rlike(rf"\A\.?{_NAME_CHARACTER}")


class _TextChunk:
    """Consecutive texts concatenated into one byte string, with constant-time substring hashing."""

    def __init__(
        self, data: bytes, offsets: np.ndarray, first_row: int, weights: np.ndarray
    ):
        self.data = data
        self.offsets = offsets
        self.first_row = first_row
        powers, self._scales = weights
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            np.frombuffer(data, np.uint8) * powers[: len(data)], out=self._sums[1:]
        )

    def hashes(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the substrings of the given length at ``starts``."""
        return (self._sums[starts + length] - self._sums[starts]) * self._scales[starts]

    def sliding_hashes(self, length: int) -> np.ndarray:
        """Return the hashes of all substrings of the given length."""
        window_sums = self._sums[length:] - self._sums[:-length]
        return window_sums * self._scales[: len(window_sums)]


class _TermFilter(NamedTuple):
    """A filter for all terms whose byte length is in ``[anchor, 2 * anchor)``.

    The first half of ``words`` maps the hash of a term's first ``anchor`` bytes to a 16-bit length
    mask, so one scan of a text gives the candidate lengths at each offset. The second half is a
    blocked Bloom filter over whole terms that stores all of a term's bits in one word.
    """

    anchor: int
    lengths: list[int]
    words: np.ndarray

    def candidates(self, chunk: _TextChunk) -> set[tuple[int, bytes, bytes, bytes]]:
        """Return (row index, substring, before, after) for each candidate match in the chunk."""
        data = chunk.data
        matches = set()
        half_size = len(self.words) // 2
        masks = self.words.view("<u2").take(
            _hash_to_slot(chunk.sliding_hashes(self.anchor), 4 * half_size)
        )
        prefix_hits = np.flatnonzero(masks)
        masks = masks[prefix_hits]
        for length in self.lengths:
            starts = prefix_hits[(masks & (1 << length % 16)) != 0]
            starts = starts[starts + length <= len(data)]
            word_indices, bits = _term_bits(chunk.hashes(starts, length), half_size)
            starts = starts[(self.words[word_indices] & bits) == bits]
            rows = np.searchsorted(chunk.offsets, starts, side="right") - 1
            positions = np.column_stack(
                [starts, rows, chunk.offsets[rows], chunk.offsets[rows + 1]]
            )
            for start, row, row_start, row_end in positions.tolist():
                if (end := start + length) <= row_end:
                    before = data[max(start - 1, row_start) : start]
                    after = data[end : min(end + 2, row_end)]
                    matches.add((chunk.first_row + row, data[start:end], before, after))
        return matches


def _build_term_filters(terms: DataFrame) -> list[tuple[int, list[int], np.ndarray]]:
    """Build the fields of one :class:`_TermFilter` per anchor length, within a total size limit."""
    lengths, counts = defaultdict(list), Counter()
    for length, count in sorted(terms.groupBy(octet_length("term")).count().collect()):
        lengths[_floor_power_of_two(length)].append(length)
        counts[_floor_power_of_two(length)] += count
    word_limit = _FILTER_SIZE_FACTOR * get_max_broadcast_bytes(terms.sparkSession) // 8
    words_per_term = min(_WORDS_PER_TERM, word_limit / max(counts.total(), 1))
    half_sizes = {
        a: _floor_power_of_two(max(int(n * words_per_term / 2), _MIN_WORDS))
        for a, n in counts.items()
    }

    def hash_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in _iter_chunks(batch["term"])
        ):
            yield from (
                _compute_filter_bits(chunk, anchor, half_size)
                for anchor, half_size in half_sizes.items()
            )

    partial_bits = terms.mapInArrow(
        hash_terms, "anchor bigint, word bigint, bits bigint"
    )
    merged_bits = (
        partial_bits.groupBy("anchor", "word")
        .agg(bit_or("bits").alias("bits"))
        .toArrow()
    )
    term_filters = []
    for anchor, half_size in half_sizes.items():
        anchor_bits = merged_bits.filter(pc.field("anchor") == anchor)
        words = np.zeros(2 * half_size, "<i8")
        words[anchor_bits["word"].to_numpy()] = anchor_bits["bits"].to_numpy()
        term_filters.append((anchor, lengths[anchor], words))
    return term_filters


def _compute_filter_bits(
    terms: _TextChunk, anchor: int, half_size: int
) -> pa.RecordBatch:
    """Return the word indices and bits a chunk of terms sets in one anchor length's filter."""
    lengths = np.diff(terms.offsets)
    in_length_range = lengths // anchor == 1
    starts = terms.offsets[:-1][in_length_range]
    lengths = lengths[in_length_range]
    slots = _hash_to_slot(terms.hashes(starts, anchor), 4 * half_size)
    length_bits = slots // 4, 1 << (slots % 4 * 16 + lengths % 16)
    word_indices, bits = np.hstack(
        [length_bits, _term_bits(terms.hashes(starts, lengths), half_size)]
    )
    return pa.record_batch(
        {
            "anchor": np.full(len(word_indices), anchor),
            "word": word_indices,
            "bits": bits,
        }
    )


def _term_bits(hashes: np.ndarray, half_size: int) -> tuple[np.ndarray, np.ndarray]:
    remixed = ((hashes ^ (hashes >> np.uint64(29))) * np.uint64(_HASH_MULTIPLIER)).view(
        np.int64
    )
    bits = reduce(
        np.bitwise_or,
        (1 << ((remixed >> shift) & 63) for shift in (58, 52, 46, 40, 34)),
    )
    return half_size + _hash_to_slot(hashes, half_size), bits


def _hash_to_slot(hashes: np.ndarray, size: int) -> np.ndarray:
    """Map each hash's leading bits to an index below ``size``, which must be a power of two."""
    return (hashes >> np.uint64(65 - size.bit_length())).view(np.int64)


def _floor_power_of_two(limit: int) -> int:
    """Return the largest power of two not exceeding ``limit``, which must be positive."""
    return 1 << (limit.bit_length() - 1)


def _iter_chunks(column: pa.Array, lowercase: bool = False) -> Iterator[_TextChunk]:
    """Split a column without nulls into chunks of whole texts sized for the CPU cache."""
    column = column.cast(pa.large_binary())
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    _, first_rows = np.unique(offsets[:-1] // _CHUNK_BYTES, return_index=True)
    bounds = [*first_rows.tolist(), len(column)]
    weights = _weights(np.diff(offsets[bounds]).max(initial=0))
    for start, stop in pairwise(bounds):
        chunk_offsets = offsets[start : stop + 1]
        content = data[int(chunk_offsets[0]) : int(chunk_offsets[-1])].to_pybytes()
        yield _TextChunk(
            content.lower() if lowercase else content,
            chunk_offsets - chunk_offsets[0],
            start,
            weights,
        )


def _weights(size: int) -> np.ndarray:
    """Return per-byte powers of the hash base and factors that make hashes offset-independent."""
    bases = np.array([[_HASH_BASE], [pow(_HASH_BASE, -1, 1 << 64)]], np.uint64)
    return np.repeat(bases, size, axis=1).cumprod(axis=1) * np.array(
        [[1], [_HASH_MULTIPLIER]], np.uint64
    )
