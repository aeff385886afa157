"""How a task takes its texts through the predictors and the mixer."""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from auditloom.llm import arrays
from auditloom.llm.bit_predictors import (
    SEGMENT_BYTES,
    Contexts,
    OddsTable,
    iter_segments,
)
from auditloom.llm.context_counts import build_odds_table_from_lists
from auditloom.llm.mixer import Coder, Mixer, SegmentBatch, arrange_by_byte

_CHUNK_BYTES = 8 << 20
# Lists of rare slots can be far longer than their texts, and their lookup table is larger again.
_LISTED_BYTES = 4 << 20
_MAX_TEXTS_PER_BATCH = 24
_SEGMENT_BATCH_BYTES = 8 * SEGMENT_BYTES
_NGRAMS_PER_BATCH = 1 << 16
# There must be a row for every byte of one turn.
_ROWS = 1 << 20
_ALIGNMENT = 128
# An entry of the index holds the rest of its n-gram's hash, a mark that it is in use, and a row.
_INDEX_BITS = 22
_IN_USE = 1 << _INDEX_BITS - 1


class TextReader:
    """Measures texts, predicting each n-gram once for all the bytes that have it.

    Predictions are kept as bytes and weighted when used, since floats take four times the memory.

    An entry's place in the index and its tag together spell the n-gram, so none is taken for
    another. One that was pushed out, or dropped when the rows ran out, is simply predicted again.
    """

    def __init__(self, contexts: Contexts, frequent: OddsTable, mixer: Mixer):
        self._contexts = contexts
        self._frequent = frequent
        self._coder, self._n_rows = Coder(mixer), 0

    def bits(self, texts: pa.Array, joined: pa.Array) -> np.ndarray:
        """The code length of each text, given its list from :meth:`CorpusOdds.with_rare`."""
        bits = np.empty(len(texts))
        for chunk in _iter_chunks(texts, joined):
            rare = build_odds_table_from_lists(joined[chunk])
            coded = texts[chunk].dictionary_encode()
            distinct = arrays.as_bytes(coded.dictionary)
            found = np.empty(len(distinct))
            for group in _batch_by_length(distinct):
                turns = self._turns(distinct[group], rare)
                found[group] = self._coder.bits_of_each(len(group), turns)
            bits[chunk] = found.take(coded.indices)
        return bits

    def _turns(self, texts: np.ndarray, rare: OddsTable) -> Iterator[SegmentBatch]:
        unread = [iter_segments(text) for text in texts]
        while windows := [
            own for each in unread if (own := next(each, None)) is not None
        ]:
            rows = self._rows(self._contexts.ngrams(np.concatenate(windows)), rare)
            offsets = arrays.lengths_to_offsets([len(own) for own in windows])
            by_text = [rows[start:end] for start, end in pairwise(offsets)]
            yield SegmentBatch(self._inputs, self._gates, windows, by_text)

    def _rows(self, ngrams: np.ndarray, rare: OddsTable) -> np.ndarray:
        """The row of each n-gram's odds. If the rows run out, all are freed for a new start."""
        found = []
        for lot in np.array_split(ngrams, max(len(ngrams) // _NGRAMS_PER_BATCH, 1)):
            places, tags = _hash_indices_and_tags(lot)
            rows = np.bitwise_xor(self._index.take(places), tags, out=tags)
            if len(unknown := np.flatnonzero(rows >= _IN_USE)):
                new, ranks = np.unique(lot.take(unknown), return_inverse=True)
                if self._n_rows + len(new) > _ROWS:
                    self._index[:], self._n_rows = 0, 0
                    return self._rows(ngrams, rare)
                rows[unknown] = self._add(new, rare).take(ranks)
            found.append(rows)
        return np.concatenate(found).view(np.int64)

    def _add(self, ngrams: np.ndarray, rare: OddsTable) -> np.ndarray:
        """Predict the n-grams into the next free rows, and return those."""
        first, self._n_rows = self._n_rows, self._n_rows + len(ngrams)
        inputs, gates = arrange_by_byte(
            self._contexts.predict(self._frequent, rare, ngrams)
        )
        self._inputs[first : self._n_rows], self._gates[first : self._n_rows] = (
            inputs,
            gates,
        )
        rows = np.arange(first, self._n_rows, dtype=np.uint64)
        places, tags = _hash_indices_and_tags(ngrams)
        self._index[places] = tags | rows
        return rows

    @cached_property
    def _index(self) -> np.ndarray:
        return np.zeros(1 << _INDEX_BITS, np.uint64)

    @cached_property
    def _gates(self) -> np.ndarray:
        return np.zeros(_ROWS, np.uint16)

    @cached_property
    def _inputs(self) -> np.ndarray:
        """Rows that start at the processor's cache lines, so that each takes the fewest reads."""
        size = _ROWS * self._contexts.n_orders * 8
        space = np.zeros(size + _ALIGNMENT, np.uint8)
        return (
            space[-space.ctypes.data % _ALIGNMENT :][:size]
            .view(np.int64)
            .reshape(_ROWS, -1)
        )


def _iter_chunks(texts: pa.Array, joined: pa.Array) -> Iterator[slice]:
    """Runs of rows in which both the texts and their lists of rare slots are bounded."""
    for chunk in arrays.iter_chunks(texts, _CHUNK_BYTES):
        for part in arrays.iter_chunks(joined[chunk].fill_null(b""), _LISTED_BYTES):
            yield slice(chunk.start + part.start, chunk.start + part.stop)


def _batch_by_length(texts: np.ndarray) -> Iterator[np.ndarray]:
    """The positions of texts to be read together, longest first. Long ones go in smaller groups."""
    order = np.argsort([-len(text) for text in texts])
    while len(order):
        width = min(len(texts[order[0]]) + 1, SEGMENT_BYTES)
        group, order = np.split(
            order, [min(_SEGMENT_BATCH_BYTES // width, _MAX_TEXTS_PER_BATCH)]
        )
        yield group


def _hash_indices_and_tags(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two parts of each n-gram's hash. An odd factor keeps the hashes distinct."""
    tags = ngrams * arrays.HASH_MULTIPLIER
    places = (tags >> 64 - _INDEX_BITS).view(np.int64)
    tags <<= _INDEX_BITS
    tags |= _IN_USE
    return places, tags
