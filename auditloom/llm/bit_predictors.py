"""Bit-level predictors conditioned on the preceding bytes of a text.

Each byte is encoded as two nibbles. Every context has its own slots, which count the nibbles that
followed it and provide the odds for each of their four bits. All odds refer to the observed bit
value, so a table cell packs the four odds of its nibble and a single lookup covers four bits.
"""

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from auditloom.llm.arrays import HASH_MULTIPLIER, flatten

NIBBLES = 16
# Log odds are quantized to one byte, in steps of 1/16.
ODDS_SCALE = 16

# Sentinel byte that never occurs in UTF-8. It pads the initial context and marks the end of a text.
_BOUNDARY = b"\xff"
_HISTORY_BYTES = 7
# Texts are processed in segments to keep arrays small. A position in a segment fits in 16 bits.
SEGMENT_BYTES = 1 << 15
_POSITIONS = np.arange(SEGMENT_BYTES, dtype=np.uint64)
_REPEAT_ORDER = 6
_REPEAT_CONTEXT_MASK = np.uint64((1 << 64) - (1 << 64 - 8 * _REPEAT_ORDER))
_PSEUDOCOUNT = 0.4

# The four levels of a nibble's binary tree have 2, 4, 8 and 16 branches.
BRANCHES = 30
_ROWS_PER_BATCH = 2_000

# A byte's match code is the number of leading bits predicted correctly, or 9 for no prediction.
N_MATCHES = 10
_MATCHES = np.int8([8 - xor.bit_length() for xor in range(256)] + [9])
# Indexed by match code: one vote per bit, up to and including the first mismatch.
_VOTES = np.int8([([1] * n + [-1] + [0] * 7)[:8] for n in range(9)] + [[0] * 8]).view(
    np.int64
)


def iter_segments(text: bytes) -> Iterator[np.ndarray]:
    """Yield segments of 64-bit sliding windows, one window per byte plus one for the end marker.

    Each window holds the current byte in its most significant byte and the history below it.
    """
    padded = _BOUNDARY * _HISTORY_BYTES + text + _BOUNDARY
    windows = np.ndarray(len(text) + 1, "<u8", padded, strides=(1,))
    for start in range(0, len(windows), SEGMENT_BYTES):
        yield windows[start : start + SEGMENT_BYTES].copy()


class MatchModel:
    """Tracks the byte that last followed each context in one text, with unlimited lookback."""

    def __init__(self):
        # Packed (context, byte) entries in runs sorted by context. Later runs are newer and shorter.
        self._runs: list[np.ndarray] = []

    def votes(self, windows: np.ndarray) -> np.ndarray:
        """Return a vote per bit of the next segment: 1 (match), -1 (mismatch) or 0 (no vote)."""
        return match_votes(self.matches(windows))

    def matches(self, windows: np.ndarray) -> np.ndarray:
        """Return the match code for each byte of the next segment and update the history."""
        # Sorting packed (context, position) keys places each context after its previous occurrence.
        contexts = windows << 8 & _REPEAT_CONTEXT_MASK
        sort_keys = contexts | _POSITIONS[: len(windows)]
        sort_keys.sort()
        positions = sort_keys.view(np.int64) & 0xFFFF
        entries = (contexts >> 8 | windows >> 56).view(np.int64).take(positions)
        diffs = np.empty(len(entries), np.int64)
        diffs[:1] = 256
        np.bitwise_xor(entries[1:], entries[:-1], out=diffs[1:])
        for run in reversed(self._runs):
            unmatched = np.flatnonzero(diffs >= 256)
            run_indices = run.searchsorted(entries[unmatched] | 0xFF, "right") - 1
            diffs[unmatched] = entries[unmatched] ^ run.take(run_indices)
        matches = np.empty(len(windows), np.int8)
        matches[positions] = _MATCHES.take(diffs, mode="clip")
        self._remember(entries)
        return matches

    def _remember(self, entries: np.ndarray) -> None:
        # Merge only runs of similar size to avoid quadratic time on long texts.
        while self._runs and len(self._runs[-1]) < 2 * len(entries):
            entries = np.append(self._runs.pop(), entries)
            entries = entries[np.argsort(entries >> 8, kind="stable")]
            entries = entries[np.append(entries[1:] ^ entries[:-1], 256) >= 256]
        self._runs.append(entries)


def match_votes(matches: np.ndarray) -> np.ndarray:
    """Expand each match code into its eight per-bit votes."""
    return _VOTES.take(matches).view(np.int8)


def split_nibbles(windows: np.ndarray) -> np.ndarray:
    """Return the high and low nibbles of each window's current byte, interleaved."""
    symbols = windows.view(np.uint8)[7::8]
    return np.column_stack([symbols >> 4, symbols & 15]).view(np.int8).ravel()


class Prediction(NamedTuple):
    """Per-bit log odds from each context order, and per-nibble gates, for a set of ``windows``.

    A gate encodes how many orders have seen the context and, for the second nibble of a byte, the
    value of the first nibble.
    """

    windows: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray


class OddsTable:
    """A lazily built hash table over ``rows``, mapping each unique ``slot`` to its ``odds``."""

    def __init__(self, rows: pa.Table):
        self.rows = rows

    def __getstate__(self) -> dict:
        return {"rows": self.rows}

    def find(self, slots: np.ndarray) -> np.ndarray:
        """Return the row index of each slot, or -1 if it is missing."""
        buckets, missing = self._probe(slots)
        row_indices = self._index[1].take(buckets).astype(np.intp)
        row_indices[missing] = -1
        return row_indices

    def absent(self, slots: np.ndarray) -> np.ndarray:
        """Return the indices of the ``slots`` that are missing from the table."""
        return self._probe(slots)[1]

    def odds(self, row_indices: np.ndarray, nibbles: np.ndarray) -> np.ndarray:
        """Return the four packed log odds for each row and nibble. Row -1 gives even odds."""
        return self._cells.take(nibbles * np.int64(len(self.rows) + 1) + row_indices)

    def odds_of_first(self, second_slots: np.ndarray) -> np.ndarray:
        """Return the first-nibble :meth:`odds` for each second-nibble slot."""
        return self.odds(
            self.find(second_slots & -2 * NIBBLES), second_slots & NIBBLES - 1
        )

    def odds_before(self, row_indices: np.ndarray) -> np.ndarray:
        """Return the cached :meth:`odds_of_first` for the given rows, avoiding another lookup."""
        return self._before.take(row_indices)

    @cached_property
    def _before(self) -> np.ndarray:
        return np.pad(self.odds_of_first(self.rows["slot"].to_numpy()), (0, 1))

    def _probe(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = self._index[0]
        hashes = slots.view(np.uint64) * HASH_MULTIPLIER
        buckets = _top_bits(hashes, self._bits)
        probed_keys = keys.take(buckets)
        mismatched = pending = np.flatnonzero(probed_keys != hashes)
        while len(pending := pending[probed_keys.take(pending) < hashes.take(pending)]):
            buckets[pending] = next_buckets = buckets.take(pending) + 1
            probed_keys[pending] = keys.take(next_buckets)
        return (
            buckets,
            mismatched[probed_keys.take(mismatched) != hashes.take(mismatched)],
        )

    @cached_property
    def _bits(self) -> int:
        return len(self.rows).bit_length() + 2

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashed keys and their row indices, laid out for linear probing.

        Keys are in ascending order, each in the bucket given by its top bits or the next free one.
        """
        # An odd multiplier spreads the keys and keeps them distinct.
        hashes = self.rows["slot"].to_numpy().view(np.uint64) * HASH_MULTIPLIER
        order = hashes.argsort()
        ranks = np.arange(len(hashes))
        hashes = hashes.take(order)
        buckets = np.maximum.accumulate(_top_bits(hashes, self._bits) - ranks) + ranks
        size = (1 << self._bits) + len(hashes)
        keys = np.full(size, ~np.uint64(0))
        row_indices = np.full(size, -1, np.int32)
        keys[buckets], row_indices[buckets] = hashes, order
        return keys, row_indices

    @cached_property
    def _cells(self) -> np.ndarray:
        """Packed odds in nibble-major order: one cell per row, plus a trailing even-odds cell."""
        cells = np.zeros((NIBBLES, len(self.rows) + 1), np.uint32)
        for start in range(0, len(self.rows), _ROWS_PER_BATCH):
            odds = flatten(
                self.rows["odds"].slice(start, _ROWS_PER_BATCH).combine_chunks()
            )[0]
            branches = odds.reshape(-1, BRANCHES).T.astype(np.uint32, order="C")
            packed = branches[:2]
            for bit in range(1, 4):
                bit_odds = branches[(2 << bit) - 2 : (4 << bit) - 2]
                packed = packed.repeat(2, axis=0) | bit_odds << 8 * bit
            cells[:, start : start + packed.shape[1]] = packed
        return cells.view(np.int32).ravel()


class Contexts:
    """The contexts used to predict a byte. Each of ``orders`` is a length from 1 to 7 bytes."""

    def __init__(self, orders: tuple[int, ...] = (1, 2, 3, 5)):
        if not all(0 < order <= _HISTORY_BYTES for order in orders):
            raise ValueError(f"A context has from 1 to {_HISTORY_BYTES} bytes")
        self.n_orders, self._orders = len(orders), orders
        self.n_gates = (self.n_orders + 1) * (NIBBLES + 1)
        self._used = np.uint64((1 << 64) - (1 << 8 * (_HISTORY_BYTES - max(orders))))

    def ngrams(self, windows: np.ndarray) -> np.ndarray:
        """Mask out the history bytes beyond the highest context order."""
        return windows & self._used

    def slots(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the slot of every nibble, one array per context order."""
        for order in self._orders:
            second_slots = _second_nibble_slots(windows, order)
            yield np.column_stack([second_slots & -2 * NIBBLES, second_slots]).ravel()

    def missing(
        self, frequent: OddsTable, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window index and key of each slot not in ``frequent``, in window order."""
        # The highest-order second-nibble slot has the lowest count in its window, so if it is
        # frequent, the window's other slots are too.
        candidates = frequent.absent(_second_nibble_slots(windows, max(self._orders)))
        slots = np.column_stack(list(self.slots(windows[candidates]))).ravel()
        misses = frequent.absent(slots)
        return candidates[misses // (2 * self.n_orders)], slots[misses]

    def predict(
        self, frequent: OddsTable, rare: OddsTable | None, windows: np.ndarray
    ) -> Prediction:
        """Look up the odds for each window. Contexts missing from both tables get even odds."""
        slots = np.concatenate(
            [_second_nibble_slots(windows, order) for order in self._orders]
        )
        low_nibbles = np.tile(windows.view(np.int8)[7::8] & 15, self.n_orders)
        rows = frequent.find(slots)
        packed = np.column_stack(
            [frequent.odds_before(rows), frequent.odds(rows, low_nibbles)]
        )
        misses = np.flatnonzero(rows < 0)
        slots = slots.take(misses)
        first_odds = frequent.odds_of_first(slots)
        if rare is not None:
            # The tables are disjoint, so their results can be combined with a bitwise OR.
            first_odds |= rare.odds_of_first(slots)
            packed[misses, 1] = rare.odds(rare.find(slots), low_nibbles.take(misses))
        packed[misses, 0] = first_odds
        packed = packed.reshape(self.n_orders, -1)
        gates = (packed << 24 != 0).sum(axis=0, dtype=np.uint8) * (NIBBLES + 1)
        gates[1::2] += (windows >> 60).astype(np.uint8) + 1
        return Prediction(windows, packed.view(np.int8), gates)


def compute_branch_odds(counts: np.ndarray, left_out: int = 0) -> pa.Array:
    """Compute each slot's branch log odds, subtracting ``left_out`` from the branch's own count."""
    odds_by_bit = []
    for bit in range(4):
        branch_counts = counts.reshape(-1, 2, 8 >> bit).sum(axis=2)
        discounted = np.maximum(branch_counts - left_out, 0)
        log_odds = np.log(
            (discounted + _PSEUDOCOUNT) / (branch_counts[:, ::-1] + _PSEUDOCOUNT)
        )
        odds_by_bit.append(
            np.rint(log_odds * ODDS_SCALE).clip(-127, 127).reshape(-1, 2 << bit)
        )
    buffers = [None, pa.py_buffer(np.hstack(odds_by_bit).astype(np.int8))]
    return pa.Array.from_buffers(pa.binary(BRANCHES), len(counts), buffers).cast(
        pa.binary()
    )


def _top_bits(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    return (hashes >> 64 - n_bits).view(np.int64)


def _second_nibble_slots(windows: np.ndarray, order: int) -> np.ndarray:
    """Build second-nibble slot keys by packing a 1 bit, the context, a 1 bit and the first nibble.

    Clearing the low five bits of a key gives the corresponding first-nibble slot.
    """
    slots = windows << 8
    slots >>= 64 - 8 * order
    slots <<= 5
    slots |= windows >> 60
    slots |= 1 << 8 * order + 5 | NIBBLES
    return slots.view(np.int64)
