"""Views of Arrow text columns as NumPy arrays, for the work that happens inside a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

# An odd constant with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
WHITESPACE = b" \t\n\x0b\x0c\r"


class TokenizedTexts(NamedTuple):
    """The words of several texts, one after another, as positions in a list of spellings."""

    spellings: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    text_offsets: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.text_offsets)

    def spelling_counts(self) -> np.ndarray:
        """How often each spelling occurs."""
        return np.bincount(self.ids, minlength=len(self.spellings))


def iter_chunks(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Cut a column into runs of at most ``max_bytes``; a longer text is a run of its own."""
    offsets, start = flatten(texts)[1], 0
    while start < len(texts):
        fitting = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        yield slice(start, start := max(fitting, start + 1))


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column without nulls, and the offsets at which its values begin and end."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_bytes(texts: pa.Array) -> np.ndarray:
    """The values of a column as Python byte strings."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of a flattened list of lists, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where lists of these lengths begin and end when they are laid end to end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_words(texts: pa.Array, byte_classes: bytes) -> TokenizedTexts:
    """The maximal runs of bytes of one class. Bytes of class 0 belong to no word."""
    data, offsets = flatten(texts)
    classes = np.frombuffer(data.tobytes().translate(byte_classes), np.uint8)
    return split_by_class(data, classes, offsets)


def split_by_class(
    units: np.ndarray, classes: np.ndarray, offsets: np.ndarray
) -> TokenizedTexts:
    """Like :func:`split_words`, for flattened code units of any width and their classes."""
    is_cut = np.ones(len(units) + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=is_cut[1:-1])
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    kept = np.flatnonzero(classes[cuts[:-1]] != 0)
    buffers = [None, pa.py_buffer(cuts * units.itemsize), pa.py_buffer(units)]
    runs = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, buffers)
    coded = runs.take(kept).dictionary_encode()
    starts = cuts[kept]
    return TokenizedTexts(
        coded.dictionary, coded.indices.to_numpy(), starts, starts.searchsorted(offsets)
    )


def hash_values(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(values)), np.uint64, len(values)
    )


def hash_ngrams(
    hashes: np.ndarray, owner: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """The first position and the hash of every run of ``n`` elements that have one owner."""
    count = max(len(hashes) - n + 1, 0)
    combined = np.full(count, n, np.uint64)
    for step in range(n):
        combined ^= hashes[step : step + count]
        combined *= HASH_MULTIPLIER
    positions = np.flatnonzero(owner[:count] == owner[n - 1 :])
    return positions, combined[positions]


def make_struct_array(**fields: object) -> pa.StructArray:
    """A struct column made of the named columns."""
    return pa.record_batch(fields).to_struct_array()


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """The probabilities that log odds stand for. This form cannot overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)
