"""Byte-level BPE encoding and decoding with an existing vocabulary.

The operators are row-wise and need no shuffle, so ids, duplicate rows and partitioning do not
affect results. Each task processes texts in chunks and batch-encodes each chunk's distinct words.
"""

import heapq
import json
import os
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, expr

from auditloom.llm.arrays import (
    iter_chunks,
    flatten,
    lengths_to_offsets,
    make_struct_array,
)
from auditloom.llm.documents import sanitized_text, with_fields

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Byte-level pre-tokenization pattern, which splits a text into words before merges are applied.
_WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Letters and numbers added after Unicode 16, which tokenizer files treat as symbols.
_RECENT_UNICODE_CHARS = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd"
    "\ua7e2\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1"
    "\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8"
    "\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    "\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    "\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2"
    "\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff"
    "\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)
# Excluding these characters slows matching, so this pattern is only used for texts containing one.
_WORD_WITHOUT_RECENT_UNICODE = regex.compile(
    regex.sub(r"\\p\{[LN]\}", rf"[\g<0>--{_RECENT_UNICODE_CHARS}]", _WORD.pattern),
    regex.VERSION1,
)
_SHORT_WORD_BYTES = 128
_CHUNK_BYTES = 2 << 20


class Codec:
    """A byte-level BPE tokenizer. Token ids are packed as little-endian 32-bit integers."""

    def __init__(
        self,
        tokens: dict[bytes, int],
        merges: list[tuple[bytes, bytes]],
        specials: dict[str, int],
    ):
        self._byte_ids = np.array([tokens[bytes([byte])] for byte in range(256)], "<i4")
        self._merges = _MergeTable(
            [
                (tokens[left], tokens[right], tokens[left + right])
                for left, right in merges
            ]
        )
        self._specials = specials
        longest_first = map(regex.escape, sorted(specials, key=len, reverse=True))
        self._special = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")
        by_id = {token_id: token for token, token_id in tokens.items()}
        by_id |= {token_id: token.encode() for token, token_id in specials.items()}
        self._spellings = pa.array(
            [by_id.get(token_id, b"") for token_id in range(max(by_id) + 1)]
        )

    @classmethod
    def load(cls, path: str | None = None) -> "Codec":
        """Load a tokenizer JSON file, defaulting to the vocabulary in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        config = json.loads(file.read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain = not (config["normalizer"] or pre_tokenizer.get("add_prefix_space"))
        if not (
            is_plain
            and model["type"] == "BPE"
            and pre_tokenizer.get("type") == "ByteLevel"
        ):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")

        # The file represents unprintable bytes as consecutive code points starting at U+0100.
        unprintable = dict(enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD], 0x100))

        def token_to_bytes(token: str) -> bytes:
            return token.translate(unprintable).encode("latin-1")

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            {
                token_to_bytes(token): token_id
                for token, token_id in model["vocab"].items()
            },
            [(token_to_bytes(left), token_to_bytes(right)) for left, right in pairs],
            {added["content"]: added["id"] for added in config["added_tokens"]},
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids. Special token literals map to their own ids."""
        words, text_offsets = [], [0]
        recent_mask = pc.match_substring_regex(texts, _RECENT_UNICODE_CHARS)
        for text, has_recent_unicode in zip(texts.to_pylist(), recent_mask.to_pylist()):
            pattern = _WORD_WITHOUT_RECENT_UNICODE if has_recent_unicode else _WORD
            for part in self._special.split(text):
                words += (
                    [part]
                    if part in self._specials
                    else pattern.findall(part, concurrent=False)
                )
            text_offsets.append(len(words))
        encoded = pa.array(words, pa.large_string()).dictionary_encode()
        data, offsets = flatten(
            self._encode_words(encoded.dictionary).take(encoded.indices)
        )
        return _to_binary_array(offsets[text_offsets], data)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        tokens = self._spellings.take(ids[(ids >= 0) & (ids < len(self._spellings))])
        return flatten(tokens)[0].tobytes().decode(errors="replace")

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten(words)
        # Each word's token ids overwrite its leading byte ids; the remainder is filtered out.
        ids = self._byte_ids.take(data)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        for token, token_id in self._specials.items():
            if (idx := words.index(token).as_py()) >= 0:
                ids[starts[idx]], lengths[idx] = token_id, 1
        is_short = lengths <= _SHORT_WORD_BYTES
        lengths[is_short] = self._merges.apply_by_scan(
            ids, starts[is_short], lengths[is_short]
        )
        for idx in np.flatnonzero(~is_short):
            lengths[idx] = self._merges.apply_by_heap(
                ids[starts[idx] : offsets[idx + 1]]
            )
        is_token = np.arange(len(ids)) < np.repeat(starts + lengths, np.diff(offsets))
        return _to_binary_array(4 * lengths_to_offsets(lengths), ids[is_token])


def encode(docs: DataFrame, codec: Codec) -> DataFrame:
    """Add ``token_ids`` without truncation or padding. Null and empty texts get an empty array."""

    def unpack_ids(packed: pa.Array) -> pa.Array:
        data, offsets = flatten(packed)
        return pa.ListArray.from_arrays(offsets // 4, data.view("<i4"))

    return docs.withColumn("token_ids", _encode_texts(codec, unpack_ids, "array<int>"))


def decode(df: DataFrame, codec: Codec) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``, treating null arrays as empty and skipping null ids."""

    @arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        ids = (id_list.values.drop_null().to_numpy() for id_list in id_lists)
        return pa.array(map(codec.decode, ids), pa.string())

    return df.withColumn("decoded", decode_ids(coalesce("token_ids", array())))


def round_trip(docs: DataFrame, codec: Codec) -> DataFrame:
    """Encode and decode in one pass, adding ``packed_ids``, ``decoded`` and ``n_tokens``.

    A null text is treated as empty, producing no ids and an empty decoded string.
    """

    def add_decoded(packed: pa.Array) -> pa.Array:
        decoded = [
            codec.decode(np.frombuffer(ids.as_buffer(), "<i4")) for ids in packed
        ]
        return make_struct_array(packed_ids=packed, decoded=decoded)

    df = with_fields(
        docs, _encode_texts(codec, add_decoded, "packed_ids binary, decoded string")
    )
    return df.withColumn("n_tokens", expr("octet_length(packed_ids) DIV 4"))


def _encode_texts(
    codec: Codec, convert: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Encode the texts and apply ``convert`` to the packed ids, streaming results by chunk."""

    @arrow_udf(result_type)
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_chunks(texts, _CHUNK_BYTES):
                yield convert(codec.encode(texts[chunk]))

    return encode_batches(sanitized_text())


def _to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class _MergeTable:
    """BPE merge rules, applied lowest rank first with ties broken by leftmost position."""

    def __init__(self, ranked_merges: list[tuple[int, int, int]]):
        left, right, self._results = np.array(ranked_merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)
        self._none = len(ranked_merges)

    def apply_by_scan(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply merges in place to the short words at ``starts`` and return their new lengths.

        Each word is a row of tokens, with a contiguous row of merge ranks for its adjacent pairs.
        Each iteration merges the lowest-ranked pair in every row and recomputes the two neighboring
        ranks. Rows shrink in lockstep, and shorter words are added once the width equals their
        length.
        """
        max_len = lengths.max(initial=1)
        merged_lengths = np.ones_like(lengths)
        pair_ranks = self._ranks(ids[:-1], ids[1:])
        words = np.empty(0, np.int64)
        parts = np.empty((0, max_len), np.int32)
        ranks = np.empty((0, max_len - 1), np.int32)
        for width in range(max_len, 1, -1):
            new_words = np.flatnonzero(lengths == width)
            indices = starts[new_words, None] + np.arange(width)
            words = np.concatenate([words, new_words])
            parts = np.concatenate([parts, ids[indices]])
            ranks = np.concatenate([ranks, pair_ranks[indices[:, :-1]]])

            merge_pos = ranks.argmin(axis=1)
            done = ranks[np.arange(len(merge_pos)), merge_pos] == self._none
            ids[starts[words[done], None] + np.arange(width)] = parts[done]
            merged_lengths[words[done]] = width
            words = words[~done]
            parts, ranks = self._delete_boundaries(
                parts[~done], ranks[~done], merge_pos[~done]
            )
        ids[starts[words]] = parts[:, 0]
        return merged_lengths

    def apply_by_heap(self, ids: np.ndarray) -> int:
        """Apply merges in place to one long word and return its new length.

        Uses a heap because repeated scans would take quadratic time.
        """
        parts = [*ids.tolist(), -1]
        size = len(ids)
        heap = []
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 2))

        def get_pair_rank(pos: int) -> int | None:
            return (
                self._rank_of.get(parts[pos] << 32 | parts[next_pos[pos]])
                if pos >= 0
                else None
            )

        def push_pair(pos: int) -> None:
            if (rank := get_pair_rank(pos)) is not None:
                heapq.heappush(heap, rank * size + pos)

        for pos in range(size):
            push_pair(pos)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), size)
            if get_pair_rank(pos) == rank:
                right_pos = next_pos[pos]
                parts[pos], parts[right_pos] = int(self._results[rank]), -1
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_pair(prev_pos[pos])
                push_pair(pos)
        tokens = [part for part in parts if part >= 0]
        ids[: len(tokens)] = tokens
        return len(tokens)

    def _delete_boundaries(
        self, parts: np.ndarray, ranks: np.ndarray, merge_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(merge_pos))
        width = ranks.shape[1]
        parts[rows, merge_pos + 1] = self._results[ranks[rows, merge_pos]]
        is_before = np.arange(width) < merge_pos[:, None]
        parts = np.where(is_before, parts[:, :-1], parts[:, 1:])
        ranks = np.where(is_before[:, :-1], ranks[:, :-1], ranks[:, 1:])
        neighbors = np.concatenate([merge_pos - 1, merge_pos])
        in_bounds = (neighbors >= 0) & (neighbors < width - 1)
        rows = np.tile(rows, 2)[in_bounds]
        neighbors = neighbors[in_bounds]
        ranks[rows, neighbors] = self._ranks(
            parts[rows, neighbors], parts[rows, neighbors + 1]
        )
        return parts, ranks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(ranks < 0, self._none, ranks).astype(np.int32)

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs)}
