"""A word unigram model with exact counts, used as the baseline for richer language models.

The vocabulary grows with the corpus, so it stays in a DataFrame. A bounded set of the most frequent
words is looked up locally in each task. Only rare words require a join to the vocabulary.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline,
    length,
    log10,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from auditloom.llm import arrays
from auditloom.llm.counting import frequency_bin, hint_hash_join_if_small, sum_counts
from auditloom.llm.documents import map_texts, sanitized_text
from auditloom.workspace import materialize, materialize_as_parquet, releasing_shuffles

_WORD_BYTES = bytes(byte not in arrays.WHITESPACE for byte in range(256))
# End-of-text token. It cannot collide with a word, since words are never empty.
_END_TOKEN = b""
_PSEUDOCOUNT = 0.5
_MAX_FREQUENT_BYTES = 64
# Per-row join overhead, excluding the token's own bytes.
_ROW_BYTES = 96
_CHUNK_BYTES = 8 << 20


class UnigramModel:
    """Unigram model with add-0.5 smoothing, fitted on all input rows including duplicates.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. At most
    ``max_frequent`` tokens are copied to each task; this limit does not affect scores.
    """

    def __init__(self, docs: DataFrame, max_frequent: int = 400_000):
        texts = docs.select(sanitized_text().alias("text"))
        counts = sum_counts(texts, _count_tokens, {"token": "binary"}, _hash_tokens)
        freq_bin = frequency_bin()
        with releasing_shuffles(docs.sparkSession):
            counts = materialize_as_parquet(counts)
            size = F.sum(length("token") + _ROW_BYTES).alias("size")
            bin_stats = (
                counts.groupBy(freq_bin).agg(count("*"), F.sum("n"), size).collect()
            )

        self.n_tokens = 0
        self.n_distinct = 0
        max_rare_bin = 0
        for bin_id, n_distinct, n_tokens, _ in sorted(bin_stats, reverse=True):
            self.n_tokens += n_tokens
            self.n_distinct += n_distinct
            if self.n_distinct > max_frequent:
                max_rare_bin = max(max_rare_bin, bin_id)
        is_frequent = (freq_bin > max_rare_bin) & (
            length("token") <= _MAX_FREQUENT_BYTES
        )
        is_frequent |= col("token") == _END_TOKEN
        self._frequent = counts.filter(is_frequent).toArrow().combine_chunks()
        self._rare = hint_hash_join_if_small(
            counts.filter(~is_frequent), sum(row.size for row in bin_stats)
        )

    def score(self, docs: DataFrame, *extra_cols: str) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``extra_cols`` per row.

        ``base_score`` is the text's log10 probability, treating all out-of-vocabulary tokens as one
        additional type. Null or empty text has only the end token. Duplicate rows are preserved.
        """
        passthrough = struct("doc_id", *extra_cols).alias("own")
        with releasing_shuffles(docs.sparkSession):
            partial_scores = docs.select(
                passthrough, self._look_up().alias("found")
            ).select("own", "found.*")
            # Checkpoint first so that row ids are stable across task retries.
            partial_scores = materialize(partial_scores).withColumn(
                "row", monotonically_increasing_id()
            )
        # A rare word that is common in the scored texts is a skewed join key, which Spark splits.
        rare = partial_scores.select("row", inline("others"))
        rare = (
            rare.join(self._rare, "token")
            .groupBy("row")
            .agg(
                F.sum("repeats").alias("n_rare"),
                F.sum(col("repeats") * log10(col("n") / _PSEUDOCOUNT + 1)).alias(
                    "rare_gain"
                ),
            )
        )
        oov_log_prob = -math.log10(self.n_tokens / _PSEUDOCOUNT + self.n_distinct + 1)
        base_score = (
            col("n_tokens") * oov_log_prob + col("gain") + zeroifnull("rare_gain")
        )
        return partial_scores.join(rare, "row", "left").select(
            "own.doc_id",
            "n_tokens",
            (col("n_known") + zeroifnull("n_rare")).alias("n_known"),
            base_score.alias("base_score"),
            *(f"own.{name}" for name in extra_cols),
        )

    def _look_up(self) -> Column:
        """Score each text's frequent tokens and collect the remaining tokens in ``others``.

        ``gain`` is the increase in log10 probability over treating them as out-of-vocabulary.
        """
        frequent = self._frequent

        def score_frequent_tokens(texts: pa.Array) -> pa.Array:
            words = _tokenize(texts)
            tokens = _append_end_token(words.spellings)
            # Building a hash table of this batch's tokens is faster than one of all frequent tokens.
            indices = pc.index_in(frequent["token"], tokens).fill_null(-1).to_numpy()
            counts = np.zeros(len(tokens), np.int64)
            counts[indices[indices >= 0]] = frequent["n"].to_numpy()[indices >= 0]
            gains = np.log10(counts / _PSEUDOCOUNT + 1)
            text_indices = arrays.parent_indices(words.text_offsets)
            misses = np.flatnonzero((counts == 0)[words.ids])
            pair_keys, pair_counts = np.unique_counts(
                text_indices[misses] * len(tokens) + words.ids[misses]
            )
            unmatched = arrays.make_struct_array(
                token=tokens.take(pair_keys % len(tokens)), repeats=pair_counts
            )
            offsets = pair_keys.searchsorted(np.arange(len(texts) + 1) * len(tokens))
            n_misses = np.diff(misses.searchsorted(words.text_offsets))
            return arrays.make_struct_array(
                n_tokens=words.per_text + 1,
                n_known=words.per_text - n_misses + (counts[-1] > 0),
                gain=np.bincount(text_indices, gains[words.ids], len(texts))
                + gains[-1],
                others=pa.ListArray.from_arrays(offsets, unmatched),
            )

        unmatched_ddl = "others array<struct<token:binary,repeats:bigint>>"
        return map_texts(
            score_frequent_tokens,
            f"n_tokens bigint, n_known bigint, gain double, {unmatched_ddl}",
            _CHUNK_BYTES // 2,
        )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.iter_chunks(batch["text"], _CHUNK_BYTES):
            words = _tokenize(batch["text"][chunk])
            counts = np.append(words.spelling_counts(), len(words.per_text))
            yield pa.record_batch(
                {"token": _append_end_token(words.spellings), "n": counts}
            )


def _hash_tokens(counts: pa.RecordBatch) -> np.ndarray:
    return arrays.hash_values(counts["token"])


def _tokenize(texts: pa.Array) -> arrays.TokenizedTexts:
    return arrays.split_words(pc.ascii_lower(texts), _WORD_BYTES)


def _append_end_token(tokens: pa.Array) -> pa.Array:
    return pa.concat_arrays([tokens.cast(pa.binary()), pa.array([_END_TOKEN])])
