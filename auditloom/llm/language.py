"""Span-level language identification for mixed-language text.

A word's candidate languages are limited to those that use its script. Each candidate is scored
with naive Bayes over hashed character n-grams, and the Viterbi algorithm picks the best sequence
of languages, applying a penalty for each language switch.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from auditloom.llm import arrays
from auditloom.llm.documents import map_texts, sanitized_text, with_fields
from auditloom.llm.scripts import SCRIPTS, ScriptWords, script_table

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_RESULT_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start:int,end:int,lang:string>>"
_MAX_ORDER = 4
_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
# Weight for interpolating each language's n-gram distribution with the all-language background.
_SMOOTHING = 0.01
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with a log prior, n-gram log probabilities and scripts per language."""

    languages: tuple[str, ...]
    priors: np.ndarray
    weights: np.ndarray
    uses_script: np.ndarray
    script_table: np.ndarray

    def identify(self, docs: DataFrame, switch_penalty: float = 12.0) -> DataFrame:
        """Add ``lang_spans``, ``lang_pred`` and ``score`` columns, using only each row's text.

        Spans are in code points, end-exclusive. The score, from 0 to 1, is the expected fraction of
        the text's letters in the predicted language; ties are broken by language name. Letters in
        a script that no language uses count toward no language. Texts without letters, including
        null and empty ones, get ``und`` with score 0, as do all texts if no language was learned.
        """
        return with_fields(docs, self._verdict(switch_penalty))

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.5, switch_penalty: float = 12.0
    ) -> DataFrame:
        """Return the unchanged rows whose :meth:`identify` score is at least ``min_score``."""
        return docs.filter(self._verdict(switch_penalty)["score"] >= min_score)

    def _verdict(self, switch_penalty: float) -> Column:
        # A chunk holds one score per word and language, so more languages need smaller chunks.
        chunk_bytes = min(_CHUNK_BYTES, 8 * _CHUNK_BYTES // max(len(self.languages), 1))
        return map_texts(
            lambda texts: self._label(
                ScriptWords(texts, self.script_table), switch_penalty
            ),
            _RESULT_SCHEMA,
            chunk_bytes,
        )

    def _label(self, tokenized: ScriptWords, switch_penalty: float) -> pa.Array:
        words = tokenized.words
        n_texts = len(tokenized.words.per_text)
        scores = self._spelling_scores(tokenized)[words.ids]
        scores[words.text_offsets[:-1][words.per_text > 0]] += self.priors
        span_starts, labels = decode_viterbi_spans(
            scores, words.text_offsets, switch_penalty
        )
        last_word_indices = np.append(span_starts, len(words.ids))[1:] - 1
        text_indices = words.text_offsets.searchsorted(span_starts, "right") - 1

        span_scores = np.add.reduceat(scores, span_starts, dtype=np.float64)
        odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
        known_script_letters = (
            tokenized.letters * self.uses_script.any(axis=0)[tokenized.scripts]
        )
        span_letters = np.add.reduceat(known_script_letters[words.ids], span_starts)
        expected_letters = np.zeros((n_texts, len(self.languages)))
        np.add.at(
            expected_letters,
            text_indices,
            odds * (span_letters / odds.sum(axis=1))[:, None],
        )
        total_letters = np.diff(
            arrays.lengths_to_offsets(tokenized.letters[words.ids])[words.text_offsets]
        )

        names = pa.array([*self.languages, UNDETERMINED])
        end_offsets = (
            words.starts[last_word_indices]
            + tokenized.lengths[words.ids[last_word_indices]]
        )
        spans = arrays.make_struct_array(
            start=(
                words.starts[span_starts] - tokenized.text_starts[text_indices]
            ).astype(np.int32),
            end=(end_offsets - tokenized.text_starts[text_indices]).astype(np.int32),
            lang=names.take(labels),
        )
        return arrays.make_struct_array(
            lang_pred=names.take(
                np.where(
                    total_letters > 0, expected_letters.argmax(axis=1), len(names) - 1
                )
            ),
            score=np.minimum(
                expected_letters.max(axis=1) / np.maximum(total_letters, 1), 1.0
            ),
            lang_spans=pa.ListArray.from_arrays(
                span_starts.searchsorted(words.text_offsets), spans
            ),
        )

    def _spelling_scores(self, tokenized: ScriptWords) -> np.ndarray:
        """Return each distinct word's log likelihood per language, or -inf for non-candidates."""
        is_candidate = (self.uses_script | ~self.uses_script.any(axis=0))[
            :, tokenized.scripts
        ]
        scores = np.where(is_candidate, 0.0, -np.inf)
        for word_ids, buckets in tokenized.ngrams(_MAX_ORDER, _BUCKET_BITS):
            for language in np.flatnonzero(is_candidate.any(axis=1)):
                weights = self.weights[language].take(buckets)
                scores[language] += np.bincount(word_ids, weights, scores.shape[1])
        # Every character appears in n-grams of each order, so rescale to avoid overcounting.
        return np.ascontiguousarray(scores.T / _MAX_ORDER, np.float32)


def train_language_model(
    docs: DataFrame, min_script_share: float = 0.05
) -> LanguageModel:
    """Train on n-gram and script counts from rows with a non-null ``lang``, including duplicates.

    A language uses a script if it accounts for at least ``min_script_share`` of its letters. Counts
    are pre-aggregated per task, so a dominant language does not skew the shuffle. The model is
    copied to every task, so more than :data:`MAX_LANGUAGES` distinct labels raise ``ValueError``.
    """
    labelled_df = docs.select(
        col("lang").cast("string"), sanitized_text().alias("text")
    ).dropna()
    labels = labelled_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"The lang column has over {MAX_LANGUAGES} different values")
    languages = sorted(row.lang for row in labels) or [UNDETERMINED]
    script_lookup = script_table()
    n_features = _BUCKETS + len(SCRIPTS)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(n_features))
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in arrays.iter_chunks(texts, _CHUNK_BYTES):
                    totals[language.as_py()] += _count_features(
                        ScriptWords(texts[chunk], script_lookup)
                    )
        for language, counts in totals.items():
            nonzero_indices = np.flatnonzero(counts)
            flat_indices = languages.index(language) * n_features + nonzero_indices
            yield pa.record_batch({"cell": flat_indices, "n": counts[nonzero_indices]})

    sparse_counts = (
        labelled_df.mapInArrow(count_partition, "cell bigint, n double")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(languages), n_features))
    counts.put(*(column.to_numpy() for column in sparse_counts.columns))
    ngram_probs = _normalize_counts(counts[:, :_BUCKETS])
    letter_counts = counts[:, _BUCKETS:]
    smoothed_probs = (1 - _SMOOTHING) * ngram_probs + _SMOOTHING * (
        ngram_probs.mean(axis=0) + 1 / _BUCKETS
    )
    return LanguageModel(
        tuple(languages),
        np.log(_normalize_counts(letter_counts.sum(axis=1) + 1)).astype(np.float32),
        np.log(smoothed_probs).astype(np.float32),
        _normalize_counts(letter_counts) >= min_script_share,
        script_lookup,
    )


def decode_viterbi_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start row and label of each span on the best path through each sequence.

    Runs the Viterbi algorithm on ``scores[row, label]``, subtracting ``penalty`` per label switch.
    A switch always comes from the previous row's best label, so each step is linear in the number
    of labels. Ties prefer the current label, then the lowest one.
    """
    is_nonempty = np.diff(offsets) > 0
    seq_starts = offsets[:-1][is_nonempty]
    rows = offsets[1:][is_nonempty] - 1
    relative_scores = _forward_pass(scores, seq_starts, rows + 1 - seq_starts, penalty)
    # For each row and label, the row at which the best path switched to that label.
    backpointers = np.zeros(scores.shape, np.int32)
    backpointers[1:] = (relative_scores[:-1] < -penalty) * np.arange(
        1, len(scores), dtype=np.int32
    )[:, None]
    np.maximum.accumulate(backpointers, axis=0, out=backpointers)

    labels = np.full(len(scores), -1)
    while len(rows):
        best_labels = relative_scores[rows].argmax(axis=1)
        span_starts = np.maximum(backpointers[rows, best_labels], seq_starts)
        labels[span_starts] = best_labels
        rows = span_starts[span_starts > seq_starts] - 1
        seq_starts = seq_starts[span_starts > seq_starts]
    span_starts = np.flatnonzero(labels >= 0)
    return span_starts, labels[span_starts]


def _forward_pass(
    scores: np.ndarray, seq_starts: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Compute the best path score for each row and label, relative to the row's best score.

    All sequences are processed in lockstep, longest first, so the active ones are always a prefix.
    """
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = arrays.lengths_to_offsets(batch_sizes)
    step_indices = arrays.parent_indices(step_offsets)
    order = (
        seq_starts[np.argsort(-lengths)][
            np.arange(len(scores)) - step_offsets[step_indices]
        ]
        + step_indices
    )
    path_scores = scores[order]
    previous = np.zeros((len(seq_starts), scores.shape[1]), scores.dtype)
    for start, batch_size in zip(step_offsets.tolist(), batch_sizes.tolist()):
        current = path_scores[start : start + batch_size]
        current += np.maximum(previous[:batch_size], -penalty)
        current -= np.maximum.reduce(current, axis=1, keepdims=True)
        previous = current
    relative_scores = np.empty_like(path_scores)
    relative_scores[order] = path_scores
    return relative_scores


def _count_features(tokenized: ScriptWords) -> np.ndarray:
    """Return the n-gram bucket counts concatenated with the letter counts per script."""
    word_counts = tokenized.words.spelling_counts()
    ngram_counts = sum(
        np.bincount(buckets, word_counts[word_ids], _BUCKETS)
        for word_ids, buckets in tokenized.ngrams(_MAX_ORDER, _BUCKET_BITS)
    )
    letter_counts = np.bincount(
        tokenized.scripts, word_counts * tokenized.letters, len(SCRIPTS)
    )
    return np.concatenate([ngram_counts, letter_counts])


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
