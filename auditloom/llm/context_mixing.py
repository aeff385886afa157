"""Language-model scoring by online logistic context mixing, in bits per byte.

Spark computes exact counts for every context in the corpus. Each text is then scored bit by bit:
an adaptive mixer combines the predictions from those counts with one from a match model over the
text's own history. Every text starts from the same state, so its score does not depend on other
rows or on task retries.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, pmod, xxhash64

from auditloom.llm import arrays
from auditloom.llm.bit_predictors import Contexts, match_votes, iter_segments
from auditloom.llm.context_counts import (
    CorpusOdds,
    count_contexts,
    count_ngrams,
    build_distinct_odds_table,
)
from auditloom.llm.documents import unused_column_name, sanitized_text, with_fields
from auditloom.llm.memory import release_freed_memory
from auditloom.llm.mixer import Coder, Mixer
from auditloom.llm.text_reader import TextReader
from auditloom.workspace import releasing_shuffles

_NGRAMS_PER_LOT = 1 << 16


@dataclass(frozen=True)
class ContextMixingModel:
    """A language model consisting of per-context corpus odds and the mixer that combines them."""

    odds: CorpusOdds
    mixer: Mixer

    @cached_property
    def coder(self) -> Coder:
        """The mixer and its lookup tables, used to compute code lengths from predictions."""
        return Coder(self.mixer)

    def bits(self, text: bytes) -> float:
        """Return the code length of one UTF-8 text in bits, including its end marker.

        For many texts, use :meth:`score`.
        """
        return self.coder.bits(map(self.odds.predict, iter_segments(text)))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the log10 probability of each row's text, and its ``bits_per_byte``.

        The end marker counts as one extra byte, so both are defined for null and empty texts.
        ``docs`` may be evaluated twice and must produce the same texts both times.
        """
        temp_col = unused_column_name(docs)
        return with_fields(self.with_scores(docs, temp_col), col(temp_col)).drop(
            temp_col
        )

    def with_scores(self, docs: DataFrame, name: str) -> DataFrame:
        """Add the :meth:`score` fields as a new struct column ``name``.

        This lets the UDF share a Python worker with other columns.
        """
        reader = TextReader(self.odds.contexts, self.odds.frequent, self.mixer)

        @arrow_udf("score double, bits_per_byte double")
        def score_texts(texts: pa.Array, rare_slots: pa.Array) -> pa.Array:
            release_freed_memory()
            bits = reader.bits(texts, rare_slots)
            release_freed_memory()
            n_bytes = np.diff(arrays.flatten(texts)[1]) + 1
            return arrays.make_struct_array(
                score=-bits * math.log10(2), bits_per_byte=bits / n_bytes
            )

        return self.odds.with_rare(docs, name).withColumn(
            name, score_texts(sanitized_text(), name)
        )


def train_context_mixing(
    docs: DataFrame, contexts: Contexts = Contexts(), *, max_frequent: int = 1 << 19
) -> ContextMixingModel:
    """Count the contexts in all rows, including duplicates, and fit the mixer to the counts.

    The mixer's initial weights are fitted on every bit of every text using leave-one-out counts.
    Otherwise the mixer would overfit and give long contexts too much weight on new texts. With no
    training rows, only repetition within a text costs less than eight bits per byte.

    ``max_frequent`` caps the number of context slots copied to tasks and does not affect scores.
    """
    with releasing_shuffles(docs.sparkSession):
        ngrams = count_ngrams(docs, contexts)
        odds, leave_one_out_odds = count_contexts(ngrams, contexts, max_frequent)
        return ContextMixingModel(odds, _fit_mixer(ngrams, leave_one_out_odds))


def _fit_mixer(ngrams: DataFrame, odds: CorpusOdds) -> Mixer:
    """Hash the n-gram counts into size-bounded buckets, fit each one and aggregate the results."""
    contexts = odds.contexts
    frequent = odds.frequent
    untrained = Mixer.untrained(odds.contexts)
    n_buckets = math.ceil(ngrams.count() / _NGRAMS_PER_LOT)
    if n_buckets == 0:
        return untrained

    def fit_bucket(bucket: pa.Table, rare: pa.Table) -> pa.Table:
        # Sort so that floating-point rounding is deterministic across runs.
        bucket = bucket.sort_by([("ngram", "ascending"), ("match", "ascending")])
        windows, matches, counts = (
            bucket[name].to_numpy() for name in ("ngram", "match", "n")
        )
        prediction = contexts.predict(
            frequent, build_distinct_odds_table(rare), windows.view(np.uint64)
        )
        evidence = untrained.evidence(prediction, match_votes(matches), counts)
        return pa.table({"place": np.arange(len(evidence)), "term": evidence})

    bucketed_df = ngrams.withColumn("lot", pmod(xxhash64("ngram"), n_buckets))
    cogrouped = bucketed_df.groupBy("lot").cogroup(
        odds.rare_by_lot(bucketed_df).groupBy("lot")
    )
    terms_df = cogrouped.applyInArrow(fit_bucket, "place bigint, term double")
    evidence = terms_df.groupBy("place").agg(F.sum("term").alias("term")).toArrow()
    return untrained.fitted(evidence.sort_by("place")["term"].to_numpy())
