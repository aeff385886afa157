"""Test unigram scores against reference counts and context mixing as a probability distribution."""

import math
import random
import time
import zlib
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from auditloom.llm import context_mixing, jobs
from auditloom.llm.bit_predictors import Contexts, iter_segments
from auditloom.llm.context_mixing import ContextMixingModel, train_context_mixing
from auditloom.llm.mixer import Mixer
from auditloom.llm.unigrams import UnigramModel
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    read_sample_documents,
    with_conflicting_columns,
)


def reference_unigram_scores(rows, training_rows):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = math.fsum(math.log10((count + 0.5) / total) for count in token_counts)
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), score


@pytest.fixture(scope="module")
def model(spark, small_site):
    return train_context_mixing(
        make_documents_df(spark, read_sample_documents(small_site)[:150])
    )


@pytest.fixture(scope="module")
def unseen(small_site):
    return [text.encode() for _, text in read_sample_documents(small_site)[150:]]


def test_sample_documents(spark, small_site):
    rows = read_sample_documents(small_site)
    scored = jobs.language_model_scores(spark, small_site).collect()
    training_rows = [row for row in rows if zlib.crc32(b"%d" % row[0]) % 5 != 1]
    base_scores = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scored
    ]
    assert_same_rows(base_scores, list(reference_unigram_scores(rows, training_rows)))
    assert {row.doc_id for row in scored if not row.held_out} == set(
        dict(training_rows)
    )
    assert {row.train_tokens for row in scored} == {
        sum(r.n_tokens for r in scored if not r.held_out)
    }

    held_out_bytes = {
        row.doc_id: -row.score / math.log10(256) for row in scored if row.held_out
    }
    concatenated = "".join(
        text for doc_id, text in rows if doc_id in held_out_bytes
    ).encode()
    assert sum(held_out_bytes.values()) < 0.9 * len(zlib.compress(concatenated, 9))


@pytest.mark.parametrize("n_training", [0, 7, len(EDGE_CASE_ROWS)])
def test_unigram_model_handles_edge_case_rows(spark, no_broadcasts, n_training):
    training_rows = [*EDGE_CASE_ROWS[:n_training], *EDGE_CASE_ROWS[:n_training][-2:]]
    unigram_model = UnigramModel(
        with_conflicting_columns(make_documents_df(spark, training_rows)),
        max_frequent=3,
    )
    scored_df = unigram_model.score(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    )
    assert_same_rows(
        collect_rows(scored_df),
        list(reference_unigram_scores(EDGE_CASE_ROWS, training_rows)),
    )


@pytest.mark.parametrize("n_bytes", [0, 5, 300, 1_000])
def test_next_byte_probabilities_sum_to_one(model, unseen, n_bytes):
    def bits_without_terminator(text):
        (windows,) = iter_segments(text)
        return model.coder.bits([model.odds.predict(windows[:-1])] if text else [])

    prefix = (max(unseen, key=len)[:400] * 3)[:n_bytes]
    code_lengths = [
        bits_without_terminator(prefix + bytes([byte])) for byte in range(256)
    ]
    assert np.exp2(
        bits_without_terminator(prefix) - np.array(code_lengths)
    ).sum() == pytest.approx(1, abs=0.01)


def test_trained_mixer_outperforms_untrained_on_held_out_texts(model, unseen):
    baseline = ContextMixingModel(model.odds, Mixer.untrained(Contexts()))
    assert sum(map(model.bits, unseen)) < 0.98 * sum(map(baseline.bits, unseen))


def test_mixer_trains_on_every_text_regardless_of_doc_id(spark):
    # Synthetic random words. Only the last text contains a repeated passage.
    rng = random.Random(8)
    texts = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(6_000)]
    texts.append("".join(rng.choices("ijklmnop", k=200)) * 3)
    forward_mixer, reversed_mixer = (
        train_context_mixing(make_documents_df(spark, enumerate(corpus))).mixer
        for corpus in (texts, texts[::-1])
    )
    assert forward_mixer.trust[-1] > Mixer.untrained(Contexts()).trust[-1] + 0.1
    for forward_params, reversed_params in zip(forward_mixer, reversed_mixer):
        assert forward_params == pytest.approx(reversed_params, abs=1e-6)


def test_mixer_pooled_across_batches_compresses_comparably(
    spark, small_site, monkeypatch, model, unseen
):
    monkeypatch.setattr(context_mixing, "_NGRAMS_PER_LOT", 1 << 14)
    pooled_model = train_context_mixing(
        make_documents_df(spark, read_sample_documents(small_site)[:150])
    )
    assert not np.array_equal(pooled_model.mixer.weights, model.mixer.weights)
    assert sum(map(pooled_model.bits, unseen)) < 1.01 * sum(map(model.bits, unseen))


def test_model_adapts_within_a_text(model):
    noise = random.Random(11).randbytes(20_000)
    prefix_bits = model.bits(noise[:250])
    suffix_bits = model.bits(noise) - model.bits(noise[:-250])
    assert 7.9 * 250 < suffix_bits < prefix_bits
    assert model.bits(noise[:1_000] * 10) < 3 * model.bits(noise[:1_000])


@pytest.mark.parametrize("training", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_context_mixing_handles_edge_case_rows(spark, training):
    model = train_context_mixing(
        with_conflicting_columns(make_documents_df(spark, training))
    )
    scored = model.score(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    ).collect()
    assert len(scored) == len(EDGE_CASE_ROWS)
    for row in scored:
        text = (row.text or "").encode()
        assert (
            -math.inf
            < row.score
            == pytest.approx(-model.bits(text) * math.log10(2), 1e-4)
        )
        assert (
            0
            < row.bits_per_byte
            == pytest.approx(model.bits(text) / (len(text) + 1), 1e-4)
        )
    assert model.score(make_documents_df(spark, [])).collect() == []


def reference_log_odds(text, training_text, order):
    def iter_bit_contexts(data):
        padded = b"\xff" * order + data + b"\xff"
        for end in range(order, len(padded)):
            for shift in reversed(range(8)):
                yield padded[end - order : end], (256 | padded[end]) >> shift

    counts = Counter(iter_bit_contexts(training_text))
    for context, bit_prefix in iter_bit_contexts(text):
        odds = (counts[context, bit_prefix] + 0.4) / (
            counts[context, bit_prefix ^ 1] + 0.4
        )
        yield max(-127, min(round(16 * math.log(odds)), 127))


@pytest.mark.parametrize("max_frequent", [0, 5_000, 10**6])
def test_context_counts_do_not_collide(spark, max_frequent):
    # Use synthetic random letters so that nearly every high-order context is unique.
    letters = bytes(random.Random(5).choices(range(97, 123), k=152_000))
    training_text = letters[:150_000]
    text = letters[-4_000:]
    docs_df = make_documents_df(spark, [(1, training_text.decode())])
    model = train_context_mixing(docs_df, max_frequent=max_frequent)
    assert len(model.odds.frequent.rows) <= max_frequent
    expected = [
        list(reference_log_odds(text, training_text, order)) for order in (1, 2, 3, 5)
    ]
    assert np.array_equal(model.odds.predict(*iter_segments(text)).inputs, expected)


def test_joined_and_broadcast_contexts_give_same_scores(
    spark, no_broadcasts, small_site
):
    rows = [
        *EDGE_CASE_ROWS,
        *read_sample_documents(small_site)[:40],
        (10, "more than one lot " * 70_000),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    scores = []
    for max_frequent in (300, 10**6):
        model = train_context_mixing(
            make_documents_df(spark, rows[:40]), max_frequent=max_frequent
        )
        assert (model.odds.rare is None) == (max_frequent > 300)
        scored_df = model.score(docs_df)
        assert scored_df.columns == [*docs_df.columns, "bits_per_byte"]
        scores.append(
            collect_rows(scored_df.select("doc_id", "score", "bits_per_byte"))
        )
    assert len(scores[0]) == len(rows)
    assert_same_rows(*scores)


def test_each_ngram_is_predicted_about_once_per_task(spark, model):
    n_predicted = spark.sparkContext.accumulator(0)

    class CountingContexts(Contexts):
        def predict(self, frequent, rare, windows):
            n_predicted.add(len(windows))
            return super().predict(frequent, rare, windows)

    # The documents are rotations of a single synthetic random passage.
    passage = "".join(random.Random(9).choices("abcdefghijklmnop", k=5_000))
    docs_df = make_documents_df(
        spark,
        [(offset, passage[offset:] + passage[:offset]) for offset in range(10)] * 100,
    )
    counting_model = ContextMixingModel(
        replace(model.odds, contexts=CountingContexts()), model.mixer
    )
    assert (
        len(counting_model.score(docs_df.coalesce(1)).select("score").collect())
        == 1_000
    )
    assert 0.9 * len(passage) < n_predicted.value < 1.1 * len(passage)


def test_completed_steps_clean_up_shuffle_files(spark, no_broadcasts):
    def list_shuffle_files():
        local_dirs = spark._jsc.env().blockManager().getLocalDiskDirs()
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    docs_df = make_documents_df(spark, EDGE_CASE_ROWS[:10])
    existing_files = list_shuffle_files()
    scored_df = train_context_mixing(docs_df, max_frequent=20).score(docs_df)
    result_df = UnigramModel(docs_df).score(scored_df, "score")
    deadline = time.monotonic() + 10
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )
    assert len(result_df.collect()) == 10
