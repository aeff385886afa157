"""Test the mixer's online adaptation within a text. All inputs are synthetic."""

import random

import numpy as np

from auditloom.llm.bit_predictors import Contexts, Prediction, MatchModel, iter_segments
from auditloom.llm.mixer import Coder, Mixer


def bits(text, odds_by_order):
    def predict(windows):
        inputs = np.int8(odds_by_order)[:, None].repeat(8 * len(windows), axis=1)
        return Prediction(windows, inputs, np.zeros(2 * len(windows), np.uint8))

    return Coder(Mixer.untrained(Contexts())).bits(map(predict, iter_segments(text)))


def test_weight_shifts_to_most_accurate_context_order():
    noise = random.Random(3).randbytes(4_000)
    assert bits(noise, [16, -16, 0, 0]) < 4 * len(noise)


def test_weights_adapt_every_256_bytes():
    noise = random.Random(3).randbytes(3_072)
    code_lengths = [
        bits(noise[: end - 1], [16, 0, 0, 0]) for end in range(1_024, 3_073, 256)
    ]
    assert np.all(np.diff(code_lengths, 2) < -1)


def test_detects_repeated_passage_across_segments():
    passage = random.Random(4).randbytes(2_000)
    for n_segments in (1, 2, 7):
        prefix = passage + random.Random(5).randbytes((n_segments << 15) - len(passage))
        assert bits(prefix + passage, [0] * 4) - bits(prefix, [0] * 4) < 2 * len(
            passage
        )


def test_match_model_predicts_latest_byte_seen_after_each_context():
    text = bytes(random.Random(6).choices(b"\x00abcd\xf0", k=170_000))
    padded = b"\xff" * 6 + text + b"\xff"
    latest_byte_by_context = {}
    expected = []
    for end in range(6, len(padded)):
        context, votes = padded[end - 6 : end], []
        if context in latest_byte_by_context:
            votes = [1] * (
                8 - (latest_byte_by_context[context] ^ padded[end]).bit_length()
            ) + [-1]
        expected += (votes + [0] * 8)[:8]
        latest_byte_by_context[context] = padded[end]
    assert np.array_equal(
        np.concatenate([*map(MatchModel().votes, iter_segments(text))]), expected
    )
