"""Test that batched and per-text scoring give the same code lengths. All inputs are synthetic."""

import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from auditloom.llm import text_reader
from auditloom.llm.bit_predictors import (
    Contexts,
    OddsTable,
    Prediction,
    compute_branch_odds,
    iter_segments,
)
from auditloom.llm.mixer import Coder, Mixer
from auditloom.llm.text_reader import TextReader


@pytest.mark.parametrize("orders", [(1, 2, 3, 5), (7,), (4, 2, 6)])
@pytest.mark.parametrize("is_crowded", [False, True])
def test_batching_and_cache_evictions_preserve_code_lengths(
    monkeypatch, orders, is_crowded
):
    if is_crowded:
        for name, value in {
            "_ROWS": 1 << 17,
            "_INDEX_BITS": 18,
            "_IN_USE": 1 << 17,
        }.items():
            monkeypatch.setattr(text_reader, name, value)
    rng, contexts = random.Random(2), Contexts(orders)
    lengths = [0, 1, 63, 64, 255, 256, 32_767, 32_768, 150_000, *range(5, 2_000, 50)]
    texts = [bytes(rng.choices(b"\x00abcdefghijk", k=length)) for length in lengths]
    texts += [bytes(20), *texts[:5]]
    slots = np.unique([*contexts.slots(next(iter_segments(max(texts, key=len))))])
    counts = np.random.default_rng(2).integers(0, 9, (len(slots), 16))
    table = OddsTable(pa.table({"slot": slots, "odds": compute_branch_odds(counts)}))
    mixer = Mixer.untrained(contexts)
    expected = [
        Coder(mixer).bits(
            contexts.predict(table, None, windows) for windows in iter_segments(text)
        )
        for text in texts
    ]
    reader = TextReader(contexts, table, mixer)
    null_rare_slots = pa.nulls(len(texts), pa.binary())
    for _ in range(2):
        assert reader.bits(pa.array(texts), null_rare_slots).tolist() == expected


def measure_peak_read_mib(texts, rare_slot_lists):
    empty_table = pa.table(
        {"slot": pa.array([], pa.int64()), "odds": pa.array([], pa.binary())}
    )
    reader = TextReader(Contexts(), OddsTable(empty_table), Mixer.untrained(Contexts()))
    tracemalloc.start()
    try:
        assert (
            reader.bits(pa.array(texts), pa.array(rare_slot_lists, pa.binary())).min()
            > 0
        )
        return tracemalloc.get_traced_memory()[1] >> 20
    finally:
        tracemalloc.stop()


def test_memory_is_bounded_for_long_texts_with_unseen_ngrams():
    texts = [random.Random(seed).randbytes(50_000) for seed in range(24)]
    assert measure_peak_read_mib(texts, [None] * len(texts)) < 128


def test_memory_is_bounded_for_long_rare_slot_lists():
    records = np.zeros((100, 10_000), [("slot", "<i8"), ("odds", "V30")])
    records["slot"] = np.arange(1, records.size + 1).reshape(records.shape)
    texts = [b"text %d" % i for i in range(len(records))]
    assert (
        measure_peak_read_mib(
            texts, [text_records.tobytes() for text_records in records]
        )
        < 128
    )


def test_chunking_keeps_texts_aligned_with_rare_slot_lists(monkeypatch):
    contexts = Contexts()
    rng = np.random.default_rng(4)
    rare_slot_lists = []
    texts = [rng.bytes(length) for length in range(0, 400, 20)]
    for text in texts:
        slots = np.unique([*contexts.slots(*iter_segments(text))])
        rare_slot_lists.append(
            b"".join(slot.tobytes() + bytes([slot % 251] * 30) for slot in slots)
        )
    frequent_table = OddsTable(pa.table({"slot": [1], "odds": [bytes(30)]}))

    def compute_code_lengths():
        reader = TextReader(contexts, frequent_table, Mixer.untrained(contexts))
        return reader.bits(pa.array(texts), pa.array(rare_slot_lists)).tolist()

    expected = compute_code_lengths()
    monkeypatch.setattr(text_reader, "_CHUNK_BYTES", 1_500)
    monkeypatch.setattr(text_reader, "_LISTED_BYTES", 100_000)
    assert compute_code_lengths() == expected


@pytest.mark.parametrize(
    "trust, logit", [(50, 383 / 32), (-50, -383 / 32), (-1, -383 / 32)]
)
def test_out_of_range_logits_are_clipped(trust, logit):
    mixer = Mixer.untrained(Contexts())._replace(trust=np.full(5, trust, np.float32))
    terminator_prediction = Prediction(
        *iter_segments(b""), np.full((4, 8), 127, np.int8), np.zeros(2, np.uint8)
    )
    assert Coder(mixer).bits([terminator_prediction]) == pytest.approx(
        8 * math.log2(1 + math.exp(-logit)), 1e-5
    )


@pytest.mark.parametrize("n_slots", [0, 1, 50_000])
def test_odds_table_finds_only_stored_slots(n_slots):
    slots = np.array(random.Random(3).sample(range(1, 1 << 62), n_slots + 1_000))
    table = OddsTable(pa.table({"slot": slots[:n_slots]}))
    assert table.find(slots).tolist() == [*range(n_slots), *[-1] * 1_000]
