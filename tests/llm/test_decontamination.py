"""Test decontamination against a brute-force sliding-window reference implementation."""

import math
import random
import re

import pytest

from auditloom.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_conflicting_columns


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_contamination_report(rows, items, config):
    for doc_id, text in rows:
        doc_words = tokenize(text)
        hit_positions = set()
        matched_item_ids = set()
        for item_id, item_words in (
            (item_id, tokenize(text)) for item_id, text in items
        ):
            window_size = min(len(item_words), config.window_words)
            shingle_size = min(window_size, config.shingle_words)
            offsets = range(window_size - shingle_size + 1)
            for item_start in range(
                len(item_words) - window_size + 1 if item_words else 0
            ):
                for doc_start in range(len(doc_words) - window_size + 1):
                    doc_window, item_window = (
                        doc_words[doc_start : doc_start + window_size],
                        item_words[item_start : item_start + window_size],
                    )
                    n_matches = sum(
                        doc_window[i : i + shingle_size]
                        == item_window[i : i + shingle_size]
                        for i in offsets
                    )
                    if n_matches >= math.ceil(config.min_containment * len(offsets)):
                        hit_positions.update(range(doc_start, doc_start + window_size))
                        matched_item_ids.add(item_id)
        yield doc_id, len(doc_words), len(hit_positions), tuple(
            sorted(matched_item_ids - {None})
        )


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")
    )


def assert_matches_reference(spark, rows, items, config):
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    result_df = find_contamination(
        docs_df, make_benchmark_df(spark, items), config
    ).drop("hit_spans")
    assert_same_rows(
        collect_rows(result_df),
        list(reference_contamination_report(rows, items, config)),
    )


def generate_random_texts(rng, count, max_words):
    words = ["a", "B", "c,", "é", "É", "d-a"]
    return [
        (n, " ".join(rng.choices(words, k=rng.randrange(max_words))))
        for n in range(count)
    ]


def test_exact_window_matching_with_small_vocabulary(spark):
    rng = random.Random(4)
    assert_matches_reference(
        spark,
        generate_random_texts(rng, 150, 30),
        generate_random_texts(rng, 25, 12),
        OverlapConfig(window_words=5),
    )


def test_partial_containment_without_broadcasts(spark, no_broadcasts):
    rng = random.Random(5)
    items = [
        (item_id, text)
        for item_id, text in generate_random_texts(rng, 20, 14)
        if len(text) > 14
    ]
    assert_matches_reference(
        spark,
        generate_random_texts(rng, 100, 30),
        items,
        OverlapConfig(7, 2, min_containment=0.6),
    )


def test_handles_edge_case_rows(spark):
    items = [(1, None), (2, "?!"), (3, "ONE"), (3, "ONE"), (None, "an id")]
    items.append((4, "on and on long words"))
    assert_matches_reference(spark, EDGE_CASE_ROWS, items, OverlapConfig())


@pytest.mark.parametrize("rows, items", [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_handles_empty_tables(spark, rows, items):
    assert_matches_reference(spark, rows, items, OverlapConfig())


def test_reports_hit_spans_and_drops_contaminated_documents(spark):
    item_text = "What is the sum of the first eleven odd numbers then"
    nine_words = "what is the sum of the first eleven odd"
    rows = [
        (1, f"Quiz: {item_text.upper()}? Again: {nine_words} numbers."),
        (2, nine_words),
        (3, None),
    ]
    docs_df = make_documents_df(spark, rows)
    benchmark_df = make_benchmark_df(spark, [(7, item_text)])
    contaminated_row = (
        find_contamination(docs_df, benchmark_df).filter("doc_id = 1").first()
    )
    assert [tuple(span) for span in contaminated_row.hit_spans] == [(1, 12), (13, 23)]
    clean_df = drop_contaminated(with_conflicting_columns(docs_df), benchmark_df)
    assert_same_rows(
        collect_rows(clean_df),
        collect_rows(with_conflicting_columns(make_documents_df(spark, rows[1:]))),
    )
