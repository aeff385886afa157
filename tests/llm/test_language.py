"""Test language identification: held-out accuracy, spans, and Viterbi versus brute-force search."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from auditloom.llm import jobs
from auditloom.llm.language import (
    MAX_LANGUAGES,
    decode_viterbi_spans,
    train_language_model,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    read_sample_table,
    with_conflicting_columns,
)

ENGLISH = "the weather was warm and they walked through the woods with their children"
GERMAN = "zwischen häusern spielen fröhliche kinder nicht ohne große übung im schnee"
RUSSIAN = "сегодня хорошая погода и мы идём гулять"
HINDI = "आज मौसम अच्छा है"


@pytest.fixture(scope="module")
def model(spark):
    rows = [("en", ENGLISH), ("de", GERMAN), ("ru", RUSSIAN), ("hi", HINDI)]
    rows += [(None, "x"), ("en", None)]
    return train_language_model(spark.createDataFrame(rows, "lang string, text string"))


def test_held_out_accuracy(spark, site):
    true_labels = {row["doc_id"]: row["lang"] for row in read_sample_table(site)}
    predictions = jobs.document_languages(spark, site).collect()
    assert len(predictions) == len(true_labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.97
    )


def test_identifies_spans_in_mixed_language_text(spark, model):
    segments = [
        (ENGLISH, "en"),
        (GERMAN.title(), "de"),
        ("погода", "ru"),
        ("मौसम है", "hi"),
    ]
    segments.append(segments[0])
    text = "🙂 " + " -- ".join(segment for segment, _ in segments) + "."
    row = model.identify(
        make_documents_df(spark, [(0, GERMAN), (1, text)]).coalesce(1)
    ).collect()[1]
    assert [
        (text[span.start : span.end], span.lang) for span in row.lang_spans
    ] == segments
    assert row.lang_pred == "en" and 0.55 < row.score < 0.7


def test_switch_penalty_suppresses_single_word_span(spark, model):
    docs_df = make_documents_df(spark, [(1, f"{ENGLISH} im {ENGLISH}")])
    assert len(model.identify(docs_df).first().lang_spans) == 1
    assert len(model.identify(docs_df, switch_penalty=0.5).first().lang_spans) == 3


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(3)
    offsets = np.cumsum([0, *rng.integers(0, 7, 60)])
    scores = rng.normal(0, 2, (offsets[-1], 3))
    scores[rng.random(len(scores)) < 0.2, 0] = -np.inf
    span_starts, labels = decode_viterbi_spans(scores, offsets, penalty=1.5)
    path = np.repeat(labels, np.diff([*span_starts, len(scores)]))
    for start, end in pairwise(offsets):
        path_scores = {
            candidate: sum(
                scores[start + step, label] for step, label in enumerate(candidate)
            )
            - 1.5
            * sum(
                prev_label != next_label
                for prev_label, next_label in pairwise(candidate)
            )
            for candidate in product(range(3), repeat=end - start)
        }
        assert tuple(path[start:end]) == max(path_scores, key=path_scores.get)


def test_handles_edge_case_rows(spark, model):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (20, "ελληνικά"), (21, "ा")])
    )
    predictions = (
        model.identify(docs_df).select("doc_id", "lang_pred", "score").collect()
    )
    assert len(predictions) == len(EDGE_CASE_ROWS) + 2
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        1,
        2,
        3,
        9,
        21,
        None,
    }
    assert {row.doc_id for row in predictions if row.score == 0} == {
        1,
        2,
        3,
        9,
        20,
        21,
        None,
    }


def test_drops_unidentified_and_low_confidence_documents(spark, model):
    mixed_text = f"{ENGLISH} {GERMAN} {RUSSIAN}"
    rows = [(1, ENGLISH), (1, ENGLISH), (2, None), (3, "12 34"), (4, mixed_text)]
    identified_df = model.keep_identified(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_same_rows(
        collect_rows(identified_df),
        collect_rows(with_conflicting_columns(make_documents_df(spark, rows[:2]))),
    )


def test_training_handles_empty_input_and_rejects_too_many_labels(spark):
    empty_df = make_documents_df(spark, []).withColumn("lang", lit("en"))
    untrained_model = train_language_model(empty_df)
    assert untrained_model.identify(empty_df).collect() == []
    row = untrained_model.identify(make_documents_df(spark, [(1, "text")])).first()
    assert (row.lang_pred, row.score) == ("und", 0)
    with pytest.raises(ValueError, match="different values"):
        train_language_model(
            spark.range(MAX_LANGUAGES + 1).selectExpr("id AS lang", "'a' AS text")
        )
