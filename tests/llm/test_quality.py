"""Test quality classifier training and accuracy on held-out labels."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from auditloom.llm import jobs, quality
from auditloom.llm.quality import Ftrl, train_quality_model
from tests.comparison import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    read_sample_table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.mark.parametrize("examples_per_learner", [1_000, 60])
def test_held_out_accuracy(spark, site, monkeypatch, examples_per_learner):
    monkeypatch.setattr(quality, "_EXAMPLES_PER_LEARNER", examples_per_learner)
    rows_by_id = {row.doc_id: row for row in jobs.quality_scores(spark, site).collect()}
    assert len(rows_by_id) == len(read_sample_table(site))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in rows_by_id.items()
    )
    held_out = [
        row
        for row in read_sample_table(site, "labels")
        if rows_by_id[row["doc_id"]].held_out
    ]
    for label in (0, 1):
        is_correct = [
            rows_by_id[r["doc_id"]].predicted == label
            for r in held_out
            if r["quality"] == label
        ]
        assert np.mean(is_correct) >= 0.85


def test_ftrl_update_matches_hand_computed_values():
    learner = Ftrl(alpha=1.0, beta=1.0, l1=0.2, l2=0.5)
    state = learner.update(np.zeros((2, 2)), np.array([1.0, 0.2]), label=1.0)
    assert state == pytest.approx(np.array([[-0.5, -0.1], [0.25, 0.01]]))
    assert learner.weights(state) == pytest.approx([0.15, 0.0])


def test_handles_edge_case_rows_and_repartitioning(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    labels = [
        (1, 0),
        (2, 0),
        (4, 1),
        (4, 0),
        (5, 1),
        (5, 1),
        (6, None),
        (None, 1),
        (8, 0),
        (99, 1),
    ]
    labels = spark.createDataFrame(labels, LABEL_SCHEMA)
    model = train_quality_model(docs_df, labels, epochs=2)
    repartitioned_model = train_quality_model(docs_df.repartition(3), labels, epochs=2)
    assert np.allclose(model.weights, repartitioned_model.weights)
    scores = collect_rows(model.score(docs_df).select("doc_id", "score"))
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2] < 0.5 < dict(scores)[5]


def test_handles_empty_training_set(spark):
    model = train_quality_model(
        make_documents_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA), epochs=1
    )
    assert collect_rows(model.score(make_documents_df(spark, [(1, "text")]))) == [
        (1, "text", 0.5)
    ]
    assert model.score(make_documents_df(spark, [])).collect() == []


def test_training_respects_max_examples(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, f"w{doc_id}") for doc_id in range(500)]
    )
    labels_df = docs_df.select("doc_id", (col("doc_id") % 2).alias("quality"))
    model = train_quality_model(
        docs_df, labels_df, max_examples=20, epochs=1, learner=Ftrl(l1=0)
    )
    n_shape_and_bias_features = 2
    assert np.count_nonzero(model.weights) == 20 + n_shape_and_bias_features
