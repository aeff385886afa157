"""Test the corpus pipeline on synthetic documents that each target a specific stage."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from auditloom.llm.bpe import Codec
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import make_documents_df, with_conflicting_columns

WORDS = "the of and river stone walked under bright morning people never house small".split()
LEAKED_BENCHMARK_TEXT = "which river walked under the small bright house of stone"


def generate_text(seed, n_words=3_000):
    return " ".join(random.Random(seed).choices(WORDS, k=n_words))


CLEAN_ROWS = [
    (1, generate_text(1)),
    (2, generate_text(2)),
    (2, generate_text(3)),
    (None, generate_text(4)),
    (3, generate_text(5, 100_000)),
]
DROPPED_ROWS_BY_STAGE = {
    "language_id": [(10, None), (11, ""), (12, "12 + 34"), (13, "ελληνικά")],
    "exact_dedup": [
        CLEAN_ROWS[0],
        (20, generate_text(1)),
        (21, generate_text(2).replace(" ", "\n ")),
    ],
    "simhash_near_dedup": [
        (30, f"{generate_text(1)} house"),
        (31, generate_text(3).upper()),
    ],
    "benchmark_decontamination": [
        (40, f"{generate_text(6)} {LEAKED_BENCHMARK_TEXT.title()}? {generate_text(7)}")
    ],
}
ALL_ROWS = CLEAN_ROWS + [row for rows in DROPPED_ROWS_BY_STAGE.values() for row in rows]


def table(spark, rows):
    lang = when(col("doc_id") < 10, "en")
    return with_conflicting_columns(
        make_documents_df(spark, rows).withColumn("lang", lang)
    )


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = make_documents_df(
        spark, [(1, LEAKED_BENCHMARK_TEXT), (2, None)]
    ).toDF("item_id", "text")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_expected_rows(spark, data_dir):
    remaining = list(ALL_ROWS)
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filters:
        filtered_df = stage(spark, table(spark, remaining), data_dir)
        for row in DROPPED_ROWS_BY_STAGE[name]:
            remaining.remove(row)
        assert filtered_df.dtypes == table(spark, remaining).dtypes
        assert_same_rows(
            collect_rows(filtered_df), collect_rows(table(spark, remaining))
        )
    codec = Codec.load()
    encoded = tokenize(spark, table(spark, remaining), data_dir).collect()
    decoded = [
        (row.doc_id, codec.decode(np.frombuffer(row.packed_ids, "<i4")))
        for row in encoded
    ]
    assert_same_rows(decoded, CLEAN_ROWS)


@pytest.mark.parametrize(
    ("rows", "kept"), [(ALL_ROWS, CLEAN_ROWS), ([], [])], ids=["all", "empty"]
)
def test_pipeline_end_to_end(spark, data_dir, rows, kept):
    table(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    result_df = corpus_pipeline.run(spark, data_dir).select("doc_id")
    assert_same_rows(collect_rows(result_df), [row[:1] for row in kept])
