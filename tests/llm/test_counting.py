"""Test that shuffling counts as arrays gives the same totals as a row-level aggregation."""

from collections import Counter

import numpy as np
import pytest

from auditloom.llm import counting
from auditloom.llm.counting import sum_counts


@pytest.mark.parametrize("n_rows", [0, 1, 30_000])
def test_sum_counts_returns_one_exact_total_per_key(
    spark, configure, monkeypatch, n_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    monkeypatch.setattr(counting, "_HELD_ROWS", 50)
    counts_df = spark.range(0, n_rows, 1, 3).selectExpr(
        "id % 997 AS key", "id * id * id AS n"
    )
    expected = Counter()
    for i in range(n_rows):
        expected[i % 997] += i**3

    def hash_keys(counts):
        return counts["key"].to_numpy().view(np.uint64) // 2

    actual = sum_counts(counts_df, iter, {"key": "bigint"}, hash_keys).collect()
    assert sorted(map(tuple, actual)) == sorted(expected.items())
