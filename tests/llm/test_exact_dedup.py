"""Test exact deduplication against a dict-based reference implementation."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import crc32

from auditloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sha256,
    with_conflicting_columns,
)


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, sha256(text)


def make_skewed_rows():
    rng = random.Random(1)
    texts = ["hot copy", "hot  copy", "hot\n\tcopy"]
    texts += ["hot copy ", " hot copy", "Hot copy", "hot\xa0copy"]
    rows = [(rng.randrange(10**9), rng.choice(texts)) for _ in range(3_000)]
    return rows + [(doc_id, f"text {doc_id // 3}") for doc_id in range(900)]


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, make_skewed_rows(), []], ids=["odd", "crowded", "empty"]
)
def test_duplicate_groups_match_reference(spark, rows):
    docs_df = with_conflicting_columns(make_documents_df(spark, rows)).repartition(5)
    assert_same_rows(
        collect_rows(find_exact_duplicates(docs_df, n_salts=7)),
        list(reference_exact_dedup(rows)),
    )


@pytest.mark.parametrize("n_digests", [2, 300])
def test_hash_collisions_do_not_merge_distinct_texts(spark, n_digests):
    rows = make_skewed_rows()
    result_df = find_exact_duplicates(
        make_documents_df(spark, rows), digest=lambda text: crc32(text) % n_digests
    )
    assert_same_rows(
        collect_rows(result_df.drop("digest")),
        [row[:4] for row in reference_exact_dedup(rows)],
    )


def test_deduplication_leaves_retained_rows_unchanged(spark):
    rows = [(9_000, "a b"), (2, "a\n b"), (2, "a\n b"), (None, "a b")]
    rows += [(7, None), (8, ""), (None, "c")]
    deduped_df = drop_exact_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    expected_df = with_conflicting_columns(
        make_documents_df(spark, [(2, "a\n b"), (7, None), (None, "c")])
    )
    assert deduped_df.dtypes == expected_df.dtypes
    assert_same_rows(collect_rows(deduped_df), collect_rows(expected_df))


def test_deduplication_scans_texts_once(spark):
    rows = make_skewed_rows()
    deduped_df = drop_exact_duplicates(make_documents_df(spark, rows))
    expected_ids = [
        doc_id
        for doc_id, _, _, is_retained, _ in reference_exact_dedup(rows)
        if is_retained
    ]
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(expected_ids)
    final_plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert final_plan.count("MapInArrow") == 1 and "ReusedExchange" in final_plan
