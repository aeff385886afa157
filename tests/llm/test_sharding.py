"""Test that sharding produces balanced sizes, contiguous slots and a small edge cut."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from auditloom.llm import jobs
from auditloom.llm.sharding import assign_shards, build_links_by_key, write_shards
from tests.llm.corpus import read_sample_documents

ITEMS = "doc_id bigint, size bigint, node string"
LINKS = "source bigint, target bigint"


def validate_and_get_shard_sizes(assignments, n_shards):
    """Assert that each shard's slots are contiguous and return the total size per shard."""
    rows_by_shard = [
        [row for row in assignments if row.shard == shard] for shard in range(n_shards)
    ]
    assert sum(map(len, rows_by_shard)) == len(assignments)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in rows_by_shard
    )
    return np.array([sum(row.size or 0 for row in rows) for rows in rows_by_shard])


def test_sample_documents(spark, site):
    assignments = jobs.document_shards(spark, site).collect()
    texts = dict(read_sample_documents(site))
    assert sorted(row.doc_id for row in assignments) == sorted(texts)
    sizes = validate_and_get_shard_sizes(assignments, jobs.N_SHARDS)
    shards_by_text = defaultdict(list)
    assert np.abs(sizes / sizes.mean() - 1).max() < 0.03
    for row in assignments:
        text = texts[row.doc_id].encode()
        assert (
            row[1:4] == (len(text) + 16, zlib.crc32(text), "bytes")
            and row.grown_shard is None
        )
        shards_by_text[text].append(row.shard)
    small_groups = [
        shards
        for text, shards in shards_by_text.items()
        if len(shards) * len(text) < sizes.mean() / 2
    ]
    assert (
        np.mean([len(set(shards)) == 1 for shards in small_groups if len(shards) > 1])
        >= 0.95
    )


def test_communities_are_colocated(spark):
    rng = random.Random(10)
    links = [
        (node, node // 12 * 12 + rng.randrange(12))
        for node in range(480)
        for _ in range(4)
    ]
    items_df = spark.createDataFrame(
        [(node, 10 + node % 7, "") for node in range(480)], ITEMS
    )
    assignments = assign_shards(
        items_df, spark.createDataFrame(links, LINKS), 4, 0.05, 8
    ).collect()
    sizes = validate_and_get_shard_sizes(assignments, 4)
    shard_by_id = {row.doc_id: row.shard for row in assignments}
    assert sizes.max() <= 1.05 * sizes.mean()
    assert (
        np.mean(
            [shard_by_id[source] != shard_by_id[target] for source, target in links]
        )
        < 0.15
    )


def test_hot_key_split_is_independent_of_input_partitioning(spark, no_broadcasts):
    rows = [
        (n, 100, "hot" if n % 3 == 0 else f"{n // 3}" if n < 200 else None)
        for n in range(900)
    ]
    items_df = spark.createDataFrame(rows, ITEMS)
    assignments, repartitioned_assignments = (
        sorted(
            assign_shards(df, build_links_by_key(df, "node"), 6, max_rounds=2).collect()
        )
        for df in (items_df, items_df.repartition(7))
    )
    assert assignments == repartitioned_assignments
    assert np.ptp(validate_and_get_shard_sizes(assignments, 6)) <= 300
    assert (
        max(np.bincount([row.shard for row in assignments if row.node == "hot"])) > 110
    )


@pytest.mark.parametrize("n_rows", [0, 6])
def test_handles_edge_case_rows(spark, tmp_path, n_rows):
    rows = [(1, 5, "a"), (1, 5, "a"), (2, None, None)]
    rows += [(None, 7, "b"), (None, 0, "c"), (3, 10**12, "d")]
    items_df = spark.createDataFrame(rows[:n_rows], ITEMS)
    items_df = items_df.selectExpr("*", "'old' AS shard", "1 AS row")
    links_df = spark.createDataFrame(
        [(1, 2), (2, 1), (1, 1), (None, 3), (3, 99)], LINKS
    )
    sharded_df = assign_shards(items_df, links_df, 8)
    assert sorted((row[:3] for row in sharded_df.collect()), key=str) == sorted(
        rows[:n_rows], key=str
    )
    write_shards(sharded_df, f"{tmp_path}/shards")
    stored_rows = (
        spark.read.schema(sharded_df.schema).parquet(f"{tmp_path}/shards").collect()
    )
    assert validate_and_get_shard_sizes(stored_rows, 8).sum() == sum(
        size or 0 for _, size, _ in rows[:n_rows]
    )
