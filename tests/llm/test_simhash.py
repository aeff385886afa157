"""Test SimHash connected components against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from auditloom.llm import jobs, simhash
from auditloom.llm.bk_trees import BKForest, build_forest
from auditloom.llm.simhash import (
    build_block_masks,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicates,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    read_sample_documents,
    with_conflicting_columns,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for source, target in edges:
        if target not in components[source]:
            merged = components[source] | components[target]
            components |= dict.fromkeys(merged, merged)
    return components


def reference_clusters(fingerprints, radius=4):
    pairs = combinations(fingerprints, 2)
    return find_connected_components(
        fingerprints,
        (p for p in pairs if ((p[0] ^ p[1]) % 2**64).bit_count() <= radius),
    )


def compute_expected_rows(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    clusters = reference_clusters({fp for _, fp in doc_fingerprints})
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = (
            other_id
            for other_id, fp in doc_fingerprints
            if fp in clusters[fingerprint] and other_id is not None
        )
        yield doc_id, fingerprint, min(member_ids, default=None)


def generate_clustered_fingerprints(count):
    rng = random.Random(8)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        base = rng.choice(
            [rng.getrandbits(64), rng.choice(fingerprints), fingerprints[-1], 0]
        )
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


def test_sample_documents(spark, site):
    expected = [
        (doc_id, f"{fp:016x}", min_id)
        for doc_id, fp, min_id in compute_expected_rows(read_sample_documents(site))
    ]
    assert_same_rows(collect_rows(jobs.near_duplicates(spark, site)), expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows(spark, rows):
    actual = collect_rows(
        find_near_duplicates(with_conflicting_columns(make_documents_df(spark, rows)))
    )
    unsigned_rows = [(doc_id, fp % 2**64, min_id) for doc_id, fp, min_id in actual]
    assert_same_rows(unsigned_rows, list(compute_expected_rows(rows)))


def test_deduplication_keeps_one_row_per_component(spark):
    long_text = " ".join(f"word{i}" for i in range(2_000))
    expected = [(1, None), (3, f"{long_text} more"), (5, "twice")]
    expected += [(7, "one id"), (7, "two texts"), (None, "x")]
    duplicates = [
        (2, " "),
        (4, long_text),
        (None, long_text.upper()),
        (5, "twice"),
        (7, "TWICE"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, duplicates + expected))
    )
    assert_same_rows(
        collect_rows(deduplicated_df),
        collect_rows(with_conflicting_columns(make_documents_df(spark, expected))),
    )


def test_splitting_buckets_across_trees_preserves_components(spark, no_broadcasts):
    fingerprints = generate_clustered_fingerprints(1_200)
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    clusters = reference_clusters(fingerprints.tolist())
    expected = [
        (fp, min(cluster)) for fp, cluster in clusters.items() if len(cluster) > 1
    ]
    assert_same_rows(
        collect_rows(link_fingerprints(fingerprints_df, radius=4, tree_size=16)),
        expected,
    )


def test_dense_cluster_stops_probing_after_first_round(spark, monkeypatch):
    probe_counts = []
    original_search = simhash._search

    def search_spy(probes_df, *args):
        probe_counts.append(probes_df.selectExpr("sum(size(prints))").first()[0] or 0)
        return original_search(probes_df, *args)

    monkeypatch.setattr(simhash, "_search", search_spy)
    dense_df = spark.range(4_096).toDF("fingerprint")
    components_df = link_fingerprints(dense_df, radius=4, tree_size=1_024)
    assert components_df.filter("component = 0").count() == 4_096
    assert (
        probe_counts[0] == 5 * 4_096 and probe_counts[1:] and not any(probe_counts[1:])
    )


def test_bk_tree_radius_search_matches_brute_force():
    fingerprints = generate_clustered_fingerprints(700)
    buckets = np.arange(len(fingerprints)) // 400
    forest = BKForest(buckets, fingerprints, build_forest(buckets, fingerprints))
    actual_pairs = [
        pair
        for batch in forest.search(buckets, fingerprints, 5)
        for pair in zip(*batch)
    ]
    within_radius = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64)) <= 5
    )
    assert sorted(actual_pairs) == list(
        zip(*np.nonzero(within_radius & (buckets[:, None] == buckets)))
    )


@pytest.mark.parametrize("n_prints", [0, 10**8, 10**11])
def test_any_four_bit_flips_leave_a_blocking_key_unchanged(n_prints):
    rng = random.Random(9)
    masks = build_block_masks(4, n_prints)
    for _ in range(2_000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)
