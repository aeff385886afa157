"""Tests for the skew-safe primitives against simple single-node reference implementations."""

import ipaddress
import random
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, timestamp_micros, when

from auditloom.functions.addresses import address_to_bits
from auditloom.primitives import graphs
from auditloom.primitives.hot_keys import HotKeys
from auditloom.primitives.joins import lookup_join, prepare_iterative_join
from auditloom.primitives.ordered import ordered_scan
from auditloom.primitives.ranges import summarize_ranges
from auditloom.primitives.similarity import find_similar_sets
from auditloom.primitives.substrings import substring_join
from auditloom.primitives.throttle import throttle
from auditloom.session import MIN_SLICE_ROWS
from tests.awkward_site import EDGE_CASE_SOURCE_IPS, SOURCE_IPS
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture
def chance():
    return random.Random(0)


@pytest.fixture
def skewed(spark):
    """Return skewed rows: a third share a hot key, a third have a null key, and most times tie."""
    return spark.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 100) END AS key",
        "nullif(id * 7 % 5, 4) AS time",
        "id",
        "if(id % 1009 < 3, id, NULL) AS sparse",
    )


def test_hot_key_slices_are_smaller_than_half_a_partition(skewed, tiny_slices):
    hot_keys = HotKeys(skewed, ["key"], [col("time"), col("id")])
    slice_sizes_df = skewed.groupBy("key", hot_keys.slice_number()).count()
    assert max(size for *_, size in collect_rows(slice_sizes_df)) < 6000 / 8 / 2


def test_sliced_scan_matches_window_functions(skewed, tiny_slices):
    sparse_col = col("sparse")
    scanned_df = ordered_scan(
        skewed,
        ["key"],
        ["time", "id"],
        previous={"before": sparse_col},
        following={"after": sparse_col},
        running={"total": sparse_col},
    )
    window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = skewed.select(
        "*",
        expr("lag(sparse) IGNORE NULLS OVER (PARTITION BY key ORDER BY time, id)"),
        expr("lead(sparse) IGNORE NULLS OVER (PARTITION BY key ORDER BY time, id)"),
        coalesce(F.sum(sparse_col).over(window), lit(0)),
    )
    assert_same_rows(collect_rows(scanned_df), collect_rows(expected_df))


@pytest.mark.parametrize("slice_rows", [2, 100_000])
@pytest.mark.parametrize("kind", ["previous", "following", "running"])
def test_distinct_scan_matches_scan_of_deduplicated_rows(
    skewed, configure, slice_rows, kind
):
    configure(MIN_SLICE_ROWS, slice_rows)
    measures = {kind: {"found": col("sparse")}}
    duplicated_df = skewed.union(skewed).union(skewed.filter("id % 2 = 0"))
    scanned_df = ordered_scan(
        duplicated_df, ["key"], ["time", "id"], **measures, distinct=True
    )
    expected_df = ordered_scan(skewed, ["key"], ["time", "id"], **measures)
    assert_same_rows(collect_rows(scanned_df), collect_rows(expected_df))


def test_scan_finds_next_non_null_value_across_long_gaps(spark, configure):
    configure(MIN_SLICE_ROWS, 100_000)
    non_null_ids = [0, 1, 5000, 9990]
    sparse_col = when(col("id").isin(non_null_ids), col("id").cast("string"))
    input_df = spark.range(10_000).selectExpr("0 AS key", "id")
    expected = [
        (0, n, next((str(m) for m in non_null_ids if m > n), None))
        for n in range(10_000)
    ]
    scanned_df = ordered_scan(input_df, ["key"], ["id"], following={"mark": sparse_col})
    assert_same_rows(collect_rows(scanned_df), expected)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, no_broadcasts, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("7", 3), (None, 4)], ["key", "n"]
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(skewed.join(lookup_df, "key", how))
    )


def test_salted_lookup_matches_int_and_long_join_keys(spark, no_broadcasts):
    facts_df = spark.range(500).selectExpr("int(id % 2) AS id")
    assert (
        lookup_join(facts_df, spark.range(0, 2**40, 2**39), ["id"], "inner").count()
        == 250
    )


def test_summarize_ranges_with_few_and_many_ranges_per_key(spark, chance, tiny_slices):
    keys = ["crowded"] * 8 + ["a", "b"]
    ranges = {
        (chance.choice(keys), chance.randrange(30), chance.randrange(30))
        for _ in range(90)
    }
    values = [None, *range(12)]
    points = [
        (chance.choice(keys), chance.randrange(30), chance.choice(values))
        for _ in range(60)
    ]
    expected = []
    for key, start, end in ranges:
        points_in_range = [
            point[1:]
            for point in points
            if point[0] == key and start <= point[1] <= end
        ]
        if points_in_range:
            times, values_in_range = zip(*points_in_range)
            n_distinct = len(set(values_in_range) - {None})
            expected.append(
                (key, start, end, len(times), min(times), max(times), n_distinct)
            )
    summary_df = summarize_ranges(
        spark.createDataFrame(list(ranges), "key string, low long, high long"),
        spark.createDataFrame(points, "key string, time long, value long"),
        "key",
        between=("low", "high"),
        at="time",
        of="value",
    )
    assert_same_rows(collect_rows(summary_df), expected)


def test_substring_join_finds_every_occurrence(spark, chance):
    def generate_text(length: int) -> str:
        return "".join(chance.choices("abé\0😀", k=length))

    long_text = generate_text(200_000)
    texts = [
        None,
        "",
        *(generate_text(chance.randrange(12)) for _ in range(400)),
        long_text,
        "tail",
    ]
    terms = {
        None,
        "",
        long_text[-3000:],
        *(generate_text(chance.randrange(9)) for _ in range(300)),
    }
    matches_df = substring_join(
        spark.createDataFrame(list(enumerate(texts)), "number int, body string"),
        spark.createDataFrame([(term,) for term in terms], "term string"),
    )
    expected = {
        (text_id, term)
        for text_id, text in enumerate(texts)
        for term in terms
        if text and term and term in text
    }
    assert set(collect_rows(matches_df.select("number", "term"))) == expected


def assert_similar_sets_match_reference(spark, sets: list[set[int]]) -> None:
    membership_matrix = np.array(
        [[item in items for item in set().union(*sets)] for items in sets], np.float32
    )
    intersection_sizes = (membership_matrix @ membership_matrix.T).astype(int)
    union_sizes = (
        intersection_sizes.diagonal()
        + intersection_sizes.diagonal()[:, None]
        - intersection_sizes
    )
    pairs = np.argwhere(np.triu(5 * intersection_sizes >= 3 * union_sizes, 1)).tolist()
    expected = [
        (
            a,
            b,
            int(intersection_sizes[a, b]),
            float(intersection_sizes[a, b] / union_sizes[a, b]),
        )
        for a, b in pairs
    ]
    members = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    members_df = spark.createDataFrame(members * 2, "owner int, item int")
    assert_same_rows(
        collect_rows(find_similar_sets(members_df, Fraction(3, 5))), expected
    )


def test_finds_similar_sets_of_varying_sizes(spark, chance, tiny_slices):
    sets = [set(chance.sample(range(11), chance.randint(2, 9))) for _ in range(150)]
    assert_similar_sets_match_reference(spark, sets)


def test_finds_all_similar_pairs_with_high_frequency_items(spark, chance, configure):
    configure(MIN_SLICE_ROWS, 300)
    assert_similar_sets_match_reference(
        spark, [set(chance.sample(range(20), 8)) for _ in range(3_000)]
    )


def test_throttle_handles_short_and_long_bursts(spark, chance, tiny_slices):
    keys = ["busy"] * 6 + [None, "calm"]
    events = [
        (chance.choice(keys), chance.randrange(300), event_id)
        for event_id in range(500)
    ]
    events += [("busy", 100 + event_id % 3, event_id) for event_id in range(500, 700)]
    emitted_by_key = {}
    for key, time, event_id in sorted(events, key=lambda event: event[1:]):
        emitted = emitted_by_key.setdefault(key, [])
        if emitted and time < emitted[-1][2] + 10:
            emitted[-1][3] += 1
        else:
            emitted.append([event_id, key, time, 0])
    events_df = spark.createDataFrame(
        events, "subject string, time long, event_id long"
    )
    throttled_df = throttle(
        events_df.withColumn("time", timestamp_micros("time")), ["subject"], "time", 10
    )
    assert_same_rows(
        collect_rows(throttled_df),
        [tuple(row) for key_rows in emitted_by_key.values() for row in key_rows],
    )


def test_find_roots_resolves_long_chains(spark, tiny_slices):
    edges_df = spark.range(1, 600).selectExpr(
        "id AS node", "if(id < 300, id - 1, 7) AS parent"
    )
    expected = [(node, 0, node if node < 300 else 8) for node in range(1, 600)]
    assert_same_rows(collect_rows(graphs.find_roots(edges_df)), expected)


def test_connected_components_on_long_paths_with_random_node_order(
    spark, chance, configure, monkeypatch
):
    monkeypatch.setattr(graphs, "_EDGES_PER_LOT", 20)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    nodes = chance.sample(range(200), 200)
    paths = [nodes[:150], nodes[150:199], [nodes[199]] * 2]
    edges = [edge for path in paths for edge in pairwise(path)]
    components_df = graphs.connected_components(
        spark.createDataFrame(edges, "source int, target int")
    )
    assert_same_rows(
        collect_rows(components_df),
        [(node, min(path)) for path in paths for node in set(path)],
    )


def test_earliest_arrival_requires_strictly_increasing_times_at_any_depth(spark):
    edges = [(n, n + 1, n + 1) for n in range(30)] + [
        (30, 0, 99),
        (30, 31, 30),
        (5, 32, 2),
    ]
    arrivals_df = graphs.earliest_arrival(
        spark.createDataFrame([(0, 0), (20, 50)], "node int, at int"),
        spark.createDataFrame(edges, "source int, target int, at int"),
    )
    assert_same_rows(collect_rows(arrivals_df), [(node, node) for node in range(31)])


def test_earliest_arrival_propagates_across_edge_batches(spark, chance, monkeypatch):
    monkeypatch.setattr(graphs, "_EDGES_PER_LOT", 60)
    edges = [
        tuple(chance.randrange(limit) for limit in (60, 60, 40)) for _ in range(300)
    ]
    seeds = {0: 1, 1: 25, 2: 30}
    expected = dict(seeds)
    for source, target, edge_time in sorted(edges, key=lambda edge: edge[2]):
        if expected.get(source, edge_time) < edge_time:
            expected[target] = min(edge_time, expected.get(target, edge_time))
    arrivals_df = graphs.earliest_arrival(
        spark.createDataFrame(list(seeds.items()), "node int, at int"),
        spark.createDataFrame(edges, "source int, target int, at int"),
    )
    assert_same_rows(collect_rows(arrivals_df), list(expected.items()))


def test_earliest_arrival_runs_few_spark_jobs_on_long_chain(spark):
    edges_df = spark.range(5_000).selectExpr(
        "id AS source", "id + 1 AS target", "id + 1 AS at"
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "chain")
    arrivals_df = graphs.earliest_arrival(
        spark.range(1).selectExpr("id AS node", "id AS at"), edges_df
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert arrivals_df.filter("node = at").count() == 5_001
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("chain")) < 30


def test_pagerank_matches_linear_system_solution(spark, chance):
    n_nodes = 30
    weights = np.zeros((n_nodes, n_nodes))
    for target in [*range(n_nodes), *[0] * 20, *chance.choices(range(n_nodes), k=40)]:
        weights[chance.randrange(n_nodes - 5), target] += chance.randint(1, 9)
    row_sums = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        row_sums > 0, weights / np.maximum(row_sums, 1), 1 / n_nodes
    )
    expected = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * transition_matrix.T, np.full(n_nodes, 0.15 / n_nodes)
    )
    edges = [(a, b, int(weights[a, b])) for a, b in np.argwhere(weights).tolist()]
    ranks_df = graphs.page_rank(
        spark.createDataFrame(edges, "source int, target int, weight long")
    )
    _, weight_in, weight_out, scores = zip(*sorted(collect_rows(ranks_df)))
    assert scores == pytest.approx(expected, rel=1e-7)
    assert (weight_in, weight_out) == (
        tuple(weights.sum(axis=0)),
        tuple(weights.sum(axis=1)),
    )


@pytest.mark.parametrize("slice_rows", [2, 2_000], ids=["hot key", "even keys"])
def test_iterative_join_does_not_broadcast(spark, configure, slice_rows):
    configure(MIN_SLICE_ROWS, slice_rows)
    edges_df = spark.range(200).selectExpr(
        "if(id < 150, 0, id) AS node", "id + 1 AS target"
    )
    join_edges = prepare_iterative_join(edges_df, ["node"])
    frontier_df = spark.range(1).toDF("node")
    for _ in range(3):
        frontier_df = join_edges(frontier_df).selectExpr("target AS node").distinct()
    assert frontier_df.collect() == [(152,)]
    assert (
        "Broadcast" not in frontier_df._jdf.queryExecution().executedPlan().toString()
    )


def test_ip_address_parsing_matches_standard_library(spark, chance):
    def get_expected_bits(text: str | None) -> str | None:
        try:
            address = ipaddress.ip_address(text)
        except ValueError:
            return None
        return None if "%" in text else f"{address:b}"

    segments = ["", "0", "1", "1", "aB", "aB", "ffff", "ffff", "00001", "1.2.3.4"]
    random_addresses = (
        ":".join(chance.choices(segments, k=chance.randint(1, 9))) for _ in range(3000)
    )
    texts = {*SOURCE_IPS, *EDGE_CASE_SOURCE_IPS, *random_addresses}
    addresses_df = spark.createDataFrame([(text,) for text in texts], "text string")
    actual = dict(
        collect_rows(addresses_df.select("text", address_to_bits(col("text"))))
    )
    assert actual == {text: get_expected_bits(text) for text in texts}
