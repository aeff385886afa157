"""Graph algorithms implemented as iterative joins. All run to convergence, with no depth limit.

Edges have the columns ``source`` and ``target``; results are keyed by ``node``.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import count, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    struct,
)

from auditloom.primitives.joins import lookup_join, prepare_iterative_join, skewed_join
from auditloom.workspace import (
    materialize,
    materialize_as_parquet,
    checkpoint_iteration,
)

_EDGES_PER_LOT = 500_000
_RANK_STEPS_PER_PASS = 8
_ITERATE_COLUMNS = ("x0", "x1", "x2", "x3", "x4")


def find_roots(links: DataFrame) -> DataFrame:
    """Return the ``root`` and its distance in ``hops`` for each forest ``node`` with a ``parent``.

    Uses pointer jumping, so the number of iterations is logarithmic in the length of the longest
    path.
    """
    initial_cols = (
        col("parent").alias("root"),
        lit(1).alias("hops"),
        lit(False).alias("done"),
    )
    state = materialize(links.select("node", *initial_cols))
    for iteration in count(1):
        pending = state.filter("NOT done")
        if pending.count() == 0:
            return state.drop("done")
        ancestors = state.selectExpr("node AS root", "struct(root, hops, done) AS up")
        updated = skewed_join(pending, ancestors, ["root"], "left").select(
            "node",
            coalesce("up.root", "root"),
            col("hops") + coalesce("up.hops", lit(0)),
            coalesce("up.done", lit(True)),
        )
        state = checkpoint_iteration(state.filter("done").union(updated), iteration)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with the smallest node in its ``component``.

    Each iteration links every node to its smallest neighbour and contracts the resulting trees.
    Before that, each task compresses paths within bounded batches of edges, like a map-side
    combiner. To include an isolated node, add it as a self-loop.
    """
    edges = materialize(edges.select("source", "target").distinct())
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    labels = nodes.withColumn("component", col("node"))
    edges = edges.filter("source != target")
    for iteration in count(1):
        n_partitions = math.ceil(edges.count() / _EDGES_PER_LOT)
        if n_partitions == 0:
            return labels.select("node", "component")
        edges = materialize(
            edges.coalesce(n_partitions).mapInArrow(_to_star_edges, edges.schema)
        )
        parents = edges.groupBy(col("source").alias("node")).agg(
            F.min("target").alias("parent")
        )
        roots = materialize(find_roots(parents).drop("hops").coalesce(n_partitions))
        labels = checkpoint_iteration(
            _replace_with_roots(labels, "component", roots), iteration
        )
        edges = _replace_with_roots(
            _replace_with_roots(edges, "source", roots), "target", roots
        )
        edges = materialize_as_parquet(edges.filter("source != target").distinct())


def union_sets(roots: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Merge sets with an in-memory union-find and return the smallest member of each element's set.

    ``roots`` is that mapping before the merge. ``endpoints`` is a 2 x N array of pairs to merge.
    """
    while (endpoints := endpoints[:, roots[endpoints[0]] != roots[endpoints[1]]]).size:
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def earliest_arrival(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the earliest time each ``node`` of a temporal graph is reached from the seeds.

    Seeds, edges and the result hold an integer timestamp in ``at``. An edge can be traversed only
    if its source was reached strictly earlier.

    Paths move forward in time, so a task can follow them through a bounded, time-sorted partition
    of edges in a single scan. Each iteration then propagates only the nodes that improved, and
    prunes edges too late to improve their target, including all edges it traversed.
    """
    edges = edges.select("source", "target", "at")
    frontier = materialize(seeds.groupBy("node").agg(F.min("at").alias("since")))
    reached = frontier
    for iteration in count(1):
        edges = lookup_join(edges, frontier.toDF("target", "settled"), ["target"])
        edges = edges.filter("settled IS NULL OR at < settled").select(
            "source", "target", "at"
        )
        edges = checkpoint_iteration(
            lookup_join(edges, frontier.toDF("source", "since"), ["source"]), iteration
        )
        n_edges, n_traversable = edges.selectExpr(
            "count(*)", "count_if(at > since)"
        ).first()
        if n_traversable == 0:
            return reached.select("node", col("since").alias("at"))
        n_partitions = math.ceil(n_edges / _EDGES_PER_LOT)
        partitioned = edges.repartitionByRange(n_partitions, "at", "source", "target")
        arrivals = partitioned.sortWithinPartitions("at").mapInArrow(
            _scan_earliest_arrivals, frontier.schema
        )
        earliest = F.min("since").alias("since")
        frontier = checkpoint_iteration(
            arrivals.groupBy("node").agg(earliest), iteration
        )
        reached = checkpoint_iteration(
            reached.union(frontier).groupBy("node").agg(earliest), iteration
        )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return each ``node``'s weighted PageRank ``score`` and total in- and out-edge ``weight``.

    Dangling nodes distribute their score uniformly over all nodes. That only scales the solution of
    ``x = 1 + damping * inflow(x)``, so the iteration solves this simpler system, which needs no
    global sum, and the result is normalized. ``tolerance`` bounds the relative residual.
    """
    edges = materialize(edges)
    endpoints = edges.select(
        expr("stack(2, target, weight, 0L, source, 0L, weight) AS (node, i, o)")
    )
    nodes = endpoints.groupBy("node").agg(
        F.sum("i").alias("weight_in"), F.sum("o").alias("weight_out")
    )
    nodes = materialize(nodes)
    transition_weight = (damping * col("weight") / col("weight_out")).alias("share")
    weighted = lookup_join(edges.withColumnRenamed("source", "node"), nodes, ["node"])
    update = expr(f"1 + coalesce(sum({_ITERATE_COLUMNS[-1]} * share), 0)")
    step = _build_propagation_step(
        weighted.select("node", "target", transition_weight),
        nodes,
        _ITERATE_COLUMNS,
        update,
    )

    ranks = nodes.select("node", lit(1.0).alias("score"))
    for iteration in count(1):
        state = ranks.withColumns(dict.fromkeys(_ITERATE_COLUMNS, col("score")))
        for _ in range(_RANK_STEPS_PER_PASS):
            state = step(state)
        ranks, residual = _extrapolate(checkpoint_iteration(state, iteration))
        if residual <= tolerance:
            total = ranks.select(F.sum("score")).scalar()
            return nodes.join(ranks, "node").withColumn("score", col("score") / total)


def _extrapolate(state: DataFrame) -> tuple[DataFrame, float]:
    """Return the combination of recent iterates that minimizes the residual, and the residual norm.

    This is reduced rank extrapolation. It cancels the error components that decay slowest under
    plain iteration, and needs only a few inner products of the differences between iterates.
    """
    latest = _ITERATE_COLUMNS[-1]
    deltas = [f"({new} - {old})" for old, new in pairwise(_ITERATE_COLUMNS)]
    inner_products = (
        f"coalesce(sum({left} * {right} / {latest}) / sum({latest}), 0)"
        for left, right in product(deltas, repeat=2)
    )
    gram = np.reshape(state.selectExpr(*inner_products).collect()[0], (len(deltas), -1))
    ridge = 1e-14 * np.trace(gram) or 1.0
    coeffs = np.linalg.solve(gram + ridge * np.eye(len(gram)), np.ones(len(gram)))
    coeffs /= coeffs.sum()
    extrapolated = sum(
        col(name) * coeff for name, coeff in zip(_ITERATE_COLUMNS[1:], coeffs.tolist())
    )
    ranks = state.select("node", greatest(extrapolated, lit(1.0)).alias("score"))
    return ranks, abs(coeffs @ gram @ coeffs) ** 0.5


def _build_propagation_step(
    edges: DataFrame, nodes: DataFrame, history: Sequence[str], update: Column
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that propagates state along edges and aggregates the messages per ``node``.

    ``update`` becomes the last ``history`` column, and the others shift back by one. They are
    carried over a self-loop added to every node and flagged ``stays``. Each step therefore reads
    the state only once, and the query plan grows linearly when steps are chained.
    """
    self_loops = nodes.selectExpr("node", "node AS target", "true AS stays")
    join_edges = prepare_iterative_join(
        edges.unionByName(self_loops, allowMissingColumns=True), ["node"]
    )
    target_node = col("target").alias("node")
    aggregations = [
        expr(f"max(if(stays, {new}, NULL)) AS {old}") for old, new in pairwise(history)
    ]
    aggregations.append(update.alias(history[-1]))
    return lambda state: join_edges(state).groupBy(target_node).agg(*aggregations)


def _scan_earliest_arrivals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield earliest arrivals over time-sorted edges, given known source arrivals in ``since``."""
    reached = {}
    for batch in batches:
        columns = (
            batch[name].to_pylist() for name in ("source", "target", "at", "since")
        )
        arrival_indices = []
        for index, (source, target, at, since) in enumerate(zip(*columns)):
            is_traversable = (since is not None and since < at) or reached.get(
                source, at
            ) < at
            if is_traversable and target not in reached:
                reached[target] = at
                arrival_indices.append(index)
        arrivals = batch.take(pa.array(arrival_indices, pa.int64()))
        yield pa.record_batch({"node": arrivals["target"], "since": arrivals["at"]})


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite each coalesced batch as edges from every node to its local component's minimum."""
    for batch in _coalesce_batches(batches):
        nodes = pc.unique(pa.concat_arrays(batch.columns)).sort()
        endpoints = np.array(
            [pc.index_in(column, nodes).to_numpy() for column in batch.columns]
        )
        roots = union_sets(np.arange(len(nodes)), endpoints)
        leaves = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"source": nodes.take(leaves), "target": nodes.take(roots[leaves])}
        )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate a task's record batches into batches of about ``_EDGES_PER_LOT`` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGES_PER_LOT:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _replace_with_roots(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root."""
    keyed = rows.select(struct("*").alias("row"), col(column).alias("node"))
    updated_row = col("row").withField(column, coalesce("root", "node")).alias("row")
    return lookup_join(keyed, roots, ["node"]).select(updated_row).select("row.*")
