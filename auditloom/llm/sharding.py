"""Size-balanced sharding that co-locates linked documents using balanced label propagation.

Linked documents are initially distributed evenly. Each round uses a join to count every document's
neighbours per shard and requests a move to the shard with the most. Each shard admits the
highest-gain requests up to its capacity. Unlinked documents are then assigned to balance the shard
sizes. Document text is never shuffled.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from auditloom.functions.columns import array_literal, case_when, bucket_index
from auditloom.primitives.joins import lookup_join, prepare_iterative_join
from auditloom.primitives.ordered import ordered_scan
from auditloom.workspace import materialize, checkpoint_iteration

# Requests are aggregated by shard pair, gain class and tie-break bucket to bound driver memory.
MAX_SHARDS = 512
_MAX_REQUEST_SUMS = 1 << 19
_GAIN_CLASSES = 4
_MAX_TIEBREAK_BUCKETS = 256

_SIZE_TIERS = 5
_MIN_IMPROVEMENT = 0.001
_PATIENCE = 2


def build_links_by_key(items: DataFrame, key: str) -> DataFrame:
    """Link each document (``source``) to the smallest id sharing its ``key`` (``target``)."""
    keyed = items.select(col(key).alias("key"), col("doc_id").alias("source"))
    id_ranges = keyed.groupBy("key").agg(
        F.min("source").alias("target"), F.max("source").alias("last")
    )
    links = lookup_join(
        keyed, id_ranges.filter("target < last").drop("last"), ["key"], "inner"
    )
    return links.filter("source != target").drop("key")


def assign_shards(
    items: DataFrame,
    links: DataFrame,
    n_shards: int,
    slack: float = 0.01,
    max_rounds: int = 12,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive ``slot`` within that shard.

    ``items`` must have ``doc_id`` and ``size``. ``links`` are undirected ``source``/``target`` id
    pairs. No move pushes a shard above ``1 + slack`` times the mean size, so groups that exceed
    this capacity are split. Final shard sizes differ by roughly one small document, unless
    individual documents approach the shard size.

    Duplicate rows each get their own slot. Rows with a null id are unlinked, and null or negative
    sizes count as 0. Duplicate links and links to null or unknown ids have no effect. Slot order
    is pseudo-random. The result is independent of the input partitioning.
    """
    if not 0 < n_shards <= MAX_SHARDS:
        raise ValueError(f"The number of shards must be from 1 to {MAX_SHARDS}")
    symmetrize_expr = "stack(2, source, target, target, source) AS (node, neighbour)"
    edges = materialize(
        links.filter("source != target").selectExpr(symmetrize_expr).distinct()
    )
    rows = items.selectExpr(
        "struct(*) AS row", "doc_id AS node", "greatest(size, 0L) AS size"
    )
    mean_load = (rows.agg(F.sum("size")).first()[0] or 0) / n_shards
    layout = _SizeTierLayout(lookup_join(rows, _turns(edges), ["node"]), mean_load)

    initial = layout.pour(linked=True, loads=np.zeros(n_shards))
    nodes = initial.groupBy("node", "turn").agg(
        F.sum("size").alias("size"), F.min("shard").alias("shard")
    )
    nodes, loads = _propagate_labels(
        materialize(nodes), edges, n_shards, mean_load * (1 + slack), max_rounds
    )
    reassigned = lookup_join(
        initial.drop("shard"), nodes.select("node", "shard"), ["node"]
    )
    assigned = reassigned.unionByName(layout.pour(linked=False, loads=loads)).select(
        "row", "shard", "draw"
    )

    numbered = ordered_scan(assigned, ["shard"], ["draw"], running={"place": lit(1)})
    row = (
        col("row").withField("shard", col("shard")).withField("slot", col("place") - 1)
    )
    return numbered.select(row.alias("row")).select("row.*")


def write_shards(df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard`` and sorted by ``slot``."""
    ordered = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


class _SizeTierLayout:
    """Pseudo-randomly ordered rows with cumulative sizes per size tier and link status.

    A shard boundary can be off by up to one row, so the largest rows are assigned first and each
    tier corrects the imbalance left by the previous one. There is only one tier when shards are
    much larger than all rows.
    """

    def __init__(self, rows: DataFrame, shard_size: float):
        log_size_ratio = floor(log(4.0, (shard_size + 1) / (col("size") + 1)))
        tier = greatest(least(log_size_ratio, lit(_SIZE_TIERS - 1)), lit(0))
        keys = {"linked": col("turn").isNotNull(), "tier": tier}
        rows = rows.withColumns(keys | {"draw": xxhash64("node", "size")})
        with_offsets = ordered_scan(
            rows, list(keys), ["draw"], running={"end": col("size")}
        )
        self._rows = materialize(with_offsets)
        self._lengths = sorted(self._rows.groupBy(*keys).sum("size").collect())

    def pour(self, linked: bool, loads: np.ndarray) -> DataFrame:
        """Assign a ``shard`` to linked or unlinked rows, balancing ``loads`` by water-filling."""
        rows = self._rows.filter(col("linked") == linked)
        cases = []
        for tier, tier_size in (
            total[1:] for total in self._lengths if total.linked == linked
        ):
            if cases:
                in_tier, shard = cases[-1]
                loads = loads + _compute_shard_loads(
                    rows.filter(in_tier).withColumn("shard", shard), len(loads)
                )
            target_load = np.min(
                (tier_size + np.cumsum(np.sort(loads))) / np.arange(1, len(loads) + 1)
            )
            boundaries = np.cumsum(np.maximum(target_load - loads, 0))[:-1].tolist()
            midpoint = col("end") - col("size") / 2
            cases.append(
                (col("tier") == tier, bucket_index(midpoint, boundaries, "double"))
            )
        return rows.withColumn("shard", case_when(cases) if cases else lit(0))


def _turns(edges: DataFrame) -> DataFrame:
    """Schedule each ``node`` to move in even (0), odd (1) or pseudo-random (2) rounds.

    Neighbours that move simultaneously can oscillate indefinitely. A node with a smaller id than
    all its neighbours therefore alternates with its leaves, so a star converges in one round.
    """
    schedule_expr = "CASE WHEN node < min(neighbour) THEN 1 WHEN count(*) = 1 THEN 0 ELSE 2 END AS turn"
    return edges.groupBy("node").agg(expr(schedule_expr))


def _propagate_labels(
    nodes: DataFrame, edges: DataFrame, n_shards: int, capacity: float, max_rounds: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the assignment with the fewest cut edges across all rounds, and its shard loads."""
    join_edges = prepare_iterative_join(edges, ["node"])
    loads = _compute_shard_loads(nodes, n_shards)
    best = (nodes, loads)
    best_cut = np.inf
    stalled_rounds = 0
    for iteration in range(max_rounds + 1):
        requests = checkpoint_iteration(
            _build_move_requests(nodes, join_edges, n_shards, iteration), iteration + 1
        )
        totals = requests.groupBy("target", "ticket").sum("size", "cut").toArrow()
        cut = totals["sum(cut)"].to_numpy().sum()
        stalled_rounds = (
            0 if cut < best_cut * (1 - _MIN_IMPROVEMENT) else stalled_rounds + 1
        )
        if cut < best_cut:
            best, best_cut = (nodes, loads), cut
        if cut == 0 or stalled_rounds == _PATIENCE:
            break
        queue = totals.drop_null().sort_by(
            [("target", "ascending"), ("ticket", "ascending")]
        )
        cutoffs, loads = _admit_moves(
            *(column.to_numpy() for column in queue.columns[:3]), loads, capacity
        )
        is_admitted = col("ticket") < array_literal(cutoffs, "bigint")[col("target")]
        shard = when(is_admitted, col("target")).otherwise(col("shard"))
        nodes = requests.select("node", "turn", "size", shard.alias("shard"))
    return best


def _build_move_requests(
    nodes: DataFrame,
    join_edges: Callable[[DataFrame], DataFrame],
    n_shards: int,
    iteration: int,
) -> DataFrame:
    """Add each node's ``cut`` edge count, plus ``target`` and ``ticket`` if it requests a move.

    ``ticket`` is the admission priority, lowest first. It orders requests by gain class, then by
    tie-break bucket, and encodes the source shard as ``ticket % n_shards``.
    """
    votes = join_edges(nodes.selectExpr("node", "shard AS there"))
    votes = votes.groupBy(col("neighbour").alias("node"), "there").count()
    candidate_expr = f"struct(count, xxhash64(node, there, {iteration}), there)"
    edge_counts = (
        nodes.join(votes, "node", "left")
        .groupBy(*nodes.columns)
        .agg(
            expr("sum(if(there = shard, count, 0)) AS at_home"),
            expr("sum(if(there != shard, count, 0)) AS cut"),
            expr(f"max(if(there != shard, {candidate_expr}, NULL)) AS best"),
        )
    )
    gain = col("best.count") - col("at_home")
    node_hash = xxhash64("node", lit(iteration))
    parity = when(col("turn") == 2, pmod(node_hash, 2)).otherwise(col("turn"))
    should_move = (gain > 0) & (parity == iteration % 2)
    n_buckets = min(
        max(_MAX_REQUEST_SUMS // (_GAIN_CLASSES * n_shards**2), 1),
        _MAX_TIEBREAK_BUCKETS,
    )
    gain_class = greatest(_GAIN_CLASSES - 1 - floor(log2(gain)), lit(0))
    rank = gain_class * n_buckets + pmod(shiftright(node_hash, 1), n_buckets)
    request = {"target": col("best.there"), "ticket": rank * n_shards + col("shard")}
    request_cols = (
        when(should_move, value).alias(name) for name, value in request.items()
    )
    return edge_counts.select(*nodes.columns, "cut", *request_cols)


def _admit_moves(
    targets: np.ndarray,
    priorities: np.ndarray,
    sizes: np.ndarray,
    loads: np.ndarray,
    capacity: float,
) -> tuple[list[int], np.ndarray]:
    """Return each shard's exclusive priority cutoff and the loads after the admitted moves.

    Outgoing moves free capacity, so full shards can still exchange nodes. Rejecting a request
    reduces the free capacity of its source shard, so admission repeats until all moves fit.
    """
    n_shards = len(loads)
    sources = priorities % n_shards
    ends = np.cumsum(sizes)
    cumulative_inflow = ends - (ends - sizes)[targets.searchsorted(targets)]
    admitted = np.ones(len(sizes), bool)
    while True:
        remaining_loads = loads - np.bincount(sources, sizes * admitted, n_shards)
        fits = (
            cumulative_inflow
            <= (np.maximum(loads, capacity) - remaining_loads)[targets]
        )
        if (fits == admitted).all():
            break
        admitted = fits
    cutoffs = np.zeros(n_shards, np.int64)
    np.maximum.at(cutoffs, targets[admitted], priorities[admitted] + 1)
    return cutoffs.tolist(), remaining_loads + np.bincount(
        targets, sizes * admitted, n_shards
    )


def _compute_shard_loads(rows: DataFrame, n_shards: int) -> np.ndarray:
    sizes = dict(rows.groupBy("shard").sum("size").collect())
    return np.array([sizes.get(shard, 0) for shard in range(n_shards)], float)
