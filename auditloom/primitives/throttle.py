"""Throttle events to one per key per cooldown interval, for keys with any number of events.

Whether an event is emitted depends on the previously emitted event, so the rule is sequential.
However, the state resets after each inactivity gap, so the bursts between gaps (the ``stretch``
column) are independent. Small bursts are collected into a single row and folded. Large bursts are
split into blocks, and pointer doubling finds where the chain of emitted events enters each block.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    expr,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from auditloom.functions.times import floor_div, slot
from auditloom.primitives.episodes import aggregate_bucket_spans, label_episodes
from auditloom.primitives.joins import lookup_join, skewed_join
from auditloom.primitives.ordered import ordered_scan
from auditloom.session import get_min_slice_rows
from auditloom.workspace import materialize, materialize_as_parquet

# Each event is only a few numeric fields here, so one task can hold many minimum-size slices.
_SLICES_PER_BLOCK = 25

_POSITION_KEY = ["stretch", "place"]


def throttle(
    events: DataFrame, keys: Sequence[str], time_col: str, cooldown_us: int
) -> DataFrame:
    """Keep events at least ``cooldown_us`` microseconds after their key's last emitted event.

    Events are ordered by ``time_col``, then by their unique ``event_id``. The result contains those
    two columns, the keys and ``n_held``, the number of events suppressed before the next emission.
    """
    block_size = _SLICES_PER_BLOCK * get_min_slice_rows(events.sparkSession)
    events = materialize(
        events.select(struct(*keys).alias("key"), time_col, "event_id")
    )
    aggs = count("*").alias("size"), F.min("event_id").alias("smallest_id")
    buckets = label_episodes(
        aggregate_bucket_spans(events, ["key"], time_col, cooldown_us, *aggs),
        ["key"],
        cooldown_us,
    )
    burst_window = Window.partitionBy("key", "episode")
    burst_id = F.min("smallest_id").over(burst_window).alias("stretch")
    is_long = (F.sum("size").over(burst_window) > block_size).alias("is_long")
    bursts = materialize(buckets.select("key", "cell", burst_id, is_long))
    labeled_df = lookup_join(
        events.withColumn("cell", slot(time_col, cooldown_us)), bursts, ["key", "cell"]
    )
    labeled_df = labeled_df.withColumn("at", unix_micros(time_col))

    emitted_df = _throttle_by_fold(labeled_df.filter("NOT is_long"), cooldown_us)
    long_bursts = bursts.filter("is_long").select("key", "stretch")
    if long_bursts.count():
        long_emitted_df = _throttle_by_blocks(
            _links(labeled_df.filter("is_long"), cooldown_us), block_size
        )
        emitted_df = emitted_df.unionByName(
            long_emitted_df.join(long_bursts.distinct(), "stretch").drop("stretch")
        )
    return emitted_df.select(
        "event_id", "key.*", timestamp_micros("at").alias(time_col), "n_held"
    )


def _throttle_by_fold(events: DataFrame, cooldown_us: int) -> DataFrame:
    """Return the emitted events of bursts that are known to fit in one block."""
    sorted_events_agg = sort_array(collect_list(struct("at", "event_id"))).alias(
        "ordered"
    )
    sorted_events = col("ordered")
    emitted_indexes = col("passed")

    def append_if_cooldown_elapsed(acc: Column, index: Column) -> Column:
        elapsed_us = (
            sorted_events[index]["at"] - sorted_events[element_at(acc, -1)]["at"]
        )
        return when(elapsed_us >= cooldown_us, concat(acc, array(index))).otherwise(acc)

    def with_suppressed_count(index: Column, position: Column) -> Column:
        n_suppressed = (
            coalesce(get(emitted_indexes, position + 1), size(sorted_events))
            - index
            - 1
        )
        return sorted_events[index].withField("n_held", n_suppressed.cast("bigint"))

    indexes = sequence(lit(0), size(sorted_events) - 1)
    return (
        events.groupBy("key", "stretch")
        .agg(sorted_events_agg)
        .withColumn(
            "passed", aggregate(indexes, array(lit(0)), append_if_cooldown_elapsed)
        )
        .select("key", inline(transform(emitted_indexes, with_suppressed_count)))
    )


def _links(events: DataFrame, cooldown_us: int) -> DataFrame:
    """Link each event's position in its burst (``place``) to the next eligible one (``next``)."""
    # Emit two markers per event. The running count at the first gives the event's rank; at the
    # second, it gives the number of events before the cooldown ends.
    markers = expr(f"stack(2, at, 1, at + {cooldown_us}L, 0) AS (instant, own)")
    running_counts = ordered_scan(
        events.select("stretch", "at", "event_id", markers),
        ["stretch"],
        ["instant", "own", "event_id"],
        running={"seen": col("own")},
    )
    return running_counts.groupBy("stretch", "at", "event_id").agg(
        (F.min("seen") - 1).alias("place"), F.max("seen").alias("next")
    )


def _throttle_by_blocks(links: DataFrame, block_size: int) -> DataFrame:
    """Return the events reached by following the links from each burst's first event."""
    block_keys = ["stretch", "block"]
    links = materialize(links.withColumn("block", floor_div(col("place"), block_size)))
    exits = links.groupBy(*block_keys).applyInArrow(_compute_block_exits, links.schema)
    entries = _find_reachable_positions(
        exits.select(*_POSITION_KEY, "next")
    ).withColumn("entered", lit(True))
    flagged_df = links.join(entries, _POSITION_KEY, "left")
    visited_df = flagged_df.groupBy(*block_keys).applyInArrow(
        _traverse_block, flagged_df.schema
    )
    return visited_df.selectExpr(
        "stretch", "at", "event_id", "next - place - 1 AS n_held"
    )


def _find_reachable_positions(jumps: DataFrame) -> DataFrame:
    """Find the positions reachable from 0, doubling the chain and jump lengths each iteration."""
    jumps = materialize_as_parquet(jumps)
    reachable = jumps.filter("place = 0").select(*_POSITION_KEY)
    while (
        new_positions := materialize(reachable.join(jumps, _POSITION_KEY).drop("place"))
    ).count():
        reachable = materialize_as_parquet(reachable.union(new_positions))
        next_jumps = jumps.selectExpr("stretch", "place AS next", "next AS beyond")
        doubled_jumps = skewed_join(jumps, next_jumps, ["stretch", "next"], "inner")
        # Chains converge, so fewer events remain jump targets after each iteration. Prune the rest.
        active_jumps = doubled_jumps.join(
            reachable.union(jumps.drop("place")).distinct(), _POSITION_KEY, "left_semi"
        )
        jumps = materialize_as_parquet(
            active_jumps.selectExpr(*_POSITION_KEY, "beyond AS next")
        )
    return reachable


def _compute_block_exits(block: pa.Table) -> pa.Table:
    """Point each link in a block at the first position it reaches outside the block."""
    block = block.sort_by("place")
    start = block["place"][0].as_py()
    targets = block["next"].to_numpy() - start
    while (in_block := targets < len(block)).any():
        targets[in_block] = targets[targets[in_block]]
    return block.drop_columns("next").append_column("next", pa.array(targets + start))


def _traverse_block(block: pa.Table) -> pa.Table:
    """Return the links the chain visits in a block, or an empty table if it skips the block."""
    block = block.sort_by("place")
    targets = block["next"].to_numpy() - block["place"][0].as_py()
    visited = []
    index = block["entered"].index(True).as_py()
    while 0 <= index < len(block):
        visited.append(index)
        index = targets[index]
    return block.take(pa.array(visited, pa.int64()))
