"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

Probing every tree with every fingerprint would take quadratic time, so the 64 bits are split into
blocks. Fingerprints within the Hamming radius differ in at most ``radius`` blocks and therefore
share a bucket for at least one combination of blocks. Each shard holds the trees for a subset of
buckets and is joined only to that shard's probes. The trees are broadcast if their measured size
is small enough, and shuffled otherwise.

A large cluster of near-duplicates skews a few buckets. Their shards are split into tiles of bounded
size, and a fingerprint stops probing further tiles once it joins its bucket's main component. Any
edge that could still merge components has an endpoint outside that component, and is found by
probing from that endpoint.
"""

import math
from collections.abc import Iterator
from itertools import batched, combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    pmod,
    xxhash64,
)

from auditloom.functions.columns import array_literal
from auditloom.llm.arrays import as_bytes
from auditloom.llm.bk_trees import BKForest, build_forest
from auditloom.llm.documents import (
    document_key,
    filter_by_key,
    map_texts,
    unused_column_name,
)
from auditloom.primitives.graphs import connected_components, union_sets
from auditloom.primitives.joins import fits_broadcast, lookup_join
from auditloom.session import get_shuffle_partitions
from auditloom.workspace import materialize

_SEED = 42
_CHUNK_BYTES = 4 << 20
_SHINGLES_PER_STEP = 50_000
_EXPECTED_BUCKET_SIZE = 512
_MAX_TABLES = 128
_TILE_GROWTH = 8


def fingerprint(shingle_words: int = 4) -> Column:
    """Compute a document's SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle counts.
    Text with fewer than ``shingle_words`` words forms a single shingle. Null text and text without
    words have fingerprint 0.
    """

    def hash_text(text: bytes) -> bytes:
        words = text.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
        votes = np.zeros(64, np.int64)
        for digests in batched(
            map(xxhash.xxh64_digest, shingles, repeat(_SEED)), _SHINGLES_PER_STEP
        ):
            bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).reshape(
                -1, 64
            )
            votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(digests)
        return np.packbits(votes > 0).tobytes()

    def hash_texts(texts: pa.Array) -> pa.Array:
        packed = b"".join(map(hash_text, as_bytes(texts)))
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return map_texts(hash_texts, "bigint", _CHUNK_BYTES)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    Fingerprints are linked if they differ in at most ``radius`` bits. ``component_id`` is the
    smallest id in the connected component, and is null only if all its ids are null. Texts without
    words are linked like any others, and duplicate rows are preserved. Only ``doc_id`` and ``text``
    are read.
    """
    prints, groups = _group_near_duplicates(docs, shingle_words, radius)
    component_id = coalesce("first.key.doc_id", "key.doc_id").alias("component_id")
    return lookup_join(prints, groups, ["fingerprint"]).select(
        "key.doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep one unchanged row with the smallest id per :func:`find_near_duplicates` component."""
    prints, groups = _group_near_duplicates(docs, shingle_words, radius)
    members = lookup_join(prints, groups, ["fingerprint"], "inner")
    members = materialize(
        members.groupBy("key", expr("key = first.key AS stays")).count()
    )
    unique_docs = filter_by_key(
        docs, members.filter("NOT stays OR count > 1").select("key"), "anti"
    )
    duplicate_keys = members.filter("stays AND count > 1").select("key")
    if duplicate_keys.count() == 0:
        return unique_docs
    key_col = unused_column_name(docs)
    duplicates = filter_by_key(docs, duplicate_keys, "semi").withColumn(
        key_col, document_key()
    )
    return unique_docs.union(duplicates.dropDuplicates([key_col]).drop(key_col))


def link_fingerprints(
    prints: DataFrame, radius: int, tree_size: int = 8_192
) -> DataFrame:
    """Map each distinct linked fingerprint to the smallest fingerprint in its ``component``."""
    if not 0 <= radius < 64:
        raise ValueError("The radius must be from 0 to 63 bits")
    n_fingerprints = prints.count()
    masks = build_block_masks(radius, n_fingerprints)
    n_shards = 2 * n_fingerprints * len(masks) // tree_size + 1
    entries = prints.select(
        "fingerprint", explode(array_literal(masks, "bigint")).alias("mask")
    )
    entries = entries.selectExpr(
        "fingerprint", "xxhash64(mask, fingerprint & mask) AS bucket"
    )
    entries = entries.withColumn("shard", pmod("bucket", n_shards))
    edges = arrow_udf(_build_tile_forests, "array<bigint>")("buckets", "prints")
    trees = materialize(_build_tiles(entries, tree_size).withColumn("edges", edges))
    components = _find_components(_search(trees, trees.filter("tile = 0"), radius))

    nodes = inline(arrays_zip("buckets", "prints")).alias("bucket", "fingerprint")
    pending = trees.filter("n_tiles > 1").select("shard", nodes)
    representatives = None
    n_searched = 1
    n_tiles = trees.agg(F.max("n_tiles")).first()[0] or 0
    while n_searched < n_tiles:
        pending = materialize(_with_component(pending, components))
        representatives = _with_component(
            (
                _get_bucket_representatives(pending)
                if representatives is None
                else representatives
            ),
            components,
        )
        pending = lookup_join(
            pending, representatives, ["bucket", "component"], "left_anti"
        )
        next_tiles = trees.filter(
            col("tile").between(n_searched, n_searched * _TILE_GROWTH - 1)
        )
        links = _search(_build_tiles(pending, tree_size), next_tiles, radius)
        components = _find_components(links.union(components))
        n_searched = n_searched * _TILE_GROWTH
    return components


def build_block_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Build bit masks such that fingerprints within ``radius`` match under at least one mask.

    More blocks give wider masks and smaller buckets, but require more masks. This uses the fewest
    blocks that keep buckets small. The choice affects performance only, not the links found.
    """
    for n_blocks in range(radius + 1, 65):
        bucket_size = n_fingerprints / 2 ** (64 * (n_blocks - radius) / n_blocks)
        if (
            bucket_size <= _EXPECTED_BUCKET_SIZE
            or math.comb(n_blocks + 1, radius) > _MAX_TABLES
        ):
            break
    boundaries = [1 << (64 * block // n_blocks) for block in range(n_blocks + 1)]
    blocks = [end - start for start, end in pairwise(boundaries)]
    masks = [
        sum(matching_blocks)
        for matching_blocks in combinations(blocks, n_blocks - radius)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key`` and fingerprint, and a lookup table of canonical rows.

    The lookup table maps each duplicated or linked fingerprint to its component's ``first`` row.
    """
    prints = docs.select(document_key(), fingerprint(shingle_words)).toDF(
        "key", "fingerprint"
    )
    prints = materialize(prints)
    canonical_row = expr("min(struct(key.doc_id IS NULL AS last, key)) AS first")
    distinct = materialize(
        prints.groupBy("fingerprint").agg(canonical_row, count("*").alias("n_rows"))
    )
    groups = distinct.join(link_fingerprints(distinct, radius), "fingerprint", "left")
    groups = groups.filter("n_rows > 1 OR component IS NOT NULL")
    groups = materialize(
        groups.withColumn("component", coalesce("component", "fingerprint"))
    )
    canonical_rows = groups.groupBy("component").agg(F.min("first").alias("first"))
    with_canonical = lookup_join(
        groups.select("fingerprint", "component"), canonical_rows, ["component"]
    )
    return prints, with_canonical.drop("component")


def _build_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    """Collect entries into sorted ``buckets`` and aligned ``prints`` per ``shard`` and ``tile``."""
    tile_counts = entries.groupBy("shard").agg(
        ceil(count("*") / tile_size).alias("n_tiles")
    )
    with_counts = lookup_join(
        entries, tile_counts.filter("n_tiles > 1"), ["shard"]
    ).fillna(1, ["n_tiles"])
    tile = pmod(xxhash64("fingerprint"), "n_tiles").alias("tile")
    tiles = with_counts.groupBy("shard", "n_tiles", tile)
    tiles = tiles.agg(
        expr("sort_array(collect_list(struct(bucket, fingerprint))) AS nodes")
    )
    unzipped = {"buckets": col("nodes.bucket"), "prints": col("nodes.fingerprint")}
    return tiles.withColumns(unzipped).drop("nodes")


def _search(probes: DataFrame, trees: DataFrame, radius: int) -> DataFrame:
    """Search each shard's trees with its probe tiles and return edges connecting the matches.

    Each task reduces its matches to star graphs to avoid emitting every pair in a dense cluster.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                yield _find_star_edges(
                    *(cell.values.to_numpy() for cell in row), radius
                )

    probes = probes.selectExpr("shard", "struct(tile, buckets, prints) AS probe")
    joined = probes.join(broadcast(trees) if fits_broadcast(trees) else trees, "shard")
    joined = joined.repartition(
        get_shuffle_partitions(trees.sparkSession), "shard", "tile", "probe.tile"
    )
    joined = joined.select(
        "buckets", "prints", "edges", "probe.buckets", "probe.prints"
    )
    joined = joined.toDF("buckets", "prints", "edges", "probe_buckets", "probe_prints")
    return joined.mapInArrow(search_partition, "source bigint, target bigint")


def _find_components(links: DataFrame) -> DataFrame:
    return materialize(connected_components(links).toDF("fingerprint", "component"))


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Set ``component`` to the current component of each row's fingerprint."""
    joined = rows.drop("component").join(components, "fingerprint", "left")
    return joined.withColumn("component", coalesce("component", "fingerprint"))


def _get_bucket_representatives(entries: DataFrame) -> DataFrame:
    """Return one ``fingerprint`` from the most frequent component in each ``bucket``."""
    sizes = entries.groupBy("bucket", "component").count().groupBy("bucket")
    return sizes.agg(expr("max(struct(count, component)).component AS fingerprint"))


def _build_tile_forests(buckets: pa.Array, prints: pa.Array) -> pa.Array:
    tiles = ([cell.values.to_numpy() for cell in row] for row in zip(buckets, prints))
    return pa.array([build_forest(*tile) for tile in tiles], pa.list_(pa.int64()))


def _find_star_edges(
    buckets: np.ndarray,
    prints: np.ndarray,
    edges: np.ndarray,
    probe_buckets: np.ndarray,
    probe_prints: np.ndarray,
    radius: int,
) -> pa.RecordBatch:
    """Search one tile and link each matched fingerprint to the smallest in its local component."""
    values, node_ids = np.unique(
        np.concatenate([prints, probe_prints]), return_inverse=True
    )
    roots = np.arange(len(values))
    for probes, nodes in BKForest(buckets, prints, edges).search(
        probe_buckets, probe_prints, radius
    ):
        roots = union_sets(roots, node_ids[[nodes, len(prints) + probes]])
    linked = roots != np.arange(len(values))
    return pa.record_batch({"source": values[linked], "target": values[roots[linked]]})
