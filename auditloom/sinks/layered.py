"""Merge-on-read tables whose streaming update cost scales with the changes, not the table size."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from auditloom.sinks.layout import to_struct_type, partition_folder
from auditloom.sinks.versioned import VersionedTable

Resolver = Callable[[DataFrame], DataFrame]

_MERGED_AT_ONCE = 16


class LayeredTable:
    """A table that stores each update as a layer and merges all layers on read using ``resolve``.

    Every 16th layer is compacted with the previous 15, every 256th with the previous 255, and so
    on, so the layer count and write amplification grow logarithmically with the number of updates.
    ``resolve`` must be associative, commutative and idempotent, which also makes replays safe.
    Rows that fail the ``visible`` predicate are tombstones: they mask older rows and are dropped
    once all older layers have been compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        resolve: Resolver,
        visible: str = "true",
    ):
        self._columns = to_struct_type(schema).names
        self._resolve, self._visible = resolve, visible
        self._layers = VersionedTable(spark, path, ["layer"])
        self._layers.create(f"{schema}, layer bigint")

    def is_empty(self) -> bool:
        """Return whether the table has no stored rows."""
        return not self._layers.folders()

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self._resolve(self._layers.read().drop("layer")).filter(self._visible)

    def update(self, rows: DataFrame) -> None:
        """Atomically add the rows as a new layer, compacting earlier layers when due."""
        layers = {
            name: int(name.removeprefix("layer=")) for name in self._layers.folders()
        }
        new_layer_id, merge_span = max(layers.values(), default=0) + 1, 1
        while new_layer_id % (merge_span * _MERGED_AT_ONCE) == 0:
            merge_span *= _MERGED_AT_ONCE
        layers_to_merge = {
            name
            for name, layer_id in layers.items()
            if layer_id > new_layer_id - merge_span
        }
        stored_df = self._layers.read(layers_to_merge).drop("layer")
        merged_df = self._resolve(stored_df.union(rows.select(*self._columns))).select(
            *self._columns
        )
        if layers_to_merge == layers.keys():
            merged_df = merged_df.filter(self._visible)
        layer_df = merged_df.withColumn("layer", lit(new_layer_id).cast("bigint"))
        self._layers.replace(
            layer_df, layers_to_merge | {partition_folder("layer", str(new_layer_id))}
        )


def keep_max_per_key(*keys: str) -> Resolver:
    """Return a resolver that keeps the maximum row per key, comparing non-key columns in order."""

    def resolve(rows: DataFrame) -> DataFrame:
        values = struct(*(name for name in rows.columns if name not in keys))
        return (
            rows.groupBy(*keys)
            .agg(F.max(values).alias("greatest"))
            .select(*keys, "greatest.*")
        )

    return resolve
