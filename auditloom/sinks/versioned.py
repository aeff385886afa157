"""Versioned Parquet tables that stay readable during full or partial overwrites.

Overwriting in place deletes the old files before the new ones are committed. Instead, each write
goes to a new ``version=`` folder, and a small manifest, published last, lists the table's folders.
If a job stops before that, the previous version remains current. Manifests are numbered
consecutively, so the latest is found with a few existence checks, without listing old versions.
"""

import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from auditloom.sinks.layout import (
    to_struct_type,
    empty_frame,
    bucket_folder,
    partition_folder,
)
from auditloom.storage import FileStore


class VersionedTable:
    """A single-writer table, optionally partitioned by dates, numbers or path-safe strings."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self._spark = spark
        self._store = FileStore(spark, path)
        self._partition_by = list(partition_by)
        self._seen_version = 0

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._version() > 0

    def create(self, schema: str) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            manifest = {"schema": to_struct_type(schema).jsonValue(), "writes": {}}
            self._commit(1, manifest)

    def folders(self) -> dict[str, str]:
        """Map each current partition to its folder. Any other data folder is safe to expire."""
        return self._folders(self._manifest())

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        return self._open(self._manifest(), partitions)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the names of the partitions that the rows of ``df`` belong to."""
        columns = self._partition_by
        string_cols = (col(name).cast("string") for name in columns)
        values_df = df.select(*columns).distinct().select(*string_cols)
        return {
            "/".join(map(partition_folder, columns, row)) for row in values_df.collect()
        }

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        order_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the table, or only the given partitions, with ``df``.

        With ``order_by``, each file holds a contiguous range of the sort order.
        """
        self._commit(*self._stage(df, partitions, order_by))

    @contextmanager
    def replacing(self, df: DataFrame) -> Iterator[DataFrame]:
        """Stage ``df``, yield the staged data for validation, and commit it on success."""
        version, manifest = self._stage(df, None)
        yield self._open(manifest, None)
        self._commit(version, manifest)

    def _stage(
        self,
        df: DataFrame,
        partitions: Collection[str] | None,
        order_by: Sequence[str] = (),
    ) -> tuple[int, dict]:
        version = self._version() + 1
        # The UUID suffix avoids collisions with earlier attempts that stopped before committing.
        version_dir = f"{bucket_folder(version)}/version={version}-{uuid.uuid4().hex}"
        if order_by:
            df = df.orderBy(*self._partition_by, *order_by)
        elif self._partition_by:
            df = df.hint("rebalance", *self._partition_by)
        df.write.parquet(self._store.path(version_dir), partitionBy=self._partition_by)
        writes = dict.fromkeys(self._partitions_in(version_dir), version_dir)
        if partitions is not None:
            if unexpected_partitions := writes.keys() - set(partitions):
                raise ValueError(
                    f"Rows fall outside the partitions to replace: {sorted(unexpected_partitions)}"
                )
            current_writes = self._manifest()["writes"]
            writes |= {
                partition: folder
                for partition, folder in current_writes.items()
                if partition not in partitions
            }
        return version, {"schema": df.schema.jsonValue(), "writes": writes}

    def _commit(self, version: int, manifest: dict) -> None:
        with self._store.staging() as staging_path:
            self._store.create_text(staging_path, json.dumps(manifest))
            self._store.publish(staging_path, _manifest_name(version))

    def _open(self, manifest: dict, partitions: Collection[str] | None) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        folders = self._folders(manifest)
        paths = [
            folders[partition]
            for partition in folders
            if partitions is None or partition in partitions
        ]
        if not paths:
            return empty_frame(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", self._store.root)
        return reader.parquet(*paths).select(*schema.names)

    def _partitions_in(self, version_dir: str) -> list[str]:
        partitions = [[]]
        for column in self._partition_by:
            partitions = [
                [*segments, name]
                for segments in partitions
                for name in self._store.children("/".join([version_dir, *segments]))
                if name.startswith(f"{column}=")
            ]
        return ["/".join(segments) for segments in partitions]

    def _folders(self, manifest: dict) -> dict[str, str]:
        writes = manifest["writes"].items()
        return {
            partition: self._store.path(f"{version_dir}/{partition}").rstrip("/")
            for partition, version_dir in writes
        }

    def _version(self) -> int:
        """Find the latest published version (0 if none) by galloping search from the last seen."""
        stride = 1
        while stride:
            if self._store.exists(_manifest_name(self._seen_version + stride)):
                self._seen_version += stride
                stride *= 2
            else:
                stride //= 2
        return self._seen_version

    def _manifest(self) -> dict:
        if not (version := self._version()):
            raise FileNotFoundError(
                f"No table has been published at {self._store.root}"
            )
        return json.loads(self._store.read_text(_manifest_name(version)))


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Create or overwrite the table at ``path`` with ``df`` and read it back."""
    table = VersionedTable(df.sparkSession, path, partition_by)
    table.replace(df)
    return table.read()


def _manifest_name(version: int) -> str:
    return f"_manifests/{bucket_folder(version)}/{version}.json"
