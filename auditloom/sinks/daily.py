"""Day-partitioned Parquet tables that support appends and compaction."""

import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from auditloom.functions.times import utc_day
from auditloom.primitives.joins import fits_broadcast
from auditloom.sinks.layout import to_struct_type, empty_frame
from auditloom.sinks.pruning import Period, build_id_pruning_filter
from auditloom.storage import FileStore
from auditloom.workspace import materialize

# With commit algorithm v1, output from a killed job's completed tasks remains in _temporary,
# and the next job that writes to the folder commits it along with its own.
_COMMIT_PER_TASK = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

# Validated replacements are staged here. The marker means the old partitions have been moved out.
_SWAP_FOLDER = "_swap"
_TARGETS_CLEARED_MARKER = f"{_SWAP_FOLDER}/_made_way"
_LIVE_PREFIX = ""
_STAGING_TO_TARGET = {
    f"{_SWAP_FOLDER}/tier=live/": _LIVE_PREFIX,
    f"{_SWAP_FOLDER}/tier=archive/": "_archive/",
}


class DailyFolders:
    """A table partitioned by ``day``, the UTC date of ``time``. Supports one writer at a time.

    Compaction moves old partitions under ``_archive``, where only this class reads them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        time: Column | str,
    ):
        self._spark = spark
        self._store = FileStore(spark, path)
        self._schema = to_struct_type(schema).add("day", "date")
        self._time = col(time) if isinstance(time, str) else time

    @classmethod
    def with_live_days(
        cls, spark: SparkSession, path: str, time: str
    ) -> "DailyFolders | None":
        """Open the table at ``path`` using its files' schema, or return None if fully archived."""
        store = FileStore(spark, path)
        _finish_swap(store)
        if not _list_day_partitions(store, _LIVE_PREFIX):
            return None
        return cls(spark, path, spark.read.parquet(path).drop("day").schema, time)

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the rows, including ``day``, without listing files outside ``period``."""
        if period is None:
            return self._read_days(lambda _: True)
        return self._read_days(period.touches).filter(period.holds(self._time))

    def read_live_days(self) -> DataFrame:
        """Read all rows for days that are not fully archived."""
        return self._read_days(
            _list_day_partitions(self._store, _LIVE_PREFIX).__contains__
        )

    def is_empty(self) -> bool:
        """Return whether the table has no partitions."""
        return not any(self._days_by_area().values())

    def append(self, df: DataFrame, sort_by: Collection[str] = ()) -> None:
        """Append rows in evenly sized files, spreading large partitions across multiple tasks."""
        _finish_swap(self._store)
        dated_df = df.withColumn("day", utc_day(self._time)).select(*self._schema.names)
        output_df = dated_df.hint("rebalance", "day").sortWithinPartitions(
            "day", *sort_by
        )
        output_df.write.options(**_COMMIT_PER_TASK).parquet(
            self._store.root, "append", "day"
        )

    @contextmanager
    def replacing(
        self, df: DataFrame, sort_by: Collection[str] = ()
    ) -> Iterator[DataFrame]:
        """Stage rows with ``tier`` and ``day``, yield them for validation, then replace their days.

        A single rename is the commit point. If the job stops after it, reads return the new rows
        and the next write completes the swap. The old files are kept under ``_replaced-``.
        """
        with self._store.staging() as staging_dir:
            output_df = df.hint("rebalance", "tier", "day")
            output_df = output_df.sortWithinPartitions("tier", "day", *sort_by)
            output_df.write.parquet(
                self._store.path(staging_dir), partitionBy=["tier", "day"]
            )
            yield self._spark.read.schema(df.schema).parquet(
                self._store.path(staging_dir)
            )
            self._store.publish(staging_dir, _SWAP_FOLDER)
        _finish_swap(self._store)

    def _read_days(self, partition_filter: Callable[[str], bool]) -> DataFrame:
        df = empty_frame(self._spark, self._schema)
        for prefix, days in self._days_by_area().items():
            if selected_days := set(filter(partition_filter, days)):
                is_full_scan = (
                    prefix == _LIVE_PREFIX
                    and selected_days == _list_day_partitions(self._store, prefix)
                )
                folders = (
                    [prefix]
                    if is_full_scan
                    else [prefix + day for day in sorted(selected_days)]
                )
                reader = self._spark.read.schema(self._schema)
                reader = reader.option("basePath", self._store.path(prefix))
                df = df.union(reader.parquet(*map(self._store.path, folders)))
        return df

    def _days_by_area(self) -> dict[str, set[str]]:
        """Return the current day partitions by path prefix, accounting for any swap in progress."""
        existing = {
            prefix: _list_day_partitions(self._store, prefix)
            for prefix in _STAGING_TO_TARGET.values()
        }
        if not self._store.exists(_SWAP_FOLDER):
            return existing
        pending = {
            prefix: _list_day_partitions(self._store, prefix)
            for prefix in _STAGING_TO_TARGET
        }
        superseded = (
            set()
            if self._store.exists(_TARGETS_CLEARED_MARKER)
            else set().union(*pending.values())
        )
        return {
            prefix: days - superseded for prefix, days in existing.items()
        } | pending


class EventTable(DailyFolders):
    """A day-partitioned table deduplicated by ``event_id``.

    The table itself is the deduplication state, so there is no time limit on redeliveries and an
    interrupted write can be completed by retrying with the same rows.
    """

    def add(self, df: DataFrame) -> None:
        """Insert one row for each new ``event_id``."""
        deduplicated_df = df.select(*self._schema.names[:-1]).dropDuplicates(
            ["event_id"]
        )
        self.append(self.unseen(deduplicated_df), sort_by=["event_id"])

    def unseen(self, df: DataFrame, scan_all_days: bool = False) -> DataFrame:
        """Return the rows whose ``event_id`` is not already stored.

        A redelivered event keeps its timestamp, so only the periods covered by ``df`` are scanned.
        Set ``scan_all_days`` if the same ID can arrive with different timestamps.
        """
        _finish_swap(self._store)
        if self.is_empty():
            return df
        df = materialize(df)
        stored_ids = self.ids_near(df, scan_all_days)
        incoming_ids = df.select("event_id")
        if fits_broadcast(incoming_ids):
            stored_ids = stored_ids.join(
                broadcast(incoming_ids), "event_id", "left_semi"
            )
        return df.join(stored_ids, "event_id", "left_anti")

    def ids_near(self, df: DataFrame, scan_all_days: bool = False) -> DataFrame:
        """Read the stored IDs needed to determine which rows of ``df`` are new."""
        stored_df = self.read(None if scan_all_days else Period.around(df, self._time))
        return stored_df.filter(build_id_pruning_filter(df)).select("event_id")


def _finish_swap(store: FileStore) -> None:
    """Complete any pending swap by moving the validated replacement partitions into place."""
    if not store.exists(_SWAP_FOLDER):
        return
    pending = {
        prefix: _list_day_partitions(store, prefix) for prefix in _STAGING_TO_TARGET
    }
    if not store.exists(_TARGETS_CLEARED_MARKER):
        for prefix in _STAGING_TO_TARGET.values():
            for day in _list_day_partitions(store, prefix) & set().union(
                *pending.values()
            ):
                store.publish(prefix + day, f"{_SWAP_FOLDER}/old/{prefix}{day}")
        store.create_text(_TARGETS_CLEARED_MARKER, "")
    for prefix, days in pending.items():
        for day in days:
            store.publish(prefix + day, _STAGING_TO_TARGET[prefix] + day)
    store.publish(_SWAP_FOLDER, f"_replaced-{uuid.uuid4().hex}")


def _list_day_partitions(store: FileStore, prefix: str) -> set[str]:
    return {name for name in store.children(prefix) if name.startswith("day=")}
