"""Streaming sinks that are idempotent under micro-batch replay."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from auditloom.sinks.daily import DailyFolders, EventTable
from auditloom.sinks.layout import to_struct_type, empty_frame, bucket_folder
from auditloom.sinks.pruning import Period
from auditloom.storage import FileStore
from auditloom.workspace import materialize


class MicroBatchSink:
    """An append-only sink that atomically publishes a Parquet folder per non-empty micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._store = FileStore(spark, path)
        self._schema = to_struct_type(schema)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch, unless an earlier attempt already committed it."""
        if self._store.exists(self._folder(batch_id)):
            return
        with self._store.staging() as staging_dir:
            batch_df = _with_batch_id(df.select(*self._schema.names), batch_id)
            batch_df.write.parquet(
                self._store.path(staging_dir), partitionBy="batch_id"
            )
            if self._store.exists(batch_dir := f"{staging_dir}/batch_id={batch_id}"):
                self._store.publish(batch_dir, self._folder(batch_id))

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read all committed micro-batches, or only ``batch_id`` if given."""
        folder = "" if batch_id is None else self._folder(batch_id)
        if not self._store.exists(folder):
            return empty_frame(self._spark, self._schema)
        stored_df = self._spark.read.schema(self._schema).parquet(
            self._store.path(folder)
        )
        return stored_df.select(*self._schema.names)

    @staticmethod
    def _folder(batch_id: int) -> str:
        return f"{bucket_folder(batch_id)}/batch_id={batch_id}"


class EventJournal(EventTable):
    """A streaming job's deduplicated events, each tagged with the micro-batch that ingested it.

    Replaces operator state where events must never be dropped by a watermark. It uses no executor
    memory, and each micro-batch reads only the period it affects.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, time: str):
        super().__init__(spark, path, f"{schema}, batch_id bigint", time)

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Record a micro-batch and return its events not in earlier batches, even on replay."""
        incoming_df = materialize(_with_batch_id(batch_df.distinct(), batch_id))
        was_empty = self.is_empty()
        self.append(self.unseen(incoming_df), sort_by=["event_id"])
        if was_empty:
            return incoming_df
        stored_df = self.read(Period.around(incoming_df, self._time))
        return materialize(stored_df.filter(col("batch_id") == batch_id).drop("day"))


class ChangeLog:
    """A result set that late events can revise, stored as insertions and retractions.

    Each micro-batch writes only its changes. A row is current if its entry with the highest batch
    ID is marked ``present``, so duplicate entries from a replay are harmless. Entries are
    partitioned by the day of ``time``.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, time: Column | str):
        self._columns = to_struct_type(schema).names
        entry_schema = f"{schema}, batch_id bigint, present boolean"
        self._entries = DailyFolders(spark, path, entry_schema, time)

    def read(self) -> DataFrame:
        """Read the current rows. Filters on the result are pushed down to the Parquet scan."""
        return self._current(self._entries.read()).drop("day")

    def before(self, batch_id: int, period: Period) -> DataFrame:
        """Read the rows, including ``day``, as they were before any attempt at this micro-batch."""
        return self._current(
            self._entries.read(period).filter(col("batch_id") < batch_id)
        )

    def revise(self, old_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        """Record the changes from ``old_df`` to ``new_df``. Each must contain distinct rows."""
        changes_df = new_df.select(*self._columns, lit(1).alias("sign"))
        if not self._entries.is_empty():
            combined_df = changes_df.union(old_df.select(*self._columns, lit(-1)))
            net_df = combined_df.groupBy(*self._columns).agg(
                F.sum("sign").alias("sign")
            )
            changes_df = net_df.filter("sign != 0")
        self._entries.append(
            _with_batch_id(changes_df, batch_id).withColumn("present", col("sign") > 0)
        )

    def _current(self, entries: DataFrame) -> DataFrame:
        is_present = max_by("present", "batch_id").alias("present")
        return (
            entries.groupBy(*self._columns, "day")
            .agg(is_present)
            .filter("present")
            .drop("present")
        )


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", lit(batch_id).cast("bigint"))
