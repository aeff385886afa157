"""A login table that supports upserts, and its incrementally maintained daily summary."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    isnull,
    lit,
    pmod,
    struct,
    when,
)

from auditloom.functions.times import floor_div, utc_day
from auditloom.operators.audit import LOGIN_COLUMNS, is_end, is_failure, is_start
from auditloom.sinks.versioned import VersionedTable
from auditloom.workspace import materialize

# The collector assigns sequential event ids, so each load touches only a few id blocks.
_IDS_PER_BLOCK = 1 << 26
_NUM_BLOCK_PARTITIONS = 512


class LoginTable:
    """Login rows keyed by ``event_id`` and partitioned by ``id_block``, then ``day``.

    Lookups by id or day read only the matching partitions, and an upsert rewrites only those that
    change. Each row's ``last_change`` records the merge that wrote it and the outcome.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, ["id_block", "day"])

    def set_up(self, history: DataFrame) -> None:
        """Initialize the table from the deduplicated history, unless it already exists."""
        if not self._table.exists():
            null_change = lit(None).cast("struct<merge_id string, outcome string>")
            self._table.replace(
                _deduplicate_with_partition_columns(history).withColumn(
                    "last_change", null_change
                )
            )

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._table.read().select(*LOGIN_COLUMNS)

    def changes(self, incoming: DataFrame, merge_id: str | None = None) -> DataFrame:
        """Return the incoming inserts and updates, each with any existing row in ``stored``."""
        incoming = materialize(_deduplicate_with_partition_columns(incoming))
        row_struct = struct(*LOGIN_COLUMNS)
        id_blocks = {
            partition_path.partition("/")[0]
            for partition_path in self._table.partitions_of(incoming)
        }
        existing_rows = self._read_folders(id_blocks)
        joined = incoming.join(
            existing_rows.select("event_id", row_struct.alias("stored")),
            "event_id",
            "left",
        )
        outcome = (
            when(isnull("stored"), "inserted").otherwise("updated").alias("outcome")
        )
        last_change = struct(lit(merge_id).cast("string").alias("merge_id"), outcome)
        changed_rows = joined.filter(~row_struct.eqNullSafe(col("stored")))
        return materialize(changed_rows.withColumn("last_change", last_change))

    def after(self, changes: DataFrame, day_partitions: set[str]) -> DataFrame:
        """Return the rows of ``day_partitions`` with all ``changes`` upserted, without writing."""
        return _upsert_rows(self._read_folders(day_partitions), changes)

    def apply(self, changes: DataFrame) -> None:
        """Commit the result of :meth:`changes` atomically."""
        if affected_partitions := self._table.partitions_of(
            _get_affected_partitions(changes)
        ):
            self._table.replace(
                _upsert_rows(self._table.read(affected_partitions), changes),
                affected_partitions,
            )

    def merge(self, incoming: DataFrame) -> DataFrame:
        """Upsert the rows and return the full table with each row's ``outcome`` for this merge."""
        merge_id = uuid.uuid4().hex
        self.apply(self.changes(incoming, merge_id))
        last_change = col("last_change")
        outcome = when(
            last_change["merge_id"] == merge_id, last_change["outcome"]
        ).otherwise("kept")
        return self._table.read().select(*LOGIN_COLUMNS, outcome.alias("outcome"))

    def _read_folders(self, partition_names: set[str]) -> DataFrame:
        """Read the ``id_block`` or ``day`` partitions with the given directory names."""
        matching_paths = {
            path
            for path in self._table.folders()
            if partition_names.intersection(path.split("/"))
        }
        return self._table.read(matching_paths)


class LoginSummary:
    """Incrementally updated counts of session starts, ends, failures and accounts per day and host.

    Distinct account counts are not additive, so affected days are recomputed from a backing
    :class:`LoginTable`. Other day partitions are not rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.logins = LoginTable(spark, f"{folder}/logins")
        self.table = VersionedTable(spark, f"{folder}/summary", ["day"])

    def set_up(self, history: DataFrame) -> None:
        """Initialize the login table and summary from the history, unless they already exist."""
        self.logins.set_up(history)
        if not self.table.exists():
            self.table.replace(summarize_logins(self.logins.read()))

    def refresh(self, incoming: DataFrame) -> None:
        """Upsert login rows and recompute the affected days, including those of replaced rows."""
        changes = self.logins.changes(incoming)
        affected_days = self.table.partitions_of(
            _get_affected_partitions(changes).dropna()
        )
        # Write the summary first, so a retry after a crash between the writes finds the same changes.
        if affected_days:
            self.table.replace(
                summarize_logins(self.logins.after(changes, affected_days)),
                affected_days,
            )
        self.logins.apply(changes)


def summarize_logins(logins: DataFrame) -> DataFrame:
    """Aggregate login counts by UTC send date and host. The input must already be deduplicated."""
    return (
        logins.dropna(subset="send_timestamp")
        .groupBy(utc_day("send_timestamp").alias("day"), "host")
        .agg(
            count_if(is_start()).alias("n_starts"),
            count_if(is_end()).alias("n_ends"),
            count_if(is_failure()).alias("n_failures"),
            count_distinct(when(is_start(), col("local_user"))).alias("n_users"),
        )
    )


def _deduplicate_with_partition_columns(logins: DataFrame) -> DataFrame:
    """Deduplicate login rows and add the ``day`` and ``id_block`` partition columns."""
    id_block = pmod(floor_div(col("event_id"), _IDS_PER_BLOCK), _NUM_BLOCK_PARTITIONS)
    deduplicated = logins.select(*LOGIN_COLUMNS).distinct()
    return deduplicated.withColumns(
        {"day": utc_day("send_timestamp"), "id_block": id_block}
    )


def _get_affected_partitions(changes: DataFrame) -> DataFrame:
    """Return the new and previous ``(id_block, day)`` partitions of the changed rows."""
    previous_partitions = changes.dropna(subset="stored").select(
        "id_block", utc_day("stored.send_timestamp")
    )
    return changes.select("id_block", "day").union(previous_partitions)


def _upsert_rows(existing_rows: DataFrame, changes: DataFrame) -> DataFrame:
    updated_ids = changes.dropna(subset="stored").select("event_id")
    unchanged_rows = existing_rows.join(updated_ids, "event_id", "left_anti")
    return unchanged_rows.unionByName(changes.select(*existing_rows.columns))
