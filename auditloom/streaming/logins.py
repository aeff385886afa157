"""Streaming jobs that process login, failed login and command events.

Event times come from the senders' clocks, some of which are years off. An event-time watermark
would jump ahead and drop valid events, so these jobs update their earlier results instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    struct,
    window,
)

from auditloom.analytics.accounts import get_valid_session_starts
from auditloom.functions.times import HOUR, MINUTE, elapsed_micros, slot
from auditloom.operators import audit, envelope
from auditloom.operators.audit import SESSION_KEY
from auditloom.primitives.joins import lookup_join, selective_join, tiled_join
from auditloom.session import run_concurrently
from auditloom.sinks.batches import ChangeLog, EventJournal
from auditloom.sinks.daily import EventTable
from auditloom.sinks.layered import LayeredTable, keep_max_per_key
from auditloom.sinks.pruning import Period
from auditloom.streaming.job import StreamJob
from auditloom.workspace import materialize


class FailureWindows(StreamJob):
    """Flags remote IPs with at least ``min_failures`` failed logins in a sliding event-time window.

    Failures with a null event time or excessive clock skew are quarantined in ``set_aside``. Each
    micro-batch recomputes only the affected windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_failures: int = 5,
        length: int = 10 * MINUTE,
        slide: int = 5 * MINUTE,
        max_clock_error: int = 2 * HOUR,
    ):
        super().__init__(folder)
        failure_schema = (
            "event_id bigint, remote_ip string, local_user string, host string, "
            "send_timestamp timestamp, received_at timestamp"
        )
        warning_schema = (
            "remote_ip string, window_start timestamp, n_failures bigint, n_users bigint, "
            "n_hosts bigint"
        )
        self.set_aside = EventTable(
            spark, f"{folder}/set_aside", failure_schema, "received_at"
        )
        self._failures = EventJournal(
            spark, f"{folder}/failures", failure_schema, "send_timestamp"
        )
        self._warnings = ChangeLog(
            spark, f"{folder}/warnings", warning_schema, "window_start"
        )
        self._min_failures = min_failures
        self._max_clock_error = max_clock_error
        self._length, self._slide = length, slide

    def prepare(self, events: DataFrame) -> DataFrame:
        failures = audit.build_audit_rows(envelope.decode(events), audit.FAILURE_KINDS)
        return failures.dropna(subset="remote_ip").select(
            "event_id",
            "remote_ip",
            "local_user",
            "host",
            "send_timestamp",
            "received_at",
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        clock_skew = F.abs(elapsed_micros("send_timestamp", "received_at"))
        has_valid_time = coalesce(clock_skew <= self._max_clock_error, lit(False))
        new_failures, _ = run_concurrently(
            batch_df.sparkSession,
            lambda: self._failures.admit(batch_df.filter(has_valid_time), batch_id),
            lambda: self.set_aside.add(batch_df.filter(~has_valid_time)),
        )

        window_key = ["remote_ip", "window_start"]
        period = Period.around(new_failures, "send_timestamp", self._length)
        affected_windows = materialize(
            self._in_windows(new_failures).select(*window_key).distinct()
        )
        updated_warnings = (
            lookup_join(
                self._in_windows(self._failures.read(period)),
                affected_windows,
                window_key,
                "left_semi",
            )
            .groupBy(*window_key)
            .agg(
                count("*").alias("n_failures"),
                count_distinct("local_user").alias("n_users"),
                count_distinct("host").alias("n_hosts"),
            )
            .filter(col("n_failures") >= self._min_failures)
        )
        stale_warnings = lookup_join(
            self._warnings.before(batch_id, period),
            affected_windows,
            window_key,
            "left_semi",
        )
        self._warnings.revise(stale_warnings, updated_warnings, batch_id)

    def read(self) -> DataFrame:
        return self._warnings.read()

    def _in_windows(self, failures: DataFrame) -> DataFrame:
        window_duration, slide_duration = (
            f"{micros} microseconds" for micros in (self._length, self._slide)
        )
        windowed = failures.withColumn(
            "window", window("send_timestamp", window_duration, slide_duration)
        )
        return windowed.withColumn("window_start", col("window.start"))


class OpenSessions(StreamJob):
    """Maintains the ``sessions`` table of open SSH sessions, whose latest event is a login.

    The state store retains each session's latest event even after a logout, so a late or
    redelivered login cannot reopen it. Each micro-batch writes only the affected sessions.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        session_schema = (
            "host string, local_user string, syslogtag string, send_timestamp timestamp, "
            "event_id bigint, remote_ip string, opens boolean"
        )
        self._sessions = LayeredTable(
            spark,
            f"{folder}/sessions",
            session_schema,
            keep_max_per_key(*SESSION_KEY),
            visible="opens",
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        ssh_events = audit.build_login_rows(
            envelope.decode(events), ["ssh_login", "ssh_logout"]
        )
        event_struct = struct(
            "send_timestamp", "event_id", "remote_ip", audit.is_start().alias("opens")
        )
        valid_events = ssh_events.dropna(subset=[*SESSION_KEY, "send_timestamp"])
        return valid_events.groupBy(*SESSION_KEY).agg(
            F.max(event_struct).alias("latest")
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._sessions.update(batch_df.select(*SESSION_KEY, "latest.*"))

    def read(self) -> DataFrame:
        logins = self._sessions.read().withColumnRenamed("send_timestamp", "started_at")
        return logins.select(*SESSION_KEY, "event_id", "started_at", "remote_ip")


class LastLogins(StreamJob):
    """Maintains a table of each account's latest login, bootstrapped from the stored history.

    Each micro-batch writes one row per account with a login in that batch.
    """

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame):
        super().__init__(folder)
        login_schema = (
            "local_user string, last_login timestamp, event_id bigint, streamed boolean, "
            "host string, remote_ip string"
        )
        keep_latest = keep_max_per_key("local_user")
        self._table = LayeredTable(
            spark, f"{folder}/last_logins", login_schema, keep_latest
        )
        if self._table.is_empty():
            self._table.update(self._as_entries(history, streamed=False))

    def prepare(self, events: DataFrame) -> DataFrame:
        session_starts = audit.build_login_rows(
            envelope.decode(events), audit.START_KINDS
        )
        return self._as_entries(session_starts, streamed=True)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.update(batch_df)

    def read(self) -> DataFrame:
        latest_logins = self._table.read()
        return latest_logins.select(
            "local_user", "event_id", "last_login", "host", "remote_ip"
        )

    @staticmethod
    def _as_entries(logins: DataFrame, streamed: bool) -> DataFrame:
        session_starts = get_valid_session_starts(logins).withColumn(
            "streamed", lit(streamed)
        )
        return session_starts.selectExpr(
            "local_user",
            "send_timestamp AS last_login",
            "event_id",
            "streamed",
            "host",
            "remote_ip",
        )


class CommandLogins(StreamJob):
    """Left-joins each command to the SSH logins of its session, regardless of arrival order.

    A login matches if it precedes the command by at most ``within``. An unmatched command is
    emitted immediately with null login columns, and that row is retracted if a match arrives later.
    The ``links`` table is therefore complete whenever the input ends. Each micro-batch selects only
    the affected sessions' events from the journal.
    """

    def __init__(self, spark: SparkSession, folder: str, within: int = 12 * HOUR):
        super().__init__(folder)
        event_schema = (
            "event_id bigint, host string, local_user string, syslogtag string, "
            "send_timestamp timestamp, remote_ip string, is_command boolean"
        )
        link_schema = (
            "event_id bigint, login_event_id bigint, host string, local_user string, "
            "remote_ip string, send_timestamp timestamp"
        )
        self._events = EventJournal(
            spark, f"{folder}/events", event_schema, "send_timestamp"
        )
        self._links = ChangeLog(spark, f"{folder}/links", link_schema, "send_timestamp")
        self._within = within

    def prepare(self, events: DataFrame) -> DataFrame:
        audit_rows = audit.build_audit_rows(
            envelope.decode(events), ["ssh_login", audit.COMMAND_KIND]
        )
        is_command = (col("kind") == audit.COMMAND_KIND).alias("is_command")
        return audit_rows.select(
            "event_id", *SESSION_KEY, "send_timestamp", "remote_ip", is_command
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events = self._events.admit(batch_df, batch_id)
        candidates = self._events.read(
            Period.around(new_events, "send_timestamp", self._within)
        )
        candidates = materialize(
            selective_join(
                candidates, new_events.select(*SESSION_KEY).distinct(), SESSION_KEY
            )
        )
        prior_events = candidates.filter(col("batch_id") < batch_id)
        new_command_links = materialize(
            self._link(commands=new_events, logins=candidates)
        )
        prior_command_links = self._link(commands=prior_events, logins=new_events)

        null_login_columns = {
            "login_event_id": lit(None).cast("bigint"),
            "remote_ip": lit(None).cast("string"),
        }
        unmatched = new_events.filter("is_command").join(
            new_command_links, "event_id", "left_anti"
        )
        unmatched = unmatched.withColumns(null_login_columns).select(
            *new_command_links.columns
        )
        retractions = prior_command_links.withColumns(null_login_columns).distinct()
        inserts = new_command_links.union(prior_command_links).union(unmatched)
        self._links.revise(retractions, inserts, batch_id)

    def read(self) -> DataFrame:
        return self._links.read().drop("send_timestamp")

    def _link(self, commands: DataFrame, logins: DataFrame) -> DataFrame:
        """Range-join commands to logins using time buckets of width ``within``.

        Bucketing prevents a reused syslog tag from pairing events that are far apart in time.
        """
        time_bucket = slot("send_timestamp", self._within)
        bucketed_logins = logins.filter("NOT is_command").select(
            *SESSION_KEY,
            explode(array(time_bucket, time_bucket + 1)).alias("slot"),
            struct("event_id", "send_timestamp", "remote_ip").alias("login"),
        )
        bucketed_commands = commands.filter("is_command").withColumn(
            "slot", time_bucket
        )
        return (
            tiled_join(bucketed_commands, bucketed_logins, [*SESSION_KEY, "slot"])
            .filter(
                elapsed_micros("login.send_timestamp", "send_timestamp").between(
                    0, self._within
                )
            )
            .selectExpr(
                "event_id",
                "login.event_id AS login_event_id",
                "host",
                "local_user",
                "login.remote_ip",
                "send_timestamp",
            )
        )
