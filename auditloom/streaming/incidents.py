"""Streaming jobs that group alerts, throttle them and detect heartbeat gaps by arrival time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    lit,
    lower,
    sequence,
    struct,
    when,
)

from auditloom.functions.times import HOUR, MINUTE, elapsed_micros, slot
from auditloom.operators import envelope, processing
from auditloom.operators.processing import PROBE_FOUND
from auditloom.operators.rules import RuleMatcher
from auditloom.primitives.episodes import aggregate_bucket_spans, merge_spans
from auditloom.primitives.joins import lookup_join
from auditloom.primitives.throttle import throttle
from auditloom.sinks.batches import ChangeLog, EventJournal
from auditloom.sinks.daily import EventTable
from auditloom.sinks.layered import LayeredTable, keep_max_per_key
from auditloom.sinks.pruning import Period
from auditloom.streaming.job import StreamJob
from auditloom.workspace import materialize

_ALERT_SCHEMA = "event_id bigint, rule_name string, host string, received_at timestamp"
_ALERT_GROUP_KEYS = ("rule_name", "host")
_HEARTBEAT_GAP_COLUMNS = ("host", "last_seen", "resumed_at")


class _AlertHistoryJob(StreamJob):
    """Base class for jobs that persist the alert history per rule and host in ``alerts``."""

    def __init__(self, spark: SparkSession, folder: str, matcher: RuleMatcher):
        super().__init__(folder, matcher.row_wise)
        self._alerts = EventJournal(
            spark, f"{folder}/alerts", _ALERT_SCHEMA, "received_at"
        )
        self._matcher = matcher

    def prepare(self, events: DataFrame) -> DataFrame:
        return processing.build_rule_alerts(envelope.decode(events), self._matcher)


class AlertIncidents(_AlertHistoryJob):
    """Sessionizes alerts per rule and host into incidents that end after an inactivity gap.

    New alerts are merged with the stored ``incidents`` within ``gap``, which can combine two
    incidents into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        matcher: RuleMatcher,
        gap: int = 10 * MINUTE,
    ):
        super().__init__(spark, folder, matcher)
        incident_schema = (
            "rule_name string, host string, started_at timestamp, ended_at timestamp, "
            "n_alerts bigint, min_event_id bigint"
        )
        self._incidents = ChangeLog(
            spark, f"{folder}/incidents", incident_schema, "ended_at"
        )
        self._gap = gap

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        new_alerts = self._alerts.admit(batch_df, batch_id)
        period = Period.around(new_alerts, "received_at", self._gap).onwards()
        existing_df = _join_earliest_arrival(
            self._incidents.before(batch_id, period), of=new_alerts
        )
        affected_df = existing_df.filter(
            elapsed_micros("ended_at", "earliest") <= self._gap
        ).drop("earliest")

        agg_exprs = F.sum("n_alerts").alias("n_alerts"), F.min("min_event_id").alias(
            "min_event_id"
        )
        alert_counts = new_alerts.withColumns(
            {"n_alerts": lit(1), "min_event_id": col("event_id")}
        )
        bucket_spans = aggregate_bucket_spans(
            alert_counts, _ALERT_GROUP_KEYS, "received_at", self._gap, *agg_exprs
        ).drop("cell")
        merged_df = merge_spans(
            bucket_spans.unionByName(affected_df),
            _ALERT_GROUP_KEYS,
            self._gap,
            *agg_exprs,
        )
        self._incidents.revise(affected_df, merged_df, batch_id)

    def read(self) -> DataFrame:
        return self._incidents.read()


class AlertThrottle(_AlertHistoryJob):
    """Applies a cooldown after each notification per rule and host, and counts suppressed alerts.

    :meth:`read` returns ``ledger``, which is recomputed from the arrival time of any out-of-order
    alert. Rows in ``notifications`` cannot be retracted, so an alert that the ledger marks as sent
    is appended only if no existing notification falls within the cooldown on either side.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        matcher: RuleMatcher,
        cooldown: int = 15 * MINUTE,
    ):
        super().__init__(spark, folder, matcher)
        self.notifications = EventTable(
            spark, f"{folder}/notifications", _ALERT_SCHEMA, "received_at"
        )
        ledger_schema = f"{_ALERT_SCHEMA}, n_held bigint"
        self._ledger = ChangeLog(
            spark, f"{folder}/ledger", ledger_schema, "received_at"
        )
        self._pause = cooldown

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        new_alerts = self._alerts.admit(batch_df, batch_id)
        period = Period.around(new_alerts, "received_at", self._pause).onwards()
        existing_df = _join_earliest_arrival(
            self._ledger.before(batch_id, period), of=new_alerts
        )
        affected_df = existing_df.filter(
            elapsed_micros("received_at", "earliest") < self._pause
        )

        replay_starts = new_alerts.unionByName(affected_df, allowMissingColumns=True)
        alerts = _join_earliest_arrival(self._alerts.read(period), of=replay_starts)
        replay_alerts = alerts.filter("received_at >= earliest")
        sent_alerts = materialize(
            throttle(replay_alerts, _ALERT_GROUP_KEYS, "received_at", self._pause)
        )
        self.notifications.add(self._clear_of_notifications(sent_alerts))
        self._ledger.revise(affected_df, sent_alerts, batch_id)

    def read(self) -> DataFrame:
        return self._ledger.read()

    def _clear_of_notifications(self, alerts: DataFrame) -> DataFrame:
        """Drop alerts within the cooldown of an existing notification for the same rule and host.

        Notifications are at least one cooldown apart, so each alert joins to at most three.
        """
        if self.notifications.is_empty():
            return alerts
        group_key = struct(*_ALERT_GROUP_KEYS)
        time_bucket = slot("received_at", self._pause)
        existing_df = self.notifications.read(
            Period.around(alerts, "received_at", self._pause)
        ).select(
            group_key.alias("subject"),
            explode(sequence(time_bucket - 1, time_bucket + 1)).alias("slot"),
            col("received_at").alias("notified_at"),
        )
        keys_match = (group_key == col("subject")) & (time_bucket == col("slot"))
        within_cooldown = keys_match & (
            F.abs(elapsed_micros("notified_at", "received_at")) < self._pause
        )
        return alerts.join(existing_df, within_cooldown, "left_anti")


class MissedHeartbeats(StreamJob):
    """Warns when a host's probe messages stop arriving.

    ``warnings`` lists heartbeat gaps longer than ``max_gap``. The only state is ``runs``, the
    active spans between those gaps. The current time is the latest arrival in the feed, so job
    downtime does not cause false warnings. Each micro-batch writes only its own heartbeats and
    the warnings that open or close; the duration of an ongoing gap is computed at read time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: DataFrame,
        max_gap: int = 6 * HOUR,
        whole_body: bool = False,
    ):
        self._probes = processing.build_probe_matcher(catalog, whole_body)
        super().__init__(folder, self._probes.row_wise)
        self._runs = LayeredTable(
            spark,
            f"{folder}/runs",
            "host string, started_at timestamp, ended_at timestamp",
            lambda spans: merge_spans(spans, ["host"], max_gap),
        )
        self._warnings = LayeredTable(
            spark,
            f"{folder}/warnings",
            "host string, last_seen timestamp, resumed_at timestamp, batch_id long, stands boolean",
            keep_max_per_key(*_HEARTBEAT_GAP_COLUMNS),
            visible="stands",
        )
        self._max_silence = max_gap

    def prepare(self, events: DataFrame) -> DataFrame:
        """Key heartbeats by host. Other events get a null host and only advance the clock."""
        status_df = processing.with_probe_status(envelope.decode(events), self._probes)
        host = when(col("status") == PROBE_FOUND, lower("host")).alias("host")
        return status_df.select(host, "received_at")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._runs.update(
            aggregate_bucket_spans(batch_df, ["host"], "received_at", self._max_silence)
        )
        spans = materialize(self._runs.read())
        resumed_at = lead("started_at").over(
            Window.partitionBy("host").orderBy("started_at")
        )
        gaps = (
            spans.dropna(subset="host")
            .select("host", "ended_at", resumed_at)
            .toDF(*_HEARTBEAT_GAP_COLUMNS)
        )
        long_gaps = _with_gap_duration(gaps, spans).filter(
            col("silence_us") > self._max_silence
        )

        existing_df = self._warnings.read().selectExpr(
            *_HEARTBEAT_GAP_COLUMNS, "-1 AS sign"
        )
        grouped_deltas = existing_df.union(
            long_gaps.selectExpr(*_HEARTBEAT_GAP_COLUMNS, "1")
        ).groupBy(*_HEARTBEAT_GAP_COLUMNS)
        changed_df = grouped_deltas.agg(F.sum("sign").alias("sign")).filter("sign != 0")
        warning_updates = changed_df.selectExpr(
            "*", f"{batch_id}L AS batch_id", "sign > 0 AS stands"
        )
        self._warnings.update(warning_updates)

    def read(self) -> DataFrame:
        return _with_gap_duration(
            self._warnings.read().select(*_HEARTBEAT_GAP_COLUMNS), self._runs.read()
        )


def _with_gap_duration(gaps: DataFrame, spans: DataFrame) -> DataFrame:
    latest_arrival = spans.select(F.max("ended_at")).scalar()
    return gaps.withColumn(
        "silence_us",
        elapsed_micros("last_seen", coalesce("resumed_at", latest_arrival)),
    )


def _join_earliest_arrival(df: DataFrame, of: DataFrame) -> DataFrame:
    """Inner join ``df`` to the ``earliest`` arrival time per rule and host in ``of``."""
    join_key = struct(*_ALERT_GROUP_KEYS).alias("subject")
    earliest_arrivals = of.groupBy(join_key).agg(F.min("received_at").alias("earliest"))
    return lookup_join(
        df.select("*", join_key), earliest_arrivals, ["subject"], "inner"
    ).drop("subject", "day")
