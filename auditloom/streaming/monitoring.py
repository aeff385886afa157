"""Streaming jobs for on-call monitoring: the alert console and probe message latency."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    date_format,
    explode,
    expr,
    lit,
    lower,
    sort_array,
    struct,
    when,
)

from auditloom.analytics.feed_health import batch_start
from auditloom.functions.times import HOUR, elapsed_micros, slot, slot_start
from auditloom.operators import envelope, processing
from auditloom.operators.processing import MONITORING_VALUE, PROBE_FOUND
from auditloom.operators.rules import RuleMatcher
from auditloom.primitives.joins import lookup_join
from auditloom.primitives.ordered import lower_medians
from auditloom.sinks.batches import ChangeLog, EventJournal
from auditloom.sinks.layered import LayeredTable, keep_max_per_key
from auditloom.sinks.pruning import Period
from auditloom.streaming.job import ALERT_INTERVAL, StreamJob
from auditloom.workspace import materialize


class AlertConsole(StreamJob):
    """Displays the first ``show`` monitoring alerts per arrival interval, marking any truncation.

    Each rendered screen is stored in ``screens`` and printed unless ``quiet`` is set. An interval
    that receives more alerts is rendered again, which needs only its stored count and first alerts.
    """

    interval = ALERT_INTERVAL

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        matcher: RuleMatcher,
        value: str = MONITORING_VALUE,
        show: int = 10,
        quiet: bool = False,
    ):
        super().__init__(folder, matcher.row_wise)
        screen_schema = (
            "batch_start timestamp, batch_id bigint, n_alerts bigint, screen string, "
            "shown array<struct<received_at timestamp, event_id bigint, line string>>"
        )
        keep_latest = keep_max_per_key("batch_start")
        self._screens = LayeredTable(
            spark, f"{folder}/screens", screen_schema, keep_latest
        )
        self._matcher = matcher
        self._value = value
        self._show = show
        self._quiet = quiet

    def prepare(self, events: DataFrame) -> DataFrame:
        alerts = processing.build_monitoring_alerts(
            envelope.decode(events), self._matcher, self._value
        )
        shown_alerts = array(struct("received_at", "event_id", "line")).alias("shown")
        return alerts.select(batch_start(), lit(1).alias("n_alerts"), shown_alerts)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        period = Period.around(batch_df, "batch_start")
        if not period.spans:
            return
        existing_screens = self._screens.read().filter(period.holds(col("batch_start")))
        existing_screens = materialize(
            existing_screens.join(
                batch_df.select("batch_start").distinct(), "batch_start"
            )
        )
        is_replay = existing_screens.filter(col("batch_id") == batch_id).count() > 0
        if is_replay:
            return
        screens = materialize(
            self._combined(batch_df.union(existing_screens.select(*batch_df.columns)))
        )
        if not self._quiet:
            for row in (
                screens.orderBy("batch_start").select("screen").toLocalIterator()
            ):
                print(row.screen, end="\n\n", flush=True)
        self._screens.update(screens.withColumn("batch_id", lit(batch_id)))

    def read(self) -> DataFrame:
        shown_ids = col("shown.event_id").alias("shown_ids")
        return self._screens.read().select(
            "batch_start", "n_alerts", shown_ids, "screen"
        )

    def _combined(self, partial_aggregates: DataFrame) -> DataFrame:
        # Spark applies the row_number limit before the shuffle, so a skewed interval stays small.
        row_number = F.row_number().over(
            Window.partitionBy("batch_start").orderBy("alert")
        )
        first_alerts = (
            partial_aggregates.select("batch_start", explode("shown").alias("alert"))
            .withColumn("place", row_number)
            .filter(col("place") <= self._show)
            .groupBy("batch_start")
            .agg(sort_array(collect_list("alert")).alias("shown"))
        )
        counts = partial_aggregates.groupBy("batch_start").agg(
            F.sum("n_alerts").alias("n_alerts")
        )
        return counts.join(first_alerts, "batch_start", "left").withColumn(
            "screen", self._screen()
        )

    def _screen(self) -> Column:
        start_utc = expr(
            "timestampadd(MICROSECOND, unix_micros(batch_start), timestamp_ntz '1970')"
        )
        header = date_format(start_utc, "'--- 'yyyy-MM-dd HH:mm:ss.SSS' UTC ---'")
        truncation_marker = when(col("n_alerts") > self._show, "...")
        return concat_ws("\n", header, "shown.line", truncation_marker)


class ProbeLatency(StreamJob):
    """Maintains a table of hourly delivery latency statistics for probe messages.

    Each micro-batch recomputes only the affected rows of ``hours`` from the ``probes`` journal.
    Probes without a parseable timestamp are aggregated into a single row.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: DataFrame,
        whole_body: bool = False,
    ):
        self._matcher = processing.build_probe_matcher(catalog, whole_body)
        super().__init__(folder, self._matcher.row_wise)
        probe_schema = (
            "event_id bigint, host string, hour_start timestamp, delay bigint, "
            "received_at timestamp"
        )
        hourly_stats_schema = (
            "hour_start timestamp, n_probes bigint, n_hosts bigint, median_delay_us bigint, "
            "max_delay_us bigint, last_received_at timestamp"
        )
        self._probes = EventJournal(
            spark, f"{folder}/probes", probe_schema, "hour_start"
        )
        self._hours = ChangeLog(
            spark, f"{folder}/hours", hourly_stats_schema, "hour_start"
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        events_with_status = processing.with_probe_status(
            envelope.decode(events), self._matcher
        )
        return events_with_status.filter(col("status") == PROBE_FOUND).select(
            "event_id",
            lower("host").alias("host"),
            slot_start(slot("send_timestamp", HOUR), HOUR).alias("hour_start"),
            elapsed_micros("send_timestamp", "received_at").alias("delay"),
            "received_at",
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        new_probes = self._probes.admit(batch_df, batch_id)
        period = Period.around(new_probes, "hour_start")
        # Wrap the join key in a struct to make the joins null-safe.
        hour_key = struct("hour_start").alias("hour")
        affected_hours = materialize(new_probes.select(hour_key).distinct())
        probes, stale_stats = (
            lookup_join(df.select("*", hour_key), affected_hours, ["hour"], "left_semi")
            for df in (self._probes.read(period), self._hours.before(batch_id, period))
        )
        hourly_stats = probes.groupBy("hour", "hour_start").agg(
            count("*").alias("n_probes"),
            count_distinct("host").alias("n_hosts"),
            F.max("delay").alias("max_delay_us"),
            F.max("received_at").alias("last_received_at"),
        )
        medians = lower_medians(
            probes.groupBy("hour", "delay").count(), "hour", "delay"
        )
        updated_stats = hourly_stats.join(
            medians.selectExpr("hour", "median AS median_delay_us"), "hour"
        )
        self._hours.revise(stale_stats, updated_stats, batch_id)

    def read(self) -> DataFrame:
        return self._hours.read()
