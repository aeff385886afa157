"""Stateless streaming jobs that process each event independently. Rules load once, at creation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    get,
    length,
    lit,
    size,
    substr,
    unix_micros,
)

from auditloom.functions.columns import array_literal, bucket_index
from auditloom.operators import envelope, processing
from auditloom.operators.processing import MONITORING_VALUE, PROBE_FOUND
from auditloom.operators.rules import RuleMatcher
from auditloom.sinks.batches import MicroBatchSink
from auditloom.sources.rule_files import RuleRevisions
from auditloom.streaming.job import ALERT_INTERVAL, StreamJob


class MonitoringAlerts(StreamJob):
    """The main job: parses or tags each event and appends the monitoring alerts to ``alerts``.

    Each alert is stored with the ``revision`` of the rules that raised it, if they have one. The
    first ``show`` alerts of each micro-batch are also printed.
    """

    interval = ALERT_INTERVAL

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        matcher: RuleMatcher,
        value: str = MONITORING_VALUE,
        parse: bool = True,
        revision: int | None = None,
        show: int = 0,
    ):
        super().__init__(folder, matcher.row_wise)
        schema = (
            "event_id bigint, kind string, event string, line string, revision bigint"
        )
        self._alerts = MicroBatchSink(spark, f"{folder}/alerts", schema)
        self._matcher = matcher
        self._value = value
        self._parse = parse
        self._show = show
        self._revision = lit(revision).cast("bigint").alias("revision")

    def prepare(self, events: DataFrame) -> DataFrame:
        logs = envelope.decode(events)
        alerts = processing.build_monitoring_alerts(
            logs, self._matcher, self._value, self._parse
        )
        return alerts.select("event_id", "kind", "event", "line", self._revision)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._alerts.write(batch_df, batch_id)
        if self._show:
            preview_rows = (
                self._alerts.read(batch_id).orderBy("event_id").take(self._show + 1)
            )
            for index, alert in enumerate(preview_rows):
                print(alert.line if index < self._show else "...", flush=True)

    def read(self) -> DataFrame:
        return self._alerts.read()


class ProbeWatch(StreamJob):
    """Applies the probe rules to each event. Results go to ``statuses``, matches to ``hits``."""

    interval = ALERT_INTERVAL

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: DataFrame,
        whole_body: bool = False,
    ):
        self._probes = processing.build_probe_matcher(catalog, whole_body)
        super().__init__(folder, self._probes.row_wise)
        schema = "event_id bigint, status string, received_at timestamp"
        self.hits = MicroBatchSink(spark, f"{folder}/hits", schema)
        self._statuses = MicroBatchSink(spark, f"{folder}/statuses", schema)

    def prepare(self, events: DataFrame) -> DataFrame:
        status_df = processing.with_probe_status(envelope.decode(events), self._probes)
        return status_df.select("event_id", "status", "received_at")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._statuses.write(batch_df, batch_id)
        status_df = self._statuses.read(batch_id)
        self.hits.write(status_df.filter(col("status") == PROBE_FOUND), batch_id)

    def read(self) -> DataFrame:
        return self._statuses.read()


class RevisionTags(StreamJob):
    """Tags each event using the rule revision active on arrival and appends it to ``tagged``.

    All revisions share one matcher, with rule names prefixed by revision, so each body is scanned
    once regardless of the number of revisions. Restart the job to pick up newer revisions.
    """

    interval = ALERT_INTERVAL

    def __init__(self, spark: SparkSession, folder: str, revisions: RuleRevisions):
        qualified_name = concat_ws("/", "revision", "rule_name")
        self._matcher = RuleMatcher(
            revisions.catalog().withColumn("rule_name", qualified_name)
        )
        super().__init__(folder, self._matcher.row_wise)
        # Safe to collect: two numbers per deployed file, regardless of file size or event volume.
        deployments = revisions.accepted().select(
            unix_micros("deployed_at"), "revision"
        )
        self._deployments = sorted(deployments.collect())
        schema = "event_id bigint, revision bigint, event string"
        self._tagged = MicroBatchSink(spark, f"{folder}/tagged", schema)

    def prepare(self, events: DataFrame) -> DataFrame:
        matched_df = self._matcher.matches(envelope.decode(events)).filter(
            size("rules") > 0
        )
        prefix = concat_ws("", "revision", lit("/"))
        first_match = get(F.filter("rules", lambda name: name.startswith(prefix)), 0)
        event = substr(first_match, length(prefix) + 1).alias("event")
        versioned_df = matched_df.withColumn("revision", self._revision_in_force())
        return versioned_df.select("event_id", "revision", event).dropna(subset="event")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._tagged.write(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._tagged.read()

    def _revision_in_force(self) -> Column:
        deploy_times = [deployed_at for deployed_at, _ in self._deployments]
        revisions = array_literal(
            [revision for _, revision in self._deployments], "bigint"
        )
        return get(
            revisions,
            bucket_index(unix_micros("received_at"), deploy_times, "bigint") - 1,
        )
