"""Parse or tag each event, and build the monitoring alerts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower, size, when

from auditloom.functions.headers import has_header_value, put_headers
from auditloom.operators import envelope, extraction
from auditloom.operators.rules import RuleMatcher

# The header value that marks a monitoring alert, and the name substring that marks a probe rule.
MONITORING_VALUE = "Monitoring"
PROBE_RULE_MARKER = "MONITORING-patterns"

# Status values of a probe check.
PROBE_FOUND = "Found alert"
PROBE_NOT_FOUND = "None found"


def classify_events(logs: DataFrame, matcher: RuleMatcher) -> DataFrame:
    """Parse every event, and tag unparsed events with their top matching rule in ``event``."""
    return matcher.tag(extraction.parse_events(logs), only=col("kind").isNull())


def process_events(logs: DataFrame, matcher: RuleMatcher) -> DataFrame:
    """Return the events that are either parsed or tagged."""
    return classify_events(logs, matcher).filter(
        col("kind").isNotNull() | col("event").isNotNull()
    )


def build_rule_alerts(logs: DataFrame, matcher: RuleMatcher) -> DataFrame:
    """Return id, rule, lower-cased host and arrival time for events :func:`process_events` tags."""
    tagged = matcher.tag(extraction.filter_unparsed(logs), "rule_name").dropna(
        subset="rule_name"
    )
    return tagged.select(
        "event_id", "rule_name", lower("host").alias("host"), "received_at"
    )


def build_monitoring_alerts(
    logs: DataFrame,
    matcher: RuleMatcher,
    header_value: str = MONITORING_VALUE,
    parse: bool = True,
) -> DataFrame:
    """Return processed events with a header equal to ``header_value``, each rendered in ``line``.

    The tag is written to the ``event`` header, so events tagged with a rule named ``header_value``
    also qualify. If ``parse`` is false, no fields are extracted and every event must match a rule.
    """
    tag = col("event")
    candidates = logs.filter(
        has_header_value(header_value) | matcher.might_match(header_value)
    )
    if parse:
        processed = process_events(candidates, matcher)
    else:
        processed = matcher.tag(candidates).filter(tag.isNotNull())
        processed = processed.withColumn("kind", lit(None).cast("string"))
    headers = when(tag.isNull(), col("headers")).otherwise(put_headers(event=tag))
    alerts = processed.withColumn("headers", headers).filter(
        has_header_value(header_value)
    )
    return alerts.withColumn("line", envelope.render_event("Filtered"))


def build_probe_matcher(catalog: DataFrame, whole_body: bool = False) -> RuleMatcher:
    """Build a matcher from the catalog rules that detect probe messages."""
    return RuleMatcher(
        catalog.filter(col("rule_name").contains(PROBE_RULE_MARKER)), whole_body
    )


def with_probe_status(logs: DataFrame, probe_matcher: RuleMatcher) -> DataFrame:
    """Add ``status``, which indicates whether the event is a probe message."""
    status = when(size("rules") > 0, PROBE_FOUND).otherwise(PROBE_NOT_FOUND)
    return probe_matcher.matches(logs).withColumn("status", status).drop("rules")
