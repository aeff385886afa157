"""Jobs that match events against rules and threat indicators, and support rule maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from auditloom.analytics import attribution, hunting, rule_review
from auditloom.operators import processing
from auditloom.operators.rules import DEFAULT_SENSOR, RuleMatcher
from auditloom.plans.inputs import (
    load_active_catalog,
    load_decoded_logs,
    load_active_matcher,
    load_rule_revisions,
)
from auditloom.sinks.versioned import publish
from auditloom.sources.tables import read_table
from auditloom.workspace import resolve_output_dir


def rule_catalog(
    spark: SparkSession, data_dir: str, sensor: str = DEFAULT_SENSOR
) -> DataFrame:
    """Return the sensor's rules, each normalized to its term groups."""
    return load_active_catalog(spark, data_dir, sensor)


def rule_file_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate every revision of the YAML rule file and publish the valid rules as a catalog."""
    revisions = load_rule_revisions(spark, data_dir)
    loaded = publish(
        revisions.catalog(), f"{resolve_output_dir(spark, output)}/catalog"
    )
    rejected = revisions.rejected().withColumn("status", lit("rejected"))
    loaded = loaded.withColumn("status", lit("loaded"))
    report = loaded.unionByName(rejected, allowMissingColumns=True)
    return report.select("revision", "status", "rule_name", "priority", "term_groups")


def match_rules_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event-rule pairs where the body equals a term from each of the rule's fields."""
    matcher = RuleMatcher(load_active_catalog(spark, data_dir), whole_body=True)
    return matcher.pairs(load_decoded_logs(spark, data_dir))


def match_rules_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event-rule pairs where the body contains a term from each of the rule's fields."""
    return load_active_matcher(spark, data_dir).pairs(
        load_decoded_logs(spark, data_dir)
    )


def tag_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that match a rule, tagged with the highest-precedence match."""
    tagged = load_active_matcher(spark, data_dir).tag(
        load_decoded_logs(spark, data_dir)
    )
    return tagged.select("event_id", "host", "event").dropna(subset="event")


def process_logs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill events that parse or otherwise match a rule, replacing the previous output."""
    results = processing.process_events(
        load_decoded_logs(spark, data_dir), load_active_matcher(spark, data_dir)
    )
    columns = "event_id", "host", "kind", "usr", "ip", "workstation", "command", "event"
    return publish(
        results.select(*columns), f"{resolve_output_dir(spark, output)}/results"
    )


def monitoring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the streaming job's alert lines for stored events in batch mode."""
    logs = load_decoded_logs(spark, data_dir)
    matcher = load_active_matcher(spark, data_dir)
    return processing.build_monitoring_alerts(logs, matcher).select(
        "event_id", "kind", "event", "line"
    )


def alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with its host's activity in the five minutes before and after."""
    return hunting.get_alert_context(
        load_decoded_logs(spark, data_dir), load_active_matcher(spark, data_dir)
    )


def alert_account_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each address in an alert to the account and workstation last seen there."""
    logs = load_decoded_logs(spark, data_dir)
    history = read_table(spark, data_dir, "login_history")
    return attribution.attribute_addresses(
        logs, load_active_matcher(spark, data_dir), history
    )


def large_watchlist_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match events to the threat indicator terms they contain, scaling to millions of terms."""
    indicators = read_table(spark, data_dir, "threat_indicators")
    return hunting.find_watchlist_matches(
        load_decoded_logs(spark, data_dir), indicators
    )


def indicator_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find whole-token matches of each threat indicator within its validity period."""
    indicators = read_table(spark, data_dir, "threat_indicators")
    return hunting.sweep_indicators(load_decoded_logs(spark, data_dir), indicators)


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent addresses in messages as watchlist candidates."""
    return hunting.find_frequent_addresses(load_decoded_logs(spark, data_dir))


def rule_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rules that are unused, noisy, shadowed, preempted by parsing or analyst-confirmed."""
    logs = load_decoded_logs(spark, data_dir)
    catalog = load_active_catalog(spark, data_dir)
    return rule_review.build_rule_hit_report(
        logs, catalog, read_table(spark, data_dir, "alert_verdicts")
    )


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules that match the same events or are fully shadowed by a higher-precedence rule."""
    return rule_review.compute_rule_overlap(
        load_decoded_logs(spark, data_dir), load_active_catalog(spark, data_dir)
    )


def rule_term_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report terms that never match or cause false positives inside longer addresses and names."""
    logs = load_decoded_logs(spark, data_dir)
    catalog = load_active_catalog(spark, data_dir)
    return rule_review.compute_term_precision(logs, catalog)


def rule_change_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tags the latest valid rule file would add, remove or change on stored events."""
    _, latest_catalog = load_rule_revisions(spark, data_dir).newest()
    logs = load_decoded_logs(spark, data_dir)
    active_catalog = load_active_catalog(spark, data_dir)
    return rule_review.backtest(logs, active_catalog, latest_catalog)


def suggest_watch_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest terms that are associated with malicious verdicts and not yet in any rule."""
    logs = load_decoded_logs(spark, data_dir)
    verdicts = read_table(spark, data_dir, "alert_verdicts")
    return rule_review.suggest_watch_terms(
        logs, verdicts, load_active_catalog(spark, data_dir)
    )


def unparsed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniformly sample 20 unparsed, untagged events per program for rule authors."""
    logs = load_decoded_logs(spark, data_dir)
    catalog = load_active_catalog(spark, data_dir)
    return rule_review.sample_unparsed_events(logs, catalog)
