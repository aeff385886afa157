"""Reports for evaluating and tuning watchlist rules."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    isnull,
    lit,
    log,
    max_by,
    posexplode,
    row_number,
    struct,
    xxhash64,
)

from auditloom.functions.text import words
from auditloom.operators import extraction
from auditloom.operators.rules import RuleMatcher
from auditloom.primitives.joins import selective_join
from auditloom.primitives.substrings import is_partial_name, substring_join
from auditloom.workspace import materialize


def event_labels(verdicts: DataFrame) -> DataFrame:
    """Return each event's latest non-null ``malicious`` verdict as its ``label``."""
    latest_label = max_by("malicious", struct("decided_at", "verdict_id")).alias(
        "label"
    )
    return verdicts.dropna(subset="malicious").groupBy("event_id").agg(latest_label)


def get_labelled_events(events: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the events that have a ``label``, deduplicated and materialized."""
    return materialize(
        selective_join(events, event_labels(verdicts), ["event_id"]).distinct()
    )


def build_rule_hit_report(
    logs: DataFrame, catalog: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Count the matches, first matches, alerts and analyst verdicts for each rule."""
    matched = RuleMatcher(catalog).matches(logs).filter(F.size("rules") > 0)
    is_unparsed = isnull("kind").alias("unparsed")
    parsed = extraction.parse_events(matched)
    events = parsed.select("event_id", "rules", "received_at", is_unparsed).distinct()
    is_first_match = col("rank") == 0
    hits = (
        events.join(event_labels(verdicts), "event_id", "left")
        .select("*", posexplode("rules").alias("rank", "rule_name"))
        .groupBy("rule_name")
        .agg(
            count("*").alias("n_matched"),
            count_if(is_first_match).alias("n_first"),
            count_if(is_first_match & col("unparsed")).alias("n_alerts"),
            count("label").alias("n_judged"),
            count_if("label").alias("n_malicious"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    return catalog.select("rule_name").join(hits, "rule_name", "left").fillna(0)


def compute_rule_overlap(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find rule pairs that match the same events, flagging when the first fully shadows the second.

    Events are pre-aggregated by rule combination, so pairs are generated once per distinct
    combination rather than once per event.
    """
    matched = RuleMatcher(catalog).matches(logs).filter(F.size("rules") > 0)
    n_events = count_distinct("event_id").alias("n")
    combinations = materialize(matched.groupBy("rules").agg(n_events))
    ranked = combinations.select("*", posexplode("rules").alias("rank", "first_rule"))
    rule_counts = materialize(
        ranked.groupBy("first_rule").agg(F.sum("n").alias("n_first"))
    )
    later_rules = F.slice("rules", col("rank") + 2, F.size("rules"))
    pairs = (
        ranked.select("first_rule", explode(later_rules).alias("second_rule"), "n")
        .groupBy("first_rule", "second_rule")
        .agg(F.sum("n").alias("n_both"))
    )
    second_rule_counts = rule_counts.toDF("second_rule", "n_second")
    pair_counts = pairs.join(rule_counts, "first_rule").join(
        second_rule_counts, "second_rule"
    )
    return pair_counts.selectExpr(
        "first_rule",
        "second_rule",
        "n_both",
        "n_both / (n_first + n_second - n_both) AS jaccard",
        "n_both = n_second AS shadowed",
    )


def compute_term_precision(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the events matching each rule term, and those matching only inside a longer name.

    Terms are plain substrings, so 192.0.2.1 also matches 192.0.2.17. A high ``n_accidental``
    indicates such false positives. A term with no matching events can be dropped.
    """
    terms = catalog.select("rule_name", explode(flatten("term_groups")).alias("term"))
    terms = terms.filter("term != ''").distinct()
    term_counts = (
        substring_join(logs.select("event_id", "body"), terms)
        .groupBy("term", "event_id")
        .agg(bool_or(~is_partial_name()).alias("meant"))
        .groupBy("term")
        .agg(
            count("*").alias("n_events"), count_if(~col("meant")).alias("n_accidental")
        )
    )
    rule_term_counts = terms.join(term_counts, "term", "left").fillna(0)
    return rule_term_counts.select("rule_name", "term", "n_events", "n_accidental")


def backtest(
    logs: DataFrame, old_catalog: DataFrame, new_catalog: DataFrame
) -> DataFrame:
    """Count the events that would gain, lose or change their tag under the new rules."""
    tagged = RuleMatcher(old_catalog).tag(logs.select("event_id", "body"), "old_rule")
    return (
        RuleMatcher(new_catalog)
        .tag(tagged, "new_rule")
        .filter("NOT old_rule <=> new_rule")
        .groupBy("old_rule", "new_rule")
        .agg(
            count_distinct("event_id").alias("n_events"),
            F.min("event_id").alias("example_event_id"),
        )
    )


def suggest_watch_terms(
    logs: DataFrame,
    verdicts: DataFrame,
    catalog: DataFrame,
    min_malicious: int = 3,
    min_ratio: int = 4,
) -> DataFrame:
    """Suggest words associated with malicious events but in no rule, with smoothed log odds."""
    labelled = get_labelled_events(logs.select("event_id", "body"), verdicts)
    label = col("label")
    label_counts = count_if(label).alias("n_malicious"), count_if(~label).alias(
        "n_benign"
    )
    [(total_malicious, total_benign)] = labelled.agg(*label_counts).collect()
    n_malicious = col("n_malicious")
    n_benign = col("n_benign")
    odds = ((n_malicious + 1) / (total_malicious + 2)) / (
        (n_benign + 1) / (total_benign + 2)
    )
    existing_terms = catalog.select(explode(flatten("term_groups")).alias("term"))
    return (
        labelled.select("label", explode(array_distinct(words("body"))).alias("term"))
        .groupBy("term")
        .agg(*label_counts)
        .filter((n_malicious >= min_malicious) & (n_malicious >= min_ratio * n_benign))
        .join(existing_terms, "term", "left_anti")
        .withColumn("weight", log(odds))
    )


def sample_unparsed_events(
    logs: DataFrame, catalog: DataFrame, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a uniform, deterministic sample of unparsed, untagged events for each program.

    Selects the events with the smallest ID hashes, then fetches bodies for those events only.
    """
    unmatched = (
        RuleMatcher(catalog)
        .tag(extraction.filter_unparsed(logs))
        .filter(isnull("event"))
    )
    group_key = struct("programname").alias("group")
    events = materialize(unmatched.select("event_id", group_key).distinct())
    window = Window.partitionBy("group").orderBy(
        xxhash64("event_id", lit(seed)), "event_id"
    )
    sampled = events.withColumn("draw", row_number().over(window)).filter(
        col("draw") <= size
    )
    with_counts = sampled.join(
        events.groupBy("group").agg(count("*").alias("n_group")), "group"
    )
    with_body = selective_join(
        logs.select("event_id", "body"), with_counts, ["event_id"]
    )
    return with_body.select(
        "event_id", "group.programname", "body", "n_group"
    ).distinct()
