"""Input loaders shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from auditloom.operators import envelope
from auditloom.operators.rules import DEFAULT_SENSOR, RuleMatcher, build_rule_catalog
from auditloom.sources.rule_files import RuleRevisions
from auditloom.sources.tables import read_table


def load_decoded_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the raw log events."""
    return envelope.decode(read_table(spark, data_dir, "raw_logs"))


def load_active_catalog(
    spark: SparkSession, data_dir: str, sensor: str = DEFAULT_SENSOR
) -> DataFrame:
    """Load the catalog of active rules for a sensor."""
    return build_rule_catalog(read_table(spark, data_dir, "watch_rules"), sensor)


def load_active_matcher(spark: SparkSession, data_dir: str) -> RuleMatcher:
    """Build a substring matcher for the active rules."""
    return RuleMatcher(load_active_catalog(spark, data_dir))


def load_rule_revisions(spark: SparkSession, data_dir: str) -> RuleRevisions:
    """Load and validate the rule file revisions."""
    return RuleRevisions(read_table(spark, data_dir, "rule_files"))
