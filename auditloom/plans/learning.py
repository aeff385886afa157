"""Machine learning jobs for baselining and scoring."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from auditloom.models import clusters, command_sequences, forecast, templates, triage
from auditloom.models.access import AccessModel
from auditloom.operators import audit, extraction
from auditloom.plans.activity import account_profiles
from auditloom.plans.inputs import load_decoded_logs
from auditloom.sinks.versioned import publish
from auditloom.sources.tables import read_table
from auditloom.workspace import materialize, resolve_output_dir

TRIAGE_CUTOFF = datetime(2024, 6, 13, tzinfo=timezone.utc)
FORECAST_CUTOFF = datetime(2024, 5, 27, tzinfo=timezone.utc)


def alert_triage_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = TRIAGE_CUTOFF,
) -> DataFrame:
    """Train a triage model on verdicts and score each event's probability of being malicious."""
    logs = load_decoded_logs(spark, data_dir)
    verdicts = read_table(spark, data_dir, "alert_verdicts")
    return triage.train_and_score(
        logs, verdicts, cutoff, resolve_output_dir(spark, output)
    )


def account_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each account to one of five behavior clusters, with its distance from the cluster."""
    profiles = account_profiles(spark, data_dir)
    return clusters.cluster_accounts(profiles, resolve_output_dir(spark, output))


def command_surprise(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each new command's surprisal given the previous one, using historical transitions."""
    learned_transitions = command_sequences.learn_transitions(
        read_table(spark, data_dir, "command_history")
    )
    transitions = publish(
        learned_transitions, f"{resolve_output_dir(spark, output)}/transitions"
    )
    new_commands = audit.build_command_rows(load_decoded_logs(spark, data_dir))
    return command_sequences.score_command_surprisal(new_commands, transitions)


def login_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = FORECAST_CUTOFF,
) -> DataFrame:
    """Forecast a week of hourly logins per site and publish the error as ``forecast_error``."""
    logins = read_table(spark, data_dir, "login_history")
    inventory = read_table(spark, data_dir, "host_inventory")
    forecasts = materialize(forecast.forecast_logins(logins, inventory, cutoff))
    publish(
        forecast.compute_forecast_error(forecasts),
        f"{resolve_output_dir(spark, output)}/forecast_error",
    )
    return forecasts.drop("week_before")


def unusual_access_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score how anomalous each new login's host is for the account and its peers."""
    model = AccessModel.learn(read_table(spark, data_dir, "login_history"))
    new_logins = audit.build_login_rows(
        load_decoded_logs(spark, data_dir), audit.START_KINDS
    )
    return model.save(resolve_output_dir(spark, output)).score(new_logins)


def log_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine log templates from unparsed events, each with a pattern that captures its fields."""
    return templates.mine_templates(
        extraction.filter_unparsed(load_decoded_logs(spark, data_dir))
    )
