"""Jobs that analyze sessions, commands and account activity."""

from pyspark.sql import DataFrame, SparkSession

from auditloom.analytics import accounts, activity, commands, networks, sessions
from auditloom.plans.inputs import load_decoded_logs
from auditloom.sinks.versioned import publish
from auditloom.sources.tables import read_table
from auditloom.workspace import resolve_output_dir


def login_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair session start and end events to get each session's account, host and duration."""
    return sessions.build_login_sessions(read_table(spark, data_dir, "login_history"))


def windows_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match Windows logins to logoffs by logon ID, which distinguishes overlapping sessions."""
    return sessions.build_windows_sessions(load_decoded_logs(spark, data_dir))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's peak session concurrency and total time with an open session."""
    return sessions.compute_peak_concurrency(login_sessions(spark, data_dir))


def command_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each audited command to its login and source address."""
    logins = read_table(spark, data_dir, "login_history")
    return commands.attribute_commands(
        read_table(spark, data_dir, "command_history"), logins
    )


def frequent_program_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find programs often used together in a shell, such as routine workflows and toolkits."""
    return commands.find_frequent_program_sets(
        read_table(spark, data_dir, "command_history")
    )


def login_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up logins and failures by day, site and host, with subtotals at every level."""
    inventory = read_table(spark, data_dir, "host_inventory")
    return activity.build_login_rollup(
        read_table(spark, data_dir, "login_history"), inventory
    )


def account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each account's login and command behavior as a baseline for investigations."""
    logins = read_table(spark, data_dir, "login_history")
    return accounts.account_profiles(
        logins, read_table(spark, data_dir, "command_history")
    )


def login_network_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the network and region of every source address in the login table."""
    logins = read_table(spark, data_dir, "login_history")
    return networks.summarize_login_networks(
        logins, read_table(spark, data_dir, "net_blocks")
    )


def approx_distinct_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct source addresses per host-day, host and overall from stored sketches."""
    sketches = activity.build_source_sketches(
        read_table(spark, data_dir, "login_history")
    )
    published_sketches = publish(
        sketches, f"{resolve_output_dir(spark, output)}/source_sketches"
    )
    return activity.estimate_distinct_sources(published_sketches)
