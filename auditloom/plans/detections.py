"""Jobs that detect attacks and trace lateral movement."""

from pyspark.sql import DataFrame, SparkSession

from auditloom.analytics import accounts, attacks, commands, hunting, movement
from auditloom.operators import audit
from auditloom.plans.inputs import load_decoded_logs
from auditloom.sources.tables import read_table


def brute_force_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of brute-force login attempts from one source against one host."""
    return attacks.detect_brute_force_bursts(
        read_table(spark, data_dir, "login_history")
    )


def password_spraying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sources that try a few passwords on many valid accounts, and report any success."""
    return attacks.detect_password_spraying(
        read_table(spark, data_dir, "login_history")
    )


def success_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect logins after repeated failures from the same source, suggesting a guessed password."""
    return attacks.detect_success_after_failures(
        read_table(spark, data_dir, "login_history")
    )


def top_failure_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten sources of failed logins and whether the rules cover them."""
    logins = read_table(spark, data_dir, "login_history")
    return attacks.get_top_failure_sources(
        logins, read_table(spark, data_dir, "watch_rules")
    )


def attack_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster attack sources into campaigns by the rare account names they try."""
    return attacks.cluster_attack_campaigns(
        read_table(spark, data_dir, "login_history")
    )


def similar_attack_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of attack sources that try nearly identical sets of account names."""
    return attacks.find_similar_attack_sources(
        read_table(spark, data_dir, "login_history")
    )


def forged_ssh_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect log injection in failed SSH usernames, used to forge or hide an audit row."""
    return hunting.detect_ssh_log_injection(load_decoded_logs(spark, data_dir))


def first_seen_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logins whose account and host pair does not appear in the login history."""
    new_logins = audit.build_login_rows(
        load_decoded_logs(spark, data_dir), audit.START_KINDS
    )
    return accounts.find_first_seen_logins(
        new_logins, read_table(spark, data_dir, "login_history")
    )


def dormant_account_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logins to accounts that had been inactive for at least 30 days."""
    return accounts.find_dormant_account_logins(
        read_table(spark, data_dir, "login_history")
    )


def rapid_region_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect logins from two regions within an hour, suggesting shared or stolen credentials."""
    logins = read_table(spark, data_dir, "login_history")
    return accounts.detect_rapid_region_changes(
        logins, read_table(spark, data_dir, "net_blocks")
    )


def rare_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find programs that ran on at most two hosts, which may be attacker tools."""
    return commands.find_rare_programs(read_table(spark, data_dir, "command_history"))


def download_and_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect shells that download a file, make it executable and run it within 30 minutes."""
    return commands.detect_download_and_execute(
        read_table(spark, data_dir, "command_history")
    )


def session_origin_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each login back through jump hosts to its original source address."""
    logins = read_table(spark, data_dir, "login_history")
    return movement.trace_session_origins(
        logins, read_table(spark, data_dir, "host_inventory")
    )


def break_in_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commands run after a brute-forced login, on that host and hosts reached from it."""
    return movement.find_compromised_session_commands(
        read_table(spark, data_dir, "login_history"),
        read_table(spark, data_dir, "command_history"),
        read_table(spark, data_dir, "host_inventory"),
    )


def lateral_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute which hosts are reachable from brute-forced hosts via later logins, and when."""
    logins = read_table(spark, data_dir, "login_history")
    return movement.compute_lateral_exposure(
        logins, read_table(spark, data_dir, "host_inventory")
    )


def host_login_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hosts by PageRank on the host-to-host login graph to prioritize hardening."""
    logins = read_table(spark, data_dir, "login_history")
    return movement.compute_host_pagerank(
        logins, read_table(spark, data_dir, "host_inventory")
    )
