"""Shell command analytics. A shell session is identified by host, account and syslog tag."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from auditloom.functions.columns import any_of
from auditloom.functions.text import first_word, extract_program
from auditloom.functions.times import MINUTE, elapsed_micros, utc_day
from auditloom.operators.audit import SESSION_KEY, is_start
from auditloom.primitives.joins import lookup_join
from auditloom.primitives.ordered import ordered_scan
from auditloom.workspace import materialize

SHELL_ORDER = ("send_timestamp", "event_id")

_DOWNLOADERS = ("curl", "wget")
_LOCAL_FILE_PREFIXES = ("./", "/tmp/")


def get_shell_commands(commands: DataFrame) -> DataFrame:
    """Return commands with a complete session key and timestamp, adding a nullable ``program``."""
    valid_commands = commands.dropna(subset=[*SESSION_KEY, "send_timestamp"])
    return valid_commands.withColumn("program", extract_program("command"))


def attribute_commands(commands: DataFrame, logins: DataFrame) -> DataFrame:
    """Match each command to its account's latest login on the host, preferring the same tag."""
    common_cols = ["event_id", *SESSION_KEY, "send_timestamp"]
    starts = logins.filter(is_start()).dropna(
        subset=["host", "local_user", "send_timestamp"]
    )
    events = starts.select(
        *common_cols, "remote_ip", lit(False).alias("is_command")
    ).union(commands.select(*common_cols, lit(None), lit(True)))
    # Commands with a null timestamp sort before every login, so they remain unmatched.
    order_cols = ["send_timestamp", "is_command", "event_id"]
    is_command = col("is_command")
    login = when(~is_command, struct("event_id", "send_timestamp", "remote_ip"))
    events = ordered_scan(
        events,
        ["host", "local_user"],
        order_cols,
        previous={"latest": login.withField("syslogtag", col("syslogtag"))},
        following={"before_command": when(is_command, True)},
        distinct=True,
    )
    events = materialize(
        events.filter("is_command OR before_command").select(
            *common_cols,
            "remote_ip",
            "is_command",
            when(is_command, col("latest").dropFields("syslogtag")).alias("account"),
            expr("(latest.syslogtag = syslogtag) IS TRUE AS same_tag"),
        )
    )

    # An earlier login can only be the better match if the latest one lacks the command's tag.
    is_resolved = expr(
        "is_command AND (same_tag OR account IS NULL OR syslogtag IS NULL)"
    )
    resolved = events.filter(is_resolved).withColumn(
        "tag", when(col("same_tag"), col("account"))
    )
    rescanned = ordered_scan(
        events.filter(~is_resolved), SESSION_KEY, order_cols, previous={"tag": login}
    )
    events = resolved.unionByName(rescanned)
    matched_login = coalesce("tag", "account")
    matched_by = when(isnotnull("tag"), "tag").when(isnotnull("account"), "account")
    return events.filter("is_command").select(
        "event_id",
        matched_login["event_id"].alias("login_event_id"),
        matched_login["send_timestamp"].alias("login_at"),
        matched_login["remote_ip"].alias("remote_ip"),
        matched_by.alias("matched_by"),
    )


def find_rare_programs(commands: DataFrame, max_hosts: int = 2) -> DataFrame:
    """Return programs that were run on at most ``max_hosts`` hosts."""
    program = extract_program("command").alias("program")
    executions = commands.select(
        "event_id", program, "host", "local_user", "send_timestamp"
    )
    return (
        executions.dropna(subset="program")
        .distinct()
        .groupBy("program")
        .agg(
            count("*").alias("n_commands"),
            count_distinct("host").alias("n_hosts"),
            count_distinct("local_user").alias("n_users"),
            F.min("send_timestamp").alias("first_seen"),
        )
        .filter(col("n_hosts") <= max_hosts)
    )


def detect_download_and_execute(
    commands: DataFrame, lookback: int = 30 * MINUTE
) -> DataFrame:
    """Find local file executions shortly after a download and then a chmod in the same session."""
    is_execution = any_of(
        first_word("command").startswith(prefix) for prefix in _LOCAL_FILE_PREFIXES
    )
    is_download = col("program").isin(*_DOWNLOADERS)
    is_chmod = col("program") == "chmod"
    steps = (
        get_shell_commands(commands)
        .filter(is_execution | is_download | is_chmod)
        .distinct()
    )
    download = when(is_download, struct("event_id", "send_timestamp"))
    steps = ordered_scan(
        steps, SESSION_KEY, SHELL_ORDER, previous={"download": download}
    )
    chmod = when(is_chmod, struct("event_id", "download"))
    after_download = steps.filter(isnotnull("download"))
    steps = ordered_scan(
        after_download, SESSION_KEY, SHELL_ORDER, previous={"chmod": chmod}
    )
    is_recent = (
        elapsed_micros("chmod.download.send_timestamp", "send_timestamp") <= lookback
    )
    return steps.filter(is_execution & is_recent).selectExpr(
        "event_id",
        "host",
        "local_user",
        "command",
        "chmod.download.event_id AS download_event_id",
        "chmod.event_id AS chmod_event_id",
    )


def find_frequent_program_sets(
    commands: DataFrame, min_shells: int = 5, min_support: Fraction = Fraction(2, 100)
) -> DataFrame:
    """Mine frequent itemsets of two or more programs used in the same shell session and day."""
    shell_key = struct(*SESSION_KEY, utc_day("send_timestamp")).alias("shell")
    shell_programs = materialize(
        get_shell_commands(commands).select(shell_key, "program").dropna().distinct()
    )
    n_shells = shell_programs.select("shell").distinct().count()
    min_count = max(min_shells, math.ceil(min_support * n_shells))
    # Infrequent programs cannot be in a frequent itemset. Pruning them keeps every basket small.
    frequent_programs = (
        shell_programs.groupBy("program").count().filter(col("count") >= min_count)
    )
    filtered = lookup_join(shell_programs, frequent_programs, ["program"], "left_semi")
    baskets = filtered.groupBy("shell").agg(collect_list("program").alias("items"))
    baskets = materialize(baskets.filter(size("items") > 1).select("items"))
    # Subtract 0.5 so floating-point error cannot exclude itemsets exactly at the threshold.
    adjusted_support = min((min_count - 0.5) / max(baskets.count(), 1), 1.0)
    itemsets = FPGrowth(minSupport=adjusted_support).fit(baskets).freqItemsets
    return itemsets.filter((size("items") > 1) & (col("freq") >= min_count)).select(
        array_join(sort_array("items"), " ").alias("programs"),
        col("freq").alias("n_shells"),
        (col("freq") / n_shells).alias("support"),
    )
