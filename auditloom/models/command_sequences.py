"""First-order Markov model of program transitions within a shell session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log

from auditloom.analytics.commands import SHELL_ORDER, get_shell_commands
from auditloom.operators.audit import SESSION_KEY
from auditloom.primitives.joins import lookup_join
from auditloom.primitives.ordered import ordered_scan


def learn_transitions(commands: DataFrame) -> DataFrame:
    """Count the transitions from ``previous_program`` to ``program`` as ``n``.

    A null ``previous_program`` marks the start of a shell session.
    """
    return (
        _extract_transitions(commands)
        .groupBy("previous_program", "program")
        .agg(count("*").alias("n"))
    )


def score_command_surprisal(commands: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return each command's negative log transition probability, with add-one smoothing."""
    # Program names are never empty, so "" is a safe join key sentinel for the start of a session.
    context = coalesce("previous_program", lit("")).alias("context")
    transition_counts = transitions.select(context, "program", "n")
    context_totals = transition_counts.groupBy("context").agg(
        F.sum("n").alias("n_context")
    )
    n_programs = transition_counts.select("program").distinct().count()
    with_counts = lookup_join(
        _extract_transitions(commands).select("*", context),
        transition_counts,
        ["context", "program"],
    )
    with_counts = lookup_join(with_counts, context_totals, ["context"]).fillna(
        0, ["n", "n_context"]
    )
    surprisal = log((col("n_context") + n_programs + 1) / (col("n") + 1)).alias(
        "surprise"
    )
    return with_counts.select("event_id", "previous_program", "program", surprisal)


def _extract_transitions(commands: DataFrame) -> DataFrame:
    shell_commands = get_shell_commands(commands).select(
        *SESSION_KEY, *SHELL_ORDER, "program"
    )
    shell_commands = shell_commands.dropna(subset="program").distinct()
    lag_columns = {"previous_program": col("program")}
    return ordered_scan(shell_commands, SESSION_KEY, SHELL_ORDER, previous=lag_columns)
