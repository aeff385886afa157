"""Mine log templates and their variable fields from a set of events.

Messages are tokenized, and tokens that contain a digit are masked as values. The remaining tokens
are classified by frequency, following Yu et al., "Brain: Log Parsing with Bidirectional Parallel
Tree" (2023). A template's constant tokens occur equally often at their positions, so a message's
highest-scoring set of equally frequent tokens is its signature (the ``skeleton`` column). Among
messages with the same signature, a position with many distinct tokens is a variable field.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    bit_xor,
    col,
    collect_list,
    concat,
    count,
    desc,
    isnull,
    lit,
    log,
    max_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from auditloom.primitives.joins import lookup_join, selective_join
from auditloom.workspace import materialize

FIELD_PLACEHOLDER = "<*>"

# Tokens include their leading space. Labels such as "Name:" or "src=" are split from their values.
_LABEL_PATTERN = r"[A-Za-z_]++[:=](?!/)"
_TOKEN_PATTERN = rf" ?(?:{_LABEL_PATTERN}|[^ ]++)"
_VALUE_PATTERN = rf"(?<![^ ])((?:{_LABEL_PATTERN})*+)[^ 0-9]*+[0-9][^ ]*+"
_REGEX_METACHARACTERS = r"[\\^$.|?*+()\[\]{}]"


def mine_templates(
    logs: DataFrame, max_variants: int = 2, noise_tolerance: float = 0.1
) -> DataFrame:
    """Return one row per program and template for the decoded events with a non-blank body.

    ``template`` shows each field as ``<*>``. ``pattern`` is a regular expression that matches all
    the template's messages with one group per field, as a starting point for a new message format.
    A recent ``first_seen`` or an old ``last_seen`` suggests a format change.

    A position is constant if ``max_variants`` tokens cover at least ``1 - noise_tolerance`` of a
    signature's events, which allows for malformed messages. Each variant gets its own template.
    """
    sequences = materialize(_aggregate_token_sequences(logs))
    sequences = materialize(sequences.join(_compute_signatures(sequences), "shape"))

    def mask_variable_token(token: Column, constant_tokens: Column) -> Column:
        placeholder = when(token.startswith(" "), f" {FIELD_PLACEHOLDER}").otherwise(
            FIELD_PLACEHOLDER
        )
        return when(array_contains(constant_tokens, token), token).otherwise(
            placeholder
        )

    with_constants = lookup_join(
        sequences,
        _find_constant_tokens(sequences, max_variants, noise_tolerance),
        ["skeleton"],
    )
    template = array_join(zip_with("tokens", "fixed", mask_variable_token), "").alias(
        "template"
    )
    return _format_templates(
        with_constants.groupBy("programname", template).agg(*_summary_aggregates())
    )


def _summary_aggregates() -> list[Column]:
    return [
        F.sum("n_events").alias("n_events"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("example").alias("example"),
    ]


def _aggregate_token_sequences(logs: DataFrame) -> DataFrame:
    """Aggregate events by program and masked token sequence, which greatly reduces the row count.

    Counting uses narrow rows of id and digest. Only one body per sequence is then joined back.
    """
    events = logs.select("event_id", "programname", "body", "received_at")
    masked_body = regexp_replace(
        trim(regexp_replace("body", r"\s+", " ")),
        _VALUE_PATTERN,
        f"$1{FIELD_PLACEHOLDER}",
    )
    digest = unhex(sha2(to_json(array("programname", masked_body)), 256)).alias(
        "digest"
    )
    event_digests = events.filter(col("body").rlike(r"\S")).select(
        "event_id", "received_at", digest
    )
    counts = (
        event_digests.distinct()
        .groupBy("digest")
        .agg(
            F.min("event_id").alias("event_id"),
            count("*").alias("n_events"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    examples = selective_join(
        events.drop("received_at"), counts.drop("digest"), ["event_id"]
    )
    sequence_columns = {
        "shape": col("event_id"),
        "example": struct("event_id", "body"),
        "tokens": regexp_extract_all(masked_body, lit(_TOKEN_PATTERN), 0),
    }
    return examples.distinct().withColumns(sequence_columns).drop("event_id", "body")


def _compute_signatures(sequences: DataFrame) -> DataFrame:
    """Hash each sequence's program, length and highest-scoring set of equally frequent tokens."""
    token_hashes = sequences.select(
        "shape",
        "n_events",
        "programname",
        size("tokens").alias("length"),
        posexplode("tokens"),
    ).select(
        "shape",
        "n_events",
        xxhash64("programname", "length", "pos", "col").alias("word"),
    )
    token_support = token_hashes.groupBy("word").agg(F.sum("n_events").alias("support"))
    group_score = count("*") * log("support")
    return (
        lookup_join(token_hashes, token_support, ["word"])
        .groupBy("shape", "support")
        .agg(group_score.alias("strength"), bit_xor("word").alias("words"))
        .groupBy("shape")
        .agg(max_by("words", struct("strength", "support")).alias("skeleton"))
    )


def _find_constant_tokens(
    sequences: DataFrame, max_variants: int, noise_tolerance: float
) -> DataFrame:
    """Return each signature's constant tokens in ``fixed``, with one list per position."""
    position_key = ["skeleton", "position"]
    frequency_window = Window.partitionBy(*position_key).orderBy(desc("n"), "token")
    top_variants = (
        sequences.select(
            "skeleton", "n_events", posexplode("tokens").alias("position", "token")
        )
        .groupBy(*position_key, "token")
        .agg(F.sum("n_events").alias("n"))
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= max_variants)
    )
    totals = sequences.groupBy("skeleton").agg(F.sum("n_events").alias("total"))
    share = col("n") / col("total")
    frequent_tokens = collect_list(
        when(share >= noise_tolerance / max_variants, col("token"))
    )
    return (
        top_variants.join(totals, "skeleton")
        .groupBy(*position_key)
        .agg(when(F.sum(share) >= 1 - noise_tolerance, frequent_tokens).alias("tokens"))
        .groupBy("skeleton")
        .agg(
            sort_array(collect_list(struct("position", "tokens")))["tokens"].alias(
                "fixed"
            )
        )
    )


def _format_templates(templates: DataFrame) -> DataFrame:
    literals = split("template", r"<\*>")
    escaped = transform(
        literals, lambda text: regexp_replace(text, _REGEX_METACHARACTERS, r"\\$0")
    )
    unanchored_pattern = replace(array_join(escaped, r"(\S+)"), lit(" "), lit(r"\s+"))
    return templates.select(
        xxhash64(isnull("programname"), "programname", "template").alias("template_id"),
        "programname",
        "template",
        concat(lit(r"^\s*"), unanchored_pattern, lit(r"\s*$")).alias("pattern"),
        (size(literals) - 1).alias("n_fields"),
        "n_events",
        "first_seen",
        "last_seen",
        col("example.event_id").alias("example_event_id"),
        col("example.body").alias("example"),
    )
