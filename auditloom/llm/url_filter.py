"""URL allowlist and blocklist matching as a sort-merge range join, using only built-in functions.

Reversing a host's labels makes every parent domain a prefix, just as every parent directory is a
prefix of a path. Each prefix defines an interval in sort order, and these intervals are either
nested or disjoint. A single sweep over the sorted URLs and interval endpoints therefore yields the
stack of matching rules for each URL. Hosts are matched first, then paths within each matching host.
Neither the rules nor the URLs need to fit in memory.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_get,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    create_map,
    explode,
    expr,
    left,
    length,
    lit,
    raise_error,
    regexp_extract,
    reverse,
    shiftright,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from auditloom.functions.columns import array_literal
from auditloom.functions.text import ascii_lower
from auditloom.primitives.joins import lookup_join
from auditloom.workspace import materialize

ALLOW, BLOCK = "allow", "block"
MAX_RULE_CHARS = 4_096

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so appending it gives an upper bound for all keys with a prefix.
_MAX_KEY_SUFFIX = b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its best matching ``rule`` and ``verdict``.

    ``rules`` must have ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule matches
    URLs on its host or any subdomain whose path starts with the rule's path. The longest rule takes
    precedence; ties go to the longer host, then to ``block``. If no rule matches, ``rule`` is null
    and the verdict is ``default``.

    Hosts are ASCII-lowercased but otherwise unchanged, including any port. Null URLs and URLs
    without ``://`` have an empty host and path. Duplicate rows get the same verdict. Rules without
    a host or verdict are ignored, and a null rule path matches every path.
    """
    host, path = (
        regexp_extract(col("url").cast("string"), _HOST_AND_PATH, n) for n in (1, 2)
    )
    parsed = pages.select(
        struct("*").alias("page"),
        coalesce(ascii_lower(host), lit("")).alias("host"),
        coalesce(path, lit("")).alias("path"),
    )
    matches = _resolve_matching_rules(
        parsed.select("host", "path").distinct(), _normalize_rules(rules)
    )
    with_verdicts = lookup_join(parsed, matches, ["host", "path"]).fillna(
        default, ["verdict"]
    )
    page = col("page")
    for name in ("host", "path", "rule", "verdict"):
        page = page.withField(name, col(name))
    return with_verdicts.select(page.alias("page")).select("page.*")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Return the reversed host (``scope``), ``path`` and ``blocks`` flag of each valid rule."""
    verdict = col("verdict")
    verdict_error = raise_error(
        concat(lit("A rule must allow or block, not "), verdict)
    )
    return rules.filter("host != '' AND verdict IS NOT NULL").select(
        _host_key(ascii_lower(col("host"))).alias("scope"),
        coalesce("path", lit("")).alias("path"),
        when(verdict.isin(ALLOW, BLOCK), verdict == BLOCK)
        .otherwise(verdict_error)
        .alias("blocks"),
    )


def _resolve_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    by_host = urls.select(_host_key(col("host")), struct("host", "path")).toDF(
        "key", "url"
    )
    host_matches = _find_enclosing_intervals(
        by_host, rules.selectExpr("scope AS prefix", "false AS blocks")
    )

    # Hosts contain no slashes, so the first slash in each key separates the scope from the path.
    scoped = host_matches.select("url", explode("stack.prefix").alias("scope"))
    by_path = scoped.selectExpr("scope || '/' || url.path AS key", "url")
    path_matches = _find_enclosing_intervals(
        by_path, rules.selectExpr("scope || '/' || path AS prefix", "blocks")
    )

    innermost = path_matches.selectExpr("url.*", "inline(slice(stack, -1, 1))")
    scope, path = (regexp_extract("prefix", r"(?s)([^/]*)\./(.*)", n) for n in (1, 2))
    rule = concat(_reverse_labels(scope), path).alias("rule")
    best_match = F.max(struct(length("prefix"), length(scope), "blocks", rule))
    verdict = when(best_match["blocks"], BLOCK).otherwise(ALLOW)
    resolved = innermost.groupBy("host", "path").agg(best_match["rule"], verdict)
    return resolved.toDF("host", "path", "rule", "verdict")


def _find_enclosing_intervals(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return each ``url`` with the ``stack`` of intervals containing its ``key``, outermost first.

    Every stack entry is a prefix of the current key, so its length and verdict identify it. The
    stack is stored as a bitset over those pairs, where both push and pop toggle a single bit.
    """
    level = (2 * length("prefix") + col("blocks").cast("int")).alias("level")
    intervals = materialize(intervals.select("prefix", level).distinct())
    levels = intervals.agg(sort_array(collect_set("level"))).first()[0] or [0]
    if levels[-1] // 2 > MAX_RULE_CHARS:
        raise ValueError(f"A rule is longer than {MAX_RULE_CHARS} characters")
    bitset_cols = {level // 64: f"bits{level // 64}" for level in levels}

    start = col("prefix").cast("binary")
    endpoints = intervals.select(
        explode(array(start, concat(start, lit(_MAX_KEY_SUFFIX)))).alias("place"),
        *(
            expr(
                f"if(level DIV 64 = {word_index}, shiftleft(1L, level % 64), 0) AS {name}"
            )
            for word_index, name in bitset_cols.items()
        ),
    )
    query_points = materialize(
        points.select(col("key").cast("binary").alias("place"), "url")
    )
    scanned = _running_xor(
        endpoints.unionByName(query_points, allowMissingColumns=True),
        list(bitset_cols.values()),
    )

    bitset = create_map(
        *(part for n, name in bitset_cols.items() for part in (lit(n), col(name)))
    )
    active_levels = F.filter(
        array_literal(levels, "int"),
        lambda level: bit_get(bitset[shiftright(level, 6)], level % 64) == 1,
    )

    def decode_level(level: Column) -> Column:
        prefix = left(col("place").cast("string"), shiftright(level, 1))
        return struct(prefix.alias("prefix"), (level % 2 == 1).alias("blocks"))

    return scanned.filter("url IS NOT NULL").select(
        "url", transform(active_levels, decode_level).alias("stack")
    )


def _running_xor(events: DataFrame, columns: list[str]) -> DataFrame:
    """Compute a global running XOR ordered by ``place``, with endpoints before URLs on ties.

    Events are range-partitioned, which also splits a skewed host. Each task scans one partition,
    starting from the XOR of all preceding partitions. This needs one broadcast row per partition.
    """
    partitioned = events.repartitionByRange("place", "url").withColumn(
        "range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    totals = partitioned.groupBy("range").agg(
        *(bit_xor(name).alias(name) for name in columns)
    )
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = struct(
        *(bit_xor(name).over(preceding_window).alias(name) for name in columns)
    )
    running_window = Window.partitionBy("range").orderBy("place", "url")
    running_window = running_window.rowsBetween(Window.unboundedPreceding, 0)
    with_carry = partitioned.join(
        broadcast(totals.select("range", carry.alias("carry"))), "range"
    )

    def cumulative_xor(name: str) -> Column:
        return zeroifnull(bit_xor(name).over(running_window)).bitwiseXOR(
            zeroifnull(f"carry.{name}")
        )

    return with_carry.withColumns({name: cumulative_xor(name) for name in columns})


def _host_key(host: Column) -> Column:
    """Convert ``example.org`` to the prefix key ``org.example.``.

    The trailing dot restricts matches to whole labels, so ``examples.org`` does not match.
    """
    return concat(_reverse_labels(host), lit("."))


def _reverse_labels(host: Column) -> Column:
    return array_join(reverse(split(host, r"\.")), ".")
