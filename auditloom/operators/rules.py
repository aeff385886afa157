"""Build a sensor's watchlist rule catalog and match events against it.

A rule has one group of literal terms per filter field. It matches a message that satisfies every
group, so a rule with no groups always matches and a rule with an empty group never matches.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    explode,
    get,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from auditloom.functions.columns import all_of, any_of, array_literal, evaluate_once
from auditloom.functions.text import contains_any
from auditloom.primitives.joins import fits_broadcast, lookup_join
from auditloom.primitives.substrings import substring_join
from auditloom.workspace import materialize

# A rule's filter fields, and the sensor name that rules use to target these logs.
FILTER_FIELDS = ("ips", "domains", "accounts", "programs", "patterns")
DEFAULT_SENSOR = "csl"

# Up to this many terms, one native substring check per term is faster than a Python UDF.
_MAX_INLINE_TERMS = 32

# An automaton is many times larger than its terms, and each Python worker holds a copy.
_AUTOMATON_SIZE_FACTOR = 8

# Adds a "rules" column: the names of the rules matching the given text, in precedence order.
_MatchStrategy = Callable[[DataFrame, Column], DataFrame]


class _Rule(NamedTuple):
    priority: int
    rule_name: str
    term_groups: list[list[str]]

    @property
    def size(self) -> int:
        return sum(map(len, self.term_groups)) or 1

    def found_in(self, text: Column) -> Column:
        return all_of(
            contains_any(text, filter(None, group)) for group in self.term_groups
        )


def build_rule_catalog(rules_df: DataFrame, sensor: str = DEFAULT_SENSOR) -> DataFrame:
    """Return the sensor's rules, with filter fields collapsed into deduplicated ``term_groups``."""
    groups = (
        sort_array(array_distinct(array_compact(field))) for field in FILTER_FIELDS
    )
    return (
        rules_df.filter(array_contains("sensors", sensor))
        .withColumn("term_groups", array_compact(array(*groups)))
        .drop("sensors", *FILTER_FIELDS)
    )


class RuleMatcher:
    """Match decoded events against a snapshot of a rule catalog taken at construction.

    A term matches if it is a substring of the body or, with ``whole_body``, equals the body.
    Rules take precedence by ascending priority, then by name.

    The strategy depends on catalog size. A catalog small enough to broadcast is applied map-side,
    without a shuffle, and ``row_wise`` is true. A larger one is joined to the events instead.
    """

    def __init__(self, catalog: DataFrame, whole_body: bool = False):
        spark = catalog.sparkSession
        catalog = materialize(catalog.select(*_Rule._fields))
        self.row_wise = fits_broadcast(catalog, _AUTOMATON_SIZE_FACTOR)
        self._whole_body = whole_body
        self._rules = (
            sorted(_Rule(*row) for row in catalog.collect()) if self.row_wise else []
        )
        if not self.row_wise:
            self._match = _build_join_strategy(catalog, whole_body)
        elif whole_body:
            self._match = _build_equality_strategy(spark, self._rules)
        elif _fits_inline(self._rules):
            self._match = _build_expression_strategy(self._rules)
        else:
            self._match = _build_automaton_strategy(spark, self._rules)

    def matches(self, logs: DataFrame) -> DataFrame:
        """Add ``rules``: the names of all rules that match the body, in precedence order."""
        return self._match(logs, col("body"))

    def pairs(self, logs: DataFrame) -> DataFrame:
        """Return the distinct matching ``(event_id, rule_name)`` pairs."""
        rule_name = explode("rules").alias("rule_name")
        return self.matches(logs).select("event_id", rule_name).distinct()

    def tag(
        self, logs: DataFrame, output_col: str = "event", only: Column | None = None
    ) -> DataFrame:
        """Add the first matching rule's name, or null if none matches or the row fails ``only``."""
        eligible = lit(True) if only is None else only
        matched = self._match(logs, when(eligible, col("body")))
        return matched.withColumn(output_col, when(eligible, get("rules", 0))).drop(
            "rules"
        )

    def might_match(self, rule_name: str) -> Column:
        """Return a cheap prefilter for the rule, allowing false positives but no false negatives."""
        named_rules = [rule for rule in self._rules if rule.rule_name == rule_name]
        if self._whole_body or not self.row_wise or not _fits_inline(named_rules):
            return lit(True)
        return any_of(rule.found_in(col("body")) for rule in named_rules)


def _fits_inline(rules: list[_Rule]) -> bool:
    return sum(rule.size for rule in rules) <= _MAX_INLINE_TERMS


def _build_expression_strategy(rules: list[_Rule]) -> _MatchStrategy:
    """Build a strategy that uses native substring expressions, for catalogs with few terms."""

    def match(df: DataFrame, text: Column) -> DataFrame:
        rule_names = array(
            *(when(rule.found_in(col("_text")), rule.rule_name) for rule in rules)
        )
        matched_rules = array_compact(rule_names.cast("array<string>"))
        return (
            df.withColumn("_text", text)
            .withColumn("rules", matched_rules)
            .drop("_text")
        )

    return match


def _build_equality_strategy(spark: SparkSession, rules: list[_Rule]) -> _MatchStrategy:
    """Build an exact-match strategy: a hash join on the terms common to all of a rule's groups."""
    ranks_by_body = defaultdict(list)
    for rank, rule in enumerate(rules):
        for body in set.intersection(*map(set, rule.term_groups or [[]])):
            ranks_by_body[body].append(rank)
    arrow_table = pa.table(
        {"_body": list(ranks_by_body), "_ranks": list(ranks_by_body.values())}
    )
    lookup_df = broadcast(
        spark.createDataFrame(arrow_table, "_body string, _ranks array<int>")
    )
    rule_names = array_literal([rule.rule_name for rule in rules], "string")
    catch_all_ranks = array_literal(
        [rank for rank, rule in enumerate(rules) if not rule.term_groups], "int"
    )

    def match(df: DataFrame, text: Column) -> DataFrame:
        ranks = coalesce(sort_array(concat("_ranks", catch_all_ranks)), catch_all_ranks)
        joined = df.join(lookup_df, text == col("_body"), "left")
        matched_rules = transform(ranks, lambda rank: rule_names[rank])
        return joined.withColumn("rules", matched_rules).drop("_body", "_ranks")

    return match


def _build_automaton_strategy(
    spark: SparkSession, rules: list[_Rule]
) -> _MatchStrategy:
    """Build an Aho-Corasick strategy that scans each body once, regardless of the term count."""
    groups_by_term = defaultdict(list)
    for rank, rule in enumerate(rules):
        for group_index, terms in enumerate(rule.term_groups):
            for term in filter(None, terms):
                groups_by_term[term].append((rank, group_index))
    if not groups_by_term:
        return _build_expression_strategy(rules)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for term_id, term in enumerate(groups_by_term):
        automaton.add_word(term, term_id)
    automaton.make_automaton()
    rule_metadata = [(rule.rule_name, len(rule.term_groups)) for rule in rules]
    broadcast_index = spark.sparkContext.broadcast(
        (automaton, list(groups_by_term.values()), rule_metadata)
    )

    @arrow_udf("array<string>")
    def matching_rules(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        search = _build_rule_search(*broadcast_index.value)
        for texts in batches:
            yield pa.array(
                map(search, texts.to_numpy(zero_copy_only=False)), pa.list_(pa.string())
            )

    return lambda df, text: evaluate_once(df, rules=matching_rules(text))


def _build_rule_search(
    automaton: ahocorasick.Automaton,
    groups_by_term: list[list[tuple[int, int]]],
    rule_metadata: list[tuple[str, int]],
) -> Callable[[str | None], list[str]]:
    """Build the executor-side search function for :func:`_build_automaton_strategy`.

    Results are cached by the set of matched terms, since most bodies repeat an earlier set.
    """
    catch_all_ranks = [
        rank for rank, (_, n_groups) in enumerate(rule_metadata) if n_groups == 0
    ]

    @lru_cache(maxsize=1 << 14)
    def resolve_rules(term_ids: frozenset[int]) -> list[str]:
        group_counts = Counter(
            rank
            for rank, _ in {
                group for term_id in term_ids for group in groups_by_term[term_id]
            }
        )
        matched_ranks = [
            rank
            for rank, n_groups in group_counts.items()
            if n_groups == rule_metadata[rank][1]
        ]
        return [
            rule_metadata[rank][0] for rank in sorted(matched_ranks + catch_all_ranks)
        ]

    return lambda text: resolve_rules(
        frozenset([term_id for _, term_id in automaton.iter(text or "")])
    )


def _build_join_strategy(catalog: DataFrame, whole_body: bool) -> _MatchStrategy:
    """Build a strategy for catalogs too large to broadcast.

    It joins distinct bodies to terms and counts the matched groups of each rule.
    """
    # A rule with no groups gets one group with a null sentinel term, which matches every body.
    null_term = lit(None).cast("string")
    groups = when(F.size("term_groups") > 0, col("term_groups"))
    groups = groups.otherwise(array(array(null_term)))
    rule = struct("priority", "rule_name", F.size(groups).alias("n_groups")).alias(
        "rule"
    )
    terms = catalog.select(rule, posexplode(groups).alias("group", "terms"))
    terms = terms.select("rule", "group", explode("terms").alias("term"))

    def match(df: DataFrame, text: Column) -> DataFrame:
        keyed_df = materialize(
            df.withColumn("_digest", coalesce(sha2(text, 256), lit("")))
        )
        bodies = keyed_df.select("_digest", text.alias("body")).distinct()
        if whole_body:
            body_terms = bodies.select("_digest", col("body").alias("term"))
        else:
            body_terms = substring_join(bodies, terms).select("_digest", "term")
        body_terms = body_terms.union(bodies.select("_digest", null_term))
        # Wrap the join key in a struct to make the comparison null-safe.
        body_terms, rule_terms = (
            side.withColumn("term", struct("term")) for side in (body_terms, terms)
        )
        matched = (
            lookup_join(body_terms, rule_terms, ["term"], "inner")
            .groupBy("_digest", "rule")
            .agg(count_distinct("group").alias("n_met"))
            .filter(col("n_met") == col("rule.n_groups"))
            .groupBy("_digest")
            .agg(sort_array(collect_list("rule"))["rule_name"].alias("rules"))
        )
        rule_names = coalesce("rules", array().cast("array<string>")).alias("rules")
        return lookup_join(keyed_df, matched, ["_digest"]).select(
            *df.columns, rule_names
        )

    return match
