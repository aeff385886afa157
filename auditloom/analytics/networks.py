"""Enrich IP addresses with network and region data from CIDR blocks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    explode_outer,
    isnotnull,
    left,
    lit,
    max_by,
    regexp_extract,
    struct,
    when,
)

from auditloom.functions.addresses import address_to_bits
from auditloom.functions.columns import array_literal, evaluate_once
from auditloom.primitives.joins import lookup_join
from auditloom.workspace import materialize

_CIDR = r"\A([^/]+)/(\d+)\z"


def with_network(addresses: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add the CIDR block for each distinct row's ``remote_ip`` by longest prefix match.

    Ties go to the latest block. Each address is truncated to every prefix length in use, so the
    lookup runs as an equi-join.
    """
    prefixes = materialize(_get_latest_block_prefixes(blocks))
    lengths = sorted(
        length for (length,) in prefixes.select("length").distinct().collect()
    )
    parsed = evaluate_once(addresses, bits=address_to_bits(col("remote_ip")))
    valid_lengths = F.filter(
        array_literal(lengths, "int"), lambda length: length <= F.length("bits")
    )
    candidates = parsed.withColumn("length", explode_outer(valid_lengths)).withColumn(
        "prefix", _prefix_join_key()
    )
    longest_match = max_by("block", when(isnotnull("block"), col("length"))).alias(
        "block"
    )
    return (
        lookup_join(candidates, prefixes, ["prefix", "length"])
        .groupBy(*addresses.columns)
        .agg(longest_match)
        .select(*addresses.columns, "block.*")
    )


def summarize_login_networks(logins: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the event count and network for each source IP in the login table."""
    logins_by_ip = logins.dropna(subset="remote_ip").groupBy("remote_ip")
    return with_network(
        logins_by_ip.agg(count_distinct("event_id").alias("n_events")), blocks
    )


def _get_latest_block_prefixes(blocks: DataFrame) -> DataFrame:
    """Return the latest valid CIDR block for each prefix."""
    parsed = evaluate_once(
        blocks,
        bits=address_to_bits(regexp_extract("block_cidr", _CIDR, 1)),
        length=regexp_extract("block_cidr", _CIDR, 2).try_cast("int"),
    )
    latest_block = F.max(struct("block_id", "net_name", "geo_region")).alias("block")
    valid_blocks = parsed.filter(col("length") <= F.length("bits"))
    return valid_blocks.groupBy(_prefix_join_key().alias("prefix"), "length").agg(
        latest_block
    )


def _prefix_join_key() -> Column:
    """Build a join key from the first ``length`` bits, tagged by width to separate IPv4 and IPv6."""
    return concat(F.length("bits").cast("string"), lit(":"), left("bits", "length"))
