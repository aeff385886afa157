"""Expressions over the ``headers`` map of an event."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    map_concat,
    map_contains_key,
    map_entries,
    map_filter,
    map_from_arrays,
    map_values,
    sort_array,
    transform,
)


def get_header(key: str) -> Column:
    """Return the header value for ``key``; null if the key, its value or the map is missing."""
    return col("headers")[key]


def has_header(key: str) -> Column:
    """Check whether the key is present, regardless of its value. Never null."""
    return coalesce(map_contains_key("headers", key), lit(False))


def has_header_value(value: str) -> Column:
    """Check whether any header has exactly this value. Never null."""
    return coalesce(array_contains(map_values("headers"), value), lit(False))


def put_headers(**updates: Column) -> Column:
    """Return the map with the given headers added or replaced."""
    new_headers = map_from_arrays(lit(list(updates)), array(*updates.values()))
    unchanged_headers = map_filter("headers", lambda key, _: ~key.isin(*updates))
    return coalesce(map_concat(unchanged_headers, new_headers), new_headers)


def sorted_headers() -> Column:
    """Return the headers as an array of (key, value), sorted by key in code point order."""
    return sort_array(map_entries("headers"))


def format_headers() -> Column:
    """Format the headers as ``{key=value, key=value}``, sorted by key. Never null."""
    pairs = transform(
        sorted_headers(),
        lambda entry: concat_ws(
            "=", entry["key"], coalesce(entry["value"], lit("null"))
        ),
    )
    return concat(lit("{"), concat_ws(", ", pairs), lit("}"))
