"""Helpers for composing column expressions."""

import json
import operator
from collections.abc import Callable, Hashable, Iterable, Sequence
from functools import lru_cache, reduce, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    from_json,
    get,
    inline,
    lit,
    struct,
    when,
)

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize an expression builder per SparkContext, as each expression node costs a JVM call."""

    @lru_cache
    def cached_build(_: SparkContext, *args: Hashable) -> Built:
        return build(*args)

    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def case_when(cases: Iterable[tuple[Column, Column | str]]) -> Column:
    """Return the value of the first case whose condition is true, otherwise null."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first))


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns without letting predicate pushdown duplicate their evaluation.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    run a regular expression or UDF twice. It does not push filters below a generator, and this
    one yields exactly one row for each input row.
    """
    fields = (column.alias(name) for name, column in columns.items())
    return rows.select("*", inline(array(struct(*fields))))


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array. Unlike ``lit``, this sends all values to the JVM in a single call."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def bucket_index(value: Column, bounds: Sequence, bound_type: str) -> Column:
    """Count the ascending ``bounds`` that are at or below ``value``, using binary search."""
    bounds_array = array_literal(bounds, bound_type)
    strides = [1 << power for power in range(len(bounds).bit_length(), -1, -1)]

    def advance(rank: Column, stride: Column) -> Column:
        return when(
            get(bounds_array, rank + stride - 1) <= value, rank + stride
        ).otherwise(rank)

    return aggregate(array_literal(strides, "int"), lit(0), advance)
