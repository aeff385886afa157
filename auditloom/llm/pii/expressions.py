"""Array expressions for processing all spans of a text at once."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    floor,
    get,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    transform,
    translate,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum.

    Appending to an array copies it, so a plain fold would take quadratic time. This Hillis-Steele
    scan doubles the stride on each of O(log n) passes instead.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, idx: coalesce(combine(get(acc, idx - stride), x), x)
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(array) + 1))), array, scan_step
        )

    return let(values, scan)


def extract_digits(value: Column) -> Column:
    """Remove everything except ASCII digits from a string."""
    return regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(value: Column) -> Column:
    """Return the Luhn sum of a string's digits modulo 10, which is 0 for a valid card number."""

    def apply_weight(digit: Column, idx: Column) -> Column:
        return when(idx % 2 == 0, digit).otherwise(
            translate(digit, "123456789", "246813579")
        )

    digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0)
    weighted_digits = transform(digits, apply_weight).cast("array<int>")
    return aggregate(weighted_digits, lit(0), lambda total, digit: total + digit) % 10
