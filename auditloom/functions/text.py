"""Expressions over message bodies and command lines. Whitespace always means ASCII whitespace."""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_extract_all,
    substring_index,
    translate,
)

from auditloom.functions.columns import any_of


def decode_body(body: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(body.cast("string"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def contains_any(text: Column, phrases: Iterable[str]) -> Column:
    """Check whether any phrase is a literal substring of the text; false for null text."""
    return coalesce(any_of(text.contains(phrase) for phrase in phrases), lit(False))


def words(text: Column | str) -> Column:
    """Split text on whitespace into an array of words, preserving their order."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def first_word(command: Column | str) -> Column:
    """Return the first word of a command line; empty if the line is blank."""
    return regexp_extract(command, r"\S+", 0)


def extract_program(command: Column | str) -> Column:
    """Extract the basename of a command's first word; null if there is none."""
    return nullif(substring_index(first_word(command), "/", -1), lit(""))
