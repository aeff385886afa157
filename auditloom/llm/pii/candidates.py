"""High-recall generation of candidate PII spans, and the features used to classify them."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    flatten,
    forall,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    reverse,
    right,
    split,
    struct,
    transform,
    when,
)

from auditloom.functions.columns import built_once, case_when
from auditloom.llm.pii.expressions import extract_digits, luhn_remainder, prefix_scan

KINDS = ("email", "ip", "card", "phone", "national_id", "secret")

# Context keywords that indicate each kind of PII, or a non-sensitive number or code.
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write to"),
    "ip": ("ip", "host", "client", "address"),
    "card": ("card", "visa", "mastercard", "amex", "carte", "kreditkarte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "social security", "taxpayer"),
    "secret": ("token", "secret", "password", "key", "apikey", "bearer"),
}
NEGATIVE_CUES = (
    "order",
    "invoice",
    "version",
    "isbn",
    "serial",
    "part",
    "commit",
    "checksum",
)
UNITS = ("km", "kg", "ms", "bytes", "people", "dollars", "eur", "usd")

_BEFORE_CHARS = 40
_AFTER_CHARS = 12


class CandidateGenerator(NamedTuple):
    """Generates candidates from the leftmost, non-overlapping matches of a regex.

    ``needs`` is a cheaper prefilter regex that every match must satisfy. A ``strict`` generator's
    match is treated as certain PII if it passes validation for its kind, and is dropped otherwise.
    """

    kind: str
    needs: str
    pattern: str
    strict: bool = False


# Possessive quantifiers and lookbehinds keep matching linear-time and avoid stack overflows on
# very long inputs.
_LOCAL = "[A-Za-z0-9._%+-]"
_AT = r"(?: ?[\[(]at[\])] ?| at | @ )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        True,
    ),
    CandidateGenerator("ip", r"\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", True),
    CandidateGenerator("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", True),
    CandidateGenerator("phone", r"\+", r"\+[0-9][ ().0-9-]+[0-9]", True),
    CandidateGenerator(
        "email",
        r"(?i)\.[a-z]|dot[ \])]",
        rf"(?i)(?<!{_LOCAL}){_LOCAL}++{_AT}[a-z0-9-]++(?:{_DOT}[a-z][a-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip", ":", r"(?i)(?<![\w:])[0-9a-f]{1,4}(?::[0-9a-f]{0,4}){2,7}(?![\w:])"
    ),
    CandidateGenerator("card", "[0-9]", r"(?<![0-9])[0-9]{13,19}(?![0-9])"),
    CandidateGenerator(
        "card",
        "[0-9]",
        r"(?<![0-9])[0-9]{4}([ .-])(?:[0-9]{6}\1[0-9]|(?:[0-9]{4}\1){2})[0-9]{4}",
    ),
    CandidateGenerator(
        "phone", "[0-9]", r"(?<![0-9])[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])"
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<![0-9])\(?[0-9]{3}(?:\) ?|[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
    ),
    CandidateGenerator(
        "national_id", "[0-9]", r"(?<![0-9])[0-9]{3}([ -])[0-9]{2}\1[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "secret", "[0-9]", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+={0,2}"
    ),
)


@built_once
def candidates(text_column: str) -> Column:
    """Return all candidate spans in a text, each with ``kind``, ``certain`` and ``features``."""
    text = col(text_column)

    def find_matches(generator: CandidateGenerator) -> Column:
        matches = struct(
            lit(generator.kind).alias("kind"),
            lit(generator.strict).alias("certain"),
            regexp_extract_all(text, lit(generator.pattern), 0).alias("values"),
            split(text, generator.pattern).alias("gaps"),
        )
        return when(
            text.rlike(generator.needs) & text.rlike(generator.pattern), matches
        )

    def add_features(span: Column) -> Column:
        features = array(*(feature.cast("int") for feature in _extract_features(span)))
        return span.withField("features", features).dropFields(
            "value", "before", "after"
        )

    spans = flatten(
        transform(array_compact(array(*map(find_matches, GENERATORS))), _locate)
    )
    return transform(
        F.filter(spans, lambda span: ~span.certain | _passes_validation(span)),
        add_features,
    )


def _locate(found: Column) -> Column:
    """Convert a generator's matches and surrounding text into spans with offsets and context."""
    values, gaps = found["values"], found.gaps

    def build_span(end: Column, idx: Column) -> Column:
        return struct(
            (end - length(values[idx])).alias("start"),
            end.alias("end"),
            found.kind.alias("kind"),
            found.certain.alias("certain"),
            values[idx].alias("value"),
            right(gaps[idx], lit(_BEFORE_CHARS)).alias("before"),
            left(gaps[idx + 1], lit(_AFTER_CHARS)).alias("after"),
        )

    end_deltas = transform(values, lambda value, idx: length(gaps[idx]) + length(value))
    return transform(prefix_scan(end_deltas, lambda acc, x: acc + x), build_span)


def _passes_validation(span: Column) -> Column:
    def is_octet(part: Column) -> Column:
        return (part.try_cast("int") <= 255).eqNullSafe(True)

    return (
        when(span.kind == "ip", forall(split(span.value, r"\."), is_octet))
        .when(span.kind == "card", _is_card(span.value, min_digits=14))
        .when(span.kind == "phone", length(extract_digits(span.value)).between(10, 15))
        .otherwise(True)
    )


def _is_card(value: Column, min_digits: int) -> Column:
    return length(extract_digits(value)).between(min_digits, 19) & (
        luhn_remainder(value) == 0
    )


def _extract_features(span: Column) -> list[Column]:
    """Return small counts and flags describing a candidate's kind, format and context."""
    value = span.value

    def is_preceded_by(cues: tuple[str, ...]) -> Column:
        return span.before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{'|'.join(cues)})(?!\p{{L}}).{{0,16}}\z"
        )

    count_patterns = (
        "[0-9]",
        "[0-9]+",
        "[a-z]",
        "[A-Z]",
        " ",
        r"\.",
        "-",
        ":",
        "[/_]",
        r"[()\[\]]",
    )
    format_patterns = (
        r"^\+",
        "^0",
        r"(?i)^[0-9a-f]+\z",
        r"(?i)[\[(]at|dot[ \])]",
        r"^(?:19|20)[0-9]{2}[./-]|[./-](?:19|20)[0-9]{2}\z",
        r"^(?:AKIA|AIza|gh[pousr]_|sk[-_]|xox[abp]-)",
    )
    return [
        *(span.kind == kind for kind in KINDS),
        length(value),
        length(regexp_extract(value, "[0-9]+", 0)),
        length(regexp_extract(reverse(value), "[0-9]+", 0)),
        _is_card(value, min_digits=13),
        *(regexp_count(value, lit(pattern)) for pattern in count_patterns),
        *(value.rlike(pattern) for pattern in format_patterns),
        case_when(
            (span.kind == kind, is_preceded_by(cues)) for kind, cues in CUES.items()
        ),
        is_preceded_by(NEGATIVE_CUES),
        span.before.rlike(r"""[=:] ?["']?\z"""),
        span.before.rlike(r"[A-Za-z0-9][./-]?\z")
        | span.after.rlike(r"^[./-]?[A-Za-z0-9]"),
        span.after.rlike(rf"(?i)^ ?(?:{'|'.join(UNITS)})\b"),
    ]
