"""Test PII detection and redaction. All addresses, numbers and tokens below are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import size

from auditloom.llm import jobs
from auditloom.llm.pii.examples import generate_synthetic_examples
from auditloom.llm.pii.redaction import train_redactor
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    read_sample_documents,
    sha256,
    with_conflicting_columns,
)


def count_digits(value):
    return sum(map(str.isdigit, value))


def passes_luhn(value):
    digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= count_digits(value) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= count_digits(value) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def redactor(spark):
    return train_redactor(generate_synthetic_examples(spark))


def redacted(spark, redactor, texts):
    rows = redactor.redact(make_documents_df(spark, enumerate(texts))).collect()
    return {row.text: row.redacted for row in rows}


def test_sample_documents(spark, site):
    report_df = jobs.personal_data(spark, site)
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)
    rows_by_id = {row.doc_id: row for row in report_df.collect()}
    for doc_id, text in read_sample_documents(site):
        row, spans = rows_by_id.pop(doc_id), reference_pii_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert row.base_sha256 == sha256(",".join(serialized_spans))
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert re.search("[0-9]{2}", text) or not row.spans
        assert ("secret" in row.spans) == ('token = "' in text.lower())
    assert not rows_by_id


def test_rule_based_spans_match_reference_patterns(spark, redactor):
    rng = random.Random(6)
    fragments = [*"a_.@+- ()1é🙂", "b@c.d", "1.2.3.", "0255", "256"]
    fragments += ["4111 1111 1111 1111", "+1 555 010 0199"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(2_000)]
    for row in redactor.redact(make_documents_df(spark, enumerate(texts))).collect():
        rule_based_spans = [
            (span.kind, span.start, span.end) for span in row.spans if span.certain
        ]
        assert rule_based_spans == reference_pii_spans(row.text), row.text


def test_classifier_adds_spans_by_format_and_context(spark, redactor):
    expected = {
        "Reach jane [at] example [dot] org today": "Reach [EMAIL] today",
        "from 2001:db8:85a3::8a2e:370:7334 at 12:30:45": "from [IP] at 12:30:45",
        "two 4111111111111111 5500005555555559 cards": "two [CARD] [CARD] cards",
        "We are on (415) 555-0132, or call 555-0199.": "We are on [PHONE], or call [PHONE].",
        "SSN: 321-54-9876": "SSN: [NATIONAL_ID]",
        f'token = "{"3f9a1c07" * 5}"': 'token = "[SECRET]"',
        "\ufeff🙂 a@b.example,\ufeff 192.0.2.1@c.example é": "\ufeff🙂 [EMAIL],\ufeff [EMAIL] é",
    }
    assert redacted(spark, redactor, expected) == expected


def test_non_pii_lookalikes_are_not_redacted(spark, redactor):
    texts = [
        f"fixed in commit {'3f9a1c07' * 5}",
        "your order 415-555-0132 left on 2024-06-17",
        "some 12 345 678 people lived there in 1914-1918",
        "see 4111111111111112 and 300.1.2.999, pi is 3.1415926",
        "have a look at example.org",
    ]
    assert redacted(spark, redactor, texts) == dict(zip(texts, texts))


def test_precision_and_recall_on_held_out_examples(spark, redactor):
    held_out_df = generate_synthetic_examples(spark, 15_000).subtract(
        generate_synthetic_examples(spark)
    )
    rows = redactor.redact(held_out_df.withColumn("truth", size("spans") > 0)).collect()
    classifier_rows = (
        row for row in rows if not any(span.certain for span in row.spans)
    )
    outcomes = [(row.truth, bool(row.spans)) for row in classifier_rows]
    true_positives = outcomes.count((True, True))
    assert (
        true_positives >= 0.97 * (true_positives + outcomes.count((False, True))) > 500
    )
    assert true_positives >= 0.95 * (true_positives + outcomes.count((True, False)))


def test_handles_edge_case_rows(spark, redactor):
    many_emails = "x a@b.example " * 10_000
    long_runs = "a." * 30_000 + "1-" * 30_000 + "+1" + " " * 30_000
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (20, many_emails), (21, long_runs)])
    )
    expected = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    actual = redactor.redact(docs_df).select("doc_id", "redacted").collect()
    assert_same_rows(
        list(map(tuple, actual)),
        [*expected, (20, "x [EMAIL] " * 10_000), (21, long_runs)],
    )
    assert redacted(spark, redactor, []) == {}


def test_untrained_redactor_detects_only_rule_based_spans(spark):
    untrained_redactor = train_redactor(generate_synthetic_examples(spark, 0))
    text = "a@b.example or (415) 555-0132"
    assert redacted(spark, untrained_redactor, [text]) == {
        text: "[EMAIL] or (415) 555-0132"
    }
