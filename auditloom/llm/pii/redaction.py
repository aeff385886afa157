"""Train the span classifier and use it to detect and redact PII."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    decode,
    encode,
    exists,
    explode,
    expr,
    format_string,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from auditloom.functions.columns import array_literal, case_when
from auditloom.llm.arrays import sigmoid
from auditloom.llm.documents import bounded_sample, unused_column_name, sanitized_text
from auditloom.llm.pii import boosting
from auditloom.llm.pii.candidates import KINDS, candidates
from auditloom.llm.pii.expressions import let, prefix_scan
from auditloom.workspace import materialize

# Minimum intersection over union (IoU) with a labelled span for a candidate to count as positive.
_MIN_OVERLAP = 0.8
_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class Redactor:
    """Redacts PII using boosted trees, Platt scaling and a probability threshold per kind."""

    trees: list[boosting.Split | float]
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def redact(self, docs: DataFrame) -> DataFrame:
        """Add a ``spans`` column of detected PII and a ``redacted`` column with it masked.

        Each span has ``start`` and ``end`` in code points (end exclusive), ``kind``, ``certain``
        and ``probability``. Spans are sorted by start, then by :data:`KINDS` order. Those marked
        ``certain`` are always kept, even if they overlap. Others are kept if they meet their kind's
        threshold and are not contained in another span. Overlapping spans are merged for redaction
        and take the first span's kind. Null text is treated as empty. Rows are processed
        independently, regardless of id.
        """
        temp_col = unused_column_name(docs)
        margin = boosting.margin_sql(self.trees, "span.features")
        scoring_sql = f"""transform({temp_col}, span -> struct(
            span.start, span.end, span.kind, span.certain,
            if(span.certain, 1D, 1 / (1 + exp(-({self.slope:e} * {margin} + {self.intercept:e}))))
                AS probability))"""

        def is_selected(span: Column) -> Column:
            cases = (
                (span.kind == kind, lit(threshold))
                for kind, threshold in self.thresholds.items()
            )
            return span.certain | (span.probability >= case_when(cases))

        df = docs
        for step in (
            sanitized_text(),
            candidates(temp_col),
            F.filter(expr(scoring_sql), is_selected),
        ):
            df = df.withColumn(temp_col, step)
        # explode blocks predicate pushdown, so a later filter on the spans does not rerun detection.
        df = df.withColumn(
            "spans", explode(array(_drop_covered_spans(col(temp_col))))
        ).drop(temp_col)
        return df.withColumn("redacted", _redact_spans(sanitized_text(), col("spans")))


def train_redactor(
    examples: DataFrame, min_precision: float = 0.98, max_candidates: int = 100_000
) -> Redactor:
    """Train on rows of ``text`` and ground-truth ``spans`` (``start``, ``end``, ``kind``).

    The trees are fitted on up to ``max_candidates`` distinct feature vectors sampled from two
    thirds of the texts. All candidates in the held-out third are used to calibrate probabilities
    and select each kind's threshold: the lowest value of at least 0.5 that meets ``min_precision``.
    Kinds missing from the examples are detected by strict generators only.
    """
    labelled_df = materialize(_label_candidates(examples))
    count_exprs = count_if("is_right").alias("positives"), count("*").alias("totals")
    train_df = labelled_df.filter("NOT held_out").groupBy("features").agg(*count_exprs)
    sample = bounded_sample(train_df, col("features"), max_candidates).collect()
    trees = boosting.fit_trees(*map(np.array, zip(*sample))) if sample else [0.0]

    margin = expr(f"round({boosting.margin_sql(trees, 'features')}, 1)")
    bins = (
        labelled_df.filter("held_out")
        .groupBy("kind", margin)
        .agg(*count_exprs)
        .collect()
    )
    kinds = np.array([row.kind for row in sorted(bins)], str)
    margins, positives, totals = np.reshape(
        [row[1:] for row in sorted(bins)], (-1, 3)
    ).T
    slope, intercept = boosting.fit_sigmoid(margins, positives, totals)
    probabilities = sigmoid(slope * margins + intercept)

    def select_threshold(kind: str) -> float:
        for threshold in np.arange(50, 100) / 100:
            selected = (kinds == kind) & (probabilities >= threshold)
            if positives[selected].sum() >= min_precision * totals[selected].sum() > 0:
                return float(threshold)
        return np.inf

    return Redactor(
        trees, slope, intercept, {kind: select_threshold(kind) for kind in KINDS}
    )


def _label_candidates(examples: DataFrame) -> DataFrame:
    def matches_candidate(true_span: Column) -> Column:
        intersection = least("end", true_span.end) - greatest("start", true_span.start)
        union = greatest("end", true_span.end) - least("start", true_span.start)
        return (true_span.kind == col("kind")) & (intersection >= _MIN_OVERLAP * union)

    texts_df = examples.select(sanitized_text().alias("text"), "spans")
    candidates_df = texts_df.select("*", inline(candidates("text"))).filter(
        "NOT certain"
    )
    held_out = (xxhash64("text") % _CALIBRATION_FOLDS == 0).alias("held_out")
    is_positive = exists("spans", matches_candidate).alias("is_right")
    return candidates_df.select("kind", "features", is_positive, held_out)


def _drop_covered_spans(spans: Column) -> Column:
    """Drop uncertain spans contained in another span, and sort the rest by start and kind."""

    def drop_contained(sorted_spans: Column) -> Column:
        return let(
            _running_max_end(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans,
                lambda span, idx: span.certain | (span.end > max_ends[idx]),
            ),
        )

    kinds = array_literal(KINDS, "string")
    widest_first = _sort_by(spans, lambda span: [span.start, -span.end, ~span.certain])
    filtered_spans = let(widest_first, drop_contained)
    return _sort_by(
        filtered_spans, lambda span: [span.start, array_position(kinds, span.kind)]
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace each group of overlapping spans with a ``[KIND]`` placeholder.

    Text between spans is sliced from UTF-32, whose fixed width allows constant-time indexing.
    """
    byte_order_mark = lit(b"\x00\x00\xfe\xff")

    def splice(source: Column) -> Column:
        def build_segment(start: Column, idx: Column) -> Column:
            span = get(spans, idx)
            end_byte = coalesce(4 * span.start, length(source.wide))
            gap_bytes = substring(source.wide, 4 * start + 1, end_byte - 4 * start)
            label = when(span.start >= start, format_string("[%s]", upper(span.kind)))
            return concat_ws(
                "", decode(concat(byte_order_mark, gap_bytes), "UTF-32"), label
            )

        return array_join(transform(source.reach, build_segment), "")

    source = struct(
        encode(text, "UTF-32").alias("wide"), _running_max_end(spans).alias("reach")
    )
    return when(size(spans) == 0, text).otherwise(let(source, splice))


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum end offset before each span and after the last one."""
    return prefix_scan(array_prepend(spans.end, 0), greatest)


def _sort_by(spans: Column, key_func: Callable[[Column], list[Column]]) -> Column:
    def add_sort_key(span: Column) -> Column:
        sort_key = array(*(key.cast("bigint") for key in key_func(span)))
        return struct(sort_key.alias("order"), span.alias("span"))

    return sort_array(transform(spans, add_sort_key))["span"]
