"""Small test corpora and helpers. All texts in this module are synthetic."""

import hashlib
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Row = tuple[int | None, str | None]

EDGE_CASE_ROWS: list[Row] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "A repeated row, word for word."),
    (5, "A repeated row, word for word."),
    (6, "One id"),
    (6, "with two texts"),
    (None, "A row without an id"),
    (None, None),
    (-7, "ÉCOLE İstanbul ǅ straße 漢字かな Привет 🙂  \x85\x1c\x00 end"),
    (2**62, "long words go on and on " * 20_000),
    (8, "a" * 200_000),
    (9, "1" * 50_000 + " 12 3.4 !?"),
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    _spare0 _SPARE1 row key salt size count content digest members label score token position
    start end spans redacted lang_pred fingerprint component_id node shard slot n_tokens decoded
    token_ids host path rule verdict stack with.dot
""".split()


def make_documents_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a DataFrame with ``doc_id`` and ``text`` columns."""
    rows = list(rows)
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    texts = pa.array([text for _, text in rows], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns to check that operators handle column name collisions."""
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_sample_table(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_sample_documents(data_dir: str) -> list[Row]:
    """Read the sample documents as ``(doc_id, text)`` tuples."""
    return [(row["doc_id"], row["text"]) for row in read_sample_table(data_dir)]


def sha256(value: str | bytes) -> str:
    """Return the SHA-256 hex digest, as used in the reports."""
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()
