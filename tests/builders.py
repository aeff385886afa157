"""Builders for test rows and tables. All log lines, names and addresses are synthetic."""

import random
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from auditloom import schemas
from auditloom.operators import envelope

BASE_TIME = datetime(2024, 6, 3, tzinfo=timezone.utc)
ABSENT = object()


def make_timestamp(minutes: float = 0, micros: int = 0) -> datetime:
    """Return a timestamp offset from ``BASE_TIME``, which is midnight UTC on a Monday."""
    return BASE_TIME + timedelta(minutes=minutes, microseconds=micros)


def make_event(
    event_id: int, body: str | bytes | None, time: datetime = BASE_TIME, **headers
) -> dict:
    """Build a raw SSH event with default headers; pass ``ABSENT`` to omit a header."""
    default_headers = {
        "host": "gate",
        "timestamp": time.isoformat(),
        "syslogtag": "sshd[1]",
    }
    merged_headers = default_headers | {"programname": "sshd"} | headers
    return {
        "event_id": event_id,
        "headers": [
            (key, value) for key, value in merged_headers.items() if value is not ABSENT
        ],
        "body": body.encode() if isinstance(body, str) else body,
        "received_at": time,
        "sender_ip": "10.0.0.1",
    }


def make_login(
    event_id: int,
    message_type: str | None,
    time: datetime | None = BASE_TIME,
    **overrides,
) -> dict:
    """Build a row for the login audit table."""
    return {
        "event_id": event_id,
        "message_type": message_type,
        "host": "gate",
        "send_timestamp": time,
        "syslogtag": "sshd[1]",
        "local_user": "ann",
        "remote_ip": "192.0.2.1",
        "existing_user": "Y",
    } | overrides


def make_rule(name: str, priority: int = 1, **fields) -> dict:
    """Build a watchlist rule for the default sensor."""
    return {"rule_name": name, "priority": priority, "sensors": ["csl"]} | fields


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Requires an active SparkSession."""
    schema = to_arrow_schema(StructType.fromDDL(schemas.TABLES[name]))
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(name, rows), schemas.TABLES[name])


def make_logs_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of decoded logs from raw events."""
    return envelope.decode(make_dataframe(spark, "raw_logs", events))


def append_parquet_file(data_dir: Path, name: str, rows: Iterable[dict]) -> str:
    """Append one Parquet file to a table in ``data_dir`` and return the table's path."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(name, rows), table_dir / f"part-{part_number:03d}.parquet"
    )
    return str(table_dir)


def write_input_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name in schemas.TABLES:
        append_parquet_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def generate_corrupted_texts(
    texts: list[str], insertions: list[str], count: int
) -> list[str]:
    """Fuzz texts by deleting spans or splicing in another text or one of ``insertions``."""
    rng = random.Random(0)

    def corrupt_text(text: str) -> str:
        for _ in range(rng.randint(1, 2)):
            start = rng.randint(0, len(text))
            end = start + rng.choice([0, 0, 1, 1, 5, 40])
            replacement = rng.choice(["", rng.choice(texts), *insertions])
            text = text[:start] + replacement + text[end:]
        return text

    return [corrupt_text(text) for text in rng.choices(texts, k=count)]


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read a table from ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
