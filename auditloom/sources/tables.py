"""Batch and streaming readers that apply the declared schemas.

A malformed file fails the job. For JSON lines that may be corrupt, use
:mod:`auditloom.sources.spool`, which isolates malformed records.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from auditloom import schemas
from auditloom.storage import FileStore

# JSON has no binary type, so JSON event files store the body as a string.
_EVENT_SCHEMAS = {
    "parquet": schemas.RAW_EVENTS,
    "orc": schemas.RAW_EVENTS,
    "json": f"{schemas.SPOOL_EVENT}, received_at timestamp, sender_ip string",
}
EVENT_FORMATS = tuple(_EVENT_SCHEMAS)

# By default a stream skips files over a week older than the latest one, which can drop backfills.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``. It may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables declared in :data:`auditloom.schemas.TABLES`."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_events(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read raw events (headers and body) from a file or directory."""
    reader = spark.read.format(file_format).schema(_EVENT_SCHEMAS[file_format])
    return _with_binary_body(reader.option("mode", "FAILFAST").load(path))


def stream_events(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream raw events from files as they land in a directory, or replay a single file."""
    reader = spark.readStream.format(file_format).schema(_EVENT_SCHEMAS[file_format])
    reader = reader.options(**UNLIMITED_FILE_AGE_OPTIONS)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if FileStore(spark, path).is_file():
        # The file source only accepts directories and globs; "{name}" is a glob matching one file.
        parent_dir, separator, name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{name}}}"
    return _with_binary_body(reader.option("mode", "FAILFAST").load(path))


def stream_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ``raw_logs`` table from ``data_dir``."""
    return stream_events(spark, table_path(data_dir, "raw_logs"))


def _with_binary_body(events: DataFrame) -> DataFrame:
    body = col("body").cast("binary").alias("body")
    return events.select("event_id", "headers", body, "received_at", "sender_ip")
