"""Land and read JSON Lines event files, parsing each line separately to isolate corrupt records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    from_json,
    make_valid_utf8,
    map_keys,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    when,
)

from auditloom import schemas
from auditloom.functions.columns import evaluate_once
from auditloom.sources.json_lines import parse_events
from auditloom.sources.tables import UNLIMITED_FILE_AGE_OPTIONS
from auditloom.storage import FileStore
from auditloom.workspace import materialize

# Each delivery stores its line IDs here. Spool readers skip names that start with an underscore.
_LINE_IDS_PATH = "_landed/line_ids"

# Fast-path lines have a short ID, string headers and body, and only scalar extra members.
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_INTEGER_PATTERN = "-?(?:0|[1-9][0-9]{0,17})"
_HEADER_PATTERN = f" *{_STRING_PATTERN} *: *(?:{_STRING_PATTERN}|null) *"
_MEMBER_PATTERN = (
    rf' *(?:"event_id" *: *{_INTEGER_PATTERN}|"body" *: *(?:{_STRING_PATTERN}|null)'
    rf'|"headers" *: *(?:null|\{{(?:{_HEADER_PATTERN}(?:,{_HEADER_PATTERN})*+)?\}})'
    rf'|"(?!(?:event_id|headers|body)")\w*+" *: *(?:{_STRING_PATTERN}|{_INTEGER_PATTERN}|null|true|false)) *'
)
_FAST_PATH_LINE_PATTERN = rf"\A\{{{_MEMBER_PATTERN}(?:,{_MEMBER_PATTERN})*+\}}\z"


def land_lines(spool_lines: DataFrame, folder: str) -> None:
    """Write lines whose ``line_id`` is not yet in the spool directory as a single delivery.

    File paths, and the lines within each file, are ordered by delivery and then by ``line_id``.
    """
    spark = spool_lines.sparkSession
    store = FileStore(spark, folder)
    deliveries = [name for name in store.children() if name.startswith("delivery-")]
    lines = spool_lines.select("line_id", "line_text").dropna(subset="line_text")
    if deliveries:
        existing_ids = spark.read.schema("line_id bigint").parquet(
            store.path(f"delivery-*/{_LINE_IDS_PATH}")
        )
        lines = materialize(lines.join(existing_ids, "line_id", "left_anti"))
        if lines.count() == 0:
            return
    # Readers strip a byte-order mark at the start of a file, so prepend a newline to preserve it.
    text = regexp_replace("line_text", "\\A\ufeff", "\n\ufeff")
    delivery_id = int(deliveries[-1].removeprefix("delivery-")) + 1 if deliveries else 1
    with store.staging() as staging_dir:
        lines.orderBy("line_id").select(text).write.text(store.path(staging_dir))
        lines.select("line_id").write.parquet(
            store.path(f"{staging_dir}/{_LINE_IDS_PATH}")
        )
        store.publish(staging_dir, f"delivery-{delivery_id:09d}")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory recursively, returning each ``line`` with its input file ``split``."""
    return _with_split(spark.read.text(folder, recursiveFileLookup=True))


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the same rows as :func:`read_lines`, processing each file once."""
    reader = spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS)
    return _with_split(reader.text(folder, recursiveFileLookup=True))


def with_line_order(lines: DataFrame) -> DataFrame:
    """Add a ``line_order`` sort key (file path, position in file). Call directly after reading."""
    position = monotonically_increasing_id().alias("place")
    return lines.withColumn("line_order", struct("split", position))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add an ``ok`` flag and the event columns (null for malformed lines).

    A line is valid if it is a single JSON object with a 64-bit integer ``event_id`` and ``headers``
    that are an object, null or absent. Duplicate keys keep the last value. Non-string body and
    header values keep their raw JSON text, and an escaped lone surrogate becomes a question mark.

    Fast-path lines are parsed in the JVM. All others use the authoritative Python fallback parser.
    """
    line = make_valid_utf8("line")
    fast_result = col("_fast")
    options = {"columnNameOfCorruptRecord": "_error"}
    parsed_json = from_json(line, f"{schemas.SPOOL_EVENT}, _error string", options)
    non_blank_lines = lines.filter(line.rlike(r"\S"))
    parsed_df = evaluate_once(
        non_blank_lines, _fast=when(line.rlike(_FAST_PATH_LINE_PATTERN), parsed_json)
    )

    header_keys = map_keys(fast_result["headers"])
    is_parsed = fast_result["event_id"].isNotNull() & fast_result["_error"].isNull()
    use_fast_path = is_parsed & header_keys.eqNullSafe(array_distinct(header_keys))
    fallback_result = arrow_udf(parse_events, schemas.SPOOL_EVENT)(
        when(~use_fast_path, line)
    )
    event = col("_event")
    event_expr = when(use_fast_path, fast_result.dropFields("_error")).otherwise(
        fallback_result
    )
    columns = {
        "ok": event.isNotNull(),
        "event_id": event["event_id"],
        "headers": event["headers"],
        "body": event["body"].cast("binary"),
    }
    return (
        evaluate_once(parsed_df, _event=event_expr)
        .withColumns(columns)
        .drop("_fast", "_event")
    )


def _with_split(text_df: DataFrame) -> DataFrame:
    split = struct("_metadata.file_path", "_metadata.file_block_start")
    return text_df.select(col("value").alias("line"), split.alias("split"))
