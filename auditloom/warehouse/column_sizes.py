"""Size the string columns of the audit database by profiling the data to be loaded."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    max_by,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from auditloom.sinks.database import Database
from auditloom.storage import FileStore
from auditloom.warehouse.audit_tables import AuditDatabase

# Default and maximum VARCHAR widths in some databases.
DEFAULT_WIDTH = 255
MAX_WIDTH = 4_000

_MIN_WIDTH = 16
_HEADROOM_FACTOR = 2


def estimate_column_sizes(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return one row per string column with UTF-8 byte length stats and a SQL type with headroom.

    Rows are deduplicated by ``event_id``, with incoming rows taking precedence over stored ones.
    Only the lengths are shuffled, not the strings.
    """
    string_columns = [name for name, dtype in history.dtypes if dtype == "string"]
    byte_lengths = [octet_length(name).alias(name) for name in string_columns]
    history_lengths, incoming_lengths = (
        df.select("event_id", lit(is_new).alias("is_new"), *byte_lengths)
        for df, is_new in ((history, False), (incoming, True))
    )
    latest_lengths = history_lengths.union(incoming_lengths).groupBy("event_id")
    latest_lengths = latest_lengths.agg(
        *(max_by(name, "is_new").alias(name) for name in string_columns)
    )

    def profile_column(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            count_if(isnull(name)).alias("n_null"),
            count_if(col(name) == 0).alias("n_empty"),
            count_if(col(name) > DEFAULT_WIDTH).alias("n_long"),
            zeroifnull(F.max(name)).cast("bigint").alias("max_bytes"),
        )

    fits_varchar = col("max_bytes") <= MAX_WIDTH
    width = expr(
        f"int(least(greatest({_HEADROOM_FACTOR} * max_bytes, {_MIN_WIDTH}), {MAX_WIDTH}))"
    )
    return (
        latest_lengths.agg(array(*map(profile_column, string_columns)).alias("all"))
        .select(inline("all"))
        .select(
            "*",
            when(fits_varchar, "VARCHAR").otherwise("CLOB").alias("column_type"),
            when(fits_varchar, width).alias("width"),
        )
    )


def column_types(sizes: DataFrame) -> dict[str, dict[str, str]]:
    """Convert column sizes to SQL types for :class:`AuditDatabase`, grouped by ``audit_table``."""
    types_by_table = defaultdict(dict)
    for row in sizes.collect():
        width_suffix = f"({row.width})" if row.width else ""
        types_by_table[row.audit_table][row.column_name] = (
            row.column_type + width_suffix
        )
    return dict(types_by_table)


def write_ddl_script(sizes: DataFrame, output_dir: str, url: str = "jdbc:") -> None:
    """Write a numbered DDL script for both tables to ``output_dir``, in the dialect of ``url``."""
    spark = sizes.sparkSession
    tables = AuditDatabase(spark, Database(url), column_types(sizes)).tables.values()
    store = FileStore(spark, output_dir)
    script_number = sum(name.endswith(".sql") for name in store.children()) + 1
    with store.staging() as staging_path:
        store.create_text(
            staging_path, "".join(f"{table.definition()};\n" for table in tables)
        )
        store.publish(staging_path, f"tables-{script_number:04d}.sql")
