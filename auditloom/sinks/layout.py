"""Schema and folder layout helpers shared by the table formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ENTRIES_PER_BUCKET = 1_000


def to_struct_type(schema: StructType | str) -> StructType:
    """Convert a schema or DDL string to a new ``StructType`` that the caller can safely extend."""
    return (
        StructType.fromDDL(schema)
        if isinstance(schema, str)
        else StructType(list(schema))
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins against it are eliminated."""
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*null_cols).limit(0)


def partition_folder(column: str, value: str | None) -> str:
    """Return Spark's partition folder name for a date or number given as a string."""
    return f"{column}={_NULL_PARTITION if value is None else value}"


def bucket_folder(sequence_number: int) -> str:
    """Return the bucket folder for a sequence number, to stay within per-folder entry limits."""
    return f"lot={sequence_number // _ENTRIES_PER_BUCKET}"
