"""JDBC tables with idempotent loads, so retries never insert duplicate rows."""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_micros, unix_micros, when, year
from pyspark.sql.types import StringType, StructType, TimestampType

from auditloom.sinks.layout import to_struct_type, empty_frame

URL_SETTING = "spark.auditloom.database.url"
USER_SETTING = "spark.auditloom.database.user"
PASSWORD_SETTING = "spark.auditloom.database.password"
CONNECTIONS_SETTING = "spark.auditloom.database.connections"
DEFAULT_CONNECTIONS = 4

# Derby raises this SQLSTATE when a database is successfully shut down or dropped.
_DERBY_SHUTDOWN_SQLSTATE = "08006"
_BATCH_ROWS = 5_000


@dataclass(frozen=True)
class Database:
    """A JDBC URL and credentials, with per-job limits on connections and transaction size."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = DEFAULT_CONNECTIONS
    rows_per_transaction: int = 500_000

    def credentials(self) -> dict[str, str]:
        """Return the credentials as JDBC connection properties, omitting unset values."""
        properties = {"user": self.user, "password": self.password}
        return {name: value for name, value in properties.items() if value is not None}


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured in the session settings.

    In local mode the URL is optional. The fallback is an in-memory Derby database that is visible
    only to the current process and is dropped when the context exits.
    """
    url, user, password = (
        spark.conf.get(name, None)
        for name in (URL_SETTING, USER_SETTING, PASSWORD_SETTING)
    )
    connections = int(spark.conf.get(CONNECTIONS_SETTING, str(DEFAULT_CONNECTIONS)))
    if url:
        yield Database(url, user, password, connections)
        return
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that every executor can reach"
        )
    url = f"jdbc:derby:memory:audit-{uuid.uuid4().hex}"
    connect = spark._jvm.java.sql.DriverManager.getConnection
    connect(f"{url};create=true").close()
    try:
        yield Database(url, connections=connections)
    finally:
        try:
            connect(f"{url};drop=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _DERBY_SHUTDOWN_SQLSTATE:
                raise


class DatabaseTable:
    """A database table keyed by ``event_id``, created on first use.

    SQL timestamps end at year 9999 and can be ambiguous when daylight saving time ends. Each
    timestamp column therefore has a lossless companion column, ``NAME_us``, in epoch microseconds.

    ``column_types`` overrides SQL types by column name. Text columns have no length limit by
    default. A value that is too long for its column fails the load instead of being truncated.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        schema: StructType | str,
        column_types: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._database = database
        self._name = name
        self._schema = to_struct_type(schema)
        self._times = [
            column.name for column in self._schema if column.dataType == TimestampType()
        ]
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(database.url)
        self._quote = dialect.quoteIdentifier
        self._key = self._quote("event_id")
        self._staged_types = _get_default_column_types(
            self._encode(empty_frame(spark, self._schema)), dialect
        )
        if unknown_columns := set(column_types or {}) - self._staged_types.keys():
            raise ValueError(f"{name} has no columns {sorted(unknown_columns)}")
        self._types = self._staged_types | dict(column_types or {})

    def definition(self) -> str:
        """Return the table's ``CREATE TABLE`` statement."""
        return self._create(self._name, self._types)

    def load(self, df: DataFrame) -> None:
        """Insert the rows whose ``event_id`` is not already stored, matching columns by name.

        A task can be retried after committing if its executor is lost. Tasks therefore write to a
        staging table, and the first occurrence of each new row is copied to the target in
        transactions of bounded size. Rerun a load interrupted between transactions to complete it.
        """
        staging_table = f"staging_{uuid.uuid4().hex[:16]}"
        key = self._key
        columns = ", ".join(map(self._quote, self._types))
        with self._statement() as stmt:
            if not self._exists(stmt):
                stmt.execute(self.definition())
                stmt.execute(
                    f"CREATE UNIQUE INDEX {staging_table}_key ON {self._name} ({key})"
                )
            bigint_type = self._staged_types["event_id"]
            identity_ddl = f"arrival {bigint_type} GENERATED ALWAYS AS IDENTITY"
            stmt.execute(self._create(staging_table, self._staged_types, identity_ddl))
            try:
                self._insert(self._encode(df), staging_table)
                stmt.execute(
                    f"CREATE INDEX {staging_table}_copy ON {staging_table} ({key}, arrival)"
                )
                stmt.execute(
                    f"CREATE INDEX {staging_table}_turn ON {staging_table} (arrival)"
                )
                first, last = _get_column_bounds(stmt, staging_table, "arrival")
                for start in range(
                    first, last + 1, self._database.rows_per_transaction
                ):
                    stmt.execute(
                        f"INSERT INTO {self._name} ({columns}) "
                        f"SELECT {columns} FROM {staging_table} offered WHERE arrival >= {start} "
                        f"AND arrival < {start + self._database.rows_per_transaction} "
                        f"AND NOT EXISTS (SELECT 1 FROM {self._name} held "
                        f"WHERE held.{key} = offered.{key}) "
                        f"AND NOT EXISTS (SELECT 1 FROM {staging_table} earlier "
                        f"WHERE earlier.{key} = offered.{key} "
                        "AND earlier.arrival < offered.arrival)"
                    )
            finally:
                stmt.execute(f"DROP TABLE {staging_table}")

    def read(self) -> DataFrame:
        """Read the table in parallel, partitioned by ``event_id`` range."""
        with self._statement() as stmt:
            min_id, max_id = _get_column_bounds(stmt, self._name, self._key)
        stored_df = self._spark.read.option("fetchsize", _BATCH_ROWS).jdbc(
            self._database.url,
            self._name,
            column="event_id",
            lowerBound=min_id,
            upperBound=max_id,
            numPartitions=self._database.connections,
            properties=self._database.credentials(),
        )
        timestamp_cols = {
            name: timestamp_micros(col(f"{name}_us").cast("long"))
            for name in self._times
        }
        return stored_df.withColumns(timestamp_cols).select(*self._schema.names)

    def _encode(self, df: DataFrame) -> DataFrame:
        micros_cols = {f"{name}_us": unix_micros(name) for name in self._times}
        timestamp_cols = {
            name: when(year(name).between(2, 9998), df[name]) for name in self._times
        }
        return df.select(*self._schema.names).withColumns(micros_cols | timestamp_cols)

    def _exists(self, stmt: JavaObject) -> bool:
        """Check whether the table exists. Errors vary by database, so any counts as missing."""
        try:
            stmt.execute(f"SELECT 1 FROM {self._name} WHERE 1 = 0")
        except Py4JJavaError:
            return False
        return True

    def _create(self, name: str, types: Mapping[str, str], *extra_columns: str) -> str:
        columns = [
            *(
                f"{self._quote(column)} {sql_type}"
                for column, sql_type in types.items()
            ),
            *extra_columns,
        ]
        return f"CREATE TABLE {name} ({', '.join(columns)})"

    def _insert(self, df: DataFrame, name: str) -> None:
        # Repartitioning preserves upstream parallelism, unlike the writer's numPartitions option.
        writer = df.repartition(self._database.connections).write.option(
            "batchsize", _BATCH_ROWS
        )
        writer.jdbc(self._database.url, name, "append", self._database.credentials())

    @contextmanager
    def _statement(self) -> Iterator[JavaObject]:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        properties.update(self._database.credentials())
        connection = java.sql.DriverManager.getConnection(
            self._database.url, properties
        )
        try:
            yield connection.createStatement()
        finally:
            connection.close()


def _get_default_column_types(df: DataFrame, dialect: JavaObject) -> dict[str, str]:
    """Map each column to the dialect's SQL type, using CLOB in place of length-limited text."""
    jdbc_utils = (
        df.sparkSession._jvm.org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils
    )
    types = {}
    for column, jvm_field in zip(df.schema, df._jdf.schema().fields()):
        sql_type = jdbc_utils.getJdbcType(
            jvm_field.dataType(), dialect
        ).databaseTypeDefinition()
        has_length_limit = column.dataType == StringType() and re.search(
            r"\(\d+\)", sql_type
        )
        types[column.name] = "CLOB" if has_length_limit else sql_type
    return types


def _get_column_bounds(stmt: JavaObject, table: str, column: str) -> tuple[int, int]:
    """Return the minimum and maximum of an integer column, or ``(0, 0)`` if it has no values."""
    result_set = stmt.executeQuery(f"SELECT MIN({column}), MAX({column}) FROM {table}")
    result_set.next()
    return result_set.getLong(1), result_set.getLong(2)
