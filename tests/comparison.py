"""Compare results as bags of rows, whichever engine made them."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from auditloom import schemas
from auditloom.plans.index import build_sql


def run_sql(name: str, data_dir: str) -> pa.Table:
    """The result of a job's plain SQL statement over the tables of a data folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in schemas.TABLES:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return connection.sql(build_sql(name)).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """The rows as hashable tuples, with instants as epoch microseconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return list(zip(*(map(_to_hashable, column.to_pylist()) for column in columns)))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Rows must agree in any order; floating-point values to nine digits."""
    surplus = sorted(
        (Counter(actual) - Counter(expected)).elements(), key=_non_float_sort_key
    )
    missing = sorted(
        (Counter(expected) - Counter(actual)).elements(), key=_non_float_sort_key
    )
    close = len(surplus) == len(missing) and all(
        map(_rows_approx_equal, surplus, missing)
    )
    assert close, (
        f"{len(surplus)} unexpected rows, such as {str(surplus[:3])[:1000]}; "
        f"{len(missing)} missing, such as {str(missing[:3])[:1000]}"
    )


def assert_matches_sql(result: DataFrame, name: str, data_dir: str) -> None:
    """A job's result must have the columns and rows of its SQL statement."""
    expected = run_sql(name, data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(collect_rows(result), collect_rows(expected))


def _to_hashable(value: object) -> object:
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _rows_approx_equal(one: tuple, other: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if {type(a), type(b)} == {float}
            else a == b
        )
        for a, b in zip(one, other, strict=True)
    )
