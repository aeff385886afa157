"""The job registry and the reference SQL that defines each job's expected result."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from auditloom.plans import (
    activity,
    audit_tables,
    detections,
    events,
    feed,
    learning,
    streams,
    watchlists,
)

TOPICS = (
    streams,
    audit_tables,
    events,
    watchlists,
    feed,
    activity,
    detections,
    learning,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in TOPICS
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}

_SQL_FOLDER = resources.files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def has_sql(name: str) -> bool:
    """Return whether a job has reference SQL, which requires a sufficiently exact result."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def build_sql(name: str) -> str:
    """Build the DuckDB reference query that computes a job's result from the input tables.

    Each SQL file declares its dependencies in a ``-- uses:`` line; these are included as CTEs.
    """
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_sql_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_sql_with_dependencies(name: str) -> dict[str, str]:
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    sql_by_name = {}
    for dependencies in _USES_PATTERN.findall(sql):
        for dependency in dependencies.split(", "):
            sql_by_name |= _load_sql_with_dependencies(dependency)
    return sql_by_name | {name: sql}
