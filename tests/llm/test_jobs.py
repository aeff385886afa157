"""Test the full-table jobs against their reference SQL queries, and test the CLI."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from auditloom.llm import jobs, statements
from auditloom.llm.__main__ import main
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import read_sample_table

# Synthetic rows covering edge cases that the sample tables lack.
EXTRA_ROWS = {
    "documents": [
        {"doc_id": -1},
        {"doc_id": -2, "text": ""},
        {"doc_id": -3, "text": "Tiny item!"},
    ],
    "benchmark": [
        {"item_id": 100, "text": "tiny"},
        {"item_id": 99, "text": "TINY item"},
    ],
    "pages": [{"page_id": -1}, {"page_id": -2, "url": "https://Example.ORG?/es/"}],
}


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(jobs.exact_duplicates, statements.EXACT_DUPLICATES, id="copies"),
        pytest.param(
            jobs.benchmark_overlap, statements.BENCHMARK_OVERLAP, id="benchmark"
        ),
        pytest.param(jobs.url_verdicts, statements.URL_VERDICTS, id="urls"),
    ],
)
def test_job_matches_reference_sql(spark, site, tmp_path, job, statement):
    with duckdb.connect() as connection:
        for table_name, extra_rows in EXTRA_ROWS.items():
            table = pa.Table.from_pylist(
                read_sample_table(site, table_name) + extra_rows
            )
            pq.write_table(table, tmp_path / f"{table_name}.parquet")
            connection.register(table_name, table)
        expected = connection.sql(statement).to_arrow_table()
    actual = job(spark, str(tmp_path)).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def test_cli_writes_full_report(spark, small_site, tmp_path, capsys):
    main(["exact_duplicates", "--data", small_site, "--output", str(tmp_path / "out")])
    assert "keep_id" in capsys.readouterr().out
    assert pq.read_table(tmp_path / "out").num_rows == len(
        read_sample_table(small_site)
    )
