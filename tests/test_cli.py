"""Test the command-line interface. All events, rules and credentials are synthetic."""

import json

import pytest

from auditloom import cli
from auditloom.plans.index import JOBS
from auditloom.sinks.versioned import VersionedTable
from tests.builders import append_parquet_file, make_event
from tests.comparison import assert_matches_sql, collect_rows

LOGIN_MESSAGE = "Accepted password for ann from 192.0.2.1"
COMMAND_MESSAGE = "User ann attempting to execute command ls on command line"


def run_cli(*words: str, **options: object) -> None:
    cli.main(
        [
            *words,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.fixture
def source(spark, tmp_path):
    events = [
        make_event(1, LOGIN_MESSAGE, team="ops"),
        make_event(2, COMMAND_MESSAGE),
        make_event(3, "ping"),
        make_event(4, "a ping"),
    ]
    return append_parquet_file(tmp_path, "raw_logs", events)


def test_list_shows_every_job_with_description(capsys):
    run_cli("list")
    lines = capsys.readouterr().out.splitlines()
    listed_jobs = [line.split()[0] for line in lines if line.startswith(" ")]
    assert listed_jobs == list(JOBS)


@pytest.mark.parametrize("name", cli.STREAMS)
def test_every_stream_has_help(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        run_cli("watch", name, "--help")
    assert "--output" in capsys.readouterr().out


def test_run_publishes_full_result(spark, small_site, tmp_path):
    run_cli("run", "rare_commands", data=small_site, output=tmp_path)
    result_df = VersionedTable(spark, str(tmp_path / "result")).read()
    assert_matches_sql(result_df, "rare_commands", small_site)


@pytest.mark.parametrize(
    ("flags", "expected"), [([], [1, 3, 4]), (["--whole-body", "--no-parse"], [3])]
)
def test_alerts_from_yaml_rule_file(spark, tmp_path, capsys, source, flags, expected):
    rules_path = tmp_path / "rules.yaml"
    rules_path.write_text("ops: {sensors: [lab], patterns: [ping]}")
    options = {"source": source, "rules": rules_path, "sensor": "lab", "value": "ops"}
    run_cli(
        "watch", "alerts", "--drain", *flags, output=tmp_path / "out", show=2, **options
    )
    line_prefixes = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert line_prefixes == ["Filtered:", "Filtered:", "..."][: len(expected)]
    alerts_df = spark.read.parquet(str(tmp_path / "out/alerts"))
    assert sorted(alert.event_id for alert in alerts_df.collect()) == expected


def test_probes_support_whole_body_matching(spark, tmp_path, source):
    rules_path = tmp_path / "rules.yaml"
    rules_path.write_text("MONITORING-patterns: {sensors: [csl], patterns: [ping]}")
    options = {"source": source, "rules": rules_path, "output": tmp_path / "out"}
    run_cli("watch", "probes", "--drain", "--whole-body", **options)
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "out/hits")).select("event_id")
    ) == [(3,)]


def test_missing_rule_file_fails_before_job_starts(tmp_path, source):
    with pytest.raises(SystemExit, match="No rule file"):
        run_cli(
            "watch",
            "alerts",
            source=source,
            rules=tmp_path / "none",
            output=tmp_path / "out",
        )
    assert not (tmp_path / "out").exists()


def test_json_stream_and_spool_backfill_share_audit_tables(spark, tmp_path):
    for subdir, bodies in {
        "live": [LOGIN_MESSAGE],
        "spool": [LOGIN_MESSAGE, COMMAND_MESSAGE],
    }.items():
        headers = dict(make_event(0, "")["headers"])
        records = (
            {"event_id": n, "headers": headers, "body": body}
            for n, body in enumerate(bodies)
        )
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "events.jsonl").write_text(
            "\n".join(map(json.dumps, records))
        )
    table_paths = {"logins": tmp_path / "logins", "commands": tmp_path / "commands"}
    stream_options = {
        "source": tmp_path / "live",
        "format": "json",
        "output": tmp_path / "stream",
    }
    run_cli("watch", "audit", "--drain", **stream_options, **table_paths)
    run_cli(
        "backfill",
        spool=tmp_path / "spool",
        output=tmp_path / "backfill",
        **table_paths,
    )
    stored_ids = [
        collect_rows(spark.read.parquet(str(path)).select("event_id"))
        for path in table_paths.values()
    ]
    assert stored_ids == [[(0,)], [(1,)]]


def test_stream_and_batch_load_share_database(
    spark, source, tmp_path, monkeypatch, capsys
):
    monkeypatch.setenv(cli.PASSWORD_ENV_VAR, "made-up")
    jdbc_options = {"url": "jdbc:derby:memory:cli;create=true", "user": "auditor"}
    stream_source = append_parquet_file(
        tmp_path / "earlier",
        "raw_logs",
        [make_event(0, LOGIN_MESSAGE), make_event(2, COMMAND_MESSAGE)],
    )
    run_cli(
        "watch",
        "audit-database",
        "--drain",
        source=stream_source,
        output=tmp_path / "out",
        **jdbc_options,
    )
    run_cli("load-database", source=source, **jdbc_options)
    report = capsys.readouterr().out.replace(" ", "")
    assert (
        "|LOGIN_DATA_WIDE|2024-06-03|2|" in report
        and "|run_commands|2024-06-03|1|" in report
    )
