"""Test that stream results are independent of batching, order and restarts. All logs are synthetic."""

import os
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from auditloom.operators.rules import RuleMatcher, build_rule_catalog
from auditloom.plans import streams
from auditloom.plans.index import JOBS, has_sql
from auditloom.sources.tables import stream_events
from auditloom.streaming.alerts import MonitoringAlerts, ProbeWatch
from auditloom.streaming.feed import EventArchive, EventDump
from auditloom.streaming.incidents import (
    AlertIncidents,
    AlertThrottle,
    MissedHeartbeats,
)
from auditloom.streaming.logins import (
    CommandLogins,
    FailureWindows,
    LastLogins,
    OpenSessions,
)
from auditloom.streaming.monitoring import AlertConsole, ProbeLatency
from tests import awkward_site
from tests.builders import (
    ABSENT,
    append_parquet_file,
    make_timestamp,
    make_event,
    make_dataframe,
    make_login,
    make_rule,
    write_input_tables,
)
from tests.comparison import assert_matches_sql, collect_rows

STREAM_JOBS_WITH_SQL = [
    name
    for name, job in JOBS.items()
    if job.__module__ == streams.__name__ and has_sql(name)
]

# The last table that each multi-table job writes in a micro-batch.
LAST_WRITTEN_TABLES = {
    "audit_stream": "commands",
    "stream_event_archive": "quarantine",
    "stream_failure_windows": "warnings",
    "stream_command_logins": "links",
    "stream_alert_incidents": "incidents",
    "stream_alert_throttle": "ledger",
}


@pytest.fixture
def catalog(spark):
    rules = [
        make_rule("MONITORING-patterns", patterns=["heartbeat"]),
        make_rule("bad", domains=["bad.test"]),
    ]
    return build_rule_catalog(make_dataframe(spark, "watch_rules", rules))


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends a file of events and returns a stream over all files."""
    return lambda *events: stream_events(
        spark, append_parquet_file(tmp_path, "raw_logs", events)
    )


def remove_last_commit(output_dir: Path) -> None:
    """Simulate a crash after the last micro-batch was written but before it was committed."""
    commits_dir = output_dir / "_checkpoint" / "commits"
    last_batch_id = max(
        int(commit_file.name) for commit_file in commits_dir.glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def count_written_rows(folder: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


def check_replay(folder: Path, spark: SparkSession, name: str) -> None:
    tables = awkward_site.tables(seed=2)
    events = tables.pop("raw_logs")
    input_dir = write_input_tables(folder / name, raw_logs=events[::2], **tables)
    output_dir = folder / name / "out"
    JOBS[name](spark, input_dir, str(output_dir))
    remove_last_commit(output_dir)
    append_parquet_file(folder / name, "raw_logs", events[1::2])
    assert_matches_sql(JOBS[name](spark, input_dir, str(output_dir)), name, input_dir)


@pytest.fixture(scope="class")
def replayed(side_by_side, tmp_path_factory):
    return side_by_side(partial(check_replay, tmp_path_factory.mktemp("replays")), {})


def check_stop(folder: Path, spark: SparkSession, name: str) -> None:
    tables = awkward_site.tables(seed=3)
    events = sorted(tables.pop("raw_logs"), key=lambda row: row["received_at"])
    input_dir = write_input_tables(folder / name, raw_logs=events[:200], **tables)
    output_dir = folder / name / "out"
    JOBS[name](spark, input_dir, str(output_dir))
    append_parquet_file(folder / name, "raw_logs", events[190:])
    # A file in place of Spark's staging directory makes only this table's write fail.
    blocking_file = output_dir / LAST_WRITTEN_TABLES[name] / "_temporary"
    blocking_file.touch()
    with pytest.raises(StreamingQueryException, match="_temporary"):
        JOBS[name](spark, input_dir, str(output_dir))
    blocking_file.unlink(missing_ok=True)
    assert_matches_sql(JOBS[name](spark, input_dir, str(output_dir)), name, input_dir)


@pytest.fixture(scope="class")
def stopped(side_by_side, tmp_path_factory):
    return side_by_side(partial(check_stop, tmp_path_factory.mktemp("stops")), {})


@pytest.mark.parametrize("name", LAST_WRITTEN_TABLES)
class TestStreamsWithSeveralTables:
    def test_recovers_from_failure_between_writes(self, stopped, name):
        stopped[name].result()


def test_running_query_emits_alerts(spark, tmp_path, catalog, deliver):
    job = MonitoringAlerts(
        spark, str(tmp_path / "out"), RuleMatcher(catalog), value="bad"
    )
    query = job.start(
        deliver(make_event(1, "query bad.test"), make_event(2, "query good.test"))
    )
    try:
        query.processAllAvailable()
        deliver(make_event(3, "bad.test\nagain") | {"headers": None})
        query.processAllAvailable()
    finally:
        query.stop()
    lines = dict(collect_rows(job.read().select("event_id", "line")))
    assert lines.keys() == {1, 3}
    assert lines[3] == "Filtered: header:{event=bad} body:bad.test\nagain"


def test_backlog_of_old_files_is_not_skipped(spark, tmp_path, deliver):
    job = EventDump(spark, str(tmp_path / "out"))
    job.drain(deliver(make_event(1, "recent")))
    stream_df = deliver(make_event(2, "old"))
    os.utime(tmp_path / "raw_logs.parquet/part-001.parquet", (1, 1))
    assert job.drain(stream_df).count() == 2


def test_probe_monitor_writes_only_probe_matches(spark, tmp_path, catalog, deliver):
    job = ProbeWatch(spark, str(tmp_path / "out"), catalog)
    job.drain(
        deliver(
            make_event(1, "a heartbeat"), make_event(2, "bad.test"), make_event(3, None)
        )
    )
    assert collect_rows(job.hits.read().select("event_id")) == [(1,)]


def test_archive_keeps_events_unchanged(spark, tmp_path, deliver):
    valid = make_event(1, b"\xff", make_timestamp(1, 7), extra=None)
    invalid = make_event(2, None, host=ABSENT)
    job = EventArchive(spark, str(tmp_path / "out"))
    job.drain(deliver(valid, invalid, valid))
    assert job.archive.read().drop("day").toArrow().to_pylist() == [valid]
    quarantined_rows = job.quarantine.read().drop("day").toArrow().to_pylist()
    assert quarantined_rows == [invalid | {"missing_headers": ["host"]}]


def test_failed_logins_with_invalid_timestamps_are_quarantined(
    spark, tmp_path, deliver
):
    timestamps = [
        "never",
        make_timestamp(120, 1).isoformat(),
        make_timestamp(120).isoformat(),
        make_timestamp(-120).isoformat(),
    ]
    body = "Failed password for root from 192.0.2.1"
    job = FailureWindows(spark, str(tmp_path / "out"))
    job.drain(
        deliver(
            *(
                make_event(n, body, timestamp=timestamp)
                for n, timestamp in enumerate(timestamps)
            )
        )
    )
    assert sorted(collect_rows(job.set_aside.read().select("event_id"))) == [(0,), (1,)]


def test_late_login_is_joined_to_unmatched_command(spark, tmp_path, deliver):
    job = CommandLogins(spark, str(tmp_path / "out"))
    command = make_event(
        2,
        "User ann attempting to execute command ls on command line",
        make_timestamp(60),
    )
    assert collect_rows(job.drain(deliver(command))) == [(2, None, "gate", "ann", None)]
    login = make_event(
        1, "Accepted password for ann from 192.0.2.1", make_timestamp(60 - 12 * 60)
    )
    assert collect_rows(job.drain(deliver(login, command))) == [
        (2, 1, "gate", "ann", "192.0.2.1")
    ]


def test_late_alert_merges_two_incidents(spark, tmp_path, catalog, deliver):
    job = AlertIncidents(spark, str(tmp_path / "out"), RuleMatcher(catalog))
    before, between, after = (
        make_event(n, "bad.test", make_timestamp(10 * n - 15), host=None)
        for n in range(3)
    )
    assert job.drain(deliver(before, after)).count() == 2
    assert collect_rows(job.drain(deliver(between, after)).select("n_alerts")) == [(3,)]


def test_throttled_alerts_do_not_trigger_notifications(
    spark, tmp_path, catalog, deliver
):
    job = AlertThrottle(spark, str(tmp_path / "out"), RuleMatcher(catalog))
    for minutes in ([0, 5], [0, 14, 15]):
        ledger_df = job.drain(
            deliver(
                *(
                    make_event(minute, "bad.test", make_timestamp(minute))
                    for minute in minutes
                )
            )
        )
    assert sorted(collect_rows(ledger_df.select("event_id", "n_held"))) == [
        (0, 2),
        (15, 0),
    ]
    assert sorted(collect_rows(job.notifications.read().select("event_id"))) == [
        (0,),
        (15,),
    ]


def test_notifications_respect_cooldown_when_late_alert_shifts_throttle_windows(
    spark, tmp_path, catalog, deliver
):
    job = AlertThrottle(spark, str(tmp_path / "out"), RuleMatcher(catalog))
    for minutes in ([5, 16, 20, 31, 35], [0, 50, -15]):
        stream_df = deliver(
            *(
                make_event(minute, "bad.test", make_timestamp(minute), host=None)
                for minute in minutes
            )
        )
        job.drain(stream_df)
    remove_last_commit(tmp_path / "out")
    ledger_df = job.drain(stream_df).select("event_id", "n_held")
    assert sorted(collect_rows(ledger_df)) == [
        (-15, 0),
        (0, 1),
        (16, 1),
        (31, 1),
        (50, 0),
    ]
    notified_ids = sorted(row.event_id for row in job.notifications.read().collect())
    assert notified_ids == [-15, 5, 20, 35, 50]


def test_upserts_write_only_changed_rows(spark, tmp_path, deliver):
    def make_login_events(user_ids, minute):
        return (
            make_event(
                minute * 10**6 + n, f"Accepted key for u{n}", make_timestamp(minute)
            )
            for n in user_ids
        )

    history = [
        make_login(-n, "session start", local_user=f"u{n}") for n in range(20_000)
    ]
    history_df = make_dataframe(spark, "login_history", history)
    jobs = {
        tmp_path / "a": LastLogins(spark, str(tmp_path / "a"), history_df),
        tmp_path / "b": OpenSessions(spark, str(tmp_path / "b")),
    }
    for user_ids, minute in ((range(20_000), 1), (range(100), 2)):
        stream_df = deliver(*make_login_events(user_ids, minute))
        for output_dir, job in jobs.items():
            n_rows_before = count_written_rows(output_dir)
            result_df = job.drain(stream_df)
            assert count_written_rows(output_dir) - n_rows_before == len(user_ids)
            counts_df = result_df.selectExpr(
                "count(*)", f"count_if(event_id >= {minute * 10**6})"
            )
            assert collect_rows(counts_df) == [(20_000, len(user_ids))]


def test_heartbeat_monitor_writes_only_changed_rows(spark, tmp_path, catalog, deliver):
    job = MissedHeartbeats(spark, str(tmp_path / "out"), catalog)
    heartbeats = (make_event(n, "heartbeat", host=f"h{n}") for n in range(500))
    assert (
        job.drain(
            deliver(*heartbeats, make_event(500, "other", make_timestamp(400)))
        ).count()
        == 500
    )
    n_rows_before = count_written_rows(tmp_path / "out")
    warnings_df = job.drain(
        deliver(make_event(501, "heartbeat", make_timestamp(420), host="h7"))
    )
    assert count_written_rows(tmp_path / "out") - n_rows_before == 3
    summary_df = warnings_df.selectExpr(
        "count(*)", "count(resumed_at)", "min(silence_us) DIV 60000000"
    )
    assert collect_rows(summary_df) == [(500, 1, 420)]


def test_console_reprints_interval_when_new_alerts_arrive(
    spark, tmp_path, catalog, deliver, capsys
):
    job = AlertConsole(
        spark, str(tmp_path / "out"), RuleMatcher(catalog), value="bad", show=2
    )
    for event_ids in ([2, 3], [1]):
        alerts = (
            make_event(n, f"bad.test {n}", make_timestamp(micros=400_000 + n))
            | {"headers": None}
            for n in event_ids
        )
        console_df = job.drain(deliver(*alerts))
    heading = "--- 2024-06-03 00:00:00.400 UTC ---"
    line = "Filtered: header:{event=bad} body:bad.test"
    first_output = f"{heading}\n{line} 2\n{line} 3"
    second_output = f"{heading}\n{line} 1\n{line} 2\n..."
    assert capsys.readouterr().out == f"{first_output}\n\n{second_output}\n\n"
    assert collect_rows(console_df.drop("batch_start")) == [(3, (1, 2), second_output)]


def test_late_probe_updates_hourly_latency(spark, tmp_path, catalog, deliver):
    def make_probe(event_id, latency_micros, body="heartbeat", **headers):
        return make_event(event_id, body, make_timestamp(event_id), **headers) | {
            "received_at": make_timestamp(event_id, latency_micros)
        }

    job = ProbeLatency(spark, str(tmp_path / "out"), catalog, whole_body=True)
    initial_probes = (
        make_probe(1, 30),
        make_probe(2, 10),
        make_probe(3, 99, "a heartbeat"),
        make_probe(4, 0, timestamp="?"),
    )
    late_probes = (
        make_probe(1, 30),
        make_probe(5, -5, host="B"),
        make_probe(6, 40),
        make_probe(7, 0, timestamp=""),
    )
    job.drain(deliver(*initial_probes))
    hourly_df = job.drain(deliver(*late_probes))
    metrics_df = hourly_df.orderBy("hour_start").drop("hour_start", "last_received_at")
    assert collect_rows(metrics_df) == [(2, 1, None, None), (4, 2, 10, 40)]
