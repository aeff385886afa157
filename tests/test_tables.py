"""Test table consistency across reruns, retries and crashes. All rows and credentials are synthetic."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, expr

from auditloom import schemas
from auditloom.plans import watchlists
from auditloom.sinks import layered
from auditloom.sinks.batches import MicroBatchSink
from auditloom.sinks.database import (
    CONNECTIONS_SETTING,
    Database,
    DatabaseTable,
    session_database,
)
from auditloom.sinks.layered import LayeredTable, keep_max_per_key
from auditloom.sinks.versioned import VersionedTable
from auditloom.storage import FileStore
from auditloom.warehouse.compaction import RowCountError, compact
from auditloom.warehouse.login_merge import LoginSummary, LoginTable
from auditloom.warehouse.word_index import InvertedIndex
from auditloom.workspace import materialize, get_shared_dir
from tests.builders import (
    make_timestamp,
    make_event,
    make_dataframe,
    make_login,
    make_logs_df,
)
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows

SESSION_START = "session start"
MINUTES_PER_DAY = 24 * 60


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def stop(*_) -> None:
    raise Stopped


@pytest.fixture
def logins(spark):
    return lambda *rows: make_dataframe(spark, "login_history", rows)


@pytest.mark.parametrize("job", [watchlists.process_logs])
def test_rerun_is_idempotent(spark, small_site, tmp_path, job):
    job(spark, small_site, str(tmp_path))
    assert_matches_sql(job(spark, small_site, str(tmp_path)), job.__name__, small_site)


def test_interrupted_merge_preserves_table_and_succeeds_on_retry(
    spark, tmp_path, monkeypatch, logins
):
    history_df = logins(
        make_login(1, SESSION_START),
        make_login(2, None, None),
        make_login(-(2**63), SESSION_START),
    )
    incoming_df = logins(
        make_login(1, SESSION_START),
        make_login(2, SESSION_START, host=None),
        make_login(2**63 - 1, SESSION_START),
    )
    table = LoginTable(spark, str(tmp_path))
    table.set_up(history_df)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(FileStore, "publish", stop)
        table.merge(incoming_df)
    assert_same_rows(collect_rows(table.read()), collect_rows(history_df))

    outcomes_df = table.merge(incoming_df).orderBy("event_id").select("outcome", "host")
    assert collect_rows(outcomes_df) == [
        *[("kept", "gate")] * 2,
        ("updated", None),
        ("inserted", "gate"),
    ]
    files = set(table.read().inputFiles())
    assert set(collect_rows(table.merge(incoming_df).select("outcome"))) == {("kept",)}
    assert set(table.read().inputFiles()) == files


def test_incremental_refresh_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch, logins
):
    summary = LoginSummary(spark, str(tmp_path))
    summary.set_up(
        logins(
            *(
                make_login(day, SESSION_START, make_timestamp(day * MINUTES_PER_DAY))
                for day in range(3)
            )
        )
    )
    unaffected_dir = summary.table.folders()["day=2024-06-03"]
    updates_df = logins(
        make_login(
            1, SESSION_START, make_timestamp(2 * MINUTES_PER_DAY), local_user="bob"
        )
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(LoginTable, "apply", stop)
        summary.refresh(updates_df)
    summary.refresh(updates_df)
    counts_df = summary.table.read().selectExpr("string(day)", "n_starts", "n_users")
    assert sorted(collect_rows(counts_df)) == [
        ("2024-06-03", 1, 1),
        ("2024-06-05", 2, 2),
    ]

    partition_dirs = summary.table.folders()
    summary.refresh(updates_df)
    assert summary.table.folders() == partition_dirs
    assert partition_dirs["day=2024-06-03"] == unaffected_dir


def test_compaction_partitions_rows_by_tier_and_day(spark, tmp_path, logins):
    rows = [
        make_login(1, SESSION_START, make_timestamp(micros=-1)),
        make_login(2, SESSION_START, make_timestamp()),
        make_login(3, None, None),
    ]
    table = VersionedTable(spark, str(tmp_path))
    table.replace(logins(*rows, rows[0]))
    for n_removed in (1, 0):
        report_df = compact(spark, str(tmp_path), cutoff=make_timestamp())
        assert collect_rows(report_df.selectExpr("sum(n_rows)", "sum(n_removed)")) == [
            (3, n_removed)
        ]
    assert {
        "tier=archive/day=2024-06-02",
        "tier=live/day=2024-06-03",
    } < table.folders().keys()
    assert_same_rows(
        collect_rows(table.read().drop("tier", "day")), collect_rows(logins(*rows))
    )


def test_compaction_preserves_table_on_row_count_mismatch(spark, tmp_path, logins):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(
        logins(make_login(1, SESSION_START), make_login(1, SESSION_START, host="other"))
    )
    partition_dirs = table.folders()
    with pytest.raises(RowCountError):
        compact(spark, str(tmp_path), cutoff=make_timestamp())
    assert table.folders() == partition_dirs


def test_login_upsert_reads_and_writes_only_affected_partitions(
    spark, tmp_path, logins
):
    table = LoginTable(spark, str(tmp_path))
    table.set_up(
        logins(
            *(
                make_login(
                    abs(day), SESSION_START, make_timestamp(day * MINUTES_PER_DAY)
                )
                for day in (-9_000, 0, 1, 2_000)
            )
        )
    )
    files_before = set(table.read().inputFiles())
    changes = table.changes(
        logins(make_login(7, SESSION_START, make_timestamp(MINUTES_PER_DAY)))
    )
    assert len(table.after(changes, {"day=2024-06-04"}).inputFiles()) == 1
    table.apply(changes)
    assert len(files_before & set(table.read().inputFiles())) == 3


def test_layer_compaction_removes_superseded_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layered, "_MERGED_AT_ONCE", 2)
    schema = "key int, turn int, alive boolean"
    table = LayeredTable(spark, str(tmp_path), schema, keep_max_per_key("key"), "alive")
    layer_counts = []
    for version, key in enumerate([1, 2, 1, 3, 2]):
        table.update(
            spark.sql(
                f"SELECT {key} AS key, {version} AS turn, {version != 2} AS alive"
            )
        )
        layer_counts.append(len(VersionedTable(spark, str(tmp_path)).folders()))
    assert layer_counts == [1, 1, 2, 1, 2]
    assert sorted(collect_rows(table.read())) == [(2, 4, True), (3, 3, True)]
    assert VersionedTable(spark, str(tmp_path)).read().count() == 3


def test_latest_version_lookup_avoids_listing_manifests(spark, tmp_path, monkeypatch):
    VersionedTable(spark, str(tmp_path)).replace(spark.range(1))
    manifest = (tmp_path / "_manifests/lot=0/1.json").read_text()
    for version in range(2, 3_500):
        (manifest_dir := tmp_path / f"_manifests/lot={version // 1_000}").mkdir(
            exist_ok=True
        )
        (manifest_dir / f"{version}.json").write_text(manifest)
    exists_calls = []
    original_exists = FileStore.exists
    monkeypatch.setattr(FileStore, "children", stop)
    monkeypatch.setattr(
        FileStore,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    assert table.read().count() == 2 and len(exists_calls) < 60
    assert (tmp_path / "_manifests/lot=3/3500.json").exists()


def test_micro_batch_sink_nests_partitions_and_skips_empty_batches(spark, tmp_path):
    sink = MicroBatchSink(spark, str(tmp_path), "id bigint")
    for batch_id, n_rows in ((1, 0), (999, 1), (1_000, 2), (1_000, 5)):
        sink.write(spark.range(n_rows), batch_id)
    partition_dirs = sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/*")
    )
    assert partition_dirs == ["lot=0/batch_id=999", "lot=1/batch_id=1000"]
    assert [sink.read(batch_filter).count() for batch_filter in (None, 1, 1_000)] == [
        3,
        0,
        2,
    ]


def test_inverted_index_finds_events_matching_all_query_terms(spark, tmp_path):
    bodies = [
        "Name:Bob from 10.0.0.1.",
        "bob ..Émile.. 10.0.0.12",
        None,
        "BOB, bob and 10.0.0.1",
    ]
    events = [make_event(*id_and_body) for id_and_body in enumerate(bodies)]
    index = InvertedIndex(spark, str(tmp_path))
    for batch in (events[:3], events[1:] * 2):
        index.add(make_logs_df(spark, batch))
    files = index.vocabulary().inputFiles()
    index.add(make_logs_df(spark, events))
    assert sorted(index.vocabulary().inputFiles()) == sorted(files)
    expected_counts = {
        "name": 1,
        "bob": 3,
        "from": 1,
        "10.0.0.1": 2,
        "Émile": 1,
        "10.0.0.12": 1,
        "and": 1,
    }
    assert (
        dict(collect_rows(index.vocabulary().select("word", "n_events")))
        == expected_counts
    )
    assert sorted(row.event_id for row in index.find("10.0.0.1 Bob bob").collect()) == [
        0,
        3,
    ]


def test_database_applies_column_types_and_transfers_rows_in_batches(spark, configure):
    configure(CONNECTIONS_SETTING, 2)
    rows = [{"event_id": n, "host": "h" * n or None} for n in range(9)]
    commands_df = make_dataframe(spark, "command_history", rows)
    with session_database(spark) as database:
        database = replace(database, rows_per_transaction=3)
        table = DatabaseTable(
            spark, database, "t", schemas.COMMAND_AUDIT, {"host": "VARCHAR(7)"}
        )
        table.load(commands_df.union(commands_df).filter("event_id < 8"))
        with pytest.raises(Py4JJavaError, match="truncation"):
            table.load(commands_df)
        assert table.read().rdd.getNumPartitions() == 2
        assert_same_rows(
            collect_rows(table.read()), collect_rows(commands_df.filter("event_id < 8"))
        )


def test_text_columns_have_no_limit_by_default(spark):
    table = DatabaseTable(
        spark, Database("jdbc:oracle:thin:@made.up"), "t", schemas.COMMAND_AUDIT
    )
    assert '"event_id" NUMBER(19), "command" CLOB' in table.definition()


def test_database_load_deduplicates_rows_and_preserves_values(spark):
    edge_case_row = {
        "event_id": 1,
        "command": "é😀 '\"\0" * 20_000,
        "send_timestamp": make_timestamp(micros=7),
    }
    commands_df = make_dataframe(
        spark,
        "command_history",
        [edge_case_row, {"event_id": 2, "host": "", "local_user": "a "}],
    )
    out_of_range_timestamp = expr("timestamp '9999-12-31 23:59:59-05:00'")
    overrides = {
        "event_id": col("event_id") + 2,
        "send_timestamp": out_of_range_timestamp,
    }
    commands_df = commands_df.union(commands_df.withColumns(overrides))
    with session_database(spark) as database:
        table = DatabaseTable(spark, database, "commands", schemas.COMMAND_AUDIT)
        table.load(commands_df.filter("event_id = 2"))
        # Simulate a task retry, which stages the same rows twice.
        table.load(
            commands_df.union(commands_df).select(*reversed(commands_df.columns))
        )
        assert_same_rows(collect_rows(table.read()), collect_rows(commands_df))


def test_materialize_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    materialize(materialize(spark.range(3)))
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before) == 1


def test_cluster_requires_checkpoint_dir_and_database_url():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=spark_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
    with pytest.raises(RuntimeError, match="database.url"), session_database(
        cluster_session
    ):
        pass
