"""Tests for the physical plan properties that determine how jobs perform at scale."""

import re

import pytest
from pyspark.sql.functions import col

from auditloom.operators import audit, extraction, processing
from auditloom.plans import activity, detections, events, feed, watchlists
from auditloom.plans.inputs import load_decoded_logs, load_active_matcher
from auditloom.primitives.joins import lookup_join
from auditloom.primitives.ordered import ordered_scan
from tests.builders import make_timestamp, make_login, write_input_tables


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.debug.maxToStringFields", 1000)
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def steps_of(spark, monkeypatch):
    """Capture a job's checkpointed DataFrames, then its result, as checkpoints truncate lineage."""
    dataframe_cls, steps = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def record_checkpoint(df):
        # Record a fresh DataFrame: once executed, explain() prints both the initial and final plans.
        steps.append(df.select("*"))
        return original_checkpoint(df)

    def run_job(job, data_dir: str) -> list:
        result_df = job(spark, data_dir)
        return [*steps, result_df]

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_checkpoint)
    return run_job


def test_processing_scans_once_matches_once_and_never_shuffles(
    spark, small_site, plan_of
):
    logs_df = load_decoded_logs(spark, small_site)
    matcher = load_active_matcher(spark, small_site)
    plan = plan_of(processing.build_monitoring_alerts(logs_df, matcher))
    assert plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_extraction_runs_in_jvm_and_filters_do_not_duplicate_regex(
    spark, small_site, plan_of
):
    filtered_df = audit.build_login_rows(load_decoded_logs(spark, small_site)).filter(
        "local_user = 'ann'"
    )
    plan = plan_of(filtered_df)
    assert plan.count(extraction.SSH_CLOSED) == 1
    assert "Python" not in plan and "Exchange" not in plan


def test_generated_parser_is_small_enough_for_the_jit_compiler(
    spark, small_site, capsys
):
    audit.build_audit_rows(load_decoded_logs(spark, small_site)).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000


def test_header_jobs_prune_body_column(spark, small_site, plan_of):
    for job in (events.validate_logs, events.event_time):
        assert "body" not in plan_of(job(spark, small_site))


def test_exact_matching_uses_broadcast_hash_join_and_reads_two_columns(
    spark, small_site, plan_of
):
    plan = plan_of(watchlists.match_rules_exact(spark, small_site))
    assert "BroadcastHashJoin" in plan and "Python" not in plan
    assert "ReadSchema: struct<event_id:bigint,body:binary>" in plan


def test_message_type_filter_is_pushed_down(spark, small_site, plan_of):
    plan = plan_of(detections.dormant_account_logins(spark, small_site))
    assert "EqualTo(message_type,session start)" in plan


def test_preview_applies_window_group_limit_before_shuffle(spark, small_site, plan_of):
    plan = plan_of(feed.preview_batches(spark, small_site))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_oversized_lookup_table_is_salted_instead_of_broadcast(
    spark, no_broadcasts, plan_of
):
    facts_df = spark.range(1000).selectExpr("if(id % 3 = 0, 0, id) AS id")
    plan = plan_of(lookup_join(facts_df, spark.range(1000), ["id"]))
    assert "Broadcast" not in plan and re.search(
        r"hashpartitioning\(id#\w+, _salt", plan
    )


def test_peak_concurrency_adds_one_shuffle_after_session_pairing(
    small_site, steps_of, plan_of
):
    plans = "".join(
        map(plan_of, steps_of(activity.peak_concurrent_sessions, small_site))
    )
    shuffles = re.findall(r"Exchange .*", plans)
    assert len([shuffle for shuffle in shuffles if "syslogtag" not in shuffle]) == 1


def test_sessions_are_paired_in_one_shuffle_and_one_sort(small_site, steps_of, plan_of):
    plans = "".join(map(plan_of, steps_of(activity.login_sessions, small_site)))
    assert plans.count("Exchange") == plans.count("Sort ") == 1


def test_distinct_scan_sorts_once_and_computes_measures_after_shuffle(spark, plan_of):
    measures = {"previous": {"before": col("id")}, "following": {"after": col("id")}}
    input_df = spark.range(100).selectExpr("id % 3 AS key", "id")
    plan = plan_of(ordered_scan(input_df, ["key"], ["id"], **measures, distinct=True))
    assert plan.count("Exchange") == plan.count("Sort ") == 1
    assert not re.search("before|after", plan.partition("Exchange")[2])


def test_heavily_duplicated_rows_are_deduplicated_before_scan(
    tmp_path, tiny_slices, steps_of
):
    # Synthetic data: the last of 201 logins appears 100 times, which would skew a single task.
    history = [make_login(min(n, 200), "session start") for n in range(300)]
    input_dir = write_input_tables(tmp_path, login_history=history)
    *_, scanned_df, sessions_df = steps_of(activity.login_sessions, input_dir)
    assert scanned_df.count() == sessions_df.count() == 201


def test_only_ambiguous_commands_are_reshuffled(tmp_path, steps_of, plan_of):
    # Synthetic data: command 3 belongs to the older of two logins, and no command follows login 9.
    def make_history_rows(message_type: str | None, tags: dict[int, str]) -> list[dict]:
        return [
            make_login(n, message_type, make_timestamp(n), syslogtag=tag)
            for n, tag in tags.items()
        ]

    input_dir = write_input_tables(
        tmp_path,
        login_history=make_history_rows(
            "session start", {1: "old", 2: "new", 9: "idle"}
        ),
        command_history=make_history_rows(
            None, {0: "early", 3: "old", 4: "new", 5: "new"}
        ),
    )
    steps = steps_of(activity.command_attribution, input_dir)
    assert "".join(map(plan_of, steps)).count("Exchange") == 2
    assert sorted(row.event_id for row in steps[-2].collect()) == [1, 2, 3]
