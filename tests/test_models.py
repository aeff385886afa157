"""Tests that model scores generalize to unseen data. Rows built in this module are synthetic."""

import random
import re
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit

from auditloom.models.access import AccessModel
from auditloom.models.templates import mine_templates
from auditloom.operators import extraction
from auditloom.plans import detections, learning
from auditloom.plans.inputs import load_decoded_logs
from auditloom.sinks.versioned import VersionedTable
from auditloom.sources.tables import read_table
from tests.builders import (
    make_timestamp,
    make_event,
    make_dataframe,
    make_login,
    make_logs_df,
    read_table_rows,
    write_input_tables,
)
from tests.comparison import assert_same_rows, collect_rows, run_sql

SESSION_START = "session start"


def area_under_roc(positives: list[float], negatives: list[float]) -> float:
    return (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


def test_triage_ranks_holdout_events_without_label_leakage(spark, site, tmp_path):
    rows = collect_rows(learning.alert_triage_model(spark, site, str(tmp_path / "out")))
    events = read_table_rows(site, "raw_logs")
    assert sorted(row[0] for row in rows) == sorted({row["event_id"] for row in events})
    labels = {event_id: label for event_id, _, label, _ in rows if label is not None}
    assert labels == dict(collect_rows(run_sql("event_labels", site)))
    assert all(0 <= score <= 1 for *_, score in rows)

    test_scores = {
        event_id: score for event_id, subset, _, score in rows if subset == "test"
    }
    scores_by_label = (
        [test_scores[event_id] for event_id in test_scores if labels[event_id] == label]
        for label in (True, False)
    )
    auc = area_under_roc(*scores_by_label)
    assert auc >= 0.8
    saved_metrics = VersionedTable(spark, str(tmp_path / "out/quality")).read().first()
    assert saved_metrics.area_under_roc == pytest.approx(auc)

    flipped_verdicts = [
        (
            row | {"malicious": not labels[row["event_id"]]}
            if row["event_id"] in test_scores
            else row
        )
        for row in read_table_rows(site, "alert_verdicts")
    ]
    flipped_dir = write_input_tables(
        tmp_path, raw_logs=events, alert_verdicts=flipped_verdicts
    )
    rescored_df = learning.alert_triage_model(spark, flipped_dir).select(
        "event_id", "score"
    )
    assert_same_rows(collect_rows(rescored_df), [(row[0], row[3]) for row in rows])


def test_triage_learns_injected_signal_despite_noisy_labels(spark, awkward):
    cutoff = make_timestamp(2 * 24 * 60)
    scored_df = learning.alert_triage_model(spark, awkward, cutoff=cutoff)
    scores = dict(collect_rows(scored_df.select("event_id", "score")))
    scores_by_true_label = {True: [], False: []}
    for row in read_table_rows(awkward, "raw_logs"):
        if row["received_at"] >= cutoff:
            scores_by_true_label[b"Failed" in (row["body"] or b"")].append(
                scores[row["event_id"]]
            )
    assert (
        area_under_roc(scores_by_true_label[True], scores_by_true_label[False]) >= 0.95
    )


def test_triage_returns_neutral_scores_for_single_class_training_data(spark, tmp_path):
    verdict = {
        "verdict_id": 1,
        "event_id": 1,
        "decided_at": make_timestamp(),
        "malicious": True,
    }
    events = [make_event(1, "x"), make_event(2, None) | {"headers": None}]
    input_dir = write_input_tables(tmp_path, raw_logs=events, alert_verdicts=[verdict])
    scores = sorted(collect_rows(learning.alert_triage_model(spark, input_dir)))
    assert scores == [(1, "train", True, 0.5), (2, "unlabelled", None, 0.5)]


def compute_min_clustering_cost(points: np.ndarray) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(100):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(30):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[assignments == n].mean(axis=0) for n in np.unique(assignments)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_clusters_are_compact_and_match_saved_centroids(spark, data_dir, tmp_path):
    profiles = sorted(collect_rows(run_sql("account_profiles", data_dir)))
    features = np.array([[*np.log1p(row[1:6]), row[-1]] for row in profiles])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    rows = sorted(
        collect_rows(learning.account_clusters(spark, data_dir, str(tmp_path)))
    )
    accounts, clusters, distances = map(np.array, zip(*rows))
    assert list(accounts) == [row[0] for row in profiles] and set(clusters) == set(
        range(5)
    )

    centroids = np.array([points[clusters == n].mean(axis=0) for n in range(5)])
    saved_centroids_df = VersionedTable(spark, str(tmp_path / "cluster_means")).read()
    assert np.allclose(
        [centroid for _, centroid in sorted(collect_rows(saved_centroids_df))],
        centroids,
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(distances, centroid_distances[np.arange(len(points)), clusters])
    assert (distances <= centroid_distances.min(axis=1) + 1e-9).mean() >= 0.98
    assert (distances**2).sum() <= 1.2 * compute_min_clustering_cost(points)


def test_accounts_with_identical_profiles_share_a_cluster(spark, tmp_path):
    logins = [
        make_login(n, SESSION_START, local_user=name)
        for n, name in enumerate("abcdefgg")
    ]
    input_dir = write_input_tables(tmp_path, login_history=logins)
    rows = collect_rows(learning.account_clusters(spark, input_dir))
    assert_same_rows(rows, [(name, int(name == "g"), 0.0) for name in "abcdefg"])


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(
    spark, site, tmp_path
):
    cutoff = learning.FORECAST_CUTOFF
    history = read_table_rows(site, "login_history")
    rows = collect_rows(
        learning.login_volume_forecast(spark, site, str(tmp_path / "out"))
    )
    holdout_login_ids = {
        row["event_id"]
        for row in history
        if row["message_type"] == SESSION_START and row["send_timestamp"]
        if cutoff <= row["send_timestamp"] < cutoff + timedelta(days=7)
    }
    assert sum(actual for _, _, actual, _ in rows) == len(holdout_login_ids)
    assert len(rows) == 168 * len({row[0] for row in rows})

    week = timedelta(days=7)
    previous_week_rows = collect_rows(
        learning.login_volume_forecast(spark, site, cutoff=cutoff - week)
    )
    week_micros = week // timedelta(microseconds=1)
    baseline = {
        (site_name, hour + week_micros): actual
        for site_name, hour, actual, _ in previous_week_rows
    }
    errors = [
        (forecast - actual, baseline[site_name, hour] - actual)
        for site_name, hour, actual, forecast in rows
    ]
    model_rmse, baseline_rmse = np.sqrt(np.square(errors).mean(axis=0))
    assert model_rmse <= 0.9 * baseline_rmse
    saved_metrics = (
        VersionedTable(spark, str(tmp_path / "out/forecast_error")).read().first()
    )
    assert saved_metrics.ratio == pytest.approx(model_rmse / baseline_rmse)

    training_rows = [
        row
        for row in history
        if row["send_timestamp"] and row["send_timestamp"] < cutoff
    ]
    inventory = read_table_rows(site, "host_inventory")
    training_only_dir = write_input_tables(
        tmp_path, login_history=training_rows, host_inventory=inventory
    )
    expected = [(site_name, hour, 0, forecast) for site_name, hour, _, forecast in rows]
    assert_same_rows(
        collect_rows(learning.login_volume_forecast(spark, training_only_dir)), expected
    )


def test_forecast_reproduces_weekly_seasonality_despite_edge_case_rows(spark, tmp_path):
    timestamps = [
        make_timestamp((day * 24 + 9) * 60) for day in range(-28, 0) if day % 7 < 5
    ]
    regular_logins = [
        make_login(n, SESSION_START, timestamp, host=None)
        for n, timestamp in enumerate(timestamps)
    ]
    edge_case_logins = [
        make_login(-1, SESSION_START, None),
        make_login(-2, None, make_timestamp(-5)),
        make_login(-3, SESSION_START, make_timestamp(5), host="New"),
    ]
    inventory = [{"host_id": 1, "host": "new", "site": "opened after the cutoff"}]
    input_dir = write_input_tables(
        tmp_path,
        login_history=regular_logins * 2 + edge_case_logins,
        host_inventory=inventory,
    )
    forecast_df = learning.login_volume_forecast(
        spark, input_dir, cutoff=make_timestamp()
    ).orderBy("hour_start")
    expected = [float(hour % 24 == 9 and hour < 5 * 24) for hour in range(168)]
    assert [forecast for *_, forecast in collect_rows(forecast_df)] == pytest.approx(
        expected
    )


def test_host_scores_satisfy_pagerank_equations(spark, awkward):
    inventory = sorted(
        read_table_rows(awkward, "host_inventory"), key=lambda row: row["host_id"]
    )
    host_by_ip = {
        row["host_ip"]: row["host"].lower() for row in inventory if row["host_ip"]
    }
    edges = {
        row["event_id"]: (host_by_ip[row["remote_ip"]], row["host"].lower())
        for row in read_table_rows(awkward, "login_history")
        if row["message_type"] == SESSION_START
        and None not in (row["host"], row["send_timestamp"])
        if host_by_ip.get(row["remote_ip"]) not in (None, row["host"].lower())
    }.values()
    out_degree, in_degree = map(Counter, zip(*edges))
    rows = collect_rows(detections.host_login_rank(spark, awkward))
    scores = {host: score for host, score, *_ in rows}
    assert scores.keys() == out_degree.keys() | in_degree.keys()
    dangling_share = sum(scores[host] for host in scores if not out_degree[host]) / len(
        scores
    )
    for host, score, n_in, n_out in rows:
        incoming_rank = sum(
            scores[source] / out_degree[source]
            for source, target in edges
            if target == host
        )
        assert score == pytest.approx(
            0.15 / len(scores) + 0.85 * (incoming_rank + dangling_share), rel=1e-7
        )
        assert (n_in, n_out) == (in_degree[host], out_degree[host])


def test_access_scores_increase_from_known_to_peer_to_unfamiliar_hosts(spark, tmp_path):
    past_accesses = [
        (f"{team}{member}", f"{team}-host{host}")
        for team in ("red", "blue")
        for member in range(6)
        for host in range(4)
        if host != member
    ]
    history = [
        make_login(n, SESSION_START, local_user=user, host=host)
        for n, (user, host) in enumerate(past_accesses)
    ]
    new_accesses = [
        ("RED0", "red-host1"),
        ("red0", "red-host0"),
        ("red0", "blue-host0"),
        ("new", "x"),
    ]
    events = [
        make_event(n, f"Accepted x for {user}", host=host)
        for n, (user, host) in enumerate(new_accesses)
    ]
    input_dir = write_input_tables(tmp_path, login_history=history, raw_logs=events * 2)
    scored_df = learning.unusual_access_scores(spark, input_dir).orderBy("event_id")
    familiarity_labels, scores = zip(
        *collect_rows(scored_df.select("familiarity", "score"))
    )
    assert familiarity_labels == (
        "used before",
        "used by peers",
        "unfamiliar",
        "new account",
    )
    assert 0 < scores[0] < scores[1] < scores[2]


def test_access_scores_separate_holdout_logins_from_logins_with_shuffled_hosts(
    spark, site
):
    history_df = read_table(spark, site, "login_history")
    is_holdout = col("send_timestamp") >= lit(learning.FORECAST_CUTOFF)
    holdout_logins = (
        history_df.filter(is_holdout & (col("message_type") == SESSION_START))
        .toArrow()
        .to_pylist()
    )
    shuffled_hosts = random.Random(0).sample(
        [row["host"] for row in holdout_logins], len(holdout_logins)
    )
    shuffled_logins = [
        row | {"event_id": -1 - n, "host": shuffled_hosts[n]}
        for n, row in enumerate(holdout_logins)
    ]
    model = AccessModel.learn(history_df.filter(~is_holdout))
    scored_df = model.score(
        make_dataframe(spark, "login_history", holdout_logins + shuffled_logins)
    )
    scores = dict(collect_rows(scored_df.select("event_id", "score")))
    scores_by_label = (
        [scores[event_id] for event_id in scores if (event_id < 0) == is_shuffled]
        for is_shuffled in (True, False)
    )
    assert area_under_roc(*scores_by_label) >= 0.8


def test_template_mining_recovers_known_templates(spark):
    rng = random.Random(0)
    template_counts = {
        "job {} started for {}": 80,
        "disk {} is full, {} left": 40,
        "Logon: User Name:{} Realm:LAB": 40,
        "integrity check passed": 30,
        "integrity check failed": 5,
    }

    def generate_token() -> str:
        return rng.choice(
            ["".join(rng.choices("abcdefgh", k=4)), str(rng.randrange(99))]
        )

    bodies = [
        template.format(generate_token(), generate_token())
        for template, count in template_counts.items()
        for _ in range(count)
    ]
    events = [make_event(n, body) for n, body in enumerate([*bodies, None, " "])]
    actual = collect_rows(
        mine_templates(make_logs_df(spark, events * 2)).select("template", "n_events")
    )
    assert dict(actual) == {
        template.replace("{}", "<*>"): count
        for template, count in template_counts.items()
    }


def test_every_unparsed_message_matches_a_mined_pattern(spark, data_dir):
    templates = (
        learning.log_template_mining(spark, data_dir)
        .orderBy(desc("n_events"))
        .collect()
    )
    patterns = [
        (template.programname, re.compile(template.pattern, re.ASCII))
        for template in templates
    ]
    unparsed_df = extraction.filter_unparsed(load_decoded_logs(spark, data_dir)).filter(
        col("body").rlike(r"\S")
    )
    events = collect_rows(
        unparsed_df.select("event_id", "programname", "body").distinct()
    )
    assert sum(template.n_events for template in templates) == len(events)
    assert sum(template.n_events for template in templates[:60]) >= 0.9 * len(events)
    for _, program, body in events:
        assert any(
            pattern_program == program and pattern.match(body)
            for pattern_program, pattern in patterns
        ), body
