"""Test that sketches and samples stay within their error bounds. Rows built here are synthetic."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from auditloom.analytics import activity, feed_health, hunting
from auditloom.functions.times import elapsed_micros, utc_day
from auditloom.plans import activity as activity_jobs
from auditloom.plans import feed, watchlists
from auditloom.plans.inputs import load_decoded_logs
from tests.builders import (
    make_timestamp,
    make_event,
    make_logs_df,
    read_table_rows,
    write_input_tables,
)
from tests.comparison import assert_same_rows, collect_rows, run_sql


def test_distinct_source_estimates_at_every_rollup_level(spark, data_dir):
    sources = defaultdict(set)
    for row in read_table_rows(data_dir, "login_history"):
        host = row["host"]
        source = row["remote_ip"]
        timestamp = row["send_timestamp"]
        if None not in (host, source, timestamp):
            for group_key in [(host, timestamp.date()), (host, None), (None, None)]:
                sources[group_key].add(source)
    rows = collect_rows(activity_jobs.approx_distinct_sources(spark, data_dir))
    assert_same_rows([row[:2] for row in rows], list(sources))
    for host, day, estimate in rows:
        assert estimate == pytest.approx(len(sources[host, day]), rel=0.05, abs=1)


def test_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    logins_df = spark.range(300_000).selectExpr(
        "'gate' AS host",
        "string(id) AS remote_ip",
        "timestamp_seconds(0) AS send_timestamp",
    )
    sketches_df = activity.build_source_sketches(logins_df)
    assert len(sketches_df.first().sketch) < 17_000
    for *_, estimate in collect_rows(activity.estimate_distinct_sources(sketches_df)):
        assert estimate == pytest.approx(300_000, rel=0.03)


def test_quantiles_are_observed_delays_within_rank_error(spark, data_dir):
    delays = defaultdict(list)
    timestamped_df = load_decoded_logs(spark, data_dir).dropna(subset="send_timestamp")
    columns = (
        utc_day("received_at"),
        "programname",
        elapsed_micros("send_timestamp", "received_at"),
    )
    for day, program, delay in collect_rows(timestamped_df.select(*columns)):
        delays[day, program].append(delay)
    rows = collect_rows(feed.approx_delay_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(values)) for key, values in delays.items()],
    )
    for day, program, size, *quantiles in rows:
        sorted_delays = sorted(delays[day, program])
        tolerance = 0.002 * size + 1
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect_left(sorted_delays, value) + 1
            max_rank = bisect_right(sorted_delays, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * size <= max_rank + tolerance
            )


def test_very_large_delay_keeps_microsecond_precision(spark):
    delayed_event = make_event(
        0, "", make_timestamp(micros=1), timestamp="1024-06-03T00:00:00Z"
    )
    assert (
        feed_health.compute_delay_quantiles(make_logs_df(spark, [delayed_event]))
        .first()
        .p50_us
        % 1000
        == 1
    )


@pytest.mark.parametrize(("share", "error"), [(0.002, 0.0001), (0.02, 0.01)])
def test_frequent_addresses(spark, data_dir, configure, share, error):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 200)
    bodies = (row["body"] or b"" for row in read_table_rows(data_dir, "raw_logs"))
    tokens = (
        token.decode().rstrip(".")
        for body in bodies
        for token in re.findall(rb"[0-9.]+", body)
    )
    counts = Counter(
        token for token in tokens if re.fullmatch(r"(\d{1,3}\.){3}\d{1,3}", token)
    )
    total = counts.total()
    estimates = dict(
        collect_rows(
            hunting.find_frequent_addresses(
                load_decoded_logs(spark, data_dir), share, error
            )
        )
    )
    assert (
        estimates.keys()
        >= {address for address, n in counts.items() if n >= share * total}
        != set()
    )
    for address, estimate in estimates.items():
        assert (
            (share - error) * total
            <= estimate
            <= counts[address]
            <= estimate + error * total
        )


def test_stratified_sample_is_full_size_unbiased_and_deterministic(
    spark, data_dir, tmp_path
):
    processed_ids = set(run_sql("process_logs", data_dir)["event_id"].to_pylist())
    unparsed_by_program = defaultdict(dict)
    for event_id, *_, program, body in sorted(
        set(collect_rows(run_sql("decode_logs", data_dir)))
    ):
        if event_id not in processed_ids:
            unparsed_by_program[program][event_id] = body
    sample = collect_rows(watchlists.unparsed_sample(spark, data_dir))
    assert Counter(row[1] for row in set(sample)) == {
        p: min(20, len(g)) for p, g in unparsed_by_program.items()
    }
    relative_ranks = []
    for event_id, program, body, size in sample:
        assert (body, size) == (
            unparsed_by_program[program][event_id],
            len(unparsed_by_program[program]),
        )
        relative_ranks.append(
            (list(unparsed_by_program[program]).index(event_id) + 0.5) / size
        )
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) <= 1 / math.sqrt(
        len(relative_ranks)
    )

    reversed_tables = {
        name: read_table_rows(data_dir, name)[::-1]
        for name in ("raw_logs", "watch_rules")
    }
    resampled_df = watchlists.unparsed_sample(
        spark, write_input_tables(tmp_path, **reversed_tables)
    )
    assert_same_rows(collect_rows(resampled_df), sample)
