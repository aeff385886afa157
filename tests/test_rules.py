"""Test rule loading and matching against a reference implementation. All rules are synthetic."""

import random
from collections import Counter

import pytest
import yaml

from auditloom.operators.rules import FILTER_FIELDS, RuleMatcher, build_rule_catalog
from auditloom.plans import streams, watchlists
from auditloom.sources.rule_files import RuleFileError, read_rules
from tests.builders import (
    append_parquet_file,
    make_timestamp,
    make_event,
    make_dataframe,
    make_logs_df,
    make_rule,
    read_table_rows,
    write_input_tables,
)
from tests.comparison import assert_same_rows, collect_rows, run_sql


def reference_rule_matches(
    rules: list[dict], text: str | None, whole_body: bool = False
) -> list[str]:
    def matches_term(term: str | None) -> bool:
        return None not in (term, text) and (
            term == text if whole_body else term and term in text
        )

    return [
        rule["rule_name"]
        for rule in sorted(
            rules, key=lambda rule: (rule["priority"], rule["rule_name"])
        )
        if "csl" in (rule.get("sensors") or [])
        and all(
            any(map(matches_term, rule[f]))
            for f in FILTER_FIELDS
            if rule.get(f) is not None
        )
    ]


def read_valid_revisions(data_dir: str) -> list[dict]:
    valid_revisions = []
    for file in read_table_rows(data_dir, "rule_files"):
        try:
            entries = enumerate(yaml.safe_load(file["yaml_text"]).items(), start=1)
        except yaml.YAMLError:
            continue
        rules = [
            fields | {"rule_name": name, "priority": n} for n, (name, fields) in entries
        ]
        valid_revisions.append(file | {"rules": rules})
    return sorted(valid_revisions, key=lambda file: file["revision"])


def decode_row_body(row: dict) -> str | None:
    return None if row["body"] is None else row["body"].decode(errors="replace")


def make_rule_file(revision: int, minutes: int, yaml_text: str) -> dict:
    return {
        "revision": revision,
        "deployed_at": make_timestamp(minutes),
        "yaml_text": yaml_text,
    }


@pytest.mark.parametrize("whole_body", [False, True])
@pytest.mark.parametrize(
    ("n_rules", "as_table"), [(0, False), (3, False), (40, False), (40, True)]
)
def test_matching_strategies_agree_with_reference(
    spark, request, n_rules, as_table, whole_body
):
    if as_table:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(n_rules)

    def random_text(max_length: int) -> str:
        return "".join(rng.choices("ab.\0é😀", k=rng.randrange(max_length + 1)))

    def random_filters() -> dict[str, list]:
        field_names = rng.sample(FILTER_FIELDS, rng.choice([0, 1, 1, 1, 2, 2, 3]))
        return {
            name: [None, *(random_text(2) for _ in range(rng.randrange(5)))]
            for name in field_names
        }

    rules = [
        make_rule(f"rule {n}", rng.randrange(5), **random_filters())
        for n in range(n_rules)
    ]
    bodies = [None, *(random_text(5) for _ in range(300))]
    matcher = RuleMatcher(
        build_rule_catalog(make_dataframe(spark, "watch_rules", rules)), whole_body
    )
    matched_df = matcher.matches(
        make_logs_df(spark, [make_event(0, body) for body in bodies])
    )
    assert matcher.row_wise != as_table
    expected = [
        (body, tuple(reference_rule_matches(rules, body, whole_body)))
        for body in bodies
    ]
    assert_same_rows(collect_rows(matched_df.select("body", "rules")), expected)


def test_rule_files_are_validated_independently(spark, tmp_path):
    mixed_yaml = """
        twice: {sensors: [net], ips: [early]}
        scalar: 7
        no list: {sensors: csl}
        odd: {sensors: [csl], patterns: [b, 1, null, [c], a, b], ips: [], domains: x, note: [y]}
        twice: {sensors: [csl]}
    """
    invalid_yamls = [
        "a: [",
        "- a",
        "",
        "a: {}\n---\nb: {}",
        "a: !!python/name:os.system",
    ]
    files = [
        make_rule_file(n, n, text)
        for n, text in enumerate([mixed_yaml, "{}", *invalid_yamls])
    ]
    report_df = watchlists.rule_file_load(
        spark, write_input_tables(tmp_path, rule_files=files)
    )
    loaded = [(0, "loaded", "twice", 1, ()), (0, "loaded", "odd", 4, ((), ("a", "b")))]
    rejected = [(n, "rejected", None, None, None) for n in range(2, 7)]
    assert_same_rows(collect_rows(report_df), loaded + rejected)


@pytest.mark.parametrize("content", [None, b"a: [", b"\xff"])
def test_unreadable_rule_file_raises(spark, tmp_path, content):
    path = tmp_path / "rules.yaml"
    if content is not None:
        path.write_bytes(content)
    with pytest.raises(RuleFileError, match="rules.yaml"):
        read_rules(spark, str(path))


def test_whole_body_alerts_use_latest_valid_revision(spark, data_dir):
    latest_revision = read_valid_revisions(data_dir)[-1]
    expected = [
        (row["event_id"], latest_revision["revision"], name)
        for row in read_table_rows(data_dir, "raw_logs")
        for name in reference_rule_matches(
            latest_revision["rules"], decode_row_body(row), whole_body=True
        )[:1]
        if "Monitoring" in (dict(row["headers"] or []) | {"event": name}).values()
    ]
    alerts = collect_rows(streams.alert_stream_whole_body(spark, data_dir))
    assert expected
    assert_same_rows([alert[:3] for alert in alerts], expected)
    assert all(
        line.startswith("Filtered:") and f"event={tag}" in line
        for *_, tag, line in alerts
    )


def test_backtest_counts_changed_tags(spark, data_dir):
    latest_rules = read_valid_revisions(data_dir)[-1]["rules"]
    old_tags = {
        row[0]: row[2] for row in collect_rows(run_sql("tag_first_match", data_dir))
    }
    tag_pairs = {
        row["event_id"]: (
            old_tags.get(row["event_id"]),
            [*reference_rule_matches(latest_rules, decode_row_body(row)), None][0],
        )
        for row in read_table_rows(data_dir, "raw_logs")
    }
    expected = [
        (
            *pair,
            count,
            min(event_id for event_id in tag_pairs if tag_pairs[event_id] == pair),
        )
        for pair, count in Counter(tag_pairs.values()).items()
        if pair[0] != pair[1]
    ]
    assert_same_rows(
        collect_rows(watchlists.rule_change_backtest(spark, data_dir)), expected
    )


def test_events_use_effective_revision_across_restart(spark, tmp_path):
    def make_rule_yaml(name: str) -> str:
        return f"{name}: {{sensors: [csl], patterns: [x]}}\nlater: {{sensors: [csl], ips: [x]}}"

    files = [
        make_rule_file(1, 10, make_rule_yaml("one/a")),
        make_rule_file(2, 20, "broken: ["),
        make_rule_file(3, 30, make_rule_yaml("outranked")),
        make_rule_file(11, 30, make_rule_yaml("eleven")),
        make_rule_file(4, 40, "{}"),
    ]
    events = [
        make_event(minute, "x", make_timestamp(minute))
        for minute in (9, 10, 25, 30, 30, 45)
    ]
    input_dir = write_input_tables(tmp_path, rule_files=files, raw_logs=events)
    output_dir = str(tmp_path / "out")
    streams.stream_rule_revisions(spark, input_dir, output_dir)
    append_parquet_file(
        tmp_path, "rule_files", [make_rule_file(12, 50, make_rule_yaml("twelve"))]
    )
    append_parquet_file(
        tmp_path,
        "raw_logs",
        [
            make_event(55, "x", make_timestamp(55)),
            make_event(11, "x", make_timestamp(11)),
        ],
    )
    assert sorted(
        collect_rows(streams.stream_rule_revisions(spark, input_dir, output_dir))
    ) == [
        *[(10, 1, "one/a"), (11, 1, "one/a"), (25, 1, "one/a")],
        *[(30, 11, "eleven"), (30, 11, "eleven"), (55, 12, "twelve")],
    ]


def test_rule_names_are_preserved_verbatim(spark, tmp_path):
    names = ["007", "1.10", "1.1", "1", "on", "~", "2024-13-45"]
    yaml_text = "".join(f"{name}: {{sensors: [csl]}}\n" for name in [*names, "'1.1'"])
    files = [{"revision": 1, "deployed_at": make_timestamp(), "yaml_text": yaml_text}]
    loaded_df = watchlists.rule_file_load(
        spark, write_input_tables(tmp_path, rule_files=files)
    )
    assert sorted(collect_rows(loaded_df.select("priority", "rule_name"))) == list(
        enumerate(names, 1)
    )


def test_alert_retains_original_rule_revision(spark, tmp_path):
    for revision, term in ((1, "ping"), (2, "pong")):
        yaml_text = f"Monitoring: {{sensors: [csl], patterns: [{term}]}}"
        file = {
            "revision": revision,
            "deployed_at": make_timestamp(),
            "yaml_text": yaml_text,
        }
        append_parquet_file(tmp_path, "rule_files", [file])
        append_parquet_file(tmp_path, "raw_logs", [make_event(10 * revision, term)])
        alerts_df = streams.alert_stream_whole_body(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert sorted(collect_rows(alerts_df.select("event_id", "revision"))) == [
        (10, 1),
        (20, 2),
    ]


def test_only_partial_token_matches_count_as_accidental(spark, tmp_path):
    bodies = [
        "query abc.onion",
        "sh</dev/tcp/192.0.2.17/80",
        "subquery x.onions",
        "to 192.0.2.1.",
    ]
    expected = [
        (".onion", 2, 1),
        ("/dev/tcp/", 1, 0),
        ("192.0.2.1", 2, 1),
        ("query ", 2, 1),
    ]
    expected.append(("unused", 0, 0))
    input_dir = write_input_tables(
        tmp_path,
        raw_logs=[make_event(*id_and_body) for id_and_body in enumerate(bodies)],
        watch_rules=[make_rule("all", patterns=[term for term, _, _ in expected])],
    )
    report_df = watchlists.rule_term_precision(spark, input_dir)
    assert sorted(collect_rows(report_df.drop("rule_name"))) == expected
