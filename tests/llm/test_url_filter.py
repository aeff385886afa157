"""Test URL filtering against a brute-force reference that checks every rule for every URL."""

import random
import re

import pytest

from auditloom.llm.url_filter import apply_url_rules
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import make_documents_df, with_conflicting_columns

RULE_SCHEMA = "host string, path string, verdict string"


def reference_url_verdicts(urls, rules, default_verdict):
    for page_id, url in urls:
        parts = re.search("://([^/?#]*)([^?#]*)", url or "")
        host, path = (
            (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
        )
        matching_rules = [
            (
                len(domain + (prefix or "")),
                len(domain),
                verdict,
                domain.lower() + (prefix or ""),
            )
            for domain, prefix, verdict in rules
            if domain and verdict
            if f".{host}".endswith(f".{domain.lower()}")
            and path.startswith(prefix or "")
        ]
        *_, verdict, rule = max(matching_rules, default=(default_verdict, None))
        yield page_id, host, path, rule, verdict


def assert_matches_reference(spark, urls, rules, default_verdict="allow"):
    pages_df = with_conflicting_columns(
        make_documents_df(spark, urls).toDF("page_id", "url")
    )
    result_df = apply_url_rules(
        pages_df, spark.createDataFrame(rules, RULE_SCHEMA), default_verdict
    )
    assert result_df.columns == pages_df.columns
    actual = collect_rows(
        result_df.select("page_id", "host", "path", "rule", "verdict")
    )
    assert_same_rows(actual, list(reference_url_verdicts(urls, rules, default_verdict)))


def test_nested_rules_across_range_partitions(spark, configure, no_broadcasts):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(7)

    def generate_host(max_labels):
        return ".".join(
            rng.choices(["a", "ab", "B", "a-b", "é"], k=rng.randint(1, max_labels))
        )

    def generate_path(fragment_limit):
        return "/" + "".join(
            rng.choices(
                ["x", "/", ".", "🙂", "y" * 20], k=rng.randrange(fragment_limit)
            )
        )

    rules = [
        (generate_host(3), generate_path(4), rng.choice(["allow", "block"]))
        for _ in range(200)
    ]
    urls = [
        (page_id, f"http://{generate_host(4)}{generate_path(6)}?q=/x")
        for page_id in range(1_500)
    ]
    urls += [(page_id, f"https://a.a{generate_path(9)}") for page_id in range(700)]
    assert_matches_reference(spark, urls, rules, "block")


def test_handles_edge_case_urls_and_rules(spark):
    urls = [
        *(
            None,
            "",
            "example.org/a",
            "://",
            "http://example.org",
            "HTTP://WWW.Example.ORG/A#/b",
        ),
        *(
            "http://notexample.org/a",
            "http://example.org:80/a",
            "x?u=http://example.org/a\nb",
        ),
        *(
            "http://example.org/a",
            "http://example.org/a",
            "http://net?x/",
            "http://.org/",
        ),
        "http://" + "a." * 20_000 + "example.org/" + "a" * 100_000,
    ]
    rules = [
        *(
            ("org", "/", "allow"),
            ("example.org", "/a", "allow"),
            ("example.org", "/a", "block"),
        ),
        *(
            ("org", "/", "allow"),
            (None, "/", "block"),
            ("net", None, "block"),
            ("org", "/A", None),
        ),
    ]
    assert_matches_reference(
        spark, [(None if i % 5 else 1, url) for i, url in enumerate(urls)], rules
    )


@pytest.mark.parametrize(
    "urls, rules", [([], [("org", "/", "block")]), ([(1, "a://b/")], [])]
)
def test_empty_tables(spark, urls, rules):
    assert_matches_reference(spark, urls, rules)
