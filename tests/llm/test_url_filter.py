"""Tests for URL rule matching against a brute-force reference. All URLs are synthetic."""

from __future__ import annotations

import random

from pyspark.sql.functions import spark_partition_id

from cityflow.llm import queries
from cityflow.llm.url_filter import classify_urls
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    assert_matches_duckdb,
    collect_sorted_by_id,
    many_small_tasks,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

RULE_SCHEMA = "host string, path string, verdict string"


def pages(spark, urls):
    df = create_df(spark, "page_id bigint, url string", list(enumerate(urls)))
    return with_conflicting_columns(df, "Host", "rule", "verdict")


def test_parses_and_classifies_url_edge_cases(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("http://", "", "", None, "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        (
            "http://EXAMPLE.com/en/x?a#b",
            "example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        (
            "x://É.www.example.com/en/",
            "É.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("://net/es/\nhttp://a.com/", "net", "/es/\nhttp://a.com/", "net/es/", "block"),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
        (
            "http://a.net/fr/" + "x" * 10**6,
            "a.net",
            "/fr/" + "x" * 10**6,
            "net/fr/",
            "block",
        ),
    ]
    classified_df = classify_urls(
        pages(spark, [case[0] for case in cases]), spark.sql(queries.URL_RULES_SQL)
    )
    columns = "page_id", "url", "host", "path", "rule", "verdict"
    assert [row[1:] for row in collect_sorted_rows(classified_df, *columns)] == cases
    assert_preserves_conflicting_columns(classified_df)


def test_nested_rules_match_across_range_partitions_and_skewed_host_is_split(spark):
    rng = random.Random(0)

    def generate_address() -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab", "a-b", ""], k=rng.randint(1, 4))
        return ".".join(labels), "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [(*generate_address(), rng.choice(["allow", "block"])) for _ in range(300)]
    addresses = [generate_address() for _ in range(1_000)] + [("b.a", "/x")] * 1_000

    def classify_brute_force(host: str, path: str) -> tuple:
        host_rules = (
            rule for rule in rules if not rule[0] or f".{host}".endswith(f".{rule[0]}")
        )
        matches = [
            (len(h + p), len(h), h + p, verdict)
            for h, p, verdict in host_rules
            if path.startswith(p)
        ]
        return max(matches)[2:] if matches else (None, "review")

    with many_small_tasks(spark):
        pages_df = pages(spark, [f"https://{host}{path}" for host, path in addresses])
        classified_df = classify_urls(
            pages_df, create_df(spark, RULE_SCHEMA, rules), default="review"
        )
        actual = collect_sorted_rows(
            classified_df.select("page_id", "rule", "verdict", spark_partition_id())
        )
    assert [row[1:3] for row in actual] == [
        classify_brute_force(*address) for address in addresses
    ]
    assert len({row[3] for row in actual[1_000:]}) > 2


def test_handles_bare_hosts_null_rule_fields_duplicates_and_empty_inputs(spark):
    pages_df = pages(
        spark, ["http://user:pw@a.net.:8080/x", "http://b.org/ads/1", "http://b.org/"]
    )
    rules = [("A.net", None, "block"), (None, "/ads/", "block"), ("org", "/", None)]
    rules = create_df(spark, RULE_SCHEMA, rules)
    classified_df = classify_urls(
        pages_df.union(pages_df), rules.union(rules), bare_hosts=True
    )
    assert collect_sorted_by_id(classified_df, "rule", "page_id") == [
        "a.net",
        "a.net",
        "/ads/",
        "/ads/",
        None,
        None,
    ]
    assert (
        collect_sorted_by_id(
            classify_urls(pages_df, rules.limit(0)), "verdict", "page_id"
        )
        == ["allow"] * 3
    )
    assert classify_urls(pages_df.limit(0), rules).collect() == []


def test_url_verdicts_match_sql_on_sample_data(spark, data_root):
    data_dir = data_root / "sf0.1"
    result_df = queries.url_verdicts(spark, str(data_dir))
    assert_matches_duckdb(result_df, queries.URL_VERDICTS_SQL, data_dir, "pages")
