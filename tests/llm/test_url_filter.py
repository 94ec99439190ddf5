"""Tests for URL filtering rules and the digest index. All hosts are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col

from tabclass.llm.batches import apply_per_chunk
from tabclass.llm.digest_index import build_index
from tabclass.llm.url_filter import drop_blocked_pages, apply_url_rules
from tests.llm.corpus import assert_extra_columns_preserved, with_clashing_columns
from tests.support import assert_same_rows, get_physical_plan, values

RULE_SCHEMA = "host string, path string, verdict string"
PARAMETRIZE_LOOKUP_STRATEGY = pytest.mark.parametrize("max_bytes", [2**31, 0])


def reference_verdict(url, rules):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = url_match.groups() if url_match else ("", "")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return url, host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


@PARAMETRIZE_LOOKUP_STRATEGY
def test_longest_matching_rule_takes_precedence(table, max_bytes):
    rng = random.Random(1)

    def make_random_string(parts, max_parts, separator=""):
        return separator.join(rng.choices(parts, k=rng.randint(1, max_parts)))

    rules = [
        (
            make_random_string(["a", "b", "ab"], 3, "."),
            ("/" + make_random_string("xé/", 3))[: rng.randint(0, 4)],
            verdict,
        )
        for verdict in ["allow", "block"] * 40
    ]
    urls = [
        f"h://{make_random_string(['a', 'B', 'ab', 'É', ''], 5, '.')}/{make_random_string('xé/?#', 5)}"
        for _ in range(900)
    ]
    urls += [
        None,
        "",
        "a/x",
        "://",
        "h://a",
        "h://a?b://b/",
        "h://a:80/x",
        "h://a/x\ny",
    ]
    urls += ["h://" + "a." * 50_000 + "b/" + "x" * 200_000]
    result_df = apply_url_rules(
        table("url string", urls), table(RULE_SCHEMA, rules), max_index_bytes=max_bytes
    )
    assert_same_rows(result_df, [reference_verdict(url, rules) for url in urls])


def test_multi_file_index_resolves_digest_collisions(spark):
    keys_df = spark.range(600).select(col("id").cast("string").alias("key"), "id")
    index = build_index(
        keys_df.filter("id % 2 = 0"), entries_per_file=100, digest_bits=4
    )
    assert len(index.file_names) > 1

    def lookup_ids(keys):
        return (list(map(index.find(keys.to_pylist(), "id").get, keys.to_pylist())),)

    result_df = keys_df.select(
        "id", apply_per_chunk(lookup_ids, "id long", col("key").cast("binary")).id
    )
    assert_same_rows(result_df, [(i, None if i % 2 else i) for i in range(600)])


@PARAMETRIZE_LOOKUP_STRATEGY
def test_handles_edge_case_rules_column_name_collisions_and_empty_input(
    table, max_bytes
):
    edge_case_rules = [
        ("A.example", None, None),
        (None, "/", "block"),
        ("", "", "block"),
        ("b", "c", "block"),
    ]
    rules_df = table(RULE_SCHEMA, edge_case_rules)
    urls = ["h://a.example", "h://a.example", None, "h://bc"]
    pages_df = with_clashing_columns(
        table("url string", urls), "Host", "verdict", "rule"
    )
    result_df = apply_url_rules(pages_df, rules_df, max_index_bytes=max_bytes)
    assert_extra_columns_preserved(result_df)
    expected = [("a.example", "block"), (None, "allow")] * 2
    assert_same_rows(result_df.select("rule", "verdict"), expected)
    assert (
        apply_url_rules(
            table("url string", []), rules_df, max_index_bytes=max_bytes
        ).collect()
        == []
    )


def test_drop_blocked_pages_supports_allowlist_and_empty_rules(table):
    pages_df = table("url string, verdict int", [("h://a/", 1), ("h://b/", 2)])
    allowed_df = drop_blocked_pages(
        pages_df, table(RULE_SCHEMA, [("a", "/", "allow")]), default="block"
    )
    assert_same_rows(allowed_df, [("h://a/", 1)])
    assert "Exchange" not in get_physical_plan(allowed_df)
    assert values(drop_blocked_pages(pages_df, table(RULE_SCHEMA, [])), "verdict") == [
        1,
        2,
    ]
