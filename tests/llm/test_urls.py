"""URL verdicts match brute-force rule evaluation, regardless of Bloom filter false positives."""

import re

import pytest
from pyspark.sql.functions import array, col, expr, size

from fencerow.frames import create_small_dataframe
from fencerow.llm import tables
from fencerow.llm.bloom import BlockedBloomFilter, lookup_max_entry
from fencerow.llm.queries import URL_RULES, url_verdicts
from fencerow.llm.urls import apply_blocklist, apply_rules, canonical_url
from tests.compare import assert_same_rows, get_query_plan
from tests.llm.corpus import supplied, with_clashing_columns

RULE_SCHEMA = "host string, path string, verdict string"

# Synthetic test data.
EDGE_CASE_URLS = [
    *[None, "", "example.net/en/", "://", "http:///de/", "http://net", "http://net/"],
    *[
        "HTTP://WWW.Example.NET/en/a",
        "http://example.net/EN/a",
        "http://example.net/en",
    ],
    *[
        "http://notexample.net/en/",
        "http://example.network/",
        "http://a.net:8080/",
        "x://.net/",
    ],
    *["http://a.net?x=/en/", "http://a.org#/fr/", "a?b://a.org/fr/?u=http://b.net/"],
    *["http://ÉXAMPLE.\u212a.com/de/", "http://a.example.com/de/\nx", "http://a.net./"],
    "http://" + "a." * 20_000 + "example.com/de/" + "b/" * 20_000,
]


def reference_url_verdict(url, rules=URL_RULES):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(None, None))
    return host, path, rule, verdict


def pages(spark, rows):
    return with_clashing_columns(
        create_small_dataframe(spark, rows, "page_id long, url string")
    )


def test_verdicts_match_reference_for_sample_pages(spark, supplied_tables):
    expected = []
    for page in supplied(supplied_tables, "pages").to_pylist():
        *fields, verdict = reference_url_verdict(page["url"])
        expected.append((page["page_id"], *fields, verdict or "allow"))
    assert_same_rows(
        url_verdicts(spark, supplied_tables).drop("listed").collect(), expected
    )


def test_verdicts_match_reference_for_edge_case_duplicate_and_null_id_pages(spark):
    rows = [
        *enumerate(EDGE_CASE_URLS),
        (7, EDGE_CASE_URLS[7]),
        (None, EDGE_CASE_URLS[7]),
    ]
    verdicts_df = apply_rules(
        pages(spark, rows), create_small_dataframe(spark, URL_RULES, RULE_SCHEMA)
    )
    assert_same_rows(
        verdicts_df.collect(), [(*row, *reference_url_verdict(row[1])) for row in rows]
    )


def test_tie_breaking_prefers_longer_host_then_block_verdict(spark):
    rules = [("a.org", "/", "allow"), ("org", "/x/", "block"), ("b.org", "", "allow")]
    rules += [("B.org", "", "block"), (None, "/", "block"), ("", "", "block")]
    rows = enumerate(["http://a.org/x/", "http://b.org", None])
    results = apply_rules(
        pages(spark, rows), create_small_dataframe(spark, rules, RULE_SCHEMA)
    ).collect()
    expected = [("a.org/", "allow"), ("b.org", "block"), (None, None)]
    assert [row[-2:] for row in sorted(results)] == expected


def test_blocklist_matches_on_canonical_url(spark):
    urls = [
        "http://a.net/page?b=2&a=1",
        "HTTPS://user@WWW.A.net.:443//page/?a=1&utm_source=feed&b=2#top",
        "http://a.net:443/page?a=2",
        "http://example.net/en/",
        None,
    ]
    verdicts_df = apply_rules(
        pages(spark, enumerate(urls)),
        create_small_dataframe(spark, URL_RULES, RULE_SCHEMA),
    )
    blocklist_df = pages(spark, [(0, urls[0]), (0, urls[0]), (3, urls[3]), (4, None)])
    results = sorted(apply_blocklist(verdicts_df, blocklist_df).collect())
    assert [row.verdict for row in results] == [
        "block",
        "block",
        "allow",
        "allow",
        "allow",
    ]
    assert [row.page_id for row in results if row.listed] == [1]
    assert (
        blocklist_df.select(canonical_url(col("url"))).first()[0]
        == "a.net/page?a=1&b=2"
    )


@pytest.mark.parametrize(
    ("rows", "rules"), [([], URL_RULES), ([(1, "http://a.net/")], [])]
)
def test_empty_tables_block_nothing(spark, rows, rules):
    verdicts_df = apply_rules(
        pages(spark, rows), create_small_dataframe(spark, rules, RULE_SCHEMA)
    )
    results = apply_blocklist(verdicts_df, pages(spark, [])).collect()
    assert [row.verdict for row in results] == ["allow"] * len(rows)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).selectExpr(
        "id < 20000 AS is_listed", "string(id) AS key"
    )
    bloom = BlockedBloomFilter(keys_df.where("is_listed"))
    probed_df = keys_df.withColumn("passed", size(bloom.possible(array("key"))))
    pass_rates = dict(probed_df.groupBy("is_listed").avg("passed").collect())
    assert pass_rates[True] == 1 and pass_rates[False] < 0.005


def test_join_removes_saturated_bloom_filter_false_positives(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", 0)
    lookup_df = spark.range(0, 3000, 3).selectExpr("string(id) AS key", "id AS entry")
    result_df = lookup_max_entry(
        spark.range(3000), expr("array(string(id))"), lookup_df, max_bytes=64
    )
    assert "ShuffledHashJoin" in get_query_plan(result_df)
    assert sorted(result_df.collect()) == [
        (n, None if n % 3 else n) for n in range(3000)
    ]
