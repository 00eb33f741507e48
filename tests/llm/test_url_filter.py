import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from larder.llm.url_filter import ALLOW, BLOCK, UrlRule, canonical_url, classify_urls
from tests.llm.corpus import sort_rows, collect_sorted_rows, table, without_broadcasts

RULES = [
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(ALLOW, "tie.test"),
    UrlRule(BLOCK, "tie.test"),
]


def make_pages_df(spark, rows):
    return table(spark, list(rows), page_id=pa.int64(), url=pa.string())


def test_canonicalizes_urls(spark):
    expected_by_url = {
        "HTTPS://user:pw@WWW.Example.org.:443//a/./B/?utm_source=x&b=2&a=1&#top": "example.org/a/B?a=1&b=2",
        "http://example.org:8080/?ref=feed": "example.org:8080",
        "http://m.example.org/.hidden#a?b": "m.example.org/.hidden",
        "http://%45xample.org/%7e%41%7a%39%2D%5f?%62=1&a=%2b+": "example.org/~Az9-_?a=%2B+&b=1",
        "http://example.org/a%2fb%3f%40%5b%60%7b%c3%a9/%2541/%/%g": "example.org/a%2Fb%3F%40%5B%60%7B%C3%A9/%2541/%/%g",
        "http://example.org/a/b/../c/./d/%2e%2E/../..e": "example.org/a/..e",
        "http://example.org/../../a/..": "example.org",
        f"http://example.org/a{'/b' * 5000}{'/..' * 5000}": "example.org/a",
        "example.org/a": None,
        None: None,
    }
    actual = collect_sorted_rows(
        make_pages_df(spark, enumerate(expected_by_url)),
        "url",
        canonical_url(col("url")),
    )
    assert actual == sort_rows(expected_by_url.items())


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(spark):
    long_path = "/" + "x" * 100_000
    cases = [
        (
            "http://A.Example.COM/en/1?q#f",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        (
            "http://www.example.com/en/1",
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", ALLOW),
        ("http://example.com/EN/listed", "example.com", "/EN/listed", "com/", ALLOW),
        ("http://example.com?x=http://y/en/", "example.com", "", None, ALLOW),
        ("http://tie.test/", "tie.test", "/", "tie.test/", BLOCK),
        (
            "https://www.example.org/listed/#top",
            "www.example.org",
            "/listed/",
            None,
            BLOCK,
        ),
        (
            "http://example.org/x/../%6Cisted",
            "example.org",
            "/x/../%6Cisted",
            None,
            BLOCK,
        ),
        (f"http://É.test{long_path}", "É.test", long_path, None, ALLOW),
        ("no scheme", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    blocklist = [
        "http://example.org/listed",
        "http://example.com/EN/listed",
        None,
        "no scheme",
    ] * 2
    rows = [(page_id, case[0]) for case in cases for page_id in (1, 1, None)]
    classified_df = classify_urls(
        make_pages_df(spark, rows), make_pages_df(spark, enumerate(blocklist)), RULES
    )
    expected = sort_rows(
        (page_id, *case[1:]) for case in cases for page_id in (1, 1, None)
    )
    assert (
        collect_sorted_rows(classified_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )


@pytest.mark.parametrize("max_blocks", [1, 1000])
def test_removes_false_positives_from_saturated_bloom_filter(spark, max_blocks):
    rows = [
        (page_id, f"http://example.org/{min(page_id, 2000)}") for page_id in range(3000)
    ]
    with without_broadcasts(spark):
        classified_df = classify_urls(
            make_pages_df(spark, rows),
            make_pages_df(spark, rows[:2001:4]),
            max_blocks=max_blocks,
        )
        blocked_ids = sorted(
            row.page_id for row in classified_df.collect() if row.verdict == BLOCK
        )
    assert blocked_ids == [*range(0, 2000, 4), *range(2000, 3000)]


def test_handles_empty_pages_or_blocklist(spark):
    single_page_df = make_pages_df(spark, [(1, "http://example.org/")])
    empty_df = make_pages_df(spark, [])
    assert collect_sorted_rows(classify_urls(single_page_df, empty_df), "verdict") == [
        (ALLOW,)
    ]
    assert classify_urls(empty_df, single_page_df).count() == 0
