"""Tests for URL rules, canonicalization and the blocklist. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col, lit

from metrotrek.llm import urls
from metrotrek.llm.queries import URL_RULES
from metrotrek.llm.urls import Rule, canonicalize_url, classify_urls
from tests.support import assert_rows_equal, get_final_plan


@pytest.fixture
def pages(spark, with_clashes):
    return lambda page_urls: with_clashes(
        spark.createDataFrame(list(enumerate(page_urls)), "page_id bigint, url string")
    )


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(pages):
    cases = [
        (
            "https://WWW.Example.com/en/1?x#y",
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/listed", "example.com", "/EN/listed", "com/", "allow"),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("ftp://net/fr/a://b/", "net", "/fr/a://b/", "net/fr/", "block"),
        ("http://ÄB.net/de/listed\n", "Äb.net", "/de/listed\n", None, "block"),
        ("example.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    blocklist = pages(
        [None, "", *[url for url, *_ in cases if "listed" in (url or "")] * 2]
    )
    verdicts = classify_urls(pages([url for url, *_ in cases]), blocklist, URL_RULES)
    assert_rows_equal(
        verdicts.select(verdicts.columns[:5]),
        [(page_id, *case[1:]) for page_id, case in enumerate(cases)],
    )


def test_url_variants_share_canonical_url(pages):
    expected_by_url = {
        "https://user@WWW.a.org.:443//x//y/?utm_source=feed&b=2&a=1#top": "a.org/x/y?a=1&b=2",
        "http://a.org/x/y?a=1&&b=2&ref=z": "a.org/x/y?a=1&b=2",
        "http://a.org/?": "a.org",
        "http://a.org:8080/X?refresh=1": "a.org:8080/X?refresh=1",
    }
    assert_rows_equal(
        pages(expected_by_url).select("url", canonicalize_url(col("url"))),
        expected_by_url.items(),
    )


@pytest.mark.parametrize("max_filter_bytes", [64, 1 << 20])
def test_verdicts_are_exact_even_with_saturated_bloom_filter(
    spark, many_tasks, max_filter_bytes
):
    crawl = spark.range(9000).selectExpr(
        "id AS page_id", "concat('http://a.org/', if(id % 3 = 0, 0, id)) AS url"
    )
    verdicts = classify_urls(
        crawl, crawl.filter("page_id % 10 = 0"), max_filter_bytes=max_filter_bytes
    )
    assert_rows_equal(
        verdicts.select("page_id", "listed"),
        [(n, n % 3 == 0 or n % 10 == 0) for n in range(9000)],
    )
    assert "ShuffledHashJoin" in get_final_plan(verdicts)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    crawl = spark.range(22_000).selectExpr(
        "id", "concat('a.org/', id) AS canonical_url"
    )
    candidates = urls._probe_bloom_filter(
        crawl, crawl.filter("id < 2000"), blocks=2000 * 12 // 512
    ).filter("possible")
    assert (
        candidates.filter("id < 2000").count() == 2000
        and 0 < candidates.filter("id >= 2000").count() < 200
    )


def test_handles_duplicate_rows_null_ids_long_urls_and_empty_input(pages):
    long_url = "http://a.org/" + "x" * 200_000
    crawl = pages([long_url, long_url, long_url + "y"]).withColumn(
        "page_id", lit(None).cast("bigint")
    )
    assert_rows_equal(
        classify_urls(crawl, pages([long_url])).select("verdict"),
        [("block",), ("block",), ("allow",)],
    )
    assert_rows_equal(
        classify_urls(crawl, pages([])).select("verdict"), [("allow",)] * 3
    )
    assert classify_urls(pages([]), pages([long_url]), URL_RULES).collect() == []


def test_block_rule_wins_ties_and_unknown_verdicts_are_rejected(pages):
    rules = [Rule("allow", "a.org", "/x"), Rule("block", "org", "/xyz")]
    assert (
        classify_urls(pages(["http://a.org/xyz"]), pages([]), rules).first().rule
        == "org/xyz"
    )
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(pages([]), pages([]), [Rule("deny", "org")])
