"""Test URL rule matching and the propagation of blocks to aliases. All URLs are synthetic."""

import re

import pyarrow.parquet as pq

from tests.llm.support import collect_sorted
from tidecast.llm import queries
from tidecast.llm.url_filter import RULES_SCHEMA, filter_urls

PAGES_SCHEMA = "page_id bigint, url string, html string"


def judged(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (domain + prefix, verdict)
        for domain, prefix, verdict in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def test_applies_longest_matching_rule_and_allows_malformed_urls(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://example.org",
        "http://borg/",
        "a://org/?x",
    ]
    urls += [
        "HTTP://É.EXAMPLE.org/en/12#/es/",
        "http://notexample.org/es/",
        "http://a.com/DE/",
    ]
    urls += ["http://a.com/de/?u=http://b.org/"] * 2 + [
        "http://a.com/fr/" + "x" * 200_000
    ]
    rows = [
        (page_id or None, url, None, "extra", 1) for page_id, url in enumerate(urls)
    ]
    pages_df = spark.createDataFrame(rows, f"{PAGES_SCHEMA}, host string, id int")
    rules_df = spark.createDataFrame(
        [*queries.URL_RULES * 2, ("org", None, "block")], RULES_SCHEMA
    )
    actual = [
        row[1:5] for row in collect_sorted(filter_urls(pages_df, rules_df), "page_id")
    ]
    assert actual == [judged(url) for url in [*urls[1:], None]]
    assert filter_urls(pages_df.limit(0), rules_df.limit(0)).isEmpty()


def test_blocks_propagate_to_aliases_unless_one_is_explicitly_allowed(spark):
    rules = [
        ("bad.test", "/", "block"),
        ("good.test", "/", "allow"),
        ("e.test", "/no/", "block"),
    ]
    rules += [("tie.test", "/", "block"), ("tie.test", "/", "allow")]
    make_blocked_link = '<link href="https://bad.test/{}" rel="canonical">'.format
    cases = [
        ("http://a.test/1", make_blocked_link(1), "block"),
        (
            "http://b.test/",
            "<META http-equiv=refresh content='0; URL=//a.test/1'>",
            "block",
        ),
        ("https://www.a.test:443/1/?utm_source=x#top", None, "block"),
        ("http://short.test/x", "", "block"),
        ("http://e.test/ok/page", '<link rel="canonical" href="../no/page">', "block"),
        ("http://a.test/1?page=2", "", "allow"),
        ("http://c.test/", f"<!-- {make_blocked_link(1)} -->", "allow"),
        ("http://good.test/", make_blocked_link(2), "allow"),
        ("http://d.test/", make_blocked_link(2), "allow"),
        ("http://bad.test/2", "", "block"),
        ("http://tie.test/", "", "allow"),
    ]
    redirects = [
        ("http://short.test/x", "http://hop.test/"),
        ("http://hop.test/", "http://b.test"),
    ]
    result = filter_urls(
        spark.createDataFrame(
            [(n, *case[:2]) for n, case in enumerate(cases)], PAGES_SCHEMA
        ),
        spark.createDataFrame(rules, RULES_SCHEMA),
        spark.createDataFrame(
            [*redirects, (None, "http://c.test/")], "source string, target string"
        ),
    )
    result = collect_sorted(result, "page_id")
    assert [row.verdict for row in result] == [verdict for *_, verdict in cases]
    assert [row.alias_rule for row in result] == [
        *["bad.test/"] * 4,
        "e.test/no/",
        *[None] * 6,
    ]


def test_query_matches_reference_verdicts(spark, medium_data):
    urls = (
        pq.read_table(f"{medium_data}/pages.parquet")
        .sort_by("page_id")["url"]
        .to_pylist()
    )
    result_rows = collect_sorted(queries.url_verdicts(spark, medium_data), "page_id")
    assert [row[1:5] for row in result_rows] == list(map(judged, urls))
