"""URL filter tests. All hosts and pages are synthetic."""

import pytest
from pyspark.sql.functions import col, lit

from titlemill.llm.plans import URL_RULES
from titlemill.llm.url_filter import Rule, classify_urls, rule_table
from titlemill.llm.urls import normalize_url, extract_aliases, resolve_url

from ..helpers import make_df, collect_tuples
from .corpus import assert_extra_columns_preserved, with_conflicting_columns


def run_url_filter(spark, pages, rules=URL_RULES, redirects=None):
    pages_df = with_conflicting_columns(
        make_df(spark, pages, "url string, html string")
    )
    redirects_df = redirects and make_df(spark, redirects, "url string, target string")
    result = classify_urls(pages_df, rule_table(spark, rules), redirects_df)
    result = result.collect()
    assert len(result) == len(pages)
    assert_extra_columns_preserved(result)
    return {row.url: row for row in result}


def make_canonical_html(target):
    return f'<head><link rel="canonical" href="{target}"></head>'


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 50_000 + "net"
    expected = {
        "http://a.NET/x?y#z": ("a.net", "/x", "net/", "block"),
        "https://www.Example.net/en/1": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "https://badexample.net/en/1": ("badexample.net", "/en/1", "net/", "block"),
        "https://example.com/de": ("example.com", "/de", None, "allow"),
        "https://É.org/fr/#a/b": ("É.org", "/fr/", "org/fr/", "allow"),
        "https://b.net?next=http://c.net/": ("b.net", "", None, "allow"),
        "https://internet/": ("internet", "/", None, "allow"),
        "https://tie.example/a": ("tie.example", "/a", "tie.example", "allow"),
        f"http://{long_host}/": (long_host, "/", "net/", "block"),
        "file:///etc": ("", "/etc", None, "allow"),
        "a.net/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    edge_case_rules = [
        Rule("block", "TIE.example", None),
        Rule("allow", "tie.example", ""),
        Rule("block", None, "/"),
    ]
    rows_by_url = run_url_filter(
        spark, [(url, None) for url in expected] * 2, [*URL_RULES, *edge_case_rules]
    )
    assert {
        url: (row.host, row.path, row.rule, row.verdict)
        for url, row in rows_by_url.items()
    } == expected


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    pages = [
        (
            "https://short.example/1",
            '<META content="0; URL=//hop.example/a" http-equiv=Refresh>',
        ),
        ("http://www.hop.example/a/?utm_source=x", make_canonical_html("../b")),
        ("https://example.net/en/kept", make_canonical_html("https://hop.example/b")),
        ("https://mirror.example/", make_canonical_html("https://example.net/en/kept")),
        ("https://clean.example/1", make_canonical_html("/2")),
        ("https://clean.example/2", make_canonical_html("/1")),
        (
            "https://quoted.example/",
            f"<!-- {make_canonical_html('http://never-crawled.net/')} -->",
        ),
        (None, make_canonical_html("https://clean.example/1")),
        (None, make_canonical_html("http://never-crawled.net/")),
    ]
    rows_by_url = run_url_filter(
        spark,
        pages,
        redirects=[
            ("https://hop.example/b", "http://never-crawled.net/"),
            (None, None),
        ],
    )
    blocked = {
        url: row.inherited_rule
        for url, row in rows_by_url.items()
        if row.verdict == "block"
    }
    assert blocked == dict.fromkeys([pages[0][0], pages[1][0], pages[3][0]], "net/")
    assert rows_by_url["https://example.net/en/kept"].rule == "example.net/en/"


def test_extracts_resolves_and_normalizes_links(spark):
    base_url = "https://site.example/a/b?q=1"
    expected = {
        "c": "https://site.example/a/c",
        "../../c/./d/?x=1#y": "https://site.example/c/d/?x=1#y",
        "/": "https://site.example/",
        "?p=2": "https://site.example/a/b?p=2",
        "#top": base_url,
        "//other.example": "https://other.example",
        "HTTP://other.example/": "HTTP://other.example/",
        "mailto:nobody@site.example": None,
    }
    links_df = make_df(spark, [(link,) for link in expected], "link string")
    resolved_df = links_df.select("link", resolve_url(lit(base_url), col("link")))
    assert dict(collect_tuples(resolved_df)) == expected

    html = "<script>'<link rel=canonical href=/no>'</script><link rel=icon href=i>"
    html += "<link href='/a?x=1&amp;y=2'\nrel='canonical'/>"
    url = lit("http://user@WWW.Site.example.:443/A/?b=2&utm_medium=x&a=1#top")
    assert collect_tuples(
        spark.range(1).select(extract_aliases(lit(html)), normalize_url(url))
    ) == [(["/a?x=1&y=2"], "site.example/A?a=1&b=2")]


def test_handles_empty_input_and_rejects_unknown_verdict(spark):
    assert run_url_filter(spark, [], []) == {}
    with pytest.raises(ValueError, match="verdict"):
        run_url_filter(spark, [], [Rule("maybe", "net", "/")])
