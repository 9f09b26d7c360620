"""Tests for URL classification using rules and path templates."""

from __future__ import annotations

import pytest

from skyledger.llm import queries
from skyledger.llm.url_filter import Rule, classify_urls
from skyledger.operators.frames import create_literal_df
from tests.llm.corpus import index_by_key, with_conflicting_columns

URL_PARSE_CASES = {
    "https://WWW.Example.COM/en/1?x=/y": (
        "www.example.com",
        "/en/1",
        "www.example.com/en/",
    ),
    "https://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
    ),
    "http://m.example.com/en/2#/top": ("m.example.com", "/en/2", "example.com/en/"),
    "http://example.com/EN/2": ("example.com", "/EN/2", "com/"),
    "http://notexample.com/en/2": ("notexample.com", "/en/2", "com/"),
    "http://example.com": ("example.com", "", None),
    "http://example.com?u=http://x.net/es/": ("example.com", "", None),
    "http://example.com:80/": ("example.com:80", "/", None),
    "ftp://net/fr/\nx": ("net", "/fr/\nx", "net/fr/"),
    "http://ÉX.org//a//": ("Éx.org", "//a//", None),
    "http://deep.org" + "/a" * 2000: ("deep.org", "/a" * 2000, None),
    "example.com/en/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "page_id long, url string, is_spam boolean")
    )


def test_longest_matching_rule_takes_precedence(spark):
    rows = [(page_id, url, None) for page_id, url in enumerate(URL_PARSE_CASES)]
    pages = make_pages_df(spark, [*rows, *[(None, None, None)] * 2])
    classified_rows = classify_urls(pages, queries.URL_RULES).collect()
    assert len(classified_rows) == len(rows) + 2
    actual = sorted(row for row in classified_rows if row.page_id is not None)
    assert [(row.host, row.path, row.rule) for row in actual] == list(
        URL_PARSE_CASES.values()
    )
    assert [row.page_id for row in actual if row.verdict != "allow"] == [2, 8]


def test_templates_propagate_labels_to_unlabelled_urls(spark, either_size):
    labelled_urls = [
        *((f"a.org/{kind}/{n}", True) for kind in ("tag", "cart") for n in range(2)),
        *((f"b.org/tag/{n}.html", n > 0) for n in range(30)),
        *((f"b.org/news/{n}.html", n == 0) for n in range(30)),
        *((f"c.org/user/{name}/ads", True) for name in "ghijklmnop"),
        *((f"c.org/user/{name}/posts", False) for name in "qrstuvwxyz"),
    ]
    expected = {
        "a.org/tag/77": ("/*/{n}", "block"),
        "a.org/cart/78": ("/*/{n}", "block"),
        "b.org/tag/99.html": ("/tag/{n}.html", "block"),
        "b.org/tag/555.html": ("/tag/{n}.html", "allow"),
        "b.org/news/99.html": ("/news/{n}.html", "allow"),
        "c.org/user/new/ads": ("/user/*/ads", "block"),
        "c.org/user/other/posts": ("/user/*/posts", "allow"),
        **{f"d.org/tag/{n}0123456789abcdef": ("/tag/{hex}", "allow") for n in range(3)},
    }
    urls = [*((url, None) for url in expected), *labelled_urls]
    pages = make_pages_df(
        spark, [(i, f"http://{url}", is_spam) for i, (url, is_spam) in enumerate(urls)]
    )
    rows_by_id = index_by_key(
        classify_urls(pages, [Rule("allow", "b.org", "/tag/555")], pages.is_spam),
        "page_id",
    )
    actual = [
        (rows_by_id[i].template, rows_by_id[i].verdict) for i in range(len(expected))
    ]
    assert actual == list(expected.values())
    assert rows_by_id[0].purity == pytest.approx((4 + 0.5) / (4 + 2))


def test_empty_input_and_invalid_verdict(spark):
    assert classify_urls(make_pages_df(spark, [])).count() == 0
    with pytest.raises(ValueError):
        Rule("deny", "com")


def test_classifies_every_sample_page(spark, data_dir):
    rows_by_id = index_by_key(queries.url_verdicts(spark, data_dir), "page_id")
    assert len(rows_by_id) == spark.read.parquet(f"{data_dir}/pages.parquet").count()
    assert {row.verdict for row in rows_by_id.values()} == {"allow", "block"}
