"""The URL filter against a plain Python judge, with odd URLs and long lists."""

from __future__ import annotations

import pytest

from botwatch.llm import tables, url_filter
from botwatch.llm.url_filter import Rule

RULES = [Rule("allow", "org"), Rule("block", "a.org", "/x/"), Rule("allow", "www.a.org", "/x/y")]

# Made-up URLs; the first of each group is listed below.
SAME = [
    ["http://Shop.example/a/b?id=2&page=1#top", "https://shop.example:443/a/b/?page=1&id=2",
     "http://shop.example./a/b?utm_source=mail&page=1&id=2"],
    ["https://shop.example", "http://SHOP.example:80/", "http://shop.example/#x"],
    ["http://münchen.example/ß?q=%20", "https://münchen.example/ß/?q=%20&ref=z"],
]
OTHER = [None, "", "shop.example/a", "http://", "http://shop.example/A/b?id=2&page=1",
         "http://shop.example/a/b?id=2", "http://shop.example:8080/", "x://" + "long/" * 5000,
         "http://a.org/x/1", "http://www.a.org/x/y?z", "http://www.a.org/x/z", "http://b.a.org",
         "http://B.ORG/x/y", "http://xa.org/x/", "http://org/"]


def _judged(spark, urls, listed, rules=()):
    # Columns named like those the filter works with must not disturb it.
    pages = spark.createDataFrame([(i, u, 0) for i, u in enumerate(urls)],
                                  "block long, url string, host int")
    names = spark.createDataFrame([(u,) for u in listed], "address string")
    return {r["row"].block: r for r in url_filter.judge(pages, names, rules).collect()}


def test_spellings_of_listed_urls_are_blocked_and_others_are_not(spark):
    urls = [u for group in SAME for u in group] + OTHER + ["http://shop.example"] * 3
    got = _judged(spark, urls, [g[0] for g in SAME] + [None, "", "no url", SAME[0][0]])
    blocked = {u for group in SAME for u in group} | {"http://shop.example"}
    assert len(got) == len(urls)
    assert {i for i, r in got.items() if r.verdict == "block"} == {
        i for i, u in enumerate(urls) if u in blocked}
    assert got[urls.index(None)].host == "" and got[urls.index("http://")].path == ""


def test_the_longest_rule_that_fits_decides_before_the_list(spark):
    got = _judged(spark, OTHER, ["http://b.org/x/y", "http://b.a.org/"], RULES)
    by_url = {u: (got[i].rule, got[i].verdict) for i, u in enumerate(OTHER)}
    assert by_url["http://a.org/x/1"] == ("a.org/x/", "block")
    assert by_url["http://www.a.org/x/y?z"] == ("www.a.org/x/y", "allow")
    assert by_url["http://www.a.org/x/z"] == ("a.org/x/", "block")
    assert by_url["http://xa.org/x/"] == ("org/", "allow")
    assert by_url["http://B.ORG/x/y"] == ("org/", "allow")
    assert by_url["http://b.a.org"] == (None, "block")  # no path, so no rule fits
    assert by_url[None] == (None, "allow")


@pytest.mark.parametrize("crowded", [False, True])
def test_false_positives_of_the_filter_are_removed(spark, monkeypatch, crowded):
    if crowded:  # a filter far too small, and a list joined by shuffle
        monkeypatch.setattr(url_filter, "MAX_BLOCKS", 2)
        monkeypatch.setattr(tables.looked_up, "__defaults__", ("inner", 10))
    urls = [f"http://h{i % 7}.example/{i}" for i in range(3000)]
    got = _judged(spark, urls, urls[::3])
    assert {i for i, r in got.items() if r.verdict == "block"} == set(range(0, 3000, 3))


def test_empty_tables(spark):
    assert _judged(spark, [], ["http://a.example"]) == {}
    assert _judged(spark, ["http://a.example"], [])[0].verdict == "allow"
