"""Sharding and URL rules on small tables."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from panelforge.llm.sharding import assign_shards
from panelforge.llm.url_filter import UrlRule, filter_urls, page_links


def test_shards_are_stable_and_slots_have_no_gaps(documents):
    texts = [None, "", *("é" * (i % 7) for i in range(998))]
    ids = [None, *range(999)]
    rows = assign_shards(documents(texts, ids), [1.0] * 4).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 4)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert 150 < sum(r["grown_shard"] == 4 for r in rows) < 250
    by_id = {r["doc_id"]: r for r in rows}
    assert (by_id[None]["size"], by_id[None]["text_crc32"]) == (1, 0)
    assert all(
        (by_id[i]["size"], by_id[i]["text_crc32"]) == (len(t.encode()) + 1, zlib.crc32(t.encode()))
        for i, t in zip(ids[1:], texts[1:], strict=True)
    )


def test_a_key_with_most_rows_gets_slots_without_gaps(documents):
    rows = assign_shards(documents(["same"] * 3000 + ["x"] * 500, [5] * 3000 + [*range(100, 600)]), [1.0] * 3).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert sum(map(len, slots.values())) == 3500
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert len({r["shard"] for r in rows if r["doc_id"] == 5}) == 1


def test_weights_set_the_shares(documents):
    rows = assign_shards(documents(["x"] * 4000), [3.0, 0.0, 1.0]).collect()
    share = Counter(r["shard"] for r in rows)
    assert set(share) == {0, 2}
    assert 2800 < share[0] < 3200


def test_rules_and_aliases(spark):
    rules = [UrlRule("block", "bad.com", "/"), UrlRule("allow", "bad.com", "/ok/"), UrlRule("block", "old.org", "/x")]
    pages = [
        (1, "http://BAD.com/a?q", None), (2, "https://www.bad.com/ok/1#t", ""), (3, None, None), (4, "no scheme", ""),
        (5, "http://copy.net/p", '<link href="http://bad.com/z" rel="canonical">'),
        (6, "http://www.copy.net/p/index.html?utm=1", "<p>"),
        (7, "http://both.net/", '<link rel=canonical href="http://bad.com/ok/2">'),
        (8, "http://notbad.com/a", '<meta http-equiv="refresh" content="0; url=/b">'),
        (9, "http://moved.net/1", ""), (9, "http://moved.net/1", ""), (10, "http://bad.com", ""),
        # Spellings of one URL pass on verdicts; another query or host is another page.
        (11, "HTTP://COPY.net:80/p#top", ""), (12, "http://copy.net/p?id=2", ""), (13, "http://m.copy.net/p", ""),
    ]
    redirects = [("http://moved.net/1", "http://old.org/xyz"), ("http://both.net/", "http://bad.com/z2")]
    got = filter_urls(
        spark.createDataFrame(pages, "page_id long, url string, html string"), rules,
        spark.createDataFrame(redirects, "source string, target string"),
    ).collect()
    assert len(got) == len(pages)
    verdicts = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got}
    assert verdicts == {
        1: ("bad.com", "/a", "bad.com/", "block"), 2: ("www.bad.com", "/ok/1", "bad.com/ok/", "allow"),
        3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("copy.net", "/p", None, "block"),
        6: ("www.copy.net", "/p/index.html", None, "allow"), 7: ("both.net", "/", None, "allow"),
        8: ("notbad.com", "/a", None, "allow"), 9: ("moved.net", "/1", None, "block"), 10: ("bad.com", "", None, "allow"),
        11: ("copy.net:80", "/p", None, "block"), 12: ("copy.net", "/p", None, "allow"), 13: ("m.copy.net", "/p", None, "allow"),
    }


def test_relative_links_start_from_the_page_s_folder(spark):
    link, base = '<link rel="canonical" href="{}">', '<base href="{}">'
    cases = [
        ("http://a.com/x/y.html?q=/z/", link.format("page.html"), "http://a.com/x/page.html"),
        ("http://a.com", link.format("page.html?u=http://b.com/"), "http://a.com/page.html?u=http://b.com/"),
        ("http://a.com/x/y/z", link.format("../../../w/./v?a/../b"), "http://a.com/w/v?a/../b"),
        ("http://a.com/x/y/z", link.format(".."), "http://a.com/x/"),
        ("http://a.com/x/y?b", link.format("?c=1"), "http://a.com/x/y?c=1"),
        ("http://a.com/x/y", '<meta http-equiv="refresh" content="0; url=next">', "http://a.com/x/next"),
        ("http://a.com/x/y", base.format("/docs/") + link.format("page"), "http://a.com/docs/page"),
        ("http://a.com/x/y", link.format("//b.com/p"), "http://b.com/p"),
        ("http://a.com/x/y", link.format("https://b.com/p"), "https://b.com/p"),
        ("http://a.com/x/y", link.format("mailto:me"), None), ("no scheme", link.format("page"), None), ("http://a.com/", None, None),
    ]
    for source, html, target in cases:
        found = page_links(spark.createDataFrame([(source, html)], "url string, html string")).collect()
        assert [tuple(r) for r in found] == ([(source, target)] if target else [])
    pages = spark.createDataFrame([(1, "http://a.com/x/y", link.format("bad/page"))], "page_id long, url string, html string")
    assert filter_urls(pages, [UrlRule("block", "a.com", "/x/bad/")]).first()["verdict"] == "block"
