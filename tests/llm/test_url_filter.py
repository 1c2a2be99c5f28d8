"""URL verdicts on pages made up for the tests."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from ledgerlens.llm.queries import CRAWL_LIST
from ledgerlens.llm.url_filter import judge_urls, listed_rule, mine_rules, url_parts

SCHEMA = "page_id long, url string, host int, verdict string, items string"
URLS = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM", "x://a.com?q=://b.net/es/", "a://b://c/d#e", "http://É.net/fr/é"]
URLS += ["https://example.com/en/1", "https://www.example.com/en/1", "https://m.www.example.com/en/", "https://notexample.com/en/"]
URLS += ["https://example.com/EN/", "https://a.example.net/es/?x", "https://net/fr/", "http://u@a.com:80/x\ny?z", "http://com"]


def plain_verdict(url):
    """Host, path and rule by the definition."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for verdict, rule in CRAWL_LIST:
        name, start = rule.split("/", 1)
        if (host == name or host.endswith(f".{name}")) and path.startswith(f"/{start}"):
            fits.append((len(rule), rule, verdict))
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_listed_urls_get_the_longest_rule(spark):
    pages = spark.createDataFrame([(i % 9, u, 1, "x", "y") for i, u in enumerate(URLS)], SCHEMA).coalesce(1)
    for row, url in zip(judge_urls(pages, CRAWL_LIST).collect(), URLS, strict=True):
        host, path, rule, verdict = plain_verdict(url)
        assert (row.host, row.path, row.rule) == (host, path, rule), url
        assert row.verdict == verdict if rule else row.verdict in ("allow", "block")


def test_other_urls_follow_what_listed_ones_have_in_common(spark):
    urls = [f"http://{h}.bad.org/shop/{i}" for i in range(20) for h in ("a", "b")]
    urls += [f"http://{h}.good.org/{p}/{i}" for i in range(20) for h in ("a", "b") for p in ("shop", "news")]
    urls += ["http://c.else.net/news/7", "http://bad.else.net/casino/7", "http://c.else.net/casino/1"]
    urls += [f"http://x{i}.spam.org/casino/{i}" for i in range(20)]
    rules = [("block", "bad.org/"), ("allow", "good.org/"), ("block", "spam.org/")]
    found = judge_urls(spark.createDataFrame(enumerate(urls), "page_id long, url string"), rules, support=0.05)
    verdicts = {r.page_id: r.verdict for r in found.where("rule is null").collect()}
    assert list(verdicts.values()) == ["allow", "block", "block"]


def test_every_part_of_a_url_counts(spark):
    """Made-up URLs that differ only far behind in the path, in the query or at the front of a long host."""
    for form in ("http://{h}/a/b/c/d/e/f/{w}/{i}", "http://{h}/a?x=1&y=2&z=3&k={w}#{i}", "http://{w}.f.e.d.{h}/a/{i}"):
        urls = [form.format(h=h, w=w, i=i) for i in range(20) for h, w in (("bad.org", "casino"), ("good.org", "news"))]
        urls += [form.format(h="else.org", w=w, i=7) for w in ("casino", "news")]
        pages = spark.createDataFrame(enumerate(urls), "page_id long, url string")
        found = judge_urls(pages, [("block", "bad.org/"), ("allow", "good.org/")], support=0.05, otherwise="unknown")
        assert [r.verdict for r in found.where("rule is null").orderBy("page_id").collect()] == ["block", "allow"], form


def test_mined_rules_equal_counting(spark):
    rows = [(["a", "b"], "block")] * 9 + [(["a"], "allow")] * 6 + [(["b", "c"], "block")] * 3 + [(["c"], None)] * 5
    rules = mine_rules(spark.createDataFrame(rows, "items array<string>, verdict string"), support=0.1, confidence=0.6)
    found = {(tuple(r["items"]), r.verdict): (round(r.confidence, 6), round(r.support, 6)) for r in rules.collect()}
    # Any rule with b or c blocks with certainty, b most often; a alone blocks 9 of 15 times.
    assert found == {(("b",), "block"): (1.0, 0.666667), (("c",), "block"): (1.0, 0.166667), (("a",), "block"): (0.6, 0.5)}


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], SCHEMA), CRAWL_LIST).count() == 0


def test_no_list(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    assert judge_urls(pages, []).first().verdict == "allow"
    host, path = url_parts(F.col("url"))
    assert pages.select(listed_rule(host, path, []).alias("r")).first().r is None
