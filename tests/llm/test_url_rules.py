import re

import pytest

from logweave.llm.url_rules import judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("b.org", "/x", "block"), ("b.org", "/x/y", "allow"), ("b.org", "/x/y", "block")]
URLS = [None, "", "no scheme.com/", "http://", "http://EXAMPLE.com/en/1", "http://a.www.Example.com/en/?q=/x", "https://notexample.com/en/",
        "http://example.com", "http://example.com?x/en/", "http://example.com/EN/", "ftp://x.net/es/1#top", "http://b.org/xyz",
        "http://b.org/x/y/z", "http://b.org/x/y/z", "http://c.b.org/x/", "x://a://b.org/x", "http://com/", "http://.com/", "http://a..com/",
        "http://" + "a." * 500 + "com/" + "en/" * 500, "http://É.com/é?"]


def expected(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = ("".join(c.lower() if c.isascii() else c for c in m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), len(h), v == "block", h + p) for h, p, v in RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[3], "block" if best and best[2] else "allow"


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_verdicts_equal_a_check_of_every_rule(spark, broadcast):
    rows = [(i % 15, u, "x", "y") for i, u in enumerate(URLS + URLS[:3])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, rule string")
    rules = spark.createDataFrame([*RULES, (None, "/", "block"), ("com", None, "block")], "host string, path string, verdict string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        got = sorted(map(tuple, judge_urls(pages, rules).collect()), key=str)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert got == sorted(((i, *expected(u)) for i, u, *_ in rows), key=str)


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert [tuple(r) for r in judge_urls(pages, rules.limit(0)).collect()] == [(1, "a.com", "/", None, "allow")]
