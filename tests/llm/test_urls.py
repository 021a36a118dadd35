"""The URL filter: rules against a plain rendering of them, and the classifier on held-out sites."""

from __future__ import annotations

from crewbook.llm import urls
from crewbook.llm.urls import ALLOW, BLOCK, Rule

RULES = [Rule(ALLOW, "org"), Rule(BLOCK, "example.org", "/es/"), Rule(BLOCK, "www.example.org"), Rule(BLOCK, "net", "/a")]
#: Made up for the test: sites of two kinds that differ by a word.
LABELLED = [(f"https://{word}-{i}.test/page/{i}", word == "casino") for word in ("casino", "garden") for i in range(20)]


def _expected(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_rules_decide_before_the_classifier(spark):
    found = [None, "", "no scheme", "http://", "http://A.ORG/x?y#z", "http://example.org/es/1", "http://www.example.org/es/1",
             "http://notexample.org?q=/es/", "http://xorg/", "ftp://b.net/ab", "http://b.net/b", "http://b.net#/a", "http://ÄB.org/É",
             "http://one.org/http://two.net/a", "http://long.net/" + "x" * 50_000, "http://b.net/a\n://c.org/"]
    rows = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(found + found)], "id long, url string, features string, host string")
    got = urls.judge(rows, urls.fit(spark.createDataFrame(LABELLED, "url string, blocked boolean")), RULES)
    assert got.columns == ["id", "url", "features", "host", "path", "rule", "verdict"]
    for r in got.collect():
        host, path, rule, verdict = _expected(r["url"])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule), r["url"]
        assert r["verdict"] == (verdict or r["verdict"]) and r["verdict"] in (ALLOW, BLOCK)


def test_unseen_sites_are_judged_by_their_words(spark):
    model = urls.fit(spark.createDataFrame(LABELLED + [(None, True), ("http://x.test", None)], "url string, blocked boolean"))
    sites = [("http://www.grand-casino.test/de/4", BLOCK), ("http://gardening.test/de/4", ALLOW), ("https://casinos.test", BLOCK)]
    got = urls.judge(spark.createDataFrame(sites, "url string, expected string"), model)
    assert [r["verdict"] for r in got.collect()] == [v for _, v in sites]


def test_nothing_to_learn_from_or_to_judge(spark):
    nothing = spark.createDataFrame([], "url string, blocked boolean")
    assert urls.fit(nothing) is None
    assert urls.judge(spark.createDataFrame([("http://casino.test/",)], "url string"), None).first()["verdict"] == ALLOW
    assert urls.judge(nothing, None, RULES).count() == 0
