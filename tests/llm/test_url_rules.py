"""Verdicts on URLs against rules worked out by hand, and mined rules against planted ones."""

import random

import pytest

from dukaflow.llm import url_rules

#: URLs made up for the test: host, path, rule, verdict.
CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "no scheme/en/": ("", "", None, "allow"),
    "http://Shop.EXAMPLE.com/en/1?x": ("shop.example.com", "/en/1", "example.com/en/", "block"),
    "http://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
    "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://example.com?u=http://x.net/es/": ("example.com", "", None, "allow"),
    "ftp://a.net/fr/2#top": ("a.net", "/fr/2", "net/fr/", "block"),
    "http://a.net/fr": ("a.net", "/fr", None, "allow"),
    "http://bets.org/go/7": ("bets.org", "/go/7", None, "block"),
    "http://bets.org/ok/7": ("bets.org", "/ok/7", None, "allow"),
}


@pytest.fixture(scope="module")
def rules(spark):
    rows = [(f"http://bets.org/go/{n}", True) for n in range(30)] + [(f"http://bets.org/ok/{n}", False) for n in range(40)]
    rows += [(f"http://fine.org/go/{n}?ref=1", n == 0) for n in range(40)]
    return url_rules.mined_rules(spark.createDataFrame(rows, "url string, bad boolean"))


def test_mined_rules_are_minimal(rules):
    assert [r.tokens for r in rules.collect()] == [["host:bets", "path:go"]]


def test_verdicts(spark, rules):
    rows = [(n, u, "x", "y") for n, u in enumerate(CASES)] + [(0, None, "x", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, confidence string, rule string")
    got = url_rules.judged(pages, rules).collect()
    assert len(got) == len(rows)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == CASES


def test_random_labels_give_no_rule(spark):
    rng = random.Random(4)
    for share in (0.1, 0.5):
        rows = [(f"http://s{rng.randrange(40)}.org/{rng.choice('abcdef')}/{n}?{rng.choice('uvw')}=1", rng.random() < share) for n in range(1_000)]
        assert url_rules.mined_rules(spark.createDataFrame(rows, "url string, bad boolean")).count() == 0


def test_without_labels(spark):
    none = url_rules.mined_rules(spark.createDataFrame([], "url string, bad boolean"))
    pages = spark.createDataFrame([(1, "http://a.net/es/1")], "page_id long, url string")
    assert url_rules.judged(pages, none).first().verdict == "block"
    assert url_rules.judged(pages.limit(0), none).count() == 0
