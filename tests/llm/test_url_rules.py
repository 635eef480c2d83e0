"""Url verdicts against a loop over all rules."""

import random
import re

import pytest

from basketry.llm import url_rules
from basketry.llm.url_rules import RULES, judge_urls

RULE_COLUMNS = "verdict string, host string, path string"


def plain(url, rules):
    found = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def made_up_urls():
    rng = random.Random(9)
    hosts = ["example.com", "WWW.Example.com", "example-x.com", "a.b.example.net", "net", "com", "notexample.com", "x..com", "é.net", "example.com:80", ""]
    paths = ["", "/", "/en/", "/en", "/fr/x?y=://z", "/es/#a", "?q", "/en/a/b"]
    urls = [f"{rng.choice(['http', 'HTTPS', ''])}://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(300)]
    return urls + [None, "", "no scheme", "example.com/en/", "a://b://c/d", "http://example.com\n/en/"]


@pytest.mark.parametrize("at_once", [200_000, 2])
def test_matches_all_rules(spark, monkeypatch, at_once):
    monkeypatch.setattr(url_rules, "RULES_AT_ONCE", at_once)
    rules = [*RULES, ("block", "example.com", "/"), ("allow", "b.example.net", "/fr/"), ("block", "x", "/")]
    urls = made_up_urls()
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = judge_urls(pages, spark.createDataFrame(rules, RULE_COLUMNS)).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == [plain(u, rules) for u in urls]


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    rules = spark.createDataFrame([(None, "a.com", "/")], RULE_COLUMNS)
    assert [tuple(r) for r in judge_urls(pages, rules).collect()] == [(1, "a.com", "/", None, "allow")]
    assert judge_urls(pages.limit(0), rules).count() == 0
