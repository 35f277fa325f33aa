import os
import random

from changelake.llm.url_rules import PAGE_RULES, judge_urls, page_verdicts


def judged(url, rules, default="allow"):
    """One URL's host, path, rule and verdict by trying every rule."""
    start, mark, rest = (url or "").partition("://")
    end = min([rest.index(c) for c in "/?#" if c in rest] or [len(rest)]) if mark else 0
    host, rest = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end]), rest[end:] if mark else ""
    path = rest[: min([rest.index(c) for c in "?#" if c in rest] or [len(rest)])]
    fits = [r for r in rules if r[0] and r[1] is not None and ("." + host).endswith("." + r[0].lower()) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2] == "block"), default=None)
    return (host, path, best[0].lower() + best[1] if best else None, best[2] if best else default)


def test_every_url_gets_its_longest_rule(spark):
    rng = random.Random(5)
    hosts = ["a.net", "B.a.net", "a.net.", ".a.net", "a..net", "net", "ba.net", "x.y.z.a.net", "é.net", "", "u@a.net", "a.net:80"]
    paths = ["", "/", "/en", "/en/", "/english/x", "/en/x/y", "?q=/en/", "#/en/", "/a?b#c", "//", "/a://b.net/en/"]
    urls = [s + h + p for s in ("http://", "://", "", "\n://") for h in hosts for p in paths] + [None, "", "http:/a.net/"]
    rules = [(h.lower(), p, rng.choice(["allow", "block"])) for h in ("a.net", "net", "b.a.net", "z.a.net", "é.net", "a") for p in ("/", "", "/en", "/en/x", "/english") if rng.random() < 0.7]
    rules += [("NET", "/en/", "allow"), ("net", "/en/", "block"), ("", "/", "block"), (None, "/", "block"), ("net", None, "block")]
    table = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls + urls[:3])], "page_id long, url string, rule string")
    found = judge_urls(table, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == len(urls) + 3
    assert {(r.page_id, r.host, r.path, r.rule, r.verdict) for r in found} == {(i, *judged(u, rules)) for i, u in enumerate(urls + urls[:3])}


def test_no_rules_and_no_urls(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    table = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert [tuple(r) for r in judge_urls(table, rules, "block").collect()] == [(1, "http://a.net/", "a.net", "/", None, "block")]
    assert judge_urls(table.limit(0), spark.createDataFrame(PAGE_RULES, rules.schema)).count() == 0


def test_page_verdicts(spark, data_root):
    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_root, name)
        pages = spark.read.parquet(folder + "/pages.parquet").select("page_id", "url").collect()
        found = page_verdicts(spark, folder)
        assert found.columns == ["page_id", "host", "path", "rule", "verdict"]
        assert sorted(map(str, map(tuple, found.collect()))) == sorted(str((p.page_id, *judged(p.url, PAGE_RULES))) for p in pages)
