"""Rules on urls, and verdicts that follow links."""

from __future__ import annotations

from tabguard.llm import url_filter as urls

SCHEMA = "page_id long, url string, html string, host string"


def judged(spark, rows, rules=urls.URL_RULES):
    df = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_pages(df, rules).collect()}


def test_longest_rule_wins(spark):
    found = judged(
        spark,
        [
            (1, "http://A.Example.ORG/es/x?q=/en/1", None),
            (2, "https://example.org/en/12#top", ""),
            (3, "https://notexample.org/en/1", ""),
            (4, "http://x.com/de", ""),
            (10, "http://x.com/de/8", ""),
            (5, "http://x.com/de/9", ""),
            (6, "no scheme", ""),
            (7, None, None),
            (8, "http://org", ""),
            (9, "a://É.com/fr/?http://x.org/", ""),
        ],
    )
    assert found == {
        1: ("a.example.org", "/es/x", "example.org/es/", "block"),
        2: ("example.org", "/en/12", "example.org/en/1", "block"),
        3: ("notexample.org", "/en/1", "org/", "allow"),
        4: ("x.com", "/de", None, "block"),  # most pages of its host are blocked
        5: ("x.com", "/de/9", "com/de/", "block"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("org", "", None, "block"),  # the hosts below it are blocked
        10: ("x.com", "/de/8", "com/de/", "block"),
        9: ("É.com", "/fr/", "com/fr/", "allow"),
    }


def test_trust_follows_links_and_distrust_goes_against_them(spark):
    link = '<a href="{}">x</a>'.format
    found = judged(
        spark,
        [
            (1, "http://good.a/", link("http://friend.net/p")),
            (2, "http://bad.b/", link("http://victim.net/")),
            (3, "http://friend.net/", ""),
            (4, "http://victim.net/", ""),
            (5, "http://farm.net/", link("//BAD.b/1") * 3),
            (6, "http://both.net/", link("http://bad.b/")),
            (7, "http://good.a/2", link("http://both.net/") * 50),
        ],
        {"a/": "allow", "b/": "block"},
    )
    assert [found[i][3] for i in range(1, 8)] == ["allow", "block", "allow", "allow", "block", "allow", "allow"]


def test_hosts_with_few_ruled_pages_are_judged_by_them(spark):
    pages = [("bad.net", "/no/", 2), ("bad.net", "/yes/", 1), ("bad.net", "/", 9), ("good.net", "/no/", 1), ("good.net", "/yes/", 3), ("good.net", "/", 9)]
    rows = [f"http://{host}{path}" for host, path, n in pages for _ in range(n)] + ["http://farm.org/"]
    rows = [(i, url, '<a href="http://bad.net/">x</a>' if "farm" in url else "") for i, url in enumerate(rows)]
    found = judged(spark, rows, {"net/yes/": "allow", "net/no/": "block"})
    assert {(host, verdict) for host, _, rule, verdict in found.values() if not rule} == {("bad.net", "block"), ("good.net", "allow"), ("farm.org", "block")}


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    link = '<a href="http://h{}.net/">x</a>'.format
    found = judged(spark, [(0, "http://h0.net/no/", "")] + [(i, f"http://h{i}.net/", link(i - 1)) for i in range(1, 31)], {"net/no/": "block"})
    assert {verdict for _, _, _, verdict in found.values()} == {"block"}


def test_scores_are_final(spark):
    edges = [("a", "b", 1), ("b", "a", 1)]
    seeds = spark.createDataFrame([("a", "trust", 3)], "host string, kind string, pages long")
    found = {r.host: r.trust for r in urls.host_scores(seeds, spark.createDataFrame(edges, "src string, dst string, weight long")).collect()}
    # a = 3 * 0.15 + 0.85 b and b = 0.85 a
    assert abs(found["a"] - 0.45 / (1 - 0.85**2)) < 1e-5 and abs(found["b"] - 0.85 * found["a"]) < 1e-5


def test_empty_table(spark):
    assert judged(spark, []) == {}


def test_repeated_rows_are_each_judged(spark):
    df = spark.createDataFrame([(1, "http://x.org/", "h")] * 3 + [(None, "http://x.org/", "h")], "page_id long, url string, html string")
    assert urls.judge_pages(df).count() == 4
