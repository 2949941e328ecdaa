"""Rules, link graph and odd URLs on made-up pages."""

from __future__ import annotations

from hintlab.llm.url_filter import RULES, host_links, judge_urls


def judge(spark, rows, rules):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host int")
    return {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}


def test_rules_and_odd_urls(spark):
    urls = {
        1: ("http://A.Example.net/en/1?x#y", "a.example.net", "/en/1", "example.net/en/", "allow"),
        2: ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        3: ("x://notnet/", "notnet", "/", None, "allow"),
        4: ("http://b.org/fr/?q=://z", "b.org", "/fr/", "org/fr/", "allow"),
        5: ("http://b.org?q", "b.org", "", None, "allow"),
        6: (None, "", "", None, "allow"),
        7: ("no scheme", "", "", None, "allow"),
        8: ("http://c.example.com/de/a/b", "c.example.com", "/de/a/b", "example.com/de/", "block"),
        9: ("http://net", "net", "", None, "allow"),
        10: ("\nx://É.net/é", "É.net", "/é", "net/", "block"),
    }
    got = judge(spark, [(k, v[0], None, k) for k, v in urls.items()], RULES)
    assert got == {k: v[1:] for k, v in urls.items()}


def test_distrust_flows_back_and_trust_forward(spark):
    link = '<p><A class=x HREF="http://{}/a">x</A>'
    rows = [
        (1, "http://bad.test/x", None, 0),
        (2, "http://farm.test/", link.format("bad.test") * 9 + '<a href="/own">', 0),
        (3, "http://good.test/", link.format("fine.test"), 0),
        (4, "http://fine.test/", "<a href='//bad.test'>" + link.format("good.test") * 9, 0),
        (5, "http://alone.test/", "", 0),
    ]
    verdicts = {k: v[-1] for k, v in judge(spark, rows, {"bad.test/": "block", "good.test/": "allow"}).items()}
    assert verdicts == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow"}


def test_verdict_does_not_depend_on_how_many_others_link(spark):
    """Invented hosts: farms with 9 of 10 links to a blocked host, and one with 1 of 10."""
    bad, own = '<a href="http://bad.test/">', '<a href="/own">'
    for farms in (1, 2, 30):
        rows = [(0, "http://bad.test/", '<a href="http://shop.test/">', 0), (1, "http://shop.test/", bad + '<a href="http://fine.test/">' * 9, 0)]
        rows += [(k + 2, f"http://farm{k}.test/", bad * 9 + own, 0) for k in range(farms)]
        verdicts = {k: v[-1] for k, v in judge(spark, rows, {"bad.test/": "block"}).items()}
        assert verdicts == {0: "block", 1: "allow"} | {k + 2: "block" for k in range(farms)}


def test_trust_does_not_depend_on_how_many_allowed_hosts_link(spark):
    """An invented host that links only to a blocked one, but is linked from allowed ones."""
    found = set()
    for friends in (1, 30):
        rows = [(0, "http://bad.test/", "", 0), (1, "http://shop.test/", '<a href="http://bad.test/">', 0)]
        rows += [(k + 2, f"http://a{k}.good.test/", '<a href="http://shop.test/">', 0) for k in range(friends)]
        found.add(judge(spark, rows, {"bad.test/": "block", "good.test/": "allow"})[1][-1])
    assert len(found) == 1


def test_addresses_inside_links_are_no_hosts(spark):
    links = ["/out?u=http://bad.test/x", "?http://bad.test", "mailto:x@bad.test", "javascript:open('http://bad.test')", "a/b"]
    pages = spark.createDataFrame([("own.test", "".join(f'<a href="{x}">' for x in links))], "host string, html string")
    assert [tuple(r) for r in host_links(pages).collect()] == [("own.test", "own.test", 3)]


def test_empty_table_and_no_rules(spark):
    assert judge(spark, [], RULES) == {}
    assert judge(spark, [(1, "http://a/", "", 0), (1, "http://a/", "", 0)], {}) == {1: ("a", "/", None, "allow")}
