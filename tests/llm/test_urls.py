from __future__ import annotations

import random

from vitrine.llm import urls as U
from vitrine.llm.components import connected_components

RULES = [
    U.UrlRule("allow", "org", "/"), U.UrlRule("block", "bad.org", "/x"), U.UrlRule("allow", "bad.org", "/x/good"),
    U.UrlRule("block", "com", "/de/"),
]


def test_components_equal_union_find(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(k, k + 1) for k in range(1000, 1040)]
    edges += [(None, 3), (3, None), (5, 5), edges[0], (700, 7), (7, 700)]
    group = {}
    for a, b in edges:
        if a is not None and b is not None and a != b:
            low, high = sorted((group.setdefault(a, a), group.setdefault(b, b)))
            group = {n: low if g == high else g for n, g in group.items()}
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert len(found) == len(group) and {r.node: r.component for r in found} == group
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_rules_and_aliases(spark):
    canonical, refresh = "<LINK href='{}' rel=canonical>", '<meta http-equiv="refresh" content="0; url={}">'
    cases = [
        ("https://A.bad.ORG/x/1", None, "a.bad.org", "/x/1", "bad.org/x", "block"),
        ("http://bad.org/x/good?q#f", "", "bad.org", "/x/good", "bad.org/x/good", "allow"),
        ("http://notbad.org/x", "", "notbad.org", "/x", "org/", "allow"),
        ("http://bad.org", "", "bad.org", "", None, "allow"),
        ("http://shop.com/de/1", "", "shop.com", "/de/1", "com/de/", "block"),
        ("http://a.net/1", canonical.format("http://shop.com/de/1"), "a.net", "/1", None, "block"),
        ("https://www.a.net/1/?utm_source=mail", "", "www.a.net", "/1/", None, "block"),
        ("http://b.net/", refresh.format("//a.net/1"), "b.net", "/", None, "block"),
        ("http://c.net/", canonical.format("/2"), "c.net", "/", None, "allow"),
        ("http://c.net/2", canonical.format("http://shop.com/de/2"), "c.net", "/2", None, "allow"),
        ("http://shop.com/de/2", refresh.format("http://good.org/"), "shop.com", "/de/2", "com/de/", "block"),
        ("http://good.org/", "", "good.org", "/", "org/", "allow"),
        ("http://shop.com/de/list/?id=3&v=1", "", "shop.com", "/de/list/", "com/de/", "block"),
        ("http://d.net/a/b?x#y", canonical.format("http://shop.com/de/list?id=3&amp;v=1"), "d.net", "/a/b", None, "block"),
        ("http://d.net/a/c", canonical.format("b?x"), "d.net", "/a/c", None, "block"),
        ("http://d.net/a/b", canonical.format("?x"), "d.net", "/a/b", None, "block"),
        ("http://d.net/e/f/", refresh.format("../.././a/g/../b"), "d.net", "/e/f/", None, "block"),
        ("http://d.net", canonical.format("e/f"), "d.net", "", None, "block"),
        ("http://d.net/mail", canonical.format("mailto:a"), "d.net", "/mail", None, "allow"),
        (None, None, "", "", None, "allow"),
        ("no scheme", "", "", "", None, "allow"),
        ("", canonical.format("http://shop.com/de/1"), "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([c[:2] + ("taken",) for c in cases], "url string, html string, rule string")
    got = {tuple(r) for r in U.judge_urls(pages, RULES).select("url", "html", "host", "path", "rule", "verdict").collect()}
    assert got == set(cases)
    assert U.judge_urls(pages.union(pages), RULES).count() == 2 * len(cases)
    assert U.judge_urls(pages.limit(0), RULES).count() == 0
