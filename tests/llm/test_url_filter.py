"""URL rules and link propagation on made-up pages, against plain Python."""

import itertools

import pytest

from factorlake.llm import url_filter

RULES = url_filter.RULES


def split(url):
    """Host and path, written apart from the patterns of the filter."""
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "?#" if c in rest], default=len(rest))
    slash = rest[:end].find("/")
    host, path = (rest[:end], "") if slash < 0 else (rest[:slash], rest[slash:end])
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host), path


def rule_of(host, path):
    fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    return max(fits, key=lambda r: len(r[0] + r[1]), default=None)


URLS = [s + h + p for s, h, p in itertools.product(
    ["http://", "HTTPS://", "", "x"], ["net", "a.NET", "b.example.net", "example.com", "notexample.com", "c.example.com", "org", "É.org", ""],
    ["", "/", "/en/x", "/de/?q=/fr/", "?u=http://z.net/", "#/de/", "/fr/a://b"])]


def test_rules_match_plain_python(spark):
    rows = [(i, url, None, "h", "r") for i, url in enumerate([*URLS, None, "", "a\nb://C.org/fr/\n?"] * 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string, found string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert len(found) == len(rows)
    for i, url, *_ in rows:
        host, path = split(url)
        rule = rule_of(host, path)
        assert (found[i].host, found[i].path) == (host, path), url
        assert found[i].rule == (rule and rule[0] + rule[1]), url
        if rule:
            assert found[i].verdict == rule[2]
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def ranks(seeds, edges, marked, forward):
    """Personalised PageRank share per host by plain loops."""
    arcs = {(a, b): n for (a, b), n in edges.items()} if forward else {(b, a): n for (a, b), n in edges.items()}
    out = {a: sum(n for (x, _), n in arcs.items() if x == a) for a, _ in arcs}
    own = {h: (0.15 * s[marked], 0.15 * s["pages"]) for h, s in seeds.items()}
    state = own
    for _ in range(url_filter.STEPS + 1):
        got = {}
        for (a, b), n in arcs.items():
            for k in (0, 1):
                got.setdefault(b, [0.0, 0.0])[k] += 0.85 * n / out[a] * state.get(a, (0, 0))[k]
        state = {h: [sum(x) for x in zip(got.get(h, (0, 0)), own.get(h, (0, 0)))] for h in {*got, *own}}
    return {h: m / t if t else 0.0 for h, (m, t) in got.items()}


def test_distrust_runs_against_links_and_trust_along_them(spark):
    link = '<a class=x href="{}">'.format
    pages = [("http://farm.example.com/1", link("http://bad.net/") + link("//WORSE.net?x")), ("http://farm.example.com/2", link("https://bad.net")),
             ("http://bad.net/a", link("http://victim.example.com/")), ("http://worse.net/", None), ("http://news.example.org/fr/a", link("http://friend.example.com/x")),
             ("http://friend.example.com/", link("http://bad.net") + link("http://news.example.org") * 3), ("http://victim.example.com/", link("/own")),
             ("http://second.example.com/", link("http://farm.example.com/")), (None, link("http://bad.net"))]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    edges = {("farm.example.com", "bad.net"): 2, ("farm.example.com", "worse.net"): 1, ("bad.net", "victim.example.com"): 1,
             ("news.example.org", "friend.example.com"): 1, ("friend.example.com", "bad.net"): 1, ("friend.example.com", "news.example.org"): 1,
             ("second.example.com", "farm.example.com"): 1}
    assert {(r.host, r.target): r.links for r in url_filter.host_edges(table).collect()} == edges

    seeds = {}
    for url, _ in pages[:-1]:
        host, path = split(url)
        seed = seeds.setdefault(host, {"pages": 0, "allow": 0, "block": 0})
        seed["pages"] += 1
        if rule_of(host, path):
            seed[rule_of(host, path)[2]] += 1
    trust, distrust = ranks(seeds, edges, "allow", True), ranks(seeds, edges, "block", False)
    found = url_filter.propagate(spark.createDataFrame([(h, s["pages"], s["allow"], s["block"]) for h, s in seeds.items()],
                                                       "host string, pages long, allowed long, blocked long"), url_filter.host_edges(table))
    for row in found.collect():
        assert row.trust == pytest.approx(trust.get(row.host, 0)) and row.distrust == pytest.approx(distrust.get(row.host, 0))

    verdicts = {r.page_id: r.verdict for r in url_filter.judge_urls(table).collect()}
    assert verdicts == {0: "block", 1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "allow", 8: "allow"}
