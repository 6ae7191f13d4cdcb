"""URL rules against a direct reading of them, and main text of made-up pages."""

from __future__ import annotations

import re

import numpy as np
import pytest

from contrail.llm import html_text, url_filter


def plain_verdict(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path, host = re.match(r"[^?#]*", rest[len(host):])[0], host.lower()
    fits = lambda rule: ("." + host).endswith("." + rule.partition("/")[0]) and path.startswith(rule[rule.index("/"):])
    rule = max(filter(fits, (*url_filter.ALLOWED, *url_filter.BLOCKED)), key=len, default=None)
    listed = any(("." + host).endswith("." + h[:-1]) for h in url_filter.BLOCKED_HOSTS)
    return host, path, rule, "block" if rule in url_filter.BLOCKED or rule is None and listed else "allow"


def test_verdicts_equal_the_rules_read_directly(spark):
    urls = [None, "", "no scheme", "http://", "http://a.org", "http://A.Example.ORG/es/1?x", "https://example.org/en/12#/", "x://myexample.org/es/",
            "ftp://com/fr/", "http://a.com/de/?a=://b", "http://www.cheap-pills.example.com", "http://cheap-pills.example.com/fr/", "http://org/",
            *(f"http://h{i}.example.{t}/{p}/{i}" for i in range(200) for t in ("org", "com", "net") for p in ("en", "es", "de", "fr"))]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)] + [(None, None, None)], "page_id long, url string, rule string")
    found = url_filter.judge(pages, url_filter.ALLOWED, url_filter.BLOCKED, url_filter.BLOCKED_HOSTS).collect()
    assert {r.page_id: tuple(r)[1:] for r in found} == {None: plain_verdict(None)} | {i: plain_verdict(u) for i, u in enumerate(urls)}
    assert url_filter.judge(pages.limit(0), ("org/",), ()).count() == 0
    assert {r.verdict for r in url_filter.judge(pages, (), ()).collect()} == {"allow"}


def test_unwanted_hosts_are_blocked_where_no_rule_speaks(spark, sf001):
    unwanted = r"(^|\.)(cheap-pills|spam-farm|casino-win|free-bets|ads-track|adult-x)\.example\.(com|net|org)$"
    unruled = url_filter.url_verdicts(spark, sf001).where("rule is null").collect()
    assert {r.host for r in unruled if r.verdict == "block"} == {r.host for r in unruled if re.search(unwanted, r.host)} != set()
    none_listed = url_filter.url_verdicts(spark, sf001, blocked_hosts=())
    assert none_listed.where("rule is null and verdict = 'block'").count() == 0


def test_cascade_is_exact_over_many_keys(spark):
    keys = spark.range(4000).selectExpr("cast(id AS string) AS key")
    listed = keys.where("key % 7 = 0")
    test = url_filter.cascade(listed, keys)
    assert sorted(int(r.key) for r in keys.where(test(keys.key)).collect()) == list(range(0, 4000, 7))


def test_blocks_of_broken_markup():
    page = "<p>One &amp; <b>two<br>three <p>four<script>var x='</p>'</script><ul><li>a<li><a href=x>b</a></ul>tail<!-- cut"
    assert [b.text for b in html_text.blocks(page)] == ["One & two three", "four", "a", "b", "tail"]
    assert html_text.blocks("") == html_text.blocks("<div><p>") == []


@pytest.mark.parametrize("left_open", ['<svg class="icon"/>', "<svg>", "<select>", "<template>", "<noscript>", "<select-box>"])
def test_elements_left_open_hide_no_text(left_open):
    closed = "<svg><style/><svg>a</svg>b</svg><select><option>c</select><template>d<template>e</template>f</template><noscript>g</noscript>"
    page = f"<article>{left_open}<p>One.</p>{closed}<p>Two.</p></article>"
    assert [b.text for b in html_text.blocks(page)] == ["One.", "Two."]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    width, hidden = html_text.PATH + html_text.WORDS + 4, html_text.HIDDEN
    weights = [rng.normal(0, 0.3, s) for s in ((width, 4 * hidden), (hidden, 4 * hidden), (width, 4 * hidden), (hidden, 4 * hidden), (2 * hidden + 1,))]
    pages = [rng.normal(0, 1, (n, width)).astype(np.float32) for n in (3, 5)]
    truth = [rng.integers(0, 2, len(p)).astype(float) for p in pages]

    def loss(weights):
        return -sum(np.log(np.where(t == 1, c, 1 - c)).sum() for c, t in zip(html_text.Labeller(tuple(weights))(pages), truth)) / 8

    for i, slope in enumerate(html_text.Labeller(tuple(weights)).slopes(pages, truth)):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        moved = [[w.copy() for w in weights] for _ in range(2)]
        moved[0][i][at] += 1e-3
        moved[1][i][at] -= 1e-3
        assert abs((loss(moved[0]) - loss(moved[1])) / 2e-3 - slope[at]) < 0.02 * abs(slope[at]) + 1e-4


def test_articles_in_unseen_layouts(spark, sf001):
    pages = [r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").orderBy("page_id").collect()]
    labeller = html_text.fit(pages[:150], made_up=250)
    rng, texts = np.random.default_rng(11), [b.text for p in pages[150:] for b in html_text.blocks(p)]
    fresh = [html_text.blocks(p) for p in pages[150:]] + [html_text.blocks(html_text.other_layout(texts, rng)) for _ in range(100)]
    right = [(chance >= 0.5) == (bool(html_text.ARTICLE & {*b.path}) and not html_text.AROUND & {*b.path})
             for page, chances in zip(fresh, labeller([html_text.vectors(p) for p in fresh])) for b, chance in zip(page, chances)]
    assert np.mean(right) > 0.98

    odd = spark.createDataFrame([(1, "u", None), (2, None, ""), (None, None, "<p>" * 5000 + "x"), (3, "u", "plain")], "page_id long, url string, html string")
    assert html_text.extract(odd, labeller).count() == 4 and html_text.extract(odd.limit(0), labeller).count() == 0
