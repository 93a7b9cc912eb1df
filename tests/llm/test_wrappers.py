"""Wrappers and the texts they extract, on pages made up for the test."""

from __future__ import annotations

import html
import random
import re

import pytest

from vecloom.llm import wrappers
from vecloom.llm.markup import Page

rng = random.Random(4)
WORDS = ["river", "mill", "stone", "road", "<b>old</b>", "window&nbsp;light", "green", "&amp;", "early", "<a href='/x'>letter</a>", "caf&eacute;", "train"]

NAMED = ("<html><head><title>x</title></head><body><header><h1>Daily</h1></header><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies.</div>"
         "<main><article><header><h1>{title}</h1></header>{body}<footer>By Ann</footer></article><section id=comments><p>{noise}</p></section></main>"
         "<aside><p>{noise}</p></aside><form><p>Sign up</p><input></form><footer>{noise}</footer></body></html>")
PLAIN = ("<body><div><a href=/a>{link}</a> <a href=/b>{link}</a> <a href=/c>{link}</a></div><div>All rights reserved by us, always.</div>"
         "<div><h2>{title}</h2>{body}</div><div><a href=/n>{noise}</a></div><script>var p = '<p>' + 1;</script>")


def prose(n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def shown(text: str) -> str:
    return " ".join(html.unescape(re.sub("<[^>]*>", "", text)).split())


def page(template: str) -> tuple[str, str]:
    """A page and the text of its article."""
    title, blocks, body = prose(4), [], ""
    for _ in range(rng.randint(1, 6)):
        text = prose(rng.randint(20, 60))
        blocks.append(text)
        kind = rng.choice(["<p>{}</p>", "<p>{}", "<h3>{}</h3>", "<ul><li>{}</ul>", "<blockquote><p>{}</p></blockquote>", "<p>{}<br></p><hr>"])
        body += kind.format(text) + rng.choice(["", "\n", "<!-- <p>hidden</p> -->"])
    return template.format(title=title, body=body, noise=prose(9), link=rng.choice(WORDS[:4])), "\n".join(map(shown, [title, *blocks]))


@pytest.mark.parametrize("template", [NAMED, PLAIN])
def test_articles_are_found(spark, template):
    pages = [page(template) for _ in range(60)]
    rows = [(i, f"https://u@News.example:80/{i}", source, "x") for i, (source, _) in enumerate(pages)]
    # An extra column has the name of the result.
    df = spark.createDataFrame(rows, "page_id long, url string, html string, main_text string").repartition(5)
    got = {r.page_id: r.main_text for r in wrappers.main_text(df).collect()}
    assert got == {i: text for i, (_, text) in enumerate(pages)}


def wrapper(*sources: str) -> str:
    merged = Page(sources[0]).items
    for source in sources[1:]:
        merged = wrappers.merge(merged, Page(source).items)
    return wrappers.expression(merged)


def test_mismatches_become_groups_and_options():
    assert wrapper("<h1>a</h1><p>b</p>", "<h1>c</h1><p>d</p><p>e</p><p>f</p>") == "h1(#) p(#)+"
    assert wrapper("<h1>a</h1><p>b</p>", "<h1>c</h1><table><tr><td>1</table><p>d</p>") == "h1(#) table(tr(td(#)))? p(#)"
    assert wrapper("<dl><dt>a<dd>b</dl>", "<dl><dt>a<dd>b<dt>c<dd>d<dt>e<dd>f</dl>") == "dl((dt(#) dd(#))+)"
    assert wrapper("<div>a</div><div>b</div>", "<div>c</div><div>d</div>") == "div(#) div(#)"


def test_wrappers_do_not_depend_on_how_pages_are_grouped():
    trees = [Page(page(NAMED)[0]).items for _ in range(30)]
    one = trees[0]
    for t in trees[1:]:
        one = wrappers.merge(one, t)
    halves = []
    for part in (trees[:7], trees[7:]):
        half = part[0]
        for t in part[1:]:
            half = wrappers.merge(half, t)
        halves.append(half)
    two = wrappers.merge(*halves)
    for t in trees:
        assert sorted(wrappers.chosen(t, wrappers.judged(one))) == sorted(wrappers.chosen(t, wrappers.judged(two)))


def test_odd_pages(spark):
    deep = "<div>" * 5000 + "deep" + "</div>" * 5000 + "<p>after"
    rows = [(1, "http://a/1", None), (2, None, ""), (3, "no host", "<article>x &lt;b&gt;\n y</article>"), (4, "http://deep", deep), (4, "http://deep", deep),
            (5, "http://long", "<article>" + "<p>word word</p>" * 100_000), (6, "http://cut", "<article><p>left <b"), (None, "http://menu", "<nav>menu</nav>")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = [(r.page_id, r.main_text) for r in wrappers.main_text(df).collect()]
    texts = dict(got)
    assert len(got) == 8 and texts[1] == texts[2] == texts[None] == "" and texts[3] == "x <b> y"
    assert texts[4] == "deep\nafter" and texts[5].count("\n") == 99_999 and texts[6].startswith("left")
    assert wrappers.main_text(df.limit(0)).count() == 0
