"""Main text of pages that the test builds."""

from __future__ import annotations

import random
import time

import pytest

from brewlake.llm import page_text


@pytest.fixture(scope="module")
def scorer():
    return page_text.train(600)


PARAGRAPHS = ["The first paragraph tells at some length, with commas, what the story is about.", "Short one.",
              "Another long paragraph follows here &amp; goes on for a while,\n   with odd   white space &eacute;."]
PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header class="site-header">Site name</header><nav><ul><li><a href=/>Home</a><li><a href=/x>News</a></ul></nav>
<div class="cookie-notice"><p>We use cookies to make this site work. Accept them, please.</p></div>
{0}<h1>A <b>headline</b></h1><p>{1}<p>{2}</p><!-- <p>hidden</p> --><div class="ad"><p>Buy this new thing now, it is
very good and cheap.</p></div><p>{3}</p>{4}
<section class="comments"><div class="comment"><p>I do not agree with this article at all, dear author.</p></div></section>
<form class="newsletter"><label>Your name</label><input></form><aside class="sidebar"><p>Most read stories of the day,
from our own pages.</p></aside><footer>&copy; Site</footer></body></html>"""


@pytest.mark.parametrize("tag", ["article", "main", 'div class="post-content"', 'div id="content"'])
def test_only_the_article_is_kept(scorer, tag):
    page = PAGE.format(f"<{tag}>", *PARAGRAPHS, f"</{tag.split()[0]}>")
    assert page_text.extract(page, scorer) == "\n".join([
        "A headline", *PARAGRAPHS[:2], "Another long paragraph follows here & goes on for a while, with odd white space é."])


@pytest.mark.parametrize("inside, text", [
    ("<math><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow></math>", "x=2"),
    ("<math><semantics><mfrac><mn>1</mn><mn>2</mn></mfrac><annotation>\\frac12</annotation></semantics></math>",
     "12 \\frac12"),
    ("<video controls><source src=a.mp4><track src=a.vtt>a film of the harbour</video>", "a film of the harbour"),
    ("<audio src=a.mp3>a song</audio>", "a song"), ("<canvas id=c>a chart of sales</canvas>", "a chart of sales"),
    ("<object data=a.pdf><param name=a><embed src=a.pdf>the report</object>", "the report")])
def test_formulas_and_media_text_stay_in_their_block(scorer, inside, text):
    first = "The story tells at some length, with commas, that {} is what it is about."
    page = PAGE.format("<article>", first.format(inside), *PARAGRAPHS[1:], "</article>")
    assert page_text.extract(page, scorer).split("\n")[1] == first.format(text)


def test_held_out_layouts(scorer):
    rng, right = random.Random(5), 0
    for _ in range(100):
        page = page_text.Page(page_text.layout(rng))
        part = [""] * len(page.tags)
        for i in range(1, len(part)):
            part[i] = page.parts[i] or part[page.parents[i]]
        want = "\n".join(t for node, t in page.blocks if part[node] == "main")
        right += page.main_text(scorer.score(page.features()).tolist()) == want
    assert right >= 90


def test_table(spark, scorer):
    long = "<article>" + "<p>word and word, again.</p>" * 20000 + "</article>"
    rows = [(1, None, "u"), (1, "", "u"), (2, "<nav>Menu</nav>", "u"), (3, long, "u"), (4, "<p <a <", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, tags string")
    found = page_text.main_text(pages, scorer).collect()
    assert [r.text for r in found[:3]] == ["", "", ""]
    assert found[3].text.count("\n") == 19999 and found[3].tags == "u"
    assert page_text.main_text(pages.limit(0), scorer).count() == 0


@pytest.mark.parametrize("source", [
    "<b " * 300_000, "<svg>" * 200_000, "<b \"'" * 200_000, "<!x" * 300_000, "<a" * 500_000, "<div>" * 100_000 + "</x>" * 100_000,
    "<li><ul>" + "<div>" * 50_000 + "<li></li>" * 50_000], ids=["tags", "elements", "quotes", "declarations", "names", "closings", "lists"])
def test_broken_pages_take_time_in_proportion(source):
    started = time.monotonic()
    page_text.Page(source)
    assert time.monotonic() - started < 10


def test_quotes_comments_and_elements_without_text():
    page = page_text.Page("<p title='a > b'>One<!-- <p>no --> <svg><text>no</text></svg>two<script>if (a<b) '</p>'</script></p><noscript>three</noscript>"
                "<svg>four<p>a < b</p><style>no")
    assert [text for _, text in page.blocks] == ["One two", "three", "four", "a < b"]
