"""Main text extraction: exact round trips over pages made up for the test, and the linear scan."""

from __future__ import annotations

import html
import random

import pytest
from pyspark.sql import functions as F

from gridcast.llm.main_text import best_region, extract_main_text, fit_scores, main_text, weigh

AROUND = {
    "article": ('<header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy now, all of it.</div><article>{}'
                '</article><section id="comments"><p>First! I liked this a lot.</p></section><footer>&copy; Us</footer>'),
    "main": '<div id="cookie-notice"><p>We use cookies.</p></div><main>{}</main><aside>Other things to read</aside>',
    "plain": ('<div class="navbar"><a href="/a">One</a> <a href="/b">Two</a></div><div id="story">{}</div>'
              '<ul><li><a href="/x">More of our stories here</a></li><li><a href="/y">And even more</a></li></ul>'),
}
WITHIN = ['<aside>See also this</aside>', '<form><label>Mail</label><input name="m"><button>Send</button></form>',
          '<script>if (a < b) document.write("<p>no</p>")</script>', '<!-- <p>no</p> -->', '<div class="share social">Tell friends</div>',
          '<style>p > a {}</style>']


def page_of(blocks, around, rng):
    parts = []
    for k, block in enumerate(blocks):
        text = html.escape(block).replace(" ", rng.choice([" ", "\n  ", "<br>", " <b>&nbsp;"]))
        parts.append(f"<h1>{text}</h1>" if not k else f"<p>{text}" + rng.choice(["</p>", "", "</b></p>\n"]))
        if rng.random() < 0.4 and k:
            parts.append(rng.choice(WITHIN))
    return f"<!DOCTYPE html><html><head><title>Title</title></head><body>{around.format(''.join(parts))}" + rng.choice(["</body></html>", "", "<foot"])


@pytest.mark.parametrize("kind", [*AROUND])
def test_round_trip(spark, kind):
    rng, want, rows = random.Random(kind), [], []
    for i in range(60):
        blocks = [" ".join(rng.choice(["word", "a<b", "x&y", "é", "&amp;", "long,"]) for _ in range(rng.randint(1, 40)))
                  for _ in range(rng.randint(2, 9))]
        want.append("\n\n".join(blocks))
        rows.append((i, page_of(blocks, AROUND[kind], rng), "x"))
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    extract = extract_main_text(fit_scores(pages, 40))
    got = pages.select("page_id", extract(F.col("html")).alias("t")).collect()
    assert {r.page_id: r.t for r in got} == dict(enumerate(want))


@pytest.fixture(scope="module")
def learned(spark):
    """Scores from marked pages that are made up for the test."""
    rng = random.Random(1)
    html = [(page_of(["some words of a story"] * 5, AROUND[kind], rng),) for kind in ("article", "main") for _ in range(20)]
    return fit_scores(spark.createDataFrame(html, "html string"))


def test_a_story_beside_a_marked_teaser_stays(learned):
    story = "\n\n".join(["long story " * 20 + "goes on"] * 10)
    paragraphs = "".join(f"<p>{p}</p>" for p in story.split("\n\n"))
    teaser = '<nav><a href="/">Home</a></nav><article><h3><a href="/x">Read this too</a></h3></article>'
    assert main_text(f"{teaser}<div>{paragraphs}</div>", learned) == story
    assert main_text(f"<div>{paragraphs}</div>{teaser}", learned) == story


def test_labels_that_only_mention_a_menu_lose_no_text(learned):
    kept = '<p class="menu-planning">Plan a menu</p><div id="search-history">How search began</div><p class="has-sidebar">Wide text</p>'
    gone = '<div class="main-menu">Home</div><div class="ad-slot-3">Buy</div><div id="post_comments">I liked it</div>'
    assert main_text(f"<main><p>First words</p>{gone}{kept}</main>", learned) == "First words\n\nPlan a menu\n\nHow search began\n\nWide text"


def test_region_has_the_largest_sum():
    rng = random.Random(4)
    for _ in range(300):
        scores = [rng.randint(-4, 4) for _ in range(rng.randint(0, 12))]
        first, end = best_region(scores)
        sums = [sum(scores[a:b]) for a in range(len(scores)) for b in range(a, len(scores) + 1)]
        assert sum(scores[first:end]) == max(sums, default=0)


def test_odd_pages(spark):
    rows = [(None,), ("",), ("no markup at all",), ("<p>",), ("<" * 2000,), ("<div " * 2000,), ('<a href="' * 2000,),
            ("<article>" + "<p>one two</p>" * 30_000,), ("<div class=ad><div>x</div><article><p>after an open advert</p>",)]
    pages = spark.createDataFrame(rows, "html string")
    texts = [r[0] for r in pages.select(extract_main_text(fit_scores(pages))(F.col("html"))).collect()]
    assert texts[:4] == ["", "", "no markup at all", ""]
    assert texts[7].count("one two") == 30_000
    assert texts[8] == "after an open advert"
    assert pages.limit(0).select(extract_main_text(fit_scores(pages.limit(0)))(F.col("html"))).collect() == []


def test_unlabelled_pages_leave_the_assumed_scores():
    scores = weigh({})
    assert scores["text"] > 0 > scores["link"]
    assert main_text("<div>some plain text</div><div><a>a link</a></div>", scores) == "some plain text"
