"""Page text and vector search. All pages and vectors are made up for the tests."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from docsignals.llm.main_text import extract_main_text, main_text
from docsignals.llm.nearest import nearest_neighbours


def test_article_without_furniture():
    page = """<title>t</title><body><script>var x="</p>";</script><nav><nav>a</nav>b</nav><div class="cookie-notice">c</div>
    <article><header>d</header><h1>T &amp; U</h1><p>one <b>t</b>wo<br>three<p title="a > b">four  five<form>e</form>
    <div id="comments"><div>f</div>g</div><ul><li>six</ul></article><aside>h</aside><footer>i</footer>"""
    assert main_text(page) == "T & U\n\none two three\n\nfour five\n\nsix"


def test_plain_page_keeps_text_between_surge_and_dive():
    page = "<a href=x>Home</a><div><a href=y>About</a></div>" + "<p>" + "word " * 30 + "</p><p>Short end.</p><div><a href=z>More</a></div>"
    assert main_text(page) == ("word " * 30).strip() + "\n\nShort end."


LONG = ("word " * 30).strip()


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<div><p>{LONG}</p></div><div><p>Short end.</p></div>", f"{LONG}\n\nShort end."),
        (f"<h1>Title</h1><div><p>{LONG}", f"Title\n\n{LONG}"),
        (f"<div><p>{LONG}</p><p><a href=x>A link</a></p></div><div class=ad>a</div><div class=ad>b</div><div class=ad>c</div><p>End.", f"{LONG}\n\nA link\n\nEnd."),
    ],
)
def test_short_and_linked_blocks_of_the_main_text_stay(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<svg-icon></svg-icon><article><p>{LONG}</p></article>", LONG),
        (f"<article><p>{LONG} <math><mi>x</mi></math></p><svg><text>no</text></svg></article>", f"{LONG} x"),
        (f"<article><p title=\"5\" tall\">{LONG}</p><p title=it's>End.</p></article>", f"{LONG}\n\nEnd."),
        (f"<p>{LONG}</p><p", LONG),
    ],
)
def test_tags_are_read_whole(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("piece", ["<p", "<p a='", '<svg a="', "<script", "<!-", "=", "<b x=>"])
def test_long_malformed_pages_take_linear_time(piece):
    began = time.monotonic()
    main_text("start " + piece * (1_000_000 // len(piece)))
    assert time.monotonic() - began < 10


@pytest.mark.parametrize("wrapper", ['div class="content with-sidebar"', 'div id="no-comments"', "form action=x"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_wrappers_named_like_furniture_keep_the_main_text(wrapper, tag):
    page = f"<{wrapper}><{tag}><p>{LONG}</p><p>End.</p></{tag}><div class=sidebar><div>x</div>y</div></{wrapper.split()[0]}><div class=ad>z</div>"
    assert main_text(page) == f"{LONG}\n\nEnd."


@pytest.mark.parametrize("tag", ["article", "div"])
def test_comments_longer_than_the_text_go(tag):
    comments = f"<div id=comments class='comments-area'><ol class=comment-list><li><article class='comment-body'><p>{LONG}</p></article>" * 3
    page = f"<div class='content with-sidebar'><{tag}><h1>T</h1><p>{LONG}</p></{tag}></div>{comments}"
    assert main_text(page) == f"T\n\n{LONG}"


@pytest.mark.parametrize("tag", ["article", "div"])
def test_short_lines_before_the_text_and_named_headings_stay(tag):
    page = f"<nav>menu</nav><{tag}><h1>Title</h1><p>By A</p><p>1 May</p><p>Short.</p><p>{LONG}</p><h2 class='section-header'>More</h2><p>{LONG}</p></{tag}>"
    assert main_text(page) == f"Title\n\nBy A\n\n1 May\n\nShort.\n\n{LONG}\n\nMore\n\n{LONG}"


def test_main_text_beside_a_teaser_article():
    text = main_text(f"<div><p>{LONG}</p><p>More.</p></div><article><p>Teaser</p></article>")
    assert text.startswith(f"{LONG}\n\nMore.")


def test_odd_pages(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "plain", "x"), (4, "<nav>a", "x")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, html string, n_chars string")).collect()
    assert [tuple(r) for r in sorted(found)] == [(1, "", 0), (2, "", 0), (3, "plain", 5), (4, "", 0)]


def test_nearest_neighbours_against_brute_force(spark):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(900, 24)) * random.uniform(0.5, 2, size=(900, 1))
    vectors[500:540] = vectors[500]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2001, [0.0] * 24), (2002, [None] * 24), (2003, [float("nan")] * 24), (2004, [1.0])]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, top=10).collect()
    best = {}
    for r in found:
        best.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(best) == set(range(0, 900, 20))
    hits = 0
    for query, rows in best.items():
        scores = vectors @ vectors[query]
        order = [int(i) for i in np.lexsort((np.arange(900), -scores)) if i != query][:10]
        assert sorted(rows) == list(range(1, 11))
        assert all(np.isclose(score, scores[i]) for i, score in rows.values())
        hits += len({i for i, _ in rows.values()} & set(order))
    assert hits >= 0.9 * 450


def test_outliers_and_repeated_rows_get_full_lists(spark):
    random = np.random.default_rng(8)
    centres = random.normal(size=(12, 16)) * 10
    vectors = np.r_[np.repeat(centres, 98, axis=0) + random.normal(size=(1176, 16)), random.normal(size=(30, 16)) * 40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] * 2
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), (F.col("vec_id") % 20 == 0) | (F.col("vec_id") > 1175))
    lists = {}
    for r in found.orderBy("query_id", "rank").collect():
        lists.setdefault(r.query_id, []).append(r.vec_id)
    queries = sorted({*range(0, 1206, 20), *range(1176, 1206)})
    assert sorted(lists) == queries
    assert all(len(set(near)) == len(near) == 20 for near in lists.values())
    best = {q: set([i for i in np.argsort(-(vectors @ vectors[q]), kind="stable").tolist() if i != q][:20]) for q in queries}
    assert sum(len(best[q] & set(lists[q])) for q in queries) >= 0.9 * 20 * len(queries)


def test_no_vectors(spark):
    assert nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
