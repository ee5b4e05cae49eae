"""Text extraction from HTML pages and PDF page assembly."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from docsignals.functions.text import decode_entities, html_to_text, normalize_whitespace, ustrip
from docsignals.operators.convert import assemble_pdf_pages


def lines(text: str) -> list[str]:
    """Non-empty lines, each trimmed with inner spaces collapsed."""
    return [" ".join(line.split()) for line in text.split("\n") if line.strip()]


def convert(spark, pages):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "i int, html string")
    return [r.t for r in df.select("i", html_to_text(F.col("html")).alias("t")).orderBy("i").collect()]


CASES = [
    ("<p>a</p><p>b</p>", ["a", "b"]),
    ("a<br>b", ["a", "b"]),
    ("<title>T</title><nav>x</nav><p>a<b>b</b></p>", ["T", "a b"]),
    ('<script>var t="</p>";</script><!-- c --><p>x &amp; y</p>', ["x & y"]),
    ("<p>&amp;lt;</p>", ["&lt;"]),
    ("<h5>a</h5><td>b</td>", ["a b"]),
    ("<p>a\n\n\n\nb</p>", ["a", "b"]),
    ("<div><p>a<p>b</p></div>c", ["a", "b", "c"]),
    ("<header>h</header><aside>s</aside><noscript>n</noscript><p>kept</p>", ["kept"]),
    ("<style>p{}</style><footer>f</footer><li>one</li><li>two</li>", ["one", "two"]),
    ("<h1>Title</h1><h4>Sub</h4>text &quot;q&quot; &copy; &middot; &#169; &#x41;", ["Title", "Sub", 'text "q" \xa9 \xb7 \xa9 A']),
    ("a < b and c > d", ["a < b and c > d"]),
    ("<p>unclosed<p>second", ["unclosed", "second"]),
    ("<nav>only navigation", []),
    ("<!DOCTYPE html><html><body>x&unknown;y &amp</body></html>", ["x&unknown;y &amp"]),
    ("a" + "<nav>x" * 70 + "</nav>y" * 69 + "</nav>b", ["a b"]),
    ("a<nav>1<NAV class=x>2</nav>3<footer>4</nav>b</footer>c<aside/>d", ["a b c d"]),
    ("a</nav>b<header>1<header>2</header>3", ["a b"]),
    ("<header>1<nav>2<header>3</header></nav>4</header>a<nav>5<nav>6</nav></nav>b", ["a b"]),
    ('<p title="5" tall">a</p><p title=it\'s>b</p><p title="a > b">c</p>', ["a", "b", "c"]),
    ("x <> y <b\nclass='>'>z</b><noscript/>!<script/>?<br/>end", ["x <> y z ! ?", "end"]),
    ("<script>if (a<b) '</p>'</script >a<style>p>q{}", ["a"]),
    ("if 1 < 2 <!-- <nav> --> then <?php x ?> 3<!-- open", ["if 1 < 2 then 3"]),
]


@pytest.mark.parametrize("html,expected", CASES)
def test_html_lines(spark, html, expected):
    assert lines(convert(spark, [html])[0]) == expected


@pytest.mark.parametrize(
    "piece", ["<p", "<nav ", "<p a='", '<nav a="', "<nav>x", "</nav>x", "<nav></nav>x", "<!--", "<script>", "=", "<a =", "&#"]
)
def test_html_of_a_million_bad_characters(spark, piece):
    page = "start " + piece * (1_000_000 // len(piece))
    began = time.monotonic()
    assert convert(spark, [page])[0].startswith("start")
    assert time.monotonic() - began < 10


def test_deeply_nested_page(spark):
    page = "a" + "<nav>x" * 2_000 + "</nav>y" * 1_999 + "</nav>b"
    assert lines(convert(spark, [page])[0]) == ["a b"]


def test_whitespace_rules(spark):
    df = spark.createDataFrame([("　 a \t\t b \n\n\n\n c \xa0",)], "s string")
    got = df.select(normalize_whitespace(F.col("s")).alias("t")).first().t
    assert got == "a b \n\n c"


def test_entities_decode_once(spark):
    df = spark.createDataFrame([("&amp;amp; &#38;lt; &lt;&gt; &nbsp;x",)], "s string")
    assert df.select(decode_entities(F.col("s")).alias("t")).first().t == "&amp; &lt; <> \xa0x"


def test_ustrip_matches_python(spark):
    text = "\x1c  x y  \x85"
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(ustrip(F.col("s")).alias("t")).first().t == text.strip()


def test_pdf_pages(spark):
    rows = [
        ("d1", 1, " a "), ("d1", 2, None), ("d1", 3, ""), ("d1", 4, "b"),
        ("d2", 1, "a"), ("d2", 2, " "), ("d2", 3, "b"), ("d2", 3, "b"),  # a repeated page row
        ("d3", 1, None), ("d3", 2, ""),
        ("d4", 2, "second"), ("d4", 1, "first\n"),
    ]
    pages = spark.createDataFrame(rows, "doc_id string, page_no int, page_text string")
    got = {r.doc_id: r.text for r in assemble_pdf_pages(pages).collect()}
    assert got == {"d1": "a\n\nb", "d2": "a\n\n\n\nb", "d3": "", "d4": "first\n\nsecond"}
