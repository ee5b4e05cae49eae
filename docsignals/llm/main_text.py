"""Main text of web pages by the distribution of text over their lines.

Markup is stripped first: what page furniture holds (menus, footers, forms, adverts,
comments and the like) leaves an empty line. The text lengths of neighbouring lines are then
summed over a sliding window. Where the sum first surges, the main text begins; where it
last dives to nothing, it ends, and all blocks between belong to it, as do short blocks
directly before the surge, such as a title and a byline. Link text does not count towards a
surge; text that the page marks as an article weighs more.

Names in the markup are only hints: an element named like furniture, or a form, that holds
the bulk of the page's text is a wrapper around the main text and stays. Only reader
comments, often longer than what they are about, go whatever their size.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsignals.llm.words import text_blocks

WINDOW_LINES = 3
SURGE = 80
ARTICLE = 4  # weight of text in an article
_RAW = "script|style|noscript|template|svg|title|textarea|select|iframe|object|canvas"
# A quote opens a value only after '='. What the end of the page cuts off is markup too, so
# every alternative matches once it has begun and the time is linear in the page.
_VALUES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
# comments and declarations, elements that hold no markup of the page, tags with their attributes
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<({_RAW})(?=[\s/>]){_VALUES}(?:(?<=/)>|>.*?(?:</\1\s*>|\Z)|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_VALUES})(?:>|\Z)",
    re.I | re.S,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
_FURNITURE = frozenset("nav header footer aside button dialog menu".split())
_FURNITURE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie "
    "cookies consent dialog disqus footer form header login masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo promoted related reply replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Names of elements that hold comments, unlike flags on other elements such as "no-comments" or "comments-open".
_COMMENTS = re.compile(
    r"(?:(?:user|reader|page|post|article)[-_]?)?(?:comments?|repl(?:y|ies)|disqus)"
    r"(?:[-_]?(?:area|block|body|box|container|content|item|list|section|thread|text|wrapper|wrap|\d+))*"
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_WHOLE = frozenset("html body main".split())


@dataclass
class Line:
    text: str
    links: int  # characters of link text
    article: bool
    wrapper: int = 0  # innermost element around it that may be furniture

    def surge(self) -> int:
        """What the line adds to the sum that starts and ends the main text."""
        if self.article:
            return len(self.text) * ARTICLE
        return len(self.text) if 2 * self.links < len(self.text) else 0


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool | str:
    """Whether an element is page furniture; 'named' where only its name or a form says so, or 'comments'."""
    if tag in _WHOLE:
        return False
    if tag in _FURNITURE:
        return True
    named = tag == "form"
    for name, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        if name == "style":
            if re.search(r"display\s*:\s*none", value):
                return True
        elif any(map(_COMMENTS.fullmatch, value.split())):
            return "comments"
        elif not _FURNITURE_NAMES.isdisjoint(re.split(r"[^a-z]+", value)):
            named = tag not in _HEADINGS and not (in_article and tag == "p")
    return "named" if named else False


def _without_furniture(lines: list[Line], parents: list[int], comments: set[int]) -> list[Line]:
    """Empty the lines of comments and of wrappers that hold less than half of the other text; one empty line stays for several."""
    gone = [False] * len(parents)
    for wrapper in range(1, len(parents)):
        gone[wrapper] = wrapper in comments or gone[parents[wrapper]]
    held = [0] * len(parents)
    for line in lines:
        if not gone[line.wrapper]:
            held[line.wrapper] += len(line.text) * (ARTICLE if line.article else 1)
    for wrapper in range(len(parents) - 1, 0, -1):
        held[parents[wrapper]] += held[wrapper]
    for wrapper in range(1, len(parents)):
        gone[wrapper] = gone[wrapper] or gone[parents[wrapper]] or 2 * held[wrapper] < held[0]
    out: list[Line] = []
    for line in lines:
        if line.text and not gone[line.wrapper]:
            out.append(line)
        elif out and out[-1].text:
            out.append(Line("", 0, False))
    return out


def page_lines(page: str) -> list[Line]:
    """Text of each block of a page in order, with an empty line where furniture was."""
    lines: list[Line] = []
    parts: list[str] = []
    links = article = link = 0
    skipped, depth = "", 0  # furniture element being skipped and how often its tag is open
    parents = [0]  # wrapper around each wrapper; the first is the page
    comments: set[int] = set()  # wrappers of reader comments
    wrappers: list[list] = []  # open ones: tag, how often it is open, number

    def end_line(gap: bool = False) -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(parts)).split())
        wrapper = wrappers[-1][2] if wrappers else 0
        if text:
            lines.append(Line(text, links, article > 0, wrapper))
        if gap:
            lines.append(Line("", 0, False, wrapper))
        parts.clear()
        links = 0

    at = 0
    for match in _MARKUP.finditer(page):
        text = page[at : match.start()]
        at = match.end()
        if text and not skipped:
            parts.append(text)
            links += len(text) if link else 0
        tag = (match[3] or "").lower()
        if not tag:
            continue
        closes, alone = match[2] == "/", tag in _VOID or match[4].endswith("/")
        if skipped:
            if tag == skipped and not alone:
                depth += -1 if closes else 1
                skipped = skipped if depth else ""
            continue
        if tag in _BLOCKS:
            end_line()
        elif tag == "br":
            parts.append(" ")
        furniture = False if closes or alone else _is_furniture(tag, match[4], article > 0)
        if furniture is True:
            end_line(gap=True)
            skipped, depth = tag, 1
            continue
        if furniture:
            end_line()
            if furniture == "comments":
                comments.add(len(parents))
            parents.append(wrappers[-1][2] if wrappers else 0)
            wrappers.append([tag, 1, len(parents) - 1])
        elif not alone:
            around = next((i for i in range(len(wrappers) - 1, -1, -1) if wrappers[i][0] == tag), None)
            if around is not None:
                wrappers[around][1] += -1 if closes else 1
                if not wrappers[around][1]:
                    end_line()
                    del wrappers[around:]
        if closes:
            article -= tag == "article" and article > 0
            link = 0 if tag == "a" else link
        elif not alone:
            article += tag == "article"
            link = 1 if tag == "a" else link
    if not skipped:
        parts.append(page[at:])
    end_line()
    return _without_furniture(lines, parents, comments)


def main_text(page: str | None) -> str:
    """The page's main text, its blocks set apart by empty lines."""
    lines = page_lines(page or "")
    lengths = [line.surge() for line in lines]
    surge = min(SURGE, max(lengths, default=0) or 1)
    begin, end, inside = len(lines), 0, False
    for i, length in enumerate(lengths):
        total = sum(lengths[i : i + WINDOW_LINES])
        inside = total > 0 if inside else total >= surge and length > 0
        if inside and length:
            begin, end = min(begin, i), i + 1
    while begin and lengths[begin - 1]:
        begin -= 1
    return "\n\n".join(line.text for line in lines[begin:end] if line.text)


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add ``text`` and ``n_chars`` (its code points) to every page.

    Character references are decoded, and white space within a block becomes one space. A
    null or empty page, or one without main text, has an empty text. The HTML itself is
    dropped; other columns stay, but for those named like the new ones.
    """
    kept = [c for c in pages.columns if c not in (html_column, "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, html_column):
            texts = [main_text(page) for page in block[html_column].to_pylist()]
            columns = [*(block[c] for c in kept), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.record_batch(columns, names=[*kept, "text", "n_chars"])

    rows = pages.select(*(F.col(f"`{c}`") for c in kept), html_column)
    fields = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in kept)
    return rows.mapInArrow(extract, f"{fields}{', ' if fields else ''}text string, n_chars long")
