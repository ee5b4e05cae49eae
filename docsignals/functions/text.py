"""Text expressions: Unicode trimming, HTML-to-text and whitespace normalisation.

All of them are built from native Spark expressions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from docsignals.config import (
    HTML_BLOCK_TAGS,
    HTML_ENTITIES,
    HTML_NOISE_TAGS,
    HTML_RAW_TAGS,
    UNICODE_WHITESPACE,
    WINDOWS_1252,
)

# A regex character class of every Unicode white-space character.
WS_CLASS = "[" + "".join(f"\\u{ord(c):04x}" for c in UNICODE_WHITESPACE) + "]"


def ustrip(col: Column) -> Column:
    """Remove Unicode white space at both ends (what Python's str.strip() removes)."""
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))


def is_blank(col: Column) -> Column:
    """True when the text is null, empty or white space only."""
    return F.coalesce(ustrip(col) == F.lit(""), F.lit(True))


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def decode_utf8(binary: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


# Tags are first rewritten as their bare name between two noncharacters, so that later
# patterns meet neither attributes nor a '<' of the text.
_TAG, _END = "\ufdd0", "\ufdd1"
_NAME_END = r"(?=[\s/>])"
# A quote opens a value only after '='; a tag cut off by the end of the page ends there.
# Every alternative below matches once it has begun, so the time is linear in the page.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_RAW = "|".join(t for t in HTML_NOISE_TAGS if t in HTML_RAW_TAGS)
_FURNITURE = "|".join(t for t in HTML_NOISE_TAGS if t not in HTML_RAW_TAGS)  # their initials differ
_MARKUP_RE = (
    r"(?is)<!--.*?(?:-->|\z)"
    rf"|<({_RAW}){_NAME_END}{_ATTRIBUTES}(?:>(?<!/>)|\z).*?(?:</\1{_NAME_END}[^>]*+(?:>|\z)|\z)"
    rf"|<(/?[a-z][^\s/>]*+){_ATTRIBUTES}(?:(?<=(/))>|>|\z)"
    r"|<[!?][^>]*+(?:>|\z)"
)
# Furniture without other furniture inside, and the tags left after it is gone.
_INNER_RE = rf"(?i){_TAG}({_FURNITURE}){_END}(?:[^{_TAG}]++|{_TAG}(?!/?(?:{_FURNITURE}){_END}))*+{_TAG}/\1{_END}"
_OPEN_RE = rf"(?i){_TAG}(?:{_FURNITURE}){_END}"
_CLOSE_RE = rf"(?i){_TAG}/(?:{_FURNITURE}){_END}"
_EDGE_RE = rf"(?i)(?={_TAG}/?(?:{_FURNITURE}){_END})"
_EDGE_NAME_RE = rf"(?i)^{_TAG}(/?(?:{_FURNITURE})){_END}"
_BLOCK_RE = rf"(?i){_TAG}/?(?:{'|'.join(HTML_BLOCK_TAGS)})/?{_END}"
_REST_RE = f"{_TAG}[^{_END}]*+{_END}"
_REF_RE = r"^(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]{0,31});?"


def _entity_map() -> Column:
    pairs = []
    for name, char in HTML_ENTITIES.items():
        pairs += [F.lit(name), F.lit(char)]
    return F.create_map(*pairs)


def _code_point_text(cp: Column) -> Column:
    """The character of a Unicode code point (null when out of range)."""
    cp = F.coalesce(F.element_at(F.create_map(*(F.lit(x) for pair in WINDOWS_1252.items() for x in pair)), cp), cp)
    valid = (cp > 0) & (cp <= 0x10FFFF) & ~cp.between(0xD800, 0xDFFF)
    utf32 = F.unhex(F.lpad(F.hex(cp), 8, "0"))
    return F.when(valid, F.decode(utf32, "UTF-32"))


def decode_entities(col: Column) -> Column:
    """Decode character references once, in one pass ('&amp;lt;' gives '&lt;').

    The text is split on '&'; each piece that starts with a known reference and
    ';' has that prefix replaced by its character; numbers and the names of Latin-1
    characters count without ';' too. Unknown references stay as written.
    """
    entities = _entity_map()

    def decoded(part: Column, ref: Column) -> Column:
        name = F.rtrim(ref, F.lit(";"))
        digits = F.when(name.rlike("^#[xX]"), F.conv(F.substring(name, 3, 16), 16, 10)).otherwise(F.substring(name, 2, 16))
        char = F.when(name.startswith("#"), _code_point_text(digits.try_cast("int"))).otherwise(F.element_at(entities, name))
        rest = F.substring(part, F.length(ref) + 1, F.lit(1 << 30))
        as_written = F.concat(F.lit("&"), part)

        def result(char: Column) -> Column:
            ended = ref.endswith(";") | ref.startswith("#") | F.ascii(char).between(160, 255)
            return F.when(char.isNotNull() & ended, F.concat(char, rest)).otherwise(as_written)

        return F.when(ref == "", as_written).otherwise(named(char, result))

    def piece(part: Column, i: Column) -> Column:
        ref = F.regexp_extract(part, _REF_RE, 0)
        return F.when(i == 0, part).otherwise(named(ref, lambda r: decoded(part, r)))

    def whole(text: Column) -> Column:
        return F.when(text.contains("&"), F.array_join(F.transform(F.split(text, "&", -1), piece), "")).otherwise(text)

    return named(col, whole)


def normalize_whitespace(col: Column) -> Column:
    """Three or more newlines become two, runs of spaces and tabs one space, then trim."""
    text = F.regexp_replace(col, r"\n{3,}", "\n\n")
    text = F.regexp_replace(text, r"[ \t]+", " ")
    return ustrip(text)


def _outside_furniture(text: Column) -> Column:
    """The parts of a page outside nested or unclosed furniture elements.

    One step for each furniture tag keeps the initials of the elements that are open, the last
    first. A closing tag ends the last open element of its kind with all that is in it.
    """

    def step(state: Column, part: Column) -> Column:
        name = F.lower(F.regexp_extract(part, _EDGE_NAME_RE, 1))
        closed = F.instr(state["open"], F.substring(name, 2, 1))  # 0 if none of that kind is open
        ended = F.substring(state["open"], closed + 1, F.lit(1 << 30))
        now = F.when(name == "", state["open"]).when(name.startswith("/"), ended)
        now = now.otherwise(F.concat(F.substring(name, 1, 1), state["open"]))
        return F.struct(now.alias("open"), F.when(now == "", F.concat(state["text"], part)).otherwise(state["text"]).alias("text"))

    start = F.struct(F.lit("").alias("open"), F.lit("").alias("text"))
    nested = F.aggregate(F.split(text, _EDGE_RE), start, step)["text"]
    return (
        F.when(~text.rlike(_OPEN_RE), text)
        .when(~text.rlike(_CLOSE_RE), F.regexp_replace(text, f"(?s){_OPEN_RE}.*", ""))
        .otherwise(nested)
    )


def html_to_text(html: Column) -> Column:
    """Plain text of an HTML page.

    Comments and script, style, nav, header, footer, aside and noscript subtrees go
    with their content, at any depth; one that is never closed runs to the end of the page.
    p, div, br, h1-h4 and li break lines; every other tag separates words; entities are
    decoded last, once; white space is normalised.
    """
    text = F.regexp_replace(html, _MARKUP_RE, f"{_TAG}$2$3{_END}")
    text = F.regexp_replace(text, _INNER_RE, f"{_TAG}{_END}")
    text = named(text, _outside_furniture)
    text = F.regexp_replace(text, _BLOCK_RE, "\n")
    text = F.regexp_replace(text, _REST_RE, " ")
    return normalize_whitespace(decode_entities(text))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")
