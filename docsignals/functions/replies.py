"""Model-reply expressions: repair, strict JSON gate and field access.

Models write JSON loosely: code fences, ``<think>`` blocks, ``+1``, bare ``NA``.
``repair_reply`` applies a fixed list of textual repairs; ``is_json_object`` then
accepts only one strict JSON object with nothing after it. Spark's lenient JSON
readers accept trailing text and single quotes, so the gate wraps the text as
``[<text>,"<sha256 of text>"]`` and parses that as VARIANT: the second element can
only equal the hash when the text is exactly one JSON value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docsignals.functions.text import WS_CLASS, ustrip


def repair_reply(raw: Column) -> Column:
    """Repaired reply text.

    In order: trim; drop each ``<think>...</think>`` span (shortest, across lines)
    and trim; drop every ```` ```json ````, then every ```` ``` ````, and trim;
    ``:`` + optional white space + ``+`` before a digit becomes ``: `` and the digit;
    ``:`` + optional white space + the whole word ``NA`` becomes ``: null``.
    The repairs also apply inside JSON strings.
    """
    text = ustrip(raw)
    text = ustrip(F.regexp_replace(text, r"(?s)<think>.*?</think>", ""))
    text = ustrip(F.replace(F.replace(text, F.lit("```json"), F.lit("")), F.lit("```"), F.lit("")))
    text = F.regexp_replace(text, ":" + WS_CLASS + r"*\+(\p{Nd})", ": $1")
    text = F.regexp_replace(text, ":" + WS_CLASS + r"*NA\b", ": null")
    return text


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one strict JSON object; false otherwise (never null).

    Only texts whose first non-blank character is '{' are parsed; once the gate shows
    the text is exactly one JSON value, that first character makes it an object.
    """
    digest = F.sha2(text, 256)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    whole = F.try_variant_get(wrapped, "$[1]", "string") == digest
    opens_object = text.rlike(r"^[ \t\r\n]*\{")
    return F.coalesce(F.when(opens_object, whole), F.lit(False))


# Numbers that JSON readers spell anew (1.00, 1e0, -0), beside string literals, which are passed over.
_STRING_OR_NUMBER = r'("(?:[^"\\]++|\\.)*+")|(-?\d+(?:\.\d+(?:[eE][+-]?\d+)?|[eE][+-]?\d+)|-0(?!\d))'
_OPEN, _CLOSE = "\ue000", "\ue001"  # private characters around such a number


def json_fields(text: Column) -> Column:
    """A JSON object's top-level values as text: strings unquoted, nested values as compact JSON.

    Null for anything that is not an object. Read single values through ``as_written``,
    which gives numbers the spelling that they have in ``text``.
    """
    marked = F.regexp_replace(text, _STRING_OR_NUMBER, f"$1{_OPEN}$2{_CLOSE}")
    marked = F.replace(marked, F.lit(_OPEN + _CLOSE), F.lit(""))  # after a string literal
    marked = F.replace(F.replace(marked, F.lit(_OPEN), F.lit(f'"{_OPEN}')), F.lit(_CLOSE), F.lit(f'{_CLOSE}"'))
    respelled = text.rlike(r"\d[.eE]|-0") & ~text.rlike(f"[{_OPEN}{_CLOSE}]")
    return F.from_json(F.when(respelled, marked).otherwise(text), "map<string,string>")


def as_written(value: Column) -> Column:
    """A value of ``json_fields`` with its numbers as written."""
    return F.regexp_replace(value, f'"?{_OPEN}([^{_CLOSE}]*){_CLOSE}"?', "$1")
