"""Small input tables built by tests, written as a folder the jobs can read."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

from docsignals.sources.tables import TABLE_SCHEMAS

DOC_SOURCES = [
    ("statements", "stmt", "statement", None, 1, "https://{issuer}.cb.example.org/news/monetary{date}a.htm"),
    ("statements", "stmt", "statement", None, 2, "https://{issuer}.cb.example.org/archive/{yyyy}/monetary{date}a.htm"),
    ("statements", "stmt", "statement", None, 3, "https://{issuer}.cb.example.org/old/stmt/{date}.htm"),
    ("minutes", "min", "minutes", None, 1, "https://{issuer}.cb.example.org/files/policyminutes{date}.pdf"),
    ("press_conf", "pc", "press_conference", date(2011, 5, 2), 1,
     "https://{issuer}.cb.example.org/policy/pressconf{date}.htm"),
]
CHAIR_TERMS = [
    (date(2000, 2, 1), date(2006, 1, 31), "First"),
    (date(2006, 2, 1), date(2014, 1, 31), "Second"),
    (date(2014, 2, 3), date(2018, 2, 3), "Third"),
    (date(2018, 2, 5), date(2030, 12, 31), "Fourth"),
]
ANNOTATOR_MODELS = [
    ("alpha", "vendor/alpha", 1000, Decimal("0.18"), Decimal("0.18")),
    ("beta", "vendor/beta", 1000, Decimal("1.25"), Decimal("1.25")),
    ("qwen_small", "vendor/qwen", 8000, None, None),
]
PROMPT_ROUTES = [
    ("macro_sentiment", "Score the topics. ", None),
    ("policy_layer", "Score the stance. ", ["statement", "press_conference"]),
    ("policy_disagreement", "Score dissent. ", ["minutes", "press_conference"]),
]


def write_tables(spark, folder: str, **tables) -> str:
    """Write each given table (rows matching its schema) as ``{folder}/{name}.parquet``."""
    defaults = {
        "doc_sources": DOC_SOURCES,
        "chair_terms": CHAIR_TERMS,
        "annotator_models": ANNOTATOR_MODELS,
        "prompt_routes": PROMPT_ROUTES,
    }
    for name, rows in {**defaults, **tables}.items():
        df = spark.createDataFrame(rows, TABLE_SCHEMAS[name])
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def topic(mention, importance, current, outlook):
    return {"Mention": mention, "Importance": importance, "Current_Condition": current, "Outlook": outlook}


def reply(doc_id, model, prompt, payload, day=1, error=None, tokens=(100, 10)):
    """One stored reply row; ``payload`` is a dict (dumped as JSON) or raw text."""
    raw = payload if isinstance(payload, str) or payload is None else json.dumps(payload)
    tin, tout = tokens if error is None else (None, None)
    return (doc_id, model, prompt, f"h{doc_id}{model}{prompt}", None if error else raw, tin, tout, error,
            datetime(2021, 1, day))
