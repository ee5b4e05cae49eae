"""Reply repair, strict parsing, the reply in force and field extraction."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from docsignals.functions.replies import is_json_object, repair_reply
from docsignals.operators.replies import (
    current_replies,
    extract_score_fields,
    parse_model_responses,
    split_categories,
)

# Replies as models write them (made up for the test).
CASES = [
    ('```json\n{"a": +2}\n```', '{"a": 2}', True),
    ('<think>x\ny</think> {"a":NA}', '{"a": null}', True),
    ('{"a": "+1"}', '{"a": "+1"}', True),
    ('{"a": "rate:+1"}', '{"a": "rate: 1"}', True),
    ("{}", "{}", True),
    ('{"a": NAB}', '{"a": NAB}', False),
    ('{"a": 1} Done.', '{"a": 1} Done.', False),
    ('<think>x {"a": 1}', '<think>x {"a": 1}', False),
    ("{'a': 1}", "{'a': 1}", False),
    ('{"a": 1', '{"a": 1', False),
    ("5", "5", False),
    ("[1, 2]", "[1, 2]", False),
    ('  {"a": {"b": [1, {"c": null}]}}\n', '{"a": {"b": [1, {"c": null}]}}', True),
]


@pytest.mark.parametrize("raw,clean,ok", CASES)
def test_repair_and_gate(spark, raw, clean, ok):
    df = spark.createDataFrame([(raw,)], "raw string").select(repair_reply(F.col("raw")).alias("c"))
    row = df.select("c", is_json_object(F.col("c")).alias("ok")).first()
    assert (row.c, row.ok) == (clean, ok)
    if ok:
        assert isinstance(json.loads(row.c), dict)


RESP = "doc_id bigint, model_key string, prompt_key string, request_hash string, raw string, " \
       "input_tokens bigint, output_tokens bigint, error string, received_at timestamp"


def _t(day):
    return datetime(2020, 1, day)


def test_current_reply_prefers_latest_ok(spark):
    rows = [
        (1, "m", "p", "h", '{"v": 1}', 1, 1, None, _t(1)),
        (1, "m", "p", "h", '{"v": 2}', 1, 1, None, _t(2)),
        (1, "m", "p", "h", "{broken", 1, 1, None, _t(3)),
        (1, "m", "p", "h", None, None, None, "timeout", _t(4)),
        (1, "m", "p", "h", None, None, None, "timeout", _t(4)),  # a replayed row
        (2, "m", "p", "h", "{broken", 1, 1, None, _t(1)),
        (2, "m", "p", "h", None, None, None, "boom", _t(2)),
    ]
    parsed = parse_model_responses(spark.createDataFrame(rows, RESP))
    assert parsed.count() == 6
    cur = {r.doc_id: r for r in current_replies(parsed).collect()}
    assert (cur[1].status, cur[1].clean, cur[1].attempts, cur[1].received_at) == ("ok", '{"v": 2}', 4, _t(2))
    assert (cur[2].status, cur[2].clean, cur[2].attempts) == ("api_error", None, 2)


def test_split_and_fields(spark):
    macro = json.dumps({
        "Inflation": {"Mention": 1, "Importance": "major", "Current_Condition": "-1", "Outlook": 1.0},
        "Labor": {"Mention": 0, "Importance": None},
        "Growth": 3,
        "Extra": {"Mention": 1},
        "Short_Justification": "why",
    })
    rows = [
        (1, "a", "macro_sentiment", "ok", macro),
        (1, "a", "policy_layer", "ok", '{"Hawkish_Dovish_Stance": true, "Forward_Guidance": null}'),
        (1, "a", "policy_disagreement", "ok", "{}"),
        (1, "a", "other_prompt", "ok", '{"x": 1}'),
        (2, "a", "policy_disagreement", "json_error", "{"),
    ]
    replies = spark.createDataFrame(rows, "doc_id bigint, model_key string, prompt_key string, status string, clean string")
    split = split_categories(replies)
    cats = sorted(r.category for r in split.collect())
    assert cats == ["Growth", "Inflation", "Labor", "Policy_Layer"]
    got = {(r.category, r.field): r.value for r in extract_score_fields(split).collect()}
    assert got[("Inflation", "Mention")] == "1"
    assert got[("Inflation", "Importance")] == "major"
    assert got[("Inflation", "Current_Condition")] == "-1"
    assert got[("Inflation", "Outlook")] == "1.0"
    assert got[("Labor", "Importance")] is None and got[("Labor", "Outlook")] is None
    assert got[("Growth", "Mention")] is None
    assert got[("Policy_Layer", "Hawkish_Dovish_Stance")] == "true"
    assert got[("Policy_Layer", "Forward_Guidance")] is None
    assert len(got) == 4 + 4 + 4 + 2


def test_values_keep_their_spelling(spark):
    macro = r'{"Inflation": {"Mention": 1.00, "Importance": "1.0, \"2.50\"", "Current_Condition": 1e0, "Outlook": -0}, "Labor": 2.50, ' \
        r'"Growth": "{\"Mention\": 1.0}", "Financial_Stability": null}'
    rows = [(1, "a", "macro_sentiment", "ok", macro), (1, "a", "policy_disagreement", "ok", '{"Policy_Disagreement": 1.00}')]
    split = split_categories(spark.createDataFrame(rows, "doc_id bigint, model_key string, prompt_key string, status string, clean string"))
    payloads = {r.category: r.payload for r in split.collect()}
    assert payloads["Inflation"] == r'{"Mention":1.00,"Importance":"1.0, \"2.50\"","Current_Condition":1e0,"Outlook":-0}'
    assert (payloads["Labor"], payloads["Growth"], payloads["Financial_Stability"]) == ("2.50", r'"{\"Mention\": 1.0}"', "null")
    got = {(r.category, r.field): r.value for r in extract_score_fields(split).collect() if r.value is not None}
    assert got == {
        ("Inflation", "Mention"): "1.00", ("Inflation", "Importance"): '1.0, "2.50"', ("Inflation", "Current_Condition"): "1e0",
        ("Inflation", "Outlook"): "-0", ("Policy_Disagreement", "Policy_Disagreement"): "1.00",
    }
