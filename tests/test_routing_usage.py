"""Prompt routing, request rendering, token usage and cost, and batch annotation."""

from __future__ import annotations

import json
import os
from datetime import date
from decimal import Decimal

import pytest
from tables import reply, write_tables

from docsignals.plans import annotation as plans
from docsignals.sources.tables import Tables


@pytest.fixture(scope="module")
def routed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("routing"))
    types = ["statement", "minutes", "press_conference", "speech", "statements", "press_conf", "Minutes ", None, ""]
    docs = [(i + 1, t, date(2020, 1, 1), f"text {i}") for i, t in enumerate(types)]
    docs += [(20, "statement", None, None), (21, "minutes", None, " 　\n")]
    return write_tables(spark, folder, annotation_input=docs, model_responses=[reply(1, "alpha", "macro_sentiment", {})])


def test_route_counts(spark, routed):
    got = {}
    for r in plans.route_prompts_job(spark, routed).collect():
        got[r.doc_id] = got.get(r.doc_id, 0) + 1
    assert [got[i] for i in range(1, 10)] == [4, 4, 6, 2, 4, 6, 4, 2, 2]
    types = {r.doc_id: r.routed_type for r in plans.route_prompts_job(spark, routed).collect()}
    assert (types[5], types[6], types[7], types[8]) == ("statement", "press_conference", "minutes", None)


def test_render(spark, routed):
    t = Tables(spark, routed)
    reqs = plans.requests(t, ["alpha", "qwen_small"]).collect()
    by = {(r.doc_id, r.model_key, r.prompt_key): r for r in reqs}
    r = by[(1, "qwen_small", "macro_sentiment")]
    assert (r.max_tokens, r.temperature, r.status, r.model_id) == (8000, 0.0, "ok", "vendor/qwen")
    assert r.message == "Score the topics. text 0"
    assert by[(1, "alpha", "macro_sentiment")].max_tokens == 1000
    assert by[(20, "alpha", "macro_sentiment")].status == "error: no text"
    assert by[(21, "alpha", "macro_sentiment")].message is None
    hashes = {r.request_hash for r in reqs}
    assert len(hashes) == len(reqs)


def test_annotation_coverage(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("coverage"))
    # Documents and model replies made up for the test, including an unparseable reply.
    docs = [
        (1, "statement", date(2020, 1, 1), "text one"),
        (2, "minutes", date(2020, 2, 1), "text two"),
        (2, "minutes", date(2020, 2, 1), "text two"),  # an exact copy
        (3, "minutes", date(2020, 3, 1), " \n "),
    ]
    rows = [
        reply(1, "alpha", "macro_sentiment", {}),
        reply(1, "alpha", "policy_layer", {"Hawkish_Dovish_Stance": 1}),
        reply(1, "beta", "macro_sentiment", "not json"),
        reply(1, "beta", "policy_layer", {"Hawkish_Dovish_Stance": 0}),
        reply(2, "alpha", "macro_sentiment", None, day=1, error="timeout"),
        reply(2, "alpha", "macro_sentiment", {}, day=2),
        reply(3, "alpha", "macro_sentiment", {}),
    ]
    write_tables(spark, folder, annotation_input=docs, model_responses=rows)
    got = [tuple(r) for r in plans.annotation_coverage(spark, folder).collect()]
    assert got == [
        ("minutes", "alpha", 2, 4, 2, 0, 1, 1, 0, 0.0),
        ("minutes", "beta", 2, 4, 0, 0, 2, 2, 0, 0.0),
        ("statement", "alpha", 1, 2, 2, 0, 0, 0, 1, 100.0),
        ("statement", "beta", 1, 2, 1, 1, 0, 0, 0, 0.0),
    ]


def test_usage_and_cost(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("usage"))
    big = (1_000_000, 500_000)
    rows = [
        reply(1, "alpha", "macro_sentiment", {}, tokens=big),
        reply(1, "beta", "macro_sentiment", {}, tokens=big),
        reply(1, "qwen_small", "macro_sentiment", {}, tokens=big),
        reply(2, "alpha", "macro_sentiment", "not json", day=2, tokens=(10, 5)),
        reply(2, "alpha", "macro_sentiment", "not json", day=2, tokens=(10, 5)),  # replayed row
        reply(3, "alpha", "macro_sentiment", None, day=3, error="timeout"),
        reply(4, "zeta", "macro_sentiment", {}, tokens=(7, None)),
    ]
    write_tables(spark, folder, model_responses=rows, annotation_input=[(1, "statement", None, "x")])
    usage = {r.model_key: tuple(r)[1:] for r in plans.token_usage(spark, folder).collect()}
    assert usage == {
        "alpha": (2, 1_000_010, 500_005), "beta": (1, 1_000_000, 500_000),
        "qwen_small": (1, 1_000_000, 500_000), "zeta": (1, 7, 0),
    }
    cost = {r.model_key: r.cost for r in plans.token_cost(spark, folder).collect()}
    assert cost["beta"] == Decimal("1.8750")
    assert cost["qwen_small"] == Decimal("0.0000") and cost["zeta"] == Decimal("0.0000")
    assert cost["alpha"] == Decimal("0.2700")  # 1,500,015 tokens x 0.18 / 1e6 = 0.2700027
    by_type = {(r.routed_type, r.model_key): r.calls for r in plans.cost_by_doc_type(spark, folder).collect()}
    assert by_type == {("statement", "alpha"): 1, ("statement", "beta"): 1, ("statement", "qwen_small"): 1,
                       (None, "alpha"): 1, (None, "zeta"): 1}
    summary = {(r.model_key, r.prompt_key): tuple(r)[2:] for r in plans.annotation_run_summary(spark, folder).collect()}
    assert summary[("alpha", "macro_sentiment")] == (3, 1, 1, 1, 3)


def test_sketches_against_exact(spark, sf001):
    t = Tables(spark, sf001)
    rows = t.model_responses.distinct().where("input_tokens is not null").select("model_key", "input_tokens").collect()
    for r in plans.approx_token_percentiles(spark, sf001).collect():
        values = sorted(x.input_tokens for x in rows if x.model_key == r.model_key)
        assert r.n == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = -(-q * len(values) // 1)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * len(values) + 1e-9
    exact = {}
    for r in t.model_responses.selectExpr(
        "model_key", "trunc(to_date(received_at), 'month') as month", "doc_id"
    ).collect():
        exact.setdefault((r.model_key, r.month), set()).add(r.doc_id)
    for r in plans.approx_distinct_documents(spark, sf001).collect():
        assert r.n_docs == len(exact[(r.model_key, r.month)])


def made_up_score(model_id, message, max_tokens, temperature):
    """A stand-in model for the test: fails for one document, answers the rest."""
    if "fail me" in message:
        raise RuntimeError("upstream error")
    return {"raw": json.dumps({"Policy_Disagreement": 0, "Short_Justification": "ok"}),
            "input_tokens": len(message), "output_tokens": 3}


def test_annotate_resumes(spark, tmp_path_factory, scratch):
    folder = str(tmp_path_factory.mktemp("annotate"))
    docs = [(1, "minutes", None, "fine"), (2, "minutes", None, "fail me"), (3, "minutes", None, "")]
    prior = [reply(1, "alpha", "macro_sentiment", {"Inflation": {"Mention": 0}})]
    write_tables(spark, folder, annotation_input=docs, model_responses=prior)
    # Two documents with text, two models, two minutes prompts, one reply already stored.
    assert plans.pending_annotations(spark, folder).count() == 7
    out = plans.annotate_pending(spark, folder, made_up_score, f"{scratch}/responses", calls_per_second=1000.0)
    got = out.collect()
    assert len(got) == 7
    assert sorted((r.doc_id, r.error is None) for r in got) == [(1, True)] * 3 + [(2, False)] * 4
    assert all(r.error.startswith("RuntimeError") for r in got if r.doc_id == 2)
    # Resume: with the new replies stored, only the failed document is still pending.
    merged = f"{scratch}/merged"
    os.makedirs(merged)
    for name in ("doc_sources", "annotator_models", "prompt_routes", "annotation_input"):
        Tables(spark, folder).__getattr__(name).write.parquet(f"{merged}/{name}.parquet")
    Tables(spark, folder).model_responses.unionByName(out).write.parquet(f"{merged}/model_responses.parquet")
    left = {(r.doc_id, r.prompt_key, r.attempts) for r in plans.pending_annotations(spark, merged).collect()}
    assert {d for d, _, _ in left} == {2}
    assert all(a >= 1 for _, _, a in left)
