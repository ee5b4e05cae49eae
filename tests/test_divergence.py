"""Annotator comparison on a hand-derived case, and its properties."""

from __future__ import annotations

from datetime import date

import pytest
from tables import reply, topic, write_tables

from docsignals.plans import annotation as plans
from docsignals.sources.tables import Tables


@pytest.fixture(scope="module")
def case(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("divergence"))
    docs = [
        (1, "statement", date(2020, 1, 29), "text one"),
        (2, "minutes", date(2020, 3, 15), "text two"),
        (3, "press_conference", date(2020, 4, 29), "text three"),
        (3, "press_conference", date(2020, 4, 29), "text three"),  # an exact copy
    ]
    empty = topic(0, None, None, None)
    a_macro = {1: {"Inflation": topic(1, "Major", 1, 1), "Labor": empty},
               2: {"Inflation": topic(1, "Major", -1, 0)},
               3: {"Inflation": topic(1, "Minor", 0, None)}}
    b_macro = {1: {"Inflation": topic(1, "Minor", 1, None), "Labor": empty},
               2: {"Inflation": topic(1, "Major", "-1", 0.0)},
               3: {}}
    rows = []
    for d in (1, 2, 3):
        rows.append(reply(d, "alpha", "macro_sentiment", {**a_macro[d], "Short_Justification": "a"}))
        rows.append(reply(d, "beta", "macro_sentiment", {**b_macro[d], "Short_Justification": "b"}))
    rows += [
        reply(1, "alpha", "policy_layer", {"Hawkish_Dovish_Stance": 1, "Forward_Guidance": 0}),
        reply(1, "beta", "policy_layer", {"Hawkish_Dovish_Stance": 2, "Forward_Guidance": 0}),
        reply(2, "alpha", "policy_disagreement", {"Policy_Disagreement": 1}),
        reply(2, "beta", "policy_disagreement", {"Policy_Disagreement": 1}),
        reply(3, "alpha", "policy_layer", {"Hawkish_Dovish_Stance": -2, "Forward_Guidance": None}),
        reply(3, "beta", "policy_layer", {"Hawkish_Dovish_Stance": -2, "Forward_Guidance": None}),
        reply(3, "alpha", "policy_disagreement", {"Policy_Disagreement": 0}),
        reply(3, "beta", "policy_disagreement", '{"Policy_Disagreement": 0'),
        reply(9, "alpha", "policy_layer", {"Hawkish_Dovish_Stance": 2, "Forward_Guidance": 2}),  # not an input doc
    ]
    return write_tables(spark, folder, annotation_input=docs, model_responses=rows)


def test_by_field(spark, case):
    got = [tuple(r) for r in plans.divergence_by_field(spark, case).collect()]
    assert got == [
        ("Inflation", "Outlook", 2, 2, 100.0),
        ("Inflation", "Importance", 2, 3, 66.7),
        ("Policy_Disagreement", "Policy_Disagreement", 1, 2, 50.0),
        ("Policy_Layer", "Hawkish_Dovish_Stance", 1, 2, 50.0),
        ("Inflation", "Current_Condition", 1, 3, 33.3),
        ("Inflation", "Mention", 1, 3, 33.3),
        ("Labor", "Mention", 0, 1, 0.0),
        ("Policy_Layer", "Forward_Guidance", 0, 1, 0.0),
    ]


def test_by_doc_type_and_overall(spark, case):
    by_type = [tuple(r) for r in plans.divergence_by_doc_type(spark, case).collect()]
    assert by_type == [("press_conference", 4, 5, 80.0), ("statement", 3, 7, 42.9), ("minutes", 1, 5, 20.0)]
    assert tuple(plans.divergence_overall(spark, case).first()) == (17, 8, 6, 47.1)
    assert plans.divergent_cases(spark, case).count() == 6


def test_by_month(spark, case):
    got = [tuple(r) for r in plans.divergence_by_month(spark, case).collect()]
    assert got == [(date(2020, 1, 1), 3, 7, 42.9), (date(2020, 3, 1), 1, 5, 20.0), (date(2020, 4, 1), 4, 5, 80.0)]


def test_swap_and_self(spark, case):
    ab = {(r.doc_id, r.category, r.field): r for r in plans.comparisons(spark, case, "alpha", "beta").collect()}
    ba = {(r.doc_id, r.category, r.field): r for r in plans.comparisons(spark, case, "beta", "alpha").collect()}
    assert ab.keys() == ba.keys()
    for k, r in ab.items():
        assert (r.value_a, r.value_b, r.diverge) == (ba[k].value_b, ba[k].value_a, ba[k].diverge)
    assert plans.comparisons(spark, case, "alpha", "alpha").where("diverge").count() == 0


def test_review_queue(spark, case):
    got = [tuple(r)[:2] + tuple(r)[4:] for r in plans.review_queue(spark, case, 2).collect()]
    # doc 3: four one-sided values; doc 1: Importance, Outlook and stance 1 vs 2
    assert got == [(1, 3, 4, 0), (2, 1, 3, 1)]


def test_kappa_matches_brute_force(spark, case):
    rows = [r for r in plans.comparisons(spark, case).collect() if r.value_a is not None and r.value_b is not None]
    expected = {}
    for key in {(r.category, r.field) for r in rows}:
        grp = [r for r in rows if (r.category, r.field) == key]
        n = len(grp)
        po = sum(r.value_a == r.value_b for r in grp) / n
        vals = {r.value_a for r in grp} | {r.value_b for r in grp}
        pe = sum((sum(r.value_a == v for r in grp) / n) * (sum(r.value_b == v for r in grp) / n) for v in vals)
        expected[key] = (n, po, pe, None if pe == 1 else (po - pe) / (1 - pe))
    got = {(r.category, r.field): (r.n, r.p_observed, r.p_expected, r.kappa)
           for r in plans.agreement_kappa(spark, case).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k][:1] == v[:1]
        assert got[k][1:3] == pytest.approx(v[1:3])
        assert (got[k][3] is None) == (v[3] is None)
        if v[3] is not None:
            assert got[k][3] == pytest.approx(v[3])


def test_pairwise_includes_default_pair(spark, case):
    pair = {(r.category, r.field): (r.n_diverge, r.n_total)
            for r in plans.pairwise_agreement(spark, case).collect() if (r.model_a, r.model_b) == ("alpha", "beta")}
    single = {(r.category, r.field): (r.n_diverge, r.n_total) for r in plans.divergence_by_field(spark, case).collect()}
    assert pair == single


def test_by_regime(spark, case):
    # Every test document falls in the last configured term.
    assert [tuple(r) for r in plans.divergence_by_regime(spark, case).collect()] == [("Fourth", 8, 17, 47.1)]


def test_regime_signal(spark, case):
    got = [tuple(r) for r in plans.regime_signal(spark, case).collect()]
    assert got == [
        ("Fourth", "alpha", "Inflation", "Current_Condition", 3, 0.0),
        ("Fourth", "alpha", "Inflation", "Outlook", 2, 0.5),
        ("Fourth", "alpha", "Policy_Layer", "Forward_Guidance", 1, 0.0),
        ("Fourth", "alpha", "Policy_Layer", "Hawkish_Dovish_Stance", 2, -0.5),
        ("Fourth", "beta", "Inflation", "Current_Condition", 2, 0.0),
        ("Fourth", "beta", "Policy_Layer", "Forward_Guidance", 1, 0.0),
        ("Fourth", "beta", "Policy_Layer", "Hawkish_Dovish_Stance", 2, 0.0),
    ]


def test_lookup_and_first(spark, case):
    t = Tables(spark, case)
    assert t.annotation_input.count() == 4
    got = plans.lookup_annotations(spark, case, [3, 3, 42]).collect()
    assert {(r.model_key, r.prompt_key) for r in got} == {
        ("alpha", "macro_sentiment"), ("beta", "macro_sentiment"), ("alpha", "policy_layer"),
        ("beta", "policy_layer"), ("alpha", "policy_disagreement"),
    }
    first = plans.first_annotated(spark, case).first()
    assert first.doc_id == 1 and first.policy_disagreement is None and first.growth is None
