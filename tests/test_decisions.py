"""Final scores, annotator quality, meeting factors and cited topics, on values made up for the test."""

from datetime import date, timedelta

import numpy as np
import pytest
from tables import reply, topic, write_tables

from docsignals.operators import decisions
from docsignals.plans import annotation as plans

VALUES = "doc_id long, model_key string, category string, field string, value string"


def test_human_decisions_come_first(spark):
    compared = spark.createDataFrame(
        [(1, "t", None, "c", "f", "1", "1", False), (1, "t", None, "c", "g", "1", "2", True), (2, "t", None, "c", "f", "0", "0", False),
         (2, "t", None, "c", "g", None, "0", True)],
        "doc_id long, doc_type string, doc_date date, category string, field string, value_a string, value_b string, diverge boolean",
    )
    human = spark.createDataFrame([(1, "h", "c", "f", "9"), (2, "h", "c", "g", "0"), (2, "h", "c", "f", None), (7, "h", "c", "f", "1")], VALUES)
    final = decisions.adjudicate_scores(compared, human)
    got = {(r.doc_id, r.field): (r.value, r.source) for r in final.collect()}
    assert got == {(1, "f"): ("9", "human"), (1, "g"): (None, "open"), (2, "f"): ("0", "agreed"), (2, "g"): ("0", "human")}
    assert [tuple(r) for r in decisions.adjudication_summary(final).collect()] == [("agreed", 1), ("human", 2), ("open", 1)]


def test_annotators_against_truth(spark):
    truth = spark.createDataFrame([(d, "h", "c", "f", v) for d, v in ((1, "1"), (2, "-1"), (3, "0"), (4, "x"))], VALUES)
    model = spark.createDataFrame([(d, "m", "c", "f", v) for d, v in ((1, "1"), (2, "1"), (3, None), (4, "x"), (5, "1"))], VALUES)
    assert [tuple(r) for r in decisions.evaluate_annotators(model, truth).collect()] == [("m", "c", "f", 4, 0.5, 2, 1.0, 1.0)]


def _annotated(spark, folder):
    docs = [(1, "minutes", date(2020, 1, 1), "x"), (2, "minutes", date(2020, 1, 1), "y"), (3, "minutes", None, "z"), (1, "minutes", date(2020, 1, 1), "x")]

    def macro(doc, model, inflation, growth, why):
        return reply(doc, model, "macro_sentiment", {"Inflation": inflation, "Growth": growth, "Short_Justification": why})

    rows = [
        macro(1, "alpha", topic(1, "Major", 2, 0), topic(1, "Minor", 1, None), "Inflation stays high"),
        macro(1, "beta", topic(1, "Major", 0, 0), topic(0, None, 2, None), "PRICES, above all"),
        macro(2, "alpha", topic(1, "Major", -1, 7), topic(1, "Minor", 2, None), "regrowth"),
        macro(2, "beta", topic(1, "Major", -1, 0), topic(1, "Minor", 0, None), "growth"),
        macro(3, "alpha", topic(1, "Major", 2, 2), topic(1, "Minor", 1, 1), "undated"),
    ]
    return write_tables(spark, folder, annotation_input=docs, model_responses=rows)


def test_factors_weigh_documents_equally(spark, tmp_path):
    rows = plans.meeting_factors(spark, _annotated(spark, str(tmp_path))).collect()
    assert [(r.doc_date, r.n_docs) for r in rows] == [(date(2020, 1, 1), 2)]
    # inflation: (2 + 0) / 2 and -1; growth: 1 (the score of an unmentioned topic does not count) and (2 + 0) / 2
    assert (rows[0].inflation_condition, rows[0].inflation_outlook, rows[0].growth_condition, rows[0].stance) == (0.0, 0.0, 1.0, None)


def test_returns_on_factors(spark):
    random = np.random.default_rng(8)
    scores = random.integers(-2, 3, size=(40, len(decisions.FACTORS))).astype(float)
    moves = 0.2 + scores @ np.linspace(-0.3, 0.4, scores.shape[1]) + random.normal(size=40) / 10
    days = [date(2020, 1, 1) + timedelta(i) for i in range(41)]
    schema = "doc_date date, " + ", ".join(f"{name} double" for name in decisions.FACTORS)
    # a missing factor is no signal; the last date has no return
    rows = [(day, *(None if s == 0 else float(s) for s in row)) for day, row in zip(days, [*scores, scores[0]])]
    factors = spark.createDataFrame(rows, schema)
    returns = spark.createDataFrame([*zip(days, moves.tolist()), (days[40], None)], "doc_date date, return double")
    terms = np.c_[np.ones(40), scores]
    slopes, left, *_ = np.linalg.lstsq(terms, moves, rcond=None)
    errors = np.sqrt(left[0] / (40 - 12) * np.linalg.inv(terms.T @ terms).diagonal())
    found = decisions.regress_returns(factors, returns).collect()
    assert [r.term for r in found] == ["intercept", *decisions.FACTORS] and {r.n for r in found} == {40}
    for column, expected in (("coefficient", slopes), ("std_error", errors), ("t_value", slopes / errors)):
        assert [r[column] for r in found] == pytest.approx(expected.tolist())
    dependent = factors.withColumn("stance", factors.guidance * 2)
    for few in (factors.limit(12), dependent, factors.limit(0)):
        found = decisions.regress_returns(few, returns).collect()
        assert len(found) == 12 and {tuple(r[2:]) for r in found} == {(None, None, None)}


def test_cited_topics(spark, tmp_path):
    # document 1 differs most on inflation, which both cite; document 2 on inflation's outlook (7 against 0), which nobody cites
    assert tuple(plans.justification_agreement(spark, _annotated(spark, str(tmp_path))).first()) == (2, 1, 1, 1, 0.5)


def test_pending_work_shuffles_no_texts(spark, tmp_path):
    folder = _annotated(spark, str(tmp_path))
    for job, column in ((plans.pending_annotations, "text"), (plans.backfill_justifications_job, "text"), (plans.token_usage, "raw")):
        plan = job(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
        held = [line for line in plan.splitlines() if "Aggregate" in line or "Join" in line]
        assert held and not [line for line in held if f" {column}#" in line]
