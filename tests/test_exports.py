"""Wide export round trips and CSV cell survival."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from docsignals.operators.exports import ensure_columns
from docsignals.plans import annotation as plans
from docsignals.sources.files import read_csv_dataset, write_csv_dataset
from docsignals.sources.tables import Tables


def test_csv_cells_survive(spark, scratch):
    rows = [(1, ""), (2, None), (3, "a\nb"), (4, " padded "), (5, '"q", \'r\''), (6, "line\r\nbreak"), (7, "NA"),
            (8, '{"Mention": 1, "Importance": "Major"}'), (9, "\\n")]
    df = spark.createDataFrame(rows, "id int, s string")
    write_csv_dataset(df, scratch)
    back = dict((r.id, r.s) for r in read_csv_dataset(spark, scratch, "id int, s string").collect())
    assert back == dict(rows)


def test_wide_round_trip(spark, sf001):
    wide = plans.widen_annotations(spark, sf001)
    t = Tables(spark, sf001)
    original = plans.wide_annotations(t)
    assert wide.columns == original.columns
    cols = [c for c in wide.columns if c != "doc_date"]
    assert sorted(map(tuple, wide.select(cols).collect()), key=lambda r: r[0]) == sorted(
        map(tuple, original.select(cols).collect()), key=lambda r: r[0])
    long_back = {tuple(r) for r in plans.unwiden_annotations(spark, sf001).collect()}
    docs = t.annotation_input.select("doc_id").distinct()
    expected = {
        tuple(r) for r in plans.current_annotations(t).where(F.col("model_key").isin("alpha", "beta"))
        .join(docs, "doc_id", "left_semi").select("doc_id", "model_key", "category", "payload").collect()
    }
    assert long_back == expected


def test_ensure_columns(spark):
    df = spark.createDataFrame([(1, "kept")], "doc_id bigint, alpha_Labor string")
    out = ensure_columns(df, ["alpha_Labor", "alpha_Growth"])
    assert out.columns == ["doc_id", "alpha_Labor", "alpha_Growth"]
    assert tuple(out.first()) == (1, "kept", None)


def test_widen_keeps_existing_cells(spark):
    docs = spark.createDataFrame([(1, "statement", date(2020, 1, 1), "t", "prior")],
                                 "doc_id bigint, doc_type string, doc_date date, text string, alpha_Labor string")
    replies = spark.createDataFrame(
        [(1, "alpha", "macro_sentiment", "ok", '{"Labor": {"Mention": 1}, "Growth": {"Mention": 0}}'),
         (1, "alpha", "policy_layer", "json_error", "{")],
        "doc_id bigint, model_key string, prompt_key string, status string, clean string")
    from docsignals.operators.exports import widen_annotations

    row = widen_annotations(docs, replies, ["alpha"]).first()
    assert (row.alpha_Labor, row.alpha_Growth, row.alpha_Inflation) == ("prior", '{"Mention":0}', None)
    assert (row.alpha_Policy_Layer, row.alpha_Macro_Justification) == (None, None)
