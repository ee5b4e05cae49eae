"""Upkeep of the wide annotation dataset. Replies and texts are made up for the tests."""

from __future__ import annotations

from datetime import date

from tables import reply, topic, write_tables

from docsignals.plans.annotation import widen_annotations
from docsignals.plans.dataset import update_annotation_dataset
from docsignals.sources.files import write_csv_dataset
from docsignals.sources.storage import list_versions

DAY = date(2020, 1, 29)


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_values_stay_and_gaps_are_filled(spark, tmp_path, scratch):
    macro = {"Inflation": topic(1, "Major", 1, 1), "Labor": topic(0, None, None, None)}
    folder = write_tables(
        spark, str(tmp_path),
        annotation_input=[(1, "statement", DAY, "new text"), (2, "minutes", None, "two\nlines")],
        model_responses=[reply(1, "alpha", "macro_sentiment", macro), reply(2, "alpha", "macro_sentiment", macro)],
    )
    known = [(1, "statement", DAY, 'old\n"text"', "by hand", "", "checked"), (7, "speech", DAY, "gone from the input", None, None, None)]
    schema = "doc_id bigint, doc_type string, doc_date date, text string, alpha_Inflation string, alpha_Labor string, `own note` string"
    write_csv_dataset(spark.createDataFrame(known, schema), f"{scratch}/v=1")
    first = update_annotation_dataset(spark, folder, scratch, ["alpha"])
    by_id = {r.doc_id: r for r in first.collect()}
    none = '{"Mention":0,"Importance":null,"Current_Condition":null,"Outlook":null}'
    assert first.columns[:7] == [c.strip("`") for c in ("doc_id", "doc_type", "doc_date", "text", "alpha_Inflation", "alpha_Labor", "own note")]
    assert (by_id[1].text, by_id[1].alpha_Inflation, by_id[1].alpha_Labor, by_id[1]["own note"]) == ('old\n"text"', "by hand", none, "checked")
    assert by_id[2].text == "two\nlines" and by_id[2].alpha_Labor == none and by_id[2]["own note"] is None
    assert by_id[7].alpha_Growth is None and len(by_id) == 3
    assert sorted(map(str, update_annotation_dataset(spark, folder, scratch, ["alpha"]).collect())) == sorted(map(str, first.collect()))
    assert list_versions(spark, scratch) == [1, 2, 3]


def test_a_dataset_from_nothing_is_the_wide_export(spark, sf0001, scratch):
    made = update_annotation_dataset(spark, sf0001, scratch)
    wide = widen_annotations(spark, sf0001)
    assert sorted(map(str, made.select(wide.columns).collect())) == sorted(map(str, wide.collect()))
