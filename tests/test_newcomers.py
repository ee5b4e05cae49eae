"""New documents on their way into the annotation dataset. The replies are made up for the tests."""

from __future__ import annotations

import os

from docsignals.plans.catalogue import build_catalogue
from docsignals.plans.newcomers import annotate_new_documents
from docsignals.sources.tables import TABLE_SCHEMAS, Tables


def test_two_runs_end_like_one_and_send_nothing_twice(spark, sf0001, tmp_path, scratch):
    def score(model_id, message, max_tokens, temperature):
        return {"raw": "{}", "input_tokens": 1, "output_tokens": 1}

    def failing(model_id, message, max_tokens, temperature):
        raise TimeoutError("no answer")

    t = Tables(spark, sf0001)
    for name in TABLE_SCHEMAS:
        if name == "raw_files":
            t.raw_files.where("hash(doc_id) % 2 = 0").write.parquet(f"{tmp_path}/{name}.parquet")
        else:
            os.symlink(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    fast = {"calls_per_second": 0}
    failed = annotate_new_documents(spark, str(tmp_path), scratch, failing, **fast).collect()
    first = annotate_new_documents(spark, str(tmp_path), scratch, score, **fast).collect()
    assert first and {r.n_replies for r in failed} == {0} and {r.doc_id for r in failed} == {r.doc_id for r in first}
    both = annotate_new_documents(spark, sf0001, scratch, score, **fast).collect()
    assert set(first) < set(both)
    whole = annotate_new_documents(spark, sf0001, f"{scratch}/whole", score, **fast).collect()
    assert sorted(str((*r[:3], r[4])) for r in both) == sorted(str((*r[:3], r[4])) for r in whole)

    catalogue = build_catalogue(spark, sf0001).collect()
    assert sorted(r.doc_id for r in catalogue) == sorted(r.source_id for r in both)
    ids = {r.doc_id for r in both}
    assert len(ids) == len(both) and not ids & {r.doc_id for r in t.annotation_input.select("doc_id").collect()}
    expected = {"statement": 4, "minutes": 4, "press_conference": 6}
    assert all(r.n_replies == expected.get(r.doc_type, 2) for r in both)
    answered = spark.read.parquet(f"{scratch}/replies").where("error is null")
    assert answered.count() == sum(r.n_replies for r in both)
