"""Stages of the corpus pipeline on rows that share an id or have none. All texts are made up for the tests."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"


def texts(number: int) -> list[str]:
    pick = random.Random(number)
    return [" ".join(f"w{pick.randrange(5000)}" for _ in range(40)) for _ in range(number)]


def test_documents_without_an_id_or_with_a_shared_one_stay(spark, tmp_path):
    a, b, c, d, e, f = texts(6)
    rows = [(None, a, "s"), (None, b, "s"), (1, c, "s"), (5, c, "s"), (5, d, "s"), (5, d, "s"), (7, e, "s"), (8, e, "s"), (None, f, "s")]
    docs = spark.createDataFrame(rows, SCHEMA)
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    kept = [(None, a), (None, b), (1, c), (5, d), (7, e), (None, f)]
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == sorted(kept, key=str)

    spark.createDataFrame([(1, f), (2, d)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    shared = spark.createDataFrame([*((i, t, "s") for i, t in kept), (5, a, "s")], SCHEMA)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, shared, str(tmp_path))
    assert sorted(((r.doc_id, r.text) for r in clean.collect()), key=str) == sorted([(None, a), (None, b), (1, c), (5, a), (7, e)], key=str)

    spark.createDataFrame([(1, 0.5, False)], "doc_id long, quality double, toxic boolean").write.parquet(f"{tmp_path}/labels.parquet")
    mixed = corpus_pipeline.mix(spark, shared, str(tmp_path))
    assert mixed.columns == ["doc_id", "text", "source", "size", "taken"]
    assert sorted((r.doc_id, r.text, r.taken) for r in mixed.fillna(0, ["doc_id"]).collect()) == sorted((i or 0, t, 40) for i, t in [*kept, (5, a)])


def test_columns_named_like_working_columns_stay(spark, tmp_path):
    names = ["size", "taken", "target", "source_size", "leak", "shared", "number", "n_words", "kept", "component_id", "rest", "n_chars"]
    own = [f"own {n}" for n in names]
    rows = [(i, t, "s", *own, {"a": i}) for i, t in enumerate(texts(8))] + [(3, "again " * 30, "s", *own, {"a": 9}), (9, None, None, *own, None)]
    schema = ", ".join(["doc_id long", "text string", "source string", *(f"{n} string" for n in names[:-1]), "n_chars string", "tags map<string,int>"])
    docs = spark.createDataFrame(rows, schema)
    spark.createDataFrame([(1, "unrelated question of some length")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES:
        for given in (docs, docs.limit(0)):
            left = stage(spark, given, str(tmp_path))
            assert left.columns[: len(docs.columns)] == docs.columns, name
            found = left.collect()
            assert all(r[n] == f"own {n}" for r in found for n in names[:-1]), name
            assert bool(found) == (given is docs)
    assert left.columns[len(docs.columns) :] == ["mix_size", "mix_taken"]
