"""Document operators against plain re-computations. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from docsignals.llm.decontamination import find_benchmark_items
from docsignals.llm.language import identify_languages
from docsignals.llm.licenses import find_licenses
from docsignals.llm.mixing import mix_sources
from docsignals.llm.near_duplicates import near_duplicates
from docsignals.llm.quality import grade_documents
from docsignals.llm.repeated_spans import remove_repeated_spans
from docsignals.llm.word_model import score_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_words string, rest string"


def corpus() -> list[tuple]:
    """Random texts with exact and near copies, a shared passage, and odd rows."""
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [" ".join(pick.choices(vocabulary, k=pick.randint(3, 160))) for _ in range(60)]
    shared = " ".join(pick.choices(vocabulary, k=45))
    for i in range(0, 60, 7):
        texts[i] += "\n" + shared + "\t" + " ".join(pick.choices(vocabulary, k=30))
    long = pick.choices(vocabulary, k=200)
    for i in range(12):
        copy = list(long)
        copy[pick.randrange(200)] = f"new{i}"
        texts.append(" ".join(copy))
    texts += [texts[3], texts[3].upper(), "", None, " \n ", "one two", "One two", "it " * 70, "  x y", "w1 " * 4000]
    rows = [(i, t, f"s{i % 5}" if i % 11 else None, "own", "x") for i, t in enumerate(texts)]
    return [*rows, rows[2]]  # and one row twice


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


def lower(text: str | None) -> str:
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def test_repeated_passages(docs):
    seen, expected = set(), []
    for doc_id, text, *_ in sorted(corpus(), key=lambda r: r[0]):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        expected.append((doc_id, len(words), sum(gone), [w for w, g in zip(words, gone) if not g], text is None))
    left = remove_repeated_spans(docs)
    assert left.columns == ["doc_id", "text", "source", "rest", "n_words", "n_removed"]
    found = [(r.doc_id, r.n_words, r.n_removed, WORD.findall(r.text or ""), r.text is None) for r in left.collect()]
    assert sorted(found) == sorted(expected)


def test_near_duplicates(docs):
    sets = []
    for doc_id, text, *_ in corpus():
        words = WORD.findall(lower(text))
        grams = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()
        sets.append((doc_id, grams))
    near = [[j for j, (_, b) in enumerate(sets) if i != j and a and 100 * len(a & b) >= 80 * len(a | b)] for i, (_, a) in enumerate(sets)]
    label = [doc_id for doc_id, _ in sets]
    for _ in sets:
        label = [min([label[i], *(label[j] for j in near[i])]) for i in range(len(sets))]
    expected = [(sets[i][0], len(sets[i][1]), label[i], len(near[i])) for i in range(len(sets))]
    found = [tuple(r) for r in near_duplicates(docs).collect()]
    assert sorted(found) == sorted(expected)


def test_word_model_counts_and_beats_single_words(docs):
    held = F.col("doc_id") % 4 == 1
    found = score_texts(docs, held).collect()
    tokens = {r[0]: [*WORD.findall(lower(r[1])), None] for r in corpus()}
    counts = Counter(w for r in corpus() if r[0] % 4 != 1 for w in tokens[r[0]])
    total = sum(counts.values())
    for r in found:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert r.score < 0
    assert sum(r.score for r in found) > sum(r.base_score for r in found)


def test_source_mix_meets_targets_and_reruns_agree(docs):
    found = mix_sources(docs).collect()
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))
    taken = Counter()
    for r in found:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    targets = {r.source: (r.target, r.source_size) for r in found}
    assert all(abs(taken[s] - t) <= 0.5 and t <= 3 * size for s, (t, size) in targets.items())
    assert math.isclose(sum(t for t, _ in targets.values()), sum(size for _, size in targets.values()))


def test_leaks_are_found_with_other_numbers_and_names(spark):
    question = "If Tom drives 60 km in 2 hours how far does Tom get on the road to the lake in the time that he needs for 5 rests"
    other = question.replace("Tom", "Anna").replace("60", "75")
    broken = question.replace("Tom", "Anna", 1)  # one name stands for two
    rows = [(1, f"first {question} last"), (2, other), (3, broken), (4, "a clean text " * 20), (5, None), (6, "")]
    items = spark.createDataFrame([(9, question), (8, None), (7, "too short")], "item_id long, text string")
    found = find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id, r.verbatim, r.consistent) for r in found} == {(1, 9, True, True), (2, 9, False, True), (3, 9, False, False)}


def test_leaks_are_found_word_for_word_whatever_their_case_length_and_names(spark):
    items = [
        (1, "Who wrote Pride and Prejudice"),
        (2, "Name two rivers"),
        (3, "When Émile met Anna in the old town of Basel they spoke of Paul and of the long way that lay ahead"),
        (4, "From 12 to 15 km"),
    ]
    texts = [f"so {text} then" for _, text in items]
    rows = [(10 * i + n, t) for n, text in enumerate(texts, 1) for i, t in enumerate((text, text.lower(), text.upper()))]
    docs = spark.createDataFrame([*rows, (90, "who wrote pride"), (91, None)], "doc_id long, text string")
    found = find_benchmark_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(10 * i + n, n) for n in (1, 2, 3, 4) for i in range(3)}
    assert all(r.consistent and r.verbatim and r.matched_words == r.item_words for r in found) and len(found) == 12


def test_reparameterised_questions_of_any_length(spark):
    pairs = [
        ("What is 12 + 30", "What is 15 + 31"),
        ("Add 12 to 30", "now add 15 to 31."),
        ("What is 12 plus 30 in total for the shop", "so what is 15 plus 31 in total for the shop"),
        ("Tom Smith pays for 3 of the books", "Anna pays for 5 of the books"),
        ("The river near Basel is how long", "the river near New Orleans is how long"),
    ]
    clean = ["What was 12 + 30", "Adding 12 to 30", "Tom pays for some of the books", "12 30", "Tom Smith"]
    items = spark.createDataFrame([(n, item) for n, (item, _) in enumerate(pairs)], "item_id long, text string")
    rows = [*enumerate(copy for _, copy in pairs), *enumerate(clean, 100)]
    found = find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id, r.verbatim, r.consistent) for r in found} == {(n, n, False, True) for n in range(len(pairs))}
    assert all(r.matched_words == r.item_words for r in found)


def test_license_notices(spark):
    rows = [
        (1, "x y. LICENSED under the Apache License, version 2.0. z"), (2, "Licensed under CC BY-NC 4.0."), (3, "the license of a fisherman"),
        (4, None), (5, ""), (6, "a b c d e f g released under the mit license"),
    ]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.containment) for r in found} == {(1, "Apache-2.0", 1.0), (2, "CC-BY-NC-4.0", 1.0), (6, "MIT", 1.0)}


def test_usual_wordings_of_licenses(spark):
    gnu = "under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    texts = {
        "MIT": "It is licensed under the MIT License.",
        "Apache-2.0": "Licensed under the Apache License 2.0",
        "GPL-2.0-or-later": gnu.format("General Public License", 2),
        "LGPL-3.0-or-later": gnu.format("Lesser General Public License", 3),
        "AGPL-3.0-or-later": gnu.format("Affero General Public License", 3),
        "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "CC0-1.0": "The person has waived all copyright and related or neighboring rights to this work.",
    }
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    assert sorted((r.doc_id, r.license) for r in find_licenses(docs).collect()) == list(enumerate(texts))


def test_languages(spark):
    pick = random.Random(2)
    parts = {"aa": ["tha", "ing", "oul", "wer"], "bb": ["zko", "yvá", "dři", "nek"]}
    rows = []
    for i in range(80):
        lang = ("aa", "bb")[i % 2]
        rows.append((i, " ".join("".join(pick.choices(parts[lang], k=2)) for _ in range(30)), lang))
    rows += [(90, None, "aa"), (91, "12 34 !", "aa"), (92, rows[0][1] + " " + rows[2][1] + " " + rows[1][1], None)]
    found = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") % 5 == 0).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:80])
    assert found[90].lang_pred == found[91].lang_pred == "und"
    assert found[92].lang_pred == "aa" and 0.55 < found[92].score < 0.8 and set(found[92].languages) == {"aa", "bb"}


def test_every_language_of_a_long_text_counts(spark):
    pick = random.Random(4)
    parts = {x: [f"{x}{y}{z}" for y in "aeiou" for z in x] for x in "bcdfgk"}
    rows = [(i, " ".join("".join(pick.choices(parts["bcdfgk"[i % 6]], k=3)) for _ in range(60)), "bcdfgk"[i % 6]) for i in range(60)]
    rows.append((90, " ".join(text for _, text, _ in rows[:5]), None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = next(r for r in identify_languages(docs, F.lit(False)).collect() if r.doc_id == 90)
    assert set(found.languages) == set("bcdfg") and all(0.15 < share < 0.25 for share in found.languages.values())


def test_grades(spark):
    pick = random.Random(3)
    words = [f"w{i}" for i in range(80)]
    rows, grades = [], []
    for i in range(400):
        text = pick.choices(words, k=40)
        grade = i % 3
        text[:4] = {0: ["awful", "junk"], 1: ["junk"], 2: []}[grade] or text[:4]
        rows.append((i, " ".join(text)))
        grades += [(i, grade)] if i < 300 else []
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    graded = grade_documents(docs, spark.createDataFrame([*grades, (None, 1), (5, None)], "doc_id long, grade int")).collect()
    assert len(graded) == 402
    right = [r.kept == (r.doc_id % 3 == 2) for r in graded if 300 <= r.doc_id < 400]
    assert sum(right) >= 95
    none = grade_documents(docs, spark.createDataFrame([], "doc_id long, grade int"))
    assert none.where("kept and expected_grade is null").count() == 402


@pytest.mark.parametrize("operator", [remove_repeated_spans, near_duplicates, mix_sources, find_licenses])
def test_no_documents(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_no_documents_to_learn_from(spark):
    empty = spark.createDataFrame([], SCHEMA + ", lang string")
    assert score_texts(empty, F.lit(False)).count() == identify_languages(empty, F.lit(False)).count() == 0
    assert find_benchmark_items(empty, spark.createDataFrame([], "item_id long, text string")).count() == 0
