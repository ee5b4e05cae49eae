"""Minutes without the statements they quote. The texts are made up for the tests."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa

from docsignals.operators.embedded import cut_batches, cut_lines, without_statements


def covered_words(text: str, quoted: list[str], least: int) -> list[str]:
    words, out = text.split(), set()
    for line in (line.split() for other in quoted for line in other.split("\n")):
        for at in range(len(words) - len(line) + 1):
            if len(line) >= max(least, 1) and words[at : at + len(line)] == line:
                out.update(range(at, at + len(line)))
    return [w for i, w in enumerate(words) if i not in out]


def test_cut_equals_a_plain_search():
    dice = random.Random(3)
    for _ in range(300):
        text = " ".join(dice.choices(["a", "b", "aa", "\n"], k=40))
        quoted = ["\n".join(" ".join(dice.choices(["a", "b", "aa"], k=dice.randrange(5))) for _ in range(3)) for _ in range(2)]
        assert cut_lines(text, quoted, 2) == (len(text.split()), covered_words(text, quoted, 2))


def test_memory_does_not_follow_the_number_of_texts():
    def peak(rows: int) -> int:
        text, line = "They met and all agreed. " + "Others spoke too. " * 300, "They met and all agreed."
        columns = [[f"min_{i}" for i in range(rows)], [text] * rows, [[line]] * rows]
        batch = pa.record_batch(columns, names=["doc_id", "text", "quoted"])
        tracemalloc.start()
        embedded = sum(sum(out["n_embedded"].to_pylist()) for out in cut_batches(iter([batch]), 5))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert embedded == 5 * rows
        return most

    assert peak(500) < 2 * peak(50)


def test_statements_of_the_same_meeting_are_cut(spark):
    minutes = [
        ("min_20200129_b1", "They met. The committee decided to\nkeep its rate. All agreed now"),
        ("min_20200129_b2", "The committee decided to keep its rate."),
        ("min", "One two three four five six"),
        ("min_20200318_b1", None),
    ]
    statements = [
        ("stmt_20200129_b1", "The committee decided to keep  its rate.\nAll agreed"),
        ("stmt", "two three four five six"),
        ("stmt_20200318_b1", None),
    ]
    schema = "doc_id string, text string"
    got = without_statements(spark.createDataFrame(minutes, schema), spark.createDataFrame(statements, schema))
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == {
        "min_20200129_b1": (12, 7, "They met. All agreed now"),
        "min_20200129_b2": (7, 0, "The committee decided to keep its rate."),
        "min": (6, 5, "One"),
        "min_20200318_b1": (0, 0, ""),
    }
