"""Remove from one kind of document what it quotes from another."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_AT_ONCE = 16  # a text takes many times its size while it is a list of words


def cut_lines(text: str, quoted: list[str], min_words: int) -> tuple[int, list[str]]:
    """Number of words in ``text``, and those outside every copy of a whole line of the quoted texts."""
    words = text.split()
    joined = f" {' '.join(words)} "
    lines = {tuple(line.split()) for other in quoted for line in other.split("\n")}
    covered = bytearray(len(joined))
    for line in lines:
        if len(line) < max(min_words, 1):
            continue
        pattern = f" {' '.join(line)} "
        done, at = 0, joined.find(pattern)
        while at >= 0:
            begin, end = max(at + 1, done), at + len(pattern) - 1
            covered[begin:end] = b"\1" * (end - begin)
            done, at = end, joined.find(pattern, at + 1)
    kept, place = [], 1
    for word in words:
        if not covered[place]:
            kept.append(word)
        place += len(word) + 1
    return len(words), kept


def cut_batches(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Cut the texts of record batches with an id, a text and its quoted texts, a few rows at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS_AT_ONCE):
            ids, texts, others = batch.slice(first, ROWS_AT_ONCE).columns
            sizes, embedded, left = [], [], []
            for text, quoted in zip(texts, others):
                n, kept = cut_lines(text.as_py() or "", quoted.as_py() or [], min_words)
                sizes.append(n)
                embedded.append(n - len(kept))
                left.append(" ".join(kept))
            columns = [ids, pa.array(sizes, pa.int64()), pa.array(embedded, pa.int64()), pa.array(left, pa.string())]
            yield pa.record_batch(columns, names=["doc_id", "n_words", "n_embedded", "text"])


def without_statements(minutes: DataFrame, statements: DataFrame, min_words: int = 5) -> DataFrame:
    """Minutes without the statements of their meeting, so that their signals do not count twice.

    Both have doc_id and text; they belong together when date and issuer, the second and third
    part of the id, are equal. A word is embedded when it lies in a copy of a whole line of a
    statement, however the minutes break it; lines of under ``min_words`` words do not count.
    Returns doc_id, n_words, n_embedded and the remaining words, joined by one space.
    """
    meeting = F.slice(F.split("doc_id", "_"), 2, 2).alias("meeting")
    quoted = statements.select(meeting, "text").groupBy("meeting").agg(F.collect_set("text").alias("quoted"))
    rows = minutes.select("doc_id", "text", meeting).join(quoted, "meeting", "left").select("doc_id", "text", "quoted")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return cut_batches(batches, min_words)

    return rows.mapInArrow(cut, "doc_id string, n_words bigint, n_embedded bigint, text string")
