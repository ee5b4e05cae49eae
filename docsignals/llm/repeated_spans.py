"""Remove passages that an earlier document, or an earlier place, already holds.

Every run of ``width`` words is an edge of a De Bruijn graph, from its first to its
last ``width - 1`` words. Edges that occur twice or more form paths; where every
occurrence of an edge has the same neighbour, the path does not branch, and all its
edges occur at the same places. Such a path is compacted to one record with its source
coordinate, and the earliest coordinate of each path keeps its words.

Three exchanges do this, each smaller than the text:

1. anchors (the least hash of any ``ANCHOR`` words within a window; equal windows have
   equal anchors) tell which windows can repeat at all;
2. those windows, as edges, learn whether they repeat and whether they branch;
3. the compacted paths learn whether an earlier document has them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsignals.llm.blocks import MESSAGES, Dealt, answer, block_of, bucket_count, runs
from docsignals.llm.words import block_words, mix, span_hashes, split_words, text_blocks, window_hashes

ANCHOR = 8
WINDOW_WORDS = 20
_EDGE = [("key", "<u4"), ("after", "<u4"), ("before", "<u4")]
_PATH = [("key", "<u8"), ("check", "<u8"), ("doc", "<i8")]
_SEEN, _FORKS, _MERGES = 1, 2, 4


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each run of ``width`` values, by doubling."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return values if size == width else pick(values[: len(values) - (width - size)], values[width - size :])


def _same(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """For each run, the value that all its members share, or 0."""
    least = np.minimum.reduceat(values, firsts)
    return np.where(least == np.maximum.reduceat(values, firsts), least, 0)


def _anchor_rule(records: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(records["key"], return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _edge_rule(records: np.ndarray) -> np.ndarray:
    order = np.argsort(records["key"], kind="stable")
    firsts = runs(records["key"][order])
    sizes = np.diff(np.r_[firsts, len(order)])
    state = _SEEN * (sizes > 1) + _FORKS * (_same(records["after"][order], firsts) == 0)
    state += _MERGES * (_same(records["before"][order], firsts) == 0)
    out = np.empty(len(order), dtype=np.uint8)
    out[order] = np.repeat(state, sizes)
    return out


def _path_rule(records: np.ndarray) -> np.ndarray:
    """Whether another document with a smaller id holds the path."""
    order = np.lexsort((records["doc"], records["check"], records["key"]))
    later = np.ones(len(order), dtype=bool)
    later[order[runs(records["key"][order], records["check"][order])]] = False
    return later


@dataclass
class _Paths:
    first: np.ndarray  # first word of each path
    last: np.ndarray  # word after its last
    earlier: np.ndarray  # an earlier place of this block has it
    keys: np.ndarray
    checks: np.ndarray


class _Block:
    """The windows of one block of documents, step by step."""

    def __init__(self, docs: pa.Table, width: int, few: int, more: int) -> None:
        self.docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.width, self.few, self.more = width, few, more
        self.words, self.offsets = block_words(self.docs)
        self.doc_end = np.repeat(self.offsets[1:], np.diff(self.offsets))
        self.doc_start = np.repeat(self.offsets[:-1], np.diff(self.offsets))

    def anchors(self) -> Dealt:
        count = max(0, len(self.words) - self.width + 1)
        inside = np.arange(count) + self.width <= self.doc_end[:count]
        reach = self.width - ANCHOR + 1
        grams = window_hashes(self.words, ANCHOR) | np.uint64(1)
        least = _sliding(grams, reach, np.minimum) if count else np.zeros(0, dtype=np.uint64)
        least[~inside] = 0
        padded = np.zeros(count + 2 * (reach - 1), dtype=np.uint64)
        padded[reach - 1 : reach - 1 + count] = least
        chosen = grams == _sliding(padded, reach, np.maximum) if count else np.zeros(0, dtype=bool)
        self.anchor_keys, counts = np.unique(grams[chosen] if count else grams[:0], return_counts=True)
        self.anchor_twice, self.least = counts > 1, least
        return Dealt(self.anchor_keys, self.few)

    def edges(self, dealt: Dealt, replies: pa.Table) -> tuple[Dealt, np.ndarray]:
        repeated = self.anchor_twice | dealt.receive(replies, np.bool_)
        firsts = runs(self.least)
        known = self.least[firsts] > 0
        flags = np.zeros(len(firsts), dtype=bool)
        flags[known] = repeated[np.searchsorted(self.anchor_keys, self.least[firsts][known])]
        self.at = np.flatnonzero(np.repeat(flags, np.diff(np.r_[firsts, len(self.least)])))
        marks = (mix(self.words) >> np.uint64(32)).astype(np.uint32) | np.uint32(4)
        marks = np.r_[marks, np.uint32(1)]
        after = np.where(self.at + self.width < self.doc_end[self.at], marks[np.minimum(self.at + self.width, len(self.words))], 1)
        before = np.where(self.at > self.doc_start[self.at], marks[self.at - 1], 2)
        hashes = window_hashes(self.words, self.width)[self.at]
        order = np.argsort(hashes, kind="stable")
        firsts = runs(hashes[order])
        sizes = np.diff(np.r_[firsts, len(order)])
        self.edge = np.empty(len(order), dtype=np.int64)
        self.edge[order] = np.repeat(np.arange(len(firsts)), sizes)
        self.edge_twice = sizes > 1
        records = np.zeros(len(firsts), dtype=_EDGE)
        keys = hashes[order][firsts]
        if len(firsts):
            records["key"] = keys & np.uint64(0xFFFFFFFF)
            records["after"] = _same(after[order], firsts)
            records["before"] = _same(before[order], firsts)
        return Dealt(keys, self.more), records

    def paths(self, dealt: Dealt, replies: pa.Table) -> tuple[_Paths, Dealt, np.ndarray]:
        state = dealt.receive(replies, np.uint8)
        state = (state | (_SEEN * self.edge_twice).astype(np.uint8))[self.edge]
        seen = (state & _SEEN) > 0
        at, state = self.at[seen], state[seen]
        begins = np.ones(len(at), dtype=bool)
        begins[1:] = (at[1:] != at[:-1] + 1) | ((state[:-1] & _FORKS) > 0) | ((state[1:] & _MERGES) > 0)
        firsts = np.flatnonzero(begins)
        first, last = at[firsts], at[np.r_[firsts[1:], len(at)] - 1] + self.width if len(at) else at
        keys, checks = (span_hashes(self.words, first, last, seed) for seed in (1, 2))
        order = np.lexsort((first, checks, keys))
        kept = order[runs(keys[order], checks[order])]
        earlier = np.ones(len(first), dtype=bool)
        earlier[kept] = False
        self.kept = np.sort(kept)
        doc_ids = np.asarray(self.docs["doc_id"].combine_chunks().fill_null(np.iinfo(np.int64).max))
        records = np.zeros(len(kept), dtype=_PATH)
        records["key"], records["check"] = keys[self.kept], checks[self.kept]
        records["doc"] = doc_ids[np.searchsorted(self.offsets, first[self.kept], side="right") - 1]
        return _Paths(first, last, earlier, keys, checks), Dealt(keys[self.kept], self.few), records

    def removed_words(self, paths: _Paths, dealt: Dealt, replies: pa.Table) -> np.ndarray:
        later = paths.earlier
        later[self.kept] = dealt.receive(replies, np.bool_)
        change = np.zeros(len(self.words) + 1, dtype=np.int64)
        np.add.at(change, paths.first[later], 1)
        np.add.at(change, paths.last[later], -1)
        return np.cumsum(change[:-1]) > 0


def _cut(texts: pa.Array, removed: np.ndarray) -> pa.Array:
    """Texts without the removed words and the blanks after them."""
    words = split_words(texts)
    ends = np.flatnonzero(np.diff(words.offsets))
    following = np.r_[words.starts[1:], len(words.data)] if len(words.starts) else words.starts
    sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(texts), 0), dtype=np.int64)
    text_ends = np.cumsum(sizes + 1)
    following[words.offsets[ends + 1] - 1] = text_ends[ends] - 1
    change = np.zeros(len(words.data) + 1, dtype=np.int8)
    np.add.at(change, words.starts[removed], 1)
    np.add.at(change, following[removed], -1)
    keep = np.cumsum(change[:-1], dtype=np.int8) == 0
    keep[text_ends - 1] = False
    offsets = np.r_[0, np.cumsum(keep)[text_ends - 1]]
    data = words.data[keep]
    out = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
    return pa.compute.if_else(texts.is_null(), None, out.cast(pa.string()))


def remove_repeated_spans(docs: DataFrame, width: int = WINDOW_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Drop each word that lies in a run of ``width`` words found earlier.

    Earlier means in a document with a smaller id, or further up in the same document;
    runs are judged on the texts as given. Words are split at spaces and the ASCII
    control blanks. All columns stay, the text holds what is left with its own spacing,
    and ``n_words`` and ``n_removed`` (which replace columns of those names) count the
    words before and the words dropped. A null text stays null with no words. Rows that
    share an id are ordered by text; a null id comes last.
    """
    spark = docs.sparkSession
    few, more = bucket_count(spark, 0.25), bucket_count(spark, 0.5)  # anchors and paths are fewer than edges
    others = [c for c in docs.columns if c not in (id_column, text_column, "n_words", "n_removed")]
    rest = F.struct(*(F.col(f"`{c}`") for c in others)) if others else F.lit(0)
    blocks = docs.select(
        block_of(F.col(id_column), spark).alias("block"),
        F.col(id_column).cast("long").alias("doc_id"),
        F.col(text_column).alias("text"),
        rest.alias("rest"),
    )

    def number(table: pa.Table) -> int:
        return table["block"][0].as_py()

    def send_anchors(table: pa.Table) -> pa.Table:
        block = _Block(table, width, few, more)
        dealt = block.anchors()
        return dealt.send(number(table), (block.anchor_keys & np.uint64(0xFFFFFFFF)).astype("<u4").view([("key", "<u4")]))

    def step(replies: pa.Table, name: int) -> pa.Table:
        return replies.filter(pa.compute.equal(replies["step"], name))

    def send_edges(table: pa.Table, replies: pa.Table) -> pa.Table:
        block = _Block(table, width, few, more)
        dealt, records = block.edges(block.anchors(), step(replies, 1))
        return dealt.send(number(table), records)

    def send_paths(table: pa.Table, replies: pa.Table) -> pa.Table:
        block = _Block(table, width, few, more)
        dealt, _ = block.edges(block.anchors(), step(replies, 1))
        _, dealt, records = block.paths(dealt, step(replies, 2))
        return dealt.send(number(table), records)

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        block = _Block(table, width, few, more)
        dealt, _ = block.edges(block.anchors(), step(replies, 1))
        paths, dealt, _ = block.paths(dealt, step(replies, 2))
        removed = block.removed_words(paths, dealt, step(replies, 3))
        texts, done = [], 0
        for piece in text_blocks(block.docs.select(["text"]).to_batches()):
            rows = len(piece)
            first, last = block.offsets[[done, done + rows]]
            texts.append(_cut(piece["text"], removed[first:last]))
            done += rows
        sums = np.r_[0, np.cumsum(removed)][block.offsets]
        return pa.table(
            {
                "doc_id": block.docs["doc_id"],
                "text": pa.chunked_array(texts, pa.string()),
                "n_words": np.diff(block.offsets),
                "n_removed": np.diff(sums),
                "rest": block.docs["rest"],
            }
        )

    def with_step(replies: DataFrame, name: int) -> DataFrame:
        return replies.withColumn("step", F.lit(name))

    def cogroup(replies: DataFrame):
        return blocks.groupBy("block").cogroup(replies.groupBy("block"))

    replies = with_step(answer(blocks.groupBy("block").applyInArrow(send_anchors, MESSAGES), [("key", "<u4")], _anchor_rule), 1)
    edges = answer(cogroup(replies).applyInArrow(send_edges, MESSAGES), _EDGE, _edge_rule)
    replies = replies.union(with_step(edges, 2))
    paths = answer(cogroup(replies).applyInArrow(send_paths, MESSAGES), _PATH, _path_rule)
    replies = replies.union(with_step(paths, 3))
    schema = T.StructType(
        [
            T.StructField("doc_id", T.LongType()),
            T.StructField("text", T.StringType()),
            T.StructField("n_words", T.LongType()),
            T.StructField("n_removed", T.LongType()),
            blocks.schema["rest"],
        ]
    )
    out = cogroup(replies).applyInArrow(cut, schema)
    columns = [
        F.col("doc_id").cast(docs.schema[id_column].dataType).alias(id_column) if c == id_column
        else F.col("text").alias(text_column) if c == text_column
        else F.col("rest").getField(c).alias(c)
        for c in docs.columns
        if c not in ("n_words", "n_removed")
    ]
    return out.select(*columns, "n_words", "n_removed")
