"""A hidden Markov language model over words, trained on the whole collection.

Latent states emit word classes (from a word's first byte, last two bytes and length),
and a class emits its words with add-one smoothed counts of the training texts:
``p(word | state) = p(class | state) * p(word | class)``. Class tables have a fixed size;
word counts grow with the collection and stay distributed.

Baum-Welch runs as one Spark job per round: tasks add up expected counts over their
texts, and only the summed tables reach the driver. Likelihoods come from the scaled
forward recursion over whole texts. To keep long texts parallel, the recursion runs
over all pieces of ``PIECE`` words at once, from every state, and the pieces' transfer
matrices are then chained text by text, which gives the same value.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsignals.llm.blocks import MESSAGES, REPLIES, Dealt, answer, block_of, bucket_count
from docsignals.llm.words import Words, mix, split_words, text_blocks
from docsignals.sources.storage import new_work_dir

STATES = 8
CLASSES = 2048
ROUNDS = 5
PIECE = 64
END = np.uint64(1)  # the token after the last word of a text
_COUNT = [("key", "<u8"), ("class", "<u2"), ("count", "<i8")]


@dataclass
class HiddenMarkov:
    start: np.ndarray  # K
    move: np.ndarray  # K x K, from a state to the next
    emit: np.ndarray  # K x C

    @classmethod
    def initial(cls, states: int = STATES, classes: int = CLASSES) -> HiddenMarkov:
        """States that differ by fixed noise, each likely to follow itself."""
        emit = np.random.default_rng(7).gamma(1.0, size=(states, classes)) + 0.2
        move = np.full((states, states), 0.1 / max(1, states - 1))
        np.fill_diagonal(move, 0.9 if states > 1 else 1.0)
        return cls(np.full(states, 1 / states), move, emit / emit.sum(axis=1, keepdims=True))

    @classmethod
    def from_counts(cls, counts: np.ndarray, states: int, classes: int) -> HiddenMarkov:
        """Maximum likelihood of expected counts, smoothed so that nothing is impossible."""
        start, move, emit = np.split(counts + 0.01, [states, states + states * states])
        move, emit = move.reshape(states, states), emit.reshape(states, classes)
        return cls(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=1, keepdims=True))

    def expected_counts(self, classes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Baum-Welch counts over pieces of a class sequence, as one vector."""
        states = len(self.start)
        order = np.argsort(first - last, kind="stable")
        first, lengths = first[order], (last - first)[order]
        table = np.ascontiguousarray(self.emit.T)
        alphas, seen = [], []
        for t in range(int(lengths.max(initial=0))):
            here = classes[first[: np.searchsorted(-lengths, -t, side="left")] + t]
            alpha = (alphas[-1][: len(here)] @ self.move if t else self.start) * table[here]
            alphas.append(alpha / alpha.sum(axis=1, keepdims=True))
            seen.append(here)
        move, emit = np.zeros((states, states)), np.zeros((states, self.emit.shape[1]))
        start = np.zeros(states)
        later = np.zeros((0, states))  # emission times backward value of the next word
        for t in range(len(alphas) - 1, -1, -1):
            beta = np.ones_like(alphas[t])
            beta[: len(later)] = later @ self.move.T
            share = alphas[t] * beta
            scale = share.sum(axis=1, keepdims=True)
            if len(later):
                move += (alphas[t][: len(later)] / scale[: len(later)]).T @ later
            share /= scale
            for state in range(states):
                emit[state] += np.bincount(seen[t], share[:, state], minlength=emit.shape[1])
            start = share.sum(axis=0)
            later = table[seen[t]] * beta
            later /= later.sum(axis=1, keepdims=True)
        return np.concatenate([start, (move * self.move).ravel(), emit.ravel()])

    def log_likelihoods(self, classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Natural logarithm of each sequence's probability; sequence i spans offsets i to i + 1."""
        first, last, owner = pieces(offsets)
        order = np.argsort(first - last, kind="stable")
        lengths, begins = (last - first)[order], first[order]
        opening = np.isin(begins, offsets[:-1])
        states = len(self.start)
        table = np.ascontiguousarray(self.emit.T)
        transfer = np.broadcast_to(np.eye(states), (len(first), states, states)).copy()
        logs = np.zeros(len(first))
        for t in range(int(lengths.max(initial=0))):
            count = int(np.searchsorted(-lengths, -t, side="left"))
            step = (transfer[:count].reshape(-1, states) @ self.move).reshape(-1, states, states)
            if t == 0:
                step[opening] = np.eye(states)  # the first word of a text follows no other
            step *= table[classes[begins[:count] + t]][:, None, :]
            scale = step.max(axis=(1, 2))
            transfer[:count] = step / scale[:, None, None]
            logs[:count] += np.log(scale)
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        total = np.zeros(len(offsets) - 1)
        message = np.broadcast_to(self.start, (len(total), states)).copy()
        piece = np.arange(len(owner)) - np.searchsorted(owner, owner)
        by_turn = np.argsort(piece, kind="stable")
        for members in np.split(by_turn, np.flatnonzero(np.diff(piece[by_turn])) + 1) if len(owner) else ():
            docs, rows = owner[members], place[members]
            message[docs] = np.einsum("nk,nkj->nj", message[docs], transfer[rows])
            scale = message[docs].sum(axis=1)
            message[docs] /= scale[:, None]
            total[docs] += logs[rows] + np.log(scale)
        return total


def pieces(offsets: np.ndarray, size: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut sequences into pieces of ``size``: first and last position, and the sequence of each."""
    lengths = np.diff(offsets)
    counts = -(-lengths // size)
    owner = np.repeat(np.arange(len(lengths)), counts)
    first = offsets[:-1][owner] + size * (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts))
    return first, np.minimum(first + size, offsets[1:][owner]), owner


def word_classes(words: Words, classes: int = CLASSES) -> np.ndarray:
    """Class of each word but the last of all, which is kept for the end of a text."""
    if not len(words.starts):
        return np.zeros(0, dtype=np.int64)
    data = words.data.astype(np.uint64)
    size = words.ends - words.starts
    shape = data[words.starts] | data[words.ends - 1] << np.uint64(8) | data[np.maximum(words.ends - 2, words.starts)] << np.uint64(16)
    return (mix(shape | np.minimum(size, 12).astype(np.uint64) << np.uint64(24)) % np.uint64(classes - 1)).astype(np.int64)


def _tokens(texts: pa.Array, classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of each token, an end after every text, and the texts' offsets."""
    words = split_words(texts, lower=True)
    ends = words.offsets[1:]
    hashes = np.insert(words.hashes(), ends, END)
    return hashes, np.insert(word_classes(words, classes), ends, classes - 1), words.offsets + np.arange(len(words.offsets))


def train(texts: DataFrame, rounds: int = ROUNDS, states: int = STATES, classes: int = CLASSES) -> HiddenMarkov:
    """Baum-Welch over all texts; each round reads them once."""
    model = HiddenMarkov.initial(states, classes)
    for _ in range(rounds):

        def count(batches: Iterator[pa.RecordBatch], model: HiddenMarkov = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros(states + states * states + states * classes)
            for block in text_blocks(batches, limit=1 << 20):
                _, kinds, offsets = _tokens(block["text"], classes)
                first, last, _ = pieces(offsets)
                total += model.expected_counts(kinds, first, last)
            cells = np.flatnonzero(total)
            yield pa.record_batch({"cell": cells, "value": total[cells]})

        sums = texts.mapInArrow(count, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
        counts = np.zeros(states + states * states + states * classes)
        for cell, value in sums.collect():  # one row for each cell of the fixed-size tables
            counts[cell] = value
        model = HiddenMarkov.from_counts(counts, states, classes)
    return model


def _count_rule(records: np.ndarray) -> np.ndarray:
    _, inverse = np.unique(records["key"], return_inverse=True)
    return np.bincount(inverse, records["count"]).astype(np.int64)[inverse]


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of each text under a model learnt from the rows not held out.

    Tokens are the lower-cased (A-Z) words and one end. Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (add-one smoothed single words) and ``score`` (the hidden Markov model). A null text is
    an empty one, with its end as only token. Other columns are ignored; rows that share an
    id are scored one by one.
    """
    spark = docs.sparkSession
    buckets = bucket_count(spark)
    rows = docs.select(
        block_of(F.col(id_column), spark).alias("block"),
        F.col(id_column).alias("doc_id"),
        F.col(text_column).alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    model = train(rows.where("not held_out").select("text"))

    def vocabulary(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of a block as places in its own vocabulary, with classes and training counts."""
        hashes, kinds, sizes = [], [], []
        for piece in text_blocks(table.select(["text"]).to_batches()):
            tokens, kind, offsets = _tokens(piece["text"], CLASSES)
            hashes.append(tokens)
            kinds.append(kind.astype(np.uint16))
            sizes.append(np.diff(offsets))
        sizes, kinds = np.concatenate(sizes), np.concatenate(kinds)
        keys, firsts, inverse = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        trained = np.repeat(~np.asarray(table["held_out"].combine_chunks()), sizes)
        return keys, kinds[firsts], inverse, kinds, np.bincount(inverse[trained], minlength=len(keys)), np.r_[0, np.cumsum(sizes)]

    def order(table: pa.Table) -> pa.Table:
        return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])

    def send(table: pa.Table) -> pa.Table:
        keys, kinds, _, _, counts, _ = vocabulary(order(table))
        records = np.zeros(len(keys), dtype=_COUNT)
        records["key"], records["class"], records["count"] = keys, kinds, counts
        return Dealt(keys, buckets).send(table["block"][0].as_py(), records)

    path = new_work_dir(spark, "word-counts")
    messages = rows.groupBy("block").applyInArrow(send, MESSAGES)
    answer(messages, _COUNT, _count_rule, _class_totals).write.parquet(path)
    replies = spark.read.schema(f"{REPLIES}, totals binary").parquet(path)
    totals = np.zeros((2, CLASSES), dtype=np.int64)
    for (part,) in replies.where("totals is not null").select("totals").toLocalIterator():  # one small table a bucket
        totals += np.frombuffer(part, dtype=np.int64).reshape(2, CLASSES)
    seen, distinct = totals
    size = np.log10(int(seen.sum()) + int(distinct.sum()) + 1)
    class_size = np.log10(seen + distinct + 1)
    train_tokens = int(seen.sum())

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        table = order(table)
        keys, _, inverse, kinds, _, offsets = vocabulary(table)
        counts = Dealt(keys, buckets).receive(replies, np.int64)[inverse]
        logs = np.log10(counts + 1)
        base, within = (np.add.reduceat(logs - x, offsets[:-1]) for x in (size, class_size[kinds]))
        hidden = np.concatenate(
            [model.log_likelihoods(kinds[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in _slices(offsets)]
        )
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "held_out": table["held_out"],
                "n_tokens": np.diff(offsets),
                "n_known": np.add.reduceat((counts > 0).astype(np.int64), offsets[:-1]),
                "train_tokens": np.full(len(table), train_tokens),
                "base_score": base,
                "score": within + hidden / np.log(10),
            }
        )

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return rows.groupBy("block").cogroup(replies.select("block", "bucket", "reply").groupBy("block")).applyInArrow(score, schema)


def _slices(offsets: np.ndarray, tokens: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Runs of sequences with about ``tokens`` tokens, at least one sequence each."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + tokens, side="right")) - 1)
        yield first, last
        first = last


def _class_totals(records: np.ndarray) -> bytes:
    """Training tokens and distinct training words of each class in a bucket."""
    _, firsts, inverse = np.unique(records["key"], return_index=True, return_inverse=True)
    counts = np.bincount(inverse, records["count"])
    kinds = records["class"][firsts]
    return np.stack([np.bincount(kinds, w, minlength=CLASSES) for w in (counts, counts > 0)]).astype(np.int64).tobytes()
