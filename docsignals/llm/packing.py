"""Pack documents into training sequences of a fixed length.

Each document becomes its token ids and an end id. Documents are placed by the
sum-of-squares rule: of all open sequences that have room, and a new one, take the
placement after which the squared counts of open sequences per remaining gap add up to
least. That keeps many different gaps open, so that most sequences fill up exactly.

A task packs the documents it reads, where they are. Only pieces of sequences that it could
not fill go on, as lengths without text, to be packed with those of other tasks.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsignals.llm.words import text_blocks
from docsignals.sources.storage import new_work_dir

KNOWN_WORDS = 1 << 20  # words whose ids a worker remembers
MARKS = b".,;:!?"  # at the end of a word
HELD_TOKENS = 1 << 24  # tokens in open sequences of one task
PIECES_PER_GROUP = 50_000
SIZE = 3  # place of the length in a piece
PLACED = "key long, length long, sequence_id long, offset long"


class WordTokens:
    """Token ids of texts as little-endian 32-bit numbers.

    Where a tokenizer drops blanks and reads each word by itself, a distinct word is
    tokenized once; other tokenizers get whole texts.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        letter, marks, *joined = self._ids([b"a", MARKS, b"a a", b" a\n\ta ", b"a" + MARKS])
        self.by_word = joined == [letter * 2, letter * 2, letter + marks]
        self.known: dict[bytes, bytes] = {}

    def _ids(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch([t.decode(errors="replace") for t in texts], add_special_tokens=False)
        return [np.array(f.ids, dtype="<u4").tobytes() for f in found]

    def _learn(self, words: set[bytes]) -> None:
        """Tokenize new words: those of letters as one text, which takes a fraction of the time."""
        plain = [word for word in words if word.decode(errors="replace").isalpha()]
        found = self.tokenizer.encode(b" ".join(plain).decode(), add_special_tokens=False)
        owners = np.array(found.word_ids, dtype=np.int64)
        if len(plain) and owners[-1] + 1 == len(plain):  # each word is one unit of the tokenizer
            ids = np.array(found.ids, dtype="<u4").tobytes()
            edges = (4 * np.searchsorted(owners, np.arange(len(plain) + 1))).tolist()
            self.known.update(zip(plain, (ids[a:b] for a, b in zip(edges, edges[1:]))))
            words = words.difference(plain)
        rest = list(words)
        self.known.update(zip(rest, self._ids(rest)))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if not self.by_word:
            return self._ids(texts)
        words = [text.split() for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = {word for row in words for word in row if word not in self.known}
        ending = {word: stem for word in new if (stem := word.rstrip(MARKS)) != word and stem[-1:].isalpha()}
        parts = new.difference(ending) | set(ending.values()) | {word[len(stem) :] for word, stem in ending.items()}
        self._learn({part for part in parts if part not in self.known})
        self.known.update((word, self.known[stem] + self.known[word[len(stem) :]]) for word, stem in ending.items())
        return [b"".join([self.known[word] for word in row]) for row in words]


@lru_cache(maxsize=1)
def _word_tokens(definition: str) -> WordTokens:
    """One tokenizer for all tasks of a worker."""
    return WordTokens(definition)


class SquaredGaps:
    """Sequences being filled, by the room that each has left."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.counts = np.zeros(length + 1, dtype=np.int64)
        self.open: dict[int, list[list]] = {}

    def add(self, item: object, size: int) -> list | None:
        """Place an item; returns the items of its sequence, in order, if that is full now."""
        counts, length = self.counts, self.length
        # half the change of the sum: one sequence leaves its gap and enters a smaller one
        change = counts[: length - size] - counts[size:length] + 1.0
        change[:1] = 0.5 - counts[size : size + 1]
        change[counts[size:length] == 0] = np.inf
        best = int(change.argmin()) if len(change) else 0
        if len(change) and change[best] <= counts[length - size] + 0.5:
            gap = size + best
            items = self.open[gap].pop()
            counts[gap] -= 1
        else:
            gap, items = length, []
        items.append(item)
        if gap == size:
            return items
        counts[gap - size] += 1
        self.open.setdefault(gap - size, []).append(items)
        return None

    def unfilled(self) -> list[list]:
        return [items for same in self.open.values() for items in same]


def _fill(keys: list[int], sizes: list[int], length: int, last: bool) -> tuple[list[list], list[list]]:
    """Full sequences and the others, each a list of (key, size).

    The ``last`` packing has to close all: it takes long pieces first and packs those of
    unfilled sequences again for as long as that fills more.
    """
    left, full = list(zip(keys, sizes)), []
    while True:
        bins = SquaredGaps(length)
        left.sort(key=(lambda item: (-item[1], item[0])) if last else None)
        done = [items for key, size in left if (items := bins.add((key, size), size))]
        full += done
        if not last or not done:
            return full, bins.unfilled()
        left = [item for items in bins.unfilled() for item in items]


def _packer(length: int, last: bool, first_id: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def pack(group: tuple, table: pa.Table) -> pa.Table:
        full, others = _fill(table["key"].to_pylist(), table["length"].to_pylist(), length, last)
        rows, number = [], first_id + (group[0].as_py() << 32)
        for closed, sequences in ((True, full), (last, others)):
            for items in sequences:
                offset = 0
                for key, size in items:
                    rows.append((key, size, *((number, offset) if closed else (None, None))))
                    offset += size
                number += 1
        names = ("key", "length", "sequence_id", "offset")
        return pa.table({n: pa.array([r[i] for r in rows], pa.int64()) for i, n in enumerate(names)})

    return pack


def _place(loose: DataFrame, length: int) -> DataFrame:
    """Sequence and offset of loose pieces (``key``, ``length``), packed in groups, then in fewer."""
    spark = loose.sparkSession
    rounds, left, last = [], loose.count(), False
    while left:
        groups = -(-left // PIECES_PER_GROUP)
        last = last or groups == 1
        pack = _packer(length, last, len(rounds) + 1 << 58)
        path = new_work_dir(spark, "packing")
        group = F.pmod(F.xxhash64("key"), F.lit(groups))
        loose.groupBy(group.alias("group")).applyInArrow(pack, PLACED).write.parquet(path)
        placed = spark.read.schema(PLACED).parquet(path)
        rounds.append(placed.where("sequence_id is not null"))
        loose = placed.where("sequence_id is null").select("key", "length")
        before, left = left, loose.count()
        last = left > before / 2  # most pieces do not fit each other: another round closes all
    rounds = rounds or [spark.createDataFrame([], PLACED)]
    return reduce(DataFrame.union, rounds).drop("length")


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of at most ``length`` tokens.

    ``tokenizer`` is the definition of a tokenizer as JSON text. Only documents longer than a
    sequence are cut, into pieces of full length and a rest. Returns one row for each piece:
    ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length``,
    ``ids`` (little-endian 32-bit numbers), ``sequence_id`` and ``offset`` within it. A null or
    empty text is its end id alone; rows that share an id or have none are documents of their own.
    """
    docs = docs.select("doc_id", "text")
    columns = "piece int, start long, length long, ids binary, key long, sequence_id long, offset long"
    end = np.array([end_id], dtype="<u4").tobytes()
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task = _word_tokens(tokenizer), TaskContext.get().partitionId()
        bins, held, pieces, sequences = SquaredGaps(length), 0, task << 32, task << 32
        for batch in text_blocks(batches):
            id_type, rows = batch["doc_id"].type, []
            texts = batch["text"].fill_null("").cast(pa.large_binary()).to_pylist()
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), words.encode(texts)):
                ids += end
                for piece, start in enumerate(range(0, len(ids) // 4, length)):
                    part = ids[4 * start : 4 * (start + length)]
                    size = len(part) // 4
                    full = bins.add((doc_id, piece, start, size, part, pieces), size)
                    held += size - (length if full else 0)
                    pieces += 1
                    if full:
                        rows += [(*item, sequences, offset) for item, offset in zip(full, _offsets(full))]
                        sequences += 1
            if held > HELD_TOKENS:
                rows += [(*item, None, None) for items in bins.unfilled() for item in items]
                bins, held = SquaredGaps(length), 0
            yield _pieces(rows, id_type)
        if held:
            yield _pieces([(*item, None, None) for items in bins.unfilled() for item in items], id_type)

    path = new_work_dir(docs.sparkSession, "packing")
    docs.mapInArrow(pack, f"doc_id {doc_type}, {columns}").write.parquet(path)
    packed = docs.sparkSession.read.schema(f"doc_id {doc_type}, {columns}").parquet(path)
    loose = packed.where("sequence_id is null")
    placed = loose.drop("sequence_id", "offset").join(_place(loose.select("key", "length"), length), "key")
    return packed.where("sequence_id is not null").drop("key").unionByName(placed.drop("key"))


def _offsets(items: list[tuple]) -> list[int]:
    return list(accumulate((item[SIZE] for item in items[:-1]), initial=0))


def _pieces(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    long = pa.int64()
    names = ("doc_id", "piece", "start", "length", "ids", "key", "sequence_id", "offset")
    types = (id_type, pa.int32(), long, long, pa.binary(), long, long, long)
    return pa.record_batch({n: pa.array([row[i] for row in rows], t) for i, (n, t) in enumerate(zip(names, types))})
