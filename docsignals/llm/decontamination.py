"""Find benchmark questions in documents, word for word and with other numbers and names.

A text is read in three ways. As lower-cased words, it finds plain copies, however short the
question or many its names. For changed copies, numbers, names and units become typed
placeholders, so that a question and its re-parameterised copy share their template. A name is
a run of words with a capital that the benchmark never writes small; since the first word of a
sentence may be a name or not, one reading takes it for a name and one does not. Windows of
each reading are joined by hash. A match holds when the slots agree: each value of the question
must stand for one value throughout the document's copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsignals.llm.words import split_words, text_blocks, window_hashes

WINDOW_WORDS = 13
LITERAL = 0.5  # least share of words in a template window that are no placeholder
LITERAL_WORDS = 2  # and their least number: "Name of 12" says too little
ITEM_BYTES = 16 << 20  # benchmark text that one pass over the documents looks for
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles g kg mg gram grams kilogram kilograms pound pounds ounce ounces "
    "ton tons l ml liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days week "
    "weeks month months year years percent cent cents dollar dollars euro euros degree degrees meter meters metre metres "
    "centimeter centimeters kilometer kilometers mph kmh watt watts volt volts joule joules newton newtons"
).split()
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (11, 12, 13))
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[0x30:0x3A] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[[*b".!?:"]] = True


def _lowered(texts: pa.Array) -> pa.Array:
    try:
        return pc.utf8_lower(texts)
    except pa.ArrowInvalid:  # a text holds bytes that are no UTF-8
        raw = texts.cast(pa.large_binary()).to_pylist()
        return pc.utf8_lower(pa.array([None if t is None else t.decode("utf-8", "replace") for t in raw], pa.string()))


@dataclass
class Reading:
    """Texts as a sequence of units: single words, or runs of words that are one name."""

    kinds: np.ndarray  # hash of each unit, or the type of a placeholder
    values: np.ndarray  # hash of what the unit says
    starts: np.ndarray  # its first word, and the number of all words at the end
    offsets: np.ndarray  # text i has units offsets[i] to offsets[i + 1]


def _unit_hashes() -> np.ndarray:
    return split_words(pa.array([" ".join(UNITS)])).hashes()


def _contains(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def readings(texts: pa.Array, small: np.ndarray | None = None) -> tuple[list[Reading], np.ndarray]:
    """The three readings of the texts: plain, first words as names, first words as they are.

    ``small`` are the hashes of words that are no names, in order; by default, and returned, those
    that the texts themselves write without a capital. Signs around words do not count.
    """
    whole = split_words(texts)
    words = whole.trimmed()
    plain = split_words(_lowered(texts)).trimmed().hashes()
    first = words.data[words.starts]
    following = words.data[np.minimum(words.starts + 1, words.ends - 1)]
    capital = ((first >= 0x41) & (first <= 0x5A)) | ((first == 0xC3) & (following >= 0x80) & (following <= 0x9E))
    if small is None:
        small = np.unique(plain[~capital])
    places = np.flatnonzero(capital)
    named = np.zeros(len(plain), dtype=bool)
    named[places[~_contains(small, plain[places])]] = True
    begins = np.zeros(len(plain) + 1, dtype=bool)
    begins[1:] = _STOP[whole.data[whole.ends - 1]]
    begins[words.offsets] = True
    kinds = np.where(np.isin(plain, _unit_hashes()), _UNIT, plain)
    kinds = np.where(_DIGIT[first], _NUMBER, kinds)
    out = [Reading(plain, plain, np.arange(len(plain) + 1), words.offsets)]
    for names in (named, named & ~begins[:-1]):
        single = np.ones(len(plain) + 1, dtype=bool)
        single[1:-1] = ~(names[1:] & names[:-1])
        single[words.offsets] = True
        starts = np.flatnonzero(single[:-1])
        values = np.add.reduceat(plain, starts) if len(starts) else plain
        out.append(Reading(np.where(names, _NAME, kinds)[starts], values, np.r_[starts, len(plain)], np.searchsorted(starts, words.offsets)))
    return out, small


def _windows(text: Reading, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the windows that lie within one text and hold enough literal words, and their hashes."""
    hashes = window_hashes(text.kinds, width)
    slots = np.r_[0, np.cumsum(text.kinds < 16)]
    slots = slots[width:] - slots[:-width] if len(hashes) else slots[:0]
    places = np.arange(len(hashes))
    ends = np.repeat(text.offsets[1:], np.diff(text.offsets))[: len(hashes)]
    literal = (slots == 0) | ((slots <= width * (1 - LITERAL)) & (width - slots >= LITERAL_WORDS))
    kept = (places + width <= ends) & literal
    return places[kept], hashes[kept]


def _by_width(items: Reading, width: int) -> list[tuple]:
    """Windows of the items in the order of their hashes; items shorter than ``width`` are one window."""
    sizes = np.diff(items.offsets)
    out = []
    for size in sorted(set(np.minimum(sizes[sizes > 0], width).tolist())):
        places, hashes = _windows(items, size)
        item = np.searchsorted(items.offsets, places, side="right") - 1
        own = np.minimum(sizes[item], width) == size
        order = np.argsort(hashes[own], kind="stable")
        out.append((size, hashes[own][order], places[own][order], item[own][order]))
    return out


def _shared(by_width: list[tuple], docs: Reading) -> Iterator[tuple[int, np.ndarray]]:
    """Width and rows of text, item, place in the texts and place in the items of the windows that both hold."""
    for width, hashes, places, items in by_width:
        if not len(hashes):
            continue
        at, seen = _windows(docs, width)
        first = np.searchsorted(hashes, seen)
        hit = np.flatnonzero(hashes[np.minimum(first, len(hashes) - 1)] == seen)
        first, at = first[hit], at[hit]
        counts = np.searchsorted(hashes, seen[hit], side="right") - first
        same = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        text = np.searchsorted(docs.offsets, at, side="right") - 1
        yield width, np.stack([np.repeat(text, counts), items[same], np.repeat(at, counts), places[same]], axis=1)


class Templates:
    """Windows of some benchmark items, for lookup."""

    def __init__(self, ids: list, texts: pa.Array, width: int) -> None:
        self.ids = ids
        self.width = width
        self.items, self.small = readings(texts)
        self.windows = [_by_width(items, width) for items in self.items]
        self.sizes = np.diff(self.items[0].offsets)

    def matches(self, texts: pa.Array) -> list[tuple[int, int, int, bool, bool]]:
        """Text, item, matched words of the item, and whether the slots agree and are the same."""
        docs, _ = readings(texts, self.small)
        # units of the item that one copy covers; all windows of a copy lie at one distance from the item
        copies: dict[tuple[int, int], dict[tuple[int, int], set[int]]] = {}
        for way, (windows, doc) in enumerate(zip(self.windows, docs)):
            for width, rows in _shared(windows, doc):
                if way == 0 and width < self.width:  # the whole item: one plain copy tells as much as many
                    rows = rows[np.unique(rows[:, :2], axis=0, return_index=True)[1]]
                for text, item, mine, theirs in rows.tolist():
                    copies.setdefault((text, item), {}).setdefault((way, mine - theirs), set()).update(range(theirs, theirs + width))
        out = []
        for (text, item), found in sorted(copies.items()):
            judged = []  # agree, matched words, same values, and the copy's place in the texts
            for (way, shift), covered in found.items():
                theirs = np.fromiter(covered, dtype=np.int64)
                items, doc = self.items[way], docs[way]
                pairs = np.unique(np.stack([items.values[theirs], doc.values[theirs + shift]]), axis=1)
                agree = len(np.unique(pairs[0])) == pairs.shape[1]
                words = int((items.starts[theirs + 1] - items.starts[theirs]).sum())
                place = doc.starts[theirs.min() + shift], doc.starts[theirs.max() + shift + 1]
                judged.append((agree, words, bool((pairs[0] == pairs[1]).all()), *place))
            # what lies within a copy whose slots disagree in any reading, and covers no more of the item, is no copy
            broken = [(words, begin, end) for agree, words, _, begin, end in judged if not agree]
            best = max(c for c in judged if not c[0] or not any(n >= c[1] and begin <= c[3] and c[4] <= end for n, begin, end in broken))
            out.append((text, item, best[1], best[0], best[2]))
        return out


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Documents that hold a passage of a benchmark item, one row for each pair.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``. A match is a
    window of ``width`` words, or the whole item where it is shorter: the same words in any
    case, or the same template, where a name of several words counts as one. Null and empty
    items are not looked for. Returns ``doc_id``, ``item_id``, ``matched_words``, ``item_words``, ``verbatim`` (all slots hold the item's own values)
    and ``consistent``; only consistent matches are contamination. A benchmark too large for
    one pass is looked for in several, each with ``ITEM_BYTES`` of its text.
    """
    kinds = [t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, matched_words int, item_words int, verbatim boolean, consistent boolean"
    out = docs.sparkSession.createDataFrame([], schema)
    for number, (shared, item_type) in enumerate(_passes(docs, benchmark, width)):

        def search(batches: Iterator[pa.RecordBatch], shared=shared, item_type=item_type) -> Iterator[pa.RecordBatch]:
            sizes = shared.value.sizes
            for block in text_blocks(batches):
                found = shared.value.matches(block["text"])
                texts, items, words, agree, same = zip(*found) if found else ((),) * 5
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"].take(pa.array(texts, pa.int64())),
                        "item_id": pa.array([shared.value.ids[i] for i in items], item_type),
                        "matched_words": pa.array(words, pa.int32()),
                        "item_words": pa.array([int(sizes[i]) for i in items], pa.int32()),
                        "verbatim": pa.array(same, pa.bool_()),
                        "consistent": pa.array(agree, pa.bool_()),
                    }
                )

        found = docs.select("doc_id", "text").mapInArrow(search, schema)
        out = found if number == 0 else out.union(found)
    return out


def drop_benchmark_items(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``docs``, with all their columns, without those that hold a consistent match of any item.

    Documents are judged as they are read, so no text is shuffled. See ``find_benchmark_items``.
    """
    for shared, _ in _passes(docs, benchmark, width):

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for block in text_blocks(batches):
                kept = np.ones(block.num_rows, dtype=bool)
                kept[[text for text, _, _, agree, _ in shared.value.matches(block["text"]) if agree]] = False
                yield block.filter(pa.array(kept))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def _passes(docs: DataFrame, benchmark: DataFrame, width: int) -> Iterator[tuple[Broadcast, pa.DataType]]:
    """The benchmark's windows in parts of bounded size, one for each pass over the documents."""
    items = benchmark.where("text is not null").select("item_id", "text")
    passes = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toArrow()
        templates = Templates(part["item_id"].to_pylist(), part["text"].combine_chunks(), width)
        yield docs.sparkSession.sparkContext.broadcast(templates), part["item_id"].type
