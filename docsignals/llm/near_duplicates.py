"""Exact similarity join of documents on their word shingles.

Two documents link when their sets of ``SHINGLE_WORDS``-word shingles have a Jaccard
similarity of at least ``SIMILAR`` per cent. The join is a T-occurrence search: a partner
must occur in at least T of a document's inverted lists.

1. Every shingle learns how many documents hold it. Ordered from rare to frequent, two
   linked sets share one of their first ``n - ceil(0.8 n) + 1`` shingles, so only those
   need lists, and only where another document has them too.
2. Documents with equal sets form one class and go on as one.
3. The classes of a list meet at the list's least member. Large meetings are split into
   cells of two chunks each, so that no task holds a whole group.
4. Within a cell, DivideSkip answers each query: the short inverted lists are merged,
   the long ones only probed for the documents that the short ones leave.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsignals.llm.blocks import MESSAGES, Dealt, answer, block_of, bucket_count, runs
from docsignals.llm.components import connected_components
from docsignals.llm.words import block_words, mix, span_hashes, window_hashes
from docsignals.sources.storage import new_work_dir

SHINGLE_WORDS = 5
SIMILAR = 80
CHUNK = 64  # classes of a meeting that go to a cell together
_DF = [("key", "<u4"), ("count", "u1")]
_SET = [("key", "<u8"), ("check", "<u8"), ("doc", "<i8"), ("copies", "<i8")]
_LIST = [("key", "<u8"), ("doc", "<i8")]
_SIZE = [("key", "<u8"), ("count", "<i8")]
_SETS = "block int, doc_id long, n_shingles long, signature binary, rare array<long>, shingles binary"
_CLASSES = "block int, doc_id long, n_shingles long, class long, copies long, rare array<long>, shingles binary"
_CELLS = "meeting long, i int, j int, chunk int, class long, copies long, meetings array<long>, shingles binary"


def _least_shared(size: int | np.ndarray) -> int | np.ndarray:
    """Shingles that a set must share with any partner of at least its similarity."""
    return (SIMILAR * size + 99) // 100


def shingle_sets(words: np.ndarray, offsets: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and their offsets.

    A text with fewer than ``width`` words has its whole sequence as its only shingle.
    """
    grams = window_hashes(words, width)
    sizes = np.diff(offsets)
    short = np.flatnonzero((sizes > 0) & (sizes < width))
    whole = span_hashes(words, offsets[short], offsets[short + 1], 3)
    parts, counts = [], np.zeros(len(sizes) + 1, dtype=np.int64)
    single = dict(zip(short.tolist(), whole))
    for i, (first, size) in enumerate(zip(offsets.tolist(), sizes.tolist())):
        if size >= width:
            part = np.sort(grams[first : first + size - width + 1])
            part = part[np.r_[True, part[1:] != part[:-1]]]
        else:
            part = np.array([single[i]], dtype=np.uint64) if size else grams[:0]
        parts.append(part)
        counts[i + 1] = len(part)
    return np.concatenate(parts) if parts else grams[:0], np.cumsum(counts)


def _df_rule(records: np.ndarray) -> np.ndarray:
    """Eight times the binary logarithm of the documents that hold a shingle: 0 if one does."""
    _, inverse = np.unique(records["key"], return_inverse=True)
    totals = np.bincount(inverse, records["count"])
    return np.minimum(255, np.round(8 * np.log2(np.maximum(totals, 1)))).astype(np.uint8)[inverse]


def _class_rule(records: np.ndarray) -> np.ndarray:
    """Least document and number of documents of each set."""
    order = np.lexsort((records["doc"], records["check"], records["key"]))
    firsts = runs(records["key"][order], records["check"][order])
    sizes = np.diff(np.r_[firsts, len(order)])
    out = np.empty((len(order), 2), dtype=np.int64)
    out[order, 0] = np.repeat(records["doc"][order][firsts], sizes)
    out[order, 1] = np.repeat(np.add.reduceat(records["copies"][order], firsts), sizes)
    return out


def _list_rule(records: np.ndarray) -> np.ndarray:
    """Least member of each list."""
    order = np.lexsort((records["doc"], records["key"]))
    firsts = runs(records["key"][order])
    out = np.empty(len(order), dtype=np.int64)
    out[order] = np.repeat(records["doc"][order][firsts], np.diff(np.r_[firsts, len(order)]))
    return out


def _size_rule(records: np.ndarray) -> np.ndarray:
    _, inverse = np.unique(records["key"], return_inverse=True)
    return np.bincount(inverse, records["count"]).astype(np.int64)[inverse]


def _binaries(data: np.ndarray, offsets: np.ndarray, keep: np.ndarray) -> pa.Array:
    edges = offsets.tolist()
    return pa.array([data[edges[i] : edges[i + 1]].tobytes() if kept else None for i, kept in enumerate(keep)], pa.binary())


def _sorted_words(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return table, *shingle_sets(*block_words(table, lower=True))


def _rare_first(ranks: np.ndarray, shingles: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Shared shingles among those that any partner must meet, rare ones first.

    A list's key is its rank followed by 56 bits of its hash.
    """
    sizes = np.diff(offsets)
    needed = sizes - _least_shared(sizes) + 1
    alone = np.diff(np.r_[0, np.cumsum(ranks == 0)][offsets])
    out = [shingles[:0]] * len(sizes)
    for i in np.flatnonzero((alone < needed) & (sizes > 0)).tolist():
        own = slice(offsets[i], offsets[i + 1])
        keys = np.sort((ranks[own].astype(np.uint64) << np.uint64(56)) | (shingles[own] >> np.uint64(8)))
        out[i] = keys[alone[i] : needed[i]]
    return out


def _search(sets: list[np.ndarray], queries: range, indexed: range) -> list[tuple[int, int]]:
    """Pairs (query, indexed set) of the required similarity, by DivideSkip."""
    sizes = np.array([len(s) for s in sets])
    members = np.repeat(np.arange(len(indexed)), sizes[indexed.start : indexed.stop])
    values = np.concatenate([sets[i] for i in indexed])
    order = np.argsort(values, kind="stable")
    members, values = members[order], values[order]
    firsts = runs(values)
    keys, ends = values[firsts], np.r_[firsts[1:], len(values)]
    found = []
    for query in queries:
        at = np.minimum(np.searchsorted(keys, sets[query]), len(keys) - 1)
        at = at[keys[at] == sets[query]]
        least = _least_shared(int(sizes[query]))
        if len(at) < least:
            continue
        lengths = ends[at] - firsts[at]
        at = at[np.argsort(lengths)]
        long = min(least - 1, int(least / (0.01 * np.log2(lengths.max() + 1) * len(indexed) ** 0.5 + 1)))
        short, probed = (at[: len(at) - long], at[len(at) - long :]) if long else (at, at[:0])
        merged = np.concatenate([members[firsts[x] : ends[x]] for x in short])
        overlap = np.bincount(merged, minlength=len(indexed))
        candidates = np.flatnonzero(overlap >= least - long)
        overlap = overlap[candidates]
        for x in probed if len(candidates) else ():
            entries = members[firsts[x] : ends[x]]
            place = np.minimum(np.searchsorted(entries, candidates), len(entries) - 1)
            overlap += entries[place] == candidates
        union = sizes[query] + sizes[indexed.start + candidates] - overlap
        found += [(query, indexed.start + int(c)) for c in candidates[100 * overlap >= SIMILAR * union]]
    return found


def _search_cell(key: tuple, table: pa.Table) -> pa.Table:
    """Links of one cell: for each class its least linked class here and how many documents it links with."""
    meeting, i, j = (k.as_py() for k in key)
    table = table.sort_by([("chunk", "ascending"), ("class", "ascending")])
    sets = [np.frombuffer(s, dtype="<u8") for s in table["shingles"].to_pylist()]
    half = int(np.sum(np.asarray(table["chunk"]) == i))
    whole = range(len(sets))
    if i == j:
        pairs = [(a, b) for a, b in _search(sets, whole, whole) if a < b]
    else:
        pairs = _search(sets, range(half), range(half, len(sets))) if 0 < half < len(sets) else []
    meetings = [set(m) for m in table["meetings"].to_pylist()]
    classes, copies = table["class"].to_pylist(), table["copies"].to_pylist()
    least, links = list(classes), [0] * len(classes)
    edges = []
    for a, b in pairs:
        if min(meetings[a] & meetings[b]) == meeting:  # a pair that meets twice counts once
            links[a] += copies[b]
            links[b] += copies[a]
            edges.append((a, b))
    root = list(whole)

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in edges:
        a, b = sorted((find(a), find(b)), key=classes.__getitem__)
        root[b] = a
    least = [classes[find(x)] for x in whole]
    kept = [x for x in whole if links[x]]
    return pa.table(
        {
            "a": pa.array([classes[x] for x in kept], pa.int64()),
            "b": pa.array([least[x] for x in kept], pa.int64()),
            "links": pa.array([links[x] for x in kept], pa.int64()),
        }
    )


def _arrays(values: list[np.ndarray]) -> pa.Array:
    return pa.array([v.astype(np.int64) for v in values], pa.list_(pa.int64()))


def _ids(table: pa.Table, name: str = "doc_id") -> np.ndarray:
    return np.asarray(table[name].combine_chunks().fill_null(np.iinfo(np.int64).max))


def _number(table: pa.Table) -> int:
    return table["block"][0].as_py()


def _written(rows: DataFrame, schema: str, name: str) -> DataFrame:
    """Write rows to the checkpoint folder, which cuts their lineage, and read them back."""
    path = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(schema).parquet(path)


def _document_sets(docs: DataFrame, buckets: int) -> DataFrame:
    """Size, signature and rare shared shingles of each document; the set itself where it has some."""

    def send(table: pa.Table) -> pa.Table:
        _, shingles, _ = _sorted_words(table)
        keys, counts = np.unique(shingles, return_counts=True)
        records = np.zeros(len(keys), dtype=_DF)
        records["key"], records["count"] = keys & np.uint64(0xFFFFFFFF), np.minimum(counts, 255)
        return Dealt(keys, buckets).send(_number(table), records)

    def sets(table: pa.Table, replies: pa.Table) -> pa.Table:
        docs, shingles, offsets = _sorted_words(table)
        keys, inverse = np.unique(shingles, return_inverse=True)
        rare = _rare_first(Dealt(keys, buckets).receive(replies, np.uint8)[inverse], shingles, offsets)
        sums = [np.r_[np.uint64(0), np.cumsum(x)][offsets] for x in (shingles, shingles * shingles)]
        signature = np.stack([np.diff(s) for s in sums], axis=1)
        return pa.table(
            {
                "block": docs["block"],
                "doc_id": docs["doc_id"],
                "n_shingles": np.diff(offsets),
                "signature": pa.array([s.tobytes() for s in signature], pa.binary()),
                "rare": _arrays(rare),
                "shingles": _binaries(shingles, offsets, np.array([len(r) > 0 for r in rare], dtype=bool)),
            }
        )

    replies = answer(docs.groupBy("block").applyInArrow(send, MESSAGES), _DF, _df_rule)
    return docs.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(sets, _SETS)


def _set_classes(sets: DataFrame, buckets: int) -> DataFrame:
    """The least document with an equal set, for each document; only that one keeps the set."""

    def distinct(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
        table = table.filter(pa.compute.greater(table["n_shingles"], 0)).sort_by("doc_id")
        signature = np.frombuffer(b"".join(table["signature"].to_pylist()), dtype="<u8").reshape(-1, 2)
        order = np.lexsort((np.arange(len(signature)), signature[:, 1], signature[:, 0]))
        firsts = runs(signature[order, 0], signature[order, 1])
        of = np.empty(len(order), dtype=np.int64)
        of[order] = np.repeat(np.arange(len(firsts)), np.diff(np.r_[firsts, len(order)]))
        return table, signature, order[firsts], of

    def send(table: pa.Table) -> pa.Table:
        docs, signature, firsts, of = distinct(table)
        records = np.zeros(len(firsts), dtype=_SET)
        records["key"], records["check"] = signature[firsts, 0], signature[firsts, 1]
        records["doc"], records["copies"] = _ids(docs)[firsts], np.bincount(of, minlength=len(firsts))
        return Dealt(records["key"], buckets).send(_number(table), records)

    def classes(table: pa.Table, replies: pa.Table) -> pa.Table:
        docs, signature, firsts, of = distinct(table)
        reply = np.frombuffer(Dealt(signature[firsts, 0], buckets).receive(replies, "V16").tobytes(), dtype="<i8").reshape(-1, 2)
        leads = np.zeros(len(of), dtype=bool)
        leads[firsts] = True
        leads &= _ids(docs) == reply[of, 0]
        empty = table.filter(pa.compute.equal(table["n_shingles"], 0))
        blank = pa.nulls(len(empty), pa.int64())
        keep = pa.array(leads)
        return pa.concat_tables(
            [
                docs.select(["block", "doc_id", "n_shingles"])
                .append_column("class", pa.array(reply[of, 0]))
                .append_column("copies", pa.array(reply[of, 1]))
                .append_column("rare", pa.compute.if_else(keep, docs["rare"], None))
                .append_column("shingles", pa.compute.if_else(keep, docs["shingles"], None)),
                empty.select(["block", "doc_id", "n_shingles"])
                .append_column("class", empty["doc_id"])
                .append_column("copies", blank)
                .append_column("rare", pa.nulls(len(empty), pa.list_(pa.int64())))
                .append_column("shingles", pa.nulls(len(empty), pa.binary())),
            ]
        )

    replies = answer(sets.groupBy("block").applyInArrow(send, MESSAGES), _SET, _class_rule)
    return sets.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(classes, _CLASSES)


def _cells(leaders: DataFrame, buckets: int) -> DataFrame:
    """Send each class to the cells of the meetings that its lists lead to."""

    def lists(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
        table = table.sort_by("class")
        entries = table["rare"].combine_chunks()
        counts = np.diff(np.asarray(entries.offsets))
        keys, inverse = np.unique(np.asarray(entries.flatten()).astype(np.uint64), return_inverse=True)
        return table, keys, inverse, np.repeat(np.arange(len(table)), counts)

    def send_lists(table: pa.Table) -> pa.Table:
        classes, keys, inverse, owner = lists(table)
        records = np.zeros(len(keys), dtype=_LIST)
        records["key"], records["doc"] = keys, np.iinfo(np.int64).max
        np.minimum.at(records["doc"], inverse, _ids(classes, "class")[owner])
        return Dealt(_spread(keys), buckets).send(_number(table), records)

    def meet(table: pa.Table, replies: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        """Pairs of a class and a meeting, each once."""
        classes, keys, inverse, owner = lists(table)
        meeting = Dealt(_spread(keys), buckets).receive(replies, np.int64)[inverse]
        pairs = np.unique(np.stack([owner, meeting], axis=1), axis=0)
        return classes, pairs[:, 0], pairs[:, 1]

    def send_sizes(table: pa.Table, replies: pa.Table) -> pa.Table:
        _, _, meeting = meet(table, replies.filter(pa.compute.equal(replies["step"], 1)))
        keys, counts = np.unique(meeting, return_counts=True)
        records = np.zeros(len(keys), dtype=_SIZE)
        records["key"], records["count"] = keys, counts
        return Dealt(_spread(records["key"]), buckets).send(_number(table), records)

    def cells(table: pa.Table, replies: pa.Table) -> pa.Table:
        classes, owner, meeting = meet(table, replies.filter(pa.compute.equal(replies["step"], 1)))
        keys, inverse = np.unique(meeting, return_inverse=True)
        sizes = Dealt(_spread(keys.astype(np.uint64)), buckets).receive(
            replies.filter(pa.compute.equal(replies["step"], 2)), np.int64
        )[inverse]
        kept = np.flatnonzero(sizes > 1)
        owner, meeting, chunks = owner[kept], meeting[kept], -(-sizes[kept] // CHUNK)
        chunk = (_spread(_ids(classes, "class")[owner].astype(np.uint64)) % chunks.astype(np.uint64)).astype(np.int64)
        row = np.repeat(np.arange(len(owner)), chunks)
        other = np.arange(len(row)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
        meetings = _arrays(np.split(meeting, np.flatnonzero(np.diff(owner)) + 1) if len(owner) else [])
        place = np.cumsum(np.r_[0, np.diff(owner) > 0]) if len(owner) else owner
        return pa.table(
            {
                "meeting": meeting[row],
                "i": np.minimum(chunk[row], other).astype(np.int32),
                "j": np.maximum(chunk[row], other).astype(np.int32),
                "chunk": chunk[row].astype(np.int32),
                "class": classes["class"].take(pa.array(owner[row])),
                "copies": classes["copies"].take(pa.array(owner[row])),
                "meetings": meetings.take(pa.array(place[row])),
                "shingles": classes["shingles"].take(pa.array(owner[row])),
            }
        )

    first = answer(leaders.groupBy("block").applyInArrow(send_lists, MESSAGES), _LIST, _list_rule)
    replies = first.withColumn("step", F.lit(1))
    sized = leaders.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(send_sizes, MESSAGES)
    replies = replies.union(answer(sized, _SIZE, _size_rule).withColumn("step", F.lit(2)))
    return leaders.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(cells, _CELLS)


def _spread(keys: np.ndarray) -> np.ndarray:
    return mix(keys.astype(np.uint64))


def _labelled(classes: DataFrame, components: DataFrame, buckets: int) -> DataFrame:
    """Component and number of links of each document, looked up once per block and class."""
    schema = "doc_id long, n_shingles long, component_id long, n_links long"

    def send(table: pa.Table) -> pa.Table:
        known = table.column_names[1] == "node"
        keys, firsts = np.unique(_ids(table, "node" if known else "class"), return_index=True)
        records = np.zeros(len(keys), dtype=[*_LIST, ("links", "<i8")])
        records["key"], records["doc"] = keys, keys
        if known:
            records["doc"], records["links"] = _ids(table, "component")[firsts], _ids(table, "links")[firsts]
        return Dealt(_spread(keys), buckets).send(_number(table), records)

    def rule(records: np.ndarray) -> np.ndarray:
        _, inverse = np.unique(records["key"], return_inverse=True)
        out = np.zeros((len(records), 2), dtype=np.int64)
        least, links = np.full(inverse.max(initial=-1) + 1, np.iinfo(np.int64).max), np.zeros(inverse.max(initial=-1) + 1, dtype=np.int64)
        np.minimum.at(least, inverse, records["doc"])
        np.maximum.at(links, inverse, records["links"])
        out[:, 0], out[:, 1] = least[inverse], links[inverse]
        return out

    def label(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table({"doc_id": [], "n_shingles": [], "component_id": [], "n_links": []}).cast(
                pa.schema([(c, pa.int64()) for c in ("doc_id", "n_shingles", "component_id", "n_links")])
            )
        keys, inverse = np.unique(_ids(table, "class"), return_inverse=True)
        found = np.frombuffer(Dealt(_spread(keys), buckets).receive(replies, "V16").tobytes(), dtype="<i8").reshape(-1, 2)[inverse]
        copies = np.asarray(table["copies"].combine_chunks().fill_null(1))
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_shingles": table["n_shingles"],
                "component_id": pa.compute.if_else(table["doc_id"].is_null(), None, pa.array(found[:, 0])),
                "n_links": found[:, 1] + copies - 1,
            }
        )

    spark = classes.sparkSession
    narrow = classes.select("block", "doc_id", "n_shingles", "class", "copies")
    known = components.select((-1 - block_of(F.col("node"), spark)).alias("block"), "node", "component", "links")
    messages = narrow.groupBy("block").applyInArrow(send, MESSAGES).union(known.groupBy("block").applyInArrow(send, MESSAGES))
    replies = answer(messages, [*_LIST, ("links", "<i8")], rule).where("block >= 0")
    return narrow.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(label, schema)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents by links of near-equal text.

    Words are lower-cased in A-Z and split at spaces and ASCII control blanks. Returns for
    each row of ``docs``: ``doc_id``; ``n_shingles``, the size of its set;
    ``component_id``, the least id reachable over links, its own included; and
    ``n_links``, the number of documents that it links with. A text without words has an
    empty set and no links; so has a null one. Rows that share an id count as copies or
    neighbours like any others. Other columns are ignored.

    A group of k near copies with different texts is compared in about k * k / 8192
    cells of two chunks each, all independent tasks.
    """
    spark = docs.sparkSession
    buckets, fewer = bucket_count(spark), bucket_count(spark, 0.5)  # fewer for one key per document
    blocks = docs.select(
        block_of(F.col(id_column), spark).alias("block"), F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")
    )
    sets = _written(_document_sets(blocks, buckets), _SETS, "sets")
    classes = _written(_set_classes(sets, fewer), _CLASSES, "classes")
    leaders = classes.where("size(rare) > 0")
    found = _cells(leaders, fewer).groupBy("meeting", "i", "j").applyInArrow(_search_cell, "a long, b long, links long")
    links = _written(found, "a long, b long, links long", "links")
    components = connected_components(links.select("a", "b"))
    counted = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    components = counted.join(components, "node", "left").select("node", F.coalesce("component", "node").alias("component"), "links")
    return _labelled(classes, components, fewer)
