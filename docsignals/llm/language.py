"""Which languages a text is written in, and in what proportions.

Each language is a distribution over hashed character n-grams, counted over all labelled
texts. A text is a mixture of them: expectation-maximisation finds the proportions, and
the set of languages is the one whose penalised likelihood is best, so that a stray
name does not add a language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsignals.llm.words import mix, split_words, text_blocks

GRAMS = 1 << 14  # hashed n-grams
GRAM_BYTES = 3
ROUNDS = 12
PENALTY = 2.0  # times log(n-grams) for each further language
UNKNOWN = "und"
_CELLS = 1 << 21  # likelihood table held at once


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of each text without its ASCII signs and digits, and the text of each."""
    words = split_words(texts, lower=True)
    data = words.data
    letter = (data >= 0x80) | ((data >= 0x61) & (data <= 0x7A))
    data = np.where(letter, data, 0x20)
    owner = np.repeat(np.arange(len(texts)), np.diff(_bounds(texts)))
    kept = np.ones(len(data), dtype=bool)
    kept[1:] = (data[1:] != 0x20) | (data[:-1] != 0x20)  # one blank between words
    data, owner = data[kept].astype(np.uint64), owner[kept]
    if len(data) < GRAM_BYTES:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    code = data[2:] | data[1:-1] << np.uint64(8) | data[:-2] << np.uint64(16)
    whole = owner[2:] == owner[:-2]
    return (mix(code[whole]) % np.uint64(GRAMS)).astype(np.int64), owner[2:][whole]


def _bounds(texts: pa.Array) -> np.ndarray:
    sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(texts), 0), dtype=np.int64)
    return np.r_[0, np.cumsum(sizes + 1)]


def learn_languages(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Language names and the logarithm of each one's n-gram probabilities, from ``text`` and ``lang``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for block in text_blocks(batches):
            names = block["lang"].dictionary_encode()
            grams, owner = _grams(block["text"])
            kinds = np.asarray(names.indices)[owner]
            sums = np.bincount(kinds * GRAMS + grams, minlength=len(names.dictionary) * GRAMS).reshape(-1, GRAMS)
            for name, row in zip(names.dictionary.to_pylist(), sums):
                totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            cells = np.flatnonzero(row)
            yield pa.record_batch({"lang": pa.array([name] * len(cells), pa.string()), "gram": cells, "n": row[cells]})

    sums = texts.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    tables: dict[str, np.ndarray] = {}
    for name, gram, n in sums.toLocalIterator():  # GRAMS cells for each language at most
        tables.setdefault(name, np.zeros(GRAMS))[gram] = n
    names = sorted(tables)
    counts = np.array([tables[n] for n in names]).reshape(len(names), GRAMS) + 0.5
    return names, np.log(counts / counts.sum(axis=1, keepdims=True))


def _mixtures(weights: np.ndarray, likely: np.ndarray, owner_first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions and log-likelihood of each text over its allowed languages, by expectation-maximisation.

    ``weights`` and ``likely`` hold each distinct n-gram of a text with its count and its
    probability in each language; ``owner_first`` is where each text's n-grams begin.
    """
    sizes = np.diff(np.r_[owner_first, len(weights)])
    share = allowed / allowed.sum(axis=1, keepdims=True)
    total = np.add.reduceat(weights, owner_first)[:, None]
    for _ in range(ROUNDS):
        part = np.repeat(share, sizes, axis=0)
        part *= likely
        part *= (weights / part.sum(axis=1))[:, None]
        share = np.add.reduceat(part, owner_first, axis=0) / total
    mixed = (np.repeat(share, sizes, axis=0) * likely).sum(axis=1)
    return share, np.add.reduceat(weights * np.log(mixed), owner_first)


def language_shares(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """Proportion of each language in each text; all 0 where a text has no n-gram."""
    out = np.zeros((len(texts), len(table)))
    grams, owner = _grams(texts)
    if not len(grams) or not len(table):
        return out
    cells, counts = np.unique(owner * GRAMS + grams, return_counts=True)
    docs, firsts = np.unique(cells // GRAMS, return_index=True)
    likely = np.exp(table.T)[cells % GRAMS]
    weights = counts.astype(float)
    grams_of = np.add.reduceat(weights, firsts)
    owner_of = np.repeat(np.arange(len(docs)), np.diff(np.r_[firsts, len(weights)]))
    share, _ = _mixtures(weights, likely, firsts, np.ones((len(docs), len(table))))
    ranked = np.argsort(-share, axis=1, kind="stable")
    best, value = np.zeros_like(share), np.full(len(docs), -np.inf)
    going = np.arange(len(docs))  # texts that the last language made likelier
    for size in range(1, len(table) + 1):
        cells = np.isin(owner_of, going)
        sizes = np.bincount(owner_of[cells], minlength=len(docs))[going]
        allowed = np.zeros((len(going), len(table)))
        np.put_along_axis(allowed, ranked[going, :size], 1.0, axis=1)
        found, logs = _mixtures(weights[cells], likely[cells], np.cumsum(sizes) - sizes, allowed)
        logs -= PENALTY * (size - 1) * np.log(grams_of[going] + 1)
        better = logs > value[going]
        going = going[better]
        best[going], value[going] = found[better], logs[better]
        if not len(going):
            break
    out[docs] = best
    return out


def identify_languages(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Main language of each text, learnt from labelled rows that are not held out.

    Returns ``doc_id``, ``held_out``, ``lang_pred``, ``score`` (the share of that language
    in the text) and ``languages`` (every language of the text with its share). A null text,
    one without a letter, and every text when no row is labelled is ``und`` with score 0.
    Texts too short for an n-gram get the language with most training text. Equal shares go
    to the first name. Other columns are ignored.
    """
    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        F.col(text_column).alias("text"),
        F.col(lang_column).alias("lang"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    names, table = learn_languages(rows.where("not held_out and lang is not null and text is not null").select("text", "lang"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=max(1 << 16, _CELLS // max(1, len(names)))):
            shares = language_shares(block["text"], table)
            written = np.asarray(block["written"]) & (len(names) > 0)
            if names:
                shares[written & (shares.sum(axis=1) == 0), 0] = 1.0
            top = shares.argmax(axis=1) if names else np.zeros(len(block), dtype=int)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "held_out": block["held_out"],
                    "lang_pred": pa.array([names[t] if w else UNKNOWN for t, w in zip(top, written)], pa.string()),
                    "score": np.where(written, shares.max(axis=1, initial=0), 0.0),
                    "languages": pa.array(
                        [[(names[i], s[i]) for i in np.flatnonzero(s)] if w else [] for s, w in zip(shares, written)],
                        pa.map_(pa.string(), pa.float64()),
                    ),
                }
            )

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, lang_pred string, score double, languages map<string,double>"
    written = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("written")
    return rows.select("doc_id", "text", "held_out", written).mapInArrow(predict, schema)
