"""Grade documents with an ordinal regression on graded ratings.

One set of weights over hashed words is shared by all grades; ordered thresholds cut the
weighted sum into grades: ``P(grade >= j) = sigmoid(w.x - threshold_j)``. The model is
fitted on a bounded sample of the rated documents and applied to every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsignals.llm.words import split_words, text_blocks

SAMPLE = 12_000  # rated documents that the model is fitted on, chosen by a hash of their id
FEATURES = 1 << 18
DENSE = 4  # features of the text as a whole, after the hashed words
RARE = 5  # words in fewer sample documents get no weight
TELLING = 5.0  # nor do words whose documents' mean grade lies within so many standard errors of the mean of all
STEPS = 150
DECAY = 1e-4
KEEP_FROM = 0.6  # least probability of the best grade


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashed words of all texts, where each text's begin, and the dense features."""
    words = split_words(texts, lower=True)
    sizes = np.diff(words.offsets)
    owner = words.text_of_word()
    hashed = np.concatenate([words.hashes(), words.trimmed().hashes()])  # as written, and without signs around it
    cells = np.unique(np.tile(owner, 2) * FEATURES + (hashed % np.uint64(FEATURES)).astype(np.int64))
    offsets = np.searchsorted(cells, np.arange(len(texts) + 1) * FEATURES)
    letters = (words.data >= 0x80) | ((words.data >= 0x61) & (words.data <= 0x7A))
    marks = np.r_[0, np.cumsum(~letters)]
    signs = np.bincount(owner, marks[words.ends] - marks[words.starts], minlength=len(texts))
    lengths = np.bincount(owner, words.ends - words.starts, minlength=len(texts))
    some = np.maximum(sizes, 1)
    dense = np.stack(
        [np.log1p(sizes) / 5, np.diff(offsets) / some, signs / np.maximum(lengths, 1), lengths / some / 10], axis=1
    )
    return (cells % FEATURES).astype(np.int32), offsets, dense


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0.0, np.cumsum(values)][offsets])


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray  # one below each grade but the lowest, ascending

    @classmethod
    def fit(cls, words: np.ndarray, offsets: np.ndarray, dense: np.ndarray, grades: np.ndarray, levels: int) -> OrdinalModel:
        """Maximum likelihood with weight decay, by Adam steps over the whole sample."""
        spread = grades - grades.mean()
        seen = np.bincount(words, minlength=FEATURES)
        lean = np.bincount(words, np.repeat(spread, np.diff(offsets)), minlength=FEATURES)
        telling = (seen >= RARE) & (np.abs(lean) >= TELLING * spread.std() * np.sqrt(seen))
        kept = telling[words]
        offsets = np.r_[0, np.cumsum(kept)][offsets]
        words = words[kept]
        used, words = np.unique(words, return_inverse=True)
        owner = np.repeat(np.arange(len(grades)), np.diff(offsets))
        share = np.array([(grades >= j).mean() for j in range(1, levels)]).clip(0.001, 0.999)
        params = np.r_[np.zeros(len(used) + DENSE), np.log((1 - share) / share)]
        mean, square = np.zeros_like(params), np.zeros_like(params)
        for step in range(1, STEPS + 1):
            weights, cuts = params[: len(used) + DENSE], np.sort(params[len(used) + DENSE :])
            total = _sums(weights[words], offsets) + dense @ weights[len(used) :]
            edges = np.c_[np.ones(len(total)), _sigmoid(total[:, None] - cuts), np.zeros(len(total))]
            rows = np.arange(len(total))
            upper, lower = edges[rows, grades], edges[rows, grades + 1]
            chance = np.maximum(upper - lower, 1e-9)
            slope_upper, slope_lower = upper * (1 - upper) / chance, lower * (1 - lower) / chance
            pull = (slope_upper - slope_lower) / len(total)
            cut_pull = np.zeros((len(total), levels + 1))
            cut_pull[rows, grades] -= slope_upper
            cut_pull[rows, grades + 1] += slope_lower
            gradient = -np.r_[np.bincount(words, pull[owner], minlength=len(used)), pull @ dense, cut_pull[:, 1:-1].mean(axis=0)]
            gradient[: len(used) + DENSE] += DECAY * weights
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            params[len(used) + DENSE :] = cuts
            params -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights = np.zeros(FEATURES + DENSE)
        weights[used], weights[FEATURES:] = params[: len(used)], params[len(used) : len(used) + DENSE]
        return cls(weights, np.sort(params[len(used) + DENSE :]))

    def tails(self, texts: pa.Array) -> np.ndarray:
        """For each text the probability of each grade above the lowest, or of a better one."""
        words, offsets, dense = features(texts)
        total = _sums(self.weights[words], offsets) + dense @ self.weights[FEATURES:]
        return _sigmoid(total[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_grades(docs: DataFrame, ratings: DataFrame, levels: int, sample: int = SAMPLE) -> OrdinalModel | None:
    """Fit on at most ``sample`` rated documents; none when no document is rated.

    ``ratings`` has ``doc_id`` and ``grade`` (0 to ``levels - 1``). A document rated more
    than once counts with its lowest grade; null ids and grades do not count.
    """
    rated = ratings.where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").alias("grade"))
    chosen = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words, offsets, dense = features(block["text"])
            parts = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(words, pa.int32()))
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "grade": block["grade"], "words": parts, "dense": pa.array(dense.tolist(), pa.list_(pa.float64()))}
            )

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # ``sample`` rows at most
    table = texts.select("doc_id", F.col("grade").cast("int"), "text").mapInArrow(
        prepare, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, grade int, words array<int>, dense array<double>"
    ).toArrow()
    if not len(table):
        return None
    words = table["words"].combine_chunks()
    dense = np.array(table["dense"].to_pylist())
    offsets = np.r_[0, np.cumsum(np.asarray(pa.compute.list_value_length(words)))]
    return OrdinalModel.fit(np.asarray(words.flatten()), offsets, dense, np.asarray(table["grade"]), levels)


def grade_documents(docs: DataFrame, ratings: DataFrame, levels: int = 3, keep_from: float = KEEP_FROM) -> DataFrame:
    """Add ``expected_grade``, ``best_grade_chance`` and ``kept`` to every document.

    ``docs`` needs ``doc_id`` and ``text``; columns of those three names are replaced. A
    document is kept when the chance of the best grade is at least ``keep_from``. A null text
    is graded as an empty one. Without any rating all documents are kept with null grades.
    """
    model = fit_grades(docs, ratings, levels)
    added = ["expected_grade", "best_grade_chance", "kept"]
    docs = docs.drop(*added)
    if model is None:
        none = F.lit(None).cast("double")
        return docs.withColumns({"expected_grade": none, "best_grade_chance": none, "kept": F.lit(True)})

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            tails = model.tails(block["text"])
            columns = [tails.sum(axis=1), tails[:, -1], tails[:, -1] >= keep_from]
            yield pa.record_batch([*block.columns, *(pa.array(c) for c in columns)], names=[*block.schema.names, *added])

    kinds = (T.DoubleType(), T.DoubleType(), T.BooleanType())
    schema = T.StructType([*docs.schema.fields, *map(T.StructField, added, kinds)])
    return docs.mapInArrow(grade, schema)
