"""Nearest neighbours by inner product, with an adaptive scan over dimensions.

Vectors are dealt into lists around centres fitted on a bounded sample. A query probes the
lists whose centres suit it best. Within a list the rotated vectors lie in blocks of
columns, and after each block a test on the partial distances gives up the candidates
that are unlikely to reach the best found so far. What is left gets its exact product.

Largest inner products become least distances by one more coordinate that brings all
vectors to the same length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE = 10_000  # vectors that centres and the number of probes are fitted on
RECALL = 0.96  # share of the sample's true neighbours that the probed lists must hold
COLUMNS = 16  # dimensions between two tests
SLACK = 2.1  # of the test, in deviations
PART = 2_000  # vectors of a list scanned by one task


@dataclass
class Index:
    centres: np.ndarray
    rotation: np.ndarray
    longest: float  # norm that all vectors are brought to
    probes: int

    @classmethod
    def fit(cls, sample: np.ndarray, longest: float, top: int, lists: int) -> Index:
        random = np.random.default_rng(11)
        rotation = np.linalg.qr(random.normal(size=(sample.shape[1] + 1,) * 2))[0]
        points = cls(np.zeros((0, 0)), rotation, longest, 0).place(sample)
        centres = points[random.permutation(len(points))[:lists]].copy()
        for _ in range(10):
            near = _by_centre(points, centres)[:, 0]
            for i in range(len(centres)):
                if (near == i).any():
                    centres[i] = points[near == i].mean(axis=0)
        index = cls(centres, rotation, longest, len(centres))
        queries = sample[:: max(1, len(sample) // 256)]
        best = np.argsort(-(queries @ sample.T), axis=1, kind="stable")[:, 1 : top + 1]
        order = _by_centre(index.aim(queries), centres)
        turn = np.empty_like(order)
        np.put_along_axis(turn, order, np.broadcast_to(np.arange(len(centres)), order.shape), axis=1)
        lists_of = _by_centre(points, centres)[:, 0]
        needed = np.sort(np.take_along_axis(turn, lists_of[best], axis=1).ravel())
        index.probes = int(needed[min(len(needed) - 1, math.ceil(RECALL * len(needed)))]) + 1 if len(needed) else len(centres)
        return index

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors brought to one length and rotated."""
        rest = np.sqrt(np.maximum(0, self.longest**2 - np.einsum("ij,ij->i", vectors, vectors)))
        return np.c_[vectors, rest] @ self.rotation

    def aim(self, queries: np.ndarray) -> np.ndarray:
        """Queries at that length, whose nearest points have the largest products."""
        norms = np.sqrt(np.einsum("ij,ij->i", queries, queries))
        return np.c_[queries * (self.longest / np.maximum(norms, 1e-300))[:, None], np.zeros(len(queries))] @ self.rotation


def _by_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Centres of each point, nearest first."""
    return np.argsort(0.5 * np.einsum("ij,ij->i", centres, centres) - points @ centres.T, axis=1, kind="stable")


def scan(query: np.ndarray, points: np.ndarray, top: int) -> np.ndarray:
    """Candidates for the ``top`` nearest of ``points``, by partial distances.

    The first candidates are measured in full and give the bound; the others are given up
    once their partial distance, scaled to all dimensions, exceeds it by the test's slack.
    """
    first = min(len(points), 4 * top)
    bound = np.partition(((points[:first] - query) ** 2).sum(axis=1), min(top, first) - 1)[min(top, first) - 1]
    alive = np.arange(first, len(points))
    partial = np.zeros(len(alive))
    size = points.shape[1]
    for start in range(0, size, COLUMNS):
        seen = min(start + COLUMNS, size)
        partial += ((points[alive, start:seen] - query[start:seen]) ** 2).sum(axis=1)
        limit = bound * (1 + 1e-9) if seen == size else bound * (seen / size) * (1 + SLACK / math.sqrt(seen)) ** 2
        kept = partial <= limit
        alive, partial = alive[kept], partial[kept]
    return np.r_[np.arange(first), alive]


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    joined = column.combine_chunks()
    return np.asarray(joined.flatten(), dtype=np.float64).reshape(-1, size)


def nearest_neighbours(vectors: DataFrame, is_query: Column, top: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``top`` largest inner products of each query with every other row.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the product in double
    precision; ties go to the smaller id. Null or zero vectors, those with a null or
    non-finite component, without an id, or of another length than most take no part. Rows that
    repeat id and vector count once, and of queries with one id one is asked. A row never finds
    rows with its own id. Other columns are ignored.
    """
    spark = vectors.sparkSession
    value = F.col(vector_column)
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.where(usable & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("vec_id"), value.cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    kind = vectors.schema[id_column].dataType.simpleString()
    schema = f"query_id {kind}, rank int, vec_id {kind}, score double"
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max(norm).alias("longest"))
    common = sizes.orderBy(F.desc("n"), "size").first()
    if common is None:
        return spark.createDataFrame([], schema)
    size, count, longest = common
    rows = rows.where(F.size("vector") == size)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()
    index = Index.fit(_matrix(sample["vector"], size), longest, top, max(1, min(1024, round(math.sqrt(count) / 3))))

    def deal(batches):
        for batch in batches:
            if batch.num_rows:
                near = _by_centre(index.place(_matrix(pa.chunked_array([batch["vector"]]), size)), index.centres)[:, 0]
                yield pa.record_batch([batch["vec_id"], batch["vector"], pa.array(near, pa.int32())], names=["vec_id", "vector", "list"])

    dealt = rows.select("vec_id", "vector").mapInArrow(deal, f"vec_id {kind}, vector array<double>, list int")
    counts, ids = np.zeros((2, len(index.centres)), dtype=np.int64)
    for number, n, different in dealt.groupBy("list").agg(F.count("*"), F.count_distinct("vec_id")).collect():  # one row for each centre
        counts[number], ids[number] = n, different
    parts = np.maximum(1, -(-counts // PART))
    part = F.pmod(F.xxhash64("vec_id"), F.element_at(F.lit(parts.tolist()), F.col("list") + 1)).cast("int")

    def ask(batches):
        for batch in batches:
            if batch.num_rows:
                lists = _by_centre(index.aim(_matrix(pa.chunked_array([batch["vector"]]), size)), index.centres)
                # the nearest lists, and further ones until they hold enough rows beside the query
                before = np.cumsum(ids[lists], axis=1) - ids[lists]
                owner, near = np.nonzero((before <= top) | (np.arange(lists.shape[1]) < index.probes))
                chosen = lists[owner, near]
                repeats = parts[chosen]
                owner, flat = np.repeat(owner, repeats), np.repeat(chosen, repeats)
                number = np.arange(len(flat)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
                taken = pa.array(owner)
                yield pa.record_batch(
                    [batch["vec_id"].take(taken), batch["vector"].take(taken), pa.array(flat, pa.int32()), pa.array(number, pa.int32())],
                    names=["query_id", "vector", "list", "part"],
                )

    asked = rows.where("asks").dropDuplicates(["vec_id"]).select("vec_id", "vector").mapInArrow(ask, f"query_id {kind}, vector array<double>, list int, part int")

    def search(points: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if len(points) and len(queries):
            ids, vectors = np.asarray(points["vec_id"]), _matrix(points["vector"], size)
            once = sorted({(i, v.tobytes()): n for n, (i, v) in enumerate(zip(ids.tolist(), vectors))}.values())
            ids, vectors = ids[once], vectors[once]
            asking, wanted = np.asarray(queries["query_id"]), _matrix(queries["vector"], size)
            placed, aimed = index.place(vectors), index.aim(wanted)
            for query, vector, aim in zip(asking, wanted, aimed):
                found = scan(aim, placed, top + 1)  # one more, as the query itself may be there
                found = found[ids[found] != query]
                scores = (vectors[found] * vector).sum(axis=1)
                best = np.lexsort((ids[found], -scores))[:top]
                out.append((np.full(len(best), query), ids[found][best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [[], [], []]
        types = (points.schema.field("vec_id").type,) * 2 + (pa.float64(),)
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["query_id", "vec_id", "score"])

    found = (
        dealt.withColumn("part", part)
        .groupBy("list", "part")
        .cogroup(asked.groupBy("list", "part"))
        .applyInArrow(search, f"query_id {kind}, vec_id {kind}, score double")
    )
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
