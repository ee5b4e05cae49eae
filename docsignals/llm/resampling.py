"""Draw the documents that are most like a target collection.

Hashed word runs of one to three words are counted over the collection and over the target.
The log ratio of a bucket's shares is its gain, and a document weighs the sum of its gains.
Adding Gumbel noise from a hash of the id and taking the highest scores draws documents
without replacement in proportion to their weights.

Scores are ranked by regular sampling: each sorted run of scores gives every n-th one, the
sorted samples give splitters, rows go to the segment between their splitters, and counts of
earlier segments turn places within a segment into ranks. No task sorts more than a segment.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsignals.llm.blocks import partition_count
from docsignals.llm.words import Words, split_words, text_blocks
from docsignals.sources.storage import new_work_dir

BUCKETS = 10_000
RUN = 3  # words in the longest feature
LONG_WORD = 64  # bytes
LEAST_WORDS = 20
# Words are runs of digits, letters and bytes beyond ASCII.
SEPARATORS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


def _shifted(crcs: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """CRC-32 values after further zero bytes, looked up byte by byte."""
    byte = np.uint32(0xFF)
    out = tables[0][crcs & byte]
    for place in (1, 2, 3):
        out ^= tables[place][(crcs >> np.uint32(8 * place)) & byte]
    return out


@lru_cache(maxsize=64)
def _zero_bytes(power: int) -> np.ndarray:
    """Tables that shift a CRC-32 by ``2 ** power`` zero bytes."""
    if power:
        half = _zero_bytes(power - 1)
        return _shifted(half, half)
    values = np.arange(256, dtype=np.uint32) << (np.arange(4, dtype=np.uint32) * np.uint32(8))[:, None]
    for _ in range(8):
        values = (values >> np.uint32(1)) ^ ((values & np.uint32(1)) * np.uint32(0xEDB88320))
    return values


def _followed(first: np.ndarray, second: np.ndarray | np.uint32, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of texts joined in pairs, from both CRC-32 values and the second texts' lengths."""
    for power in range(int(lengths.max(initial=0)).bit_length()):
        longer = (lengths >> power) & 1 == 1
        first = np.where(longer, _shifted(first, _zero_bytes(power)), first)
    return first ^ second


def _word_crcs(words: Words) -> np.ndarray:
    """CRC-32 of each word: all words take a step for each byte, very long ones at once."""
    step, lengths = _zero_bytes(0)[0], words.ends - words.starts
    crcs = np.full(len(lengths), 0xFFFFFFFF, dtype=np.uint32)
    active = np.flatnonzero(lengths <= LONG_WORD)
    for place in range(LONG_WORD):
        active = active[lengths[active] > place]
        if not len(active):
            break
        now = crcs[active]
        crcs[active] = step[(now ^ words.data[words.starts[active] + place]) & np.uint32(0xFF)] ^ (now >> np.uint32(8))
    crcs ^= np.uint32(0xFFFFFFFF)
    for i in np.flatnonzero(lengths > LONG_WORD):
        crcs[i] = zlib.crc32(words.data[words.starts[i] : words.ends[i]])
    return crcs


def feature_buckets(words: Words) -> Iterator[np.ndarray]:
    """For runs of one, two and three words: the bucket of the run that starts at each word.

    Runs that would leave their text get the extra bucket ``BUCKETS``.
    """
    single, lengths = _word_crcs(words), words.ends - words.starts
    left = words.offsets[1:][words.text_of_word()] - np.arange(len(single))  # words up to the text's end
    runs, blank, one = single, np.uint32(zlib.crc32(b" ")), np.ones(1, dtype=np.int64)
    for size in range(1, RUN + 1):
        if size > 1:
            runs = _followed(runs[:-1], blank, one)
            runs = _followed(runs, single[size - 1 :], lengths[size - 1 :])
        buckets = np.full(len(single), BUCKETS)
        buckets[: len(runs)] = runs % BUCKETS
        buckets[left < size] = BUCKETS
        yield buckets


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket's features occur in the column ``text``; ``BUCKETS`` rows reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS + 1, dtype=np.int64)
        for batch in text_blocks(batches):
            for buckets in feature_buckets(split_words(batch["text"], lower=True, blanks=SEPARATORS)):
                counts += np.bincount(buckets, minlength=BUCKETS + 1)
        used = np.flatnonzero(counts[:BUCKETS])
        yield pa.record_batch({"bucket": pa.array(used, pa.int32()), "n": pa.array(counts[used])})

    totals = texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n"))
    out = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in totals.collect():
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold log ratio of each bucket's smoothed share in the target to that in the source."""
    whole, wanted = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((t + 1.0) * whole / ((s + 1.0) * wanted) for s, t in zip(source.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, seed: int = 42) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every document."""
    by_bucket = np.append(gains, 0)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            words = split_words(batch["text"], lower=True, blanks=SEPARATORS)
            sums = np.zeros((2, len(words.starts) + 1), dtype=np.int64)
            for buckets in feature_buckets(words):
                sums[0, 1:] += buckets < BUCKETS
                sums[1, 1:] += by_bucket[buckets]
            features, weights = np.diff(np.cumsum(sums, axis=1)[:, words.offsets])
            sized = {"n_words": np.diff(words.offsets), "n_features": features, "weight": weights}
            yield pa.record_batch({"doc_id": batch["doc_id"], **{n: pa.array(v, pa.int64()) for n, v in sized.items()}})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {id_type}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return rows.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))


def rank_highest(rows: DataFrame, most: int, total: int) -> DataFrame:
    """Add ``rank`` (from 1) to the ``most`` highest of ``total`` scores; ties go to the smaller id.

    Takes and returns the columns of ``weigh_documents``. With P shuffle partitions, P sorted
    runs send P samples each to the driver, and no segment is much over 2 / P of the rows. Rows
    that are equal throughout may go to any segment between equal splitters.
    """
    spark = rows.sparkSession
    parts = partition_count(spark)
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last(), "n_features", "weight"]
    stride = max(1, total // parts**2)

    def keys(batch: pa.RecordBatch) -> list[tuple]:
        columns = [batch[c].to_pylist() for c in ("score", "doc_id", "n_features", "weight")]
        return [(-s, i is None, "" if i is None else i, f, w) for s, i, f, w in zip(*columns)]

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            yield batch.take(pa.array(range((-seen - 1) % stride, batch.num_rows, stride), pa.int64()))
            seen += batch.num_rows

    runs = rows.coalesce(parts).sortWithinPartitions(*order)
    samples = sorted(key for batch in [runs.mapInArrow(sample, rows.schema).toArrow()] for key in keys(batch))
    splitters = [samples[len(samples) * i // parts] for i in range(1, parts)] if samples else []

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = 0
        for batch in batches:
            segments = []
            for row, key in enumerate(keys(batch), row + 1):
                first = bisect_left(splitters, key)
                segments.append(first + row % (bisect_right(splitters, key, first) - first + 1))
            yield batch.append_column("segment", pa.array(segments, pa.int32()))

    path, schema = new_work_dir(spark, "segments"), f"{_ddl(rows)}, segment int"
    rows.mapInArrow(deal, schema).write.parquet(path)
    dealt = spark.read.schema(schema).parquet(path)
    sizes = dict(dealt.groupBy("segment").count().collect())
    before = [0, *accumulate(sizes.get(i, 0) for i in range(parts))]
    last = bisect_left(before, most)  # segments from here on start beyond the places given
    starts = spark.createDataFrame(list(enumerate(before)), "segment int, before long")
    place = F.row_number().over(Window.partitionBy("segment").orderBy(*order))
    ranked = dealt.where(F.col("segment") < last).withColumn("rank", place).join(F.broadcast(starts), "segment")
    rank = F.col("before") + F.col("rank")
    ranked = ranked.withColumn("rank", F.when(rank <= most, rank)).drop("before")
    others = dealt.where(F.col("segment") >= last).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).drop("segment")


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)


def resample_documents(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """Draw ``percent`` % of the documents so that they resemble ``target``.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` only ``text``. Documents of fewer than 20
    words are not drawn and do not count. Returns ``doc_id``, ``n_features``, ``weight``,
    ``score`` and ``rank`` for every document; ``rank`` is null where it is not drawn. A null text
    has no words; rows without an id share one random number and rank after others of equal score.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    path, weighed = new_work_dir(spark, "weights"), weigh_documents(docs, gains, seed)
    weighed.write.parquet(path)
    rows = spark.read.schema(weighed.schema).parquet(path)
    eligible = rows.where(F.col("n_words") >= LEAST_WORDS)
    total = eligible.count()
    ranked = rank_highest(eligible, percent * total // 100, total)
    short = rows.where(F.col("n_words") < LEAST_WORDS).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(short).select("doc_id", "n_features", "weight", "score", "rank")
