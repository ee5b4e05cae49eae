"""Ask the whole collection about many keys at once.

Documents are dealt into blocks by their id. Each block sends the distinct keys it
holds (hashes of words, shingles or windows) as packed records to the buckets that
own those keys, and gets one reply per key back. A key that occurs in every document
so reaches its owner once per block, not once per occurrence, and no task holds more
than a block or a bucket. Both numbers follow ``spark.sql.shuffle.partitions``: set it
so that a partition of the text takes tens of megabytes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCKS_PER_PARTITION = 2
MESSAGES = "bucket int, block int, records binary"
REPLIES = "block int, bucket int, reply binary"


def partition_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_count(spark: SparkSession, keys_per_word: float = 1.0) -> int:
    """Buckets for keys that are fewer than the words of the text: messages stay worth sending."""
    return max(1, round(partition_count(spark) * min(1.0, keys_per_word) / 2))


def block_of(key: Column, spark: SparkSession) -> Column:
    """The block of a document, from its id."""
    return F.pmod(F.xxhash64(key), F.lit(partition_count(spark) * BLOCKS_PER_PARTITION)).cast("int")


class Dealt:
    """Distinct 64-bit keys of one block, ordered by the bucket that owns each.

    The upper half of a key picks the bucket, so that records may carry the lower half
    alone: a bucket holds the same number of keys at any scale, and with it the chance
    that two of them agree in 32 bits stays the same.
    """

    def __init__(self, keys: np.ndarray, buckets: int) -> None:
        bucket = ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
        self.order = np.argsort(bucket, kind="stable")
        self.buckets, self.firsts = np.unique(bucket[self.order], return_index=True)

    def send(self, block: int, records: np.ndarray) -> pa.Table:
        """One message for each owner; ``records`` is in the order of the keys."""
        data, width = records[self.order].tobytes(), records.dtype.itemsize
        edges = [*(self.firsts * width).tolist(), len(data)]
        return pa.table(
            {
                "bucket": pa.array(self.buckets, pa.int32()),
                "block": pa.array(np.full(len(self.buckets), block, dtype=np.int32)),
                "records": pa.array([data[a:b] for a, b in zip(edges, edges[1:])], pa.binary()),
            }
        )

    def receive(self, replies: pa.Table, dtype: type) -> np.ndarray:
        """The owners' replies in the order of the keys."""
        data = b"".join(replies.sort_by("bucket")["reply"].to_pylist())
        out = np.empty(len(self.order), dtype=dtype)
        out[self.order] = np.frombuffer(data, dtype=dtype)
        return out


def answer(
    messages: DataFrame,
    dtype: list[tuple[str, str]],
    rule: Callable[[np.ndarray], np.ndarray],
    totals: Callable[[np.ndarray], bytes] | None = None,
) -> DataFrame:
    """Apply ``rule`` to all records of each bucket and send each block its part of the result.

    With ``totals``, one reply of each bucket also carries what that makes of all its records.
    """

    def reply(table: pa.Table) -> pa.Table:
        parts = table["records"].to_pylist()
        records = np.frombuffer(b"".join(parts), dtype=dtype)
        out = rule(records)
        ends = np.cumsum([len(part) // records.dtype.itemsize for part in parts]).tolist()
        columns = {
            "block": table["block"],
            "bucket": table["bucket"],
            "reply": pa.array([out[a:b].tobytes() for a, b in zip([0, *ends], ends)], pa.binary()),
        }
        if totals:
            columns["totals"] = pa.array([totals(records)] + [None] * (len(parts) - 1), pa.binary())
        return pa.table(columns)

    return messages.groupBy("bucket").applyInArrow(reply, f"{REPLIES}, totals binary" if totals else REPLIES)


def runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new run of equal values begins in columns sorted together."""
    if not len(columns[0]):
        return np.zeros(0, dtype=np.int64)
    changed = np.zeros(len(columns[0]), dtype=bool)
    changed[0] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)
