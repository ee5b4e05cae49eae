"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docsignals.sources.storage import path_exists


def file_stream(
    spark: SparkSession, source: str, schema: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet file stream over ``source``; files are taken oldest first."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def batch_path(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch_id={batch_id}"


def latest_batch(spark: SparkSession, base: str, schema: str) -> DataFrame:
    """Rows of the latest micro-batch output under ``base``."""
    if not path_exists(spark, base):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, batch_id bigint").parquet(base)
    last = rows.agg(F.max("batch_id").alias("_last"))
    return rows.join(last, rows["batch_id"] == last["_last"], "left_semi").drop("batch_id")


def write_batch_output(df: DataFrame, path: str) -> None:
    """Write one micro-batch output folder, once.

    A batch id always carries the same input, so a replayed batch that finds its
    folder complete (Spark's ``_SUCCESS`` marker) keeps it. Only a folder that a
    failed attempt of the same batch left incomplete is written over.
    """
    if path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        return
    df.write.mode("overwrite").parquet(path)


def read_batches_with_id(spark: SparkSession, base: str, schema: str) -> DataFrame:
    """Rows written by earlier micro-batches, keeping ``batch_id``; empty if none yet."""
    if not path_exists(spark, base):
        return spark.createDataFrame([], f"{schema}, batch_id bigint")
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(base)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query and raise its failure, if any."""
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise RuntimeError(f"streaming query failed: {failure}")


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Start streams with state in RocksDB, which keyed state needs and which keeps it off the heap."""
    before = spark.conf.get(STATE_PROVIDER, None)
    spark.conf.set(STATE_PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_PROVIDER, before) if before else spark.conf.unset(STATE_PROVIDER)
