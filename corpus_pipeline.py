"""Prepare a document collection for training: from raw documents to a weighted mix.

Each stage takes the documents that the one before it left and returns those that it
leaves; ``run`` writes every stage's rows as Parquet under the session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsignals.llm import queries
from docsignals.llm.decontamination import drop_benchmark_items
from docsignals.llm.mixing import mix_sources
from docsignals.llm.near_duplicates import near_duplicates
from docsignals.llm.quality import grade_documents
from docsignals.llm.repeated_spans import remove_repeated_spans
from docsignals.sources.storage import new_work_dir


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def other_columns_apart(stage: Stage) -> Stage:
    """Let a stage see ``doc_id``, ``text``, ``source`` and ``own``, which holds all other columns.

    So no column of the documents meets a working column of the same name. Columns that the stage
    adds come last, with ``mix_`` before names that the documents have already.
    """

    @wraps(stage)
    def apart(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        seen = ["doc_id", "text", "source"]
        others = [c for c in docs.columns if c not in seen]
        own = F.struct(*(F.col(f"`{c}`") for c in others)) if others else F.lit(None).cast("string")
        left = stage(spark, docs.select(*seen, own.alias("own")), sf_dir)
        kept = [F.col(c) if c in seen else F.col("own").getField(c).alias(c) for c in docs.columns]
        added = [c for c in left.columns if c not in (*seen, "own")]
        return left.select(*kept, *(F.col(c).alias(f"mix_{c}" if c in others else c) for c in added))

    return apart


@other_columns_apart
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are badly written or uncivil."""
    return grade_documents(docs, queries.ratings(spark, sf_dir)).where("kept").select(docs.columns)


@other_columns_apart
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Documents without an id all stay. Different texts that share an id are documents of their
    own, numbered after all others; of rows with the same id and text one stays.
    """
    named = docs.where("doc_id is not null").withColumn("number", F.col("doc_id").cast("long"))
    shared = named.groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias("shared"))
    repeated = not shared.isEmpty()
    if repeated:
        own = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(1 << 62)
        named = named.join(shared, "doc_id", "left").withColumn("number", F.when(F.col("shared"), own).otherwise(F.col("number")))
    later = near_duplicates(named, "number").where("component_id <> doc_id").select(F.col("doc_id").alias("number")).distinct()
    left = named.join(later, "number", "left_anti")
    left = left.dropDuplicates(["number"]) if repeated else left
    return left.select(docs.columns).union(docs.where("doc_id is null"))


@other_columns_apart
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold; drop documents of which nothing is left."""
    left = remove_repeated_spans(docs).where("n_removed = 0 or n_removed < n_words")
    if "n_chars" in getattr(docs.schema["own"].dataType, "names", ()):
        left = left.withColumn("own", F.col("own").withField("n_chars", F.char_length("text").cast("long")))
    return left.select(docs.columns)


@other_columns_apart
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that give benchmark questions away."""
    return drop_benchmark_items(docs, queries.table(spark, sf_dir, "benchmark"))


@other_columns_apart
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of the mix, with the words that it takes from each."""
    taken = mix_sources(docs, queries.rating_weights(spark, sf_dir), carried=["text", "own"]).where("taken > 0")
    return taken.select(*docs.columns, "size", "taken")


STAGES = [
    ("good documents", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        path = new_work_dir(spark, "pipeline")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
