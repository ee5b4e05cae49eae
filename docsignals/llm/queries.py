"""Jobs over a folder of tables: each takes the session and the folder and returns rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsignals.llm.decontamination import find_benchmark_items
from docsignals.llm.language import identify_languages
from docsignals.llm.licenses import find_licenses
from docsignals.llm.main_text import extract_main_text
from docsignals.llm.mixing import mix_sources
from docsignals.llm.near_duplicates import near_duplicates
from docsignals.llm.nearest import nearest_neighbours
from docsignals.llm.packing import pack_documents
from docsignals.llm.quality import grade_documents
from docsignals.llm.repeated_spans import remove_repeated_spans
from docsignals.llm.resampling import resample_documents
from docsignals.llm.word_model import score_texts

_BLANKS = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents say nearly the same, as groups reachable over links."""
    return near_duplicates(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat earlier passages, with a digest of the rest."""
    left = remove_repeated_spans(table(spark, folder, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), _BLANKS, " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def _held_out(parts: int, part: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document's text is under a word model of the rest of the collection."""
    return score_texts(table(spark, folder, "documents"), _held_out(7, 2))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of each document, learnt from the labelled ones."""
    found = identify_languages(table(spark, folder, "documents"), _held_out(5, 0))
    return found.select("doc_id", "held_out", "lang_pred", "score", F.to_json("languages").alias("languages"))


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    """One point for good writing and one for a civil tone."""
    grade = F.col("quality").cast("int") + 1 - F.col("toxic").cast("int")
    return table(spark, folder, "labels").select("doc_id", grade.alias("grade"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of each document and whether it is good enough to train on."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return grade_documents(docs, ratings(spark, folder)).drop("text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents give away which benchmark questions."""
    found = find_benchmark_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.where("consistent").drop("consistent")


def rating_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Rated documents weigh by their grade, from half to one and a half of an unrated one."""
    return ratings(spark, folder).groupBy("doc_id").agg(((F.min("grade") + 1) / 2).alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    sized = mix_sources(table(spark, folder, "documents"), rating_weights(spark, folder))
    return sized.select("doc_id", "size", "source_size", "target", "taken", "source")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents carry which license notice."""
    return find_licenses(table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most similar vectors for every twentieth one."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def training_sequences(spark: SparkSession, folder: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Where each piece of each document stands in training sequences of 2048 tokens.

    ``tokenizer`` is a file in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokenizer), encoding="utf-8") as file:
        packed = pack_documents(table(spark, folder, "documents"), file.read())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twentieth of all documents that reads most like benchmark questions."""
    return resample_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
