"""Upkeep of the wide annotation dataset that people and notebooks work on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsignals.config import DEFAULT_MODELS
from docsignals.operators.exports import ensure_columns, wide_columns, widen_annotations
from docsignals.operators.replies import current_replies, parse_model_responses
from docsignals.operators.routing import distinct_documents
from docsignals.sources.files import csv_columns, read_csv_dataset, write_csv_dataset
from docsignals.sources.storage import list_versions, next_version
from docsignals.sources.tables import Tables

_TYPES = {"doc_id": "bigint", "doc_date": "date"}


def read_dataset(spark: SparkSession, dataset: str) -> DataFrame:
    """The latest complete version of the dataset, with all the columns that its header names."""
    path = f"{dataset.rstrip('/')}/v={list_versions(spark, dataset)[-1]}"
    return read_csv_dataset(spark, path, ", ".join(f"`{c}` {_TYPES.get(c, 'string')}" for c in csv_columns(spark, path)))


def update_annotation_dataset(
    spark: SparkSession, folder: str, dataset: str, models: Sequence[str] = DEFAULT_MODELS
) -> DataFrame:
    """Bring the dataset up to date with the input documents and the replies in force.

    ``dataset`` holds versions ``v=N``, each a headed CSV dataset. Empty annotation cells are filled,
    absent annotation columns and documents added; every other value stays, also in columns unknown
    here. The result is a new version beside the old ones, which counts only once it is complete,
    so a run that stops midway loses nothing. Without any version the first one is made.
    """
    t = Tables(spark, folder)
    documents = distinct_documents(t.annotation_input, "text")
    if list_versions(spark, dataset):
        known = read_dataset(spark, dataset)
        new = documents.join(known, "doc_id", "left_anti")
        documents = known.unionByName(new, allowMissingColumns=True)
    cells = wide_columns(models)
    documents = ensure_columns(documents, cells)
    documents = documents.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in cells})
    replies = current_replies(parse_model_responses(t.model_responses, replays=True))
    updated = widen_annotations(documents, replies, models).select(*(f"`{c}`" for c in documents.columns))
    write_csv_dataset(updated, next_version(spark, dataset))
    return read_dataset(spark, dataset)
