"""From update to annotation: newly catalogued documents enter the annotation dataset and are scored."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsignals.config import DEFAULT_MODELS
from docsignals.operators import catalog as ca
from docsignals.operators import convert as cv
from docsignals.operators import ledger as lg
from docsignals.operators.annotate import ScoreFn
from docsignals.plans.annotation import REQUEST, all_replies, pending_keys, score_requests
from docsignals.plans.catalogue import today_utc
from docsignals.sources.storage import new_work_dir, path_exists
from docsignals.sources.tables import Tables, small

# A document's type in the catalogue is its kind; doc_type is what the annotation side calls it.
DOCUMENT_SCHEMA = "source_id string, kind string, doc_type string, doc_date date, doc_id bigint, text string"


def add_new_documents(t: Tables, documents_path: str, run_date: date | None = None) -> DataFrame:
    """Append every catalogued document that is not yet under ``documents_path``; returns all that are.

    Only files of documents not there yet are converted. New ids follow the greatest id in use and
    leave gaps, since each task counts on its own; once written they never change.
    """
    spark = t.spark
    files, used = cv.raw_file_rows(t.raw_files), [t.annotation_input, t.model_responses]
    if path_exists(spark, documents_path):
        known = spark.read.schema(DOCUMENT_SCHEMA).parquet(documents_path)
        used.append(known)
        keys = known.select(F.col("kind").alias("doc_type"), F.col("source_id").alias("doc_id"))
        files = files.join(keys, ["doc_type", "doc_id"], "left_anti")
    path = new_work_dir(spark, "new-texts")  # converted once, read for the catalogue and for the texts
    cv.chosen_texts(cv.convert_files(files, t.pdf_pages)).select("doc_type", "doc_id", "text").write.parquet(path)
    texts = spark.read.schema("doc_type string, doc_id string, text string").parquet(path)
    rows = ca.build_catalogue(
        texts.select("doc_type", "doc_id"), lg.current_fetch_ledger(t.fetch_ledger), t.raw_files, t.chair_terms, run_date or today_utc()
    )
    names = small(t.doc_sources.groupBy("doc_type").agg(F.min("annotation_type").alias("name")))
    new = texts.join(rows.select("doc_type", "doc_id", "doc_date"), ["doc_type", "doc_id"]).join(names, "doc_type", "left")
    first = 1 + max(table.agg(F.max("doc_id")).first()[0] or 0 for table in used)
    new.select(
        F.col("doc_id").alias("source_id"),
        F.col("doc_type").alias("kind"),
        F.coalesce("name", "doc_type").alias("doc_type"),
        "doc_date",
        (F.monotonically_increasing_id() + first).alias("doc_id"),
        "text",
    ).write.mode("append").parquet(documents_path)
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(documents_path)


def annotate_new_documents(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    score: ScoreFn,
    models: Sequence[str] = DEFAULT_MODELS,
    run_date: date | None = None,
    **options,
) -> DataFrame:
    """Put newly catalogued documents beside the annotation input and score them with ``score``.

    ``out_dir`` keeps the new ``documents``, texts included, and their ``replies``, which are saved as
    they arrive, errors too. A later run adds what the catalogue has gained since and sends only
    requests without a successful reply. One row per new document, with its number of answered requests.
    """
    t = Tables(spark, folder)
    documents = add_new_documents(t, f"{out_dir}/documents", run_date)
    t.annotation_input = documents
    replies_path = f"{out_dir}/replies"
    pending = pending_keys(t, models, all_replies(t, replies_path))
    replies = score_requests(t, pending, score, replies_path, **options)
    answered = replies.where("error is null and raw is not null").select(*REQUEST).distinct()
    counts = answered.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    rows = documents.drop("text").join(counts, "doc_id", "left")
    return rows.select("source_id", "doc_type", "doc_date", "doc_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_replies"))
