"""Conversion and catalogue jobs over a folder of tables."""

from __future__ import annotations

import hashlib
from datetime import date, datetime, timezone
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docsignals.operators import catalog as ca
from docsignals.operators import convert as cv
from docsignals.operators import ledger as lg
from docsignals.operators.changes import wording_changes
from docsignals.operators.routing import distinct_documents
from docsignals.sources.files import (
    list_documents,
    read_csv_dataset,
    read_ledger,
    scan_files_to_convert,
    store_texts,
    write_csv_dataset,
    write_text_documents,
)
from docsignals.sources.storage import checkpoint_root, new_work_dir, path_exists, write_snapshot
from docsignals.sources.tables import Tables, small

CATALOGUE_SCHEMA = (
    "doc_id string, doc_type string, doc_date date, meeting_date date, download_date date, year int, "
    "source string, file_name string, file_ext string, speaker string, chair_regime string, local_path string"
)
STATUS_SCHEMA = "doc_type string, doc_id string, file_ext string, landed_at timestamp, n_pages bigint, status string"
RESULT_COLUMNS = ["doc_type", "doc_id", "file_ext", "status", "n_chars"]


def today_utc() -> date:
    return datetime.now(timezone.utc).date()


def conversions(t: Tables, force: bool = False) -> DataFrame:
    """Per-file conversion results (with text) of the pending raw files."""
    files = cv.raw_file_rows(t.raw_files)
    current = lg.current_conversion_ledger(t.conversion_log)
    return cv.convert_files(cv.pending_conversions(files, current, force), t.pdf_pages)


def file_statuses(t: Tables, store: str | None = None) -> DataFrame:
    """Conversion status of every raw file: doc_type, doc_id, file_ext, status.

    Statuses are kept in ``store`` (by default a folder of the session's checkpoint folder, one for
    each folder of tables). Only files that landed since, and PDF files whose number of pages
    changed, are converted; without any, no file is opened.
    """
    spark = t.spark
    store = store or f"{checkpoint_root(spark)}/file-statuses/{hashlib.sha256(t.folder.encode()).hexdigest()[:16]}"
    pages = t.pdf_pages.groupBy("doc_id").agg(F.count(F.lit(1)).alias("pages"))
    files = cv.raw_file_rows(t.raw_files, with_content=False).distinct().join(pages, "doc_id", "left")
    n_pages = F.when(F.col("file_ext") == "pdf", F.coalesce("pages", F.lit(0))).otherwise(0)
    files = files.select("doc_type", "doc_id", "file_ext", "landed_at", n_pages.cast("long").alias("n_pages"))
    known = spark.read.schema(STATUS_SCHEMA).parquet(store) if path_exists(spark, store) else None
    new = files if known is None else files.join(known, files.columns, "left_anti")
    if known is None or not new.isEmpty():
        key = ["doc_type", "doc_id", "file_ext"]
        bodies = cv.raw_file_rows(t.raw_files)
        bodies = bodies if known is None else bodies.join(small(new.select(*key, "landed_at")), [*key, "landed_at"], "left_semi")
        converted = cv.convert_files(bodies, t.pdf_pages).select(*key, "status").distinct()
        new.join(converted, key).select(*files.columns, "status").write.mode("append").parquet(store)
        known = spark.read.schema(STATUS_SCHEMA).parquet(store)
    return files.join(known, files.columns).select("doc_type", "doc_id", "file_ext", "status").distinct()


def run_conversion(
    spark: SparkSession, folder: str, out_dir: str, force: bool = False, run_time: datetime | None = None
) -> DataFrame:
    """One conversion run over the pending raw files.

    Writes under ``out_dir``: ``results`` (per file), ``texts`` (one text per document,
    pdf before html before htm, by type) and then ``conversion_log/v=N`` (the log with
    one status write per document of this run, a new snapshot). Text is written
    before the ledger, so a crash repeats work but loses none.
    """
    t = Tables(spark, folder)
    when = run_time or datetime.now(timezone.utc)
    conversions(t, force).write.parquet(f"{out_dir}/results")
    results = spark.read.schema(cv.FILE_RESULT_SCHEMA).parquet(f"{out_dir}/results")
    store_texts(cv.chosen_texts(results), f"{out_dir}/texts")
    log = lg.append_conversion_writes(t.conversion_log, cv.document_status(results), when)
    write_snapshot(log, f"{out_dir}/conversion_log")
    return results.select(*RESULT_COLUMNS)


def convert_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Whole conversion job: a status per pending raw file, texts and ledger written."""
    return run_conversion(spark, folder, new_work_dir(spark, "convert"))


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Plain text of every raw HTML page."""
    return cv.extract_page_text(cv.raw_file_rows(Tables(spark, folder).raw_files))


def assemble_pdf_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Page texts of each PDF joined into one document text."""
    return cv.assemble_pdf_pages(Tables(spark, folder).pdf_pages)


def pending_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw files of documents whose current conversion status is not exactly 'ok'."""
    t = Tables(spark, folder)
    files = cv.raw_file_rows(t.raw_files, with_content=False)
    pending = cv.pending_conversions(files, lg.current_conversion_ledger(t.conversion_log))
    return pending.select("doc_type", "doc_id", "file_ext").distinct().orderBy("doc_type", "doc_id", "file_ext")


def conversion_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of one conversion run: converted, skipped, failed, empty and already done."""
    t = Tables(spark, folder)
    files = cv.raw_file_rows(t.raw_files, with_content=False)
    done = lg.current_conversion_ledger(t.conversion_log).where(lg.is_ok(F.col("status")))
    already = files.join(done.select("doc_type", "doc_id"), ["doc_type", "doc_id"], "left_semi")
    return cv.conversion_run_summary(conversions(t), already)


def current_conversion_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Current conversion status per document."""
    return lg.current_conversion_ledger(Tables(spark, folder).conversion_log)


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and converted documents per collection type."""
    t = Tables(spark, folder)
    return ca.stage_counts(t.doc_sources, t.raw_files, lg.current_conversion_ledger(t.conversion_log))


def latest_document_preview(spark: SparkSession, folder: str) -> DataFrame:
    """First 500 characters of the last converted document of each type.

    The greatest keys of each type are converted first, further ones (four times as many each
    time) only for types where none of them has a text. One preview a type passes the driver.
    """
    t = Tables(spark, folder)
    files = cv.raw_file_rows(t.raw_files)
    place = F.row_number().over(Window.partitionBy("doc_type").orderBy(F.desc("doc_id")))
    ranked = files.select("doc_type", "doc_id").distinct().withColumn("place", place)
    found, tried, most = {}, 0, 1
    while True:
        keys = ranked.where(F.col("place") <= most).where((F.col("place") > tried) & ~F.col("doc_type").isin(list(found)))
        wanted = keys.groupBy("doc_type").agg(F.collect_list("doc_id").alias("ids")).collect()
        if not wanted:
            break
        of_type = [(F.col("doc_type") == doc_type) & F.col("doc_id").isin(ids) for doc_type, ids in wanted]
        texts = cv.chosen_texts(cv.convert_files(files.where(reduce(or_, of_type)), t.pdf_pages))
        found |= {row.doc_type: row for row in ca.latest_document_preview(texts).collect()}
        tried, most = most, most * 4
    return spark.createDataFrame(list(found.values()), "doc_type string, doc_id string, preview string").orderBy("doc_type")


# --- catalogue ----------------------------------------------------------------------------


def statement_changes(spark: SparkSession, folder: str, doc_type: str = "statements") -> DataFrame:
    """How each statement's wording changed from the same issuer's previous one."""
    t = Tables(spark, folder)
    files = cv.raw_file_rows(t.raw_files).where(F.col("doc_type") == doc_type)
    path = new_work_dir(spark, "statements")  # converted once, read for the order and for the lines
    cv.chosen_texts(cv.convert_files(files, t.pdf_pages)).select("doc_id", "text").write.parquet(path)
    return wording_changes(spark.read.schema("doc_id string, text string").parquet(path))


def catalogue(t: Tables, run_date: date | None = None, statuses: DataFrame | None = None) -> DataFrame:
    """Catalogue rows of every document with an ok file, by given statuses or forced conversion."""
    results = conversions(t, force=True) if statuses is None else statuses
    ok = results.where(F.col("status") == "ok").select("doc_type", "doc_id")
    current = lg.current_fetch_ledger(t.fetch_ledger)
    return ca.build_catalogue(ok, current, t.raw_files, t.chair_terms, run_date or today_utc())


def build_catalogue(spark: SparkSession, folder: str, run_date: date | None = None) -> DataFrame:
    """Whole catalogue job: written as headed CSV in order, then read back."""
    target = new_work_dir(spark, "catalogue")
    write_catalogue(catalogue(Tables(spark, folder), run_date), target)
    return read_csv_dataset(spark, target, CATALOGUE_SCHEMA)


def catalogue_folders(
    raw_root: str,
    text_root: str,
    ledger_path: str,
    pdf_pages: DataFrame,
    chair_terms: DataFrame,
    target: str,
    run_date: date | None = None,
) -> DataFrame:
    """Convert a folder of raw files, then catalogue the folder of texts.

    ``raw_root`` and ``text_root`` hold a folder for each document type. Every raw file is
    converted and each document's text stored as one file; the catalogue lists all text files,
    also those that were there before. Source and download date come from a keyed JSON ledger
    (``url`` and ``download_date`` by document id). Written to the new folder ``target`` as headed CSV.
    """
    spark = pdf_pages.sparkSession
    files = cv.raw_file_rows(scan_files_to_convert(spark, raw_root))
    write_text_documents(cv.chosen_texts(cv.convert_files(files, pdf_pages)), text_root)
    texts = list_documents(spark, text_root, "*.txt").select("doc_type", "doc_id")
    ledger = read_ledger(spark, ledger_path, "struct<url:string,download_date:string>")
    day = F.col("value.download_date").try_cast("date")
    midnight = F.timestamp_micros(F.unix_date(day) * F.lit(86_400_000_000))  # in UTC
    known = ledger.select(F.col("key").alias("doc_id"), F.col("value.url").alias("url"), midnight.alias("recorded_at"))
    rows = ca.build_catalogue(texts, known, list_documents(spark, raw_root), chair_terms, run_date or today_utc())
    write_catalogue(rows, target)
    return read_csv_dataset(spark, target, CATALOGUE_SCHEMA)


def write_catalogue(rows: DataFrame, target: str) -> None:
    """Write the catalogue to the new folder ``target`` as headed CSV, sorted by date, type and id."""
    write_csv_dataset(ca.ordered_catalogue(rows), target)


def up_to_date_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows for reports, from stored statuses of all files that are not new."""
    t = Tables(spark, folder)
    return catalogue(t, statuses=file_statuses(t))


def corpus_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Document count and year range per type in the catalogue."""
    return ca.corpus_summary(up_to_date_catalogue(spark, folder))


def regime_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes per chair term with year ranges, plus a total row."""
    return ca.regime_breakdown(up_to_date_catalogue(spark, folder))


def recent_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes per year for the last ten years in the catalogue."""
    return ca.recent_year_counts(up_to_date_catalogue(spark, folder))


def resolve_raw_file(spark: SparkSession, folder: str) -> DataFrame:
    """The raw file of each ledger document by format preference."""
    t = Tables(spark, folder)
    docs = t.fetch_ledger.select("doc_type", "doc_id").distinct()
    return ca.resolve_raw_file(docs, t.raw_files).select("doc_type", "doc_id", "file_ext", "file_name")


def format_era(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes marked as before or after the 2009-01-28 format change."""
    return ca.format_era(Tables(spark, folder).fetch_ledger.select("doc_type", "doc_id").distinct())


def attach_regime(spark: SparkSession, folder: str) -> DataFrame:
    """Each input document labelled with the chair term containing its date."""
    t = Tables(spark, folder)
    docs = distinct_documents(t.annotation_input).select("doc_id", "doc_date")
    return ca.attach_regime(docs, t.chair_terms).select("doc_id", "doc_date", "chair_regime")


def publication_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Days between meeting date and arrival of the raw file, per document type."""
    return ca.publication_lag(Tables(spark, folder).raw_files)


def ledger_catalogue_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents downloaded 'ok' that never reach the catalogue, with the reason: stuck conversions."""
    t = Tables(spark, folder)
    statuses = cv.document_status(file_statuses(t))
    return ca.catalogue_gaps(lg.current_fetch_ledger(t.fetch_ledger), statuses)
