"""Incremental catalogue refresh over streams of landed raw files and PDF pages.

Spark keeps each document's files, their conversion status and its PDF pages as keyed streaming
state. A file that lands is converted at once; pages that arrive after their PDF convert it then,
in whatever later batch or run, so a failed document is tried again when there is something new.
Each micro-batch appends its results, and texts and ledger statuses of documents that were not yet
'ok', under its batch id, so a replayed batch keeps the rows it already wrote.

There is no watermark: files landing long after their meeting date, such as minutes, are
taken in. Catalogue membership follows the conversion result of every landed file, so the final
catalogue equals the one built in batch over the whole input.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from docsignals.functions.text import decode_utf8, html_to_text
from docsignals.operators import catalog as ca
from docsignals.operators import convert as cv
from docsignals.operators import ledger as lg
from docsignals.sources.tables import TABLE_SCHEMAS
from docsignals.streaming.common import (
    batch_path,
    file_stream,
    latest_batch,
    read_batches_with_id,
    run_until_caught_up,
    rocksdb_state,
    write_batch_output,
)

RESULT_SCHEMA = "doc_type string, doc_id string, file_ext string, status string, text string, was_ok boolean"
Result = Row("doc_type", "doc_id", "file_ext", "status", "text", "was_ok")
STATE_SCHEMA = (
    "files array<struct<doc_type:string,file_ext:string,status:string>>, "
    "pages array<struct<page_no:int,page_text:string>>"
)
CATALOGUE_SCHEMA = (
    "doc_id string, doc_type string, doc_date date, meeting_date date, download_date date, year int, "
    "source string, file_name string, file_ext string, speaker string, chair_regime string, local_path string"
)


def _join_pages(pages: set[tuple]) -> str | None:
    """The text of a PDF as ``assemble_pdf_pages`` gives it; None without pages."""
    if not pages:
        return None
    ordered = sorted((no is None, no or 0, text) for no, text in pages if text)
    return "\n\n".join(text.strip() for *_, text in ordered)


class ConvertedDocument(StatefulProcessor):
    """Converts the files of one document id as they and their pages arrive.

    Rows are files (doc_type, file_ext, and text if HTML) or PDF pages (page_no, page_text).
    Returns each file that landed now or whose status changed, and whether the document had a
    converted file before.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("document", STATE_SCHEMA)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        known = self.state.get() if self.state.exists() else ([], [])
        files = {(kind, ext): status for kind, ext, status in known[0]}
        pages = {(no, text) for no, text in known[1]}
        were_ok = {kind for (kind, _), status in files.items() if status == "ok"}
        landed = {}
        for row in rows:
            if row.is_page:
                pages.add((row.page_no, row.page_text))
            else:
                landed[row.doc_type, row.file_ext] = row.text
        pdf_text = _join_pages(pages)
        for file in sorted(files.keys() | landed.keys(), key=str):
            kind, ext = file
            text = pdf_text if ext == "pdf" else landed.get(file)
            if ext != "pdf" and file not in landed:
                continue
            if ext != "pdf" and ext not in cv.HTML_EXTS:
                status = "skip"
            elif text is None:
                status = "error: no page text"
            else:
                status = "ok" if text.strip() else "error: empty extraction"
            if file in landed or status != files[file]:
                yield Result(kind, key[0], ext, status, text if status == "ok" else None, kind in were_ok)
            files[file] = status
        self.state.update(([(*file, status) for file, status in files.items()], list(pages)))

    def close(self) -> None:
        pass


def arrivals(files: DataFrame, pages: DataFrame) -> DataFrame:
    """Landed files, HTML already as text, and PDF pages as one stream of rows by ``doc_id``."""
    ext = F.lower("file_ext")
    text = F.when(ext.isin(*cv.HTML_EXTS), F.coalesce(html_to_text(decode_utf8(F.col("content"))), F.lit("")))
    none = F.lit(None)
    landed = files.select(
        "doc_id", F.lit(False).alias("is_page"), "doc_type", ext.alias("file_ext"), text.alias("text"),
        none.cast("int").alias("page_no"), none.cast("string").alias("page_text"),
    )
    page = pages.select(
        "doc_id", F.lit(True).alias("is_page"), *(none.cast("string").alias(c) for c in ("doc_type", "file_ext", "text")),
        "page_no", "page_text",
    )
    return landed.unionByName(page)


def store_batch(results: DataFrame, batch_id: int, out_dir: str, conversion_log: DataFrame, run_time: datetime) -> None:
    """Append one micro-batch of conversion results (idempotent for a given batch id)."""
    spark = results.sparkSession
    write_batch_output(results, batch_path(f"{out_dir}/results", batch_id))
    results = spark.read.schema(RESULT_SCHEMA).parquet(batch_path(f"{out_dir}/results", batch_id))
    done = lg.current_conversion_ledger(conversion_log).where(lg.is_ok(F.col("status"))).select("doc_type", "doc_id")
    pending = results.where(~F.col("was_ok")).join(done, ["doc_type", "doc_id"], "left_anti")
    write_batch_output(cv.chosen_texts(pending), batch_path(f"{out_dir}/texts", batch_id))
    statuses = cv.document_status(pending).withColumn("recorded_at", F.lit(run_time).cast("timestamp"))
    write_batch_output(statuses, batch_path(f"{out_dir}/ledger", batch_id))


def file_statuses(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest conversion status of every landed file: doc_type, doc_id, file_ext, status."""
    log = read_batches_with_id(spark, f"{out_dir}/results", "doc_type string, doc_id string, file_ext string, status string")
    latest = log.groupBy("doc_type", "doc_id", "file_ext").agg(F.max_by("status", "batch_id").alias("status"))
    return latest.select("doc_type", "doc_id", "file_ext", "status")


def incremental_refresh(
    spark: SparkSession,
    raw_source: str,
    page_source: str,
    conversion_log: DataFrame,
    fetch_ledger: DataFrame,
    chair_terms: DataFrame,
    out_dir: str,
    run_date: date | None = None,
    raw_glob: str | None = None,
    page_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take in every raw file and PDF page landed and not seen before; return the catalogue.

    ``raw_source`` and ``page_source`` are folders of Parquet files. Rerunning with the same
    ``out_dir`` resumes from its checkpoint and changes nothing when nothing new has landed.
    """
    files = file_stream(spark, raw_source, TABLE_SCHEMAS["raw_files"], raw_glob, max_files_per_trigger)
    pages = file_stream(spark, page_source, TABLE_SCHEMAS["pdf_pages"], page_glob, max_files_per_trigger)
    converted = (
        arrivals(files, pages)
        .groupBy("doc_id")
        .transformWithState(ConvertedDocument(), RESULT_SCHEMA, outputMode="Update", timeMode="None")
    )
    when = datetime.now(timezone.utc)
    with rocksdb_state(spark):
        query = (
            converted.writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: store_batch(batch, batch_id, out_dir, conversion_log, when))
            .option("checkpointLocation", f"{out_dir}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        run_until_caught_up(query)
    last = read_batches_with_id(spark, f"{out_dir}/results", "status string").agg(F.max("batch_id")).first()[0]
    if last is not None:
        statuses = file_statuses(spark, out_dir)
        ok = statuses.where("status = 'ok'").select("doc_type", "doc_id")
        current = lg.current_fetch_ledger(fetch_ledger).join(ok.select("doc_id").distinct(), "doc_id", "left_semi")
        catalogue = ca.build_catalogue(ok, current, statuses, chair_terms, run_date or when.date())
        write_batch_output(catalogue, batch_path(f"{out_dir}/catalogue", last))
    return current_catalogue(spark, out_dir)


def current_catalogue(spark: SparkSession, out_dir: str) -> DataFrame:
    """The catalogue after the latest run that took in anything."""
    return ca.ordered_catalogue(latest_batch(spark, f"{out_dir}/catalogue", CATALOGUE_SCHEMA))


def conversion_failures(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every landed file whose conversion still fails, with its status."""
    return file_statuses(spark, out_dir).where(F.col("status").startswith("error"))
