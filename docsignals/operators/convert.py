"""Converting raw files to text.

HTML and HTM files go through ``html_to_text`` (a narrow, native stage); PDF files
take their text from the page table, assembled per document; other formats are
skipped. Every file gets a status: ``ok``, ``skip``, ``error: empty extraction``
or ``error: no page text`` (a PDF without page rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsignals.functions.text import decode_utf8, html_to_text, ustrip
from docsignals.operators.ledger import is_ok

HTML_EXTS = ("html", "htm")
# Preference among converted files of one document (first wins).
TEXT_PRIORITY = ("pdf", "html", "htm")
# Columns of ``convert_files``: one row per raw file.
FILE_RESULT_SCHEMA = "doc_type string, doc_id string, file_ext string, status string, text string, n_chars bigint"


def raw_file_rows(raw_files: DataFrame, with_content: bool = True) -> DataFrame:
    """Raw files with the suffix lower-cased."""
    cols = ["doc_type", "doc_id", F.lower(F.col("file_ext")).alias("file_ext"), "landed_at"]
    if with_content:
        cols.append("content")
    return raw_files.select(*cols)


def pending_conversions(files: DataFrame, current: DataFrame, force: bool = False) -> DataFrame:
    """Files of documents whose current conversion status is not exactly 'ok' (all with force)."""
    if force:
        return files
    done = current.where(is_ok(F.col("status"))).select("doc_type", "doc_id")
    return files.join(done, ["doc_type", "doc_id"], "left_anti")


def extract_page_text(files: DataFrame) -> DataFrame:
    """Plain text of every HTML/HTM file."""
    html = files.where(F.col("file_ext").isin(*HTML_EXTS))
    return html.select("doc_type", "doc_id", "file_ext", html_to_text(decode_utf8(F.col("content"))).alias("text"))


def assemble_pdf_pages(pdf_pages: DataFrame) -> DataFrame:
    """One text per PDF: non-empty pages, trimmed, in page order, joined by a blank line.

    Identical page rows count once. A blank page stays as an empty piece; a document
    whose pages are all null or empty gets ''.
    """
    pages = pdf_pages.groupBy("doc_id").agg(F.collect_set(F.struct("page_no", "page_text")).alias("_p"))
    kept = F.filter(F.array_sort("_p"), lambda p: p["page_text"].isNotNull() & (p["page_text"] != ""))
    text = F.array_join(F.transform(kept, lambda p: ustrip(p["page_text"])), "\n\n")
    return pages.select("doc_id", text.alias("text"))


def convert_files(files: DataFrame, pdf_pages: DataFrame) -> DataFrame:
    """Text and status of every file: doc_type, doc_id, file_ext, status, text, n_chars.

    Only the pages of the given PDF files are assembled.
    """
    is_pdf = F.coalesce(F.col("file_ext") == "pdf", F.lit(False))
    text = F.when(F.col("file_ext").isin(*HTML_EXTS), html_to_text(decode_utf8(F.col("content"))))
    other = files.where(~is_pdf).select("doc_type", "doc_id", "file_ext", text.alias("text"), F.lit(True).alias("_source"))
    pdf = files.where(is_pdf).select("doc_type", "doc_id", "file_ext")
    pages = assemble_pdf_pages(pdf_pages.join(pdf.select("doc_id"), "doc_id", "left_semi"))
    allf = other.unionByName(pdf.join(pages.withColumn("_source", F.lit(True)), "doc_id", "left"))
    converted = F.col("file_ext").isin("pdf", *HTML_EXTS)
    status = (
        F.when(~F.coalesce(converted, F.lit(False)), F.lit("skip"))
        .when(F.col("_source").isNull(), F.lit("error: no page text"))
        .when(ustrip(F.col("text")) == "", F.lit("error: empty extraction"))
        .otherwise(F.lit("ok"))
    )
    out = allf.withColumn("status", status)
    return out.select(
        "doc_type",
        "doc_id",
        "file_ext",
        "status",
        F.when(F.col("status") == "ok", F.col("text")).alias("text"),
        F.when(F.col("status") == "ok", F.length("text")).cast("bigint").alias("n_chars"),
    )


def _priority(ext: F.Column) -> F.Column:
    rank = F.lit(len(TEXT_PRIORITY))
    for i, e in reversed(list(enumerate(TEXT_PRIORITY))):
        rank = F.when(ext == e, F.lit(i)).otherwise(rank)
    return rank


def chosen_texts(results: DataFrame) -> DataFrame:
    """One text per (doc_type, doc_id) among ok files, preferring pdf, then html, then htm."""
    ok = results.where(F.col("status") == "ok")
    best = F.min(F.struct(_priority(F.col("file_ext")).alias("_r"), "file_ext", "text")).alias("_b")
    return ok.groupBy("doc_type", "doc_id").agg(best).select(
        "doc_type", "doc_id", F.col("_b.file_ext").alias("file_ext"), F.col("_b.text").alias("text")
    )


def document_status(results: DataFrame) -> DataFrame:
    """One conversion status per (doc_type, doc_id): ok when any file converted,
    else an error before a skip, by format preference."""
    kind = F.when(F.col("status") == "ok", 0).when(F.col("status").startswith("error"), 1).otherwise(2)
    best = F.min(F.struct(kind.alias("_k"), _priority(F.col("file_ext")).alias("_r"), "status")).alias("_b")
    return results.groupBy("doc_type", "doc_id").agg(best).select("doc_type", "doc_id", F.col("_b.status").alias("status"))


def conversion_run_summary(results: DataFrame, already: DataFrame) -> DataFrame:
    """Converted, skipped, failed and empty counts of one run, and files left out as done."""
    rows = results.select("status", F.lit(False).alias("_done")).unionByName(
        already.select(F.lit(None).cast("string").alias("status"), F.lit(True).alias("_done"))
    )
    return rows.agg(
        F.count_if(F.col("status") == "ok").alias("n_converted"),
        F.count_if(F.col("status").isin("skip", "error: empty extraction")).alias("n_skipped"),
        F.count_if(F.col("status").startswith("error") & (F.col("status") != "error: empty extraction")).alias(
            "n_failed"
        ),
        F.count_if(F.col("status") == "error: empty extraction").alias("n_empty"),
        F.count_if(F.col("_done")).alias("n_already"),
    )
