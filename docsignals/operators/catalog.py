"""The document catalogue: one metadata row per converted document.

Dates come from the document key, provenance from the current download ledger,
the raw file from the raw store by format preference, the chair term from the
configured terms, and the speaker from the chair term for press conferences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsignals.config import MINUTES_FORMAT_CHANGE
from docsignals.functions.keys import key_date
from docsignals.functions.text import utc_date
from docsignals.sources.tables import as_array

RAW_PRIORITY = ("pdf", "html", "htm")
PRESS_CONFERENCE_TYPE = "press_conf"
MINUTES_TYPE = "minutes"

CATALOGUE_COLUMNS = [
    "doc_id", "doc_type", "doc_date", "meeting_date", "download_date", "year", "source", "file_name",
    "file_ext", "speaker", "chair_regime", "local_path",
]


def attach_regime(dated: DataFrame, chair_terms: DataFrame, date_col: str = "doc_date") -> DataFrame:
    """Add ``chair_regime``: the term that contains the date, else 'Unknown'.

    Of several terms the one with the earliest start counts. Each row looks its date up in
    the array of terms, so documents are not shuffled by date.
    """
    terms = as_array(chair_terms.select("start_date", "end_date", "name"))
    day = F.col(date_col)
    inside = F.filter("_terms", lambda t: (t["start_date"] <= day) & (t["end_date"] >= day))
    first = F.array_min(F.transform(inside, lambda t: F.struct(t["start_date"], t["name"].alias("name"))))
    out = dated.withColumn("_terms", terms)
    return out.withColumn("chair_regime", F.coalesce(first["name"], F.lit("Unknown"))).drop("_terms")


def format_era(docs: DataFrame) -> DataFrame:
    """Minutes before the format change are 'pre_crisis', from it on 'post_crisis'."""
    d = key_date(F.col("doc_id"))
    minutes = (F.col("doc_type") == MINUTES_TYPE) & d.isNotNull()
    era = F.when(minutes & (d >= F.lit(MINUTES_FORMAT_CHANGE).cast("date")), F.lit("post_crisis")).when(
        minutes, F.lit("pre_crisis")
    )
    return docs.select("doc_type", "doc_id", d.alias("doc_date"), era.alias("era"))


def resolve_raw_file(docs: DataFrame, raw_files: DataFrame) -> DataFrame:
    """The raw file of each document by format preference (pdf, html, htm), else 'unknown'."""
    rank = F.when(F.col("file_ext") == "pdf", 0).when(F.col("file_ext") == "html", 1).when(
        F.col("file_ext") == "htm", 2
    )
    files = raw_files.select("doc_type", "doc_id", F.lower(F.col("file_ext")).alias("file_ext"))
    best = (
        files.where(F.col("file_ext").isin(*RAW_PRIORITY))
        .groupBy("doc_type", "doc_id")
        .agg(F.min(F.struct(rank.alias("_r"), "file_ext")).alias("_b"))
        .select("doc_type", "doc_id", F.col("_b.file_ext").alias("_ext"))
    )
    out = docs.join(best, ["doc_type", "doc_id"], "left")
    ext = F.coalesce(F.col("_ext"), F.lit("unknown"))
    return out.withColumn("file_ext", ext).drop("_ext").withColumn(
        "file_name", F.concat(F.col("doc_id"), F.lit("."), F.col("file_ext"))
    )


def document_dates(docs: DataFrame) -> DataFrame:
    """Add doc_date and meeting_date (the key's date; null when invalid) and year."""
    d = key_date(F.col("doc_id"))
    return docs.withColumns({"doc_date": d, "meeting_date": d, "year": F.year(d)})


def attach_provenance(docs: DataFrame, current_ledger: DataFrame, run_date) -> DataFrame:
    """Add source (the ledger URL, else '') and download_date (UTC date of the current
    ledger write, else ``run_date``)."""
    prov = current_ledger.select("doc_id", utc_date(F.col("recorded_at")).alias("_dl"), F.col("url").alias("_src"))
    run = run_date if isinstance(run_date, F.Column) else F.lit(run_date).cast("date")
    out = docs.join(prov, "doc_id", "left")
    return out.withColumns(
        {"download_date": F.coalesce(F.col("_dl"), run), "source": F.coalesce(F.col("_src"), F.lit(""))}
    ).drop("_dl", "_src")


def assign_speaker(docs: DataFrame) -> DataFrame:
    """Press conferences are given by the chair in office; other types have speaker 'NA'."""
    speaker = F.when(F.col("doc_type") == PRESS_CONFERENCE_TYPE, F.col("chair_regime")).otherwise(F.lit("NA"))
    return docs.withColumn("speaker", speaker)


def ordered_catalogue(catalogue: DataFrame, limit: int | None = None) -> DataFrame:
    """Catalogue in date, type, id order (undated last); optionally only the first rows."""
    ordered = catalogue.orderBy(F.asc_nulls_last("doc_date"), "doc_type", "doc_id")
    return ordered.limit(limit) if limit is not None else ordered


def build_catalogue(
    converted: DataFrame, current_ledger: DataFrame, raw_files: DataFrame, chair_terms: DataFrame, run_date
) -> DataFrame:
    """Catalogue rows for the converted documents (doc_type, doc_id), ordered by date, type, id.

    ``run_date`` (a date or DATE column) fills the download date of documents the
    ledger does not know.
    """
    docs = document_dates(converted.select("doc_type", "doc_id").distinct())
    docs = attach_provenance(docs, current_ledger, run_date)
    docs = resolve_raw_file(docs, raw_files)
    docs = assign_speaker(attach_regime(docs, chair_terms))
    docs = docs.withColumn(
        "local_path", F.concat(F.col("doc_type"), F.lit("/"), F.col("doc_id"), F.lit(".txt"))
    )
    return ordered_catalogue(docs.select(*CATALOGUE_COLUMNS))


def corpus_summary(catalogue: DataFrame) -> DataFrame:
    """Documents and year range per type."""
    return (
        catalogue.groupBy("doc_type")
        .agg(F.count(F.lit(1)).alias("n"), F.min("year").alias("year_min"), F.max("year").alias("year_max"))
        .orderBy("doc_type")
    )


def regime_breakdown(catalogue: DataFrame, doc_type: str = MINUTES_TYPE) -> DataFrame:
    """For one type: count and year range per chair term, plus a total row."""
    rows = catalogue.where(F.col("doc_type") == doc_type)
    agg = rows.rollup("chair_regime").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("year").alias("year_min"),
        F.max("year").alias("year_max"),
        F.grouping("chair_regime").alias("_g"),
    )
    return agg.select(
        "chair_regime", (F.col("_g") == 1).alias("is_total"), "n", "year_min", "year_max"
    ).orderBy("is_total", "chair_regime")


def recent_year_counts(catalogue: DataFrame, doc_type: str = MINUTES_TYPE, years: int = 10) -> DataFrame:
    """Documents of one type per year, for the last ``years`` years present."""
    counts = (
        catalogue.where((F.col("doc_type") == doc_type) & F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.orderBy(F.desc("year")).limit(years).orderBy("year")


def stage_counts(doc_sources: DataFrame, raw_files: DataFrame, current_conversions: DataFrame) -> DataFrame:
    """Raw files and converted documents per configured type, zero when absent."""
    kinds = doc_sources.select("doc_type").distinct()
    raw = raw_files.groupBy("doc_type").agg(F.count(F.lit(1)).alias("n_raw"))
    done = (
        current_conversions.where(F.coalesce(F.col("status") == "ok", F.lit(False)))
        .groupBy("doc_type")
        .agg(F.count(F.lit(1)).alias("n_processed"))
    )
    out = kinds.join(raw, "doc_type", "left").join(done, "doc_type", "left")
    return out.select(
        "doc_type",
        F.coalesce(F.col("n_raw"), F.lit(0)).cast("bigint").alias("n_raw"),
        F.coalesce(F.col("n_processed"), F.lit(0)).cast("bigint").alias("n_processed"),
    ).orderBy("doc_type")


def latest_document_preview(texts: DataFrame, chars: int = 500) -> DataFrame:
    """First characters of the last document of each type, by key."""
    # Cut before reducing: the key decides, and only the preview travels through the shuffle.
    head = F.struct("doc_id", F.substring(F.col("text"), 1, chars).alias("preview"))
    last = texts.groupBy("doc_type").agg(F.max(head).alias("_l"))
    return last.select("doc_type", F.col("_l.doc_id").alias("doc_id"), F.col("_l.preview").alias("preview")).orderBy(
        "doc_type"
    )


def publication_lag(raw_files: DataFrame) -> DataFrame:
    """Days from meeting date to arrival of the raw file, per type: count, min, median, max.

    The median is the value at rank ceil(n/2); ``percentile_disc`` keeps a count per
    distinct lag, a handful of values, so groups of any size stay small.
    """
    d = key_date(F.col("doc_id"))
    lags = raw_files.select("doc_type", F.date_diff(utc_date(F.col("landed_at")), d).alias("lag")).where(
        F.col("lag").isNotNull()
    )
    return (
        lags.groupBy("doc_type")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("lag").cast("int").alias("min_lag"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)").alias("_med"),
            F.max("lag").cast("int").alias("max_lag"),
        )
        .select("doc_type", "n", "min_lag", F.col("_med").cast("int").alias("median_lag"), "max_lag")
        .orderBy("doc_type")
    )


def catalogue_gaps(current_ledger: DataFrame, doc_status: DataFrame) -> DataFrame:
    """Documents the download ledger holds as exactly 'ok' that have no converted text.

    ``doc_status`` is one conversion status per (doc_type, doc_id) over every raw
    file (see ``convert.document_status``). ``reason`` is 'no raw file' when the
    store holds no file of the document, else its conversion status (an error
    before a skip). Both inputs are reduced per document before the join, so a
    document stored or written many times meets the join once.
    """
    ok = current_ledger.where(F.coalesce(F.col("status") == "ok", F.lit(False))).select(
        "doc_type", "doc_id", "meeting_date", "url"
    )
    joined = ok.join(doc_status.withColumnRenamed("status", "_conv"), ["doc_type", "doc_id"], "left")
    stuck = joined.where(F.col("_conv").isNull() | (F.col("_conv") != "ok"))
    reason = F.coalesce(F.col("_conv"), F.lit("no raw file"))
    return stuck.select("doc_type", "doc_id", "meeting_date", "url", reason.alias("reason")).orderBy(
        "doc_type", "doc_id"
    )
