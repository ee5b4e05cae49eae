"""Download and conversion ledgers.

A ledger is a log of status writes; the latest write per key is the current
state. Reducing the log to its state is a max over a struct led by the write time,
which Spark aggregates partially on each partition before shuffling, so a key
written very often costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsignals.functions.keys import key_date, key_issuer, key_piece

FETCH_LEDGER_COLUMNS = ["doc_id", "meeting_date", "doc_type", "fmt", "url", "status", "recorded_at"]


def latest_per_key(log: DataFrame, keys: list[str], time_col: str) -> DataFrame:
    """The row with the greatest ``time_col`` per key (replayed identical writes are one)."""
    rest = [c for c in log.columns if c not in keys and c != time_col]
    best = F.max(F.struct(F.col(time_col), *[F.col(c) for c in rest])).alias("_w")
    return log.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in [time_col, *rest]]).select(
        *log.columns
    )


def current_fetch_ledger(fetch_ledger: DataFrame) -> DataFrame:
    """Current download state: the latest write per doc_id, all columns as stored."""
    return latest_per_key(fetch_ledger.select(*FETCH_LEDGER_COLUMNS), ["doc_id"], "recorded_at")


def current_conversion_ledger(conversion_log: DataFrame) -> DataFrame:
    """Current conversion status per (doc_type, doc_id)."""
    log = conversion_log.select("doc_type", "doc_id", "status", "recorded_at")
    return latest_per_key(log, ["doc_type", "doc_id"], "recorded_at")


def is_ok(status: F.Column) -> F.Column:
    """Exactly 'ok' (never null)."""
    return F.coalesce(status == "ok", F.lit(False))


def failed_downloads(current: DataFrame) -> DataFrame:
    """Documents whose current status does not begin with 'ok' (a null status included)."""
    starts_ok = F.coalesce(F.col("status").startswith("ok"), F.lit(False))
    return current.where(~starts_ok).select("doc_id", "status").orderBy("doc_id")


def downloads_by_year(current: DataFrame) -> DataFrame:
    """Successfully downloaded documents per meeting year (first four characters)."""
    year = F.substring("meeting_date", 1, 4).try_cast("int")
    return (
        current.where(is_ok(F.col("status")))
        .groupBy(year.alias("year"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("year")
    )


def recent_downloads(current: DataFrame, k: int = 10) -> DataFrame:
    """The k entries with the latest meeting dates, any status."""
    return (
        current.orderBy(F.desc_nulls_last("meeting_date"), F.asc("doc_id"))
        .limit(k)
        .select("doc_id", "meeting_date", "doc_type", "status")
    )


def document_keys(fetch_ledger: DataFrame) -> DataFrame:
    """Distinct document keys split into prefix, meeting date and issuer."""
    ids = fetch_ledger.select("doc_id").distinct()
    return ids.select(
        "doc_id",
        key_piece(F.col("doc_id"), 0).alias("prefix"),
        key_date(F.col("doc_id")).alias("doc_date"),
        key_issuer(F.col("doc_id")).alias("issuer"),
    )


def download_retry_stats(fetch_ledger: DataFrame) -> DataFrame:
    """Per type: documents, documents written more than once, ok now, and recovered from an error."""
    log = fetch_ledger.select(*FETCH_LEDGER_COLUMNS).distinct()
    per_doc = log.groupBy("doc_type", "doc_id").agg(
        F.count(F.lit(1)).alias("_writes"),
        F.max(F.struct("recorded_at", "status")).alias("_cur"),
        F.max(F.when(F.col("status").startswith("error"), F.col("recorded_at"))).alias("_last_error"),
    )
    ok_now = is_ok(F.col("_cur.status"))
    recovered = ok_now & F.coalesce(F.col("_last_error") < F.col("_cur.recorded_at"), F.lit(False))
    return (
        per_doc.groupBy("doc_type")
        .agg(
            F.count(F.lit(1)).alias("n_docs"),
            F.count_if(F.col("_writes") >= 2).alias("n_retried"),
            F.count_if(ok_now).alias("n_ok_now"),
            F.count_if(recovered).alias("n_recovered"),
        )
        .orderBy("doc_type")
    )


def ledger_reconciliation(current: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Documents where the download ledger and the raw file store disagree."""
    stored = raw_files.select("doc_type", "doc_id").distinct()
    ok_docs = current.where(is_ok(F.col("status"))).select("doc_type", "doc_id")
    missing = ok_docs.join(stored, ["doc_type", "doc_id"], "left_anti").withColumn("issue", F.lit("missing_file"))
    ok_ids = current.where(is_ok(F.col("status"))).select("doc_id")
    unrecorded = stored.join(ok_ids, "doc_id", "left_anti").withColumn("issue", F.lit("unrecorded_file"))
    return missing.unionByName(unrecorded).orderBy("doc_type", "doc_id")


def upsert_ledger(log: DataFrame, outcomes: DataFrame, recorded_at) -> DataFrame:
    """The ledger log with this run's outcomes appended as new writes.

    ``not_found`` is never written, so an older state (such as an error) survives it.
    """
    writes = outcomes.where(F.col("status") != "not_found").select(
        "doc_id", "meeting_date", "doc_type", "fmt", "url", "status",
        F.lit(recorded_at).cast("timestamp").alias("recorded_at"),
    )
    return log.select(*FETCH_LEDGER_COLUMNS).unionByName(writes)


def append_conversion_writes(log: DataFrame, statuses: DataFrame, recorded_at) -> DataFrame:
    """The conversion log with one status write per (doc_type, doc_id) of this run appended."""
    writes = statuses.select(
        "doc_type", "doc_id", "status", F.lit(recorded_at).cast("timestamp").alias("recorded_at")
    )
    return log.select("doc_type", "doc_id", "status", "recorded_at").unionByName(writes)
