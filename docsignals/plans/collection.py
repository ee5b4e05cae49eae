"""Collection jobs over a folder of tables: calendars, tasks, resolution and the ledger."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsignals.operators import collect as co
from docsignals.operators import ledger as lg
from docsignals.sources.files import write_raw_documents
from docsignals.sources.storage import new_work_dir, write_snapshot
from docsignals.sources.tables import TABLE_SCHEMAS, Tables

START_YEAR = 2000
END_YEAR = 2026  # of the calendar report
LAST_YEAR = 9999  # no limit

OUTCOME_SCHEMA = "doc_id string, doc_type string, meeting_date string, status string, fmt string, url string"


def calendar(
    t: Tables, start_year: int = START_YEAR, end_year: int = END_YEAR, fetch_ledger: DataFrame | None = None
) -> DataFrame:
    ledger = t.fetch_ledger if fetch_ledger is None else fetch_ledger
    return co.merge_calendars(co.extract_calendar_dates(t.calendar_pages), ledger, start_year, end_year)


def tasks(t: Tables, types: Sequence[str] | None = None, meetings: DataFrame | None = None) -> DataFrame:
    return co.plan_fetch_tasks(calendar(t) if meetings is None else meetings, t.doc_sources, types)


def extract_calendar_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Meeting dates linked from the crawled calendar pages."""
    return co.extract_calendar_dates(Tables(spark, folder).calendar_pages).orderBy("issuer", "meeting_date")


def merge_calendars(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct calendar per issuer from pages and the ledger, 2000 to 2026."""
    return calendar(Tables(spark, folder))


def new_calendar_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Meeting dates on calendar pages that the ledger does not know yet."""
    t = Tables(spark, folder)
    return co.new_calendar_dates(co.extract_calendar_dates(t.calendar_pages), t.fetch_ledger)


def calendar_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, first and last meeting date of the merged calendar per issuer."""
    return co.calendar_summary(calendar(Tables(spark, folder)))


def plan_fetch_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Every calendar date paired with every eligible document type."""
    return tasks(Tables(spark, folder)).orderBy("doc_id")


def expand_url_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate URLs of every fetch task in priority order."""
    t = Tables(spark, folder)
    return co.expand_url_candidates(tasks(t), t.doc_sources).orderBy("doc_id", "priority")


def resolve_first_available(spark: SparkSession, folder: str) -> DataFrame:
    """Each task's outcome from its first candidate that is not a 404 (ledger ignored)."""
    t = Tables(spark, folder)
    out = co.resolve_first_available(tasks(t), t.doc_sources, t.http_fetches)
    return out.select("doc_id", "status", "fmt", "url", "priority").orderBy("doc_id")


def pending_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Tasks whose current ledger status is not exactly 'ok'."""
    t = Tables(spark, folder)
    return co.pending_downloads(tasks(t), lg.current_fetch_ledger(t.fetch_ledger)).orderBy("doc_id")


def resolve_pending(t: Tables, fetch_ledger: DataFrame, planned: DataFrame) -> DataFrame:
    pending = co.pending_downloads(planned, lg.current_fetch_ledger(fetch_ledger))
    return co.resolve_first_available(pending, t.doc_sources, t.http_fetches)


def fetch_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Downloaded, skipped, not-found and failed counts of one download run."""
    t = Tables(spark, folder)
    current = lg.current_fetch_ledger(t.fetch_ledger)
    return co.fetch_run_summary(tasks(t), current, resolve_pending(t, t.fetch_ledger, tasks(t)))


def run_collection(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    fetch_ledger: DataFrame | None = None,
    run_time: datetime | None = None,
    types: Sequence[str] | None = None,
    start_year: int = START_YEAR,
    end_year: int | None = None,
) -> DataFrame:
    """One download run: resolve every pending task, store the raw files, upsert the ledger.

    Writes under ``out_dir``: ``outcomes`` (one row per attempted task), ``raw_files``
    (bodies of successful tasks, by type), ``ledger/v=N`` (the ledger log with this
    run's writes, a new snapshot) and ``summary``. Raw files are written before the
    ledger, so a crash repeats work but loses none. Pass the latest ledger snapshot
    as ``fetch_ledger`` to continue from an earlier run. Meetings from ``start_year`` on
    are downloaded, up to the end of ``end_year`` where one is given.
    """
    t = Tables(spark, folder)
    log = t.fetch_ledger if fetch_ledger is None else fetch_ledger
    when = run_time or datetime.now(timezone.utc)
    planned = tasks(t, types, calendar(t, start_year, LAST_YEAR if end_year is None else end_year, log))
    outcomes = resolve_pending(t, log, planned)
    outcomes.select("doc_id", "doc_type", "meeting_date", "status", "fmt", "url", "fetched_at").write.parquet(
        f"{out_dir}/outcomes"
    )
    written = f"{OUTCOME_SCHEMA}, fetched_at timestamp"
    done = spark.read.schema(written).parquet(f"{out_dir}/outcomes")
    bodies = co.attach_content(done, t.http_fetches)
    write_raw_documents(
        bodies.select(
            "doc_type", "doc_id", F.col("fmt").alias("file_ext"), "content",
            F.lit(when).cast("timestamp").alias("landed_at"),
        ),
        f"{out_dir}/raw_files",
    )
    write_snapshot(lg.upsert_ledger(log, done, when), f"{out_dir}/ledger")
    current = lg.current_fetch_ledger(log)
    co.fetch_run_summary(planned, current, done).write.parquet(f"{out_dir}/summary")
    columns = [c.split()[0] for c in OUTCOME_SCHEMA.split(", ")]
    return spark.read.schema(written).parquet(f"{out_dir}/outcomes").select(*columns).orderBy("doc_id")


def collect_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Whole download job: outcome of every attempted task of one run."""
    return run_collection(spark, folder, new_work_dir(spark, "collect"))


def fetch_ledger_schema() -> str:
    return TABLE_SCHEMAS["fetch_ledger"]


# --- ledger reports ---------------------------------------------------------------------


def current_fetch_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Current download state, written as a new snapshot and read back."""
    t = Tables(spark, folder)
    path = write_snapshot(lg.current_fetch_ledger(t.fetch_ledger), f"{new_work_dir(spark, 'fetch-state')}")
    return spark.read.schema(fetch_ledger_schema()).parquet(path)


def failed_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose current ledger status does not start with 'ok'."""
    return lg.failed_downloads(lg.current_fetch_ledger(Tables(spark, folder).fetch_ledger))


def downloads_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Successfully downloaded documents per meeting year."""
    return lg.downloads_by_year(lg.current_fetch_ledger(Tables(spark, folder).fetch_ledger))


def recent_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """The ten ledger entries with the latest meeting dates."""
    return lg.recent_downloads(lg.current_fetch_ledger(Tables(spark, folder).fetch_ledger))


def document_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Document keys split into prefix, date and issuer."""
    return lg.document_keys(Tables(spark, folder).fetch_ledger)


def download_retry_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per type that needed retries and that recovered from an error."""
    return lg.download_retry_stats(Tables(spark, folder).fetch_ledger)


def ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Documents on which the download ledger and the raw file store disagree."""
    t = Tables(spark, folder)
    return lg.ledger_reconciliation(lg.current_fetch_ledger(t.fetch_ledger), t.raw_files)
