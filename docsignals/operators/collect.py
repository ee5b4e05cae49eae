"""Collecting documents: calendars, fetch tasks, URL candidates and their resolution.

Meeting dates come from links on crawled calendar pages and from the ledger of
earlier runs. Each (date, document type) is a task; a task's candidate URLs come
from the type's templates in priority order. Crawled responses decide the outcome:
the first candidate that is not a 404 wins, whether it succeeded or failed. A URL
that was never crawled counts as a 404.

The candidate join and the first-candidate reduction run on narrow columns;
response bodies are attached only to the winners.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsignals.functions.keys import key_issuer, make_doc_id, parse_yyyymmdd
from docsignals.sources.tables import as_array, small

# Links carry the meeting date as exactly eight digits right after one of these words.
CALENDAR_LINK = r"(?i)(?:monetary|policyminutes|pressconf)([0-9]{8})(?![0-9])"

TASK_COLUMNS = ["doc_id", "issuer", "doc_type", "meeting_date"]


def extract_calendar_dates(calendar_pages: DataFrame) -> DataFrame:
    """Distinct (issuer, meeting_date text) linked from the calendar pages."""
    dates = F.explode(F.regexp_extract_all(F.col("html"), F.lit(CALENDAR_LINK), 1))
    return calendar_pages.select("issuer", dates.alias("meeting_date")).distinct()


def ledger_calendar(fetch_ledger: DataFrame) -> DataFrame:
    """(issuer, meeting_date DATE) of every ledger write."""
    return fetch_ledger.select(
        key_issuer(F.col("doc_id")).alias("issuer"), parse_yyyymmdd(F.col("meeting_date")).alias("meeting_date")
    )


def merge_calendars(page_dates: DataFrame, fetch_ledger: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Sorted distinct calendar per issuer from page links and ledger dates within the years."""
    pages = page_dates.select("issuer", parse_yyyymmdd(F.col("meeting_date")).alias("meeting_date"))
    dates = pages.unionByName(ledger_calendar(fetch_ledger))
    in_range = F.year("meeting_date").between(start_year, end_year)
    return dates.where(F.col("meeting_date").isNotNull() & in_range).distinct().orderBy("issuer", "meeting_date")


def new_calendar_dates(page_dates: DataFrame, fetch_ledger: DataFrame) -> DataFrame:
    """Valid page dates the ledger does not know yet (a set difference)."""
    pages = page_dates.select("issuer", parse_yyyymmdd(F.col("meeting_date")).alias("meeting_date")).where(
        F.col("meeting_date").isNotNull()
    )
    return pages.subtract(ledger_calendar(fetch_ledger)).orderBy("issuer", "meeting_date")


def calendar_summary(calendar: DataFrame) -> DataFrame:
    """Count, first and last meeting date per issuer."""
    return (
        calendar.groupBy("issuer")
        .agg(
            F.count_distinct("meeting_date").alias("n_dates"),
            F.min("meeting_date").alias("first_date"),
            F.max("meeting_date").alias("last_date"),
        )
        .orderBy("issuer")
    )


def plan_fetch_tasks(calendar: DataFrame, doc_sources: DataFrame, types: Sequence[str] | None = None) -> DataFrame:
    """Every calendar date with every eligible document type, keyed ``{prefix}_{date}_{issuer}``.

    A type with ``available_from`` later than the date is not eligible. Each date picks
    its types from the array of configured ones.
    """
    kinds = doc_sources.select("doc_type", "prefix", "available_from").distinct()
    if types is not None:
        kinds = kinds.where(F.col("doc_type").isin(*types))
    cal = calendar.where(F.col("issuer").isNotNull()).withColumn("_kinds", as_array(kinds))
    eligible = F.filter(
        "_kinds", lambda k: k["available_from"].isNull() | (F.col("meeting_date") >= k["available_from"])
    )
    tasks = cal.select("issuer", "meeting_date", F.inline(eligible))
    return tasks.select(
        make_doc_id(F.col("prefix"), F.col("meeting_date"), F.col("issuer")).alias("doc_id"),
        "issuer",
        "doc_type",
        F.date_format("meeting_date", "yyyyMMdd").alias("meeting_date"),
    )


def expand_url_candidates(tasks: DataFrame, doc_sources: DataFrame, keep_tasks: bool = False) -> DataFrame:
    """Candidate URLs of every task in priority order, with the expected format.

    With ``keep_tasks`` the task columns are kept and a task whose type has no
    template keeps one row with a null URL.
    """
    templates = small(doc_sources.select("doc_type", "priority", "template").distinct())
    cand = tasks.join(templates, "doc_type", "left" if keep_tasks else "inner")
    url = F.replace(F.col("template"), F.lit("{issuer}"), F.col("issuer"))
    url = F.replace(url, F.lit("{date}"), F.col("meeting_date"))
    url = F.replace(url, F.lit("{yyyy}"), F.substring("meeting_date", 1, 4))
    fmt = F.when(url.endswith(".pdf"), F.lit("pdf")).otherwise(F.lit("html"))
    cols = [c for c in tasks.columns if c != "doc_id"] if keep_tasks else []
    return cand.select("doc_id", *cols, "priority", url.alias("url"), fmt.alias("fmt"))


def latest_fetches(http_fetches: DataFrame) -> DataFrame:
    """The latest crawl per URL (without its body): url, fetched_at, status_code, error."""
    best = F.max(F.struct("fetched_at", "status_code", "error")).alias("_f")
    return http_fetches.groupBy("url").agg(best).select(
        "url", "_f.fetched_at", "_f.status_code", "_f.error"
    )


def resolve_first_available(tasks: DataFrame, doc_sources: DataFrame, http_fetches: DataFrame) -> DataFrame:
    """Each task's outcome from its first candidate that is not a 404.

    200 gives ``ok``; another code or none gives ``error: `` and the error text (or the
    code); all 404 gives ``not_found`` with fmt ``none``, an empty URL and no priority.
    Candidates are expanded, matched to the latest crawl of their URL and reduced per
    task in one aggregation, so the task set is computed once.
    """
    candidates = expand_url_candidates(tasks, doc_sources, keep_tasks=True)
    seen = candidates.join(latest_fetches(http_fetches), "url", "left")
    decisive = F.col("fetched_at").isNotNull() & (F.col("status_code").isNull() | (F.col("status_code") != 404))
    first = F.min(F.when(decisive, F.struct("priority", "status_code", "error", "url", "fmt", "fetched_at")))
    out = seen.groupBy(*tasks.columns).agg(first.alias("_d"))
    found = F.col("_d").isNotNull()
    code = F.col("_d.status_code")
    failure = F.concat(F.lit("error: "), F.coalesce(F.col("_d.error"), code.cast("string"), F.lit("")))
    status = F.when(~found, F.lit("not_found")).when(code == 200, F.lit("ok")).otherwise(failure)
    return out.select(
        *tasks.columns,
        status.alias("status"),
        F.when(found, F.col("_d.fmt")).otherwise(F.lit("none")).alias("fmt"),
        F.when(found, F.col("_d.url")).otherwise(F.lit("")).alias("url"),
        F.col("_d.priority").alias("priority"),
        F.col("_d.fetched_at").alias("fetched_at"),
    )


def pending_downloads(tasks: DataFrame, current: DataFrame) -> DataFrame:
    """Tasks whose current ledger status is not exactly 'ok'."""
    done = current.where(F.coalesce(F.col("status") == "ok", F.lit(False))).select("doc_id")
    return tasks.join(done, "doc_id", "left_anti")


def attach_content(outcomes: DataFrame, http_fetches: DataFrame) -> DataFrame:
    """Bodies of the successful outcomes, from the deciding crawl."""
    ok = outcomes.where(F.col("status") == "ok").select("doc_id", "doc_type", "fmt", "url", "fetched_at")
    bodies = (
        http_fetches.where(F.col("status_code") == 200)
        .join(ok.select("url", "fetched_at").distinct(), ["url", "fetched_at"], "left_semi")
        .groupBy("url", "fetched_at")
        .agg(F.max("content").alias("content"))
    )
    return ok.join(bodies, ["url", "fetched_at"], "left")


def fetch_run_summary(tasks: DataFrame, current: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Downloaded, skipped, not-found and failed counts of one run over all tasks."""
    done = current.where(F.coalesce(F.col("status") == "ok", F.lit(False))).select(
        "doc_id", F.lit(True).alias("_skipped")
    )
    res = outcomes.select("doc_id", F.col("status").alias("_outcome"))
    all_tasks = tasks.select("doc_id").join(done, "doc_id", "left").join(res, "doc_id", "left")
    skipped = F.coalesce(F.col("_skipped"), F.lit(False))
    return all_tasks.agg(
        F.count_if(~skipped & (F.col("_outcome") == "ok")).alias("n_downloaded"),
        F.count_if(skipped).alias("n_skipped"),
        F.count_if(~skipped & (F.col("_outcome") == "not_found")).alias("n_not_found"),
        F.count_if(~skipped & F.col("_outcome").startswith("error")).alias("n_failed"),
    )
