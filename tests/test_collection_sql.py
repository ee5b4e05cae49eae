"""Collection and catalogue helper jobs agree with their DuckDB restatements."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duckdb_rows, rows_of_spark

from docsignals.plans import catalogue as cat
from docsignals.plans import catalogue_sql as cat_sql
from docsignals.plans import collection as col
from docsignals.plans import collection_sql as col_sql

CASES = [
    (col.current_fetch_ledger, col_sql.CURRENT_FETCH_LEDGER_SQL, False),
    (col.failed_downloads, col_sql.FAILED_DOWNLOADS_SQL, True),
    (col.downloads_by_year, col_sql.DOWNLOADS_BY_YEAR_SQL, True),
    (col.recent_downloads, col_sql.RECENT_DOWNLOADS_SQL, True),
    (col.document_keys, col_sql.DOCUMENT_KEYS_SQL, False),
    (col.download_retry_stats, col_sql.DOWNLOAD_RETRY_STATS_SQL, False),
    (col.ledger_reconciliation, col_sql.LEDGER_RECONCILIATION_SQL, False),
    (col.extract_calendar_dates, col_sql.EXTRACT_CALENDAR_DATES_SQL, False),
    (col.merge_calendars, col_sql.MERGE_CALENDARS_SQL, False),
    (col.new_calendar_dates, col_sql.NEW_CALENDAR_DATES_SQL, False),
    (col.calendar_summary, col_sql.CALENDAR_SUMMARY_SQL, False),
    (col.plan_fetch_tasks, col_sql.PLAN_FETCH_TASKS_SQL, False),
    (col.expand_url_candidates, col_sql.EXPAND_URL_CANDIDATES_SQL, False),
    (col.resolve_first_available, col_sql.RESOLVE_FIRST_AVAILABLE_SQL, False),
    (col.pending_downloads, col_sql.PENDING_DOWNLOADS_SQL, False),
    (col.fetch_run_summary, col_sql.FETCH_RUN_SUMMARY_SQL, False),
    (cat.current_conversion_ledger, cat_sql.CURRENT_CONVERSION_LEDGER_SQL, False),
    (cat.pending_conversions, cat_sql.PENDING_CONVERSIONS_SQL, False),
    (cat.stage_counts, cat_sql.STAGE_COUNTS_SQL, False),
    (cat.resolve_raw_file, cat_sql.RESOLVE_RAW_FILE_SQL, False),
    (cat.format_era, cat_sql.FORMAT_ERA_SQL, False),
    (cat.attach_regime, cat_sql.ATTACH_REGIME_SQL, False),
    (cat.publication_lag, cat_sql.PUBLICATION_LAG_SQL, False),
    (cat.assemble_pdf_pages, cat_sql.ASSEMBLE_PDF_PAGES_SQL, False),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder_name, job, query, ordered):
    folder = f"{data_root}/{folder_name}"
    assert_same_rows(rows_of_spark(job(spark, folder)), duckdb_rows(folder, query), ordered)
