"""The collection jobs restated as DuckDB SQL over views named like the input tables."""

from __future__ import annotations


def _date8(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') THEN try_strptime({expr}, '%Y%m%d')::DATE END"


LEDGER_CTE = """
led AS (SELECT DISTINCT doc_id, meeting_date, doc_type, fmt, url, status, recorded_at FROM fetch_ledger),
cur AS (SELECT * FROM led QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY recorded_at DESC) = 1)
"""

CALENDAR_CTE = f"""
links AS (
  SELECT issuer, unnest(regexp_extract_all(html, '(?i)(?:monetary|policyminutes|pressconf)([0-9]+)', 1)) AS d
  FROM calendar_pages),
found AS (SELECT DISTINCT issuer, d AS meeting_date FROM links WHERE length(d) = 8),
pdates AS (SELECT issuer, {_date8('meeting_date')} AS meeting_date FROM found),
ldates AS (SELECT list_extract(string_split(doc_id, '_'), 3) AS issuer, {_date8('meeting_date')} AS meeting_date
           FROM fetch_ledger),
cal AS (SELECT DISTINCT issuer, meeting_date FROM (SELECT * FROM pdates UNION ALL SELECT * FROM ldates)
        WHERE meeting_date IS NOT NULL AND year(meeting_date) BETWEEN 2000 AND 2026)
"""

TASKS_CTE = f"""
{CALENDAR_CTE},
kinds AS (SELECT DISTINCT doc_type, prefix, available_from FROM doc_sources),
tasks AS (
  SELECT k.prefix || '_' || strftime(c.meeting_date, '%Y%m%d') || '_' || c.issuer AS doc_id, c.issuer,
         k.doc_type, strftime(c.meeting_date, '%Y%m%d') AS meeting_date
  FROM cal c JOIN kinds k ON k.available_from IS NULL OR c.meeting_date >= k.available_from
  WHERE c.issuer IS NOT NULL)
"""


def _resolution(task_table: str) -> str:
    return f"""
cand AS (
  SELECT t.doc_id, s.priority,
         replace(replace(replace(s.template, '{{issuer}}', t.issuer), '{{date}}', t.meeting_date),
                 '{{yyyy}}', substr(t.meeting_date, 1, 4)) AS url
  FROM {task_table} t JOIN (SELECT DISTINCT doc_type, priority, template FROM doc_sources) s USING (doc_type)),
latest AS (SELECT url, status_code, error FROM http_fetches
           QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, status_code DESC NULLS LAST,
                                      error DESC NULLS LAST) = 1),
decisive AS (SELECT c.doc_id, c.priority, c.url, l.status_code, l.error
             FROM cand c JOIN latest l USING (url) WHERE l.status_code IS NULL OR l.status_code <> 404),
winner AS (SELECT * FROM decisive QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY priority) = 1),
outcome AS (
  SELECT t.doc_id, t.doc_type, t.meeting_date,
         CASE WHEN w.doc_id IS NULL THEN 'not_found' WHEN w.status_code = 200 THEN 'ok'
              ELSE 'error: ' || coalesce(w.error, w.status_code::VARCHAR, '') END AS status,
         CASE WHEN w.doc_id IS NULL THEN 'none' WHEN ends_with(w.url, '.pdf') THEN 'pdf' ELSE 'html' END AS fmt,
         coalesce(w.url, '') AS url, w.priority
  FROM {task_table} t LEFT JOIN winner w USING (doc_id))
"""


CURRENT_FETCH_LEDGER_SQL = f"WITH {LEDGER_CTE} SELECT * FROM cur"

FAILED_DOWNLOADS_SQL = f"""WITH {LEDGER_CTE}
SELECT doc_id, status FROM cur WHERE NOT coalesce(starts_with(status, 'ok'), false) ORDER BY doc_id"""

DOWNLOADS_BY_YEAR_SQL = f"""WITH {LEDGER_CTE}
SELECT TRY_CAST(substr(meeting_date, 1, 4) AS INTEGER) AS year, count(*) AS n
FROM cur WHERE status = 'ok' GROUP BY 1 ORDER BY 1"""

RECENT_DOWNLOADS_SQL = f"""WITH {LEDGER_CTE}
SELECT doc_id, meeting_date, doc_type, status FROM cur ORDER BY meeting_date DESC NULLS LAST, doc_id LIMIT 10"""

DOCUMENT_KEYS_SQL = f"""
SELECT DISTINCT doc_id, list_extract(string_split(doc_id, '_'), 1) AS prefix,
       {_date8("list_extract(string_split(doc_id, '_'), 2)")} AS doc_date,
       list_extract(string_split(doc_id, '_'), 3) AS issuer
FROM fetch_ledger"""

DOWNLOAD_RETRY_STATS_SQL = f"""WITH {LEDGER_CTE},
per AS (SELECT doc_type, doc_id, count(*) AS writes,
               max(recorded_at) FILTER (WHERE starts_with(status, 'error')) AS last_error
        FROM led GROUP BY doc_type, doc_id)
SELECT p.doc_type, count(*) AS n_docs, count(*) FILTER (WHERE p.writes >= 2) AS n_retried,
       count(*) FILTER (WHERE c.status = 'ok') AS n_ok_now,
       count(*) FILTER (WHERE c.status = 'ok' AND p.last_error < c.recorded_at) AS n_recovered
FROM per p JOIN cur c USING (doc_id) GROUP BY p.doc_type ORDER BY p.doc_type"""

LEDGER_RECONCILIATION_SQL = f"""WITH {LEDGER_CTE},
stored AS (SELECT DISTINCT doc_type, doc_id FROM raw_files),
ok_docs AS (SELECT doc_type, doc_id FROM cur WHERE status = 'ok')
SELECT doc_type, doc_id, 'missing_file' AS issue FROM ok_docs o
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.doc_type = o.doc_type AND s.doc_id = o.doc_id)
UNION ALL
SELECT doc_type, doc_id, 'unrecorded_file' FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM ok_docs o WHERE o.doc_id = s.doc_id)"""

EXTRACT_CALENDAR_DATES_SQL = f"WITH {CALENDAR_CTE} SELECT issuer, meeting_date FROM found ORDER BY 1, 2"

MERGE_CALENDARS_SQL = f"WITH {CALENDAR_CTE} SELECT * FROM cal ORDER BY issuer, meeting_date"

NEW_CALENDAR_DATES_SQL = f"""WITH {CALENDAR_CTE}
SELECT issuer, meeting_date FROM pdates WHERE meeting_date IS NOT NULL
EXCEPT SELECT issuer, meeting_date FROM ldates"""

CALENDAR_SUMMARY_SQL = f"""WITH {CALENDAR_CTE}
SELECT issuer, count(DISTINCT meeting_date) AS n_dates, min(meeting_date) AS first_date,
       max(meeting_date) AS last_date
FROM cal GROUP BY issuer"""

PLAN_FETCH_TASKS_SQL = f"WITH {TASKS_CTE} SELECT * FROM tasks"

EXPAND_URL_CANDIDATES_SQL = f"""WITH {TASKS_CTE}, {_resolution('tasks')}
SELECT doc_id, priority, url, CASE WHEN ends_with(url, '.pdf') THEN 'pdf' ELSE 'html' END AS fmt FROM cand"""

RESOLVE_FIRST_AVAILABLE_SQL = f"""WITH {TASKS_CTE}, {_resolution('tasks')}
SELECT doc_id, status, fmt, url, priority FROM outcome"""

PENDING_DOWNLOADS_SQL = f"""WITH {TASKS_CTE}, {LEDGER_CTE}
SELECT * FROM tasks t WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.doc_id = t.doc_id AND c.status = 'ok')"""

FETCH_RUN_SUMMARY_SQL = f"""WITH {TASKS_CTE}, {LEDGER_CTE},
pending AS (SELECT * FROM tasks t
            WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.doc_id = t.doc_id AND c.status = 'ok')),
{_resolution('pending')}
SELECT count(*) FILTER (WHERE status = 'ok') AS n_downloaded,
       (SELECT count(*) FROM tasks) - (SELECT count(*) FROM pending) AS n_skipped,
       count(*) FILTER (WHERE status = 'not_found') AS n_not_found,
       count(*) FILTER (WHERE starts_with(status, 'error')) AS n_failed
FROM outcome"""
