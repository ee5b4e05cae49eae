"""Conversion-ledger and catalogue helper jobs restated as DuckDB SQL."""

from __future__ import annotations

from docsignals.config import UNICODE_WHITESPACE

_WS = "(" + "||".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE) + ")"


def _key_date(expr: str) -> str:
    piece = f"list_extract(string_split({expr}, '_'), 2)"
    return f"CASE WHEN regexp_full_match({piece}, '[0-9]{{8}}') THEN try_strptime({piece}, '%Y%m%d')::DATE END"


CONVERSION_CTE = """
clog AS (SELECT DISTINCT doc_type, doc_id, status, recorded_at FROM conversion_log),
ccur AS (SELECT * FROM clog QUALIFY row_number() OVER (PARTITION BY doc_type, doc_id ORDER BY recorded_at DESC) = 1)
"""

CURRENT_CONVERSION_LEDGER_SQL = f"WITH {CONVERSION_CTE} SELECT * FROM ccur"

PENDING_CONVERSIONS_SQL = f"""WITH {CONVERSION_CTE}
SELECT DISTINCT doc_type, doc_id, lower(file_ext) AS file_ext FROM raw_files r
WHERE NOT EXISTS (SELECT 1 FROM ccur c WHERE c.doc_type = r.doc_type AND c.doc_id = r.doc_id AND c.status = 'ok')
ORDER BY 1, 2, 3"""

STAGE_COUNTS_SQL = f"""WITH {CONVERSION_CTE}
SELECT k.doc_type,
       (SELECT count(*) FROM raw_files r WHERE r.doc_type = k.doc_type) AS n_raw,
       (SELECT count(*) FROM ccur c WHERE c.doc_type = k.doc_type AND c.status = 'ok') AS n_processed
FROM (SELECT DISTINCT doc_type FROM doc_sources) k ORDER BY 1"""

RESOLVE_RAW_FILE_SQL = """
WITH docs AS (SELECT DISTINCT doc_type, doc_id FROM fetch_ledger),
files AS (SELECT doc_type, doc_id, lower(file_ext) AS e FROM raw_files),
best AS (SELECT doc_type, doc_id,
                min(CASE e WHEN 'pdf' THEN 0 WHEN 'html' THEN 1 WHEN 'htm' THEN 2 END) AS r
         FROM files GROUP BY doc_type, doc_id)
SELECT d.doc_type, d.doc_id,
       CASE b.r WHEN 0 THEN 'pdf' WHEN 1 THEN 'html' WHEN 2 THEN 'htm' ELSE 'unknown' END AS file_ext,
       d.doc_id || '.' || CASE b.r WHEN 0 THEN 'pdf' WHEN 1 THEN 'html' WHEN 2 THEN 'htm' ELSE 'unknown' END
         AS file_name
FROM docs d LEFT JOIN best b USING (doc_type, doc_id)"""

FORMAT_ERA_SQL = f"""
SELECT doc_type, doc_id, {_key_date('doc_id')} AS doc_date,
       CASE WHEN doc_type = 'minutes' AND {_key_date('doc_id')} >= DATE '2009-01-28' THEN 'post_crisis'
            WHEN doc_type = 'minutes' AND {_key_date('doc_id')} IS NOT NULL THEN 'pre_crisis' END AS era
FROM (SELECT DISTINCT doc_type, doc_id FROM fetch_ledger)"""

ATTACH_REGIME_SQL = """
WITH docs AS (SELECT doc_id, any_value(doc_date) AS doc_date FROM annotation_input GROUP BY doc_id)
SELECT d.doc_id, d.doc_date,
       coalesce((SELECT arg_min(name, start_date) FROM chair_terms c
                 WHERE d.doc_date BETWEEN c.start_date AND c.end_date), 'Unknown') AS chair_regime
FROM docs d"""

PUBLICATION_LAG_SQL = f"""
WITH lags AS (SELECT doc_type, date_diff('day', {_key_date('doc_id')}, landed_at::DATE) AS lag
              FROM raw_files WHERE {_key_date('doc_id')} IS NOT NULL)
SELECT doc_type, count(*) AS n, min(lag)::INTEGER AS min_lag,
       quantile_disc(lag, 0.5)::INTEGER AS median_lag, max(lag)::INTEGER AS max_lag
FROM lags GROUP BY doc_type ORDER BY doc_type"""

ASSEMBLE_PDF_PAGES_SQL = f"""
WITH p AS (SELECT DISTINCT doc_id, page_no, page_text FROM pdf_pages)
SELECT doc_id,
       coalesce(string_agg(trim(page_text, {_WS}), chr(10) || chr(10) ORDER BY page_no)
                FILTER (WHERE page_text IS NOT NULL AND page_text <> ''), '') AS text
FROM p GROUP BY doc_id"""
