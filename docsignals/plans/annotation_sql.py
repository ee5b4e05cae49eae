"""The annotation and comparison jobs restated as DuckDB SQL over the same tables.

Each constant is a complete query over views named like the input tables. They
are independent restatements used to check the Spark jobs, written for another
engine with its own JSON and regex functions.
"""

from __future__ import annotations

from docsignals.config import DIRECTIONAL_FIELDS, RUBRIC, TOPIC_CATEGORIES, UNICODE_WHITESPACE

# Trim set and regex class of Unicode white space, in DuckDB syntax.
_WS = "(" + "||".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE) + ")"
_WSC = "[" + "".join(f"\\x{{{ord(c):04x}}}" for c in UNICODE_WHITESPACE) + "]"
_RUBRIC_ROWS = ", ".join(f"('{c}', '{f}')" for c, fs in RUBRIC for f in fs)
_TOPIC_ROWS = ", ".join(f"('{c}')" for c in TOPIC_CATEGORIES)

PARSED_REPLIES_CTE = f"""
r0 AS (SELECT DISTINCT * FROM model_responses),
r1 AS (SELECT *, trim(raw, {_WS}) AS t1 FROM r0),
r2 AS (SELECT *, trim(regexp_replace(t1, '(?s)<think>.*?</think>', '', 'g'), {_WS}) AS t2 FROM r1),
r3 AS (SELECT *, trim(replace(replace(t2, '```json', ''), '```', ''), {_WS}) AS t3 FROM r2),
r4 AS (SELECT *, regexp_replace(regexp_replace(t3, ':{_WSC}*\\+(\\p{{Nd}})', ': \\1', 'g'),
                                ':{_WSC}*NA\\b', ': null', 'g') AS t4 FROM r3),
parsed AS (
  SELECT doc_id, model_key, prompt_key, received_at,
         CASE WHEN error IS NOT NULL THEN 'api_error'
              WHEN json_valid(t4) THEN CASE WHEN json_type(t4) = 'OBJECT' THEN 'ok' ELSE 'json_error' END
              ELSE 'json_error' END AS status,
         CASE WHEN error IS NULL THEN t4 END AS clean
  FROM r4)
"""

CURRENT_REPLIES_CTE = f"""
{PARSED_REPLIES_CTE},
ranked AS (
  SELECT *, count(*) OVER w_all AS attempts,
         row_number() OVER (PARTITION BY doc_id, model_key, prompt_key
                            ORDER BY (status = 'ok') DESC, received_at DESC, status DESC, clean DESC) AS rn
  FROM parsed
  WINDOW w_all AS (PARTITION BY doc_id, model_key, prompt_key)),
cur AS (
  SELECT doc_id, model_key, prompt_key,
         CASE WHEN status = 'ok' THEN 'ok' ELSE status END AS status,
         received_at, attempts, clean
  FROM ranked WHERE rn = 1)
"""

def split_cte(source: str, name: str, extra: str = "") -> str:
    """Long annotations from the ok replies in ``source``, as CTE ``name``."""
    return f"""
{name} AS (
  SELECT c.doc_id, c.model_key, t.category, json_extract(c.clean, '$.' || t.category)::VARCHAR AS payload{extra}
  FROM {source} c, topics t
  WHERE c.status = 'ok' AND c.prompt_key = 'macro_sentiment' AND list_contains(json_keys(c.clean), t.category)
  UNION ALL
  SELECT c.doc_id, c.model_key,
         CASE c.prompt_key WHEN 'policy_layer' THEN 'Policy_Layer' ELSE 'Policy_Disagreement' END, c.clean{extra}
  FROM {source} c
  WHERE c.status = 'ok' AND c.prompt_key IN ('policy_layer', 'policy_disagreement') AND len(json_keys(c.clean)) > 0)
"""


def fields_cte(split: str, name: str, extra: str = "") -> str:
    """Rubric field values of the annotations in ``split``, as CTE ``name``."""
    return f"""
{name} AS (
  SELECT s.doc_id, s.model_key, s.category, r.field{extra},
         CASE WHEN json_type(s.payload) = 'OBJECT' THEN json_extract_string(s.payload, '$.' || r.field) END AS value,
         CASE WHEN json_type(s.payload) = 'OBJECT' THEN json_extract_string(s.payload, '$.Mention') END AS mention
  FROM {split} s JOIN rubric r USING (category))
"""


FIELDS_CTE = f"""
{CURRENT_REPLIES_CTE},
topics(category) AS (VALUES {_TOPIC_ROWS}),
rubric(category, field) AS (VALUES {_RUBRIC_ROWS}),
{split_cte("cur", "split").strip()},
{fields_cte("split", "fields").strip()}
"""

ROUTED_DOCS_CTE = f"""
docs0 AS (SELECT doc_id, any_value(doc_type) AS doc_type, any_value(doc_date) AS doc_date
          FROM annotation_input GROUP BY doc_id),
names AS (SELECT DISTINCT doc_type AS src, annotation_type AS ann FROM doc_sources),
docs AS (SELECT d.doc_id, coalesce(n.ann, lower(trim(d.doc_type, {_WS}))) AS routed_type, d.doc_date
         FROM docs0 d LEFT JOIN names n ON lower(trim(d.doc_type, {_WS})) = n.src)
"""

COMPARE_CTE = f"""
WITH {FIELDS_CTE.strip()},
{ROUTED_DOCS_CTE.strip()},
pairs AS (
  SELECT d.doc_id, d.routed_type AS doc_type, d.doc_date, f.category, f.field,
         max(f.value) FILTER (WHERE f.model_key = 'alpha') AS value_a,
         max(f.value) FILTER (WHERE f.model_key = 'beta') AS value_b
  FROM fields f JOIN docs d ON f.doc_id = d.doc_id
  WHERE f.value IS NOT NULL AND f.model_key IN ('alpha', 'beta')
  GROUP BY d.doc_id, d.routed_type, d.doc_date, f.category, f.field),
cmp AS (
  SELECT *, NOT coalesce(value_a IS NOT NULL AND value_b IS NOT NULL AND value_a = value_b, false) AS diverge
  FROM pairs)
"""

COMPARE_ANNOTATORS_SQL = COMPARE_CTE + "SELECT * FROM cmp"

DIVERGENCE_BY_FIELD_SQL = (
    COMPARE_CTE
    + """
SELECT category, field, count(*) FILTER (WHERE diverge) AS n_diverge, count(*) AS n_total,
       round_even(count(*) FILTER (WHERE diverge)::DOUBLE / count(*) * 100 * 10, 0) / 10 AS diverge_rate
FROM cmp GROUP BY category, field
ORDER BY diverge_rate DESC, category, field
"""
)

DIVERGENCE_BY_DOC_TYPE_SQL = (
    COMPARE_CTE
    + """
SELECT doc_type, count(*) FILTER (WHERE diverge) AS n_diverge, count(*) AS n_total,
       round_even(count(*) FILTER (WHERE diverge)::DOUBLE / count(*) * 100 * 10, 0) / 10 AS diverge_rate
FROM cmp GROUP BY doc_type
ORDER BY diverge_rate DESC, doc_type NULLS FIRST
"""
)

DIVERGENCE_BY_MONTH_SQL = (
    COMPARE_CTE
    + """
SELECT date_trunc('month', doc_date)::DATE AS month, count(*) FILTER (WHERE diverge) AS n_diverge,
       count(*) AS n_total,
       round_even(count(*) FILTER (WHERE diverge)::DOUBLE / count(*) * 100 * 10, 0) / 10 AS diverge_rate
FROM cmp GROUP BY 1
ORDER BY month NULLS FIRST
"""
)

DIVERGENCE_OVERALL_SQL = (
    COMPARE_CTE
    + """
SELECT count(*) AS n_total, count(*) FILTER (WHERE diverge) AS n_diverge,
       count(*) FILTER (WHERE diverge AND field <> 'Importance') AS n_numeric_diverge,
       CASE WHEN count(*) > 0 THEN
         round_even(count(*) FILTER (WHERE diverge)::DOUBLE / count(*) * 100 * 10, 0) / 10 END AS diverge_rate
FROM cmp
"""
)

DIVERGENT_CASES_SQL = (
    COMPARE_CTE
    + """
SELECT doc_id, doc_type, doc_date, category, field, value_a, value_b
FROM cmp
WHERE diverge AND field IN ('Mention', 'Current_Condition', 'Outlook', 'Hawkish_Dovish_Stance',
                            'Forward_Guidance', 'Policy_Disagreement')
ORDER BY category, field, doc_date NULLS LAST, doc_id
"""
)

REVIEW_QUEUE_SQL = (
    COMPARE_CTE
    + """,
per_doc AS (
  SELECT doc_id, doc_type, doc_date, count(*) FILTER (WHERE diverge) AS n_diverge,
         coalesce(sum(CASE WHEN regexp_full_match(value_a, '-?[0-9]{1,9}')
                            AND regexp_full_match(value_b, '-?[0-9]{1,9}')
                           THEN abs(value_a::BIGINT - value_b::BIGINT) END), 0)::BIGINT AS score_gap
  FROM cmp GROUP BY ALL)
SELECT row_number() OVER (ORDER BY n_diverge DESC, score_gap DESC, doc_id)::INTEGER AS rank,
       doc_id, doc_type, doc_date, n_diverge, score_gap
FROM per_doc WHERE n_diverge > 0
ORDER BY rank LIMIT 20
"""
)

# --- replies --------------------------------------------------------------------------

PARSE_MODEL_RESPONSES_SQL = "WITH " + PARSED_REPLIES_CTE + """
SELECT doc_id, model_key, prompt_key, received_at, status, clean FROM parsed"""

CURRENT_REPLIES_SQL = "WITH " + CURRENT_REPLIES_CTE + """
SELECT doc_id, model_key, prompt_key, status, received_at, attempts, clean FROM cur"""

SPLIT_CATEGORIES_SQL = "WITH " + FIELDS_CTE + "SELECT doc_id, model_key, category, payload FROM split"

EXTRACT_SCORE_FIELDS_SQL = "WITH " + FIELDS_CTE + "SELECT doc_id, model_key, category, field, value FROM fields"

ANNOTATION_RUN_SUMMARY_SQL = "WITH " + PARSED_REPLIES_CTE + """
SELECT model_key, prompt_key, count(*) AS n_calls, count(*) FILTER (WHERE status = 'ok') AS n_ok,
       count(*) FILTER (WHERE status = 'json_error') AS n_json_error,
       count(*) FILTER (WHERE status = 'api_error') AS n_api_error, count(DISTINCT doc_id) AS n_requests
FROM parsed GROUP BY model_key, prompt_key"""

LOOKUP_ANNOTATIONS_SQL = "WITH " + CURRENT_REPLIES_CTE + """
SELECT doc_id, model_key, prompt_key, clean, json_extract_string(clean, '$.Short_Justification') AS justification
FROM cur WHERE status = 'ok' AND doc_id IN (1)"""

DOC_TYPE_COUNTS_SQL = """
SELECT doc_type, count(*) AS n FROM (SELECT DISTINCT doc_id, doc_type FROM annotation_input)
WHERE doc_type IS NOT NULL GROUP BY doc_type ORDER BY n DESC, doc_type"""

# --- usage and cost ---------------------------------------------------------------------

_BILLED = "billed AS (SELECT * FROM (SELECT DISTINCT * FROM model_responses) WHERE error IS NULL)"


def _cost(tin: str, tout: str) -> str:
    # Exact: prices in units of 1e-4, then half-up rounding of the per-million cost to 4 decimals.
    spend = (f"({tin}::HUGEINT * round(coalesce(m.input_price, 0) * 10000)::HUGEINT"
             f" + {tout}::HUGEINT * round(coalesce(m.output_price, 0) * 10000)::HUGEINT)")
    return f"((({spend} + 500000) // 1000000)::DECIMAL(20,0) * 0.0001::DECIMAL(5,4))::DECIMAL(20,4)"


USAGE_CTE = f"""
{_BILLED},
used AS (SELECT model_key, count(*) AS calls, coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens,
                coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens
         FROM billed GROUP BY model_key),
usage AS (
  SELECT coalesce(u.model_key, k.model_key) AS model_key, coalesce(u.calls, 0) AS calls,
         coalesce(u.input_tokens, 0) AS input_tokens, coalesce(u.output_tokens, 0) AS output_tokens
  FROM used u FULL JOIN (SELECT DISTINCT model_key FROM annotator_models) k ON u.model_key = k.model_key)
"""

TOKEN_USAGE_SQL = "WITH " + USAGE_CTE + "SELECT * FROM usage ORDER BY model_key"

TOKEN_COST_SQL = "WITH " + USAGE_CTE + f"""
SELECT u.model_key, u.input_tokens, u.output_tokens, u.input_tokens + u.output_tokens AS total_tokens,
       {_cost("u.input_tokens", "u.output_tokens")} AS cost
FROM usage u LEFT JOIN annotator_models m ON m.model_key = u.model_key ORDER BY u.model_key"""

COST_BY_DOC_TYPE_SQL = "WITH " + ROUTED_DOCS_CTE.strip() + ",\n" + _BILLED + f""",
grouped AS (SELECT d.routed_type, b.model_key, count(*) AS calls,
                   coalesce(sum(b.input_tokens), 0)::BIGINT AS input_tokens,
                   coalesce(sum(b.output_tokens), 0)::BIGINT AS output_tokens
            FROM billed b LEFT JOIN docs d ON d.doc_id = b.doc_id GROUP BY d.routed_type, b.model_key)
SELECT g.routed_type, g.model_key, g.calls, g.input_tokens, g.output_tokens,
       {_cost("g.input_tokens", "g.output_tokens")} AS cost
FROM grouped g LEFT JOIN annotator_models m ON m.model_key = g.model_key"""

APPROX_DISTINCT_DOCUMENTS_EXACT_SQL = """
SELECT model_key, date_trunc('month', received_at::DATE)::DATE AS month, count(DISTINCT doc_id) AS n_docs,
       count(*) AS n_rows
FROM model_responses GROUP BY ALL"""

# --- routing and requests ---------------------------------------------------------------

ROUTES_CTE = ROUTED_DOCS_CTE.strip() + """,
models(model_key) AS (VALUES ('alpha'), ('beta')),
routes AS (
  SELECT d.doc_id, m.model_key, p.prompt_key, d.routed_type
  FROM docs d, models m, prompt_routes p
  WHERE p.doc_types IS NULL OR list_contains(p.doc_types, d.routed_type))
"""

ROUTE_PROMPTS_SQL = "WITH " + ROUTES_CTE + "SELECT * FROM routes"

PENDING_ANNOTATIONS_SQL = "WITH " + CURRENT_REPLIES_CTE.strip() + ",\n" + ROUTES_CTE + f""",
texts AS (SELECT doc_id, any_value(text) AS text FROM annotation_input GROUP BY doc_id)
SELECT r.doc_id, r.model_key, r.prompt_key, r.routed_type, coalesce(c.attempts, 0) AS attempts
FROM routes r JOIN texts t ON t.doc_id = r.doc_id
LEFT JOIN cur c ON c.doc_id = r.doc_id AND c.model_key = r.model_key AND c.prompt_key = r.prompt_key
WHERE coalesce(trim(t.text, {_WS}) <> '', false) AND coalesce(c.status, '') <> 'ok'"""

BACKFILL_JUSTIFICATIONS_SQL = "WITH " + CURRENT_REPLIES_CTE + f""",
texts AS (SELECT doc_id, any_value(text) AS text FROM annotation_input GROUP BY doc_id),
models(model_key) AS (VALUES ('alpha'), ('beta')),
macro AS (SELECT doc_id, model_key, json_extract_string(clean, '$.Short_Justification') AS j
          FROM cur WHERE status = 'ok' AND prompt_key = 'macro_sentiment')
SELECT d.doc_id, m.model_key, x.j AS justification,
       x.doc_id IS NULL AND coalesce(trim(d.text, {_WS}) <> '', false) AS needs_call
FROM texts d CROSS JOIN models m LEFT JOIN macro x ON x.doc_id = d.doc_id AND x.model_key = m.model_key"""

# --- quality and agreement --------------------------------------------------------------

VALIDATE_ANNOTATIONS_SQL = "WITH " + FIELDS_CTE + """
SELECT doc_id, model_key, category, field, value, 'out_of_domain' AS rule FROM fields
WHERE value IS NOT NULL AND NOT (
     (field = 'Mention' AND value IN ('0', '1'))
  OR (field = 'Importance' AND value IN ('Major', 'Minor'))
  OR (field IN ('Current_Condition', 'Outlook', 'Hawkish_Dovish_Stance', 'Forward_Guidance')
      AND value IN ('-2', '-1', '0', '1', '2'))
  OR (field = 'Policy_Disagreement' AND value IN ('0', '1', '2')))
UNION ALL
SELECT doc_id, model_key, category, field, value, 'missing' FROM fields
WHERE value IS NULL AND field IN ('Mention', 'Policy_Disagreement')
UNION ALL
SELECT doc_id, model_key, category, field, value, 'scored_without_mention' FROM fields
WHERE mention = '0' AND value IS NOT NULL AND field IN ('Importance', 'Current_Condition', 'Outlook')
  AND category IN ('Inflation', 'Labor', 'Growth', 'Financial_Stability')"""

SCORE_DISTRIBUTION_SQL = "WITH " + FIELDS_CTE + """
SELECT model_key, category, field, value, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY model_key, category, field) AS share
FROM fields GROUP BY model_key, category, field, value"""

CALIBRATION_DRIFT_SQL = "WITH " + PARSED_REPLIES_CTE + f""",
topics(category) AS (VALUES {_TOPIC_ROWS}),
rubric(category, field) AS (VALUES {_RUBRIC_ROWS}),
runs AS (SELECT * FROM parsed WHERE doc_id = 1 AND status = 'ok'),
{split_cte("runs", "rsplit", ", c.received_at").strip()},
{fields_cte("rsplit", "rfields", ", s.received_at").strip()}
SELECT model_key, category, field, value, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY model_key, category, field) AS share,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM rfields GROUP BY model_key, category, field, value"""

MONTHLY_SIGNAL_SQL = "WITH " + FIELDS_CTE.strip() + ",\n" + ROUTED_DOCS_CTE.strip() + """
SELECT date_trunc('month', d.doc_date)::DATE AS month, f.category, f.field, count(*) AS n_docs,
       avg(f.value::INTEGER) AS mean_score
FROM fields f JOIN docs d ON d.doc_id = f.doc_id
WHERE f.model_key = 'alpha' AND d.doc_date IS NOT NULL
  AND f.field IN ('Current_Condition', 'Outlook', 'Hawkish_Dovish_Stance', 'Forward_Guidance')
  AND f.value IN ('-2', '-1', '0', '1', '2')
GROUP BY ALL"""

AGREEMENT_KAPPA_SQL = COMPARE_CTE + """,
both_ AS (SELECT * FROM cmp WHERE value_a IS NOT NULL AND value_b IS NOT NULL),
tot AS (SELECT category, field, count(*) AS n, count(*) FILTER (WHERE value_a = value_b) AS agree
        FROM both_ GROUP BY ALL),
ca AS (SELECT category, field, value_a AS v, count(*) AS c FROM both_ GROUP BY ALL),
cb AS (SELECT category, field, value_b AS v, count(*) AS c FROM both_ GROUP BY ALL),
pe AS (SELECT category, field, sum(ca.c * cb.c) AS s FROM ca JOIN cb USING (category, field, v) GROUP BY ALL)
SELECT t.category, t.field, t.n, t.agree / t.n AS p_observed, coalesce(pe.s, 0) / (t.n * t.n) AS p_expected,
       CASE WHEN coalesce(pe.s, 0) <> t.n * t.n THEN
         (t.agree / t.n - coalesce(pe.s, 0) / (t.n * t.n)) / (1 - coalesce(pe.s, 0) / (t.n * t.n)) END AS kappa
FROM tot t LEFT JOIN pe USING (category, field)"""

PAIRWISE_AGREEMENT_SQL = "WITH " + FIELDS_CTE.strip() + ",\n" + ROUTED_DOCS_CTE.strip() + """,
mk AS (SELECT DISTINCT model_key FROM model_responses WHERE model_key IS NOT NULL),
pairs AS (SELECT a.model_key AS model_a, b.model_key AS model_b FROM mk a JOIN mk b ON a.model_key < b.model_key),
vals AS (SELECT f.* FROM fields f WHERE f.value IS NOT NULL AND f.doc_id IN (SELECT doc_id FROM docs)),
paired AS (
  SELECT p.model_a, p.model_b, v.doc_id, v.category, v.field,
         max(v.value) FILTER (WHERE v.model_key = p.model_a) AS value_a,
         max(v.value) FILTER (WHERE v.model_key = p.model_b) AS value_b
  FROM vals v JOIN pairs p ON v.model_key IN (p.model_a, p.model_b)
  GROUP BY p.model_a, p.model_b, v.doc_id, v.category, v.field)
SELECT model_a, model_b, category, field,
       count(*) FILTER (WHERE NOT coalesce(value_a = value_b, false)) AS n_diverge, count(*) AS n_total,
       round_even(count(*) FILTER (WHERE NOT coalesce(value_a = value_b, false))::DOUBLE / count(*) * 100 * 10, 0)
         / 10 AS diverge_rate
FROM paired GROUP BY ALL"""

FIRST_ANNOTATED_SQL = "WITH " + FIELDS_CTE + """,
mine AS (SELECT s.* FROM split s WHERE s.model_key = 'alpha'
         AND s.doc_id IN (SELECT doc_id FROM annotation_input)),
wide AS (SELECT doc_id,
                max(payload) FILTER (WHERE category = 'Inflation') AS inflation,
                max(payload) FILTER (WHERE category = 'Labor') AS labor,
                max(payload) FILTER (WHERE category = 'Growth') AS growth,
                max(payload) FILTER (WHERE category = 'Financial_Stability') AS financial_stability,
                max(payload) FILTER (WHERE category = 'Policy_Layer') AS policy_layer,
                max(payload) FILTER (WHERE category = 'Policy_Disagreement') AS policy_disagreement
         FROM mine GROUP BY doc_id)
SELECT * FROM wide WHERE inflation IS NOT NULL ORDER BY doc_id LIMIT 1"""

ANNOTATION_COVERAGE_SQL = "WITH " + CURRENT_REPLIES_CTE.strip() + ",\n" + ROUTES_CTE + f""",
texts AS (SELECT doc_id, any_value(text) AS text FROM annotation_input GROUP BY doc_id),
req AS (
  SELECT r.routed_type, r.model_key, r.doc_id,
         CASE WHEN c.status = 'ok' THEN 'answered'
              WHEN c.status IS NOT NULL THEN 'failed'
              WHEN coalesce(trim(t.text, {_WS}) = '', true) THEN 'no_text'
              ELSE 'unsent' END AS state
  FROM routes r JOIN texts t ON t.doc_id = r.doc_id
  LEFT JOIN cur c ON c.doc_id = r.doc_id AND c.model_key = r.model_key AND c.prompt_key = r.prompt_key),
per_doc AS (
  SELECT routed_type, model_key, doc_id, count(*) AS n,
         count(*) FILTER (WHERE state = 'answered') AS answered
  FROM req GROUP BY routed_type, model_key, doc_id)
SELECT g.routed_type, g.model_key, d.n_docs, g.n_requests, g.n_answered, g.n_failed, g.n_no_text, g.n_unsent,
       d.n_complete_docs,
       round_even(d.n_complete_docs::DOUBLE / d.n_docs * 100 * 10, 0) / 10 AS complete_rate
FROM (SELECT routed_type, model_key, count(*) AS n_requests,
             count(*) FILTER (WHERE state = 'answered') AS n_answered,
             count(*) FILTER (WHERE state = 'failed') AS n_failed,
             count(*) FILTER (WHERE state = 'no_text') AS n_no_text,
             count(*) FILTER (WHERE state = 'unsent') AS n_unsent
      FROM req GROUP BY routed_type, model_key) g
JOIN (SELECT routed_type, model_key, count(*) AS n_docs, count(*) FILTER (WHERE answered = n) AS n_complete_docs
      FROM per_doc GROUP BY routed_type, model_key) d
  ON g.routed_type IS NOT DISTINCT FROM d.routed_type AND g.model_key = d.model_key
ORDER BY g.routed_type NULLS FIRST, g.model_key"""

_DIRECTIONAL = ", ".join(f"'{f}'" for f in DIRECTIONAL_FIELDS)

REGIME_SIGNAL_SQL = "WITH " + FIELDS_CTE.strip() + f""",
sdocs AS (SELECT doc_id, any_value(doc_date) AS doc_date FROM annotation_input GROUP BY doc_id),
sreg AS (
  SELECT d.doc_id,
         coalesce((SELECT arg_min(name, start_date) FROM chair_terms c
                   WHERE d.doc_date BETWEEN c.start_date AND c.end_date), 'Unknown') AS chair_regime
  FROM sdocs d)
SELECT r.chair_regime, f.model_key, f.category, f.field, count(*) AS n, avg(f.value::INTEGER) AS mean_score
FROM fields f JOIN sreg r ON r.doc_id = f.doc_id
WHERE f.field IN ({_DIRECTIONAL}) AND f.value IN ('-2', '-1', '0', '1', '2')
GROUP BY ALL
ORDER BY chair_regime, model_key, category, field"""

DIVERGENCE_BY_REGIME_SQL = (
    COMPARE_CTE
    + """,
rdocs AS (SELECT doc_id, any_value(doc_date) AS doc_date FROM annotation_input GROUP BY doc_id),
rreg AS (
  SELECT d.doc_id,
         coalesce((SELECT arg_min(name, start_date) FROM chair_terms c
                   WHERE d.doc_date BETWEEN c.start_date AND c.end_date), 'Unknown') AS chair_regime
  FROM rdocs d)
SELECT r.chair_regime, count(*) FILTER (WHERE c.diverge) AS n_diverge, count(*) AS n_total,
       round_even(count(*) FILTER (WHERE c.diverge)::DOUBLE / count(*) * 100 * 10, 0) / 10 AS diverge_rate
FROM cmp c JOIN rreg r ON r.doc_id = c.doc_id
GROUP BY r.chair_regime
ORDER BY diverge_rate DESC, chair_regime
"""
)
