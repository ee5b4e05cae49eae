"""The annotation, usage and agreement jobs agree with their DuckDB restatements."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duckdb_rows, rows_of_spark

from docsignals.plans import annotation as plans
from docsignals.plans import annotation_sql as sql

CASES = [
    (plans.compare_annotators, sql.COMPARE_ANNOTATORS_SQL, False),
    (plans.divergence_by_field, sql.DIVERGENCE_BY_FIELD_SQL, True),
    (plans.divergence_by_doc_type, sql.DIVERGENCE_BY_DOC_TYPE_SQL, True),
    (plans.divergence_by_month, sql.DIVERGENCE_BY_MONTH_SQL, True),
    (plans.divergence_by_regime, sql.DIVERGENCE_BY_REGIME_SQL, True),
    (plans.divergence_overall, sql.DIVERGENCE_OVERALL_SQL, False),
    (plans.divergent_cases, sql.DIVERGENT_CASES_SQL, True),
    (plans.review_queue, sql.REVIEW_QUEUE_SQL, True),
    (plans.parse_model_responses_job, sql.PARSE_MODEL_RESPONSES_SQL, False),
    (plans.current_replies_job, sql.CURRENT_REPLIES_SQL, False),
    (plans.split_categories_job, sql.SPLIT_CATEGORIES_SQL, False),
    (plans.extract_score_fields_job, sql.EXTRACT_SCORE_FIELDS_SQL, False),
    (plans.annotation_run_summary, sql.ANNOTATION_RUN_SUMMARY_SQL, False),
    (plans.annotation_coverage, sql.ANNOTATION_COVERAGE_SQL, True),
    (plans.lookup_annotations, sql.LOOKUP_ANNOTATIONS_SQL, False),
    (plans.doc_type_counts, sql.DOC_TYPE_COUNTS_SQL, True),
    (plans.token_usage, sql.TOKEN_USAGE_SQL, True),
    (plans.token_cost, sql.TOKEN_COST_SQL, True),
    (plans.cost_by_doc_type, sql.COST_BY_DOC_TYPE_SQL, False),
    (plans.approx_distinct_documents, sql.APPROX_DISTINCT_DOCUMENTS_EXACT_SQL, False),
    (plans.route_prompts_job, sql.ROUTE_PROMPTS_SQL, False),
    (plans.pending_annotations, sql.PENDING_ANNOTATIONS_SQL, False),
    (plans.backfill_justifications_job, sql.BACKFILL_JUSTIFICATIONS_SQL, False),
    (plans.validate_annotations, sql.VALIDATE_ANNOTATIONS_SQL, False),
    (plans.score_distribution, sql.SCORE_DISTRIBUTION_SQL, False),
    (plans.calibration_drift, sql.CALIBRATION_DRIFT_SQL, False),
    (plans.monthly_signal, sql.MONTHLY_SIGNAL_SQL, False),
    (plans.regime_signal, sql.REGIME_SIGNAL_SQL, True),
    (plans.agreement_kappa, sql.AGREEMENT_KAPPA_SQL, False),
    (plans.pairwise_agreement, sql.PAIRWISE_AGREEMENT_SQL, False),
    (plans.first_annotated, sql.FIRST_ANNOTATED_SQL, False),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder_name, job, query, ordered):
    folder = f"{data_root}/{folder_name}"
    assert_same_rows(rows_of_spark(job(spark, folder)), duckdb_rows(folder, query), ordered)
