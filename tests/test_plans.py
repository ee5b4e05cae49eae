"""Plan checks: every job stays in the JVM, pairs nothing blindly, and does not
depend on how its input is partitioned."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import DataFrameWriter

from docsignals.plans import annotation, catalogue, collection

JOBS = [
    collection.extract_calendar_dates, collection.merge_calendars, collection.new_calendar_dates,
    collection.calendar_summary, collection.plan_fetch_tasks, collection.expand_url_candidates,
    collection.resolve_first_available, collection.pending_downloads, collection.fetch_run_summary,
    collection.failed_downloads, collection.downloads_by_year, collection.recent_downloads,
    collection.document_keys, collection.download_retry_stats, collection.ledger_reconciliation,
    catalogue.extract_page_text, catalogue.assemble_pdf_pages, catalogue.pending_conversions,
    catalogue.conversion_run_summary, catalogue.current_conversion_ledger, catalogue.stage_counts,
    catalogue.latest_document_preview, catalogue.corpus_summary, catalogue.regime_breakdown,
    catalogue.recent_year_counts, catalogue.resolve_raw_file, catalogue.format_era, catalogue.attach_regime,
    catalogue.publication_lag, catalogue.ledger_catalogue_gaps,
    annotation.current_replies_job, annotation.split_categories_job, annotation.extract_score_fields_job,
    annotation.annotation_run_summary, annotation.route_prompts_job, annotation.render_requests_job,
    annotation.pending_annotations, annotation.backfill_justifications_job, annotation.doc_type_counts,
    annotation.lookup_annotations, annotation.first_annotated, annotation.validate_annotations,
    annotation.token_usage, annotation.token_cost, annotation.cost_by_doc_type,
    annotation.approx_token_percentiles, annotation.approx_distinct_documents, annotation.compare_annotators,
    annotation.divergence_by_field, annotation.divergence_by_doc_type, annotation.divergence_overall,
    annotation.divergent_cases, annotation.review_queue, annotation.pairwise_agreement,
    annotation.agreement_kappa, annotation.score_distribution, annotation.calibration_drift,
    annotation.monthly_signal, annotation.divergence_by_month, annotation.annotation_coverage,
    annotation.regime_signal, annotation.divergence_by_regime,
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "CartesianProduct")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_stays_native(spark, sf0001, job):
    plan = plan_text(job(spark, sf0001))
    assert not [node for node in FORBIDDEN if node in plan]
    if "Window" in plan and job is not annotation.review_queue:
        # Windows only run over aggregated groups, never over a single partition.
        assert "SinglePartition" not in plan


CATALOGUE_REPORTS = [
    catalogue.corpus_summary, catalogue.regime_breakdown, catalogue.recent_year_counts,
    catalogue.latest_document_preview, catalogue.ledger_catalogue_gaps,
]


@pytest.fixture
def executed(spark, monkeypatch) -> list[str]:
    """The plans of all that a job runs before it returns."""
    plans = []

    def note(owner: type, action: str, frame=lambda df: df) -> None:
        run = getattr(owner, action)

        def noted(self, *args, **kwargs):
            plans.append(plan_text(frame(self)))
            return run(self, *args, **kwargs)

        monkeypatch.setattr(owner, action, noted)

    for action in ("collect", "count", "isEmpty"):
        note(type(spark.range(1)), action)
    note(DataFrameWriter, "parquet", lambda writer: writer._df)
    return plans


@pytest.mark.parametrize("job", CATALOGUE_REPORTS, ids=[j.__name__ for j in CATALOGUE_REPORTS])
def test_raw_file_bodies_are_read_once(spark, sf0001, job, executed, tmp_path):
    # Converting is the costly step: only one scan may read the file bodies, in the result or before it.
    folder = tmp_path / "tables"  # a path of its own, for which no file statuses are kept yet
    folder.symlink_to(sf0001)
    result = plan_text(job(spark, str(folder)))
    assert sum(plan.count("content:binary") for plan in [*executed, result]) == 1


REPLY_REPORTS = [
    annotation.compare_annotators, annotation.divergence_by_field, annotation.divergence_by_regime,
    annotation.agreement_kappa, annotation.pairwise_agreement, annotation.regime_signal,
    annotation.annotation_coverage,
]


@pytest.mark.parametrize("job", REPLY_REPORTS, ids=[j.__name__ for j in REPLY_REPORTS])
def test_reply_texts_are_read_once(spark, sf0001, job):
    # Replies are parsed in one place; no job may scan the reply texts twice.
    assert plan_text(job(spark, sf0001)).count("raw:string") == 1


@pytest.mark.parametrize("job", [annotation.divergence_by_field, annotation.token_cost, collection.fetch_run_summary,
                                 catalogue.publication_lag, annotation.calibration_drift,
                                 annotation.annotation_coverage],
                         ids=lambda j: j.__name__)
def test_partitioning_does_not_change_results(spark, sf001, job):
    results = []
    for parts in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append(sorted(map(tuple, job(spark, sf001).collect()), key=str))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_run_counts_sum_to_tasks(spark, sf001):
    summary = collection.fetch_run_summary(spark, sf001).first()
    assert sum(summary) == collection.plan_fetch_tasks(spark, sf001).count()
