"""Annotation and comparison jobs over a folder of tables.

Each function reads ``annotation_input``, ``model_responses`` and the configuration
tables from ``folder`` and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsignals.config import DEFAULT_MODELS, MACRO_PROMPT
from docsignals.functions.text import is_blank
from docsignals.operators import catalog as ca
from docsignals.operators import decisions as de
from docsignals.operators import divergence as dv
from docsignals.operators import exports as ex
from docsignals.operators import sentiment as se
from docsignals.operators import usage as us
from docsignals.operators.annotate import RESPONSE_SCHEMA, ScoreFn, annotate_documents, backfill_justifications
from docsignals.operators.replies import (
    call_outcomes,
    current_replies,
    extract_score_fields,
    parse_model_responses,
    split_categories,
)
from docsignals.operators.routing import (
    distinct_documents,
    render_requests,
    route_prompts,
    with_routed_type,
    with_text_digest,
)
from docsignals.sources.files import read_csv_dataset, write_csv_dataset
from docsignals.sources.storage import child_names, new_work_dir
from docsignals.sources.tables import Tables


def routed_documents(t: Tables) -> DataFrame:
    """One row per input document with its routed type."""
    return with_routed_type(distinct_documents(t.annotation_input), t.doc_sources)


def current_annotations(t: Tables) -> DataFrame:
    """Long annotations from the replies in force."""
    return split_categories(current_replies(parse_model_responses(t.model_responses, replays=True)))


def score_fields(t: Tables) -> DataFrame:
    """Every rubric field value of the replies in force."""
    return extract_score_fields(current_annotations(t))


def comparisons(
    spark: SparkSession, folder: str, model_a: str = DEFAULT_MODELS[0], model_b: str = DEFAULT_MODELS[1]
) -> DataFrame:
    """Two annotators' values per document, category and field, with ``diverge``."""
    t = Tables(spark, folder)
    return dv.compare_annotators(score_fields(t), routed_documents(t), model_a, model_b)


def compare_annotators(spark: SparkSession, folder: str) -> DataFrame:
    """Pair the two default annotators per document and rubric field and mark differences."""
    return comparisons(spark, folder)


def divergence_by_field(spark: SparkSession, folder: str) -> DataFrame:
    """How often the two default annotators disagree on each rubric field, highest first."""
    return dv.divergence_by_field(comparisons(spark, folder))


def divergence_by_doc_type(spark: SparkSession, folder: str) -> DataFrame:
    """How often the two default annotators disagree per routed document type."""
    return dv.divergence_by_doc_type(comparisons(spark, folder))


def divergence_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """How often the two default annotators disagree per month of the document date."""
    return dv.divergence_by_month(comparisons(spark, folder))


def divergence_by_regime(spark: SparkSession, folder: str) -> DataFrame:
    """How often the two default annotators disagree per chair term."""
    t = Tables(spark, folder)
    docs = distinct_documents(t.annotation_input).select("doc_id", "doc_date")
    return dv.divergence_by_regime(comparisons(spark, folder), ca.attach_regime(docs, t.chair_terms))


def divergence_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Overall comparison count, divergent counts and rate."""
    return dv.divergence_overall(comparisons(spark, folder))


def divergent_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Every divergent comparison on the numeric rubric fields."""
    return dv.divergent_cases(comparisons(spark, folder))


def review_queue(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most contested documents for human review."""
    return dv.review_queue(comparisons(spark, folder), k)


# --- replies --------------------------------------------------------------------------

PARSED_SCHEMA = (
    "doc_id bigint, model_key string, prompt_key string, received_at timestamp, status string, clean string"
)


def write_parsed_replies(spark: SparkSession, folder: str, target: str) -> str:
    """Parse every stored reply once and write the result to ``target``."""
    t = Tables(spark, folder)
    parse_model_responses(t.model_responses).write.mode("errorifexists").parquet(target)
    return target


def parse_model_responses_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repair and strictly parse every stored reply, written once for later stages."""
    target = new_work_dir(spark, "parsed-replies")
    write_parsed_replies(spark, folder, target)
    return spark.read.schema(PARSED_SCHEMA).parquet(target)


def current_replies_job(spark: SparkSession, folder: str) -> DataFrame:
    """The reply in force per request, with attempt counts."""
    t = Tables(spark, folder)
    return current_replies(parse_model_responses(t.model_responses))


def split_categories_job(spark: SparkSession, folder: str) -> DataFrame:
    """Long annotations: one payload per document, model and rubric category."""
    return current_annotations(Tables(spark, folder)).select("doc_id", "model_key", "category", "payload")


def extract_score_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every rubric field's value, as text, from every annotation payload."""
    return score_fields(Tables(spark, folder)).select("doc_id", "model_key", "category", "field", "value")


def annotation_coverage(spark: SparkSession, folder: str, models=DEFAULT_MODELS) -> DataFrame:
    """Requests answered, failed, unsendable and unsent, and complete documents, per routed type and model."""
    t = Tables(spark, folder)
    routes = route_prompts(with_routed_type(documents_without_texts(t), t.doc_sources), t.prompt_routes, models)
    replies = current_replies(parse_model_responses(t.model_responses, replays=True))
    return us.annotation_coverage(routes, replies)


def annotation_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Call outcomes per model and prompt."""
    return us.annotation_run_summary(call_outcomes(Tables(spark, folder).model_responses))


# --- routing and requests ---------------------------------------------------------------


def _routes(t: Tables, models=DEFAULT_MODELS, with_text: bool = False) -> DataFrame:
    docs = distinct_documents(t.annotation_input, *(("text",) if with_text else ()))
    if with_text:
        docs = with_text_digest(docs)
    return route_prompts(with_routed_type(docs, t.doc_sources), t.prompt_routes, models)


def route_prompts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents expanded by the default models and the prompts their type calls for."""
    return _routes(Tables(spark, folder)).select("doc_id", "model_key", "prompt_key", "routed_type")


def requests(t: Tables, models=DEFAULT_MODELS) -> DataFrame:
    routes = _routes(t, models, with_text=True).select(
        "doc_id", "model_key", "prompt_key", "routed_type", "text", "text_sha"
    )
    return render_requests(routes, t.prompt_routes, t.annotator_models)


def render_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    """The model request of every routed prompt; documents without text are flagged."""
    return requests(Tables(spark, folder)).select(
        "doc_id", "model_key", "prompt_key", "model_id", "max_tokens", "temperature", "message", "status",
        "request_hash",
    )


def all_replies(t: Tables, responses_path: str | None = None) -> DataFrame:
    """Stored replies, with those that earlier runs saved under ``responses_path``."""
    if responses_path is None or not child_names(t.spark, responses_path):
        return t.model_responses
    saved = t.spark.read.schema(RESPONSE_SCHEMA).parquet(responses_path)
    return t.model_responses.unionByName(saved)


REQUEST = ["doc_id", "model_key", "prompt_key"]
REQUESTS_PER_SLICE = 10_000


def documents_without_texts(t: Tables) -> DataFrame:
    """One row per input document that tells whether its text is blank; texts are not shuffled."""
    return distinct_documents(t.annotation_input.withColumn("no_text", is_blank(F.col("text"))), "no_text")


def sendable_keys(t: Tables, models=DEFAULT_MODELS) -> DataFrame:
    """Routed prompts of all documents with text."""
    docs = with_routed_type(documents_without_texts(t).where(~F.col("no_text")), t.doc_sources)
    return route_prompts(docs, t.prompt_routes, models)


def pending_keys(t: Tables, models=DEFAULT_MODELS, replies: DataFrame | None = None) -> DataFrame:
    """Routed prompts of documents with text that have no successful reply, with their attempt counts."""
    outcomes = call_outcomes(t.model_responses if replies is None else replies)
    tried = outcomes.groupBy(*REQUEST).agg(
        F.count(F.lit(1)).alias("attempts"), F.bool_or(F.col("status") == "ok").alias("_answered")
    )
    todo = sendable_keys(t, models).join(tried, REQUEST, "left")
    todo = todo.where(~F.coalesce("_answered", F.lit(False)))
    return todo.select(*REQUEST, "routed_type", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"))


def pending_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Requests still to send: routed prompts with no successfully parsed reply yet."""
    return pending_keys(Tables(spark, folder))


def score_requests(
    t: Tables, keys: DataFrame, score: ScoreFn, responses_path: str, requests_per_slice: int = REQUESTS_PER_SLICE, **options
) -> DataFrame:
    """Call the models for the requests in ``keys`` and return all replies under ``responses_path``.

    The documents' texts are read once and laid out in slices of about
    ``requests_per_slice`` requests. Each slice's replies are saved before the next one
    starts, so a stopped run loses the calls of one slice at most.
    """
    spark, work = t.spark, new_work_dir(t.spark, "requests")
    wanted = F.collect_set(F.struct("model_key", "prompt_key")).alias("wanted")
    keys.groupBy("doc_id").agg(wanted).write.parquet(f"{work}/keys")
    schema = "doc_id bigint, wanted array<struct<model_key: string, prompt_key: string>>"
    asked = spark.read.schema(schema).parquet(f"{work}/keys")
    count = asked.agg(F.sum(F.size("wanted"))).first()[0] or 0
    slices = -(-count // requests_per_slice)
    texts = t.annotation_input.select("doc_id", "text").join(asked, "doc_id").dropDuplicates(["doc_id"])
    texts = texts.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(max(1, slices))).cast("int"))
    texts.repartition("slice").write.partitionBy("slice").parquet(f"{work}/texts")
    texts = spark.read.schema(f"{schema}, text string, slice int").parquet(f"{work}/texts")
    for number in range(max(1, slices)):
        part = with_text_digest(texts.where(F.col("slice") == number)).select("doc_id", "text", "text_sha", F.inline("wanted"))
        annotate_documents(render_requests(part, t.prompt_routes, t.annotator_models), score, responses_path, **options)
    return spark.read.schema(RESPONSE_SCHEMA).parquet(responses_path)


def annotate_pending(
    spark: SparkSession, folder: str, score: ScoreFn, responses_path: str, models=DEFAULT_MODELS, **options
) -> DataFrame:
    """Score every pending request with ``score`` and return all replies under ``responses_path``.

    Replies saved there by earlier runs count, so a run that stopped goes on where it was.
    """
    t = Tables(spark, folder)
    return score_requests(t, pending_keys(t, models, all_replies(t, responses_path)), score, responses_path, **options)


def backfill_justifications_job(
    spark: SparkSession, folder: str, models=DEFAULT_MODELS, responses_path: str | None = None
) -> DataFrame:
    """Each model's macro justification per document, and where a call is still needed."""
    t = Tables(spark, folder)
    current = current_replies(parse_model_responses(all_replies(t, responses_path), replays=True))
    return backfill_justifications(documents_without_texts(t), current, list(models))


def request_missing_justifications(
    spark: SparkSession, folder: str, score: ScoreFn, responses_path: str, models=DEFAULT_MODELS, **options
) -> DataFrame:
    """Call the macro prompt for documents that still lack a justification.

    Replies are appended to the response table, so token usage counts these calls.
    """
    t = Tables(spark, folder)
    pending = pending_keys(t, models, all_replies(t, responses_path))
    return score_requests(t, pending.where(F.col("prompt_key") == MACRO_PROMPT), score, responses_path, **options)


# --- usage and cost ---------------------------------------------------------------------


def token_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Calls and tokens per model, counting unparseable replies but not failed calls."""
    t = Tables(spark, folder)
    return us.token_usage(t.model_responses, t.annotator_models)


def token_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Total tokens and money spent per model."""
    t = Tables(spark, folder)
    return us.token_cost(us.token_usage(t.model_responses, t.annotator_models), t.annotator_models)


def cost_by_doc_type(spark: SparkSession, folder: str) -> DataFrame:
    """Calls, tokens and cost per routed document type and model."""
    t = Tables(spark, folder)
    return us.cost_by_doc_type(t.model_responses, routed_documents(t), t.annotator_models)


def approx_token_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of request size per model."""
    return us.approx_token_percentiles(Tables(spark, folder).model_responses)


def approx_distinct_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct documents each model replied to per month."""
    return us.approx_distinct_documents(Tables(spark, folder).model_responses)


# --- exports and lookups ----------------------------------------------------------------


def doc_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each stored document type, as stored, most frequent first."""
    rows = Tables(spark, folder).annotation_input.select("doc_id", "doc_type").distinct()
    return (
        rows.where(F.col("doc_type").isNotNull())
        .groupBy("doc_type")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("doc_type"))
    )


def lookup_annotations(spark: SparkSession, folder: str, ids=(1,)) -> DataFrame:
    """All models' replies and justifications for the chosen documents."""
    t = Tables(spark, folder)
    return ex.lookup_annotations(current_replies(parse_model_responses(t.model_responses, replays=True)), ids)


def first_annotated(spark: SparkSession, folder: str, model: str = DEFAULT_MODELS[0]) -> DataFrame:
    """The first document with a parsed Inflation payload from the model, with its six payloads."""
    t = Tables(spark, folder)
    return ex.first_annotated(current_annotations(t), t.annotation_input, model)


WIDE_SCHEMA_HEAD = "doc_id bigint, doc_type string, doc_date date, text string"


def wide_schema(models=DEFAULT_MODELS) -> str:
    return ", ".join([WIDE_SCHEMA_HEAD] + [f"{c} string" for c in ex.wide_columns(models)])


def wide_annotations(t: Tables, models=DEFAULT_MODELS) -> DataFrame:
    docs = distinct_documents(t.annotation_input, "text")
    current = current_replies(parse_model_responses(t.model_responses, replays=True))
    return ex.widen_annotations(docs, current, list(models))


def widen_annotations(spark: SparkSession, folder: str, models=DEFAULT_MODELS) -> DataFrame:
    """Wide export written as headed CSV and read back with its declared schema."""
    target = new_work_dir(spark, "wide-annotations")
    write_csv_dataset(wide_annotations(Tables(spark, folder), models), target)
    return read_csv_dataset(spark, target, wide_schema(models))


def unwiden_annotations(spark: SparkSession, folder: str, models=DEFAULT_MODELS) -> DataFrame:
    """Long annotations read back from the wide CSV export."""
    wide = widen_annotations(spark, folder, models)
    return ex.unwiden_annotations(wide, list(models))


# --- quality and agreement --------------------------------------------------------------


def validate_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Rubric violations in parsed scores."""
    fields = extract_score_fields(current_annotations(Tables(spark, folder)), with_mention=True)
    return dv.validate_annotations(fields)


def meeting_factors(spark: SparkSession, folder: str) -> DataFrame:
    """The annotators' joint score on each factor per meeting date, to set against market data."""
    t = Tables(spark, folder)
    fields = extract_score_fields(current_annotations(t), with_mention=True)
    return de.meeting_factors(fields, distinct_documents(t.annotation_input))


def factor_return_regression(spark: SparkSession, folder: str, returns: DataFrame) -> DataFrame:
    """Which kind of communication moves prices: market returns explained by all meeting factors.

    ``returns`` has one ``return`` per ``doc_date``.
    """
    return de.regress_returns(meeting_factors(spark, folder), returns)


def dictionary_baseline(spark: SparkSession, folder: str, hawkish=se.HAWKISH, dovish=se.DOVISH) -> DataFrame:
    """Which scores a plain word list captures, and where it points the other way."""
    t = Tables(spark, folder)
    return se.dictionary_baseline(t.annotation_input, score_fields(t), hawkish, dovish)


def justification_agreement(
    spark: SparkSession, folder: str, model_a: str = DEFAULT_MODELS[0], model_b: str = DEFAULT_MODELS[1]
) -> DataFrame:
    """Whether two annotators' justifications name the topic on which their scores differ most."""
    justified = backfill_justifications_job(spark, folder, [model_a, model_b])
    return de.justification_agreement(comparisons(spark, folder, model_a, model_b), justified, model_a, model_b)


def score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How often each model gives each value for each rubric field."""
    return dv.score_distribution(score_fields(Tables(spark, folder)))


def calibration_drift(spark: SparkSession, folder: str, doc_id: int = 1) -> DataFrame:
    """Value counts over every successful scoring run of one calibration document."""
    parsed = parse_model_responses(Tables(spark, folder).model_responses)
    runs = parsed.where((F.col("doc_id") == doc_id) & (F.col("status") == "ok"))
    return dv.calibration_drift(extract_score_fields(split_categories(runs)))


def pairwise_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence per rubric field for every pair of models that replied."""
    t = Tables(spark, folder)
    return dv.pairwise_agreement(score_fields(t), routed_documents(t), t.model_responses.select("model_key"))


def agreement_kappa(spark: SparkSession, folder: str) -> DataFrame:
    """Cohen's kappa between the two default annotators per rubric field."""
    return dv.agreement_kappa(comparisons(spark, folder))


def regime_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's mean directional score per chair term, topic and field."""
    t = Tables(spark, folder)
    docs = distinct_documents(t.annotation_input).select("doc_id", "doc_date")
    return dv.regime_signal(score_fields(t), ca.attach_regime(docs, t.chair_terms))


def monthly_signal(spark: SparkSession, folder: str, model: str = DEFAULT_MODELS[0]) -> DataFrame:
    """Monthly average of one annotator's directional scores per topic."""
    t = Tables(spark, folder)
    fields = score_fields(t).where(F.col("model_key") == model)
    return dv.monthly_signal(fields, routed_documents(t))
