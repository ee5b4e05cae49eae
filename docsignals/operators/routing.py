"""Routing documents to models and rubric prompts, and rendering the requests.

Collection names a type ``statements`` or ``press_conf``; the annotation side says
``statement`` or ``press_conference``. A document's routed type is its stored type,
trimmed and lower-cased, mapped through ``doc_sources.annotation_type`` when it is a
collection name. A prompt applies when its ``doc_types`` is null (every type) or
contains the routed type; unknown and null types get only the universal prompts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsignals.config import (
    DEFAULT_MAX_TOKENS,
    DEFAULT_MODELS,
    LARGE_MAX_TOKENS,
    LARGE_OUTPUT_MARKER,
    TEMPERATURE,
)
from docsignals.functions.text import is_blank, ustrip
from docsignals.sources.tables import small


def distinct_documents(annotation_input: DataFrame, *extra: str) -> DataFrame:
    """One row per doc_id (rows sharing a doc_id are copies)."""
    cols = ["doc_id", "doc_type", "doc_date", *extra]
    return annotation_input.select(*cols).dropDuplicates(["doc_id"])


def with_routed_type(documents: DataFrame, doc_sources: DataFrame) -> DataFrame:
    """Add ``routed_type``: the annotation name of each document's type."""
    names = small(
        doc_sources.select(F.col("doc_type").alias("_src"), F.col("annotation_type").alias("_ann")).distinct()
    )
    norm = F.lower(ustrip(F.col("doc_type")))
    docs = documents.withColumn("_norm", norm)
    joined = docs.join(names, docs["_norm"] == names["_src"], "left")
    return joined.withColumn("routed_type", F.coalesce(F.col("_ann"), F.col("_norm"))).drop(
        "_norm", "_src", "_ann"
    )


def route_prompts(
    routed_docs: DataFrame, prompt_routes: DataFrame, models: Sequence[str] = DEFAULT_MODELS
) -> DataFrame:
    """Expand routed documents by models and applicable prompts.

    Returns the document columns plus ``model_key`` and ``prompt_key``. The prompt
    match is an equi-join on (is_universal, type): each document offers its routed
    type and the universal slot, each prompt its listed types or the universal slot.
    """
    prompt_keys = F.when(
        F.col("doc_types").isNull(), F.array(F.struct(F.lit(True).alias("_all"), F.lit("").alias("_t")))
    ).otherwise(F.transform("doc_types", lambda t: F.struct(F.lit(False).alias("_all"), t.alias("_t"))))
    prompts = small(
        prompt_routes.select("prompt_key", F.explode(prompt_keys).alias("_k"))
        .select("prompt_key", "_k._all", "_k._t")
        .where(F.col("_t").isNotNull())
        .distinct()
    )
    doc_keys = F.array(
        F.struct(F.lit(False).alias("_all"), F.col("routed_type").alias("_t")),
        F.struct(F.lit(True).alias("_all"), F.lit("").alias("_t")),
    )
    docs = routed_docs.withColumn("model_key", F.explode(F.array(*[F.lit(m) for m in models])))
    docs = docs.withColumn("_k", F.explode(doc_keys)).select("*", "_k._all", "_k._t").drop("_k")
    return docs.join(prompts, ["_all", "_t"], "inner").drop("_all", "_t")


def with_text_digest(docs: DataFrame) -> DataFrame:
    """Add ``text_sha``, the SHA-256 of the document text (null text hashes as null)."""
    return docs.withColumn("text_sha", F.sha2(F.col("text"), 256))


def max_tokens_for(model_key) -> F.Column:
    """Output cap: larger for the model family that writes long replies."""
    return F.when(F.col(model_key).contains(LARGE_OUTPUT_MARKER), F.lit(LARGE_MAX_TOKENS)).otherwise(
        F.lit(DEFAULT_MAX_TOKENS)
    )


def render_requests(routes: DataFrame, prompt_routes: DataFrame, annotator_models: DataFrame) -> DataFrame:
    """One request per routed prompt: the prompt text followed by the whole document text.

    ``routes`` carries doc_id, model_key, prompt_key and text, and may carry
    ``text_sha`` (see ``with_text_digest``) so that each document's text is hashed once
    rather than once per request. A document whose text is null, empty or blank gets
    status ``error: no text`` and no message. ``request_hash`` is the SHA-256 of model,
    prompt, text and settings; it tells what a reply answered, but pending work ignores it.
    """
    if "text_sha" not in routes.columns:
        routes = with_text_digest(routes)
    prompts = small(prompt_routes.select("prompt_key", "prompt_text"))
    models = small(annotator_models.select("model_key", "model_id"))
    req = routes.join(prompts, "prompt_key", "left").join(models, "model_key", "left")
    blank = is_blank(F.col("text"))
    req = req.withColumn("max_tokens", max_tokens_for("model_key")).withColumn(
        "temperature", F.lit(TEMPERATURE).cast("double")
    )
    identity = F.to_json(
        F.struct("model_key", "model_id", "prompt_key", "prompt_text", "text_sha", "max_tokens", "temperature")
    )
    return req.select(
        "doc_id",
        "model_key",
        "prompt_key",
        "model_id",
        "max_tokens",
        "temperature",
        F.when(~blank, F.concat(F.col("prompt_text"), F.col("text"))).alias("message"),
        F.when(blank, F.lit("error: no text")).otherwise(F.lit("ok")).alias("status"),
        F.sha2(identity, 256).alias("request_hash"),
        *[c for c in routes.columns if c not in ("doc_id", "model_key", "prompt_key", "text", "text_sha")],
    )
