"""Stored model replies: parsing, the reply in force, and long annotations.

``parse_model_responses`` is the only place a reply is repaired and parsed; later
stages read its output. ``current_replies`` keeps one reply per request (the
latest successful one), using a max over a struct so that the reduction is a
partial aggregate: a document scored thousands of times, such as a calibration
document, is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsignals.config import (
    DISAGREEMENT_PROMPT,
    JUSTIFICATION_KEY,
    MACRO_PROMPT,
    POLICY_PROMPT,
    RUBRIC,
    TOPIC_CATEGORIES,
)
from docsignals.functions.replies import as_written, is_json_object, json_fields, repair_reply


def parse_model_responses(model_responses: DataFrame, keep: tuple[str, ...] = (), replays: bool = False) -> DataFrame:
    """One row per distinct stored reply with ``status`` (ok, json_error, api_error)
    and the repaired text ``clean`` (null for a failed call).

    With ``replays`` identical rows stay, which saves a shuffle of all reply texts where
    only the reply in force matters.
    """
    rows = model_responses if replays else model_responses.distinct()
    repaired = repair_reply(F.col("raw"))
    failed = F.col("error").isNotNull()
    parsed = rows.select(
        "doc_id",
        "model_key",
        "prompt_key",
        "received_at",
        F.when(~failed, repaired).alias("clean"),
        failed.alias("_failed"),
        *keep,
    )
    status = (
        F.when(F.col("_failed"), F.lit("api_error"))
        .when(is_json_object(F.col("clean")), F.lit("ok"))
        .otherwise(F.lit("json_error"))
    )
    return parsed.select(
        "doc_id", "model_key", "prompt_key", "received_at", status.alias("status"), "clean", *keep
    )


def call_outcomes(model_responses: DataFrame) -> DataFrame:
    """Status of each distinct stored reply; of its text only a digest is shuffled."""
    whole = F.xxhash64(*model_responses.columns).alias("_digest")
    parsed = parse_model_responses(model_responses.select("*", whole), keep=("_digest",), replays=True)
    return parsed.drop("clean").distinct().drop("_digest")


def current_replies(parsed: DataFrame) -> DataFrame:
    """The reply in force per (doc_id, model_key, prompt_key).

    status is ok when any attempt parsed; received_at and clean come from the latest
    ok attempt, else from the latest attempt; attempts counts the stored rows.
    """
    best = F.max(
        F.struct(
            (F.col("status") == "ok").alias("is_ok"),
            F.col("received_at"),
            F.col("status"),
            F.col("clean"),
        )
    )
    agg = parsed.groupBy("doc_id", "model_key", "prompt_key").agg(
        best.alias("_best"), F.count(F.lit(1)).alias("attempts")
    )
    return agg.select(
        "doc_id",
        "model_key",
        "prompt_key",
        F.col("_best.status").alias("status"),
        F.col("_best.received_at").alias("received_at"),
        "attempts",
        F.col("_best.clean").alias("clean"),
    )


def category_payloads(clean: F.Column, prompt_key: F.Column) -> F.Column:
    """Map from rubric category to JSON payload for one parsed reply object.

    A macro reply gives its topic keys; a policy-layer or disagreement reply gives its
    whole object under one category when it is not empty; other prompts give nothing.
    """
    fields = json_fields(clean)
    topics = F.array(*[F.lit(c) for c in TOPIC_CATEGORIES])
    whole = F.try_parse_json(clean)

    def as_json(topic: F.Column, text: F.Column) -> F.Column:
        """Values as written; strings and nulls, which lose their form in ``text``, as JSON again."""
        value = F.lit(None).cast("variant")
        for c in TOPIC_CATEGORIES:
            value = F.when(topic == c, F.try_variant_get(whole, f"$.{c}", "variant")).otherwise(value)
        return F.when(F.schema_of_variant(value).isin("STRING", "VOID"), F.to_json(value)).otherwise(as_written(text))

    macro = F.transform_values(F.map_filter(fields, lambda k, v: F.array_contains(topics, k)), as_json)
    nonempty = F.size(fields) > 0
    return (
        F.when(prompt_key == MACRO_PROMPT, macro)
        .when((prompt_key == POLICY_PROMPT) & nonempty, F.create_map(F.lit("Policy_Layer"), clean))
        .when((prompt_key == DISAGREEMENT_PROMPT) & nonempty, F.create_map(F.lit("Policy_Disagreement"), clean))
    )


def split_categories(replies: DataFrame) -> DataFrame:
    """Long annotations: one JSON payload per (doc_id, model_key, category).

    ``replies`` holds parsed replies (doc_id, model_key, prompt_key, status, clean, ...);
    only ok ones are used, in a single pass. Further columns of ``replies`` are carried.
    """
    ok = replies.where(F.col("status") == "ok")
    carry = [c for c in replies.columns if c not in ("status", "clean", "prompt_key", "attempts")]
    cells = category_payloads(F.col("clean"), F.col("prompt_key"))
    return ok.select(*carry, F.explode(cells).alias("category", "payload"))


def rubric_fields() -> F.Column:
    """Map from category to its rubric fields."""
    pairs = []
    for category, fields in RUBRIC:
        pairs += [F.lit(category), F.array(*[F.lit(f) for f in fields])]
    return F.create_map(*pairs)


def extract_score_fields(annotations: DataFrame, with_mention: bool = False) -> DataFrame:
    """One row per annotation and rubric field of its category, with the value as text.

    Strings lose their quotes, numbers keep their spelling ('1', '1.0'); a payload
    that is not an object, an absent key or a JSON null gives a null value. With
    ``with_mention``, the payload's own Mention value is added as ``mention``.
    """
    fields = F.try_element_at(rubric_fields(), F.col("category"))
    base = annotations.withColumn("_m", json_fields(F.col("payload")))
    carry = [c for c in annotations.columns if c != "payload"]
    extra = [as_written(F.try_element_at("_m", F.lit("Mention"))).alias("mention")] if with_mention else []
    return base.select(*carry, F.explode(fields).alias("field"), "_m", *extra).select(
        *carry, "field", as_written(F.try_element_at("_m", F.col("field"))).alias("value"), *(["mention"] if with_mention else [])
    )


def justification(clean: F.Column) -> F.Column:
    """Top-level Short_Justification of a reply object, as text."""
    return as_written(F.try_element_at(json_fields(clean), F.lit(JUSTIFICATION_KEY)))
