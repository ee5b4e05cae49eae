"""Where annotators disagree.

``compare_annotators`` pairs two models' field values per document with a
conditional aggregate, so a value present for one model only survives as a
one-sided null (an inner join of the models would lose it). Values compare as
text: '1' equals '1' whether the model wrote a number or a string, but not
'1.0', '+1' or 'major' against 'Major'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsignals.config import DIRECTIONAL_FIELDS, FIELD_DOMAINS, NUMERIC_FIELDS
from docsignals.functions.rates import percent_1dp
from docsignals.sources.tables import as_array

COMPARE_COLUMNS = ["doc_id", "doc_type", "doc_date", "category", "field", "value_a", "value_b", "diverge"]


def _diverge(a: F.Column, b: F.Column) -> F.Column:
    return ~(a.isNotNull() & b.isNotNull() & (a == b))


def compare_annotators(fields: DataFrame, routed_docs: DataFrame, model_a: str, model_b: str) -> DataFrame:
    """One row per (document, category, field) where either model has a value.

    ``fields``: doc_id, model_key, category, field, value. ``routed_docs``: doc_id,
    routed_type, doc_date, one row per document; replies for other documents are
    left out. ``diverge`` is false only when both values are present and equal.
    """
    docs = routed_docs.select("doc_id", F.col("routed_type").alias("doc_type"), "doc_date")
    both = fields.where(F.col("model_key").isin(model_a, model_b) & F.col("value").isNotNull())
    both = both.join(docs, "doc_id", "inner")
    pairs = both.groupBy("doc_id", "doc_type", "doc_date", "category", "field").agg(
        F.max(F.when(F.col("model_key") == model_a, F.col("value"))).alias("value_a"),
        F.max(F.when(F.col("model_key") == model_b, F.col("value"))).alias("value_b"),
    )
    return pairs.withColumn("diverge", _diverge(F.col("value_a"), F.col("value_b"))).select(*COMPARE_COLUMNS)


def _rates(df: DataFrame, keys: list[str]) -> DataFrame:
    agg = df.groupBy(*keys).agg(
        F.count_if(F.col("diverge")).alias("n_diverge"), F.count(F.lit(1)).alias("n_total")
    )
    return agg.withColumn("diverge_rate", percent_1dp(F.col("n_diverge"), F.col("n_total")))


def divergence_by_field(comparisons: DataFrame) -> DataFrame:
    """Divergent count, total and rate per (category, field), highest rate first."""
    return _rates(comparisons, ["category", "field"]).orderBy(
        F.desc("diverge_rate"), F.asc("category"), F.asc("field")
    )


def divergence_by_doc_type(comparisons: DataFrame) -> DataFrame:
    """Divergent count, total and rate per routed document type."""
    return _rates(comparisons, ["doc_type"]).orderBy(F.desc("diverge_rate"), F.asc_nulls_first("doc_type"))


def divergence_by_month(comparisons: DataFrame) -> DataFrame:
    """Divergent count, total and rate per calendar month of the document date, in time
    order; comparisons of undated documents form one null month, listed first."""
    month = F.trunc("doc_date", "month").alias("month")
    return _rates(comparisons.select(month, "diverge"), ["month"]).orderBy(F.asc_nulls_first("month"))


def divergence_by_regime(comparisons: DataFrame, regime_docs: DataFrame) -> DataFrame:
    """Divergent count, total and rate per chair term of the document date, highest
    rate first. ``regime_docs``: doc_id and chair_regime, one row per document."""
    labelled = comparisons.select("doc_id", "diverge").join(
        regime_docs.select("doc_id", "chair_regime"), "doc_id", "inner"
    )
    return _rates(labelled, ["chair_regime"]).orderBy(F.desc("diverge_rate"), F.asc("chair_regime"))


def divergence_overall(comparisons: DataFrame) -> DataFrame:
    """One row: comparisons, divergent ones, divergent ones on numeric fields, and the rate."""
    agg = comparisons.agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(F.col("diverge")).alias("n_diverge"),
        F.count_if(F.col("diverge") & (F.col("field") != "Importance")).alias("n_numeric_diverge"),
    )
    return agg.withColumn("diverge_rate", percent_1dp(F.col("n_diverge"), F.col("n_total")))


def divergent_cases(comparisons: DataFrame) -> DataFrame:
    """Every divergent comparison on a numeric field, ordered for inspection."""
    return (
        comparisons.where(F.col("diverge") & F.col("field").isin(*NUMERIC_FIELDS))
        .select("doc_id", "doc_type", "doc_date", "category", "field", "value_a", "value_b")
        .orderBy("category", "field", F.asc_nulls_last("doc_date"), "doc_id")
    )


INTEGER_TEXT = r"^-?[0-9]+$"
_MOST = (1 << 63) - 1


def integer(column: str) -> F.Column:
    """An integer text as a number; more than 36 digits count as the greatest such number."""
    number = F.col(column).try_cast("decimal(36,0)")
    return F.coalesce(number, F.when(F.col(column).startswith("-"), -F.lit(_MOST)).otherwise(F.lit(_MOST)))


def review_queue(comparisons: DataFrame, k: int = 20) -> DataFrame:
    """The k documents with the most divergent fields, then the largest summed score gap."""
    both_int = F.col("value_a").rlike(INTEGER_TEXT) & F.col("value_b").rlike(INTEGER_TEXT)
    gap = F.when(both_int, F.abs(integer("value_a") - integer("value_b")))
    per_doc = comparisons.groupBy("doc_id", "doc_type", "doc_date").agg(
        F.count_if(F.col("diverge")).alias("n_diverge"),
        F.least(F.coalesce(F.sum(gap), F.lit(0)), F.lit(_MOST)).cast("bigint").alias("score_gap"),
    )
    order = [F.desc("n_diverge"), F.desc("score_gap"), F.asc("doc_id")]
    top = per_doc.where(F.col("n_diverge") > 0).orderBy(*order).limit(k)
    # Only k rows remain, so the global ranking window is cheap.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "doc_id", "doc_type", "doc_date", "n_diverge", "score_gap").orderBy("rank")


def pairwise_agreement(fields: DataFrame, routed_docs: DataFrame, model_keys: DataFrame) -> DataFrame:
    """Divergence per rubric field for every pair of models (model_a < model_b).

    ``model_keys`` lists the models (one column ``model_key``). The models' values of one
    document and field are gathered first, one small entry for each model; pairs are
    formed from those, also where only one of the two has a value.
    """
    models = as_array(model_keys.select("model_key").where(F.col("model_key").isNotNull()).distinct())
    vals = fields.where(F.col("value").isNotNull()).join(routed_docs.select("doc_id"), "doc_id", "inner")
    entries = F.collect_set(F.struct("model_key", "value")).alias("_given")
    given = vals.groupBy("doc_id", "category", "field").agg(entries).withColumn("_models", models)

    def value_of(model: F.Column) -> F.Column:
        mine = F.filter("_given", lambda e: e["model_key"] == model)
        return F.struct(model.alias("model"), F.array_max(F.transform(mine, lambda e: e["value"])).alias("value"))

    given = given.select("category", "field", F.transform("_models", lambda m: value_of(m["model_key"])).alias("_all"))
    pairs = F.flatten(F.transform("_all", lambda a: F.transform(
        F.filter("_all", lambda b: (b["model"] > a["model"]) & (a["value"].isNotNull() | b["value"].isNotNull())),
        lambda b: F.struct(
            a["model"].alias("model_a"), b["model"].alias("model_b"), _diverge(a["value"], b["value"]).alias("diverge")
        ),
    )))
    keys = ["model_a", "model_b", "category", "field"]
    return _rates(given.select("category", "field", F.inline(pairs)), keys).orderBy(*keys)


def agreement_kappa(comparisons: DataFrame) -> DataFrame:
    """Cohen's kappa per (category, field) over comparisons where both values exist.

    p_expected sums, over every value text, the product of the two models' shares;
    kappa is null when p_expected is exactly 1 (checked in integers). Each comparison
    is read once: it counts toward its value on either side, those per-value counts
    are reduced map-side, and the second aggregation sees one row per value text.
    """
    both = comparisons.where(F.col("value_a").isNotNull() & F.col("value_b").isNotNull())
    keys = ["category", "field"]
    agree = (F.col("value_a") == F.col("value_b")).cast("bigint")
    sides = F.array(
        F.struct(F.col("value_a").alias("v"), F.lit(1).cast("bigint").alias("a"),
                 F.lit(0).cast("bigint").alias("b"), agree.alias("agree")),
        F.struct(F.col("value_b").alias("v"), F.lit(0).cast("bigint").alias("a"),
                 F.lit(1).cast("bigint").alias("b"), F.lit(0).cast("bigint").alias("agree")),
    )
    per_value = (
        both.select(*keys, F.explode(sides).alias("_s"))
        .groupBy(*keys, F.col("_s.v").alias("v"))
        .agg(F.sum("_s.a").alias("_ca"), F.sum("_s.b").alias("_cb"), F.sum("_s.agree").alias("_agree"))
    )
    out = per_value.groupBy(*keys).agg(
        F.sum("_ca").alias("n"), F.sum("_agree").alias("_agree"), F.sum(F.col("_ca").cast("decimal(19,0)") * F.col("_cb").cast("decimal(18,0)")).alias("_pe_num")
    )
    n = F.col("n").cast("double")
    squared = F.col("n").cast("decimal(19,0)") * F.col("n").cast("decimal(18,0)")
    p_obs = F.col("_agree") / n
    p_exp = F.col("_pe_num").cast("double") / (n * n)
    kappa = F.when(F.col("_pe_num") != squared, (p_obs - p_exp) / (1 - p_exp))
    return out.select(
        *keys,
        "n",
        p_obs.alias("p_observed"),
        p_exp.alias("p_expected"),
        kappa.alias("kappa"),
    ).orderBy(*keys)


def value_distribution(fields: DataFrame, keys: list[str]) -> DataFrame:
    """Count per value (null included) and its share within ``keys``."""
    counts = fields.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))
    # The window runs over the aggregated counts, a handful of rows per key.
    share = F.col("n") / F.sum("n").over(Window.partitionBy(*keys))
    return counts.withColumn("share", share)


def score_distribution(fields: DataFrame) -> DataFrame:
    """How often each model gives each value for each rubric field."""
    keys = ["model_key", "category", "field"]
    return value_distribution(fields, keys).select(*keys, "value", "n", "share").orderBy(
        *keys, F.asc_nulls_first("value")
    )


def calibration_drift(fields: DataFrame) -> DataFrame:
    """Value counts, shares and first/last sighting over every scoring run of a document.

    ``fields`` carries ``received_at`` per row (one row per run and field).
    """
    keys = ["model_key", "category", "field"]
    counts = fields.groupBy(*keys, "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy(*keys))
    return counts.select(*keys, "value", "n", share.alias("share"), "first_seen", "last_seen").orderBy(
        *keys, F.asc_nulls_first("value")
    )


def violations() -> F.Column:
    """Rules of the rubric that a row of ``field``, ``value`` and the topic's ``mention`` breaks."""
    checks = []
    for field, (allowed, nullable) in FIELD_DOMAINS.items():
        is_field = F.col("field") == field
        bad = F.col("value").isNotNull() & ~F.col("value").isin(*allowed)
        checks.append(F.when(is_field & bad, F.lit("out_of_domain")))
        if not nullable:
            checks.append(F.when(is_field & F.col("value").isNull(), F.lit("missing")))
    unmentioned = (
        (F.col("mention") == "0")
        & F.col("field").isin("Importance", "Current_Condition", "Outlook")
        & F.col("value").isNotNull()
        & F.col("category").isin("Inflation", "Labor", "Growth", "Financial_Stability")
    )
    checks.append(F.when(unmentioned, F.lit("scored_without_mention")))
    return F.filter(F.array(*checks), lambda r: r.isNotNull())


def validate_annotations(fields_with_mention: DataFrame) -> DataFrame:
    """Rubric violations: out-of-domain values, missing required values, and scores
    given for a topic whose Mention is '0'."""
    return fields_with_mention.select(
        "doc_id", "model_key", "category", "field", "value", F.explode(violations()).alias("rule")
    )


def monthly_signal(fields: DataFrame, routed_docs: DataFrame) -> DataFrame:
    """Monthly mean of one model's directional scores per (category, field)."""
    dated = _directional_scores(fields).join(
        routed_docs.select("doc_id", "doc_date").where(F.col("doc_date").isNotNull()), "doc_id", "inner"
    )
    return (
        dated.groupBy(F.trunc("doc_date", "month").alias("month"), "category", "field")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.avg(F.col("value").cast("int")).alias("mean_score"))
        .orderBy("month", "category", "field")
    )


def _directional_scores(fields: DataFrame) -> DataFrame:
    return fields.where(F.col("field").isin(*DIRECTIONAL_FIELDS) & F.col("value").isin("-2", "-1", "0", "1", "2"))


def regime_signal(fields: DataFrame, regime_docs: DataFrame) -> DataFrame:
    """Mean directional score per chair term, model, category and field.

    ``fields``: doc_id, model_key, category, field, value. ``regime_docs``: doc_id
    and chair_regime, one row per document. Only scores from -2 to 2 on the
    directional fields count; documents outside every term count under the label
    their regime lookup gave them ('Unknown').
    """
    terms = regime_docs.select("doc_id", "chair_regime")
    dated = _directional_scores(fields).join(terms, "doc_id", "inner")
    keys = ["chair_regime", "model_key", "category", "field"]
    return (
        dated.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("value").cast("int")).alias("mean_score"))
        .orderBy(*keys)
    )
