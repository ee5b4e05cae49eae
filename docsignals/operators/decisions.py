"""From compared annotations to data that can be used: final values, annotator quality, factors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsignals.operators.divergence import INTEGER_TEXT, integer, violations

CELL = ["doc_id", "category", "field"]
# Factors of a meeting and the rubric field that each one averages.
FACTORS = {
    "inflation_condition": ("Inflation", "Current_Condition"),
    "inflation_outlook": ("Inflation", "Outlook"),
    "labor_condition": ("Labor", "Current_Condition"),
    "labor_outlook": ("Labor", "Outlook"),
    "growth_condition": ("Growth", "Current_Condition"),
    "growth_outlook": ("Growth", "Outlook"),
    "stability_condition": ("Financial_Stability", "Current_Condition"),
    "stability_outlook": ("Financial_Stability", "Outlook"),
    "stance": ("Policy_Layer", "Hawkish_Dovish_Stance"),
    "guidance": ("Policy_Layer", "Forward_Guidance"),
    "disagreement": ("Policy_Disagreement", "Policy_Disagreement"),
}
# Words by which a justification cites a topic.
TOPIC_WORDS = {
    "Inflation": ("inflation", "prices"),
    "Labor": ("labor", "employment", "hiring"),
    "Growth": ("growth",),
    "Financial_Stability": ("financial",),
}


def _one_value(values: DataFrame) -> DataFrame:
    """Human values by document, category and field; of several the greatest text counts."""
    given = values.where(F.col("value").isNotNull())
    return given.groupBy(*CELL).agg(F.max("value").alias("_human"))


def adjudicate_scores(comparisons: DataFrame, decisions: DataFrame) -> DataFrame:
    """The final value of each compared field: a human decision, else what both annotators say.

    ``decisions`` holds doc_id, category, field and value; those on fields that were not
    compared are ignored. ``source`` is 'human', 'agreed' or 'open' (null value).
    """
    rows = comparisons.join(_one_value(decisions), CELL, "left")
    human, agreed = F.col("_human").isNotNull(), ~F.col("diverge")
    return rows.select(
        "doc_id", "doc_type", "doc_date", "category", "field",
        F.when(human, F.col("_human")).when(agreed, F.col("value_a")).alias("value"),
        F.when(human, "human").when(agreed, "agreed").otherwise("open").alias("source"),
    )


def adjudication_summary(final: DataFrame) -> DataFrame:
    """How many values are human, agreed and still open."""
    return final.groupBy("source").agg(F.count(F.lit(1)).alias("n")).orderBy("source")


def evaluate_annotators(fields: DataFrame, truth: DataFrame) -> DataFrame:
    """Accuracy and error of each model against human values, per rubric field.

    Values compare as text, and a missing one is wrong. Errors are model minus human over
    the pairs in which both are integers.
    """
    pairs = fields.join(_one_value(truth), CELL)
    scored = F.col("value").rlike(INTEGER_TEXT) & F.col("_human").rlike(INTEGER_TEXT)
    error = F.when(scored, (integer("value") - integer("_human")).cast("double"))
    right = F.coalesce(F.col("value") == F.col("_human"), F.lit(False))
    keys = ["model_key", "category", "field"]
    return pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(right.cast("int")).alias("accuracy"),
        F.count(error).alias("n_scored"),
        F.avg(error).alias("mean_error"),
        F.avg(F.abs(error)).alias("mean_abs_error"),
    ).orderBy(*keys)


def meeting_factors(fields: DataFrame, documents: DataFrame) -> DataFrame:
    """One row per meeting date: the mean over its documents of their models' mean scores.

    ``fields`` has the topics' ``mention``; scores that break the rubric do not count.
    ``documents`` has one row per doc_id with its doc_date; undated ones are left out.
    """
    valid = fields.where(F.col("value").isNotNull() & (F.size(violations()) == 0))
    is_factor = {n: (F.col("category") == c) & (F.col("field") == f) for n, (c, f) in FACTORS.items()}
    means = [F.avg(F.when(hit, F.col("value").cast("int"))).alias(n) for n, hit in is_factor.items()]
    wanted = F.struct("category", "field").isin(*(F.struct(F.lit(c), F.lit(f)) for c, f in FACTORS.values()))
    per_doc = valid.where(wanted).groupBy("doc_id").agg(*means)
    dated = per_doc.join(documents.where(F.col("doc_date").isNotNull()).select("doc_id", "doc_date"), "doc_id")
    return dated.groupBy("doc_date").agg(F.count(F.lit(1)).alias("n_docs"), *(F.avg(n).alias(n) for n in FACTORS)).orderBy("doc_date")


def regress_returns(factors: DataFrame, returns: DataFrame) -> DataFrame:
    """Ordinary least squares of market returns on an intercept and all factors of a meeting.

    ``factors`` has one row per doc_date, ``returns`` one ``return`` per doc_date; dates without
    a return are left out, and a missing factor counts as 0, no signal. Spark adds up the
    products of all pairs of terms, and only these sums are solved here. Too few dates or
    linearly dependent terms give null estimates; a fit exact up to rounding has no t-value.
    """
    terms = ["intercept", *FACTORS]
    values = [F.lit(1.0), *(F.coalesce(F.col(name), F.lit(0.0)) for name in FACTORS), F.col("return").cast("double")]
    size = len(values)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    rows = factors.join(returns.where("return is not null").select("doc_date", "return"), "doc_date")
    sums = rows.agg(*(F.coalesce(F.sum(values[i] * values[j]), F.lit(0.0)) for i, j in pairs)).first()
    products = np.zeros((size, size))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value
    gram, n = products[:-1, :-1], int(products[0, 0])
    scale = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1.0))
    spread = gram / np.outer(scale, scale)
    estimates = [(None, None, None)] * len(terms)
    if n > len(terms) and np.linalg.eigvalsh(spread)[0] > 1e-10:
        inverse = np.linalg.inv(spread) / np.outer(scale, scale)
        slopes = inverse @ products[:-1, -1]
        weights = np.r_[-slopes, 1.0]
        left = float(weights @ products @ weights)
        left = left if left > 1e-13 * products[-1, -1] else 0.0
        errors = np.sqrt(left / (n - len(terms)) * inverse.diagonal())
        estimates = [(float(b), float(e), float(b / e) if e > 0 else None) for b, e in zip(slopes, errors)]
    schema = "term string, n bigint, coefficient double, std_error double, t_value double"
    return factors.sparkSession.createDataFrame([(t, n, *e) for t, e in zip(terms, estimates)], schema)


def _cites(text: str, words: tuple[str, ...]) -> F.Column:
    return F.col(text).rlike(rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{'|'.join(words)})(?![\p{{L}}\p{{N}}])")


def justification_agreement(
    comparisons: DataFrame, justifications: DataFrame, model_a: str, model_b: str, words: dict[str, tuple[str, ...]] = TOPIC_WORDS
) -> DataFrame:
    """How often two annotators' justifications cite the topic on which their scores differ most.

    Topics with equal gaps all count. Only documents with a gap and with both
    justifications are counted.
    """
    both = F.col("value_a").rlike(INTEGER_TEXT) & F.col("value_b").rlike(INTEGER_TEXT)
    gap = F.when(both, F.abs(integer("value_a") - integer("value_b")))
    scores = comparisons.where(F.col("field").isin("Current_Condition", "Outlook"))
    gaps = [F.coalesce(F.sum(F.when(F.col("category") == t, gap)), F.lit(0)).alias(t) for t in words]
    per_doc = scores.groupBy("doc_id").agg(*gaps).withColumn("_most", F.greatest(*words)).where("_most > 0")
    texts = justifications.groupBy("doc_id").agg(
        F.max(F.when(F.col("model_key") == model_a, F.col("justification"))).alias("_a"),
        F.max(F.when(F.col("model_key") == model_b, F.col("justification"))).alias("_b"),
    )
    rows = per_doc.join(texts.where("_a is not null and _b is not null"), "doc_id")
    cited = {s: [(F.col(t) == F.col("_most")) & _cites(s, w) for t, w in words.items()] for s in ("_a", "_b")}
    same = [a & b for a, b in zip(cited["_a"], cited["_b"])]
    counts = {"n_cited_a": cited["_a"], "n_cited_b": cited["_b"], "n_match": same}
    out = rows.agg(
        F.count(F.lit(1)).alias("n_docs"), *(F.count_if(F.exists(F.array(*hits), lambda h: h)).alias(n) for n, hits in counts.items())
    )
    return out.withColumn("share", F.try_divide("n_match", "n_docs"))
