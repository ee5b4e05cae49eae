"""Wide exports of annotations and lookups for spot checks.

Annotations are stored long (doc_id, model_key, category, payload). The wide layout,
one JSON column per model and category beside the document, exists for exchange
with spreadsheet tools; ``widen_annotations`` and ``unwiden_annotations`` convert
between the two without loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsignals.config import CATEGORIES, MACRO_PROMPT
from docsignals.operators.replies import category_payloads, justification

JUSTIFICATION_SUFFIX = "Macro_Justification"


def wide_cells(models: Sequence[str]) -> list[tuple[str, str, str]]:
    """(model, suffix, column name) of every wide output column, in column order."""
    return [(m, s, f"{m}_{s}") for m in models for s in (*CATEGORIES, JUSTIFICATION_SUFFIX)]


def wide_columns(models: Sequence[str]) -> list[str]:
    return [name for _, _, name in wide_cells(models)]


def ensure_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add each absent column as a null string; existing columns are kept as they are."""
    missing = {n: F.lit(None).cast("string") for n in names if n not in df.columns}
    return df.withColumns(missing) if missing else df


def widen_annotations(documents: DataFrame, replies: DataFrame, models: Sequence[str]) -> DataFrame:
    """Each document with ``{model}_{category}`` payload columns and a macro
    justification per model, from the replies in force. Cells of unrouted or failed
    requests are null. Where ``documents`` already has an output column, its non-null
    values are kept.

    Payloads and justifications come out of one pass over the replies: each reply
    yields a map from column suffix to cell, and one conditional aggregate per
    document builds the row.
    """
    ok = replies.where((F.col("status") == "ok") & F.col("model_key").isin(*models))
    just = F.when(
        F.col("prompt_key") == MACRO_PROMPT,
        F.create_map(F.lit(JUSTIFICATION_SUFFIX), justification(F.col("clean"))),
    ).otherwise(F.create_map().cast("map<string,string>"))
    cells = F.map_concat(
        F.coalesce(category_payloads(F.col("clean"), F.col("prompt_key")), F.create_map().cast("map<string,string>")),
        just,
    )
    long = ok.select("doc_id", "model_key", F.explode(cells).alias("_suffix", "_cell"))
    out_cols = wide_columns(models)
    aggs = []
    for m, suffix, c in wide_cells(models):
        hit = (F.col("model_key") == m) & (F.col("_suffix") == suffix)
        aggs.append(F.max(F.when(hit, F.col("_cell"))).alias(c))
    wide = long.groupBy("doc_id").agg(*aggs)
    base = documents.select(*documents.columns)
    renamed = {c: f"_prior_{c}" for c in out_cols if c in base.columns}
    base = base.withColumnsRenamed(renamed) if renamed else base
    joined = base.join(wide, "doc_id", "left")
    keep = [c for c in documents.columns if c not in out_cols]
    values = [
        (F.coalesce(F.col(f"_prior_{c}"), F.col(c)) if c in renamed else F.col(c)).alias(c) for c in out_cols
    ]
    return joined.select(*keep, *values)


def unwiden_annotations(wide: DataFrame, models: Sequence[str] | None = None) -> DataFrame:
    """Long annotations from a wide table: one row per non-null ``{model}_{category}`` cell.

    A column belongs to the category that its name ends in, and to the model named before
    it; justification columns give no rows.
    """
    cells = [
        F.struct(F.lit(c[: -len(k) - 1]).alias("model_key"), F.lit(k).alias("category"), F.col(f"`{c}`").alias("payload"))
        for c in wide.columns
        for k in CATEGORIES
        if c.endswith(f"_{k}") and (models is None or c[: -len(k) - 1] in models)
    ]
    if not cells:
        return wide.sparkSession.createDataFrame([], "doc_id bigint, model_key string, category string, payload string")
    return wide.select("doc_id", F.inline(F.array(*cells))).where(F.col("payload").isNotNull())


def lookup_annotations(replies: DataFrame, ids: Sequence[int]) -> DataFrame:
    """All models' successful replies and justifications for the chosen documents."""
    wanted = sorted(set(ids))
    ok = replies.where((F.col("status") == "ok") & F.col("doc_id").isin(*wanted))
    return ok.select(
        "doc_id", "model_key", "prompt_key", "clean", justification(F.col("clean")).alias("justification")
    ).orderBy("doc_id", "model_key", "prompt_key")


def first_annotated(annotations: DataFrame, documents: DataFrame, model: str) -> DataFrame:
    """The smallest input document with the model's Inflation payload, with its six payloads."""
    mine = annotations.where(F.col("model_key") == model).join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    cells = [F.max(F.when(F.col("category") == c, F.col("payload"))).alias(c.lower()) for c in CATEGORIES]
    wide = mine.groupBy("doc_id").agg(*cells)
    return wide.where(F.col("inflation").isNotNull()).orderBy("doc_id").limit(1)
