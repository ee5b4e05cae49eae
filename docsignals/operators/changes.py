"""How the wording of recurring documents changes from one to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsignals.functions.keys import key_date, key_issuer
from docsignals.functions.text import WS_CLASS, ustrip


def wording_changes(texts: DataFrame) -> DataFrame:
    """Lines that only one of an issuer's successive documents has.

    ``texts`` has doc_id and text, one row per document. Documents follow each other by the
    date in their key, then by key; those without a valid date are left out, and those
    without an issuer form one series. White space within a line, the order of lines and
    their repetition do not matter. ``change`` is 'added' or 'removed'.

    Only keys are put in order. Each text then offers its lines to its own comparison and
    to that of its successor, where the two sides meet by line.
    """
    keys = texts.select("doc_id", key_date(F.col("doc_id")).alias("_date"), key_issuer(F.col("doc_id")).alias("_issuer"))
    series = Window.partitionBy("_issuer").orderBy("_date", "doc_id")
    order = keys.where(F.col("_date").isNotNull()).select(
        "doc_id", F.lag("doc_id").over(series).alias("_before"), F.lead("doc_id").over(series).alias("_after")
    )
    line = F.transform(F.split("text", "\n"), lambda x: ustrip(F.regexp_replace(x, WS_CLASS + "+", " ")))
    lines = F.array_distinct(F.filter(line, lambda x: x != ""))
    offers = F.filter(
        F.array(
            F.struct(F.col("doc_id").alias("later"), F.col("_before").alias("earlier"), F.lit("added").alias("change")),
            F.struct(F.col("_after").alias("later"), F.col("doc_id").alias("earlier"), F.lit("removed").alias("change")),
        ),
        lambda o: o["later"].isNotNull() & o["earlier"].isNotNull(),
    )
    rows = texts.join(order, "doc_id").select(lines.alias("lines"), F.inline(offers)).withColumn("line", F.explode("lines"))
    sides = rows.groupBy("later", "earlier", "line").agg(F.count(F.lit(1)).alias("n"), F.min("change").alias("change"))
    return sides.where("n = 1").select(F.col("later").alias("doc_id"), F.col("earlier").alias("previous_doc_id"), "change", "line")
