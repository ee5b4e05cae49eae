"""Mix sources to target weights by weighted sampling without replacement.

A source first gives as many whole passes over its documents as its target holds. The
rest is drawn by exponential keys (Efraimidis-Spirakis): each document gets
``-ln(u) / weight`` from a hash of its id, and documents are taken in the order of their
keys until the budget of words is used; the last one gives only the words still missing.

The running sum is made in two steps, so that no task orders a whole source: keys fall
into ``BINS`` ranges whose sums place each range, and only within a range rows are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsignals.sources.storage import new_work_dir
from docsignals.sources.tables import small

BINS = 1024
MOST_PASSES = 3
SOURCE_WEIGHTS = (1, 2, 3)
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(totals: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """Words that each source should give, from ``source`` and ``source_size``.

    Sources in code point order, null last, take the weights in turn and share the words of
    all sources. A target stops at ``most`` times its source; the rest is shared again.
    So a target is ``min(most * size, level * weight)``, with one level for all. One row for
    each source passes through a single ordering.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    rows = totals.withColumn("share", turn.cast("double")).withColumn("cap", F.col("source_size") * float(most))
    by_cap = Window.orderBy(F.col("cap") / F.col("share"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    shares = F.sum("share").over(everything) - F.coalesce(F.sum("share").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / shares)
    # the level that fits the sources still below their cap is the first that its own source can follow
    fits = F.when(F.col("level") * F.col("share") <= F.col("cap"), F.struct(F.col("cap") / F.col("share"), F.col("level").alias("level")))
    level = F.min(fits).over(everything)["level"]
    target = F.least(F.col("cap"), F.coalesce(level * F.col("share"), F.col("cap")))
    return rows.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, seed: int = 0, carried: Sequence[str] = ()) -> DataFrame:
    """Words that the mix takes from each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; ``weights`` gives documents a quality
    ``weight`` by ``doc_id`` (1 where there is none or it is not positive, the greatest of
    several). Returns one row for each document: ``doc_id``, ``size`` (words), ``source``,
    ``source_size``, ``target``, ``taken``, at most three times the size, and the columns named
    in ``carried``. A null text has no words and gives none. Equal ids get equal keys and are
    told apart by size and carried columns, so that reruns agree.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "sizes")
    chance = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    counted = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    held = [F.col(f"`{c}`").alias(f"carried_{i}") for i, c in enumerate(carried)]
    rows = docs.select("doc_id", "source", counted.alias("size"), *held)
    if weights is None:
        rows = rows.withColumn("weight", F.lit(1.0))
    else:
        given = weights.where("weight > 0").groupBy("doc_id").agg(F.max("weight").cast("double").alias("weight"))
        rows = rows.join(given, "doc_id", "left").fillna(1.0, ["weight"])
    key = -F.log(chance) / F.col("weight")
    spread = F.floor((1 - F.exp(-key)) * BINS).cast("int")
    held = [f"carried_{i}" for i in range(len(carried))]
    rows = rows.select("doc_id", "source", "size", key.alias("key"), spread.alias("bin"), *held)
    rows.write.parquet(path)
    sizes = spark.read.schema(rows.schema).parquet(path)

    bins = sizes.groupBy("source", "bin").agg(F.sum("size").alias("words"))
    targets = source_targets(bins.groupBy("source").agg(F.sum("words").alias("source_size")))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("budget") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("budget", F.round("target").cast("long")).withColumn("passes", passes)
    targets = targets.withColumn("rest", F.col("budget") - F.col("passes") * F.col("source_size"))
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    placed = bins.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    # the range in which the budget ends: one row for each source
    ends = placed.alias("p").join(small(targets).alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")))
    ends = ends.where("before <= rest").groupBy("t.source", "source_size", "target", "passes", "rest").agg(F.max(F.struct("bin", "before")).alias("end"))

    ends = ends.withColumnRenamed("source", "of_source")
    rows = sizes.join(small(ends), F.col("source").eqNullSafe(F.col("of_source")))
    # only the range in which a budget ends needs an order; other rows stay where they are
    last = F.col("bin") == F.col("end.bin")
    drawn = F.when(F.col("bin") < F.col("end.bin"), F.col("size")).otherwise(0)
    whole = rows.where(~last).withColumn("drawn", drawn)
    ties = ["doc_id", "size", *([F.to_json(F.struct(*held))] if held else [])]
    inside = Window.partitionBy("source", "bin").orderBy("key", *ties).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("end.before") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    part = rows.where(last).withColumn("drawn", F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - before)))
    taken = (F.col("passes") * F.col("size") + F.col("drawn")).cast("long")
    named = [F.col(h).alias(c) for h, c in zip(held, carried)]
    return whole.unionByName(part).select("doc_id", "size", "source", "source_size", "target", taken.alias("taken"), *named)
