"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsignals.sources.storage import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (columns ``a`` and ``b``, long) with its component's least node.

    Every round points the neighbours of a node at the least of them, until all edges
    point at such a least node; the number of rounds grows with the logarithm of the
    longest path. Rounds are written to the checkpoint folder, which cuts the lineage.
    Returns ``node`` and ``component``, without nodes that have no edge to another.
    """
    spark = edges.sparkSession
    ordered = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    previous = None
    while True:
        path = new_work_dir(spark, "components")
        ordered.write.parquet(path)
        ordered = spark.read.schema("a long, b long").parquet(path)
        state = ordered.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == previous:
            return ordered.select(F.col("a").alias("node"), F.col("b").alias("component"))
        previous = state
        for larger in (True, False):
            sides = ordered.union(ordered.select("b", "a")) if larger else ordered
            least = sides.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
            least = least.select("node", F.least("node", "least").alias("least"))
            linked = sides.join(least, sides["a"] == least["node"])
            moved = linked.where("b > a" if larger else "b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            own = least.where("node <> least").select(F.col("node").alias("a"), F.col("least").alias("b"))
            ordered = (moved if larger else moved.union(own)).where("a <> b").distinct()
