"""Market prices around the release of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsignals.sources.tables import as_array, small

BLOCK = 3_600_000_000  # microseconds; ticks are summed up by the hour
MAX_ASSETS = 1_000_000
# A look back (sign 1) wants the latest tick, a look ahead (-1) the earliest: both are the
# greatest signed time. Of ticks at one time the greatest id counts, then the greatest price.
_SIGNS = (1, -1)


def _block(at: Column) -> Column:
    return at - F.pmod(at, F.lit(BLOCK))


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks (asset, time, price, tick_id) that have all of asset, time and price, with their hour."""
    good = ticks.where("asset is not null and time is not null and price is not null and not isnan(price)")
    at = F.unix_micros("time")
    return good.select("asset", _block(at).alias("block"), at.alias("at"), "tick_id", F.col("price").cast("double").alias("price"))


def hourly_edges(ticks: DataFrame) -> DataFrame:
    """First and last tick of each asset and hour, for ``release_returns``: a small table beside the ticks."""
    best = [F.max(F.struct((F.col("at") * sign).alias("at"), "tick_id", "price")) for sign in _SIGNS]
    return valid_ticks(ticks).groupBy("asset", "block").agg(best[0].alias("last"), best[1].alias("first"))


def release_returns(ticks: DataFrame, edges: DataFrame, releases: DataFrame, minutes: int = 30) -> DataFrame:
    """Each asset's return from its last price before a release to its first price ``minutes`` after it.

    ``releases`` has one ``released_at`` per ``doc_date``; ``edges`` are the ``hourly_edges`` of the
    ticks. One row per release and asset; a price is null where the asset has no tick on that side,
    the return also where the price before is 0. Ticks are compared only within the hour that is
    asked for, without a shuffle of them; further away the hours' edges are enough.
    """
    assets = as_array(edges.select("asset").distinct(), MAX_ASSETS)
    released = F.unix_micros("released_at")
    sides = F.array(
        F.struct(F.lit(1).alias("sign"), released.alias("at")),
        F.struct(F.lit(-1).alias("sign"), (released + minutes * 60_000_000).alias("at")),
    )
    asked = releases.where("released_at is not null").select("doc_date", F.explode(sides).alias("side")).select("doc_date", "side.*")
    asked = asked.withColumn("block", _block(F.col("at")))

    mine = F.col("t.at") * F.col("sign")
    hit = (mine < F.col("a.at") * F.col("sign")) | ((F.col("sign") == -1) & (F.col("t.at") == F.col("a.at")))
    near = valid_ticks(ticks).alias("t").join(small(asked).alias("a"), "block").where(hit)
    near = near.groupBy("doc_date", "asset", "sign").agg(F.max(F.struct(mine.alias("at"), "tick_id", "price")).alias("near"))

    wanted = asked.select("doc_date", "sign", "block", F.explode(assets).alias("asset")).select("doc_date", "sign", "block", "asset.asset")
    edge = F.explode(F.array(*(F.struct(F.lit(s).alias("sign"), F.col(c).alias("edge")) for s, c in zip(_SIGNS, ("last", "first")))))
    hours = edges.select("asset", "block", edge.alias("side")).select("asset", "block", "side.*")
    order = Window.partitionBy("asset", "sign").orderBy(F.col("block") * F.col("sign")).rangeBetween(Window.unboundedPreceding, -1)
    far = wanted.unionByName(hours, allowMissingColumns=True).withColumn("far", F.max("edge").over(order))

    price = F.coalesce("near.price", "far.price")
    sides = far.where("doc_date is not null").join(near, ["doc_date", "asset", "sign"], "left")
    prices = sides.groupBy("doc_date", "asset").agg(
        F.max(F.when(F.col("sign") == 1, price)).alias("price_before"), F.max(F.when(F.col("sign") == -1, price)).alias("price_after")
    )
    return prices.withColumn("market_return", F.try_divide("price_after", "price_before") - 1).orderBy("doc_date", "asset")
