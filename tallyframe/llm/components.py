"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.storage import stored


def _toward_least(links: DataFrame, above_only: bool) -> DataFrame:
    """Link the neighbours of every node ``a`` to the smallest among them and itself.

    The smallest are written first: a sum beside the join would keep all links of a hub in one task.
    """
    least = stored(links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low")), "least")
    moved = links.join(least, "a")
    if above_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(
        least.where("a != low").select("a", F.col("low").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every linked node but the roots.

    ``links`` has columns ``a`` and ``b`` of longs. Alternating steps move each
    node's larger and then its smaller neighbours to the smallest one, until every
    component is a star. The steps needed grow with the logarithm of its size.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(ordered.where("a != b").distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        both = links.union(links.select("b", "a"))
        larger = _toward_least(both, above_only=True).distinct()
        links = stored(_toward_least(larger, above_only=False).distinct(), "links")
