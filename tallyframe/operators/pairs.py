"""Counting pairs of items that share a group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1000  # items of one group that meet in one task


def count_pairs(members: DataFrame, group: str, item: str, block: int = BLOCK) -> DataFrame:
    """``item_a``, ``item_b`` and ``groups``, the number of groups that hold both, for ``item_a < item_b``.

    ``members`` has each item of a group once. A group of many items is dealt out in
    blocks: every pair of blocks meets under a key of its own, so a large group spreads
    over tasks. Pairs are counted in each task before they are shuffled.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_blocks")).where("_blocks > 1")
    dealt = members.join(sizes, group, "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1))).withColumn(
        "_own", F.pmod(F.xxhash64(item), F.col("_blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    first = dealt.select(group, F.col("_own").alias("_row"), every.alias("_column"), F.col(item).alias("item_a"))
    second = dealt.select(group, every.alias("_row"), F.col("_own").alias("_column"), F.col(item).alias("item_b"))
    met = first.join(second, [group, "_row", "_column"]).where("item_a < item_b")
    return met.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("groups"))
