"""Exact quantiles of groups of any size by counting, digit by digit.

No group is sorted. The values' digits are counted from the highest on: the counts
tell which digit the quantile has and how many values lie below, and only values
with the digits found so far are counted again. A count has one row per group and
digit, so a group of any size is reduced in every task before it moves.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyframe.session import work_dir

DIGIT_BITS = 10


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, shares: Mapping[str, tuple[int, int]], digit_bits: int = DIGIT_BITS) -> DataFrame:
    """Per group of ``keys``, ``rows`` and, for each name and share ``(n, d)``, the least value that n/d of the rows do not exceed.

    ``value`` is a column of longs without nulls. ``df`` is read once for each digit,
    so it should be a stored table.
    """
    work_dir(df.sparkSession)
    low, high = df.select(F.min(value).alias("low"), F.max(value).alias("high")).first() or (None, None)
    digits = 0 if low is None else -(-(high - low).bit_length() // digit_bits)
    numbers = df.select(*keys, (F.col(value) - F.lit(low or 0)).alias("_number"))
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    wanted = F.array(*[F.struct(F.lit(name).alias("_name"), F.expr(f"(rows * {n} + {d - 1}) div {d}").alias("_rank")) for name, (n, d) in shares.items()])
    # What is known of each quantile: its leading digits, and its rank among the values that share them.
    found = sizes.select(*keys, "rows", F.inline(wanted), F.lit(0).cast("long").alias("_lead"))
    for at in reversed(range(digits)):
        counted = numbers.select(*keys, F.shiftright("_number", (at + 1) * digit_bits).alias("_lead"), F.shiftright("_number", at * digit_bits).alias("_next"))
        counts = counted.join(found.select(*keys, "_lead").distinct(), [*keys, "_lead"], "left_semi") if at + 1 < digits else counted
        counts = counts.groupBy(*keys, "_lead", "_next").agg(F.count(F.lit(1)).alias("_n"))
        upto = Window.partitionBy(*keys, "_lead").orderBy("_next").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        summed = counts.withColumn("_upto", F.sum("_n").over(upto))
        within = (F.col("_rank") <= F.col("_upto")) & (F.col("_rank") > F.col("_upto") - F.col("_n"))
        found = found.join(summed, [*keys, "_lead"]).where(within).select(
            *keys, "rows", "_name", (F.col("_rank") - F.col("_upto") + F.col("_n")).alias("_rank"), F.col("_next").alias("_lead"))
        found = found.checkpoint()  # a few rows a group, which the next digit reads twice
    return found.groupBy(*keys, "rows").agg(
        *[F.max(F.when(F.col("_name") == name, F.col("_lead") + F.lit(low or 0))).alias(name) for name in shares])
