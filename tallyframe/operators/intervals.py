"""Matching points with the periods that hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def match_periods(points: DataFrame, at: str, periods: DataFrame, start: str, end: str) -> DataFrame:
    """Each point with every period from ``start`` to ``end``, both ends included, that holds it.

    The three columns are whole numbers, such as day numbers. A period is looked up in
    bins as wide as the next power of two above its length, so it lies in two bins at
    most, however long it is; a point enters one bin for each width in use. A period
    that ends before it starts holds nothing.
    """
    width = F.ceil(F.log2(F.col(end) - F.col(start) + F.lit(1))).cast("int")
    sized = periods.where(F.col(start) <= F.col(end)).withColumn("_width", width)
    # At most one width for each power of two in the range of the numbers.
    widths = [r[0] for r in sized.select("_width").distinct().collect()]
    bins = sized.withColumn("_bin", F.explode(F.expr(f"sequence(shiftright(`{start}`, _width), shiftright(`{end}`, _width))")))
    placed = points.withColumn("_width", F.explode(F.array(*map(F.lit, widths)).cast("array<int>"))).withColumn("_bin", F.expr(f"shiftright(`{at}`, _width)"))
    return placed.join(bins, ["_width", "_bin"]).where(F.col(at).between(F.col(start), F.col(end))).drop("_width", "_bin")
