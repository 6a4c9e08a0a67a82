"""Subquery-shaped operators: above the mean, top with ties, never used.

Means of integer values are compared exactly: ``x > sum / n`` is evaluated as
``x * n > sum`` in decimal arithmetic, so a value equal to the mean never
qualifies because of rounding. Global statistics are scalar subqueries
(``DataFrame.scalar()``); Catalyst runs each once and merges subqueries over
the same plan. Per-group statistics are aggregated and joined back, which lets
adaptive execution split a skewed group instead of sorting it in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_WIDE = "decimal(38,0)"


def _wide(c: Column) -> Column:
    return c.cast("decimal(20,0)")


def exact_gt_mean(value: Column, total: Column, count: Column) -> Column:
    """``value > total / count`` evaluated exactly for integer inputs."""
    return _wide(value) * count.cast("decimal(18,0)") > total.cast(_WIDE)


def above_global_mean(df: DataFrame, value: str, mean_over: DataFrame | None = None,
                      mean_col: str | None = None) -> DataFrame:
    """Rows of ``df`` whose integer ``value`` is strictly above the mean.

    The mean is taken over the non-null ``value`` of ``mean_over`` (``df``
    itself by default). When ``mean_col`` is given, the mean is added as a
    double column of that name.
    """
    base = df if mean_over is None else mean_over
    total = base.select(F.sum(F.col(value).cast(_WIDE))).scalar()
    count = base.select(F.count(F.col(value))).scalar()
    out = df.where(exact_gt_mean(F.col(value), total, count))
    if mean_col:
        out = out.withColumn(mean_col, (total / count).cast("double"))
    return out


def above_global_mean_double(df: DataFrame, value: str,
                             mean_over: DataFrame | None = None) -> DataFrame:
    """Rows whose floating-point ``value`` is strictly above its mean."""
    base = df if mean_over is None else mean_over
    mean = base.select(F.avg(value)).scalar()
    return df.where(F.col(value) > mean)


def top_with_ties(df: DataFrame, metric: str) -> DataFrame:
    """Rows whose ``metric`` equals the largest value; every tie is kept."""
    best = df.select(F.max(metric)).scalar()
    return df.where(F.col(metric) == best)


def top_k_with_ties(df: DataFrame, metric: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked ``<= k`` by ``metric`` descending, ties at the cut included.

    ``rank`` is 1 plus the number of rows with a strictly greater metric. The
    k-th largest value is found with a distributed take-ordered (each task
    keeps its own top k), then rows at or above it are kept. The kept rows
    hold at most k distinct metric values, so ranks are computed on a table of
    at most k rows and joined back by broadcast.
    """
    kth = df.select(metric).where(F.col(metric).isNotNull()).orderBy(F.col(metric).desc()).limit(k)
    cut = kth.select(F.min(metric)).scalar()
    kept = df.where(F.col(metric) >= cut)
    counts = kept.groupBy(metric).agg(F.count(F.lit(1)).alias("_n"))
    ordered = Window.orderBy(F.col(metric).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        metric,
        (F.coalesce(F.sum("_n").over(ordered), F.lit(0)) + 1).cast("int").alias(rank_col),
    )
    return kept.join(F.broadcast(ranks), metric).where(F.col(rank_col) <= k)


def versus_group_mean(df: DataFrame, keys: Sequence[str], value: str,
                      mean_col: str = "group_mean") -> DataFrame:
    """Rows whose integer ``value`` is strictly above the mean of its group."""
    stats = df.groupBy(*keys).agg(
        F.sum(F.col(value).cast(_WIDE)).alias("_sum"),
        F.count(F.col(value)).alias("_cnt"),
    )
    joined = df.join(stats, list(keys))
    return (joined
            .where(exact_gt_mean(F.col(value), F.col("_sum"), F.col("_cnt")))
            .withColumn(mean_col, (F.col("_sum") / F.col("_cnt")).cast("double"))
            .drop("_sum", "_cnt"))


def versus_group_mean_double(df: DataFrame, keys: Sequence[str], value: str,
                             mean_col: str = "group_mean") -> DataFrame:
    """Rows whose floating-point ``value`` is strictly above its group mean."""
    stats = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.avg(value).alias(mean_col))
    return df.join(stats, list(keys)).where(F.col(value) > F.col(mean_col))


def not_in(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """SQL ``left_key NOT IN (SELECT right_key FROM right)``.

    Unlike an anti-join, a single null on the right makes the result empty,
    and a null left key never qualifies.
    """
    right_has_null = right.where(F.col(right_key).isNull()).exists()
    values = right.select(F.col(right_key).alias("_rk")).where(F.col("_rk").isNotNull()).distinct()
    anti = left.join(values, F.col(left_key) == F.col("_rk"), "left_anti")
    return anti.where(F.col(left_key).isNotNull() & ~right_has_null)


def never_used(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """``NOT EXISTS``: rows of ``left`` whose key no row of ``right`` holds.

    The right keys are de-duplicated first (combined map-side), so a key held
    by many right rows enters the anti-join once.
    """
    return left.join(right.select(F.col(right_key).alias(left_key)).distinct(), left_key, "left_anti")
