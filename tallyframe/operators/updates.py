"""Updates as new DataFrames, and row fan-out without range joins.

An UPDATE becomes a projection in which rows that do not match keep their
values. Updating from another table is a left join on the key (the other
table reduced to one row per key first), so rows without a match are kept.
Fan-out (one row into ``k`` child rows) uses ``explode`` of a generated array
instead of a range or OR join, which Spark would run as a nested loop.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update(df: DataFrame, sets: Mapping[str, Column], where: Column | None = None) -> DataFrame:
    """Set columns to new expressions on rows matching ``where`` (all rows when None).

    Every expression sees the row's values from before the update, as one SQL
    UPDATE statement does.
    """
    cond = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    return df.withColumns({name: F.when(cond, value).otherwise(F.col(name)) for name, value in sets.items()})


def update_from(df: DataFrame, source: DataFrame, keys: Sequence[str],
                sets: Mapping[str, Column], where: Column | None = None) -> DataFrame:
    """Set columns from a joined ``source`` (one row per key); unmatched rows are kept.

    Expressions may use ``source`` columns; a ``_matched`` flag is available to
    them and to ``where``.
    """
    src = source.withColumn("_matched", F.lit(True))
    joined = df.join(src, list(keys), "left")
    cond = F.col("_matched").isNotNull()
    if where is not None:
        cond = cond & F.coalesce(where, F.lit(False))
    updated = joined.withColumns({name: F.when(cond, value).otherwise(F.col(name)) for name, value in sets.items()})
    return updated.select(*df.columns)


def fan_out(df: DataFrame, count: Column, index_col: str = "k") -> DataFrame:
    """Each row repeated as ``k = 0 .. count`` (``count + 1`` rows); negative counts give none."""
    seq = F.when(count >= 0, F.sequence(F.lit(0), count.cast("int"))).otherwise(F.array().cast("array<int>"))
    return df.select("*", F.explode(seq).alias(index_col))


def slot_fan_out(df: DataFrame, kept: Sequence[Column], slot_col: str = "slot") -> DataFrame:
    """Each row repeated once per kept slot ``1..n`` (slot ``i`` kept when ``kept[i-1]`` is true)."""
    slots = F.array(*[F.when(F.coalesce(k, F.lit(False)), F.lit(i)) for i, k in enumerate(kept, start=1)])
    return df.select("*", F.explode(F.filter(slots, lambda s: s.isNotNull())).alias(slot_col))
