"""Data-quality reports: repeated keys, nulls, orphans and domain violations.

Each report is an aggregation that combines map-side before it shuffles, so a
key or value held by a large share of the rows is reduced in every task first.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _content(df: DataFrame) -> Column:
    """128 bits of hashes that tell rows of ``df`` apart."""
    # Hashes pass over nulls, so which columns are null is hashed too.
    values = [*df.columns, *[F.col(c).isNull() for c in df.columns]]
    return F.struct(*[F.xxhash64(F.lit(salt), *values) for salt in (0, 1)])


def rows_differing(a: DataFrame, b: DataFrame) -> DataFrame:
    """How many rows only one of two tables with equal columns has, copies counted, as one row ``rows_differing``.

    Both tables are read once. Rows are told apart as in ``duplicate_keys``, so only hashes are shuffled.
    """
    sides = a.select(_content(a).alias("_content"), F.lit(1).alias("_side")).unionByName(
        b.select(_content(b).alias("_content"), F.lit(-1).alias("_side")))
    surplus = sides.groupBy("_content").agg(F.sum("_side").alias("_surplus"))
    return surplus.agg(F.coalesce(F.sum(F.abs("_surplus")), F.lit(0)).alias("rows_differing"))


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values held by two or more rows, with how many distinct rows they hold.

    One scan: rows are counted per key and content first, which combines
    map-side, so copies of a row collapse in every task before they move and
    different rows of one key spread over all tasks. Contents are told apart by
    128 bits of hashes over all columns, nulls equal to nulls, so no full row is shuffled.
    """
    content = _content(df)
    counts = (df.where(F.col(key).isNotNull())
              .groupBy(F.col(key).cast("long").alias("key_value"), content.alias("_content")).agg(F.count(F.lit(1)).alias("_copies"))
              .groupBy("key_value").agg(F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")))
    return counts.where("row_count > 1").select(F.lit(table).alias("table_name"), "key_value", "row_count", "distinct_rows")


def distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """``df.distinct()`` computed so that only rows with a repeated or null key are shuffled whole.

    Rows whose key occurs once cannot equal any other row, so they pass as
    they are; the repeated keys (counted with a key-only shuffle) are usually
    few, and adaptive execution broadcasts that set when its measured size
    allows, so neither side of the split moves the full rows of the table.
    """
    repeated = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                .where((F.col("_n") > 1) & F.col(key).isNotNull()).select(key))
    keyed = df.where(F.col(key).isNotNull())
    once = keyed.join(repeated, key, "left_anti")
    many = keyed.join(repeated, key, "left_semi").unionByName(df.where(F.col(key).isNull()))
    return once.unionByName(many.distinct()).select(*df.columns)


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: how many stored rows hold null in it (one scan)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(columns)}, {stack}) as (column_name, null_count)"),
    ).select("table_name", "column_name", F.col("null_count").cast("long"))


def orphans(child: DataFrame, relation: str, fk: str, parent: DataFrame, key: str) -> DataFrame:
    """Rows (and distinct values) of ``child.fk`` that match no ``parent.key``.

    Null foreign keys are never orphans.
    """
    keys = parent.select(F.col(key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    # Child rows are counted per key value first (combined map-side), so a
    # value held by many rows enters the anti-join once.
    per_value = (child.select(F.col(fk).alias("_fk")).where(F.col("_fk").isNotNull())
                 .groupBy("_fk").agg(F.count(F.lit(1)).alias("_rows")))
    missing = per_value.join(keys, F.col("_fk") == F.col("_pk"), "left_anti")
    return missing.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count(F.lit(1)).cast("long").alias("orphan_keys"),
    ).select(F.lit(relation).alias("relation"), "orphan_rows", "orphan_keys")


def rule_counts(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Count rows breaking each named rule in one scan of ``df``.

    A rule is a boolean column that is true for a violation; null (from a
    null value) is not a violation.
    """
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_r{i}")
                      for i, (_, cond) in enumerate(rules)])
    stack = ", ".join(f"'{name}', `_r{i}`" for i, (name, _) in enumerate(rules))
    return counts.select(F.expr(f"stack({len(rules)}, {stack}) as (rule, violations)")).select(
        "rule", F.col("violations").cast("long"))
