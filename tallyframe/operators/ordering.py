"""Global positions and running sums without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task. Here the
rows are range-partitioned and sorted on the full sort key instead; rows are
numbered where they lie, so positions take one shuffle, and each range's offset is
the running total of the ranges before it, computed on a table with one row per
range. Running sums add a window within each range.
The range-partitioned rows are checkpointed first so the ranges stay the same
for both passes and survive the loss of an executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyframe.session import work_dir


def _shuffle_partitions(spark) -> int:
    setting = spark.conf.get("spark.sql.shuffle.partitions", "200")
    return int(setting) if str(setting).isdigit() else spark.sparkContext.defaultParallelism


def global_positions(df: DataFrame, order: Sequence[Column], position_col: str = "position",
                     running: dict[str, str] | None = None, partitions: int | None = None,
                     checkpoint: bool = True) -> DataFrame:
    """Add the 1-based position of each row in the global ``order``.

    ``order`` must make rows distinct (end it with a key) so positions are
    unique and gap-free. ``running`` maps output columns to summed input
    columns: each output holds the sum over this row and every row before it.
    """
    running = running or {}
    spark = df.sparkSession
    n = partitions or _shuffle_partitions(spark)
    # In sorted ranges the running id holds the range above bit 33 and the row's place in it below.
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id()).withColumns(
        {"_range": F.shiftright("_id", 33), "_pos": F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1}).drop("_id")
    if checkpoint:
        work_dir(spark)
        ranged = ranged.checkpoint(eager=True)
    local = ranged
    upto = Window.partitionBy("_range").orderBy("_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for out, src in running.items():
        local = local.withColumn(f"_run_{out}", F.sum(src).over(upto))

    stats = ranged.groupBy("_range").agg(
        F.count(F.lit(1)).alias("_cnt"),
        *[F.sum(src).alias(f"_tot_{out}") for out, src in running.items()])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        "_range",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_tot_{out}").over(before), F.lit(0)).alias(f"_off_{out}")
          for out in running])
    # One row per range partition: bounded by the partition count chosen above.
    out = local.join(F.broadcast(offsets), "_range")
    out = out.withColumn(position_col, (F.col("_off") + F.col("_pos")).cast("long"))
    for name in running:
        out = out.withColumn(name, F.col(f"_off_{name}") + F.col(f"_run_{name}"))
    helper = ["_range", "_pos", "_off"] + [f"_run_{o}" for o in running] + [f"_off_{o}" for o in running]
    return out.drop(*helper)
