"""Shards of near-equal bytes by sampled splitters.

Records are ordered by a hash of their text, so equal texts lie side by side.
A sample weighted by size gives the quantiles of that order; they cut the
records into ranges that separate tasks sort and sum. Ranges that come out
overfull are cut again. Exact running totals over the ranges then place the
shard borders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyframe.llm.storage import corpus_table, stored

SAMPLES_PER_RANGE = 64
ROWS_PER_RANGE = 2_000_000
MAX_RANGES = 50_000
OVERFULL = 2  # times the mean range


def _place(splitters: list[tuple[int, int]]) -> Column:
    """How many splitters lie at or before a record, by binary search."""
    if not splitters:
        return F.lit(0)
    held = F.from_json(F.lit(str([{"_order": a, "_row": b} for a, b in splitters]).replace("'", '"')),
                       "array<struct<_order: long, _row: long>>")
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(len(splitters).bit_length()))])
    here = F.struct("_order", "_row")
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(held, at + step - 1) <= here, at + step).otherwise(at))


def _sampled_splitters(records: DataFrame, bytes_per_range: float, group: Column, ranges: Column) -> list[tuple[int, int]]:
    """Quantile borders of a size-weighted sample: ``ranges`` pieces within each ``group``."""
    draw = F.shiftrightunsigned(F.xxhash64("_row", "_order"), 11) * F.lit(2.0**-53)
    sample = records.where(draw < F.col("size") * F.lit(SAMPLES_PER_RANGE / bytes_per_range))
    order = Window.partitionBy("_group").orderBy("_order", "_row")
    piece = F.floor((F.row_number().over(order) - 1) * F.col("_pieces") / F.count(F.lit(1)).over(Window.partitionBy("_group")))
    firsts = (sample.select("_order", "_row", group.alias("_group"), ranges.alias("_pieces"))
              .withColumn("_piece", piece)
              .groupBy("_group", "_piece").agg(F.min(F.struct("_order", "_row")).alias("first"))
              .where(F.col("_piece") > 0))
    return [tuple(row.first) for row in firsts.select("first").collect()]


def assign_shards(records: DataFrame, shards: int = 24) -> DataFrame:
    """Give each record a ``shard`` (from 0) and a gapless ``slot`` (from 0) in it.

    ``records`` has ``doc_id``, ``text`` and any other columns, which stay. Added
    are ``size`` (UTF-8 bytes plus 8), ``text_crc32`` (0 for a null text),
    ``shard`` and ``slot``; columns of those names are replaced. Shards differ by
    at most about one record's size. Repeated rows and equal texts are separate
    records and may be split between neighbouring shards; an empty table gives
    an empty result.
    """
    kept = [c for c in records.columns if c not in ("size", "text_crc32", "shard", "slot")]
    rows = stored(records.select(
        F.struct(*kept).alias("_record"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
        F.xxhash64("text").alias("_order"),
        F.monotonically_increasing_id().alias("_row")), "records")
    n_rows, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(1))).first()
    ranges = min(MAX_RANGES, max(8 * shards, n_rows // ROWS_PER_RANGE))
    mean = total / ranges
    splitters = sorted(set(_sampled_splitters(rows, mean, F.lit(0), F.lit(ranges))))
    for _ in range(3):
        ranged = rows.withColumn("_range", _place(splitters))
        overfull = (ranged.groupBy("_range").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
                    .where((F.col("size") > OVERFULL * mean) & (F.col("n") > SAMPLES_PER_RANGE)).collect())
        if not overfull:
            break
        pieces = F.create_map(*[F.lit(x) for r in overfull for x in (r["_range"], int(r["size"] // mean) + 1)])
        again = ranged.withColumn("_cut", pieces[F.col("_range")]).where("_cut is not null")
        splitters = sorted({*splitters, *_sampled_splitters(again, mean, F.col("_range"), F.col("_cut"))})
    ranged = rows.withColumn("_range", _place(splitters))
    inside = Window.partitionBy("_range").orderBy("_order", "_row").rowsBetween(Window.unboundedPreceding, 0)
    # One row per range, so this window's single task stays small.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_range").agg(F.sum("size").alias("_sum"), F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rows_before"))
    middle = 2 * (F.col("_bytes_before") + F.col("_upto")) - F.col("size")
    placed = (ranged.withColumn("_upto", F.sum("size").over(inside)).withColumn("_at", F.row_number().over(inside))
              .join(F.broadcast(starts), "_range")
              .withColumn("_at", F.col("_rows_before") + F.col("_at"))
              .withColumn("shard", F.floor(middle / F.lit(2 * total / shards)).cast("int")))
    firsts = placed.groupBy("shard").agg(F.min("_at").alias("_first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "_record.*", "size", "text_crc32", "shard", (F.col("_at") - F.col("_first")).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    documents = corpus_table(spark, folder, "documents").select("doc_id", "text")
    return with_law(assign_shards(documents))


def with_law(placed: DataFrame) -> DataFrame:
    """The assignment without texts, naming the law that holds."""
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
