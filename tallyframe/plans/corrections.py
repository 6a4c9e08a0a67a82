"""Late corrections of order lines, merged into the stored reconciled orders.

The orders are stored in buckets by order id. Applying corrections recomputes only
the orders whose lines they touch and rewrites only the buckets in which a row
changes. Which correction of a line stands is kept in a table of its own, so batches
may come in any split and order, and a batch applied again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans.shop_core import SQL_RECONCILED_ORDERS, reconciled_orders
from tallyframe.session import output_path
from tallyframe.sinks import completed, fingerprint, read_latest, replace_partitions, write_table, write_version
from tallyframe.sources.tables import Tables, table_path

BUCKETS = 64  # more for a larger table: a change rewrites whole buckets
ORDER_COLUMNS = ["order_id", "customer_id", "ordered_at", "order_status", "items_amount", "discount_amount", "shipping_fee", "total_amount"]
_CORRECTED = ["quantity", "unit_price", "item_discount", "item_status"]


def _in_buckets(orders: DataFrame, buckets: int) -> DataFrame:
    return orders.select(*ORDER_COLUMNS, F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int").alias("bucket"))


def store_orders(t: Tables, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Write the reconciled orders of ``t`` in buckets, without corrections."""
    dealt = _in_buckets(reconciled_orders(t), buckets).repartition("bucket")
    return write_table(dealt, path, partition_by=["bucket"])


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """The correction of each line that stands: the latest, and of equal times the one of the highest id."""
    values = F.struct("corrected_at", "correction_id", *_CORRECTED)
    return corrections.groupBy("order_line_id").agg(F.max_by(values, F.struct("corrected_at", "correction_id")).alias("_c")).select("order_line_id", "_c.*")


def correct_orders(t: Tables, corrections: DataFrame, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Merge ``corrections`` of the lines of ``t`` into the orders stored at ``path`` and return the whole table.

    Corrections of unknown lines go to ``path`` + ``_unknown_lines`` and change nothing.
    A stop part way leaves work that the next run of the same batch does again.
    """
    spark = t.spark
    version, standing = read_latest(spark, f"{path}_standing")
    new = latest_corrections(corrections)
    standing = write_version(new if standing is None else latest_corrections(standing.unionByName(new)), f"{path}_standing", version + 1)
    unknown = corrections.join(t.order_lines.select("order_line_id").distinct(), "order_line_id", "left_anti").dropDuplicates(["correction_id"])
    write_table(unknown.select(*corrections.columns), f"{path}_unknown_lines")

    touched = t.order_lines.join(new.select("order_line_id"), "order_line_id", "left_semi").select("order_id").distinct()
    touched = write_table(touched, f"{path}_touched")
    values = standing.select("order_line_id", F.lit(True).alias("_found"), *[F.col(c).alias(f"_{c}") for c in _CORRECTED])
    # A null in a correction counts, so the flag tells whether there is one.
    corrected = t.order_lines.join(touched, "order_id", "left_semi").join(values, "order_line_id", "left").withColumns(
        {c: F.when(F.col("_found"), F.col(f"_{c}")).otherwise(F.col(c)) for c in _CORRECTED}).select(*t.order_lines.columns)
    orders = t.shop_orders.join(touched, "order_id", "left_semi")
    recomputed = _in_buckets(reconciled_orders(t.replaced(order_lines=corrected, shop_orders=orders)), buckets)
    stored = spark.read.parquet(path).select(*ORDER_COLUMNS, "bucket")
    before = stored.join(touched, "order_id", "left_semi").select("order_id", F.struct(*ORDER_COLUMNS).alias("_before"))
    changed = write_table(recomputed.join(before, "order_id", "left").where(~F.struct(*ORDER_COLUMNS).eqNullSafe(F.col("_before"))).drop("_before"),
                          f"{path}_changed")
    buckets_changed = changed.select("bucket").distinct()
    kept = stored.join(buckets_changed, "bucket", "left_semi").join(changed.select("order_id"), "order_id", "left_anti")
    # Written apart first, as a table can't be read while its files are replaced.
    rewritten = write_table(kept.unionByName(changed), f"{path}_rewritten")
    replace_partitions(rewritten.repartition("bucket"), path, ["bucket"])
    return spark.read.parquet(path).select(*ORDER_COLUMNS)


def apply_line_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Apply all corrections to the shop's stored orders, which are written first if the source tables are new."""
    t = Tables(spark, root)
    version = fingerprint(spark, *(table_path(root, name) for name in ("shop_orders", "order_lines", "products")))
    path = output_path(spark, "shop", f"orders_in_buckets_{version}", root)
    if not completed(spark, path):
        store_orders(t, path)
    return correct_orders(t, t.line_corrections, path)


APPLY_LINE_CORRECTIONS_SQL = f"""
WITH k AS (SELECT *, row_number() OVER (PARTITION BY order_line_id ORDER BY corrected_at DESC, correction_id DESC) AS rn FROM line_corrections),
new_lines AS (
  SELECT l.order_line_id, l.order_id, l.product_id, l.seller_id,
         CASE WHEN k.rn = 1 THEN k.quantity ELSE l.quantity END AS quantity, CASE WHEN k.rn = 1 THEN k.unit_price ELSE l.unit_price END AS unit_price,
         CASE WHEN k.rn = 1 THEN k.item_discount ELSE l.item_discount END AS item_discount,
         CASE WHEN k.rn = 1 THEN k.item_status ELSE l.item_status END AS item_status
  FROM order_lines l LEFT JOIN k ON k.order_line_id = l.order_line_id AND k.rn = 1),
{SQL_RECONCILED_ORDERS.replace("FROM order_lines", "FROM new_lines")}
SELECT {", ".join(ORDER_COLUMNS)} FROM recon
"""
