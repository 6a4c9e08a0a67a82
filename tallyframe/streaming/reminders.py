"""Reminders for carts whose customer places no order in time, kept up to date as carts and orders arrive.

Orders are the clock: a cart's wait is over once an order was placed at or after its
end. Each micro-batch adds its carts, and per customer and day its first and last
order, to tables of their own, and then decides the carts that it may affect: those
whose wait has just ended, carts that came late, and carts that a late order answers.
No row is dropped for lateness. A batch writes only folders named by its number, so a
batch that is repeated after a stop leaves the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.operators.quality import union_all
from tallyframe.session import output_path
from tallyframe.sources.schemas import SHOP_SCHEMAS, as_nullable
from tallyframe.streaming.feeds import FILES_PER_BATCH, file_stream, read_upserted

WAIT_DAYS = 7
REMINDER_SCHEMA = T.StructType([T.StructField("cart_id", T.LongType()), T.StructField("customer_id", T.LongType()),
                                T.StructField("created_at", T.TimestampNTZType()), T.StructField("remind_at", T.TimestampNTZType()),
                                T.StructField("due", T.BooleanType())])
_CARTS = "cart_id long, customer_id long, created_at timestamp_ntz, remind_at timestamp_ntz"
_ORDERS = "customer_id long, day date, first timestamp_ntz, last timestamp_ntz"


def _decide_batch(out: str):
    """A ``foreachBatch`` function that keeps the tables under ``out``."""

    def decide(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def added(df: DataFrame, name: str) -> None:
            df.write.mode("overwrite").parquet(f"{out}/{name}/batch_id={batch_id}")

        def seen(name: str, schema: str) -> DataFrame:
            # Folders of later batches may stand from before a stop.
            return spark.read.schema(f"{schema}, batch_id long").parquet(f"{out}/{name}").where(F.col("batch_id") <= batch_id)

        wait = F.expr(f"at + interval {WAIT_DAYS} days").alias("remind_at")
        added(batch.where("cart_id is not null").select("cart_id", "customer_id", F.col("at").alias("created_at"), wait).dropDuplicates(["cart_id"]), "carts")
        added(batch.where("cart_id is null").groupBy("customer_id", F.to_date("at").alias("day")).agg(F.min("at").alias("first"), F.max("at").alias("last")), "orders")

        carts, orders = seen("carts", _CARTS), seen("orders", _ORDERS)
        is_new = F.col("batch_id") == batch_id
        clocks = orders.agg(F.max(F.when(~is_new, F.col("last"))).alias("before"), F.max("last").alias("now"),
                            F.min(F.when(is_new, F.col("first"))).alias("earliest")).first()
        if clocks["now"] is None:
            return
        before, earliest = (F.lit(clocks[c]).cast("timestamp_ntz") for c in ("before", "earliest"))
        over = carts.where(F.col("remind_at") <= F.lit(clocks["now"]).cast("timestamp_ntz"))
        just_over = is_new | F.coalesce(F.col("remind_at") > before, F.lit(True))
        reached = F.coalesce(F.col("remind_at") >= earliest, F.lit(False))  # by an order of this batch
        checked = over.select("cart_id", "customer_id", "created_at", "remind_at", just_over.alias("just_over")).where(just_over | reached)

        # A customer has one row a day and batch, so a cart meets a few rows however many orders there are.
        days = F.explode(F.sequence(F.to_date("created_at"), F.to_date("remind_at")))
        met = checked.select("*", days.alias("day")).join(orders.withColumn("late", is_new).drop("batch_id"), ["customer_id", "day"])
        answers = met.where("last >= created_at and first <= remind_at").groupBy("cart_id").agg(F.max("late").alias("late"))
        decided = checked.dropDuplicates(["cart_id"]).join(answers, "cart_id", "left").where("just_over or late")
        added(decided.select("cart_id", "customer_id", "created_at", "remind_at", F.col("late").isNull().alias("due")), "reminders")

    return decide


def run_cart_reminders(spark: SparkSession, carts: str, orders: str, out: str, checkpoint: str, available_now: bool = True,
                       max_files_per_trigger: int | None = FILES_PER_BATCH):
    """Start the stream over the two feeds; returns the streaming query."""
    cart_rows = file_stream(spark, carts, as_nullable(SHOP_SCHEMAS["carts"]), max_files_per_trigger).select(
        "cart_id", "customer_id", F.col("created_at").alias("at"))
    order_rows = file_stream(spark, orders, as_nullable(SHOP_SCHEMAS["shop_orders"]), max_files_per_trigger).select(
        F.lit(None).cast("long").alias("cart_id"), "customer_id", F.col("ordered_at").alias("at"))
    writer = union_all([cart_rows, order_rows]).writeStream.option("checkpointLocation", checkpoint).foreachBatch(_decide_batch(out.rstrip("/")))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_cart_reminders(spark: SparkSession, out: str) -> DataFrame:
    """Carts to remind of as things stand; a reminder goes again when its order arrives late."""
    decided = read_upserted(spark, f"{out.rstrip('/')}/reminders", ["cart_id"], REMINDER_SCHEMA)
    return decided.where("due").drop("due")


def cart_reminders_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the carts and orders tables through the reminders and return the current ones."""
    base = output_path(spark, "shop_stream_v1", "cart_reminders", root)
    query = run_cart_reminders(spark, os.path.join(root, "carts.parquet"), os.path.join(root, "shop_orders.parquet"), base + "/table", base + "/checkpoint")
    query.awaitTermination()
    return read_cart_reminders(spark, base + "/table")


CART_REMINDERS_STREAM_SQL = """
WITH c AS (SELECT DISTINCT cart_id, customer_id, created_at FROM carts)
SELECT cart_id, customer_id, created_at, created_at + INTERVAL 7 DAY AS remind_at FROM c
WHERE created_at + INTERVAL 7 DAY <= (SELECT max(ordered_at) FROM shop_orders)
  AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id AND o.ordered_at BETWEEN c.created_at AND c.created_at + INTERVAL 7 DAY)
"""
