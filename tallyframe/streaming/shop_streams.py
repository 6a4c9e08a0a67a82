"""Streaming jobs over the shop feeds.

Both jobs count each key once however often it arrives: the stream keeps the
keys it has seen in its state store (no watermark, because late rows must
still count), aggregates in update mode and upserts the touched groups with
an idempotent sink. The checkpoint holds offsets and state, so a restart
resumes without losing or double counting rows. For large state, run with the
RocksDB state store provider.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.text import clean_code
from tallyframe.plans.shop_core import counts_toward_revenue
from tallyframe.session import output_path
from tallyframe.sources.schemas import SHOP_SCHEMAS, as_nullable
from tallyframe.sources.tables import read_table
from tallyframe.streaming.feeds import file_stream, read_upserted, upsert_batches

SESSION_FUNNEL_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("channel", T.StringType()),
    T.StructField("sessions", T.LongType()),
    T.StructField("bounces", T.LongType()),
    T.StructField("orders", T.LongType()),
])

# Part of the checkpoint and table location: bump it whenever a stream's
# stateful plan changes, so a restart never reads state of another layout.
STATE_LAYOUT = "v1"

ORDER_TOTALS_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("counted_lines", T.LongType()),
    T.StructField("items_amount", T.LongType()),
    T.StructField("discount_amount", T.LongType()),
])


def _run(query_df: DataFrame, out: str, keys: list[str], schema: T.StructType, checkpoint: str, available_now: bool):
    writer = (query_df.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_batches(out, keys, schema)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def session_funnel_updates(spark: SparkSession, source: str) -> DataFrame:
    """Streaming daily session, bounce and order counts per channel."""
    sessions = file_stream(spark, source, as_nullable(SHOP_SCHEMAS["sessions"]))
    distinct = sessions.dropDuplicates(["session_id"]).select(
        F.to_date("started_at").alias("day"), clean_code("channel").alias("channel"),
        "is_bounce", "did_order")
    return distinct.groupBy("day", "channel").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.col("is_bounce").cast("long")).alias("bounces"),
        F.sum(F.col("did_order").cast("long")).alias("orders"))


def run_session_funnel_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                              available_now: bool = True):
    """Start the session funnel stream from ``source``; returns the streaming query."""
    return _run(session_funnel_updates(spark, source), out, ["day", "channel"], SESSION_FUNNEL_SCHEMA, checkpoint, available_now)


def read_session_funnel(spark: SparkSession, out: str) -> DataFrame:
    return read_upserted(spark, out, ["day", "channel"], SESSION_FUNNEL_SCHEMA)


def session_funnel_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the sessions table through the funnel counts and return the current table."""
    base = output_path(spark, f"shop_stream_{STATE_LAYOUT}", "session_funnel", root)
    query = run_session_funnel_stream(spark, os.path.join(root, "sessions.parquet"),
                                      base + "/table", base + "/checkpoint")
    query.awaitTermination()
    return read_session_funnel(spark, base + "/table")


def order_totals_updates(spark: SparkSession, source: str, products: DataFrame) -> DataFrame:
    """Streaming per-order counted-line, item and discount totals.

    Lines are joined with the static catalogue (broadcast when it is small,
    as measured by adaptive execution) to decide whether they count.
    """
    lines = file_stream(spark, source, as_nullable(SHOP_SCHEMAS["order_lines"])).dropDuplicates(["order_line_id"])
    known = products.select("product_id", F.lit(True).alias("_known"))
    flagged = (lines.withColumn("item_status", clean_code("item_status"))
               .join(known, "product_id", "left"))
    counted = F.coalesce(counts_toward_revenue(F.col("item_status")) & F.col("_known"), F.lit(False))
    zero = F.lit(0).cast("long")
    return flagged.groupBy("order_id").agg(
        F.count_if(counted).alias("counted_lines"),
        F.sum(F.when(counted, F.col("quantity").cast("long") * F.col("unit_price").cast("long"))
              .otherwise(zero)).alias("items_amount"),
        F.sum(F.when(counted, F.col("item_discount").cast("long")).otherwise(zero)).alias("discount_amount"))


def run_order_totals_stream(spark: SparkSession, source: str, products: DataFrame, out: str,
                            checkpoint: str, available_now: bool = True):
    """Start the order totals stream from ``source``; returns the streaming query."""
    return _run(order_totals_updates(spark, source, products), out, ["order_id"], ORDER_TOTALS_SCHEMA, checkpoint, available_now)


def read_order_totals(spark: SparkSession, out: str) -> DataFrame:
    return read_upserted(spark, out, ["order_id"], ORDER_TOTALS_SCHEMA)


def order_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the order lines table into per-order totals and return the current table."""
    base = output_path(spark, f"shop_stream_{STATE_LAYOUT}", "order_totals", root)
    query = run_order_totals_stream(spark, os.path.join(root, "order_lines.parquet"),
                                    read_table(spark, root, "products"),
                                    base + "/table", base + "/checkpoint")
    query.awaitTermination()
    return read_order_totals(spark, base + "/table")


SESSION_FUNNEL_STREAM_SQL = """
SELECT started_at::DATE AS day, nfc_normalize(trim(channel)) AS channel, count(*) AS sessions,
       sum(is_bounce)::BIGINT AS bounces, sum(did_order)::BIGINT AS orders
FROM (SELECT DISTINCT * FROM sessions) GROUP BY 1, 2
"""

ORDER_TOTALS_STREAM_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
f AS (SELECT order_id, quantity, unit_price, item_discount,
             coalesce(nfc_normalize(trim(item_status)) <> '취소' AND quantity >= 1 AND unit_price IS NOT NULL
                      AND product_id IN (SELECT product_id FROM products), false) AS c FROM l)
SELECT order_id, count(*) FILTER (WHERE c) AS counted_lines,
       coalesce(sum(quantity::BIGINT * unit_price) FILTER (WHERE c), 0)::BIGINT AS items_amount,
       coalesce(sum(item_discount) FILTER (WHERE c), 0)::BIGINT AS discount_amount
FROM f GROUP BY 1
"""
