"""Shipment state, delivery delay, reviews by delay, sessions and carts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyframe.functions.dates import month_of
from tallyframe.functions.text import clean_code, lower_code
from tallyframe.plans.shop_core import lines_once, orders_once
from tallyframe.session import output_path
from tallyframe.sinks import read_latest, write_version
from tallyframe.sources.schemas import (
    CANCELLED,
    CART_ABANDONED,
    CART_CONVERTED,
    CHANNELS,
    DELIVERED,
    DEVICES,
    SHIPMENT_STATUSES,
)
from tallyframe.sources.tables import Tables

# Part of the current-shipments location: bump it when the reduction changes,
# so a merge never folds the feed into a table built by other rules.
CURRENT_LAYOUT = "v2"

SHIPMENT_COLUMNS = ["shipment_id", "order_id", "carrier", "region", "status", "shipped_at",
                    "delivered_at", "delay_days"]


def shipment_progress(status: Column) -> Column:
    """Rank of a clean shipment status: preparing 1, in transit 2, delivered 3, other 0."""
    rank = F.lit(0)
    for i, s in reversed(list(enumerate(SHIPMENT_STATUSES, start=1))):
        rank = F.when(status == s, F.lit(i)).otherwise(rank)
    return rank


def current_shipments(feed: DataFrame) -> DataFrame:
    """Reduce a shipment status feed to one row per shipment, furthest status first.

    A delivery time counts only on a delivered row. Of rows equally far along the
    greatest stands, by status, delivery time, time shipped, delay, order, carrier and region.

    The reduction is ``max`` over (progress, row), an associative and
    commutative aggregate that combines map-side: splitting the feed into
    batches, reordering it or applying it twice gives the same table, and a
    row can never move a shipment back to an earlier status.
    """
    status = feed.withColumn("status", clean_code("status"))
    clean = status.withColumn("delivered_at", F.when(F.col("status") == DELIVERED, F.col("delivered_at")))
    compared = ["status", "delivered_at", "shipped_at", "delay_days", "order_id", "carrier", "region"]
    best = clean.groupBy("shipment_id").agg(
        F.max(F.struct(shipment_progress(F.col("status")).alias("_progress"), *compared)).alias("_best"))
    return best.select("shipment_id", "_best.*").select(*SHIPMENT_COLUMNS)


def merge_shipment_updates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert the shipment feed into the current-shipments table.

    The table is versioned: the new version is the reduction of the current
    version together with the feed, written to a fresh version folder, so a
    stop part way leaves the previous version current and a rerun gives the
    same table.
    """
    path = out or output_path(spark, "shop", f"shipments_current_{CURRENT_LAYOUT}", root)
    version, current = read_latest(spark, path)
    feed = Tables(spark, root).shipments
    merged = current_shipments(feed if current is None else current.unionByName(feed))
    return write_version(merged, path, version + 1)


MERGE_SHIPMENT_UPDATES_SQL = """
WITH s AS (SELECT shipment_id, order_id, carrier, region, nfc_normalize(trim(status)) AS status, shipped_at,
                  CASE WHEN nfc_normalize(trim(status)) = '배송완료' THEN delivered_at END AS delivered_at, delay_days FROM shipments),
r AS (SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY
        CASE status WHEN '배송완료' THEN 3 WHEN '배송중' THEN 2 WHEN '배송준비' THEN 1 ELSE 0 END DESC,
        status DESC NULLS LAST, delivered_at DESC NULLS LAST, shipped_at DESC NULLS LAST, delay_days DESC NULLS LAST,
        order_id DESC NULLS LAST, carrier DESC NULLS LAST, region DESC NULLS LAST) AS rn FROM s)
SELECT shipment_id, order_id, carrier, region, status, shipped_at, delivered_at, delay_days FROM r WHERE rn = 1
"""


def delivered_shipments(t: Tables) -> DataFrame:
    return (current_shipments(t.shipments).where(F.col("status") == DELIVERED)
            .withColumn("carrier", clean_code("carrier")).withColumn("region", clean_code("region")))


def delivery_delay_by_carrier_region(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, exact median and 90th percentile, slow share of delay per carrier and region.

    Quantiles are exact: delays are counted per distinct value, the running
    count over the (few) distinct values of each group gives the smallest
    delay whose cumulative share reaches 50% or 90%.
    """
    ships = delivered_shipments(Tables(spark, root))
    keys = ["carrier", "region"]
    per_value = ships.groupBy(*keys, "delay_days").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(*keys).orderBy("delay_days").rowsBetween(Window.unboundedPreceding, 0)
    totals = Window.partitionBy(*keys)
    cum = per_value.select(*keys, "delay_days", "_n",
                           F.sum("_n").over(upto).alias("_cum"), F.sum("_n").over(totals).alias("_total"))
    return cum.groupBy(*keys).agg(
        F.max("_total").alias("shipments"),
        (F.sum(F.col("delay_days").cast("long") * F.col("_n")) / F.max("_total")).alias("mean_delay"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_total"), F.col("delay_days"))).alias("median_delay"),
        F.min(F.when(F.col("_cum") * 10 >= F.col("_total") * 9, F.col("delay_days"))).alias("p90_delay"),
        (F.sum(F.when(F.col("delay_days") >= 6, F.col("_n")).otherwise(0)) / F.max("_total"))
        .alias("slow_share"))


SQL_CURRENT_SHIPMENTS = f"""
cur AS ({MERGE_SHIPMENT_UPDATES_SQL})
"""

DELIVERY_DELAY_BY_CARRIER_REGION_SQL = f"""
WITH {SQL_CURRENT_SHIPMENTS},
d AS (SELECT nfc_normalize(trim(carrier)) AS carrier, nfc_normalize(trim(region)) AS region, delay_days
      FROM cur WHERE status = '배송완료'),
v AS (SELECT carrier, region, delay_days, count(*) AS n FROM d GROUP BY 1, 2, 3),
c AS (SELECT *, sum(n) OVER (PARTITION BY carrier, region ORDER BY delay_days) AS cum,
             sum(n) OVER (PARTITION BY carrier, region) AS total FROM v)
SELECT carrier, region, max(total)::BIGINT AS shipments, sum(delay_days * n)::DOUBLE / max(total) AS mean_delay,
       min(delay_days) FILTER (WHERE cum * 2 >= total) AS median_delay,
       min(delay_days) FILTER (WHERE cum * 10 >= total * 9) AS p90_delay,
       coalesce(sum(n) FILTER (WHERE delay_days >= 6), 0)::DOUBLE / max(total) AS slow_share
FROM c GROUP BY 1, 2
"""


def delivery_delay_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier: exact count and approximate median and 90th percentile of delay.

    ``percentile_approx`` keeps a mergeable quantile sketch per group; with
    accuracy 1,000 the rank error is at most n/1,000, inside the 1% bound,
    and every answer is a delay present in the group.
    """
    ships = delivered_shipments(Tables(spark, root))
    return ships.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.percentile_approx("delay_days", 0.5, 1000).alias("approx_median"),
        F.percentile_approx("delay_days", 0.9, 1000).alias("approx_p90"))


def rating_by_delivery_delay(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating and low-rating share per delivery delay, null delay for unshipped orders.

    An order's delay comes from its current shipment; should an order have
    several, the furthest along (then the highest id) is taken.
    """
    t = Tables(spark, root)
    reviews = (t.reviews.where(F.col("rating").between(1, 5)).select("review_id", "order_line_id", "rating")
               .dropDuplicates(["review_id"]))
    lines = lines_once(t).select("order_line_id", "order_id")
    ships = current_shipments(t.shipments)
    per_order = ships.groupBy("order_id").agg(
        F.max(F.struct(shipment_progress(F.col("status")), F.col("shipment_id"), F.col("delay_days")))
        .alias("_s")).select("order_id", F.col("_s.delay_days").alias("delay_days"))
    rated = reviews.join(lines, "order_line_id").join(per_order, "order_id", "left")
    return rated.groupBy("delay_days").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("rating").alias("mean_rating"),
        (F.count_if(F.col("rating") <= 3) / F.count(F.lit(1))).alias("low_share"))


RATING_BY_DELIVERY_DELAY_SQL = f"""
WITH {SQL_CURRENT_SHIPMENTS},
rv AS (SELECT DISTINCT review_id, order_line_id, rating FROM reviews WHERE rating BETWEEN 1 AND 5),
l AS (SELECT DISTINCT order_line_id, order_id FROM order_lines)
SELECT c.delay_days, count(*) AS reviews, avg(rv.rating) AS mean_rating,
       (count(*) FILTER (WHERE rv.rating <= 3))::DOUBLE / count(*) AS low_share
FROM rv JOIN l USING (order_line_id) LEFT JOIN cur c USING (order_id) GROUP BY 1
"""


def orders_without_shipment(spark: SparkSession, root: str) -> DataFrame:
    """Live orders with no shipment row, and how many reviews their lines received."""
    t = Tables(spark, root)
    orders = (orders_once(t).select("order_id", clean_code("order_status").alias("order_status"))
              .where(F.col("order_status") != CANCELLED)
              .join(t.shipments.select("order_id").distinct(), "order_id", "left_anti"))
    reviewed = (t.reviews.dropDuplicates(["review_id"]).select("review_id", "order_line_id")
                .join(lines_once(t).select("order_line_id", "order_id"), "order_line_id")
                .groupBy("order_id").agg(F.count(F.lit(1)).alias("reviews")))
    return orders.join(reviewed, "order_id", "left").select(
        "order_id", "order_status", F.coalesce(F.col("reviews"), F.lit(0)).cast("long").alias("reviews"))


ORDERS_WITHOUT_SHIPMENT_SQL = """
WITH o AS (SELECT DISTINCT order_id, nfc_normalize(trim(order_status)) AS order_status FROM shop_orders),
rv AS (SELECT DISTINCT review_id, order_line_id FROM reviews),
l AS (SELECT DISTINCT order_line_id, order_id FROM order_lines),
r AS (SELECT l.order_id, count(*) AS n FROM rv JOIN l USING (order_line_id) GROUP BY 1)
SELECT o.order_id, o.order_status, coalesce(r.n, 0) AS reviews
FROM o LEFT JOIN r USING (order_id)
WHERE o.order_status <> '취소' AND o.order_id NOT IN (SELECT order_id FROM shipments WHERE order_id IS NOT NULL)
"""


def session_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Bounce and conversion of visit sessions by channel and device."""
    t = Tables(spark, root)
    # Copies of a session are identical: normalise and filter first, then de-duplicate.
    sessions = (t.sessions.select("session_id", lower_code("device").alias("device"),
                                  clean_code("channel").alias("channel"), "is_bounce", "did_order", "duration_sec")
                .where(F.col("device").isin(*DEVICES) & F.col("channel").isin(*CHANNELS))
                .dropDuplicates(["session_id"]))
    return sessions.groupBy("channel", "device").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.col("is_bounce").cast("long")).alias("bounces"),
        F.sum(F.col("did_order").cast("long")).alias("orders"),
        F.avg(F.when(F.col("duration_sec") >= 0, F.col("duration_sec"))).alias("mean_duration"),
    ).select("channel", "device", "sessions", "bounces", "orders",
             (F.col("bounces") / F.col("sessions")).alias("bounce_rate"),
             (F.col("orders") / F.col("sessions")).alias("conversion_rate"), "mean_duration")


SESSION_FUNNEL_SQL = """
WITH s AS (SELECT DISTINCT session_id, lower(trim(device)) AS device, nfc_normalize(trim(channel)) AS channel,
                  is_bounce, did_order, duration_sec FROM sessions)
SELECT channel, device, count(*) AS sessions, sum(is_bounce)::BIGINT AS bounces, sum(did_order)::BIGINT AS orders,
       sum(is_bounce)::DOUBLE / count(*) AS bounce_rate, sum(did_order)::DOUBLE / count(*) AS conversion_rate,
       avg(duration_sec) FILTER (WHERE duration_sec >= 0) AS mean_duration
FROM s WHERE device IN ('mobile', 'desktop', 'tablet') AND channel IN ('검색', 'SNS광고', '추천', '오가닉', '직접')
GROUP BY 1, 2
"""


def cart_abandonment(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cart abandonment rate and the list value left in abandoned carts."""
    t = Tables(spark, root)
    carts = t.carts.dropDuplicates(["cart_id"]).select(
        "cart_id", clean_code("status").alias("status"), month_of("created_at").alias("month"))
    values = (t.cart_lines.dropDuplicates(["cart_line_id"])
              .where(F.col("quantity").isNotNull())
              .join(t.products.select("product_id", "list_price"), "product_id")
              .groupBy("cart_id").agg(
                  F.sum(F.col("quantity").cast("long") * F.col("list_price").cast("long")).alias("_value")))
    abandoned = F.col("status") == CART_ABANDONED
    converted = F.col("status") == CART_CONVERTED
    agg = carts.join(values, "cart_id", "left").groupBy("month").agg(
        F.count(F.lit(1)).alias("carts"),
        F.count_if(abandoned).alias("abandoned"),
        F.count_if(converted).alias("converted"),
        F.coalesce(F.sum(F.when(abandoned, F.col("_value"))), F.lit(0)).cast("long").alias("abandoned_value"))
    decided = F.col("abandoned") + F.col("converted")
    return agg.select("month", "carts", "abandoned", "converted",
                      F.when(decided > 0, F.col("abandoned") / decided).alias("abandonment_rate"),
                      "abandoned_value")


CART_ABANDONMENT_SQL = """
WITH c AS (SELECT DISTINCT cart_id, nfc_normalize(trim(status)) AS status,
                  date_trunc('month', created_at)::DATE AS month FROM carts),
v AS (SELECT l.cart_id, sum(l.quantity::BIGINT * p.list_price) AS value
      FROM (SELECT DISTINCT * FROM cart_lines) l JOIN products p USING (product_id)
      WHERE l.quantity IS NOT NULL GROUP BY 1),
a AS (SELECT month, count(*) AS carts, count(*) FILTER (WHERE status = '이탈') AS abandoned,
             count(*) FILTER (WHERE status = '전환') AS converted,
             coalesce(sum(v.value) FILTER (WHERE status = '이탈'), 0)::BIGINT AS abandoned_value
      FROM c LEFT JOIN v USING (cart_id) GROUP BY 1)
SELECT month, carts, abandoned, converted,
       CASE WHEN abandoned + converted > 0 THEN abandoned::DOUBLE / (abandoned + converted) END AS abandonment_rate,
       abandoned_value
FROM a
"""


def carrier_on_time_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier and month shipped, the share of delivered shipments within the carrier's median delay.

    Shipments are reduced to their current state; only delivered ones count.
    A carrier's median is exact (the smallest delay reaching half of its
    delivered shipments, from per-value counts), taken over all months.
    """
    ships = delivered_shipments(Tables(spark, root)).select(
        "carrier", "delay_days", month_of("shipped_at").alias("month"))
    per_value = ships.groupBy("carrier", "delay_days").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy("carrier").orderBy("delay_days").rowsBetween(Window.unboundedPreceding, 0)
    medians = (per_value.select("carrier", "delay_days", F.sum("_n").over(upto).alias("_cum"),
                                F.sum("_n").over(Window.partitionBy("carrier")).alias("_total"))
               .groupBy("carrier").agg(
                   F.min(F.when(F.col("_cum") * 2 >= F.col("_total"), F.col("delay_days"))).alias("carrier_median")))
    return (ships.join(medians, "carrier").groupBy("carrier", "month", "carrier_median").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("delay_days") <= F.col("carrier_median")).alias("on_time"))
        .select("carrier", "month", "shipments", "on_time", (F.col("on_time") / F.col("shipments")).alias("on_time_rate"),
                "carrier_median"))


CARRIER_ON_TIME_RATE_BY_MONTH_SQL = f"""
WITH {SQL_CURRENT_SHIPMENTS},
d AS (SELECT nfc_normalize(trim(carrier)) AS carrier, delay_days, date_trunc('month', shipped_at)::DATE AS month
      FROM cur WHERE status = '배송완료'),
v AS (SELECT carrier, delay_days, count(*) AS n FROM d GROUP BY 1, 2),
c AS (SELECT *, sum(n) OVER (PARTITION BY carrier ORDER BY delay_days) AS cum,
             sum(n) OVER (PARTITION BY carrier) AS total FROM v),
m AS (SELECT carrier, min(delay_days) FILTER (WHERE cum * 2 >= total) AS carrier_median FROM c GROUP BY 1)
SELECT d.carrier, d.month, count(*) AS shipments, count(*) FILTER (WHERE d.delay_days <= m.carrier_median) AS on_time,
       (count(*) FILTER (WHERE d.delay_days <= m.carrier_median))::DOUBLE / count(*) AS on_time_rate, m.carrier_median
FROM d JOIN m USING (carrier) GROUP BY d.carrier, d.month, m.carrier_median
"""
