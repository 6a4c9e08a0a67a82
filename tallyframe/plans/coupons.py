"""Coupons: what they bring, whether their terms were kept, and sales while they were valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.intervals import match_periods
from tallyframe.plans.shop_core import SQL_RECONCILED_ORDERS, reconciled_orders
from tallyframe.session import output_path
from tallyframe.sinks import write_table
from tallyframe.sources.schemas import CANCELLED
from tallyframe.sources.tables import Tables

UNKNOWN_COUPON = "unknown"  # type of coupons that the catalogue lacks


def redemptions_once(t: Tables) -> DataFrame:
    return t.coupon_redemptions.dropDuplicates(["redemption_id"])


def coupon_roi(spark: SparkSession, root: str) -> DataFrame:
    """One row per coupon type, and one (``coupon_type`` null) for orders without coupons.

    Cancelled orders are left out. Redemptions are summed per order before the
    join, so an order with several coupons counts once; its type is the
    smallest type among them. ``revenue_per_discount_won`` is the revenue of
    coupon orders per won of coupon discount; ``value_vs_no_coupon`` compares
    the mean order value with that of orders without coupons (a value above 0
    suggests coupons went to orders that were large anyway).
    """
    t = Tables(spark, root)
    live = reconciled_orders(t).where(F.col("order_status") != CANCELLED).select("order_id", "total_amount")
    per_order = (redemptions_once(t).join(t.coupons.select("coupon_id", "discount_type"), "coupon_id", "left")
                 .groupBy("order_id").agg(F.sum(F.col("discount_applied").cast("long")).alias("_coupon_discount"),
                                          F.min(F.coalesce("discount_type", F.lit(UNKNOWN_COUPON))).alias("coupon_type")))
    groups = live.join(per_order, "order_id", "left").groupBy("coupon_type").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"), F.avg("total_amount").alias("mean_order_value"),
        F.coalesce(F.sum("_coupon_discount"), F.lit(0)).alias("coupon_discount"))
    # A handful of rows, of which one sets the others' standard.
    groups = write_table(groups, output_path(spark, "shop", "coupon_types", root))
    baseline = groups.where("coupon_type is null").select(F.max("mean_order_value")).scalar()
    return groups.select(
        "coupon_type", "orders", "revenue", "mean_order_value", "coupon_discount",
        F.when(F.col("coupon_discount") > 0, F.col("revenue") / F.col("coupon_discount")).alias("revenue_per_discount_won"),
        F.when(F.col("coupon_type").isNotNull() & (baseline > 0), F.col("mean_order_value") / baseline - 1).alias("value_vs_no_coupon"))


COUPON_ROI_SQL = f"""
WITH {SQL_RECONCILED_ORDERS},
po AS (SELECT r.order_id, sum(r.discount_applied) AS d, min(coalesce(c.discount_type, 'unknown')) AS coupon_type
       FROM (SELECT DISTINCT * FROM coupon_redemptions) r LEFT JOIN coupons c USING (coupon_id) GROUP BY 1),
j AS (SELECT l.order_id, l.total_amount, po.d, po.coupon_type FROM recon l LEFT JOIN po USING (order_id) WHERE order_status <> '취소'),
base AS (SELECT avg(total_amount) AS b FROM j WHERE coupon_type IS NULL),
g AS (SELECT coupon_type, count(*) AS orders, sum(total_amount)::BIGINT AS revenue, avg(total_amount) AS mean_order_value,
             coalesce(sum(d), 0)::BIGINT AS coupon_discount FROM j GROUP BY 1)
SELECT g.*, CASE WHEN coupon_discount > 0 THEN revenue::DOUBLE / coupon_discount END AS revenue_per_discount_won,
       CASE WHEN coupon_type IS NOT NULL AND base.b > 0 THEN mean_order_value / base.b - 1 END AS value_vs_no_coupon
FROM g, base
"""


def coupon_rule_check(spark: SparkSession, root: str) -> DataFrame:
    """Redemptions that break the coupon's terms, one row per redemption and issue.

    A coupon is valid on its first and last day and on those between. What the order
    is worth is its items before discounts.
    """
    t = Tables(spark, root)
    coupons = t.coupons.select("coupon_id", "valid_from", "valid_to", "min_spend", F.lit(True).alias("_coupon"))
    orders = reconciled_orders(t).select("order_id", "items_amount")
    used = redemptions_once(t).join(coupons, "coupon_id", "left").join(orders, "order_id", "left")
    day = F.to_date("redeemed_at")
    issues = F.array(F.when(F.col("_coupon").isNull(), F.lit("unknown_coupon")), F.when(F.col("items_amount").isNull(), F.lit("unknown_order")),
                     F.when((day < F.col("valid_from")) | (day > F.col("valid_to")), F.lit("outside_validity")),
                     F.when(F.col("items_amount") < F.col("min_spend"), F.lit("below_min_spend")))
    return used.select("redemption_id", F.explode(F.array_compact(issues)).alias("issue"), "coupon_id", "order_id")


COUPON_RULE_CHECK_SQL = f"""
WITH {SQL_RECONCILED_ORDERS},
u AS (SELECT r.*, c.coupon_id IS NOT NULL AS known, c.valid_from, c.valid_to, c.min_spend, o.items_amount
      FROM (SELECT DISTINCT * FROM coupon_redemptions) r LEFT JOIN coupons c USING (coupon_id) LEFT JOIN recon o USING (order_id))
SELECT redemption_id, 'unknown_coupon' AS issue, coupon_id, order_id FROM u WHERE NOT known
UNION ALL SELECT redemption_id, 'unknown_order', coupon_id, order_id FROM u WHERE items_amount IS NULL
UNION ALL SELECT redemption_id, 'outside_validity', coupon_id, order_id FROM u WHERE redeemed_at::DATE NOT BETWEEN valid_from AND valid_to
UNION ALL SELECT redemption_id, 'below_min_spend', coupon_id, order_id FROM u WHERE items_amount < min_spend
"""


def coupon_period_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per coupon, the shop's sales a day while it was valid and on all other days, to see what promotions move.

    Sales are those of orders that are not cancelled, summed per day before the days
    meet the periods; ``effect`` is the ratio of the two daily means. Only days from
    the shop's first to its last order count. Coupons never valid then have no row.
    """
    t = Tables(spark, root)
    daily = reconciled_orders(t).where(F.col("order_status") != CANCELLED).groupBy(F.unix_date(F.to_date("ordered_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("sales"))
    daily = write_table(daily, output_path(spark, "shop", "coupon_days", root))
    span = daily.select(F.min("day").alias("first"), F.max("day").alias("last"), F.sum("sales").alias("sales"))
    first, last, total = (span.select(c).scalar() for c in ("first", "last", "sales"))
    periods = t.coupons.select("coupon_id", F.greatest(F.unix_date("valid_from"), first).alias("start"), F.least(F.unix_date("valid_to"), last).alias("end"))
    inside = match_periods(daily, "day", periods, "start", "end").groupBy("coupon_id", "start", "end").agg(
        F.sum("orders").alias("orders"), F.sum("sales").alias("sales"))
    days = (F.col("end") - F.col("start") + 1).alias("days")
    means = inside.select("coupon_id", days, "orders", "sales", (F.col("sales") / days).alias("daily_sales"),
                          F.try_divide(total - F.col("sales"), last - first + 1 - days).alias("daily_sales_outside"))
    return means.withColumn("effect", F.try_divide("daily_sales", "daily_sales_outside"))


COUPON_PERIOD_SALES_SQL = f"""
WITH {SQL_RECONCILED_ORDERS},
d AS (SELECT ordered_at::DATE AS day, total_amount FROM recon WHERE order_status <> '취소'),
s AS (SELECT min(day) AS first, max(day) AS last, sum(total_amount) AS total FROM d),
p AS (SELECT coupon_id, greatest(valid_from, first) AS a, least(valid_to, last) AS b, first, last, total FROM coupons, s),
i AS (SELECT coupon_id, b - a + 1 AS days, count(*) AS orders, sum(total_amount)::BIGINT AS sales, any_value(total) AS total,
             any_value(last - first) + 1 AS all_days FROM p JOIN d ON day BETWEEN a AND b GROUP BY 1, 2)
SELECT coupon_id, days::INT AS days, orders, sales, sales::DOUBLE / days AS daily_sales,
       (total - sales)::DOUBLE / nullif(all_days - days, 0) AS daily_sales_outside,
       (sales::DOUBLE / days) / nullif((total - sales)::DOUBLE / nullif(all_days - days, 0), 0) AS effect
FROM i
"""
