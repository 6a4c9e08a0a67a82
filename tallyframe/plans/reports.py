"""Reports across the shop: per day, per category level, per seller and month, and per pair of products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.dates import month_of
from tallyframe.functions.text import clean_code
from tallyframe.operators.pairs import count_pairs
from tallyframe.operators.quality import union_all
from tallyframe.operators.quantiles import exact_quantiles
from tallyframe.operators.tree import ancestors
from tallyframe.plans.shop_core import (
    SQL_COUNTED_LINES,
    SQL_RECONCILED_ORDERS,
    counted_lines,
    customers_once,
    line_seller,
    orders_once,
    reconciled_orders,
    sold_lines,
)
from tallyframe.session import output_path
from tallyframe.sinks import write_table
from tallyframe.sources.schemas import CANCELLED, RETURN_DONE
from tallyframe.sources.tables import Tables

_DAILY_COUNTS = ("sessions", "carts", "orders", "sales", "return_requests")


def daily_shop_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one row per calendar day: visits, carts, orders, sales and return requests, and sales of seven days.

    Every table is summed per day before the days meet. A day's sales also count on the
    six days after it, so the seven-day sum is a sum like the others and needs no
    window over all days. Days without activity have zeros.
    """
    t = Tables(spark, root)
    orders = reconciled_orders(t).where(F.col("order_status") != CANCELLED)
    count = F.count(F.lit(1))
    facts = {
        "sessions": (t.sessions.dropDuplicates(["session_id"]), "started_at", {"sessions": count}),
        "carts": (t.carts.dropDuplicates(["cart_id"]), "created_at", {"carts": count}),
        "orders": (orders, "ordered_at", {"orders": count, "sales": F.sum("total_amount")}),
        "requests": (t.return_requests.dropDuplicates(["return_id"]), "requested_at", {"return_requests": count}),
    }
    daily = union_all(
        df.groupBy(F.to_date(time).alias("day")).agg(*[v.alias(k) for k, v in sums.items()]).where(F.col("day").isNotNull())
        .select("day", *[F.col(c) if c in sums else F.lit(0).cast("long").alias(c) for c in _DAILY_COUNTS])
        for df, time, sums in facts.values())
    # One row per day and table from here on.
    daily = write_table(daily, output_path(spark, "shop", "daily_sums", root))
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    zeros = [F.lit(0).cast("long").alias(c) for c in (*_DAILY_COUNTS, "sales_7d")]
    quiet = span.select(F.explode(F.sequence("first", "last")).alias("day"), *zeros)
    of_week = F.explode(F.sequence(F.lit(0), F.lit(6)))
    after = daily.where("sales != 0").select("day", F.col("sales").alias("sales_7d"), of_week.alias("later")).select(
        F.date_add("day", F.col("later")).alias("day"), *zeros[:-1], "sales_7d").where(F.col("day") <= daily.select(F.max("day")).scalar())
    days = union_all([quiet, after, daily.select("day", *_DAILY_COUNTS, zeros[-1])]).groupBy("day").agg(
        *[F.sum(c).alias(c) for c in (*_DAILY_COUNTS, "sales_7d")])
    columns = ["day", "sessions", "carts", "orders", "sales", "return_requests", "sales_7d"]
    return write_table(days.select(*columns), out or output_path(spark, "shop", "daily_report", root))


DAILY_SHOP_REPORT_SQL = f"""
WITH {SQL_RECONCILED_ORDERS},
f AS (SELECT started_at::DATE AS day, 1 AS s, 0 AS c, 0 AS o, 0 AS v, 0 AS r FROM (SELECT DISTINCT session_id, started_at FROM sessions)
  UNION ALL SELECT created_at::DATE, 0, 1, 0, 0, 0 FROM (SELECT DISTINCT cart_id, created_at FROM carts)
  UNION ALL SELECT ordered_at::DATE, 0, 0, 1, total_amount, 0 FROM recon WHERE order_status <> '취소'
  UNION ALL SELECT requested_at::DATE, 0, 0, 0, 0, 1 FROM (SELECT DISTINCT return_id, requested_at FROM return_requests)),
d AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM f),
a AS (SELECT d.day, coalesce(sum(s), 0)::BIGINT AS sessions, coalesce(sum(c), 0)::BIGINT AS carts, coalesce(sum(o), 0)::BIGINT AS orders,
             coalesce(sum(v), 0)::BIGINT AS sales, coalesce(sum(r), 0)::BIGINT AS return_requests
      FROM d LEFT JOIN f USING (day) GROUP BY 1)
SELECT *, (sum(sales) OVER (ORDER BY day ROWS 6 PRECEDING))::BIGINT AS sales_7d FROM a
"""


def category_margin_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Units, revenue, cost and margin of every category, all categories below it included.

    Lines are summed per product, then per category, and each category's sums go once
    to every category above it. Categories without sales have zeros.
    """
    t = Tables(spark, root)
    units = F.sum(F.col("quantity").cast("long"))
    per_product = sold_lines(t).groupBy("product_id").agg(units.alias("units"), F.sum("revenue").alias("revenue"))
    products = t.products.select("product_id", "category_id", F.col("cost").cast("long").alias("unit_cost"))
    sums = [F.sum(c).alias(c) for c in ("units", "revenue", "cost")]
    per_category = per_product.join(products, "product_id").withColumn("cost", F.col("units") * F.col("unit_cost")).groupBy("category_id").agg(*sums)
    rolled = per_category.join(ancestors(t.categories, "category_id", "parent_id"), "category_id").groupBy(
        F.col("ancestor").alias("category_id")).agg(*sums)
    filled = t.categories.select("category_id", "name").join(rolled, "category_id", "left").fillna(0, ["units", "revenue", "cost"])
    margin = F.col("revenue") - F.col("cost")
    return filled.select("category_id", "name", "units", "revenue", "cost", margin.alias("margin"),
                         F.when(F.col("revenue") != 0, margin / F.col("revenue")).alias("margin_rate"))


CATEGORY_MARGIN_ROLLUP_SQL = f"""
WITH RECURSIVE up(category_id, ancestor, next, seen) AS (
  SELECT category_id, category_id, parent_id, [category_id] FROM categories
  UNION ALL
  SELECT u.category_id, c.category_id, c.parent_id, list_append(u.seen, c.category_id)
  FROM up u JOIN categories c ON c.category_id = u.next WHERE NOT list_contains(u.seen, c.category_id)),
{SQL_COUNTED_LINES},
a AS (SELECT up.ancestor AS category_id, sum(l.quantity)::BIGINT AS units, sum(l.revenue)::BIGINT AS revenue,
             sum(l.quantity::BIGINT * p.cost)::BIGINT AS cost
      FROM counted l JOIN products p USING (product_id) JOIN up ON up.category_id = p.category_id GROUP BY 1)
SELECT c.category_id, c.name, coalesce(units, 0) AS units, coalesce(revenue, 0) AS revenue, coalesce(cost, 0) AS cost,
       coalesce(revenue, 0) - coalesce(cost, 0) AS margin, (revenue - cost)::DOUBLE / nullif(revenue, 0) AS margin_rate
FROM categories c LEFT JOIN a USING (category_id)
"""


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance.

    A product counts once per order. ``lift`` is 1 where two products meet as often as
    if customers chose them independently.
    """
    t = Tables(spark, root)
    live = (t.order_lines.select("order_id", "product_id", clean_code("item_status").alias("item_status"))
            .where(F.col("item_status") != CANCELLED).select("order_id", "product_id").distinct()
            .join(t.products.select("product_id"), "product_id"))
    baskets = write_table(live, output_path(spark, "shop", "order_products", root))
    totals = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    pairs = count_pairs(baskets, "order_id", "product_id")
    for side in ("a", "b"):
        pairs = pairs.join(totals.select(F.col("product_id").alias(f"item_{side}"), F.col("orders").alias(f"orders_{side}")), f"item_{side}")
    n_orders = baskets.select(F.count_distinct("order_id")).scalar()
    return pairs.select(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), F.col("groups").alias("pair_orders"),
                        "orders_a", "orders_b",
                        (F.col("groups").cast("double") * n_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines
           WHERE nfc_normalize(trim(item_status)) <> '취소' AND product_id IN (SELECT product_id FROM products)),
n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS pair_orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT p.*, na.orders AS orders_a, nb.orders AS orders_b,
       p.pair_orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (na.orders::DOUBLE * nb.orders) AS lift
FROM p JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
"""


def settle_sellers_by_month(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write what each seller is owed per month: value sold, less refunds completed in that month.

    Sales fall in the month of the order and refunds in that of the request. Refunds
    are summed per line and month first and then join the counted lines, so refunds of
    lines that do not count are left out and every line is read once.
    """
    t = Tables(spark, root)
    refunds = (t.return_requests.select("return_id", "order_line_id", "refund_amount", month_of("requested_at").alias("month"),
                                        clean_code("status").alias("status"))
               .where(F.col("status") == RETURN_DONE).dropDuplicates(["return_id"]).groupBy("order_line_id", "month")
               .agg(F.coalesce(F.sum(F.col("refund_amount").cast("long")), F.lit(0)).alias("refunds"))
               .groupBy("order_line_id").agg(F.collect_list(F.struct("month", F.lit(0).cast("long").alias("lines"), F.lit(0).cast("long").alias("sales"),
                                                                     "refunds")).alias("returned")))
    lines = (counted_lines(t, ("seller_id",)).join(orders_once(t).select("order_id", month_of("ordered_at").alias("month")), "order_id")
             .join(refunds, "order_line_id", "left"))
    sold = F.array(F.struct("month", F.lit(1).cast("long").alias("lines"), F.col("revenue").alias("sales"), F.lit(0).cast("long").alias("refunds")))
    entries = lines.select(line_seller().alias("seller_id"), F.inline(F.when(F.col("returned").isNull(), sold).otherwise(F.concat(sold, "returned"))))
    ledger = entries.groupBy("seller_id", "month").agg(*[F.sum(c).alias(c) for c in ("lines", "sales", "refunds")])
    return write_table(ledger.withColumn("payout", F.col("sales") - F.col("refunds")), out or output_path(spark, "shop", "seller_settlement", root))


SETTLE_SELLERS_BY_MONTH_SQL = f"""
WITH {SQL_COUNTED_LINES},
o AS (SELECT DISTINCT order_id, ordered_at FROM shop_orders),
l AS (SELECT c.order_line_id, coalesce(c.seller_id, p.seller_id) AS seller_id, date_trunc('month', o.ordered_at)::DATE AS month, c.revenue
      FROM counted c JOIN products p USING (product_id) JOIN o USING (order_id)),
q AS (SELECT DISTINCT return_id, order_line_id, requested_at, refund_amount FROM return_requests WHERE nfc_normalize(trim(status)) = '완료'),
e AS (SELECT seller_id, month, 1 AS n, revenue AS s, 0 AS r FROM l
      UNION ALL SELECT seller_id, date_trunc('month', requested_at)::DATE, 0, 0, refund_amount FROM q JOIN l USING (order_line_id))
SELECT seller_id, month, sum(n)::BIGINT AS lines, sum(s)::BIGINT AS sales, coalesce(sum(r), 0)::BIGINT AS refunds,
       (sum(s) - coalesce(sum(r), 0))::BIGINT AS payout
FROM e GROUP BY 1, 2
"""


def order_value_quantiles_by_grade(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and 90th percentile of order value per customer grade, over orders that are not cancelled."""
    t = Tables(spark, root)
    grades = customers_once(t).select("customer_id", clean_code("grade").alias("grade"))
    orders = reconciled_orders(t).where(F.col("order_status") != CANCELLED).select("customer_id", "total_amount")
    values = write_table(orders.join(grades, "customer_id").select("grade", "total_amount"), output_path(spark, "shop", "order_values", root))
    found = exact_quantiles(values, ["grade"], "total_amount", {"median_total": (1, 2), "p90_total": (9, 10)})
    return found.select("grade", F.col("rows").alias("orders"), "median_total", "p90_total")


ORDER_VALUE_QUANTILES_BY_GRADE_SQL = f"""
WITH {SQL_RECONCILED_ORDERS},
c AS (SELECT DISTINCT customer_id, nfc_normalize(trim(grade)) AS grade FROM customers)
SELECT grade, count(*) AS orders, quantile_disc(total_amount, 0.5) AS median_total, quantile_disc(total_amount, 0.9) AS p90_total
FROM recon JOIN c USING (customer_id) WHERE order_status <> '취소' GROUP BY 1
"""
