"""Product, seller, brand and category jobs over counted order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyframe.functions.dates import month_of, quarter_of
from tallyframe.functions.text import accent_free_key, clean_code
from tallyframe.operators.ordering import global_positions
from tallyframe.operators.subquery import (
    above_global_mean,
    exact_gt_mean,
    never_used,
    top_k_with_ties,
    top_with_ties,
)
from tallyframe.operators.tree import walk_to_root
from tallyframe.plans.shop_core import (
    SQL_COUNTED_LINES,
    counted_lines,
    line_seller,
    lines_once,
    orders_once,
    sold_lines,
)
from tallyframe.session import output_path
from tallyframe.sinks import write_table
from tallyframe.sources.schemas import CANCELLED, NORMAL, RETURN_REJECTED, RETURNED
from tallyframe.sources.tables import Tables


def category_roots(t: Tables) -> DataFrame:
    """``category_id`` -> ``root_id``, its depth-1 ancestor, for categories that have one.

    The walk follows parents to a category without one. Categories whose walk
    ends below depth one (a broken link higher up) or fails have no row, so
    inner joins leave their lines out of per-root results and left joins give
    a null root.
    """
    walked = walk_to_root(t.categories, "category_id", "parent_id", "name").select("category_id", "root_id")
    depths = t.categories.select(F.col("category_id").alias("root_id"), F.col("depth").alias("_root_depth"))
    return walked.join(depths, "root_id").where(F.col("_root_depth") == 1).select("category_id", "root_id")


def category_paths(spark: SparkSession, root: str) -> DataFrame:
    """Each category's level, root and ' > '-joined path of names from the root."""
    return walk_to_root(Tables(spark, root).categories, "category_id", "parent_id", "name")


CATEGORY_PATHS_SQL = """
WITH RECURSIVE walk(category_id, cur, parent, level, path, seen, bad) AS (
  SELECT category_id, category_id, parent_id, 1, name, [category_id], false FROM categories
  UNION ALL
  SELECT w.category_id, c.category_id, c.parent_id, w.level + 1, c.name || ' > ' || w.path,
         list_append(w.seen, c.category_id), list_contains(w.seen, c.category_id)
  FROM walk w JOIN categories c ON c.category_id = w.parent
  WHERE w.parent IS NOT NULL AND NOT w.bad),
ends AS (SELECT * FROM walk WHERE parent IS NULL AND NOT bad)
SELECT c.category_id, e.level::INT AS level, e.cur AS root_id, e.path
FROM categories c LEFT JOIN ends e USING (category_id)
"""


def product_revenue(t: Tables) -> DataFrame:
    """Revenue per catalogue product, summed before the catalogue joins so that a hot product is one row there."""
    sums = sold_lines(t).groupBy("product_id").agg(F.sum("revenue").alias("revenue"))
    # An inner join: Spark would push a semi-join below the sums.
    return sums.join(t.products.select("product_id"), "product_id")


def product_margin(spark: SparkSession, root: str) -> DataFrame:
    """Units, revenue, cost, margin and margin rate per product from its counted lines."""
    t = Tables(spark, root)
    sums = sold_lines(t).groupBy("product_id").agg(
        F.sum(F.col("quantity").cast("long")).alias("units"), F.sum("revenue").alias("revenue"))
    agg = sums.join(t.products.select("product_id", "category_id", F.col("cost").alias("_unit_cost")), "product_id").withColumn(
        "cost", F.col("units") * F.col("_unit_cost").cast("long"))
    return agg.select(
        "product_id", "category_id", "units", "revenue", "cost",
        (F.col("revenue") - F.col("cost")).alias("margin"),
        F.when(F.col("revenue") != 0, (F.col("revenue") - F.col("cost")) / F.col("revenue"))
         .alias("margin_rate"))


PRODUCT_MARGIN_SQL = f"""
WITH {SQL_COUNTED_LINES}
SELECT l.product_id, p.category_id, sum(l.quantity)::BIGINT AS units, sum(l.revenue)::BIGINT AS revenue,
       sum(l.quantity::BIGINT * p.cost)::BIGINT AS cost,
       (sum(l.revenue) - sum(l.quantity::BIGINT * p.cost))::BIGINT AS margin,
       CASE WHEN sum(l.revenue) <> 0
            THEN (sum(l.revenue) - sum(l.quantity::BIGINT * p.cost))::DOUBLE / sum(l.revenue) END AS margin_rate
FROM counted l JOIN products p USING (product_id) GROUP BY l.product_id, p.category_id
"""


def seller_revenue(t: Tables) -> DataFrame:
    lines = counted_lines(t, ("seller_id",))
    return lines.groupBy(line_seller().alias("seller_id")).agg(F.sum("revenue").alias("revenue"))


_SQL_SELLER_REVENUE = """
sr AS (SELECT coalesce(l.seller_id, p.seller_id) AS seller_id, sum(l.revenue)::BIGINT AS revenue
       FROM counted l JOIN products p USING (product_id) GROUP BY 1)
"""


def sellers_above_mean_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Sellers whose revenue exceeds the mean revenue of sellers with counted lines."""
    return above_global_mean(seller_revenue(Tables(spark, root)), "revenue")


SELLERS_ABOVE_MEAN_REVENUE_SQL = f"""
WITH {SQL_COUNTED_LINES}, {_SQL_SELLER_REVENUE}
SELECT seller_id, revenue FROM sr
WHERE revenue::HUGEINT * (SELECT count(*) FROM sr) > (SELECT sum(revenue) FROM sr)
"""


def seller_pareto(spark: SparkSession, root: str) -> DataFrame:
    """Sellers ranked by revenue with cumulative share and the 80% head marked."""
    sellers = seller_revenue(Tables(spark, root))
    ranked = global_positions(sellers, [F.col("revenue").desc(), F.col("seller_id").asc()],
                              position_col="rank", running={"_cum": "revenue"})
    total = ranked.select(F.sum("revenue")).scalar()  # from the stored ranks, not from the lines again
    before = (F.col("_cum") - F.col("revenue")).cast("decimal(38,0)")
    return ranked.select(
        "seller_id", "revenue", F.col("rank").cast("int"),
        F.try_divide(F.col("_cum"), total).cast("double").alias("cumulative_share"),
        (before * 10 < total.cast("decimal(38,0)") * 8).alias("in_head"))


SELLER_PARETO_SQL = f"""
WITH {SQL_COUNTED_LINES}, {_SQL_SELLER_REVENUE},
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, seller_id) AS rank,
             sum(revenue) OVER (ORDER BY revenue DESC, seller_id ROWS UNBOUNDED PRECEDING) AS cum FROM sr)
SELECT seller_id, revenue, rank::INT AS rank, cum::DOUBLE / (SELECT sum(revenue) FROM sr) AS cumulative_share,
       (cum - revenue) * 10 < (SELECT sum(revenue) FROM sr) * 8 AS in_head
FROM r
"""


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten products with the highest revenue, every product tied at the cut kept."""
    return top_k_with_ties(product_revenue(Tables(spark, root)), "revenue", 10).select(
        "product_id", "revenue", "rank")


TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH {SQL_COUNTED_LINES},
pr AS (SELECT product_id, sum(revenue)::BIGINT AS revenue FROM counted GROUP BY 1),
r AS (SELECT product_id, revenue, (rank() OVER (ORDER BY revenue DESC))::INT AS rank FROM pr)
SELECT * FROM r WHERE rank <= 10
"""


def brand_revenue_collated(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per brand, spellings differing in case, accents or spaces merged."""
    t = Tables(spark, root)
    products = t.products.select("product_id", accent_free_key("brand").alias("brand_key"))
    revenue = product_revenue(t)
    return (products.join(revenue, "product_id", "left").groupBy("brand_key").agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("long").alias("revenue")))


BRAND_REVENUE_COLLATED_SQL = f"""
WITH {SQL_COUNTED_LINES},
pr AS (SELECT product_id, sum(revenue) AS revenue FROM counted GROUP BY 1)
SELECT lower(strip_accents(trim(p.brand))) AS brand_key, count(*) AS products,
       coalesce(sum(pr.revenue), 0)::BIGINT AS revenue
FROM products p LEFT JOIN pr USING (product_id) GROUP BY 1
"""


def products_never_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue products that no order line names."""
    t = Tables(spark, root)
    return never_used(t.products.select("product_id", "product_name"), "product_id", t.order_lines, "product_id")


PRODUCTS_NEVER_ORDERED_SQL = """
SELECT product_id, product_name FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.product_id = p.product_id)
"""


def rated_reviews(t: Tables) -> DataFrame:
    """Distinct reviews with a rating within 1..5 (filtered before de-duplication: copies are identical)."""
    return t.reviews.where(F.col("rating").between(1, 5)).dropDuplicates(["review_id"])


def products_above_mean_rating(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue products whose mean rating exceeds the mean of all ratings (exact)."""
    t = Tables(spark, root)
    reviews = rated_reviews(t)
    total = reviews.select(F.sum(F.col("rating").cast("long"))).scalar()
    count = reviews.select(F.count(F.lit(1))).scalar()
    per_product = (reviews.groupBy("product_id").agg(F.sum(F.col("rating").cast("long")).alias("_sum"),
                                                     F.count(F.lit(1)).alias("review_count"))
                   .join(t.products.select("product_id"), "product_id"))
    above = per_product.where(
        F.col("_sum").cast("decimal(38,0)") * count > total.cast("decimal(38,0)") * F.col("review_count"))
    return above.select("product_id", (F.col("_sum") / F.col("review_count")).alias("mean_rating"),
                        "review_count")


_SQL_RATED = """
rv AS (SELECT DISTINCT * FROM reviews),
rated AS (SELECT * FROM rv WHERE rating BETWEEN 1 AND 5)
"""

PRODUCTS_ABOVE_MEAN_RATING_SQL = f"""
WITH {_SQL_RATED},
o AS (SELECT sum(rating) AS s, count(*) AS n FROM rated),
p AS (SELECT product_id, sum(rating) AS s, count(*) AS n FROM rated
      WHERE product_id IN (SELECT product_id FROM products) GROUP BY 1)
SELECT p.product_id, p.s::DOUBLE / p.n AS mean_rating, p.n AS review_count
FROM p, o WHERE p.s::HUGEINT * o.n > o.s::HUGEINT * p.n
"""


def _root_ratings(t: Tables) -> tuple[DataFrame, DataFrame]:
    reviews = rated_reviews(t).join(t.products.select("product_id", "category_id"), "product_id")
    per_root = (reviews.join(category_roots(t), "category_id")
                .groupBy(F.col("root_id").alias("category_id")).agg(
                    F.sum(F.col("rating").cast("long")).alias("_sum"),
                    F.count(F.lit(1)).alias("review_count")))
    return reviews, per_root.withColumn("mean_rating", F.col("_sum") / F.col("review_count"))


def top_rated_category(spark: SparkSession, root: str) -> DataFrame:
    """Root category or categories with the highest mean review rating; ties kept."""
    t = Tables(spark, root)
    _, per_root = _root_ratings(t)
    names = t.categories.select("category_id", "name")
    return top_with_ties(per_root, "mean_rating").join(names, "category_id").select(
        "category_id", "name", "mean_rating", "review_count")


_SQL_ROOTS = """
roots AS (
  SELECT c.category_id,
         CASE WHEN c.parent_id IS NULL THEN CASE WHEN c.depth = 1 THEN c.category_id END
              WHEN m.parent_id IS NULL THEN CASE WHEN m.depth = 1 THEN m.category_id END
              WHEN g.parent_id IS NULL THEN CASE WHEN g.depth = 1 THEN g.category_id END END AS root_id
  FROM categories c LEFT JOIN categories m ON m.category_id = c.parent_id
  LEFT JOIN categories g ON g.category_id = m.parent_id),
rooted AS (SELECT * FROM roots WHERE root_id IS NOT NULL)
"""

TOP_RATED_CATEGORY_SQL = f"""
WITH {_SQL_RATED}, {_SQL_ROOTS},
pr AS (SELECT r.root_id AS category_id, avg(v.rating) AS mean_rating, count(*) AS review_count
       FROM rated v JOIN products p USING (product_id) JOIN rooted r ON r.category_id = p.category_id
       GROUP BY 1)
SELECT pr.category_id, c.name, pr.mean_rating, pr.review_count
FROM pr JOIN categories c USING (category_id) WHERE pr.mean_rating = (SELECT max(mean_rating) FROM pr)
"""


def root_categories_above_mean_rating(spark: SparkSession, root: str) -> DataFrame:
    """Root categories whose mean rating exceeds the mean over all reviews (exact)."""
    t = Tables(spark, root)
    reviews, per_root = _root_ratings(t)
    total = reviews.select(F.sum(F.col("rating").cast("long"))).scalar()
    count = reviews.select(F.count(F.lit(1))).scalar()
    above = per_root.where(
        F.col("_sum").cast("decimal(38,0)") * count > total.cast("decimal(38,0)") * F.col("review_count"))
    return above.select("category_id", "mean_rating",
                        (total / count).cast("double").alias("overall_mean"))


ROOT_CATEGORIES_ABOVE_MEAN_RATING_SQL = f"""
WITH {_SQL_RATED}, {_SQL_ROOTS},
rp AS (SELECT v.*, p.category_id FROM rated v JOIN products p USING (product_id)),
o AS (SELECT sum(rating) AS s, count(*) AS n FROM rp),
pr AS (SELECT r.root_id AS category_id, sum(rating) AS s, count(*) AS n
       FROM rp JOIN rooted r USING (category_id) GROUP BY 1)
SELECT pr.category_id, pr.s::DOUBLE / pr.n AS mean_rating, o.s::DOUBLE / o.n AS overall_mean
FROM pr, o WHERE pr.s::HUGEINT * o.n > o.s::HUGEINT * pr.n
"""


def _lines_with_order_time(t: Tables, product_cols: tuple[str, ...] = ()) -> DataFrame:
    orders = orders_once(t).select("order_id", "ordered_at")
    return counted_lines(t, product_cols).join(orders, "order_id")


def monthly_revenue_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Monthly line revenue and order count, marking months above the mean month."""
    lines = _lines_with_order_time(Tables(spark, root)).withColumn("month", month_of("ordered_at"))
    per_order = lines.groupBy("month", "order_id").agg(F.sum("revenue").alias("revenue"))
    months = per_order.groupBy("month").agg(F.sum("revenue").alias("revenue"),
                                            F.count(F.lit(1)).alias("order_count"))
    total = months.select(F.sum(F.col("revenue").cast("decimal(38,0)"))).scalar()
    count = months.select(F.count(F.lit(1))).scalar()
    return months.select("month", "revenue", "order_count",
                         exact_gt_mean(F.col("revenue"), total, count).alias("above_mean"))


_SQL_LINE_MONTHS = """
lm AS (SELECT l.*, date_trunc('month', o.ordered_at)::DATE AS month,
              date_trunc('quarter', o.ordered_at)::DATE AS quarter
       FROM counted l JOIN (SELECT DISTINCT order_id, ordered_at FROM shop_orders) o USING (order_id))
"""

MONTHLY_REVENUE_SEASONALITY_SQL = f"""
WITH {SQL_COUNTED_LINES}, {_SQL_LINE_MONTHS},
m AS (SELECT month, sum(revenue)::BIGINT AS revenue, count(DISTINCT order_id) AS order_count FROM lm GROUP BY 1)
SELECT month, revenue, order_count,
       revenue::HUGEINT * (SELECT count(*) FROM m) > (SELECT sum(revenue) FROM m) AS above_mean
FROM m
"""


def category_mix_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per root category and quarter, its share and change from the prior quarter."""
    t = Tables(spark, root)
    orders = orders_once(t).select("order_id", quarter_of("ordered_at").alias("quarter"))
    # Summed per product and quarter, before the catalogue joins.
    sums = sold_lines(t).join(orders, "order_id").groupBy("product_id", "quarter").agg(F.sum("revenue").alias("revenue"))
    per = (sums.join(t.products.select("product_id", "category_id"), "product_id").join(category_roots(t), "category_id")
           .groupBy("quarter", F.col("root_id").alias("category_id")).agg(F.sum("revenue").alias("revenue")))
    # One row per quarter and root: a small table, so the share window is cheap.
    share = per.withColumn("share", F.try_divide(F.col("revenue"), F.sum("revenue").over(Window.partitionBy("quarter"))))
    prev = per.select(F.add_months("quarter", 3).alias("quarter"), "category_id",
                      F.col("revenue").alias("prev_revenue"))
    out = share.join(prev, ["quarter", "category_id"], "left")
    return out.select(
        "quarter", "category_id", "revenue", "share", "prev_revenue",
        F.when(F.col("prev_revenue") != 0, F.col("revenue") / F.col("prev_revenue") - 1).alias("growth"))


CATEGORY_MIX_BY_QUARTER_SQL = f"""
WITH {SQL_COUNTED_LINES}, {_SQL_LINE_MONTHS}, {_SQL_ROOTS},
per AS (SELECT lm.quarter, r.root_id AS category_id, sum(lm.revenue)::BIGINT AS revenue
        FROM lm JOIN products p USING (product_id) JOIN rooted r ON r.category_id = p.category_id
        GROUP BY 1, 2)
SELECT a.quarter, a.category_id, a.revenue, a.revenue::DOUBLE / sum(a.revenue) OVER (PARTITION BY a.quarter) AS share,
       b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN a.revenue::DOUBLE / b.revenue - 1 END AS growth
FROM per a LEFT JOIN per b ON b.category_id = a.category_id AND b.quarter = a.quarter - INTERVAL 3 MONTH
"""


def status_value_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly value of normal, cancelled and returned lines, and the cancel rate."""
    t = Tables(spark, root)
    lines = (t.order_lines.where((F.col("quantity") >= 1) & F.col("unit_price").isNotNull())
             .dropDuplicates(["order_line_id"])
             .join(t.products.select("product_id"), "product_id", "left_semi")
             .join(orders_once(t).select("order_id", "ordered_at"), "order_id")
             .select(month_of("ordered_at").alias("month"), clean_code("item_status").alias("status"),
                     (F.col("quantity").cast("long") * F.col("unit_price").cast("long")
                      - F.col("item_discount").cast("long")).alias("value")))
    zero = F.lit(0).cast("long")

    def value_of(status: str):
        return F.coalesce(F.sum(F.when(F.col("status") == status, F.col("value"))), zero)

    agg = lines.groupBy("month").agg(value_of(NORMAL).alias("normal_value"),
                                     value_of(CANCELLED).alias("cancelled_value"),
                                     value_of(RETURNED).alias("returned_value"))
    all_value = F.col("normal_value") + F.col("cancelled_value") + F.col("returned_value")
    return agg.withColumn("cancel_rate", F.when(all_value != 0, F.col("cancelled_value") / all_value))


STATUS_VALUE_BY_MONTH_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
v AS (SELECT date_trunc('month', o.ordered_at)::DATE AS month, nfc_normalize(trim(l.item_status)) AS status,
             l.quantity::BIGINT * l.unit_price - l.item_discount AS value
      FROM l JOIN (SELECT DISTINCT order_id, ordered_at FROM shop_orders) o USING (order_id)
      WHERE l.quantity >= 1 AND l.unit_price IS NOT NULL AND l.product_id IN (SELECT product_id FROM products)),
a AS (SELECT month,
             coalesce(sum(value) FILTER (WHERE status = '정상'), 0)::BIGINT AS normal_value,
             coalesce(sum(value) FILTER (WHERE status = '취소'), 0)::BIGINT AS cancelled_value,
             coalesce(sum(value) FILTER (WHERE status = '반품'), 0)::BIGINT AS returned_value
      FROM v GROUP BY 1)
SELECT *, CASE WHEN normal_value + cancelled_value + returned_value <> 0
               THEN cancelled_value::DOUBLE / (normal_value + cancelled_value + returned_value) END AS cancel_rate
FROM a
"""


def distinct_product_buyers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per product: live lines and distinct buyers, exact.

    Lines are counted per product and customer first, which combines in every task and
    moves less than a sketch per product would, as most products have few buyers.
    """
    t = Tables(spark, root)
    lines = (t.order_lines.select("order_line_id", "order_id", "product_id",
                                  clean_code("item_status").alias("item_status"))
             .where(F.col("item_status") != CANCELLED).dropDuplicates(["order_line_id"])
             .join(orders_once(t).select("order_id", "customer_id"), "order_id"))
    per_buyer = lines.groupBy("product_id", "customer_id").agg(F.count(F.lit(1)).alias("lines"))
    return per_buyer.groupBy("product_id").agg(F.sum("lines").alias("lines"), F.count("customer_id").cast("double").alias("buyers_estimate"))


def return_rate_by_root_category_reason(spark: SparkSession, root: str) -> DataFrame:
    """Return requests per root category and reason, with the root's share of lines returned."""
    t = Tables(spark, root)
    lines = (lines_once(t).select("order_line_id", "product_id")
             .join(t.products.select("product_id", "category_id"), "product_id")
             .join(category_roots(t), "category_id")
             .select("order_line_id", "root_id"))
    requests = (t.return_requests.dropDuplicates(["return_id"])
                .select("return_id", "order_line_id", clean_code("reason").alias("reason"))
                .join(lines, "order_line_id"))
    per_reason = requests.groupBy("root_id", "reason").agg(F.count(F.lit(1)).alias("requests"))
    returned = requests.select("order_line_id").distinct()
    per_root = (lines.join(returned.withColumn("_returned", F.lit(1)), "order_line_id", "left")
                .groupBy("root_id").agg(F.count(F.lit(1)).alias("category_lines"),
                                        F.count("_returned").alias("returned_lines")))
    return per_reason.join(per_root, "root_id").select(
        F.col("root_id").alias("category_id"), "reason", "requests", "category_lines", "returned_lines",
        (F.col("returned_lines") / F.col("category_lines")).alias("return_rate"))


RETURN_RATE_BY_ROOT_CATEGORY_REASON_SQL = f"""
WITH {_SQL_ROOTS},
l AS (SELECT DISTINCT l.order_line_id, r.root_id FROM order_lines l JOIN products p USING (product_id)
      JOIN rooted r ON r.category_id = p.category_id),
q AS (SELECT DISTINCT return_id, order_line_id, nfc_normalize(trim(reason)) AS reason FROM return_requests),
ql AS (SELECT q.*, l.root_id FROM q JOIN l USING (order_line_id)),
pr AS (SELECT l.root_id, count(*) AS category_lines,
              count(*) FILTER (WHERE l.order_line_id IN (SELECT order_line_id FROM ql)) AS returned_lines
       FROM l GROUP BY 1)
SELECT ql.root_id AS category_id, ql.reason, count(*) AS requests, pr.category_lines, pr.returned_lines,
       pr.returned_lines::DOUBLE / pr.category_lines AS return_rate
FROM ql JOIN pr USING (root_id) GROUP BY ql.root_id, ql.reason, pr.category_lines, pr.returned_lines
"""


def seller_return_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: lines sold, lines with a return request and the share of requests rejected.

    A line without a seller belongs to its product's. Lines are summed per product
    and seller before the catalogue join, so a hot product is a few rows there.
    """
    t = Tables(spark, root)
    requests = (t.return_requests.dropDuplicates(["return_id"])
                .select("order_line_id", clean_code("status").alias("status"))
                .groupBy("order_line_id").agg(F.count(F.lit(1)).alias("requests"),
                                              F.count_if(F.col("status") == RETURN_REJECTED).alias("rejected")))
    lines = (t.order_lines.select("order_line_id", "product_id", "seller_id", clean_code("item_status").alias("item_status"))
             .where(F.col("item_status") != CANCELLED).dropDuplicates(["order_line_id"]))
    sums = (lines.join(requests, "order_line_id", "left").groupBy("product_id", "seller_id")
            .agg(F.count(F.lit(1)).alias("sold"), F.count("requests").alias("returned"),
                 F.sum("requests").alias("requests"), F.sum("rejected").alias("rejected")))
    products = t.products.select("product_id", F.col("seller_id").alias("product_seller_id"))
    per_seller = (sums.join(products, "product_id", "left").withColumn("seller_id", line_seller())
                  .where(F.col("seller_id").isNotNull()).groupBy("seller_id")
                  .agg(F.sum("sold").alias("sold_lines"), F.sum("returned").alias("returned_lines"),
                       F.coalesce(F.sum("requests"), F.lit(0)).alias("requests"), F.sum("rejected").alias("rejected")))
    return per_seller.select(
        "seller_id", "sold_lines", "returned_lines", (F.col("returned_lines") / F.col("sold_lines")).alias("return_rate"),
        "requests", F.when(F.col("requests") > 0, F.col("rejected") / F.col("requests")).alias("rejected_share"))


SELLER_RETURN_RATE_SQL = """
WITH l AS (SELECT DISTINCT l.order_line_id, coalesce(l.seller_id, p.seller_id) AS seller_id
           FROM order_lines l LEFT JOIN products p USING (product_id)
           WHERE nfc_normalize(trim(l.item_status)) <> '취소'),
q AS (SELECT DISTINCT return_id, order_line_id, nfc_normalize(trim(status)) AS status FROM return_requests)
SELECT l.seller_id, count(DISTINCT l.order_line_id) AS sold_lines, count(DISTINCT q.order_line_id) AS returned_lines,
       count(DISTINCT q.order_line_id)::DOUBLE / count(DISTINCT l.order_line_id) AS return_rate,
       count(q.return_id) AS requests,
       count(*) FILTER (WHERE q.status = '반려')::DOUBLE / nullif(count(q.return_id), 0) AS rejected_share
FROM l LEFT JOIN q USING (order_line_id) WHERE l.seller_id IS NOT NULL GROUP BY 1
"""


def price_realisation_by_root_category(spark: SparkSession, root: str) -> DataFrame:
    """Per root category: what counted lines sold for against their list price, before and after discounts.

    Lines whose category leads to no root form the row with a null category.
    """
    t = Tables(spark, root)
    sums = sold_lines(t).groupBy("product_id").agg(
        F.sum(F.col("quantity").cast("long")).alias("units"), F.sum("revenue").alias("net"),
        F.sum(F.col("quantity").cast("long") * F.col("unit_price")).alias("sold"))
    roots = walk_to_root(t.categories, "category_id", "parent_id", "name").select("category_id", "root_id")
    per_root = (sums.join(t.products.select("product_id", "category_id", "list_price"), "product_id")
                .join(roots, "category_id", "left").groupBy("root_id")
                .agg(F.sum(F.col("units") * F.col("list_price")).alias("list_value"),
                     F.sum("sold").alias("sold_value"), F.sum("net").alias("net_value")))
    listed = F.nullif(F.col("list_value"), F.lit(0))
    return per_root.select(
        F.col("root_id").alias("category_id"), "list_value", "sold_value", "net_value",
        (F.col("sold_value") / listed).alias("price_realisation"), (F.col("net_value") / listed).alias("net_realisation"))


PRICE_REALISATION_BY_ROOT_CATEGORY_SQL = f"""
WITH {SQL_COUNTED_LINES},
paths AS ({CATEGORY_PATHS_SQL}),
sums AS (
  SELECT r.root_id AS category_id, sum(c.quantity::BIGINT * p.list_price)::BIGINT AS list_value,
         sum(c.quantity::BIGINT * c.unit_price)::BIGINT AS sold_value, sum(c.revenue)::BIGINT AS net_value
  FROM counted c JOIN products p USING (product_id) LEFT JOIN paths r ON r.category_id = p.category_id GROUP BY 1)
SELECT *, sold_value::DOUBLE / nullif(list_value, 0) AS price_realisation,
       net_value::DOUBLE / nullif(list_value, 0) AS net_realisation
FROM sums
"""


def enrich_order_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every distinct order line widened with order, product, root and seller."""
    t = Tables(spark, root)
    lines = lines_once(t).withColumn("item_status", clean_code("item_status"))
    orders = orders_once(t).select("order_id", "customer_id", "ordered_at",
                                   clean_code("order_status").alias("order_status"))
    products = t.products.select("product_id", "brand", "category_id",
                                 F.col("seller_id").alias("product_seller_id"))
    wide = (lines.join(orders, "order_id", "left").join(products, "product_id", "left")
            .join(category_roots(t), "category_id", "left"))
    df = wide.select(
        "order_line_id", "order_id", "product_id", line_seller().alias("seller_id"), "quantity",
        "unit_price", "item_discount", "item_status", "customer_id", "ordered_at", "order_status",
        "brand", "category_id", "root_id")
    return write_table(df, out or output_path(spark, "shop", "order_lines_enriched", root))


ENRICH_ORDER_LINES_SQL = f"""
WITH {_SQL_ROOTS},
l AS (SELECT DISTINCT * FROM order_lines),
o AS (SELECT DISTINCT order_id, customer_id, ordered_at, order_status FROM shop_orders)
SELECT l.order_line_id, l.order_id, l.product_id, coalesce(l.seller_id, p.seller_id) AS seller_id, l.quantity,
       l.unit_price, l.item_discount, nfc_normalize(trim(l.item_status)) AS item_status, o.customer_id,
       o.ordered_at, nfc_normalize(trim(o.order_status)) AS order_status, p.brand, p.category_id, r.root_id
FROM l LEFT JOIN o USING (order_id) LEFT JOIN products p USING (product_id)
LEFT JOIN rooted r ON r.category_id = p.category_id
"""


def hash_sample_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable 10% sample of order lines decided by CRC-32 of the line key.

    The draw is a pure function of the key, so every stored copy of a line is
    kept or dropped together and the sample does not depend on partitioning.
    """
    lines = Tables(spark, root).order_lines
    draw = F.crc32(F.concat(F.lit("sample:"), F.col("order_line_id").cast("string"))) % 100
    return lines.where(draw < 10)


HASH_SAMPLE_ORDER_LINES_SQL = """
SELECT * FROM order_lines WHERE order_line_id IS NOT NULL AND xor(list_reduce(
    list_prepend(4294967295::BIGINT, list_transform(string_split('sample:' || order_line_id::VARCHAR, ''),
                 lambda ch: ascii(ch)::BIGINT)),
    lambda c, b: list_reduce(list_prepend(xor(c, b), [0,0,0,0,0,0,0,0]::BIGINT[]),
                             lambda x, i: xor(x >> 1, (x & 1) * 3988292384))),
  4294967295) % 100 < 10
"""


def dense_return_ids(spark: SparkSession, root: str) -> DataFrame:
    """Number distinct return requests 1..n by order line, then return id."""
    requests = Tables(spark, root).return_requests.dropDuplicates(["return_id"]).select(
        "return_id", "order_line_id")
    return global_positions(requests, [F.col("order_line_id").asc(), F.col("return_id").asc()],
                            position_col="seq").select("return_id", "order_line_id", "seq")


DENSE_RETURN_IDS_SQL = """
SELECT return_id, order_line_id, row_number() OVER (ORDER BY order_line_id, return_id) AS seq
FROM (SELECT DISTINCT return_id, order_line_id FROM return_requests)
"""


def review_photo_effect(spark: SparkSession, root: str) -> DataFrame:
    """Per root category, reviews with and without photos: count, mean rating, low-rating share.

    Reviews are distinct, rated 1 to 5 and of catalogue products; a review
    counts as having a photo when ``has_photo`` is 1.
    """
    t = Tables(spark, root)
    reviews = (rated_reviews(t).join(t.products.select("product_id", "category_id"), "product_id")
               .join(category_roots(t), "category_id"))
    return reviews.groupBy(F.col("root_id").alias("category_id"),
                           (F.col("has_photo") == 1).alias("with_photo")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("rating").alias("mean_rating"),
        (F.count_if(F.col("rating") <= 3) / F.count(F.lit(1))).alias("low_share"))


REVIEW_PHOTO_EFFECT_SQL = f"""
WITH {_SQL_RATED}, {_SQL_ROOTS}
SELECT r.root_id AS category_id, v.has_photo = 1 AS with_photo, count(*) AS reviews, avg(v.rating) AS mean_rating,
       (count(*) FILTER (WHERE v.rating <= 3))::DOUBLE / count(*) AS low_share
FROM rated v JOIN products p USING (product_id) JOIN rooted r ON r.category_id = p.category_id
WHERE r.root_id IS NOT NULL
GROUP BY 1, 2
"""


def refund_delay_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Per return reason and root category: requests, mean days from order to request, rejected share.

    Requests once per return id whose line and order are known and whose
    product has a depth-1 root; the reason (trimmed, NFC) keeps null as its
    own value. Days are fractional, from the order time to the request time.
    """
    t = Tables(spark, root)
    requests = t.return_requests.dropDuplicates(["return_id"]).select(
        "order_line_id", "requested_at", clean_code("reason").alias("reason"),
        clean_code("status").alias("status"))
    lines = (lines_once(t).select("order_line_id", "order_id", "product_id")
             .join(t.products.select("product_id", "category_id"), "product_id")
             .join(category_roots(t), "category_id")
             .join(orders_once(t).select("order_id", "ordered_at"), "order_id"))
    days = F.timestamp_diff("MICROSECOND", F.col("ordered_at"), F.col("requested_at")) / F.lit(86400e6)
    return (requests.join(lines, "order_line_id")
            .groupBy("reason", F.col("root_id").alias("category_id")).agg(
                F.count(F.lit(1)).alias("requests"),
                F.avg(days).alias("mean_days_to_request"),
                (F.count_if(F.col("status") == RETURN_REJECTED) / F.count(F.lit(1))).alias("rejected_share")))


REFUND_DELAY_BY_REASON_SQL = f"""
WITH {_SQL_ROOTS},
q AS (SELECT DISTINCT return_id, order_line_id, requested_at, nfc_normalize(trim(reason)) AS reason,
             nfc_normalize(trim(status)) AS status FROM return_requests),
l AS (SELECT DISTINCT order_line_id, order_id, product_id FROM order_lines),
o AS (SELECT DISTINCT order_id, ordered_at FROM shop_orders)
SELECT q.reason, r.root_id AS category_id, count(*) AS requests,
       avg((epoch_us(q.requested_at) - epoch_us(o.ordered_at)) / 86400e6) AS mean_days_to_request,
       (count(*) FILTER (WHERE q.status = '반려'))::DOUBLE / count(*) AS rejected_share
FROM q JOIN l USING (order_line_id) JOIN products p USING (product_id)
JOIN rooted r ON r.category_id = p.category_id JOIN o USING (order_id)
GROUP BY 1, 2
"""
