"""Department-store chain jobs: sale reconciliation, stock-outs, promotion effect.

They read a chain dataset folder (one ``<table>.parquet`` per table), such as
the one written by ``tallyframe.datasets.retail_chain``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyframe.sources.tables import table_path

NORMAL_SALE = "정상"  # normal (not cancelled or returned)


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def reconcile_sales(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Sale headers with amounts recomputed from their lines.

    gross = sum of quantity x unit price, discount = sum of line discounts,
    net = gross - discount, points = 1% of net rounded half up for normal
    sales and 0 otherwise; a header without lines gets zeros. Line sums are
    aggregated per sale before the join, so a sale's lines never gather in
    one task.
    """
    money = "decimal(14,2)"
    sums = items.groupBy("sale_id").agg(
        F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).alias("_gross"),
        F.sum("line_discount").alias("_discount"))
    j = sales.drop("gross_amount", "discount_amount", "net_amount", "point_earned").join(sums, "sale_id", "left")
    gross = F.coalesce(F.col("_gross"), F.lit(0)).cast(money)
    discount = F.coalesce(F.col("_discount"), F.lit(0)).cast(money)
    net = (gross - discount).cast(money)
    points = F.when(F.col("sale_status") == NORMAL_SALE, F.round(net * F.lit(0.01).cast("decimal(3,2)"), 0)
                    ).otherwise(F.lit(0)).cast("decimal(12,2)")
    cols = [c for c in sales.columns if c not in ("gross_amount", "discount_amount", "net_amount", "point_earned")]
    return j.select(*cols, gross.alias("gross_amount"), discount.alias("discount_amount"),
                    net.alias("net_amount"), points.alias("point_earned"))


def reconcile_sale_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute store sale headers of a chain dataset from their lines."""
    return reconcile_sales(_read(spark, folder, "sales"), _read(spark, folder, "sale_items"))


RECONCILE_SALE_TOTALS_SQL = """
WITH s AS (SELECT sale_id, sum(quantity * unit_price) AS g, sum(line_discount) AS d FROM sale_items GROUP BY 1)
SELECT h.sale_id, h.store_id, h.tenant_id, h.member_id, h.employee_id, h.sold_at, h.payment_method, h.sale_status,
       coalesce(s.g, 0)::DECIMAL(14,2) AS gross_amount, coalesce(s.d, 0)::DECIMAL(14,2) AS discount_amount,
       (coalesce(s.g, 0) - coalesce(s.d, 0))::DECIMAL(14,2) AS net_amount,
       CASE WHEN h.sale_status = '정상' THEN round((coalesce(s.g, 0) - coalesce(s.d, 0)) * 0.01, 0) ELSE 0 END
         ::DECIMAL(12,2) AS point_earned
FROM sales h LEFT JOIN s USING (sale_id)
"""


def stockout_rate_and_lost_value(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Per store and department category: snapshots, stock-outs and lost value.

    A snapshot is a stock-out when on hand is below the safety stock; its lost
    value is max(safety - on hand, 0) x the product's price.
    """
    # Only what is short goes through the join: one column, mostly zero, in place of two.
    short = inventory.select("store_id", "product_id", F.greatest(F.col("safety_qty") - F.col("on_hand_qty"), F.lit(0)).alias("_short"))
    j = short.join(products.select("product_id", "dept_category", "unit_price"), "product_id")
    return j.groupBy("store_id", "dept_category").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count_if(F.col("_short") > 0).alias("stockouts"),
        F.sum(F.col("_short").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(18,2)").alias("lost_value"),
    ).withColumn("stockout_rate", F.col("stockouts") / F.col("snapshots"))


def stockout_lost_value(spark: SparkSession, folder: str) -> DataFrame:
    """Stock-out rate and lost value per store and category of a chain dataset."""
    return stockout_rate_and_lost_value(_read(spark, folder, "inventory_snapshots"),
                                        _read(spark, folder, "products"))


STOCKOUT_LOST_VALUE_SQL = """
SELECT i.store_id, p.dept_category, count(*) AS snapshots,
       count(*) FILTER (WHERE i.on_hand_qty < i.safety_qty) AS stockouts,
       sum(greatest(i.safety_qty - i.on_hand_qty, 0) * p.unit_price)::DECIMAL(18,2) AS lost_value,
       (count(*) FILTER (WHERE i.on_hand_qty < i.safety_qty))::DOUBLE / count(*) AS stockout_rate
FROM inventory_snapshots i JOIN products p USING (product_id) GROUP BY 1, 2
"""


def promotion_lift(sales: DataFrame, items: DataFrame, products: DataFrame,
                   promotions: DataFrame) -> DataFrame:
    """Daily revenue of promoted store categories inside versus outside promotion days.

    Line revenue (quantity x price - discount, normal sales only) is first
    summed per store, category and day. Promotion days are the days from
    start to end of each promotion (a few weeks at most), de-duplicated per
    store and category; the equi-join on (store, category, day) then marks
    promoted days without a range join. Only store categories that ever ran a
    promotion are reported; ``other_days`` counts the days of the whole sales
    period that no promotion covered.
    """
    revenue = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price") - F.col("line_discount")
    # The category, a text, joins in last, so that lines are moved without it.
    lines = (items.select("sale_id", "product_id", revenue.alias("revenue"))
             .join(sales.where(F.col("sale_status") == NORMAL_SALE)
                   .select("sale_id", "store_id", F.to_date("sold_at").alias("day")), "sale_id")
             .join(products.select("product_id", "dept_category"), "product_id"))
    daily = lines.groupBy("store_id", "dept_category", "day").agg(F.sum("revenue").alias("revenue"))
    first_day = sales.select(F.min(F.to_date("sold_at"))).scalar()
    last_day = sales.select(F.max(F.to_date("sold_at"))).scalar()
    promo_days = (promotions.select(
        "store_id", "dept_category", F.explode(F.sequence("start_date", "end_date")).alias("day"))
        .where(F.col("day").between(first_day, last_day)).distinct())
    covered = promo_days.groupBy("store_id", "dept_category").agg(F.count(F.lit(1)).alias("promo_days"))
    marked = daily.join(promo_days.withColumn("_promo", F.lit(True)), ["store_id", "dept_category", "day"], "left")
    revenue = marked.groupBy("store_id", "dept_category").agg(
        F.coalesce(F.sum(F.when(F.col("_promo"), F.col("revenue"))), F.lit(0)).alias("promo_revenue"),
        F.coalesce(F.sum(F.when(F.col("_promo").isNull(), F.col("revenue"))), F.lit(0)).alias("other_revenue"))
    period_days = F.datediff(last_day, first_day) + 1
    out = covered.join(revenue, ["store_id", "dept_category"], "left").select(
        "store_id", "dept_category", "promo_days",
        (period_days - F.col("promo_days")).alias("other_days"),
        F.coalesce(F.col("promo_revenue"), F.lit(0)).cast("decimal(18,2)").alias("promo_revenue"),
        F.coalesce(F.col("other_revenue"), F.lit(0)).cast("decimal(18,2)").alias("other_revenue"))
    promo_daily = F.col("promo_revenue").cast("double") / F.col("promo_days")
    other_daily = F.when(F.col("other_days") > 0, F.col("other_revenue").cast("double") / F.col("other_days"))
    return out.select(
        "*", promo_daily.alias("promo_daily"), other_daily.alias("other_daily"),
        F.when(other_daily > 0, promo_daily / other_daily - 1).alias("lift"))


def promotion_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Promotion lift per store and category of a chain dataset."""
    return promotion_lift(_read(spark, folder, "sales"), _read(spark, folder, "sale_items"),
                          _read(spark, folder, "products"), _read(spark, folder, "promotions"))


PROMOTION_EFFECT_SQL = """
WITH period AS (SELECT min(sold_at::DATE) AS d0, max(sold_at::DATE) AS d1 FROM sales),
daily AS (
  SELECT h.store_id, p.dept_category, h.sold_at::DATE AS day, sum(i.quantity * i.unit_price - i.line_discount) AS revenue
  FROM sale_items i JOIN products p USING (product_id) JOIN sales h USING (sale_id)
  WHERE h.sale_status = '정상' GROUP BY 1, 2, 3),
pd AS (
  SELECT DISTINCT store_id, dept_category, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
  FROM promotions),
pdp AS (SELECT pd.* FROM pd, period WHERE pd.day BETWEEN period.d0 AND period.d1),
cov AS (SELECT store_id, dept_category, count(*) AS promo_days FROM pdp GROUP BY 1, 2),
rev AS (
  SELECT d.store_id, d.dept_category,
         coalesce(sum(d.revenue) FILTER (WHERE x.day IS NOT NULL), 0) AS promo_revenue,
         coalesce(sum(d.revenue) FILTER (WHERE x.day IS NULL), 0) AS other_revenue
  FROM daily d LEFT JOIN pdp x USING (store_id, dept_category, day) GROUP BY 1, 2),
o AS (
  SELECT c.store_id, c.dept_category, c.promo_days,
         (SELECT d1 - d0 + 1 FROM period) - c.promo_days AS other_days,
         coalesce(r.promo_revenue, 0)::DECIMAL(18,2) AS promo_revenue,
         coalesce(r.other_revenue, 0)::DECIMAL(18,2) AS other_revenue
  FROM cov c LEFT JOIN rev r USING (store_id, dept_category))
SELECT *, promo_revenue::DOUBLE / promo_days AS promo_daily,
       CASE WHEN other_days > 0 THEN other_revenue::DOUBLE / other_days END AS other_daily,
       CASE WHEN other_days > 0 AND other_revenue > 0
            THEN (promo_revenue::DOUBLE / promo_days) / (other_revenue::DOUBLE / other_days) - 1 END AS lift
FROM o
"""


def sales_rollup(sales: DataFrame, stores: DataFrame, districts: DataFrame, regions: DataFrame) -> DataFrame:
    """Normal sales and net amount rolled up from store to district to region to a grand total.

    Sales are summed per store before the (small) location tables join in.
    Rows with null ``store_name`` are district subtotals, null ``district_name``
    region subtotals, and all three null the grand total.
    """
    per_store = sales.where(F.col("sale_status") == NORMAL_SALE).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("_sales"), F.sum("net_amount").alias("_net"))
    placed = (per_store.join(stores.select("store_id", "district_id", "store_name"), "store_id")
              .join(districts.select("district_id", "region_id", "district_name"), "district_id")
              .join(regions.select("region_id", "region_name"), "region_id"))
    return placed.rollup("region_name", "district_name", "store_name").agg(
        F.sum("_sales").cast("long").alias("sales"), F.sum("_net").cast("decimal(18,2)").alias("net_amount"))


def chain_sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Geographic roll-up of a chain dataset's normal sales."""
    return sales_rollup(*(_read(spark, folder, t) for t in ("sales", "stores", "districts", "regions")))


CHAIN_SALES_ROLLUP_SQL = """
SELECT r.region_name, d.district_name, s.store_name, count(*) AS sales, sum(h.net_amount)::DECIMAL(18,2) AS net_amount
FROM sales h JOIN stores s USING (store_id) JOIN districts d USING (district_id) JOIN regions r USING (region_id)
WHERE h.sale_status = '정상'
GROUP BY ROLLUP (r.region_name, d.district_name, s.store_name)
"""


def grade_concentration(sales: DataFrame, members: DataFrame) -> DataFrame:
    """Normal sales and net amount by member grade, with each grade's share of the total.

    Guest sales (no member) form the row with a null grade. Sales are summed
    per member first, so a heavy member adds one row to the join.
    """
    normal = sales.where(F.col("sale_status") == NORMAL_SALE)
    per_member = normal.groupBy("member_id").agg(F.count(F.lit(1)).alias("_sales"),
                                                 F.sum("net_amount").alias("_net"))
    graded = per_member.join(members.select("member_id", "grade"), "member_id", "left")
    members_per_grade = members.groupBy("grade").agg(F.count(F.lit(1)).alias("members"))
    totals = graded.groupBy("grade").agg(
        F.count(F.col("member_id")).alias("buyers"),
        F.sum("_sales").cast("long").alias("sales"),
        F.sum("_net").cast("decimal(18,2)").alias("net_amount"))
    all_net = normal.select(F.sum("net_amount")).scalar()
    return totals.join(members_per_grade, "grade", "full").select(
        "grade", F.coalesce(F.col("members"), F.lit(0)).cast("long").alias("members"),
        F.coalesce(F.col("buyers"), F.lit(0)).cast("long").alias("buyers"),
        F.coalesce(F.col("sales"), F.lit(0)).cast("long").alias("sales"),
        F.coalesce(F.col("net_amount"), F.lit(0)).cast("decimal(18,2)").alias("net_amount"),
        F.try_divide(F.coalesce(F.col("net_amount"), F.lit(0)).cast("double"), all_net.cast("double")).alias("share_of_net"))


def member_grade_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Share of a chain dataset's normal net sales held by each member grade."""
    return grade_concentration(_read(spark, folder, "sales"), _read(spark, folder, "members"))


MEMBER_GRADE_CONCENTRATION_SQL = """
WITH n AS (SELECT * FROM sales WHERE sale_status = '정상'),
pm AS (SELECT member_id, count(*) AS s, sum(net_amount) AS v FROM n GROUP BY 1),
t AS (SELECT m.grade, count(pm.member_id) AS buyers, sum(pm.s) AS sales, sum(pm.v) AS net
      FROM pm LEFT JOIN members m USING (member_id) GROUP BY 1),
mg AS (SELECT grade, count(*) AS members FROM members GROUP BY 1)
SELECT coalesce(t.grade, mg.grade) AS grade, coalesce(mg.members, 0) AS members, coalesce(t.buyers, 0) AS buyers,
       coalesce(t.sales, 0)::BIGINT AS sales, coalesce(t.net, 0)::DECIMAL(18,2) AS net_amount,
       coalesce(t.net, 0)::DOUBLE / (SELECT sum(net_amount) FROM n) AS share_of_net
FROM t FULL JOIN mg ON t.grade IS NOT DISTINCT FROM mg.grade
"""


def visit_conversion(visits: DataFrame, sales: DataFrame) -> DataFrame:
    """Visits and normal sales per store and month, and sales per visit.

    Both sides are aggregated to (store, month) before they are joined, so the
    join is between two small tables; months with sales but no visits keep a
    null conversion.
    """
    v = visits.groupBy("store_id", F.trunc("visited_at", "month").cast("date").alias("month")).agg(
        F.count(F.lit(1)).alias("visits"))
    s = (sales.where(F.col("sale_status") == NORMAL_SALE)
         .groupBy("store_id", F.trunc("sold_at", "month").cast("date").alias("month"))
         .agg(F.count(F.lit(1)).alias("sales")))
    j = v.join(s, ["store_id", "month"], "full")
    return j.select("store_id", "month", F.coalesce(F.col("visits"), F.lit(0)).alias("visits"),
                    F.coalesce(F.col("sales"), F.lit(0)).alias("sales"),
                    F.when(F.col("visits") > 0, F.coalesce(F.col("sales"), F.lit(0)) / F.col("visits"))
                    .alias("sales_per_visit"))


def visit_conversion_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Visit-to-sale conversion per store and month of a chain dataset."""
    return visit_conversion(_read(spark, folder, "visits"), _read(spark, folder, "sales"))


VISIT_CONVERSION_BY_STORE_SQL = """
WITH v AS (SELECT store_id, date_trunc('month', visited_at)::DATE AS month, count(*) AS visits FROM visits GROUP BY 1, 2),
s AS (SELECT store_id, date_trunc('month', sold_at)::DATE AS month, count(*) AS sales FROM sales
      WHERE sale_status = '정상' GROUP BY 1, 2)
SELECT coalesce(v.store_id, s.store_id) AS store_id, coalesce(v.month, s.month) AS month,
       coalesce(v.visits, 0) AS visits, coalesce(s.sales, 0) AS sales,
       CASE WHEN v.visits > 0 THEN coalesce(s.sales, 0)::DOUBLE / v.visits END AS sales_per_visit
FROM v FULL JOIN s ON v.store_id = s.store_id AND v.month = s.month
"""


def category_trend(sales: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue of normal sales per department category and half-year.

    ``half`` is the first day of the half-year; ``share`` is the category's
    part of the half's revenue; ``unit_change`` compares units with the same
    category's previous half-year (null when it has no row there). Lines are
    joined and summed per category and half once; windows over the few sums do the rest.
    """
    lines = (items.join(products.select("product_id", "dept_category"), "product_id")
             .join(sales.where(F.col("sale_status") == NORMAL_SALE).select("sale_id", "sold_at"), "sale_id"))
    half = F.make_date(F.year("sold_at"), F.when(F.month("sold_at") <= 6, F.lit(1)).otherwise(F.lit(7)), F.lit(1))
    per = lines.groupBy(half.alias("half"), "dept_category").agg(
        F.sum(F.col("quantity").cast("long")).alias("units"),
        F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price") - F.col("line_discount"))
        .cast("decimal(18,2)").alias("revenue"))
    earlier = Window.partitionBy("dept_category").orderBy("half")
    follows = F.col("dept_category").isNotNull() & (F.lag("half").over(earlier) == F.add_months("half", -6))
    out = per.where(F.col("half").isNotNull()).withColumns({
        "_half_revenue": F.sum("revenue").over(Window.partitionBy("half")),
        "prev_units": F.when(follows, F.lag("units").over(earlier))})
    return out.select(
        "half", "dept_category", "units", "revenue",
        F.try_divide(F.col("revenue").cast("double"), F.col("_half_revenue").cast("double")).alias("share"),
        "prev_units",
        F.when(F.col("prev_units") > 0, F.col("units") / F.col("prev_units") - 1).alias("unit_change"))


def chain_category_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Category trend of a chain dataset by half-year."""
    return category_trend(_read(spark, folder, "sales"), _read(spark, folder, "sale_items"),
                          _read(spark, folder, "products"))


CHAIN_CATEGORY_TREND_SQL = """
WITH l AS (SELECT p.dept_category, make_date(year(h.sold_at), CASE WHEN month(h.sold_at) <= 6 THEN 1 ELSE 7 END, 1) AS half,
                  i.quantity, i.quantity * i.unit_price - i.line_discount AS revenue
           FROM sale_items i JOIN products p USING (product_id) JOIN sales h USING (sale_id)
           WHERE h.sale_status = '정상'),
per AS (SELECT half, dept_category, sum(quantity)::BIGINT AS units, sum(revenue)::DECIMAL(18,2) AS revenue FROM l GROUP BY 1, 2)
SELECT a.half, a.dept_category, a.units, a.revenue,
       a.revenue::DOUBLE / sum(a.revenue) OVER (PARTITION BY a.half) AS share,
       b.units AS prev_units,
       CASE WHEN b.units > 0 THEN a.units::DOUBLE / b.units - 1 END AS unit_change
FROM per a LEFT JOIN per b ON b.dept_category = a.dept_category AND b.half = a.half - INTERVAL 6 MONTH
"""
