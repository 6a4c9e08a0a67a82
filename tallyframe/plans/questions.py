"""Subquery questions over the order/line star schema and the web event log.

Above-the-mean questions use scalar subqueries (global means) or aggregate and
join back (group means); "most" questions keep every tie; "never" questions
are anti-joins, with SQL ``NOT IN`` semantics where the question asks for it.
Facts are pre-aggregated per customer before they meet the customer table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import lower_code
from tallyframe.operators.subquery import (
    above_global_mean_double,
    exact_gt_mean,
    not_in,
    top_with_ties,
    versus_group_mean_double,
)
from tallyframe.sources.tables import Tables


def customers_above_mean_bill(spark: SparkSession, root: str) -> DataFrame:
    """Customers with an order priced above the mean order price, and their largest price."""
    t = Tables(spark, root)
    orders = t.orders.where(F.col("o_totalprice").isNotNull())
    mean = orders.select(F.avg("o_totalprice")).scalar()
    best = orders.groupBy("o_custkey").agg(F.max("o_totalprice").alias("max_price"))
    return (t.customer.select("c_custkey", "c_name")
            .join(best.where(F.col("max_price") > mean), F.col("c_custkey") == F.col("o_custkey"))
            .select("c_custkey", "c_name", "max_price"))


CUSTOMERS_ABOVE_MEAN_BILL_SQL = """
SELECT c.c_custkey, c.c_name, max(o.o_totalprice) AS max_price
FROM customer c JOIN orders o ON o.o_custkey = c.c_custkey
GROUP BY c.c_custkey, c.c_name
HAVING max(o.o_totalprice) > (SELECT avg(o_totalprice) FROM orders)
"""


def _orders_per_nation(t: Tables) -> DataFrame:
    per_customer = t.orders.groupBy("o_custkey").agg(F.count(F.lit(1)).alias("_n"))
    return (per_customer.join(t.customer.select("c_custkey", "c_nationkey"),
                              F.col("o_custkey") == F.col("c_custkey"))
            .groupBy("c_nationkey").agg(F.sum("_n").alias("order_count")))


def nations_above_mean_order_count(spark: SparkSession, root: str) -> DataFrame:
    """Nations whose order count, through their customers, exceeds the mean per nation.

    Orders of customers without a (known) nation belong to no nation: they
    neither appear nor count in the mean.
    """
    t = Tables(spark, root)
    per_nation = (_orders_per_nation(t)
                  .join(t.nation.select("n_nationkey", "n_name"), F.col("c_nationkey") == F.col("n_nationkey"))
                  .select("n_nationkey", "n_name", F.col("order_count").cast("long")))
    total = per_nation.select(F.sum("order_count")).scalar()
    count = per_nation.select(F.count(F.lit(1))).scalar()
    return per_nation.where(exact_gt_mean(F.col("order_count"), total, count))


NATIONS_ABOVE_MEAN_ORDER_COUNT_SQL = """
WITH pn AS (SELECT n.n_nationkey, n.n_name, count(*) AS order_count
            FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey JOIN nation n ON n.n_nationkey = c.c_nationkey
            GROUP BY 1, 2)
SELECT n_nationkey, n_name, order_count FROM pn
WHERE order_count::HUGEINT * (SELECT count(*) FROM pn) > (SELECT sum(order_count) FROM pn)
"""


def _part_line_counts(t: Tables) -> DataFrame:
    counts = t.lineitem.groupBy("l_partkey").agg(F.count(F.lit(1)).alias("line_count"))
    return counts.join(t.part.select("p_partkey", "p_name"), F.col("l_partkey") == F.col("p_partkey"))


def most_ordered_part(spark: SparkSession, root: str) -> DataFrame:
    """Part or parts on the most line items; ties are all kept."""
    counts = _part_line_counts(Tables(spark, root))
    return top_with_ties(counts, "line_count").select("p_partkey", "p_name", "line_count")


MOST_ORDERED_PART_SQL = """
WITH c AS (SELECT p.p_partkey, p.p_name, count(*) AS line_count FROM lineitem l JOIN part p ON p.p_partkey = l.l_partkey
           GROUP BY 1, 2)
SELECT * FROM c WHERE line_count = (SELECT max(line_count) FROM c)
"""


def suppliers_of_top_part(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers that supplied the most-ordered part or parts."""
    t = Tables(spark, root)
    top = top_with_ties(_part_line_counts(t), "line_count").select("p_partkey", "line_count")
    suppliers = (t.lineitem.select("l_partkey", "l_suppkey")
                 .join(top, F.col("l_partkey") == F.col("p_partkey"), "left_semi")
                 .distinct())
    return (suppliers.join(top, F.col("l_partkey") == F.col("p_partkey"))
            .join(t.supplier.select("s_suppkey", "s_name"), F.col("l_suppkey") == F.col("s_suppkey"))
            .select("p_partkey", "line_count", "s_suppkey", "s_name"))


SUPPLIERS_OF_TOP_PART_SQL = f"""
WITH top AS ({MOST_ORDERED_PART_SQL})
SELECT DISTINCT t.p_partkey, t.line_count, s.s_suppkey, s.s_name
FROM top t JOIN lineitem l ON l.l_partkey = t.p_partkey JOIN supplier s ON s.s_suppkey = l.l_suppkey
"""


def suppliers_never_used(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers that no line item names, with ``NOT IN`` semantics.

    A single line item with a null supplier key empties the result, exactly as
    ``s_suppkey NOT IN (SELECT l_suppkey FROM lineitem)`` does.
    """
    t = Tables(spark, root)
    return not_in(t.supplier.select("s_suppkey", "s_name"), "s_suppkey", t.lineitem, "l_suppkey")


SUPPLIERS_NEVER_USED_SQL = """
SELECT s_suppkey, s_name FROM supplier WHERE s_suppkey NOT IN (SELECT l_suppkey FROM lineitem)
"""


def orders_above_nation_mean(spark: SparkSession, root: str) -> DataFrame:
    """Orders priced above the mean order price of their customer's nation."""
    t = Tables(spark, root)
    orders = (t.orders.where(F.col("o_totalprice").isNotNull())
              .select("o_orderkey", "o_custkey", "o_totalprice")
              .join(t.customer.select("c_custkey", "c_nationkey"),
                    F.col("o_custkey") == F.col("c_custkey")))
    return versus_group_mean_double(orders, ["c_nationkey"], "o_totalprice", "nation_mean").select(
        "o_orderkey", "c_nationkey", "o_totalprice", "nation_mean")


ORDERS_ABOVE_NATION_MEAN_SQL = """
WITH oc AS (SELECT o.o_orderkey, c.c_nationkey, o.o_totalprice FROM orders o JOIN customer c ON c.c_custkey = o.o_custkey
            WHERE o.o_totalprice IS NOT NULL),
m AS (SELECT c_nationkey, avg(o_totalprice) AS nation_mean FROM oc GROUP BY 1)
SELECT oc.o_orderkey, oc.c_nationkey, oc.o_totalprice, m.nation_mean FROM oc JOIN m USING (c_nationkey)
WHERE oc.o_totalprice > m.nation_mean
"""


def users_above_mean_view_time(spark: SparkSession, root: str) -> DataFrame:
    """Users whose total viewing time exceeds the mean total per viewing user."""
    events = Tables(spark, root).events
    views = events.where((lower_code("event_type") == "view") & F.col("user_id").isNotNull())
    totals = views.groupBy("user_id").agg(
        F.sum(F.coalesce(F.col("value"), F.lit(0.0))).alias("total_value"))
    return above_global_mean_double(totals, "total_value")


USERS_ABOVE_MEAN_VIEW_TIME_SQL = """
WITH t AS (SELECT user_id, sum(coalesce(value, 0)) AS total_value FROM events
           WHERE lower(trim(event_type)) = 'view' AND user_id IS NOT NULL GROUP BY 1)
SELECT * FROM t WHERE total_value > (SELECT avg(total_value) FROM t)
"""


def revenue_rollup_region_nation(spark: SparkSession, root: str) -> DataFrame:
    """Order value and count rolled up from nation to region to a grand total."""
    t = Tables(spark, root)
    per_customer = t.orders.groupBy("o_custkey").agg(
        F.sum("o_totalprice").alias("_revenue"), F.count(F.lit(1)).alias("_orders"))
    placed = (per_customer
              .join(t.customer.select("c_custkey", "c_nationkey"), F.col("o_custkey") == F.col("c_custkey"))
              .join(t.nation, F.col("c_nationkey") == F.col("n_nationkey"))
              .join(t.region, F.col("n_regionkey") == F.col("r_regionkey")))
    return placed.rollup("r_name", "n_name").agg(
        F.coalesce(F.sum("_revenue"), F.lit(0.0)).alias("revenue"), F.sum("_orders").cast("long").alias("order_count"))


REVENUE_ROLLUP_REGION_NATION_SQL = """
SELECT r.r_name, n.n_name, coalesce(sum(o.o_totalprice), 0) AS revenue, count(*) AS order_count
FROM orders o JOIN customer c ON c.c_custkey = o.o_custkey JOIN nation n ON n.n_nationkey = c.c_nationkey
JOIN region r ON r.r_regionkey = n.n_regionkey
GROUP BY ROLLUP (r.r_name, n.n_name)
"""


def suppliers_above_mean_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers whose line revenue exceeds the mean revenue per supplying supplier.

    A line's revenue is its extended price less its discount; lines are summed
    per supplier key before the supplier table joins in, and the mean is over
    the suppliers found in the supplier table that have lines.
    """
    t = Tables(spark, root)
    per_supplier = (t.lineitem.groupBy("l_suppkey")
                    .agg(F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue"))
                    .join(t.supplier.select("s_suppkey", "s_name"), F.col("l_suppkey") == F.col("s_suppkey"))
                    .select("s_suppkey", "s_name", "revenue"))
    return above_global_mean_double(per_supplier, "revenue")


SUPPLIERS_ABOVE_MEAN_REVENUE_SQL = """
WITH r AS (SELECT s.s_suppkey, s.s_name, sum(l.l_extendedprice * (1 - l.l_discount)) AS revenue
           FROM lineitem l JOIN supplier s ON s.s_suppkey = l.l_suppkey GROUP BY 1, 2)
SELECT * FROM r WHERE revenue > (SELECT avg(revenue) FROM r)
"""
