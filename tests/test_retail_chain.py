"""The store-chain builder and the chain jobs, on a small generated chain."""

import glob
import os
import tempfile
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyframe.datasets.retail_chain import build_retail_chain
from tallyframe.plans import retail
from tests.oracle import compare

SCALE = 0.01


@pytest.fixture(scope="module")
def chain(spark):
    folder = tempfile.mkdtemp(prefix="chain-")
    tables = build_retail_chain(spark, SCALE, folder)
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return folder, tables, con


@pytest.mark.parametrize("name", ["reconcile_sale_totals", "stockout_lost_value", "promotion_effect",
                                  "chain_sales_rollup", "member_grade_concentration",
                                  "visit_conversion_by_store", "chain_category_trend"])
def test_chain_job_matches_reference_sql(spark, chain, name):
    folder, _, con = chain
    df = getattr(retail, name)(spark, folder)
    res = con.execute(getattr(retail, f"{name.upper()}_SQL"))
    assert compare([tuple(r) for r in df.collect()], df.columns, res.fetchall(),
                   [d[0] for d in res.description]) is None


def test_headers_equal_sum_of_lines(chain):
    _, _, con = chain
    bad = con.execute("""
        SELECT count(*) FROM sales s LEFT JOIN
          (SELECT sale_id, sum(quantity * unit_price) g, sum(line_discount) d FROM sale_items GROUP BY 1) i USING (sale_id)
        WHERE s.gross_amount <> coalesce(i.g, 0) OR s.discount_amount <> coalesce(i.d, 0)
           OR s.net_amount <> s.gross_amount - s.discount_amount
           OR (s.sale_status <> '정상' AND s.point_earned <> 0)""").fetchone()[0]
    assert bad == 0


def test_keys_unique_and_relations_hold(chain):
    _, _, con = chain
    for table, key in [("sales", "sale_id"), ("sale_items", "sale_item_id"), ("products", "product_id"),
                       ("tenants", "tenant_id"), ("members", "member_id")]:
        n, d = con.execute(f"SELECT count(*), count(DISTINCT {key}) FROM {table}").fetchone()
        assert n == d and n > 0
    orphans = con.execute("SELECT count(*) FROM sale_items WHERE sale_id NOT IN (SELECT sale_id FROM sales)"
                          " OR product_id NOT IN (SELECT product_id FROM products)").fetchone()[0]
    assert orphans == 0
    lines = con.execute("SELECT min(c), max(c) FROM (SELECT count(*) c FROM sale_items GROUP BY sale_id)").fetchone()
    assert lines[0] == 1 and lines[1] <= 6


def test_generation_does_not_depend_on_partitioning(spark, chain):
    folder, _, _ = chain
    other = tempfile.mkdtemp(prefix="chain-")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = build_retail_chain(spark, SCALE, other)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    for name in ("sales", "sale_items", "inventory_snapshots"):
        first = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
        assert first.exceptAll(again[name]).count() == 0
        assert again[name].exceptAll(first).count() == 0


def test_draws_equal_zlib_crc32(spark):
    import zlib
    from tallyframe.functions.draws import draw
    got = spark.range(1, 50).select("id", draw("sample", "id").alias("d")).collect()
    assert all(r.d == zlib.crc32(f"sample:{r.id}".encode()) for r in got)


@pytest.mark.parametrize("rule,broken", [
    ("staff sell in their own store", "FROM sales s JOIN employees e USING (employee_id) WHERE s.store_id <> e.store_id"),
    ("tenants sell in their own store", "FROM sales s JOIN tenants t USING (tenant_id) WHERE s.store_id <> t.store_id"),
    ("lines hold products of the sale's tenant at their price", """
        FROM sale_items i JOIN sales s USING (sale_id) JOIN products p USING (product_id)
        WHERE p.tenant_id <> s.tenant_id OR p.unit_price <> i.unit_price"""),
    ("members buy once they have joined", "FROM sales JOIN members USING (member_id) WHERE sold_at::DATE < joined_at"),
    ("members visit once they have joined", "FROM visits JOIN members USING (member_id) WHERE visited_at::DATE < joined_at"),
    ("lines are discounted on promotion days only", """
        FROM sale_items i JOIN sales s USING (sale_id) JOIN products p USING (product_id)
        LEFT JOIN promotions o ON o.store_id = s.store_id AND o.dept_category = p.dept_category
                              AND s.sold_at::DATE BETWEEN o.start_date AND o.end_date
        WHERE (i.line_discount > 0) <> (o.promotion_id IS NOT NULL)"""),
    ("departments lie on a floor of their store", "FROM departments ANTI JOIN floors USING (floor_id, store_id)"),
])
def test_data_hold_together(chain, rule, broken):
    _, _, con = chain
    assert con.execute(f"SELECT count(*) {broken}").fetchone()[0] == 0, rule


def test_busy_months_sell_more(chain):
    _, tables, _ = chain
    per_month = {r.month: r["count"] for r in tables["sales"].groupBy(F.month("sold_at").alias("month")).count().collect()}
    assert len(per_month) == 12 and per_month[12] > 1.3 * per_month[6]


def test_category_trend_compares_halves(spark):
    import datetime as dt
    from decimal import Decimal
    # Made-up sales: food sells 2 then 6 units, beauty 4 then 2; a cancelled sale is ignored.
    sales = spark.createDataFrame(
        [(1, "정상", dt.datetime(2024, 3, 1)), (2, "정상", dt.datetime(2024, 9, 1)), (3, "취소", dt.datetime(2024, 9, 2)),
         (4, "정상", dt.datetime(2024, 2, 1)), (5, "정상", dt.datetime(2024, 8, 1))],
        "sale_id long, sale_status string, sold_at timestamp_ntz")
    products = spark.createDataFrame([(1, "FOOD"), (2, "BEAUTY")], "product_id long, dept_category string")
    items = spark.createDataFrame(
        [(1, 1, 2, 1000, 0), (2, 1, 6, 1000, 0), (3, 1, 9, 1000, 0), (4, 2, 4, 500, 0), (5, 2, 2, 500, 100)],
        "sale_id long, product_id long, quantity int, unit_price int, line_discount int").selectExpr(
        "sale_id", "product_id", "quantity", "cast(unit_price as decimal(12,2)) unit_price",
        "cast(line_discount as decimal(12,2)) line_discount")
    rows = {(r.half, r.dept_category): r for r in retail.category_trend(sales, items, products).collect()}
    h1, h2 = dt.date(2024, 1, 1), dt.date(2024, 7, 1)
    assert rows[(h2, "FOOD")].units == 6 and rows[(h2, "FOOD")].unit_change == 2.0
    assert rows[(h2, "BEAUTY")].unit_change == -0.5 and rows[(h1, "BEAUTY")].prev_units is None
    assert rows[(h2, "BEAUTY")].revenue == Decimal("900.00")
    assert abs(rows[(h1, "FOOD")].share - 0.5) < 1e-12


def test_category_trend_joins_lines_once(spark):
    items = spark.range(40).selectExpr("id AS sale_id", "id % 4 AS product_id", "2 AS quantity", "CAST(10 AS decimal(12,2)) AS unit_price",
                                       "CAST(1 AS decimal(12,2)) AS line_discount")
    products = spark.createDataFrame([(i, "ab"[i % 2]) for i in range(4)], "product_id long, dept_category string")
    sales = spark.createDataFrame([(i, retail.NORMAL_SALE, datetime(2024, 1 + i % 12, 1)) for i in range(40)],
                                  "sale_id long, sale_status string, sold_at timestamp_ntz")
    trend = retail.category_trend(sales, items, products)
    assert trend._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1
    assert sum(r.units for r in trend.collect()) == 80
