"""Edge cases on small tables built by the tests (made-up rows, some deliberately dirty)."""

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from tallyframe.operators.ordering import global_positions
from tallyframe.plans import products, questions
from tallyframe.sources.schemas import SHOP_SCHEMAS, STAR_SCHEMAS, as_nullable

T0 = dt.datetime(2024, 3, 1, 10)
NFD_CANCELLED = unicodedata.normalize("NFD", "취소")


def _shop(write, name, rows):
    write(name, rows, as_nullable(SHOP_SCHEMAS[name]))


def _product(pid, seller=1, category=61, brand="B", price=1000, cost=500):
    return (pid, seller, category, f"p{pid}", brand, price, cost, "판매중", dt.date(2024, 1, 1))


def _order(oid, customer=1, fee=3000, status="배송완료"):
    return (oid, customer, T0, status, "카드", "app", fee)


def _line(lid, oid, pid, qty, price, disc=0, status="정상", seller=None):
    return (lid, oid, pid, seller, qty, price, disc, status)


def _base_shop(write, order_rows, line_rows, product_rows=None, customers=((1,), (2,))):
    _shop(write, "products", product_rows or [_product(1), _product(2)])
    _shop(write, "shop_orders", order_rows)
    _shop(write, "order_lines", line_rows)
    _shop(write, "customers", [(c[0], f"u{c[0]}@x.test", "M", 1990, dt.date(2023, 1, 1), "검색", "app",
                                "일반", "서울") for c in customers])


def test_top_products_keep_ties_at_the_cut(spark, table_dir):
    prods = [_product(p) for p in range(1, 14)]
    lines = [_line(p, 1, p, 1, 1000 * (20 - p)) for p in range(1, 10)]
    # Products 10, 11 and 12 tie for tenth place; product 13 comes after them.
    lines += [_line(100 + p, 1, p, 1, 5000) for p in (10, 11, 12)] + [_line(113, 1, 13, 1, 4000)]
    _base_shop(table_dir, [_order(1)], lines, prods)
    got = {r.product_id: r.rank for r in products.top_products_by_revenue(spark, table_dir.folder).collect()}
    assert got == {**{p: p for p in range(1, 10)}, 10: 10, 11: 10, 12: 10}


def _star(write, name, rows):
    write(name, rows, as_nullable(STAR_SCHEMAS[name]))


def _lineitem(order, part, supp):
    return (order, part, supp, 1, 1.0, 10.0, 0.0, 0.0, "N", "O", T0)


def test_not_in_with_a_null_key_is_empty(spark, table_dir):
    _star(table_dir, "supplier", [(1, "s1", 1, 0.0), (2, "s2", 1, 0.0), (3, "s3", 1, 0.0)])
    _star(table_dir, "lineitem", [_lineitem(1, 1, 1), _lineitem(1, 2, 2)])
    assert [r.s_suppkey for r in questions.suppliers_never_used(spark, table_dir.folder).collect()] == [3]
    _star(table_dir, "lineitem", [_lineitem(1, 1, 1), _lineitem(1, 2, None)])
    assert questions.suppliers_never_used(spark, table_dir.folder).count() == 0


def test_most_ordered_part_keeps_ties(spark, table_dir):
    _star(table_dir, "part", [(p, f"p{p}", "b", "t", 1, 1.0) for p in (1, 2, 3)])
    _star(table_dir, "lineitem", [_lineitem(1, 1, 1), _lineitem(2, 1, 2), _lineitem(3, 2, 1),
                                  _lineitem(4, 2, 1), _lineitem(5, 3, 1), _lineitem(6, 9, 1),
                                  _lineitem(7, 9, 1), _lineitem(8, 9, 1)])
    got = sorted((r.p_partkey, r.line_count) for r in questions.most_ordered_part(spark, table_dir.folder).collect())
    # Part 9 is not in the catalogue, so the tie of parts 1 and 2 wins.
    assert got == [(1, 2), (2, 2)]
    _star(table_dir, "supplier", [(1, "s1", 1, 0.0), (2, "s2", 1, 0.0)])
    tops = sorted((r.p_partkey, r.line_count, r.s_suppkey)
                  for r in questions.suppliers_of_top_part(spark, table_dir.folder).collect())
    assert tops == [(1, 2, 1), (1, 2, 2), (2, 2, 1)]


def test_category_walk_handles_deep_trees_cycles_and_unknown_parents(spark, table_dir):
    rows = [(1, None, 1, "A", 1), (2, 1, 2, "B", 1), (3, 2, 3, "C", 1), (4, 3, 3, "D", 1),
            (7, 8, 2, "X", 1), (8, 7, 2, "Y", 1), (9, 77, 2, "Z", 1), (10, 10, 1, "S", 1)]
    _shop(table_dir, "categories", rows)
    got = {r.category_id: (r.level, r.root_id, r.path)
           for r in products.category_paths(spark, table_dir.folder).collect()}
    assert got[4] == (4, 1, "A > B > C > D")
    assert got[1] == (1, 1, "A")
    for broken in (7, 8, 9, 10):
        assert got[broken] == (None, None, None)


def test_global_positions_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") % 37).alias("k"), F.col("id").alias("v"))
    order = [F.col("k").desc(), F.col("v").asc()]
    a = global_positions(df, order, running={"cum": "v"}, partitions=3).collect()
    b = global_positions(df, order, running={"cum": "v"}, partitions=11).collect()
    assert sorted(map(tuple, a), key=lambda t: t[2]) == sorted(map(tuple, b), key=lambda t: t[2])
    positions = sorted(r.position for r in a)
    assert positions == list(range(1, 5001))
    expected, cum = {}, 0
    for k, v in sorted(((r.k, r.v) for r in a), key=lambda kv: (-kv[0], kv[1])):
        cum += v
        expected[v] = cum
    assert all(r.cum == expected[r.v] for r in a)


def test_points_round_half_up_and_childless_headers_are_zero(spark):
    from decimal import Decimal

    from tallyframe.plans.retail import reconcile_sales
    zero = Decimal("0.00")
    sales = spark.createDataFrame(
        [(1, "정상", zero, zero, zero, zero), (2, "취소", zero, zero, zero, zero), (3, "정상", zero, zero, zero, zero)],
        "sale_id long, sale_status string, gross_amount decimal(14,2), discount_amount decimal(14,2), "
        "net_amount decimal(14,2), point_earned decimal(12,2)")
    items = spark.createDataFrame(
        [(1, 1, 12350.00, 0.00), (2, 1, 5000.00, 100.00)],
        "sale_id long, quantity int, unit_price double, line_discount double").selectExpr(
        "sale_id", "quantity", "cast(unit_price as decimal(12,2)) unit_price",
        "cast(line_discount as decimal(12,2)) line_discount")
    got = {r.sale_id: (r.gross_amount, r.net_amount, r.point_earned) for r in reconcile_sales(sales, items).collect()}
    # 1% of 12,350 is 123.50, which rounds half up to 124; cancelled sales and headers without lines earn 0.
    assert got[1] == (Decimal("12350.00"), Decimal("12350.00"), Decimal("124.00"))
    assert got[2] == (Decimal("5000.00"), Decimal("4900.00"), Decimal("0.00"))
    assert got[3] == (zero, zero, zero)


def test_two_customers_with_one_name_stay_two_rows(spark, table_dir):
    # Made-up customers sharing a name.
    _star(table_dir, "customer", [(1, "Kim", 1, 0.0, "A"), (2, "Kim", 1, 0.0, "A"), (3, "Lee", 1, 0.0, "A")])
    orders_rows = [(10, 1, "O", 500.0, T0, "1"), (11, 2, "O", 400.0, T0, "1"), (12, 3, "O", 100.0, T0, "1"),
                   (13, 3, "O", None, T0, "1")]
    _star(table_dir, "orders", orders_rows)
    got = sorted((r.c_custkey, r.c_name, r.max_price)
                 for r in questions.customers_above_mean_bill(spark, table_dir.folder).collect())
    assert got == [(1, "Kim", 500.0), (2, "Kim", 400.0)]


def test_reviewed_order_without_shipment_has_null_delay(spark, table_dir):
    _base_shop(table_dir, [_order(1), _order(2)], [_line(1, 1, 1, 1, 1000), _line(2, 2, 1, 1, 1000)])
    ship = as_nullable(SHOP_SCHEMAS["shipments"])
    table_dir("shipments", [(7, 1, "A", "서울", "배송중", T0, None, 2), (7, 1, "A", "서울", "배송완료", T0, T0, 3)], ship)
    rev = as_nullable(SHOP_SCHEMAS["reviews"])
    table_dir("reviews", [(1, 1, 1, 1, 2, 0, T0), (2, 2, 1, 1, 5, 0, T0), (3, 2, 1, 1, 9, 0, T0)], rev)
    from tallyframe.plans.delivery import rating_by_delivery_delay
    got = {r.delay_days: (r.reviews, r.mean_rating, r.low_share)
           for r in rating_by_delivery_delay(spark, table_dir.folder).collect()}
    # The delivered status row wins; the out-of-range rating is ignored.
    assert got == {3: (1, 2.0, 1.0), None: (1, 5.0, 0.0)}


def test_lines_under_a_broken_category_have_no_root(spark, table_dir):
    # Made-up tree: category 62 is a leaf that lost its parent link.
    _shop(table_dir, "categories", [(1, None, 1, "Root", 1), (11, 1, 2, "Mid", 1), (61, 11, 3, "Leaf", 1),
                                    (62, None, 3, "Orphan leaf", 2)])
    _base_shop(table_dir, [_order(1)], [_line(1, 1, 1, 1, 1000), _line(2, 1, 2, 1, 9000)],
               [_product(1, category=61), _product(2, category=62)])
    rev = as_nullable(SHOP_SCHEMAS["reviews"])
    table_dir("reviews", [(1, 1, 1, 1, 3, 0, T0), (2, 2, 1, 2, 5, 1, T0)], rev)
    mix = products.category_mix_by_quarter(spark, table_dir.folder).collect()
    assert [(r.category_id, r.revenue, r.share) for r in mix] == [(1, 1000, 1.0)]
    roots = products.root_categories_above_mean_rating(spark, table_dir.folder).collect()
    assert all(r.category_id is not None for r in roots)
    enriched = {r.order_line_id: r.root_id for r in
                products.enrich_order_lines(spark, table_dir.folder, table_dir.folder + "/wide").collect()}
    assert enriched == {1: 1, 2: None}


def test_seller_return_rate_by_hand(spark, table_dir):
    lines = [_line(1, 1, 1, 1, 100), _line(1, 1, 1, 1, 100), _line(2, 1, 2, 1, 100, status=" 반품 "), _line(3, 1, 2, 0, 100, seller=7),
             _line(4, 1, 1, 1, 100, status=NFD_CANCELLED), _line(5, 1, 99, 1, 100)]
    _base_shop(table_dir, [_order(1)], lines, [_product(1, seller=1), _product(2, seller=2)])
    # Line 2 has two requests, one of them stored twice; line 4 is cancelled.
    requests = [(1, 2, "반려 "), (1, 2, "반려 "), (2, 2, "완료"), (3, 4, "완료")]
    _shop(table_dir, "return_requests", [(i, line, "불량", T0, 100, status) for i, line, status in requests])
    assert sorted(map(tuple, products.seller_return_rate(spark, table_dir.folder).collect())) == [
        (1, 1, 0, 0.0, 0, None), (2, 1, 1, 1.0, 2, 0.5), (7, 1, 0, 0.0, 0, None)]
