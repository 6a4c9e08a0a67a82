"""Reports across the shop on small made-up tables, worked out by hand."""

import datetime as dt
from itertools import combinations

from tallyframe.operators.pairs import count_pairs
from tallyframe.plans.reports import category_margin_rollup, daily_shop_report, products_bought_together, settle_sellers_by_month
from tests.test_journeys import at, order, write


def line(i, order_id, product, quantity=1, price=100, discount=0, status="정상", seller=5):
    return i, order_id, product, seller, quantity, price, discount, status


def product(i, category=1, cost=10, seller=5):
    return i, seller, category, f"p{i}", "b", 100, cost, "판매중", dt.date(2024, 1, 1)


def test_quiet_days_and_seven_day_sales(spark, table_dir):
    write(table_dir, {
        "sessions": [(1, None, "mobile", "검색", at(1, 23), 1, 0, 0)] * 2, "carts": [(1, 7, "이탈", at(12), None)],
        "products": [product(1)], "order_lines": [line(1, 1, 1, 5), line(2, 2, 1, 7), line(3, 3, 1)],
        "shop_orders": [order(1, 7, at(3)), order(2, 7, at(9)), order(3, 7, at(4), "취소 ")],
        "return_requests": [(1, 99, "불량", at(5), 1, "반려")]})
    rows = {r.day.day: tuple(r)[1:] for r in daily_shop_report(spark, table_dir.folder).collect()}
    assert sorted(rows) == list(range(1, 13))
    assert rows[1] == (1, 0, 0, 0, 0, 0) and rows[2] == (0,) * 6 and rows[4] == (0, 0, 0, 0, 0, 500)
    assert rows[3] == (0, 0, 1, 500, 0, 500) and rows[5] == (0, 0, 0, 0, 1, 500)
    assert rows[9] == (0, 0, 1, 700, 0, 1200) and rows[10] == (0, 0, 0, 0, 0, 700) and rows[12] == (0, 1, 0, 0, 0, 700)


def test_each_category_holds_those_below_it_once(spark, table_dir):
    parents = {1: None, 2: 1, 3: 2, 4: 2, 5: 1, 6: 7, 7: 6, 8: 99, 9: 9}  # 6 and 7 form a circle, 8 has an unknown parent
    write(table_dir, {
        "categories": [(i, parent, 1, f"c{i}", i) for i, parent in parents.items()],
        "products": [product(i, category=i, cost=i) for i in (2, 3, 4, 6, 8, 9)] + [product(10, category=77)],
        "order_lines": [line(i, 1, i) for i in (2, 3, 4, 6, 8, 9, 10)] + [line(20, 1, 3, status="취소")]})
    rows = {r.category_id: (r.units, r.revenue, r.cost, r.margin) for r in category_margin_rollup(spark, table_dir.folder).collect()}
    assert rows == {1: (3, 300, 9, 291), 2: (3, 300, 9, 291), 3: (1, 100, 3, 97), 4: (1, 100, 4, 96), 5: (0, 0, 0, 0),
                    6: (1, 100, 6, 94), 7: (1, 100, 6, 94), 8: (1, 100, 8, 92), 9: (1, 100, 9, 91)}


def test_pairs_of_a_large_group_spread_over_blocks(spark):
    groups = {1: range(60), 2: range(50, 70), 3: [5], 4: [5, 59]}
    rows = spark.createDataFrame([(g, i) for g, items in groups.items() for i in items], "basket int, item int")
    plain = {}
    for items in groups.values():
        for pair in combinations(items, 2):
            plain[pair] = plain.get(pair, 0) + 1
    for block in (7, 1000):
        assert {(r.item_a, r.item_b): r.groups for r in count_pairs(rows, "basket", "item", block).collect()} == plain


def test_lift(spark, table_dir):
    write(table_dir, {"products": [product(i) for i in (1, 2, 3)],
                      "order_lines": [line(1, 1, 1), line(2, 1, 2), line(3, 1, 2), line(4, 2, 1), line(5, 3, 3), line(6, 3, 1, status=" 취소"),
                                      line(7, 4, 2), line(8, 4, 44), line(9, 1, 1, quantity=0)]})
    row, = products_bought_together(spark, table_dir.folder).collect()
    assert tuple(row) == (1, 2, 1, 2, 2, 1 * 4 / (2 * 2))


def test_refunds_fall_in_their_own_month(spark, table_dir):
    april = dt.datetime(2025, 4, 2)
    request = lambda i, of, amount, time, status="완료": (i, of, "불량", time, amount, status)
    write(table_dir, {
        "products": [product(1, seller=6)], "shop_orders": [order(1, 7, at(3))],
        "order_lines": [line(1, 1, 1, 3, discount=50), line(2, 1, 1, seller=None), line(3, 1, 1, status="취소"), line(4, 99, 1)],
        "return_requests": [request(1, 1, 250, april), request(1, 1, 250, april), request(2, 1, 10, april), request(3, 2, 100, at(9)),
                            request(4, 3, 100, at(9)), request(5, 1, 70, at(9), "반려"), request(6, 4, 9, at(9))]})
    march = dt.date(2025, 3, 1)
    assert sorted(map(tuple, settle_sellers_by_month(spark, table_dir.folder).collect())) == [
        (5, march, 1, 250, 0, 250), (5, dt.date(2025, 4, 1), 0, 0, 260, -260), (6, march, 1, 100, 100, 0)]
