"""Visits that led to orders and the events that followed them, on small made-up tables."""

import datetime as dt
import os

from tallyframe.plans.journeys import attribute_orders_to_sessions, order_event_log
from tallyframe.sources.schemas import SHOP_SCHEMAS, as_nullable


def at(day, hour=0):
    return dt.datetime(2025, 3, day, hour)


def write(table_dir, tables):
    for name, rows in tables.items():
        table_dir(name, rows, as_nullable(SHOP_SCHEMAS[name]))


def order(order_id, customer_id, time, status="배송완료"):
    return order_id, customer_id, time, status, "카드", "app", 0


def test_attribution(spark, table_dir):
    session = lambda i, customer, time, channel="검색", device="mobile": (i, customer, device, channel, time, 1, 1, 0)
    write(table_dir, {
        "sessions": [session(1, 7, at(1)), session(2, 7, at(5, 9), " 추천 ", " Desktop"), session(2, 7, at(5, 9), " 추천 ", " Desktop"),
                     session(3, 7, at(5, 9)), session(4, 7, at(9)), session(5, None, at(2)), session(6, 8, at(9))],
        "shop_orders": [order(10, 7, at(1)), order(11, 7, at(4)), order(12, 7, at(5, 9)), order(13, 7, at(30), "취소"), order(13, 7, at(30), "취소"),
                        order(14, 8, at(8)), order(15, 9, at(9))]})
    found = {r.order_id: (r.session_id, r.channel, r.device) for r in attribute_orders_to_sessions(spark, table_dir.folder).collect()}
    none = (None, None, None)
    # A visit that starts with the order counts; of two that start together the higher id; visits may be weeks old.
    assert found == {10: (1, "검색", "mobile"), 11: (1, "검색", "mobile"), 12: (3, "검색", "mobile"), 13: (4, "검색", "mobile"), 14: none, 15: none}
    assert attribute_orders_to_sessions(spark, table_dir.folder).count() == 6


def test_codes_of_the_visit_are_cleaned(spark, table_dir):
    write(table_dir, {"sessions": [(1, 7, " Desktop ", " 추천 ", at(1), 1, 0, 0)], "shop_orders": [order(1, 7, at(2))]})
    row = attribute_orders_to_sessions(spark, table_dir.folder).first()
    assert (row.channel, row.device) == ("추천", "desktop")


def test_event_log(spark, table_dir):
    line = lambda i, of: (i, of, 1, 1, 1, 100, 0, "정상")
    write(table_dir, {
        "shop_orders": [order(1, 7, at(2)), order(2, 7, at(2)), order(2, 7, at(2))],
        "payments": [(31, 1, "카드", "p", 1, "승인", at(2)), (30, 1, "카드", "p", 1, "승인", at(2)), (30, 1, "카드", "p", 1, "승인", at(2)),
                     (32, 99, "카드", "p", 1, "승인", at(3))],
        "shipments": [(40, 1, "a", "b", "배송중", at(3), None, 1), (40, 1, "a", "b", "배송완료", at(3), at(3), 1), (41, 2, "a", "b", "배송준비", at(1), at(4), 1)],
        "order_lines": [line(50, 1), line(51, 98)],
        "return_requests": [(60, 50, "불량", at(3), 1, "접수"), (61, 77, "불량", at(3), 1, "접수")],
        "reviews": [(70, 50, 7, 1, 5, 0, at(9)), (71, 51, 7, 1, 5, 0, at(9))]})
    out = f"{table_dir.folder}/log"
    for _ in range(2):  # a rerun replaces the tables
        log = sorted(map(tuple, order_event_log(spark, table_dir.folder, out).collect()))
        # Equal times go by kind of event, then by id; an event before its order keeps its place.
        assert log == [(1, 1, "ordered", at(2), 1), (1, 2, "paid", at(2), 30), (1, 3, "paid", at(2), 31), (1, 4, "shipped", at(3), 40),
                       (1, 5, "delivered", at(3), 40), (1, 6, "return_requested", at(3), 60), (1, 7, "reviewed", at(9), 70),
                       (2, 1, "shipped", at(1), 41), (2, 2, "ordered", at(2), 2)]
        quarantine = sorted((r.event, r.order_id, r.source_id) for r in spark.read.parquet(f"{out}_without_order").collect())
        assert quarantine == [("paid", 99, 32), ("return_requested", None, 61), ("reviewed", 98, 71)]


def test_events_are_staged_without_a_sort_by_outcome(spark, table_dir):
    write(table_dir, {"shop_orders": [order(1, 7, at(2))], "payments": [(32, 99, "카드", "p", 1, "승인", at(3))],
                      "shipments": [], "order_lines": [], "return_requests": [], "reviews": []})
    order_event_log(spark, table_dir.folder, f"{table_dir.folder}/log")
    # A folder for each outcome would need its rows sorted.
    assert not [name for name in os.listdir(f"{table_dir.folder}/log_checked") if name.startswith("outcome=")]
    assert {(r.event, r.outcome) for r in spark.read.parquet(f"{table_dir.folder}/log_checked").collect()} == {("ordered", "known"), ("paid", "unknown")}
