"""Conformance jobs: clean and quarantined rows together cover every distinct input row once."""

import os
import tempfile

import pytest

from tallyframe.plans.quality import conform_customers, conform_order_lines, conform_sessions
from tests.oracle import duck_connection

CASES = [
    (conform_order_lines, "order_lines", "order_line_id",
     {"bad_item_status", "bad_quantity", "bad_unit_price", "bad_item_discount", "unknown_order", "unknown_product"}),
    (conform_sessions, "sessions", "session_id",
     {"bad_device", "bad_channel", "negative_duration", "bad_is_bounce", "bad_did_order", "missing_started_at"}),
    (conform_customers, "customers", "customer_id",
     {"bad_email", "bad_gender", "bad_grade", "bad_acq_source", "bad_signup_channel"}),
]


@pytest.mark.parametrize("job,table,key,reasons", CASES, ids=[c[1] for c in CASES])
def test_clean_and_quarantine_partition_the_rows(spark, data_root, job, table, key, reasons):
    folder = os.path.join(data_root, "odd")
    out = os.path.join(tempfile.mkdtemp(prefix="conform-"), table)
    clean = job(spark, folder, out)
    quarantine = spark.read.parquet(out + "_quarantine")
    distinct = duck_connection(folder).execute(f"SELECT count(DISTINCT {key}) FROM {table}").fetchone()[0]
    clean_keys = {r[0] for r in clean.select(key).collect()}
    held = [(r[0], r[1]) for r in quarantine.select(key, "reason").collect()]
    held_keys = [k for k, _ in held]
    assert len(held_keys) == len(set(held_keys))
    assert not clean_keys & set(held_keys)
    assert len(clean_keys) + len(held_keys) == distinct
    assert {reason for _, reason in held} <= reasons


def test_first_failed_check_is_the_reason(spark, table_dir):
    import datetime as dt

    from tallyframe.sources.schemas import SHOP_SCHEMAS, as_nullable
    t0 = dt.datetime(2024, 1, 1)
    table_dir("shop_orders", [(1, 1, t0, "배송완료", "카드", "app", 0)], as_nullable(SHOP_SCHEMAS["shop_orders"]))
    table_dir("products", [(1, 7, 61, "p", "b", 100, 50, "판매중", dt.date(2024, 1, 1))],
              as_nullable(SHOP_SCHEMAS["products"]))
    # Made-up dirty lines: several fail more than one check.
    table_dir("order_lines", [
        (1, 1, 1, None, 1, 100, 0, " 정상 "),      # clean; seller filled from the product
        (2, 9, 9, 3, 0, None, -1, "??"),           # every check fails: status comes first
        (3, 9, 1, 3, 0, 100, 0, "정상"),           # quantity before the unknown order
        (4, 9, 1, 3, 1, 100, 0, "반품"),           # unknown order
        (5, 1, 9, 3, 1, 100, 0, "취소"),           # unknown product
    ], as_nullable(SHOP_SCHEMAS["order_lines"]))
    out = os.path.join(table_dir.folder, "conformed")
    clean = {r.order_line_id: (r.seller_id, r.item_status) for r in
             conform_order_lines(spark, table_dir.folder, out).collect()}
    held = {r.order_line_id: r.reason for r in spark.read.parquet(out + "_quarantine").collect()}
    assert clean == {1: (7, "정상")}
    assert held == {2: "bad_item_status", 3: "bad_quantity", 4: "unknown_order", 5: "unknown_product"}


def test_quarantine_holds_rows_as_they_came(spark, table_dir):
    import datetime as dt

    from tallyframe.sources.schemas import SHOP_SCHEMAS, as_nullable
    dirty = (1, " No Address ", "m ", None, dt.date(2024, 1, 1), "검색 ", "APP", "VIP", None)
    table_dir("customers", [dirty], as_nullable(SHOP_SCHEMAS["customers"]))
    out = os.path.join(table_dir.folder, "conformed")
    assert conform_customers(spark, table_dir.folder, out).count() == 0
    assert tuple(spark.read.parquet(out + "_quarantine").first()) == (*dirty, "bad_email")
