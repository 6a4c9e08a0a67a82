"""Corrections of order lines on small made-up tables: which one stands, and which files change."""

import os

from tallyframe.plans.corrections import correct_orders, latest_corrections, store_orders
from tallyframe.sources.schemas import FURTHER_SCHEMAS, as_nullable
from tallyframe.sources.tables import Tables
from tests.test_journeys import at, order, write
from tests.test_reports import line, product

ORDERS = 40


def tables(spark, table_dir):
    write(table_dir, {"products": [product(1)], "shop_orders": [order(i, 7, at(1)) for i in range(1, ORDERS + 1)],
                      "order_lines": [line(i, i, 1, 2) for i in range(1, ORDERS + 1)] + [line(99, 98, 1)]})
    return Tables(spark, table_dir.folder)


def corrections(spark, rows):
    return spark.createDataFrame(rows, as_nullable(FURTHER_SCHEMAS["line_corrections"]))


def files(path):
    """Data files under a folder, with their times."""
    found = [os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.startswith("part-")]
    return {name: os.stat(name).st_mtime_ns for name in found}


ROWS = [(5, 1, 9, 100, 0, "정상", at(5)), (6, 1, 3, 100, 10, "정상", at(6)), (7, 1, 4, None, 0, "정상", at(6)), (7, 1, 4, None, 0, "정상", at(6)),
        (8, 2, 1, 50, 5, " 정상", at(2)), (9, 3, 2, 100, 0, "취소", at(2)), (10, 555, 1, 1, 0, "정상", at(2)), (11, 4, 2, 100, 0, "정상", at(3))]
# Order 1 ends with an unknown price, order 3 is cancelled, and order 4 is corrected to what it was.
CORRECTED = {1: 0, 2: 45, 3: 0, 4: 200, 5: 200}


def totals(df):
    return {r.order_id: r.total_amount for r in df.collect()}


def test_latest_correction_stands_with_its_nulls(spark):
    row = latest_corrections(corrections(spark, ROWS)).where("order_line_id = 1").first()
    assert (row.correction_id, row.quantity, row.unit_price) == (7, 4, None)


def test_only_touched_buckets_are_rewritten(spark, table_dir):
    t, path = tables(spark, table_dir), f"{table_dir.folder}/orders"
    store_orders(t, path, buckets=16)
    before = files(path)
    found = totals(correct_orders(t, corrections(spark, ROWS), path, buckets=16))
    assert len(found) == ORDERS and {i: found[i] for i in CORRECTED} == CORRECTED
    after = files(path)
    kept = set(before) & set(after)
    assert len(kept) >= len(before) - 3 and all(before[f] == after[f] for f in kept) and after != before
    assert [r.correction_id for r in spark.read.parquet(f"{path}_unknown_lines").collect()] == [10]
    assert totals(correct_orders(t, corrections(spark, ROWS), path, buckets=16)) == found
    assert files(path) == after


def test_batches_in_any_order_give_the_same_table(spark, table_dir):
    t, path = tables(spark, table_dir), f"{table_dir.folder}/orders"
    store_orders(t, path, buckets=4)
    for batch in (ROWS[5:], ROWS[2:5], ROWS[:2], ROWS[1:4]):
        found = totals(correct_orders(t, corrections(spark, batch), path, buckets=4))
    assert {i: found[i] for i in CORRECTED} == CORRECTED
