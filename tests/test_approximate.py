"""Approximate jobs stay inside their stated error bounds against exact DuckDB answers."""

import os

import pytest

from tallyframe.plans.delivery import delivery_delay_quantiles_approx
from tallyframe.plans.products import distinct_product_buyers_approx
from tests.oracle import duck_connection


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_product_buyers_within_five_percent(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = {r["product_id"]: (r["lines"], r["buyers_estimate"])
           for r in distinct_product_buyers_approx(spark, path).collect()}
    exact = duck_connection(path).execute("""
        SELECT l.product_id, count(*), count(DISTINCT o.customer_id)
        FROM (SELECT DISTINCT * FROM order_lines) l
        JOIN (SELECT DISTINCT order_id, customer_id FROM shop_orders) o USING (order_id)
        WHERE nfc_normalize(trim(l.item_status)) <> '취소' GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for product, lines, buyers in exact:
        assert got[product][0] == lines
        assert abs(got[product][1] - buyers) <= 0.05 * buyers


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delay_quantiles_within_rank_bound(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = {r["carrier"]: r for r in delivery_delay_quantiles_approx(spark, path).collect()}
    con = duck_connection(path)
    delivered = con.execute("""
        WITH s AS (SELECT DISTINCT shipment_id, nfc_normalize(trim(status)) AS status,
                          nfc_normalize(trim(carrier)) AS carrier, delay_days FROM shipments),
        r AS (SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY
                CASE status WHEN '배송완료' THEN 3 WHEN '배송중' THEN 2 WHEN '배송준비' THEN 1 ELSE 0 END DESC) rn
              FROM s)
        SELECT carrier, list_sort(list(delay_days)) FROM r WHERE rn = 1 AND status = '배송완료' GROUP BY 1
    """).fetchall()
    assert len(got) == len(delivered)
    for carrier, delays in delivered:
        n = len(delays)
        row = got[carrier]
        assert row["shipments"] == n
        for value, q in ((row["approx_median"], 0.5), (row["approx_p90"], 0.9)):
            assert value in delays
            lo = sum(d < value for d in delays)
            hi = sum(d <= value for d in delays)
            # Some rank of the value within the sorted delays lies within 1% of q*n.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
