"""Which of several rows of a shipment stands."""

import datetime as dt

import pytest

from tallyframe.plans.delivery import current_shipments

SCHEMA = ("shipment_id long, order_id long, carrier string, region string, status string, shipped_at timestamp_ntz, "
          "delivered_at timestamp_ntz, delay_days int")
EARLY, LATE = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 9)
# Each pair is equal up to one column of the comparison, and there the first row is the greater one.
PAIRS = {
    "progress": ((1, 1, "a", "a", "배송완료", EARLY, None, 0), (1, 9, "b", "b", "배송중", LATE, LATE, 9)),
    "status": ((1, 1, "a", "a", "보류", EARLY, None, 0), (1, 9, "b", "b", "반송", LATE, None, 9)),
    "delivered_at": ((1, 1, "a", "a", "배송완료", EARLY, LATE, 0), (1, 9, "b", "b", "배송완료", LATE, EARLY, 9)),
    "a known delivery time": ((1, 1, "a", "a", "배송완료", EARLY, EARLY, 0), (1, 9, "b", "b", "배송완료", LATE, None, 9)),
    "shipped_at": ((1, 1, "a", "a", "배송중", LATE, None, 0), (1, 9, "b", "b", "배송중", EARLY, None, 9)),
    "delay_days": ((1, 1, "a", "a", "배송중", LATE, None, 9), (1, 9, "b", "b", "배송중", LATE, None, 0)),
    "order_id": ((1, 9, "a", "a", "배송중", LATE, None, 9), (1, 1, "b", "b", "배송중", LATE, None, 9)),
    "carrier": ((1, 9, "b", "a", "배송중", LATE, None, 9), (1, 9, "a", "b", "배송중", LATE, None, 9)),
    "region": ((1, 9, "b", "b", "배송중", LATE, None, 9), (1, 9, "b", "a", "배송중", LATE, None, 9)),
}


@pytest.mark.parametrize("name", PAIRS)
def test_greater_row_stands(spark, name):
    winner, other = PAIRS[name]
    for rows in ([winner, other], [other, winner]):
        assert [tuple(r) for r in current_shipments(spark.createDataFrame(rows, SCHEMA)).collect()] == [winner]


def test_delivery_time_of_an_undelivered_row_does_not_count(spark):
    rows = [(1, 1, "a", "a", "배송중 ", EARLY, LATE, 0), (1, 1, "a", "a", "배송중", LATE, None, 0)]
    assert [tuple(r) for r in current_shipments(spark.createDataFrame(rows, SCHEMA)).collect()] == [(1, 1, "a", "a", "배송중", LATE, None, 0)]
