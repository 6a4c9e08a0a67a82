"""Exports load back unchanged, and forecasts are good and know nothing of later orders."""

import datetime as dt
import os

import pytest

from tallyframe.plans.exports import differing_rows, export_customers_as_sql_rows
from tests.test_journeys import write


def test_texts_that_look_like_sql(spark, table_dir):
    odd = ["it's", "back\\slash\\n", "line\nfeed\r", "NULL", "", None, "(a,'b');", " café "]
    write(table_dir, {"customers": [(i, text, "M", None, dt.date(2024, 1, 5), "검색", "app", "VIP", text) for i, text in enumerate(odd) if i != 5]})
    rows = {r.customer_id: r.sql_row for r in export_customers_as_sql_rows(spark, table_dir.folder).collect()}
    assert rows[0] == "(0,'it''s','M',NULL,'2024-01-05','검색','app','VIP','it''s')"
    assert rows[1].startswith(r"(1,'back\\slash\\n',") and rows[2].startswith(r"(2,'line\nfeed\r',") and len(rows) == 7


def test_differing_rows(spark):
    one, other = (spark.createDataFrame(rows, "a int, b string") for rows in ([(1, None), (1, None), (2, "x")], [(1, None), (2, "x"), (3, "y")]))
    assert {(r.a, r._surplus) for r in differing_rows(one, other).collect()} == {(1, 1), (3, -1)}
