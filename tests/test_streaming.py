"""Streaming jobs: repeated and late rows count once, restarts neither lose nor double count."""

import datetime as dt
import glob
import os
import shutil
import tempfile
import unicodedata

from pyspark.sql import types as T

from tallyframe.sources.schemas import SHOP_SCHEMAS, as_nullable
from tallyframe.streaming.feeds import read_upserted, upsert_batches
from tallyframe.streaming.shop_streams import (
    read_order_totals,
    read_session_funnel,
    run_order_totals_stream,
    run_session_funnel_stream,
)


def _session(i, day, channel, bounce, order):
    # Made-up visit sessions for the test.
    return (i, None, "mobile", channel, dt.datetime(2024, 1, day, 10), 30, bounce, order)


def _land(spark, folder, name, rows, table):
    """Write rows as one Parquet file, then move it into the landing folder."""
    staging = tempfile.mkdtemp(prefix="stream-staging-")
    spark.createDataFrame(rows, as_nullable(SHOP_SCHEMAS[table])).coalesce(1).write.mode("overwrite").parquet(staging)
    os.makedirs(folder, exist_ok=True)
    (part,) = glob.glob(os.path.join(staging, "part-*.parquet"))
    shutil.copy(part, os.path.join(folder, f"{name}.parquet"))


def test_session_funnel_stream_restart(spark):
    base = tempfile.mkdtemp(prefix="stream-case-")
    landing, out, ckpt = (os.path.join(base, p) for p in ("landing", "out", "ckpt"))
    first = [_session(1, 1, "검색", 1, 0), _session(2, 1, "검색", 0, 1), _session(3, 2, " 직접", 0, 0)]
    # A repeated row of session 2, a late row for day 1, and a channel in NFD form.
    second = [_session(2, 1, "검색", 0, 1), _session(4, 1, "검색", 1, 0),
              _session(5, 2, unicodedata.normalize("NFD", "직접"), 0, 1)]
    _land(spark, landing, "part1", first, "sessions")
    run_session_funnel_stream(spark, landing, out, ckpt).awaitTermination()
    _land(spark, landing, "part2", second, "sessions")
    run_session_funnel_stream(spark, landing, out, ckpt).awaitTermination()
    # Restarting with nothing new leaves the table as it is.
    run_session_funnel_stream(spark, landing, out, ckpt).awaitTermination()
    got = {(r.day, r.channel): (r.sessions, r.bounces, r.orders) for r in read_session_funnel(spark, out).collect()}
    assert got == {
        (dt.date(2024, 1, 1), "검색"): (3, 2, 1),
        (dt.date(2024, 1, 2), "직접"): (2, 0, 1),
    }


def _line(i, order, product, qty, price, disc, status):
    # Made-up order lines for the test.
    return (i, order, product, None, qty, price, disc, status)


def test_order_totals_stream_restart(spark):
    base = tempfile.mkdtemp(prefix="stream-case-")
    landing, out, ckpt = (os.path.join(base, p) for p in ("landing", "out", "ckpt"))
    products = spark.createDataFrame([(1, 10, 100, "p", "b", 1000, 500, "판매중", dt.date(2024, 1, 1))],
                                     SHOP_SCHEMAS["products"])
    _land(spark, landing, "part1", [_line(1, 100, 1, 2, 1000, 100, "정상"),
                                     _line(2, 100, 1, 1, 500, 0, "취소")], "order_lines")
    run_order_totals_stream(spark, landing, products, out, ckpt).awaitTermination()
    # A repeated line, an unknown product and a line with no price.
    _land(spark, landing, "part2", [_line(1, 100, 1, 2, 1000, 100, "정상"),
                                     _line(3, 100, 9, 1, 700, 0, "정상"),
                                     _line(4, 200, 1, 1, None, 0, "정상 ")], "order_lines")
    run_order_totals_stream(spark, landing, products, out, ckpt).awaitTermination()
    run_order_totals_stream(spark, landing, products, out, ckpt).awaitTermination()
    got = {r.order_id: (r.counted_lines, r.items_amount, r.discount_amount)
           for r in read_order_totals(spark, out).collect()}
    assert got == {100: (1, 2000, 100), 200: (0, 0, 0)}


def test_compacted_batches_give_the_same_table(spark, tmp_path):
    schema = T.StructType([T.StructField("key", T.LongType()), T.StructField("value", T.LongType())])
    write = upsert_batches(str(tmp_path / "out"), ["key"], schema, compact_every=3)
    for batch in (0, 1, 2, 2, 3, 4, 5, 6):  # one batch is repeated
        write(spark.createDataFrame([(batch % 4, batch), (100 + batch, batch)], schema), batch)
        current = dict(map(tuple, read_upserted(spark, str(tmp_path / "out"), ["key"], schema).collect()))
        assert current == {b % 4: b for b in range(batch + 1)} | {100 + b: b for b in range(batch + 1)}
    assert sorted(os.listdir(tmp_path / "out_compacted")) == ["v00000002", "v00000005"]
