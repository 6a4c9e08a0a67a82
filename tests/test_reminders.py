"""Cart reminders after every micro-batch of small made-up feeds equal a plain test over what has arrived."""

import datetime as dt
import os
import random

from tallyframe.sources.schemas import SHOP_SCHEMAS, as_nullable
from tallyframe.streaming.reminders import read_cart_reminders, run_cart_reminders

START = dt.datetime(2025, 1, 1)
WEEK = dt.timedelta(days=7)


def plain(carts, orders):
    clock = max((o[2] for o in orders), default=START)
    return sorted({c[0] for c in carts if c[3] + WEEK <= clock and not any(o[1] == c[1] and c[3] <= o[2] <= c[3] + WEEK for o in orders)})


def test_every_batch(spark, tmp_path):
    draw = random.Random(1)
    hour = lambda most: START + dt.timedelta(hours=draw.randrange(most))
    folders = {name: str(tmp_path / name) for name in ("carts", "shop_orders")}
    arrived = {"carts": [], "shop_orders": []}
    changed = 0
    before: list[int] = []
    for batch in range(5):
        latest = 24 * 12 * (batch + 1)
        new = {"carts": [(100 * batch + i, draw.randrange(9), "이탈", hour(latest), None) for i in range(25)],
               "shop_orders": [(100 * batch + i, draw.randrange(9), hour(latest), "배송완료", "카드", "app", 0) for i in range(6)]}
        new["carts"] += arrived["carts"][:3]  # repeated rows
        if batch == 1:
            # An order at the very end of a cart's wait answers it.
            new["shop_orders"].append((999, new["carts"][0][1], new["carts"][0][3] + WEEK, "취소", "카드", "app", 0))
        for name, rows in new.items():
            arrived[name] += rows
            spark.createDataFrame(rows, as_nullable(SHOP_SCHEMAS[name])).coalesce(1).write.mode("append").parquet(folders[name])
        # Every batch is a restart of the stream from its checkpoint.
        run_cart_reminders(spark, folders["carts"], folders["shop_orders"], str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
        found = sorted(r.cart_id for r in read_cart_reminders(spark, str(tmp_path / "out")).collect())
        assert found == plain(arrived["carts"], arrived["shop_orders"])
        changed += bool(set(before) - set(found))
        before = found
    assert before and changed  # late orders withdrew reminders
    assert len(os.listdir(tmp_path / "out" / "reminders")) > 1
