"""What happened around an order: the visit that led to it and the events that followed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import clean_code, lower_code
from tallyframe.operators.quality import union_all
from tallyframe.operators.sequences import fill_forward, number_within
from tallyframe.plans.delivery import SQL_CURRENT_SHIPMENTS, current_shipments
from tallyframe.plans.shop_core import lines_once, orders_once
from tallyframe.session import output_path
from tallyframe.sinks import write_table
from tallyframe.sources.tables import Tables


def attribute_orders_to_sessions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each order with the customer's latest visit before it, to credit channels and devices with orders.

    Visits and orders of a customer run along one time line, and every order takes the
    visit that stands last before it; no order is paired with all visits. Of visits that
    start together the highest id counts. Orders without an earlier visit have nulls.
    """
    t = Tables(spark, root)
    # Copies of a session are equal, so they need no removing: only the last row counts.
    visits = t.sessions.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.col("started_at").alias("at"), F.lit(0).alias("kind"), F.col("session_id").alias("id"),
        F.struct("session_id", "started_at", "channel", "device").alias("visit"))
    orders = orders_once(t).select("customer_id", F.col("ordered_at").alias("at"), F.lit(1).alias("kind"), F.col("order_id").alias("id"))
    line = visits.unionByName(orders, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    found = fill_forward(line, ["customer_id"], "day", ["at", "kind", "id"], "visit").where("kind = 1")
    df = found.select(F.col("id").alias("order_id"), "customer_id", F.col("at").alias("ordered_at"), "visit.session_id", "visit.started_at",
                      clean_code("visit.channel").alias("channel"), lower_code("visit.device").alias("device"))
    return write_table(df, out or output_path(spark, "shop", "orders_attributed", root))


ATTRIBUTE_ORDERS_TO_SESSIONS_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, ordered_at FROM shop_orders),
s AS (SELECT customer_id, started_at, max(session_id) AS session_id FROM sessions WHERE customer_id IS NOT NULL GROUP BY 1, 2),
v AS (SELECT DISTINCT session_id, channel, device FROM sessions)
SELECT o.order_id, o.customer_id, o.ordered_at, s.session_id, s.started_at, nfc_normalize(trim(v.channel)) AS channel,
       lower(trim(v.device)) AS device
FROM o ASOF LEFT JOIN s ON o.customer_id = s.customer_id AND o.ordered_at >= s.started_at
LEFT JOIN v ON v.session_id = s.session_id
"""

# Events of an order, in the order that they take when their times are equal.
EVENTS = ("ordered", "paid", "shipped", "delivered", "return_requested", "reviewed")


def order_events(t: Tables) -> DataFrame:
    """All events of the shop's feeds with their order, null where the order line is unknown."""
    ships = current_shipments(t.shipments)
    lines = lines_once(t).select("order_line_id", "order_id")
    requests = t.return_requests.dropDuplicates(["return_id"]).select("order_line_id", "requested_at", "return_id")
    reviews = t.reviews.dropDuplicates(["review_id"]).select("order_line_id", "created_at", "review_id")
    feeds = ((orders_once(t), "ordered_at", "order_id"), (t.payments.dropDuplicates(["payment_id"]), "paid_at", "payment_id"),
             (ships, "shipped_at", "shipment_id"), (ships.where(F.col("delivered_at").isNotNull()), "delivered_at", "shipment_id"),
             (requests.join(lines, "order_line_id", "left"), "requested_at", "return_id"),
             (reviews.join(lines, "order_line_id", "left"), "created_at", "review_id"))
    return union_all(feed.select("order_id", F.lit(kind).alias("kind"), F.lit(name).alias("event"),
                                 F.col(time).alias("event_at"), F.col(source).alias("source_id"))
                     for kind, (name, (feed, time, source)) in enumerate(zip(EVENTS, feeds)))


def order_event_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every order's events, numbered by time, and keep events of no known order in a quarantine.

    The feeds are read once into a table with each event's outcome; the log and the quarantine
    (beside the log, its name ending in ``_without_order``) are made from it. It is one table, as
    a folder for each outcome would have every task sort its events once more, in memory. An order's
    events are numbered in slices of a day, so an order with very many events spreads over tasks.
    """
    t = Tables(spark, root)
    known = t.shop_orders.select("order_id").distinct().withColumn("outcome", F.lit("known"))
    checked = order_events(t).join(known, "order_id", "left").withColumn("outcome", F.coalesce("outcome", F.lit("unknown")))
    path = out or output_path(spark, "shop", "order_events", root)
    staged = write_table(checked, f"{path}_checked")
    write_table(staged.where("outcome = 'unknown'").drop("outcome", "kind"), f"{path}_without_order")
    log = number_within(staged.where("outcome = 'known'").withColumn("day", F.to_date("event_at")), ["order_id"], "day", ["event_at", "kind", "source_id"])
    return write_table(log.select("order_id", "seq", "event", "event_at", "source_id"), path)


ORDER_EVENT_LOG_SQL = f"""
WITH {SQL_CURRENT_SHIPMENTS},
l AS (SELECT DISTINCT order_line_id, order_id FROM order_lines),
e AS (SELECT DISTINCT order_id, 0 AS kind, 'ordered' AS event, ordered_at AS event_at, order_id AS source_id FROM shop_orders
  UNION ALL SELECT DISTINCT order_id, 1, 'paid', paid_at, payment_id FROM payments
  UNION ALL SELECT order_id, 2, 'shipped', shipped_at, shipment_id FROM cur
  UNION ALL SELECT order_id, 3, 'delivered', delivered_at, shipment_id FROM cur WHERE delivered_at IS NOT NULL
  UNION ALL SELECT DISTINCT l.order_id, 4, 'return_requested', requested_at, return_id FROM return_requests JOIN l USING (order_line_id)
  UNION ALL SELECT DISTINCT l.order_id, 5, 'reviewed', created_at, review_id FROM reviews JOIN l USING (order_line_id))
SELECT order_id, (row_number() OVER (PARTITION BY order_id ORDER BY event_at, kind, source_id))::INT AS seq, event, event_at, source_id
FROM e WHERE order_id IN (SELECT order_id FROM shop_orders)
"""
