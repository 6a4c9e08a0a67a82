"""Shared building blocks of the shop jobs.

Raw shop tables repeat rows: rows equal in their key are copies, so one row
per key is kept by a key-level ``dropDuplicates`` (an aggregation that
combines map-side). An order line *counts* toward revenue when its status,
trimmed and NFC-normalised, is not cancelled, its quantity is at least 1, its
price is known and its product is in the catalogue. Returned lines count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.text import clean_code
from tallyframe.sources.schemas import CANCELLED, FREE_SHIPPING_THRESHOLD
from tallyframe.sources.tables import Tables


def lines_once(t: Tables) -> DataFrame:
    return t.order_lines.dropDuplicates(["order_line_id"])


def orders_once(t: Tables) -> DataFrame:
    return t.shop_orders.dropDuplicates(["order_id"])


def customers_once(t: Tables) -> DataFrame:
    return t.customers.dropDuplicates(["customer_id"])


def line_value(quantity: str = "quantity", price: str = "unit_price",
               discount: str = "item_discount") -> Column:
    """quantity x unit price - discount, as an exact long."""
    return F.col(quantity).cast("long") * F.col(price).cast("long") - F.col(discount).cast("long")


def counts_toward_revenue(status: Column) -> Column:
    return ((status != F.lit(CANCELLED)) & (F.col("quantity") >= 1)
            & F.col("unit_price").isNotNull())


def sold_lines(t: Tables) -> DataFrame:
    """Distinct lines that count toward revenue if their product is known, with clean ``item_status`` and ``revenue``."""
    # Copies of a line are identical, so filtering before de-duplication gives
    # the same lines; it lets the quantity and price tests reach the Parquet
    # scan and keeps cancelled lines out of the shuffle.
    return (t.order_lines.where((F.col("quantity") >= 1) & F.col("unit_price").isNotNull())
            .withColumn("item_status", clean_code("item_status"))
            .where(F.col("item_status") != F.lit(CANCELLED))
            .dropDuplicates(["order_line_id"]).withColumn("revenue", line_value()))


def counted_lines(t: Tables, product_cols: tuple[str, ...] = ()) -> DataFrame:
    """Distinct counted lines with clean ``item_status`` and ``revenue``.

    The catalogue join is an inner join on ``product_id`` that also brings
    ``product_cols`` (prefixed ``product_``); adaptive execution broadcasts the
    catalogue when its measured size allows and otherwise sort-merges. Totals
    per product should sum ``sold_lines`` before they join the catalogue: a
    grouping on the join key keeps adaptive execution from splitting a hot product.
    """
    products = t.products.select(
        "product_id", *[F.col(c).alias(f"product_{c}") for c in product_cols])
    return sold_lines(t).join(products, "product_id")


def line_seller(line_seller_col: str = "seller_id",
                product_seller_col: str = "product_seller_id") -> Column:
    """A line's seller: its own seller_id, or the product's when null."""
    return F.coalesce(F.col(line_seller_col), F.col(product_seller_col))


def reconciled_orders(t: Tables) -> DataFrame:
    """Order headers with item, discount, shipping and total amounts from their lines.

    One row per distinct order. Orders with lines but none counted total their
    shipping fee; orders with no line rows at all total 0 and keep their fee.
    The free-shipping rule sets the fee to 0 from 50,000 won of items minus
    discounts.
    """
    known = t.products.select("product_id", F.lit(True).alias("_known"))
    # Both steps combine map-side: many copies of one line collapse before the
    # de-duplication shuffle, and a large order is pre-summed before the
    # per-order shuffle, so no single task receives a hot key's rows.
    lines = lines_once(t).select(
        "order_id", "product_id", "quantity", "unit_price", "item_discount",
        clean_code("item_status").alias("item_status"))
    flagged = lines.join(known, "product_id", "left")
    counted = F.coalesce(counts_toward_revenue(F.col("item_status")) & F.col("_known"), F.lit(False))
    sums = flagged.groupBy("order_id").agg(
        F.sum(F.when(counted, F.col("quantity").cast("long") * F.col("unit_price").cast("long"))
              .otherwise(F.lit(0).cast("long"))).alias("items_amount"),
        F.sum(F.when(counted, F.col("item_discount").cast("long"))
              .otherwise(F.lit(0).cast("long"))).alias("discount_amount"),
        F.count(F.lit(1)).alias("_line_rows"),
    )
    orders = orders_once(t).select(
        "order_id", "customer_id", "ordered_at",
        clean_code("order_status").alias("order_status"),
        F.col("shipping_fee").alias("_quoted_fee"))
    joined = orders.join(sums, "order_id", "left")
    items = F.coalesce(F.col("items_amount"), F.lit(0).cast("long"))
    discount = F.coalesce(F.col("discount_amount"), F.lit(0).cast("long"))
    fee = F.when(items - discount >= FREE_SHIPPING_THRESHOLD, F.lit(0)).otherwise(F.col("_quoted_fee"))
    total = F.when(F.col("_line_rows").isNull(), F.lit(0).cast("long")).otherwise(
        items - discount + fee.cast("long"))
    return joined.select(
        "order_id", "customer_id", "ordered_at", "order_status",
        items.alias("items_amount"), discount.alias("discount_amount"),
        fee.cast("int").alias("shipping_fee"), total.alias("total_amount"),
        F.col("_quoted_fee").alias("quoted_fee"))


def live_orders_of_known_customers(t: Tables) -> DataFrame:
    """Reconciled orders that are not cancelled and whose customer exists."""
    known = customers_once(t).select("customer_id")
    return (reconciled_orders(t).where(F.col("order_status") != F.lit(CANCELLED))
            .join(known, "customer_id", "left_semi"))


# DuckDB forms of the shared definitions, used by the reference SQL of the
# shop jobs. Codes are normalised with trim + nfc_normalize.
SQL_COUNTED_LINES = """
lines AS (SELECT DISTINCT * FROM order_lines),
counted AS (
  SELECT l.order_line_id, l.order_id, l.product_id, l.seller_id, l.quantity, l.unit_price,
         l.item_discount, nfc_normalize(trim(l.item_status)) AS item_status,
         l.quantity::BIGINT * l.unit_price - l.item_discount AS revenue
  FROM lines l
  WHERE nfc_normalize(trim(l.item_status)) <> '취소' AND l.quantity >= 1
    AND l.unit_price IS NOT NULL AND l.product_id IN (SELECT product_id FROM products))
"""

SQL_RECONCILED_ORDERS = """
lines_r AS (SELECT DISTINCT * FROM order_lines),
flagged AS (
  SELECT order_id, quantity, unit_price, item_discount,
         coalesce(nfc_normalize(trim(item_status)) <> '취소' AND quantity >= 1
                  AND unit_price IS NOT NULL
                  AND product_id IN (SELECT product_id FROM products), false) AS c
  FROM lines_r),
sums AS (
  SELECT order_id,
         sum(CASE WHEN c THEN quantity::BIGINT * unit_price ELSE 0 END) AS items,
         sum(CASE WHEN c THEN item_discount::BIGINT ELSE 0 END) AS disc,
         count(*) AS n
  FROM flagged GROUP BY order_id),
orders_once AS (SELECT DISTINCT * FROM shop_orders),
recon AS (
  SELECT o.order_id, o.customer_id, o.ordered_at, nfc_normalize(trim(o.order_status)) AS order_status,
         coalesce(s.items, 0)::BIGINT AS items_amount, coalesce(s.disc, 0)::BIGINT AS discount_amount,
         CASE WHEN coalesce(s.items, 0) - coalesce(s.disc, 0) >= 50000 THEN 0 ELSE o.shipping_fee END AS shipping_fee,
         CASE WHEN s.n IS NULL THEN 0
              ELSE coalesce(s.items, 0) - coalesce(s.disc, 0)
                   + CASE WHEN coalesce(s.items, 0) - coalesce(s.disc, 0) >= 50000 THEN 0 ELSE o.shipping_fee END
         END::BIGINT AS total_amount,
         o.shipping_fee AS quoted_fee
  FROM orders_once o LEFT JOIN sums s USING (order_id))
"""
