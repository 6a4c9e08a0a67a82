"""Declared schemas of the tables the jobs read.

The shop schemas follow the shop's source systems: keys are longs, money is in
won as integers, flags are bytes (they get summed), times are local times
without a zone. Columns declared nullable are the only ones whose nulls are
legitimate; every other null is a data-quality violation.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "long": T.LongType(),
    "int": T.IntegerType(),
    "short": T.ShortType(),
    "byte": T.ByteType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "ts": T.TimestampNTZType(),
}


def _schema(spec: str, nullable: tuple[str, ...] = ()) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], name in nullable))
    return T.StructType(fields)


# The twelve raw shop tables. In each the first column is the key.
SHOP_SCHEMAS: dict[str, T.StructType] = {
    "categories": _schema(
        "category_id long, parent_id long, depth byte, name string, sort_order int",
        nullable=("parent_id",)),
    "products": _schema(
        "product_id long, seller_id long, category_id long, product_name string, brand string, "
        "list_price int, cost int, status string, launched_at date"),
    "customers": _schema(
        "customer_id long, email string, gender string, birth_year short, signup_at date, "
        "acq_source string, signup_channel string, grade string, region string"),
    "sessions": _schema(
        "session_id long, customer_id long, device string, channel string, started_at ts, "
        "duration_sec int, is_bounce byte, did_order byte",
        nullable=("customer_id",)),
    "shop_orders": _schema(
        "order_id long, customer_id long, ordered_at ts, order_status string, payment_method string, "
        "channel string, shipping_fee int"),
    "order_lines": _schema(
        "order_line_id long, order_id long, product_id long, seller_id long, quantity int, "
        "unit_price int, item_discount int, item_status string"),
    "payments": _schema(
        "payment_id long, order_id long, method string, pg_provider string, amount int, status string, "
        "paid_at ts"),
    "shipments": _schema(
        "shipment_id long, order_id long, carrier string, region string, status string, shipped_at ts, "
        "delivered_at ts, delay_days int",
        nullable=("delivered_at",)),
    "return_requests": _schema(
        "return_id long, order_line_id long, reason string, requested_at ts, refund_amount int, "
        "status string"),
    "reviews": _schema(
        "review_id long, order_line_id long, customer_id long, product_id long, rating byte, "
        "has_photo byte, created_at ts"),
    "carts": _schema(
        "cart_id long, customer_id long, status string, created_at ts, order_id long",
        nullable=("order_id",)),
    "cart_lines": _schema(
        "cart_line_id long, cart_id long, product_id long, quantity int, added_at ts"),
}

SHOP_TABLES: tuple[str, ...] = tuple(SHOP_SCHEMAS)

# Order/line star schema with nations and regions, and a web event log.
STAR_SCHEMAS: dict[str, T.StructType] = {
    "region": _schema("r_regionkey int, r_name string"),
    "nation": _schema("n_nationkey int, n_name string, n_regionkey int"),
    "customer": _schema(
        "c_custkey long, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"),
    "supplier": _schema("s_suppkey long, s_name string, s_nationkey int, s_acctbal double"),
    "part": _schema(
        "p_partkey long, p_name string, p_brand string, p_type string, p_size int, p_retailprice double"),
    "orders": _schema(
        "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, o_orderdate ts, "
        "o_orderpriority string"),
    "lineitem": _schema(
        "l_orderkey long, l_partkey long, l_suppkey long, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, "
        "l_linestatus string, l_shipdate ts"),
    "events": _schema(
        "event_id long, ts ts, user_id long, event_type string, value double, props string"),
}

# Coupons of the shop, corrections of its order lines, and the lines of an SQL script.
FURTHER_SCHEMAS: dict[str, T.StructType] = {
    "coupons": _schema(
        "coupon_id long, coupon_name string, discount_type string, value int, min_spend int, valid_from date, valid_to date"),
    "coupon_redemptions": _schema(
        "redemption_id long, coupon_id long, customer_id long, order_id long, discount_applied int, redeemed_at ts"),
    "line_corrections": _schema(
        "correction_id long, order_line_id long, quantity int, unit_price int, item_discount int, item_status string, "
        "corrected_at ts", nullable=("unit_price",)),
    "script_lines": _schema("line_no long, line string"),
}

ALL_SCHEMAS: dict[str, T.StructType] = {**SHOP_SCHEMAS, **STAR_SCHEMAS, **FURTHER_SCHEMAS}

# Declared code domains of the shop, after trimming and NFC normalisation.
ITEM_STATUSES = ("정상", "취소", "반품")  # normal, cancelled, returned
ORDER_STATUSES = ("배송완료", "배송중", "결제완료", "부분취소", "취소")  # delivered, in transit, paid, partly cancelled, cancelled
SHIPMENT_STATUSES = ("배송준비", "배송중", "배송완료")  # preparing, in transit, delivered (in progress order)
PAYMENT_STATUSES = ("승인", "취소", "부분취소")  # approved, cancelled, partly cancelled
CART_STATUSES = ("장바구니", "이탈", "전환")  # open, abandoned, converted
CHANNELS = ("검색", "SNS광고", "추천", "오가닉", "직접")  # search, social ads, referral, organic, direct
ACQ_SOURCES = ("검색", "SNS광고", "추천", "오가닉")  # search, social ads, referral, organic
GRADES = ("VIP", "골드", "실버", "일반")  # VIP, gold, silver, regular
DEVICES = ("mobile", "desktop", "tablet")
GENDERS = ("M", "F")
SIGNUP_CHANNELS = ("app", "web")

CANCELLED = "취소"
PARTLY_CANCELLED = "부분취소"
NORMAL = "정상"
RETURNED = "반품"
APPROVED = "승인"
DELIVERED = "배송완료"
CART_OPEN = "장바구니"
CART_ABANDONED = "이탈"
CART_CONVERTED = "전환"
RETURN_REJECTED = "반려"  # return request rejected
RETURN_DONE = "완료"  # return request completed

# Orders whose items minus discounts reach this many won ship for free.
FREE_SHIPPING_THRESHOLD = 50000


def as_nullable(schema: T.StructType) -> T.StructType:
    """The same columns with every field nullable, as raw data arrives."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
