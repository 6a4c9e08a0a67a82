"""Data-quality reports, consistency checks, conformance with quarantine, ingest.

Reports scan each table once and aggregate map-side. Conformance jobs split
raw rows into a clean table and a quarantine table with one reason per row;
both are replaced on every run, so reruns and restarts are idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import clean_code, email_key, lower_code, trim_ws, upper_code
from tallyframe.operators.quality import (
    distinct_rows,
    duplicate_keys,
    null_counts,
    orphans,
    rule_counts,
    union_all,
)
from tallyframe.plans.shop_core import customers_once, lines_once, orders_once
from tallyframe.session import output_path
from tallyframe.sinks import write_table
from tallyframe.sources.schemas import (
    ACQ_SOURCES,
    CANCELLED,
    CART_ABANDONED,
    CART_CONVERTED,
    CART_OPEN,
    CHANNELS,
    DELIVERED,
    DEVICES,
    GENDERS,
    GRADES,
    ITEM_STATUSES,
    NORMAL,
    ORDER_STATUSES,
    PARTLY_CANCELLED,
    SHOP_SCHEMAS,
    SHOP_TABLES,
    SIGNUP_CHANNELS,
)
from tallyframe.sources.tables import Tables, read_table, table_path


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first check that fails (a check is true when the row passes)."""
    reason = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def _with_stored(df: DataFrame) -> DataFrame:
    return df.withColumn("stored", F.struct(*df.columns))


def _split(df: DataFrame, reason: Column, clean_cols: list[Column], spark: SparkSession,
           dataset: str, table: str, out: str | None, root: str) -> DataFrame:
    """Write clean rows and quarantined rows (with ``reason``); return the clean table.

    The input is evaluated once, into a table split by outcome from which both are made.
    The quarantine holds rows as they came, which ``df`` keeps in ``stored``.
    """
    base = out or output_path(spark, dataset, table, root)
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("rejected")
    checked = write_table(df.withColumn("reason", reason).withColumn("outcome", outcome), base + "_checked", partition_by=["outcome"])
    write_table(checked.where("outcome = 'rejected'").select("stored.*", "reason"), base + "_quarantine")
    return write_table(checked.where("outcome = 'clean'").select(*clean_cols), base)


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Key values stored in two or more rows, per shop table, and whether copies differ."""
    t = Tables(spark, root)
    return union_all(duplicate_keys(t[name], name, t[name].columns[0]) for name in SHOP_TABLES)


DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, {cols[0]}::BIGINT AS key_value, count(*) AS row_count,
       count(DISTINCT ({', '.join(cols)})) AS distinct_rows
FROM {name} WHERE {cols[0]} IS NOT NULL GROUP BY {cols[0]} HAVING count(*) > 1"""
    for name, cols in ((n, [f.name for f in s.fields]) for n, s in SHOP_SCHEMAS.items()))


def null_violation_report(spark: SparkSession, root: str) -> DataFrame:
    """Nulls in every column the shop's schema declares not nullable."""
    t = Tables(spark, root)
    return union_all(
        null_counts(t[name], name, [f.name for f in SHOP_SCHEMAS[name].fields if not f.nullable])
        for name in SHOP_TABLES)


NULL_VIOLATION_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, count(*) FILTER (WHERE {f.name} IS NULL) AS null_count FROM {name}"
    for name, schema in SHOP_SCHEMAS.items() for f in schema.fields if not f.nullable)

# Logical relations of the shop: (child table, child column, parent table, parent key).
SHOP_RELATIONS = (
    ("categories", "parent_id", "categories", "category_id"),
    ("products", "category_id", "categories", "category_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("reviews", "product_id", "products", "product_id"),
    ("cart_lines", "product_id", "products", "product_id"),
    ("sessions", "customer_id", "customers", "customer_id"),
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("reviews", "customer_id", "customers", "customer_id"),
    ("carts", "customer_id", "customers", "customer_id"),
    ("order_lines", "order_id", "shop_orders", "order_id"),
    ("payments", "order_id", "shop_orders", "order_id"),
    ("shipments", "order_id", "shop_orders", "order_id"),
    ("carts", "order_id", "shop_orders", "order_id"),
    ("return_requests", "order_line_id", "order_lines", "order_line_id"),
    ("reviews", "order_line_id", "order_lines", "order_line_id"),
    ("cart_lines", "cart_id", "carts", "cart_id"),
)


def orphan_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct values of each foreign key that match no parent row."""
    t = Tables(spark, root)
    return union_all(orphans(t[child], f"{child}.{fk}", fk, t[parent], key)
                     for child, fk, parent, key in SHOP_RELATIONS)


ORPHAN_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}.{fk}' AS relation, count(*) AS orphan_rows, count(DISTINCT {fk}) AS orphan_keys
FROM {child} WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)"""
    for child, fk, parent, key in SHOP_RELATIONS)


def _in_set(values: tuple[str, ...]) -> str:
    return "{" + ", ".join(values) + "}"


# Domain rules: (rule name, table, SQL condition true for a violation). Values
# are compared as stored, without trimming, case folding or normalisation.
DOMAIN_RULES = (
    (f"order_lines.item_status not in {_in_set(ITEM_STATUSES)}", "order_lines",
     "item_status NOT IN ({})".format(", ".join(f"'{v}'" for v in ITEM_STATUSES))),
    ("order_lines.quantity < 1", "order_lines", "quantity < 1"),
    ("order_lines.unit_price < 0", "order_lines", "unit_price < 0"),
    ("order_lines.item_discount < 0", "order_lines", "item_discount < 0"),
    ("reviews.rating outside 1..5", "reviews", "rating NOT BETWEEN 1 AND 5"),
    ("sessions.duration_sec < 0", "sessions", "duration_sec < 0"),
    (f"sessions.device not in {_in_set(DEVICES)}", "sessions",
     "device NOT IN ({})".format(", ".join(f"'{v}'" for v in DEVICES))),
    (f"customers.gender not in {_in_set(GENDERS)}", "customers",
     "gender NOT IN ({})".format(", ".join(f"'{v}'" for v in GENDERS))),
    (f"shop_orders.order_status not in {_in_set(ORDER_STATUSES)}", "shop_orders",
     "order_status NOT IN ({})".format(", ".join(f"'{v}'" for v in ORDER_STATUSES))),
    ("products.product_name longer than 200 characters", "products", "char_length(product_name) > 200"),
    ("customers.email longer than 160 characters", "customers", "char_length(email) > 160"),
)


def domain_violation_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored values outside their declared domain or length, one row per rule."""
    t = Tables(spark, root)
    tables = []
    for name in dict.fromkeys(table for _, table, _ in DOMAIN_RULES):
        rules = [(rule, F.expr(cond)) for rule, table, cond in DOMAIN_RULES if table == name]
        tables.append(rule_counts(t[name], rules))
    return union_all(tables)


DOMAIN_VIOLATION_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{rule}' AS rule, count(*) FILTER (WHERE {cond}) AS violations FROM {table}"
    for rule, table, cond in DOMAIN_RULES)


def _issue_rows(df: DataFrame, key: str, issues: list[tuple[str, Column]],
                extra: list[str] = ()) -> DataFrame:
    found = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in issues])
    return df.select(key, *extra, F.explode(F.filter(found, lambda x: x.isNotNull())).alias("issue"))


def shipment_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Shipment rows whose dates, status or order break the delivery rules."""
    t = Tables(spark, root)
    ships = t.shipments.distinct().withColumn("status", clean_code("status"))
    orders = orders_once(t).select("order_id", "ordered_at",
                                   clean_code("order_status").alias("order_status"),
                                   F.lit(True).alias("_known"))
    j = ships.join(orders, "order_id", "left")
    known = F.col("_known").isNotNull()
    delivered = F.col("status") == DELIVERED
    expected_delivery = F.timestamp_add("DAY", F.col("delay_days") + 1, F.col("ordered_at"))
    issues = [
        ("unknown_order", ~known),
        ("shipped_late", known & (F.col("shipped_at") != F.timestamp_add("DAY", F.lit(1), F.col("ordered_at")))),
        ("delivered_mismatch", known & delivered & (F.col("delivered_at") != expected_delivery)),
        ("missing_delivery", known & delivered & F.col("delivered_at").isNull()),
        ("early_delivery", known & ~delivered & F.col("delivered_at").isNotNull()),
        ("cancelled_order", known & (F.col("order_status") == CANCELLED)),
    ]
    return _issue_rows(j, "shipment_id", issues).distinct()


SHIPMENT_CONSISTENCY_CHECK_SQL = """
WITH s AS (SELECT DISTINCT shipment_id, order_id, nfc_normalize(trim(status)) AS status, shipped_at,
                  delivered_at, delay_days FROM shipments),
o AS (SELECT DISTINCT order_id, ordered_at, nfc_normalize(trim(order_status)) AS order_status FROM shop_orders),
j AS (SELECT s.*, o.ordered_at, o.order_status, o.order_id IS NOT NULL AS known FROM s LEFT JOIN o USING (order_id))
SELECT DISTINCT shipment_id, issue FROM (
  SELECT shipment_id, 'unknown_order' AS issue FROM j WHERE NOT known
  UNION ALL SELECT shipment_id, 'shipped_late' FROM j WHERE known AND shipped_at <> ordered_at + INTERVAL 1 DAY
  UNION ALL SELECT shipment_id, 'delivered_mismatch' FROM j
    WHERE known AND status = '배송완료' AND delivered_at <> ordered_at + to_days(delay_days + 1)
  UNION ALL SELECT shipment_id, 'missing_delivery' FROM j WHERE known AND status = '배송완료' AND delivered_at IS NULL
  UNION ALL SELECT shipment_id, 'early_delivery' FROM j
    WHERE known AND status IS DISTINCT FROM '배송완료' AND delivered_at IS NOT NULL
  UNION ALL SELECT shipment_id, 'cancelled_order' FROM j WHERE known AND order_status = '취소')
"""


def header_line_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose header status contradicts their lines' statuses, or with no lines."""
    t = Tables(spark, root)
    per_order = (lines_once(t).select("order_id", clean_code("item_status").alias("s"))
                 .groupBy("order_id").agg(
                     F.count(F.lit(1)).alias("line_count"),
                     F.count_if(F.col("s") == CANCELLED).alias("_cancelled")))
    orders = orders_once(t).select("order_id", clean_code("order_status").alias("status"))
    j = orders.join(per_order, "order_id", "left").withColumn(
        "line_count", F.coalesce(F.col("line_count"), F.lit(0)).cast("long"))
    n, c, status = F.col("line_count"), F.coalesce(F.col("_cancelled"), F.lit(0)), F.col("status")
    issues = [
        ("no_lines", n == 0),
        ("cancelled_with_live_line", (status == CANCELLED) & (c < n)),
        ("partial_without_cancel", (status == PARTLY_CANCELLED) & (c == 0)),
        ("live_all_cancelled", ~status.isin(CANCELLED, PARTLY_CANCELLED) & (n > 0) & (c == n)),
    ]
    return _issue_rows(j, "order_id", issues, ["line_count"]).select("order_id", "issue", "line_count")


HEADER_LINE_CONSISTENCY_SQL = """
WITH o AS (SELECT DISTINCT order_id, nfc_normalize(trim(order_status)) AS status FROM shop_orders),
l AS (SELECT order_id, count(*) AS n, count(*) FILTER (WHERE s = '취소') AS c
      FROM (SELECT DISTINCT order_line_id, order_id, nfc_normalize(trim(item_status)) AS s FROM order_lines)
      GROUP BY 1),
j AS (SELECT o.order_id, o.status, coalesce(l.n, 0) AS n, coalesce(l.c, 0) AS c FROM o LEFT JOIN l USING (order_id))
SELECT order_id, 'no_lines' AS issue, n AS line_count FROM j WHERE n = 0
UNION ALL SELECT order_id, 'cancelled_with_live_line', n FROM j WHERE status = '취소' AND c < n
UNION ALL SELECT order_id, 'partial_without_cancel', n FROM j WHERE status = '부분취소' AND c = 0
UNION ALL SELECT order_id, 'live_all_cancelled', n FROM j
  WHERE status NOT IN ('취소', '부분취소') AND n > 0 AND c = n
"""


def refund_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Return requests whose refund differs from the line's net value, or whose line is unknown."""
    t = Tables(spark, root)
    requests = t.return_requests.dropDuplicates(["return_id"]).select("return_id", "order_line_id",
                                                                       "refund_amount")
    lines = lines_once(t).select(
        "order_line_id", F.lit(True).alias("_known"),
        (F.col("quantity").cast("long") * F.col("unit_price").cast("long")
         - F.col("item_discount").cast("long")).alias("line_value"))
    j = requests.join(lines, "order_line_id", "left")
    issue = (F.when(F.col("_known").isNull(), F.lit("unknown_line"))
             .when(F.col("line_value").isNull() | (F.col("refund_amount") != F.col("line_value")),
                   F.lit("refund_mismatch")))
    return j.select("return_id", issue.alias("issue"), "refund_amount", "line_value").where(
        F.col("issue").isNotNull())


REFUND_CONSISTENCY_CHECK_SQL = """
WITH q AS (SELECT DISTINCT return_id, order_line_id, refund_amount FROM return_requests),
l AS (SELECT DISTINCT order_line_id, quantity::BIGINT * unit_price - item_discount AS line_value FROM order_lines)
SELECT q.return_id, CASE WHEN l.order_line_id IS NULL THEN 'unknown_line' ELSE 'refund_mismatch' END AS issue,
       q.refund_amount, l.line_value
FROM q LEFT JOIN l USING (order_line_id)
WHERE l.order_line_id IS NULL OR l.line_value IS NULL OR q.refund_amount IS DISTINCT FROM l.line_value
"""


def review_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Reviews that do not match the purchase they cite."""
    t = Tables(spark, root)
    reviews = t.reviews.dropDuplicates(["review_id"])
    lines = lines_once(t).select(
        "order_line_id", "order_id", F.col("product_id").alias("_line_product"),
        clean_code("item_status").alias("_status"), F.lit(True).alias("_known"))
    orders = orders_once(t).select("order_id", F.col("customer_id").alias("_order_customer"))
    j = reviews.join(lines, "order_line_id", "left").join(orders, "order_id", "left")
    known = F.col("_known").isNotNull()
    issues = [
        ("unknown_line", ~known),
        ("other_product", known & (F.col("product_id") != F.col("_line_product"))),
        ("other_customer", known & (F.col("_order_customer").isNull()
                                    | (F.col("customer_id") != F.col("_order_customer")))),
        ("not_normal_line", known & (F.col("_status").isNull() | (F.col("_status") != NORMAL))),
        ("bad_rating", known & ~F.col("rating").between(1, 5)),
    ]
    return _issue_rows(j, "review_id", issues)


REVIEW_CONSISTENCY_CHECK_SQL = """
WITH r AS (SELECT DISTINCT * FROM reviews),
l AS (SELECT DISTINCT order_line_id, order_id, product_id, nfc_normalize(trim(item_status)) AS status FROM order_lines),
o AS (SELECT DISTINCT order_id, customer_id FROM shop_orders),
j AS (SELECT r.review_id, r.customer_id, r.product_id, r.rating, l.order_line_id IS NOT NULL AS known,
             l.product_id AS lp, l.status, o.customer_id AS oc
      FROM r LEFT JOIN l USING (order_line_id) LEFT JOIN o ON o.order_id = l.order_id)
SELECT review_id, 'unknown_line' AS issue FROM j WHERE NOT known
UNION ALL SELECT review_id, 'other_product' FROM j WHERE known AND product_id <> lp
UNION ALL SELECT review_id, 'other_customer' FROM j WHERE known AND (oc IS NULL OR customer_id <> oc)
UNION ALL SELECT review_id, 'not_normal_line' FROM j WHERE known AND status IS DISTINCT FROM '정상'
UNION ALL SELECT review_id, 'bad_rating' FROM j WHERE known AND rating NOT BETWEEN 1 AND 5
"""


def cart_order_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Carts whose status and order link disagree (first issue only)."""
    t = Tables(spark, root)
    carts = t.carts.dropDuplicates(["cart_id"]).select(
        "cart_id", "customer_id", "order_id", clean_code("status").alias("status"))
    orders = orders_once(t).select("order_id", F.col("customer_id").alias("_order_customer"),
                                   F.lit(True).alias("_known"))
    j = carts.join(orders, "order_id", "left")
    converted = F.col("status") == CART_CONVERTED
    known = F.col("_known").isNotNull()
    issue = (F.when(converted & F.col("order_id").isNull(), F.lit("converted_without_order"))
             .when(converted & ~known, F.lit("converted_unknown_order"))
             .when(F.col("status").isin(CART_OPEN, CART_ABANDONED) & F.col("order_id").isNotNull(),
                   F.lit("order_on_open_cart"))
             .when(converted & known & (F.col("customer_id") != F.col("_order_customer")),
                   F.lit("other_customer")))
    return j.select("cart_id", issue.alias("issue"), "order_id").where(F.col("issue").isNotNull())


CART_ORDER_CONSISTENCY_SQL = """
WITH c AS (SELECT DISTINCT cart_id, customer_id, order_id, nfc_normalize(trim(status)) AS status FROM carts),
o AS (SELECT DISTINCT order_id, customer_id FROM shop_orders),
j AS (SELECT c.*, o.order_id IS NOT NULL AS known, o.customer_id AS oc FROM c LEFT JOIN o USING (order_id)),
i AS (SELECT cart_id, order_id,
             CASE WHEN status = '전환' AND order_id IS NULL THEN 'converted_without_order'
                  WHEN status = '전환' AND NOT known THEN 'converted_unknown_order'
                  WHEN status IN ('장바구니', '이탈') AND order_id IS NOT NULL THEN 'order_on_open_cart'
                  WHEN status = '전환' AND known AND customer_id <> oc THEN 'other_customer' END AS issue
      FROM j)
SELECT cart_id, issue, order_id FROM i WHERE issue IS NOT NULL
"""


def duplicate_emails(spark: SparkSession, root: str) -> DataFrame:
    """E-mail keys (trimmed, NFC, lower-case) shared by two or more customers."""
    customers = customers_once(Tables(spark, root)).select(
        "customer_id", "signup_at", email_key("email").alias("email_key")).where(
        F.col("email_key").isNotNull())
    return (customers.groupBy("email_key").agg(
        F.sort_array(F.collect_set("customer_id")).alias("customer_ids"),
        F.min("signup_at").alias("first_signup"))
        .where(F.size("customer_ids") >= 2))


DUPLICATE_EMAILS_SQL = """
WITH c AS (SELECT DISTINCT customer_id, signup_at, lower(nfc_normalize(trim(email))) AS email_key
           FROM customers WHERE email IS NOT NULL)
SELECT email_key, list_sort(list(DISTINCT customer_id)) AS customer_ids, min(signup_at) AS first_signup
FROM c GROUP BY 1 HAVING count(DISTINCT customer_id) >= 2
"""


def conform_order_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split distinct order lines into clean lines and a quarantine with reasons.

    A null seller is filled from the product; statuses are normalised.
    """
    t = Tables(spark, root)
    orders = t.shop_orders.select("order_id").distinct().withColumn("_order_known", F.lit(True))
    products = t.products.select("product_id", F.col("seller_id").alias("_product_seller"),
                                 F.lit(True).alias("_product_known"))
    lines = (_with_stored(lines_once(t)).withColumn("item_status", clean_code("item_status"))
             .join(orders, "order_id", "left").join(products, "product_id", "left"))
    checks = [
        ("bad_item_status", F.col("item_status").isin(*ITEM_STATUSES)),
        ("bad_quantity", F.col("quantity") >= 1),
        ("bad_unit_price", F.col("unit_price").isNotNull() & (F.col("unit_price") >= 0)),
        ("bad_item_discount", F.col("item_discount") >= 0),
        ("unknown_order", F.col("_order_known").isNotNull()),
        ("unknown_product", F.col("_product_known").isNotNull()),
    ]
    clean_cols = ["order_line_id", "order_id", "product_id",
                  F.coalesce(F.col("seller_id"), F.col("_product_seller")).alias("seller_id"),
                  "quantity", "unit_price", "item_discount", "item_status"]
    return _split(lines, _first_failure(checks), clean_cols, spark, "shop", "order_lines_clean", out, root)


CONFORM_ORDER_LINES_SQL = """
SELECT l.order_line_id, l.order_id, l.product_id, coalesce(l.seller_id, p.seller_id) AS seller_id, l.quantity,
       l.unit_price, l.item_discount, nfc_normalize(trim(l.item_status)) AS item_status
FROM (SELECT DISTINCT * FROM order_lines) l JOIN products p USING (product_id)
WHERE nfc_normalize(trim(l.item_status)) IN ('정상', '취소', '반품') AND l.quantity >= 1
  AND l.unit_price >= 0 AND l.item_discount >= 0 AND l.order_id IN (SELECT order_id FROM shop_orders)
"""


def conform_sessions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split distinct sessions into clean, normalised sessions and a quarantine."""
    t = Tables(spark, root)
    sessions = (_with_stored(t.sessions.dropDuplicates(["session_id"]))
                .withColumn("device", lower_code("device")).withColumn("channel", clean_code("channel")))
    checks = [
        ("bad_device", F.col("device").isin(*DEVICES)),
        ("bad_channel", F.col("channel").isin(*CHANNELS)),
        ("negative_duration", F.col("duration_sec") >= 0),
        ("bad_is_bounce", F.col("is_bounce").isin(0, 1)),
        ("bad_did_order", F.col("did_order").isin(0, 1)),
        ("missing_started_at", F.col("started_at").isNotNull()),
    ]
    clean_cols = ["session_id", "customer_id", "device", "channel", "started_at", "duration_sec",
                  "is_bounce", "did_order"]
    return _split(sessions, _first_failure(checks), clean_cols, spark, "shop", "sessions_clean", out, root)


CONFORM_SESSIONS_SQL = """
WITH s AS (SELECT DISTINCT session_id, customer_id, lower(trim(device)) AS device,
                  nfc_normalize(trim(channel)) AS channel, started_at, duration_sec, is_bounce, did_order
           FROM sessions)
SELECT * FROM s WHERE device IN ('mobile', 'desktop', 'tablet')
  AND channel IN ('검색', 'SNS광고', '추천', '오가닉', '직접') AND duration_sec >= 0
  AND is_bounce IN (0, 1) AND did_order IN (0, 1) AND started_at IS NOT NULL
"""


def conform_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split distinct customers into clean, normalised records and a quarantine."""
    t = Tables(spark, root)
    customers = _with_stored(customers_once(t)).select(
        "stored", "customer_id", F.lower(trim_ws("email")).alias("email"), upper_code("gender").alias("gender"),
        "birth_year", "signup_at", clean_code("acq_source").alias("acq_source"),
        lower_code("signup_channel").alias("signup_channel"), clean_code("grade").alias("grade"),
        clean_code("region").alias("region"))
    checks = [
        ("bad_email", F.col("email").rlike("^[^@]+@[^@]+$")),
        ("bad_gender", F.col("gender").isin(*GENDERS)),
        ("bad_grade", F.col("grade").isin(*GRADES)),
        ("bad_acq_source", F.col("acq_source").isin(*ACQ_SOURCES)),
        ("bad_signup_channel", F.col("signup_channel").isin(*SIGNUP_CHANNELS)),
    ]
    clean_cols = ["customer_id", "email", "gender", "birth_year", "signup_at", "acq_source",
                  "signup_channel", "grade", "region"]
    return _split(customers, _first_failure(checks), clean_cols, spark, "shop", "customers_clean", out, root)


CONFORM_CUSTOMERS_SQL = """
WITH c AS (SELECT DISTINCT customer_id, lower(trim(email)) AS email, upper(trim(gender)) AS gender, birth_year,
                  signup_at, nfc_normalize(trim(acq_source)) AS acq_source,
                  lower(trim(signup_channel)) AS signup_channel, nfc_normalize(trim(grade)) AS grade,
                  nfc_normalize(trim(region)) AS region
           FROM customers)
SELECT * FROM c WHERE regexp_full_match(email, '[^@]+@[^@]+') AND gender IN ('M', 'F')
  AND grade IN ('VIP', '골드', '실버', '일반') AND acq_source IN ('검색', 'SNS광고', '추천', '오가닉')
  AND signup_channel IN ('app', 'web')
"""


def ingest_shop_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read the twelve shop tables with their declared types; write each once without repeated rows.

    Every table is replaced as ``<table>.parquet`` in the ``shop_raw``
    namespace (readable by every job), so reruns and restarts leave the same
    tables. Returns rows read and written per table.
    """
    base = out or output_path(spark, "shop_raw", "", root)
    counts = []
    for name in SHOP_TABLES:
        df = read_table(spark, root, name)
        path = table_path(base, name)
        written = write_table(distinct_rows(df, df.columns[0]), path)
        written_rows = written.select(F.count(F.lit(1))).scalar()
        counts.append(df.agg(F.count(F.lit(1)).alias("rows_read")).select(
            F.lit(name).alias("table_name"), "rows_read", written_rows.alias("rows_written")))
    return union_all(counts)


INGEST_SHOP_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_read, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS rows_written"
    for name in SHOP_TABLES)
