"""A department-store chain generated at any scale, to try the chain jobs on.

Ids are nested: a store has one department per category, a department a fixed
number of tenants and staff, a tenant a fixed number of products. A row's id thus
names its parents, and prices, joining dates and promotion days are functions of
ids. Every table, and every sale, is computed from keyed draws without a join, in
any order and on any number of executors. The data hold together: members buy from
the day they join (before, they are guests), staff sell in their own department,
and lines are discounted on the promotion days of their department.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.draws import below, draw_mod, label, popular, scaled, season_day, unit
from tallyframe.operators.updates import fan_out
from tallyframe.plans.retail import NORMAL_SALE, reconcile_sales
from tallyframe.sinks import write_table
from tallyframe.sources.tables import table_path

# Row counts at scale 1; the other tables follow from the stores.
BASE_ROWS = {"stores": 40, "members": 60_000, "visits": 400_000, "sales": 200_000}
TENANTS, STAFF, PRODUCTS = 3, 5, 8  # per department, per department, per tenant

FIRST_DAY, MONTHS = "2024-01-01", 24
# How busy each month is, January first: gifts before the new-year and autumn holidays, sales at the year's end.
BUSY = [9, 8, 6, 6, 8, 6, 6, 6, 9, 7, 8, 11]

# Provinces with their inhabitants in units of ten thousand people, rounded.
PROVINCES = {
    "서울": 940, "부산": 330, "대구": 240, "인천": 300, "광주": 140, "대전": 140, "울산": 110, "세종": 40, "경기": 1360,
    "강원": 150, "충북": 160, "충남": 210, "전북": 180, "전남": 180, "경북": 260, "경남": 330, "제주": 70,
}
# Department categories: lowest price in won, and how many times that the dearest product costs.
CATEGORIES = {"FOOD": (3_000, 15), "BEAUTY": (12_000, 20), "FASHION": (30_000, 25), "LIVING": (10_000, 60),
              "ELECTRONICS": (50_000, 50), "LUXURY": (400_000, 20)}
GRADES = [(0.02, "VIP"), (0.1, "골드"), (0.3, "실버")]  # the most active members; gold, silver
GRADE_BASE = "일반"  # regular
CANCELLED, RETURNED = "취소", "반품"


def _parent(child: str | Column, per_parent: int) -> Column:
    """The parent's id where each parent has ``per_parent`` children in a row."""
    return F.floor(((F.col(child) if isinstance(child, str) else child) - 1) / per_parent).cast("long") + 1


def _category(department: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, CATEGORIES)), ((department - 1) % len(CATEGORIES) + 1).cast("int"))


def _province(salt: str, key: str) -> Column:
    """A province's id, as likely as its share of the inhabitants."""
    at, upto, out = unit(salt, key) * sum(PROVINCES.values()), sum(PROVINCES.values()), F.lit(len(PROVINCES))
    for i, people in reversed(list(enumerate(PROVINCES.values(), start=1))):
        out = F.when(at < upto, F.lit(i)).otherwise(out)
        upto -= people
    return out.cast("long")


def _price(product: Column) -> Column:
    """Prices spread evenly by ratio between the category's cheapest and dearest, in hundreds of won."""
    category = _category(_parent(product, TENANTS * PRODUCTS))
    bands = F.create_map(*[F.lit(x) for name, band in CATEGORIES.items() for x in (name, float(band[0]))])
    ratios = F.create_map(*[F.lit(x) for name, band in CATEGORIES.items() for x in (name, float(band[1]))])
    return (F.round(bands[category] * F.pow(ratios[category], unit("price", product)) / 100) * 100).cast("decimal(12,2)")


def _joined(member: Column) -> Column:
    """Two thirds of the members are there from the start; the others join evenly over the period."""
    days = F.greatest(F.lit(0), (unit("joined", member) * 3 - 2) * (MONTHS * 30))
    return F.date_add(F.lit(FIRST_DAY).cast("date"), days.cast("int"))


def _promotion(department: Column, quarter: Column) -> tuple[Column, Column, Column]:
    """Whether a department promotes in a quarter (counted from 0), and the first and last day, both in the quarter."""
    key = F.concat_ws("-", department.cast("string"), quarter.cast("string"))
    first = F.date_add(F.add_months(F.lit(FIRST_DAY).cast("date"), (quarter * 3).cast("int")),
                       draw_mod("promotion-first", key, 70).cast("int"))
    return below("promotion", key, 60), first, F.date_add(first, (draw_mod("promotion-days", key, 12) + 6).cast("int"))


def _ids(spark: SparkSession, count: int, name: str) -> DataFrame:
    return spark.range(1, count + 1).withColumnRenamed("id", name)


def _places(spark: SparkSession, stores: int) -> dict[str, DataFrame]:
    """Provinces, districts, stores with their floors, and departments."""
    districts = 2 * stores
    departments = _ids(spark, stores * len(CATEGORIES), "department_id").withColumn(
        "store_id", _parent("department_id", len(CATEGORIES)))
    floors = fan_out(_ids(spark, stores, "store_id"), draw_mod("floors", "store_id", 5) + 2, "level")
    return {
        "regions": spark.createDataFrame([(i, name) for i, name in enumerate(PROVINCES, start=1)],
                                         "region_id long, region_name string"),
        "districts": _ids(spark, districts, "district_id").select(
            "district_id", _province("district", "district_id").alias("region_id"),
            label("구역 ", "district_id", len(str(districts))).alias("district_name")),
        "stores": _ids(spark, stores, "store_id").select(
            "store_id", (draw_mod("store-district", "store_id", districts) + 1).alias("district_id"),
            label("매장 ", "store_id", len(str(stores))).alias("store_name")),
        "floors": floors.select((F.col("store_id") * 10 + F.col("level")).alias("floor_id"), "store_id", "level"),
        "departments": departments.select(
            "department_id", "store_id", _category(F.col("department_id")).alias("dept_category"),
            (F.col("store_id") * 10 + draw_mod("department-floor", "department_id", 3)).alias("floor_id")),
    }


def _offer(spark: SparkSession, departments: int) -> dict[str, DataFrame]:
    """Tenants, staff, products, monthly stock counts and promotions of the departments."""
    tenants = _ids(spark, departments * TENANTS, "tenant_id").withColumn("department_id", _parent("tenant_id", TENANTS))
    staff = _ids(spark, departments * STAFF, "employee_id").withColumn("department_id", _parent("employee_id", STAFF))
    products = (_ids(spark, departments * TENANTS * PRODUCTS, "product_id")
                .withColumn("tenant_id", _parent("product_id", PRODUCTS))
                .withColumn("department_id", _parent("tenant_id", TENANTS)))
    store = _parent("department_id", len(CATEGORIES))
    category = _category(F.col("department_id"))

    months = fan_out(products, F.lit(MONTHS - 1), "month")
    count = F.col("product_id") * MONTHS + F.col("month")
    safety = draw_mod("safety", "product_id", 25) + 5
    # Stock covers up to five times the safety level; fresh food is kept shorter.
    cover = unit("stock", count) * F.when(category == "FOOD", 3).otherwise(5)

    quarters = fan_out(_ids(spark, departments, "department_id"), F.lit(MONTHS // 3 - 1), "quarter")
    runs, first, last = _promotion(F.col("department_id"), F.col("quarter"))
    return {
        "tenants": tenants.select("tenant_id", "department_id", store.alias("store_id")),
        "employees": staff.select("employee_id", "department_id", store.alias("store_id")),
        "products": products.select("product_id", "tenant_id", store.alias("store_id"), category.alias("dept_category"),
                                    _price(F.col("product_id")).alias("unit_price")),
        "inventory_snapshots": months.select(
            count.alias("snapshot_id"), store.alias("store_id"), "product_id",
            F.add_months(F.lit(FIRST_DAY).cast("date"), F.col("month")).alias("snapshot_date"),
            F.floor(safety * cover).cast("int").alias("on_hand_qty"), safety.cast("int").alias("safety_qty")),
        "promotions": quarters.where(runs).select(
            (F.col("department_id") * (MONTHS // 3) + F.col("quarter")).alias("promotion_id"), store.alias("store_id"),
            category.alias("dept_category"), first.alias("start_date"), last.alias("end_date")),
    }


def _visitor(salt: str, key: str, members: int, day: Column) -> Column:
    """The member behind a visit or sale; null for guests and for members who join later."""
    member = popular(f"{salt}-member", key, members)
    return F.when((_joined(member) <= day) & ~below(f"{salt}-guest", key, 15), member)


def _sales(spark: SparkSession, sales: int, members: int, stores: int) -> tuple[DataFrame, DataFrame]:
    """Sale headers with amounts still zero, and their lines."""
    department = ((popular("sale-store", "sale_id", stores) - 1) * len(CATEGORIES)
                  + draw_mod("sale-category", "sale_id", len(CATEGORIES)) + 1)
    rows = (_ids(spark, sales, "sale_id").withColumn("department_id", department)
            .withColumn("day", season_day("sale-day", "sale_id", FIRST_DAY, MONTHS, BUSY)))
    tenant = (F.col("department_id") - 1) * TENANTS + draw_mod("sale-tenant", "sale_id", TENANTS) + 1
    status = unit("sale-status", "sale_id")
    headers = rows.select(
        "sale_id", _parent("department_id", len(CATEGORIES)).alias("store_id"), tenant.alias("tenant_id"),
        _visitor("sale", "sale_id", members, F.col("day")).alias("member_id"),
        ((F.col("department_id") - 1) * STAFF + draw_mod("sale-staff", "sale_id", STAFF) + 1).alias("employee_id"),
        F.col("day").cast("timestamp_ntz").alias("sold_at"),
        F.when(below("sale-card", "sale_id", 75), "카드").otherwise("현금").alias("payment_method"),  # card, cash
        F.when(status < 0.02, CANCELLED).when(status < 0.06, RETURNED).otherwise(NORMAL_SALE).alias("sale_status"),
        *[F.lit(0).cast("decimal(14,2)").alias(c) for c in ("gross_amount", "discount_amount", "net_amount")],
        F.lit(0).cast("decimal(12,2)").alias("point_earned"))

    # Most sales have one or two lines, a few have six.
    lines = fan_out(rows.withColumn("tenant_id", tenant), F.floor(F.pow(unit("lines", "sale_id"), 3) * 6), "line")
    lines = lines.withColumn("sale_item_id", F.col("sale_id") * 6 + F.col("line")).withColumn(
        "product_id", (F.col("tenant_id") - 1) * PRODUCTS + popular("line-product", "sale_item_id", PRODUCTS))
    quarter = F.floor(F.months_between(F.trunc("day", "quarter"), F.lit(FIRST_DAY).cast("date")) / 3).cast("int")
    runs, first, last = _promotion(F.col("department_id"), quarter)
    promoted = runs & F.col("day").between(first, last)
    price = _price(F.col("product_id"))
    quantity = F.when(promoted, draw_mod("quantity", "sale_item_id", 3) + 1).otherwise(draw_mod("quantity", "sale_item_id", 2) + 1)
    off = F.when(promoted, (draw_mod("discount", "sale_item_id", 4) + 1) * 5).otherwise(0)  # per cent
    items = lines.select("sale_item_id", "sale_id", "product_id", quantity.cast("int").alias("quantity"), price.alias("unit_price"),
                         F.round(price * quantity * off / 100, 0).cast("decimal(12,2)").alias("line_discount"))
    return headers, items


def build_retail_chain(spark: SparkSession, scale: float, out: str) -> dict[str, DataFrame]:
    """Write the chain's fourteen tables at ``scale`` into the folder ``out`` and return them."""
    n = {name: scaled(rows, scale) for name, rows in BASE_ROWS.items()}
    member = F.col("member_id")
    grade = F.lit(GRADE_BASE)
    for share, name in reversed(GRADES):
        grade = F.when(member <= share * n["members"], name).otherwise(grade)
    day = season_day("visit-day", "visit_id", FIRST_DAY, MONTHS, BUSY)
    headers, items = _sales(spark, n["sales"], n["members"], n["stores"])
    tables = _places(spark, n["stores"]) | _offer(spark, n["stores"] * len(CATEGORIES)) | {
        "members": _ids(spark, n["members"], "member_id").select(
            "member_id", grade.alias("grade"), _province("home", "member_id").alias("home_region_id"),
            _joined(member).alias("joined_at")),
        "visits": _ids(spark, n["visits"], "visit_id").select(
            "visit_id", _visitor("visit", "visit_id", n["members"], day).alias("member_id"),
            popular("visit-store", "visit_id", n["stores"]).alias("store_id"), day.cast("timestamp_ntz").alias("visited_at")),
        "sale_items": items,
    }
    written = {name: write_table(df, table_path(out, name)) for name, df in tables.items()}
    written["sales"] = write_table(reconcile_sales(headers, written["sale_items"]), table_path(out, "sales"))
    return written
