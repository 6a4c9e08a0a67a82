"""Enlarging a shop's own tables, to try jobs on more data of the same kind.

Every row is copied a number of times. Ids of a copy are new but belong together as
the originals do, so orders keep their lines, payments and customers, and repeated,
late and broken rows stay what they are. A copy's times are moved by whole days, all
by the same number, which keeps every span between events. Categories stay as they
are, as a larger shop has the same ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.draws import uniform
from tallyframe.operators.quality import union_all
from tallyframe.operators.updates import fan_out
from tallyframe.session import output_path
from tallyframe.sinks import write_table
from tallyframe.sources.schemas import SHOP_TABLES
from tallyframe.sources.tables import Tables, table_path

_FIXED = ("categories",)
_KEPT_IDS = ("category_id", "parent_id")
MOST_DAYS = 28  # by which a copy's times are moved


def enlarge_table(df: DataFrame, factor: int) -> DataFrame:
    """``factor`` copies of every row, the first with the original's times."""
    days = F.when(F.col("_copy") == 0, 0).otherwise(uniform("copy-days", "_copy", 1, MOST_DAYS)).cast("int")
    values = {}
    for field in df.schema.fields:
        column = F.col(field.name)
        if field.name.endswith("_id") and field.name not in _KEPT_IDS:
            values[field.name] = column * factor + F.col("_copy")
        elif isinstance(field.dataType, T.TimestampNTZType):
            values[field.name] = F.timestamp_add("DAY", days, column)
        elif isinstance(field.dataType, T.DateType):
            values[field.name] = F.date_add(column, days)
        elif field.name == "email":
            # An address that two customers share is shared by their copies too.
            values[field.name] = F.when(F.col("_copy") == 0, column).otherwise(F.concat(F.lit("copy"), F.col("_copy"), F.lit("."), F.ltrim(column)))
    return fan_out(df, F.lit(factor - 1), "_copy").withColumns(values).select(*df.columns)


def enlarge_shop(t: Tables, factor: int, out: str) -> dict[str, DataFrame]:
    """Write the shop's twelve tables, ``factor`` times as large, into the folder ``out`` and return them."""
    return {name: write_table(t[name] if name in _FIXED else enlarge_table(t[name], factor), table_path(out, name)) for name in SHOP_TABLES}


def build_shop_dataset(spark: SparkSession, root: str, factor: int = 3) -> DataFrame:
    """Enlarge the shop of ``root`` and return the rows and distinct keys of every table."""
    tables = enlarge_shop(Tables(spark, root), factor, output_path(spark, "shop_enlarged", "", root).rstrip("/"))
    return union_all(df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(df.columns[0]).alias("keys")).select(F.lit(name).alias("table_name"), "rows", "keys")
                     for name, df in tables.items())


_KEYS = {"categories": "category_id", "products": "product_id", "customers": "customer_id", "sessions": "session_id", "shop_orders": "order_id",
         "order_lines": "order_line_id", "payments": "payment_id", "shipments": "shipment_id", "return_requests": "return_id", "reviews": "review_id",
         "carts": "cart_id", "cart_lines": "cart_line_id"}
BUILD_SHOP_DATASET_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, count(*) * {factor} AS "rows", count(DISTINCT {key}) * {factor} AS keys FROM {name}"""
    for name, key in _KEYS.items() for factor in (1 if name in _FIXED else 3,))
