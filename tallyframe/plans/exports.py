"""Exports of shop tables as SQL literal rows, proved by loading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans.shop_core import customers_once
from tallyframe.session import output_path
from tallyframe.sinks import write_table
from tallyframe.sources.row_dump import read_row_dump, to_row_tuples, tuple_values
from tallyframe.sources.schemas import SHOP_SCHEMAS, as_nullable
from tallyframe.sources.tables import Tables


class ExportError(RuntimeError):
    """The exported rows do not load back as they were."""


def differing_rows(one: DataFrame, other: DataFrame) -> DataFrame:
    """Rows that the two tables do not hold equally often, nulls being equal."""
    signed = one.withColumn("_sign", F.lit(1)).unionByName(other.withColumn("_sign", F.lit(-1)))
    return signed.groupBy(*one.columns).agg(F.sum("_sign").alias("_surplus")).where("_surplus != 0")


def export_customers_as_sql_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every customer as one SQL tuple on a line of text, and fail unless the files load back to the same rows."""
    path = out or output_path(spark, "exports", "customers", root)
    # Stored first, so that the rows compared are the rows exported.
    customers = write_table(customers_once(Tables(spark, root)), f"{path}_rows")
    to_row_tuples(customers).write.mode("overwrite").text(path)
    loaded = read_row_dump(spark, path, as_nullable(SHOP_SCHEMAS["customers"]))
    if not differing_rows(customers, loaded).isEmpty():
        raise ExportError(f"{path} does not load back to the exported customers")
    lines = spark.read.text(path)
    return lines.select(F.get(tuple_values(F.col("value")), F.lit(0)).cast("long").alias("customer_id"), F.col("value").alias("sql_row"))


def _quoted_sql(column: str) -> str:
    escaped = column
    for plain, written in (("'\\'", r"'\\'"), ("chr(10)", r"'\n'"), ("chr(13)", r"'\r'"), ("''''", "''''''")):
        escaped = f"replace({escaped}, {plain}, {written})"
    return f"coalesce('''' || {escaped} || '''', 'NULL')"


EXPORT_CUSTOMERS_AS_SQL_ROWS_SQL = f"""
SELECT customer_id, '(' || concat_ws(',', customer_id, {_quoted_sql("email")}, {_quoted_sql("gender")}, coalesce(birth_year::VARCHAR, 'NULL'),
       {_quoted_sql("signup_at::VARCHAR")}, {_quoted_sql("acq_source")}, {_quoted_sql("signup_channel")}, {_quoted_sql("grade")},
       {_quoted_sql("region")}) || ')' AS sql_row
FROM (SELECT DISTINCT * FROM customers)
"""
