"""The three literal course datasets: department store, video service and hospital.

Each table is loaded from its own dump file of SQL literal tuples
(``<folder>/<table>.sql``, one ``(...),`` line per row) or from Parquet
(``<folder>/<table>.parquet``), with its declared schema. Table names repeat
across datasets (``orders``, ``products``, ``reviews``), so a dataset is a
dictionary of DataFrames.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyframe.sinks import _fs
from tallyframe.sources.row_dump import read_row_dump

_TYPES = {"int": T.IntegerType(), "string": T.StringType(), "date": T.DateType()}


def _schema(spec: str) -> T.StructType:
    return T.StructType([T.StructField(n, _TYPES[k], True) for n, k in (i.split() for i in spec.split(","))])


COURSE_SCHEMAS: dict[str, dict[str, T.StructType]] = {
    "department_store": {
        "regions": _schema("region_id int, region_name string"),
        "stores": _schema("store_id int, store_name string, region_id int, opened_date date"),
        "membership_grades": _schema("grade_id int, grade_name string, min_amount int"),
        "categories": _schema("category_id int, category_name string"),
        "brands": _schema("brand_id int, brand_name string, tier int"),
        "suppliers": _schema("supplier_id int, supplier_name string, city string"),
        "products": _schema("product_id int, product_name string, category_id int, brand_id int, "
                            "supplier_id int, price int"),
        "inventory": _schema("inventory_id int, store_id int, product_id int, stock_qty int"),
        "employees": _schema("employee_id int, employee_name string, store_id int, role string, "
                             "hire_date date, salary int"),
        "members": _schema("member_id int, member_name string, gender string, grade_id int, city string, "
                           "joined_date date"),
        "orders": _schema("order_id int, member_id int, store_id int, employee_id int, order_date date, "
                          "total_amount int"),
        "order_items": _schema("item_id int, order_id int, product_id int, quantity int, unit_price int"),
        "payments": _schema("order_id int, method string, amount int, paid_date date"),
        "reviews": _schema("review_id int, product_id int, member_id int, rating int, review_date date"),
    },
    "video": {
        "subscription_plans": _schema("plan_id int, plan_name string, monthly_fee int, max_devices int, "
                                      "max_quality string"),
        "users": _schema("user_id int, user_name string, gender string, age int, city string, joined_date date"),
        "subscriptions": _schema("subscription_id int, user_id int, plan_id int, start_date date, status string"),
        "genres": _schema("genre_id int, genre_name string"),
        "contents": _schema("content_id int, title string, content_type string, release_year int, "
                            "age_rating string, critic_score int"),
        "content_genres": _schema("id int, content_id int, genre_id int"),
        "episodes": _schema("episode_id int, content_id int, season int, episode_no int, runtime_min int"),
        "actors": _schema("actor_id int, actor_name string"),
        "content_actors": _schema("id int, content_id int, actor_id int, role_type string"),
        "devices": _schema("device_id int, device_type string"),
        "watch_history": _schema("watch_id int, user_id int, content_id int, device_id int, watch_date date, "
                                 "watch_minutes int, completion_pct int"),
        "ratings": _schema("rating_id int, user_id int, content_id int, score int, rated_date date"),
    },
    "hospital": {
        "departments": _schema("dept_id int, dept_name string, floor int"),
        "doctors": _schema("doctor_id int, doctor_name string, dept_id int, position string, joined_date date"),
        "patients": _schema("patient_id int, patient_name string, gender string, age int, city string, "
                            "insurance_type string, registered_date date"),
        "rooms": _schema("room_id int, room_no string, dept_id int, bed_count int"),
        "diagnoses": _schema("diagnosis_id int, diagnosis_name string, icd_code string"),
        "treatments": _schema("treatment_id int, treatment_name string, base_cost int"),
        "medications": _schema("medication_id int, medication_name string, unit_price int"),
        "appointments": _schema("appointment_id int, patient_id int, doctor_id int, appointment_date date, "
                                "appointment_time string, status string"),
        "appointment_diagnoses": _schema("id int, appointment_id int, diagnosis_id int"),
        "appointment_treatments": _schema("id int, appointment_id int, treatment_id int, qty int"),
        "prescriptions": _schema("prescription_id int, appointment_id int, medication_id int, days int"),
        "billings": _schema("appointment_id int, total_cost int, payment_method string, billed_date date"),
    },
}


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def read_course_dataset(spark: SparkSession, folder: str, dataset: str) -> dict[str, DataFrame]:
    """Every table of ``dataset`` from ``folder`` (``.sql`` dumps or ``.parquet``), typed; a missing table is an error."""
    tables = {}
    for name, schema in COURSE_SCHEMAS[dataset].items():
        dump = os.path.join(folder, f"{name}.sql")
        parquet = os.path.join(folder, f"{name}.parquet")
        if _exists(spark, dump):
            tables[name] = read_row_dump(spark, dump, schema)
        elif _exists(spark, parquet):
            tables[name] = spark.read.schema(schema).parquet(parquet)
        else:
            raise FileNotFoundError(f"{dataset} table {name}: neither {dump} nor {parquet} exists")
    return tables
