"""The fifteen subquery questions, asked of the three course datasets.

Each function takes the dataset's tables (``read_course_dataset``) and returns
a DataFrame. Comparisons are strict, ties are kept, and results carry ids
because names repeat. Means of integers are compared exactly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.subquery import (
    exact_gt_mean,
    not_in,
    top_with_ties,
    versus_group_mean,
)

Tables = Mapping[str, DataFrame]


def _mean_parts(df: DataFrame, value: str):
    return (df.select(F.sum(F.col(value).cast("decimal(38,0)"))).scalar(),
            df.select(F.count(F.col(value))).scalar())


# Department store.

def members_above_mean_order(t: Tables) -> DataFrame:
    """Members with an order whose amount exceeds the mean order amount; their largest order."""
    total, count = _mean_parts(t["orders"], "total_amount")
    best = t["orders"].groupBy("member_id").agg(F.max("total_amount").alias("best_amount"))
    return (best.where(exact_gt_mean(F.col("best_amount"), total, count))
            .join(t["members"].select("member_id", "member_name"), "member_id")
            .select("member_id", "member_name", "best_amount"))


MEMBERS_ABOVE_MEAN_ORDER_SQL = """
SELECT m.member_id, m.member_name, max(o.total_amount) AS best_amount
FROM orders o JOIN members m USING (member_id) GROUP BY 1, 2
HAVING max(o.total_amount)::HUGEINT * (SELECT count(total_amount) FROM orders) > (SELECT sum(total_amount) FROM orders)
"""


def stores_above_mean_revenue(t: Tables) -> DataFrame:
    """Stores whose order revenue exceeds the mean of the store totals."""
    per_store = (t["orders"].groupBy("store_id").agg(F.sum(F.col("total_amount").cast("long")).alias("revenue"))
                 .join(t["stores"].select("store_id", "store_name"), "store_id")
                 .select("store_id", "store_name", "revenue"))
    total, count = _mean_parts(per_store, "revenue")
    return per_store.where(exact_gt_mean(F.col("revenue"), total, count))


STORES_ABOVE_MEAN_REVENUE_SQL = """
WITH s AS (SELECT st.store_id, st.store_name, sum(o.total_amount) AS revenue
           FROM orders o JOIN stores st USING (store_id) GROUP BY 1, 2)
SELECT store_id, store_name, revenue::BIGINT AS revenue FROM s
WHERE revenue::HUGEINT * (SELECT count(*) FROM s) > (SELECT sum(revenue) FROM s)
"""


def top_rated_store_category(t: Tables) -> DataFrame:
    """Product category or categories with the highest mean review rating."""
    per_category = (t["reviews"].join(t["products"].select("product_id", "category_id"), "product_id")
                    .groupBy("category_id").agg(F.avg("rating").alias("mean_rating"),
                                                F.count(F.lit(1)).alias("reviews")))
    return (top_with_ties(per_category, "mean_rating")
            .join(t["categories"], "category_id")
            .select("category_id", "category_name", "mean_rating", "reviews"))


TOP_RATED_STORE_CATEGORY_SQL = """
WITH c AS (SELECT p.category_id, avg(r.rating) AS mean_rating, count(*) AS reviews
           FROM reviews r JOIN products p USING (product_id) GROUP BY 1)
SELECT c.category_id, k.category_name, c.mean_rating, c.reviews FROM c JOIN categories k USING (category_id)
WHERE c.mean_rating = (SELECT max(mean_rating) FROM c)
"""


def products_never_sold(t: Tables) -> DataFrame:
    """Products no order item names (``NOT IN`` semantics)."""
    return not_in(t["products"].select("product_id", "product_name"), "product_id", t["order_items"], "product_id")


PRODUCTS_NEVER_SOLD_SQL = """
SELECT product_id, product_name FROM products WHERE product_id NOT IN (SELECT product_id FROM order_items)
"""


def members_joined_before_grade_mean(t: Tables) -> DataFrame:
    """Members who joined before the mean join date of their own grade."""
    m = t["members"].where(F.col("grade_id").isNotNull() & F.col("joined_date").isNotNull()).withColumn(
        "_day", F.unix_date("joined_date").cast("long"))
    stats = m.groupBy("grade_id").agg(F.sum("_day").alias("_sum"), F.count(F.lit(1)).alias("_cnt"))
    return (m.join(stats, "grade_id").where(F.col("_day").cast("decimal(20,0)") * F.col("_cnt") < F.col("_sum"))
            .select("member_id", "member_name", "grade_id", "joined_date"))


MEMBERS_JOINED_BEFORE_GRADE_MEAN_SQL = """
WITH m AS (SELECT *, date_diff('day', DATE '1970-01-01', joined_date) AS d FROM members
           WHERE grade_id IS NOT NULL AND joined_date IS NOT NULL),
s AS (SELECT grade_id, sum(d) AS s, count(*) AS n FROM m GROUP BY 1)
SELECT m.member_id, m.member_name, m.grade_id, m.joined_date FROM m JOIN s USING (grade_id)
WHERE m.d::HUGEINT * s.n < s.s
"""


# Video service.

def titles_above_mean_score(t: Tables) -> DataFrame:
    """Titles whose mean rating score exceeds the mean of all scores."""
    total, count = _mean_parts(t["ratings"], "score")
    per_title = t["ratings"].where(F.col("score").isNotNull()).groupBy("content_id").agg(
        F.sum(F.col("score").cast("long")).alias("_sum"), F.count(F.lit(1)).alias("ratings"))
    above = per_title.where(F.col("_sum").cast("decimal(38,0)") * count > total * F.col("ratings"))
    return (above.join(t["contents"].select("content_id", "title"), "content_id")
            .select("content_id", "title", (F.col("_sum") / F.col("ratings")).alias("mean_score"), "ratings"))


TITLES_ABOVE_MEAN_SCORE_SQL = """
WITH o AS (SELECT sum(score) AS s, count(score) AS n FROM ratings),
p AS (SELECT content_id, sum(score) AS s, count(*) AS n FROM ratings WHERE score IS NOT NULL GROUP BY 1)
SELECT p.content_id, c.title, p.s::DOUBLE / p.n AS mean_score, p.n AS ratings
FROM p JOIN contents c USING (content_id), o WHERE p.s::HUGEINT * o.n > o.s::HUGEINT * p.n
"""


def users_above_mean_watch_time(t: Tables, per_viewing: bool = False) -> DataFrame:
    """Users whose total watch minutes exceed the mean total per watching user.

    With ``per_viewing`` the total is compared with the mean minutes of a
    single viewing instead.
    """
    totals = t["watch_history"].groupBy("user_id").agg(
        F.sum(F.col("watch_minutes").cast("long")).alias("total_minutes"))
    total, count = _mean_parts(t["watch_history"] if per_viewing else totals,
                               "watch_minutes" if per_viewing else "total_minutes")
    return (totals.where(exact_gt_mean(F.col("total_minutes"), total, count))
            .join(t["users"].select("user_id", "user_name"), "user_id")
            .select("user_id", "user_name", "total_minutes"))


USERS_ABOVE_MEAN_WATCH_TIME_SQL = """
WITH u AS (SELECT user_id, sum(watch_minutes) AS total_minutes FROM watch_history GROUP BY 1)
SELECT u.user_id, s.user_name, u.total_minutes::BIGINT AS total_minutes FROM u JOIN users s USING (user_id)
WHERE u.total_minutes::HUGEINT * (SELECT count(total_minutes) FROM u) > (SELECT sum(total_minutes) FROM u)
"""


def genres_above_mean_score(t: Tables) -> DataFrame:
    """Genres whose mean score exceeds the overall mean, taken over ratings before the genre join.

    A title in two genres counts in both genres, but only once in the overall mean.
    """
    total, count = _mean_parts(t["ratings"], "score")
    per_genre = (t["ratings"].where(F.col("score").isNotNull())
                 .join(t["content_genres"].select("content_id", "genre_id"), "content_id")
                 .groupBy("genre_id").agg(F.sum(F.col("score").cast("long")).alias("_sum"),
                                          F.count(F.lit(1)).alias("ratings")))
    above = per_genre.where(F.col("_sum").cast("decimal(38,0)") * count > total * F.col("ratings"))
    return (above.join(t["genres"], "genre_id")
            .select("genre_id", "genre_name", (F.col("_sum") / F.col("ratings")).alias("mean_score"),
                    (total / count).cast("double").alias("overall_mean")))


GENRES_ABOVE_MEAN_SCORE_SQL = """
WITH o AS (SELECT sum(score) AS s, count(score) AS n FROM ratings),
g AS (SELECT cg.genre_id, sum(r.score) AS s, count(*) AS n FROM ratings r JOIN content_genres cg USING (content_id)
      WHERE r.score IS NOT NULL GROUP BY 1)
SELECT g.genre_id, k.genre_name, g.s::DOUBLE / g.n AS mean_score, o.s::DOUBLE / o.n AS overall_mean
FROM g JOIN genres k USING (genre_id), o WHERE g.s::HUGEINT * o.n > o.s::HUGEINT * g.n
"""


def titles_never_watched(t: Tables) -> DataFrame:
    """Titles with no watch record."""
    return t["contents"].select("content_id", "title").join(
        t["watch_history"].select("content_id").distinct(), "content_id", "left_anti")


TITLES_NEVER_WATCHED_SQL = """
SELECT content_id, title FROM contents c
WHERE NOT EXISTS (SELECT 1 FROM watch_history w WHERE w.content_id = c.content_id)
"""


def cast_of_most_watched(t: Tables) -> DataFrame:
    """Actors of the most-watched title or titles (by number of watch records)."""
    views = t["watch_history"].groupBy("content_id").agg(F.count(F.lit(1)).alias("views"))
    top = top_with_ties(views, "views")
    return (top.join(t["content_actors"].select("content_id", "actor_id", "role_type"), "content_id")
            .join(t["actors"], "actor_id")
            .select("content_id", "views", "actor_id", "actor_name", "role_type"))


CAST_OF_MOST_WATCHED_SQL = """
WITH v AS (SELECT content_id, count(*) AS views FROM watch_history GROUP BY 1),
top AS (SELECT * FROM v WHERE views = (SELECT max(views) FROM v))
SELECT top.content_id, top.views, a.actor_id, a.actor_name, ca.role_type
FROM top JOIN content_actors ca USING (content_id) JOIN actors a USING (actor_id)
"""


# Hospital.

def _bills(t: Tables) -> DataFrame:
    return (t["billings"].join(t["appointments"].select("appointment_id", "patient_id", "doctor_id"),
                               "appointment_id")
            .join(t["doctors"].select("doctor_id", "dept_id"), "doctor_id", "left"))


def patients_above_mean_bill(t: Tables) -> DataFrame:
    """Patients with a bill above the mean bill; their largest bill."""
    total, count = _mean_parts(t["billings"], "total_cost")
    best = _bills(t).groupBy("patient_id").agg(F.max("total_cost").alias("largest_bill"))
    return (best.where(exact_gt_mean(F.col("largest_bill"), total, count))
            .join(t["patients"].select("patient_id", "patient_name"), "patient_id")
            .select("patient_id", "patient_name", "largest_bill"))


PATIENTS_ABOVE_MEAN_BILL_SQL = """
SELECT p.patient_id, p.patient_name, max(b.total_cost) AS largest_bill
FROM billings b JOIN appointments a USING (appointment_id) JOIN patients p USING (patient_id)
GROUP BY 1, 2
HAVING max(b.total_cost)::HUGEINT * (SELECT count(total_cost) FROM billings) > (SELECT sum(total_cost) FROM billings)
"""


def departments_above_mean_appointments(t: Tables, completed_only: bool = False) -> DataFrame:
    """Departments with more appointments than the mean per department that has any.

    All statuses count unless ``completed_only``, which keeps status 완료 (completed).
    """
    appts = t["appointments"]
    if completed_only:
        appts = appts.where(F.col("status") == "완료")
    per_dept = (appts.groupBy("doctor_id").agg(F.count(F.lit(1)).alias("_n"))
                .join(t["doctors"].select("doctor_id", "dept_id"), "doctor_id")
                .groupBy("dept_id").agg(F.sum("_n").cast("long").alias("appointments"))
                .join(t["departments"].select("dept_id", "dept_name"), "dept_id")
                .select("dept_id", "dept_name", "appointments"))
    total, count = _mean_parts(per_dept, "appointments")
    return per_dept.where(exact_gt_mean(F.col("appointments"), total, count))


DEPARTMENTS_ABOVE_MEAN_APPOINTMENTS_SQL = """
WITH d AS (SELECT k.dept_id, k.dept_name, count(*) AS appointments
           FROM appointments a JOIN doctors dc USING (doctor_id) JOIN departments k ON k.dept_id = dc.dept_id GROUP BY 1, 2)
SELECT dept_id, dept_name, appointments FROM d
WHERE appointments::HUGEINT * (SELECT count(*) FROM d) > (SELECT sum(appointments) FROM d)
"""


def most_prescribed_medication(t: Tables) -> DataFrame:
    """Medication or medications on the most prescriptions."""
    counts = t["prescriptions"].groupBy("medication_id").agg(F.count(F.lit(1)).alias("prescriptions"))
    return (top_with_ties(counts.join(t["medications"].select("medication_id", "medication_name"),
                                      "medication_id"), "prescriptions")
            .select("medication_id", "medication_name", "prescriptions"))


MOST_PRESCRIBED_MEDICATION_SQL = """
WITH c AS (SELECT m.medication_id, m.medication_name, count(*) AS prescriptions
           FROM prescriptions p JOIN medications m USING (medication_id) GROUP BY 1, 2)
SELECT * FROM c WHERE prescriptions = (SELECT max(prescriptions) FROM c)
"""


def doctors_never_booked(t: Tables) -> DataFrame:
    """Doctors with no appointment (``NOT IN`` semantics)."""
    return not_in(t["doctors"].select("doctor_id", "doctor_name", "dept_id"), "doctor_id",
                  t["appointments"], "doctor_id")


DOCTORS_NEVER_BOOKED_SQL = """
SELECT doctor_id, doctor_name, dept_id FROM doctors WHERE doctor_id NOT IN (SELECT doctor_id FROM appointments)
"""


def bills_above_department_mean(t: Tables) -> DataFrame:
    """Bills above the mean bill of their own department (through the appointment's doctor)."""
    bills = _bills(t).where(F.col("dept_id").isNotNull()).select("appointment_id", "dept_id", "total_cost")
    return versus_group_mean(bills, ["dept_id"], "total_cost", "dept_mean").select(
        "appointment_id", "dept_id", "total_cost", "dept_mean")


BILLS_ABOVE_DEPARTMENT_MEAN_SQL = """
WITH b AS (SELECT b.appointment_id, d.dept_id, b.total_cost FROM billings b JOIN appointments a USING (appointment_id)
           JOIN doctors d USING (doctor_id)),
m AS (SELECT dept_id, avg(total_cost) AS dept_mean, sum(total_cost) AS s, count(total_cost) AS n FROM b GROUP BY 1)
SELECT b.appointment_id, b.dept_id, b.total_cost, m.dept_mean FROM b JOIN m USING (dept_id)
WHERE b.total_cost::HUGEINT * m.n > m.s
"""

# Question -> dataset it is asked of.
QUESTIONS = {
    "members_above_mean_order": "department_store",
    "stores_above_mean_revenue": "department_store",
    "top_rated_store_category": "department_store",
    "products_never_sold": "department_store",
    "members_joined_before_grade_mean": "department_store",
    "titles_above_mean_score": "video",
    "users_above_mean_watch_time": "video",
    "genres_above_mean_score": "video",
    "titles_never_watched": "video",
    "cast_of_most_watched": "video",
    "patients_above_mean_bill": "hospital",
    "departments_above_mean_appointments": "hospital",
    "most_prescribed_medication": "hospital",
    "doctors_never_booked": "hospital",
    "bills_above_department_mean": "hospital",
}
