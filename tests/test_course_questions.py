"""The fifteen questions on small made-up course datasets, loaded from literal dumps."""

import datetime as dt
import os
import tempfile

import duckdb
import pytest

from tallyframe.plans import course_questions as cq
from tallyframe.sources.course import COURSE_SCHEMAS, read_course_dataset
from tests.oracle import compare


def _literal(v):
    if v is None:
        return "NULL"
    if isinstance(v, (int, float)):
        return str(v)
    text = v.isoformat() if isinstance(v, dt.date) else v
    return "'" + text.replace("'", "''") + "'"


def _dump(folder, table, rows):
    with open(os.path.join(folder, f"{table}.sql"), "w", encoding="utf-8") as f:
        f.write(f"-- {table}\n")
        if rows:
            f.write(f"INSERT INTO {table} VALUES\n")
            f.write(",\n".join("(" + ",".join(_literal(v) for v in row) + ")" for row in rows) + ";\n")


D = dt.date(2024, 1, 1)

# Made-up course data with unmatched rows, ties and a title in two genres.
DATASETS = {
    "department_store": {
        "stores": [(1, "Main", 1, D), (2, "East", 1, D), (3, "West", 1, D)],
        "categories": [(1, "Fashion"), (2, "Food"), (3, "Beauty")],
        "products": [(1, "Coat", 1, 1, 1, 100), (2, "Tea", 2, 1, 1, 10), (3, "Lipstick", 3, 1, 1, 30),
                     (4, "Unsold", 1, 1, 1, 50)],
        "members": [(1, "Kim", "M", 1, "Seoul", dt.date(2020, 1, 1)), (2, "Kim", "F", 1, "Busan", dt.date(2022, 1, 1)),
                    (3, "Lee", "M", 2, "Seoul", dt.date(2021, 6, 1)), (4, "Park", "F", 2, "Seoul", dt.date(2021, 6, 1))],
        "orders": [(1, 1, 1, 1, D, 300), (2, 2, 1, 1, D, 100), (3, 3, 2, 1, D, 200), (4, 4, 3, 1, D, 200)],
        "order_items": [(1, 1, 1, 3, 100), (2, 2, 2, 10, 10), (3, 3, 3, 5, 40)],
        "reviews": [(1, 1, 1, 5, D), (2, 2, 2, 3, D), (3, 3, 3, 5, D), (4, 1, 2, 5, D)],
    },
    "video": {
        "users": [(1, "A", "M", 30, "Seoul", D), (2, "B", "F", 20, "Seoul", D), (3, "C", "M", 40, "Seoul", D)],
        "genres": [(1, "Drama"), (2, "Action"), (3, "Comedy")],
        "contents": [(1, "T1", "MOVIE", 2020, "15", 80), (2, "T2", "SERIES", 2021, "12", 70),
                     (3, "T3", "MOVIE", 2019, "19", 60), (4, "Unwatched", "MOVIE", 2018, "all", 50)],
        "content_genres": [(1, 1, 1), (2, 1, 2), (3, 2, 2), (4, 3, 3)],
        "actors": [(1, "Actor1"), (2, "Actor2"), (3, "Actor3")],
        "content_actors": [(1, 1, 1, "lead"), (2, 1, 2, "support"), (3, 2, 3, "lead")],
        "watch_history": [(1, 1, 1, 1, D, 100, 90), (2, 2, 1, 1, D, 50, 40), (3, 1, 2, 1, D, 30, 20),
                          (4, 3, 2, 1, D, 10, 10), (5, 3, 3, 1, D, 20, 10)],
        "ratings": [(1, 1, 1, 5, D), (2, 2, 1, 4, D), (3, 1, 2, 2, D), (4, 3, 3, 4, D)],
    },
    "hospital": {
        "departments": [(1, "Internal", 1), (2, "Surgery", 2), (3, "Eye", 3)],
        "doctors": [(1, "Dr A", 1, "chief", D), (2, "Dr B", 1, "fellow", D), (3, "Dr C", 2, "chief", D),
                    (4, "Unbooked", 3, "fellow", D)],
        "patients": [(1, "P1", "M", 30, "Seoul", "n", D), (2, "P2", "F", 40, "Seoul", "n", D),
                     (3, "P3", "M", 50, "Seoul", "n", D)],
        "medications": [(1, "M1", 100), (2, "M2", 200), (3, "M3", 300)],
        "appointments": [(1, 1, 1, D, "09:00", "완료"), (2, 2, 2, D, "10:00", "취소"), (3, 3, 3, D, "11:00", "완료"),
                         (4, 1, 1, D, "12:00", "예약")],
        "prescriptions": [(1, 1, 1, 7), (2, 3, 2, 3), (3, 4, 1, 5), (4, 3, 2, 1)],
        "billings": [(1, 100, "card", D), (3, 300, "card", D), (4, 200, "cash", D)],
    },
}


@pytest.fixture(scope="module")
def course(spark):
    loaded = {}
    for dataset, tables in DATASETS.items():
        folder = tempfile.mkdtemp(prefix=f"course-{dataset}-")
        for table in COURSE_SCHEMAS[dataset]:
            _dump(folder, table, tables.get(table, []))
        frames = read_course_dataset(spark, folder, dataset)
        con = duckdb.connect()
        for name, df in frames.items():
            con.register(name, df.toPandas())
        loaded[dataset] = (frames, con)
    return loaded


@pytest.mark.parametrize("name", sorted(cq.QUESTIONS))
def test_question_matches_reference_sql(course, name):
    frames, con = course[cq.QUESTIONS[name]]
    df = getattr(cq, name)(frames)
    res = con.execute(getattr(cq, f"{name.upper()}_SQL"))
    assert compare([tuple(r) for r in df.collect()], df.columns, res.fetchall(),
                   [d[0] for d in res.description]) is None


def test_unmatched_rows_are_found(course):
    store, _ = course["department_store"]
    video, _ = course["video"]
    hospital, _ = course["hospital"]
    assert [r.product_id for r in cq.products_never_sold(store).collect()] == [4]
    assert [r.content_id for r in cq.titles_never_watched(video).collect()] == [4]
    assert [r.doctor_id for r in cq.doctors_never_booked(hospital).collect()] == [4]


def test_ties_and_two_genres(course):
    store, _ = course["department_store"]
    video, _ = course["video"]
    # Fashion and Beauty tie at a mean rating of 5.
    assert sorted(r.category_id for r in cq.top_rated_store_category(store).collect()) == [1, 3]
    # Title 1 is in Drama and Action; the overall mean (15/4) counts each rating once,
    # so Action (5, 4 and 2) stays below it while Drama (4.5) and Comedy (4) are above.
    got = {r.genre_id: r.mean_score for r in cq.genres_above_mean_score(video).collect()}
    assert got == {1: 4.5, 3: 4.0}


def test_watch_time_against_mean_per_viewing(course):
    video, _ = course["video"]
    # Viewings of 100, 50, 30, 10 and 20 minutes: mean 42; user totals 130, 50 and 30.
    got = sorted(r.user_id for r in cq.users_above_mean_watch_time(video, per_viewing=True).collect())
    assert got == [1, 2]
    # The mean per watching user is 70, so only user 1 is above it.
    assert [r.user_id for r in cq.users_above_mean_watch_time(video).collect()] == [1]


def test_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_course_dataset(spark, str(tmp_path), next(iter(COURSE_SCHEMAS)))
