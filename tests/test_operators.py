"""Operators on small built rows."""

import unicodedata

from pyspark.sql import functions as F

from tallyframe.functions.text import accent_free_key, clean_code, email_key
from tallyframe.operators.quality import duplicate_keys, orphans, rows_differing
from tallyframe.operators.updates import fan_out, slot_fan_out, update, update_from


def test_update_keeps_unmatched_rows_and_reads_old_values(spark):
    df = spark.createDataFrame([(1, 10, 1), (2, 20, 2), (3, None, 3)], "id long, a int, b int")
    out = update(df, {"a": F.col("b"), "b": F.col("a")}, where=F.col("id") >= 2)
    assert sorted(map(tuple, out.collect())) == [(1, 10, 1), (2, 2, 20), (3, 3, None)]


def test_update_from_joins_one_row_per_key(spark):
    df = spark.createDataFrame([(1, 100), (2, 200), (3, 300)], "id long, price int")
    src = spark.createDataFrame([(1, 70), (3, 90)], "id long, pct int")
    out = update_from(df, src, ["id"], {"price": (F.col("price") * F.col("pct") / 100).cast("int")})
    assert sorted(map(tuple, out.collect())) == [(1, 70), (2, 200), (3, 270)]


def test_fan_out_counts_and_empty_groups(spark):
    df = spark.createDataFrame([(1, 2), (2, 0), (3, -1)], "id long, n int")
    out = fan_out(df, F.col("n"))
    assert sorted((r.id, r.k) for r in out.collect()) == [(1, 0), (1, 1), (1, 2), (2, 0)]


def test_slot_fan_out_leaves_gaps(spark):
    df = spark.createDataFrame([(1,), (2,)], "id long")
    out = slot_fan_out(df, [F.lit(True), F.col("id") == 2, F.col("id") == 1])
    assert sorted((r.id, r.slot) for r in out.collect()) == [(1, 1), (1, 3), (2, 1), (2, 2)]


def test_duplicate_keys_tell_copies_from_conflicts(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (2, "b"), (2, None), (3, "c")], "k long, v string")
    got = sorted((r.key_value, r.row_count, r.distinct_rows) for r in duplicate_keys(df, "t", "k").collect())
    assert got == [(1, 2, 1), (2, 3, 3)]


def test_duplicate_keys_tell_microseconds_apart(spark):
    times = [(1, "2024-05-01 10:00:00.000001"), (1, "2024-05-01 10:00:00.000002"), (2, "2024-05-01 10:00:00"), (2, "2024-05-01 10:00:00")]
    for kind in ("timestamp", "timestamp_ntz"):
        df = spark.createDataFrame(times, "k long, at string").withColumn("at", F.col("at").cast(kind))
        got = sorted((r.key_value, r.row_count, r.distinct_rows) for r in duplicate_keys(df, "t", "k").collect())
        assert got == [(1, 2, 2), (2, 2, 1)]


def test_rows_differing_counts_copies_and_reads_tables_once(spark):
    a = spark.range(6).selectExpr("IF(id < 3, 1, id) AS k", "IF(id = 5, NULL, 'x') AS v")
    b = spark.range(7, 11).selectExpr("IF(id < 9, 1, id - 6) AS k", "IF(id = 10, NULL, 'x') AS v")
    found = rows_differing(a, b)
    assert found.first()[0] == a.exceptAll(b).count() + b.exceptAll(a).count() == 4
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Range (") == 2
    assert rows_differing(a, a.where("false")).first()[0] == 6
    assert rows_differing(a, a).first()[0] == 0


def test_orphans_ignore_null_keys(spark):
    child = spark.createDataFrame([(1,), (1,), (5,), (None,), (6,)], "fk long")
    parent = spark.createDataFrame([(1,), (2,)], "pk long")
    row = orphans(child, "c.fk", "fk", parent, "pk").collect()[0]
    assert (row.relation, row.orphan_rows, row.orphan_keys) == ("c.fk", 2, 2)


def test_text_keys(spark):
    # Made-up codes and addresses in mixed forms.
    nfd = unicodedata.normalize("NFD", "취소")
    df = spark.createDataFrame([(" 취소 ", "Café X ", " A@Mail.TEST "), (nfd, "CAFE X", "a@mail.test")],
                               "code string, brand string, email string")
    rows = df.select(clean_code("code").alias("c"), accent_free_key("brand").alias("b"),
                     email_key("email").alias("e")).collect()
    assert {r.c for r in rows} == {"취소"} and {r.b for r in rows} == {"cafe x"} and {r.e for r in rows} == {"a@mail.test"}


def test_distinct_rows_equals_distinct(spark):
    from tallyframe.operators.quality import distinct_rows
    rows = [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, "c"), (None, "x"), (None, "x"), (None, None), (4, None),
            (4, None)]
    df = spark.createDataFrame(rows, "k long, v string")
    got = distinct_rows(df, "k")
    assert got.exceptAll(df.distinct()).count() == 0 and df.distinct().exceptAll(got).count() == 0
    assert got.count() == df.distinct().count()
