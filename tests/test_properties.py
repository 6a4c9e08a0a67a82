"""Operators against brute-force Python on random inputs (ties, duplicates and nulls included)."""

from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyframe.operators.ordering import global_positions
from tallyframe.operators.subquery import above_global_mean, not_in, top_k_with_ties, versus_group_mean

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
values = st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=40)


@SETTINGS
@given(values)
def test_global_positions_match_sorting(spark, vals):
    rows = [(i, v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "id long, v long")
    got = {r.id: (r.position, r.cum) for r in
           global_positions(df, [F.col("v").desc(), F.col("id").asc()], running={"cum": "v"}, partitions=3).collect()}
    expected, cum = {}, 0
    for pos, (i, v) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), start=1):
        cum += v
        expected[i] = (pos, cum)
    assert got == expected


@SETTINGS
@given(values, st.integers(min_value=1, max_value=5))
def test_top_k_with_ties_matches_ranks(spark, vals, k):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v long")
    got = {r.id: r.rank for r in top_k_with_ties(df, "v", k).collect()}
    expected = {}
    for i, v in enumerate(vals):
        rank = 1 + sum(1 for w in vals if w > v)
        if rank <= k:
            expected[i] = rank
    assert got == expected


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-10**12, max_value=10**12)), min_size=1, max_size=30))
def test_above_mean_is_exact(spark, vals):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v long")
    got = sorted(r.id for r in above_global_mean(df, "v").collect())
    present = [v for v in vals if v is not None]
    if not present:
        assert got == []
        return
    mean = Fraction(sum(present), len(present))
    assert got == [i for i, v in enumerate(vals) if v is not None and v > mean]


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-100, 100)), min_size=1, max_size=30))
def test_group_mean_is_exact(spark, rows):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id long, g long, v long")
    got = sorted(r.id for r in versus_group_mean(df, ["g"], "v").collect())
    expected = []
    for i, (g, v) in enumerate(rows):
        group = [w for h, w in rows if h == g]
        if v > Fraction(sum(group), len(group)):
            expected.append(i)
    assert got == expected


@SETTINGS
@given(st.lists(st.integers(0, 6), min_size=1, max_size=10),
       st.lists(st.one_of(st.none(), st.integers(0, 6)), max_size=10))
def test_not_in_follows_sql(spark, left, right):
    ldf = spark.createDataFrame([(v,) for v in left], "k long")
    rdf = spark.createDataFrame([(v,) for v in right], "k long")
    got = sorted(r.k for r in not_in(ldf, "k", rdf, "k").collect())
    expected = [] if None in right else sorted(v for v in left if v not in right)
    assert got == expected


def test_hash_sample_keeps_copies_together_under_any_partitioning(spark, data_root):
    import os
    import zlib

    from tallyframe.plans.products import hash_sample_order_lines
    folder = os.path.join(data_root, "odd")
    a = hash_sample_order_lines(spark, folder).repartition(7)
    b = hash_sample_order_lines(spark, folder).repartition(3, "order_id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    kept = {r.order_line_id for r in a.select("order_line_id").distinct().collect()}
    every = {r.order_line_id for r in spark.read.parquet(os.path.join(folder, "order_lines.parquet"))
             .select("order_line_id").distinct().collect()}
    assert kept == {k for k in every if zlib.crc32(f"sample:{k}".encode()) % 100 < 10}


def test_brand_keys_ignore_case_accents_and_spaces(spark):
    from tallyframe.functions.text import accent_free_key
    # Made-up spellings of one brand.
    spellings = ["Éclat Maison", "ECLAT MAISON", " eclat maison ", "Eclat́ Maison", "éclat maison"]
    df = spark.createDataFrame([(s,) for s in spellings], "brand string")
    keys = {r.k for r in df.select(accent_free_key("brand").alias("k")).collect()}
    assert keys == {"eclat maison"}
