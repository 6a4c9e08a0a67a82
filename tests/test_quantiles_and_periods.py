"""Quantiles equal those of sorted values, and periods hold the points between their ends."""

import random

import pytest

from tallyframe.operators.intervals import match_periods
from tallyframe.operators.quantiles import exact_quantiles


@pytest.mark.parametrize("values", [[5], [7, 7, 7], [-3, 0, 9, 10**12], list(range(-50, 950)), [0] * 10 + [1]])
def test_quantiles(spark, values):
    draw = random.Random(len(values))
    groups = {"a": values, "b": [draw.choice(values) for _ in range(37)], None: values[:1]}
    rows = spark.createDataFrame([(g, v) for g, of in groups.items() if g for v in of], "g string, v long")
    found = {r.g: tuple(r)[1:] for r in exact_quantiles(rows, ["g"], "v", {"half": (1, 2), "most": (9, 10), "all": (1, 1)}, digit_bits=11).collect()}
    for group, of in groups.items():
        if group:
            ranked, n = sorted(of), len(of)
            assert found[group] == (n, ranked[(n + 1) // 2 - 1], ranked[(9 * n + 9) // 10 - 1], ranked[-1])


def test_quantiles_of_no_rows(spark):
    assert exact_quantiles(spark.createDataFrame([], "g string, v long"), ["g"], "v", {"half": (1, 2)}).collect() == []


def test_periods(spark):
    draw = random.Random(4)
    periods = [(i, start, start + draw.choice([-1, 0, 1, 6, 31, 32, 500])) for i, start in enumerate(draw.choices(range(-40, 300), k=80))]
    points = [(i, draw.randrange(-50, 400)) for i in range(300)]
    found = match_periods(spark.createDataFrame(points, "point int, at int"), "at", spark.createDataFrame(periods, "period int, start int, end int"), "start", "end")
    plain = sorted((p, i) for p, at in points for i, start, end in periods if start <= at <= end)
    assert sorted((r.point, r.period) for r in found.collect()) == plain
