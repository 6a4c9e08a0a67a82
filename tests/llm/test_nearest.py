"""Top lists equal a plain search over all pairs."""

import math

import pytest
from pyspark.sql import functions as F

from tallyframe.llm.nearest import nearest_of_every_hundredth, top_matches
from tallyframe.llm.storage import corpus_table


def plain_search(rows, k):
    usable = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for query, q in usable:
        if query % 100 == 0:
            scored = sorted((-sum(a * b for a, b in zip(q, c)), i) for i, c in usable if i != query)[:k]
            found += [(query, rank, i, -score) for rank, (score, i) in enumerate(scored, 1)]
    return sorted(found)


def test_equals_plain_search(spark, folder):
    rows = [(r.vec_id, r.embedding) for r in corpus_table(spark, folder, "embeddings").collect()]
    assert sorted(map(tuple, nearest_of_every_hundredth(spark, folder).collect())) == plain_search(rows, 10)


@pytest.mark.parametrize("tile_queries", [1, 8192])
def test_ties_odd_and_unequal_vectors(spark, tile_queries):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.5]), (100, [0.1, -0.2]), (200, None), (300, [nan, 1.0]), (400, [inf, 1.0]), (500, [1.0, None]),
            (None, [1.0, 1.0]), *[(i, [0.5, 0.5]) for i in range(1, 31)], (31, [2.0]), (32, [2.0, 1.0, 9.0]), (33, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_matches(vectors, F.col("vec_id") % 100 == 0, k=7, tile_queries=tile_queries)
    assert sorted(map(tuple, found.collect())) == plain_search(rows, 7)


def test_components_too_large_for_exact_doubles(spark):
    vectors = spark.createDataFrame([(0, [1e5 + 1 / 1024, 2.0]), (1, [1e5 - 1 / 1024, 3.0]), (2, [1e20, 1.0])],
                                    "vec_id long, embedding array<double>")
    scores = {r.vec_id: r.score for r in top_matches(vectors, F.col("vec_id") == 0).collect()}
    assert scores == {1: 102_400_001 * 102_399_999 + 2048 * 3072, 2: 2**63 - 1}


def test_no_vectors(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_matches(vectors, F.lit(True)).collect() == []
