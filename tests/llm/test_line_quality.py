"""Held-out accuracy, and forward-backward sums against all labellings."""

from itertools import pairwise, product

import numpy as np
from pyspark.sql import functions as F

from tallyframe.llm.line_quality import LineField, document_quality, fit_field, line_features, score_documents
from tallyframe.llm.storage import corpus_table


def test_held_out_accuracy(spark, folder):
    labels = corpus_table(spark, folder, "labels").dropDuplicates(["doc_id"])
    found = document_quality(spark, folder)
    assert found.where("score is null or not score between 0 and 1").count() == 0
    right, n = found.where("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("quality") == F.col("predicted")).cast("int")), F.count("*")).first()
    assert n > 80 and right > 0.93


def test_chances_equal_sums_over_all_labellings():
    rng = np.random.default_rng(5)
    count = np.array([3, 1, 5])
    features = rng.normal(size=(9, 4))
    field = LineField(4)
    field.weights, field.pairs = rng.normal(size=4), rng.normal(size=(2, 2))
    chance, expected = field.chances(features, count)
    score, want, pairs = features @ field.weights, [], np.zeros((2, 2))
    for start, n in zip(np.cumsum(count) - count, count):
        weight = {labels: np.exp(sum(score[start + i] for i in range(n) if labels[i]) + sum(field.pairs[p] for p in pairwise(labels)))
                  for labels in product((0, 1), repeat=int(n))}
        total = sum(weight.values())
        want += [sum(w for labels, w in weight.items() if labels[i]) / total for i in range(n)]
        for labels, w in weight.items():
            for pair in pairwise(labels):
                pairs[pair] += w / total
    assert np.allclose(chance, want) and np.allclose(expected, pairs)


def test_odd_rows(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 1), (7, 0), (6, 1), (None, 1), (2, None)], "doc_id long, quality int")
    field = fit_field(odd_documents, labels)
    rows = score_documents(odd_documents, field).collect()
    assert len(rows) == odd_documents.count() and all(0 <= r.score <= 1 for r in rows)
    assert score_documents(no_documents, field).collect() == []
    assert {r.score for r in score_documents(odd_documents, fit_field(odd_documents, labels.where("false"))).collect()} == {0.5}


def test_neighbours_stay_within_a_text():
    features, size, count = line_features(["One line\nAnother", None, "end"])
    assert count.tolist() == [2, 1, 1] and size.tolist() == [8, 7, 0, 3]
    alone, _, _ = line_features(["end"])
    assert (features[3] == alone[0]).all()
