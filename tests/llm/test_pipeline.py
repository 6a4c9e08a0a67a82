"""The stages together: columns stay, clean documents stay, copies and benchmark passages go."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tallyframe.llm.storage import corpus_table


def test_stages_over_documents(spark, folder):
    docs = corpus_table(spark, folder, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = spark.createDataFrame(stage(spark, docs, folder).toArrow())
        counts.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns, name
    assert counts[1] > 0.97 * counts[0] and 0.7 * counts[1] < counts[2] < counts[1]
    assert counts[3] > 0.97 * counts[2] and counts[5] == counts[4] > 0
    assert docs.select("shard").distinct().count() == 24


def test_odd_documents(spark, odd_documents, no_documents, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for docs in (odd_documents, no_documents):
        n = docs.count()
        for _, stage in corpus_pipeline.STAGES:
            result = stage(spark, docs, folder)
            docs = spark.createDataFrame(result.toArrow(), result.schema)
        assert (docs.count() > 0) == (n > 0)


def test_documents_without_any_language_label_stay(spark, odd_documents):
    docs = odd_documents.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == [1, 1, 5, 6, 8] and {r.lang for r in kept} == {None}
