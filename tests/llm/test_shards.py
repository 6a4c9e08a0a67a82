"""Shards hold near-equal bytes, all rows, and gapless slots."""

import zlib
from collections import Counter, defaultdict

from tallyframe.llm.shards import assign_shards, document_shards
from tallyframe.llm.storage import corpus_table


def check(rows, texts, shards):
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in texts)
    held = defaultdict(list)
    for r in rows:
        held[r.shard].append(r)
    assert all(sorted(r.slot for r in of) == list(range(len(of))) for of in held.values())
    assert set(held) <= set(range(shards))
    largest, mean = max(r.size for r in rows), sum(r.size for r in rows) / shards
    assert all(abs(sum(r.size for r in held[s]) - mean) <= largest for s in range(shards))


def test_documents(spark, folder):
    texts = [(r.doc_id, r.text) for r in corpus_table(spark, folder, "documents").collect()]
    check(document_shards(spark, folder).collect(), texts, 24)


def test_odd_rows_keep_their_other_columns(spark, odd_documents, no_documents):
    placed = assign_shards(odd_documents, shards=3).collect()
    check(placed, [(r.doc_id, r.text) for r in odd_documents.collect()], 3)
    assert {(r.doc_id, r.print) for r in placed} == {(r.doc_id, r.print) for r in odd_documents.collect()}
    assert assign_shards(no_documents).collect() == []


def test_one_text_on_most_rows_is_split(spark):
    documents = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, uuid(), 'the same text') as text")
    documents = spark.createDataFrame(documents.collect(), "doc_id long, text string")
    check(assign_shards(documents).collect(), [tuple(r) for r in documents.collect()], 24)


def test_one_row_larger_than_all_shards(spark):
    documents = spark.createDataFrame([(i, "a" * (100_000 if i == 50 else 10)) for i in range(100)], "doc_id long, text string")
    check(assign_shards(documents, shards=4).collect(), [tuple(r) for r in documents.collect()], 4)
