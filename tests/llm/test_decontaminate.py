"""Hits equal a plain search for every window; cutting leaves the rest untouched."""

import hashlib
import re

import pytest

from tallyframe.llm.decontaminate import (
    document_contamination, find_contamination, remove_contamination)
from tallyframe.llm.storage import corpus_table


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_hits(text, items, window=10):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        size = min(window, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(words) - size + 1 if size else 0):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def test_equals_plain_search(spark, folder):
    items = [(r.item_id, words_of(r.text)) for r in corpus_table(spark, folder, "benchmark").collect()]
    documents = {r.doc_id: r.text for r in corpus_table(spark, folder, "documents").where("doc_id % 4 = 1").collect()}
    got = {r.doc_id: r for r in document_contamination(spark, folder).collect()}
    for doc_id, text in documents.items():
        n, n_hit, found = plain_hits(text, items)
        r = got[doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n, n_hit, len(found), n_hit > 0)
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()


@pytest.fixture()
def benchmark(spark):
    items = [(1, "which of the following Ways leads back to the old mill"), (2, "Ünder thé bridge"), (3, None), (4, "..."),
             (None, "rivers and hills"), (2, "Ünder thé bridge")]
    return spark.createDataFrame(items, "item_id long, text string")


def test_short_items_overlaps_and_odd_rows(spark, odd_documents, no_documents, benchmark):
    texts = ["x which of the following ways leads back to the old mill y", "of the following ways leads back to the old mill",
             "WHICH of the-following (ways) leads back to the old! end", "Ünder thé bridge Ünder thé bridge", "ünder thé bridge"]
    more = spark.createDataFrame([(i + 20, t) for i, t in enumerate(texts)], "doc_id long, text string")
    documents = odd_documents.select("doc_id", "text").union(more)
    items = [("null" if r.item_id is None else r.item_id, words_of(r.text)) for r in benchmark.collect()]
    got = sorted((r.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in find_contamination(documents, benchmark).collect())
    assert got == sorted((r.doc_id or 0, *plain_hits(r.text, items)) for r in documents.collect())
    assert find_contamination(no_documents, benchmark).collect() == []
    assert all(r.n_hit == 0 for r in find_contamination(documents, benchmark.where("false")).collect())


def test_passages_are_cut_and_covered_documents_dropped(spark, benchmark):
    passage = "Which of the following ways leads back to the old mill"
    rest = "He sat down; it was late, and nobody else had come that day."
    rows = [(1, f"{rest} {passage}?", "a", 0), (2, passage, "b", 0), (3, rest, "c", len(rest)), (4, None, "d", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, items string, n_chars int")
    kept = {r.doc_id: r for r in remove_contamination(documents, benchmark).collect()}
    assert {i: r.text for i, r in kept.items()} == {1: f"{rest} ?", 3: rest, 4: None}
    assert kept[1].n_chars == len(kept[1].text) and kept[3]["items"] == "c"
