"""Removed words equal a plain search over all windows."""

import hashlib
import re

from tallyframe.llm.storage import corpus_table
from tallyframe.llm.substrings import document_repeats, remove_repeats


def plain_kept(texts, window):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts]
    first = {}
    for i, ws in words:
        for at in range(len(ws) - window + 1) if i is not None else ():
            key = tuple(ws[at:at + window])
            first[key] = min(i, first.get(key, i))
    out = []
    for i, ws in words:
        gone = set()
        for at in range(len(ws) - window + 1) if i is not None else ():
            if first[tuple(ws[at:at + window])] < i:
                gone.update(range(at, at + window))
        out.append((-1 if i is None else i, len(ws), len(gone), " ".join(w for n, w in enumerate(ws) if n not in gone)))
    return sorted(out)


def test_documents(spark, folder):
    texts = [(r.doc_id, r.text) for r in corpus_table(spark, folder, "documents").collect()]
    want = [(*r[:3], hashlib.sha256(r[3].encode()).hexdigest()) for r in plain_kept(texts, 50)]
    assert sorted(map(tuple, document_repeats(spark, folder).collect())) == want
    assert sum(r[2] for r in want) > 0


def test_overlaps_and_odd_rows(spark, odd_documents, no_documents):
    a, b, c = ([f"{x}{i}" for i in range(40)] for x in "abc")
    texts = [a + b, b + c, a[20:] + b[:20] + c, c + a + b, b[5:14], ["same"] * 60, ["same"] * 30, a[:11] + ["x"] + a[11:30]]
    rows = [(i + 10, " ".join(t)) for i, t in enumerate(texts)] + [(13, " ".join(b + a)), (None, " ".join(a)), (13, " ".join(c + a + b))]
    documents = odd_documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    for window in (10, 3):
        found = [(-1 if r.doc_id is None else r.doc_id, *r[1:]) for r in remove_repeats(documents, window).collect()]
        assert sorted(found) == plain_kept([tuple(r) for r in documents.collect()], window)
    assert remove_repeats(no_documents).collect() == []
