"""Runs found by convolution equal those of a plain search over all periods."""

import random

import pyarrow as pa

from tallyframe.llm.batches import parts
from tallyframe.llm.periodic import find_runs, periodic_run_report, periodic_runs


def plain_runs(words):
    runs = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - q:
            stop = start
            while stop < len(words) - q and words[stop] == words[stop + q]:
                stop += 1
            length = stop + q - start
            within = any(s <= start and start + length <= s + n for s, n, _ in runs)
            if stop > start and length >= max(6, 4 * q) and not within:
                runs.append((start, length, q))
            start = stop + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def repetitive_text(draw):
    """A made-up text of few different words and repeated passages."""
    words = []
    size, kinds = draw.choice([0, 1, 5, 6, 8, 30, 150]), draw.choice([1, 2, 3, 50])
    while len(words) < size:
        passage = [str(draw.randrange(kinds)) for _ in range(draw.randint(1, 12))]
        words += (passage * draw.choice([1, 1, 4, 7]))[:draw.randint(1, 70)]
    return " ".join(words[:size])


def test_texts_with_repeated_passages(spark):
    draw = random.Random(7)
    texts = {i: repetitive_text(draw) for i in range(1500)}
    found = periodic_runs(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert len(found) == len(texts) and any(r.runs for r in found)
    for row in found:
        words = texts[row.doc_id].split()
        runs = plain_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_long_texts(spark):
    unit = [f"w{i}" for i in range(5_000)]
    texts = [(1, "a " * 100_000), (2, " ".join(["x", *unit * 5, "y"])), (3, " ".join(unit * 3))]
    found = {r.doc_id: r for r in periodic_runs(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [tuple(r) for r in found[1].runs] == [(0, 100_000, 1)] and found[1].collapsed == "a"
    assert [tuple(r) for r in found[2].runs] == [(1, 25_000, 5_000)] and found[2].collapsed == " ".join(["x", *unit, "y"])
    assert not found[3].runs


def test_odd_rows(spark, odd_documents, no_documents):
    rows = periodic_run_report(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert all(r.n_runs == 0 and r.start is None and r.exponent_milli is None for r in rows if r.doc_id != 6)
    assert periodic_run_report(no_documents).collect() == []


def test_report_names_the_longest_run(spark):
    text = "a b a b a b a b c d d d d d d d d e"
    row = periodic_run_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 0, 8, 2, 4000)


def test_no_runs_in_no_words():
    import numpy as np
    assert find_runs(np.array([0]), np.array([0]), np.array([0])) == []


def test_parts_keep_all_rows_and_bound_their_size():
    batch = pa.RecordBatch.from_arrays([pa.array(["a" * 5, None, "b" * 30, "", "c" * 4, "d" * 7])], ["text"])
    sizes = [p.column(0).to_pylist() for p in parts([batch, batch], 0, most=10)]
    assert sum(sizes, []) == 2 * batch.column(0).to_pylist()
    assert all(len(p) == 1 or sum(len(t or "") for t in p) <= 10 for p in sizes)
