"""Targets follow the weights and caps; copies meet them."""

import math
import re
from collections import defaultdict

import pytest

from tallyframe.llm.mixture import balanced_duals, document_mix, mix_documents, with_copies
from tallyframe.llm.storage import corpus_table


def plain_targets(words, weights=(5, 2, 1)):
    order = sorted(words, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    fixed = {}
    while True:
        free = [s for s in order if s not in fixed]
        level = (sum(words.values()) - sum(fixed.values())) / (sum(weight[s] for s in free) or 1)
        above = {s: 3 * words[s] for s in free if weight[s] * level > 3 * words[s]}
        if not above:
            return fixed | {s: weight[s] * level for s in free}
        fixed |= above


def test_mix_meets_targets_and_reruns_agree(spark, folder):
    documents = {r.doc_id: r for r in corpus_table(spark, folder, "documents").collect()}
    rows = document_mix(spark, folder).collect()
    assert len(rows) == len(documents)
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for i, r in documents.items()}
    words, taken, smallest = defaultdict(int), defaultdict(int), {}
    for i, r in documents.items():
        words[r.source] += size[i]
    targets = plain_targets(words)
    for r in rows:
        source = documents[r.doc_id].source
        assert r.size == size[r.doc_id] and 0 <= r.taken <= 3 * r.size and r.source_size == words[source]
        assert r.target == pytest.approx(targets[source])
        taken[source] += r.taken
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.02, abs=20), source
    assert sorted(rows) == sorted(document_mix(spark, folder).collect())


def plain_dual(sizes, target):
    """The dual by halving an interval, for sizes of one source."""
    taken = lambda dual: sum(s * math.exp(min(dual * s, math.log(3))) for s in sizes)
    low, high = -50.0, 50.0
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if taken(middle) < target else (low, middle)
    return high


def test_rates_equal_a_plain_solution(spark):
    sizes = {0: [1, 2, 2, 3, 50, 400], 1: [10] * 20 + [35, 60_000], 2: [7, 9, 9], 3: [5] * 8, 4: [3, 4, 1000]}
    factors = {0: 0.2, 1: 1.7, 2: 3.0, 3: 1.0, 4: 2.99}
    sources = spark.createDataFrame([(p, sum(s), factors[p] * sum(s)) for p, s in sizes.items()], "place long, source_size long, target double")
    counts = spark.createDataFrame([(p, size, s.count(size)) for p, s in sizes.items() for size in set(s)], "place long, size long, n long")
    rate = lambda dual, size: math.exp(min(dual * size, math.log(3)))
    duals = {r.place: r.dual for r in balanced_duals(sources, counts).collect()}
    for place, of_source in sizes.items():
        want = plain_dual(of_source, factors[place] * sum(of_source))
        assert [rate(duals[place], s) for s in of_source] == pytest.approx([rate(want, s) for s in of_source], rel=1e-4), place


def test_longer_documents_change_more(spark):
    # Source a must shrink and b must grow, so long texts of a and short ones of b are taken less often.
    rows = [(i, "word " * (20 if i % 2 else 200), "ab"[i % 4 // 2]) for i in range(4000)] + [(i, "word " * 300, "a") for i in range(4000, 5000)]
    taken = defaultdict(list)
    for r in with_copies(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1.0, 2.0)).collect():
        taken[r.document.source, r["size"]].append(r.copies)
    mean = {key: sum(copies) / len(copies) for key, copies in taken.items()}
    assert mean["a", 20] > mean["a", 200] > mean["a", 300] and mean["b", 200] > mean["b", 20]


def test_one_long_document_is_made_up_for_by_short_ones(spark):
    rows = [(0, "long " * 5000, "a")] + [(i, "short text", "a") for i in range(1, 5001)] + [(i, "x y z", "b") for i in range(5001, 9001)]
    taken = defaultdict(int)
    for r in with_copies(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        taken[r.document.source, r.target] += r.copies * r["size"]
    assert len(taken) == 2
    for (_, target), words in taken.items():
        assert words == pytest.approx(target, rel=0.001)


def test_mix_repeats_whole_documents(spark, odd_documents, no_documents):
    copies = {tuple(r.document): r.copies for r in with_copies(odd_documents).collect()}
    mixed = [tuple(r) for r in mix_documents(odd_documents).collect()]
    given = [tuple(r) for r in odd_documents.collect()]
    assert {r: mixed.count(r) for r in given} == {r: copies[r] * given.count(r) for r in given}
    assert mix_documents(no_documents).columns == no_documents.columns
    assert mix_documents(no_documents).collect() == []


def test_odd_rows(spark, odd_documents, no_documents):
    rows = with_copies(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert all(0 <= r.copies <= 3 for r in rows)
    assert {r["size"] for r in rows if r.document.doc_id in (2, 3)} == {0}
    assert with_copies(no_documents).collect() == []
