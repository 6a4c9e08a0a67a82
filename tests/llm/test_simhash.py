"""Fingerprints and components equal a plain computation over all pairs."""

import re

import numpy as np
import pytest
import xxhash

from tallyframe.llm.components import connected_components
from tallyframe.llm.simhash import BitPlanes, document_near_duplicates, near_duplicates, near_links
from tallyframe.llm.storage import corpus_table


def plain_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], np.uint64)
    root = dict.fromkeys(ids)
    for start in ids:
        if root[start] is None:
            todo = [start]
            while todo:
                at = todo.pop()
                if root[at] is None:
                    root[at] = start
                    near = np.bitwise_count(values ^ np.uint64(prints[at])) <= 3
                    todo += [ids[j] for j in np.flatnonzero(near)]
    return root


def test_equals_all_pairs(spark, folder):
    texts = {r.doc_id: r.text for r in corpus_table(spark, folder, "documents").collect()}
    got = {r.doc_id: r for r in document_near_duplicates(spark, folder).collect()}
    assert len(got) == len(texts)
    some = [i for i in texts if i % 5 == 0]
    assert {i: got[i].fingerprint for i in some} == {i: f"{plain_print(texts[i]):016x}" for i in some}
    assert {i: r.component_id for i, r in got.items()} == plain_components({i: int(r.fingerprint, 16) for i, r in got.items()})


def test_odd_rows(spark, odd_documents, no_documents):
    rows = near_duplicates(odd_documents).select("doc_id", "print", "component_id").collect()
    found = {}
    for r in rows:
        found.setdefault(r.doc_id, (r.print, r.component_id))
    assert len(rows) == odd_documents.count()
    assert found[1][1] == found[5][1] == 1
    assert found[2] == found[3] == found[None] == (0, 2)
    assert near_duplicates(no_documents).collect() == []


@pytest.mark.parametrize("radius", [0, 1, 3, 5])
def test_bit_planes_count_distances(radius):
    rng = np.random.default_rng(radius)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, n % 9, replace=False)) for n in range(500)], np.uint64)
    prints = (np.uint64(0xF0E1D2C3B4A59687) ^ flips).view(np.int64)
    planes = BitPlanes(prints)
    for value in prints[:20].tolist():
        near = planes.within(value, radius, planes.all)
        want = np.bitwise_count((prints ^ value).view(np.uint64)) <= radius
        assert [near >> i & 1 for i in range(500)] == want.tolist()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (130, 129), (129, 130)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 131)}
    assert len(found) == 70


def test_large_groups_are_cut_without_losing_links(spark):
    # Fingerprints that agree in their lower half, so they share groups; some are a few bits apart.
    rng = np.random.default_rng(2)
    far = rng.integers(0, 1 << 32, 300, np.uint64) << np.uint64(32)
    near = np.array([int(p) ^ sum(1 << int(b) for b in rng.choice(64, 1 + i % 5, replace=False)) for i, p in enumerate(far)], np.uint64)
    prints = dict(enumerate(np.unique(np.concatenate((far, near))).tolist()))
    rows = spark.createDataFrame([(np.uint64(p).astype(np.int64).item(),) for p in prints.values()], "print long")
    place = {np.uint64(p).astype(np.int64).item(): i for i, p in prints.items()}
    for large_group in (20, 10_000):
        links = [(place[r.a], place[r.b]) for r in near_links(rows, large_group=large_group).collect()]
        found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
        assert {i: i for i in prints} | {r.node: r.root for r in found} == plain_components(prints)
