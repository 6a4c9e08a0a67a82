"""Near-duplicates by SimHash fingerprints compared in bit slices.

Fingerprints that differ in at most ``radius`` of 64 bits agree on at least two
of ``radius + 2`` blocks of bits. Those that share two blocks meet in one group.
There the bits are stored as planes: plane b holds bit b of every fingerprint of
the group, so one pass of bitwise adders counts the distances to all of them.
A large group is cut again by blocks of the bits that its keys leave open.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyframe.llm.components import connected_components
from tallyframe.llm.storage import corpus_table, limit_batches, stored

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
LARGE_GROUP = 4096  # fingerprints; a larger group is cut again
_CHUNK = 1 << 16  # shingle hashes counted at once


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bit b is set if it is set in over half of the text's shingle hashes."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
                if len(words) > shingle_words else [b" ".join(words)])
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.dtype("<u8"), n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _CHUNK):
        bits = np.unpackbits(hashes[at:at + _CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the ``print`` of every text, as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(text.as_py(), shingle_words) for text in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    limit_batches(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, print long")


class BitPlanes:
    """Fingerprints stored bit by bit: plane b is an integer with bit b of each of them."""

    def __init__(self, prints: np.ndarray):
        bits = np.unpackbits(prints.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        packed = np.packbits(bits, axis=0, bitorder="little")
        self.planes = [int.from_bytes(packed[:, b].tobytes(), "little") for b in range(64)]
        self.all = (1 << len(prints)) - 1

    def within(self, print_: int, radius: int, among: int) -> int:
        """A mask of the fingerprints of ``among`` at most ``radius`` bits from ``print_``."""
        slices = [0] * (radius + 1).bit_length()
        # Counters start so high that the one beyond the radius overflows.
        for b in range(len(slices)):
            if ((1 << len(slices)) - 1 - radius) >> b & 1:
                slices[b] = self.all
        near = among
        for b, plane in enumerate(self.planes):
            carry = plane ^ (self.all if print_ >> b & 1 else 0)
            for s, held in enumerate(slices):
                slices[s], carry = held ^ carry, held & carry
                if not carry:
                    break
            near &= ~carry
            if not near:
                break
        return near


def _links_in(prints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links among distinct fingerprints."""
    planes = BitPlanes(prints)
    parent = list(range(len(prints)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    later = planes.all
    for at, value in enumerate(prints.tolist()):
        later &= ~(1 << at)
        near = planes.within(value, radius, later)
        while near:
            low = near & -near
            near ^= low
            mine, other = root(at), root(low.bit_length() - 1)
            if mine != other:
                parent[max(mine, other)] = min(mine, other)
                yield value, int(prints[low.bit_length() - 1])


def _masks(bits: list[int], blocks: int) -> list[int]:
    """``bits`` cut into ``blocks`` of near-equal size, each as a mask."""
    edges = [round(i * len(bits) / blocks) for i in range(blocks + 1)]
    return [sum(1 << b for b in bits[low:high]) for low, high in zip(edges, edges[1:])]


def _keys(salt: list, masks: list[int]) -> Column:
    """One key per mask, of the fingerprint's bits under it."""
    signed = [np.uint64(mask).astype(np.int64).item() for mask in masks]
    return F.array(*[F.xxhash64(*salt, F.lit(i), F.col("print").bitwiseAND(F.lit(mask))) for i, mask in enumerate(signed)])


def near_links(prints: DataFrame, radius: int = RADIUS, large_group: int = LARGE_GROUP) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``print`` values within ``radius`` bits.

    Groups of more than ``large_group`` are cut by ``radius + 1`` blocks of their open bits.
    At most ``radius`` of these can differ, so no link is lost.
    """
    masks = [a | b for a, b in combinations(_masks(list(range(64)), radius + 2), 2)]
    dealt = prints.select("print", F.posexplode(_keys([], masks)).alias("pair", "key"))
    large = stored(dealt.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > large_group).select("key", F.lit(True).alias("large")), "large-groups")
    again = F.array(*[_keys([F.col("key")], _masks([b for b in range(64) if not mask >> b & 1], radius + 1)) for mask in masks])
    dealt = dealt.join(large, "key", "left").select(
        F.explode(F.when(F.col("large"), F.get(again, F.col("pair"))).otherwise(F.array("key"))).alias("key"), "print")
    dealt = dealt.repartition("key").sortWithinPartitions("key", "print")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 2), np.int64)
        for batch in chain(batches, [None]):
            rows = held if batch is None else np.concatenate(
                [held, np.stack([batch.column(i).to_numpy() for i in (0, 1)], axis=1)])
            edges = np.concatenate(([0], np.flatnonzero(np.diff(rows[:, 0])) + 1, [len(rows)]))
            # The last group may go on in the next batch.
            stop = len(edges) - (1 if batch is None else 2)
            found = [link for i in range(max(0, stop)) if edges[i + 1] - edges[i] > 1
                     for link in _links_in(rows[edges[i]:edges[i + 1], 1], radius)]
            held = rows[edges[max(0, stop)]:]
            if found:
                a, b = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return dealt.mapInArrow(run, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Each document's ``print`` and ``component_id``, the smallest id it is linked to, itself included.

    ``documents`` has ``doc_id`` and ``text``. Texts without words have print zero
    and link like any other; a text of fewer words than a shingle is one shingle.
    Links are followed through other documents. Repeated rows are returned each.
    A null id is never a component's id unless the component has no other.
    """
    prints = stored(fingerprints(documents, shingle_words), "prints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-prints")
    groups = connected_components(near_links(distinct, radius))
    rooted = stored(distinct.join(groups.withColumnRenamed("node", "print"), "print", "left")
                    .select("print", "first", F.coalesce("root", "print").alias("root")), "rooted-prints")
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = stored(rooted.join(least, "root").select("print", "component_id"), "classes")
    return prints.join(classes, "print")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    found = near_duplicates(corpus_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
