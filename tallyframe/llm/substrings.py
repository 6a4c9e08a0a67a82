"""Removing passages that an earlier document holds already, by suffix automata.

A passage counts from ``window`` words on. The gram of least hash in a window
names the shard that all equal windows share, so the automaton of a shard needs
only the stretches of text around its gram. Stretches that repeat word for word
are settled by their hash; the others of a shard stream past its automaton in
the order of their documents, and join it afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyframe.llm.storage import corpus_table, limit_batches, stored
from tallyframe.llm.suffix_automaton import SuffixAutomaton

WINDOW = 50
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


class RollingHash:
    """Hashes of runs of words, each in constant time."""

    def __init__(self, words: list[bytes]):
        values = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
        powers = np.cumprod(np.full(len(words) + 1, _BASE, np.uint64))
        self.inverse = np.cumprod(np.full(len(words) + 1, pow(_BASE, -1, 2**64), np.uint64))
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * powers[:-1])))

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        mixed = (self.sums[stop] - self.sums[start]) * self.inverse[start]
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return mixed ^ (mixed >> np.uint64(29))


def stretches(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shard, content hash, start and length of each stretch whose windows share their least gram."""
    if len(words) < window:
        return (np.zeros(0, np.int64),) * 4
    gram = max(1, 2 * window // 5)
    hashes = RollingHash(words)
    grams = hashes.of(np.arange(len(words) - gram + 1), np.arange(gram, len(words) + 1))
    least = np.lib.stride_tricks.sliding_window_view(grams, window - gram + 1).argmin(axis=1) + np.arange(len(words) - window + 1)
    start = np.concatenate(([0], np.flatnonzero(np.diff(least)) + 1))
    stop = np.concatenate((start[1:], [len(least)])) + window - 1
    return grams[least[start]].view(np.int64), hashes.of(start, stop).view(np.int64), start, stop - start


def _split(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def _all_stretches(rows: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [stretches(_split(text.as_py()), window) for text in part.column(2)]
                count = [len(f[0]) for f in found]
                ids = [pa.array(np.repeat(part.column(c).to_numpy(), count)) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays([*ids, *(pa.array(np.concatenate(c)) for c in zip(*found))],
                                                 ["row", "doc_id", "shard", "content", "start", "n"])

    usable = rows.where("doc_id is not null and text is not null").select("row", "doc_id", "text")
    return usable.mapInArrow(run, "row long, doc_id long, shard long, content long, start long, n long")


def _with_words(places: DataFrame, rows: DataFrame) -> DataFrame:
    """The words of each place, fetched with one look at its document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, listed in zip(*batch.columns):
                words = _split(text.as_py())
                found = [p | {"words": b" ".join(words[p["start"]:p["start"] + p["n"]])} for p in listed.as_py()]
                yield pa.RecordBatch.from_pylist([{c: p[c] for c in ("shard", "content", "doc_id", "words")} for p in found])

    listed = places.groupBy("row").agg(F.collect_list(F.struct("shard", "content", "doc_id", "start", "n")).alias("places"))
    return rows.join(listed, "row").select("text", "places").mapInArrow(
        run, "shard long, content long, doc_id long, words binary")


def _matched(named: DataFrame, window: int) -> DataFrame:
    """Runs of words in each stretch, from ``low`` to ``high``, that a smaller document of its shard has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
        found = []
        for shard, of_shard in groupby(rows, key=lambda r: r[0]):
            automaton = SuffixAutomaton()
            for doc_id, of_document in groupby(of_shard, key=lambda r: r[2]):
                added = []
                for _, content, _, joined in of_document:
                    words = joined.split(b" ")
                    for end, length in enumerate(automaton.match_lengths(words), 1):
                        if length >= window:
                            found.append((shard, content, doc_id, end - length, end))
                    added.append(words)
                for words in added:
                    automaton.add(words)
            if len(found) > 10_000:
                yield _ranges(found)
                found = []
        if found:
            yield _ranges(found)

    def _ranges(found: list[tuple]) -> pa.RecordBatch:
        # Of matches that start together only the longest counts.
        last = {(shard, content, doc_id, low): high for shard, content, doc_id, low, high in found}
        return pa.RecordBatch.from_pylist([dict(zip(("shard", "content", "first", "low", "high"), (*k, v))) for k, v in last.items()])

    return (named.repartition("shard").sortWithinPartitions("shard", "doc_id")
            .mapInArrow(run, "shard long, content long, first long, low long, high long"))


def repeated_words(rows: DataFrame, window: int = WINDOW) -> DataFrame:
    """``row`` and ``spans``, runs of words to remove, of each text that repeats a smaller document's passage.

    ``rows`` has ``row``, a number of its own for each row, ``doc_id`` and ``text``.
    Rows without an id neither lose words nor cost others any; rows that share an
    id do not count as earlier than each other.
    """
    found = stored(_all_stretches(rows, window), "stretches")
    # Equal windows share their shard, so shards of a single document have nothing to compare.
    # They are written first: a sum beside the join would keep adaptive execution from splitting a hot shard.
    shared = stored(found.groupBy("shard").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                    .where("low < high").select("shard"), "shared-shards")
    places = stored(found.join(shared, "shard"), "shared-stretches")
    classes = stored(places.groupBy("shard", "content").agg(
        F.min(F.struct("doc_id", "row", "start", "n")).alias("first"), F.max("doc_id").alias("last")), "contents")
    copied = classes.where(F.col("last") > F.col("first.doc_id")).select("shard", "content", F.col("first.doc_id").alias("first"))
    copies = places.join(copied, ["shard", "content"]).where("doc_id > first").select(
        "row", F.col("start").alias("low"), (F.col("start") + F.col("n")).alias("high"))
    mixed = stored(classes.groupBy("shard").agg(F.min("first.doc_id").alias("low"), F.max("first.doc_id").alias("high"))
                   .where("low < high").select("shard"), "mixed-shards")
    named = _with_words(classes.join(mixed, "shard").select("shard", "content", "first.*"), rows)
    matched = stored(_matched(named, window), "matched")
    parts = places.join(matched, ["shard", "content"]).where("doc_id = first").select(
        "row", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))
    return copies.union(parts).groupBy("row").agg(F.collect_list(F.struct("low", "high")).alias("spans"))


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document its words, how many go, and the ``kept`` ones joined by blanks.

    ``documents`` has ``doc_id`` and ``text``. A word goes if it lies in ``window``
    consecutive words that also occur in a document with a smaller id, judged on
    the texts as given. Null and empty texts have no words; repeated rows are
    returned each.
    """
    limit_batches(documents.sparkSession)
    rows = stored(documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text"), "texts")
    spans = stored(repeated_words(rows, window), "repeats")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, listed in zip(batch.column(1), batch.column(2)):
                words = _split(text.as_py())
                keep = np.ones(len(words), bool)
                for span in listed.as_py() or ():
                    keep[span["low"]:span["high"]] = False
                kept = b" ".join(w for w, k in zip(words, keep) if k) if listed.is_valid else b" ".join(words)
                found.append((len(words), len(words) - int(keep.sum()), kept.decode()))
            n_words, n_removed, kept = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                              pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return rows.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept string")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat 50-word passages of earlier ones, and a digest of the rest."""
    kept = remove_repeats(corpus_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
