"""Finding and removing benchmark passages in training documents.

The benchmark's items go into a generalised suffix automaton. Documents stream
past it; where the longest match reaches a window of the benchmark, the words
of that window are hit.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.storage import corpus_table, limit_batches, stored
from tallyframe.llm.suffix_automaton import SuffixAutomaton

WINDOW = 10
BLOCK_BYTES = 16 << 20  # benchmark text that one broadcast automaton holds at most, but for one longer item
# Lower-cases A-Z, keeps digits, a-z and all non-ASCII bytes, and blanks the rest.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


class BenchmarkIndex:
    """The windows of some benchmark items and the automaton that finds them."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.ids: dict[bytes, int] = {}
        self.holders: dict[tuple[int, ...], set[str]] = defaultdict(set)
        sequences = []
        for item_id, text in items:
            words = text.encode().translate(_WORDS).split()
            tokens = tuple(self.ids.setdefault(word, len(self.ids)) for word in words)
            if tokens:
                sequences.append(tokens)
            size = min(window, len(tokens))
            for at in range(len(tokens) - size + 1 if size else 0):
                self.holders[tokens[at:at + size]].add(item_id)
        self.sizes = sorted({len(window) for window in self.holders})
        self.automaton = SuffixAutomaton(sequences)

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in an occurring window, and the items that have those windows."""
        hit, items = np.zeros(len(words), bool), set()
        if not self.sizes or len(words) < self.sizes[0]:
            return hit, items
        ids = np.fromiter(map(self.ids.get, words, repeat(-1)), np.int64, len(words))
        # Only runs of benchmark words as long as the shortest window can hold one.
        edges = np.flatnonzero(np.diff(np.concatenate(([False], ids >= 0, [False])).astype(np.int8)))
        for start, stop in zip(edges[::2], edges[1::2]):
            if stop - start < self.sizes[0]:
                continue
            tokens = tuple(ids[start:stop].tolist())
            for end, matched in enumerate(self.automaton.match_lengths(tokens), 1):
                for size in self.sizes:
                    if size > matched:
                        break
                    holders = self.holders.get(tokens[end - size:end])
                    if holders:
                        hit[start + end - size:start + end] = True
                        items |= holders
        return hit, items


def without_hits(text: str, hit: np.ndarray) -> str:
    """The text without the stretches from the first to the last word of each hit run."""
    raw, kept, at = text.encode(), [], 0
    spans = [match.span() for match in re.finditer(rb"[^ ]+", raw.translate(_WORDS))]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
    for start, stop in zip(edges[::2], edges[1::2]):
        kept.append(raw[at:spans[start][0]])
        at = spans[stop - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


def _indexes(benchmark: DataFrame, window: int) -> list:
    """Broadcast indexes of the benchmark, each over a block of bounded size."""
    spark = benchmark.sparkSession
    limit_batches(spark)
    items = stored(benchmark.where("text is not null").select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), "text").distinct(), "benchmark")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    block = F.pmod(F.xxhash64("text"), F.lit(blocks))
    return [spark.sparkContext.broadcast(BenchmarkIndex([tuple(r) for r in items.where(block == b).collect()], window))
            for b in range(blocks)]


def _scan(texts: pa.Array, indexes: list) -> Iterator[tuple[str | None, int, np.ndarray, set[str]]]:
    for value in texts:
        text = value.as_py()
        words = text.encode().translate(_WORDS).split() if text else []
        hit, items = np.zeros(len(words), bool), set()
        for index in indexes:
            some, of = index.value.find(words)
            hit, items = hit | some, items | of
        yield text, len(words), hit, items


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document its words, hit words and the benchmark items found in it.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``.
    Words are runs of letters, digits and non-ASCII characters without regard to
    the case of A-Z. A window is ``window`` consecutive words of an item, or a
    shorter item as a whole. Null texts have no words; repeated rows are reported
    each; an item without an id goes by the name "null"; an empty benchmark hits nothing.
    """
    indexes = _indexes(benchmark, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(n, int(hit.sum()), sorted(items)) for _, n, hit, items in _scan(batch.column(1), indexes)]
            n_words, n_hit, items = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
                 pa.array(items, pa.list_(pa.string()))], ["doc_id", "n_words", "n_hit", "items"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, n_words long, n_hit long, items array<string>")


def remove_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                         max_coverage: float = 0.5) -> DataFrame:
    """``documents`` with benchmark passages cut out of ``text``.

    A document of whose words more than ``max_coverage`` are hit is dropped. All
    other columns stay; ``n_chars``, where present, follows the new text.
    """
    indexes = _indexes(benchmark, window)
    column = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keep = [], []
            for text, n_words, hit, _ in _scan(batch.column(column), indexes):
                keep.append(hit.sum() <= max_coverage * n_words)
                texts.append(without_hits(text, hit) if keep[-1] and hit.any() else text)
            changed = batch.set_column(column, batch.schema.field(column), pa.array(texts, batch.schema.field(column).type))
            yield changed.filter(pa.array(keep, pa.bool_()))

    cut = documents.mapInArrow(run, documents.schema)
    if "n_chars" in cut.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))
    return cut


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in every document, with a digest of their ids."""
    found = find_contamination(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
