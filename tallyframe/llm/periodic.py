"""Periodic runs of words, found by exact convolution of blocks.

At scale B, every second block of B words is compared with the words that start
B to 2B - 1 places after it. The sum of squared differences between the block's
word numbers and those at each distance comes from one number-theoretic
transform, and is zero where the block occurs again. A run of period q from B to
2B - 1 that repeats four times holds such a block near its start, so every zero is
a seed: its distance is a possible period, and word-by-word comparison extends it
to the whole run. Documents of a part are laid end to end, with a word of its own
after each, which no run can cross.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.batches import parts
from tallyframe.llm.storage import limit_batches

REPEATS = 4  # a run is at least this many periods long
LEAST_WORDS = 6
_PRIME = 15 * 2**27 + 1  # has roots of unity for transforms of up to 2**27 numbers
_GENERATOR = 31
_P = np.uint64(_PRIME)
_CHUNK = 1 << 16  # numbers transformed at once


def _below(x: np.ndarray) -> np.ndarray:
    """Numbers under twice the prime, reduced in place: the subtraction wraps around where it must not happen."""
    return np.minimum(x, x - _P, out=x)


def _reduced(x: np.ndarray) -> np.ndarray:
    x -= x // _P * _P
    return x


@lru_cache(maxsize=64)
def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``, as a column."""
    root = pow(_GENERATOR, (_PRIME - 1) // (2 * half), _PRIME)
    root = pow(root, -1, _PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.concatenate((powers, _reduced(powers * np.uint64(pow(root, len(powers), _PRIME)))))
    return powers[:, None]


def _transform(x: np.ndarray) -> None:
    """The transform of every column in place, in bit-reversed order."""
    half = len(x) // 2
    while half:
        pairs = x.reshape(-1, 2, half, x.shape[1])
        low, high = pairs[:, 0], pairs[:, 1]
        apart = low + (_P - high)
        low += high
        _below(low)
        apart *= _roots(half, False)
        high[:] = _reduced(apart)
        half //= 2


def _inverse(x: np.ndarray) -> None:
    """The columns that ``_transform`` took, each number times their length."""
    half = 1
    while half < len(x):
        pairs = x.reshape(-1, 2, half, x.shape[1])
        low, turned = pairs[:, 0], _reduced(pairs[:, 1] * _roots(half, True))
        np.add(low, _P - turned, out=pairs[:, 1])
        low += turned
        _below(x)
        half *= 2


def _seeds(words: np.ndarray, squares: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words, by start, and distances from ``size`` to ``2 * size - 1`` at which they occur again.

    ``squares`` are the running sums of the squared word numbers. Sums are taken
    modulo the prime, so a rare seed may be false; none is missed.
    """
    block, window = np.arange(size)[:, None], np.arange(2 * size)[:, None]
    at_once = max(1, _CHUNK // (4 * size))
    found = []
    for begin in range(0, len(starts), at_once):
        start = starts[begin:begin + at_once]
        both = np.zeros((2 * size, 2 * len(start)), np.uint64)
        both[-block[:, 0], :len(start)] = words[start + block]  # reversed, so that the product correlates
        both[:, len(start):] = words[start + size + window]
        _transform(both)
        product = _reduced(both[:, :len(start)] * both[:, len(start):])
        _inverse(product)
        other = start + size + block
        sums = squares[start + size] - squares[start] + squares[other + size] - squares[other]
        distance, which = np.nonzero(_reduced(_reduced(sums) * np.uint64(2 * size)) == _reduced(2 * product[:size]))
        found.append((start[which], distance + size))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 2


def _agreeing(words: np.ndarray, at: int, distance: int, step: int) -> int:
    """How many words in a row, going by ``step`` from ``at``, equal the words ``distance`` after them."""
    n, chunk = 0, 64
    while True:
        low, high = (at + n, min(at + n + chunk, len(words) - distance)) if step > 0 else (max(0, at - n - chunk + 1), at - n + 1)
        if low >= high:
            return n
        differs = np.flatnonzero(words[low:high] != words[low + distance:high + distance])
        if len(differs):
            return n + int(differs[0] if step > 0 else high - low - 1 - differs[-1])
        n, chunk = n + high - low, 2 * chunk


def find_runs(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, in no order.

    ``words`` are word numbers; document d takes ``sizes[d]`` of them from
    ``starts[d]`` on, and a number that occurs nowhere else follows it.
    """
    runs: list[tuple[int, int, int]] = []
    longest = int(sizes.max(initial=0))
    end = len(words)
    padded = np.concatenate((words, np.full(longest + 4, words.max(initial=0) + 1))).astype(np.uint64)
    squares = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_reduced(padded * padded))))
    reach = np.zeros(end, np.int64)  # where the furthest run of a smaller scale over a word ends
    size = 1
    while REPEATS * size <= longest:
        usable = sizes >= REPEATS * size
        blocks = (sizes[usable] - 2 * size) // (2 * size) + 1
        within = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        at, distance = _seeds(padded, squares, np.repeat(starts[usable], blocks) + 2 * size * within, size)
        # What lies inside a run of a smaller period has that period too.
        new = reach[at] < at + size + distance
        at, distance = at[new], distance[new]
        # The first block of a run starts under 2 * size words after the run, so the run goes on for long.
        for ahead in range(size, min(REPEATS * size, size + 32)):
            going_on = (padded[at + ahead] == padded[np.minimum(at + ahead + distance, end)]) | (ahead > (REPEATS - 1) * distance - 2 * size)
            at, distance = at[going_on], distance[going_on]
            if not len(at):
                break
        order = np.lexsort((at, distance))
        of_scale, covered = [], (0, 0)
        for start, period in zip(at[order].tolist(), distance[order].tolist()):
            if covered[0] == period and start + size + period <= covered[1]:
                continue  # another block of the same run
            low = start - _agreeing(words, start - 1, period, -1) if start else 0
            high = start + _agreeing(words, start, period, 1) + period
            covered = period, high
            if high - low >= max(LEAST_WORDS, REPEATS * period):
                of_scale.append((low, high - low, period))
        for low, length, _ in of_scale:
            np.maximum(reach[low:low + length], low + length, out=reach[low:low + length])
        runs += of_scale
        size *= 2
    return runs


def _numbered(texts: pa.Array) -> tuple[list[list[bytes]], np.ndarray, np.ndarray, np.ndarray]:
    """The words of each text; all their numbers, a closing one after each text; where texts start; their sizes."""
    split = [(text.as_py() or "").encode().split() for text in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    ends = np.cumsum(sizes + 1) - 1
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    flat = np.zeros(int(sizes.sum()) + len(split), np.int64)
    is_word = np.ones(len(flat), bool)
    is_word[ends] = False
    flat[is_word] = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int64, int(sizes.sum()))
    flat[ends] = len(numbers) + np.arange(len(split))
    return split, flat, ends - sizes, sizes


def periodic_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed``, the text with each run cut to its first period.

    ``documents`` has ``doc_id`` and ``text``. A run is a stretch of consecutive
    words in which words a period apart are equal, of four periods and six words
    at least, as long as it can be and with its smallest period; runs are listed by
    start, then period. Words are separated by ASCII white space and joined by one
    blank in ``collapsed``. A null or empty text has no words and no runs, repeated
    rows are returned each, and an empty table gives an empty one. Long texts are
    handled whole; memory grows with the longest text of a task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, 1):
            split, words, starts, sizes = _numbered(part.column(1))
            listed: list[list[dict[str, int]]] = [[] for _ in split]
            keep = np.ones(len(words), bool)
            found = sorted(find_runs(words, starts, sizes))
            owners = np.searchsorted(starts, [r[0] for r in found], "right") - 1
            for (start, length, period), owner in zip(found, owners.tolist()):
                keep[start + period:start + length] = False
                listed[owner].append({"start": start - int(starts[owner]), "length": length, "period": period})
            for runs in listed:
                runs.sort(key=lambda r: (r["start"], r["period"]))
            collapsed = [b" ".join(compress(of_text, keep[low:low + n])) if runs else b" ".join(of_text)
                         for of_text, runs, low, n in zip(split, listed, starts.tolist(), sizes.tolist())]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(listed, pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()}))),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    limit_batches(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """Per document: number of runs, its longest run (of equals the first), and digests of all runs and of the collapsed text."""
    found = periodic_runs(documents)
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), r["period"].alias("period")))
    start, length, period = -F.col("longest.before"), F.col("longest.length"), F.col("longest.period")
    return found.withColumn("longest", F.array_max(ranked)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
