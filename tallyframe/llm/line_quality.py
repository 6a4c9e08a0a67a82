"""Document quality from a linear-chain conditional random field over lines.

The field labels each line of a text good or bad from features of the line and
of its neighbours. Forward-backward sums give each line's chance to be good;
their mean, weighted by line length, is the document's score.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.sampling import held_out, sample_per_label
from tallyframe.llm.storage import corpus_table, stored

SAMPLE = 1500  # labelled documents of each quality that the field is fitted on
SLICE = 256  # texts scored at once
STEPS = 300
# Kinds of bytes whose shares describe a line.
_KINDS = ("lower", "upper", "digit", "blank", "stop", "sign", "other")
_KIND = np.array([_KINDS.index(
    "other" if c >= 128 else "lower" if chr(c).islower() else "upper" if chr(c).isupper() else "digit" if chr(c).isdigit()
    else "blank" if chr(c).isspace() else "stop" if chr(c) in ".,;:?'\"()-" else "sign") for c in range(256)], np.uint8)


def _distinct_share(words: list[bytes]) -> float:
    return len(set(words)) / max(1, len(words))


def line_features(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, each line's bytes, and each text's number of lines (at least one)."""
    lines_of = [(text or "").encode().split(b"\n") for text in texts]
    count = np.array([len(lines) for lines in lines_of])
    lines = [line for of in lines_of for line in of]
    size = np.fromiter(map(len, lines), np.int64, len(lines))
    kind = _KIND[np.frombuffer(b"".join(lines), np.uint8)]
    row = np.repeat(np.arange(len(lines)), size)
    shares = np.bincount(row * len(_KINDS) + kind, minlength=len(lines) * len(_KINDS)).reshape(-1, len(_KINDS))
    words = [line.split() for line in lines]
    fresh = np.fromiter(map(_distinct_share, words), float, len(lines))
    whole = np.repeat([_distinct_share([w for line in of for w in line.split()]) for of in lines_of], count)
    repeated = np.repeat([1 - _distinct_share(of) for of in lines_of], count)
    own = np.column_stack([shares / np.maximum(size, 1)[:, None], np.log1p(size) / 10,
                           size / (10 * np.maximum(1, [len(w) for w in words])), fresh, whole, repeated])
    start = np.cumsum(count) - count
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[start] = 0
    after[start + count - 1] = 0
    return np.column_stack([own, before, after, np.ones(len(own))]), size, count


class LineField:
    """Weights of a two-label chain: a line's score for good, and the scores of neighbouring labels."""

    def __init__(self, width: int):
        self.weights = np.zeros(width)
        self.pairs = np.zeros((2, 2))

    def chances(self, features: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's chance to be good, and the expected number of each pair of neighbouring labels."""
        line = np.column_stack([np.zeros(len(features)), np.clip(features @ self.weights, -30, 30)])
        line = np.exp(line - line.max(axis=1, keepdims=True))
        pair = np.exp(self.pairs)
        # Longest text first: those that still have a line at step t are a prefix.
        order = np.argsort(-count, kind="stable")
        start, length = (np.cumsum(count) - count)[order], count[order]
        active = [int(np.searchsorted(-length, -t, side="left")) for t in range(length.max(initial=0) + 1)]
        forward, backward = line.copy(), np.ones_like(line)
        forward /= forward.sum(axis=1, keepdims=True)
        for t in range(1, len(active) - 1):
            at = start[:active[t]] + t
            step = (forward[at - 1] @ pair) * line[at]
            forward[at] = step / step.sum(axis=1, keepdims=True)
        expected = np.zeros((2, 2))
        for t in range(len(active) - 2, 0, -1):
            at = start[:active[t]] + t
            ahead = line[at] * backward[at]
            both = forward[at - 1][:, :, None] * pair * ahead[:, None, :]
            expected += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            step = ahead @ pair.T
            backward[at - 1] = step / step.sum(axis=1, keepdims=True)
        joint = forward * backward
        return joint[:, 1] / joint.sum(axis=1), expected

    def fit(self, features: np.ndarray, count: np.ndarray, good: np.ndarray, steps: int = STEPS, shrink: float = 1e-3) -> LineField:
        """Climb the penalised likelihood by Adam steps; the lines of a text bear its label."""
        label = np.repeat(good.astype(int), count)
        seen = np.zeros((2, 2))
        np.add.at(seen, (good.astype(int), good.astype(int)), count - 1)
        state = np.zeros(len(self.weights) + 4)
        mean, square = np.zeros_like(state), np.zeros_like(state)
        for step in range(1, steps + 1):
            self.weights, self.pairs = state[:-4], state[-4:].reshape(2, 2)
            chance, expected = self.chances(features, count)
            slope = np.concatenate([features.T @ (label - chance), (seen - expected).ravel()]) / len(features) - shrink * state
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            state = state + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        self.weights, self.pairs = state[:-4], state[-4:].reshape(2, 2)
        return self

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        features, size, count = line_features(texts)
        chance, _ = self.chances(features, count)
        start = np.cumsum(count) - count
        # One more than the bytes, so that empty lines and texts have a weight.
        return np.add.reduceat(chance * (size + 1), start) / np.add.reduceat(size + 1, start)


def fit_field(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> LineField:
    """Fit on about ``sample`` labelled documents of each quality, held by the driver.

    ``labels`` has ``doc_id`` and ``quality``; null ones are left out. Without
    labelled documents every score is one half.
    """
    drawn = stored(sample_per_label(labels.select("doc_id", "quality"), "quality", sample), "labelled")
    rows = documents.select("doc_id", "text").join(drawn, "doc_id").orderBy("doc_id").collect()
    features, _, count = line_features([r.text for r in rows] or [None])
    field = LineField(features.shape[1])
    return field.fit(features, count, np.array([r.quality > 0 for r in rows])) if rows else field


def score_documents(documents: DataFrame, field: LineField) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, of every whole text; null texts count as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(field)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([shared.value.score(texts[at:at + SLICE]) for at in range(0, len(texts), SLICE)]))

    return documents.select("doc_id", score("text").alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; a third is held out from learning."""
    documents = corpus_table(spark, folder, "documents")
    labels = corpus_table(spark, folder, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    field = fit_field(documents, labels.where(~held_out(3, 1)))
    return score_documents(documents, field).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
