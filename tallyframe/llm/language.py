"""Language identification in two levels: first the family, then the language within it.

At both levels linear support vector machines stand one against one. Their
features are the counts of byte trigrams of the letters, over the whole text.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.sampling import held_out, sample_per_label
from tallyframe.llm.storage import corpus_table, limit_batches, stored

UNKNOWN = "und"
BUCKETS = 1024  # of hashed trigrams
SAMPLE = 1500  # documents of each language that the machines learn from
SLICE = 32  # texts profiled at once
# Families of common languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes}
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def trigram_profiles(texts: Sequence[str | None]) -> np.ndarray:
    """One row of unit length per text: its byte trigrams by bucket; blanks alone do not count."""
    # Three blanks around each text keep trigrams of neighbours apart.
    raw = [b"   " + (text or "").encode().translate(_LETTERS) for text in texts]
    data = np.frombuffer(b"".join(raw) + b"   ", np.uint8).astype(np.uint32)
    code = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    row = np.repeat(np.arange(len(raw)), [len(r) for r in raw])
    code = code[:len(row)]
    counted = code != 0x202020
    # A multiplicative hash; its upper bits are the bucket.
    bucket = (code[counted] * np.uint32(2654435761)) >> np.uint32(22)
    counts = np.bincount(row[counted] * BUCKETS + bucket, minlength=len(raw) * BUCKETS).reshape(-1, BUCKETS)
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)


def support_vector_machine(profiles: np.ndarray, side: np.ndarray, shrink: float = 1.0) -> np.ndarray:
    """Weights and bias that part sides 1 and -1 with the least squared hinge loss.

    Each Newton step solves least squares on the rows within the margin; it ends
    when these stay the same.
    """
    rows = np.column_stack([profiles, np.ones(len(profiles))])
    weights, inside = np.zeros(rows.shape[1]), np.zeros(len(rows), bool)
    for _ in range(50):
        now = side * (rows @ weights) < 1
        if (now == inside).all():
            break
        inside = now
        within = rows[inside]
        weights = np.linalg.solve(within.T @ within + shrink * np.eye(rows.shape[1]), within.T @ side[inside])
    return weights


class Contest:
    """One-versus-one machines among some classes."""

    def __init__(self, classes: list[str]):
        self.classes = classes
        self.weights = np.zeros((len(list(combinations(classes, 2))), BUCKETS + 1))

    def learn(self, rows: DataFrame, label: str) -> Contest:
        for i, (one, other) in enumerate(combinations(self.classes, 2)):
            pair = rows.where(F.col(label).isin(one, other)).select("profile", (F.col(label) == one).alias("first")).toArrow()
            profiles = pair.column("profile").combine_chunks().flatten().to_numpy().reshape(-1, BUCKETS)
            self.weights[i] = support_vector_machine(profiles, np.where(pair.column("first").to_numpy(), 1.0, -1.0))
        return self

    def decide(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The winner among the classes for each row and its mean share of the duels, 0 to 1."""
        if len(self.classes) == 1:
            return np.zeros(len(profiles), int), np.ones(len(profiles))
        wins = np.zeros((len(profiles), len(self.classes)))
        margins = profiles @ self.weights[:, :-1].T + self.weights[:, -1]
        for (one, other), margin in zip(combinations(range(len(self.classes)), 2), margins.T):
            sure = 1 / (1 + np.exp(-np.clip(3 * margin, -50, 50)))
            wins[:, one] += sure
            wins[:, other] += 1 - sure
        return wins.argmax(axis=1), wins.max(axis=1) / (len(self.classes) - 1)


class LanguageModel:
    """Family contest, then a contest within each family."""

    def __init__(self, labelled: DataFrame, sample: int = SAMPLE):
        """Learn from ``text`` and ``lang`` of about ``sample`` documents of each language."""
        limit_batches(labelled.sparkSession)

        @F.pandas_udf("array<double>")
        def profile(texts: pd.Series) -> pd.Series:
            return pd.Series([row for at in range(0, len(texts), SLICE) for row in trigram_profiles(texts[at:at + SLICE])])

        known = labelled.where("lang is not null and text is not null")
        drawn = sample_per_label(known.select("doc_id", "text", "lang"), "lang", sample)
        rows = stored(drawn.select("lang", profile("text").alias("profile")), "language-sample")
        languages: dict[str, list[str]] = {}
        for (lang,) in rows.select("lang").distinct().orderBy("lang").collect():
            languages.setdefault(_FAMILY.get(lang, lang), []).append(lang)
        family = F.coalesce(F.create_map(*[F.lit(x) for f, ls in languages.items() for lang in ls for x in (lang, f)])
                            [F.col("lang")], F.col("lang")) if languages else F.col("lang")
        self.families = Contest(list(languages)).learn(rows.withColumn("family", family), "family")
        self.languages = [Contest(of).learn(rows, "lang") for of in languages.values()]

    def predict(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        profiles = trigram_profiles(texts)
        family, sure = self.families.decide(profiles)
        found = np.full(len(profiles), UNKNOWN, object)
        for i, contest in enumerate(self.languages):
            of = family == i
            language, surer = contest.decide(profiles[of])
            found[of] = np.array(contest.classes, object)[language]
            sure[of] *= surer
        return found, sure


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, the certainty from 0 to 1.

    All columns stay, but for earlier ones of these names. A text that is null or
    has no letter is "und" with score 0, and so is every text if the model has
    learned no language. Only ``text`` is looked at, whole.
    """
    limit_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        parts = [shared.value.predict(texts[at:at + SLICE]) for at in range(0, len(texts), SLICE)]
        return pd.DataFrame({"lang_pred": np.concatenate([p[0] for p in parts]), "score": np.concatenate([p[1] for p in parts])})

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = documents.select(F.struct(*[c for c in documents.columns if c not in ("lang_pred", "score")]).alias("row"), "text")
    if not model.languages:
        return rows.select("row.*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    rows = rows.select("row", letters.alias("letters"), predict("text").alias("found"))
    return rows.select("row.*", F.when(F.col("letters"), F.col("found.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                       F.when(F.col("letters"), F.col("found.score")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter is held out from learning."""
    documents = corpus_table(spark, folder, "documents")
    model = LanguageModel(documents.where(~held_out(4, 2)))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
