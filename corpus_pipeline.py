"""Documents to shards of training text: identify languages, drop near-duplicates, cut benchmark passages, mix, shard.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; ``run`` writes a
stage's result as Parquet before the next one reads it. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.decontaminate import remove_contamination
from tallyframe.llm.language import UNKNOWN, LanguageModel, identify_languages
from tallyframe.llm.mixture import mix_documents
from tallyframe.llm.shards import assign_shards
from tallyframe.llm.simhash import near_duplicates
from tallyframe.llm.storage import corpus_table, stored


def _numbered(docs: DataFrame) -> DataFrame:
    """Each document with a number of its own, as ids may be null or repeat."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("document")), "numbered")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language found in the text; texts without a letter go.

    If no document has a ``lang`` to learn from, it stays as it is.
    """
    found = identify_languages(docs, LanguageModel(docs)).where(F.col("text").rlike(r"\p{L}"))
    lang = F.when(F.col("lang_pred") != UNKNOWN, F.col("lang_pred")).otherwise(F.col("lang"))
    return found.withColumn("lang", lang).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    rows = _numbered(docs)
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"), shingle_words=3, radius=3)
    others = stored(groups.where("doc_id != component_id").select(F.col("doc_id").alias("row")), "near-duplicates")
    return rows.join(others, "row", "left_anti").select("document.*")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of texts; documents that mostly consist of them go."""
    return remove_contamination(docs, corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share of words."""
    return mix_documents(docs)


def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each document its shard, one of 24 of near-equal bytes, and its slot there."""
    return assign_shards(docs, shards=24)


STAGES = [
    ("language", identify_language),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
