"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the number of times the mix should hold it. Among
all rates up to ``MOST_COPIES`` that meet the word target of each source, the
chosen ones stay closest in relative entropy to taking every document once. So a
document's rate is exp(dual * words): a source that must grow repeats its longer
documents more often, one that must shrink leaves them out first. The convex dual
has one variable per source; Newton steps on it are sums over counts per source
and size. Rates are rounded into whole copies by a rule on a hash of the document,
so no document is moved or stored for it.
"""

from __future__ import annotations

from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.storage import corpus_table, stored
from tallyframe.operators.ordering import global_positions

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
BUCKETS = 1024  # of document hashes; levels, from which copies are cut, are multiples of one part in this many
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Per source its position, words and target.

    Sources in code-point order, null last, take the ``weights`` in turn and share
    all words by them. A target stops at ``MOST_COPIES`` times the source's words;
    what is over is shared again by weight among the rest until none is above.
    """
    totals = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    placed = global_positions(totals, [F.col("source").asc_nulls_last()], "place")
    turn = (F.col("place") - 1) % len(weights)
    sources = stored(placed.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn)), "weighted-sources")
    most = F.col("source_size") * MOST_COPIES
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, -1.0
    while level > before:
        above = most <= F.col("weight") * level
        fixed, weight = sources.agg(F.coalesce(F.sum(F.when(above, most)), F.lit(0)),
                                    F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0.0))).first()
        if not weight:
            break
        before, level = level, (words - fixed) / weight
    return sources.withColumn("target", F.least(most.cast("double"), F.col("weight") * level))


def _rate(words: Column) -> Column:
    return F.exp(F.least(F.col("dual") * words, F.lit(log(MOST_COPIES))))


def balanced_duals(sources: DataFrame, counts: DataFrame, tolerance: float = 1e-7, max_steps: int = 60) -> DataFrame:
    """``sources`` with ``dual``, such that the rates exp(dual * size), up to ``MOST_COPIES``, meet each ``target``.

    ``counts`` has the number ``n`` of documents per ``place`` and ``size`` above zero. A Newton
    step compares the logarithms of the words taken and of the target. One that leaves the
    interval known to hold the solution is replaced by halving the interval.
    """
    # At the interval's ends even the shortest documents grow or shrink enough.
    shortest = counts.groupBy("place").agg(F.min("size").alias("shortest"))
    change = F.log(F.col("target") / F.col("source_size")) / F.col("shortest")
    most = log(MOST_COPIES) / F.col("shortest")
    full = F.col("target") >= F.col("source_size") * MOST_COPIES
    state = stored(sources.join(shortest, "place").select(
        "place", "target", F.least(change, F.lit(0.0)).alias("low"), F.when(change > 0, most).otherwise(0.0).alias("high"),
        F.when(full, most).otherwise(0.0).alias("dual"), F.lit(1.0).alias("gap")), "duals")
    for _ in range(max_steps):
        taken = F.col("n") * F.col("size") * _rate(F.col("size"))
        free = F.col("dual") * F.col("size") < log(MOST_COPIES)
        sums = counts.join(state, "place").groupBy("place").agg(
            F.sum(taken).alias("taken"), F.sum(F.when(free, taken * F.col("size")).otherwise(0.0)).alias("slope"))
        gap = F.log(F.col("target") / F.col("taken"))
        bounds = state.drop("gap").join(sums, "place").withColumn("gap", gap).withColumn(
            "low", F.when(gap > 0, F.col("dual")).otherwise(F.col("low"))).withColumn(
            "high", F.when(gap < 0, F.col("dual")).otherwise(F.col("high")))
        newton = F.col("dual") + F.when(F.col("slope") > 0, F.col("gap") * F.col("taken") / F.col("slope"))
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        step = F.when(F.abs("gap") < tolerance, F.col("dual")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        state = stored(bounds.select("place", "target", "low", "high", step.alias("dual"), "gap"), "duals")
        if (state.agg(F.max(F.abs("gap"))).first()[0] or 0.0) < tolerance:
            break
    return sources.join(state.select("place", "dual"), "place", "left").fillna(0.0, ["dual"])


def _rounding_rule(words: pd.DataFrame) -> pd.DataFrame:
    """The shifts of one source: per size class what is added to its documents' levels before they are cut to whole copies.

    Large documents are settled first. What rounding them leaves over or short goes
    to the next smaller class, so the smallest documents make the words meet the target.
    """
    shifts, owed = [0] * 64, 0.0
    reach = (MOST_COPIES + 1) * BUCKETS
    tried = np.array(sorted(range(-reach, reach + 1), key=abs))
    for size_class, of_class in sorted(words.groupby("size_class"), key=lambda g: -g[0]):
        sums = np.zeros(reach + 1)
        sums[of_class["level"]] = of_class["words"]
        at_least = np.cumsum(sums[::-1])[::-1]
        taken = sum(at_least[np.clip(copy * BUCKETS - tried, 0, reach)] for copy in range(1, MOST_COPIES + 1))
        owed += of_class["wanted"].sum()
        best = int(np.abs(taken - owed).argmin())
        shifts[size_class] = int(tried[best])
        owed -= taken[best]
    return words[["place"]].head(1).assign(shifts=[shifts])


def with_copies(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Each ``document``, a struct of the input's columns, and the ``copies`` that a mix takes of it.

    ``documents`` has ``doc_id``, ``text`` and ``source``. Also returned are ``size``,
    the text's words (null: none), ``source_size`` and ``target``. Rows equal in id and
    text get equally many copies, a text without words one. ``weights`` are above zero.
    An empty table gives an empty result.
    """
    sized = documents.select(
        F.struct(*documents.columns).alias("document"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(BUCKETS)).cast("int").alias("bucket"))
    sizes = stored(sized.select("source", "size", "bucket"), "sizes")
    sources = stored(source_targets(sizes, weights).withColumnRenamed("source", "_source"), "source-targets")
    same = F.col("source").eqNullSafe(F.col("_source"))
    counts = stored(sizes.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
                    .join(sources, same).select("place", "size", "n"), "size-counts")
    sources = stored(balanced_duals(sources, counts), "balanced-sources")
    size_class = F.length(F.bin("size"))
    level = F.floor(_rate(F.col("size")) * BUCKETS).cast("int") + F.col("bucket")
    # A source has at most 64 size classes of (MOST_COPIES + 1) * BUCKETS sums each, however many documents it holds.
    words = (sizes.where("size > 0").join(sources, same)
             .groupBy("place", size_class.alias("size_class"), level.alias("level"))
             .agg(F.sum("size").alias("words"), F.sum(F.col("size") * _rate(F.col("size"))).alias("wanted")))
    shifts = stored(words.groupBy("place").applyInPandas(_rounding_rule, "place long, shifts array<int>"), "rounding-rules")
    rules = stored(sources.join(shifts, "place", "left"), "source-rules")
    whole = F.floor((level + F.coalesce(F.get("shifts", size_class), F.lit(0))) / BUCKETS)
    copies = F.greatest(F.lit(0), F.least(F.lit(MOST_COPIES), whole)).cast("int")
    return sized.join(rules, same).select("document", "size", "source_size", "target", copies.alias("copies"))


def mix_documents(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """The mix itself: every document as often as its source's target asks, with the input's columns."""
    taken = with_copies(documents, weights).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix with source weights 5, 2, 1 takes of every document."""
    return with_copies(corpus_table(spark, folder, "documents").select("doc_id", "text", "source")).select(
        "document.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
