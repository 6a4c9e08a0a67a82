"""Exact nearest vectors by integer inner product.

Queries are cut into tiles of bounded size. Each tile is broadcast and multiplied
with every batch of candidate vectors; a task keeps only the best of each query,
and the tasks' lists are merged in two levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyframe.llm.storage import corpus_table, stored

TILE_QUERIES = 8192  # queries broadcast at once
SLICE = 1024  # queries multiplied with one batch at once
BATCH = 4096  # candidates multiplied at once
BRANCHES = 32  # partial merges per query before the last one
EXACT_FLOAT = 2.0**53  # sums of integers below this are exact in double precision
LONG_MAX = 2**63 - 1


def quantised(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Rows of floor(1024 * x), cut or filled up with zeros to ``width`` components."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = np.floor(1024.0 * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    row = np.repeat(np.arange(len(lengths)), lengths)
    column = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(lengths), width))
    out[row[column < width], column[column < width]] = values[column < width]
    return out


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of integer-valued rows as int64; beyond its range they stop at its ends."""
    bound = left.shape[1] * np.abs(left).max(initial=0) * np.abs(right).max(initial=0)
    if bound < EXACT_FLOAT:
        return (left @ right.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    products = whole(left).dot(whole(right).T)
    return np.clip(products, -LONG_MAX, LONG_MAX).astype(np.int64)


def best_of(query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` highest scores, ties to the smaller id."""
    order = np.lexsort((vec_id, -score, query))
    ordered = query[order]
    first = np.searchsorted(ordered, ordered, side="left")
    return order[np.arange(len(order)) - first < k]


def _partial_lists(tile, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = tile.value
        best = [tuple(np.zeros(0, np.int64) for _ in range(3)) for _ in range(0, len(query_ids), SLICE)]
        for batch in (whole.slice(at, BATCH) for whole in batches for at in range(0, whole.num_rows, BATCH)):
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            vectors = quantised(batch.column(1), queries.shape[1])
            for part, held in enumerate(best):
                start = part * SLICE
                score = exact_products(queries[start:start + SLICE], vectors)
                # One more than k, as the query itself may be among them.
                place = max(0, len(ids) - k - 1)
                least = np.partition(score, place, axis=1)[:, place]
                row, column = np.nonzero(score >= least[:, None])
                other = query_ids[start + row] != ids[column]
                row, column = row[other], column[other]
                found = tuple(np.concatenate(pair) for pair in zip(held, (row, ids[column], score[row, column])))
                keep = best_of(*found, k)
                best[part] = tuple(column[keep] for column in found)
        for part, (row, vec_id, score) in enumerate(best):
            if len(row):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[part * SLICE + row]), pa.array(vec_id), pa.array(score)],
                    ["query_id", "vec_id", "score"])

    return run


def top_matches(vectors: DataFrame, is_query, k: int = 10, tile_queries: int = TILE_QUERIES) -> DataFrame:
    """Each query's ``k`` highest integer inner products with all other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    them. Vectors that are null or hold null or non-finite components take no
    part, nor do rows without an id. A query id that repeats is answered once
    (for its smallest vector), and no row with the query's own id is a match;
    other repeated rows each count. Vectors of unequal length compare as if
    filled up with zeros. No query or no vector gives an empty result.
    """
    spark = vectors.sparkSession
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long"), "embedding").where(F.col("vec_id").isNotNull() & whole)
    queries = stored(usable.where(is_query).groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "queries")
    tiles = max(1, ceil(1.1 * queries.count() / tile_queries))
    lists = []
    for tile in range(tiles):
        # Hashing spreads distinct ids evenly, so a tile holds about tile_queries rows.
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(tiles)) == tile).toArrow().combine_chunks()
        if not rows.num_rows:
            continue
        embeddings = rows.column("embedding").chunk(0)
        width = int(np.diff(embeddings.offsets.to_numpy()).max())
        shared = spark.sparkContext.broadcast((rows.column("vec_id").to_numpy(), quantised(embeddings, width)))
        lists.append(usable.mapInArrow(_partial_lists(shared, k), "query_id long, vec_id long, score long"))
    if not lists:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    found = reduce(DataFrame.union, lists).withColumn("branch", F.spark_partition_id() % BRANCHES)
    for keys in (["query_id", "branch"], ["query_id"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_of_every_hundredth(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every embedding whose id is divisible by 100."""
    return top_matches(corpus_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
