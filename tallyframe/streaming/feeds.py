"""File feeds and an idempotent upsert sink for streaming aggregates.

The sink is merge-on-read: every micro-batch writes the rows it changed (full
current values of each touched key) to its own folder named by batch id. A
replayed batch overwrites its own folder with the same rows, so a restart
never double counts. The current table keeps, per key, the row of the latest
batch; from time to time it is written whole, so a read covers the last batches only.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.sinks import _fs, completed_versions, version_path

COMPACT_EVERY = 100  # batches
FILES_PER_BATCH = 1000  # so that a backlog is worked off in batches of bounded size


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Stream Parquet files from a landing folder, or a single file, in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, hpath, _ = _fs(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        # A file source needs a folder or a pattern: match exactly this file.
        folder, name = os.path.split(path)
        path = os.path.join(folder, f"[{name[0]}]{name[1:]}")
    return reader.parquet(path)


def upsert_batches(out: str, keys: Sequence[str], schema: T.StructType, compact_every: int = COMPACT_EVERY):
    """A ``foreachBatch`` function writing each batch's changed rows to ``out/batch_id=N``.

    Every ``compact_every`` batches the current table is written whole beside ``out``,
    so that readers need only the batches since.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch_id={batch_id}")
        if batch_id % compact_every == compact_every - 1:
            current = read_upserted(batch.sparkSession, out, keys, schema, upto=batch_id)
            current.write.mode("overwrite").parquet(version_path(_compacted(out), batch_id))

    return write


def _compacted(out: str) -> str:
    return f"{out.rstrip('/')}_compacted"


def read_upserted(spark: SparkSession, out: str, keys: Sequence[str], schema: T.StructType, upto: int | None = None) -> DataFrame:
    """The current table, or that after batch ``upto``: for each key, the row written by the latest batch."""
    fs, hpath, _ = _fs(spark, out)
    if not fs.exists(hpath) or not fs.listStatus(hpath):
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(out)
    if upto is not None:
        rows = rows.where(F.col("batch_id") <= upto)
    bases = [v for v in completed_versions(spark, _compacted(out)) if upto is None or v < upto]
    if bases:
        base = spark.read.parquet(version_path(_compacted(out), bases[-1])).withColumn("batch_id", F.lit(bases[-1]))
        rows = rows.where(F.col("batch_id") > bases[-1]).unionByName(base)
    value_cols = [f.name for f in schema.fields if f.name not in keys]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols]).select(
        *[F.col(f.name).cast(f.dataType) for f in schema.fields])
