"""Reading corpus tables and keeping intermediate tables where every executor sees them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyframe.session import work_dir
from tallyframe.sources.tables import table_path


TEXTS_PER_BATCH = 500


def limit_batches(spark: SparkSession) -> None:
    """Send texts to Python workers in batches of at most ``TEXTS_PER_BATCH`` rows.

    Documents are long, so Spark's default of 10,000 rows would hold much memory in
    every worker. A limit that the session has set lower stays.
    """
    option = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(option)) <= TEXTS_PER_BATCH:
        spark.conf.set(option, TEXTS_PER_BATCH)


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def new_folder(spark: SparkSession, label: str) -> str:
    """A path of its own under the shared work folder."""
    return f"{work_dir(spark)}/corpus-{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str, rows_at_once: int | None = None) -> DataFrame:
    """Write ``df`` to the shared work folder and return the written table.

    Later steps read files instead of recomputing the plan, a lost executor
    loses nothing, and the planner knows the table's size, so it broadcasts
    the table only below the session's broadcast threshold.

    A task holds a whole row group in memory, when it writes and when it reads.
    ``rows_at_once`` limits the rows of a group, for tables whose rows are large.
    """
    path = new_folder(df.sparkSession, label)
    writer = df.write.option("parquet.block.row.count.limit", rows_at_once) if rows_at_once else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
