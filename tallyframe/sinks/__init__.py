"""Writing tables: idempotent replacement and versioned current-state tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the written table.

    Overwrite makes the job idempotent: a rerun, also after a stop part way,
    leaves the same files. Returning the table read back cuts the lineage, so
    later steps read the files instead of recomputing the plan. Zstandard
    makes the files smaller than Spark's default codec does.
    """
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to the table at ``path`` (for example several inserts into one table)."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def completed(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has completed."""
    fs, _, jvm = _fs(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))


def completed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions under ``root`` (folders ``v<number>``) whose write completed."""
    fs, hroot, jvm = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    found = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[1:]))
    return sorted(found)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{version:08d}"


def read_latest(spark: SparkSession, root: str) -> tuple[int, DataFrame | None]:
    """The newest completed version of a versioned table, or ``(0, None)``."""
    versions = completed_versions(spark, root)
    if not versions:
        return 0, None
    return versions[-1], spark.read.parquet(version_path(root, versions[-1]))


def write_version(df: DataFrame, root: str, version: int) -> DataFrame:
    """Write ``df`` as ``version`` of the table at ``root``.

    Readers only see versions whose write completed (``_SUCCESS``), so a stop
    part way leaves the previous version current; writing the same version
    again replaces the partial files.
    """
    return write_table(df, version_path(root, version))


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short text that changes when a file at one of ``paths``, or right under it, is replaced or added."""
    seen = []
    for path in paths:
        fs, hpath, _ = _fs(spark, path)
        seen += sorted(f"{s.getPath()} {s.getLen()} {s.getModificationTime()}" for s in fs.listStatus(hpath))
    return hashlib.sha1("\n".join(seen).encode()).hexdigest()[:12]


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of the table at ``path`` that ``df`` has rows for; other files stay as they are."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
