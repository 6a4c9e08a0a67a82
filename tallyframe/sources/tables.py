"""Reading stored tables with their declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.sources.schemas import ALL_SCHEMAS


class MissingColumnError(ValueError):
    """A stored table lacks a declared column."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def conform_to(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the declared columns in declared order and types.

    A declared column that the data lacks is an error rather than a column of
    nulls; extra stored columns are dropped. Casting is a no-op when the stored
    type already matches, so the scan keeps its pushed filters and pruning.
    """
    have = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise MissingColumnError(f"{table}: missing declared columns {missing}")
    stored = dict(df.dtypes)
    cols = []
    for f in schema.fields:
        if stored[f.name] == f.dataType.simpleString():
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``root/name.parquet`` conformed to its declared schema."""
    df = spark.read.parquet(table_path(root, name))
    declared = schema if schema is not None else ALL_SCHEMAS.get(name)
    return conform_to(df, declared, name) if declared is not None else df


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, root).orders``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def replaced(self, **tables: DataFrame) -> Tables:
        """The same folder with some tables taken from DataFrames instead."""
        other = Tables(self.spark, self.root)
        other._cache = self._cache | tables
        return other
