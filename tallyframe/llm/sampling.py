"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(modulus: int, remainder: int) -> Column:
    """Whether a document is kept from learning, by the CRC-32 of its id as text; false for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus == remainder, F.lit(False))


def sample_per_label(rows: DataFrame, label: str, most: int) -> DataFrame:
    """About ``most`` rows of each non-null ``label``, or all if there are fewer; the same on every run."""
    counts = {r[label]: r["count"] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not counts:
        return rows.where("false")
    share = F.create_map(*[F.lit(x) for value, n in counts.items() for x in (value, most / n)])
    draw = F.pmod(F.xxhash64("doc_id", F.lit(label)), F.lit(1 << 30)) / (1 << 30)
    return rows.where(draw < share[F.col(label)])
