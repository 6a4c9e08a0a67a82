"""Reruns and stops part way leave the same tables."""

import glob
import os
import tempfile

import pyarrow.parquet as pq

from tallyframe.plans.delivery import merge_shipment_updates
from tallyframe.plans.quality import ingest_shop_tables
from tallyframe.sinks import read_latest, version_path, write_table


def test_ingest_twice_gives_the_same_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    out = tempfile.mkdtemp(prefix="ingest-")
    first = sorted(map(tuple, ingest_shop_tables(spark, folder, out).collect()))
    snapshot = spark.read.parquet(os.path.join(out, "order_lines.parquet")).collect()
    second = sorted(map(tuple, ingest_shop_tables(spark, folder, out).collect()))
    again = spark.read.parquet(os.path.join(out, "order_lines.parquet")).collect()
    assert first == second
    assert sorted(map(tuple, snapshot)) == sorted(map(tuple, again))
    assert all(read >= written for _, read, written in first)


def test_shipment_merge_ignores_a_stopped_version(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="ship-")
    merged = sorted(map(tuple, merge_shipment_updates(spark, folder, out).collect()))
    # A version whose write stopped part way has files but no _SUCCESS marker.
    partial = version_path(out, 2)
    os.makedirs(partial)
    with open(os.path.join(partial, "part-00000.parquet"), "wb") as f:
        f.write(b"not parquet")
    version, current = read_latest(spark, out)
    assert version == 1
    assert sorted(map(tuple, current.collect())) == merged
    # Merging the feed again (a rerun) replaces the partial version and changes nothing.
    rerun = sorted(map(tuple, merge_shipment_updates(spark, folder, out).collect()))
    assert rerun == merged


def test_jobs_read_the_ingested_namespace(spark, data_root):
    from tallyframe.plans.products import product_margin
    folder = os.path.join(data_root, "odd")
    out = tempfile.mkdtemp(prefix="ingest-")
    ingest_shop_tables(spark, folder, out)
    raw = sorted(map(tuple, product_margin(spark, folder).collect()))
    ingested = sorted(map(tuple, product_margin(spark, out).collect()))
    assert raw == ingested


def test_written_tables_are_compressed_with_zstandard(spark, table_dir):
    write_table(spark.range(1000), f"{table_dir.folder}/numbers")
    parts = glob.glob(f"{table_dir.folder}/numbers/*.parquet")
    assert parts and {pq.ParquetFile(p).metadata.row_group(0).column(0).compression for p in parts} == {"ZSTD"}
