import os
import tempfile

import pytest

from tallyframe.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tallyframe-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyframe-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def table_dir(spark):
    """A fresh folder for tables a test builds; write(name, rows, schema) adds one."""
    folder = tempfile.mkdtemp(prefix="tallyframe-case-")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))

    write.folder = folder
    return write
