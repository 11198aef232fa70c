from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from ngramkb.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("ngramkb-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ngramkb-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path)


def make_lines(spark, rows):
    """A corpus frame from (key, ngram, year, occurrences) tuples."""
    data = [(k, f"{g}\t{y}\t{c}\t1\t1") for k, g, y, c in rows]
    return spark.createDataFrame(data, "key bigint, line string")
