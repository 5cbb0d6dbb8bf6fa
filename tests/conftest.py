from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="folio-test-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("folio-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(checkpoints)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    from oracle import data_dir

    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    from oracle import data_dir

    return data_dir("odd")


@pytest.fixture()
def tmp_out():
    return tempfile.mkdtemp(prefix="folio-out-")
