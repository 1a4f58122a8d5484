import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from tests.reference import duck, tables_dir  # noqa: E402


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tidewater-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf01():
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def duck01(sf01):
    return duck(sf01)


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.path.dirname(tables_dir("sf0.01")), "odd")


@pytest.fixture(scope="session")
def duck_odd(odd):
    return duck(odd)
