import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from basketflow.session import prepare


@pytest.fixture(scope="session")
def spark():
    os.environ["TEST_DATA_DIR"]  # the folder holding sf0.001, sf0.01 and sf0.1 must be given
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield prepare(session)
