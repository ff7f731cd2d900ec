"""Shared Spark session for the tests: local, small shuffles, private scratch folders."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tests.support import scratch_dir


@pytest.fixture(scope="session")
def spark():
    root = scratch_dir()
    session = (SparkSession.builder.master("local[*]")
               .appName("vendorlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.warehouse.dir", f"{root}/warehouse")
               .config("spark.checkpoint.dir", f"{root}/checkpoints")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
