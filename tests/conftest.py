import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.odd_rows import to_arrow, write_edge_case_site
from tests.workload import Workload
from veilspan.operators.skew import BROADCAST_SETTING
from veilspan.sources.schemas import ddl


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a DST time zone, since results must not depend on the zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "8g")
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = SparkSession.builder.config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture(scope="session")
def odd_dir(sample_dir, tmp_path_factory):
    """Return a directory containing the smallest sample tables plus edge-case rows."""
    tmp_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_site(sample_dir, tmp_dir)
    return tmp_dir


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from tuples with timestamps in Unix seconds."""

    def create_df(rows, schema):
        spark_schema = StructType.fromDDL(
            schema if isinstance(schema, str) else ddl(schema)
        )
        return spark.createDataFrame(
            to_arrow(rows, to_arrow_schema(spark_schema)), spark_schema
        )

    return create_df


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins so that every join runs as if both sides were large."""
    threshold_keys = (BROADCAST_SETTING, "spark.sql.autoBroadcastJoinThreshold")
    for key in threshold_keys:
        spark.conf.set(key, "-1")
    yield
    for key in threshold_keys:
        spark.conf.unset(key)


@pytest.fixture
def workload(spark, monkeypatch):
    """Monitor a job with auto-broadcast disabled, so only the library triggers broadcasts."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield Workload(monkeypatch)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
