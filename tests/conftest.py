import os
from collections.abc import Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from markbook import settings
from markbook.plans.warehouse import Warehouse
from markbook.session import build_session, temporary_setting
from tests.rough_tables import write_dirty_tables
from tests.support import connect_duckdb


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("sql-warehouse")),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # Test tables are tiny, so task scheduling, file I/O and planning dominate the runtime.
            "spark.default.parallelism": "3",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -Xms3g -Djdk.lang.Process.launchMechanism=vfork"
            ),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_dir(data_root, tmp_path_factory) -> str:
    """Return a directory of sample tables with injected nulls, duplicates and one skewed key."""
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_tables(data_root / "sf0.01", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def rough_db(rough_dir):
    return connect_duckdb(rough_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture(params=["small", "large"])
def either_scale(request, spark) -> Iterator[None]:
    """Run a test with both the default plans and the salted, tiled plans used for large tables."""
    large_scale_conf = {
        settings.BROADCAST_BYTES.name: "-1",
        settings.HOT_KEY_ROWS.name: "2",
        settings.TILE_ROWS.name: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with ExitStack() as stack:
        if request.param == "large":
            for name, value in large_scale_conf.items():
                stack.enter_context(temporary_setting(spark, name, value))
        yield
