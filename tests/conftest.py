from __future__ import annotations

import os
from pathlib import Path

import pytest

from patronlens import build_session, scratch_scope
from patronlens.settings import AS_OF_ENV_VAR
from tests import warehouses
from tests.support import session_conf

# Test time is dominated by planning small queries, so the C1 JIT compiler is sufficient.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "patronlens-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session", autouse=True)
def date_of_the_samples():
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(AS_OF_ENV_VAR, f"{warehouses.TODAY:%Y-%m-%d}")
        yield


@pytest.fixture(autouse=True)
def own_scratch():
    with scratch_scope():
        yield


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins and lower the hot-key threshold to simulate large tables."""
    with session_conf(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.patronlens.hotKeyRows": "1",
        },
    ):
        yield


@pytest.fixture(scope="session")
def tiny_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return warehouses.write_warehouse(
        tmp_path_factory.mktemp("awkward"),
        **warehouses.generate_edge_case_tables(seed=7),
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return warehouses.write_warehouse(tmp_path_factory.mktemp("empty"))
