import os
from pathlib import Path

import pytest

from stopledger.operators.skew import HOT_ROWS_SETTING
from stopledger.session import build_session
from tests import awkward_tables
from tests.support import jobs_run_ahead, setting, write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a local Spark session that retries a failed task once, to mimic task retries on a cluster."""
    session = build_session(
        "local[*,2]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.build(seed=1)
    )


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, spark, data_root):
    """Yield the directory of the sample tables, or of the edge-case tables with small-data optimizations disabled.

    For the edge-case tables, the hot key threshold is lowered, automatic broadcast joins and shuffle partition
    coalescing are disabled, and the session time zone has a DST gap that some of the timestamps fall into.
    """
    if request.param == "sample":
        yield str(data_root / "sf0.01")
        return
    stress_settings = {
        HOT_ROWS_SETTING: "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
    }
    with setting(spark, stress_settings):
        yield request.getfixturevalue("awkward_dir")


@pytest.fixture(scope="module")
def result_of(request, spark, data_dir):
    with jobs_run_ahead(request, spark, data_dir) as get_result:
        yield get_result


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
