import os

import pytest

from keyrelay.operators.skew import HOT_KEY_ROWS_SETTING
from keyrelay.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import Dataset, settings


@pytest.fixture(scope="session")
def spark():
    local_conf = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "8",
        # The tests run many small, similar queries; a larger codegen cache avoids recompiling them.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = build_session("keyrelay-tests", local_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> Dataset:
    """The sample plant's tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return Dataset(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Dataset:
    """Small generated edge-case tables with many ties, nulls, duplicates and unusual names."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, seed=1)
    return Dataset(str(data_dir))


@pytest.fixture
def split_keys(spark):
    """Treat every key with more than a few rows as hot."""
    with settings(spark, {HOT_KEY_ROWS_SETTING: "4"}):
        yield


@pytest.fixture(params=["sample", "awkward"])
def dataset(request, spark):
    """Sample tables with default config, or edge-case tables with hot keys and a DST time zone."""
    edge_case_conf = {
        HOT_KEY_ROWS_SETTING: "4",
        "spark.sql.session.timeZone": "America/New_York",
    }
    with settings(spark, edge_case_conf if request.param == "awkward" else {}):
        yield request.getfixturevalue(request.param)
