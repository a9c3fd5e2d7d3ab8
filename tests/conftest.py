import os
from pathlib import Path

import pytest
from hypothesis import Phase, settings

from scanledger.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import CLUSTER_LIKE_SETTINGS, write_tables

# Every example is a Spark job, so shrinking a failure would take minutes.
settings.register_profile(
    "spark", deadline=None, derandomize=True, phases=[Phase.generate]
)
settings.load_profile("spark")

SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "6g",
    # Tests are too short to benefit from the optimizing JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark():
    """Create a local session that retries failed tasks, as a cluster would."""
    session = build_session("scanledger tests", "local[*,2]", SESSION_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(params=["medium", "odd"])
def any_tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_values = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_values.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(configure):
    configure(CLUSTER_LIKE_SETTINGS)
