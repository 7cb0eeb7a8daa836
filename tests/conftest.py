import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shelfrank.sizing import BROADCAST_VECTOR_BYTES, ROWS_PER_TASK
from shelfrank.workspace import session_settings
from tests.odd_tables import write_empty_tables, write_edge_case_tables

pytest.register_assert_rewrite("tests.helpers")

# The test tables are too small to benefit from the optimising JIT compiler or a parallel garbage collector.
_TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseSerialGC"
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in an unusual time zone to expose results that depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", _TEST_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shop_dir() -> str:
    """Return the path to a dataset with about 10,000 reviews."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write small edge-case tables, skewed so that one user and one product account for a third of the rows."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def tiny_limits() -> dict[str, str]:
    """Return settings that lower every size threshold, so small tables exercise the large-table code paths."""
    return {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        ROWS_PER_TASK.key: "30",
        BROADCAST_VECTOR_BYTES.key: "0",
    }


@pytest.fixture
def as_if_large(spark, tiny_limits) -> Iterator[None]:
    with session_settings(spark, tiny_limits):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request) -> None:
    """Run a test with both the default and the lowered size thresholds."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
