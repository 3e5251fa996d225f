import os
from pathlib import Path

import pytest

from riskframe.operators.lookup import BROADCAST_BYTES_SETTING, ROWS_PER_TASK_SETTING
from riskframe.session import build_session, session_settings
from tests.awkward import make_edge_case_tables
from tests.support import write_tables

# Settings that force small inputs through the code paths meant for large datasets.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES_SETTING: "0",
    ROWS_PER_TASK_SETTING: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}
# Settings that must not change any result.
NON_DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
}
# Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
# Cluster nodes often have no locale set, so results must not depend on the default charset.
ASCII_ENCODING_JVM_OPTION = "-Dfile.encoding=US-ASCII"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "riskframe-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} {ASCII_ENCODING_JVM_OPTION}",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), parts=3, **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="class", params=["sample", "awkward", "empty"])
def data_dir(request, spark):
    """Yield each input directory; the edge-case data uses large-scale and non-default settings."""
    with session_settings(
        spark, LARGE_SCALE_CONF | NON_DEFAULT_CONF if request.param == "awkward" else {}
    ):
        yield request.getfixturevalue(f"{request.param}_dir")
