import pytest
from pyspark.sql import SparkSession

from clicklens.operators.hot_keys import ROWS_PER_SALT_SETTING
from tests.awkward_tables import generate_edge_case_rows, write_data_folder
from tests.support import settings, shared_data_dir

# The suite runs thousands of tiny jobs, so favor low startup latency over peak throughput.
FAST_STARTUP_CONFIG = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local session with one retry per task and a time zone far from UTC to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=FAST_STARTUP_CONFIG)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tiny_pieces(spark):
    """Simulate a large input by lowering the hot-key salting threshold and disabling automatic broadcast joins."""
    with settings(
        spark,
        {ROWS_PER_SALT_SETTING: "8", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"), {}, files=1)


@pytest.fixture(params=["shared", "awkward", "empty"])
def data_dir(request):
    """Parametrize over realistic, edge-case and empty datasets. The edge-case run exercises the hot-key code paths."""
    if request.param == "shared":
        return shared_data_dir("sf0.01")
    if request.param == "awkward":
        request.getfixturevalue("tiny_pieces")
    return request.getfixturevalue(f"{request.param}_data")
