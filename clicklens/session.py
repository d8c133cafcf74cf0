"""SparkSession configuration and job groups."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Recommended SQL settings. They do not affect query results.
SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_JOB_GROUP_PROPERTIES = (
    "spark.jobGroup.id",
    "spark.job.description",
    "spark.job.interruptOnCancel",
)


def build_session(
    name: str = "clicklens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying the recommended settings that the cluster and the caller leave unset."""
    builder = SparkSession.builder.appName(name).config("spark.ui.enabled", "false")
    # Recording the Python call site of every column expression takes longer than many small queries.
    builder = builder.config("spark.python.sql.dataFrameDebugging.enabled", "false")
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override an SQL setting, for jobs that cannot rely on the session's value."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


@contextmanager
def job_group(spark: SparkSession, name: str, description: str) -> Iterator[None]:
    """Assign the block's Spark jobs to a job group, so that the event log shows the cost of each step."""
    context = spark.sparkContext
    previous_properties = {
        key: context.getLocalProperty(key) for key in _JOB_GROUP_PROPERTIES
    }
    context.setJobGroup(name, description)
    try:
        yield
    finally:
        for key, value in previous_properties.items():
            context.setLocalProperty(key, value)
