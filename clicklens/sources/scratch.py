"""Working files, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import functools
import tempfile
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from clicklens.sources.folders import Folder
from clicklens.sources.tables import write_parquet

# Only directories created by ``materialize`` in this process are ever deleted.
_materialized_paths: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)
_scoped_materializations: ContextVar[list[DataFrame] | None] = ContextVar(
    "copies_of_block", default=None
)


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="clicklens-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{_get_process_temp_dir().name}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this Spark application's scratch directory."""
    return f"{shared_folder(spark)}/clicklens-{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


def _register_materialized(df: DataFrame, path: str) -> DataFrame:
    _materialized_paths[df] = path
    if (scoped_dfs := _scoped_materializations.get()) is not None:
        scoped_dfs.append(df)
    return df


def materialize(
    rows: DataFrame, purpose: str, partition_by: str | None = None
) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and read them back.

    This truncates the lineage, survives executor loss, and gives the planner accurate size statistics.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    return _register_materialized(write_parquet(rows, path, partition_by), path)


def materialize_bucketed(
    rows: DataFrame, purpose: str, key: str, buckets: int
) -> DataFrame:
    """Materialize ``rows`` bucketed by ``key``, so joins on that key do not shuffle the result.

    The input should already be partitioned by ``key`` into ``buckets`` partitions.
    """
    spark = rows.sparkSession
    table_name = f"clicklens_{uuid.uuid4().hex}"
    path = Folder(spark, new_scratch_path(spark, purpose)).absolute()
    # Spark only supports bucketing for catalog tables. This one is external, so dropping it keeps the files.
    rows.write.bucketBy(buckets, key).saveAsTable(table_name, "parquet", path=path)
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return _register_materialized(bucketed_df, path)


def materialize_measured(
    rows: DataFrame, purpose: str, /, **measures: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute global numeric aggregates in the same pass (0 for empty input)."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(measure.alias(name) for name, measure in measures.items())
    )
    materialized_df = materialize(observed_df, purpose)
    metrics = observation.get
    return materialized_df, {name: metrics.get(name) or 0 for name in measures}


def release(*dfs: DataFrame) -> None:
    """Delete the files of ``materialize`` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            Folder(df.sparkSession, path).remove()


@contextmanager
def temporary_copies() -> Iterator[list[DataFrame]]:
    """On exit, release the DataFrames materialized in the block. Remove one from the yielded list to keep it."""
    scoped_dfs: list[DataFrame] = []
    token = _scoped_materializations.set(scoped_dfs)
    try:
        yield scoped_dfs
    finally:
        _scoped_materializations.reset(token)
        release(*scoped_dfs)
