"""Versioned job outputs that a rerun replaces without deleting any data.

Each run writes a new directory (``<path>/v000001`` and so on), and the latest completed version is the
current output. A failed run therefore leaves the previous version in place, readers are never interrupted,
and a mistyped path cannot cause data loss. Each path supports only one writer at a time.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clicklens.sources.folders import Folder
from clicklens.sources.tables import read_parquet, write_parquet

_FINISHED = "_FINISHED"


def _list_versions(spark: SparkSession, path: str) -> list[str]:
    """List the version directory names, including incomplete versions, newest first."""
    return [
        name
        for name in reversed(Folder(spark, path).names())
        if re.fullmatch(r"v[0-9]{6}", name)
    ]


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new version path and publish it as the current output if the block succeeds."""
    versions = _list_versions(spark, path)
    version_path = f"{path}/v{int(versions[0][1:]) + 1 if versions else 1:06d}"
    yield version_path
    Folder(spark, version_path).publish(_FINISHED, "")


def resolve_current_version(spark: SparkSession, path: str) -> str:
    """Return the path of the latest completed version, or ``path`` itself if it is unversioned."""
    versions = _list_versions(spark, path)
    for name in versions:
        if Folder(spark, f"{path}/{name}").has(_FINISHED):
            return f"{path}/{name}"
    if versions:
        raise FileNotFoundError(f"no run has finished writing {path}")
    return path


def write_output(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as a new version of the Parquet table at ``path`` and read it back."""
    with new_version(df.sparkSession, path) as version_path:
        return write_parquet(df, version_path, partition_by)


def read_output(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the current version of a job output, or an unversioned Parquet table."""
    version_path = resolve_current_version(spark, path)
    return (
        read_parquet(spark, version_path, schema)
        if schema
        else spark.read.parquet(version_path)
    )
