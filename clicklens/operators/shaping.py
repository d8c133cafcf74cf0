"""Shuffle-free helpers for sampling, overwriting values, replicating rows, deriving columns and caching."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_rows(rows: DataFrame, fraction: float, random_value: Column) -> DataFrame:
    """Keep the rows whose ``random_value``, uniform in [0, 1), is less than ``fraction``."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a fraction lies between 0 and 1, unlike {fraction}")
    return rows.filter(random_value < fraction)


def overwrite_where(
    rows: DataFrame, column: str, condition: Column, value
) -> DataFrame:
    """Set ``column`` to ``value`` where the condition is true, keeping the column's type."""
    replacement = F.lit(value).cast(rows.schema[column].dataType)
    return rows.withColumn(
        column, F.when(condition, replacement).otherwise(F.col(column))
    )


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    Spark inlines a regular column's expression into every filter that uses it. Using a generator prevents this.
    """
    return rows.select("*", F.explode(F.array(value)).alias(name))


def replicate_rows(rows: DataFrame, factor: int) -> DataFrame:
    """Return ``factor`` copies of every row in a single scan, each identified by ``copy_id``."""
    if factor < 1:
        raise ValueError(f"the factor must be at least 1, not {factor}")
    return rows.withColumn(
        "copy_id", F.explode(F.sequence(F.lit(0), F.lit(factor - 1)))
    )


def add_derived_columns(
    rows: DataFrame, prefix: str, count: int, build_expr: Callable[[int], str]
) -> DataFrame:
    """Add the SQL expression ``build_expr(i)`` as ``<prefix>_<i>`` for i from 1 to ``count``, in one projection."""
    return rows.selectExpr(
        "*",
        *(f"{build_expr(index)} AS {prefix}_{index}" for index in range(1, count + 1)),
    )


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block and unpersist on exit.

    Lineage is preserved, so partitions lost with an executor are recomputed. In PySpark,
    ``MEMORY_AND_DISK`` is the serialised storage level.
    """
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()
