"""Cluster files on two columns so that filters on either or both benefit from data skipping.

A lexicographic sort only helps filters on the first column. Here rows are ordered along a Hilbert curve over
both columns, so any contiguous range covers a compact area. Each axis is normalised by rank, so skewed values
and extreme outliers occupy no more of the axis than their share of the rows.
"""

import itertools
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField

from clicklens.functions.aggregates import row_count
from clicklens.functions.literals import constant
from clicklens.session import setting
from clicklens.sources.outputs import resolve_current_version, new_version
from clicklens.sources.tables import quoted, read_folders, read_parquet

AXIS_BITS = 12
ROW_GROUP_BYTES = 16 * 2**20


def _as_number(field: StructField) -> Column:
    value = F.col(quoted(field.name))
    number = (
        F.unix_date(value) if isinstance(field.dataType, DateType) else value
    ).cast("double")
    return F.nanvl(F.coalesce(number, F.lit(float("-inf"))), F.lit(float("inf")))


def _descending_bit_masks(bits: int) -> Column:
    return F.lit([1 << bit for bit in reversed(range(bits))])


def _rank(value: Column, quantiles: Sequence[float]) -> Column:
    """Binary search the sorted ``quantiles`` for the rank of ``value``, using the middle rank for ties."""
    quantile_counts = Counter(quantiles)
    end_ranks = itertools.accumulate(quantile_counts.values())
    mid_ranks = [
        end - (count + 1) // 2
        for end, count in zip(end_ranks, quantile_counts.values(), strict=True)
    ]
    boundaries = constant(list(quantile_counts), "array<double>")

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(boundaries, index + step) <= value, index + step).otherwise(
            index
        )

    return constant(mid_ranks, "array<int>")[
        F.aggregate(
            _descending_bit_masks(len(quantile_counts).bit_length()), F.lit(0), advance
        )
    ]


def hilbert_index(x: Column, y: Column, bits: int) -> Column:
    """Return the Hilbert curve index of a point whose integer coordinates are ``bits`` bits wide.

    Each step appends the point's quadrant to the index and rotates the point to match the curve's orientation.
    """

    def append_quadrant(point: Column, mask: Column) -> Column:
        x_bit, y_bit = (
            (point[axis].bitwiseAND(mask) != 0).cast("int") for axis in "xy"
        )
        rotated = (
            F.when(y_bit == 1, point[axis])
            .otherwise(point[other_axis].bitwiseXOR(-x_bit))
            .alias(axis)
            for axis, other_axis in ("xy", "yx")
        )
        return F.struct(
            *rotated,
            (4 * point["place"] + (3 * x_bit).bitwiseXOR(y_bit)).alias("place"),
        )

    initial_state = F.struct(
        x.alias("x"), y.alias("y"), F.lit(0).cast("long").alias("place")
    )
    return F.aggregate(_descending_bit_masks(bits), initial_state, append_quadrant)[
        "place"
    ]


def cluster_by_hilbert_curve(
    df: DataFrame, columns: Sequence[str], num_partitions: int
) -> DataFrame:
    """Range-partition and sort ``df`` by Hilbert index into at most ``num_partitions`` balanced partitions.

    Eagerly scans the two ``columns``, which must be numeric, date or timestamp columns. Nulls rank lowest,
    and rows that share a hot point are split by hash.
    """
    x, y = (_as_number(df.schema[name]) for name in columns)
    probabilities = constant(
        [(cell + 0.5) / 2**AXIS_BITS for cell in range(2**AXIS_BITS)], "array<double>"
    )
    quantiles = df.agg(
        *(
            F.percentile_approx(axis, probabilities, 2 ** (AXIS_BITS + 1))
            for axis in (x, y)
        )
    ).first()
    curve_index = hilbert_index(
        _rank(x, quantiles[0] or [0]), _rank(y, quantiles[1] or [0]), AXIS_BITS
    )
    tie_breaker = F.hash(*map(quoted, df.columns)).cast("long") + F.spark_partition_id()
    indexed = df.withColumns({"_curve": curve_index, "_tie": tie_breaker})
    return (
        indexed.repartitionByRange(num_partitions, "_curve", "_tie")
        .sortWithinPartitions("_curve")
        .drop("_curve", "_tie")
    )


class ArrangedTable:
    """A Parquet table whose files, row groups and pages are Hilbert-clustered on two columns.

    A small table of per-file min/max statistics is stored next to the data, so lookups prune files without
    opening them. Any Parquet reader can read the data without it and skip using the statistics in the files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = resolve_current_version(spark, path)

    @classmethod
    def write(
        cls,
        df: DataFrame,
        path: str,
        columns: Sequence[str],
        max_files: int,
        row_group_bytes: int = ROW_GROUP_BYTES,
    ) -> "ArrangedTable":
        """Write the rows of ``df`` unchanged as a new version at ``path``, in at most ``max_files`` files."""
        if len(columns) != 2 or max_files < 1:
            raise ValueError(
                f"rows are arranged by two columns into one file or more, not by {columns} into {max_files}"
            )
        spark = df.sparkSession
        # Spark's default Parquet timestamp type has no statistics for data skipping.
        timestamp_setting = setting(
            spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
        )
        with new_version(spark, path) as folder, timestamp_setting:
            writer = cluster_by_hilbert_curve(df, columns, max_files).write.option(
                "parquet.block.size", row_group_bytes
            )
            writer.option("maxRecordsPerFile", 0).parquet(f"{folder}/data")
            bounds = (
                F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(
                    name
                )
                for name in columns
            )
            per_file = read_parquet(spark, f"{folder}/data", df.schema).groupBy(
                "_metadata.file_name"
            )
            per_file.agg(row_count().alias("rows"), *bounds).write.parquet(
                f"{folder}/ranges"
            )
        return cls(spark, path)

    def ranges(self) -> DataFrame:
        """Return each ``file_name`` with its ``rows`` and each column's ``low`` and ``high`` (null if all-null)."""
        return self._spark.read.parquet(f"{self._folder}/ranges")

    def read(self) -> DataFrame:
        """Read all rows, adding a 1-based ``file_number`` in Hilbert curve order."""
        file_number = (
            F.regexp_extract("_metadata.file_name", r"^part-([0-9]+)", 1).cast("int")
            + 1
        )
        return self._spark.read.parquet(f"{self._folder}/data").withColumn(
            "file_number", file_number
        )

    def between(self, **bounds: tuple) -> DataFrame:
        """Return the rows whose clustering columns are within the given inclusive (low, high) bounds."""
        file_stats, predicate = self.ranges(), F.lit(True)
        for name, (low, high) in bounds.items():
            file_stats = file_stats.filter(
                (F.col(name)["low"] <= high) & (F.col(name)["high"] >= low)
            )
            predicate &= F.col(name).between(low, high)
        paths = [
            f"{self._folder}/data/{name}"
            for (name,) in file_stats.select("file_name").collect()
        ]
        schema = self._spark.read.parquet(*paths[:1] or [f"{self._folder}/data"]).schema
        return read_folders(self._spark, paths, schema).filter(predicate)
