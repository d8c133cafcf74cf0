"""Compact the small files created by incremental loads without changing the table's rows."""

import itertools
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count
from clicklens.functions.literals import constant
from clicklens.operators.joins import SALT_COLUMN, add_salt
from clicklens.sources.folders import StorageUsage
from clicklens.sources.versioned import VersionedTable, partition_name

TARGET_FILE_BYTES = 128 * 2**20


class UnreachableFileSizeError(RuntimeError):
    """Compaction cannot converge on the target file size, e.g. because a single row exceeds it. No data is lost."""


def is_well_sized(usage: StorageUsage, target_bytes: int) -> bool:
    """Return whether files average between half and twice the target size, allowing one extra remainder file."""
    return (
        usage.bytes / (2 * target_bytes)
        <= usage.files
        <= 2 * usage.bytes / target_bytes + 1
    )


def _create_partition_stats_df(
    spark: SparkSession, stats: Mapping[str, Sequence[int]], *columns: str
) -> DataFrame:
    """Create one row of statistics per ``partition``. Partitions are daily, so this is small enough to broadcast."""
    rows = [
        {"partition": name, **dict(zip(columns, values, strict=True))}
        for name, values in stats.items()
    ]
    fields_ddl = ", ".join(f"{column} bigint" for column in columns)
    rows_literal = constant(rows, f"array<struct<partition string, {fields_ddl}>>")
    return F.broadcast(spark.range(1).select(F.inline(rows_literal)))


def _rewrite_partitions(
    table: VersionedTable, file_counts: Mapping[str, int], order: Sequence[str]
) -> None:
    """Rewrite each partition in ``file_counts`` into that many evenly sized files, using one task per file."""
    task_offsets = itertools.accumulate(file_counts.values(), initial=0)
    plan = {
        name: (count, offset)
        for (name, count), offset in zip(
            file_counts.items(), task_offsets, strict=False
        )
    }
    df = table.read(file_counts).withColumn(
        "partition", partition_name(table.partition_by)
    )
    planned_df = df.join(
        _create_partition_stats_df(table.spark, plan, "files", "first_task"),
        "partition",
    )
    task_id = (F.col("first_task") + F.col(SALT_COLUMN)).cast("int")
    repartitioned_df = add_salt(planned_df, F.col("files")).repartitionById(
        sum(file_counts.values()), task_id
    )
    staged_write = table.stage(
        repartitioned_df.sortWithinPartitions(table.partition_by, *order),
        rebalance=False,
    )
    table.publish(staged_write, f"compaction-{table.version()}", replacing=file_counts)


def compact_files(
    table: VersionedTable,
    target_bytes: int = TARGET_FILE_BYTES,
    order: Sequence[str] = (),
) -> set[str]:
    """Rewrite partitions with poorly sized files, sorting each file by ``order``, and return the partition names.

    New files replace the old ones in an atomic commit, so readers see each row exactly once even if
    compaction is interrupted. Old files remain available to active readers until they are expired.

    Larger files compress better, so a single pass can still leave too many. Compaction repeats until
    every partition is well sized and raises ``UnreachableFileSizeError`` if one stops converging.
    """
    if target_bytes < 1:
        raise ValueError(f"the target size must be positive, not {target_bytes}")
    best_distances: dict[str, float] = {}
    while poorly_sized := {
        name: usage
        for name, usage in table.usage().items()
        if not is_well_sized(usage, target_bytes)
    }:
        distances = {
            name: abs(math.log(usage.bytes / usage.files / target_bytes))
            for name, usage in poorly_sized.items()
        }
        converging = {
            name: distance
            for name, distance in distances.items()
            if distance < best_distances.get(name, math.inf)
        }
        if not converging:
            raise UnreachableFileSizeError(
                f"files of {target_bytes} bytes are out of reach for {', '.join(sorted(poorly_sized))}"
            )
        _rewrite_partitions(
            table,
            {
                name: max(1, round(poorly_sized[name].bytes / target_bytes))
                for name in converging
            },
            order,
        )
        best_distances |= converging
    return set(best_distances)


def compact_hits(
    table: VersionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a hits table, sorting by site and time, then read it back to report daily row and file statistics."""
    usage_before = table.usage()
    compact_files(table, target_bytes, order=["counter_id", "event_time"])
    file_stats = {
        name: (usage_before[name].files, *usage)
        for name, usage in table.usage().items()
    }

    row_counts_df = (
        table.read().groupBy(*table.schema.names).agg(row_count().alias("copies"))
    )
    daily_df = row_counts_df.groupBy("event_date").agg(
        F.sum("copies").alias("hits"), row_count().alias("distinct_rows")
    )
    file_stats_df = _create_partition_stats_df(
        table.spark, file_stats, "files_before", "files_after", "bytes_after"
    )
    return (
        daily_df.withColumn("partition", partition_name("event_date"))
        .join(file_stats_df, "partition")
        .drop("partition")
    )
