"""Memory and disk usage of cached datasets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.times import floor_div
from clicklens.operators.sequences import running_peak, with_previous
from clicklens.sources import event_logs

# Line ids are byte offsets or line numbers, so a block has at most this many lines.
_LINE_IDS_PER_BLOCK = 2**18


def cached_storage_usage(
    lines: DataFrame, line_ids_per_block: int = _LINE_IDS_PER_BLOCK
) -> DataFrame:
    """Return the final block count, final bytes and peak bytes per application and cached dataset.

    Each update overwrites the sizes of one block replica on one executor. Updates are converted to deltas,
    which sum to the final state; the peak is the maximum of their running sum.
    """
    size = F.col("memory_bytes") + F.col("disk_bytes")
    updates = event_logs.cached_block_updates(lines).withColumns(
        {"bytes": size, "blocks": (size > 0).cast("long")}
    )
    state_columns = ["bytes", "blocks", "memory_bytes", "disk_bytes"]
    line_block = floor_div(F.col("line_id"), line_ids_per_block)
    updates_with_previous = with_previous(
        updates,
        ["app", "block_id", "executor_id"],
        ["line_id"],
        line_block,
        state_columns,
    )
    deltas = updates_with_previous.withColumns(
        {
            name: F.col(name) - F.coalesce(F.col("previous")[name], F.lit(0))
            for name in state_columns
        }
    )
    usage = running_peak(
        deltas,
        ["app", "dataset_id"],
        "line_id",
        "bytes",
        line_block,
        totals=state_columns[1:],
    )
    return usage.select(
        "app", "dataset_id", *state_columns[1:], F.col("peak").alias("peak_bytes")
    )
