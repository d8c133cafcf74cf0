"""Distinguish slow executors from data skew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count
from clicklens.operators.groups import aggregate_with_median
from clicklens.sources import event_logs
from clicklens.sources.scratch import materialize

_STAGE_ATTEMPT_KEYS = ["app", "stage_id", "stage_attempt"]

# Express run time per tebibyte: the scaling is exact, and the median's histogram has good resolution only above 1.
_NORMALIZATION_BYTES = float(2**40)


def _median_time_per_byte(lines: DataFrame) -> DataFrame:
    """Return the ``tasks`` count and median run time per tebibyte (``pace``) for each executor and stage attempt."""
    bytes_read = F.col("input_bytes") + F.col("shuffle_read_bytes")
    successful_tasks = (
        event_logs.task_ends(lines)
        .filter(~F.col("failed"))
        .dropna(subset=[*_STAGE_ATTEMPT_KEYS, "executor_id"])
    )
    valid_tasks = successful_tasks.filter((F.col("run_ms") > 0) & (bytes_read > 0))
    tasks = valid_tasks.select(
        *_STAGE_ATTEMPT_KEYS,
        "executor_id",
        (F.col("run_ms") / bytes_read * _NORMALIZATION_BYTES).alias("task_pace")
    )
    keys = [*_STAGE_ATTEMPT_KEYS, "executor_id"]
    task_count = row_count().alias("tasks")
    return aggregate_with_median(
        materialize(tasks, "paces"), keys, "task_pace", "pace", [task_count]
    )


def slow_executors(lines: DataFrame) -> DataFrame:
    """Compute each executor's time per byte relative to the other executors on the same stages.

    Within a stage attempt, an executor's median time per byte is divided by the mean of the other executors' medians.
    ``slowdown`` is the median of these ratios, which makes it robust to a large task or a single bad stage.
    Only successful tasks with positive bytes read and run time are included, in attempts with multiple executors.
    """
    attempt_window = Window.partitionBy(*_STAGE_ATTEMPT_KEYS)
    # Use prefix and suffix sums, because subtracting a huge value from the total would leave only rounding error.
    prefix_sum, suffix_sum = (
        F.coalesce(
            F.sum("pace").over(
                attempt_window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        )
        for order in (F.asc("executor_id"), F.desc("executor_id"))
    )
    peer_stats = _median_time_per_byte(lines).withColumns(
        {
            "others": row_count().over(attempt_window) - 1,
            "their_paces": prefix_sum + suffix_sum,
        }
    )
    ratio = (F.col("pace") / (F.col("their_paces") / F.col("others"))).alias("ratio")
    ratios = materialize(
        peer_stats.filter(F.col("others") > 0).select(
            "app", "executor_id", "tasks", ratio
        ),
        "ratios",
    )
    counts = row_count().alias("stage_attempts"), F.sum("tasks").alias("tasks")
    return aggregate_with_median(
        ratios, ["app", "executor_id"], "ratio", "slowdown", counts
    )
