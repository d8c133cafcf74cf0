"""Identify the likely bottleneck of slow runs.

Each stage is checked for five symptoms. A stage waits for its slowest task, so the cost of a symptom is
estimated as the time that task would save without it. A run's bottleneck is the symptom with the highest
total cost across its stages. The estimates are heuristics for ranking, not predictions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.operators.groups import aggregate_with_median, with_group_value
from clicklens.sources import event_logs
from clicklens.sources.scratch import materialize

# Maps each bottleneck to the relevant Spark setting and tuning advice.
REMEDIES = {
    "skew": (
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
        "lower it so that the oversized partition is split, or pre-aggregate or salt the hot key",
    ),
    "inflation": (
        "spark.sql.autoBroadcastJoinThreshold",
        "let the small side be broadcast, and aggregate or drop columns before rows are multiplied",
    ),
    "spill": ("spark.executor.memory", "raise it so that a task's data fits in memory"),
    "too_few_partitions": (
        "spark.sql.shuffle.partitions",
        "raise it so that each task reads less",
    ),
    "failed_attempts": (
        "spark.executor.memoryOverhead",
        "find out why tasks fail; raise it if executors are lost",
    ),
}
_QUARTILE_Z_SCORE = 0.6745
_LOGGED_SETTINGS = {
    "inflation": "broadcast_threshold",
    "spill": "executor_memory",
    "too_few_partitions": "shuffle_partitions",
}


@dataclass(frozen=True)
class DiagnosisThresholds:
    """Thresholds for flagging slow runs and stage-level symptoms."""

    slowdown: float = 1.25
    long_run_ms: int = 5 * 60 * 1000
    skew_ratio: float = 3
    min_tasks_for_skew: int = 4
    inflation_ratio: float = 2
    bytes_per_task: int = 64 * 2**20


def _compute_stage_metrics(lines: DataFrame) -> DataFrame:
    group_keys = ["app", "stage_id", "stage_attempt"]
    byte_columns = [
        "input_bytes",
        "shuffle_read_bytes",
        "shuffle_write_bytes",
        "spill_bytes",
    ]
    is_failed = F.col("failed")
    successful_task_metrics = (
        F.when(~is_failed, F.col(name)).alias(name)
        for name in ("run_ms", *byte_columns)
    )
    failed_ms = F.when(is_failed, F.greatest("busy_ms", "run_ms")).alias("failed_ms")
    tasks_df = materialize(
        event_logs.task_ends(lines).select(
            *group_keys, *successful_task_metrics, failed_ms
        ),
        "tasks",
    )
    aggregations = [
        F.greatest(F.count("run_ms"), F.lit(1)).alias("tasks"),
        F.max("run_ms").alias("max_ms"),
        F.percentile_approx("run_ms", 0.75).alias("quartile_ms"),
        F.max("failed_ms").alias("longest_failure_ms"),
        *(F.sum(name).alias(name) for name in (*byte_columns, "failed_ms")),
    ]
    return aggregate_with_median(
        tasks_df, group_keys, "run_ms", "median_ms", aggregations
    )


def _estimate_lost_time(limits: DiagnosisThresholds) -> dict[str, Column]:
    """Estimate the time a stage loses to each symptom.

    Skew costs the straggler's time above the median. Inflation, spill and too few partitions each cost a
    fraction of the remaining time.
    """
    bytes_read = F.col("input_bytes") + F.col("shuffle_read_bytes")
    # With many tasks, variance alone puts the slowest far above the median, so a straggler must exceed that noise.
    log_stddev = (
        F.log(F.greatest(F.try_divide("quartile_ms", "median_ms"), F.lit(1)))
        / _QUARTILE_Z_SCORE
    )
    noise_threshold = F.exp(log_stddev * (F.sqrt(2 * F.log("tasks")) + 1))
    is_outlier = F.col("max_ms") > F.greatest(
        F.lit(limits.skew_ratio), noise_threshold
    ) * F.col("median_ms")
    is_skewed = is_outlier & (F.col("tasks") >= limits.min_tasks_for_skew)
    unskewed_ms = F.when(is_skewed, F.col("median_ms")).otherwise(F.col("max_ms"))
    inflation_ratio = F.try_divide("shuffle_write_bytes", bytes_read)
    partition_size_ratio = (
        F.col("shuffle_read_bytes") / F.col("tasks") / limits.bytes_per_task
    )
    spill_io_bytes = 2 * F.col("spill_bytes")
    spill_io_share = F.try_divide(
        spill_io_bytes, bytes_read + F.col("shuffle_write_bytes") + spill_io_bytes
    )
    return {
        "skew": F.col("max_ms") - unskewed_ms,
        "inflation": F.when(
            inflation_ratio > limits.inflation_ratio,
            unskewed_ms * (1 - 1 / inflation_ratio),
        ),
        "spill": unskewed_ms * spill_io_share,
        "too_few_partitions": F.when(
            partition_size_ratio > 1, unskewed_ms * (1 - 1 / partition_size_ratio)
        ),
        "failed_attempts": F.greatest(
            "longest_failure_ms", F.col("failed_ms") / F.col("tasks")
        ),
    }


def diagnose_slow_runs(
    lines: DataFrame, limits: DiagnosisThresholds = DiagnosisThresholds()
) -> DataFrame:
    """Return one row per slow run with its ``bottleneck``, the worst affected stage and the ``setting`` to tune.

    A run is slow if it reaches the absolute duration threshold, exceeds the median of finished runs with the
    same name by the slowdown factor, or has not ``finished`` because it was killed or is hanging. For unfinished
    runs, ``run_ms`` is measured to the end of the log. The bottleneck is ``unclear`` if no symptom is found.
    The estimated time lost to each symptom is reported in ``<symptom>_ms`` columns, such as ``skew_ms``.
    """
    symptoms = F.array(
        *(
            F.struct(F.lit(name).alias("bottleneck"), ms.alias("lost_ms"))
            for name, ms in _estimate_lost_time(limits).items()
        )
    )
    stage_costs_df = (
        _compute_stage_metrics(lines)
        .select("app", "stage_id", F.inline(symptoms))
        .filter(F.col("lost_ms") > 0)
    )
    symptom_costs_df = stage_costs_df.groupBy("app", "bottleneck").agg(
        F.sum("lost_ms").cast("long").alias("lost_ms"),
        F.max(F.struct("lost_ms", "stage_id"))["stage_id"].alias("worst_stage_id"),
    )
    worst_symptom = F.max(F.struct("lost_ms", "bottleneck", "worst_stage_id")).alias(
        "worst"
    )
    cost_columns = {
        f"{name}_ms": F.when(F.col("bottleneck") == name, F.col("lost_ms"))
        for name in REMEDIES
    }
    run_costs_df = symptom_costs_df.groupBy("app").agg(
        worst_symptom, *(F.sum(ms).alias(name) for name, ms in cost_columns.items())
    )
    diagnoses_df = run_costs_df.select(
        "app", "worst.bottleneck", "worst.worst_stage_id", *cost_columns
    )

    runs_df = materialize(event_logs.all_runs(lines), "runs")
    finished_run_ms = F.when(F.col("finished"), F.col("run_ms"))
    runs_with_baseline_df = with_group_value(
        runs_df,
        ["app_name"],
        lambda ms: F.percentile_approx(ms, 0.5),
        finished_run_ms,
        "typical_run_ms",
    )
    is_slow = (F.col("run_ms") > limits.slowdown * F.col("typical_run_ms")) | (
        F.col("run_ms") >= limits.long_run_ms
    )

    def lookup_by_bottleneck(values: dict[str, Column]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("bottleneck") == name, value)
                for name, value in values.items()
            )
        )

    return (
        runs_with_baseline_df.filter(is_slow | ~F.col("finished"))
        .join(diagnoses_df, "app", "left")
        .select(
            "app",
            "app_name",
            "finished",
            "run_ms",
            "typical_run_ms",
            F.coalesce("bottleneck", F.lit("unclear")).alias("bottleneck"),
            *(F.coalesce(name, F.lit(0)).alias(name) for name in cost_columns),
            "worst_stage_id",
            lookup_by_bottleneck(
                {name: F.lit(setting) for name, (setting, _) in REMEDIES.items()}
            ).alias("setting"),
            lookup_by_bottleneck(
                {name: F.col(column) for name, column in _LOGGED_SETTINGS.items()}
            ).alias("current_value"),
            lookup_by_bottleneck(
                {name: F.lit(advice) for name, (_, advice) in REMEDIES.items()}
            ).alias("advice"),
        )
    )
