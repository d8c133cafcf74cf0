"""Task metrics per job group, stage, executor and configuration. Log lines are not deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.aggregates import min_row, most_frequent, row_count
from clicklens.functions.times import floor_div
from clicklens.operators.groups import aggregate_with_median, with_group_value
from clicklens.operators.joins import size_aware_join
from clicklens.operators.sequences import running_peak
from clicklens.sources import event_logs
from clicklens.sources.scratch import materialize

SETTINGS = ["executor_memory", "shuffle_partitions", "broadcast_threshold"]

_MINUTE_MS = 60_000


def stage_groups(lines: DataFrame) -> DataFrame:
    """Map each stage to the ``job_group`` of the first job that lists it, since later jobs only reuse the stage."""
    jobs = event_logs.job_starts(lines).filter(F.isnotnull("job_id"))
    job_stages = jobs.withColumn("stage_id", F.explode("stage_ids"))
    first_job = F.min(F.struct("job_id", "line_id", "job_group"))
    return job_stages.groupBy("app", "stage_id").agg(
        first_job["job_group"].alias("job_group")
    )


def event_log_summary(lines: DataFrame) -> DataFrame:
    """Aggregate task count, input, shuffle, spill and max and median task time per application and job group."""
    metric_cols = [
        "input_records",
        "shuffle_read_bytes",
        "shuffle_write_bytes",
        "spill_bytes",
    ]
    tasks = event_logs.task_ends(lines).select(
        "app", "stage_id", "run_ms", *metric_cols
    )
    tasks_with_group = materialize(
        size_aware_join(tasks, stage_groups(lines), ["app", "stage_id"], "left"),
        "grouped-tasks",
    )
    agg_exprs = [
        row_count().alias("tasks"),
        *(F.sum(name).alias(name) for name in metric_cols),
        F.max("run_ms").alias("max_task_ms"),
    ]
    return aggregate_with_median(
        tasks_with_group, ["app", "job_group"], "run_ms", "median_task_ms", agg_exprs
    )


def successful_tasks(lines: DataFrame) -> DataFrame:
    """Return successful tasks with a non-null stage, attempt and run time, for comparison within a stage attempt."""
    return (
        event_logs.task_ends(lines)
        .filter(~F.col("failed"))
        .dropna(subset=["stage_id", "stage_attempt", "run_ms"])
    )


def stage_task_skew(lines: DataFrame) -> DataFrame:
    """Measure skew per stage attempt as the ratio of max to median run time of its successful tasks."""
    keys = ["app", "stage_id", "stage_attempt"]
    tasks = successful_tasks(lines).select(
        *keys, "task_id", "run_ms", "shuffle_read_bytes", "spill_bytes"
    )
    tasks = materialize(tasks, "tasks").withColumn("minus_run_ms", -F.col("run_ms"))
    agg_exprs = [
        row_count().alias("tasks"),
        F.max("run_ms").alias("max_ms"),
        min_row(["minus_run_ms", "task_id"])["task_id"].alias("slowest_task_id"),
        F.max("shuffle_read_bytes").alias("max_shuffle_read_bytes"),
        F.sum("spill_bytes").alias("spill_bytes"),
    ]
    return aggregate_with_median(tasks, keys, "run_ms", "median_ms", agg_exprs).select(
        *keys,
        "tasks",
        "median_ms",
        "max_ms",
        F.try_divide("max_ms", "median_ms").alias("skew_ratio"),
        "slowest_task_id",
        "max_shuffle_read_bytes",
        "spill_bytes",
    )


def executor_load(lines: DataFrame) -> DataFrame:
    """Aggregate busy time, GC time, spill and failures per executor, with its share of the application's busy time."""
    metric_cols = ["busy_ms", "gc_ms", "spill_bytes"]
    sum_exprs = [F.sum(name).alias(name) for name in metric_cols]
    tasks_by_outcome = event_logs.task_ends(lines).groupBy(
        "app", "executor_id", "failed", "reason"
    )
    executors = (
        tasks_by_outcome.agg(row_count().alias("tasks"), *sum_exprs)
        .groupBy("app", "executor_id")
        .agg(
            F.sum("tasks").alias("tasks"),
            F.sum(F.when(F.col("failed"), F.col("tasks")).otherwise(0)).alias(
                "failed_tasks"
            ),
            most_frequent(
                F.when(F.col("failed"), F.col("reason")), F.col("tasks")
            ).alias("top_failure"),
            *sum_exprs,
        )
    )
    with_app_total = with_group_value(
        materialize(executors, "executors"), ["app"], F.sum, "busy_ms", "app_busy_ms"
    )
    return with_app_total.withColumn(
        "busy_share", F.try_divide("busy_ms", "app_busy_ms")
    ).drop("app_busy_ms")


def task_concurrency(lines: DataFrame) -> DataFrame:
    """Compute peak task concurrency per application, and core utilisation relative to that peak.

    ``utilisation`` is ``busy_ms / (peak_tasks * span_ms)``, with the span from first launch to last finish. A low
    value means that stragglers or low-parallelism stages left cores idle, so more executors would not help.
    """
    tasks = event_logs.task_ends(lines).filter(F.col("busy_ms") > 0)
    endpoints = F.array("launched_ms", F.col("launched_ms") + F.col("busy_ms"))
    task_events = tasks.select(
        "app", "busy_ms", F.posexplode(endpoints).alias("end", "at")
    )
    deltas = task_events.groupBy("app", "at").agg(
        F.sum(1 - 2 * F.col("end")).alias("change"),
        F.sum(F.col("end") * F.col("busy_ms")).alias("busy_ms"),
    )
    deltas = materialize(deltas, "changes")
    peaks = running_peak(
        deltas,
        ["app"],
        "at",
        "change",
        floor_div(F.col("at"), _MINUTE_MS),
        totals=["busy_ms"],
    )
    spans = deltas.groupBy("app").agg((F.max("at") - F.min("at")).alias("span_ms"))
    return peaks.join(spans, "app").select(
        "app",
        F.col("peak").alias("peak_tasks"),
        F.timestamp_millis("peak_at").alias("peak_time"),
        "busy_ms",
        "span_ms",
        (F.col("busy_ms") / F.col("span_ms") / F.col("peak")).alias("utilisation"),
    )


def compare_run_settings(lines: DataFrame) -> DataFrame:
    """Compute median run time and mean shuffle and spill of finished runs, per application name and settings."""
    metric_cols = ["shuffle_write_bytes", "spill_bytes"]
    app_totals = (
        event_logs.task_ends(lines)
        .groupBy("app")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )
    runs = materialize(
        event_logs.finished_runs(lines)
        .join(app_totals, "app", "left")
        .fillna(0, metric_cols),
        "runs",
    )
    agg_exprs = [
        row_count().alias("runs"),
        *(F.avg(name).alias(f"avg_{name}") for name in metric_cols),
    ]
    summary = aggregate_with_median(
        runs, ["app_name", *SETTINGS], "run_ms", "median_run_ms", agg_exprs
    )
    return summary.select(
        "app_name",
        *SETTINGS,
        "runs",
        "median_run_ms",
        *(f"avg_{name}" for name in metric_cols),
    )
