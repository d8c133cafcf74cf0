"""Run overhead: idle time between jobs and time lost to failed tasks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.aggregates import most_frequent, row_count, total
from clicklens.functions.times import floor_div
from clicklens.runs.jobs import timed_jobs
from clicklens.sources import event_logs
from clicklens.sources.scratch import materialize

_MINUTE_MS = 60_000


def idle_between_jobs(lines: DataFrame) -> DataFrame:
    """Compute each application's time with no job running, between its first job's start and its last job's end.

    Executors are idle while the driver plans, lists files or processes results, so only fewer, larger
    jobs reduce this time. ``longest_gap_job_id`` is the job that ended the longest gap.
    Jobs are sorted within one-minute buckets, so the per-application window has only one row per minute.
    """
    jobs = timed_jobs(lines).withColumn(
        "minute", floor_div(F.col("submitted_ms"), _MINUTE_MS)
    )
    jobs = materialize(jobs.drop("job_group"), "jobs")
    preceding_frame = Window.unboundedPreceding, -1
    app_window = (
        Window.partitionBy("app").orderBy("minute").rowsBetween(*preceding_frame)
    )
    minute_window = (
        Window.partitionBy("app", "minute")
        .orderBy("submitted_ms", "job_id")
        .rowsBetween(*preceding_frame)
    )
    minute_ends = jobs.groupBy("app", "minute").agg(
        F.max("completed_ms").alias("last_end")
    )
    prior_minute_ends = minute_ends.select(
        "app", "minute", F.max("last_end").over(app_window).alias("busy_until")
    )

    busy_until = F.greatest("busy_until", F.max("completed_ms").over(minute_window))
    gaps = jobs.join(prior_minute_ends, ["app", "minute"]).withColumn(
        "gap_ms", F.greatest(F.col("submitted_ms") - busy_until, F.lit(0))
    )
    longest_gap = F.min(
        F.when(F.col("gap_ms") > 0, F.struct(-F.col("gap_ms"), "job_id"))
    )
    runs = gaps.groupBy("app").agg(
        row_count().alias("jobs"),
        (F.max("completed_ms") - F.min("submitted_ms")).alias("span_ms"),
        F.sum("gap_ms").alias("idle_ms"),
        F.max("gap_ms").alias("longest_gap_ms"),
        longest_gap["job_id"].alias("longest_gap_job_id"),
    )
    return runs.withColumn("idle_share", F.try_divide("idle_ms", "span_ms"))


def task_failure_causes(lines: DataFrame) -> DataFrame:
    """Aggregate failed task attempts and wasted executor time by cause, across all applications.

    A cause is the logged ``reason`` plus the ``error`` on the first line of the stack trace. Numbers in the error
    are masked with ``#``, so errors that differ only by block, size or port are grouped into one row.
    """
    first_line = F.substring_index("stack_trace", "\n", 1)
    error = F.nullif(F.regexp_replace(first_line, "[0-9]+", "#"), F.lit(""))
    per_app = (
        event_logs.task_failures(lines)
        .groupBy("reason", error.alias("error"), "app")
        .agg(
            row_count().alias("tasks"),
            F.count_distinct("stage_id").alias("stages"),
            total("lost_ms").alias("ms"),
        )
    )
    return per_app.groupBy("reason", "error").agg(
        F.sum("tasks").alias("failed_tasks"),
        row_count().alias("apps"),
        F.sum("stages").alias("stages"),
        F.sum("ms").alias("wasted_ms"),
        most_frequent(F.col("app"), F.col("tasks")).alias("worst_app"),
    )
