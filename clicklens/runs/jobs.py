"""Reports on jobs and their stages. Duplicate job start or end events resolve to the first line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count, total
from clicklens.sources import event_logs
from clicklens.sources.scratch import materialize

_JOB_KEYS = ["app", "job_id"]


def _first_per_job(events: DataFrame, *columns: str) -> DataFrame:
    first = F.min_by(F.struct(*columns), "line_id").alias("first")
    return (
        events.filter(F.isnotnull("job_id"))
        .groupBy(*_JOB_KEYS)
        .agg(first)
        .select(*_JOB_KEYS, "first.*")
    )


def timed_jobs(lines: DataFrame) -> DataFrame:
    """Return jobs that have a logged start and an end at or after it, with their ``job_group``."""
    starts = _first_per_job(event_logs.job_starts(lines), "job_group", "submitted_ms")
    ends = _first_per_job(event_logs.job_ends(lines), "completed_ms")
    return starts.join(ends, _JOB_KEYS).filter(
        F.col("completed_ms") >= F.col("submitted_ms")
    )


def job_durations(lines: DataFrame) -> DataFrame:
    """Return each started job with its ``job_group`` and ``duration_ms`` (null if either timestamp is missing)."""
    starts = _first_per_job(event_logs.job_starts(lines), "job_group", "submitted_ms")
    jobs = starts.join(
        _first_per_job(event_logs.job_ends(lines), "completed_ms"), _JOB_KEYS, "left"
    )
    return jobs.select(
        *_JOB_KEYS,
        "job_group",
        (F.col("completed_ms") - F.col("submitted_ms")).alias("duration_ms"),
    )


def _assign_stages_to_jobs(jobs: DataFrame) -> DataFrame:
    """Map each stage to the job that ran it: the lowest job id that lists the stage in its ``stage_ids``."""
    job_stages = jobs.select(*_JOB_KEYS, F.explode("stage_ids").alias("stage_id"))
    return job_stages.groupBy("app", "stage_id").agg(F.min("job_id").alias("job_id"))


def job_timeline(lines: DataFrame) -> DataFrame:
    """Return each job's group, duration, result, reused stage count, and task counts for the stages it ran."""
    jobs = materialize(
        _first_per_job(
            event_logs.job_starts(lines), "job_group", "submitted_ms", "stage_ids"
        ),
        "jobs",
    )
    ends = _first_per_job(
        event_logs.job_ends(lines), "completed_ms", "result"
    ).withColumn("ended", F.lit(True))
    stage_tasks = (
        event_logs.task_ends(lines)
        .groupBy("app", "stage_id")
        .agg(row_count().alias("tasks"), F.count_if("failed").alias("failed_tasks"))
    )
    job_metrics = (
        _assign_stages_to_jobs(jobs)
        .join(stage_tasks, ["app", "stage_id"], "left")
        .groupBy(*_JOB_KEYS)
        .agg(
            row_count().alias("own_stages"),
            *(total(name).alias(name) for name in ("tasks", "failed_tasks")),
        )
    )
    stage_count = F.coalesce(F.array_size("stage_ids"), F.lit(0)).cast("long")
    enriched_jobs = (
        jobs.join(ends, _JOB_KEYS, "left")
        .join(job_metrics, _JOB_KEYS, "left")
        .fillna(0, ["own_stages", "tasks", "failed_tasks"])
    )
    return enriched_jobs.select(
        *_JOB_KEYS,
        "job_group",
        F.timestamp_millis("submitted_ms").alias("submitted_at"),
        (F.col("completed_ms") - F.col("submitted_ms")).alias("duration_ms"),
        F.when(F.col("ended"), F.col("result")).otherwise("unfinished").alias("result"),
        stage_count.alias("stages"),
        (stage_count - F.col("own_stages")).alias("reused_stages"),
        "tasks",
        "failed_tasks",
    )


def _array_max_or_zero(values: Column) -> Column:
    return F.coalesce(F.array_max(values), F.lit(0))


def _longest_paths(stages: Column, stage_ms: Column) -> Column:
    """For each stage, compute the maximum duration and maximum depth of the dependency paths ending at it.

    A stage depends only on lower ids, so id order is a topological order and one pass is enough.
    """

    def append_path(paths: Column, stage: Column) -> Column:
        stage_id = stage["stage_id"]
        parent_ids = stage["parents"]
        parent_paths = F.filter(
            paths,
            lambda path: (path["id"] < stage_id)
            & F.array_contains(parent_ids, path["id"]),
        )
        path = F.struct(
            stage_id.alias("id"),
            (
                _array_max_or_zero(parent_paths["ms"])
                + F.coalesce(stage_ms[stage_id], F.lit(0))
            ).alias("ms"),
            (_array_max_or_zero(parent_paths["depth"]) + 1).alias("depth"),
        )
        return F.array_append(paths, path)

    sorted_stages = F.array_sort(
        F.filter(stages, lambda stage: stage["stage_id"].isNotNull())
    )
    return F.aggregate(
        sorted_stages,
        F.array().cast("array<struct<id: bigint, ms: bigint, depth: int>>"),
        append_path,
    )


def job_critical_path(lines: DataFrame) -> DataFrame:
    """Compute each job's critical path: the longest chain of dependent stages, which more executors cannot shorten.

    A reused stage adds no time to later jobs. A job's entire DAG is logged on one line, so it is
    aggregated within a single row, and the collected stage durations are bounded by that line's size.
    """
    jobs = materialize(
        _first_per_job(event_logs.job_starts(lines), "stage_infos"), "jobs"
    )
    stage_durations = (
        event_logs.stage_completions(lines)
        .groupBy("app", "stage_id")
        .agg(F.sum("stage_ms").alias("ms"))
    )
    job_stage_durations = (
        _assign_stages_to_jobs(
            jobs.withColumn("stage_ids", F.col("stage_infos.stage_id"))
        )
        .join(stage_durations, ["app", "stage_id"])
        .groupBy(*_JOB_KEYS)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("stage_id", "ms"))).alias(
                "stage_ms"
            ),
            F.sum("ms").alias("ms"),
        )
    )
    paths = _longest_paths(F.col("stage_infos"), F.col("stage_ms"))
    return (
        jobs.join(job_stage_durations, _JOB_KEYS, "left")
        .withColumn("chains", paths)
        .select(
            *_JOB_KEYS,
            _array_max_or_zero(F.col("chains.ms")).alias("critical_path_ms"),
            _array_max_or_zero(F.col("chains.depth")).alias("depth"),
            F.coalesce("ms", F.lit(0)).alias("total_stage_ms"),
        )
    )
