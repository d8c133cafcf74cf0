"""Detect performance regressions after tuning by comparing an application's consecutive runs per job group."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.aggregates import total
from clicklens.operators.joins import size_aware_join
from clicklens.operators.ranking import with_position
from clicklens.runs.jobs import job_durations
from clicklens.runs.tasks import stage_groups
from clicklens.sources import event_logs
from clicklens.sources.outputs import write_output
from clicklens.sources.scratch import temporary_copies

_METRIC_COLUMNS = ["shuffle_write_bytes", "spill_bytes"]


def _changed_settings(current_col: str, previous_col: str) -> Column:
    """Return the sorted names of changed, added or removed settings, or null if either run logged no settings."""
    symmetric_diff = F.array_except(
        F.array_union(current_col, previous_col),
        F.array_intersect(current_col, previous_col),
    )
    return F.array_join(F.sort_array(F.array_distinct(symmetric_diff["key"])), ",")


def pair_consecutive_runs(lines: DataFrame) -> DataFrame:
    """Pair each ``app`` with the ``previous_app`` of the same name and list the ``changed_settings``.

    Runs are ordered by start time, then id; those without a name or start time are excluded. Row numbers are
    assigned over sorted range partitions, so no single task receives all runs with the same name.
    """
    runs = event_logs.run_settings(lines).dropna(subset=["app_name", "start_ms"])
    numbered_runs = with_position(
        runs, [F.col("app_name"), F.col("start_ms"), F.col("app")]
    )
    previous_runs = numbered_runs.selectExpr(
        "position + 1 AS position",
        "app_name",
        "app AS previous_app",
        "settings AS previous",
    )
    changed_settings = _changed_settings("settings", "previous").alias(
        "changed_settings"
    )
    return numbered_runs.join(previous_runs, ["position", "app_name"]).select(
        "app", "app_name", "previous_app", changed_settings
    )


def _compute_job_group_metrics(lines: DataFrame) -> DataFrame:
    """Sum duration and bytes per ``run`` and job group. Tasks of stages not in any job form a group with no jobs."""
    stage_keys = ["app", "stage_id"]
    sums = [F.sum(name).alias(name) for name in _METRIC_COLUMNS]
    stage_metrics = (
        event_logs.task_ends(lines)
        .groupBy(*stage_keys)
        .agg(*sums)
        .join(stage_groups(lines), stage_keys, "left")
    )
    jobs_and_stages = job_durations(lines).unionByName(
        stage_metrics, allowMissingColumns=True
    )
    groups = jobs_and_stages.groupBy(F.col("app").alias("run"), "job_group")
    return groups.agg(
        F.count("job_id").alias("jobs"), F.sum("duration_ms").alias("group_ms"), *sums
    )


def compare_with_previous(lines: DataFrame) -> DataFrame:
    """Compare consecutive runs, with one row per job group (including null) in which either run had a job.

    ``group_ms`` is the total duration of completed jobs, or null if there are none. ``slowdown`` is its ratio to
    the previous run's value, if both are positive. Byte totals include failed tasks and are 0 if there are no tasks.
    Unfinished runs are included.
    """
    run_id = F.explode(F.array("app", "previous_app")).alias("run")
    paired_metrics = size_aware_join(
        _compute_job_group_metrics(lines),
        pair_consecutive_runs(lines).select("*", run_id),
        ["run"],
    )

    def aggregate_both_runs(name: str, agg_func) -> list[Column]:
        current, previous = (
            agg_func(F.when(F.col("run") == F.col(app_col), F.col(name)))
            for app_col in ("app", "previous_app")
        )
        return [current.alias(name), previous.alias(f"previous_{name}")]

    current_ms, previous_ms = aggregate_both_runs("group_ms", F.sum)
    comparison = paired_metrics.groupBy(
        "app", "job_group", "app_name", "previous_app"
    ).agg(
        current_ms,
        previous_ms,
        F.when((current_ms > 0) & (previous_ms > 0), current_ms / previous_ms).alias(
            "slowdown"
        ),
        *(
            column
            for name in _METRIC_COLUMNS
            for column in aggregate_both_runs(name, total)
        ),
        F.any_value("changed_settings").alias("changed_settings"),
        F.sum("jobs").alias("jobs"),
    )
    return comparison.filter(F.col("jobs") > 0).drop("jobs")


def run(spark: SparkSession, logs: str, output: str) -> DataFrame:
    """Compare the runs in the rolling logs under ``logs`` and replace the table at ``output`` with the result."""
    with temporary_copies():
        return write_output(
            compare_with_previous(event_logs.read_log_folders(spark, logs)), output
        )
