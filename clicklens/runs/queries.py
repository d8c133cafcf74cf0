"""Entry points that run the event log reports on a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.runs import (
    diagnosis,
    jobs,
    lineage,
    loops,
    machines,
    overheads,
    regressions,
    storage,
    tasks,
)
from clicklens.sources import tables


def _union_log_reports(
    spark: SparkSession, data_dir: str, report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a report per log table, as their line ids are unrelated, and union the results with ``table_name`` first."""
    app_report, loop_report = (
        report(tables.load(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("app_log_lines", "loop_log_lines")
    )
    return app_report.unionByName(loop_report)


def event_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise input, shuffle, spill and task skew per application and job group."""
    return tasks.event_log_summary(tables.log_lines(spark, data_dir))


def stage_task_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the slowest task of each stage with the median task."""
    return tasks.stage_task_skew(tables.log_lines(spark, data_dir))


def executor_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise workload, garbage collection, spill and failures per executor."""
    return tasks.executor_load(tables.log_lines(spark, data_dir))


def task_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each application's peak task concurrency and the utilisation of those cores."""
    return tasks.task_concurrency(tables.log_lines(spark, data_dir))


def compare_run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare an application's run time, shuffle and spill under different settings."""
    return tasks.compare_run_settings(tables.log_lines(spark, data_dir))


def job_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each job with its group, duration, outcome, reused stages and failed tasks."""
    return jobs.job_timeline(tables.log_lines(spark, data_dir))


def job_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's critical path, the longest chain of dependent stages."""
    return jobs.job_critical_path(tables.log_lines(spark, data_dir))


def cached_storage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak and final memory and disk usage for each cached dataset."""
    return storage.cached_storage_usage(tables.log_lines(spark, data_dir))


def diagnose_slow_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the likely bottleneck of each slow run and the setting to change."""
    return diagnosis.diagnose_slow_runs(tables.log_lines(spark, data_dir))


def idle_between_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report executor idle time between jobs for each application."""
    return overheads.idle_between_jobs(tables.log_lines(spark, data_dir))


def loop_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report iteration duration and its trend for each loop of numbered job groups."""
    return _union_log_reports(spark, data_dir, loops.loop_trends)


def loop_phases(
    spark: SparkSession, data_dir: str, penalty: float = loops.PHASE_PENALTY
) -> DataFrame:
    """Split each loop of numbered job groups into phases of stable iteration duration."""
    return _union_log_reports(
        spark, data_dir, lambda lines: loops.loop_phases(lines, penalty)
    )


def run_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run with the application's previous run by job group, and list the settings that changed."""
    return regressions.compare_with_previous(tables.log_lines(spark, data_dir))


def task_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failed tasks and wasted time by reason and error message."""
    return overheads.task_failure_causes(tables.log_lines(spark, data_dir))


def stage_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stage's upstream input and the ratio of its shuffle output to that input."""
    return lineage.stage_lineage(tables.log_lines(spark, data_dir))


def slow_executors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each executor's time per byte relative to the other executors on the same stages."""
    return machines.slow_executors(tables.log_lines(spark, data_dir))
