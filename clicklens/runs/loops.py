"""Iteration durations and trends for loops of numbered job groups, such as ``sweep_17``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.aggregates import min_row, row_count
from clicklens.operators.change_points import with_phase
from clicklens.operators.groups import aggregate_with_median
from clicklens.runs.jobs import timed_jobs
from clicklens.sources.scratch import materialize

PHASE_PENALTY = 1.5

_LOOP_KEYS = ["app", "loop_name"]
_NUMBERED_GROUP_PATTERN = r"(?s)\A(.*)_([0-9]+)\z"


def loop_iterations(lines: DataFrame) -> DataFrame:
    """Return each loop ``iteration`` with its ``jobs`` count and ``ms`` from first job start to last job end.

    Leading zeros in iteration numbers are ignored. Only jobs with both a logged start and end are included.
    """
    name, number = (
        F.regexp_extract("job_group", _NUMBERED_GROUP_PATTERN, group_index)
        for group_index in (1, 2)
    )
    numbered_jobs = timed_jobs(lines).withColumns(
        {"loop_name": name, "iteration": number.try_cast("long")}
    )
    iterations = numbered_jobs.filter(F.isnotnull("iteration")).groupBy(
        *_LOOP_KEYS, "iteration"
    )
    return iterations.agg(
        row_count().alias("jobs"),
        (F.max("completed_ms") - F.min("submitted_ms")).alias("ms"),
    )


def loop_trends(lines: DataFrame) -> DataFrame:
    """Summarise iteration durations per loop to show whether it is slowing down.

    ``first_ms`` far above ``median_ms`` reflects cache warm-up. A positive ``slope_ms``, the least-squares increase
    per iteration, suggests growing lineage or cache eviction. The slope is null for a single iteration.
    """
    aggregates = [
        row_count().alias("iterations"),
        F.sum("jobs").alias("jobs"),
        F.sum("ms").alias("total_ms"),
        min_row(["iteration", "ms"])["ms"].alias("first_ms"),
        F.max("ms").alias("max_ms"),
        F.regr_slope("ms", "iteration").alias("slope_ms"),
    ]
    return aggregate_with_median(
        materialize(loop_iterations(lines), "loops"),
        _LOOP_KEYS,
        "ms",
        "median_ms",
        aggregates,
    )


def loop_phases(lines: DataFrame, penalty: float = PHASE_PENALTY) -> DataFrame:
    """Split each loop into phases of stable iteration duration, to show when an executor or a cache was lost.

    Durations are compared as ln(1 + ms), so a doubling has the same weight in fast and slow loops. A change point
    must reduce the cost by ``penalty`` * ln(iterations) * the loop's noise level. Every iteration belongs to exactly
    one phase, even in a single-iteration loop, and gaps in iteration numbers are ignored.
    """
    log_durations = loop_iterations(lines).select(
        *_LOOP_KEYS, "iteration", "ms", F.log1p("ms").alias("pace")
    )
    phases = with_phase(
        log_durations, _LOOP_KEYS, "iteration", "pace", penalty
    ).groupBy(*_LOOP_KEYS, "phase")
    return phases.agg(
        F.min("iteration").alias("first_iteration"),
        F.max("iteration").alias("last_iteration"),
        row_count().alias("iterations"),
        F.avg("ms").alias("avg_ms"),
    )
