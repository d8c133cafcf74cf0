"""Stage-level data lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.aggregates import total
from clicklens.operators.graphs import compute_reachable_totals
from clicklens.sources import event_logs
from clicklens.sources.scratch import materialize

_STAGE_KEYS = ["app", "stage_id"]
_METRIC_COLUMNS = ["input_bytes", "shuffle_write_bytes"]


def stage_lineage(lines: DataFrame) -> DataFrame:
    """Return each declared or completed stage with its transitive upstream input, across jobs.

    ``source_bytes`` is the input read by the stage and its ``ancestors``, each counted once even if reachable by
    several paths. An ``inflation`` above 1 means the stage shuffled more than that; it is null if there is no input.
    Only successful tasks are counted, and a parent is included only if it is a known stage with a lower id.
    """
    stage_parents = materialize(event_logs.stage_parents(lines).distinct(), "mentions")
    successful_tasks = event_logs.task_ends(lines).filter(~F.col("failed"))
    stage_metrics = successful_tasks.groupBy(*_STAGE_KEYS).agg(
        *(total(name).alias(name) for name in _METRIC_COLUMNS)
    )
    stages = materialize(
        stage_parents.select(*_STAGE_KEYS)
        .distinct()
        .join(stage_metrics, _STAGE_KEYS, "left")
        .fillna(0, _METRIC_COLUMNS),
        "stages",
    )

    nodes = stages.select(*_STAGE_KEYS, "input_bytes").toDF("app", "node", "weight")
    edges = stage_parents.filter(F.col("parent_id") < F.col("stage_id")).toDF(
        "app", "source", "target"
    )
    upstream_totals = compute_reachable_totals(nodes, edges, ["app"]).toDF(
        *_STAGE_KEYS, "ancestors", "source_bytes"
    )
    inflation = F.try_divide("shuffle_write_bytes", "source_bytes").alias("inflation")
    return stages.join(upstream_totals, _STAGE_KEYS).select(
        *_STAGE_KEYS, "ancestors", *_METRIC_COLUMNS, "source_bytes", inflation
    )
