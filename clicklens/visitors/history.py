"""Slowly changing dimension (SCD Type 2) of each visitor's region, operating system and browser."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.aggregates import min_row
from clicklens.operators.sequences import with_time_block
from clicklens.sources.scratch import materialize

STATE_COLUMNS = ("region_id", "os", "user_agent")

_BLOCK_KEYS = ["user_id", "block"]


def _runs_within_blocks(hits: DataFrame) -> DataFrame:
    """Collapse hits into numbered runs of equal ``state`` per time block. A block's last run has null ``valid_to``."""
    valid_hits = hits.select("user_id", "event_time", *STATE_COLUMNS).dropna(
        subset=["user_id", "event_time"]
    )
    hits_with_block = with_time_block(
        valid_hits, ["user_id"], F.unix_micros("event_time")
    )
    states = hits_with_block.groupBy(*_BLOCK_KEYS, "event_time").agg(
        min_row(STATE_COLUMNS).alias("state")
    )

    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("event_time")
    state_changed = ~F.col("state").eqNullSafe(F.lag("state").over(block_window))
    numbered = states.withColumn("changes", state_changed).withColumn(
        "run", F.count_if("changes").over(block_window)
    )
    runs = numbered.groupBy(*_BLOCK_KEYS, "run", "state").agg(
        F.min("event_time").alias("valid_from"), F.max("event_time").alias("last_seen")
    )
    return runs.withColumn(
        "valid_to",
        F.lead("valid_from").over(Window.partitionBy(*_BLOCK_KEYS).orderBy("run")),
    )


def visitor_history(hits: DataFrame) -> DataFrame:
    """Return one row per period of unchanged visitor state, with ``version`` starting at 1.

    ``valid_from`` is inclusive, and ``valid_to`` is exclusive and null for the current version. ``last_seen`` is
    the time of the period's last hit. State comparison is null-safe. If several states share a timestamp, the
    smallest is used, with nulls last. Hits with a null ``user_id`` or ``event_time`` are ignored.

    The ID shared by all cookieless visitors is a hot key whose state changes at nearly every hit. Runs are therefore
    computed per time block, and only each block's first and last runs are merged and versioned across blocks.
    """
    runs = materialize(_runs_within_blocks(hits), "runs")
    is_first = F.col("run") == 1
    is_last = F.isnull("valid_to")

    user_window = Window.partitionBy("user_id").orderBy("valid_from")
    state_unchanged = F.col("state").eqNullSafe(F.lag("state").over(user_window))
    new_periods = F.when(is_first, (~state_unchanged).cast("long")).otherwise(
        F.col("run") - 1
    )
    valid_to = F.coalesce("valid_to", F.lead("valid_from").over(user_window))
    boundary_runs = (
        runs.filter(is_first | is_last)
        .withColumns({"new_periods": new_periods, "valid_to": valid_to})
        .withColumn("version", F.sum("new_periods").over(user_window))
    )
    merged_runs = boundary_runs.groupBy("user_id", "version", "state").agg(
        F.min("valid_from").alias("valid_from"),
        F.max_by("valid_to", "valid_from").alias("valid_to"),
        F.max("last_seen").alias("last_seen"),
    )
    version_offsets = boundary_runs.filter(is_first).select(
        *_BLOCK_KEYS, (F.col("version") - 1).alias("earlier")
    )
    interior_runs = (
        runs.filter(~is_first & ~is_last)
        .join(version_offsets, _BLOCK_KEYS)
        .withColumn("version", F.expr("earlier + run"))
    )
    return merged_runs.unionByName(interior_runs.select(*merged_runs.columns)).select(
        "user_id",
        F.col("version").cast("int"),
        *(F.col("state")[name].alias(name) for name in STATE_COLUMNS),
        "valid_from",
        "valid_to",
        "last_seen",
    )
