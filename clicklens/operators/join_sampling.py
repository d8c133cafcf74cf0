"""Uniform sampling from a join that is too large to materialize.

Each draw picks a join key weighted by its number of output rows, then one row with that key from each side.
Each side is scanned twice. Only per-key counts and roughly as many rows as there are draws are shuffled, so
even a key with a third of all rows costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count
from clicklens.functions.draws import random_by_hash
from clicklens.operators.joins import count_join_rows, size_aware_join
from clicklens.sources.scratch import materialize, materialize_measured, release

ROW_DRAW = "row_draw"

_BLOCKS_OF_KEYS = 2**16


def _weighted_choice(
    draws: DataFrame,
    options: DataFrame,
    group_keys: Sequence[str],
    random_value: Column,
) -> DataFrame:
    """Add to each draw the columns of one of the ``options`` with the same ``group_keys``, sampled by ``weight``.

    Uses inverse CDF sampling: the options' cumulative weights, normalized to [0, 1], are sorted together
    with the draws' random values.
    """
    option_cols = [
        name for name in options.columns if name not in (*group_keys, "weight")
    ]
    group_window = Window.partitionBy(*group_keys)
    preceding_weight = F.sum("weight").over(group_window.orderBy(*option_cols)) - F.col(
        "weight"
    )
    lower_bound = preceding_weight.cast("double") / F.sum("weight").over(
        group_window
    ).cast("double")
    boundaries = options.select(
        *group_keys, lower_bound.alias("_at"), F.struct(*option_cols).alias("_option")
    )
    combined = boundaries.unionByName(
        draws.withColumn("_at", random_value), allowMissingColumns=True
    )
    running_window = group_window.orderBy("_at", "draw", "_option").rowsBetween(
        Window.unboundedPreceding, 0
    )
    forward_filled = combined.withColumn(
        "_option", F.last("_option", ignorenulls=True).over(running_window)
    )
    return forward_filled.filter(F.isnotnull("draw")).select(
        *draws.columns, "_option.*"
    )


def _sample_join_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], n: int, seed: int
) -> tuple[DataFrame, int]:
    """Sample a block of keys, then a key within it, for each ``draw``. Includes the key's row count on each side."""
    pair_count = F.col("left_rows").cast("decimal(19, 0)") * F.col("right_rows")
    block = F.pmod(F.xxhash64(*keys), F.lit(_BLOCKS_OF_KEYS))
    key_weights = (
        count_join_rows(left, right, keys)
        .drop("join_rows")
        .withColumns({"weight": pair_count, "_block": block})
    )
    key_weights, metrics = materialize_measured(
        key_weights, "key-weights", keys=row_count()
    )
    n = n if metrics["keys"] else 0

    draws = left.sparkSession.range(1, n + 1).select(
        F.col("id").cast("int").alias("draw")
    )
    block_weights = key_weights.groupBy("_block").agg(F.sum("weight").alias("weight"))
    sampled_blocks = _weighted_choice(
        draws, block_weights, [], random_by_hash(seed, F.lit("block"), "draw")
    )
    candidate_keys = key_weights.join(
        F.broadcast(sampled_blocks.select("_block").distinct()), "_block", "left_semi"
    )
    sampled_keys = materialize(
        _weighted_choice(
            sampled_blocks,
            candidate_keys,
            ["_block"],
            random_by_hash(seed, F.lit("key"), "draw"),
        ),
        "draws",
    )
    release(key_weights)
    return sampled_keys, n


def _sample_rows_per_key(
    draws: DataFrame, rows: DataFrame, keys: Sequence[str], size: str, seed: int
) -> DataFrame:
    """For each draw, sample one of its key's ``size`` rows uniformly with replacement.

    Each draw picks a row index within its key. If d distinct indices are picked, any d rows in random order
    can represent them, so those with the lowest ``row_draw`` are used. These are pre-filtered during the scan.
    """
    key_window = Window.partitionBy(*keys)
    row_index = F.pmod(F.xxhash64(F.lit(seed), F.lit(size), "draw"), F.col(size))
    ranked_draws = draws.select(
        "draw",
        *keys,
        size,
        F.dense_rank().over(key_window.orderBy(row_index)).alias("_rank"),
    )
    # Oversample so that the probability of too few rows passing the filter is below 10**-20 per key.
    required_rows = F.max("_rank")
    thresholds = ranked_draws.groupBy(*keys).agg(
        ((required_rows + 10 * F.sqrt(required_rows) + 50) / F.max(size)).alias(
            "_limit"
        )
    )
    candidates = size_aware_join(rows, thresholds, keys).filter(
        F.col(ROW_DRAW) < F.col("_limit")
    )
    ranked_rows = candidates.withColumn(
        "_rank", F.row_number().over(key_window.orderBy(ROW_DRAW))
    )
    value_cols = [name for name in rows.columns if name not in (*keys, ROW_DRAW)]
    return ranked_draws.join(ranked_rows, [*keys, "_rank"]).select(
        "draw", *keys, *value_cols
    )


def sample_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], n: int, seed: int = 0
) -> DataFrame:
    """Sample ``n`` rows from ``left.join(right, keys)`` independently and uniformly, with replacement.

    The result has ``draw`` (1 to ``n``), the join keys, and the other columns of both sides, whose names must
    differ. It is empty if the join is empty. Null keys never match and duplicate rows count separately.

    Both sides need a ``row_draw`` column that is uniform in [0, 1) and independent across rows, such as one from
    ``random_by_row_position``. The same seed and ``row_draw`` values give the same sample regardless of partitioning.
    """
    if n < 0:
        raise ValueError(f"cannot draw {n} pairs")
    draws, expected_count = _sample_join_keys(left, right, keys, n, seed)
    left_sample = _sample_rows_per_key(draws, left, keys, "left_rows", seed)
    pairs = left_sample.join(
        _sample_rows_per_key(draws, right, keys, "right_rows", seed).drop(*keys), "draw"
    )
    sample, metrics = materialize_measured(pairs, "pairs", rows=row_count())
    release(draws)
    if metrics["rows"] != expected_count:
        raise ValueError(
            f"only {metrics['rows']} of {n} draws found their rows; is {ROW_DRAW} uniform in [0, 1)?"
        )
    return sample
