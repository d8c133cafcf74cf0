"""Change point detection: split series into constant-mean phases by minimising penalised squared error.

Finding optimal change points is a sequential search that windows and joins cannot express, so each series is
solved with NumPy in a single task. The task holds two numbers per point, and runtime is close to linear.
"""

import math
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType

from clicklens.sources.schemas import build_schema

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Costs within this fraction of a series' sum of squares are treated as tied, to allow for rounding error.
_TIE_TOLERANCE = 1e-12


def find_change_points(values: np.ndarray, penalty: float) -> list[int]:
    """Return the indices where new phases start, minimising squared error plus ``penalty`` per change point.

    Ties are broken by fewer phases, then earlier change points. Uses optimal partitioning with functional
    pruning (Maidstone et al., 2017): a candidate boundary is pruned once it cannot be optimal for any phase
    mean. The series is processed in reverse, so the earliest change point is resolved first.
    """
    series = (values - np.median(values))[::-1]
    cum_sums, cum_squares = (
        np.concatenate([[0], np.cumsum(terms)]) for terms in (series, series**2)
    )
    tolerance = _TIE_TOLERANCE * cum_squares[-1]
    if not tolerance:
        return []
    best_cost = np.zeros(len(cum_sums))
    num_phases = np.zeros(len(cum_sums), int)
    backpointers = np.zeros(len(cum_sums), int)
    # A boundary can only be optimal for means in [low, high], outside the interval where an earlier one dominates it.
    low, high, dominated_low, dominated_high = (
        np.full(len(cum_sums), bound) for bound in (-np.inf, np.inf, np.inf, -np.inf)
    )
    candidates = np.array([0])
    for end in range(1, len(cum_sums)):
        sizes = end - candidates
        means = (cum_sums[end] - cum_sums[candidates]) / sizes
        costs = best_cost[candidates] + (
            cum_squares[end] - cum_squares[candidates] - sizes * means**2
        )
        tied = np.flatnonzero(costs <= costs.min() + tolerance)[::-1]
        best = tied[num_phases[candidates[tied]].argmin()]
        best_cost[end], num_phases[end], backpointers[end] = (
            costs[best] + penalty,
            num_phases[candidates[best]] + 1,
            candidates[best],
        )
        dominated_radius = math.sqrt(max(0, penalty - 2 * tolerance) / sizes[best])
        dominated_low[end], dominated_high[end] = (
            means[best] - dominated_radius,
            means[best] + dominated_radius,
        )

        cost_margin = best_cost[end] + 2 * tolerance - costs
        radius = np.sqrt(np.maximum(cost_margin, 0) / sizes)
        low[candidates] = lows = np.maximum(low[candidates], means - radius)
        high[candidates] = highs = np.minimum(high[candidates], means + radius)
        is_viable = (
            (cost_margin >= 0)
            & (lows <= highs)
            & (
                (lows <= dominated_low[candidates])
                | (highs >= dominated_high[candidates])
            )
        )
        candidates = np.append(candidates[is_viable], end)

    change_points, boundary = [], backpointers[-1]
    while boundary:
        change_points.append(len(values) - int(boundary))
        boundary = backpointers[boundary]
    return change_points


def noise_penalty(values: np.ndarray, penalty_factor: float) -> float:
    """Return ``penalty_factor`` * ln(n) * the mean squared successive difference, which is robust to level shifts."""
    return (
        penalty_factor
        * math.log(len(values))
        * float(np.square(np.diff(values)).sum())
        / max(1, len(values) - 1)
    )


def with_phase(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    penalty_factor: float,
) -> DataFrame:
    """Add a 1-based ``phase`` within each series identified by ``keys``. ``order_col`` must be unique per series."""
    if penalty_factor < 0:
        raise ValueError(f"a penalty cannot be negative, unlike {penalty_factor}")

    def assign_phases(series: pa.Table) -> pa.Table:
        series = series.sort_by(order_col)
        values = series[value_col].to_numpy().astype(float)
        change_points = find_change_points(
            values, noise_penalty(values, penalty_factor)
        )
        phases = np.searchsorted(change_points, np.arange(len(values)), "right") + 1
        return series.append_column("phase", pa.array(phases, pa.int32()))

    return df.groupBy(*keys).applyInArrow(
        assign_phases, build_schema(*df.schema, phase=IntegerType())
    )
