"""Iceberg cube: aggregate over all combinations of dimensions, keeping only segments that meet a minimum support."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.operators.joins import size_aware_join
from clicklens.sources.scratch import materialize_measured, release


def is_dimension_fixed(index: int) -> Column:
    """Return whether the dimension at ``index`` is in a segment's grouping set."""
    return F.getbit("fixed", F.lit(index)) == 1


def _roll_up(
    cells: DataFrame, dimensions: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` grouped by the dimensions in the ``fixed`` bitmask, setting the other dimensions to null."""
    group_cols = (
        F.when(is_dimension_fixed(index), F.col(name)).alias(name)
        for index, name in enumerate(dimensions)
    )
    return cells.groupBy("fixed", *group_cols).agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def iceberg_cube(
    df: DataFrame,
    dimensions: Sequence[str],
    measures: Mapping[str, Column],
    min_share: float,
) -> tuple[DataFrame, dict[str, int]]:
    """Return the segments containing at least ``min_share`` of the rows, along with the grand totals.

    A segment groups by one or more ``dimensions``, treating null as a value. Bit i of ``fixed`` is set if it groups
    by dimension i; the others are null. Each segment has a ``rows`` count and the sums of the ``measures``.

    A segment cannot be more frequent than any of its dimension values. The first scan therefore finds the frequent
    values (at most 1 / ``min_share`` per dimension), and the second prunes all others before grouping. This avoids
    shuffling or expanding rare combinations, which make up nearly all of a full cube.
    """
    if not 0 <= min_share <= 1:
        raise ValueError(f"a share lies between 0 and 1, unlike {min_share}")
    measure_names = ["rows", *measures]
    facts = df.select(
        *dimensions,
        F.lit(1).alias("rows"),
        *(value.alias(name) for name, value in measures.items()),
    )

    exploded = facts.withColumn(
        "fixed", F.explode(F.lit([1 << bit for bit in range(len(dimensions))]))
    )
    total_exprs = {
        name: F.sum(F.when(F.col("fixed") == 1, F.col(name))) for name in measure_names
    }
    marginals, totals = materialize_measured(
        _roll_up(exploded, dimensions, measure_names), "values", **total_exprs
    )
    is_frequent = F.col("rows") >= math.ceil(Fraction(str(min_share)) * totals["rows"])

    tagged = facts.withColumn("fixed", F.lit(0))
    for bit, name in enumerate(dimensions):
        join_key = F.struct(name).alias("_value")
        frequent_values = marginals.filter(
            is_frequent & (F.col("fixed") == 1 << bit)
        ).select(join_key, F.col("fixed").alias("_bit"))
        joined = size_aware_join(
            tagged.select("*", join_key), frequent_values, ["_value"], "left"
        )
        tagged = joined.withColumn(
            "fixed", F.col("fixed") + F.coalesce("_bit", F.lit(0))
        ).drop("_value", "_bit")
    release(marginals)

    cells = _roll_up(tagged.filter(F.col("fixed") > 0), dimensions, measure_names)
    submasks = F.filter(
        F.sequence(F.lit(1), "fixed"),
        lambda mask: mask.bitwiseOR(F.col("fixed")) == F.col("fixed"),
    )
    return (
        _roll_up(
            cells.withColumn("fixed", F.explode(submasks)), dimensions, measure_names
        ).filter(is_frequent),
        totals,
    )
