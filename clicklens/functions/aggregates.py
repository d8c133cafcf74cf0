"""Aggregate expressions that support map-side partial aggregation with fixed-size state per group."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def row_count() -> Column:
    return F.count(F.lit(1))


def min_row(columns: Sequence[str]) -> Column:
    """Return a struct with the ``columns`` of the first row when sorted by those columns, nulls last."""
    sort_keys = [
        key
        for name in columns
        for key in (F.isnull(name).alias(f"{name}_is_null"), F.col(name))
    ]
    return F.min(F.struct(*sort_keys))


def most_frequent(value: Column, occurrences: Column) -> Column:
    """Return the most frequent non-null value, choosing the lowest on ties. Expects one pre-counted row per value."""
    return F.min(
        F.when(value.isNotNull(), F.struct(-occurrences, value.alias("value")))
    )["value"]


def array_median(values: Column) -> Column:
    """Return the median of a small numeric array, or null if it is empty."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2
