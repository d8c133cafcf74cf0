"""Joins for skewed keys and for lookup tables.

Adaptive query execution splits a skewed join partition only when both sides come straight from a
shuffle, and detects skew by input bytes. That misses joins with an aggregate on one side and keys
with small input but huge output, so these operators salt hot keys explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count, total
from clicklens.operators.hot_keys import HotKeys
from clicklens.sources.scratch import materialize_measured

MAX_BROADCAST_BYTES = 32 * 2**20
SALT_COLUMN = "_piece"

_NUM_STREAM_SALTS = 16
_BROADCAST_BYTES_PER_ROW = 64


def add_salt(rows: DataFrame, num_salts: Column) -> DataFrame:
    """Assign each row a deterministic salt in ``[0, num_salts)``.

    Including the partition id spreads exact duplicates too. Unlike with a random salt, a task retried
    after executor loss assigns the same salts. Map columns are excluded because Spark cannot hash them.
    """
    hashable_cols = [name for name, dtype in rows.dtypes if "map<" not in dtype]
    salt = F.pmod(
        F.hash(*hashable_cols).cast("long") + F.spark_partition_id(), num_salts
    )
    return rows.withColumn(
        SALT_COLUMN, F.when(num_salts > 1, salt).otherwise(0).cast("int")
    )


def replicate_across_salts(rows: DataFrame, num_salts: Column) -> DataFrame:
    """Replicate each row once for every salt of its key."""
    return rows.withColumn(SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1)))


def salted_join(
    large: DataFrame, other: DataFrame, keys: Sequence[str], how: str, num_salts: Column
) -> DataFrame:
    """Join on ``keys`` plus a salt. ``num_salts`` may depend only on the keys; ``other`` must not be the preserved side."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the unmatched rows of the replicated side"
        )
    return (
        add_salt(large, num_salts)
        .join(replicate_across_salts(other, num_salts), [*keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def skew_join(
    large: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return ``large.join(other, keys, how)``, salting the hot keys of ``large`` to spread them over many tasks.

    Unless ``hot`` is given, this eagerly samples the key columns of ``large``. Only the rows of
    ``other`` that have a hot key are replicated. Without hot keys, this is a regular join.
    """
    if hot is None:
        hot = HotKeys.of(large, keys)
    if not hot:
        return large.join(other, list(keys), how)
    other_cast = other.withColumns(
        {
            key: F.col(key).cast(large.schema[key].dataType.simpleString())
            for key in keys
        }
    )
    return salted_join(large, other_cast, keys, how, hot.pieces_of(keys))


def size_aware_join(
    large: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize ``other`` and broadcast join it if it is small; otherwise salt the hot keys of ``large``."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _BROADCAST_BYTES_PER_ROW
    other, metrics = materialize_measured(other, "lookup", bytes=F.sum(row_bytes))
    if metrics["bytes"] <= MAX_BROADCAST_BYTES:
        return large.join(F.broadcast(other), list(keys), how)
    return skew_join(large, other, keys, how)


def count_join_rows(
    left: DataFrame, right: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows an inner join would produce, grouped by ``keys`` and the left side's ``by`` columns.

    ``left_rows`` and ``right_rows`` count the matching input rows, and ``join_rows`` the output rows.
    """
    left_counts = left.groupBy(*keys, *by).agg(row_count().alias("left_rows"))
    right_counts = right.groupBy(*keys).agg(row_count().alias("right_rows"))
    return left_counts.join(right_counts, list(keys)).withColumn(
        "join_rows", F.col("left_rows") * F.col("right_rows")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner, left, semi and anti joins."""
    renamed = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    conditions = [F.col(key).eqNullSafe(F.col(f"_right_{key}")) for key in keys]
    return left.join(renamed, conditions, how).drop(*(f"_right_{key}" for key in keys))


class LookupTable:
    """A dimension table that is broadcast only if it is small. Its size is estimated once."""

    def __init__(self, rows: DataFrame, key: str, max_bytes: int = MAX_BROADCAST_BYTES):
        self._rows, self._key = rows, key
        (size_bytes,) = rows.agg(
            total(F.octet_length(F.to_json(F.struct(*rows.columns))))
        ).first()
        self.is_small = size_bytes <= max_bytes

    def add_to(self, facts: DataFrame, on: str, **columns: Column) -> DataFrame:
        """Add ``columns``, computed from the dimension row whose key equals ``on``, or null if there is no match."""
        dimension = self._rows.select(
            F.col(self._key).alias(on),
            *(value.alias(name) for name, value in columns.items()),
        )
        if self.is_small:
            return facts.join(F.broadcast(dimension), on, "left")
        if facts.isStreaming:
            return salted_join(facts, dimension, [on], "left", F.lit(_NUM_STREAM_SALTS))
        return skew_join(facts, dimension, [on], "left")
