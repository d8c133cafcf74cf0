"""Detection of hot keys, which have too many rows for a single task."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count

# Session config key and default for the row count at or below which a key is never hot.
ROWS_PER_SALT_SETTING = "spark.clicklens.rowsPerPiece"
DEFAULT_ROWS_PER_SALT = 25_000

_SAMPLED_ROWS_PER_SALT = 50
_SALTS_PER_SHUFFLE_PARTITION = 4


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_salts(spark: SparkSession) -> int:
    """Return the maximum number of salts per key, enough to spread it evenly over the shuffle partitions."""
    return _SALTS_PER_SHUFFLE_PARTITION * shuffle_partitions(spark)


def get_rows_per_salt(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT)))


def _key_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    columns_sql = ", ".join(f"`{key}`" for key in keys)
    hashes_sql = ", ".join(f"{value}L" for value in hashes)
    return F.expr(f"xxhash64({columns_sql}) IN ({hashes_sql})")


@dataclass(frozen=True)
class HotKeys:
    """The number of salts to use for each hot key of a table.

    A key is hot if its row count exceeds both a quarter of the average shuffle partition size and
    ``get_rows_per_salt``. There are therefore fewer than four hot keys per partition regardless of table
    size, and the list is never truncated. It affects only how work is distributed, never the results. Keys
    are identified by hash, so a collision merely salts a key unnecessarily.
    """

    pieces: dict[int, int] = field(default_factory=dict)

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], fan_out: int = 1) -> "HotKeys":
        """Eagerly sample the key columns to find the keys with too many rows for a single salt.

        ``fan_out`` divides the target rows per salt, for rows that are expensive to process.
        """
        rows_per_salt = max(1, get_rows_per_salt(df.sparkSession) // fan_out)
        fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_salt)
        sample = df.select(*keys).sample(fraction=fraction, seed=0)
        key_counts = sample.groupBy(F.xxhash64(*keys).alias("key")).agg(
            (row_count() / fraction).alias("rows")
        )
        return cls._above(key_counts, rows_per_salt, fan_out)

    @classmethod
    def from_sizes(
        cls, key_counts: DataFrame, keys: Sequence[str], count_col: str
    ) -> "HotKeys":
        """Find the hot keys from a table with one row per key and its row count in ``count_col``."""
        hashed = key_counts.select(
            F.xxhash64(*keys).alias("key"), F.col(count_col).alias("rows")
        )
        return cls._above(hashed, get_rows_per_salt(key_counts.sparkSession))

    @classmethod
    def _above(
        cls, key_counts: DataFrame, min_rows: int, fan_out: int = 1
    ) -> "HotKeys":
        max_salts = get_max_salts(key_counts.sparkSession)
        grand_total = key_counts.agg(
            F.lit(None).cast("long").alias("key"), F.sum("rows").alias("rows")
        )
        # At most max_salts * fan_out keys can exceed the threshold, so the limit never drops a hot key.
        largest = (
            key_counts.unionByName(grand_total)
            .filter(F.col("rows") > min_rows)
            .orderBy(F.desc("rows"))
        )
        top_counts = dict(largest.limit(max_salts * fan_out + 1).collect())
        threshold = max(min_rows, top_counts.pop(None, 0) / (max_salts * fan_out))
        return cls(
            {
                key: min(max_salts, math.ceil(count / threshold))
                for key, count in top_counts.items()
                if count > threshold
            }
        )

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def contains(self, keys: Sequence[str]) -> Column:
        return _key_hash_in(keys, self.pieces) if self.pieces else F.lit(False)

    def pieces_of(self, keys: Sequence[str]) -> Column:
        """Return each row's salt count, rounded up to a power of two so that it takes only a few set lookups."""
        hashes_by_count = defaultdict(list)
        for key_hash, count in self.pieces.items():
            hashes_by_count[1 << (count - 1).bit_length()].append(key_hash)
        return F.coalesce(
            *(
                F.when(_key_hash_in(keys, hashes), count)
                for count, hashes in hashes_by_count.items()
            ),
            F.lit(1),
        )
