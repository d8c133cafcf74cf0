"""A merge-on-read table updated by appending deltas, so update cost scales with the size of the change."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from clicklens.operators.joins import size_aware_join
from clicklens.sources.schemas import build_schema
from clicklens.sources.versioned import VersionedTable

COPIES = "copies"

_SHARD = "shard"
_NUM_SHARDS = 2**16
# Above this many shards, a filter prunes too few Parquet pages to be worthwhile.
_MAX_LISTED_SHARDS = 1_000
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "false",
}


class ChangeLog:
    """A log of additive ``measures`` grouped by ``keys``. A row whose measures all sum to 0 is treated as deleted.

    With the single default measure, the log acts as a set of rows: 1 inserts a row and -1 deletes it. Deltas
    are summed on read, and a partition is compacted on disk once it has accumulated many of them.

    If ``owner`` names a subset of the keys, files are sorted by a hash of those columns. Looking up a few
    owners then reads roughly one Parquet page per write, regardless of partition size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: StructType,
        partition_by: str,
        measures: Sequence[str] = (COPIES,),
        owner: Sequence[str] = (),
    ):
        self._keys = keys.names
        self._amounts = list(measures)
        self._owner = list(owner)
        owner_cols = (F.col(name).cast(keys[name].dataType) for name in owner)
        self._shard = (
            {_SHARD: F.pmod(F.hash(*owner_cols), F.lit(_NUM_SHARDS))} if owner else {}
        )
        schema = build_schema(
            *keys,
            **dict.fromkeys(measures, LongType()),
            **dict.fromkeys(self._shard, IntegerType()),
        )
        self.table = VersionedTable(
            spark,
            path,
            schema,
            partition_by,
            _SMALL_PAGE_OPTIONS if owner else {},
            list(self._shard),
        )

    def _netted(self, changes: DataFrame) -> DataFrame:
        sums = changes.groupBy(*self._keys).agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in self._amounts)
        )
        return sums.filter(" OR ".join(f"{name} != 0" for name in self._amounts))

    def _as_stored(self, changes: DataFrame) -> DataFrame:
        return self._netted(changes).withColumns(self._shard)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Merge the deltas and return the current rows."""
        return self._netted(self.table.read(partitions))

    def read_of(
        self, owners: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Return the current rows for ``owners``, filtering before the shuffle."""
        changes = self.table.read(partitions)
        owners = owners.select(*self._owner).distinct()
        shards = (
            owners.select(self._shard[_SHARD])
            .distinct()
            .limit(_MAX_LISTED_SHARDS + 1)
            .collect()
        )
        if len(shards) <= _MAX_LISTED_SHARDS:
            # Rows written before owner columns were configured have a null shard.
            changes = changes.filter(
                F.col(_SHARD).isin([shard for (shard,) in shards]) | F.isnull(_SHARD)
            )
        return self._netted(size_aware_join(changes, owners, self._owner, "left_semi"))

    def add(self, changes: DataFrame, label: str) -> None:
        """Append the net deltas of ``changes``. Idempotent per ``label``."""
        self.table.commit(self._as_stored(changes), label)
        self.table.compact(f"{label}-compacted", self._as_stored)

    def replace(self, old_df: DataFrame, new_df: DataFrame, label: str) -> None:
        """Delete the rows in ``old_df`` and insert those in ``new_df``. Rows in both cancel out and are not written."""
        old_df, new_df = (
            df.select(*self._keys, F.lit(sign).alias(COPIES))
            for df, sign in ((old_df, -1), (new_df, 1))
        )
        self.add(old_df.unionByName(new_df), label)
