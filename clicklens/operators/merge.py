"""Upserts into a versioned table that rewrite only the affected partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clicklens.operators.joins import join_null_safe
from clicklens.sources.versioned import VersionedTable, collect_partition_names


def upsert(
    table: VersionedTable, updates: DataFrame, keys: Sequence[str], label: str
) -> None:
    """Replace the stored rows that share a key with ``updates`` and insert the rest. Idempotent per label.

    The table holds one row per key, and key matching is null-safe. If the partition column is among the
    keys, only the partitions in ``updates`` are read and rewritten. Otherwise the keys of all
    partitions are scanned, and partitions with a matching row are rewritten.
    """
    if label in table.labels():
        return
    update_keys = updates.select(*keys)
    affected = (
        update_keys
        if table.partition_by in keys
        else join_null_safe(table.read(), update_keys, keys, "left_semi")
    )
    affected_partitions = collect_partition_names(affected, table.partition_by)
    unchanged = join_null_safe(
        table.read(affected_partitions), update_keys, keys, "left_anti"
    )
    table.commit(unchanged.unionByName(updates), label, replacing=affected_partitions)
    table.compact(f"{label}-compacted")
