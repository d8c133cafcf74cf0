"""Incremental report refreshes for new and late-arriving data."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from clicklens.sources.versioned import VersionedTable


def refresh_daily_partitions(
    fact_table: VersionedTable,
    report_table: VersionedTable,
    facts: DataFrame,
    summarise: Callable[[DataFrame], DataFrame],
    label: str,
) -> None:
    """Append pre-aggregated ``facts`` to the fact table and rebuild the report for the affected days.

    Both tables are partitioned by the same day. The fact table retains the detail needed for distinct
    counts, so a row can arrive arbitrarily late and only its own day is recomputed. Commits are
    idempotent per label, so a refresh that failed at any point can be retried.
    """
    affected_days = fact_table.commit(facts, label).partitions
    report_table.commit(
        summarise(fact_table.read(affected_days)), label, replacing=affected_days
    )
    fact_table.compact(f"{label}-compacted")
