"""Hits and visits bucketed by visitor and site, so that the frequent hit-to-visit join needs no shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count, total
from clicklens.operators.colocation import ColocatedTables
from clicklens.plans.steps import step
from clicklens.sources.schemas import HITS, USER_SITE_KEYS, VISITS
from clicklens.sources.versioned import INITIAL_LOAD

DEFAULT_NUM_BUCKETS = 16


def _aggregate_by_visitor(df: DataFrame, date_col: str, prefix: str) -> DataFrame:
    """Return the row count ``<prefix>_rows`` and a map of daily counts, ``<prefix>_days``, per visitor and site.

    Daily counts are collected into a map because adding the date to the join key would shuffle both sides.
    """
    daily_counts = df.groupBy(*USER_SITE_KEYS, date_col).agg(row_count().alias("rows"))
    count_map = F.map_from_entries(
        F.collect_list(F.when(F.isnotnull(date_col), F.struct(date_col, "rows")))
    )
    return daily_counts.groupBy(*USER_SITE_KEYS).agg(
        F.sum("rows").alias(f"{prefix}_rows"), count_map.alias(f"{prefix}_days")
    )


def visitor_pairs(hits: DataFrame, visits: DataFrame) -> DataFrame:
    """Count rows and hit-visit pairs per visitor and site. Null keys never match; a missing side gives null counts."""
    hit_counts = _aggregate_by_visitor(hits, "event_date", "hit")
    visit_counts = _aggregate_by_visitor(visits, "start_date", "visit")
    daily_pairs = F.map_values(
        F.map_zip_with("hit_days", "visit_days", lambda _, left, right: left * right)
    )
    same_day_pairs = F.aggregate(
        F.array_compact(daily_pairs),
        F.lit(0).cast("long"),
        lambda acc, pairs: acc + pairs,
    )
    return hit_counts.join(visit_counts, list(USER_SITE_KEYS), "full").select(
        *USER_SITE_KEYS,
        *("hit_rows", "visit_rows"),
        (F.col("hit_rows") * F.col("visit_rows")).alias("pairs"),
        same_day_pairs.alias("same_day_pairs"),
    )


class ColocatedLogs:
    """Hit and visit tables under ``folder``, each in ``parts`` buckets by visitor and site. Every row is kept.

    A join runs one task per bucket, so size ``parts`` for the parallelism needed as the tables grow. The first
    batch fixes the bucket count. With a ``prefix``, SQL can query ``<prefix>_hits`` and ``<prefix>_visits``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        parts: int = DEFAULT_NUM_BUCKETS,
        prefix: str | None = None,
    ):
        self._spark = spark
        self.tables = ColocatedTables(
            spark,
            folder,
            {"hits": HITS, "visits": VISITS},
            USER_SITE_KEYS,
            parts,
            prefix,
        )

    def append(
        self, hits: DataFrame, visits: DataFrame, batch_id: str = INITIAL_LOAD
    ) -> None:
        """Append typed rows to both tables together. An already applied batch is skipped without being read."""
        with step(
            self._spark,
            "append",
            f"Arrange and append the hits and visits of {batch_id}",
        ):
            self.tables.append(batch_id, hits=hits, visits=visits)

    def joined(self) -> DataFrame:
        """Join hits to visits on visitor and site. The output size is quadratic in a hot visitor's row count."""
        return self.tables.table("hits").join(
            self.tables.table("visits").hint("merge"), list(USER_SITE_KEYS)
        )

    def join_report(self) -> DataFrame:
        """Count hit rows, visit rows, pairs, same-day pairs and matched visitors per site, including the null site.

        Pairs are counted without being materialized, and only the per-site partial sums are shuffled.
        """
        sums = [
            total(name).alias(name)
            for name in ("hit_rows", "visit_rows", "pairs", "same_day_pairs")
        ]
        by_site = self.tables.per_key(visitor_pairs).groupBy("counter_id")
        return by_site.agg(*sums, F.count("pairs").alias("matched_users"))
