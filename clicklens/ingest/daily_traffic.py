"""Hit and exact distinct visitor counts per day and site, refreshed incrementally for the dates in each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType

from clicklens.functions.aggregates import row_count
from clicklens.operators.incremental import refresh_daily_partitions
from clicklens.sources.schemas import build_schema
from clicklens.sources.versioned import VersionedTable

_KEY_SCHEMA = build_schema(event_date=DateType(), counter_id=LongType())
_VISITOR_SCHEMA = build_schema(*_KEY_SCHEMA, user_id=LongType(), hits=LongType())
_REPORT_SCHEMA = build_schema(
    *_KEY_SCHEMA, hits=LongType(), unique_users=LongType(), built_by=StringType()
)


class DailyTraffic:
    """Maintains the daily report ``table``, partitioned by ``event_date``.

    ``built_by`` holds the label of the batch that last rebuilt the partition. Per-visitor hit counts are
    stored in a separate table, so a refresh never rereads historical hits.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._visitors = VersionedTable(
            spark, f"{folder}/visitors", _VISITOR_SCHEMA, "event_date"
        )
        self.table = VersionedTable(
            spark, f"{folder}/daily", _REPORT_SCHEMA, "event_date"
        )

    def add(self, hits: DataFrame, label: str) -> None:
        """Add ``hits`` to the daily counts, skipping rows with a null ``event_date``. Idempotent per ``label``."""

        def aggregate_daily(visitor_counts_df: DataFrame) -> DataFrame:
            return visitor_counts_df.groupBy(*_KEY_SCHEMA.names).agg(
                F.sum("hits").alias("hits"),
                F.count_distinct("user_id").alias("unique_users"),
                F.lit(label).alias("built_by"),
            )

        new_counts_df = (
            hits.dropna(subset=["event_date"])
            .groupBy(*_KEY_SCHEMA.names, "user_id")
            .agg(row_count().alias("hits"))
        )
        refresh_daily_partitions(
            self._visitors, self.table, new_counts_df, aggregate_daily, label
        )
