"""Streaming aggregation of taxi demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, TimestampType

from clicklens.functions.aggregates import row_count, total
from clicklens.functions.times import utc_day
from clicklens.sources.schemas import build_schema
from clicklens.sources.versioned import VersionedTable
from clicklens.streaming.base import AggregateJob
from clicklens.taxi.zones import zone_lookup

_DEMAND_SCHEMA = build_schema(
    borough=StringType(),
    window_start=TimestampType(),
    trips=LongType(),
    fare_cents=LongType(),
    day=DateType(),
)


class BoroughDemand(AggregateJob):
    """Aggregate pickups and fares per borough over a 60-minute window that slides every 15 minutes.

    State is one row per borough and window (96 windows a day), small enough to retain for arbitrarily late trips.
    """

    keys = ("day", "borough", "window_start")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = VersionedTable(spark, f"{folder}/demand", _DEMAND_SCHEMA, "day")

    def plan(self, trips: DataFrame, zones: DataFrame) -> DataFrame:
        """Join the trip stream to the static ``zones`` table and aggregate by borough and window."""
        trips_with_borough = zone_lookup(zones).add_to(
            trips, "pu_location_id", borough=F.col("borough")
        )
        demand = trips_with_borough.groupBy(
            "borough", F.window("pickup_time", "60 minutes", "15 minutes")
        ).agg(row_count().alias("trips"), total("fare_cents").alias("fare_cents"))
        window_start = F.col("window.start")
        return demand.withColumns(
            {"window_start": window_start, "day": utc_day(window_start)}
        ).drop("window")

    def result(self) -> DataFrame:
        return self.table.read().drop("day")
