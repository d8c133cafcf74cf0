"""Streaming jobs over the hit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, TimestampType

from clicklens.functions.times import utc_day, utc_hour_start
from clicklens.operators.change_log import ChangeLog
from clicklens.sources import tsv
from clicklens.sources.schemas import HITS, build_schema
from clicklens.sources.tables import read_parquet
from clicklens.sources.versioned import VersionedTable
from clicklens.streaming.base import StreamJob, TableJob, first_seen
from clicklens.traffic import reports


class HitIngest(StreamJob):
    """Parse incoming lines permissively and append them to a Parquet table partitioned by ``event_date``.

    Spark's file sink logs the files of each batch, which guarantees exactly-once appends. Rows are
    rebalanced by date first, so each date gets one file per batch unless it is too large for one task.
    """

    schema = build_schema(
        *build_schema(line_id=LongType(), file_name=StringType()), *HITS
    )

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        hits = tsv.parse(lines.select("line_id", "file_name", "line"), tsv.HIT_LAYOUT)
        rebalanced = hits.hint("rebalance", "event_date")
        return (
            rebalanced.writeStream.format("parquet")
            .partitionBy("event_date")
            .option("path", f"{self.folder}/hits")
        )

    def result(self) -> DataFrame:
        return read_parquet(self.spark, f"{self.folder}/hits", self.schema)


class DistinctHits(TableJob):
    """Deduplicate and append hits, however late a duplicate arrives. State holds one SHA-256 hash per row."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = VersionedTable(spark, f"{folder}/hits", HITS, "event_date")

    def plan(self, hits: DataFrame) -> DataFrame:
        record = F.struct(*HITS.names).withField(
            "event_time", F.unix_micros("event_time")
        )
        return first_seen(
            hits.select(
                *HITS.names, F.unhex(F.sha2(F.to_json(record), 256)).alias("digest")
            ),
            ["digest"],
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.table.commit(batch_df, label)
        self.table.compact(f"{label}-compacted")


class HourlyTraffic(TableJob):
    """Count hits, exact distinct users and bad hits per site and UTC hour.

    State tracks which users have already been counted for each site and hour.
    """

    _keys = build_schema(
        day=DateType(), counter_id=LongType(), hour_start=TimestampType()
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._log = ChangeLog(
            spark,
            f"{folder}/hourly",
            self._keys,
            "day",
            ["hits", "unique_users", "bad_hits"],
        )
        self.table = self._log.table

    def plan(self, hits: DataFrame) -> DataFrame:
        keys = ["counter_id", "hour_start"]
        events = hits.filter(F.isnotnull("event_time")).withColumn(
            "hour_start", utc_hour_start("event_time")
        )
        deltas = events.select(
            *keys,
            F.lit(1).alias("hits"),
            (F.col("good_event") == 0).cast("int").alias("bad_hits"),
        )
        new_users = first_seen(
            events.select(*keys, "user_id").filter(F.isnotnull("user_id")),
            [*keys, "user_id"],
        )
        return deltas.unionByName(
            new_users.select(*keys, F.lit(1).alias("unique_users")),
            allowMissingColumns=True,
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self._log.add(batch_df.withColumn("day", utc_day("hour_start")), label)

    def result(self) -> DataFrame:
        return self._log.read().drop("day")


class TopRegions(TableJob):
    """Publish the top ten regions by hit count after each batch. State holds the counts for all regions."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = build_schema(
            region_id=LongType(), hits_count=LongType(), position=IntegerType()
        )
        self.table = VersionedTable(spark, f"{folder}/ranking", schema)

    def plan(self, hits: DataFrame) -> DataFrame:
        return reports.hits_per_region(hits)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.table.replace(reports.rank_regions(batch_df), label)
