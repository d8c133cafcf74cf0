"""Nightly pipeline: ingest a raw batch of hits and visits and publish the report per site and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType

from clicklens.functions.aggregates import total
from clicklens.ingest.hit_store import HitStore
from clicklens.ingest.visit_store import VisitStore
from clicklens.plans.steps import step
from clicklens.sources import text
from clicklens.sources.schemas import build_schema
from clicklens.sources.versioned import INITIAL_LOAD, VersionedTable

_SITE_DAY_KEYS = ["counter_id", "day"]
_COUNT_FIELDS = dict.fromkeys(
    ["hits", "unique_users", "visits", "matched_visits"], LongType()
)
REPORT_SCHEMA = build_schema(
    counter_id=LongType(), day=DateType(), **_COUNT_FIELDS, avg_duration=DoubleType()
)


def summarise_site_days(hits: DataFrame, visits: DataFrame) -> DataFrame:
    """Aggregate hits, visitors, visits and mean visit duration per site and day, dropping null sites and days.

    ``matched_visits`` counts visits whose visitor also has a hit on the same site and day. The logs are unioned and
    aggregated per visitor instead of joined, so partial aggregation reduces a hot visitor to one row per task.
    """
    hit_rows = hits.selectExpr(
        "counter_id", "event_date AS day", "user_id", "1 AS hits"
    )
    visit_rows = visits.selectExpr(
        "counter_id", "start_date AS day", "user_id", "1 AS visits", "duration"
    )
    combined = hit_rows.unionByName(visit_rows, allowMissingColumns=True).dropna(
        subset=_SITE_DAY_KEYS
    )
    visitor_totals = combined.groupBy(*_SITE_DAY_KEYS, "user_id").agg(
        F.count("hits").alias("hits"),
        F.count("visits").alias("visits"),
        F.count("duration").alias("timed_visits"),
        F.sum(F.col("duration").cast("decimal(19, 0)")).alias("seconds"),
    )
    has_hits = F.isnotnull("user_id") & (F.col("hits") > 0)
    return visitor_totals.groupBy(*_SITE_DAY_KEYS).agg(
        F.sum("hits").alias("hits"),
        F.count_if(has_hits).alias("unique_users"),
        F.sum("visits").alias("visits"),
        total(F.when(has_hits, F.col("visits"))).alias("matched_visits"),
        F.try_divide(F.sum("seconds").cast("double"), F.sum("timed_visits")).alias(
            "avg_duration"
        ),
    )


class NightlyRun:
    """Maintains the ``hits`` and ``visits`` stores and the derived ``report`` under one folder.

    Every step is idempotent per batch, so an interrupted run can safely be restarted.
    Readers see the previous night's report until the last step commits.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.hits = HitStore(spark, f"{folder}/hit_store")
        self.visits = VisitStore(spark, f"{folder}/visit_store")
        self.report = VersionedTable(spark, f"{folder}/report", REPORT_SCHEMA, "day")

    def initialise(self, hits: DataFrame, visits: DataFrame) -> None:
        """Run the one-time load of historical hits and visits. The next batch's report includes them."""
        with step(self._spark, "history", "Load the stored hits and visits"):
            self.hits.initialise(hits)
            self.visits.apply(visits, INITIAL_LOAD)

    def deliver(self, hits_path: str, visits_path: str, batch_id: str) -> DataFrame:
        """Ingest the TSV files under both paths and return the full report.

        Malformed lines go to each store's ``quarantine/<batch_id>``. Hits are deduplicated by keeping
        the last line, ordered by file name and then by position in the file.
        """
        with step(self._spark, "hits", f"Validate and merge the hits of {batch_id}"):
            self.hits.merge(
                text.read_lines(self._spark, hits_path),
                batch_id,
                order=["file_name", "line_id"],
            )
        with step(
            self._spark, "visits", f"Validate and apply the visits of {batch_id}"
        ):
            self.visits.apply_delivery(
                text.read_lines(self._spark, visits_path), batch_id
            )
        with step(self._spark, "report", f"Restate the days that {batch_id} changed"):
            self._restate()
        return self.report.read()

    def _restate(self) -> None:
        """Recompute the day partitions that changed in either table since the report was last published.

        Each report commit is labelled with its source table versions. Comparing versions also finds days
        that a corrected row moved out of, and days changed by an earlier run that failed before this step.
        """
        hits, visits = self.hits.table, self.visits.table
        labels = self.report.labels()
        last_hits_version, last_visits_version = (
            map(int, labels[-1].split("-")) if labels else (0, 0)
        )
        changed_days = hits.changed_since(last_hits_version) | visits.changed_since(
            last_visits_version
        )
        label = f"{hits.version()}-{visits.version()}"
        self.report.commit(
            summarise_site_days(hits.read(changed_days), visits.read(changed_days)),
            label,
            replacing=changed_days,
        )
