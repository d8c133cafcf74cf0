"""Streaming jobs over the visit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, ShortType

from clicklens.operators.change_log import COPIES, ChangeLog
from clicklens.operators.hot_keys import get_max_salts
from clicklens.operators.joins import SALT_COLUMN
from clicklens.quality.cleaning import (
    VISIT_STATE_COLUMNS,
    select_current_visits,
    net_visit_states,
)
from clicklens.sources.schemas import USER_SITE_KEYS, VISITS, build_schema
from clicklens.sources.versioned import NULL_PARTITION, collect_partition_names
from clicklens.streaming.base import TableJob, first_seen

_STATE_SCHEMA = build_schema(*(VISITS[name] for name in VISIT_STATE_COLUMNS))


class VisitState(TableJob):
    """Maintain the current state of every visit. Each batch inserts, updates and deletes only the affected visits.

    A cancellation may arrive before the state it cancels or restore an older one, so each state's net sign is also
    logged. The state store tracks each visit's date partitions, so only its change log pages in those are read.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._states = ChangeLog(
            spark,
            f"{folder}/states",
            _STATE_SCHEMA,
            "start_date",
            ["net"],
            owner=["visit_id"],
        )
        self._visits = ChangeLog(
            spark, f"{folder}/visits", _STATE_SCHEMA, "start_date", owner=["visit_id"]
        )
        self.table = self._visits.table

    def plan(self, visits: DataFrame) -> DataFrame:
        visits = visits.select(*VISITS.names).filter(F.isnotnull("visit_id"))
        partition_name = F.coalesce(
            F.col("start_date").cast("string"), F.lit(NULL_PARTITION)
        )
        visit_partitions = visits.groupBy("visit_id").agg(
            F.collect_set(partition_name).alias("days")
        )
        return visits.unionByName(visit_partitions, allowMissingColumns=True)

    def apply(self, batch: DataFrame, label: str) -> None:
        self._states.add(net_visit_states(batch), label)
        affected_visits = batch.filter(F.isnotnull("days"))
        partitions = collect_partition_names(
            affected_visits.select(F.explode("days").alias("day")), "day"
        )
        previous_visits, states = (
            log.read_of(affected_visits, partitions)
            for log in (self._visits, self._states)
        )
        self._visits.replace(previous_visits, select_current_visits(states), label)

    def result(self) -> DataFrame:
        return self._visits.read().drop(COPIES)


class DailyVisitsByOs(TableJob):
    """Count distinct visits per day and operating system by joining the hit and visit streams.

    Joining raw rows would emit every hit-visit pair of a high-volume visitor, so both streams are deduplicated
    first. Each visit then joins one row per OS, and only its first match with each OS is counted.

    The (day, user, site) join key is salted by visit id, with several salts per shuffle partition, and OS rows are
    replicated only to the salts in use. A typical visitor uses one or two salts, while one that becomes a hot key
    at any point is spread across the cluster without being detected in advance.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        key_schema = build_schema(day=DateType(), os=ShortType())
        self._log = ChangeLog(
            spark, f"{folder}/daily", key_schema, "day", ["visit_count"]
        )
        self.table = self._log.table

    def plan(self, hits: DataFrame, visits: DataFrame) -> DataFrame:
        join_keys = ["day", *USER_SITE_KEYS]
        user_os = hits.select(
            F.col("event_date").alias("day"), *USER_SITE_KEYS, "os"
        ).dropna(subset=join_keys)
        visit_keys = visits.select(
            F.col("start_date").alias("day"), *USER_SITE_KEYS, "visit_id"
        ).dropna()
        visit_keys = visit_keys.withColumn(
            SALT_COLUMN,
            F.pmod(F.xxhash64("visit_id"), F.lit(get_max_salts(self.spark))),
        )
        active_salts = first_seen(
            visit_keys.drop("visit_id"), [*join_keys, SALT_COLUMN]
        )
        replicated_os = first_seen(user_os, user_os.columns).join(
            active_salts, join_keys
        )
        matches = first_seen(visit_keys, [*join_keys, "visit_id"]).join(
            replicated_os, [*join_keys, SALT_COLUMN]
        )
        return matches.select("day", "os", "visit_id").dropDuplicates()

    def apply(self, batch: DataFrame, label: str) -> None:
        self._log.add(batch.withColumn("visit_count", F.lit(1)), label)

    def result(self) -> DataFrame:
        return self._log.read()
