"""Incremental sessionization of the hit stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, TimestampType

from clicklens.functions.times import HOUR, micros_between, utc_day
from clicklens.operators.change_log import COPIES, ChangeLog
from clicklens.operators.sequences import merge_spans
from clicklens.sources.schemas import USER_SITE_KEYS, build_schema
from clicklens.sources.scratch import materialize
from clicklens.sources.versioned import NULL_PARTITION, collect_partition_names
from clicklens.streaming.base import TableJob
from clicklens.visitors.sessions import (
    SESSION_GAP,
    activity_spans,
    filter_timestamped_hits,
)

_LONG_SESSION_THRESHOLD = 6 * HOUR
_SESSIONS_SCHEMA = build_schema(
    user_id=LongType(),
    counter_id=LongType(),
    span_start=TimestampType(),
    span_end=TimestampType(),
    hits=LongType(),
    good_hits=LongType(),
    day=DateType(),
)


class Sessions(TableJob):
    """Maintain sessions per user and site, including open ones. A late hit can extend a session or merge two.

    Sessions are partitioned by start date, except for the few longer than six hours, which are
    stored in the null partition. A new hit can therefore affect only that partition and at most two date
    partitions. Within those, only sessions for the batch's users are read, and only changes are written.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._log = ChangeLog(
            spark, f"{folder}/sessions", _SESSIONS_SCHEMA, "day", owner=USER_SITE_KEYS
        )
        self.table = self._log.table

    def plan(self, hits: DataFrame) -> DataFrame:
        return filter_timestamped_hits(hits).select(
            *USER_SITE_KEYS, "event_time", "good_event"
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        event_micros = F.unix_micros("event_time")
        bounds = F.array(
            event_micros - _LONG_SESSION_THRESHOLD - SESSION_GAP,
            event_micros + SESSION_GAP,
        )
        days = collect_partition_names(
            batch_df.select(F.explode(bounds).alias("at")),
            utc_day(F.timestamp_micros("at")),
        )
        days.add(NULL_PARTITION)

        new_spans = activity_spans(
            batch_df, F.count_if(F.col("good_event") == 1).alias("good_hits")
        )
        existing_sessions = materialize(self._log.read_of(batch_df, days), "sessions")
        spans = existing_sessions.drop("day", COPIES).unionByName(new_spans)
        merged = merge_spans(
            spans,
            USER_SITE_KEYS,
            SESSION_GAP,
            *(F.sum(c).alias(c) for c in ("hits", "good_hits")),
        )
        day = F.when(
            micros_between("span_start", "span_end") <= _LONG_SESSION_THRESHOLD,
            utc_day("span_start"),
        )
        self._log.replace(existing_sessions, merged.withColumn("day", day), label)

    def result(self) -> DataFrame:
        column_renames = {"span_start": "session_start", "span_end": "session_end"}
        return self._log.read().drop("day", COPIES).withColumnsRenamed(column_renames)
