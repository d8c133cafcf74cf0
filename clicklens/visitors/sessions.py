"""Sessionization, burst detection and hit-to-visit attribution.

All three order hits by visitor and site, and that key can be heavily skewed: one visitor ID, such
as the one shared by all cookieless users, may account for a third of the log. Hits are therefore
bucketed by time first, so no single task has to sort all of a visitor's hits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.aggregates import min_row, row_count
from clicklens.functions.times import MINUTE, SECOND, floor_div, time_bucket
from clicklens.operators.intervals import join_latest_covering_interval
from clicklens.operators.sequences import merge_spans, running_peak, with_time_block
from clicklens.sources.schemas import USER_SITE_KEYS

SESSION_GAP = 30 * MINUTE

# Exceeds the full calendar range, but can be added to a microsecond timestamp without overflow.
_MAX_VISIT_SECONDS = 10**12


def filter_timestamped_hits(hits: DataFrame) -> DataFrame:
    """Drop hits with a null visitor, site or event time."""
    return hits.dropna(subset=[*USER_SITE_KEYS, "event_time"])


def activity_spans(
    hits: DataFrame, *aggregates: Column, gap: int = SESSION_GAP
) -> DataFrame:
    """Return one span per visitor, site and ``gap``-sized time bucket. Hits in a bucket always share a session."""
    buckets = filter_timestamped_hits(hits).groupBy(
        *USER_SITE_KEYS, time_bucket("event_time", gap).alias("slot")
    )
    bounds = F.min("event_time").alias("span_start"), F.max("event_time").alias(
        "span_end"
    )
    return buckets.agg(*bounds, row_count().alias("hits"), *aggregates).drop("slot")


def sessionize(hits: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Group hits into sessions per visitor and site, splitting after more than ``gap`` microseconds of inactivity.

    ``entry_url`` is the minimum URL among the hits at the earliest timestamp, and ``exit_url`` is the
    maximum URL among those at the latest.
    """
    spans = activity_spans(
        hits,
        min_row(["event_time", "url"]).alias("entry"),
        F.max(F.struct("event_time", "url")).alias("exit"),
        gap=gap,
    )
    sessions = merge_spans(
        spans,
        USER_SITE_KEYS,
        gap,
        F.sum("hits").alias("hits"),
        F.min("entry")["url"].alias("entry_url"),
        F.max("exit")["url"].alias("exit_url"),
    )
    return sessions.withColumnsRenamed(
        {
            "span_number": "session_number",
            "span_start": "session_start",
            "span_end": "session_end",
        }
    )


def burst_users(hits: DataFrame, window: int = MINUTE, min_hits: int = 20) -> DataFrame:
    """Find visitors with at least ``min_hits`` hits on a site in a sliding window of ``window`` microseconds.

    Uses a sweep line over the window start: each hit emits +1 one window before its event time and -1 at it.
    The peak of the running sum is the highest hit count. That window starts at a hit, where the sum next drops.
    """
    event_micros = F.unix_micros("event_time")
    enter_event = F.struct(
        (event_micros - window).alias("at"),
        F.lit(1).alias("change"),
        F.lit(0).alias("hits"),
    )
    exit_event = F.struct(
        event_micros.alias("at"), F.lit(-1).alias("change"), F.lit(1).alias("hits")
    )
    events = filter_timestamped_hits(hits).select(
        *USER_SITE_KEYS, F.inline(F.array(enter_event, exit_event))
    )
    events_by_time = with_time_block(events, USER_SITE_KEYS, F.col("at")).groupBy(
        *USER_SITE_KEYS, "block", "at"
    )
    deltas = events_by_time.agg(
        F.sum("change").alias("change"), F.sum("hits").alias("hits")
    )
    peaks = running_peak(
        deltas,
        USER_SITE_KEYS,
        "at",
        "change",
        F.col("block"),
        totals=["hits"],
        inclusive=False,
    )
    return peaks.filter(F.col("peak") >= min_hits).select(
        *USER_SITE_KEYS,
        F.col("peak").alias("peak_hits"),
        F.timestamp_micros("peak_at").alias("peak_start"),
        "hits",
    )


def attribute_hits_to_visits(hits: DataFrame, visits: DataFrame) -> DataFrame:
    """Left join each hit to the recorded visit for the same visitor and site that covers its event time.

    If several visits match, the one with the latest start is used. Null or negative durations are treated
    as 0, and cancellation rows are ignored.
    """
    points = hits.select(
        "watch_id", *USER_SITE_KEYS, F.unix_micros("event_time").alias("point")
    )
    duration_seconds = F.least(
        F.greatest("duration", F.lit(0)), F.lit(_MAX_VISIT_SECONDS)
    )
    intervals = visits.filter(F.col("sign") == 1).select(
        *USER_SITE_KEYS,
        F.unix_micros("start_time").alias("start"),
        (F.unix_micros("start_time") + duration_seconds * SECOND).alias("end"),
        F.col("visit_id").alias("interval_id"),
    )
    return join_latest_covering_interval(points, intervals, USER_SITE_KEYS).select(
        "watch_id",
        *USER_SITE_KEYS,
        F.timestamp_micros("point").alias("event_time"),
        F.col("interval_id").alias("visit_id"),
        floor_div(F.col("point") - F.col("start"), SECOND).alias("seconds_into_visit"),
    )
