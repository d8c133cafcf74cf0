"""Deduplicate the logs to one row per hit and per visit.

Records are selected by aggregation rather than window ranking, so even a huge group of duplicates is
reduced map-side before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.aggregates import min_row, row_count
from clicklens.sources.schemas import HITS, VISITS

VISIT_STATE_COLUMNS = [name for name in VISITS.names if name != "sign"]


def dedupe_hits(hits: DataFrame) -> DataFrame:
    """Return the earliest record of each hit, with the hit's record count in ``copies``.

    Duplicates and retries share a ``watch_id``. Records are ordered by event time, then by the other columns,
    ascending with nulls last. Rows without an id are deduplicated only if they match in every column.
    """
    tie_breakers = [
        name for name in HITS.names if name not in ("watch_id", "event_time")
    ]
    fallback_key = F.when(F.col("watch_id").isNull(), F.struct(*HITS.names))
    deduped = hits.groupBy("watch_id", fallback_key.alias("anonymous_row")).agg(
        min_row(["event_time", *tie_breakers]).alias("first"),
        row_count().alias("copies"),
    )
    return deduped.select("watch_id", "first.*", "copies").select(*HITS.names, "copies")


def net_visit_states(visits: DataFrame) -> DataFrame:
    """Sum ``sign`` as ``net`` per distinct visit state, ignoring null visit ids and signs other than 1 or -1."""
    valid_visits = visits.filter(
        F.col("visit_id").isNotNull() & F.col("sign").isin(1, -1)
    )
    return valid_visits.groupBy(*VISIT_STATE_COLUMNS).agg(F.sum("sign").alias("net"))


def select_current_visits(states: DataFrame) -> DataFrame:
    """Select each visit's state with the most hits, then the longest duration, among those with a positive ``net``."""
    precedence = [
        "hits",
        "duration",
        *(
            name
            for name in VISIT_STATE_COLUMNS
            if name not in ("hits", "duration", "visit_id")
        ),
    ]
    live_states = states.filter(F.col("net") > 0)
    current = live_states.groupBy("visit_id").agg(
        F.max(F.struct(*precedence)).alias("state"), row_count().alias("live_states")
    )
    return current.select("visit_id", "state.*", "live_states").select(
        *VISIT_STATE_COLUMNS, "live_states"
    )


def collapse_visits(visits: DataFrame) -> DataFrame:
    """Return the current state and live state count of every visit that has not been cancelled."""
    return select_current_visits(net_visit_states(visits))
