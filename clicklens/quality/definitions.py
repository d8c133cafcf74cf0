"""Reference SQL for the results of the cleaning steps and quality checks."""

from clicklens.functions.definitions import position, total
from clicklens.sources.schemas import HITS, VISITS

_HIT_ORDER = ", ".join(
    ["event_time", *(name for name in HITS.names if name != "event_time")]
)
_STATE_COLUMNS = [name for name in VISITS.names if name != "sign"]
_STATE_ORDER = ", ".join(
    f"{name} DESC NULLS LAST" for name in ["hits", "duration", *_STATE_COLUMNS]
)

DEDUPED_HITS = f"""
SELECT *, count(*) OVER (PARTITION BY watch_id) AS copies FROM web_hits WHERE watch_id IS NOT NULL
QUALIFY {position(_HIT_ORDER, "watch_id")} = 1
UNION ALL
SELECT *, count(*) AS copies FROM web_hits WHERE watch_id IS NULL GROUP BY ALL
"""


def collapsed_visits_sql(visits_table: str) -> str:
    return f"""
    SELECT *, count(*) OVER (PARTITION BY visit_id) AS live_states
    FROM (
        SELECT {", ".join(_STATE_COLUMNS)} FROM {visits_table} WHERE visit_id IS NOT NULL AND sign IN (1, -1)
        GROUP BY ALL HAVING sum(sign) > 0
    )
    QUALIFY {position(_STATE_ORDER, "visit_id")} = 1
    """


COLLAPSED_VISITS = collapsed_visits_sql("web_visits")

RECONCILIATION = f"""
WITH logged AS (SELECT user_id, counter_id, event_date AS day, count(*) AS logged FROM web_hits GROUP BY ALL),
reported AS (
    SELECT user_id, counter_id, start_date AS day, {total("CAST(sign AS BIGINT) * hits")} AS reported
    FROM web_visits GROUP BY ALL
)
SELECT counter_id, day, count(*) FILTER (logged = reported) AS agreeing_users,
    count(*) FILTER (logged <> reported) AS differing_users, count(*) FILTER (reported IS NULL) AS hit_only_users,
    count(*) FILTER (logged IS NULL) AS visit_only_users, {total("logged")} AS logged_hits,
    {total("reported")} AS reported_hits
FROM logged FULL JOIN reported USING (user_id, counter_id, day)
WHERE user_id IS NOT NULL AND counter_id IS NOT NULL AND day IS NOT NULL
GROUP BY counter_id, day
"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(*) FILTER (CAST({column} AS VARCHAR) = '') AS empty_count,
        count(DISTINCT {column}) AS distinct_count,
        (SELECT coalesce(max(n), 0) FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column})) AS top_value_rows
    FROM {table}
    """
    for table, schema in (("web_hits", HITS), ("web_visits", VISITS))
    for column in schema.names
)
