"""Reference SQL for the samples and skewed joins, using plain joins without pre-aggregation."""

from clicklens.functions.definitions import draw, position


def skewed_hits_sql(hits: str) -> str:
    return f"""(
    SELECT * REPLACE (if({draw("hits-skew", "watch_id")} < 2000, 999, user_id) AS user_id)
    FROM {hits} WHERE {draw("hits-sample", "watch_id")} < 100
    )"""


def skewed_visits_sql(visits: str) -> str:
    return f"""(
    SELECT * REPLACE (if({draw("visits-skew", "visit_id")} < 2000, 999, user_id) AS user_id)
    FROM {visits} WHERE {draw("visits-sample", "visit_id")} < 500
    )"""


def sweep(hits: str, visits: str) -> str:
    return f"""
    SELECT CAST(threshold AS INTEGER) AS threshold,
        count(DISTINCT (os, counter_id)) FILTER (counter_id IS NOT NULL) AS group_count,
        count(counter_id) AS joined_rows
    FROM range(100) AS thresholds(threshold)
    LEFT JOIN (SELECT os, counter_id, region_id FROM {hits} JOIN {visits} USING (user_id, counter_id))
        ON region_id % 100 > threshold
    GROUP BY threshold
    """


_SKEWED_PAIRS = f"{skewed_hits_sql('web_hits')} JOIN {skewed_visits_sql('web_visits')} USING (user_id, counter_id)"


def _match_counts_sql(hits: str, visits: str, join_keys: str) -> str:
    return f"""
    SELECT {join_keys}, count(DISTINCT hit) AS left_rows, count(DISTINCT visit) AS right_rows, count(*) AS join_rows
    FROM (SELECT *, event_date AS day, row_number() OVER () AS hit FROM {hits})
    JOIN (SELECT *, start_date AS day, row_number() OVER () AS visit FROM {visits}) USING ({join_keys})
    GROUP BY ALL
    """


SAMPLED_VISITS = (
    f"SELECT * FROM web_visits WHERE {draw('visits-sample', 'visit_id')} < 500"
)

SAMPLED_USERS = f"""
SELECT user_id, count(*) FILTER (is_hit) AS hit_rows, count(*) FILTER (NOT is_hit) AS visit_rows
FROM (SELECT user_id, true AS is_hit FROM web_hits UNION ALL SELECT user_id, false FROM web_visits)
WHERE {draw("user-sample", "user_id")} < 500 GROUP BY user_id
"""

HITS_ABOVE_THRESHOLD = "SELECT * FROM web_hits WHERE region_id % 100 > 25"

MATCHING_KEYS = """
SELECT h.user_id AS hit_user_id, h.counter_id AS hit_counter_id, v.user_id AS visit_user_id,
    v.counter_id AS visit_counter_id, count(*) AS join_rows
FROM web_hits h JOIN web_visits v ON h.user_id = v.user_id AND h.counter_id = v.counter_id GROUP BY ALL
"""

SAME_DAY_MATCHES = _match_counts_sql(
    "web_hits", "web_visits", "user_id, counter_id, day"
)

SKEWED_MATCHES = _match_counts_sql(
    skewed_hits_sql("web_hits"), skewed_visits_sql("web_visits"), "user_id, counter_id"
)

SKEWED_JOIN_GROUPS = f"""
SELECT os, counter_id, count(*) AS cnt FROM {_SKEWED_PAIRS} WHERE region_id % 100 > 25 GROUP BY ALL
"""

SKEWED_JOIN_AT_THRESHOLDS = f"""
SELECT threshold, os, counter_id, count(*) AS cnt
FROM {_SKEWED_PAIRS} JOIN (VALUES (0), (50), (90)) AS thresholds(threshold) ON region_id % 100 > threshold
GROUP BY ALL
"""

THRESHOLD_SWEEP = sweep("web_hits", "web_visits")

KEY_SKEW_PROFILE = f"""
SELECT *, join_rows / sum(join_rows) OVER () AS join_share,
    {position("join_rows DESC, user_id, counter_id")} AS position
FROM ({_match_counts_sql("web_hits", "web_visits", "user_id, counter_id")}) QUALIFY position <= 20
"""
