"""Reference SQL definitions of the visitor reports."""

from clicklens.functions.definitions import host, micros_between, page, position, total

_TIMESTAMPED_HITS = "SELECT * FROM web_hits WHERE user_id IS NOT NULL AND counter_id IS NOT NULL AND event_time IS NOT NULL"
_DATED_HITS = "SELECT * FROM web_hits WHERE user_id IS NOT NULL AND counter_id IS NOT NULL AND event_date IS NOT NULL"

HITS_WITH_SESSION_NUMBERS = f"""
SELECT *, CAST(sum(opens) OVER (PARTITION BY user_id, counter_id ORDER BY event_time) AS INTEGER) AS session_number
FROM (
    SELECT *, CAST(coalesce({micros_between("lag(event_time) OVER timeline", "event_time")} > 1800e6, true) AS INTEGER) AS opens
    FROM ({_TIMESTAMPED_HITS}) WINDOW timeline AS (PARTITION BY user_id, counter_id ORDER BY event_time)
)
"""

SESSIONS = f"""
SELECT user_id, counter_id, session_number, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS hits, first(url ORDER BY event_time, url NULLS LAST) AS entry_url,
    first(url ORDER BY event_time DESC, url DESC NULLS LAST) AS exit_url
FROM ({HITS_WITH_SESSION_NUMBERS}) GROUP BY ALL
"""

ATTRIBUTED_HITS = f"""
SELECT h.watch_id, h.user_id, h.counter_id, h.event_time, v.visit_id,
    {micros_between("v.start_time", "h.event_time")} // 1000000 AS seconds_into_visit
FROM (SELECT *, row_number() OVER () AS hit FROM web_hits) h
LEFT JOIN (SELECT * FROM web_visits WHERE sign = 1 AND visit_id IS NOT NULL) v
    ON v.user_id = h.user_id AND v.counter_id = h.counter_id
    AND {micros_between("v.start_time", "h.event_time")}
        BETWEEN 0 AND CAST(greatest(coalesce(v.duration, 0), 0) AS HUGEINT) * 1000000
QUALIFY {position("v.start_time DESC, v.visit_id DESC", "h.hit")} = 1
"""

BURST_USERS = f"""
SELECT user_id, counter_id, max(burst) AS peak_hits, first(event_time ORDER BY burst DESC, event_time) AS peak_start,
    count(*) AS hits
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY user_id, counter_id ORDER BY epoch_us(event_time) RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
    ) AS burst
    FROM ({_TIMESTAMPED_HITS})
)
GROUP BY user_id, counter_id HAVING max(burst) >= 20
"""

PAGE_TRANSITIONS = f"""
WITH views AS (SELECT DISTINCT user_id, counter_id, event_time, {page("url")} AS page FROM ({_TIMESTAMPED_HITS})),
moves AS (
    SELECT counter_id, lag(page) OVER timeline AS from_page, page AS to_page,
        {micros_between("lag(event_time) OVER timeline", "event_time")} / 1e6 AS seconds
    FROM views WHERE page IS NOT NULL WINDOW timeline AS (PARTITION BY user_id, counter_id ORDER BY event_time, page)
)
SELECT counter_id, from_page, to_page, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY counter_id, from_page) AS probability, avg(seconds) AS avg_seconds
FROM moves WHERE seconds <= 1800 GROUP BY counter_id, from_page, to_page
"""


def _funnel_step_sql(previous_step: str, page_suffix: str) -> str:
    return f"""
    SELECT user_id, counter_id, min(event_time) AS reached FROM views JOIN {previous_step} USING (user_id, counter_id)
    WHERE ends_with(page, '{page_suffix}') AND event_time > {previous_step}.reached GROUP BY user_id, counter_id
    """


CHECKOUT_FUNNEL = f"""
WITH views AS (SELECT user_id, counter_id, event_time, {page("url")} AS page FROM ({_TIMESTAMPED_HITS})),
item AS (SELECT user_id, counter_id, min(event_time) AS reached FROM views WHERE contains(page, '/item/') GROUP BY ALL),
cart AS ({_funnel_step_sql("item", "/cart")}),
checkout AS ({_funnel_step_sql("cart", "/checkout")}),
thanks AS ({_funnel_step_sql("checkout", "/thanks")})
SELECT counter_id, count(*) AS item_users, count(cart.reached) AS cart_users, count(checkout.reached) AS checkout_users,
    count(thanks.reached) AS thanks_users, count(thanks.reached) / count(*) AS conversion
FROM item LEFT JOIN cart USING (user_id, counter_id) LEFT JOIN checkout USING (user_id, counter_id)
LEFT JOIN thanks USING (user_id, counter_id)
GROUP BY counter_id
"""

LANDING_PAGES = f"""
SELECT counter_id, {page("entry_url")} AS page, count(*) AS sessions, avg(if(hits = 1, 1, 0)) AS bounce_rate,
    avg(hits) AS avg_hits, avg({micros_between("session_start", "session_end")}) / 1e6 AS avg_seconds
FROM ({SESSIONS}) WHERE page IS NOT NULL GROUP BY 1, 2
"""

CONVERSION_SOURCES = f"""
WITH marked AS (
    SELECT *, nullif({host("referer")}, {host("url")}) AS external_host,
        min(event_time) FILTER (ends_with({page("url")}, '/thanks')) OVER (PARTITION BY user_id, counter_id) AS goal
    FROM ({_TIMESTAMPED_HITS})
),
visitors AS (
    SELECT counter_id, any_value(goal) AS goal, first(external_host ORDER BY event_time, external_host)
        FILTER (external_host IS NOT NULL AND (goal IS NULL OR event_time <= goal)) AS source_host
    FROM marked GROUP BY user_id, counter_id
)
SELECT counter_id, source_host, count(*) AS users, count(goal) AS converted_users, count(goal) / count(*) AS conversion
FROM visitors GROUP BY counter_id, source_host
"""


def _most_frequent_value_sql(column: str) -> str:
    return f"""
    SELECT user_id, {column} AS main_{column} FROM web_hits WHERE {column} IS NOT NULL GROUP BY user_id, {column}
    QUALIFY {position(f"count(*) DESC, {column}", "user_id")} = 1
    """


USER_PROFILES = f"""
WITH logged AS (
    SELECT user_id, count(*) AS hits, count(DISTINCT counter_id) AS counters,
        count(DISTINCT event_date) AS active_days, min(event_time) AS first_seen, max(event_time) AS last_seen
    FROM web_hits GROUP BY ALL
),
recorded AS (
    SELECT user_id, {total("sign")} AS visits, {total("sign * duration")} AS seconds FROM web_visits GROUP BY ALL
)
SELECT user_id, coalesce(hits, 0) AS hits, coalesce(counters, 0) AS counters, coalesce(active_days, 0) AS active_days,
    first_seen, last_seen, main_region_id, main_os, coalesce(visits, 0) AS visits,
    coalesce(seconds, 0) AS total_duration
FROM logged LEFT JOIN ({_most_frequent_value_sql("region_id")}) USING (user_id) LEFT JOIN ({_most_frequent_value_sql("os")}) USING (user_id)
FULL JOIN recorded USING (user_id)
WHERE user_id IS NOT NULL
"""

WEEKLY_RETENTION = f"""
WITH weeks AS (
    SELECT user_id, counter_id, CAST(date_trunc('week', event_date) AS DATE) AS week,
        min(week) OVER (PARTITION BY user_id, counter_id) AS cohort_week
    FROM ({_DATED_HITS})
),
cohorts AS (SELECT counter_id, cohort_week, count(DISTINCT user_id) AS cohort_users FROM weeks GROUP BY ALL)
SELECT counter_id, cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_offset,
    count(DISTINCT user_id) AS active_users, cohort_users, count(DISTINCT user_id) / cohort_users AS retention
FROM weeks JOIN cohorts USING (counter_id, cohort_week) GROUP BY counter_id, cohort_week, week, cohort_users
"""

ROLLING_ACTIVE_USERS = f"""
SELECT d.counter_id, d.event_date,
    count(DISTINCT user_id) FILTER (d.event_date = h.event_date) AS users_1d,
    count(DISTINCT user_id) FILTER (d.event_date - h.event_date < 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT counter_id, event_date FROM ({_DATED_HITS})) d
JOIN ({_DATED_HITS}) h ON h.counter_id = d.counter_id AND d.event_date - h.event_date BETWEEN 0 AND 27
GROUP BY ALL
"""

AUDIENCE_OVERLAP = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY counter_id) AS audience
    FROM (SELECT DISTINCT user_id, counter_id FROM web_hits WHERE user_id <> 0 AND counter_id IS NOT NULL)
),
pairs AS (
    SELECT a.counter_id, b.counter_id AS other_counter_id, count(*) AS shared_users,
        count(*) / (a.audience + b.audience - count(*)) AS similarity
    FROM members a JOIN members b ON a.user_id = b.user_id AND a.counter_id <> b.counter_id
    GROUP BY a.counter_id, b.counter_id, a.audience, b.audience
)
SELECT counter_id, other_counter_id,
    {position("similarity DESC, shared_users DESC, other_counter_id", "counter_id")} AS position,
    shared_users, similarity
FROM pairs QUALIFY position <= 5
"""

VISITOR_HISTORY = f"""
WITH instants AS (
    SELECT user_id, event_time, region_id, os, user_agent, [region_id, os, user_agent]::VARCHAR AS state
    FROM web_hits WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY {position("region_id, os, user_agent", "user_id, event_time")} = 1
),
numbered AS (
    SELECT *, CAST(count_if(changes) OVER (PARTITION BY user_id ORDER BY event_time) AS INTEGER) AS version
    FROM (
        SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY user_id ORDER BY event_time) AS changes
        FROM instants
    )
)
SELECT user_id, version, region_id, os, user_agent, min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY user_id ORDER BY version) AS valid_to, max(event_time) AS last_seen
FROM numbered GROUP BY user_id, version, region_id, os, user_agent
"""
