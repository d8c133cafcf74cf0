"""Reference SQL definitions of the traffic reports."""

from clicklens.functions.definitions import host, page, position, total

TRAFFIC_TOTALS = "SELECT count(*) AS total_hits, count(DISTINCT user_id) AS unique_users FROM web_hits"

TOP_REGIONS = f"""
SELECT region_id, count(*) AS hits_count, {position("count(*) DESC, region_id")} AS position
FROM web_hits GROUP BY region_id QUALIFY position <= 10
"""

VISIT_STATS = """
SELECT avg(duration) AS avg_duration, avg(page_views) AS avg_pageviews, max(duration) AS max_duration
FROM web_visits
"""

VISITS_BY_OS = f"""
SELECT os, count(DISTINCT visit_id) AS visit_count, {position("count(DISTINCT visit_id) DESC, os")} AS position
FROM web_hits JOIN web_visits USING (user_id, counter_id)
WHERE event_date = start_date
GROUP BY os QUALIFY position <= 10
"""

# Also runs in Spark, where it serves as the example of querying the views with SQL.
HITS_PER_VISIT = """
SELECT counter_id, hits, visits, CAST(hits AS DOUBLE) / visits AS hits_per_visit
FROM (SELECT counter_id, count(*) AS hits FROM web_hits GROUP BY counter_id) AS logged
JOIN (SELECT counter_id, count(DISTINCT visit_id) AS visits FROM web_visits GROUP BY counter_id) AS recorded
USING (counter_id)
WHERE visits > 0
"""

DAILY_COUNTER_REPORT = f"""
WITH both_logs AS (
    SELECT counter_id, event_date AS day, 1 AS hit, user_id FROM web_hits
    UNION ALL BY NAME
    SELECT counter_id, start_date AS day, CAST(sign AS BIGINT) AS sign, is_new, is_bounce, page_views, duration
    FROM web_visits
)
SELECT counter_id, day, count(hit) AS hits, count(DISTINCT user_id) AS unique_users, {total("sign")} AS visits,
    {total("if(is_new = 1, sign, 0)")} AS new_visits, {total("if(is_bounce = 1, sign, 0)")} AS bounces,
    {total("sign * page_views")} AS page_views,
    CASE WHEN sum(sign) FILTER (duration IS NOT NULL) > 0
        THEN sum(sign * CAST(duration AS HUGEINT)) / sum(sign) FILTER (duration IS NOT NULL) END AS avg_duration
FROM both_logs WHERE counter_id IS NOT NULL AND day IS NOT NULL GROUP BY counter_id, day
"""

TRAFFIC_SPIKES = """
WITH days AS (SELECT counter_id, event_date, count(*) AS hits FROM web_hits GROUP BY ALL)
SELECT d.counter_id, d.event_date, d.hits, median(e.hits) AS baseline, d.hits / median(e.hits) AS ratio
FROM days d JOIN days e ON e.counter_id = d.counter_id AND d.event_date - e.event_date BETWEEN 1 AND 7
GROUP BY d.counter_id, d.event_date, d.hits
HAVING count(*) >= 4 AND d.hits >= 20 AND d.hits > 3 * median(e.hits)
"""

TRAFFIC_ROLLUP = """
SELECT CAST(3 - grouping(counter_id) - grouping(region_id) - grouping(os) AS INTEGER) AS level,
    counter_id, region_id, os, count(*) AS hits, count(DISTINCT user_id) AS unique_users
FROM web_hits GROUP BY ROLLUP (counter_id, region_id, os)
"""

TOP_PAGES_PER_COUNTER = f"""
WITH views AS (SELECT counter_id, {page("url")} AS page, user_id, title FROM web_hits),
pages AS (
    SELECT counter_id, page, {position("count(*) DESC, page", "counter_id")} AS position,
        count(*) AS hits, count(DISTINCT user_id) AS unique_users
    FROM views WHERE counter_id IS NOT NULL AND page IS NOT NULL GROUP BY counter_id, page QUALIFY position <= 10
),
titles AS (
    SELECT counter_id, page, title FROM views WHERE title <> '' GROUP BY counter_id, page, title
    QUALIFY {position("count(*) DESC, title", "counter_id, page")} = 1
)
SELECT * FROM pages LEFT JOIN titles USING (counter_id, page)
"""

TRAFFIC_SOURCES = f"""
WITH kinds AS (
    SELECT counter_id, user_id, {host("referer")} AS referring_host,
        CASE WHEN coalesce(referer, '') = '' THEN 'direct' WHEN referring_host IS NULL THEN 'unknown'
            WHEN referring_host = {host("url")} THEN 'internal' ELSE 'external' END AS source_kind
    FROM web_hits
)
SELECT counter_id, source_kind, if(source_kind = 'external', referring_host, NULL) AS source_host, count(*) AS hits,
    count(DISTINCT user_id) AS unique_users, count(*) / sum(count(*)) OVER (PARTITION BY counter_id) AS share
FROM kinds GROUP BY 1, 2, 3
"""

SEARCH_PHRASES = r"""
WITH pieces AS (
    SELECT counter_id, user_id,
        list_filter(string_split(regexp_extract(split_part(referer, '#', 1), '(?s)\?(.*)', 1), '&'),
            lambda piece: starts_with(piece, 'q='))[1][3:] AS encoded
    FROM web_hits
),
phrases AS (
    SELECT counter_id, user_id,
        trim(regexp_replace(lower(try(url_decode(replace(encoded, '+', ' ')))), ' +', ' ', 'g'), ' ') AS phrase
    FROM pieces WHERE regexp_full_match(encoded, '([^%]|%[0-9A-Fa-f]{2})*')
)
SELECT counter_id, phrase, count(*) AS hits, count(DISTINCT user_id) AS unique_users
FROM phrases WHERE phrase <> '' GROUP BY ALL
"""

PAGE_VIEWS = f"""
SELECT watch_id AS hit_id, user_id AS visitor, event_time AS seen_at, {host("url")} AS host, {page("url")} AS page
FROM web_hits
"""

HITS_WITH_VALID_REGIONS = (
    "SELECT * REPLACE (if(region_id < 0, 0, region_id) AS region_id) FROM web_hits"
)

HIT_COUNT = "SELECT count(*) AS hits FROM web_hits"

VISIT_COUNT = "SELECT count(DISTINCT visit_id) AS visits FROM web_visits"

VISIT_MEANS = """
SELECT avg(duration) AS avg_duration, avg(page_views) AS avg_page_views, avg(hits) AS avg_hits,
    avg(is_new) AS avg_is_new, avg(is_bounce) AS avg_is_bounce
FROM web_visits
"""

VISIT_MAXIMA = """
SELECT max(duration) AS max_duration, max(page_views) AS max_page_views, max(hits) AS max_hits,
    max(start_time) AS max_start_time
FROM web_visits
"""

HITS_PER_SITE = "SELECT counter_id, count(*) AS hits FROM web_hits GROUP BY ALL"

BUSIEST_SITES = f"""
SELECT *, {position("hits DESC, counter_id")} AS position FROM ({HITS_PER_SITE}) QUALIFY position <= 10
"""

USERS_PER_OS = (
    "SELECT os, count(DISTINCT user_id) AS unique_users FROM web_hits GROUP BY ALL"
)

HITS_PER_OS_AND_SITE = (
    "SELECT os, counter_id, count(*) AS cnt FROM web_hits GROUP BY ALL"
)

OS_AND_SITE_COMBINATIONS = (
    f"SELECT count(*) AS group_count FROM ({HITS_PER_OS_AND_SITE})"
)

SEGMENT_CHANGES = f"""
WITH dated AS (SELECT *, event_date >= DATE '2025-03-31' AS is_later FROM web_hits WHERE event_date IS NOT NULL),
periods AS (SELECT count(*) FILTER (NOT is_later) AS b, count(*) FILTER (is_later) AS a FROM dated),
segments AS (
    SELECT concat_ws(',', if(grouping(counter_id) = 0, 'counter_id', NULL),
            if(grouping(region_id) = 0, 'region_id', NULL), if(grouping(os) = 0, 'os', NULL)) AS dimensions,
        counter_id, region_id, os,
        count(*) FILTER (NOT is_later) AS hits_before, count(*) FILTER (is_later) AS hits_after
    FROM dated GROUP BY CUBE (counter_id, region_id, os)
),
moves AS (
    SELECT *, hits_before + hits_after AS hits, CAST(hits_after * b - hits_before * a AS DOUBLE) AS moved
    FROM segments, periods WHERE dimensions <> '' AND a * b > 0 AND 1000 * hits >= a + b
)
SELECT * EXCLUDE (a, b, hits, moved), moved / (a * b) AS share_change, moved / sqrt(hits * a * b) AS score,
    {position("moved * moved / hits DESC, len(string_split(dimensions, ',')), dimensions, counter_id, region_id, os")}
        AS position
FROM moves
"""
