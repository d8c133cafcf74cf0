"""Reference SQL for line parsing and the expected output of the delivery jobs."""

from pyspark.sql.types import StructField

from clicklens.functions.definitions import position, total
from clicklens.quality.definitions import collapsed_visits_sql
from clicklens.quality.deliveries import CODED_HIT_COLUMNS, CODED_VISIT_COLUMNS
from clicklens.sources.schemas import HITS, VISITS
from clicklens.sources.tsv import HIT_LAYOUT, VISIT_LAYOUT, FileLayout

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_NOT_BLANK = r"regexp_matches(line, '\S')"
_HIT_COLUMNS = ", ".join(HITS.names)


def _typed(expr: str, column: StructField) -> str:
    type_name = column.dataType.simpleString()
    if type_name == "string":
        return expr
    if type_name == "timestamp":
        pattern = f"{_DATE_PATTERN} {_TIME_PATTERN}"
        cast_expr = f"TRY_CAST({expr} AS TIMESTAMP) AT TIME ZONE 'UTC'"
    else:
        pattern = _DATE_PATTERN if type_name == "date" else "[+-]?[0-9]+"
        cast_expr = f"TRY_CAST({expr} AS {type_name})"
    year_check = (
        f" AND NOT starts_with({expr}, '0000')"
        if type_name in ("timestamp", "date")
        else ""
    )
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}'){year_check} THEN {cast_expr} END"


def parsed_lines_sql(relation: str, layout: FileLayout, quotes: bool = True) -> str:
    """Return a subquery that parses lines into ``line_id``, ``file_name`` and the layout's columns."""
    if quotes:
        fields = r"""[
            CASE WHEN field = '' THEN NULL WHEN regexp_full_match(field, '"[^"]*"') THEN field[2:-2]
                WHEN regexp_full_match(field, '"[^"]*') THEN field[2:] ELSE field END
            FOR field IN regexp_extract_all(chr(9) || line, '\t("[^"]*$|"[^"]*"[^\t]*|[^\t]*)', 1)
        ]"""
    else:
        fields = "[nullif(field, '') FOR field IN string_split(line, chr(9))]"
    columns = ", ".join(
        _typed(rf"nullif(fields[{index}], '\N')", column) + f" AS {column.name}"
        for index, column in enumerate(layout.schema, 1)
    )
    return f"(SELECT line_id, file_name, {columns} FROM (SELECT *, {fields} AS fields FROM {relation} WHERE {_NOT_BLANK}))"


def _validated_lines_sql(relation: str, layout: FileLayout) -> str:
    bad_column_cases = " ".join(
        rf"WHEN fields[{index}] NOT IN ('', '\N') AND {_typed(f'fields[{index}]', column)} IS NULL THEN '{column.name}'"
        for index, column in enumerate(layout.schema, 1)
    )
    return rf"""(
    SELECT '{layout.source}' AS source, line_id, file_name,
        CASE WHEN fields[1] = '{layout.header[0]}' THEN 'header'
            WHEN regexp_matches(line, '(^|\t)"[^"]*$') THEN 'open_quote'
            WHEN len(fields) < {len(layout.schema)} THEN 'too_few_fields'
            WHEN len(fields) > {len(layout.schema)} THEN 'too_many_fields'
            WHEN unfit IS NOT NULL THEN 'bad_value' END AS reason,
        if(reason = 'bad_value', unfit, NULL) AS bad_column, line
    FROM (SELECT *, string_split(line, chr(9)) AS fields, CASE {bad_column_cases} END AS unfit FROM {relation})
    WHERE {_NOT_BLANK}
    )"""


def _accepted_lines_sql(relation: str, layout: FileLayout) -> str:
    return parsed_lines_sql(
        f"(SELECT * FROM {_validated_lines_sql(relation, layout)} WHERE reason IS NULL)",
        layout,
    )


QUARANTINED_LINES = f"""
SELECT * FROM {_validated_lines_sql("hit_lines", HIT_LAYOUT)} WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM {_validated_lines_sql("visit_lines", VISIT_LAYOUT)} WHERE reason IS NOT NULL
"""

FILE_LEDGER = " UNION ALL ".join(
    f"""
    SELECT '{layout.source}' AS source, file_name, count(*) AS lines, count(*) - count(loaded.line_id) AS blank_lines,
        count(loaded.line_id) AS loaded_rows, count(loaded.line_id) - count({layout.date_column}) AS undated_rows,
        min({layout.date_column}) AS first_date, max({layout.date_column}) AS last_date
    FROM {relation} LEFT JOIN {parsed_lines_sql(relation, layout)} AS loaded USING (file_name, line_id) GROUP BY file_name
    """
    for relation, layout in (("hit_lines", HIT_LAYOUT), ("visit_lines", VISIT_LAYOUT))
)

MERGED_HITS = f"""
WITH candidates AS (
    SELECT NULL AS line_id, * FROM web_hits
    UNION ALL
    SELECT line_id, {_HIT_COLUMNS} FROM {_accepted_lines_sql("hit_lines", HIT_LAYOUT)}
)
SELECT {_HIT_COLUMNS},
    CASE count(line_id) OVER hit WHEN 0 THEN 'stored' WHEN count(*) OVER hit THEN 'inserted' ELSE 'updated' END
        AS origin
FROM candidates WHERE watch_id IS NOT NULL WINDOW hit AS (PARTITION BY watch_id)
QUALIFY {position(f"line_id DESC NULLS LAST, event_time, {_HIT_COLUMNS}", "watch_id")} = 1
"""

UPSERTED_VISITS = f"""
WITH delivered AS (SELECT {", ".join(VISITS.names)} FROM {_accepted_lines_sql("visit_lines", VISIT_LAYOUT)})
SELECT * EXCLUDE (live_states),
    visit_id IN (SELECT visit_id FROM delivered WHERE visit_id IS NOT NULL AND sign IN (1, -1)) AS touched
FROM ({collapsed_visits_sql("(FROM web_visits UNION ALL FROM delivered)")})
"""

REFRESHED_DAILY_TRAFFIC = f"""
SELECT event_date, counter_id, count(*) AS hits, count(DISTINCT user_id) AS unique_users,
    bool_or(bool_or(delivered)) OVER (PARTITION BY event_date) AS refreshed
FROM (
    SELECT event_date, counter_id, user_id, false AS delivered FROM web_hits
    UNION ALL
    SELECT event_date, counter_id, user_id, true FROM {parsed_lines_sql("hit_lines", HIT_LAYOUT)}
)
WHERE event_date IS NOT NULL GROUP BY event_date, counter_id
"""

DELIVERY_LATENESS = " UNION ALL ".join(
    f"""
    SELECT '{layout.source}' AS source, days_late, count(*) AS row_count, count(DISTINCT file_name) AS files,
        if(days_late IS NULL, NULL, sum(count(days_late)) OVER (ORDER BY days_late) / sum(count(days_late)) OVER ())
            AS arrived_share
    FROM (
        SELECT file_name, regexp_extract(file_name, '{_DATE_PATTERN}') AS named_day,
            CAST({_typed("named_day", HITS["event_date"])} - {layout.date_column} AS INTEGER) AS days_late
        FROM {parsed_lines_sql(relation, layout)}
    )
    GROUP BY days_late
    """
    for relation, layout in (("hit_lines", HIT_LAYOUT), ("visit_lines", VISIT_LAYOUT))
)

DELIVERY_DRIFT = f"""
WITH delivered_hits AS MATERIALIZED {parsed_lines_sql("hit_lines", HIT_LAYOUT)},
delivered_visits AS MATERIALIZED {parsed_lines_sql("visit_lines", VISIT_LAYOUT)}
""" + " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, '{column}' AS column_name, sum(abs(moved)) / any_value(whole) / 2 AS distance,
        first(value ORDER BY abs(moved) DESC, value) FILTER (whole > 0) AS top_value,
        first(moved / whole ORDER BY abs(moved) DESC, value) AS top_change,
        {total("CAST(value IS NOT NULL AND stored = 0 AS INTEGER)")} AS new_values
    FROM (
        SELECT *, delivered * sum(stored) OVER () - stored * sum(delivered) OVER () AS moved,
            nullif(sum(stored) OVER () * sum(delivered) OVER (), 0) AS whole
        FROM (
            SELECT CAST({column} AS BIGINT) AS value, sum(1 - is_delivered) AS stored, sum(is_delivered) AS delivered
            FROM (
                SELECT {column}, 0 AS is_delivered FROM web_{source}
                UNION ALL
                SELECT {column}, 1 FROM delivered_{source}
            )
            GROUP BY value
        )
    )
    """
    for source, columns in (
        ("hits", CODED_HIT_COLUMNS),
        ("visits", CODED_VISIT_COLUMNS),
    )
    for column in columns
)

APPENDED_HITS_PER_DAY = f"""
SELECT event_date, {total("copies")} AS hits, count(*) AS distinct_rows
FROM (
    SELECT *, count(*) AS copies
    FROM (FROM web_hits UNION ALL SELECT {_HIT_COLUMNS} FROM {parsed_lines_sql("hit_lines", HIT_LAYOUT)}) GROUP BY {_HIT_COLUMNS}
)
GROUP BY event_date
"""

DELIVERED_IDS_IN_STORE = f"""
SELECT watch_id, event_date, count(*) AS stored_rows
FROM web_hits WHERE watch_id IN (SELECT watch_id FROM {parsed_lines_sql("hit_lines", HIT_LAYOUT)}) GROUP BY ALL
"""

JOIN_REPORT_AFTER_DELIVERY = f"""
WITH hits AS (FROM web_hits UNION ALL SELECT {_HIT_COLUMNS} FROM {parsed_lines_sql("hit_lines", HIT_LAYOUT)}),
visits AS (FROM web_visits UNION ALL SELECT {", ".join(VISITS.names)} FROM {parsed_lines_sql("visit_lines", VISIT_LAYOUT)})
SELECT counter_id, count(*) FILTER (kind = 'hit') AS hit_rows, count(*) FILTER (kind = 'visit') AS visit_rows,
    count(*) FILTER (kind = 'pair') AS pairs, count(*) FILTER (same_day) AS same_day_pairs,
    count(DISTINCT user_id) AS matched_users
FROM (
    SELECT counter_id, 'hit' AS kind FROM hits
    UNION ALL BY NAME
    SELECT counter_id, 'visit' AS kind FROM visits
    UNION ALL BY NAME
    SELECT counter_id, 'pair' AS kind, user_id, event_date = start_date AS same_day
    FROM hits JOIN visits USING (user_id, counter_id)
)
GROUP BY counter_id
"""
