"""Reference SQL definitions of the taxi reports."""

from clicklens.functions.definitions import micros_between, position, total, utc_day
from clicklens.sources.schemas import TRIPS

_ELAPSED = micros_between("pickup_time", "dropoff_time")
_DERIVED_SUM = (
    "list_sum([CAST(fare_cents AS HUGEINT) * i % 1000 FOR i IN range(1, 101)])"
)
_WITH_ZONES = """
taxi_trips LEFT JOIN taxi_zones pu ON pu.location_id = pu_location_id
LEFT JOIN taxi_zones dz ON dz.location_id = do_location_id
"""

INFLATED_TRIPS = (
    "SELECT *, CAST(unnest(range(10)) AS INTEGER) AS copy_id FROM taxi_trips"
)

WIDE_TRIPS = "SELECT *, {} FROM taxi_trips".format(
    ", ".join(
        f"CAST(CAST(fare_cents AS HUGEINT) * {i} % 1000 AS SMALLINT) AS w_{i}"
        for i in range(1, 101)
    )
)

WIDE_TRIP_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{trip_end}' AS trip_end, {column} AS location_id, count(*) AS trips,
        CAST(sum({_DERIVED_SUM}) AS BIGINT) AS derived_total
    FROM taxi_trips GROUP BY {column}
    """
    for trip_end, column in (
        ("pickup", "pu_location_id"),
        ("dropoff", "do_location_id"),
    )
)

ZONE_DAY_PAIRS = f"""
WITH dated AS (SELECT *, {utc_day("pickup_time")} AS day FROM taxi_trips)
SELECT pu_location_id, count(DISTINCT a.trip_id) AS trips, count(*) AS pair_count,
    count(*) FILTER (a.fare_cents > b.fare_cents) AS dearer_pairs, max(a.fare_cents - b.fare_cents) AS max_fare_gap
FROM dated a JOIN dated b USING (pu_location_id, day) GROUP BY pu_location_id
"""

SHARED_RIDE_PAIRS = f"""
SELECT a.trip_id AS first_trip_id, b.trip_id AS second_trip_id, pu_location_id, do_location_id,
    abs({micros_between("a.pickup_time", "b.pickup_time")}) // 1000000 AS gap_seconds,
    a.passenger_count + b.passenger_count AS passengers
FROM taxi_trips a JOIN taxi_trips b USING (pu_location_id, do_location_id)
WHERE a.trip_id < b.trip_id AND abs({micros_between("a.pickup_time", "b.pickup_time")}) <= 120e6
"""

PEAK_TRIPS_IN_PROGRESS = """
WITH moving AS (SELECT * FROM taxi_trips WHERE dropoff_time > pickup_time),
levels AS (
    SELECT a.pu_location_id, a.trip_id, a.pickup_time, count(*) AS under_way
    FROM moving a JOIN moving b ON a.pu_location_id = b.pu_location_id
        AND b.pickup_time <= a.pickup_time AND a.pickup_time < b.dropoff_time
    GROUP BY ALL
)
SELECT pu_location_id, count(*) AS trips, max(under_way) AS peak_trips,
    first(pickup_time ORDER BY under_way DESC, pickup_time) AS peak_time
FROM levels GROUP BY pu_location_id
"""

TRIPS_BY_DAY = f"SELECT *, {utc_day('pickup_time')} AS pickup_date FROM taxi_trips"

ZONE_PAYMENT_SUMMARY = f"""
SELECT pu_location_id, payment_type, {total("n")} AS trips, count(*) AS days, {total("fares")} AS fare_cents,
    {total("fares")} / count(*) AS avg_daily_fare_cents, max(n) AS max_daily_trips,
    {position(f"{total('fares')} DESC, pu_location_id, payment_type")} AS position
FROM (
    SELECT pu_location_id, payment_type, {utc_day("pickup_time")}, count(*) AS n, sum(fare_cents) AS fares
    FROM taxi_trips GROUP BY ALL
)
GROUP BY pu_location_id, payment_type
"""

NAMED_TRIPS = f"""
SELECT trip_id, pickup_time, fare_cents,
    pu_location_id, pu.borough AS pu_borough, pu.zone_name AS pu_zone, pu.location_id IS NOT NULL AS pu_known,
    do_location_id, dz.borough AS do_borough, dz.zone_name AS do_zone, dz.location_id IS NOT NULL AS do_known
FROM {_WITH_ZONES}
"""

BOROUGH_FLOWS = f"""
WITH named AS (
    SELECT taxi_trips.*, pu.borough AS pu_borough, dz.borough AS do_borough,
        count(*) OVER (PARTITION BY pu_location_id, do_location_id) AS route_trips
    FROM {_WITH_ZONES}
)
SELECT pu_borough, do_borough, count(*) AS trips, {total("total_cents")} AS total_cents,
    median({_ELAPSED}) FILTER ({_ELAPSED} > 0) / 1e6 AS median_seconds,
    first(pu_location_id ORDER BY route_trips DESC, pu_location_id, do_location_id) AS top_pu_location_id,
    first(do_location_id ORDER BY route_trips DESC, pu_location_id, do_location_id) AS top_do_location_id,
    max(route_trips) AS top_route_trips
FROM named GROUP BY pu_borough, do_borough
"""

TRIP_STATUSES = f"""
SELECT trip_id,
    CASE WHEN original < trip_id THEN 'duplicate'
        WHEN {_ELAPSED} IS NULL OR {_ELAPSED} <= 0 OR {_ELAPSED} > 6 * 3600e6 THEN 'bad_time'
        WHEN trip_distance IS NULL OR isnan(trip_distance) OR trip_distance <= 0 OR trip_distance > 200
            THEN 'bad_distance'
        WHEN fare_cents IS NULL OR fare_cents < 0 THEN 'bad_fare'
        WHEN NOT zones_known THEN 'unknown_zone' ELSE 'ok' END AS status,
    nullif(original, trip_id) AS duplicate_of
FROM (
    SELECT taxi_trips.*, pu.location_id IS NOT NULL AND dz.location_id IS NOT NULL AS zones_known,
        min(trip_id) OVER (PARTITION BY {", ".join(TRIPS.names[1:])}) AS original
    FROM {_WITH_ZONES}
)
"""

# Replicating each side of the self-join 10x multiplies pair counts by 100 and leaves the averages unchanged.
WIDE_RUN_SUMMARY = f"""
WITH wide AS MATERIALIZED (SELECT pu_location_id, payment_type, fare_cents, {_DERIVED_SUM} AS derived FROM taxi_trips)
SELECT pu_location_id, a.payment_type AS left_payment, b.payment_type AS right_payment, 100 * count(*) AS pair_count,
    avg(a.fare_cents) AS avg_left_fare, avg(b.derived) AS avg_right_w,
    {position("count(*) DESC, pu_location_id, a.payment_type, b.payment_type")} AS position
FROM wide a JOIN wide b USING (pu_location_id) GROUP BY 1, 2, 3
"""
