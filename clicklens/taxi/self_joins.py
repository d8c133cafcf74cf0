"""Queries that compare trips from the same pickup zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count, total
from clicklens.functions.times import HOUR, SECOND, floor_div, utc_day
from clicklens.operators.hot_keys import HotKeys
from clicklens.operators.joins import skew_join
from clicklens.operators.sequences import running_peak

# In a self-join each row matches every row with its key, so salt buckets are much smaller than for a lookup join.
_SELF_JOIN_FAN_OUT = 50


def zone_day_pairs(trips: DataFrame) -> DataFrame:
    """Return statistics per pickup zone for ordered pairs of trips on the same UTC day, including self-pairs.

    Uses aggregates instead of a self-join: a day with n trips has n * n pairs, the first fare is higher in
    exactly half of the pairs with unequal non-null fares, and the largest fare gap is max minus min.
    """
    group_keys = ["pu_location_id", "day"]
    trips_with_day = trips.withColumn("day", utc_day("pickup_time")).dropna(
        subset=group_keys
    )
    fare_counts = trips_with_day.groupBy(*group_keys, "fare_cents").agg(
        row_count().alias("trips")
    )
    n_with_fare = F.when(F.isnotnull("fare_cents"), F.col("trips"))
    daily_stats = fare_counts.groupBy(*group_keys).agg(
        F.sum("trips").alias("trips"),
        F.shiftright(
            total(n_with_fare) * total(n_with_fare) - total(n_with_fare * n_with_fare),
            1,
        ).alias("dearer_pairs"),
        (F.max("fare_cents") - F.min("fare_cents")).alias("fare_gap"),
    )
    return daily_stats.groupBy("pu_location_id").agg(
        F.sum("trips").alias("trips"),
        F.sum(F.col("trips") * F.col("trips")).alias("pair_count"),
        F.sum("dearer_pairs").alias("dearer_pairs"),
        F.max("fare_gap").alias("max_fare_gap"),
    )


def shared_ride_pairs(
    trips: DataFrame, max_gap_micros: int = 120 * SECOND
) -> DataFrame:
    """Find pairs of trips on the same route with pickups at most ``max_gap_micros`` apart.

    This is a binned range join with bins of that width. Each trip joins only its own bin and the next, so the
    work is proportional to the number of pairs returned. Skewed bins are salted across many tasks.
    """
    route_keys = ["pu_location_id", "do_location_id"]
    pickup_us = F.unix_micros("pickup_time")
    binned = trips.dropna(subset=[*route_keys, "pickup_time"]).select(
        *route_keys,
        floor_div(pickup_us, max_gap_micros).alias("slot"),
        "trip_id",
        pickup_us.alias("at"),
        "passenger_count",
    )
    exploded = binned.select(
        *route_keys,
        F.explode(F.array("slot", F.col("slot") + 1)).alias("slot"),
        F.struct("at", "trip_id", "passenger_count").alias("earlier"),
    )
    earlier_trip = F.col("earlier")
    gap = F.col("at") - F.col("earlier.at")
    is_ordered = (gap > 0) | ((gap == 0) & (earlier_trip["trip_id"] < F.col("trip_id")))
    join_keys = [*route_keys, "slot"]
    pairs = skew_join(
        binned,
        exploded,
        join_keys,
        hot=HotKeys.of(binned, join_keys, _SELF_JOIN_FAN_OUT),
    )
    return pairs.filter(is_ordered & (gap <= max_gap_micros)).select(
        F.least(earlier_trip["trip_id"], "trip_id").alias("first_trip_id"),
        F.greatest(earlier_trip["trip_id"], "trip_id").alias("second_trip_id"),
        *route_keys,
        floor_div(gap, SECOND).alias("gap_seconds"),
        (earlier_trip["passenger_count"] + F.col("passenger_count")).alias(
            "passengers"
        ),
    )


def peak_trips_in_progress(trips: DataFrame) -> DataFrame:
    """Return the peak number of concurrent trips per pickup zone and when it was first reached.

    Uses a running sum of +1 per pickup and -1 per dropoff. Deltas with the same timestamp are netted, so a trip
    that ends as another begins does not overlap it.
    """
    valid_trips = trips.filter(
        F.isnotnull("pu_location_id") & (F.col("dropoff_time") > F.col("pickup_time"))
    )
    events = valid_trips.select(
        "pu_location_id",
        F.posexplode(F.array("pickup_time", "dropoff_time")).alias("end", "time"),
    )
    deltas = events.groupBy("pu_location_id", F.unix_micros("time").alias("at")).agg(
        F.sum(1 - 2 * F.col("end")).alias("change"),
        F.count_if(F.col("end") == 0).alias("trips"),
    )
    peaks = running_peak(
        deltas,
        ["pu_location_id"],
        "at",
        "change",
        floor_div(F.col("at"), HOUR),
        totals=["trips"],
    )
    return peaks.select(
        "pu_location_id",
        "trips",
        F.col("peak").alias("peak_trips"),
        F.timestamp_micros("peak_at").alias("peak_time"),
    )
