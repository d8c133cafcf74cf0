"""Joins between trips and the zone lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.aggregates import min_row, row_count, total
from clicklens.functions.times import SECOND, micros_between
from clicklens.operators.groups import aggregate_with_median
from clicklens.operators.joins import LookupTable, join_null_safe
from clicklens.sources.scratch import materialize


def zone_lookup(zones: DataFrame) -> LookupTable:
    return LookupTable(zones, "location_id")


def with_zones(trips: DataFrame, lookup: LookupTable) -> DataFrame:
    """Add ``borough``, ``zone`` and ``known`` for the pickup (``pu_``) and the dropoff (``do_``) of every trip."""
    for prefix in ("pu", "do"):
        columns = {
            f"{prefix}_borough": F.col("borough"),
            f"{prefix}_zone": F.col("zone_name"),
            f"{prefix}_known": F.lit(True),
        }
        trips = lookup.add_to(trips, f"{prefix}_location_id", **columns).fillna(
            False, [f"{prefix}_known"]
        )
    return trips


def named_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per trip with its zone names, which are null for ids missing from the lookup table."""
    zone_cols = (
        f"{prefix}_{name}"
        for prefix in ("pu", "do")
        for name in ("location_id", "borough", "zone", "known")
    )
    return with_zones(trips, zone_lookup(zones)).select(
        "trip_id", "pickup_time", "fare_cents", *zone_cols
    )


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the trip count, revenue, exact median of positive durations and busiest route per borough pair."""
    borough_keys = ["pu_borough", "do_borough"]
    route_keys = ["pu_location_id", "do_location_id"]
    lookup = zone_lookup(zones)

    elapsed = micros_between("pickup_time", "dropoff_time")
    enriched = with_zones(
        trips.select(
            *route_keys, "total_cents", F.when(elapsed > 0, elapsed).alias("elapsed")
        ),
        lookup,
    )
    agg_exprs = [row_count().alias("trips"), total("total_cents").alias("total_cents")]
    enriched = materialize(
        enriched.select(*borough_keys, "total_cents", "elapsed"), "timed-trips"
    )
    flows = aggregate_with_median(
        enriched, borough_keys, "elapsed", "median", agg_exprs
    )

    route_counts = with_zones(
        trips.groupBy(*route_keys).agg((-row_count()).alias("minus_trips")), lookup
    )
    top_routes = route_counts.groupBy(*borough_keys).agg(
        min_row(["minus_trips", *route_keys]).alias("top")
    )
    return join_null_safe(flows, top_routes, borough_keys).select(
        *borough_keys,
        "trips",
        "total_cents",
        (F.col("median") / SECOND).alias("median_seconds"),
        *(F.col("top")[name].alias(f"top_{name}") for name in route_keys),
        (-F.col("top.minus_trips")).alias("top_route_trips"),
    )
