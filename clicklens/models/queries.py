"""Run the models on a data directory, training on rows before ``cutoff`` (a UTC date) and predicting the rest."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.times import utc_day
from clicklens.models import (
    bounce,
    forecast,
    recommendations,
    segments,
    trip_duration,
    unusual_users,
)
from clicklens.sources import tables
from clicklens.sources.scratch import materialize, new_scratch_path

CUTOFF = datetime.date(2025, 3, 31)


def predict_bounce(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime.date = CUTOFF,
) -> DataFrame:
    """Train a model, save it to ``output`` and predict the bounce probability of visits from ``cutoff`` onwards."""
    output = output or new_scratch_path(spark, "bounce-model")
    visits = materialize(
        bounce.labelled_visits(tables.visits(spark, data_dir)), "visits"
    )
    is_train = utc_day("start_time") < F.lit(cutoff)
    bounce.train(visits.filter(is_train), output)
    return bounce.BounceModel.load(spark, output).score(visits.filter(~is_train))


def predict_trip_duration(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime.date = CUTOFF,
) -> DataFrame:
    """Train a model, save it to ``output`` and return predicted and actual trip durations from ``cutoff`` onwards."""
    output = output or new_scratch_path(spark, "duration-model")
    trips = trip_duration.filter_valid_trips(tables.trips(spark, data_dir))
    is_train = utc_day("pickup_time") < F.lit(cutoff)
    trip_duration.train(trips.filter(is_train), output)
    scored = trip_duration.score(trips.filter(~is_train), output)
    return scored.select("trip_id", "actual_seconds", "predicted_seconds")


def recommend_counters(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Recommend up to five unvisited sites to each visitor."""
    return recommendations.recommend_counters(
        tables.hits(spark, data_dir).filter(F.col("event_date") < F.lit(cutoff))
    )


def forecast_counter_hits(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Return each site's forecast and actual daily hits for the week starting at ``cutoff``."""
    return forecast.forecast_counter_hits(tables.hits(spark, data_dir), cutoff)


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitors into five segments by browsing volume and breadth."""
    return segments.segment_users(tables.hits(spark, data_dir))


def score_unusual_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each visitor's browsing behaviour."""
    return unusual_users.score_unusual_users(tables.hits(spark, data_dir))
