"""Predict trip duration from features available at pickup.

Traffic has a multiplicative effect on duration, so the model is log-linear. As a result it
predicts the median, which minimises absolute error.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.times import (
    SECOND,
    utc_day,
    utc_hour_of_day,
    whole_seconds_between,
)
from clicklens.sources.outputs import resolve_current_version, new_version
from clicklens.taxi.validation import (
    MAX_TRIP_DURATION,
    has_plausible_distance,
    has_plausible_time,
)

_FEATURES = [
    "log_miles",
    "log_miles_squared",
    "hour",
    "weekend",
    "hour_of_week",
    "pickup_zone",
    "dropoff_zone",
]
# Feature hashing needs no zone vocabulary, and the least-squares fit takes a single pass over the trips.
_NUM_HASH_FEATURES = 1_024
_RIDGE = 0.005
_TYPICAL_SECONDS = 900.0


def filter_valid_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with a plausible time and distance, and add ``actual_seconds``."""
    valid_trips = trips.filter(has_plausible_time() & has_plausible_distance())
    return valid_trips.withColumn(
        "actual_seconds", whole_seconds_between("pickup_time", "dropoff_time")
    )


def _with_features(trips: DataFrame) -> DataFrame:
    log_miles = F.log1p("trip_distance")
    hour = utc_hour_of_day("pickup_time").cast("string")
    is_weekend = F.weekday(utc_day("pickup_time")) >= 5
    return trips.withColumns(
        {
            "log_miles": log_miles,
            "log_miles_squared": log_miles * log_miles,
            "hour": hour,
            "weekend": is_weekend,
            "hour_of_week": F.concat_ws("/", hour, is_weekend.cast("string")),
            "pickup_zone": F.col("pu_location_id").cast("string"),
            "dropoff_zone": F.col("do_location_id").cast("string"),
        }
    )


def train(trips: DataFrame, path: str) -> None:
    """Fit the model on validated trips and save it to ``path``."""
    label = F.log1p("actual_seconds").alias("label")
    weight = F.lit(1.0).alias("weight")
    examples = _with_features(trips).select(*_FEATURES, label, weight)
    # Two synthetic examples with near-zero weight keep the fit defined when the training data is empty or constant.
    fallback = trips.sparkSession.range(2, numPartitions=1).select(
        F.log1p(F.col("id") + _TYPICAL_SECONDS).alias("label"),
        F.lit(1e-6).alias("weight"),
    )
    pipeline = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=_FEATURES,
                outputCol="features",
                numFeatures=_NUM_HASH_FEATURES,
            ),
            LinearRegression(
                weightCol="weight",
                regParam=_RIDGE,
                standardization=False,
                solver="normal",
            ),
        ]
    )
    with new_version(trips.sparkSession, path) as version_path:
        pipeline.fit(examples.unionByName(fallback, allowMissingColumns=True)).save(
            version_path
        )


def score(trips: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_seconds`` using the saved model. Null or unseen zones have no learned effect of their own."""
    predictions = PipelineModel.load(
        resolve_current_version(trips.sparkSession, path)
    ).transform(_with_features(trips))
    clamped_seconds = F.least(
        F.greatest(F.expm1("prediction"), F.lit(0.0)), F.lit(MAX_TRIP_DURATION / SECOND)
    )
    return predictions.select(
        *trips.columns, clamped_seconds.alias("predicted_seconds")
    )
