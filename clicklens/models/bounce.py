"""Predict, at the start of a visit, the probability that it bounces (ends after one hit)."""

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count, total
from clicklens.functions.times import utc_hour_of_day
from clicklens.operators.joins import skew_join
from clicklens.quality.cleaning import collapse_visits
from clicklens.sources.outputs import resolve_current_version, new_version
from clicklens.sources.scratch import materialize
from clicklens.sources.tables import write_parquet

# Weight of the global prior, in visits, when smoothing site and user bounce rates.
_PRIOR_VISITS = 10
_RIDGE = 0.003
_MIN_PROBABILITY = 0.001
_FEATURES = ["site_odds", "user_lift", "new", "new_unknown", "hour_sin", "hour_cos"]


def labelled_visits(visits: DataFrame) -> DataFrame:
    """Return current visits with a start time and a valid label, selecting the label and columns known at visit start."""
    valid_visits = collapse_visits(visits).filter(
        F.isnotnull("start_time") & F.col("is_bounce").isin(0, 1)
    )
    return valid_visits.select(
        "visit_id", "counter_id", "user_id", "is_new", "start_time", "is_bounce"
    )


def _site_key() -> Column:
    """Build a null-safe join key. Structs with null fields compare equal, so visits without a site form one group."""
    return F.struct("counter_id")


def _build_features(
    visits: DataFrame,
    sites: DataFrame,
    users: DataFrame,
    global_rate: float,
    in_training: bool,
) -> DataFrame:
    """Build features with smoothed site and user bounce rates. Training uses leave-one-out rates to avoid leakage."""
    joined = skew_join(visits.withColumn("site", _site_key()), sites, ["site"], "left")
    joined = skew_join(joined, users, ["user_id"], "left")

    def smooth_rate(prefix: str, prior: Column) -> Column:
        own_bounce, own_visit = (F.col("is_bounce"), 1) if in_training else (0, 0)
        bounce_count = F.col(f"{prefix}_bounces") - own_bounce
        visit_count = F.col(f"{prefix}_visits") - own_visit
        return F.coalesce(
            (bounce_count + _PRIOR_VISITS * prior) / (visit_count + _PRIOR_VISITS),
            prior,
        )

    site_rate = smooth_rate("site", F.lit(global_rate))
    hour_angle = utc_hour_of_day("start_time") * (2 * math.pi / 24)
    return joined.select(
        "visit_id",
        "is_bounce",
        F.log(site_rate / (1 - site_rate)).alias("site_odds"),
        (smooth_rate("user", F.lit(global_rate)) - global_rate).alias("user_lift"),
        F.col("is_new").eqNullSafe(1).cast("double").alias("new"),
        F.isnull("is_new").cast("double").alias("new_unknown"),
        F.sin(hour_angle).alias("hour_sin"),
        F.cos(hour_angle).alias("hour_cos"),
    )


def _global_bounce_rate(sites: DataFrame) -> float:
    bounce_count, visit_count = sites.agg(
        total("site_bounces"), total("site_visits")
    ).first()
    return (bounce_count + 1) / (visit_count + 2)


def _fit_and_save(visits: DataFrame, model_dir: str) -> None:
    def write_counts(prefix: str, key: Column) -> DataFrame:
        counts = row_count().alias(f"{prefix}_visits"), F.sum("is_bounce").alias(
            f"{prefix}_bounces"
        )
        return write_parquet(visits.groupBy(key).agg(*counts), f"{model_dir}/{prefix}s")

    sites = write_counts("site", _site_key().alias("site"))
    users = write_counts("user", F.col("user_id"))
    examples = _build_features(
        visits, sites, users, _global_bounce_rate(sites), in_training=True
    ).drop("visit_id")
    # Add one all-zero example per class so the fit is defined even if the training data is empty or has one class.
    neutral_examples = visits.sparkSession.range(2, numPartitions=1).select(
        "id", *(F.lit(0.0).alias(name) for name in _FEATURES)
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=_FEATURES, outputCol="features"),
            LogisticRegression(
                labelCol="is_bounce",
                probabilityCol="chances",
                regParam=_RIDGE,
                tol=1e-4,
            ),
        ]
    )
    model = pipeline.fit(materialize(examples.unionAll(neutral_examples), "examples"))
    model.save(f"{model_dir}/regression")


def train(visits: DataFrame, path: str) -> None:
    """Fit a logistic regression on labelled visits and save it atomically with the site and user counts."""
    with new_version(visits.sparkSession, path) as model_dir:
        _fit_and_save(visits, model_dir)


@dataclass(frozen=True)
class BounceModel:
    sites: DataFrame
    users: DataFrame
    regression: PipelineModel

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BounceModel":
        model_dir = resolve_current_version(spark, path)
        sites = spark.read.parquet(f"{model_dir}/sites")
        users = spark.read.parquet(f"{model_dir}/users")
        return cls(sites, users, PipelineModel.load(f"{model_dir}/regression"))

    def score(self, visits: DataFrame) -> DataFrame:
        """Return ``visit_id``, ``is_bounce`` and the predicted bounce ``probability``, clipped away from 0 and 1."""
        features = _build_features(
            visits,
            self.sites,
            self.users,
            _global_bounce_rate(self.sites),
            in_training=False,
        )
        probability = vector_to_array("chances")[1]
        clipped = F.least(
            F.greatest(probability, F.lit(_MIN_PROBABILITY)),
            F.lit(1 - _MIN_PROBABILITY),
        )
        return self.regression.transform(features).select(
            "visit_id", "is_bounce", clipped.alias("probability")
        )
