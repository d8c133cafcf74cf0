"""Segment visitors by browsing volume and breadth."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count
from clicklens.operators.shaping import cached
from clicklens.sources.scratch import materialize

MEASURES = ["hits", "active_days", "counters", "urls"]

# k-means|| spreads the initial centroids well, while random initialisation never picks fewer than requested.
_INIT_MODES = ("k-means||", "k-means||", "random")


def compute_browsing_measures(hits: DataFrame) -> DataFrame:
    """Count hits and distinct days, sites and URLs per visitor."""
    return (
        hits.filter(F.isnotnull("user_id"))
        .groupBy("user_id")
        .agg(
            row_count().alias("hits"),
            F.count_distinct("event_date").alias("active_days"),
            F.count_distinct("counter_id").alias("counters"),
            F.count_distinct("url").alias("urls"),
        )
    )


def _standardise_measures(users: DataFrame) -> dict[str, Column]:
    """Log-transform each non-constant measure and scale it to zero mean and unit variance."""
    log_cols = {name: F.log1p(name) for name in MEASURES}
    moments = users.agg(
        *(
            F.array(F.avg(log_col), F.stddev_pop(log_col))
            for log_col in log_cols.values()
        )
    ).first()
    return {
        f"scaled_{name}": (log_col - mean) / stddev
        for (name, log_col), (mean, stddev) in zip(
            log_cols.items(), moments, strict=True
        )
        if stddev
    }


def segment_users(hits: DataFrame, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Return each visitor's measures and k-means ``segment``, numbered from least to most active.

    Many visitors have identical measures, so clustering runs on the distinct points, weighted by
    visitor count. The lowest-cost model from several initialisations is used.
    """
    users = materialize(compute_browsing_measures(hits), "users")
    scaled_cols = _standardise_measures(users)
    if not scaled_cols:
        return users.withColumn("segment", F.lit(0))

    assembler = VectorAssembler(inputCols=list(scaled_cols), outputCol="features")
    weighted_points = users.groupBy(*MEASURES).agg(row_count().alias("weight"))
    with cached(
        assembler.transform(
            materialize(weighted_points, "points").withColumns(scaled_cols)
        )
    ) as points:
        models = [
            KMeans(
                k=num_segments,
                weightCol="weight",
                maxIter=40,
                initMode=mode,
                seed=seed + attempt,
            ).fit(points)
            for attempt, mode in enumerate(_INIT_MODES)
        ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    clusters_by_activity = np.argsort(
        [centroid.sum() for centroid in best_model.clusterCenters()]
    )
    cluster_to_segment = F.lit(np.argsort(clusters_by_activity).tolist())
    predictions = best_model.transform(
        assembler.transform(users.withColumns(scaled_cols))
    )
    return predictions.select(
        *users.columns, cluster_to_segment[F.col("prediction")].alias("segment")
    )
