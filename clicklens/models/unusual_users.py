"""Score visitors on anomalous browsing behaviour to detect bots.

A rate-limited bot has no traffic bursts, but still stands out through regular intervals between hits,
missing referers, night-time activity and continuous sessions. For each feature, the model estimates
the between-visitor and within-visitor variance. Deviations are scaled by both, so a handful of
unusual hits cannot produce a high score.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count
from clicklens.functions.times import SECOND, micros_between, utc_hour_of_day
from clicklens.operators.sequences import with_previous, with_time_block
from clicklens.sources.schemas import USER_SITE_KEYS
from clicklens.sources.scratch import materialize
from clicklens.visitors.sessions import SESSION_GAP, filter_timestamped_hits

BEHAVIOUR_FEATURES = ["pace", "rhythm", "no_referer", "night", "persistence"]

_NIGHT_HOURS = 6
_MIN_VARIANCE = 1e-4


def _extract_observations(hits: DataFrame) -> DataFrame:
    """Return one row of behaviour feature values per visitor, site and timestamp."""
    no_referer = (F.coalesce("referer", F.lit("")) == "").cast("double")
    hits_with_block = with_time_block(
        filter_timestamped_hits(hits), USER_SITE_KEYS, F.unix_micros("event_time")
    )
    observations = hits_with_block.groupBy(*USER_SITE_KEYS, "block", "event_time")
    observations = observations.agg(
        row_count().alias("hits"), F.avg(no_referer).alias("no_referer")
    )
    lagged = with_previous(
        observations, USER_SITE_KEYS, ["event_time"], F.col("block"), ["event_time"]
    )
    gap_micros = micros_between("previous.event_time", "event_time")
    in_session = F.coalesce(gap_micros <= SESSION_GAP, F.lit(False))
    return lagged.withColumns(
        {
            "pace": F.when(in_session, F.log1p(gap_micros / SECOND)),
            "night": (utc_hour_of_day("event_time") < _NIGHT_HOURS).cast("double"),
            "persistence": in_session.cast("double"),
        }
    )


def compute_behaviour_stats(hits: DataFrame) -> DataFrame:
    """Return a struct of ``mean``, per-observation ``variance`` and observation ``count`` per visitor and feature."""

    def build_stats(mean: Column, variance: Column, count: Column) -> Column:
        return F.struct(
            mean.alias("mean"), variance.alias("variance"), count.alias("count")
        )

    averaged_features = [name for name in BEHAVIOUR_FEATURES if name != "rhythm"]
    log_pace_stddev = F.log(F.stddev("pace") + 0.05)
    return (
        _extract_observations(hits)
        .groupBy("user_id")
        .agg(
            F.sum("hits").alias("hits"),
            *(
                build_stats(F.avg(name), F.variance(name), F.count(name)).alias(name)
                for name in averaged_features
            ),
            # The log of a standard deviation estimated from n values has a variance of about 1 / (2n - 2).
            build_stats(
                F.when(F.count("pace") > 3, log_pace_stddev),
                F.lit(0.5),
                F.count("pace") - 1,
            ).alias("rhythm"),
        )
    )


def _compute_z_scores(user_stats: DataFrame) -> dict[str, Column]:
    """Estimate each feature's baseline, weighting visitors equally, and return z-score expressions against it."""

    def aggregate_baseline(name: str) -> Column:
        feature = F.col(name)
        inverse_count = F.when(
            feature["mean"].isNotNull(), F.try_divide(F.lit(1), feature["count"])
        )
        return F.array(
            F.avg(feature["mean"]),
            F.variance(feature["mean"]),
            F.avg(feature["variance"]),
            F.avg(inverse_count),
        )

    z_scores = {}
    for name, baseline in zip(
        BEHAVIOUR_FEATURES,
        user_stats.agg(*map(aggregate_baseline, BEHAVIOUR_FEATURES)).first(),
        strict=True,
    ):
        mean, total_var, within_var, mean_inverse_count = (
            value or 0.0 for value in baseline
        )
        between_var = max(
            total_var - within_var * mean_inverse_count, 0.1 * total_var, _MIN_VARIANCE
        )
        feature = F.col(name)
        z_score = (feature["mean"] - mean) / F.sqrt(
            between_var + F.try_divide(F.lit(within_var), feature["count"])
        )
        z_scores[name] = F.coalesce(z_score, F.lit(0.0))
    return z_scores


def score_unusual_users(hits: DataFrame) -> DataFrame:
    """Return ``score``, ``main_reason`` and per-feature z-scores for each visitor with a timestamped hit on a site.

    The score is the root mean square of the z-scores. Human visitors score around 1 and rarely above 3.
    """
    user_stats = materialize(compute_behaviour_stats(hits), "habits")
    scored = user_stats.withColumns(_compute_z_scores(user_stats))
    top_feature = F.greatest(
        *(
            F.struct(F.abs(name).alias("size"), F.lit(name).alias("name"))
            for name in BEHAVIOUR_FEATURES
        )
    )
    return scored.select(
        "user_id",
        "hits",
        F.sqrt(
            sum(F.col(name) ** 2 for name in BEHAVIOUR_FEATURES)
            / len(BEHAVIOUR_FEATURES)
        ).alias("score"),
        top_feature["name"].alias("main_reason"),
        *(F.col(name).alias(f"{name}_z") for name in BEHAVIOUR_FEATURES),
    )
