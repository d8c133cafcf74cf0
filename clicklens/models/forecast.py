"""Forecast next week's daily hits per site as a baseline level times weekday seasonality, using all prior days."""

import datetime
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.aggregates import total
from clicklens.operators.joins import size_aware_join
from clicklens.sources.scratch import materialize
from clicklens.traffic.sites import daily_hits

HALF_LIFE_DAYS = 28

_DAYS_PER_WEEK = 7
# Hit count at which a site's own weekday seasonality has the same weight as the global seasonality.
_PRIOR_HITS = 10_000
# Cap daily hits at this multiple of the site's upper quartile so that one spike cannot inflate the forecast.
_SPIKE_FACTOR = 1.5
# Days below this fraction of typical traffic across all sites are treated as partially logged.
_COMPLETENESS_THRESHOLD = 0.5


def _aggregate_by_weekday(
    value: Column, aggregate: Callable[[Column], Column] = F.sum
) -> Column:
    """Aggregate ``value`` into an array with one element per weekday, starting at the cutoff's weekday."""
    weekday_values = (
        F.when(F.pmod("day", F.lit(_DAYS_PER_WEEK)) == weekday, value).otherwise(0)
        for weekday in range(_DAYS_PER_WEEK)
    )
    return F.array(*map(aggregate, weekday_values))


def _array_sum(column: str) -> Column:
    return F.aggregate(column, F.lit(0.0), lambda acc, x: acc + x)


def forecast_counter_hits(
    hits: DataFrame, cutoff: datetime.date, half_life: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Return ``forecast_hits`` and ``actual_hits`` for the seven days from ``cutoff``, per site seen before it.

    The forecast uses only days before the cutoff, with weights that halve every ``half_life`` days.
    The level is the weighted mean over logged days since the site first appeared. Each site's weekday
    seasonality is shrunk towards the global seasonality, with less shrinkage as its traffic grows.
    """
    day = F.col("day")
    weight = F.pow(0.5, -F.col("day") / half_life)
    counts = (
        daily_hits(hits)
        .withColumn("day", F.datediff("event_date", F.lit(cutoff)))
        .filter(day < _DAYS_PER_WEEK)
    )
    upper_quartile = F.percentile(F.when(day < 0, F.col("hits")), 0.75).over(
        Window.partitionBy("counter_id")
    )
    counts = materialize(
        counts.withColumn(
            "past", F.when(day < 0, F.least("hits", _SPIKE_FACTOR * upper_quartile))
        ),
        "days",
    )

    # There is only one row per date, so the unpartitioned window stays small.
    calendar = counts.filter(day < 0).groupBy("day").agg(F.sum("past").alias("past"))
    typical_hits = calendar.agg(F.sum(F.col("past") ** 2) / F.sum("past")).scalar()
    calendar = calendar.withColumn(
        "logged",
        weight
        * F.least(F.lit(1), F.col("past") / (_COMPLETENESS_THRESHOLD * typical_hits)),
    )
    cumulative_weights = _aggregate_by_weekday(
        F.col("logged"), lambda value: F.sum(value).over(Window.orderBy(day.desc()))
    )
    exposure = calendar.select(
        day.alias("first_day"), cumulative_weights.alias("logged")
    )

    observed = _aggregate_by_weekday(
        F.coalesce(weight * F.col("past"), F.lit(0))
    ).alias("observed")
    actual = _aggregate_by_weekday(F.when(day >= 0, F.col("hits")).otherwise(0)).alias(
        "actual"
    )
    sites = counts.groupBy("counter_id").agg(
        F.min("day").alias("first_day"), observed, actual
    )
    level = F.coalesce(
        F.try_divide(_array_sum("observed"), _array_sum("logged")), F.lit(0.0)
    )
    sites = materialize(
        size_aware_join(sites, exposure, ["first_day"]).withColumn("level", level),
        "sites",
    )

    def get_weekday_hits(weekday: int | Column) -> tuple[Column, Column]:
        return F.col("observed")[weekday], F.col("level") * F.col("logged")[weekday]

    ratios = (
        (total(observed_hits) + 1) / (total(expected_hits) + 1)
        for observed_hits, expected_hits in map(get_weekday_hits, range(_DAYS_PER_WEEK))
    )
    global_seasonality, prior, (observed_hits, expected_hits) = (
        sites.agg(F.array(*ratios)).scalar(),
        _PRIOR_HITS / _DAYS_PER_WEEK,
        get_weekday_hits(day),
    )
    return sites.withColumn(
        "day", F.explode(F.sequence(F.lit(0), F.lit(_DAYS_PER_WEEK - 1)))
    ).select(
        "counter_id",
        F.date_add(F.lit(cutoff), day).alias("forecast_date"),
        F.col("actual")[day].alias("actual_hits"),
        (
            F.col("level")
            * (observed_hits + prior * global_seasonality[day])
            / (expected_hits + prior)
        ).alias("forecast_hits"),
    )
