"""Per-site traffic metrics. Sites are identified by ``counter_id``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.aggregates import array_median, row_count, total


def daily_hits(hits: DataFrame) -> DataFrame:
    """Count hits per site and event date, dropping rows where either is null."""
    keys = ["counter_id", "event_date"]
    return hits.dropna(subset=keys).groupBy(*keys).agg(row_count().alias("hits"))


def daily_counter_report(hits: DataFrame, visits: DataFrame) -> DataFrame:
    """Aggregate hit, visitor and visit metrics per site and day.

    A cancellation row repeats the original visit state with sign -1, so weighting by sign nets
    it out without matching it to the row it cancels.
    """
    join_keys = ["counter_id", "day"]
    sign = F.col("sign").cast("long")

    def sum_signs_where(condition: Column) -> Column:
        return F.sum(F.when(condition, sign))

    hit_metrics = hits.groupBy("counter_id", F.col("event_date").alias("day")).agg(
        row_count().alias("hits"), F.count_distinct("user_id").alias("unique_users")
    )
    visits_with_duration = sum_signs_where(F.col("duration").isNotNull())
    total_duration = F.sum(
        F.col("sign") * F.col("duration").cast("decimal(19,0)")
    ).cast("double")
    visit_metrics = visits.groupBy("counter_id", F.col("start_date").alias("day")).agg(
        F.sum(sign).alias("visits"),
        sum_signs_where(F.col("is_new") == 1).alias("new_visits"),
        sum_signs_where(F.col("is_bounce") == 1).alias("bounces"),
        F.sum(sign * F.col("page_views")).alias("page_views"),
        F.when(
            visits_with_duration > 0, F.try_divide(total_duration, visits_with_duration)
        ).alias("avg_duration"),
    )
    joined = hit_metrics.dropna(subset=join_keys).join(
        visit_metrics.dropna(subset=join_keys), join_keys, "full"
    )
    return joined.fillna(
        0, ["hits", "unique_users", "visits", "new_visits", "bounces", "page_views"]
    )


def traffic_spikes(
    hits: DataFrame,
    factor: float = 3,
    min_hits: int = 20,
    lookback_days: int = 7,
    min_days: int = 4,
) -> DataFrame:
    """Find days with at least ``min_hits`` hits and more than ``factor`` times the site's baseline.

    The baseline is the median daily hit count over the preceding ``lookback_days`` days, excluding
    days without hits. It requires at least ``min_days`` days with hits.
    """
    lookback_window = (
        Window.partitionBy("counter_id")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-lookback_days, -1)
    )
    daily_counts = daily_hits(hits).withColumn(
        "earlier", F.collect_list("hits").over(lookback_window)
    )
    with_baseline = daily_counts.filter(F.size("earlier") >= min_days).withColumn(
        "baseline", array_median(F.col("earlier"))
    )
    spikes = with_baseline.filter(
        (F.col("hits") >= min_hits) & (F.col("hits") > factor * F.col("baseline"))
    )
    return spikes.drop("earlier").withColumn("ratio", F.col("hits") / F.col("baseline"))


def traffic_rollup(hits: DataFrame) -> DataFrame:
    """Roll up hits and exact visitor counts from site, region and OS (level 3) to the grand total (level 0).

    Hits are pre-aggregated to one row per visitor at the finest grain before the rollup expands them.
    """
    dimensions = ["counter_id", "region_id", "os"]
    per_user = hits.groupBy(*dimensions, "user_id").agg(row_count().alias("hits"))
    # A rollup of empty input has no grand total, so add a zero-hit placeholder row to guarantee level 0.
    placeholder = hits.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("hits")
    )
    rolled_up = (
        per_user.unionByName(placeholder, allowMissingColumns=True)
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("level"),
            total("hits").alias("hits"),
            F.count_distinct("user_id").alias("unique_users"),
        )
    )
    return rolled_up.filter((F.col("hits") > 0) | (F.col("level") == 0)).select(
        "level", *dimensions, "hits", "unique_users"
    )
