"""Log sampling and hot key injection for testing skewed joins."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.aggregates import total
from clicklens.functions.draws import random_by_key
from clicklens.operators.shaping import overwrite_where, sample_rows

# Default skew scenario: sample 1% of hits and 5% of visits, then reassign 20% of each to user 999.
HIT_FRACTION = 0.01
VISIT_FRACTION = 0.05
HOT_SHARE = 0.2
HOT_USER = 999

USER_FRACTION = 0.05


@dataclass(frozen=True)
class SkewScenario:
    """Sampling and skew parameters. Random values are keyed by hit and visit id, so results are deterministic."""

    hit_fraction: float = HIT_FRACTION
    visit_fraction: float = VISIT_FRACTION
    hot_share: float = HOT_SHARE
    hot_user: int = HOT_USER

    def _apply(
        self, df: DataFrame, salt_prefix: str, key: str, fraction: float
    ) -> DataFrame:
        sampled = sample_rows(df, fraction, random_by_key(f"{salt_prefix}-sample", key))
        return overwrite_where(
            sampled,
            "user_id",
            random_by_key(f"{salt_prefix}-skew", key) < self.hot_share,
            self.hot_user,
        )

    def hits(self, hits: DataFrame) -> DataFrame:
        return self._apply(hits, "hits", "watch_id", self.hit_fraction)

    def visits(self, visits: DataFrame) -> DataFrame:
        return self._apply(visits, "visits", "visit_id", self.visit_fraction)


def inject_hot_key(
    df: DataFrame,
    random_value: Column,
    share: float = HOT_SHARE,
    hot_user: int = HOT_USER,
) -> DataFrame:
    """Reassign a ``share`` of the rows to ``hot_user``, adding ``original_user_id`` and ``overwritten`` columns."""
    flagged = df.withColumns(
        {"original_user_id": F.col("user_id"), "overwritten": random_value < share}
    )
    return overwrite_where(flagged, "user_id", F.col("overwritten"), hot_user)


def sample_users(df: DataFrame, fraction: float = USER_FRACTION) -> DataFrame:
    """Keep all rows of sampled visitors. The sample is consistent across tables and days, so joins lose no matches."""
    return sample_rows(df, fraction, random_by_key("user-sample", "user_id"))


def count_rows_per_user(hits: DataFrame, visits: DataFrame) -> DataFrame:
    unioned = hits.select("user_id", F.lit(1).alias("hit")).unionByName(
        visits.select("user_id", F.lit(1).alias("visit")), allowMissingColumns=True
    )
    return unioned.groupBy("user_id").agg(
        total("hit").alias("hit_rows"), total("visit").alias("visit_rows")
    )
