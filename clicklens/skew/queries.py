"""Sampling, skewed join and skew diagnostic queries over a data directory."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count
from clicklens.functions.draws import random_by_key, random_by_row_position
from clicklens.operators.join_sampling import ROW_DRAW, sample_join
from clicklens.operators.joins import count_join_rows
from clicklens.operators.shaping import cached, sample_rows
from clicklens.skew import diagnostics, pairs, samples
from clicklens.skew.samples import SkewScenario
from clicklens.sources import tables
from clicklens.sources.outputs import new_version
from clicklens.sources.schemas import USER_SITE_KEYS
from clicklens.sources.scratch import materialize, new_scratch_path

DEFAULT_THRESHOLD = 25
LIKELY_KEYS = ("user_id", "counter_id", "region_id", "client_ip")
PARTITION_COUNTS = (10, 200, 2_000, 20_000)


def _read_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read hits and visits, copying each table's date column to ``day``."""
    hits = tables.hits(spark, data_dir)
    visits = tables.visits(spark, data_dir)
    return hits.withColumn("day", F.col("event_date")), visits.withColumn(
        "day", F.col("start_date")
    )


def _read_skewed_logs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    scenario = SkewScenario()
    return scenario.hits(tables.hits(spark, data_dir)), scenario.visits(
        tables.visits(spark, data_dir)
    )


def sample_hits(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a 1% Bernoulli sample of the hit rows."""
    return sample_rows(
        tables.hits(spark, data_dir),
        samples.HIT_FRACTION,
        random_by_row_position(seed, "web_hits"),
    )


def sample_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 5% of the visits by id, keeping all of their state and cancellation rows."""
    return sample_rows(
        tables.visits(spark, data_dir),
        samples.VISIT_FRACTION,
        random_by_key("visits-sample", "visit_id"),
    )


def inject_hot_key(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the visits with a random 20% of the rows reassigned to user 999."""
    return samples.inject_hot_key(
        tables.visits(spark, data_dir), random_by_row_position(seed, "web_visits")
    )


def sample_users_consistently(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all hits and visits of 5% of the visitors to a new data directory and return row counts per visitor."""
    with new_version(
        spark, output or new_scratch_path(spark, "user-sample")
    ) as output_dir:
        hits, visits = (
            tables.write_parquet(
                samples.sample_users(tables.load(spark, data_dir, name)),
                tables.table_path(output_dir, name),
            )
            for name in ("web_hits", "web_visits")
        )
    return samples.count_rows_per_user(hits, visits)


def hits_above_threshold(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the hits whose region id modulo 100 exceeds ``threshold``."""
    return pairs.filter_above_threshold(tables.hits(spark, data_dir), threshold)


def matching_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hit-to-visit join rows per visitor and site, keeping the join key columns of both sides."""
    hits, visits = (
        df.groupBy(*USER_SITE_KEYS)
        .agg(row_count().alias("rows"))
        .toDF(f"{side}_user_id", f"{side}_counter_id", side)
        for df, side in zip(_read_logs(spark, data_dir), ("hit", "visit"), strict=True)
    )
    joined = hits.join(
        visits, [hits[f"hit_{key}"] == visits[f"visit_{key}"] for key in USER_SITE_KEYS]
    )
    return joined.withColumn("join_rows", F.col("hit") * F.col("visit")).drop(
        "hit", "visit"
    )


def same_day_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per key for the join of hits and visits on visitor, site and day."""
    return count_join_rows(*_read_logs(spark, data_dir), [*USER_SITE_KEYS, "day"])


def skewed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count join rows of the sampled and skewed logs per visitor and site."""
    return count_join_rows(*_read_skewed_logs(spark, data_dir), USER_SITE_KEYS)


def skewed_join_agg(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count join rows of the sampled and skewed logs per operating system and site."""
    return pairs.count_pairs_per_os_and_site(
        *_read_skewed_logs(spark, data_dir), threshold
    )


def skewed_join_at_thresholds(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = (0, 50, 90)
) -> DataFrame:
    """Aggregate the skewed join at each threshold, reusing the cached hit and visit samples."""
    hits, visits = _read_skewed_logs(spark, data_dir)
    with cached(hits.select(*USER_SITE_KEYS, "os", "region_id")) as hits, cached(
        visits.select(*USER_SITE_KEYS)
    ) as visits:
        results = (
            pairs.count_pairs_per_os_and_site(hits, visits, threshold).select(
                F.lit(threshold).alias("threshold"), "*"
            )
            for threshold in thresholds
        )
        return materialize(reduce(DataFrame.unionByName, results), "thresholds")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count groups and rows of the unsampled hit-to-visit join for all 100 region thresholds."""
    return pairs.threshold_sweep(*_read_logs(spark, data_dir))


def key_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 (visitor, site) keys by join row count."""
    return diagnostics.key_skew_profile(*_read_logs(spark, data_dir), USER_SITE_KEYS)


def shuffle_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the partition skew of the plain hit-to-visit join at 10 to 20,000 shuffle partitions."""
    return diagnostics.shuffle_balance(
        *_read_logs(spark, data_dir), USER_SITE_KEYS, PARTITION_COUNTS
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the values that account for about 1% or more of the hits in each likely key column."""
    return diagnostics.approx_hot_keys(tables.hits(spark, data_dir), LIKELY_KEYS)


def estimate_join_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of the two hit-to-visit joins and of the trips self-join on pickup zone."""
    hits, visits = _read_logs(spark, data_dir)
    trips = tables.trips(spark, data_dir)
    joins = {
        "user_counter": (hits, visits, USER_SITE_KEYS),
        "user_counter_day": (hits, visits, [*USER_SITE_KEYS, "day"]),
        "pickup_zone": (trips, trips, ["pu_location_id"]),
    }
    estimates = (
        diagnostics.estimate_join_size(*join_args).select(
            F.lit(name).alias("join_name"), "*"
        )
        for name, join_args in joins.items()
    )
    return reduce(DataFrame.unionByName, estimates)


def sample_join_pairs(
    spark: SparkSession, data_dir: str, n: int = 10_000, seed: int = 0
) -> DataFrame:
    """Preview the hit-to-visit join by sampling ``n`` of its rows uniformly with replacement."""

    def load_join_input(table: str, *columns: str) -> DataFrame:
        random_value = random_by_row_position(seed, table).alias(ROW_DRAW)
        return tables.load(spark, data_dir, table).select(
            *USER_SITE_KEYS, *columns, random_value
        )

    hits = load_join_input("web_hits", "watch_id", "event_time", "os")
    visits = load_join_input("web_visits", "visit_id", "start_time", "sign")
    return sample_join(hits, visits, USER_SITE_KEYS, n, seed)
