"""Check that sampling and sketch estimates stay within their error bounds."""

import math
import shutil
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clicklens.skew import diagnostics
from clicklens.skew import queries as skew
from clicklens.sources import tables
from clicklens.traffic import estimates
from clicklens.traffic import queries as traffic
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    rows_of,
    settings,
    shared_data_dir,
    sql_rows,
)


@pytest.fixture(scope="module")
def large_data():
    return shared_data_dir("sf0.1")


def assert_close_count(estimate, exact):
    assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_identical_files_are_sampled_independently_regardless_of_table_path(
    spark, tmp_path
):
    for day_offset in range(200):
        partition = (
            tmp_path / "here" / "web_hits.parquet" / f"event_date={day(day_offset)}"
        )
        partition.mkdir(parents=True)
        pq.write_table(pa.table({"watch_id": range(50)}), partition / "part-0.parquet")
    sample_dfs = (
        skew.sample_hits(spark, str(tmp_path / "here"), seed) for seed in range(4)
    )
    samples = [rows_of(sample_df, "watch_id", "event_date") for sample_df in sample_dfs]
    assert all(
        abs(len(sample) - 100) <= 53 and len({watch_id for watch_id, _ in sample}) > 25
        for sample in samples
    )
    copied_dir = shutil.copytree(tmp_path / "here", tmp_path / "there")
    assert_same_rows(
        skew.sample_hits(spark, str(copied_dir), 0).select("watch_id", "event_date"),
        samples[0],
    )


def test_hit_sample_contains_one_percent_of_each_day(spark, large_data):
    sample_df = skew.sample_hits(spark, large_data)
    assert sample_df.exceptAll(tables.hits(spark, large_data)).isEmpty()
    sample_counts = dict(rows_of(sample_df.groupBy("event_date").count()))
    for date, row_count in sql_rows(
        large_data, "SELECT event_date, count(*) FROM web_hits GROUP BY ALL"
    ):
        assert (
            abs(sample_counts.get(date, 0) - 0.01 * row_count)
            <= 5 * math.sqrt(0.0099 * row_count) + 3
        )


def test_hit_sample_depends_on_seed_but_not_input_splits(spark, large_data):
    baseline = rows_of(skew.sample_hits(spark, large_data, seed=5))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        assert_same_rows(skew.sample_hits(spark, large_data, seed=5), baseline)
    assert (
        len(set(baseline) & set(rows_of(skew.sample_hits(spark, large_data, seed=6))))
        < len(baseline) / 10
    )


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    duplicates_df = spark.range(20_000, numPartitions=4).select(
        F.lit(1).cast("long").alias("user_id")
    )
    duplicates_df.write.parquet(tables.table_path(str(tmp_path), "web_hits"))
    assert 130 < skew.sample_hits(spark, str(tmp_path)).count() < 270


def test_inject_hot_key_reassigns_twenty_percent_of_visits(spark, data_dir):
    skewed_df = skew.inject_hot_key(spark, data_dir)
    rows = rows_of(skewed_df, "overwritten", "user_id", "original_user_id")
    assert all(
        user_id == (999 if overwritten else original_id)
        for overwritten, user_id, original_id in rows
    )
    assert (
        abs(sum(overwritten for overwritten, *_ in rows) - 0.2 * len(rows))
        <= 2 * math.sqrt(len(rows)) + 3
    )
    restored_df = skewed_df.withColumn("user_id", F.col("original_user_id")).drop(
        "original_user_id", "overwritten"
    )
    assert_same_rows(restored_df, tables.visits(spark, data_dir))


def test_region_estimates_are_within_error_bounds(spark, large_data):
    actual = {
        region: stats
        for region, *stats in rows_of(
            traffic.estimate_regions_from_sample(spark, large_data)
        )
    }
    for region, exact in sql_rows(
        large_data, "SELECT region_id, count(*) FROM web_hits GROUP BY ALL"
    ):
        sampled, estimate, error = actual.get(region, (0, 0, 0))
        assert (
            sampled <= exact
            and estimate == 100 * sampled
            and error == pytest.approx(math.sqrt(9_900 * sampled))
        )
        assert abs(estimate - exact) <= 50 * math.sqrt(exact) + 500


def test_approx_unique_users_per_site_and_overall(spark, data_dir):
    expected = sql_rows(
        data_dir,
        """SELECT if(grouping(counter_id) = 0, 'counter', 'all'), counter_id, count(*), count(DISTINCT user_id)
        FROM web_hits GROUP BY ROLLUP (counter_id)""",
    )
    actual = {
        tuple(row[:3]): row[3]
        for row in rows_of(traffic.approx_unique_users(spark, data_dir))
    }
    assert actual.keys() == {row[:3] for row in expected}
    for *key, user_count in expected:
        assert_close_count(actual[tuple(key)], user_count)


def test_weekly_users_are_computed_from_stored_summaries(spark, data_dir):
    expected = sql_rows(
        data_dir,
        """SELECT counter_id, CAST(date_trunc('week', event_date) AS DATE), count(DISTINCT event_date),
            count(DISTINCT user_id)
        FROM web_hits WHERE counter_id IS NOT NULL AND event_date IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL""",
    )
    weekly_df = traffic.weekly_users_from_daily_summaries(spark, data_dir)
    assert not any("web_hits" in path for path in weekly_df.inputFiles())
    actual = {tuple(row[:3]): row[3] for row in rows_of(weekly_df)}
    assert actual.keys() == {row[:3] for row in expected}
    for *key, user_count in expected:
        assert_close_count(actual[tuple(key)], user_count)


@pytest.mark.parametrize("users", [12_000, 300_000])
def test_large_sketches_are_accurate_size_bounded_and_ignore_duplicates(spark, users):
    hits_df = spark.range(users, numPartitions=1).select(
        F.col("id").alias("user_id"),
        F.lit(1).alias("counter_id"),
        F.lit(day(0)).alias("event_date"),
    )
    duplicated_df = hits_df.unionAll(
        hits_df.withColumn("event_date", F.lit(day(1))).sample(0.5, 1)
    ).repartition(7)
    baseline, actual = (
        rows_of(estimates.approx_unique_users(df), "approx_users")
        for df in (hits_df, duplicated_df)
    )
    assert baseline == actual
    assert_close_count(baseline[0][0], users)

    summaries_df = estimates.daily_user_summaries(duplicated_df)
    assert max(rows_of(summaries_df.select(F.length("users")))) < (66_000,)
    assert rows_of(estimates.weekly_users(summaries_df), "days", "approx_users") == [
        (2, baseline[0][0])
    ]


def test_duration_quantiles_are_within_rank_error(spark, data_dir):
    durations = defaultdict(list)
    for site, duration in sql_rows(
        data_dir, "SELECT counter_id, duration FROM web_visits ORDER BY duration"
    ):
        if duration is not None:
            durations[site].append(duration)
    actual = rows_of(traffic.approx_duration_quantiles(spark, data_dir))
    assert {site: n for site, n, *_ in actual} == {
        site: len(values) for site, values in durations.items()
    }
    for site, n, *quantiles in actual:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = [
                rank
                for rank, value in enumerate(durations[site], 1)
                if value == quantile
            ]
            assert min(abs(rank - probability * n) for rank in ranks) <= 0.01 * n + 1


def assert_heavy_hitters_found(estimated_counts, values):
    counts = Counter(value for value in values if value is not None)
    assert {
        value for value, count in counts.items() if count >= 0.01 * len(values)
    } <= estimated_counts.keys()
    for value, estimate in estimated_counts.items():
        assert counts[value] >= 0.005 * len(values) and abs(
            estimate - counts[value]
        ) <= 0.0025 * len(values)


def test_detects_hot_keys_in_hit_log(spark, data_dir):
    hot_keys = rows_of(skew.approx_hot_keys(spark, data_dir))
    for column in skew.LIKELY_KEYS:
        values = [
            value for (value,) in sql_rows(data_dir, f"SELECT {column} FROM web_hits")
        ]
        assert_heavy_hitters_found(
            {value: count for name, value, count in hot_keys if name == column}, values
        )


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    values = [None] * 20_000 + [-1] * 2_000 + [-2] * 900 + list(range(177_100))
    df = make_df(spark, "key long", [(value,) for value in values])
    hot_keys = rows_of(
        diagnostics.approx_hot_keys(df, ["key"]), "key_value", "approx_rows"
    )
    assert_heavy_hitters_found(dict(hot_keys), values)


def test_join_size_estimates_are_within_tolerance(spark, data_dir):
    log_tables = "web_hits", "web_visits"
    joins = {
        "user_counter": (*log_tables, "USING (user_id, counter_id)"),
        "user_counter_day": (
            *log_tables,
            "USING (user_id, counter_id) WHERE event_date = start_date",
        ),
        "pickup_zone": ("taxi_trips", "taxi_trips", "USING (pu_location_id)"),
    }
    actual = {
        name: stats
        for name, *stats in rows_of(skew.estimate_join_sizes(spark, data_dir))
    }
    assert actual.keys() == joins.keys()
    for name, (left, right, condition) in joins.items():
        sizes = f"(SELECT count(*) FROM {left}), (SELECT count(*) FROM {right})"
        ((*counts, pairs),) = sql_rows(
            data_dir,
            f"SELECT {sizes}, count(*) FROM {left} a JOIN {right} b {condition}",
        )
        assert actual[name][:2] == counts and abs(actual[name][2] - pairs) <= max(
            0.2 * pairs, 100
        )


def test_sparse_join_size_estimate_ignores_unmatched_hot_keys(spark):
    left_df = spark.range(200_000).select(F.least("id", F.lit(100_000)).alias("key"))
    right_df = spark.range(99_990, 300_000).select(
        F.when(F.col("id") >= 100_000, -F.col("id")).otherwise(F.col("id"))
    )
    assert rows_of(
        diagnostics.estimate_join_size(left_df, right_df.toDF("key"), ["key"])
    ) == [(200_000, 200_010, 10)]


def test_predicted_shuffle_balance_matches_actual_shuffle(spark, awkward_data):
    keys = ["user_id", "counter_id"]
    hits, visits = (
        load(spark, awkward_data).select(*keys).dropna()
        for load in (tables.hits, tables.visits)
    )

    def get_partition_sizes(df, num_partitions):
        counts_df = (
            df.repartition(num_partitions, *keys)
            .groupBy(F.spark_partition_id())
            .count()
        )
        return [size for (size,) in rows_of(counts_df, "count")]

    expected = []
    for n in (3, 50):
        inputs, outputs = get_partition_sizes(
            hits.unionAll(visits), n
        ), get_partition_sizes(hits.join(visits, keys), n)
        metrics = [
            metric
            for sizes in (inputs, outputs)
            for metric in (max(sizes), max(sizes) * n / sum(sizes))
        ]
        expected.append((n, len(inputs), *metrics))
    log_dfs = tables.hits(spark, awkward_data), tables.visits(spark, awkward_data)
    assert_same_rows(diagnostics.shuffle_balance(*log_dfs, keys, [3, 50]), expected)
