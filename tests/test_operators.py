"""Tests comparing the operators with plain Spark or Python reference implementations on skewed input."""

import itertools
import random
import statistics

import pytest
from pyspark import StorageLevel
from pyspark.sql import Window
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count
from clicklens.functions.times import floor_div
from clicklens.operators import hot_keys, joins, shaping
from clicklens.operators.groups import aggregate_with_median, with_group_value
from clicklens.operators.hot_keys import HotKeys
from clicklens.operators.intervals import join_latest_covering_interval
from clicklens.operators.ranking import (
    descending_order,
    top_k,
    top_k_per_group,
    with_position,
)
from clicklens.operators.sequences import (
    SLOT,
    running_peak,
    split_hot_keys_by_range,
    with_previous,
    with_time_block,
)
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    rows_of,
    settings,
)

pytestmark = pytest.mark.usefixtures("tiny_pieces")


def skewed_rows(seed: int = 0) -> list[tuple]:
    """Generate (key, position, value) rows. Key 1 has over a third of the rows, and null is also a hot key."""
    rng = random.Random(seed)
    values = [None, -(10**12), -5, 0, 0, 1, 2, 1_000, 1_001, 10**15]
    return [
        (rng.choice([1] * 20 + [None] * 4 + [*range(2, 30)]), n, rng.choice(values))
        for n in range(400)
    ]


@pytest.fixture
def skewed(spark):
    return make_df(spark, "key long, position long, value long", skewed_rows())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, skewed, how):
    right_df = make_df(
        spark,
        "key int, name string",
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (99, "e")],
    )
    assert_same_rows(
        joins.skew_join(skewed, right_df, ["key"], how),
        skewed.join(right_df, ["key"], how),
    )


def test_skew_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full join"):
        joins.skew_join(skewed, skewed.select("key"), ["key"], "full")


def test_salting_distributes_duplicate_rows_of_a_hot_key(spark):
    df = spark.range(4_000, numPartitions=40).select(
        F.greatest(F.col("id") - 2_000, F.lit(0)).alias("key")
    )
    salted_df = joins.add_salt(df, HotKeys.of(df, ["key"]).pieces_of(["key"]))
    bucket_sizes = [
        size
        for (size,) in rows_of(
            salted_df.groupBy("key", joins.SALT_COLUMN).count(), "count"
        )
    ]
    assert sum(bucket_sizes) == 4_000 and max(bucket_sizes) <= 400


def test_skew_join_skips_salting_without_hot_keys(spark):
    df = spark.range(100)
    assert joins.SALT_COLUMN not in get_physical_plan(
        joins.skew_join(df, spark.range(5), ["id"])
    )


@pytest.mark.parametrize("max_bytes, broadcasts", [(10_000, True), (10, False)])
def test_lookup_table_is_broadcast_only_below_size_threshold(
    spark, skewed, max_bytes, broadcasts
):
    lookup_df = make_df(spark, "id long, name string", [(1, "one"), (2, None)])
    joined_df = joins.LookupTable(lookup_df, "id", max_bytes).add_to(
        skewed, "key", label=F.col("name")
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == broadcasts
    assert_same_rows(
        joined_df, skewed.join(lookup_df.toDF("key", "label"), "key", "left")
    )


@pytest.mark.parametrize("aggregate", [F.sum, F.min, F.count])
def test_group_value_matches_window_aggregate(skewed, aggregate):
    expected = skewed.withColumn(
        "of_group", aggregate("value").over(Window.partitionBy("key"))
    )
    assert_same_rows(
        with_group_value(skewed, ["key"], aggregate, "value", "of_group"), expected
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_medians_are_exact_for_small_groups_and_hot_keys(spark, seed):
    rows = (
        skewed_rows(seed)
        + [(77, n, None) for n in range(20)]
        + [(78, n, n // 10 * 10**6) for n in range(20)]
    )
    expected = []
    for key in {row[0] for row in rows}:
        group = [value for row_key, _, value in rows if row_key == key]
        values = [value for value in group if value is not None]
        expected.append(
            (key, len(group), float(statistics.median(values)) if values else None)
        )
    df = make_df(spark, "key long, position long, value long", rows)
    assert_same_rows(
        aggregate_with_median(df, ["key"], "value", "median", [row_count()]), expected
    )


def test_all_keys_larger_than_mean_partition_size_are_split(spark):
    df = spark.range(60_000).selectExpr("if(id < 48000, id % 1200, id) AS key")
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "2000", hot_keys.ROWS_PER_SALT_SETTING: "8"},
    ):
        detected_keys = hot_keys.HotKeys.of(df, ["key"])
    salt_counts = (
        df.groupBy("key").count().withColumn("pieces", detected_keys.pieces_of(["key"]))
    )
    assert (
        len(detected_keys.pieces) == 1_200
        and salt_counts.filter("count / pieces > 60000 / 2000").isEmpty()
    )
    assert not hot_keys.HotKeys.of(
        df, ["key"]
    ), "with eight partitions none of them matters"


def test_rankings_match_window_functions(skewed):
    df = skewed.withColumnRenamed("position", "id")
    order = descending_order("value", "key", "id")
    ranked_df = df.withColumn(
        "position", F.row_number().over(Window.orderBy(*order))
    ).orderBy("position")
    with settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert rows_of(with_position(df, order)) == rows_of(ranked_df)
    assert rows_of(top_k(df, order, 7)) == rows_of(ranked_df)[:7]

    group_ranked_df = df.withColumn(
        "position", F.rank().over(Window.partitionBy("key").orderBy(*order))
    )
    assert_same_rows(
        top_k_per_group(df, ["key"], order, 2), group_ranked_df.filter("position <= 2")
    )


@pytest.mark.parametrize("block_size", [1, 7, 1_000])
def test_with_previous_matches_lag_across_block_boundaries(skewed, block_size):
    lagged = F.lag(F.struct("position", "value")).over(
        Window.partitionBy("key").orderBy("position")
    )
    block = floor_div(F.col("position"), block_size)
    result = with_previous(skewed, ["key"], ["position"], block, ["position", "value"])
    assert_same_rows(result, skewed.withColumn("previous", lagged))


def test_hot_key_is_split_into_balanced_ordered_ranges(spark):
    df = make_df(
        spark,
        "key long, position long",
        [(1, n * n) for n in range(400)] + [(2, 5), (2, 6), (None, 1)],
    )
    split_df = split_hot_keys_by_range(
        df, ["key"], ["position"], HotKeys.of(df, ["key"])
    )
    assert max(rows_of(split_df.groupBy("key", "stretch").count(), "count")) < (100,)

    result = with_previous(
        split_df, ["key"], ["position"], F.col("stretch"), ["position"]
    ).drop("stretch")
    lagged = F.lag(F.struct("position")).over(
        Window.partitionBy("key").orderBy("position")
    )
    assert_same_rows(result, df.withColumn("previous", lagged))


def test_only_hot_time_slots_are_split_into_smaller_blocks(spark):
    burst_rows = [(1, n * 10_000) for n in range(-200, 200)]
    sparse_rows = [(1, SLOT + 5), (1, 2 * SLOT - 1), (2, 5), (2, SLOT - 1), (None, -1)]
    result = with_time_block(
        make_df(spark, "key long, at long", burst_rows + sparse_rows),
        ["key"],
        F.col("at"),
    )
    burst_blocks = [(1, i * 100_000, 10) for i in range(-20, 20)]
    assert_same_rows(
        result.groupBy("key", "block").count(),
        [*burst_blocks, (1, SLOT, 2), (2, 0, 2), (None, -SLOT, 1)],
    )


@pytest.mark.parametrize(
    "block_size, inclusive",
    [(1, True), (7, True), (1_000, True), (1, False), (7, False)],
)
def test_running_peak_is_correct_across_block_boundaries(spark, block_size, inclusive):
    rng = random.Random(block_size)
    rows = [
        (rng.choice([None, 1, 1, 2]), n - 100, rng.randint(-3, 3)) for n in range(300)
    ]
    expected = []
    for key in (None, 1, 2):
        key_rows = [row for row in rows if row[0] == key]
        prefix_sums = list(
            itertools.accumulate((delta for *_, delta in key_rows), initial=0)
        )
        running_totals = prefix_sums[1:] if inclusive else prefix_sums[:-1]
        expected.append(
            (
                key,
                max(running_totals),
                key_rows[running_totals.index(max(running_totals))][1],
            )
        )
    deltas = make_df(spark, "key long, at long, change long", rows)
    block = floor_div(F.col("at"), block_size)
    assert_same_rows(
        running_peak(deltas, ["key"], "at", "change", block, inclusive=inclusive),
        expected,
    )


@pytest.mark.parametrize("unit", [1, 250_000, 10**6, 10**9, 10**12])
def test_interval_join_selects_latest_match_among_nested_intervals(spark, unit):
    rng = random.Random(unit)
    keys = [1, 1, 1, 1, 1, 1, None, *range(2, 12)]
    intervals = []
    for _ in range(150):
        start, length = (
            rng.randint(-60, 60) * unit,
            rng.choice([0, 0, 1, 2, 3, 8, 30, 500]) * unit,
        )
        intervals.append(
            (rng.choice(keys), start, start + length, rng.choice([None, *range(20)]))
        )
    points = [
        (rng.choice(keys), rng.randint(-70, 70) * unit + rng.choice([0, 0, 0, 1, -1]))
        for _ in range(500)
    ]
    points += [(1, None), (99, 0)]

    def find_latest(key, point):
        candidates = [
            row for row in intervals if None not in (*row, point) and row[0] == key
        ]
        return max(
            (
                (start, id_)
                for _, start, end, id_ in candidates
                if start <= point <= end
            ),
            default=(None, None),
        )

    result = join_latest_covering_interval(
        make_df(spark, "key long, point long", points),
        make_df(spark, "key long, start long, end long, interval_id long", intervals),
        ["key"],
    )
    assert_same_rows(
        rows_of(result, "key", "point", "start", "interval_id"),
        [(*row, *find_latest(*row)) for row in points],
    )


def test_overwrite_where_replaces_nulls_and_preserves_type(spark):
    df = make_df(spark, "id int, code short", [(1, None), (2, 5), (None, 6)])
    updated_df = shaping.overwrite_where(df, "code", F.col("id") == 1, 999)
    assert updated_df.dtypes == df.dtypes and rows_of(updated_df) == [
        (1, 999),
        (2, 5),
        (None, 6),
    ]


def test_replicate_and_sample_reject_invalid_arguments(skewed):
    with pytest.raises(ValueError):
        shaping.replicate_rows(skewed, 0)
    with pytest.raises(ValueError):
        shaping.sample_rows(skewed, 5, F.rand())


def test_cached_unpersists_on_exception(skewed):
    with pytest.raises(KeyError), shaping.cached(
        skewed, StorageLevel.MEMORY_AND_DISK
    ) as cached_df:
        assert cached_df.storageLevel == StorageLevel.MEMORY_AND_DISK
        raise KeyError
    assert skewed.storageLevel == StorageLevel.NONE


@pytest.mark.usefixtures("tiny_pieces")
def test_skew_join_supports_map_columns(spark):
    large_df = spark.range(100).selectExpr(
        "id", "id % 2 AS key", "map(id, 1) AS flat", "array(map(id, 1)) AS nested"
    )
    joined_df = joins.skew_join(large_df, spark.range(2).toDF("key"), ["key"])
    assert sorted((row.id, row.flat, row.nested) for row in joined_df.collect()) == [
        (i, {i: 1}, [{i: 1}]) for i in range(100)
    ]
