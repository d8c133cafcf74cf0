"""Compare the distribution of sampled join rows with that of the complete join result."""

import itertools
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clicklens.functions.draws import random_by_hash
from clicklens.operators import join_sampling
from clicklens.operators.join_sampling import ROW_DRAW, sample_join
from clicklens.skew import queries
from tests.support import make_df, rows_of, settings, sql_rows

ALL_PAIRS = """
SELECT user_id, counter_id, watch_id, event_time, os, visit_id, start_time, sign
FROM web_hits JOIN web_visits USING (user_id, counter_id)
"""


def side(spark, id_col, join_keys):
    df = make_df(spark, f"{id_col} int, key int", enumerate(join_keys))
    return df.withColumn(ROW_DRAW, random_by_hash(0, F.lit(id_col), id_col))


def test_sample_frequencies_match_join_distribution(spark, data_dir):
    pairs = sql_rows(data_dir, ALL_PAIRS)
    sample = sorted(rows_of(queries.sample_join_pairs(spark, data_dir)))
    assert [row[0] for row in sample] == list(range(1, 10_001 if pairs else 1))
    assert {row[1:] for row in sample} <= set(pairs)
    for columns in (slice(0, 2), *(slice(i, i + 1) for i in range(8))):
        observed = Counter(row[1:][columns] for row in sample)
        for value, count in Counter(row[columns] for row in pairs).items():
            expected = len(sample) * count / len(pairs)
            assert abs(observed[value] - expected) <= 6 * math.sqrt(expected) + 6


def test_sampling_is_uniform_when_join_keys_share_a_block(spark, monkeypatch):
    monkeypatch.setattr(join_sampling, "_BLOCKS_OF_KEYS", 2)
    left_keys = [1] * 12 + [2, 2, 3, 4, 5, 6, None]
    right_keys = [1] * 5 + [2, 3, 3, 3, 4, 5, 7, None]
    pairs = [
        (a, b)
        for a, b in itertools.product(range(19), range(13))
        if left_keys[a] == right_keys[b] is not None
    ]
    observed = Counter(
        rows_of(
            sample_join(
                side(spark, "a", left_keys),
                side(spark, "b", right_keys),
                ["key"],
                30_000,
            ),
            "a",
            "b",
        )
    )
    expected = 30_000 / len(pairs)
    dof = len(pairs) - 1
    chi_squared = sum((observed[pair] - expected) ** 2 / expected for pair in pairs)
    assert set(observed) == set(pairs) and abs(chi_squared - dof) < 4 * math.sqrt(
        2 * dof
    )


def test_trillion_row_join_is_sampled_with_replacement(spark):
    left_df, right_df = (
        spark.range(10**6)
        .selectExpr(f"id AS {id_col}", "1 AS key")
        .withColumn(ROW_DRAW, random_by_hash(seed, id_col))
        for seed, id_col in enumerate("ab")
    )
    sample = rows_of(sample_join(left_df, right_df, ["key"], 20_000), "a", "b")
    quadrants = Counter((a < 500_000, b < 500_000) for a, b in sample)
    assert len(quadrants) == 4 and all(
        abs(count - 5_000) < 300 for count in quadrants.values()
    )
    # Sampling 20,000 of a million rows with replacement yields about 199 duplicates on average.
    assert 140 < len(sample) - len({a for a, _ in sample}) < 260


def test_sample_depends_on_seed_but_not_partitioning(spark, awkward_data):
    def collect_sample(seed):
        return sorted(
            rows_of(queries.sample_join_pairs(spark, awkward_data, 200, seed))
        )

    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.files.minPartitionNum": "1"},
    ):
        repartitioned_sample = collect_sample(1)
    assert repartitioned_sample == collect_sample(1) != collect_sample(2)


def test_sample_join_rejects_non_uniform_random_values(spark):
    left_df = side(spark, "a", [1] * 1_000).withColumn(ROW_DRAW, F.lit(0.9))
    with pytest.raises(ValueError, match="uniform"):
        sample_join(left_df, side(spark, "b", [1]), ["key"], 3)
