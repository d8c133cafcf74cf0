import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicklens.llm import hard_negatives
from clicklens.llm.segment_summaries import Summaries, matrix_to_list_array, summarise
from tests.support import assert_same_rows, make_df, rows_of

WIDTHS = (16, 4)


def mine_hard_negatives(spark, rows, step, **options):
    df = make_df(
        spark,
        "vec_id long, embedding array<double>, label int, score string",
        [(*row, "x") for row in rows],
    )
    return hard_negatives.mine_triplets(
        hard_negatives.build_index(df.repartition(3)),
        F.col("vec_id") % step == 0,
        **options
    )


def brute_force_triples(rows, step):
    valid_rows = [
        (vec_id, [math.floor(256 * value) for value in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(value is not None and math.isfinite(value) for value in vector)
    ]
    triplets = []
    for anchor_id, anchor, anchor_label in (
        row for row in valid_rows if row[0] % step == 0
    ):
        ranked = sorted(
            (-sum(map(int.__mul__, anchor, vector)), vec_id, label)
            for vec_id, vector, label in valid_rows
        )
        positives = [
            (-key, vec_id)
            for key, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ]
        for pos_score, pos_id in positives[:5]:
            negatives = [
                (-key, vec_id) for key, vec_id, label in ranked if label != anchor_label
            ]
            hardest = [
                (score, neg_id)
                for score, neg_id in negatives
                if 80 * pos_score <= 100 * score <= 100 * pos_score
            ][:5]
            triplets += [
                (anchor_id, pos_id, rank, neg_id, pos_score, score)
                for rank, (score, neg_id) in enumerate(hardest, 1)
            ]
    return triplets


def build_summaries(vectors: np.ndarray) -> Summaries:
    return Summaries.of(
        pa.record_batch(
            {"vector": matrix_to_list_array(vectors)} | summarise(vectors, WIDTHS)
        ),
        WIDTHS,
    )


def test_triplets_match_brute_force_across_multiple_tiles(spark):
    rng = np.random.default_rng(0)
    rows = [
        (i, rng.normal(0, 0.2, 10).tolist(), int(rng.integers(4))) for i in range(3300)
    ]
    assert_same_rows(
        mine_hard_negatives(spark, rows, 25), brute_force_triples(rows, 25)
    )


@pytest.mark.parametrize("block_bytes", [2**20, 6000])
def test_ties_duplicates_and_edge_cases_match_brute_force_for_any_block_size(
    spark, block_bytes
):
    rng = np.random.default_rng(1)
    rows = [
        (i - 30, (rng.integers(-2, 3, 5) / 256).tolist(), i % 3) for i in range(200)
    ]
    rows += [
        rows[30],
        rows[31],
        (None, [1.0], 0),
        (500, None, 0),
        (510, [1.0], None),
        (520, [1.0, None], 1),
    ]
    rows += [
        (530, [math.nan], 1),
        (540, [-math.inf], 2),
        (550, [0.0] * 5, 0),
        (560, [], 1),
        (570, [0.01] * 70, 2),
    ]
    rows += [(580, [0.01], 7), (590, [0.01], 8), (591, [-0.01], 8)]
    assert_same_rows(
        mine_hard_negatives(spark, rows, 10, block_bytes=block_bytes),
        brute_force_triples(rows, 10),
    )


def test_score_range_bounds_are_inclusive(spark):
    rows = [
        (0, [1], 0),
        (1, [100], 0),
        (2, [101], 1),
        (3, [100], 1),
        (4, [80], 1),
        (5, [79], 1),
    ]
    result = mine_hard_negatives(
        spark, [(vec_id, [value / 256], label) for vec_id, (value,), label in rows], 10
    )
    assert sorted(rows_of(result)) == [(0, 1, 1, 3, 100, 100), (0, 1, 2, 4, 100, 80)]


def test_scores_are_exact_beyond_double_precision_and_exclude_int64_overflow(spark):
    rows = [(i, [(2**30 + 1 - i) / 256, 3 / 256], i % 2) for i in range(6)]
    assert_same_rows(
        mine_hard_negatives(spark, [*rows, (7, [1e300], 1)], 10),
        brute_force_triples(rows, 10),
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0), (2, [1.0], 1)], [(0, [1.0], 0)]])
def test_returns_no_triplets_without_anchors_or_positives(spark, rows):
    result = mine_hard_negatives(spark, rows, 10)
    assert len(result.columns) == 6 and not result.count()


@given(
    st.integers(0, 2**32),
    st.integers(1, 40),
    st.sampled_from([1, 300, 2**27]),
    st.sampled_from([1, 4]),
)
def test_bounds_never_prune_exact_score(seed, n_dims, max_abs, repeats):
    vectors = (
        np.random.default_rng(seed)
        .integers(-max_abs, max_abs + 1, (2, 20, n_dims))
        .repeat(repeats, axis=2)
    )
    exact = (vectors[0] * vectors[1]).sum(axis=1)
    left, right = (build_summaries(side.astype(float)) for side in vectors)
    _, _, scores = left.scores_within(
        right, np.eye(20, dtype=bool), exact.astype(float), exact.astype(float)
    )
    assert scores.tolist() == exact.tolist()


def test_summaries_prune_most_pairs_when_adjacent_dimensions_are_correlated():
    rng = np.random.default_rng(2)
    vectors = np.floor(
        rng.normal(0, 30, (1000, 16)).repeat(4, axis=1) + rng.normal(0, 10, (1000, 64))
    )
    top_k_thresholds = np.sort(vectors[:50] @ vectors.T, axis=1)[:, -5]
    pair_mask = np.ones((50, 1000), bool)
    anchors = build_summaries(vectors[:50])
    scored, _, _ = anchors.scores_within(
        build_summaries(vectors), pair_mask, top_k_thresholds, np.full(50, np.inf)
    )
    assert 50 * 5 <= len(scored) < pair_mask.size / 20
