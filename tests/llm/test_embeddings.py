import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens.llm import embedding_dedup, hash_forest, queries, tables
from tests.llm.corpus import brute_force_component_ids
from tests.support import assert_same_rows, make_df, rows_of, shared_data_dir

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int, score string"
SMALL_SHARD_OPTIONS = {"shard_rows": 400, "range_entries": 1000}
INVALID_VECTORS = [
    None,
    [],
    [0.0] * 16,
    [1.0, None] * 8,
    [float("nan")] * 16,
    [float("-inf")] + [1.0] * 15,
]


def embeddings(spark, rows):
    return make_df(
        spark, EMBEDDING_SCHEMA, [(*row, "extra") for row in rows]
    ).repartition(3)


def to_float32_lists(matrix) -> list[list[float]]:
    return np.asarray(matrix, np.float32).tolist()


def brute_force_neighbours(vectors: dict, query_ids, k: int = 10) -> list[tuple]:
    neighbours = []
    for query in query_ids:
        candidates = (
            other
            for other in vectors
            if other != query and len(vectors[other]) == len(vectors[query])
        )
        nearest = sorted(
            (math.dist(vectors[other], vectors[query]), other) for other in candidates
        )
        neighbours += [
            (query, rank, other, distance)
            for rank, (distance, other) in enumerate(nearest[:k], 1)
        ]
    return neighbours


@pytest.mark.parametrize("lengths", [(1, 1), (0.2, 5)])
def test_hash_forest_meets_recall_target_across_shards(spark, lengths):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3000, 16))
    points *= rng.uniform(*lengths, (3000, 1)) / np.linalg.norm(
        points, axis=1, keepdims=True
    )
    vectors = dict(enumerate(to_float32_lists(points)))
    df = embeddings(spark, [(vec_id, vector, 0) for vec_id, vector in vectors.items()])
    result = rows_of(
        hash_forest.nearest_neighbours(
            df, df.filter("vec_id % 100 = 0"), **SMALL_SHARD_OPTIONS
        )
    )
    exact = {
        (query, other): distance
        for query, _, other, distance in brute_force_neighbours(
            vectors, range(0, 3000, 100)
        )
    }
    true_positives = [row for row in result if (row[0], row[2]) in exact]
    assert len(result) == 300 and len(true_positives) >= 285
    assert all(
        score == pytest.approx(exact[query, other], rel=1e-12)
        for query, _, other, score, _ in true_positives
    )
    assert np.mean([row[-1] for row in result]) < len(points) * 2 / 3


def test_candidates_per_query_grow_sublinearly_with_cluster_count(spark):
    def mean_candidate_count(n_clusters: int) -> float:
        rng = np.random.default_rng(n_clusters)
        points = rng.normal(size=(n_clusters, 32)).repeat(
            20, axis=0
        ) + 0.15 * rng.normal(size=(20 * n_clusters, 32))
        df = embeddings(
            spark,
            [
                (vec_id, vector, 0)
                for vec_id, vector in enumerate(to_float32_lists(points))
            ],
        )
        result = rows_of(
            hash_forest.nearest_neighbours(
                df, df.filter("vec_id % 100 = 0"), **SMALL_SHARD_OPTIONS
            )
        )
        assert len(result) == 2 * n_clusters and all(
            query // 20 == other // 20 for query, _, other, _, _ in result
        )
        return np.mean([row[-1] for row in result])

    assert mean_candidate_count(800) < 1.5 * mean_candidate_count(100) < 100


def test_meets_recall_target_on_shared_embeddings(spark):
    sf_dir = shared_data_dir("sf0.1")
    df = tables.embeddings(spark, sf_dir)
    exact = hash_forest.exact_neighbours(
        df, df.filter(F.col("vec_id") % queries.QUERY_ID_STEP == 0)
    )
    assert (
        hash_forest.compute_recall(queries.nearest_embeddings(spark, sf_dir), exact)
        >= 0.9
    )


def test_nearest_neighbours_handles_ties_few_candidates_and_invalid_vectors(spark):
    vectors = {vec_id: [1.0, 2.0] * 8 for vec_id in range(40)} | {
        50: [1.0, 0.0],
        51: [-3.0, 4.0],
        52: [2.0],
    }
    valid_rows = [(vec_id, vector, None) for vec_id, vector in vectors.items()]
    invalid_rows = [(60 + i, vector, 0) for i, vector in enumerate(INVALID_VECTORS)]
    df = embeddings(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            (51, [9.0, 9.0], 0),
            (None, [1.0, 0.0], 0),
            *invalid_rows,
        ],
    )
    result = hash_forest.nearest_neighbours(df, df, shard_rows=5, range_entries=20)
    assert_same_rows(result.drop("measured"), brute_force_neighbours(vectors, vectors))
    assert hash_forest.nearest_neighbours(embeddings(spark, []), df).count() == 0
    assert hash_forest.nearest_neighbours(df, embeddings(spark, [])).count() == 0


def test_near_duplicates_match_brute_force_with_skewed_bucket(spark, tiny_pieces):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=16) + 0.12 * rng.normal(size=(90, 16))
    chain = [[np.cos(angle), np.sin(angle)] + [0] * 14 for angle in 0.3 * np.arange(8)]
    vectors = to_float32_lists(
        [
            *cluster,
            *chain,
            *rng.normal(size=(100, 16)),
            *[cluster[0]] * 20,
            1e30 * cluster[1],
        ]
    )
    rows = [
        (900 - i, vector, [0, 0, 0, 1, None][i % 5] if i < 90 else 0)
        for i, vector in enumerate(vectors)
    ]
    rows += [
        rows[0],
        rows[120],
        (None, vectors[121], 0),
        (1, [1.0, 0.0], 0),
        (2, [2.0, 0.1], 0),
    ]
    rows += [(10 + i, vector, 0) for i, vector in enumerate(INVALID_VECTORS * 2)]

    def is_near_duplicate(left, right) -> bool:
        (_, a, label), (_, b, other_label) = left, right
        if (
            label is None
            or label != other_label
            or 10 <= (left[0] or 0) < 30
            or 10 <= (right[0] or 0) < 30
        ):
            return False
        return (
            len(a) == len(b)
            and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93
        )

    adjacency = np.array(
        [[is_near_duplicate(left, right) for right in rows] for left in rows]
    )
    np.fill_diagonal(adjacency, False)
    ids = [row[0] for row in rows]
    nodes = zip(
        ids,
        adjacency.sum(axis=1).tolist(),
        brute_force_component_ids(ids, adjacency),
        strict=True,
    )
    expected = [
        (vec_id, degree, component_id, vec_id == component_id)
        for vec_id, degree, component_id in nodes
    ]
    result = embedding_dedup.find_near_duplicate_vectors(
        embeddings(spark, rows), miss_probability=1e-7, slice_rows=16
    )
    assert_same_rows(result, expected)


def test_similarity_threshold_is_inclusive(spark):
    df = embeddings(
        spark,
        [
            (1, [1.0, 0, 0, 0], 0),
            (2, [1.0, 1, 1, 1], 0),
            (3, [1.0, -1, -1, -1.0001], 0),
        ],
    )
    result = embedding_dedup.find_near_duplicate_vectors(df, threshold=0.5)
    assert_same_rows(result, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])


def test_sketch_tolerance_bounds_false_negative_rate_at_threshold():
    hamming_distances = np.random.default_rng(0).binomial(
        192, np.arccos(0.93) / np.pi, 10**6
    )
    tolerance = embedding_dedup.sketch_tolerance(0.93, 1e-3)
    assert (
        np.mean(hamming_distances > tolerance)
        < 1e-3
        < np.mean(hamming_distances >= tolerance)
    )


def test_empty_input_returns_no_duplicates(spark):
    assert (
        embedding_dedup.find_near_duplicate_vectors(embeddings(spark, [])).count() == 0
    )


def test_hash_layout_scales_with_row_count_and_bounds_miss_probability():
    for n_vectors in (0, 10**6, 10**10):
        n_bits, n_tables = embedding_dedup.choose_hash_layout(n_vectors, 0.93, 1e-4)
        assert (
            n_vectors / 2**n_bits <= 1024
            and (1 - (1 - np.arccos(0.93) / np.pi) ** n_bits) ** n_tables <= 1e-4
        )
