import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from clicklens.llm import mixing, rows
from tests.llm.corpus import documents, words_of
from tests.support import assert_same_rows, make_df, rows_of

CYCLIC_WEIGHTS = mixing.cyclic_weights([1, 2, 3])
RNG = random.Random(0)
ROWS = [
    (n, "w " * RNG.randint(1, 40), RNG.choice(["b", "b", "b", "B", "é", None]))
    for n in range(400)
]
ROWS += [
    (400, "tiny source", "c"),
    (401, None, "d"),
    (402, " \n", "b"),
    (None, "no id", "b"),
    (1, "same id", "B"),
]
ROWS += [(403, "a repeated row", "b")] * 30


def test_pivotal_sampling_preserves_sums_and_expected_values():
    sizes = np.array([1, 5, 20, 3, 8])
    probs = np.array([0.9, 0.5, 0.2, 0.35, 0.0])
    trials = 20_000
    nodes = np.repeat(np.arange(trials), 5)
    keys = np.random.default_rng(0).integers(0, 2**64, 5 * trials, np.uint64)
    masses = mixing.pivotal_sample_masses(
        [nodes], keys, np.tile(sizes * probs, trials), np.tile(sizes, trials)
    )
    masses = masses.reshape(-1, 5)
    assert np.allclose(masses.sum(axis=1), sizes @ probs)
    assert (((masses > 0) & (masses < sizes)).sum(axis=1) <= 1).all()
    assert np.allclose(masses.mean(axis=0) / sizes, probs, atol=0.015)


def test_excess_quota_of_small_source_is_redistributed_by_weight(spark):
    corpus = [
        (0, "w " * 100, "a"),
        (1, "w " * 10, "b"),
        (2, "w " * 2, "c"),
        (3, "w " * 8, None),
    ]
    plan_df = mixing.plan_mix(documents(spark, corpus), CYCLIC_WEIGHTS)
    expected = [
        (0, 100, 100, 60.0, 100),
        (1, 10, 10, 30.0, 30),
        (2, 2, 2, 6.0, 6),
        (3, 8, 8, 24.0, 24),
    ]
    assert_same_rows(plan_df.drop("source", "copies"), expected)


def test_targets_match_iterative_redistribution(spark):
    sizes = {
        f"source {i:02d}": int(1.6**i) for i in random.Random(1).sample(range(16), 14)
    }
    weights = dict(zip(sorted(sizes), itertools.cycle([1, 2, 3])))
    targets = {}
    while weights:
        per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        over_cap = [
            source
            for source in weights
            if weights[source] * per_weight > 3 * sizes[source]
        ]
        for source in over_cap[:1] or list(weights):
            targets[source] = min(3 * sizes[source], weights.pop(source) * per_weight)
    plan_df = mixing.plan_mix(
        documents(spark, [(0, "w " * size, source) for source, size in sizes.items()]),
        CYCLIC_WEIGHTS,
    )
    assert_same_rows(
        plan_df.select("source", "target"),
        [(source, float(target)) for source, target in targets.items()],
    )


def test_deep_sampling_tree_keeps_each_source_near_target(spark, tiny_pieces):
    plan_rows = rows_of(
        mixing.plan_mix(documents(spark, ROWS), CYCLIC_WEIGHTS, fan_in=8)
    )
    assert Counter((row[0], row[1]) for row in plan_rows) == Counter(
        (row[0], len(words_of(row[1]))) for row in ROWS
    )
    by_source = defaultdict(list)
    for _, size, _, target, sampled_size, source, copies in plan_rows:
        assert sampled_size == copies * size and 0 <= copies <= 3
        by_source[source, target].append((size, sampled_size, copies))
    assert sum(target for _, target in by_source) == pytest.approx(
        sum(row[1] for row in plan_rows)
    )
    for (_, target), source_rows in by_source.items():
        sizes, sampled_size, _ = zip(*source_rows, strict=True)
        assert abs(sum(sampled_size) - target) <= max(sizes) / 2 + 1e-6
        assert np.ptp([copies for size, _, copies in source_rows if size] or [0]) <= 1


def test_mix_matches_plan_regardless_of_partitioning(spark):
    weights = mixing.named_weights({"b": 1, None: 4}, others=2)
    expected = Counter()
    plan_df = mixing.plan_mix(documents(spark, ROWS, 1), weights)
    for doc_id, size, copies in rows_of(plan_df, "doc_id", "size", "copies"):
        expected[doc_id, size] += copies
    docs_df = documents(spark, ROWS, 5)
    mixed_df = mixing.mix_documents(docs_df, weights)
    assert mixed_df.columns == docs_df.columns
    assert (
        Counter(
            (doc_id, len(words_of(text)))
            for doc_id, text in rows_of(mixed_df, "doc_id", "text")
        )
        == expected
    )


def test_empty_input_returns_empty_plan(spark):
    assert mixing.plan_mix(documents(spark, []), CYCLIC_WEIGHTS).count() == 0


def test_repeat_rows_handles_large_counts_in_chunks(spark):
    repeated_df = rows.repeat_rows(
        make_df(spark, "id int, times long", [(1, 25_001), (2, 0), (3, 1)]),
        "times",
        25_001,
    )
    assert sorted(rows_of(repeated_df, "id", "repeat")) == [
        *((1, n) for n in range(25_001)),
        (3, 0),
    ]
