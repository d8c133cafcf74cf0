import numpy as np
from pyspark.sql import functions as F

from clicklens.llm import boosting, quality, queries, tables
from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.support import make_df, rows_of, shared_data_dir

LABEL_SCHEMA = "doc_id long, quality int, label string"


def test_boosting_learns_interaction_and_matches_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > -0.5)).astype(float)
    model = boosting.fit(features[:2000], labels[:2000], trees=20, depth=3)
    scores = model.probabilities(features[2000:])
    assert np.mean((scores >= 0.5) == labels[2000:]) > 0.97

    def predict_tree(tree: int, row: np.ndarray, node: int = 0) -> float:
        if node >= 7:
            return model.leaves[tree, node - 7]
        return predict_tree(
            tree,
            row,
            2 * node
            + 1
            + (row[model.features[tree, node]] > model.thresholds[tree, node]),
        )

    margins = np.array(
        [
            model.prior + sum(predict_tree(tree, row) for tree in range(20))
            for row in features[2000:2050]
        ]
    )
    assert np.allclose(scores[:50], 1 / (1 + np.exp(-margins)))


def test_split_maximizes_gain_over_all_features_and_thresholds():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 12, (600, 4)).astype(float)
    labels = (features @ [0.2, -0.5, 0.1, 0.4] + rng.normal(size=600) > 1).astype(float)
    stump = boosting.fit(features, labels, trees=1, depth=1)
    prior = 1 / (1 + np.exp(-stump.prior))

    def compute_gain(right_mask: np.ndarray) -> float:
        masks = (right_mask, ~right_mask)
        return sum(
            (labels[mask] - prior).sum() ** 2 / (mask.sum() * prior * (1 - prior) + 1)
            for mask in masks
        )

    best_split = max(
        (column > threshold for column in features.T for threshold in range(11)),
        key=compute_gain,
    )
    assert np.array_equal(
        features[:, stump.features[0, 0]] > stump.thresholds[0, 0], best_split
    )


def test_computes_statistics_for_short_text():
    stats = dict(
        zip(
            quality.STATISTICS,
            quality.statistics(b"No no 12.\nNo no 12.\n"),
            strict=True,
        )
    )
    assert (
        stats["words"],
        stats["distinct_lines"],
        stats["digits"],
        stats["doubled_words"],
    ) == (6, 0.5, 0.2, 2 / 6)
    assert not any(quality.statistics(b""))


def test_drops_low_quality_documents_and_scores_edge_cases(spark):
    # Synthetic low-quality text: all caps with exclamation marks, or a single repeated word.
    low_quality = [
        generate_text(n, 60).upper().replace(" ", "!! ") if n % 2 else f"word{n} " * 60
        for n in range(40)
    ]
    rows = with_edge_case_rows(
        [generate_text(n, 20 + 3 * n) for n in range(60)] + low_quality
    )
    label_rows = [(n, int(n < 60), None) for n in range(100) if n % 5] + [
        (None, 1, None),
        (2, None, None),
        (999, 0, None),
    ]
    docs_df = documents(spark, rows)
    model = quality.train(
        docs_df, make_df(spark, LABEL_SCHEMA, label_rows), max_rows=70
    )
    assert all(
        0 <= score <= 1 for (score,) in rows_of(docs_df.select(quality.score(model)))
    )
    filtered_df = quality.drop_rejected(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert {
        doc_id for (doc_id,) in rows_of(filtered_df.filter("doc_id < 100"), "doc_id")
    } == set(range(60))
    retrained = quality.train(
        documents(spark, rows, partitions=1),
        make_df(spark, LABEL_SCHEMA, label_rows[::-1]),
        max_rows=70,
    )
    assert np.array_equal(retrained.leaves, model.leaves)


def test_scores_default_to_one_half_without_labels(spark):
    model = quality.train(documents(spark, []), make_df(spark, LABEL_SCHEMA, []))
    assert rows_of(
        documents(spark, [(1, None), (2, "text")]).select(quality.score(model))
    ) == [(0.5,), (0.5,)]
    assert quality.drop_rejected(documents(spark, []), model).count() == 0


def test_held_out_recall_on_shared_dataset(spark):
    data_dir = shared_data_dir("sf0.1")
    scored_df = (
        queries.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(tables.labels(spark, data_dir), "doc_id")
    )
    recall_df = scored_df.groupBy("quality").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    )
    assert min(recall for _, recall in rows_of(recall_df)) > 0.8
