import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clicklens.llm import class_lm, exchange
from tests.llm.corpus import documents, with_edge_case_rows, words_of
from tests.support import assert_same_rows, rows_of, settings

WORD_CLASSES = [
    ["The", "a", "every"],
    [f"noun{n}" for n in range(12)],
    [f"{n}verbs" for n in range(12)],
]


def generate_sentences(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(WORD_CLASSES[word_class])
        for _ in range(count)
        for word_class in (0, 1, 2)
    )


def log_likelihood(bigrams, classes, n_classes):
    joint = exchange.class_bigrams(bigrams, classes, n_classes)
    return sum(n * math.log(n) for n in joint.ravel() if n) - 2 * sum(
        n * math.log(n) for n in joint.sum(1) if n
    )


def test_clustering_reaches_local_optimum():
    tokens = np.random.default_rng(0).zipf(1.5, 3000) % 14
    bigrams = np.zeros((14, 14))
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)
    classes = exchange.cluster(bigrams, 4)
    best = log_likelihood(bigrams, classes, 4)
    for word, target in itertools.product(range(14), range(4)):
        assert (
            log_likelihood(bigrams, np.where(np.arange(14) == word, target, classes), 4)
            <= best + 1e-5
        )


def test_reassigns_misclassified_word_but_ignores_weak_evidence():
    joint = np.array([[1000.0, 31.0], [10.0, 1000.0]])
    classes = exchange.reassign(
        joint,
        np.array([1, 1]),
        np.array([0, 1, 3]),
        np.array([0, 0, 1]),
        np.array([30, 1, 1]),
    )
    assert classes.tolist() == [0, 1]


ROWS = with_edge_case_rows(
    [generate_sentences(seed, 3000 if seed == 5 else 40) for seed in range(30)]
)


@pytest.fixture(scope="module")
def model(spark):
    """Train a model with small Arrow batches so that a word's counts span multiple batches."""
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        return class_lm.train(documents(spark, ROWS), n_classes=6, n_units=40)


def test_parts_of_speech_map_to_disjoint_classes(model):
    classes = {
        word.decode(): word_class
        for word, word_class in rows_of(model.vocabulary, "word", "class")
    }
    class_sets = [{classes[word.lower()] for word in words} for words in WORD_CLASSES]
    assert all(
        left.isdisjoint(right) for left, right in itertools.combinations(class_sets, 2)
    )


def test_conditional_probabilities_sum_to_one_for_each_class(model):
    vocabulary = rows_of(model.vocabulary, "count", "class")
    for weights in model.log_weights:
        known_mass = sum(
            (count - class_lm.DISCOUNT) * 10 ** weights[word_class]
            for count, word_class in vocabulary
        )
        unknown_mass = (
            (len(vocabulary) + 1) * (1 - class_lm.DISCOUNT) * 10 ** weights[-1]
        )
        assert known_mass + unknown_mass == pytest.approx(1)


def test_scores_match_brute_force_regardless_of_head_size(spark, model, tiny_pieces):
    rows = [
        *ROWS,
        (100, generate_sentences(100, 50)),
        (101, "unseen " * 40),
        (102, "noun1 unseen 3verbs other"),
    ]
    counts = Counter(token for _, text in ROWS for token in [*words_of(text), ""])
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    classes = {
        word.decode(): word_class
        for word, word_class in rows_of(model.vocabulary, "word", "class")
    }

    def expected_row(doc_id, text):
        tokens = [*words_of(text), ""]
        suffix_classes = model.unit_classes[
            model.units.of(pa.array([token.encode() for token in tokens]))
        ]
        histories = np.roll(list(map(classes.get, tokens, suffix_classes)), 1)
        base_score = sum(
            math.log10((counts[t] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for t in tokens
        )
        score = sum(
            model.log_weights[history, classes.get(token, -1)]
            + math.log10((counts[token] or 1) - class_lm.DISCOUNT)
            for history, token in zip(histories, tokens, strict=True)
        )
        n_known = sum(token in counts for token in tokens)
        return (
            doc_id,
            len(tokens),
            n_known,
            base_score,
            float(score),
            10 ** float(-score / len(tokens)),
        )

    for head_words in (3, 1000):
        assert_same_rows(
            class_lm.score(documents(spark, rows), model, head_words),
            [expected_row(*row) for row in rows],
        )


def test_rare_words_with_same_suffix_predict_different_next_words(spark):
    rows = enumerate(
        ["so sing song", "so bring box"] * 30
        + ["so hum song", "so lift box", "song", "box"] * 60
    )
    model = class_lm.train(documents(spark, rows), n_classes=6, n_units=12)
    assert not {b"sing", b"bring"} & set(model.units.words.to_pylist())
    eval_rows = enumerate(
        ["so sing song", "so sing box", "so bring song", "so bring box"]
    )
    scores = dict(
        rows_of(
            class_lm.score(documents(spark, eval_rows), model, head_words=2),
            "doc_id",
            "score",
        )
    )
    assert scores[0] > scores[1] + 1 and scores[3] > scores[2] + 1


def test_training_is_independent_of_row_order_head_size_and_batch_size(
    spark, model, monkeypatch
):
    monkeypatch.setattr(class_lm, "_BYTES_AT_ONCE", 1000)
    retrained = class_lm.train(
        documents(spark, ROWS[::-1], partitions=2),
        n_classes=6,
        n_units=40,
        head_words=3,
    )
    assert_same_rows(retrained.vocabulary, model.vocabulary)
    assert np.allclose(retrained.log_weights, model.log_weights)


def test_held_out_score_exceeds_unigram_and_shuffled_baselines(spark, model):
    text = generate_sentences(999, 100)
    shuffled = " ".join(random.Random(0).sample(text.split(), 300))
    scored = class_lm.score(
        documents(spark, [(0, text), (1, shuffled)]), model
    ).orderBy("doc_id")
    (base_score, score), (_, shuffled_score) = rows_of(scored, "base_score", "score")
    assert score > base_score + 100 and score > shuffled_score + 100


def test_model_trained_on_empty_corpus_can_score(spark):
    model = class_lm.train(documents(spark, []), n_classes=2, n_units=4)
    assert class_lm.score(documents(spark, []), model).count() == 0
    assert_same_rows(
        class_lm.score(documents(spark, [(1, "a b")]), model),
        [(1, 3, 0, 0.0, 0.0, 1.0)],
    )
