"""Tests for the toxicity classifier. All texts and insults are synthetic."""

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicklens.llm import queries, subsequences, tables, toxicity
from clicklens.llm.subsequences import Landmarks, Sentences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    rows_of,
    shared_data_dir,
)

INSULTS = ["blockwit", "gumpfart", "dweezle"]


def labelled_text(number: int) -> str:
    """Generate a text, inserting an insult at a random position when `number` is a multiple of three."""
    words = generate_text(number, 60).split(" ")
    if number % 3 == 0:
        words.insert(random.Random(number).randrange(60), INSULTS[number // 3 % 3])
    return " ".join(words)


def labels(spark, rows):
    return make_df(
        spark, "doc_id long, toxic int, text string", [(*row, "extra") for row in rows]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = with_edge_case_rows([labelled_text(doc_id) for doc_id in range(150)])
    label_rows = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(150)]
    return toxicity.train(
        documents(spark, rows),
        labels(spark, [*label_rows, label_rows[0], (None, 1), (150, None), (999, 1)]),
    )


def reference_kernel(word: str, other: str) -> float:
    def get_subsequence_weights(chars: str) -> Counter:
        weights = Counter()
        for indices in itertools.combinations(range(len(chars)), 3):
            if (skipped := indices[2] - indices[0] - 2) <= subsequences.MAX_SKIPPED:
                weights["".join(chars[i] for i in indices)] += (
                    subsequences.GAP_DECAY**skipped
                )
        return weights

    left = get_subsequence_weights(f"^{word}$")
    right = get_subsequence_weights(f"^{other}$")
    dot_product = sum(weight * right[key] for key, weight in left.items())
    return (
        dot_product / math.hypot(*left.values()) / math.hypot(*right.values())
    ) ** subsequences.DEGREE


@given(*[st.lists(st.text("abcé", min_size=1, max_size=9), min_size=1, max_size=5)] * 2)
def test_subsequence_kernel_matches_brute_force(words, landmarks):
    expected = [
        [reference_kernel(word, landmark) for landmark in landmarks] for word in words
    ]
    assert np.allclose(Landmarks(pa.array(landmarks)).kernel(pa.array(words)), expected)


def test_kernel_handles_large_batch_and_very_long_word():
    words = ["abab"] * 5000 + ["ab" * 20_000, "abc"]
    kernel = Landmarks(pa.array(["abc", "ab" * 20_000])).kernel(pa.array(words))
    assert np.allclose(
        kernel[:5000, 0], reference_kernel("abab", "abc")
    ) and np.allclose([kernel[-2, 1], kernel[-1, 0]], 1)


def test_nystrom_features_reproduce_landmark_kernel():
    landmarks = Landmarks(pa.array([*INSULTS, "blocked", "blockwit"]))
    words = pa.array(["blxockwit", "gump", "other"])
    feature_map = toxicity.nystrom_map(landmarks)
    products = (
        landmarks.kernel(words)
        @ feature_map
        @ (landmarks.kernel(landmarks.words) @ feature_map).T
    )
    assert np.allclose(products, landmarks.kernel(words))


def test_svm_minimizes_squared_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 6))
    costs = rng.uniform(0.5, 5, 200)
    signs = np.where(features[:, 0] + rng.normal(0, 0.5, 200) > 0.3, 1, -1)
    weights, bias = toxicity.fit_svm(features, signs, costs)
    dual_coefs = (
        2 * costs * signs * np.maximum(0, 1 - signs * (features @ weights + bias))
    )
    assert (
        np.allclose(weights, dual_coefs @ features, atol=1e-4)
        and abs(dual_coefs.sum()) < 1e-4
    )


def test_sentences_include_all_token_variants():
    sentences = Sentences.of(
        pa.array(
            ["You,DOLT you. A d o l t!\nSo.... d*o*l*t", "", "12 ...", "go on " * 17]
        )
    )
    actual = [
        sorted(sentences.words.take(sentences.words_of(i)).to_pylist())
        for i in range(len(sentences.texts))
    ]
    assert actual[:4] == [
        ["dolt", "you", "youdolt"],
        ["adolt", "d", "l", "o", "t"],
        ["so"],
        ["dolt"],
    ]
    assert actual[4:] == [["go", "on"]] * 2 and sentences.texts.tolist() == [
        0,
        0,
        0,
        0,
        3,
        3,
    ]


def test_classifies_unseen_texts(model):
    scores = model.probabilities(
        pa.array([labelled_text(doc_id) for doc_id in range(300, 420)])
    )
    assert (scores >= 0.5).tolist() == [doc_id % 3 == 0 for doc_id in range(300, 420)]


@pytest.mark.parametrize(
    "disguise",
    [
        "BLOCKWIT",
        "b.l.o.c.k.w.i.t",
        "b l o c k w i t",
        "blo*ckwit",
        "bloxckwit",
        "gummpfart",
        "gumpfrt",
    ],
)
def test_detects_obfuscated_insults(model, disguise):
    assert model.probabilities(pa.array([f"Tane the {disguise} and riso."]))[0] >= 0.5


def test_scores_edge_cases_and_end_of_very_long_text(spark, model):
    long_text = generate_text(7, 4000) * 100
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, f"{long_text} dweezle"]),
        (None, "dweezle"),
        (None, "dweezle"),
    ]
    docs_df = documents(spark, rows)
    scores = rows_of(docs_df.select("doc_id", toxicity.score(model)))
    by_id = dict(scores)
    assert len(scores) == len(rows) and 0 < by_id[0] == by_id[1] == min(by_id.values())
    assert {doc_id for doc_id, score in scores if score >= 0.5} == {
        len(EDGE_CASE_TEXTS) + 1,
        None,
    }
    assert_same_rows(
        toxicity.drop_toxic(docs_df, model),
        docs_df.filter(F.col("doc_id") <= len(EDGE_CASE_TEXTS)),
    )
    assert "Exchange" not in get_physical_plan(
        toxicity.drop_toxic(make_df(spark, "text string", [("a",)]), model)
    )


@pytest.mark.parametrize(
    ("known", "is_toxic"), [([], False), ([(0, 0)], False), ([(0, 1), (1, 1)], True)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, known, is_toxic):
    rows = [(doc_id, "some words") for doc_id, _ in known]
    scores = toxicity.train(documents(spark, rows), labels(spark, known)).probabilities(
        pa.array(["", "some words"])
    )
    assert scores[0] == scores[1] and (scores[0] >= 0.5) == is_toxic


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda texts, is_toxic, landmarks: is_toxic)
    docs_df = documents(
        spark, [(doc_id, f"text {doc_id:04d}") for doc_id in range(900)]
    )
    labels_df = labels(spark, [(doc_id, doc_id % 2) for doc_id in range(900)])
    assert Counter(toxicity.train(docs_df, labels_df, max_rows=7).tolist()) == {
        True: 7,
        False: 7,
    }
    assert Counter(toxicity.train(docs_df, labels_df, max_bytes=50).tolist()) == {
        True: 5,
        False: 5,
    }


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    def compute_scores(name: str, flip: bool):
        flipped = [
            flip and zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(90)
        ]
        label_rows = [
            (doc_id, int((doc_id % 3 == 0) != flipped[doc_id])) for doc_id in range(90)
        ]
        labels(spark, label_rows).write.parquet(f"{tmp_path}/{name}/labels.parquet")
        documents(spark, enumerate(map(labelled_text, range(90)))).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        return queries.toxicity_scores(spark, f"{tmp_path}/{name}")

    assert_same_rows(compute_scores("true", False), compute_scores("flipped", True))


def test_held_out_recall_on_shared_dataset(spark):
    data_dir = shared_data_dir("sf0.1")
    scored_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(tables.labels(spark, data_dir), "doc_id")
    )
    confusion_matrix = Counter(rows_of(scored_df, "toxic", "predicted"))
    assert (
        confusion_matrix[1, 1]
        >= 0.85 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )
    assert confusion_matrix[0, 0] >= 0.97 * (
        confusion_matrix[0, 0] + confusion_matrix[0, 1]
    )
