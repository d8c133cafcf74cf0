"""Tests for spelling variant grouping. All words, texts and misspellings are synthetic."""

import random
import re
from collections import Counter

import pytest

from clicklens.llm import spelling
from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.support import assert_same_rows, make_df, rows_of


def is_one_edit_apart(word: str, other: str) -> bool:
    short, long = sorted((word, other), key=len)
    if len(short) == len(long):
        return sum(map(str.__ne__, short, long)) == 1
    return len(long) == len(short) + 1 and any(
        long[:i] + long[i + 1 :] == short for i in range(len(long))
    )


def brute_force_corrections(
    words: list[str], min_length: int = 5, min_count: int = 3
) -> list[tuple]:
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word) >= min_length and n >= min_count
    }
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    corrections = {
        word: neighbor
        for word, neighbor in top_neighbor.items()
        if counts[neighbor] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    ]


def make_words_df(spark, words):
    return make_df(
        spark, "word string, n string, edit int", [(word, "extra", 7) for word in words]
    ).repartition(3)


def test_document_corrections_match_brute_force(spark):
    texts = [
        *(generate_text(seed, 900) for seed in range(4)),
        "ÉCOLE École école écoles, a×b÷c naïve_NAÏVE Āaaaaa " * 3,
    ]
    rows = with_edge_case_rows(texts)
    words = [
        word for _, text in rows for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]
    expected = brute_force_corrections(
        [re.sub("[A-Z]", lambda match: match[0].lower(), word) for word in words]
    )
    assert any(n_neighbors for _, _, _, _, n_neighbors, _ in expected)
    assert_same_rows(
        spelling.group_variants(spelling.extract_words(documents(spark, rows))),
        expected,
    )


@pytest.mark.parametrize("max_filter_bytes", [2**20, 640])
def test_dense_vocabulary_matches_brute_force_regardless_of_filter_size(
    spark, tiny_pieces, max_filter_bytes
):
    rng = random.Random(1)
    vocabulary = [
        "".join(rng.choices("abé😀", k=rng.randint(1, 7))) for _ in range(900)
    ]
    words = [word for word in vocabulary for _ in range(int(rng.paretovariate(1.2)))]
    result_df = spelling.group_variants(
        make_words_df(spark, [*words, None, ""]),
        1,
        1,
        max_filter_bytes=max_filter_bytes,
    )
    assert_same_rows(result_df, brute_force_corrections(words, 1, 1))


def test_corrections_resolve_to_root_and_break_ties_by_code_point(spark):
    chain = ["a" * (9 - step) + "b" * step for step in range(8)]
    counts = {word: 3 * 2**step for step, word in enumerate(chain)} | {
        "table": 3,
        "tablé": 6,
        "tablz": 6,
        "cable": 5,
    }
    result = rows_of(
        spelling.group_variants(make_words_df(spark, Counter(counts).elements()))
    )
    by_word = {word: tuple(rest) for word, *rest in result}
    assert {by_word[word][1] for word in chain} == {chain[-1]}
    assert by_word["table"] == ("tablz", "tablz", 3, 3, 6) and by_word["cable"] == (
        None,
        "cable",
        5,
        1,
        None,
    )


def test_long_words_are_compared_without_truncation(spark):
    word = "".join(random.Random(2).choices("abcdefgh", k=300_000))
    texts = [f"{word} " * 6, f"{word[:-1]}z " * 3, f"{word[:1000]}{word[1001:]} " * 3]
    result_df = spelling.group_variants(
        spelling.extract_words(documents(spark, enumerate(texts)))
    )
    assert sorted(rows_of(result_df, "root", "n_near")) == [
        (word, 1),
        (word, 1),
        (word, 2),
    ]


def test_candidate_edit_filters_have_low_false_positive_rate(spark):
    rng = random.Random(3)
    words = {
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=10)) for _ in range(5000)
    }
    (edits_df,) = spelling.find_candidate_edits(
        make_df(spark, "word string, n long", [(word, 3) for word in words])
    )
    assert edits_df.count() < len(words) / 20


def test_empty_input_returns_no_rows(spark):
    result_df = spelling.group_variants(spelling.extract_words(documents(spark, [])))
    assert (
        result_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        and not result_df.count()
    )


def test_dominance_must_exceed_one(spark):
    with pytest.raises(ValueError, match="commoner"):
        spelling.group_variants(make_words_df(spark, []), dominance=1)
