import itertools

import numpy as np
import pytest
import xxhash

from clicklens.llm import simhash
from tests.llm.corpus import (
    documents,
    brute_force_component_ids,
    generate_text,
    with_edge_case_rows,
    words_of,
)
from tests.support import assert_same_rows, rows_of


def fingerprint(text: str | None) -> int:
    words = words_of(text)
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def groups(rows) -> list[tuple]:
    fingerprints = [fingerprint(text) for _, text in rows]
    adjacency = np.array(
        [
            [(left ^ right).bit_count() <= 4 for right in fingerprints]
            for left in fingerprints
        ]
    )
    ids = [doc_id for doc_id, _ in rows]
    return list(
        zip(
            ids,
            (f"{bits:016x}" for bits in fingerprints),
            brute_force_component_ids(ids, adjacency),
            strict=True,
        )
    )


def make_near_duplicate(text: str, variant: int) -> str:
    words = text.split()
    for step in range(1 + variant % 4):
        words[(variant * 37 + step * 101) % len(words)] = f"edit{variant}"
    return " ".join(words)


TEXTS = [make_near_duplicate(generate_text(0, 300), n) for n in range(70)] + [
    generate_text(n, 80) for n in range(1, 30)
]
ROWS = with_edge_case_rows(TEXTS + [generate_text(1, 80).upper()] * 20)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_covering_masks_guarantee_collision_within_hamming_radius(radius):
    masks = np.array(simhash.covering_masks(radius), np.uint64)
    differences = [
        sum(bits)
        for bits in itertools.combinations([1 << bit for bit in range(64)], radius)
    ]
    assert ((np.array(differences, np.uint64)[:, None] & masks) == 0).any(axis=1).all()
    assert np.bitwise_count(masks).min() >= 32


def test_long_text_is_hashed_without_truncation(spark):
    text = generate_text(0, 70_000)
    ((bits,),) = rows_of(documents(spark, [(0, text)]).select(simhash.fingerprint()))
    assert bits % 2**64 == fingerprint(text)


def test_groups_match_brute_force_with_skewed_buckets(spark, tiny_pieces):
    expected = groups(ROWS)
    assert 30 < len({group for _, _, group in expected}) < 90
    assert_same_rows(
        simhash.near_duplicate_groups(documents(spark, ROWS), slice_rows=3), expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    representatives = {
        row
        for row, (doc_id, _, group) in zip(ROWS, groups(ROWS), strict=True)
        if doc_id == group
    }
    assert_same_rows(deduplicated_df.select("doc_id", "text"), list(representatives))


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0
