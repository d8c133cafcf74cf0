"""Helpers for building small test corpora. All texts, conversation turns and credentials are synthetic."""

import random
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

# The extra column names deliberately collide with the operators' internal and output columns.
DOCUMENT_SCHEMA = "doc_id long, text string, source string, n_chars long, score string, row int, `row_key.node` string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "A b",
    " Élan\x0bÉLAN x\r\n",
    "😀 a▁b \x00 <s> <0x41>",
    "x" * 3000,
]


def words_of(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def generate_text(seed: int, n_words: int) -> str:
    """Generate random sentences of synthetic words, some of which occur frequently."""
    rng = random.Random(seed)
    syllables = ["ta", "ne", "ri", "so", "mu", "the", "ing", "é", "or", "and", "ist"]

    def generate_word() -> str:
        word = "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 4])))
        return word + rng.choice([""] * 9 + [",", ".", ".\n"])

    return " ".join(generate_word() for _ in range(n_words)).capitalize()


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from (id, text) or (id, text, source) tuples."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    full_rows = [
        (doc_id, text, source, len(text or ""), "extra", 7, None)
        for doc_id, text, source in padded_rows
    ]
    return make_df(spark, DOCUMENT_SCHEMA, full_rows).repartition(partitions)


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Numbered texts, then the odd ones, a repeated row, a repeated id and two null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "the same id with another text"),
        (None, rows[2][1]),
        (None, "no id and no twin"),
    ]


def brute_force_component_ids(
    ids: list[int | None], adjacency: np.ndarray
) -> list[int | None]:
    """Return the minimum non-null ID in each row's connected component, using a brute-force transitive closure."""
    reachable = adjacency | np.eye(len(ids), dtype=bool)
    for _ in range(len(ids).bit_length()):
        reachable = reachable.astype(float) @ reachable > 0
    return [
        min((ids[i] for i in np.flatnonzero(row) if ids[i] is not None), default=None)
        for row in reachable
    ]
