"""Group the spelling variants in a corpus under their most frequent (canonical) forms.

Each word's single-character edits are probed against broadcast Bloom filters of the vocabulary. Only the few
positives are shuffled and joined with the vocabulary, which removes false positives, so the result is exact.
"""

import functools
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count
from clicklens.llm.rows import text_or_empty
from clicklens.llm.sharing import broadcast
from clicklens.llm.word_filters import (
    BLOCK_BYTES,
    LANE_SHIFTS,
    FilterPartition,
    Shard,
    group_by_length,
    keys_of,
    allocate_shards,
)
from clicklens.operators.joins import MAX_BROADCAST_BYTES, skew_join
from clicklens.sources.scratch import materialize, materialize_measured, release

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 5
MIN_COUNT = 3
DOMINANCE_RATIO = 2


def extract_words(
    documents: DataFrame, min_length: int = MIN_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of at least ``min_length`` letters, lowercasing A-Z.

    Text is never truncated. Null or empty text yields no words, and duplicate rows yield duplicate words.
    """
    tokens = F.regexp_extract_all(
        text_or_empty(), F.lit(f"[{letters}]{{{max(1, min_length)},}}"), 0
    )
    is_ascii = F.octet_length("run") == F.length("run")
    lowercased = F.when(is_ascii, F.lower("run"))
    lowercased = lowercased.otherwise(
        F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    )
    return documents.select("doc_id", F.explode(tokens).alias("run")).select(
        "doc_id", lowercased.alias("word")
    )


def _collect_alphabet(vocabulary: DataFrame) -> list[str]:
    """Collect the vocabulary's distinct letters, most frequent first. The result is bounded by the size of Unicode."""
    letters = vocabulary.select(
        F.explode(F.array_distinct(F.split("word", ""))).alias("letter")
    )
    counts = letters.groupBy("letter").count().collect()
    return [letter for letter, _ in sorted(counts, key=lambda row: (-row[1], row[0]))]


def _build_filter_blocks(vocabulary: DataFrame, shards: dict[int, Shard]) -> DataFrame:
    """Compute the ``lanes`` of every non-empty Bloom filter ``block``."""

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in group_by_length(batch):
                keys = keys_of(words)
                yield pa.record_batch(
                    {
                        "block": shards[words.shape[1]].blocks_of(keys),
                        "key": keys.view(np.int64),
                    }
                )

    lanes = (
        F.expr(f"bit_or(1L << CAST((key >>> {shift}) & 63 AS int))")
        for shift in LANE_SHIFTS
    )
    hashed = vocabulary.select("word").mapInArrow(hash_words, "block long, key long")
    return hashed.groupBy("block").agg(F.array(*lanes).alias("lanes"))


def _iter_filter_parts(
    vocabulary: DataFrame, max_bytes: int
) -> Iterator[FilterPartition]:
    """Materialize the Bloom filters and collect them to the driver in partitions of at most ``max_bytes``."""
    shards = allocate_shards(
        dict(vocabulary.groupBy(F.length("word")).count().collect())
    )
    blocks = materialize(_build_filter_blocks(vocabulary, shards), "word-filters")
    n_blocks = sum(shard.blocks for shard in shards.values())
    blocks_per_part = max(1, max_bytes // BLOCK_BYTES)
    for start in range(0, n_blocks, blocks_per_part):
        stop = min(start + blocks_per_part, n_blocks)
        part_blocks = blocks.filter(F.col("block").between(start, stop - 1)).toArrow()
        lanes = np.zeros((stop - start, len(LANE_SHIFTS)), np.uint64)
        values = (
            part_blocks["lanes"].combine_chunks().flatten().to_numpy().view(np.uint64)
        )
        lanes[part_blocks["block"].to_numpy() - start] = values.reshape(
            -1, len(LANE_SHIFTS)
        )
        part_shards = {
            length: shard
            for length, shard in shards.items()
            if start - shard.blocks < shard.first < stop
        }
        yield FilterPartition(part_shards, start, lanes)
    release(blocks)


def _probe_filter_part(
    vocabulary: DataFrame, part: FilterPartition, alphabet: list[str]
) -> DataFrame:
    """Probe one Bloom filter partition with the words whose edits have a length that it covers."""
    code_points = np.array([ord(letter) for letter in alphabet], np.uint64)
    letters = pa.array([*alphabet, ""])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = fetch_part()
        for batch in batches:
            for rows, words in group_by_length(batch):
                deleted = filters.deletions(words)
                edits = [
                    (deleted, np.full(len(deleted), len(code_points))),
                    *filters.replacements(words, code_points),
                ]
                for flat_idx, letter_idx in edits:
                    row_idx, position = np.divmod(flat_idx, words.shape[1])
                    matches = rows.take(row_idx).append_column(
                        "place", pa.array(position + 1, pa.int32())
                    )
                    yield matches.append_column("letter", letters.take(letter_idx))

    probe_words = vocabulary.filter(
        F.length("word").between(min(part.shards), max(part.shards) + 1)
    )
    with broadcast(vocabulary.sparkSession, part) as fetch_part:
        hits = probe_words.mapInArrow(
            probe, "word string, n long, place int, letter string"
        )
        return materialize(
            hits.select(
                "word", "n", F.overlay("word", "letter", "place", 1).alias("edit")
            ),
            "edits",
        )


def find_candidate_edits(
    vocabulary: DataFrame, max_filter_bytes: int = MAX_BROADCAST_BYTES
) -> list[DataFrame]:
    """Return materialized DataFrames of ``word``, its count ``n`` and each ``edit`` that passes the Bloom filters.

    Each pair of words at edit distance 1 appears once: an insertion is found as a deletion from the other word.
    """
    alphabet = _collect_alphabet(vocabulary)
    return [
        _probe_filter_part(vocabulary, part, alphabet)
        for part in _iter_filter_parts(vocabulary, max_filter_bytes)
    ]


def _with_canonical_forms(
    vocabulary: DataFrame, dominance: float, max_filter_bytes: int
) -> DataFrame:
    """Add each word's neighbour count ``n_near``, its canonical ``form`` and that form's count ``form_n``."""
    candidates = find_candidate_edits(vocabulary, max_filter_bytes)
    edits = functools.reduce(
        DataFrame.unionByName,
        candidates,
        vocabulary.withColumn("edit", F.col("word")).limit(0),
    )
    pairs = edits.join(vocabulary.toDF("edit", "edit_n"), "edit")
    neighbours = pairs.selectExpr(
        "stack(2, word, n, edit, edit_n, edit, edit_n, word, n) AS (word, n, near, near_n)"
    )
    sort_key = F.when(
        F.col("near_n") >= dominance * F.col("n"),
        F.struct((-F.col("near_n")).alias("order"), "near"),
    )
    words = neighbours.unionByName(vocabulary, allowMissingColumns=True).groupBy(
        "word", "n"
    )
    words = words.agg(F.count("near").alias("n_near"), F.min(sort_key).alias("best"))
    forms = materialize(
        words.selectExpr(
            "word", "best.near AS form", "n", "n_near", "-best.order AS form_n"
        ),
        "forms",
    )
    release(*candidates)
    return forms


def _roots(forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form by pointer jumping, doubling the distance per iteration."""
    roots = forms.filter(F.isnotnull("form")).select(
        "word", F.col("form").alias("root")
    )
    changed = True
    while changed:
        updated = skew_join(
            roots, roots.selectExpr("word AS root", "root AS further"), ["root"], "left"
        )
        updated = updated.selectExpr(
            "word", "coalesce(further, root) AS root", "further IS NOT NULL AS moved"
        )
        next_roots, metrics = materialize_measured(
            updated, "roots", moved=F.count_if("moved")
        )
        release(roots)
        roots, changed = next_roots, metrics["moved"]
    return roots.drop("moved")


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: float = DOMINANCE_RATIO,
    max_filter_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and a count ``n`` >= ``min_count``.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point; ``n_near`` is a
    word's neighbour count. ``form`` is its most frequent neighbour, with ties broken by code point order, provided
    that neighbour's count ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null. ``root`` is
    the end of the chain of forms, or the word itself if it has no form.

    Every row of ``occurrences`` is counted, including duplicates. Null and empty words are dropped, there is no
    maximum word length, other columns are ignored, and empty input returns no rows. Bloom filters larger than
    ``max_filter_bytes`` are broadcast one partition at a time, which does not affect the result.
    """
    if dominance <= 1:
        raise ValueError(
            f"a form must be commoner than its variants, so dominance cannot be {dominance}"
        )
    words = occurrences.select(F.make_valid_utf8("word").alias("word")).filter(
        F.length("word") >= max(1, min_length)
    )
    counts = words.groupBy("word").agg(row_count().alias("n"))
    vocabulary = materialize(counts.filter(F.col("n") >= min_count), "vocabulary")
    forms = _with_canonical_forms(vocabulary, dominance, max_filter_bytes)
    release(vocabulary)
    with_roots = forms.join(_roots(forms), "word", "left")
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )
