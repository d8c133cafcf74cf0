"""Near-duplicate document detection using SimHash and covering locality-sensitive hashing (Pagh, SODA 2016).

Each bit position is assigned a non-zero vector of ``radius + 1`` bits, and each such vector v defines a mask of
the positions whose vector is not orthogonal to v. No set of ``radius`` or fewer vectors spans the space, so some
mask excludes every bit in which two close fingerprints differ, and they collide in that mask's hash table.
There are no false negatives, and each mask still keeps about 32 bits to separate unrelated fingerprints.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count
from clicklens.llm.buckets import (
    ROWS_PER_SLICE,
    SpanningForest,
    find_close_pairs,
    pack_tiles,
    with_component_min,
)
from clicklens.llm.places import row_position, take_rows, ensure_row_positions
from clicklens.llm.rows import materialize_and_count, row_key, text_bytes
from clicklens.operators.joins import skew_join
from clicklens.sources.scratch import materialize

SHINGLE_WORDS = 4
RADIUS = 4

_BITS = 64
_HASH_SEED = 42
_MAX_RADIUS = 10
_SHINGLES_PER_BATCH = 2**16
_ENTRY_BYTES = 32


def covering_masks(radius: int) -> list[int]:
    """Build bit masks such that any set of ``radius`` bit positions is fully excluded by at least one mask."""
    if not 0 <= radius <= _MAX_RADIUS:
        raise ValueError(
            f"the radius must lie between 0 and {_MAX_RADIUS}, unlike {radius}"
        )
    vectors = range(1, 2 ** (radius + 1))
    # Unit vectors come first, so that the positions span the space and no mask is empty.
    vector_by_bit = sorted(
        vectors,
        key=lambda vector: (
            vector.bit_count() > 1,
            xxhash.xxh64_intdigest(str(vector)),
        ),
    )
    return [
        sum(
            ((vector_by_bit[bit % len(vectors)] & vector).bit_count() & 1) << bit
            for bit in range(_BITS)
        )
        for vector in vectors
    ]


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, offset, None) for offset in range(shingle_size)),
            strict=False,
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def fingerprint(column: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash as a long: the bits set in more than half of the text's XXH64 shingle hashes.

    Only A-Z are lowercased. Text shorter than a shingle is treated as one shingle, and text with no words yields 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle has at least one word, not {shingle_words}")

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return fingerprints(text_bytes(column))


def _find_spanning_edges(
    nodes: DataFrame, n_nodes: int, radius: int, slice_rows: int
) -> DataFrame:
    """Return edges between distinct fingerprints with the same connected components as all pairs within ``radius``."""
    masks = [mask - 2**_BITS * (mask >> (_BITS - 1)) for mask in covering_masks(radius)]

    def assign_buckets(df: DataFrame) -> DataFrame:
        masked = df.select(
            "node", F.explode(F.lit(np.array(masks, np.int64))).alias("mask")
        )
        return masked.select(
            "node",
            F.xxhash64("mask", F.col("node").bitwiseAND(F.col("mask"))).alias("bucket"),
        )

    def find_edges(pack: pa.Table) -> pa.Table:
        bits = pack["node"].to_numpy().view(np.uint64)
        forest = SpanningForest(bits.view(np.int64))

        def is_within_radius(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return (
                np.bitwise_count(bits[left][:, :, None] ^ bits[right][:, None, :])
                <= radius
            )

        for left_idx, right_idx in find_close_pairs(pack, is_within_radius):
            forest.link(left_idx, right_idx)
        is_non_root = forest.nodes != forest.roots()
        return pa.table(
            {"source": forest.nodes[is_non_root], "target": forest.roots()[is_non_root]}
        )

    packs = pack_tiles(
        nodes.select("node"),
        assign_buckets,
        n_nodes * len(masks),
        _ENTRY_BYTES,
        slice_rows,
    )
    return packs.applyInArrow(find_edges, "source long, target long")


def _cluster_fingerprints(
    fingerprints: DataFrame, member: Column, radius: int, slice_rows: int
) -> DataFrame:
    """Cluster fingerprints into connected components, returning one row per distinct fingerprint ``node``.

    ``copies`` is the fingerprint's row count, and ``first`` is the minimum ``member`` in its component.
    """
    nodes = fingerprints.groupBy("node").agg(
        row_count().alias("copies"), F.min(member).alias("member")
    )
    nodes, n_nodes = materialize_and_count(nodes, "fingerprints")
    edges = _find_spanning_edges(nodes, n_nodes, radius, slice_rows)
    return with_component_min(nodes, edges, "member", "first")


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    slice_rows: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Group rows by near-duplicate ``text``, returning ``doc_id``, hex ``fingerprint`` and ``component_id`` for each.

    Fingerprints within Hamming distance ``radius`` are linked, and ``component_id`` is the minimum id in the
    connected component. Texts with no words all have fingerprint 0. Duplicate rows are preserved.
    The minimum ignores nulls, so ``component_id`` is null only if every id in the group is null.
    Empty input returns no rows.
    """
    hashed = materialize(
        documents.select("doc_id", fingerprint("text", shingle_words).alias("node")),
        "prints",
    )
    clusters = _cluster_fingerprints(hashed, F.col("doc_id"), radius, slice_rows)
    # Reading both sides from files lets adaptive query execution also split skewed groups too small to be salted.
    groups = skew_join(
        hashed, materialize(clusters.select("node", "first"), "groups"), ["node"]
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("node")), _BITS // 4, "0")
    return groups.select(
        "doc_id",
        fingerprint_hex.alias("fingerprint"),
        F.col("first").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    slice_rows: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the minimum ``doc_id`` per ``near_duplicate_groups`` group.

    Null ids sort last, ties are broken by a row hash, and only one copy of an exact duplicate is kept.
    Only fingerprints are shuffled; the retained rows are selected within their original partitions.
    """
    documents = ensure_row_positions(documents)
    row_hash = row_key(documents).alias("row_key")
    position = row_position(documents).alias("place")
    sort_key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", row_hash, position)
    hashed = documents.select(
        sort_key.alias("order"), fingerprint("text", shingle_words).alias("node")
    )
    clusters = _cluster_fingerprints(
        materialize(hashed, "prints"), F.col("order"), radius, slice_rows
    )
    representatives = clusters.filter(F.col("member") == F.col("first")).select(
        "first.place", F.lit(1).alias("times")
    )
    return take_rows(documents, representatives, most=1).select("row.*")
