"""Find near-duplicate embeddings with random-hyperplane LSH (Charikar, STOC 2002) and exact cosine verification.

Identical vectors are first deduplicated into one node. The hash length grows with the dataset to keep buckets
small, and enough hash tables are used to find a pair at the similarity threshold with high probability.

Candidate generation shuffles only each node's signature, not its vector. The leading signature bits form a
sketch that prunes nearly all pairs in a bucket. Only nodes that still have a candidate are joined to their
vector, which is shuffled only to the hash tables where the node first collides with a candidate.
"""

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count
from clicklens.llm.batches import to_list_array, to_padded_matrix
from clicklens.llm.buckets import (
    ROWS_PER_SLICE,
    SpanningForest,
    find_close_pairs,
    pack_tiles,
    with_component_min,
)
from clicklens.llm.rows import materialize_and_count, row_key
from clicklens.llm.vectors import (
    normalize_vectors,
    is_valid_vector,
    collision_probability,
    sign_hashes,
)
from clicklens.operators.hot_keys import shuffle_partitions
from clicklens.operators.joins import size_aware_join, skew_join
from clicklens.sources.scratch import materialize, materialize_measured, release

_MIN_BITS, _MAX_BITS = 8, 31
_ROWS_PER_BUCKET = 1024
_MIN_SLICE_ROWS = 128
_SKETCH_BYTES = 24
# Fraction of the false-negative budget allocated to the sketch filter; the hash tables get the rest.
_SKETCH_SHARE = 0.1


def choose_hash_layout(
    n_vectors: int, threshold: float, miss_probability: float
) -> tuple[int, int]:
    """Return the bits per hash and the number of hash tables for ``n_vectors`` distinct vectors."""
    n_bits = min(
        _MAX_BITS, max(_MIN_BITS, (n_vectors // _ROWS_PER_BUCKET).bit_length())
    )
    p_collision = collision_probability(threshold) ** n_bits
    return n_bits, (
        1
        if p_collision == 1
        else math.ceil(math.log(miss_probability) / math.log1p(-p_collision))
    )


def sketch_tolerance(threshold: float, miss_probability: float) -> int:
    """Return the sketch Hamming distance that a pair at the threshold exceeds with at most ``miss_probability``."""
    p_match = collision_probability(threshold)
    n_bits = 8 * _SKETCH_BYTES
    binomial_pmf = (
        math.comb(n_bits, k) * p_match**k * (1 - p_match) ** (n_bits - k)
        for k in range(n_bits + 1)
    )
    return n_bits - sum(
        p_tail <= miss_probability for p_tail in itertools.accumulate(binomial_pmf)
    )


@dataclass(frozen=True)
class _LshLayout:
    """Layout of a node's signature (``signs``): one hash per table, concatenated, at least as long as the sketch."""

    bits: int
    count: int

    @property
    def sign_bytes(self) -> int:
        return max(_SKETCH_BYTES, math.ceil(self.bits * self.count / 8))

    def unpacked(self, signatures: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit sketch words and per-table hashes, each with a column per input row. Missing bits are 0."""
        width = self.sign_bytes + 8
        padded = (
            np.array(signatures.to_pylist(), f"S{width}")
            .view(np.uint8)
            .reshape(-1, width)
        )
        hashes = np.empty((self.count, len(padded)), np.int32)
        for table_id in range(self.count):
            byte_offset, bit_offset = divmod(table_id * self.bits, 8)
            hashes[table_id] = (
                padded[:, byte_offset : byte_offset + 8].copy().view(">u8")[:, 0]
                << bit_offset
                >> 64 - self.bits
            )
        return padded[:, :_SKETCH_BYTES].copy().view(np.uint64).T.copy(), hashes

    def into_buckets(self, nodes: DataFrame, *columns: str) -> DataFrame:
        """Explode to one row per node and ``table``, truncating ``signs`` to the sketch and earlier tables' hashes."""

        @F.arrow_udf("array<int>")
        def extract_hashes(signatures: pa.Array) -> pa.Array:
            return to_list_array(
                self.unpacked(signatures)[1].T.ravel(),
                np.arange(len(signatures) + 1) * self.count,
            )

        entries = nodes.select(
            "*", F.posexplode(extract_hashes("signs")).alias("table", "hash")
        )
        prefix_bytes = F.greatest(
            F.ceil(F.col("table") * self.bits / 8), F.lit(_SKETCH_BYTES)
        ).cast("int")
        signature_prefix = F.substring("signs", 1, prefix_bytes).alias("signs")
        bucket = F.xxhash64("scope", "table", "hash").alias("bucket")
        return entries.select("node", *columns, "table", signature_prefix, bucket)


def _filter_first_collisions(
    table_ids: np.ndarray,
    hashes: np.ndarray,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate pairs across hash tables by dropping those that collide in an earlier table."""
    for earlier_table in range(table_ids[left_rows].max(initial=0)):
        is_new = (table_ids[left_rows] <= earlier_table) | (
            hashes[earlier_table][left_rows] != hashes[earlier_table][right_rows]
        )
        left_rows = left_rows[is_new]
        right_rows = right_rows[is_new]
    return left_rows, right_rows


def _screen_pack(pack: pa.Table, layout: _LshLayout, max_hamming: int) -> pa.Table:
    """Return each ``node`` and ``table`` where the node first collides with another that has a similar sketch."""
    (sketches, hashes), table_ids = (
        layout.unpacked(pack["signs"]),
        pack["table"].to_numpy(),
    )
    has_candidate = np.zeros(len(pack), bool)

    def is_close(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            sum(
                np.bitwise_count(word[left][:, :, None] ^ word[right][:, None])
                for word in sketches
            )
            <= max_hamming
        )

    for pairs in find_close_pairs(pack, is_close):
        has_candidate[
            np.concatenate(_filter_first_collisions(table_ids, hashes, *pairs))
        ] = True
    return pack.select(["node", "table"]).filter(has_candidate)


def _link_pack(pack: pa.Table, layout: _LshLayout, threshold: float) -> pa.Table:
    """Return each linked node's root in this pack and its count of linked rows not found in an earlier table."""
    unit_vectors, (_, hashes) = normalize_vectors(
        to_padded_matrix(pack["vector"])
    ), layout.unpacked(pack["signs"])
    table_ids = pack["table"].to_numpy()
    copy_counts = pack["copies"].to_numpy()
    forest = SpanningForest(pack["node"].to_numpy())
    link_counts = np.zeros(len(forest.nodes), np.int64)

    def is_close(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return unit_vectors[left] @ unit_vectors[right].transpose(0, 2, 1) >= threshold

    for pairs in find_close_pairs(pack, is_close, unit_vectors.shape[1]):
        left_rows, right_rows = _filter_first_collisions(table_ids, hashes, *pairs)
        forest.link(left_rows, right_rows)
        np.add.at(link_counts, forest.node_of_row[left_rows], copy_counts[right_rows])
        np.add.at(link_counts, forest.node_of_row[right_rows], copy_counts[left_rows])
    is_linked = link_counts > 0
    return pa.table(
        {
            "source": forest.nodes[is_linked],
            "target": forest.roots()[is_linked],
            "links": link_counts[is_linked],
        }
    )


def _sign_hashes(layout: _LshLayout, seed: int) -> Column:
    @F.arrow_udf("binary")
    def compute_signatures(vectors: pa.Array) -> pa.Array:
        signatures = sign_hashes(
            normalize_vectors(to_padded_matrix(vectors)), layout.sign_bytes, 8, seed
        ).astype(np.uint8)
        return pa.array(list(map(bytes, signatures)), pa.binary())

    return compute_signatures("vector")


def _find_similarity_links(
    signatures: DataFrame,
    n_nodes: int,
    vectors: DataFrame,
    layout: _LshLayout,
    threshold: float,
    max_hamming: int,
    slice_rows: int,
) -> DataFrame:
    def find_candidates(pack: pa.Table) -> pa.Table:
        return _screen_pack(pack, layout, max_hamming)

    def verify_candidates(pack: pa.Table) -> pa.Table:
        return _link_pack(pack, layout, threshold)

    def assign_candidate_buckets(nodes: DataFrame) -> DataFrame:
        entries = layout.into_buckets(nodes, "copies", "vector", "tables")
        return entries.filter(F.array_contains("tables", F.col("table"))).drop("tables")

    packs = pack_tiles(
        signatures,
        layout.into_buckets,
        n_nodes * layout.count,
        32 + 5 * layout.count,
        slice_rows,
    )
    collisions = packs.applyInArrow(find_candidates, "node long, table int")
    tables_by_node = collisions.groupBy("node").agg(
        F.collect_set("table").alias("tables")
    )
    candidate_vectors = (
        size_aware_join(vectors, signatures.join(tables_by_node, "node"), ["key"])
        .drop("key")
        .dropDuplicates(["node"])
    )
    metric_exprs = {
        "entries": F.sum(F.size("tables")),
        "width": F.max(F.size("vector")),
    }
    candidates, metrics = materialize_measured(
        candidate_vectors, "suspects", **metric_exprs
    )
    entry_bytes = 8 * metrics["width"] + 5 * layout.count
    # Cap the slice size to avoid skew: so few entries remain that a regular slice could hold a large share of them.
    balanced_slice_rows = max(
        _MIN_SLICE_ROWS,
        metrics["entries"] // shuffle_partitions(signatures.sparkSession),
    )
    packs = pack_tiles(
        candidates,
        assign_candidate_buckets,
        metrics["entries"],
        entry_bytes,
        min(slice_rows, balanced_slice_rows),
    )
    links = materialize(
        packs.applyInArrow(verify_candidates, "source long, target long, links long"),
        "links",
    )
    release(candidates)
    return links


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    group_col: str | None = "label",
    miss_probability: float = 1e-4,
    seed: int = 0,
    slice_rows: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every (``vec_id``, ``embedding``) row.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``, their vectors
    have the same dimension, and they share a non-null value in ``group_col``, if given. A pair at the threshold
    is missed with at most ``miss_probability`` and closer pairs less often; there are no false positives.
    ``n_links`` counts the other rows linked directly, and ``component_id`` is the minimum id in the connected
    component. Null, zero and non-finite vectors are never linked. Duplicate rows link to each other.
    Rows with a null id can be linked but are never ``kept``. Empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < miss_probability < 1):
        raise ValueError(
            "the threshold and the miss probability must lie between 0 and 1"
        )
    scope = F.col(group_col) if group_col else F.lit(0)
    rows = embeddings.select(
        "vec_id", scope.alias("scope"), F.col("embedding").alias("vector")
    )
    is_comparable = F.col("scope").isNotNull() & is_valid_vector("vector")
    rows = rows.withColumn("key", F.when(is_comparable, row_key(rows.drop("vec_id"))))

    vectors = rows.filter(F.col("key").isNotNull()).withColumn(
        "scope", F.xxhash64("scope", F.size("vector"))
    )
    (max_scope_size,) = (
        vectors.groupBy("scope")
        .agg(F.approx_count_distinct("key").alias("size"))
        .agg(F.max("size"))
        .first()
    )
    layout = _LshLayout(
        *choose_hash_layout(
            max_scope_size or 0, threshold, (1 - _SKETCH_SHARE) * miss_probability
        )
    )
    signatures = vectors.withColumn("signs", _sign_hashes(layout, seed)).groupBy(
        "key", "scope"
    )
    signatures = signatures.agg(
        F.min("signs").alias("signs"),
        row_count().alias("copies"),
        F.min("vec_id").alias("least_id"),
    )
    signatures, n_nodes = materialize_and_count(
        signatures.withColumn("node", F.monotonically_increasing_id()), "signs"
    )
    max_hamming = sketch_tolerance(threshold, _SKETCH_SHARE * miss_probability)
    links = _find_similarity_links(
        signatures,
        n_nodes,
        vectors.select("key", "vector"),
        layout,
        threshold,
        max_hamming,
        slice_rows,
    )

    nodes = signatures.select("node", "key", "copies", "least_id")
    nodes = with_component_min(
        nodes, links.select("source", "target"), "least_id", "component_id"
    )
    degrees = links.groupBy(F.col("source").alias("node")).agg(
        F.sum("links").alias("links")
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    nodes = nodes.join(degrees, "node", "left").select(
        "key", n_links.alias("n_links"), "component_id"
    )

    component_id = F.coalesce("component_id", "vec_id")
    return skew_join(
        rows.select("vec_id", "key"), materialize(nodes, "groups"), ["key"], "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )
