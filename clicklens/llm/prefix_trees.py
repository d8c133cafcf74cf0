"""Hash-prefix (LSH) forest stored as range partitions of a single sorted key array.

A key concatenates the tree index, the vector's hash in that tree, and a few salt bits that spread equal
hashes across partitions. Rows that share a prefix with a query therefore form a contiguous key range.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from clicklens.llm.batches import (
    bounded_spans,
    to_list_array,
    to_padded_matrix,
    concat_ranges,
    splitmix64,
    find_run_starts,
)
from clicklens.llm.vectors import normalize_vectors, sign_hashes

HASH_BITS, SPREAD_BITS = 40, 16
ROOT_BITS = HASH_BITS + SPREAD_BITS
MAX_TREES = 2 ** (63 - ROOT_BITS)

_ENTRIES_PER_BATCH = 2**19


def prefix_key_range(
    keys: np.ndarray, free_bits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest and largest keys that differ from each of ``keys`` only in the lowest ``free_bits`` bits."""
    return keys >> free_bits << free_bits, keys | (1 << free_bits) - 1


@dataclass(frozen=True)
class Trees:
    """Hashing parameters and partition boundaries (the first key of every partition except the first)."""

    count: int
    seed: int
    boundaries: np.ndarray

    def keys_of(self, batch: pa.RecordBatch) -> np.ndarray:
        """Compute one key per tree from each row's ``id`` and ``vector``."""
        hashes = sign_hashes(
            normalize_vectors(to_padded_matrix(batch["vector"])),
            self.count,
            HASH_BITS,
            self.seed,
        )
        salts = (
            splitmix64(batch["id"].to_numpy().view(np.uint64)) >> 64 - SPREAD_BITS
        ).astype(np.int64)
        return (
            np.arange(self.count) << ROOT_BITS | hashes << SPREAD_BITS | salts[:, None]
        )

    def range_of(self, keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.boundaries, keys, "right")

    def entries(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Group the batch's ``keys`` and their row ``numbers`` by range partition."""
        keys = self.keys_of(batch).ravel()
        order = np.argsort(keys)
        partitions = self.range_of(keys[order])
        row_numbers = batch["number"].to_numpy()[order // self.count]
        offsets = np.append(find_run_starts(partitions), len(keys))
        list_columns = {
            "keys": to_list_array(keys[order], offsets),
            "numbers": to_list_array(row_numbers, offsets),
        }
        return pa.record_batch({"part": partitions[offsets[:-1]], **list_columns})

    def probes(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Route each query to the partitions that overlap its prefix ranges.

        A root covers every row, so root-level queries probe only the first tree.
        """
        keys = self.keys_of(queries)
        free_bits = queries["free_bits"].to_numpy().astype(np.int64)
        query_idx, tree_idx = np.nonzero(
            (free_bits < ROOT_BITS)[:, None] | (np.arange(self.count) == 0)
        )
        first_parts, last_parts = map(
            self.range_of,
            prefix_key_range(keys[query_idx, tree_idx], free_bits[query_idx]),
        )
        sizes = last_parts - first_parts + 1
        for start, stop in bounded_spans(sizes, _ENTRIES_PER_BATCH):
            probe_idx = np.repeat(np.arange(start, stop), sizes[start:stop])
            columns = {
                name: queries[name].take(query_idx[probe_idx])
                for name in ("id", "free_bits", "done_bits")
            }
            parts = concat_ranges(first_parts[start:stop], sizes[start:stop])
            yield pa.record_batch(
                {
                    "part": parts,
                    "key": keys[query_idx[probe_idx], tree_idx[probe_idx]],
                    **columns,
                }
            )


def probe_range(
    keys: np.ndarray,
    row_numbers: np.ndarray,
    probes: pa.RecordBatch,
    window: int,
    shard_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Probe one range partition and yield the ``slots`` of the matching rows per query ``id`` and shard.

    In the descent phase, pass a positive ``window``: that many entries on each side of a key share its longest
    prefixes. In the ascent phase, pass 0: a probe then matches the entries that are in its ``free_bits`` range
    but not in its already searched ``done_bits`` range.
    """
    columns = probes.select(["id", "key", "free_bits", "done_bits"]).columns
    ids, probe_keys, free_bits, done_bits = (
        column.to_numpy().astype(np.int64) for column in columns
    )
    (low, high), (done_low, done_high) = (
        (np.searchsorted(keys, first), np.searchsorted(keys, last, "right"))
        for first, last in (
            prefix_key_range(probe_keys, free_bits),
            prefix_key_range(probe_keys, done_bits),
        )
    )
    starts = np.column_stack(
        [np.maximum(low - window, 0), done_low if window else done_high]
    ).ravel()
    sizes = (
        np.column_stack([done_low, np.minimum(high + window, len(keys))]).ravel()
        - starts
    )
    for start, stop in bounded_spans(sizes, _ENTRIES_PER_BATCH):
        shards, slots = np.divmod(
            row_numbers[concat_ranges(starts[start:stop], sizes[start:stop])],
            shard_rows,
        )
        query_ids = np.repeat(ids[np.arange(start, stop) // 2], sizes[start:stop])
        order = np.lexsort([shards, query_ids])
        offsets = np.append(
            find_run_starts(query_ids[order], shards[order]), len(order)
        )
        group_starts = order[offsets[:-1]]
        slot_lists = to_list_array(slots[order].astype(np.int16), offsets)
        yield pa.record_batch(
            {
                "id": query_ids[group_starts],
                "part": shards[group_starts],
                "slots": slot_lists,
            }
        )
