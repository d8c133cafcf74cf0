"""Blocked Bloom filters over a vocabulary, sharded by word length and probed with single-character edits.

A word's hash is a weighted sum of its code points, so the hash of an edited word can be derived from the original
in constant time, without building strings for candidates that the filter rejects.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clicklens.llm.batches import (
    bounded_spans,
    concat_ranges,
    splitmix64,
    find_run_starts,
)

# A block is one cache line of eight 64-bit lanes. The six key bits at each shift select one bit in that lane.
LANE_SHIFTS = tuple(range(16, 64, 6))
BLOCK_BYTES = 8 * len(LANE_SHIFTS)

_BITS_PER_WORD = 16
_PROBE_BATCH_SIZE = 2**18


class Shard(NamedTuple):
    """The range of filter blocks for words of one length."""

    first: int
    blocks: int

    def blocks_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys % np.uint64(self.blocks)).astype(np.int64) + self.first


def allocate_shards(words_per_length: Mapping[int, int]) -> dict[int, Shard]:
    """Allocate contiguous shards. Longer words have more edits to reject, so each word gets one extra bit per letter."""
    shards, first_block = {}, 0
    for length, num_words in sorted(words_per_length.items()):
        shards[length] = Shard(
            first_block,
            (num_words * (_BITS_PER_WORD + length) // (8 * BLOCK_BYTES)) | 1,
        )
        first_block += shards[length].blocks
    return shards


def group_by_length(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group rows by ``word`` length and yield each group with its matrix of code points."""
    lengths = pc.utf8_length(batch["word"]).to_numpy()
    order = np.argsort(lengths, kind="stable")
    for row_indices in np.split(order, find_run_starts(lengths[order]))[1:]:
        group = batch.take(row_indices)
        code_points = np.frombuffer(
            "".join(group["word"].to_pylist()).encode("utf-32-le"), "<u4"
        )
        yield group, code_points.reshape(len(row_indices), -1).astype(np.uint64)


def _position_weights(length: int) -> np.ndarray:
    return splitmix64(np.arange(1, length + 1, dtype=np.uint64)) | 1


def keys_of(words: np.ndarray) -> np.ndarray:
    return splitmix64(words @ _position_weights(words.shape[1]))


@dataclass(frozen=True)
class FilterPartition:
    """A contiguous range of filter blocks starting at ``first``. It may span several shards or part of one."""

    shards: dict[int, Shard]
    first: int
    lanes: np.ndarray

    def positives(self, length: int, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that map to this partition and pass the Bloom filter for ``length``."""
        blocks = self.shards[length].blocks_of(keys) - self.first
        matches = np.flatnonzero((blocks >= 0) & (blocks < len(self.lanes)))
        for lane, shift in enumerate(LANE_SHIFTS):
            matches = matches[
                self.lanes[blocks[matches], lane] >> (keys[matches] >> shift & 63) & 1
                == 1
            ]
        return matches

    def deletions(self, words: np.ndarray) -> np.ndarray:
        """Return the flat positions where a deletion may give a vocabulary word. A run of equal letters counts once."""
        length = words.shape[1]
        if length - 1 not in self.shards:
            return np.empty(0, np.int64)
        # Advancing the deletion position by one changes a single remaining letter, so hash incrementally.
        weights = _position_weights(length - 1)
        hash_deltas = np.column_stack(
            [words[:, 1:] @ weights, (words[:, :-1] - words[:, 1:]) * weights]
        )
        positions = np.flatnonzero(
            np.column_stack([np.ones(len(words), bool), words[:, 1:] != words[:, :-1]])
        )
        return positions[
            self.positives(
                length - 1, splitmix64(hash_deltas.cumsum(axis=1).ravel()[positions])
            )
        ]

    def replacements(
        self, words: np.ndarray, alphabet: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flat positions and ``alphabet`` indices of substitutions that may give a vocabulary word.

        A letter is only replaced by letters that precede it in ``alphabet``. This finds each word pair in one
        direction only, and minimizes probes when the alphabet is sorted by descending frequency.
        """
        length, letters = words.shape[1], words.ravel()
        if length not in self.shards:
            return
        weights = _position_weights(length)
        order = np.argsort(alphabet)
        hashes = words @ weights
        ranks = order[np.searchsorted(alphabet, letters, sorter=order)]
        for start, stop in bounded_spans(ranks, _PROBE_BATCH_SIZE):
            positions = np.repeat(np.arange(start, stop), ranks[start:stop])
            new_ranks = concat_ranges(
                np.zeros(stop - start, np.int64), ranks[start:stop]
            )
            new_hashes = (
                hashes[positions // length]
                + (alphabet[new_ranks] - letters[positions])
                * weights[positions % length]
            )
            matches = self.positives(length, splitmix64(new_hashes))
            yield positions[matches], new_ranks[matches]
