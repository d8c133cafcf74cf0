"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOW_64_BITS = 2**64 - 1


def splitmix64(value):
    """Apply the SplitMix64 finaliser to a Python integer or an array of unsigned 64-bit integers."""
    value = (value ^ (value >> 30)) * 0xBF58476D1CE4E5B9 & _LOW_64_BITS
    value = (value ^ (value >> 27)) * 0x94D049BB133111EB & _LOW_64_BITS
    return value ^ (value >> 31)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows in the sorted columns."""
    is_boundary = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(np.concatenate([[True], is_boundary])[: len(columns[0])])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def bounded_spans(sizes, limit: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into spans with a total size of at most ``limit``. An oversized item gets its own span."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, stop
        start = stop


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of a text column to bound a task's working memory."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in bounded_spans(sizes, max_bytes):
            yield batch.slice(start, stop - start)


def to_padded_matrix(lists: pa.Array, dtype=np.float64) -> np.ndarray:
    """Convert a list column without nulls to a matrix, right-padding shorter lists with zeros."""
    sizes = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=0)), dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix
