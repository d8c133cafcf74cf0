"""Find similar pairs within hash buckets of any size, and the connected components they form.

Pairs are compared as arrays inside tasks and never materialized as rows: each task emits a spanning forest
of its matches. An oversized bucket is split into slices, and each pair of slices (a tile) is compared
independently. This bounds how much of a bucket a task holds while still covering every pair.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count
from clicklens.llm.batches import find_run_starts
from clicklens.operators.graphs import connected_components
from clicklens.operators.hot_keys import shuffle_partitions
from clicklens.operators.joins import size_aware_join
from clicklens.sources.scratch import materialize, materialize_measured

ROWS_PER_SLICE = 2048

_WHOLE, _LEFT, _RIGHT = 0, 1, 2
_SAMPLED_ROWS_PER_SLICE = 32
_BYTES_PER_PACK = 8 * 2**20
_PAIRS_PER_BATCH = 2**20


def pack_tiles(
    nodes: DataFrame,
    assign_buckets: Callable[[DataFrame], DataFrame],
    num_entries: int,
    entry_bytes: int,
    slice_rows: int,
):
    """Group the bucket entries of ``nodes`` into packs of complete tiles for ``applyInArrow``.

    ``assign_buckets`` returns one row per ``bucket`` for each node, identified by the long column ``node``;
    ``num_entries`` estimates that row count. Each row is assigned a ``tile`` and a ``side``. Oversized buckets
    are detected from a sample, which affects only how the work is partitioned.
    """
    stride = max(1, slice_rows // _SAMPLED_ROWS_PER_SLICE)
    sample = assign_buckets(
        nodes.filter(F.pmod(F.xxhash64(F.lit("sample"), "node"), F.lit(stride)) == 0)
    )
    sizes = sample.groupBy("bucket").agg(
        F.ceil(row_count() * stride / slice_rows).alias("slices")
    )
    num_slices = F.col("slices")
    hot_buckets, metrics = materialize_measured(
        sizes.filter(num_slices > 1), "crowded", rows=F.sum(num_slices * num_slices)
    )

    rows = assign_buckets(nodes)
    if metrics["rows"]:
        slice_id = F.pmod(F.xxhash64("node"), F.coalesce(num_slices, F.lit(1)))
        other_slice_id = F.explode(
            F.sequence(F.lit(0), F.coalesce(num_slices, F.lit(1)) - 1)
        )
        rows = (
            size_aware_join(rows, hot_buckets, ["bucket"], "left")
            .withColumn("own", slice_id)
            .withColumn("other", other_slice_id)
        )
        tile = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
        side = F.when(F.col("own") < F.col("other"), _LEFT).when(
            F.col("own") > F.col("other"), _RIGHT
        )
        rows = rows.withColumns({"bucket": tile, "side": side.otherwise(_WHOLE)}).drop(
            "slices", "own", "other"
        )
    else:
        rows = rows.withColumn("side", F.lit(_WHOLE))

    estimated_bytes = (num_entries + metrics["rows"] * slice_rows) * entry_bytes
    num_packs = max(
        shuffle_partitions(nodes.sparkSession),
        math.ceil(estimated_bytes / _BYTES_PER_PACK),
    )
    return rows.withColumnRenamed("bucket", "tile").groupBy(
        F.pmod("tile", F.lit(num_packs))
    )


def find_close_pairs(
    pack: pa.Table,
    is_close: Callable[[np.ndarray, np.ndarray], np.ndarray],
    row_width: int = 1,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the similar pairs in every tile of a pack, in bounded batches.

    Tiles of the same shape are compared together: ``is_close`` takes their left and right row indices
    as two matrices and returns a mask indexed by tile, left row and right row. ``row_width`` is the
    number of values it gathers per row.
    """
    tiles = pack["tile"].to_numpy()
    sides = pack["side"].to_numpy()
    order = np.lexsort((sides, tiles))
    starts = find_run_starts(tiles[order])
    sizes = np.diff(starts, append=len(order))
    side_counts = (
        np.add.reduceat((sides[order] == side).astype(np.int64), starts)
        for side in (_WHOLE, _LEFT)
    )
    whole_counts, left_counts = side_counts
    candidates = np.flatnonzero(
        (whole_counts > 1) | ((left_counts > 0) & (left_counts < sizes))
    )
    candidates = candidates[np.lexsort((left_counts[candidates], sizes[candidates]))]
    if not len(candidates):
        return

    for shape_group in np.split(
        candidates, find_run_starts(sizes[candidates], left_counts[candidates])[1:]
    ):
        size = int(sizes[shape_group[0]])
        num_left = int(left_counts[shape_group[0]])
        tiles_per_batch = max(1, _PAIRS_PER_BATCH // (size * max(size, row_width)))
        rows_per_batch = max(1, _PAIRS_PER_BATCH // size)
        for tile_start in range(0, len(shape_group), tiles_per_batch):
            indices = order[
                starts[shape_group[tile_start : tile_start + tiles_per_batch], None]
                + np.arange(size)
            ]
            for offset in range(0, num_left or size, rows_per_batch):
                left = indices[
                    :, offset : min(offset + rows_per_batch, num_left or size)
                ]
                right = indices[:, num_left or offset :]
                matches = is_close(left, right)
                tile, row, column = np.nonzero(
                    matches if num_left else np.triu(matches, 1)
                )
                yield left[tile, row], right[tile, column]


class SpanningForest:
    """Vectorized union-find over the nodes in a pack."""

    def __init__(self, nodes: np.ndarray):
        self.nodes, self.node_of_row = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self.nodes))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        endpoints = np.stack(
            [self.node_of_row[left_rows], self.node_of_row[right_rows]]
        )
        while True:
            endpoints = self._roots[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            if not endpoints.size:
                return
            np.minimum.at(self._roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(
                self._roots, grandparents := self._roots[self._roots]
            ):
                self._roots = grandparents

    def roots(self) -> np.ndarray:
        """Return the minimum node id in the connected component of each of ``nodes``."""
        return self.nodes[self._roots]


def with_component_min(
    nodes: DataFrame, edges: DataFrame, value_column: str, output_column: str
) -> DataFrame:
    """Add ``output_column`` with the minimum of ``value_column`` over each node's connected component.

    ``nodes`` has one row per ``node``, and ``edges`` has ``source`` and ``target``.
    """
    members = materialize(
        connected_components(edges).join(nodes.select("node", value_column), "node"),
        "members",
    )
    min_values = members.groupBy("component").agg(
        F.min(value_column).alias(output_column)
    )
    min_values = size_aware_join(members, min_values, ["component"]).select(
        "node", output_column
    )
    return nodes.join(min_values, "node", "left").withColumn(
        output_column, F.coalesce(output_column, value_column)
    )
