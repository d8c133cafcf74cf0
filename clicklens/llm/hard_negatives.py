"""Mine hard negatives for contrastive training: rows with a different label that score nearly as high as a positive.

Embeddings are quantised and materialised once with their segment summaries, and are never shuffled. Anchors are
broadcast in blocks of bounded size. Tasks use score bounds from the summaries to prune pairs that cannot fall in
a target range or enter its current top k, so the result matches a brute-force search.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicklens.functions.aggregates import row_count
from clicklens.llm.batches import to_padded_matrix
from clicklens.llm.segment_summaries import Summaries, matrix_to_list_array, summarise
from clicklens.llm.sharing import broadcast
from clicklens.operators.joins import MAX_BROADCAST_BYTES
from clicklens.operators.ranking import top_k_per_group, with_position
from clicklens.sources.scratch import (
    materialize,
    materialize_measured,
    new_scratch_path,
    temporary_copies,
)
from clicklens.sources.tables import read_folders

SCALE = 256
SEGMENT_WIDTHS = (64, 16, 4)
POSITIVES = 5
NEGATIVES = 5
SCORE_RATIOS = (Fraction(80, 100), Fraction(1))

# Exclusive upper bound on the absolute score of any two indexed vectors.
_SCORE_LIMIT = 2**62
_ANCHORS_PER_TILE, _ROWS_PER_TILE = 128, 1024
_PILOT_FRACTION = 1 / 32
_TRIPLET_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass(frozen=True)
class SummaryIndex:
    """An index of ``vec_id``, string ``label``, integer ``vector``, and segment means and deviations per width."""

    rows: DataFrame
    widths: tuple[int, ...]


def build_index(
    embeddings: DataFrame, scale: float = SCALE, widths: Sequence[int] = SEGMENT_WIDTHS
) -> SummaryIndex:
    """Index each ``embedding``, quantising every component x to floor(``scale`` * x).

    A row is dropped if its id, label or vector is null, a component is null or non-finite, or the quantised
    vector has an L2 norm of 2**31 or more, since its scores could overflow 64 bits. Zero and empty vectors
    are kept, and shorter vectors are zero-padded. Other columns are ignored.
    """
    widths = tuple(sorted(set(widths), reverse=True))

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with np.errstate(over="ignore"):
                vectors = np.floor(scale * to_padded_matrix(batch["embedding"]))
                within_limit = (vectors**2).sum(axis=1) < _SCORE_LIMIT
            rows = batch.filter(pa.array(within_limit))
            vectors = vectors[within_limit]
            columns = {
                "vec_id": rows["vec_id"],
                "label": rows["label"],
                "vector": matrix_to_list_array(vectors.astype(np.int32)),
            }
            yield pa.record_batch(columns | summarise(vectors, widths))

    typed = embeddings.selectExpr(
        "CAST(vec_id AS long)",
        "CAST(label AS string)",
        "CAST(embedding AS array<double>)",
    )
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    summary_fields = "".join(
        f", means_{width} array<float>, deviations_{width} array<float>"
        for width in widths
    )
    schema = f"vec_id long, label string, vector array<int>{summary_fields}"
    indexed = typed.dropna().filter(is_finite).mapInArrow(index_partition, schema)
    return SummaryIndex(materialize(indexed, "segment-summaries"), widths)


@dataclass(frozen=True)
class _TopKRangeSearch:
    """A query for the top ``k`` rows in each of several score ranges per anchor. A range's id is its flat index."""

    anchors: pa.Table
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    k: int


class _TileSearch:
    """A task's running top k for one anchor tile. Once a range has k matches, its kth score is the new lower bound."""

    def __init__(
        self, search: _TopKRangeSearch, anchor_offset: int, widths: Sequence[int]
    ):
        tile_slice = slice(anchor_offset, anchor_offset + _ANCHORS_PER_TILE)
        anchors = search.anchors[tile_slice]
        self._search = search
        self._first_range = anchor_offset * search.low.shape[1]
        self._summaries = Summaries.of(anchors, widths)
        self._ids = anchors["vec_id"].to_numpy()
        self._labels = pc.dictionary_encode(anchors["label"].combine_chunks())
        self._low = search.low[tile_slice].copy()
        self._high = search.high[tile_slice]
        self._found = np.empty((3, 0), np.int64)

    def offer(self, rows: pa.RecordBatch, summaries: Summaries) -> None:
        ids = rows["vec_id"].to_numpy()
        label_ids = pc.index_in(rows["label"], self._labels.dictionary).fill_null(-1)
        same_label = self._labels.indices.to_numpy()[:, None] == label_ids.to_numpy()
        pair_mask = (
            same_label & (self._ids[:, None] != ids)
            if self._search.same_label
            else ~same_label
        )
        score_bounds = self._low.min(axis=1).astype(float), self._high.max(
            axis=1
        ).astype(float)
        anchor_indices, row_indices, scores = self._summaries.scores_within(
            summaries, pair_mask, *score_bounds
        )

        pair_indices, range_indices = np.nonzero(
            (scores[:, None] >= self._low[anchor_indices])
            & (scores[:, None] <= self._high[anchor_indices])
        )
        range_ids = anchor_indices[pair_indices] * self._low.shape[1] + range_indices
        matches = np.hstack(
            [
                self._found,
                [range_ids, scores[pair_indices], ids[row_indices[pair_indices]]],
            ]
        )
        matches = matches[:, np.lexsort([matches[2], -matches[1], matches[0]])]
        ranks = np.arange(1, matches.shape[1] + 1) - np.searchsorted(
            matches[0], matches[0]
        )
        self._found, kth_matches = (
            matches[:, ranks <= self._search.k],
            matches[:, ranks == self._search.k],
        )
        self._low.flat[kth_matches[0]] = kth_matches[1]

    def result(self) -> pa.RecordBatch:
        range_ids, scores, ids = self._found
        return pa.record_batch(
            {"range": range_ids + self._first_range, "score": scores, "vec_id": ids}
        )


def _scan(
    rows: DataFrame, widths: Sequence[int], search: _TopKRangeSearch
) -> DataFrame:
    """Return ``range``, ``position``, ``score`` and ``vec_id`` for up to k top-scoring ``rows`` per range."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_search = fetch_search()
        tile_searches = [
            _TileSearch(local_search, offset, widths)
            for offset in range(0, len(local_search.anchors), _ANCHORS_PER_TILE)
        ]
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_TILE):
                tile = batch.slice(start, _ROWS_PER_TILE)
                summaries = Summaries.of(tile, widths)
                for tile_search in tile_searches:
                    tile_search.offer(tile, summaries)
        yield from (tile_search.result() for tile_search in tile_searches)

    with broadcast(rows.sparkSession, search) as fetch_search:
        matches = rows.mapInArrow(
            search_partition, "range long, score long, vec_id long"
        )
        return materialize(
            top_k_per_group(
                matches, ["range"], [F.desc("score"), F.col("vec_id")], search.k
            ),
            "best",
        )


def _best(index: SummaryIndex, search: _TopKRangeSearch) -> DataFrame:
    """Search the full index after tightening the lower score bounds with a pilot scan over a sample.

    The shuffle volume then depends only on the anchors, not on the number of tasks.
    """
    pilot_matches = _scan(
        index.rows.sample(fraction=_PILOT_FRACTION, seed=0), index.widths, search
    )
    kth_matches = pilot_matches.filter(F.col("position") == search.k).toArrow()
    low = search.low.copy()
    low.flat[kth_matches["range"].to_numpy()] = kth_matches["score"].to_numpy()
    return _scan(index.rows, index.widths, replace(search, low=low))


def _build_triplets(
    index: SummaryIndex,
    anchors: pa.Table,
    n_positives: int,
    n_negatives: int,
    score_ratios: Sequence[Fraction],
) -> DataFrame:
    score_limits = np.full((len(anchors), 1), _SCORE_LIMIT)
    positives = _best(
        index, _TopKRangeSearch(anchors, -score_limits, score_limits, True, n_positives)
    ).toArrow()
    range_ids = (
        positives["range"].to_numpy() * n_positives
        + positives["position"].to_numpy()
        - 1
    )

    low, high = (
        np.full((len(anchors), n_positives), limit)
        for limit in (_SCORE_LIMIT, -_SCORE_LIMIT)
    )
    for range_id, score in zip(range_ids, positives["score"].to_pylist(), strict=True):
        min_score = max(math.ceil(score * score_ratios[0]), -_SCORE_LIMIT)
        max_score = min(math.floor(score * score_ratios[1]), _SCORE_LIMIT)
        if min_score <= max_score:
            low.flat[range_id], high.flat[range_id] = min_score, max_score
    negatives = _best(index, _TopKRangeSearch(anchors, low, high, False, n_negatives))
    negatives = negatives.withColumnsRenamed(
        {"position": "rank", "vec_id": "negative_id", "score": "negative_score"}
    )

    positive_pairs = {
        "anchor_id": anchors["vec_id"].take(positives["range"]),
        "positive_id": positives["vec_id"],
    }
    positive_pairs = pa.table(
        positive_pairs | {"positive_score": positives["score"], "range": range_ids}
    )
    return negatives.join(
        F.broadcast(index.rows.sparkSession.createDataFrame(positive_pairs)), "range"
    )


def mine_triplets(
    index: SummaryIndex,
    is_anchor: Column,
    n_positives: int = POSITIVES,
    n_negatives: int = NEGATIVES,
    score_ratios: tuple[Fraction, Fraction] = SCORE_RATIOS,
    block_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with both scores and the negative's ``rank``.

    A row's score is its inner product with the anchor. Rows are ranked by descending score, then ascending id.
    An anchor's positives are the top ``n_positives`` rows with the same label and a different id. Each positive
    is paired with the top ``n_negatives`` rows of other labels that score between the two ``score_ratios`` times
    its score, inclusive. A positive with no such rows, such as one scoring below zero, yields no triplets, and
    neither does an empty index. Duplicate rows count once per occurrence, including as anchors.

    ``is_anchor`` is a predicate on ``vec_id`` and ``label``. Anchors are broadcast in blocks of ``block_bytes``.
    """
    if min(n_positives, n_negatives) < 1:
        raise ValueError("mining needs at least one positive and one negative")
    spark = index.rows.sparkSession
    schema = StructType.fromDDL(_TRIPLET_SCHEMA)
    output_dir = new_scratch_path(spark, "hard-negatives")
    block_paths = []
    with temporary_copies():
        numbered_anchors = with_position(
            index.rows.filter(is_anchor), [F.col("vec_id")]
        )
        anchors, metrics = materialize_measured(
            numbered_anchors, "anchors", rows=row_count(), size=F.max(F.size("vector"))
        )
        values_per_anchor = metrics["size"] + sum(
            2 * math.ceil(metrics["size"] / width) for width in index.widths
        )
        anchors_per_block = max(
            1, block_bytes // (8 * (values_per_anchor + 4 * n_positives))
        )
        for start in range(1, metrics["rows"] + 1, anchors_per_block):
            block = anchors.filter(
                F.col("position").between(start, start + anchors_per_block - 1)
            ).toArrow()
            block_paths.append(f"{output_dir}/from-{start}")
            with temporary_copies():
                _build_triplets(
                    index, block, n_positives, n_negatives, score_ratios
                ).select(*schema.names).write.parquet(block_paths[-1])
    return read_folders(spark, block_paths, schema)
