"""Approximate nearest neighbour search with an LSH Forest (Bawa, Condie and Ganesan, WWW 2005).

Each tree is a sorted array with one long hash per vector. A query starts at its longest matching
prefixes and then ascends all trees in sync, scoring the candidates that each shorter prefix adds.
It stops once any vector closer than its k-th best would have been found with the target
probability (Aumueller et al., ESA 2019), so there is no cap on candidates and nothing to tune.

A single forest indexes all rows. Its trees store row numbers and are range-partitioned by hash prefix;
the vectors are stored once, in shards. Neither is shuffled again. Each iteration routes a query only to
the ranges that cover its prefixes, and then only to the shards that hold the resulting candidates.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count
from clicklens.functions.literals import constant
from clicklens.llm.batches import to_padded_matrix
from clicklens.llm.parts import Arrays, StoredParts
from clicklens.llm.prefix_trees import (
    HASH_BITS,
    MAX_TREES,
    ROOT_BITS,
    Trees,
    probe_range,
)
from clicklens.llm.vectors import is_valid_vector
from clicklens.operators.ranking import top_k_per_group
from clicklens.sources.scratch import (
    materialize,
    materialize_measured,
    release,
    temporary_copies,
)

ROWS_PER_SHARD = 2**12
ENTRIES_PER_RANGE = 2**16

# These two limit the key sample used to pick range boundaries. The sample only affects partitioning.
_MAX_RANGES = 2**19
_SAMPLED_KEYS_PER_RANGE = 16
_NUMBERS_PER_SHARD = 2**18
_MAX_SLOTS = 2**15
# monotonically_increasing_id stores the row number within each partition in these lower bits.
_ROW_BITS = 33
_BITS_PER_ASCENT = 6
_NEIGHBOURS_TYPE = "array<struct<score double, vec_id long>>"
_SCORED_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "nearest": pa.list_(pa.struct({"score": pa.float64(), "vec_id": pa.int64()})),
        "measured": pa.int64(),
    }
)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    vectors = df.where(F.col("vec_id").isNotNull() & is_valid_vector("embedding"))
    return vectors.groupBy(F.col("vec_id").cast("long").alias("id")).agg(
        F.min("embedding").alias("vector")
    )


def _l2_norm() -> Column:
    return F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, value: acc + F.pow(value, 2))
    )


def _assign_shard_slots(
    embeddings: DataFrame, k: int, shard_rows: int
) -> tuple[DataFrame, dict]:
    """Return the vectors with a ``number`` column that encodes shard and slot, along with their statistics.

    Among duplicate vectors, only the k + 1 with the smallest ids can be in any query's top k, excluding itself.
    """
    if k < 1:
        raise ValueError(f"at least one neighbour must be asked for, not {k}")
    candidates = top_k_per_group(
        _prepare_vectors(embeddings), ["vector"], [F.col("id")], k + 1
    )
    vectors = candidates.select(
        "id", "vector", F.monotonically_increasing_id().alias("number")
    )
    stat_exprs = {
        "width": F.max(F.size("vector")),
        "shortest": F.min(_l2_norm()),
        "longest": F.max(_l2_norm()),
    }
    vectors, stats = materialize_measured(
        vectors, "vectors", rows=row_count(), **stat_exprs
    )
    # Make row numbers contiguous across partitions so that shards are full regardless of the partition count.
    sizes = dict(vectors.groupBy(F.shiftright("number", _ROW_BITS)).count().collect())
    offsets = list(
        itertools.accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
        )
    )
    row_number = (
        constant(offsets, "array<long>")[F.shiftright("number", _ROW_BITS)]
        + F.col("number") % 2**_ROW_BITS
    )
    max_rows = _NUMBERS_PER_SHARD // max(1, stats["width"])
    return vectors.withColumn("number", row_number), stats | {
        "shard_rows": max(1, min(shard_rows, max_rows, _MAX_SLOTS))
    }


def _build_shards(vectors: DataFrame, num_rows: int, shard_rows: int) -> StoredParts:
    def pack_shard(table: pa.Table) -> Arrays:
        table = table.sort_by("number")
        matrix = to_padded_matrix(
            table["vector"], table["vector"].type.value_type.to_pandas_dtype()
        )
        slots = table["number"].to_numpy() % shard_rows
        widths = pc.list_value_length(table["vector"]).to_numpy()
        return {
            "slots": slots,
            "ids": table["id"].to_numpy(),
            "widths": widths,
            "vectors": matrix,
        }

    sharded = vectors.withColumn("part", F.expr(f"number div {shard_rows}"))
    return StoredParts.of(sharded, math.ceil(num_rows / shard_rows), pack_shard)


def _search_shard(
    shard: Arrays, requests: pa.RecordBatch, k: int
) -> Iterator[pa.RecordBatch]:
    """Find each request's k nearest vectors among its ``slots``, within distance ``bound``. Null means all slots."""
    results = []
    queries = requests.select(["id", "vector", "bound", "slots"])
    for query_id, vector, max_distance, slots in zip(*queries.columns, strict=True):
        query = vector.values.to_numpy().astype(float)
        rows = np.arange(len(shard["ids"]))
        if slots.is_valid:
            rows = np.flatnonzero(np.isin(shard["slots"], slots.values.to_numpy()))
        rows = rows[
            (shard["ids"][rows] != query_id.as_py())
            & (shard["widths"][rows] == len(query))
        ]
        if len(rows):
            diffs = shard["vectors"][rows, : len(query)] - query
            ids = shard["ids"][rows]
            distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
            in_range = np.flatnonzero(distances <= max_distance.as_py())
            top_k = in_range[np.lexsort([ids[in_range], distances[in_range]])[:k]]
            nearest = list(
                zip(distances[top_k].tolist(), ids[top_k].tolist(), strict=True)
            )
            results.append(
                {"id": query_id.as_py(), "nearest": nearest, "measured": len(rows)}
            )
    yield pa.RecordBatch.from_pylist(results, _SCORED_SCHEMA)


def _kth_distance(k: int) -> Column:
    return F.coalesce(F.get("nearest", k - 1)["score"], F.lit(math.inf))


def _refine_neighbours(
    queries: DataFrame, candidates: DataFrame, shards: StoredParts, k: int
) -> DataFrame:
    """Score the ``candidates``, keyed by query ``id`` and shard, and merge them into each query's ``nearest``."""
    requests = candidates.join(
        queries.select("id", "vector", _kth_distance(k).alias("bound")), "id"
    )
    request_bytes = (
        64 + 8 * F.size("vector") + 2 * F.coalesce(F.array_size("slots"), F.lit(0))
    )
    schema = f"id long, nearest {_NEIGHBOURS_TYPE}, measured long"
    scored = shards.serve(
        requests,
        request_bytes,
        lambda shard, batch: _search_shard(shard, batch, k),
        schema,
    )
    nearest = F.slice(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("nearest")))), 1, k
    ).alias("nearest")
    combined = scored.unionByName(queries.select(*scored.columns))
    merged = combined.groupBy("id").agg(nearest, F.sum("measured").alias("measured"))
    return queries.drop("nearest", "measured").join(merged, "id")


def _init_query_state(queries: DataFrame) -> DataFrame:
    initial_state = {
        "nearest": F.array().cast(_NEIGHBOURS_TYPE),
        "measured": F.lit(0).cast("long"),
    }
    return materialize(_prepare_vectors(queries), "queries").withColumns(initial_state)


def _rank_neighbours(results: DataFrame) -> DataFrame:
    exploded = results.select(
        F.col("id").alias("query_id"), "measured", F.posexplode("nearest")
    )
    return exploded.select(
        "query_id",
        (F.col("pos") + 1).alias("rank"),
        "col.vec_id",
        "col.score",
        "measured",
    )


def _build_forest(
    vectors: DataFrame, num_rows: int, num_trees: int, seed: int, range_entries: int
) -> tuple[Trees, StoredParts]:
    unpartitioned = Trees(num_trees, seed, np.empty(0, np.int64))
    num_ranges = min(_MAX_RANGES, math.ceil(num_rows * num_trees / range_entries))
    sample_size = math.ceil(num_ranges * _SAMPLED_KEYS_PER_RANGE / num_trees)

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"key": unpartitioned.keys_of(batch).ravel()})
            for batch in batches
        )

    fraction = min(1.0, (sample_size + 10) / max(1, num_rows))
    sample = vectors.sample(fraction=fraction, seed=seed).mapInArrow(
        compute_keys, "key long"
    )
    keys = np.sort(sample.toArrow()["key"].to_numpy())
    trees = replace(
        unpartitioned, boundaries=keys[:: max(1, len(keys) // max(1, num_ranges))][1:]
    )

    def pack_range(table: pa.Table) -> Arrays:
        keys, row_numbers = (
            pc.list_flatten(table[name]).to_numpy() for name in ("keys", "numbers")
        )
        order = np.argsort(keys)
        return {"keys": keys[order], "numbers": row_numbers[order]}

    schema = "part long, keys array<long>, numbers array<long>"
    entries = vectors.mapInArrow(lambda batches: map(trees.entries, batches), schema)
    return trees, StoredParts.of(entries, num_ranges, pack_range)


def _find_candidates(
    queries: DataFrame,
    trees: Trees,
    ranges: StoredParts,
    num_adjacent: int,
    shard_rows: int,
) -> DataFrame:
    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from trees.probes(batch)

    def search_range(
        entries: Arrays, requests: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        return probe_range(
            entries["keys"], entries["numbers"], requests, num_adjacent, shard_rows
        )

    probes = queries.drop("nearest").mapInArrow(
        generate_probes, "part long, key long, id long, free_bits int, done_bits int"
    )
    matches = ranges.serve(
        probes, F.lit(64), search_range, "id long, part long, slots array<smallint>"
    )
    slots = F.array_distinct(F.flatten(F.collect_list("slots"))).alias("slots")
    return matches.repartition("id").groupBy("id", "part").agg(slots)


def _sufficient_depth(
    distance: Column, stats: dict, trees: int, recall: float
) -> Column:
    """Return the longest prefix length at which some tree finds a row within ``distance`` at the target ``recall``."""
    # Use the norm, within the range of indexed norms, that allows the widest angle at this distance.
    query_norm, zero = _l2_norm(), F.lit(0.0)
    tangent_norm = F.sqrt(F.greatest(query_norm**2 - distance**2, zero))
    other_norm = F.least(
        F.greatest(tangent_norm, F.lit(stats["shortest"])), F.lit(stats["longest"])
    )
    cosine = F.nanvl(
        F.try_divide(
            query_norm**2 + other_norm**2 - distance**2, 2 * query_norm * other_norm
        ),
        F.lit(-1.0),
    )
    collision_prob = (
        1
        - F.acos(F.least(F.greatest(cosine, F.lit(-0.99)), F.lit(1 - 1e-12))) / math.pi
    )
    return F.least(
        F.floor(math.log(1 - (1 - recall) ** (1 / trees)) / F.log(collision_prob)),
        F.lit(HASH_BITS),
    )


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    trees: int = 48,
    seed: int = 0,
    shard_rows: int = ROWS_PER_SHARD,
    range_entries: int = ENTRIES_PER_RANGE,
) -> DataFrame:
    """Find the approximate ``k`` nearest ``embeddings`` per query. Both inputs need ``vec_id`` and ``embedding``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id``, the exact Euclidean distance as ``score``, and
    the number of distances computed for the query as ``measured``. Each true neighbour is found with
    probability at least ``recall``. Ties go to the smaller id. A query never matches its own id or a vector
    of a different dimension, and gets all candidates if there are fewer than ``k``. Rows with a null id or a
    null, zero or non-finite vector are ignored. Rows are deduplicated by id, keeping the smallest vector.
    If either input is empty, so is the result.
    """
    if not (0 < recall < 1 and 0 < trees <= MAX_TREES):
        raise ValueError(f"cannot search {trees} trees for a recall of {recall}")
    with temporary_copies() as temp_copies:
        vectors, stats = _assign_shard_slots(embeddings, k, shard_rows)
        shards = _build_shards(vectors, stats["rows"], stats["shard_rows"])
        forest, ranges = _build_forest(
            vectors, stats["rows"], trees, seed, range_entries
        )
        for parts in (shards, ranges):
            temp_copies.remove(parts.rows)

    # Limit each ascent so that a poor k-th distance can improve before it widens the search too far.
    current_depth = F.least(
        ROOT_BITS - F.col("free_bits"), F.lit(stats["rows"].bit_length())
    )
    next_depth = F.greatest(
        _sufficient_depth(_kth_distance(k), stats, trees, recall),
        current_depth - _BITS_PER_ASCENT,
    )
    # Once the trees return each row more than twice on average, a full scan from the root is cheaper.
    free_bits = (
        ROOT_BITS
        - F.when(next_depth >= math.log2(max(2, trees) / 2), next_depth).otherwise(0)
    ).cast("int")
    is_pending = F.col("free_bits") > F.col("done_bits")

    pending = _init_query_state(queries).withColumns(
        {"free_bits": F.lit(0), "done_bits": F.lit(0)}
    )
    completed = []
    while pending is not None:
        num_adjacent = 0 if completed else math.ceil(4 * k / trees)
        refined = _refine_neighbours(
            pending,
            _find_candidates(
                pending, forest, ranges, num_adjacent, stats["shard_rows"]
            ),
            shards,
            k,
        )
        next_state = refined.withColumns(
            {"done_bits": F.col("free_bits"), "free_bits": free_bits}
        )
        state, metrics = materialize_measured(
            next_state, "neighbours", open=F.count_if(is_pending)
        )
        completed.append(state.where(~is_pending))
        pending = state.where(is_pending) if metrics["open"] else None
    release(shards.rows, ranges.rows)
    return _rank_neighbours(reduce(DataFrame.unionByName, completed))


def exact_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Search every shard by brute force, giving the ground truth for the recall of ``nearest_neighbours``."""
    with temporary_copies() as temp_copies:
        vectors, stats = _assign_shard_slots(embeddings, k, ROWS_PER_SHARD)
        shards = _build_shards(vectors, stats["rows"], stats["shard_rows"])
        temp_copies.remove(shards.rows)
    query_state = _init_query_state(queries)
    shard_ids = F.lit([part for (part,) in shards.rows.select("part").collect()]).cast(
        "array<long>"
    )
    all_slots = F.lit(None).cast("array<smallint>").alias("slots")
    candidates = query_state.select("id", F.explode(shard_ids).alias("part"), all_slots)
    return _rank_neighbours(_refine_neighbours(query_state, candidates, shards, k))


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``approximate``, or 1 if ``exact`` is empty."""
    hits = approximate.select("query_id", "vec_id", F.lit(1).alias("hit"))
    (recall,) = (
        exact.join(hits, ["query_id", "vec_id"], "left")
        .agg(F.avg(F.coalesce("hit", F.lit(0))))
        .first()
    )
    return 1.0 if recall is None else recall
