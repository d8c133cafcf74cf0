"""Mix sources to target weights using pivotal sampling (Deville and Tille, Biometrika 1998).

All documents in a source have the same, usually fractional, expected number of copies. Rounding each
independently would let the source's word count drift from its target. Instead, dependent rounding pairs
fractional documents and randomly transfers word mass between them, preserving both expectations and their
sum, until one is integral. The other is then paired again. Each node of the reduction tree rounds all but
one of its documents and passes that one to its parent, so a source's rounding error is that of a single
document, regardless of the source's size.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count, total
from clicklens.llm.batches import splitmix64, find_run_starts
from clicklens.llm.places import row_position, take_rows, ensure_row_positions
from clicklens.llm.rows import WORD_PATTERN, repeat_rows, row_key, text_or_empty
from clicklens.operators.hot_keys import shuffle_partitions
from clicklens.operators.joins import size_aware_join
from clicklens.operators.ranking import with_position
from clicklens.sources.scratch import materialize, materialize_measured

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]

MAX_COPIES = 3
FAN_IN = 1024

_ROWS_PER_PACK = 2**17


def named_weights(weights: Mapping[str | None, float], others: float = 0.0) -> Weights:
    """Assign weights by source name, defaulting to ``others`` for unlisted sources."""
    if min([others, *weights.values()]) < 0:
        raise ValueError("a weight cannot be negative")
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    weight = F.coalesce(*cases, F.lit(float(others)))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign the weights in ``cycle`` round-robin to the sources, in code point order with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = with_position(sources, [F.asc_nulls_last("source")])
        weight = F.lit([float(value) for value in cycle])[
            (F.col("position") - 1) % len(cycle)
        ]
        return numbered.withColumn("weight", weight).drop("position")

    return assign_weights


def _allocate_targets(
    sources: DataFrame, word_budget: float, max_copies: float
) -> DataFrame:
    """Allocate ``word_budget`` by weight, redistributing the excess of capped sources until none exceeds its cap."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_copies)
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > cap
        aggregates = (
            F.count_if(is_capped),
            total(F.when(is_capped, cap)),
            total(F.when(~is_capped, weight)),
        )
        num_capped, capped_words, uncapped_weight = sources.agg(*aggregates).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = max(
            words_per_weight, (word_budget - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped


def pivotal_sample_masses(
    nodes: Sequence[np.ndarray], keys: np.ndarray, masses: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Redistribute mass within each node until at most one row has a mass strictly between zero and its size.

    ``nodes`` are the columns that identify a row's node. The unsigned ``keys`` determine the pairing and random draws.
    """
    masses, fractional = masses.copy(), np.lexsort((keys, *nodes))
    while len(
        fractional := fractional[
            (masses[fractional] > 0) & (masses[fractional] < sizes[fractional])
        ]
    ):
        starts = find_run_starts(*(column[fractional] for column in nodes))
        lengths = np.diff(starts, append=len(fractional))
        pair_ends = np.flatnonzero(
            (np.arange(len(fractional)) - np.repeat(starts, lengths)) % 2
        )
        if not len(pair_ends):
            break
        first = fractional[pair_ends - 1]
        second = fractional[pair_ends]
        pair_mass = masses[first] + masses[second]
        max_first = np.minimum(sizes[first], pair_mass)
        max_second = np.minimum(sizes[second], pair_mass)
        min_first = pair_mass - max_second
        draws = splitmix64(keys[first] + splitmix64(keys[second])) / 2.0**64
        first_selected = draws * (max_first - min_first) < masses[first] - min_first
        masses[first] = np.where(first_selected, max_first, min_first)
        masses[second] = np.where(first_selected, pair_mass - max_first, max_second)
    return masses


def _sample_pack(pack: pa.Table) -> pa.Table:
    source, node, key, mass, size = (
        pack[name].to_numpy() for name in ("source_id", "node", "key", "mass", "size")
    )
    masses = pivotal_sample_masses([node, source], key.view(np.uint64), mass, size)
    return pack.set_column(
        pack.schema.get_field_index("mass"), pack.field("mass"), pa.array(masses)
    )


def _sample_hierarchically(
    df: DataFrame, num_rows: int, max_source_rows: int, fan_in: int
) -> DataFrame:
    """Sample up the reduction tree by level. ``node`` is a row's current node and ``mass`` its words left to round."""
    is_fractional = (F.col("mass") > 0) & (F.col("mass") < F.col("size"))
    levels, width = [], max_source_rows
    while not levels or width > 1:
        num_groups = max(
            shuffle_partitions(df.sparkSession), num_rows // _ROWS_PER_PACK
        )
        df = df.withColumn("node", F.expr(f"node div {fan_in}"))
        grouped = df.groupBy(F.pmod(F.xxhash64("source_id", "node"), F.lit(num_groups)))
        level = grouped.applyInArrow(_sample_pack, df.schema)
        level, metrics = materialize_measured(
            level, "pivots", open=F.count_if(is_fractional)
        )
        levels.append(level.filter(~is_fractional))
        df = level.filter(is_fractional)
        num_rows = metrics["open"]
        width = -(-width // fan_in)
    return reduce(DataFrame.unionByName, levels, df)


def _build_plan(
    documents: DataFrame,
    weights: Weights,
    fraction: float,
    max_copies: float,
    seed: int,
    fan_in: int,
    **extra_columns: Column,
) -> tuple[DataFrame, int]:
    """Return the sampling plan and an upper bound on its ``rows`` and ``copies``.

    Each distinct row has its input count (``rows``), output count (``copies``) and the minimum of each extra column.
    """
    if fraction < 0 or max_copies < 1 or max_copies % 1 or fan_in < 2:
        raise ValueError(
            "need a share of 0 or more, a whole max_copies of 1 or more and a fan_in of 2 or more"
        )
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    extras = (column.alias(name) for name, column in extra_columns.items())
    sized = documents.select(
        row_key(documents).alias("row_key"),
        "doc_id",
        "source",
        word_count.alias("size"),
        *extras,
    )
    distinct_docs = sized.groupBy("row_key", "doc_id", "source", "size")
    distinct_docs = distinct_docs.agg(
        row_count().alias("rows"), *(F.min(name).alias(name) for name in extra_columns)
    )
    total_words = F.sum(F.col("size") * F.col("rows"))
    distinct_docs, metrics = materialize_measured(
        distinct_docs, "sizes", count=row_count(), words=total_words, rows=F.max("rows")
    )

    sources = distinct_docs.groupBy("source").agg(
        total_words.alias("source_size"), row_count().alias("units")
    )
    sources = weights(materialize(sources, "sources")).withColumn(
        "source_id", F.monotonically_increasing_id()
    )
    sources, source_metrics = materialize_measured(
        sources, "weights", units=F.max("units")
    )
    sources = _allocate_targets(sources, fraction * metrics["words"], max_copies)
    # Wrap the join key in a struct to make the join null-safe.
    distinct_docs, sources = (
        df.withColumn("source", F.struct("source")) for df in (distinct_docs, sources)
    )
    distinct_docs = size_aware_join(distinct_docs, sources, ["source"])

    rate = F.least(F.col("target") / F.col("source_size"), F.lit(float(max_copies)))
    expected_copies = F.when(F.col("size") > 0, rate * F.col("rows")).otherwise(0.0)
    key = F.xxhash64(F.lit(seed), "row_key")
    plan = distinct_docs.select(
        *(
            "doc_id",
            "source.source",
            "source_id",
            "size",
            "rows",
            "source_size",
            "target",
            *extra_columns,
        ),
        F.floor(expected_copies).alias("copies"),
        ((expected_copies - F.floor(expected_copies)) * F.col("size")).alias("mass"),
        key.alias("key"),
        F.pmod(key, F.col("units")).alias("node"),
    )
    plan = _sample_hierarchically(
        plan, metrics["count"], source_metrics["units"], fan_in
    )
    copies = F.col("copies") + (2 * F.col("mass") > F.col("size")).cast("long")
    return plan.withColumn("copies", copies), int(metrics["rows"] * max_copies)


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many copies of each (``doc_id``, ``source``, ``text``) row go into the mix.

    Returns ``doc_id``, ``size`` in words, the source's ``source_size`` and ``target``, the sampled word count
    as ``taken``, ``source`` and ``copies``. Targets divide ``fraction`` of the total word count by weight,
    capped at ``max_copies`` times each source's size. A source's last fractional document is rounded to the
    nearest integer, so its sampled word count is within half its largest document of the target.

    Null is treated as a regular source. Texts without words are never sampled. Duplicate rows each count,
    and their copies are split evenly. The result depends on the rows and the seed, not on partitioning.
    Empty input gives an empty plan.
    """
    plan, max_repeats = _build_plan(
        documents, weights, fraction, max_copies, seed, fan_in
    )
    copies = F.expr("(copies + repeat) div rows")
    return repeat_rows(plan, "rows", max_repeats).select(
        *("doc_id", "size", "source_size", "target"),
        (copies * F.col("size")).alias("taken"),
        "source",
        copies.alias("copies"),
    )


def mix_documents(
    documents: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Build the mixed corpus by selecting full rows by file position and repeating them as ``plan_mix`` specifies."""
    documents = ensure_row_positions(documents)
    plan, max_repeats = _build_plan(
        documents,
        weights,
        fraction,
        max_copies,
        seed,
        fan_in,
        place=row_position(documents),
    )
    return take_rows(
        documents, plan.select("place", F.col("copies").alias("times")), max_repeats
    ).select("row.*")
