"""Discover the minimal keys and functional dependencies of a table with no declared constraints.

The search traverses the lattice of column sets bottom-up, representing each set as a bitmask. Candidates are the
minimal sets not refuted by any rows seen so far. An agree set (the columns on which some rows match) refutes all
of its subsets at once, which prunes most of the lattice. The search ends when every candidate has been validated
against the full table.

Rows that match on a set also match on each of its columns. After repartitioning by one column, tasks can therefore
validate any number of sets containing that column locally, and a few high-cardinality columns cover most
candidates. Groups too large for one task (hot keys) are aggregated instead, and only their rows are repartitioned
by an additional column. Only bitmasks, counts and hot keys are collected to the driver.
"""

import math
import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import cache, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    StructField,
    TimestampType,
)

from clicklens.functions.aggregates import row_count
from clicklens.functions.literals import constant
from clicklens.sources.scratch import (
    materialize,
    materialize_measured,
    temporary_copies,
)
from clicklens.sources.tables import quoted

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_COLUMNS = 62

_ROWS_PER_TASK = 200_000
_ROWS_NOT_WORTH_A_PASS = 100_000
# Hot keys are detected from a sample. Sampling only affects where rows are validated; no rows are skipped.
_SAMPLED_ROWS_PER_LARGE_GROUP = 100


def _split_bitmask(columns: int) -> list[int]:
    return [1 << index for index in range(columns.bit_length()) if columns >> index & 1]


class DependencyCandidates:
    """Minimal candidate determinants for each column. Keys determine a virtual column representing the whole row."""

    def __init__(self, width: int):
        self._columns = (1 << width) - 1
        self.row = 1 << width
        self.determining = {
            dependent: {0} for dependent in _split_bitmask(self._columns | self.row)
        }

    def refute(self, agreed: int) -> bool:
        """Update candidates given rows that match on exactly the ``agreed`` columns; return True if any was refuted."""
        if agreed == self._columns:
            return False
        any_refuted = False
        for dependent, determinants in self.determining.items():
            refuted = (
                set()
                if dependent & agreed
                else {columns for columns in determinants if not columns & ~agreed}
            )
            determinants -= refuted
            any_refuted |= bool(refuted)
            for added_bit in (
                _split_bitmask(self._columns & ~agreed & ~dependent) if refuted else ()
            ):
                existing_bases = [
                    columns & agreed
                    for columns in determinants
                    if columns & ~agreed == added_bit
                ]
                determinants |= {
                    columns | added_bit
                    for columns in refuted
                    if all(base & ~columns for base in existing_bases)
                }
        return any_refuted

    def sets(self) -> set[int]:
        return set().union(*self.determining.values())


def _digests(field: StructField) -> list[Column]:
    """Hash a column into 64-bit words to avoid shuffling strings. Narrow types get one word, all others get two."""
    value = F.col(quoted(field.name))
    is_narrow = isinstance(
        field.dataType, BooleanType | DateType | IntegralType | TimestampType
    )
    return [
        F.xxhash64(F.lit(salt), value.isNull(), value)
        for salt in range(1 if is_narrow else 2)
    ]


def _refute_candidates(
    words: Sequence[np.ndarray],
    column_bits: Sequence[int],
    candidates: DependencyCandidates,
) -> Iterator[int]:
    """Refine candidates until all hold on the given rows, yielding each agree set that refutes a candidate.

    ``words`` holds one array per hash word, highest cardinality first, and ``column_bits`` holds the bit of
    each word's source column.
    """
    num_rows = len(words[0])

    @cache
    def get_word_indices(columns: int) -> tuple[int, ...]:
        return tuple(index for index, bit in enumerate(column_bits) if bit & columns)

    @lru_cache(maxsize=2 * len(column_bits))
    def find_duplicate_groups(
        word_indices: tuple[int, ...],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of rows that are duplicates on these hash words, and each row's group representative."""
        if not word_indices:
            return np.arange(num_rows), np.zeros(num_rows, np.int64)
        row_indices, representatives = find_duplicate_groups(word_indices[:-1])
        group_ids, keys = pd.factorize(
            representatives * num_rows
            + pd.factorize(words[word_indices[-1]][row_indices])[0]
        )
        representatives = np.empty(len(keys), np.int64)
        representatives[group_ids] = row_indices
        is_duplicate = np.bincount(group_ids)[group_ids] > 1
        return row_indices[is_duplicate], representatives[group_ids[is_duplicate]]

    checked, seen_agree_sets = set(), set()
    while unchecked := candidates.sets() - checked:
        checked.add(columns := min(unchecked, key=get_word_indices))
        row_indices, representatives = find_duplicate_groups(get_word_indices(columns))
        agree_masks = np.full(len(row_indices), candidates.row - 1)
        for word, bit in zip(words, column_bits, strict=True):
            agree_masks &= ~((word[row_indices] != word[representatives]) * bit)
        new_agree_sets = set(pd.unique(agree_masks).tolist()) - seen_agree_sets
        seen_agree_sets |= new_agree_sets
        yield from filter(
            candidates.refute, sorted(new_agree_sets, key=int.bit_count, reverse=True)
        )
    find_duplicate_groups.cache_clear()


def _examine_partitions(
    rows: DataFrame, words: Mapping[str, int], candidates: DependencyCandidates
) -> None:
    """Refute every candidate that is violated by two rows in the same partition."""

    def validate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition := list(batches):
            word_arrays = [
                word.to_numpy() for word in pa.Table.from_batches(partition).columns
            ]
            violations = _refute_candidates(
                word_arrays, list(words.values()), candidates
            )
            yield pa.record_batch({"agreed": pa.array(list(violations), pa.int64())})

    agree_sets = (
        rows.select(*words)
        .mapInArrow(validate_partition, "agreed long")
        .distinct()
        .collect()
    )
    for agree_mask in sorted(
        (agree_mask for (agree_mask,) in agree_sets), key=int.bit_count, reverse=True
    ):
        candidates.refute(agree_mask)


def _select_digest_columns(columns: int, words: Mapping[str, int]) -> list[str]:
    return [word for word, bit in words.items() if bit & columns]


def _check_large_groups(
    rows: DataFrame,
    columns: int,
    words: Mapping[str, int],
    candidates: DependencyCandidates,
) -> int:
    """Validate one column set by aggregation and return the row count. Assumes the set yields few groups."""
    diff_mask_sql = " | ".join(
        f"if(min({word}) = max({word}), 0L, {bit}L)" for word, bit in words.items()
    )
    agree_mask = F.expr(f"{candidates.row - 1}L ^ ({diff_mask_sql})").alias("agreed")
    groups_df = rows.groupBy(*_select_digest_columns(columns, words)).agg(
        row_count().alias("rows"), agree_mask
    )
    groups = groups_df.select("rows", "agreed").collect()
    for group in groups:
        candidates.refute(group["agreed"])
    return sum(group["rows"] for group in groups)


def _find_frequent_keys(
    rows: DataFrame, key: Column, sample_threshold: float
) -> list[int]:
    """Return the keys that occur in more than ``sample_threshold`` sampled rows."""
    counts_df = rows.where("sampled").groupBy(key).agg(row_count().alias("rows"))
    return [
        value
        for value, _ in counts_df.where(F.col("rows") > sample_threshold).collect()
    ]


def _choose_next_refinement(
    candidates: DependencyCandidates,
    hot_row_counts: Mapping[int, int],
    order: Sequence[int],
) -> tuple[int, int] | None:
    """Return a checked column set whose hot-key rows still need validation, and the superset to repartition them by.

    For each pending candidate, take its checked subset with the fewest hot-key rows and add its
    highest-cardinality remaining column.
    """
    refinements = []
    sets_by_row_count = sorted(
        hot_row_counts, key=lambda columns: (hot_row_counts[columns], -columns)
    )
    for columns in candidates.sets() - hot_row_counts.keys():
        base_set = next(
            base_set for base_set in sets_by_row_count if not base_set & ~columns
        )
        if hot_row_counts[base_set]:
            refinements.append(
                (
                    next(
                        rank
                        for rank, bit in enumerate(order)
                        if bit & columns & ~base_set
                    ),
                    base_set,
                )
            )
    if not refinements:
        return None
    rank, base_set = min(refinements)
    return base_set, base_set | order[rank]


def _search(table: DataFrame) -> DependencyCandidates:
    digests = {
        f"word_{column_index}_{word_index}": (1 << column_index, digest)
        for column_index, field in enumerate(table.schema)
        for word_index, digest in enumerate(_digests(field))
    }
    words, candidates = {
        name: bit for name, (bit, _) in digests.items()
    }, DependencyCandidates(len(table.columns))
    sample_rate = _SAMPLED_ROWS_PER_LARGE_GROUP / max(
        _SAMPLED_ROWS_PER_LARGE_GROUP, _ROWS_NOT_WORTH_A_PASS
    )
    hashed_df = table.select(
        *(digest.alias(name) for name, (_, digest) in digests.items())
    )
    cardinalities = {word: F.approx_count_distinct(word, 0.1) for word in words}
    df, metrics = materialize_measured(
        hashed_df.withColumn("sampled", F.rand(0) < sample_rate),
        "rows",
        rows=row_count(),
        **cardinalities,
    )
    if not metrics["rows"]:
        return candidates
    words = dict(sorted(words.items(), key=lambda item: -metrics[item[0]]))
    column_order = list(dict.fromkeys(words.values()))
    rows_per_partition = min(
        _ROWS_PER_TASK,
        math.ceil(metrics["rows"] / table.sparkSession.sparkContext.defaultParallelism),
    )
    max_group_size = max(rows_per_partition, _ROWS_NOT_WORTH_A_PASS)

    # Repartitioning cannot split identical rows, so deduplicate the most frequent ones first.
    if metrics["rows"] > max_group_size and (
        hot_keys := _find_frequent_keys(
            df, F.xxhash64(*words), sample_rate * max_group_size / 10
        )
    ):
        is_frequent = F.xxhash64(*words).isin(hot_keys)
        df = materialize(
            df.where(~is_frequent).union(df.where(is_frequent).distinct()), "rows"
        )

    hot_dfs = {0: df}
    hot_row_counts = {0: _check_large_groups(df, 0, words, candidates)}
    while refinement := _choose_next_refinement(
        candidates, hot_row_counts, column_order
    ):
        base_set, columns = refinement
        df = hot_dfs[base_set]
        num_rows = hot_row_counts[base_set]
        key = F.xxhash64(*_select_digest_columns(columns, words))
        hot_row_counts[columns] = 0
        if num_rows > max_group_size and (
            hot_keys := _find_frequent_keys(df, key, sample_rate * max_group_size)
        ):
            hot_df = df.where(key.isin(hot_keys))
            df = df.where(~key.isin(hot_keys))
            hot_row_counts[columns] = _check_large_groups(
                hot_df, columns, words, candidates
            )
            hot_dfs[columns] = (
                materialize(hot_df, "crowd")
                if 10 * hot_row_counts[columns] <= num_rows
                else hot_df
            )
        if num_remaining := num_rows - hot_row_counts[columns]:
            _examine_partitions(
                df.repartition(math.ceil(num_remaining / rows_per_partition), key),
                words,
                candidates,
            )
    return candidates


def discover_keys(table: DataFrame, name: str) -> DataFrame:
    """Return all minimal keys and minimal functional dependencies of the table's distinct rows.

    ``kind`` is either ``key`` or ``dependency``; dependencies also name their ``dependent`` column. ``column_set``
    lists the comma-separated column names in table order and ``set_size`` counts them. Comparisons are null-safe,
    strings must match exactly, and a single violation refutes a set. The empty set determines constant columns,
    and is a key if there is at most one distinct row. The result can grow exponentially with the number of
    columns, so select a subset of a wide table's columns first.
    """
    column_names = table.columns
    if not 0 < len(column_names) <= MAX_COLUMNS:
        raise ValueError(
            f"keys can be discovered among 1 to {MAX_COLUMNS} columns, not {len(column_names)}"
        )
    with temporary_copies():
        candidates = _search(table)

    def format_column_set(columns: int) -> str:
        return ",".join(
            column_names[bit.bit_length() - 1] for bit in _split_bitmask(columns)
        )

    constraints = [
        (
            {"kind": "key"}
            if dependent == candidates.row
            else {"kind": "dependency", "dependent": format_column_set(dependent)}
        )
        for dependent in candidates.determining
    ]
    rows = [
        {
            **constraint,
            "column_set": format_column_set(columns),
            "set_size": columns.bit_count(),
        }
        for constraint, determinants in zip(
            constraints, candidates.determining.values(), strict=True
        )
        for columns in sorted(determinants)
    ]
    rows_literal = constant(
        rows,
        "array<struct<kind string, column_set string, dependent string, set_size int>>",
    )
    return table.sparkSession.range(1).select(
        F.lit(name).alias("table_name"), F.inline(rows_literal)
    )
