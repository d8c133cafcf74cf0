"""Check discovery of minimal keys and functional dependencies against a brute-force search of all column sets."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens import cli
from clicklens.quality import dependencies, queries
from clicklens.sources import scratch, tables
from tests.support import assert_same_rows, make_df, rows_of, shared_data_dir


def brute_force_dependencies(df, table_name: str) -> list[tuple]:
    """Return the minimal keys and functional dependencies by checking every column set.

    A column set determines a column if adding that column leaves the number of groups unchanged.
    """
    columns, rows = df.columns, list(set(rows_of(df)))
    codes = [
        np.unique([repr(row[i]) for row in rows], return_inverse=True)[1]
        for i in range(len(columns))
    ]
    group_counts = {}

    def count_groups(mask: int, group_ids: np.ndarray, count: int) -> None:
        group_counts[mask] = count
        for i in range(mask.bit_length(), len(columns)):
            if count == len(rows):
                count_groups(mask | 1 << i, group_ids, count)
            else:
                distinct, refined_ids = np.unique(
                    group_ids * len(rows) + codes[i], return_inverse=True
                )
                count_groups(mask | 1 << i, refined_ids, len(distinct))

    count_groups(0, np.zeros(len(rows), int), min(1, len(rows)))
    results, full_mask = [], 2 ** len(columns) - 1
    for dependent, dependent_mask in [
        (None, full_mask),
        *((column, 1 << i) for i, column in enumerate(columns)),
    ]:
        valid_masks = {
            mask
            for mask in group_counts
            if group_counts[mask] == group_counts[mask | dependent_mask]
        }
        for mask in valid_masks:
            indices = (i for i in range(len(columns)) if mask >> i & 1)
            if not (dependent and mask & dependent_mask) and all(
                mask ^ 1 << i not in valid_masks for i in indices
            ):
                determinant = [
                    column for i, column in enumerate(columns) if mask >> i & 1
                ]
                results.append(
                    (
                        table_name,
                        "dependency" if dependent else "key",
                        ",".join(determinant),
                        dependent,
                        len(determinant),
                    )
                )
    return results


def test_discover_keys_matches_brute_force_on_hits_and_visits(spark):
    data_dir = shared_data_dir("sf0.001")
    logs = {
        "web_hits": tables.hits(spark, data_dir),
        "web_visits": tables.visits(spark, data_dir),
    }
    expected = [
        row for name, df in logs.items() for row in brute_force_dependencies(df, name)
    ]
    assert_same_rows(queries.discover_keys(spark, data_dir), expected)


def test_large_table_code_path_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(dependencies, "_ROWS_NOT_WORTH_A_PASS", 0)
    rng = random.Random(0)
    base_rows = [
        [rng.choice([None, *range(size)]) for size in (2, 3, 5, 9, 40)]
        for _ in range(300)
    ]
    rows = [
        (a, b, c, d, e, (a or 0) + (c or 0), (e or 0) // 3, hash((b or 0, d or 0)) % 4)
        for a, b, c, d, e in base_rows
    ]
    df = make_df(spark, ", ".join(f"{name} int" for name in "abcdefgh"), rows)
    assert_same_rows(
        dependencies.discover_keys(df, "t"), brute_force_dependencies(df, "t")
    )


def test_single_violating_row_invalidates_dependency(spark, tmp_path):
    columns = [
        "id",
        "id div 10 AS tens",
        "if(id = 31337, -1, id div 100) AS hundreds",
        "'x' AS constant",
    ]
    spark.range(200_000).selectExpr(*columns).write.parquet(f"{tmp_path}/table")
    assert (
        cli.execute(
            spark,
            cli.parse_args(
                ["keys", f"--table={tmp_path}/table", f"--save={tmp_path}/keys"]
            ),
        )
        == 0
    )
    actual = rows_of(spark.read.parquet(f"{tmp_path}/keys"), "column_set", "dependent")
    assert_same_rows(
        actual, [("id", None), ("id", "tens"), ("id", "hundreds"), ("", "constant")]
    )


def test_scratch_tables_do_not_grow_with_column_set_count(spark, monkeypatch):
    written_row_counts = []

    def write_and_count(*args):
        written_df = tables.write_parquet(*args)
        written_row_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(scratch, "write_parquet", write_and_count)
    df = spark.range(2000).selectExpr(
        "id", *(f"pmod(hash(id, {salt}), 300) AS c{salt}" for salt in range(4))
    )
    assert_same_rows(
        dependencies.discover_keys(df, "t"), brute_force_dependencies(df, "t")
    )
    assert sum(written_row_counts) <= 2000


def test_skewed_groups_and_duplicates_are_fully_checked_with_bounded_partition_size(
    spark, monkeypatch
):
    monkeypatch.setattr(dependencies, "_ROWS_NOT_WORTH_A_PASS", 0)
    monkeypatch.setattr(dependencies, "_ROWS_PER_TASK", 250)
    original_examine = dependencies._examine_partitions
    partition_sizes = []

    def examine_and_count(partitioned_df, *args):
        partition_sizes.extend(
            count
            for _, count in partitioned_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        original_examine(partitioned_df, *args)

    monkeypatch.setattr(dependencies, "_examine_partitions", examine_and_count)
    unique_rows = [(n, n % 50, n, n) for n in range(1000)]
    skewed_rows = [
        (None, n // 2, n // 2, -1 if n == 777 else n // 2) for n in range(1000)
    ]
    df = make_df(
        spark,
        "a int, b int, c int, d int",
        [*unique_rows, *skewed_rows, *[(5, 5, 5, 5)] * 1000],
    )
    assert_same_rows(
        dependencies.discover_keys(df, "t"), brute_force_dependencies(df, "t")
    )
    assert 0 < max(partition_sizes) < 1000


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(None, None)] * 3,
        [("é", 1), ("é", 2), ("É", 2), ("é ", 3), ("", None), (None, None)],
    ],
    ids=["empty", "one distinct row", "text as written"],
)
def test_small_tables_match_brute_force(spark, rows):
    df = make_df(spark, "text string, `a.number` int", rows)
    assert_same_rows(
        dependencies.discover_keys(df, "t"), brute_force_dependencies(df, "t")
    )
