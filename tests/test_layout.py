"""Tests for Hilbert curve clustering and data skipping."""

import itertools

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clicklens import cli
from clicklens.operators.layout import (
    ArrangedTable,
    cluster_by_hilbert_curve,
    hilbert_index,
)
from clicklens.sources import tables
from clicklens.taxi import queries
from tests.support import assert_same_rows, at, make_df, rows_of, shared_data_dir

COLUMNS = ["pu_location_id", "pickup_time"]


def mean_scan_fractions(rows: list[tuple]) -> list[float]:
    """Return the mean fraction of rows scanned by point lookups on x, on y, and on both.

    Each (x, y, file) row with non-null x and y is one lookup, which scans the files whose min/max ranges match it.
    """
    points = np.array([(x, y) for x, y, _ in rows], float)
    files = np.array([file for *_, file in rows])
    non_null_points = points[~np.isnan(points).any(axis=1)]
    scan_fractions = np.zeros(3)
    for file_points in (points[files == file] for file in set(files)):
        in_range = (np.fmin.reduce(file_points) <= non_null_points) & (
            non_null_points <= np.fmax.reduce(file_points)
        )
        scan_fractions += (
            len(file_points)
            / len(rows)
            * np.append(in_range.mean(axis=0), in_range.all(axis=1).mean())
        )
    return scan_fractions.tolist()


def assert_effective_data_skipping(rows: list[tuple]) -> None:
    x_fraction, y_fraction, xy_fraction = mean_scan_fractions(rows)
    assert x_fraction <= 0.3 and y_fraction <= 0.3 and xy_fraction <= 0.07


def test_hilbert_curve_is_continuous_and_visits_each_cell_once(spark):
    cells = make_df(spark, "x int, y int", itertools.product(range(16), repeat=2))
    indexed_df = cells.select(
        hilbert_index(F.col("x"), F.col("y"), 4), F.array("x", "y")
    )
    indices, path = zip(*sorted(rows_of(indexed_df)), strict=True)
    assert (
        indices == tuple(range(256))
        and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    )


def test_every_trip_is_written_once_and_unchanged(spark, data_dir, tmp_path):
    layout_df = queries.arrange_trip_files(spark, data_dir, str(tmp_path), files=7)
    assert {file_number for (file_number,) in rows_of(layout_df, "file_number")} <= set(
        range(1, 8)
    )
    assert_same_rows(
        ArrangedTable(spark, str(tmp_path)).read().drop("file_number"),
        tables.trips(spark, data_dir),
    )


def test_range_filter_prunes_files_and_row_groups_without_losing_rows(spark, tmp_path):
    data_dir = shared_data_dir("sf0.1")
    path_args = [f"--table={data_dir}/taxi_trips.parquet", f"--output={tmp_path}"]
    command = ["arrange", *path_args, "--files=64", "--by", *COLUMNS]
    assert cli.execute(spark, cli.parse_args(command)) == 0
    table = ArrangedTable(spark, str(tmp_path))
    trips = tables.trips(spark, data_dir)
    assert_effective_data_skipping(
        rows_of(
            table.read().select(COLUMNS[0], F.unix_seconds(COLUMNS[1]), "file_number")
        )
    )

    zones, times = (40, 45), (at(days=8), at(days=9))
    for bounds in (
        {"pu_location_id": zones},
        {"pickup_time": times},
        dict(zip(COLUMNS, (zones, times), strict=True)),
    ):
        result, expected = table.between(**bounds), trips
        for column, value_range in bounds.items():
            expected = expected.filter(F.col(column).between(*value_range))
        assert_same_rows(result, expected)
        assert 0 < len(result.inputFiles()) <= 64 * 0.35 ** len(bounds)
    assert table.between(pu_location_id=(-9, -8)).isEmpty()

    metadata = [pq.read_metadata(path) for path in tmp_path.glob("*/data/*.parquet")]
    stats = [
        file.row_group(i).column(1).statistics
        for file in metadata
        for i in range(file.num_row_groups)
    ]
    assert (
        0
        < sum(stat.has_min_max and stat.min <= times[0] <= stat.max for stat in stats)
        < len(stats) / 3
    )


@pytest.mark.parametrize(
    "x, y",
    [
        ("id % 5", "hash(id)"),
        ("id % 6", "pmod(hash(id), 5)"),
        ("id", "id"),
        ("if(id % 2 = 0, NULL, hash(id))", "if(id % 3 = 0, NULL, hash(id, 1))"),
        ("if(id % 5 = 0, 7, exp(id % 97))", "if(id % 50 = 0, -1e18, hash(id))"),
    ],
    ids=[
        "five values",
        "few values in both",
        "correlated",
        "many nulls",
        "hot value and outliers",
    ],
)
def test_data_skipping_is_effective_on_edge_case_distributions(spark, x, y):
    df = cluster_by_hilbert_curve(
        spark.range(4_000).selectExpr(f"{x} AS x", f"{y} AS y", "id"), ["x", "y"], 64
    )
    assert_effective_data_skipping(rows_of(df.select("x", "y", F.spark_partition_id())))


def test_identical_clustering_keys_are_split_across_partitions(spark):
    df = cluster_by_hilbert_curve(
        spark.range(4_000).selectExpr("1 AS x", "DATE '2025-03-03' AS y", "id"),
        ["x", "y"],
        8,
    )
    assert (
        max(size for _, size in rows_of(df.groupBy(F.spark_partition_id()).count()))
        < 1_000
    )
