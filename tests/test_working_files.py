"""Tests for the lifecycle of cached DataFrames and scratch files in the shared directory."""

from unittest import mock

import pytest
from pyspark import StorageLevel

from clicklens.operators import graphs
from clicklens.operators.change_log import ChangeLog
from clicklens.skew import queries as skew
from clicklens.sources import scratch, versioned
from clicklens.taxi import queries as taxi
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    get_physical_plan,
    count_parquet_rows,
    shared_data_dir,
)


@pytest.fixture
def copies(tmp_path, monkeypatch):
    """Return a function that lists the scratch directories created for a given purpose."""
    monkeypatch.setattr(scratch, "shared_folder", lambda _: tmp_path / "shared")
    return lambda purpose: list(tmp_path.glob(f"shared/*/{purpose}-*"))


def test_page_rank_retains_only_last_iteration_scratch_files(spark, copies):
    edges = make_df(spark, "source string, target string", [("a", "b"), ("b", "a")])
    ranks = graphs.page_rank(
        edges.selectExpr("source AS node"), edges, iterations=4, damping=0.85
    )
    assert len(copies("inflow")) == 1
    assert_same_rows(ranks, [("a", 0.5, 1), ("b", 0.5, 1)])


def test_only_scratch_files_created_inside_context_are_deleted(spark, tmp_path, copies):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    retained_df = scratch.materialize(input_df, "lasting")
    with scratch.temporary_copies():
        scratch.materialize(retained_df, "passing")
        scratch.release(input_df)
    assert not copies("passing") and input_df.count() == retained_df.count() == 3


def test_change_log_is_compacted_on_disk(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_WRITES_PER_PARTITION", 2)
    versions = [
        make_df(spark, "day date, note string", [(day(), "kept"), (day(), str(n))])
        for n in range(3)
    ]
    log = ChangeLog(spark, str(tmp_path), versions[0].schema, "day")
    for version, previous_df in enumerate([versions[0].limit(0), *versions[:2]]):
        log.replace(previous_df, versions[version], f"change-{version}")
    assert count_parquet_rows(tmp_path) == 2 + 2 + 2 + 2
    assert_same_rows(log.table.read(), [(day(), "kept", 1), (day(), "2", 1)])


@pytest.mark.parametrize(
    "module, query, level",
    [
        (skew, skew.skewed_join_at_thresholds, StorageLevel.MEMORY_AND_DISK_DESER),
        (taxi, taxi.wide_trip_totals, StorageLevel.MEMORY_AND_DISK),
    ],
)
def test_reused_dataframe_is_cached_then_unpersisted(spark, module, query, level):
    plans = []

    def capture_plan(df, purpose):
        plans.append(get_physical_plan(df))
        return df

    spark.catalog.clearCache()
    with mock.patch.object(module, "materialize", capture_plan):
        query(spark, shared_data_dir("sf0.001"))
    deser_flag = "deserialized, " if level.deserialized else ""
    assert (
        plans[0].count("InMemoryTableScan") >= 2
        and f"StorageLevel(disk, memory, {deser_flag}1 replicas)" in plans[0]
    )
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
