"""Tests for table compaction and expiry of superseded files. All rows are synthetic."""

import random
from pathlib import Path

import pytest

from clicklens import cli
from clicklens.ingest import definitions, queries
from clicklens.ingest.compaction import (
    UnreachableFileSizeError,
    compact_files,
    is_well_sized,
)
from clicklens.ingest.hit_store import HitStore
from clicklens.sources import schemas
from clicklens.sources.versioned import NULL_PARTITION, VersionedTable
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    day,
    make_df,
    rows_of,
    stop_before_commit,
)
from tests.test_deliveries import NOTES_SCHEMA, hit_line, make_lines_df

ROWS = [
    (1, day(0), "a"),
    (1, day(0), "a"),
    (1, day(0), "b"),
    (2, None, "a"),
    (3, None, "b"),
    (4, day(1), "b"),
]


def open_table(spark, table_dir):
    return VersionedTable(spark, str(table_dir), NOTES_SCHEMA, "day")


def list_parquet_files(table_dir):
    return {
        path.name + path.parent.name + path.parent.parent.name
        for path in Path(table_dir).rglob("*.parquet")
    }


@pytest.fixture
def table(spark, tmp_path):
    notes = open_table(spark, tmp_path)
    notes.append_deliveries(make_df(spark, NOTES_SCHEMA, ROWS), "note")
    return notes


def test_compaction_preserves_existing_and_delivered_rows(spark, data_dir, tmp_path):
    report_df = queries.compact_hit_store(spark, data_dir, str(tmp_path))
    assert_matches_sql(
        report_df.select("event_date", "hits", "distinct_rows"),
        data_dir,
        definitions.APPENDED_HITS_PER_DAY,
    )
    file_stats = rows_of(report_df, "files_before", "files_after", "bytes_after")
    assert all(before >= after == 1 for before, after, _ in file_stats)
    assert sum(size for *_, size in file_stats) == sum(
        path.stat().st_size for path in tmp_path.rglob("*.parquet")
    )


def test_each_delivery_is_appended_exactly_once_to_separate_files(spark, tmp_path):
    notes = open_table(spark, tmp_path)
    notes.append_deliveries(
        make_df(spark, NOTES_SCHEMA, ROWS).filter("note = 'a'"), "note"
    )
    with stop_before_commit(1), pytest.raises(SimulatedCrash):
        notes.append_deliveries(make_df(spark, NOTES_SCHEMA, ROWS), "note")
    for _ in range(2):
        notes.append_deliveries(make_df(spark, NOTES_SCHEMA, ROWS), "note")
    assert_same_rows(notes.read(), ROWS)
    file_counts = {partition: usage.files for partition, usage in notes.usage().items()}
    assert file_counts == {str(day(0)): 2, NULL_PARTITION: 2, str(day(1)): 1}


def test_multiple_deliveries_are_appended_in_one_commit(spark, tmp_path):
    notes = open_table(spark, tmp_path)
    rows = [(i, day(), f"file {i}") for i in range(200)]
    for _ in range(2):
        notes.append_deliveries(make_df(spark, NOTES_SCHEMA, rows), "note")
    assert notes.version() == 1 and notes.usage()[str(day())].files == 200


def test_compaction_skips_well_sized_partitions_and_is_crash_safe(table):
    untouched_files = table.read([str(day(1))]).inputFiles()
    with stop_before_commit(1), pytest.raises(SimulatedCrash):
        compact_files(table)
    assert_same_rows(table.read(), ROWS)
    assert compact_files(table) == {str(day(0)), NULL_PARTITION}
    assert compact_files(table) == set()
    assert table.read([str(day(1))]).inputFiles() == untouched_files
    assert_same_rows(table.read(), ROWS)


def test_oversized_partition_is_split(spark, tmp_path):
    rng, target_bytes = random.Random(0), 20_000
    rows = [(i, day(i % 10 // 9), rng.randbytes(100).hex()) for i in range(1_000)]
    notes = open_table(spark, tmp_path)
    notes.commit(make_df(spark, NOTES_SCHEMA, rows), "first")
    assert str(day(0)) in compact_files(notes, target_bytes)
    assert all(is_well_sized(usage, target_bytes) for usage in notes.usage().values())
    assert_same_rows(notes.read(), rows)


def test_unreachable_target_size_raises_without_data_loss(table):
    with pytest.raises(UnreachableFileSizeError, match=NULL_PARTITION):
        compact_files(table, target_bytes=200)
    assert_same_rows(table.read(), ROWS)


def test_expire_deletes_only_files_superseded_by_current_run(spark, table, tmp_path):
    compact_files(table)
    staged = table.stage(make_df(spark, NOTES_SCHEMA, [(5, day(2), "c")]))
    files_before = list_parquet_files(tmp_path)
    assert (
        open_table(spark, tmp_path).expire() == 0
        and list_parquet_files(tmp_path) == files_before
    )
    assert (table.expire(), table.expire()) == (4, 0)
    assert len(list_parquet_files(tmp_path)) == len(files_before) - 4
    table.publish(staged, "late")
    assert_same_rows(table.read(), [*ROWS, (5, day(2), "c")])


def test_compact_hits_command_preserves_extra_columns_of_merged_hits(spark, tmp_path):
    store = HitStore(spark, str(tmp_path))
    for watch_id in (1, 2):
        store.merge(make_lines_df(spark, hit_line(watch_id)), f"delivery-{watch_id}")
    assert (
        cli.execute(
            spark, cli.parse_args(["compact-hits", "--table", str(tmp_path / "hits")])
        )
        == 0
    )
    assert (
        len(store.table.read().inputFiles()) == 1 and store.table.schema != schemas.HITS
    )
    assert_same_rows(
        rows_of(store.table.read(), "watch_id", "origin"),
        [(1, "inserted"), (2, "inserted")],
    )
