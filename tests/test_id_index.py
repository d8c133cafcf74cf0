"""Tests for the per-file ID index and the merges that use it. All rows and input lines are synthetic."""

from collections import Counter

import pytest

from clicklens import cli
from clicklens.ingest import definitions, queries
from clicklens.ingest.compaction import compact_files
from clicklens.ingest.hit_store import HitStore
from clicklens.ingest.visit_store import VisitStore
from clicklens.operators import id_index
from clicklens.operators.id_index import IdIndex, collect_file_paths
from clicklens.sources.versioned import VersionedTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    make_df,
    make_hits_df,
    rows_of,
    make_visits_df,
)
from tests.test_deliveries import NOTES_SCHEMA, hit_line, make_lines_df


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "notes"), NOTES_SCHEMA, "day")


@pytest.fixture
def index(table, tmp_path):
    return IdIndex(table, str(tmp_path / "index"), "id")


def ids(spark, *values):
    return make_df(spark, "id long", [(value,) for value in values])


def corrupt_files(table_dir, files) -> dict:
    """Corrupt data files so that reads fail, and return their original contents keyed by path."""
    backups = {
        table_dir / "data" / file: (table_dir / "data" / file).read_bytes()
        for file in files
    }
    for path, content in backups.items():
        path.write_bytes(b"x" * len(content))
    return backups


def restore_files(backups: dict) -> None:
    for path, content in backups.items():
        path.write_bytes(content)


def test_index_finds_all_stored_rows_for_incoming_ids(spark, data_dir):
    assert_matches_sql(
        queries.index_hit_ids(spark, data_dir),
        data_dir,
        definitions.DELIVERED_IDS_IN_STORE,
    )


@pytest.mark.parametrize("rows_per_file", [1, 2**10 + 1, 2**16 + 1])
def test_index_fits_four_bytes_per_row_with_few_false_positives(
    spark, table, index, tmp_path, rows_per_file
):
    df = spark.range(3 * rows_per_file).selectExpr(
        "id", "date_from_unix_date(int(id % 3)) AS day", "'' AS note"
    )
    table.commit(df, "first")
    assert index.candidates(spark.range(-200_000, 0)).count() <= 1
    index_bytes = sum(
        path.stat().st_size
        for path in (tmp_path / "index").rglob("*")
        if path.is_file()
    )
    assert len(table.files()) == 3 and index_bytes <= 3 * (4 * rows_per_file + 4096)


def test_false_positives_do_not_affect_row_counts(spark, table, index, monkeypatch):
    monkeypatch.setattr(id_index, "_SPARSENESS_BITS", 1)
    monkeypatch.setattr(id_index, "_SHARED_BITS", 4)
    rows = [(i % 150, [day(0), day(1), None][i % 7 // 3], "") for i in range(400)]
    table.commit(
        make_df(spark, NOTES_SCHEMA, [*rows, (None, day(2), ""), (7, day(3), "")]),
        "first",
    )
    locations = rows_of(index.locate(ids(spark, None, 2**40, 100, *range(100, 200))))
    expected = Counter((row_id, date) for row_id, date, _ in rows if row_id >= 100)
    assert {
        (row_id, date): count for row_id, date, count in locations if count
    } == expected
    assert len(expected) < len(locations) == len({row[:2] for row in locations})


def test_index_updates_incrementally_after_appends_and_compaction(
    spark, table, index, tmp_path
):
    table.commit(
        make_df(
            spark,
            NOTES_SCHEMA,
            [(1, day(0), "a"), (2, day(1), "b"), (None, day(2), "no id")],
        ),
        "first",
    )
    index.refresh()
    backups = corrupt_files(tmp_path / "notes", table.files())
    table.commit(
        make_df(spark, NOTES_SCHEMA, [(3, day(0), "c"), (4, day(2), "d")]), "second"
    )
    assert_same_rows(
        index.locate(ids(spark, 3, 4, 5)), [(3, day(0), 1), (4, day(2), 1)]
    )
    assert_same_rows(
        index.candidates(ids(spark, 1, 2)).drop("data_file"), [(1, day(0)), (2, day(1))]
    )

    restore_files(backups)
    compact_files(table)
    corrupt_files(tmp_path / "notes", table.files([str(day(1))]))
    assert_same_rows(index.locate(ids(spark, 1, 3)), [(1, day(0), 1), (3, day(0), 1)])
    assert collect_file_paths(index.entries.read()) == table.files()


def test_only_files_with_replaced_rows_are_rewritten_and_expired(
    spark, table, index, tmp_path
):
    rows = [(row_id, day(0), "old") for row_id in range(30)]
    table.publish(
        table.stage(
            make_df(spark, NOTES_SCHEMA, rows).repartitionByRange(3, "id"),
            rebalance=False,
        ),
        "first",
    )
    for row_id in (0, 29):
        files_before = table.files()
        index.replace(
            index.holders(ids(spark, row_id)),
            make_df(spark, NOTES_SCHEMA, [(row_id, day(1), "new")]),
            f"to-{row_id}",
        )
        (removed_file,) = files_before - table.files()
        assert (
            table.superseded_folders() == [f"{tmp_path}/notes/data/{removed_file}"]
            and table.expire() == 1
        )
    assert_same_rows(
        table.read(), [(0, day(1), "new"), *rows[1:29], (29, day(1), "new")]
    )
    assert (
        sum(usage.files for usage in table.usage().values()) == len(table.files()) == 5
    )


def test_hit_merge_skips_files_without_matching_ids(spark, tmp_path):
    store = HitStore(spark, str(tmp_path))
    store.initialise(
        make_hits_df(spark, *({"watch_id": i, "event_date": day(i)} for i in range(3)))
    )
    backups = corrupt_files(tmp_path / "hits", store.table.files())
    store.merge(make_lines_df(spark, hit_line(5), hit_line(6)), "new hits")
    store.merge(make_lines_df(spark, hit_line(5, day(1))), "a correction")
    restore_files(backups)
    expected = [(i, day(i), "stored") for i in range(3)]
    expected += [(5, day(1), "updated"), (6, day(0), "inserted")]
    assert_same_rows(
        rows_of(store.table.read(), "watch_id", "event_date", "origin"), expected
    )

    (tmp_path / "next.tsv").write_text(f"{hit_line(5)}\n{hit_line(9)}")
    paths = {
        "table": "hits",
        "index": "hit_index",
        "files": "next.tsv",
        "save": "located",
    }
    argv = [
        "locate-hits",
        *(f"--{key}={tmp_path / name}" for key, name in paths.items()),
    ]
    assert cli.execute(spark, cli.parse_args(argv)) == 0
    assert rows_of(spark.read.parquet(str(tmp_path / "located"))) == [(5, day(1), 1)]


def test_visit_merge_skips_files_without_matching_ids(spark, tmp_path):
    store = VisitStore(spark, str(tmp_path))
    base_visit = {"start_date": day(0), "sign": 1}
    store.apply(make_visits_df(spark, {**base_visit, "visit_id": 1}), "history")
    backups = {}
    for table_name in ("states", "visits"):
        backups |= corrupt_files(
            tmp_path / table_name, (tmp_path / table_name).glob("data/*/*/*.parquet")
        )
    store.apply(make_visits_df(spark, {**base_visit, "visit_id": 2}), "next")
    restore_files(backups)
    assert_same_rows(
        rows_of(store.table.read(), "visit_id", "changed_by"),
        [(1, "history"), (2, "next")],
    )
