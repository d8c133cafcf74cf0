"""Tests for idempotency and crash recovery of loads and merges. All lines are synthetic."""

import gzip
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType

from clicklens import cli
from clicklens.ingest import definitions, loads, queries
from clicklens.ingest.daily_traffic import DailyTraffic
from clicklens.ingest.hit_store import HitStore
from clicklens.ingest.resumable import FileLoader
from clicklens.ingest.visit_store import VisitStore
from clicklens.operators.merge import upsert
from clicklens.sources import schemas, tables, text, tsv, versioned
from clicklens.sources.outputs import resolve_current_version, read_output
from clicklens.sources.versioned import NULL_PARTITION, VersionedTable
from clicklens.taxi import queries as taxi
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    day,
    make_df,
    make_hits_df,
    rows_of,
    stop_before_commit,
    make_visits_df,
)

NOTES_SCHEMA = schemas.build_schema(id=IntegerType(), day=DateType(), note=StringType())


def hit_line(watch_id, date="2025-03-03", region=1):
    return f"{watch_id}\t0\tTitle\t1\t{date} 10:00:00\t{date}\t1\t1\t{region}\t5\t0\t0\t0\thttp://a/\t\\N"


def make_lines_df(spark, *lines):
    return make_df(
        spark,
        schemas.DELIVERED_LINES,
        [(line_id, "file.tsv", line) for line_id, line in enumerate(lines)],
    )


def input_files_by_partition(df):
    return {path.split("/")[-2]: path for path in df.inputFiles()}


@pytest.fixture
def notes(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), NOTES_SCHEMA, "day")
    table.commit(
        make_df(
            spark, NOTES_SCHEMA, [(1, day(0), "a"), (2, day(1), "b"), (3, None, "c")]
        ),
        "first",
    )
    return table


def test_commit_is_idempotent_per_label(spark, notes):
    for _ in range(2):
        notes.commit(make_df(spark, NOTES_SCHEMA, [(4, day(0), "d")]), "second")
    assert notes.labels() == ["first", "second"]
    assert_same_rows(
        rows_of(notes.read([str(day(0)), NULL_PARTITION]), "id"), [(1,), (3,), (4,)]
    )


def test_snapshot_is_isolated_from_staged_rows_and_later_commits(spark, notes):
    snapshot_df = notes.read()
    staged = notes.stage(make_df(spark, NOTES_SCHEMA, [(4, day(0), "d")]))
    assert notes.read().count() == 3 and len(notes.superseded_folders()) == 1
    notes.publish(staged, "second", replacing=[str(day(0)), str(day(1))])
    assert_same_rows(rows_of(notes.read(), "id"), [(3,), (4,)])
    assert snapshot_df.count() == 3 and len(notes.superseded_folders()) == 2


def test_superseded_folders_contain_no_current_rows(spark, notes, tmp_path):
    notes.commit(
        make_df(spark, NOTES_SCHEMA, [(4, day(0), "d")]),
        "second",
        replacing=[str(day(0))],
    )
    assert (
        cli.execute(
            spark,
            cli.parse_args(
                ["superseded", "--table", str(tmp_path), "--save", f"{tmp_path}/list"]
            ),
        )
        == 0
    )
    ((superseded_dir,),) = rows_of(spark.read.parquet(f"{tmp_path}/list"))
    assert rows_of(spark.read.parquet(superseded_dir), "id") == [(1,)]
    assert not any(superseded_dir in path for path in notes.read().inputFiles())


def test_compaction_merges_only_fragmented_partitions(spark, notes, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_WRITES_PER_PARTITION", 2)
    for note_id in (4, 5):
        notes.commit(
            make_df(spark, NOTES_SCHEMA, [(note_id, day(0), "appended")]),
            f"append-{note_id}",
        )
        snapshot_df = notes.read()
        notes.compact(f"compact-{note_id}")
    assert notes.labels() == ["first", "append-4", "append-5", "compact-5"]
    assert_same_rows(notes.read(), snapshot_df)
    assert len(notes.read().inputFiles()) == 3 and len(notes.superseded_folders()) == 3


def test_upsert_moves_and_inserts_rows_without_rewriting_other_partitions(spark, notes):
    untouched_file = input_files_by_partition(notes.read())[f"day={day(1)}"]
    upsert(
        notes,
        make_df(
            spark,
            NOTES_SCHEMA,
            [(1, day(5), "moved"), (3, None, "changed"), (4, day(1), "new")],
        ),
        ["id"],
        "next",
    )
    assert_same_rows(
        notes.read(),
        [
            (1, day(5), "moved"),
            (2, day(1), "b"),
            (3, None, "changed"),
            (4, day(1), "new"),
        ],
    )
    assert untouched_file in notes.read().inputFiles()


def test_second_load_overwrites_first(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    table_dir = tmp_path / "table"
    input_dir.mkdir()
    for lines in ([hit_line(1), hit_line(2, "2025-03-04")], [hit_line(3), "", "junk"]):
        (input_dir / "hits.tsv").write_text("\n".join(lines))
        loaded_df = loads.ingest_files(
            spark, str(input_dir), str(table_dir), tsv.HIT_LAYOUT
        )
    assert_same_rows(
        rows_of(loaded_df, "watch_id", "event_date"), [(3, day(0)), (None, None)]
    )
    assert_same_rows(read_output(spark, str(table_dir), loaded_df.schema), loaded_df)
    partitions = Path(resolve_current_version(spark, str(table_dir))).glob(
        "event_date=*"
    )
    assert {path.name.split("=")[1] for path in partitions} == {
        "2025-03-03",
        NULL_PARTITION,
    }


def test_strict_load_accepts_or_rejects_every_non_blank_line(spark, tmp_path):
    lines_df = make_lines_df(
        spark, hit_line(1), hit_line(1), " ", hit_line("x"), "WatchID"
    )
    rejected_df = loads.ingest_strictly(lines_df, tsv.HIT_LAYOUT, str(tmp_path))
    assert_same_rows(
        rows_of(rejected_df, "line_id", "reason"), [(3, "bad_value"), (4, "header")]
    )
    assert rows_of(read_output(spark, f"{tmp_path}/accepted/hits"), "watch_id") == [
        (1,),
        (1,),
    ]


def test_union_of_clean_and_quarantined_trips_matches_source(
    spark, awkward_data, tmp_path
):
    taxi.validate_trips(spark, awkward_data, str(tmp_path))
    clean_df, rejected_df = (
        read_output(spark, f"{tmp_path}/{name}") for name in ("clean", "quarantine")
    )
    assert_same_rows(
        clean_df.unionByName(rejected_df.select(*clean_df.columns)),
        tables.trips(spark, awkward_data),
    )


def test_files_are_loaded_exactly_once_across_restarts(spark, awkward_data, tmp_path):
    lines_df = tables.hit_lines(spark, awkward_data)

    def make_loader():
        return FileLoader(spark, str(tmp_path), tsv.HIT_LAYOUT)

    first_batch = make_loader().load_next(lines_df, count=2)
    with stop_before_commit(1), pytest.raises(SimulatedCrash):
        make_loader().load_next(lines_df, count=3)
    assert sorted(rows_of(make_loader().ledger(), "file_name")) == [
        (name,) for name in first_batch
    ]
    assert not set(make_loader().load_next(lines_df, count=1)) & set(first_batch)
    make_loader().load_all(lines_df, count=3)
    assert make_loader().load_next(lines_df) == []

    expected_df = tsv.parse(lines_df, tsv.HIT_LAYOUT).select(
        *schemas.HITS.names, "file_name"
    )
    assert_same_rows(make_loader().table.read(), expected_df)
    ledger_df = make_loader().ledger()
    assert_same_rows(
        ledger_df.select("file_name", "lines"), lines_df.groupBy("file_name").count()
    )
    assert ledger_df.filter(
        F.col("lines") - F.col("blank_lines") != F.col("loaded_rows")
    ).isEmpty()


def test_restart_does_not_reread_loaded_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.tsv.gz").write_bytes(gzip.compress(hit_line(1).encode()))
    loader = FileLoader(spark, str(tmp_path / "store"), tsv.HIT_LAYOUT)
    loader.load_all(text.read_text(spark, str(input_dir)))
    (input_dir / "a.tsv.gz").write_text(
        "reading this would fail, since it is not compressed"
    )
    (input_dir / "b c+.tsv").write_text(hit_line(2))
    lines_df = text.read_text(spark, str(input_dir))
    files_df = text.list_files(spark, str(input_dir))
    assert loader.load_next(lines_df, files_df) == ["b c+.tsv"]
    assert_same_rows(rows_of(loader.table.read(), "watch_id"), [(1,), (2,)])


def test_same_file_name_in_different_directories_is_tracked_separately(spark, tmp_path):
    input_dir = tmp_path / "in box"
    for dates in (["2025-04-07"], ["2025-04-08", "2025-04-09"]):
        for date in dates:
            (input_dir / date).mkdir(parents=True)
            (input_dir / date / "part-0.tsv").write_text(
                f"{hit_line(1, date)}\n{hit_line(2, date)}"
            )
        loader = FileLoader(spark, str(tmp_path / "store"), tsv.HIT_LAYOUT)
        ledger_df = loader.load_all(
            text.read_text(spark, str(input_dir)),
            text.list_files(spark, str(input_dir)),
            count=1,
        )
    expected = [
        (f"2025-04-0{day_of_month}/part-0.tsv", 2) for day_of_month in (7, 8, 9)
    ]
    assert_same_rows(ledger_df.select("file_name", "loaded_rows"), expected)
    assert_same_rows(loader.table.read().groupBy("file_name").count(), expected)
    assert rows_of(text.list_files(spark, f"{input_dir}/*-07")) == [
        ("2025-04-07/part-0.tsv",)
    ]
    assert rows_of(text.list_files(spark, f"{input_dir}/2025-04-07/part-0.tsv")) == [
        ("part-0.tsv",)
    ]


@pytest.mark.parametrize(
    "query, sql, commit_number",
    [
        (queries.merge_hit_delivery, definitions.MERGED_HITS, 2),
        (queries.merge_hit_delivery, definitions.MERGED_HITS, 3),
        (queries.upsert_visit_delivery, definitions.UPSERTED_VISITS, 2),
        (queries.upsert_visit_delivery, definitions.UPSERTED_VISITS, 7),
        (queries.refresh_daily_traffic, definitions.REFRESHED_DAILY_TRAFFIC, 4),
    ],
    ids=["hit index", "hits", "initial visits", "delivered visits", "daily traffic"],
)
def test_delivery_retry_after_crash_is_idempotent(
    spark, awkward_data, tmp_path, query, sql, commit_number
):
    with stop_before_commit(commit_number), pytest.raises(SimulatedCrash):
        query(spark, awkward_data, str(tmp_path))
    for _ in range(2):
        assert_matches_sql(query(spark, awkward_data, str(tmp_path)), awkward_data, sql)


def test_merge_moves_corrected_hit_to_new_date_partition(spark, tmp_path):
    store = HitStore(spark, str(tmp_path))
    initial_rows = [
        {"watch_id": 1, "event_date": day(0)},
        {"watch_id": 2, "event_date": day(9)},
        {},
    ]
    store.initialise(make_hits_df(spark, *initial_rows))
    untouched_file = input_files_by_partition(store.table.read())[
        f"event_date={day(9)}"
    ]
    delivery = [
        hit_line(1, region=7),
        hit_line(1, "2025-03-05", region=8),
        hit_line(3),
        hit_line("\\N"),
        "broken",
    ]
    store.merge(make_lines_df(spark, *delivery), "monday")

    expected = [
        (1, day(2), 8, "updated"),
        (2, day(9), None, "stored"),
        (3, day(0), 1, "inserted"),
    ]
    assert_same_rows(
        rows_of(store.table.read(), "watch_id", "event_date", "region_id", "origin"),
        expected,
    )
    assert untouched_file in store.table.read().inputFiles()
    for rejected_dir in (
        "quarantine/monday",
        "without_id/monday",
        "without_id/initial",
    ):
        assert read_output(spark, f"{tmp_path}/{rejected_dir}").count() == 1


def test_cancellation_applies_out_of_order_and_can_empty_partition(spark, tmp_path):
    store = VisitStore(spark, str(tmp_path))
    late_visit = {"visit_id": 1, "start_date": day(0)}
    other_visit = {"visit_id": 2, "start_date": day(1)}
    store.apply(
        make_visits_df(spark, {**late_visit, "sign": -1}, {**other_visit, "sign": 1}),
        "one",
    )
    store.apply(make_visits_df(spark, {**late_visit, "sign": 1}), "two")
    assert rows_of(store.table.read(), "visit_id", "changed_by") == [(2, "one")]
    store.apply(make_visits_df(spark, {**other_visit, "sign": -1}), "three")
    assert store.table.read().isEmpty()


def test_refresh_rewrites_only_affected_date_partitions(spark, tmp_path):
    traffic = DailyTraffic(spark, str(tmp_path))
    traffic.add(
        make_hits_df(
            spark, *({"event_date": day(offset), "user_id": 1} for offset in (0, 1))
        ),
        "history",
    )
    files_before = input_files_by_partition(traffic.table.read())
    traffic.add(
        make_hits_df(
            spark, *({"event_date": day(1), "user_id": user_id} for user_id in (1, 2))
        ),
        "late",
    )
    files_after = input_files_by_partition(traffic.table.read())
    assert [
        files_before[partition] == files_after[partition]
        for partition in sorted(files_before)
    ] == [True, False]
    assert_same_rows(
        traffic.table.read(),
        [(day(0), None, 1, 1, "history"), (day(1), None, 3, 2, "late")],
    )
