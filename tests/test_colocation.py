"""Tests for hit and visit logs bucketed by visitor and site. All rows and lines are synthetic."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from clicklens import cli
from clicklens.plans.colocated_logs import ColocatedLogs, visitor_pairs
from clicklens.plans.steps import StepFailed
from clicklens.sources import tables
from clicklens.sources.folders import Folder
from clicklens.sources.schemas import USER_SITE_KEYS
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    day,
    make_hits_df,
    get_physical_plan,
    rows_of,
    make_visits_df,
)
from tests.test_deliveries import hit_line
from tests.test_nightly import visit_line


def make_hits_and_visits(spark, user_ids, date=None):
    rows = [
        {"user_id": user_id, "counter_id": 1, "event_date": date, "start_date": date}
        for user_id in user_ids
    ]
    return make_hits_df(spark, *rows), make_visits_df(spark, *rows)


def test_bucketed_join_matches_plain_join_without_shuffle_after_append(
    spark, awkward_data, tmp_path
):
    hits = tables.hits(spark, awkward_data)
    visits = tables.visits(spark, awkward_data)
    store = ColocatedLogs(spark, str(tmp_path / "it's here"), parts=5)
    for batch in (0, 1):
        store.append(
            *(
                df.filter(F.pmod(F.hash(*df.columns), 2) == batch)
                for df in (hits, visits)
            ),
            f"half '{batch}'",
        )
    assert_same_rows(store.tables.table("hits"), hits)
    assert_same_rows(store.tables.table("visits"), visits)

    columns = [*USER_SITE_KEYS, "watch_id", "url", "visit_id", "sign"]
    assert_same_rows(
        store.joined().select(*columns),
        hits.join(visits, list(USER_SITE_KEYS)).select(*columns),
    )
    assert "Exchange" not in get_physical_plan(store.joined()) + get_physical_plan(
        store.tables.per_key(visitor_pairs)
    )
    assert re.findall(
        r"Exchange hashpartitioning\((\w+)", get_physical_plan(store.join_report())
    ) == ["counter_id"]


def test_append_is_atomic_and_idempotent_and_preserves_existing_files(spark, tmp_path):
    def open_store():
        return ColocatedLogs(spark, str(tmp_path), parts=3)

    open_store().append(*make_hits_and_visits(spark, [1, 2], day(0)))
    original_files = set(open_store().tables.table("hits").inputFiles())
    with mock.patch.object(
        Folder, "publish", side_effect=SimulatedCrash
    ), pytest.raises(StepFailed):
        open_store().append(*make_hits_and_visits(spark, [2], day(1)), "next")
    assert rows_of(open_store().join_report()) == [(1, 2, 2, 2, 2, 2)]
    for _ in range(2):
        open_store().append(*make_hits_and_visits(spark, [2], day(1)), "next")
    assert rows_of(open_store().join_report()) == [(1, 3, 3, 5, 3, 2)]
    assert original_files < set(open_store().tables.table("hits").inputFiles())
    with pytest.raises(ValueError, match="3 buckets"):
        ColocatedLogs(spark, str(tmp_path), parts=4)


@pytest.mark.usefixtures("tiny_pieces")
def test_key_that_becomes_hot_is_aggregated_outside_buckets(spark, tmp_path):
    store = ColocatedLogs(spark, str(tmp_path), parts=2)
    store.append(*make_hits_and_visits(spark, [1, 2, None], day(0)))
    store.append(*make_hits_and_visits(spark, [1] * 50 + [None] * 50 + [2]), "crawl")
    assert rows_of(store.join_report()) == [(1, 104, 104, 51**2 + 4, 2, 2)]
    regular_key_row, hot_key_row = rows_of(
        store.tables.per_key(lambda hits, visits: hits.groupBy().count())
    )
    assert (regular_key_row, hot_key_row) == ((2,), (102,))


def test_colocate_command_writes_tables_queryable_from_new_catalog(spark, tmp_path):
    (tmp_path / "hits.tsv").write_text(f"{hit_line(1)}\n{hit_line(2)}")
    (tmp_path / "visits.tsv").write_text(visit_line(7, day(0), 1, 5, 10))
    path_args = [
        f"--hits={tmp_path}/hits.tsv",
        f"--visits={tmp_path}/visits.tsv",
        f"--output={tmp_path}/store",
    ]
    assert (
        cli.execute(
            spark, cli.parse_args(["colocate", "monday", "--parts=2", *path_args])
        )
        == 0
    )
    store = ColocatedLogs(spark, f"{tmp_path}/store", parts=2, prefix="lasting")
    assert [store.tables.register(name) for name in ("hits", "visits")] == [
        "lasting_hits",
        "lasting_visits",
    ]
    joined_df = spark.sql(
        "SELECT watch_id, visit_id FROM lasting_hits JOIN lasting_visits USING (user_id, counter_id)"
    )
    assert_same_rows(joined_df, [(1, 7), (2, 7)])
