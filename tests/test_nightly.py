"""Tests for the nightly run and delivery quality checks, using synthetic input and hand-computed results."""

import pytest

from clicklens import cli
from clicklens.plans.nightly import NightlyRun
from clicklens.plans.steps import StepFailed
from clicklens.quality import deliveries
from clicklens.sources import schemas, tsv
from clicklens.sources.outputs import read_output
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    make_hits_df,
    rows_of,
    stop_before_commit,
    make_visits_df,
)
from tests.test_deliveries import hit_line, make_lines_df

HIT_DAYS = {1: day(0), 2: day(1), 3: day(5)}
REPORT_BEFORE = [
    (1, day(0), 1, 1, 0, 0, None),
    (1, day(1), 1, 1, 1, 1, 10.0),
    (1, day(5), 1, 1, 0, 0, None),
]
REPORT_AFTER = [
    (1, day(1), 1, 1, 0, 0, None),
    (1, day(2), 2, 1, 2, 1, 13.0),
    (1, day(5), 1, 1, 0, 0, None),
]


def visit_line(visit_id, date, sign, user, duration):
    return "\t".join(
        map(
            str,
            [
                1,
                date,
                sign,
                "\\N",
                visit_id,
                user,
                "\\N",
                duration,
                "\\N",
                "\\N",
                "\\N",
                "\\N",
            ],
        )
    )


@pytest.fixture
def night(spark, tmp_path):
    """Return a run with published history and the arguments for its next delivery.

    The delivery moves hit 1 and visit 7 to day(2) and inserts one new hit and one new visit.
    """
    run = NightlyRun(spark, str(tmp_path / "store"))
    hits = [
        {"watch_id": hit, "counter_id": 1, "user_id": 5, "event_date": date}
        for hit, date in HIT_DAYS.items()
    ]
    visit = {
        "visit_id": 7,
        "counter_id": 1,
        "user_id": 5,
        "start_date": day(1),
        "sign": 1,
        "duration": 10,
    }
    run.initialise(make_hits_df(spark, *hits), make_visits_df(spark, visit))
    (tmp_path / "nothing.tsv").write_text("\n")
    assert_same_rows(
        run.deliver(
            str(tmp_path / "nothing.tsv"), str(tmp_path / "nothing.tsv"), "first"
        ),
        REPORT_BEFORE,
    )

    (tmp_path / "hits.tsv").write_text(
        "\n".join([hit_line(1, day(3)), hit_line(1, day(2)), hit_line(4, day(2)), "x"])
    )
    visits = [(7, day(1), -1, 5, 10), (7, day(2), 1, 5, 30), (8, day(2), 1, 6, -4)]
    (tmp_path / "visits.tsv").write_text(
        "\n".join(visit_line(*fields) for fields in visits)
    )
    return run, (str(tmp_path / "hits.tsv"), str(tmp_path / "visits.tsv"), "second")


def test_interrupted_run_publishes_nothing_and_resumes_on_retry(spark, night, tmp_path):
    run, delivery = night
    unaffected_partition_files = run.report.read([str(day(5))]).inputFiles()
    # Each attempt completes one more commit: hits, then visit states, then visits.
    for _ in range(3):
        with stop_before_commit(2), pytest.raises(StepFailed):
            run.deliver(*delivery)
        assert_same_rows(run.report.read(), REPORT_BEFORE)
    assert_same_rows(run.deliver(*delivery), REPORT_AFTER)
    assert run.report.read([str(day(5))]).inputFiles() == unaffected_partition_files
    quarantine = read_output(spark, str(tmp_path / "store/hit_store/quarantine/second"))
    assert rows_of(quarantine, "line", "reason") == [("x", "too_few_fields")]

    published_labels, (hits_path, visits_path, name) = run.report.labels(), delivery
    command = [
        "nightly",
        name,
        "--hits",
        hits_path,
        "--visits",
        visits_path,
        "--output",
        str(tmp_path / "store"),
    ]
    assert cli.execute(spark, cli.parse_args(command)) == 0
    assert run.report.labels() == published_labels


def test_lateness_uses_first_date_in_file_path(spark):
    paths = [
        "a/2025-03-05/2025-01-01",
        "2025-03-05.b",
        "2025-03-02",
        "2025-02-30_2025-03-05",
        "0000-01-01",
        "undated",
    ]
    lines = [(i, path, hit_line(1)) for i, path in enumerate(paths)]
    hits = make_df(
        spark,
        schemas.DELIVERED_LINES,
        [*lines, (7, paths[0], hit_line(1)), (8, paths[0], " ")],
    )
    expected = [
        ("hits", -1, 1, 1, 0.25),
        ("hits", 2, 3, 2, 1.0),
        ("hits", None, 3, 3, None),
    ]
    assert_same_rows(deliveries.measure_lateness(hits, make_lines_df(spark)), expected)


def test_drift_breaks_exact_ties_by_lowest_value(spark):
    baseline_df = make_hits_df(
        spark, *({"region_id": region, "os": 0} for region in [None, 3, 3])
    )
    lines = make_lines_df(spark, *(hit_line(1, region=region) for region in [3, 9] * 3))
    expected = [("hits", "region_id", 0.5, 9, 0.5, 1), ("hits", "os", 0.0, 0, 0.0, 0)]
    assert_same_rows(
        deliveries.measure_drift(
            baseline_df, lines, tsv.HIT_LAYOUT, ["region_id", "os"]
        ),
        expected,
    )
    tied_drift = deliveries.measure_drift(
        baseline_df,
        make_lines_df(spark, hit_line(1, region=3)),
        tsv.HIT_LAYOUT,
        ["region_id"],
    )
    assert_same_rows(tied_drift, [("hits", "region_id", 1 / 3, 3, 1 / 3, 0)])
    empty_baseline_drift = deliveries.measure_drift(
        make_hits_df(spark), lines, tsv.HIT_LAYOUT, ["region_id"]
    )
    assert_same_rows(empty_baseline_drift, [("hits", "region_id", None, None, None, 2)])
