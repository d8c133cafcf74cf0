"""Tests for traffic changes, loop duration change points and run regressions. All hits and log lines are synthetic."""

import itertools
import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens import cli
from clicklens.operators.change_points import find_change_points, noise_penalty
from clicklens.operators.cubes import iceberg_cube
from clicklens.runs import definitions, loops, queries
from clicklens.sources.outputs import read_output
from clicklens.traffic.changes import explain_change
from tests.support import assert_same_rows, day, make_df, rows_of, sql_rows
from tests.test_event_logs import event, job, make_logs_df
from tests.test_histories import task_end_event, write_log


def test_injected_segment_ranks_first(spark):
    dim_exprs = [
        f"pmod(hash(id, {salt}), 6) AS {name}"
        for salt, name in enumerate(["counter_id", "region_id", "os"])
    ]
    baseline_df = spark.range(40_000).selectExpr(
        f"DATE '{day(0)}' + int(id % 2) AS event_date", *dim_exprs
    )
    injected_df = spark.range(300).selectExpr(f"DATE '{day(1)}'", "3", "NULL", "2")
    ranked_df = explain_change(
        baseline_df.withColumn("region_id", F.nullifzero("region_id")).unionAll(
            injected_df
        ),
        day(1),
    )
    top_rows = rows_of(
        ranked_df.filter("position = 1 AND score > 0"),
        "dimensions",
        "counter_id",
        "region_id",
        "os",
    )
    assert top_rows == [("counter_id,region_id,os", 3, None, 2)]
    assert explain_change(injected_df.toDF(*baseline_df.columns), day(1)).isEmpty()


@pytest.mark.parametrize("share, least", [(0, 1), (0.07, 7), (0.071, 8), (1, 100)])
def test_iceberg_cube_min_share_is_inclusive(spark, share, least):
    rows = [("x", None)] * 7 + [(None, 1)] * 60 + [("y", i) for i in range(33)]
    segments, totals = iceberg_cube(
        make_df(spark, "a string, b int", rows), ["a", "b"], {}, share
    )
    cells = [cell for a, b in rows for cell in ((1, a, None), (2, None, b), (3, a, b))]
    assert_same_rows(
        segments,
        [
            (*cell, cells.count(cell))
            for cell in set(cells)
            if cells.count(cell) >= least
        ],
    )
    assert totals == {"rows": 100}


def unpruned_change_points(values: np.ndarray, penalty: float) -> list[int]:
    best = [(-penalty, 0, [])]
    for end in range(1, len(values) + 1):
        errors = (np.var(values[start:end]) * (end - start) for start in range(end))
        splits = zip(best, errors, itertools.count())
        candidates = (
            (round(cost + error + penalty, 9), n + 1, [*starts, start])
            for (cost, n, starts), error, start in splits
        )
        best.append(min(candidates))
    return best[-1][2][1:]


@pytest.mark.parametrize("penalty", [0, Fraction(1, 2), Fraction(2, 3), 1, 2])
def test_ties_prefer_fewer_then_earlier_change_points(penalty):
    def compute_cost(values, points):
        segments = [
            values[start:end]
            for start, end in itertools.pairwise([0, *points, len(values)])
        ]
        return sum(
            sum(v * v for v in seg) - Fraction(sum(seg) ** 2, len(seg))
            for seg in segments
        ) + penalty * len(points)

    candidates = [
        points
        for count in range(6)
        for points in itertools.combinations(range(1, 6), count)
    ]
    for values in itertools.product(range(3), repeat=6):
        expected = min(
            candidates, key=lambda points, values=values: compute_cost(values, points)
        )
        assert find_change_points(np.array(values, float), float(penalty)) == list(
            expected
        )


@pytest.mark.parametrize("seed", range(8))
def test_pruned_search_matches_unpruned_search(seed):
    rng = np.random.default_rng(seed)
    drift = np.arange(120) * 0.01 * (seed % 2)
    values = (
        rng.normal(size=6).repeat(20) + rng.normal(0, 0.1 * seed + 0.05, 120) + drift
    )
    for strength in (0.05, 1.5):
        penalty = noise_penalty(values, strength)
        assert find_change_points(values, penalty) == unpruned_change_points(
            values, penalty
        )


@pytest.mark.parametrize("noise", [0, 0.2])
def test_long_series_with_one_step_has_one_change_point(noise):
    values = np.repeat([1.0, 5.0], 20_000) + np.random.default_rng(0).normal(
        0, noise, 40_000
    )
    assert find_change_points(values, noise_penalty(values, 1.5)) == [20_000]


def test_loop_phases_detects_step_changes_and_ignores_noise(spark):
    noise = np.random.default_rng(1).lognormal(0, 0.1, 300)
    levels = np.repeat([100, 400, 150], [120, 30, 150])
    durations_by_app = {
        "steps": levels * noise,
        "noise": 200 * noise,
        "even": [7] * 9,
        "one": [3],
    }
    logs_by_app = {
        app: [
            line
            for n, ms in enumerate(durations)
            for line in job(n, 0, int(ms), f"pass_2_{2 * n:03d}")
        ]
        for app, durations in durations_by_app.items()
    }
    actual = rows_of(
        loops.loop_phases(make_logs_df(spark, **logs_by_app)),
        "app",
        "phase",
        "first_iteration",
        "last_iteration",
    )
    step_phases = [("steps", 1, 0, 238), ("steps", 2, 240, 298), ("steps", 3, 300, 598)]
    assert_same_rows(
        actual,
        [*step_phases, ("noise", 1, 0, 598), ("even", 1, 0, 16), ("one", 1, 0, 0)],
    )


def test_loop_phases_match_optimal_segmentation(spark, data_dir):
    expected = []
    iterations = sorted(sql_rows(data_dir, definitions.LOOP_ITERATIONS))
    for loop_key, loop_rows in itertools.groupby(iterations, lambda row: row[:3]):
        iteration_numbers, durations = zip(
            *((number, ms) for *_, number, _, ms in loop_rows), strict=True
        )
        values = np.log1p(durations)
        mean_sq_diff = np.square(np.diff(values)).mean() if len(values) > 1 else 0
        bounds = itertools.pairwise(
            [
                0,
                *unpruned_change_points(
                    values, 1.5 * math.log(len(values)) * mean_sq_diff
                ),
                len(values),
            ]
        )
        for phase, (start, end) in enumerate(bounds, 1):
            mean_ms = sum(durations[start:end]) / (end - start)
            expected.append(
                (
                    *loop_key,
                    phase,
                    iteration_numbers[start],
                    iteration_numbers[end - 1],
                    end - start,
                    mean_ms,
                )
            )
    assert_same_rows(queries.loop_phases(spark, data_dir), expected)


def test_run_regression_compares_each_run_with_previous_run(spark, tmp_path):
    def write_run_log(app, start_time, properties, *lines):
        startup_events = [
            event("ApplicationStart", {"App Name": "nightly", "Timestamp": start_time})
        ]
        startup_events += (
            []
            if properties is None
            else [event("EnvironmentUpdate", {"Spark Properties": properties})]
        )
        write_log(tmp_path / "logs", app, 1, "\n".join([*startup_events, *lines]))

    job_start = event(
        "JobStart",
        {"Job ID": 5, "Stage IDs": [0], "Properties": {"spark.jobGroup.id": "join"}},
    )
    write_run_log(
        "z",
        1,
        {"memory": "1g", "same": "x", "Gone": "1"},
        *job(0, 0, 100, "join"),
        *job(1, 0, 7, "dropped"),
    )
    extra_events = [job_start, task_end_event(0, written=9), task_end_event(3)]
    write_run_log(
        "a",
        2,
        {"memory": "1024m", "same": "x", "new": ""},
        *job(0, 0, 250, "join"),
        *extra_events,
    )
    write_run_log("b", 2, None, *job(0, 0, None))
    command = [
        "run-regression",
        f"--folder={tmp_path}/logs",
        f"--output={tmp_path}/out",
    ]
    assert cli.execute(spark, cli.parse_args(command)) == 0
    expected = [
        ("a", "join", "nightly", "z", 250, 100, 2.5, 9, 0, 0, 0, "Gone,memory,new"),
        ("a", "dropped", "nightly", "z", None, 7, None, 0, 0, 0, 0, "Gone,memory,new"),
        ("b", "join", "nightly", "a", None, 250, None, 0, 9, 0, 0, None),
        ("b", None, "nightly", "a", None, None, None, 0, 0, 0, 0, None),
    ]
    assert_same_rows(read_output(spark, f"{tmp_path}/out"), expected)
