"""Check run, stage and visitor histories against hand-computed results. All log lines and hits are synthetic."""

import itertools
import os
import random

import pytest

from clicklens import cli
from clicklens.operators import graphs
from clicklens.operators.graphs import compute_reachable_totals
from clicklens.runs.history import RunHistory
from clicklens.runs.lineage import stage_lineage
from clicklens.runs.machines import slow_executors
from clicklens.visitors.history import visitor_history
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    at,
    make_df,
    make_hits_df,
    rows_of,
    stop_before_commit,
)
from tests.test_event_logs import event, make_logs_df

START_MS = int(at().timestamp() * 1000)


def task_end_event(
    stage_id, input_bytes=0, written=0, ms=1, executor="1", reason="Success"
):
    metrics = {
        "Executor Run Time": ms,
        "Input Metrics": {"Bytes Read": input_bytes},
        "Shuffle Write Metrics": {"Shuffle Bytes Written": written},
    }
    attempt = {
        "Stage ID": stage_id,
        "Stage Attempt ID": 0,
        "Task Info": {"Executor ID": executor},
    }
    return event(
        "TaskEnd",
        {**attempt, "Task End Reason": {"Reason": reason}, "Task Metrics": metrics},
    )


def job_start_event(parents_by_stage):
    stage_infos = [
        {"Stage ID": stage_id, "Parent IDs": parents}
        for stage_id, parents in parents_by_stage.items()
    ]
    return event("JobStart", {"Job ID": 0, "Stage Infos": stage_infos})


def write_log(log_dir, app, file_index, text):
    path = log_dir / f"eventlog_v2_{app}" / f"events_{file_index}_{app}"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    return path


def test_events_are_counted_once_across_log_appends_rollover_and_expiry(
    spark, tmp_path
):
    log_dir = tmp_path / "logs"
    history = RunHistory(spark, str(tmp_path / "history"))
    app_start = event(
        "ApplicationStart",
        {"App Name": "nightly", "User": "etl", "Timestamp": START_MS},
    )
    log_text = "\n".join(
        [
            app_start,
            event("JobStart", {"Job ID": 0, "Submission Time": START_MS}),
            task_end_event(0, 5),
            task_end_event(1, 7),
        ]
    )
    rolled_file = write_log(log_dir, "a", 9, log_text[:-10])
    loaded_file = write_log(log_dir, "b", 1, task_end_event(0, 3))
    assert history.load(str(log_dir)) == 2
    app_b_row = ("b", None, None, None, None, False, 0, 0, 1, 1, 3, 0)
    expected_partial = [
        ("a", "nightly", "etl", at(), None, False, 1, 0, 1, 1, 5, 1),
        app_b_row,
    ]
    assert_same_rows(history.table(), expected_partial)

    # Corrupt the file but preserve its size and mtime, so rereading it would change the results.
    original_stat = loaded_file.stat()
    loaded_file.write_text("x" * original_stat.st_size)
    os.utime(loaded_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    write_log(log_dir, "a", 9, log_text)
    with stop_before_commit(1), pytest.raises(SimulatedCrash):
        history.load(str(log_dir))
    assert_same_rows(history.table(), expected_partial)
    assert history.load(str(log_dir), count=1) == 1

    rolled_file.write_text("")
    failure = {
        "Job ID": 0,
        "Completion Time": START_MS + 40,
        "Job Result": {"Result": "JobFailed"},
    }
    end_events = [
        event("ApplicationEnd", {"Timestamp": START_MS + ms}) for ms in (50, 20)
    ]
    write_log(
        log_dir,
        "a",
        10,
        "\n".join(
            [
                event("JobEnd", failure),
                task_end_event(1, 7, reason="TaskKilled"),
                "{",
                *end_events,
            ]
        ),
    )
    assert history.load(str(log_dir)) == 1
    assert_same_rows(
        history.table(),
        [("a", "nightly", "etl", at(), 50, True, 1, 1, 2, 3, 19, 1), app_b_row],
    )
    assert_same_rows(history.table("jobs"), [("a", 0, None, at(), 40, "JobFailed")])
    stages = rows_of(
        history.table("stage_attempts"), "app", "stage_id", "tasks", "failed_tasks"
    )
    assert_same_rows(stages, [("a", 0, 1, 0), ("a", 1, 2, 1), ("b", 0, 1, 0)])
    assert rows_of(history.table("skipped_lines"), "line") == [("{",)]

    argv = [
        "run-history",
        "--folder",
        str(log_dir),
        "--output",
        str(tmp_path / "history"),
        "--table",
        "task_attempts",
    ]
    assert (
        cli.execute(spark, cli.parse_args(argv)) == 0
        and history.load(str(log_dir)) == 0
    )


def test_compacted_log_does_not_duplicate_loaded_events(spark, tmp_path):
    log_dir = tmp_path / "logs"
    history = RunHistory(spark, str(tmp_path / "history"))
    app_start = event(
        "ApplicationStart", {"App Name": "nightly", "Timestamp": START_MS}
    )
    segments = [
        [app_start, task_end_event(0, 1), task_end_event(1, 10), task_end_event(1, 10)],
        [task_end_event(1, 100)],
        [task_end_event(2, 1000)],
    ]
    # Of the two files that compaction replaces, preload neither for run a, one for b, and both for c.
    preloaded = [
        write_log(log_dir, app, i, "\n".join(segments[i - 1]))
        for app, i in (("b", 1), ("c", 1), ("c", 2))
    ]
    history.load(str(log_dir))

    for path in preloaded:
        path.write_text("")
    for app in "abc":
        latest = write_log(log_dir, app, 3, *segments[2])
        latest.with_name(f"events_2_{app}.compact").write_text(
            "\n".join([app_start, *segments[0][2:], *segments[1]])
        )
    assert history.load(str(log_dir), count=4) == 6
    expected = [
        ("a", "nightly", 4, 1120),
        ("b", "nightly", 5, 1121),
        ("c", "nightly", 5, 1121),
    ]
    assert_same_rows(
        rows_of(history.table(), "app", "app_name", "tasks", "input_bytes"), expected
    )


def test_stage_lineage_counts_shared_ancestor_input_once(spark):
    diamond_dag = [
        job_start_event({0: [3], 2: [0], 3: [0, 1]}),
        job_start_event({70: [2, 3, 70]}),
    ]
    task_events = [
        task_end_event(0, 100, 50),
        task_end_event(0, 900, reason="TaskKilled"),
        task_end_event(1, 5),
        task_end_event(3, 20),
        task_end_event(70, 0, 360),
    ]
    expected = [
        ("a", 0, 0, 100, 50, 100, 0.5),
        ("a", 2, 1, 0, 0, 100, 0.0),
        ("a", 3, 1, 20, 0, 120, 0.0),
        ("a", 70, 3, 0, 360, 120, 3.0),
        ("b", 2, 0, 0, 0, 0, None),
    ]
    assert_same_rows(
        stage_lineage(
            make_logs_df(
                spark, a=diamond_dag + task_events, b=[job_start_event({2: [0]})]
            )
        ),
        expected,
    )


def test_reachable_totals_match_brute_force_on_deep_graph_with_hub(spark, tiny_pieces):
    rng, nodes = random.Random(0), range(-70, 130)
    parents = {
        node: {max(-70, node - rng.randint(1, 4)) for _ in "ab"} | {-70}
        for node in nodes
    }
    reachable = {}
    for node in nodes:
        reachable[node] = {node}.union(
            *(reachable[parent] for parent in parents[node] - {node})
        )
    edges = make_df(
        spark,
        "source long, target long",
        [(node, parent) for node in nodes for parent in parents[node]],
    )
    totals = compute_reachable_totals(
        make_df(spark, "node long, weight long", [(node, node % 5) for node in nodes]),
        edges,
    )
    assert_same_rows(
        totals,
        [
            (node, len(ids) - 1, sum(n % 5 for n in ids))
            for node, ids in reachable.items()
        ],
    )


@pytest.mark.parametrize(
    "layers", [(2, 500, 1, 500), (128,) * 5], ids=["hub", "dense layers"]
)
def test_reachable_totals_do_not_materialize_all_node_pairs(spark, monkeypatch, layers):
    row_counts = []
    original_materialize = graphs.materialize_measured

    def materialize_spy(*args, **kwargs):
        df, metrics = original_materialize(*args, **kwargs)
        row_counts.append(df.count())
        return df, metrics

    monkeypatch.setattr(graphs, "materialize_measured", materialize_spy)
    offsets = list(itertools.accumulate(layers, initial=0))
    layer_nodes = [range(start, end) for start, end in itertools.pairwise(offsets)]
    edges = [
        edge
        for prev, curr in itertools.pairwise(layer_nodes)
        for edge in itertools.product(curr, prev)
    ]
    nodes = make_df(
        spark, "node long, weight long", [(node, 1) for node in range(offsets[-1])]
    )
    totals = compute_reachable_totals(
        nodes, make_df(spark, "source long, target long", edges)
    )
    assert_same_rows(
        totals,
        [
            (node, layer.start, layer.start + 1)
            for layer in layer_nodes
            for node in layer
        ],
    )
    assert max(row_counts) < offsets[-1] ** 2 / 64


def test_slow_executors_normalizes_run_time_by_input_size(spark):
    task_specs = [("1", 1_000, 1_000), ("2", 10, 10), ("3", 10, 30), ("3", 10, 50)]
    lines = [
        task_end_event(0, input_bytes, ms=ms, executor=executor)
        for executor, input_bytes, ms in task_specs
    ]
    ignored = [
        task_end_event(0, 0, ms=9),
        task_end_event(0, 1, ms=99, reason="TaskKilled"),
        task_end_event(1, 1, ms=99),
    ]
    expected = [("a", "1", 1, 1, 0.4), ("a", "2", 1, 1, 0.4), ("a", "3", 1, 2, 4.0)]
    assert_same_rows(slow_executors(make_logs_df(spark, a=lines + ignored)), expected)


def test_visitor_versions_span_days_and_recurring_state_starts_new_version(spark):
    states = [
        (at(0), 1),
        (at(1), None),
        (at(1), 2),
        (at(2), 1),
        (at(3), None),
        (at(days=1), None),
        (at(days=2), None),
    ]
    hits = [
        {"user_id": 0, "event_time": time, "region_id": region}
        for time, region in [*states, (at(1, 2), 1)]
    ]
    history_df = visitor_history(
        make_hits_df(spark, *hits, *hits, {"user_id": 0}, {"event_time": at()})
    )
    expected = [
        (1, 1, at(0), at(1), at(0)),
        (2, 2, at(1), at(2), at(1)),
        (3, 1, at(2), at(3), at(2)),
        (4, None, at(3), at(1, 2), at(days=2)),
        (5, 1, at(1, 2), None, at(1, 2)),
    ]
    assert_same_rows(
        rows_of(
            history_df, "version", "region_id", "valid_from", "valid_to", "last_seen"
        ),
        expected,
    )
