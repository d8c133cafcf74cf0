"""Tests for reading event log directories and diagnosing runs. Hand-written log lines are synthetic."""

import gzip
import json
import os
import random
import subprocess
import sys
from pathlib import Path

import pytest

from clicklens.runs import jobs, loops, overheads, storage, tasks
from clicklens.runs.diagnosis import diagnose_slow_runs
from clicklens.runs.progress import LogTailer, summarise_progress
from clicklens.sources import schemas
from clicklens.sources.event_logs import read_log_folders
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    make_df,
    rows_of,
    shared_data_dir,
    stop_before_commit,
)


def event(event_type, fields):
    return json.dumps({"Event": f"SparkListener{event_type}", **fields})


def block_update_event(size):
    return event(
        "BlockUpdated",
        {"Block Updated Info": {"Block ID": "rdd_7_0", "Memory Size": size}},
    )


def job(job_id, start_ms, end_ms, job_group=None):
    fields = {
        "Job ID": job_id,
        "Submission Time": start_ms,
        "Properties": {"spark.jobGroup.id": job_group},
    }
    end_events = (
        []
        if end_ms is None
        else [event("JobEnd", {"Job ID": job_id, "Completion Time": end_ms})]
    )
    return [event("JobStart", fields), *end_events]


def task_end_event(reason, stack_trace=None, ms=0):
    outcome = {
        "Stage ID": 1,
        "Task End Reason": {"Reason": reason, "Full Stack Trace": stack_trace},
    }
    return event(
        "TaskEnd", {**outcome, "Task Info": {"Launch Time": 0, "Finish Time": ms}}
    )


def make_logs_df(spark, **lines_by_app):
    rows = [
        (f"eventlog_v2_{app}/events_1", line)
        for app, lines in lines_by_app.items()
        for line in lines
    ]
    return make_df(
        spark,
        schemas.LOG_LINES,
        [(line_number, *row) for line_number, row in enumerate(rows)],
    )


def test_rolled_files_are_read_in_numeric_order(spark, tmp_path):
    app_dir = tmp_path / "eventlog_v2_app-1"
    app_dir.mkdir()
    (app_dir / "appstatus_app-1.inprogress").touch()
    (app_dir / "events_9_app-1").write_text(
        f"{block_update_event(10)}\n{block_update_event(90)}\n"
    )
    (app_dir / "events_10_app-1").write_text(
        f"{block_update_event(30)}\n{block_update_event(999)[:-1]}"
    )
    usage_df = storage.cached_storage_usage(read_log_folders(spark, str(tmp_path)))
    assert rows_of(usage_df) == [("app-1", 7, 1, 30, 0, 90)]


def test_real_event_log_reports_pipeline_steps(spark, tmp_path):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    log_conf = {
        "enabled": "true",
        "dir": log_dir,
        "compress": "false",
        "rolling.enabled": "true",
    }
    command = [
        sys.executable,
        "-m",
        "clicklens",
        "taxi-wide",
        "--output",
        str(tmp_path / "out"),
    ]
    command += [
        "--trips",
        f"{shared_data_dir('sf0.001')}/taxi_trips.parquet",
        "--conf",
        "spark.master=local[2]",
    ]
    command += [
        f"--conf=spark.eventLog.{key}={value}" for key, value in log_conf.items()
    ]
    subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        check=True,
        capture_output=True,
        timeout=300,
    )

    logs_df = read_log_folders(spark, str(log_dir))
    summary = {
        group: rest
        for group, *rest in rows_of(
            tasks.event_log_summary(logs_df), "job_group", "input_records"
        )
    }
    trip_count = spark.read.parquet(
        f"{shared_data_dir('sf0.001')}/taxi_trips.parquet"
    ).count()
    assert {"inflate_and_widen", "self_join", "aggregate_and_sort"} <= summary.keys()
    assert summary["inflate_and_widen"] == [trip_count]
    assert set(rows_of(jobs.job_timeline(logs_df), "result")) == {("JobSucceeded",)}
    assert max(rows_of(jobs.job_critical_path(logs_df), "depth")) > (1,)
    assert rows_of(tasks.compare_run_settings(logs_df), "app_name", "runs") == [
        ("clicklens taxi-wide", 1)
    ]


def test_diagnosis_identifies_each_injected_bottleneck(spark):
    megabyte = 2**20

    def make_task(run_ms, read_bytes=megabyte, written_bytes=0, spilled_bytes=0):
        metrics = {
            "Executor Run Time": run_ms,
            "Disk Bytes Spilled": spilled_bytes,
            "Shuffle Read Metrics": {"Remote Bytes Read": read_bytes},
            "Shuffle Write Metrics": {"Shuffle Bytes Written": written_bytes},
        }
        outcome = {
            "Stage ID": 4,
            "Stage Attempt ID": 0,
            "Task End Reason": {"Reason": "Success"},
        }
        return "TaskEnd", {**outcome, "Task Metrics": metrics}

    slow_runs = {
        "skew": [make_task(1_000)] * 9 + [make_task(50_000)],
        "inflation": [make_task(9_000, written_bytes=50 * megabyte)] * 10,
        "spill": [make_task(9_000, spilled_bytes=5 * megabyte)] * 10,
        "too_few_partitions": [make_task(9_000, read_bytes=900 * megabyte)] * 2,
        "unclear": [make_task(9_000)] * 10,
    }
    baseline_runs = {
        f"usual{i}": [make_task(1_000)] * 9 + [make_task(9_000)] for i in range(6)
    }
    lines = []
    for app, task_events in (slow_runs | baseline_runs).items():
        start_event = ("ApplicationStart", {"App Name": "nightly", "Timestamp": 0})
        env_event = (
            "EnvironmentUpdate",
            {"Spark Properties": {"spark.executor.memory": "512m"}},
        )
        end_event = (
            "ApplicationEnd",
            {"Timestamp": 60_000 if app in slow_runs else 10_000},
        )
        for event_type, fields in [start_event, env_event, *task_events, end_event]:
            lines.append(
                (len(lines), f"eventlog_v2_{app}/events_1", event(event_type, fields))
            )

    diagnosis_df = diagnose_slow_runs(make_df(spark, schemas.LOG_LINES, lines))
    assert_same_rows(
        diagnosis_df.select("app", "bottleneck"), [(name, name) for name in slow_runs]
    )
    suggestion = rows_of(
        diagnosis_df.filter("app = 'spill'"),
        "worst_stage_id",
        "setting",
        "current_value",
        "skew_ms",
    )
    assert suggestion == [(4, "spark.executor.memory", "512m", 0)]
    assert rows_of(diagnosis_df.filter("app = 'skew'"), "skew_ms", "spill_ms") == [
        (49_000, 0)
    ]


def test_diagnosis_distinguishes_killed_retried_and_noisy_runs(spark):
    def make_run(*events, end_ms=600_000):
        end_events = [event("ApplicationEnd", {"Timestamp": end_ms})] if end_ms else []
        return [
            event("ApplicationStart", {"App Name": "nightly", "Timestamp": 0}),
            *events,
            *end_events,
        ]

    def success_event(ms):
        outcome = {"Stage ID": 1, "Task End Reason": {"Reason": "Success"}}
        return event("TaskEnd", {**outcome, "Task Metrics": {"Executor Run Time": ms}})

    rng = random.Random(0)
    diagnosis_df = diagnose_slow_runs(
        make_logs_df(
            spark,
            killed=make_run(
                *[success_event(1_000)] * 9,
                success_event(40_000),
                *job(0, 45_000, None),
                end_ms=None,
            ),
            retried=make_run(
                *[success_event(1_000)] * 10,
                *[task_end_event("ExecutorLostFailure", ms=90_000)] * 3,
            ),
            noisy=make_run(
                *(
                    success_event(int(1_000 * rng.lognormvariate(0, 0.7)))
                    for _ in range(300)
                )
            ),
        )
    )
    assert_same_rows(
        diagnosis_df.select(
            "app", "finished", "run_ms", "bottleneck", "failed_attempts_ms"
        ),
        [
            ("killed", False, 45_000, "skew", 0),
            ("retried", True, 600_000, "failed_attempts", 90_000),
            ("noisy", True, 600_000, "unclear", 0),
        ],
    )


def test_idle_time_excludes_gaps_covered_by_overlapping_job(spark):
    long_job = job(0, 0, 200_000)
    overlapping_job = job(1, 70_000, 71_000)
    unfinished_job = job(4, 900_000, None)
    busy_events = [
        *long_job,
        *overlapping_job,
        *job(2, 203_000, 204_000),
        *job(3, 211_000, 250_000),
        *unfinished_job,
    ]
    idle_df = overheads.idle_between_jobs(
        make_logs_df(spark, busy=busy_events, instant=job(0, 5, 5))
    )
    assert_same_rows(
        idle_df,
        [
            ("busy", 4, 250_000, 10_000, 7_000, 3, 0.04),
            ("instant", 1, 0, 0, 0, None, None),
        ],
    )


@pytest.mark.usefixtures("tiny_pieces")
def test_loop_trends_report_increasing_iteration_duration(spark):
    lines = [
        *job(100, 0, 5, "load_1"),
        *job(101, 0, 5, "report"),
        *job(102, 0, 5),
        *job(103, 0, 5, "x_" + "9" * 30),
    ]
    for iteration in range(1, 13):
        start_ms = 1_000 * iteration
        lines += job(2 * iteration, start_ms, start_ms + 5, f"sweep_{iteration}")
        lines += job(
            2 * iteration + 1,
            start_ms + 6,
            start_ms + 10 * iteration,
            f"sweep_{iteration}",
        )
    expected = [
        ("app", "sweep", 12, 24, 780, 10, 120, 10.0, 65.0),
        ("app", "load", 1, 1, 5, 5, 5, None, 5.0),
    ]
    assert_same_rows(loops.loop_trends(make_logs_df(spark, app=lines)), expected)


def test_failure_messages_differing_only_in_numbers_are_grouped(spark):
    def oom_event(size):
        return task_end_event(
            "ExceptionFailure", f"no room for {size} bytes\n\tat Step{size}", ms=size
        )

    app_a_events = [
        oom_event(1),
        task_end_event("Success", ms=9),
        task_end_event("FetchFailed", ms=-4),
    ]
    causes_df = overheads.task_failure_causes(
        make_logs_df(spark, a=app_a_events, b=[oom_event(20), oom_event(300)])
    )
    expected = [
        ("ExceptionFailure", "no room for # bytes", 3, 2, 2, 321, "b"),
        ("FetchFailed", None, 1, 1, 1, 0, "a"),
    ]
    assert_same_rows(causes_df, expected)


def test_tailer_handles_appends_rollover_crashes_and_compaction(spark, tmp_path):
    log_dir = tmp_path / "logs"
    app_dir = tmp_path / "logs" / "eventlog_v2_app 1+%41"
    app_dir.mkdir(parents=True)

    def make_tailer():
        return LogTailer(spark, str(tmp_path / "out"))

    def append_log(filename, text):
        with open(app_dir / filename, "a") as file:
            file.write(text)

    def get_progress():
        return rows_of(make_tailer().result(), "tasks", "failed_tasks", "finished")

    assert make_tailer().poll(str(log_dir)) == 0 and get_progress() == []
    failure_event = task_end_event("FetchFailed")
    append_log("events_1", f"{task_end_event('Success')}\n{failure_event[:30]}")
    (log_dir / "notes.txt").write_text("not a log")
    assert make_tailer().poll(str(log_dir)) == 2 and get_progress() == [(1, 0, False)]
    assert make_tailer().poll(str(log_dir)) == 0

    append_log("events_1", f"{failure_event[30:]}\n")
    append_log(
        "events_2", f"{task_end_event('Success')}\n{event('ApplicationEnd', {})}\n"
    )
    with stop_before_commit(2), pytest.raises(SimulatedCrash):
        make_tailer().poll(str(log_dir), count=1)
    assert get_progress() == [(2, 1, False)]
    assert make_tailer().poll(str(log_dir), count=1) == 1 and get_progress() == [
        (3, 1, True)
    ]
    assert_same_rows(
        make_tailer().result(),
        summarise_progress(read_log_folders(spark, str(log_dir))),
    )

    (app_dir / "events_1").rename(app_dir / "events_1.compact")
    assert make_tailer().poll(str(log_dir)) == 1 and get_progress() == [(3, 1, True)]
    fresh_tailer = LogTailer(spark, str(tmp_path / "late"))
    fresh_tailer.poll(str(log_dir))
    assert_same_rows(fresh_tailer.result(), make_tailer().result())


def test_tailer_does_not_reopen_rolled_files(spark, tmp_path):
    app_dir = tmp_path / "logs" / "eventlog_v2_app"
    app_dir.mkdir(parents=True)
    rolled_file = app_dir / "events_1.gz"
    tailer = LogTailer(spark, str(tmp_path / "out"))
    rolled_file.write_bytes(gzip.compress(task_end_event("Success").encode()))
    tailer.poll(str(app_dir.parent))

    # Corrupt the file but preserve its size and mtime, so any attempt to reread it fails.
    original_stat = rolled_file.stat()
    rolled_file.write_bytes(b"x" * original_stat.st_size)
    os.utime(rolled_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    (app_dir / "events_2").write_text(task_end_event("Success"))
    assert tailer.poll(str(app_dir.parent)) == 1
    assert rows_of(tailer.result(), "app", "tasks") == [("app", 2)]
