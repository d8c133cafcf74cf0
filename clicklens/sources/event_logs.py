"""Parse Spark's rolling JSON event logs into one narrow table per event type.

All functions but ``read_log_folders`` take log lines: ``line_id``, which increases within an
application, ``file_path`` and ``line``. Job, stage and task ids are unique only within an
``app``. Each event type is parsed with a minimal schema, and only from lines that contain its name.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators.shaping import with_column_evaluated_once
from clicklens.sources.text import read_lines

_OFFSET_BITS = 40

TASK_END_FIELDS = """
    `Stage ID` bigint, `Stage Attempt ID` bigint,
    `Task End Reason` struct<Reason: string>,
    `Task Info` struct<`Task ID`: bigint, `Executor ID`: string, `Launch Time`: bigint, `Finish Time`: bigint>,
    `Task Metrics` struct<
        `Executor Run Time`: bigint, `JVM GC Time`: bigint, `Disk Bytes Spilled`: bigint,
        `Input Metrics`: struct<`Bytes Read`: bigint, `Records Read`: bigint>,
        `Shuffle Read Metrics`: struct<`Local Bytes Read`: bigint, `Remote Bytes Read`: bigint>,
        `Shuffle Write Metrics`: struct<`Shuffle Bytes Written`: bigint>>
"""
_TASK_FAILURE_FIELDS = """
    `Stage ID` bigint, `Task End Reason` struct<Reason: string, `Full Stack Trace`: string>,
    `Task Info` struct<`Launch Time`: bigint, `Finish Time`: bigint>
"""
_JOB_START_FIELDS = """
    `Job ID` bigint, `Submission Time` bigint, `Stage IDs` array<bigint>,
    `Stage Infos` array<struct<`Stage ID`: bigint, `Parent IDs`: array<bigint>>>,
    Properties struct<`spark.jobGroup.id`: string>
"""
_JOB_END_FIELDS = (
    "`Job ID` bigint, `Completion Time` bigint, `Job Result` struct<Result: string>"
)
_STAGE_FIELDS = "`Stage Info` struct<`Stage ID`: bigint, `Submission Time`: bigint, `Completion Time`: bigint>"
_PARENT_FIELDS = """
    `Stage Infos` array<struct<`Stage ID`: bigint, `Parent IDs`: array<bigint>>>,
    `Stage Info` struct<`Stage ID`: bigint, `Parent IDs`: array<bigint>>
"""
_BLOCK_FIELDS = """
    `Block Updated Info` struct<
        `Block Manager ID`: struct<`Executor ID`: string>,
        `Block ID`: string, `Memory Size`: bigint, `Disk Size`: bigint>
"""
_TIME_FIELDS = """
    `Submission Time` bigint, `Completion Time` bigint, `Task Info` struct<`Launch Time`: bigint, `Finish Time`: bigint>
"""
_APPLICATION_FIELDS = """
    `App Name` string, Timestamp bigint,
    `Spark Properties` struct<
        `spark.executor.memory`: string,
        `spark.sql.shuffle.partitions`: string,
        `spark.sql.autoBroadcastJoinThreshold`: string>
"""


def extract_roll_index(path_col: str) -> Column:
    """Extract the index of a rolling log file. A compacted file has the index of the last file it replaces."""
    index = F.regexp_extract(
        F.substring_index(path_col, "/", -1), "[0-9]+", 0
    ).try_cast("long")
    return F.coalesce(index, F.lit(0))


def is_compacted(path_col: str) -> Column:
    """Check for a History Server compacted file, which holds only the live events of all files up to its index."""
    return F.col(path_col).endswith(".compact")


def read_log_folders(
    spark: SparkSession, path: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Read the ``eventlog_v2_<app>/events_<n>_<app>`` files under ``path``, with ``line_id`` ordered by ``n``."""
    line_id = F.shiftleft(extract_roll_index("file_name"), _OFFSET_BITS) + F.col(
        "line_id"
    )
    return read_lines(spark, path, only).select(
        line_id.alias("line_id"), "file_path", "line"
    )


def extract_app_id(path_col: str) -> Column:
    """Extract the application id from a file path; null for files outside an application directory."""
    return F.nullif(F.regexp_extract(path_col, "eventlog_v2_([^/]*)/", 1), F.lit(""))


def _parse_json_lines(lines: DataFrame, fields: str) -> DataFrame:
    """Add ``app`` and the parsed ``objects`` array, which has exactly one element unless the line is invalid.

    Parsing a line as the only element of an array also rejects anything after its closing brace.
    """
    line = F.col("line")
    options = {"allowSingleQuotes": "false"}
    objects = F.from_json(
        F.concat(F.lit("["), line, F.lit("]")),
        f"array<struct<Event string, {fields}>>",
        options,
    )
    should_parse = F.isnotnull("app") & line.rlike(r"\A\s*\{")
    app_lines = lines.select(
        extract_app_id("file_path").alias("app"), "file_path", "line_id", "line"
    )
    return with_column_evaluated_once(
        app_lines, "objects", F.when(should_parse, objects)
    )


def _with_event_kind(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn(
        "kind", F.regexp_extract("Event", r"(?s)\ASparkListener(.*)", 1)
    ).drop("Event")


def events(lines: DataFrame, fields: str, *event_types: str) -> DataFrame:
    """Return ``app``, ``file_path``, ``line_id``, ``kind`` and ``fields`` for the given event types (default: all).

    Lines without an application and lines that are not one complete JSON object are skipped.
    """
    if event_types:
        lines = lines.filter(
            reduce(
                operator.or_,
                (
                    F.col("line").contains(f"SparkListener{event_type}")
                    for event_type in event_types
                ),
            )
        )
    valid_lines = _parse_json_lines(lines, fields).filter(F.array_size("objects") == 1)
    parsed_events = _with_event_kind(
        valid_lines.select("app", "file_path", "line_id", F.inline("objects"))
    )
    return (
        parsed_events.filter(F.col("kind").isin(*event_types))
        if event_types
        else parsed_events
    )


def events_and_skipped(lines: DataFrame, fields: str) -> DataFrame:
    """Return ``events`` of all types, plus a row for each invalid line with its raw text in ``skipped``."""
    is_valid = F.array_size("objects").eqNullSafe(1)
    skipped = F.when(~is_valid, F.col("line")).alias("skipped")
    event = F.when(is_valid, F.col("objects"))
    parsed = _parse_json_lines(lines, fields)
    return _with_event_kind(
        parsed.select("app", "file_path", "line_id", skipped, F.inline_outer(event))
    )


def _metric_or_zero(field_path: str) -> Column:
    return F.coalesce(F.col(field_path), F.lit(0))


def task_columns() -> list[Column]:
    """Return the flattened task columns. Missing metrics default to 0, but a missing run time stays null."""
    reason = F.col("Task End Reason.Reason")
    shuffle_read = "Task Metrics.Shuffle Read Metrics"
    return [
        F.col("Stage ID").alias("stage_id"),
        F.col("Stage Attempt ID").alias("stage_attempt"),
        F.col("Task Info.Task ID").alias("task_id"),
        F.col("Task Info.Executor ID").alias("executor_id"),
        reason.alias("reason"),
        (~reason.eqNullSafe("Success")).alias("failed"),
        F.col("Task Metrics.Executor Run Time").alias("run_ms"),
        F.col("Task Info.Launch Time").alias("launched_ms"),
        F.coalesce(
            F.col("Task Info.Finish Time") - F.col("Task Info.Launch Time"), F.lit(0)
        ).alias("busy_ms"),
        _metric_or_zero("Task Metrics.JVM GC Time").alias("gc_ms"),
        _metric_or_zero("Task Metrics.Disk Bytes Spilled").alias("spill_bytes"),
        _metric_or_zero("Task Metrics.Input Metrics.Bytes Read").alias("input_bytes"),
        _metric_or_zero("Task Metrics.Input Metrics.Records Read").alias(
            "input_records"
        ),
        (
            _metric_or_zero(f"{shuffle_read}.Local Bytes Read")
            + _metric_or_zero(f"{shuffle_read}.Remote Bytes Read")
        ).alias("shuffle_read_bytes"),
        _metric_or_zero(
            "Task Metrics.Shuffle Write Metrics.Shuffle Bytes Written"
        ).alias("shuffle_write_bytes"),
    ]


def task_ends(lines: DataFrame) -> DataFrame:
    """Return one row per finished task attempt, including failed attempts."""
    return events(lines, TASK_END_FIELDS, "TaskEnd").select("app", *task_columns())


def task_failures(lines: DataFrame) -> DataFrame:
    """Return one row per unsuccessful task attempt. A missing or negative duration becomes 0."""
    reason = F.col("Task End Reason.Reason")
    failed_tasks = events(lines, _TASK_FAILURE_FIELDS, "TaskEnd").filter(
        ~reason.eqNullSafe("Success")
    )
    return failed_tasks.select(
        "app",
        F.col("Stage ID").alias("stage_id"),
        reason.alias("reason"),
        F.col("Task End Reason.Full Stack Trace").alias("stack_trace"),
        F.greatest(
            F.col("Task Info.Finish Time") - F.col("Task Info.Launch Time"), F.lit(0)
        ).alias("lost_ms"),
    )


def job_starts(lines: DataFrame) -> DataFrame:
    return events(lines, _JOB_START_FIELDS, "JobStart").select(
        "app",
        "line_id",
        F.col("Job ID").alias("job_id"),
        F.col("Properties.`spark.jobGroup.id`").alias("job_group"),
        F.col("Submission Time").alias("submitted_ms"),
        F.array_distinct(F.array_compact("Stage IDs")).alias("stage_ids"),
        F.col("Stage Infos")
        .cast("array<struct<stage_id: bigint, parents: array<bigint>>>")
        .alias("stage_infos"),
    )


def job_ends(lines: DataFrame) -> DataFrame:
    return events(lines, _JOB_END_FIELDS, "JobEnd").select(
        "app",
        "line_id",
        F.col("Job ID").alias("job_id"),
        F.col("Completion Time").alias("completed_ms"),
        F.col("Job Result.Result").alias("result"),
    )


def stage_completions(lines: DataFrame) -> DataFrame:
    """Return one row per finished stage attempt. A missing or negative duration becomes 0."""
    elapsed = F.col("Stage Info.Completion Time") - F.col("Stage Info.Submission Time")
    return events(lines, _STAGE_FIELDS, "StageCompleted").select(
        "app",
        F.col("Stage Info.Stage ID").alias("stage_id"),
        F.greatest(elapsed, F.lit(0)).alias("stage_ms"),
    )


def stage_parents(lines: DataFrame) -> DataFrame:
    """Return (``stage_id``, ``parent_id``) edges from job starts and stage completions. Roots have a null parent."""
    stage_infos = F.when(F.col("kind") == "JobStart", F.col("Stage Infos")).otherwise(
        F.array("Stage Info")
    )
    stages = events(lines, _PARENT_FIELDS, "JobStart", "StageCompleted").select(
        "app", F.inline(stage_infos)
    )
    edges = stages.select(
        "app",
        F.col("Stage ID").alias("stage_id"),
        F.explode_outer("Parent IDs").alias("parent_id"),
    )
    return edges.filter(F.isnotnull("stage_id"))


def cached_block_updates(lines: DataFrame) -> DataFrame:
    """Return the updated sizes of cached RDD blocks, excluding broadcast and other blocks."""
    block_id = F.col("Block Updated Info.Block ID")
    updates = events(lines, _BLOCK_FIELDS, "BlockUpdated").filter(
        block_id.rlike(r"\Ardd_[0-9]+_[0-9]+\z")
    )
    return updates.select(
        "app",
        "line_id",
        F.split_part(block_id, F.lit("_"), F.lit(2))
        .try_cast("long")
        .alias("dataset_id"),
        block_id.alias("block_id"),
        F.col("Block Updated Info.Block Manager ID.Executor ID").alias("executor_id"),
        _metric_or_zero("Block Updated Info.Memory Size").alias("memory_bytes"),
        _metric_or_zero("Block Updated Info.Disk Size").alias("disk_bytes"),
    )


def _first_event(event_type: str, *columns: Column | str) -> Column:
    return F.min(F.when(F.col("kind") == event_type, F.struct("line_id", *columns)))


def run_settings(lines: DataFrame) -> DataFrame:
    """Return ``app_name``, ``start_ms`` and all key-value ``settings`` per application; null if never logged."""
    fields = (
        "`App Name` string, Timestamp bigint, `Spark Properties` map<string, string>"
    )
    entries = F.filter(
        F.map_entries("Spark Properties"), lambda entry: entry["value"].isNotNull()
    )
    env_update = _first_event(
        "EnvironmentUpdate", F.coalesce(entries, F.array()).alias("entries")
    )
    start = _first_event("ApplicationStart", "Timestamp", "App Name")
    runs = events(lines, fields, "ApplicationStart", "EnvironmentUpdate").groupBy("app")
    return runs.agg(
        start["App Name"].alias("app_name"),
        start["Timestamp"].alias("start_ms"),
        env_update["entries"].alias("settings"),
    )


def _summarise_runs(app_events: DataFrame, *extra_aggs: Column) -> DataFrame:
    start = _first_event("ApplicationStart", "Timestamp", "App Name")
    end = _first_event("ApplicationEnd", "Timestamp")
    settings = _first_event("EnvironmentUpdate", "Spark Properties")["Spark Properties"]
    return app_events.groupBy("app").agg(
        start["App Name"].alias("app_name"),
        start["Timestamp"].alias("start_ms"),
        end["Timestamp"].alias("end_ms"),
        settings["spark.executor.memory"].alias("executor_memory"),
        settings["spark.sql.shuffle.partitions"].alias("shuffle_partitions"),
        settings["spark.sql.autoBroadcastJoinThreshold"].alias("broadcast_threshold"),
        *extra_aggs,
    )


def finished_runs(lines: DataFrame) -> DataFrame:
    """Return the name, run time and raw tuning settings of each application with both a start and an end event."""
    runs = _summarise_runs(
        events(
            lines,
            _APPLICATION_FIELDS,
            "ApplicationStart",
            "ApplicationEnd",
            "EnvironmentUpdate",
        )
    )
    return runs.withColumn("run_ms", F.col("end_ms") - F.col("start_ms")).filter(
        F.col("run_ms").isNotNull()
    )


def all_runs(lines: DataFrame) -> DataFrame:
    """Like ``finished_runs``, but include every application and add a ``finished`` flag.

    If the start or end is missing, the run time falls back to the earliest or latest event timestamp.
    """
    timestamp_cols = [
        "Timestamp",
        "Submission Time",
        "Completion Time",
        "Task Info.Launch Time",
        "Task Info.Finish Time",
    ]
    first_ms = F.min(F.least(*timestamp_cols)).alias("first_ms")
    last_ms = F.max(F.greatest(*timestamp_cols)).alias("last_ms")
    runs = _summarise_runs(
        events(lines, f"{_APPLICATION_FIELDS}, {_TIME_FIELDS}"), first_ms, last_ms
    )
    run_ms = F.coalesce("end_ms", "last_ms") - F.coalesce("start_ms", "first_ms")
    return runs.withColumns({"run_ms": run_ms, "finished": F.isnotnull("end_ms")})
