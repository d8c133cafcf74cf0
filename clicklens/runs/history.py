"""A persistent, typed history of application runs, loaded incrementally from their rolling event logs.

Each load writes the rows of its files, and the summaries of the affected runs, to a new folder. It then
records the files in a ledger, and only that commit makes the folder visible. An interrupted load therefore
neither loses nor duplicates data, and a load writes only the runs that changed, regardless of history size.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicklens.functions.aggregates import row_count, total
from clicklens.functions.times import utc_day
from clicklens.operators.joins import join_null_safe, size_aware_join
from clicklens.operators.merge import upsert
from clicklens.sources import event_logs, text
from clicklens.sources.outputs import new_version
from clicklens.sources.scratch import materialize, temporary_copies
from clicklens.sources.tables import read_folders, write_parquet
from clicklens.sources.versioned import VersionedTable

# Files per commit, which limits the work lost when a load is interrupted.
FILES_PER_LOAD = 2_000

_FILE_STATE_COLUMNS = ["file_path", "size", "modified"]
_LEDGER_SCHEMA = "file_path string, size bigint, modified timestamp, app string, load string, day date"
_LINE_FIELDS = "app string, file_path string, line_id bigint"
_METRIC_COLUMNS = [
    "run_ms",
    "gc_ms",
    "input_bytes",
    "shuffle_read_bytes",
    "shuffle_write_bytes",
    "spill_bytes",
]
_METRIC_FIELDS = ", ".join(f"{name} bigint" for name in _METRIC_COLUMNS)

# Rows in these tables are replaced per file; rows in _RUN_TABLES are replaced per run.
_FILE_TABLES = {
    "skipped_lines": f"{_LINE_FIELDS}, line string",
    "task_attempts": f"""{_LINE_FIELDS}, stage_id bigint, stage_attempt bigint, task_id bigint, executor_id string,
        reason string, failed boolean, launched_at timestamp, busy_ms bigint, input_records bigint, {_METRIC_FIELDS}""",
    "milestones": f"""{_LINE_FIELDS}, kind string, job_id bigint, stage_id bigint, stage_attempt bigint, name string,
        user_name string, outcome string, start_ms bigint, end_ms bigint""",
}
_RUN_TABLES = {
    "jobs": "app string, job_id bigint, job_group string, submitted_at timestamp, duration_ms bigint, result string",
    "stage_attempts": f"""app string, stage_id bigint, stage_attempt bigint, submitted_at timestamp, duration_ms bigint,
        failure_reason string, completed boolean, tasks bigint, failed_tasks bigint, {_METRIC_FIELDS}""",
    "runs": """app string, app_name string, user_name string, started_at timestamp, duration_ms bigint,
        finished boolean, jobs bigint, failed_jobs bigint, stage_attempts bigint, tasks bigint, input_bytes bigint,
        skipped_lines bigint""",
}
TABLES = {**_RUN_TABLES, **_FILE_TABLES}

_LIFECYCLE_EVENTS = [
    "ApplicationStart",
    "ApplicationEnd",
    "JobStart",
    "JobEnd",
    "StageCompleted",
]
_EVENT_FIELDS = f"""{event_logs.TASK_END_FIELDS},
    `App Name` string, User string, Timestamp bigint,
    `Job ID` bigint, `Submission Time` bigint, `Completion Time` bigint, `Job Result` struct<Result: string>,
    Properties struct<`spark.jobGroup.id`: string>,
    `Stage Info` struct<`Stage ID`: bigint, `Stage Attempt ID`: bigint, `Submission Time`: bigint,
        `Completion Time`: bigint, `Failure Reason`: string>
"""


def _build_file_tables(parsed: DataFrame) -> dict[str, DataFrame]:
    def select_by_kind(**fields: str) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("kind") == kind, F.col(field))
                for kind, field in fields.items()
            )
        )

    source_columns = ["app", "file_path", "line_id"]
    stage = "Stage Info"
    tasks = parsed.filter(F.col("kind") == "TaskEnd").select(
        *source_columns, *event_logs.task_columns()
    )
    start = select_by_kind(
        ApplicationStart="Timestamp",
        JobStart="Submission Time",
        StageCompleted=f"{stage}.Submission Time",
    )
    end = select_by_kind(
        ApplicationEnd="Timestamp",
        JobEnd="Completion Time",
        StageCompleted=f"{stage}.Completion Time",
    )
    lifecycle_events = parsed.filter(F.col("kind").isin(_LIFECYCLE_EVENTS)).select(
        *source_columns,
        "kind",
        select_by_kind(JobStart="Job ID", JobEnd="Job ID").alias("job_id"),
        F.col(f"{stage}.Stage ID").alias("stage_id"),
        F.col(f"{stage}.Stage Attempt ID").alias("stage_attempt"),
        select_by_kind(
            ApplicationStart="App Name", JobStart="Properties.`spark.jobGroup.id`"
        ).alias("name"),
        F.col("User").alias("user_name"),
        select_by_kind(
            JobEnd="Job Result.Result", StageCompleted=f"{stage}.Failure Reason"
        ).alias("outcome"),
        start.alias("start_ms"),
        end.alias("end_ms"),
    )
    return {
        "skipped_lines": parsed.filter(F.isnotnull("skipped")).withColumnRenamed(
            "skipped", "line"
        ),
        "task_attempts": tasks.withColumn(
            "launched_at", F.timestamp_millis("launched_ms")
        ),
        "milestones": lifecycle_events,
    }


def _deduplicate_compacted_rows(
    new_rows: DataFrame, existing_rows: DataFrame
) -> DataFrame:
    """Drop the rows in ``new_rows`` that come from a compacted file and duplicate rows of a file it replaces."""
    dedup_keys = [
        name for name in new_rows.columns if name not in ("file_path", "line_id")
    ]
    is_compacted = event_logs.is_compacted("file_path")
    file_order = 2 * event_logs.extract_roll_index("file_path") + is_compacted.cast(
        "long"
    )
    compacted = new_rows.filter(is_compacted & F.isnotnull("app"))
    affected_run_rows = size_aware_join(
        new_rows.unionByName(existing_rows),
        compacted.select("app").distinct(),
        ["app"],
        "left_semi",
    )
    first_occurrences = affected_run_rows.groupBy(*dedup_keys).agg(
        F.min(file_order).alias("first_place")
    )
    deduplicated = (
        join_null_safe(compacted, first_occurrences, dedup_keys)
        .filter(file_order == F.col("first_place"))
        .drop("first_place")
    )
    return new_rows.filter(~is_compacted | F.isnull("app")).unionByName(deduplicated)


def _first_event(kind: str) -> Column:
    """Return an aggregate for a group's first lifecycle event of the given kind, or null if there is none."""
    event = F.struct("line_id", "name", "user_name", "outcome", "start_ms", "end_ms")
    return F.min(F.when(F.col("kind") == kind, event))


def _summarise_jobs(lifecycle_events: DataFrame) -> DataFrame:
    start = _first_event("JobStart")
    end = _first_event("JobEnd")
    jobs = lifecycle_events.dropna(subset=["job_id"]).groupBy("app", "job_id")
    return jobs.agg(
        start.isNotNull().alias("started"),
        start["name"].alias("job_group"),
        F.timestamp_millis(start["start_ms"]).alias("submitted_at"),
        (end["end_ms"] - start["start_ms"]).alias("duration_ms"),
        F.when(end.isNull(), "unfinished").otherwise(end["outcome"]).alias("result"),
    ).filter("started")


def _summarise_stage_attempts(
    lifecycle_events: DataFrame, tasks: DataFrame
) -> DataFrame:
    attempt_keys = ["app", "stage_id", "stage_attempt"]
    completion = _first_event("StageCompleted")
    events = lifecycle_events.filter(F.col("kind") == "StageCompleted").unionByName(
        tasks, allowMissingColumns=True
    )
    attempts = events.dropna(subset=attempt_keys).groupBy(*attempt_keys)
    return attempts.agg(
        F.timestamp_millis(completion["start_ms"]).alias("submitted_at"),
        (completion["end_ms"] - completion["start_ms"]).alias("duration_ms"),
        completion["outcome"].alias("failure_reason"),
        completion.isNotNull().alias("completed"),
        F.count("failed").alias("tasks"),
        F.count_if("failed").alias("failed_tasks"),
        *(total(name).alias(name) for name in _METRIC_COLUMNS),
    )


def _summarise_runs(files: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    start = _first_event("ApplicationStart")
    end = _first_event("ApplicationEnd")
    num_rows = row_count()
    aggregates_by_table = {
        "milestones": [
            start["name"].alias("app_name"),
            start["user_name"].alias("user_name"),
            F.timestamp_millis(start["start_ms"]).alias("started_at"),
            (end["end_ms"] - start["start_ms"]).alias("duration_ms"),
            end.isNotNull().alias("finished"),
        ],
        "jobs": [
            num_rows.alias("jobs"),
            F.count_if(F.col("result") == "JobFailed").alias("failed_jobs"),
        ],
        "stage_attempts": [num_rows.alias("stage_attempts")],
        "task_attempts": [
            num_rows.alias("tasks"),
            F.sum("input_bytes").alias("input_bytes"),
        ],
        "skipped_lines": [num_rows.alias("skipped_lines")],
    }
    runs = files.select("app").dropna().distinct()
    for name, aggregates in aggregates_by_table.items():
        runs = runs.join(tables[name].groupBy("app").agg(*aggregates), "app", "left")
    count_columns = [
        "jobs",
        "failed_jobs",
        "stage_attempts",
        "tasks",
        "input_bytes",
        "skipped_lines",
    ]
    return runs.fillna(0, count_columns).fillna(False, ["finished"])


class RunHistory:
    """Stores the ``TABLES`` for all runs loaded into ``folder``, including killed and in-progress runs.

    Duplicate start or end events resolve to the first line; task events are not deduplicated. Lines that are
    not complete JSON objects, or are outside any application's folder, go to ``skipped_lines``. Rows from
    expired log files are retained, and a ``.compact`` file that replaces them adds only the missing events.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._loads = f"{folder}/loads"
        self._ledger = VersionedTable(
            spark, f"{folder}/files", StructType.fromDDL(_LEDGER_SCHEMA), "day"
        )

    def _read(self, name: str, entries: DataFrame) -> DataFrame:
        """Read a table's rows for the ledger ``entries``. A run's rows are in the latest load of any of its files."""
        key = "file_path" if name in _FILE_TABLES else "app"
        latest_loads = (
            entries.dropna(subset=[key]).groupBy(key).agg(F.max("load").alias("load"))
        )
        folders = [
            f"{self._loads}/{load_id}/{name}"
            for (load_id,) in latest_loads.select("load").distinct().collect()
        ]
        schema = StructType.fromDDL(TABLES[name])
        stored_rows = read_folders(
            self._spark, folders, StructType.fromDDL(f"{TABLES[name]}, load string")
        )
        return size_aware_join(
            stored_rows, latest_loads, [key, "load"], "left_semi"
        ).select(*schema.names)

    def table(self, name: str = "runs") -> DataFrame:
        """Return the current rows of one of the ``TABLES`` without reading any logs."""
        return self._read(name, self._ledger.read())

    def _load_files(
        self, entries: DataFrame, lines: DataFrame, any_compacted: bool
    ) -> None:
        """Store the ``lines`` of the files in ``entries`` and recompute their run summaries from all stored rows."""
        with new_version(self._spark, self._loads) as folder:
            load_id = folder.rpartition("/")[2]

            def write_table(name: str, df: DataFrame) -> DataFrame:
                columns = StructType.fromDDL(TABLES[name]).names
                return write_parquet(
                    df.select(*columns, F.lit(load_id).alias("load")),
                    f"{folder}/{name}",
                ).drop("load")

            parsed = materialize(
                event_logs.events_and_skipped(lines, _EVENT_FIELDS), "events"
            )
            prior_entries = (
                self._ledger.read()
                .join(entries, "app", "left_semi")
                .join(entries, "file_path", "left_anti")
            )
            has_prior_entries = not prior_entries.isEmpty()
            tables = {}
            for name, df in _build_file_tables(parsed).items():
                new_rows = df.select(*StructType.fromDDL(TABLES[name]).names)
                existing_rows = (
                    self._read(name, prior_entries)
                    if has_prior_entries
                    else new_rows.limit(0)
                )
                tables[name] = write_table(
                    name,
                    (
                        _deduplicate_compacted_rows(new_rows, existing_rows)
                        if any_compacted
                        else new_rows
                    ),
                ).unionByName(existing_rows)

            lifecycle_events = tables["milestones"]
            tables["jobs"] = write_table("jobs", _summarise_jobs(lifecycle_events))
            tables["stage_attempts"] = write_table(
                "stage_attempts",
                _summarise_stage_attempts(lifecycle_events, tables["task_attempts"]),
            )
            write_table("runs", _summarise_runs(entries, tables))
        upsert(
            self._ledger,
            entries.withColumn("load", F.lit(load_id)),
            ["file_path"],
            load_id,
        )

    def load(self, logs: str, count: int = FILES_PER_LOAD) -> int:
        """Load new and changed files under ``logs`` in batches of ``count``, and return the number of files loaded."""
        # List files before reading them, so a file that grows in between is detected as changed on the next load.
        listing = text.list_file_metadata(self._spark, logs)
        is_compacted = event_logs.is_compacted("file_path")
        listing = listing.withColumns(
            {"app": event_logs.extract_app_id("file_path"), "day": utc_day("modified")}
        )
        loaded_count = 0
        while True:
            with temporary_copies():
                changed_files = listing.join(
                    self._ledger.read(), _FILE_STATE_COLUMNS, "left_anti"
                )
                # Load compacted files last, so they are deduplicated against all the files they replace.
                entries = materialize(
                    changed_files.orderBy(is_compacted, "file_path").limit(count),
                    "entries",
                )
                paths = dict(entries.select("file_path", is_compacted).collect())
                if paths:
                    lines = event_logs.read_log_folders(self._spark, logs, only=paths)
                    self._load_files(entries, lines, any_compacted=any(paths.values()))
            loaded_count += len(paths)
            if len(paths) < count:
                return loaded_count


def run(spark: SparkSession, logs: str, output: str) -> DataFrame:
    """Update the history at ``output`` from the log folder and return all runs in the history."""
    history = RunHistory(spark, output)
    history.load(logs)
    return history.table("runs")
