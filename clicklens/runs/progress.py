"""Progress tracking for applications that are still writing their event logs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, TimestampType

from clicklens.functions.aggregates import total
from clicklens.functions.times import utc_day
from clicklens.operators.merge import upsert
from clicklens.operators.shaping import cached
from clicklens.sources import event_logs, text
from clicklens.sources.schemas import build_schema
from clicklens.sources.versioned import VersionedTable

# Files per commit, which limits the work lost when an update is interrupted.
FILES_PER_UPDATE = 2_000

_COUNT_COLUMNS = ["jobs_started", "jobs_ended", "tasks", "failed_tasks", "spill_bytes"]
_FILE_STATE_SCHEMA = build_schema(
    file_path=StringType(), size=LongType(), modified=TimestampType()
)

PROGRESS_SCHEMA = build_schema(
    app=StringType(),
    **dict.fromkeys(_COUNT_COLUMNS, LongType()),
    max_task_ms=LongType(),
    finished=BooleanType(),
)


def summarise_progress(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate jobs, tasks, failures and spill by application and optionally ``file_path``, in batch or streaming."""

    def is_kind(kind: str) -> Column:
        return F.col("kind").eqNullSafe(kind)

    def get_task_field(name: str) -> Column:
        return F.when(is_kind("TaskEnd"), F.col(name))

    events = event_logs.events(lines, event_logs.TASK_END_FIELDS)
    return (
        events.select("app", *extra_keys, "kind", *event_logs.task_columns())
        .groupBy("app", *extra_keys)
        .agg(
            F.count_if(is_kind("JobStart")).alias("jobs_started"),
            F.count_if(is_kind("JobEnd")).alias("jobs_ended"),
            F.count_if(is_kind("TaskEnd")).alias("tasks"),
            F.count_if(get_task_field("failed")).alias("failed_tasks"),
            total(get_task_field("spill_bytes")).alias("spill_bytes"),
            F.max(get_task_field("run_ms")).alias("max_task_ms"),
            F.bool_or(is_kind("ApplicationEnd")).alias("finished"),
        )
    )


class LogTailer:
    """Tails an event log folder in which each application's latest file is still being appended to.

    A streaming file source reads each file once and would miss later appends. This job stores one row of
    metrics per file and upserts it whenever the file's size or modification time changes. A truncated line is
    therefore counted once complete, an interruption neither loses nor duplicates data, and rolled files are not
    re-read. Metrics of expired files are retained. A ``.compact`` file holds a subset of the events in the files
    it replaces, so each of its metrics overrides theirs only if they were missed and its value is greater.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        schema = build_schema(*_FILE_STATE_SCHEMA, *PROGRESS_SCHEMA, day=DateType())
        self._files = VersionedTable(spark, f"{folder}/files", schema, "day")

    def _update(self, listing: DataFrame, lines: DataFrame, count: int) -> int:
        changed_files = listing.join(
            self._files.read(), _FILE_STATE_SCHEMA.names, "left_anti"
        )
        paths = [
            path
            for (path,) in changed_files.select("file_path")
            .orderBy("file_path")
            .limit(count)
            .collect()
        ]
        if paths:
            in_batch = F.col("file_path").isin(paths)
            file_metrics = listing.filter(in_batch).join(
                summarise_progress(lines.filter(in_batch), "file_path"),
                "file_path",
                "left",
            )
            with cached(file_metrics.withColumn("day", utc_day("modified"))) as updates:
                upsert(
                    self._files,
                    updates,
                    ["file_path"],
                    f"update-{len(self._files.labels())}",
                )
        return len(paths)

    def poll(self, logs: str, count: int = FILES_PER_UPDATE) -> int:
        """Read new and changed files under ``logs`` in batches of ``count``, and return the number of files read."""
        # List files before reading them, so a file that grows in between is detected as changed on the next poll.
        listing = text.list_file_metadata(self._spark, logs)
        lines = text.read_lines(self._spark, logs)
        batch_sizes = [self._update(listing, lines, count)]
        while batch_sizes[-1] == count:
            batch_sizes.append(self._update(listing, lines, count))
        return sum(batch_sizes)

    def result(self) -> DataFrame:
        """Return one row of progress metrics per application, as of the last poll."""
        files = self._files.read().filter(F.isnotnull("app"))
        is_compacted = event_logs.is_compacted("file_path")
        newest_first = Window.partitionBy("app").orderBy(
            event_logs.extract_roll_index("file_path").desc(), F.desc("file_path")
        )
        newer_files_window = newest_first.rowsBetween(Window.unboundedPreceding, -1)
        newer_totals = {
            name: F.sum(F.when(~is_compacted, F.col(name))).over(newer_files_window)
            for name in _COUNT_COLUMNS
        }
        cumulative_totals = {
            name: F.col(name) + F.coalesce(newer_total, F.lit(0))
            for name, newer_total in newer_totals.items()
        }
        apps = files.withColumns(cumulative_totals).groupBy("app")
        return apps.agg(
            *(F.max(name).alias(name) for name in _COUNT_COLUMNS),
            F.max("max_task_ms").alias("max_task_ms"),
            F.bool_or("finished").alias("finished"),
        )
