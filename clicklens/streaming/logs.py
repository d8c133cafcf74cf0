"""Monitor the event logs of running applications."""

from pyspark.sql import DataFrame, SparkSession

from clicklens.runs.progress import PROGRESS_SCHEMA, summarise_progress
from clicklens.sources.versioned import VersionedTable
from clicklens.streaming.base import AggregateJob


class LogMonitor(AggregateJob):
    """Track progress, failures and spill per application.

    The table is partitioned by ``finished``, so a batch normally rewrites only the running
    applications. Each file is read only once, so add log files to the input directory as they roll over.
    For a directory that applications are still writing to, use ``runs.progress.LogTailer``.
    """

    keys = ("app",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = VersionedTable(
            spark, f"{folder}/progress", PROGRESS_SCHEMA, "finished"
        )

    def plan(self, lines: DataFrame) -> DataFrame:
        return summarise_progress(lines)
