"""Resumable, exactly-once ingestion of delivered files."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType

from clicklens.functions.aggregates import row_count
from clicklens.operators.joins import skew_join
from clicklens.operators.ranking import with_position
from clicklens.sources import tsv
from clicklens.sources.schemas import build_schema
from clicklens.sources.scratch import (
    materialize,
    materialize_measured,
    temporary_copies,
)
from clicklens.sources.tables import read_folders, write_parquet
from clicklens.sources.versioned import VersionedTable, TableWrite

# Limits the work lost when a run is interrupted.
FILES_PER_LOAD = 500

LEDGER = build_schema(
    source=StringType(),
    file_name=StringType(),
    lines=LongType(),
    blank_lines=LongType(),
    loaded_rows=LongType(),
    undated_rows=LongType(),
    first_date=DateType(),
    last_date=DateType(),
)


def _collect_file_names(files: DataFrame) -> list[str]:
    return [name for (name,) in files.select("file_name").collect()]


class FileLoader:
    """Loads files into a typed, date-partitioned table and tracks them in a ledger.

    Each batch stages its rows, writes its ledger entries, and only then publishes the rows atomically.
    Entries are visible only once their batch is published, so after an interruption a file is either in
    both the table and the ledger or in neither. A file is identified by ``file_name``, its path relative
    to the input folder, and must not change once loaded.
    """

    def __init__(self, spark: SparkSession, folder: str, layout: tsv.FileLayout):
        self._spark, self._layout = spark, layout
        self._ledger = f"{folder}/{layout.source}/ledger"
        schema = build_schema(*layout.schema, file_name=StringType())
        self.table = VersionedTable(
            spark, f"{folder}/{layout.source}/table", schema, layout.date_column
        )

    def ledger(self) -> DataFrame:
        """Return one row per committed file."""
        return read_folders(
            self._spark,
            [f"{self._ledger}/{label}" for label in self.table.labels()],
            LEDGER,
        )

    def _entries(
        self, file_names: list[str], lines: DataFrame, staged: TableWrite
    ) -> DataFrame:
        """Build the ledger entries for a batch. Loaded row counts come from the staged files."""
        date_column = self._layout.date_column
        files = self._spark.range(1, numPartitions=1).select(
            F.explode(F.lit(file_names)).alias("file_name")
        )
        delivered = lines.select(
            "file_name", tsv.is_blank(F.col("line")).alias("blank")
        )
        loaded = self.table.rows_of(staged).select(
            "file_name", date_column, F.isnull(date_column).alias("undated")
        )
        combined = files.unionByName(delivered, allowMissingColumns=True).unionByName(
            loaded, allowMissingColumns=True
        )
        entries = combined.groupBy("file_name").agg(
            F.count("blank").alias("lines"),
            F.count_if("blank").alias("blank_lines"),
            F.count("undated").alias("loaded_rows"),
            F.count_if("undated").alias("undated_rows"),
            F.min(date_column).alias("first_date"),
            F.max(date_column).alias("last_date"),
        )
        return entries.select(F.lit(self._layout.source).alias("source"), "*")

    def _waiting(self, lines: DataFrame, files: DataFrame | None) -> DataFrame:
        available_files = (
            (lines if files is None else files).select("file_name").distinct()
        )
        return available_files.join(self.ledger(), "file_name", "left_anti")

    def _load(self, lines: DataFrame, file_names: list[str]) -> None:
        if file_names:
            batch_lines = lines.filter(F.col("file_name").isin(file_names)).select(
                "file_name", "line"
            )
            staged = self.table.stage(tsv.parse(batch_lines, self._layout))
            write_parquet(
                self._entries(file_names, batch_lines, staged),
                f"{self._ledger}/{staged.id}",
            )
            self.table.publish(staged, label=staged.id)

    def load_next(
        self,
        lines: DataFrame,
        files: DataFrame | None = None,
        count: int = FILES_PER_LOAD,
    ) -> list[str]:
        """Load the first ``count`` pending files in name order, and return their names.

        ``files`` lists the available ``file_name`` values; by default they are taken from ``lines``. The
        name filter is pushed down to the scan, so with a listing, already loaded files are never opened.
        """
        file_names = _collect_file_names(
            self._waiting(lines, files).orderBy("file_name").limit(count)
        )
        self._load(lines, file_names)
        return file_names

    def load_all(
        self,
        lines: DataFrame,
        files: DataFrame | None = None,
        count: int = FILES_PER_LOAD,
    ) -> DataFrame:
        """Load all pending files in batches of ``count``, and return the ledger.

        File names are listed once, and each batch reads only its own files. If there are multiple batches
        and no file listing, ``lines`` is first materialized and partitioned by batch.
        """
        with temporary_copies():
            pending, metrics = materialize_measured(
                self._waiting(lines, files), "waiting", files=row_count()
            )
            if metrics["files"] <= count:
                self._load(lines, _collect_file_names(pending))
                return self.ledger()
            batch_id = F.expr(f"(position - 1) div {count}").alias("load")
            batches = materialize(
                with_position(pending, [F.col("file_name")]).select(
                    "file_name", batch_id
                ),
                "planned",
            )
            if files is None:
                batched_lines = skew_join(
                    lines.select("file_name", "line"), batches, ["file_name"]
                )
                lines = materialize(batched_lines, "lines", partition_by="load")
            for batch_index in range(math.ceil(metrics["files"] / count)):
                in_batch = F.col("load") == batch_index
                self._load(
                    lines.filter(in_batch) if files is None else lines,
                    _collect_file_names(batches.filter(in_batch)),
                )
        return self.ledger()
