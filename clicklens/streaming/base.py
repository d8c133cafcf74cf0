"""Streaming sources and base classes for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from clicklens.operators.merge import upsert
from clicklens.operators.shaping import cached
from clicklens.sources.scratch import temporary_copies
from clicklens.sources.text import with_file_metadata
from clicklens.sources.versioned import VersionedTable


def parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream Parquet files as they arrive in ``folder``. Use ``maxBytesPerTrigger`` to limit the batch size."""
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def text_stream(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream lines from text files arriving under ``folder``, with file metadata. ``line_id`` is always null."""
    text_df = (
        spark.readStream.option("recursiveFileLookup", "true")
        .options(**options)
        .text(folder)
    )
    return with_file_metadata(text_df, folder).withColumn(
        "line_id", F.lit(None).cast("long")
    )


def first_seen(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key across all batches, deduplicating per input partition and then globally."""
    salted_df = stream.withColumn("_reader", F.spark_partition_id())
    return (
        salted_df.dropDuplicates([*keys, "_reader"])
        .drop("_reader")
        .dropDuplicates(list(keys))
    )


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in ``folder``, which must be on shared storage.

    Restarting with the same folder resumes from the checkpoint. Spark replays at most the last batch, and
    table writes are idempotent per batch, so no data is lost or duplicated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's streaming plan and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last completed batch."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval``. If it is omitted, process all available data and stop."""
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()


class TableJob(StreamJob):
    """A streaming job that updates a versioned ``table`` after each micro-batch."""

    output_mode = "append"
    table: VersionedTable

    @abstractmethod
    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming transformations that feed ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Apply a micro-batch of the plan's output to the tables. May be retried with the same label."""

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates the state store, so evaluate it exactly once, even on a replay.
        with cached(batch_df), temporary_copies():
            batch_df.count()
            self.apply(batch_df, f"batch-{batch_id}")

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        return (
            self.plan(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )

    def result(self) -> DataFrame:
        return self.table.read()


class AggregateJob(TableJob):
    """A streaming aggregation whose changed groups are upserted into the table by ``keys``."""

    output_mode = "update"
    keys: tuple[str, ...]

    def apply(self, batch_df: DataFrame, label: str) -> None:
        upsert(self.table, batch_df, self.keys, label)
