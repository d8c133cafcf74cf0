"""Read text files as one row per line, with source file metadata."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.sources.folders import Folder

# monotonically_increasing_id stores the row index within the partition in the lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def _scan(spark: SparkSession, path: str, file_format: str = "text") -> DataFrame:
    return spark.read.option("recursiveFileLookup", "true").load(path, file_format)


def _decode_file_metadata(field: str) -> Column:
    """Decode a file name or path from ``_metadata``. Spark percent-encodes it but leaves plus signs unescaped."""
    encoded = F.col(f"_metadata.{field}")
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded).alias(field)


def _relative_file_path(spark: SparkSession, path: str) -> Column:
    """Return each file's path relative to ``path``, or its base name if ``path`` is the file itself.

    Base names alone are ambiguous because they often repeat across date directories.
    """
    root_pattern = f"[^/]*(?://[^/]*)?+(?:/[^/]+){{{Folder(spark, path).depth()}}}"
    relative_path = F.regexp_extract(
        _decode_file_metadata("file_path"), f"(?s)^{root_pattern}/(.+)", 1
    )
    return (
        F.when(relative_path != "", relative_path)
        .otherwise(_decode_file_metadata("file_name"))
        .alias("file_name")
    )


def with_file_metadata(text_df: DataFrame, path: str, *extra_cols: Column) -> DataFrame:
    """Select ``file_name`` (relative to ``path``), ``file_path`` and ``line`` from a batch or streaming text scan."""
    file_name = _relative_file_path(text_df.sparkSession, path)
    return text_df.select(
        *extra_cols,
        file_name,
        _decode_file_metadata("file_path"),
        F.col("value").alias("line"),
    )


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of every file under ``path``. Filtering on ``file_name`` prunes whole files."""
    return with_file_metadata(_scan(spark, path), path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file_name`` of every non-empty file under ``path`` without opening any files."""
    return _scan(spark, path, "binaryFile").select(_relative_file_path(spark, path))


def list_file_metadata(spark: SparkSession, path: str) -> DataFrame:
    """List ``file_path``, ``size`` and ``modified`` for the non-empty files under ``path``, as of this call."""
    metadata_cols = F.col("length").alias("size"), F.col("modificationTime").alias(
        "modified"
    )
    return _scan(spark, path, "binaryFile").select(
        _decode_file_metadata("file_path"), *metadata_cols
    )


def read_lines(
    spark: SparkSession, path: str, file_paths: Sequence[str] | None = None
) -> DataFrame:
    """Read lines like ``read_text``, adding a ``line_id`` that increases within each file but is not consecutive.

    The ID is the byte offset of the line's input split plus its row index in the task, so large files
    are still read in parallel without a shuffle. Downstream filters can no longer prune files, so
    pass the ``file_path`` values to read in ``file_paths``.
    """
    lines = with_file_metadata(
        _scan(spark, path), path, F.col("_metadata.file_block_start").alias("line_id")
    )
    if file_paths is not None:
        lines = lines.filter(F.col("file_path").isin(list(file_paths)))
    return lines.withColumn(
        "line_id",
        F.col("line_id") + F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK),
    )
