"""Column expressions and DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count
from clicklens.sources.scratch import materialize_measured
from clicklens.sources.tables import quoted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_COPIES_PER_CHUNK = 10_000


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_bytes(column: str = "text") -> Column:
    return text_or_empty(column).cast("binary")


def assign_fold(n_folds: int, column: str = "doc_id") -> Column:
    """Assign a fold using the CRC-32 of the id as a string, modulo ``n_folds``. Null ids go to fold 0."""
    return F.crc32(text_bytes(column)) % n_folds


def row_key(df: DataFrame) -> Column:
    """Return a 128-bit hash of all columns, used as a key to identify exact duplicate rows."""
    values = []
    for field in df.schema:
        column = F.col(quoted(field.name))
        values += [
            column.isNull(),
            F.to_json(column) if "map<" in field.dataType.simpleString() else column,
        ]
    return F.struct(
        *(F.xxhash64(F.lit(half), *values).alias(half) for half in ("high", "low"))
    )


def materialize_and_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``df`` in the shared scratch directory and return it with its row count."""
    materialized, metrics = materialize_measured(df, label, rows=row_count())
    return materialized, metrics["rows"]


def sample_by_hash(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` rows. ``key`` must be unique. Triggers an eager count.

    Prefiltering on the hash means only a few rows reach the final task, regardless of the number of partitions.
    """
    key_hash = F.xxhash64(key)
    fraction = (2 * limit + 100) / max(1, df.count())
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, key)
        .limit(limit)
    )


def repeat_rows(df: DataFrame, count_column: str, max_copies: int) -> DataFrame:
    """Replicate each row by its value in ``count_column``, adding a zero-based copy index as ``repeat``.

    ``max_copies`` is the largest such value. If it is large, a row's copies are generated across multiple tasks.
    """
    df = df.filter(F.col(count_column) > 0)
    last_index = F.col(count_column) - 1
    if max_copies <= _COPIES_PER_CHUNK:
        return df.withColumn("repeat", F.explode(F.sequence(F.lit(0), last_index)))
    chunk_starts = F.explode(
        F.sequence(
            F.lit(0).cast("long"), last_index, F.lit(_COPIES_PER_CHUNK).cast("long")
        )
    )
    chunks = df.withColumn("repeat", chunk_starts).repartition(
        *df.columns[:1], "repeat"
    )
    chunk_end = F.least(last_index, F.col("repeat") + _COPIES_PER_CHUNK - 1)
    return chunks.withColumn("repeat", F.explode(F.sequence("repeat", chunk_end)))
