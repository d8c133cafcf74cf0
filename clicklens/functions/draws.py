"""Deterministic pseudorandom values for sampling, uniform in [0, 1).

A seeded ``rand`` depends on partitioning, so clusters of different sizes would sample different
rows. These values depend only on the data.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

KEYED_RANDOM_BUCKETS = 10_000
_MANTISSA_BITS = 53


def random_by_key(salt: str, key: Column | str) -> Column:
    """Return a deterministic pseudorandom value per key, or null for a null key.

    The value is the first eight hex digits of the MD5 of ``salt:key``, modulo 10,000, divided by 10,000,
    so other systems can reproduce it. Different salts produce independent values.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return (
        F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
        % KEYED_RANDOM_BUCKETS
        / KEYED_RANDOM_BUCKETS
    )


def random_by_hash(seed: int, *columns: Column | str) -> Column:
    """Return a full-precision pseudorandom value derived from a hash of ``seed`` and ``columns``."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *columns), 64 - _MANTISSA_BITS
    ) / float(2**_MANTISSA_BITS)


def random_by_row_position(seed: int, table_name: str = "") -> Column:
    """Return an independent pseudorandom value for each row of a Parquet scan, including duplicate rows.

    Hashes the row index and file path. The file name alone is not unique, because a task reuses it
    across partition folders. If ``table_name`` is given, the path prefix before the table's folder is
    dropped, so the same seed produces the same values after the table is moved.
    """
    path = F.col("_metadata.file_path")
    path_key = (
        F.substring(path, F.instr(path, f"/{table_name}.parquet"), 2**30)
        if table_name
        else path
    )
    return random_by_hash(seed, path_key, "_metadata.row_index")
