"""Parquet table I/O. Each table is a file or directory named ``<name>.parquet`` in the data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicklens.sources import schemas

SCHEMAS = {
    "web_hits": schemas.HITS,
    "web_visits": schemas.VISITS,
    "hit_lines": schemas.DELIVERED_LINES,
    "visit_lines": schemas.DELIVERED_LINES,
    "taxi_trips": schemas.TRIPS,
    "taxi_zones": schemas.ZONES,
    "app_log_lines": schemas.LOG_LINES,
    "loop_log_lines": schemas.LOG_LINES,
}


def quoted(name: str) -> str:
    """Quote a column name that may contain dots or backticks for use in ``select``."""
    return "`{}`".format(name.replace("`", "``"))


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with an explicit schema, restoring any partition column to its position in the schema."""
    return read_folders(spark, [path], schema)


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType, **options: str
) -> DataFrame:
    """Read Parquet directories into a single DataFrame, which is empty if no paths are given."""
    if not paths:
        return spark.range(0).select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
    return (
        spark.read.schema(schema)
        .options(**options)
        .parquet(*paths)
        .select(*map(quoted, schema.names))
    )


def write_parquet(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as a new table at ``path``, which must not exist, and read it back.

    A partitioned table is rebalanced first: a small partition becomes one file, and a partition
    too large for one task is split across several.
    """
    if partition_by is None:
        writer = df.write
    else:
        writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
    writer.parquet(path)
    return read_parquet(df.sparkSession, path, df.schema)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "web_hits")


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "web_visits")


def hit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "hit_lines")


def visit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "visit_lines")


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "taxi_trips")


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "taxi_zones")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "app_log_lines")
