"""Helpers for building small test DataFrames and comparing results."""

import datetime
import itertools
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicklens.sources import schemas, tables
from clicklens.sources.versioned import VersionedTable

START = datetime.datetime(2025, 3, 3, tzinfo=datetime.UTC)


def shared_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_before_commit(number: int, let_it_through: bool = False) -> Iterator[None]:
    """Simulate a crash just before the given versioned table commit (1-based), or just after if ``let_it_through``."""
    original_publish = VersionedTable.publish
    call_counter = itertools.count(1)

    def publish_or_crash(table, *args, **kwargs):
        should_crash = next(call_counter) == number
        if let_it_through or not should_crash:
            original_publish(table, *args, **kwargs)
        if should_crash:
            raise SimulatedCrash

    with mock.patch.object(VersionedTable, "publish", publish_or_crash):
        yield


def at(seconds: float = 0, days: int = 0) -> datetime.datetime:
    """Return the timestamp at the given offset from Monday 2025-03-03 00:00 UTC."""
    return START + datetime.timedelta(days=days, seconds=seconds)


def day(number: int = 0) -> datetime.date:
    return at(days=number).date()


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = (
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    )
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def make_hits_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.HITS, rows)


def make_visits_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.VISITS, rows)


def make_trips_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(
        spark,
        schemas.TRIPS,
        ({"trip_id": trip_id, **row} for trip_id, row in enumerate(rows, 1)),
    )


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    def to_python_values(column: pa.ChunkedArray) -> list:
        values = column.to_pylist()
        if not pa.types.is_timestamp(column.type):
            return values
        return [value and value.astimezone(datetime.UTC) for value in values]

    return list(zip(*map(to_python_values, table.columns), strict=True))


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving row order and converting timestamps to UTC."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Sequence[tuple], expected: DataFrame | Sequence[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(rows_of(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in tables.SCHEMAS:
            path = Path(tables.table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return _to_tuples(run_duckdb(data_dir, sql))


def _type_name(data_type: pa.DataType) -> str:
    return (
        "timestamp"
        if pa.types.is_timestamp(data_type)
        else str(data_type).replace("large_", "")
    )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the columns, types and rows DuckDB returns for ``sql`` on the same tables."""
    actual = df.toArrow()
    expected = run_duckdb(data_dir, sql)
    columns = [
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert columns[0] == columns[1], f"got {columns[0]}, expected {columns[1]}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def count_parquet_rows(directory: Path) -> int:
    return sum(
        pq.read_metadata(path).num_rows
        for path in directory.rglob("*.parquet")
        if path.is_file()
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
