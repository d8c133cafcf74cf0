"""Results do not change when tasks die half-way or their finished output is lost, as with a lost executor."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count
from clicklens.operators.joins import skew_join
from clicklens.operators.ranking import with_position
from clicklens.sources.scratch import materialize, materialize_measured
from clicklens.sources.versioned import VersionedTable
from tests.support import assert_same_rows, day, rows_of

pytestmark = pytest.mark.usefixtures("tiny_pieces")


@pytest.fixture
def numbers(spark):
    key = F.when(F.col("id") < 700, 0).otherwise(F.col("id")).alias("key")
    return spark.range(2_000, numPartitions=4).select(
        "id", key, F.date_add(F.lit(day(0)), F.spark_partition_id())
    )


def fail_first_task_attempt(df):
    """Return the same rows, but make each task's first attempt fail after emitting partial output."""

    def inject_failure(batches):
        for batch in batches:
            yield batch.slice(0, 10)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost executor")
            yield batch.slice(10)

    return df.mapInArrow(inject_failure, df.schema)


def test_metrics_count_only_successful_task_attempts(numbers):
    df, metrics = materialize_measured(
        fail_first_task_attempt(numbers.select("id")), "numbers", size=row_count()
    )
    assert metrics == {"size": 2_000} and df.count() == 2_000


def test_commit_writes_each_row_exactly_once(spark, numbers, tmp_path):
    df = numbers.toDF("id", "key", "day")
    table = VersionedTable(spark, str(tmp_path), df.schema, "day")
    table.commit(fail_first_task_attempt(df), "load")
    assert_same_rows(table.read(), df)


def test_salting_and_ranking_are_correct_after_task_retries(numbers):
    df = numbers.select("id", "key")
    lookup_df = numbers.select(F.col("id").alias("key"), F.lit("x").alias("name"))
    assert_same_rows(
        skew_join(fail_first_task_attempt(df), lookup_df, ["key"]),
        df.join(lookup_df, "key"),
    )
    assert rows_of(
        with_position(fail_first_task_attempt(df), [F.desc("id")]), "id", "position"
    ) == [(2_000 - position, position) for position in range(1, 2_001)]


def test_materialized_table_is_independent_of_source_and_executor_cache(
    spark, numbers, tmp_path
):
    source_path = str(tmp_path / "source")
    numbers.select("key").write.parquet(source_path)
    counts = materialize(
        spark.read.parquet(source_path).groupBy("key").count(), "counts"
    )
    spark.range(0).write.mode("overwrite").parquet(source_path)
    spark.catalog.clearCache()
    assert counts.count() == 1_301
