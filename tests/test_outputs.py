"""Tests for versioned outputs: a rerun replaces a job's output without deleting existing files."""

import pytest
from pyspark.sql import functions as F

from clicklens.sources.outputs import (
    resolve_current_version,
    new_version,
    read_output,
    write_output,
)
from tests.support import SimulatedCrash, assert_same_rows


def crash_after_write(df, path):
    with pytest.raises(SimulatedCrash), new_version(
        df.sparkSession, path
    ) as version_dir:
        df.write.parquet(version_dir)
        raise SimulatedCrash


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_rerun_replaces_rows_and_preserves_existing_files(
    spark, tmp_path, partition_by
):
    (tmp_path / "notes.txt").write_text("keep")
    first_df, second_df, empty_df = (
        spark.range(size).withColumn("part", F.col("id") % 3) for size in (9, 2, 0)
    )
    first_output = write_output(first_df, str(tmp_path), partition_by)
    for df in (second_df, empty_df):
        assert_same_rows(write_output(df, str(tmp_path), partition_by), df)
        assert_same_rows(read_output(spark, str(tmp_path), df.schema), df)
    assert_same_rows(first_output, first_df)
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_interrupted_write_keeps_previous_version_current(spark, tmp_path):
    path = str(tmp_path)
    write_output(spark.range(1), path)
    crash_after_write(spark.range(2), path)
    assert read_output(spark, path).count() == 1
    write_output(spark.range(3), path)
    assert read_output(spark, path).count() == 3


def test_uncommitted_version_is_not_readable(spark, tmp_path):
    crash_after_write(spark.range(2), str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no run has finished"):
        resolve_current_version(spark, str(tmp_path))


def test_output_can_be_read_and_rewritten_at_same_path(spark, tmp_path):
    path = str(tmp_path)
    write_output(spark.range(5), path)
    assert write_output(read_output(spark, path).filter("id > 2"), path).count() == 2


def test_read_output_supports_unversioned_parquet(spark, tmp_path):
    spark.range(4).write.parquet(f"{tmp_path}/plain")
    assert read_output(spark, f"{tmp_path}/plain").count() == 4
