from pyspark.sql import functions as F

from clicklens.llm import places
from tests.support import assert_same_rows, make_df, get_physical_plan


def test_take_rows_drops_and_repeats_rows_without_shuffle(spark, tmp_path):
    spark.range(0, 10_000, numPartitions=2).selectExpr(
        "id", "'own' AS _metadata"
    ).write.parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows").filter("id % 3 > 0")
    assert places.ensure_row_positions(df) is df
    repeat_counts_df = df.select(
        places.row_position(df).alias("place"), (F.col("id") % 7).alias("times")
    )
    result_df = places.take_rows(df, repeat_counts_df, most=6).select("row.*", "repeat")
    assert_same_rows(
        result_df,
        [(n, "own", repeat) for n in range(10_000) if n % 3 for repeat in range(n % 7)],
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(result_df)


def test_number_repeats_distinguishes_rows_with_same_file_position(spark, tmp_path):
    make_df(spark, "values array<int>", [([1, 2, 1, None, None, 1],)]).write.parquet(
        f"{tmp_path}/rows"
    )
    numbered_df = places.number_repeats(
        spark.read.parquet(f"{tmp_path}/rows").select(F.explode("values"))
    )
    assert_same_rows(
        numbered_df.select("row.*", "repeat"),
        [(1, 0), (1, 1), (1, 2), (2, 0), (None, 0), (None, 1)],
    )
