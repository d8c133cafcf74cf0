"""Post-load data quality checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructField, TimestampType

from clicklens.functions.aggregates import row_count, total
from clicklens.sources.schemas import USER_SITE_KEYS


def reconcile_hits_and_visits(hits: DataFrame, visits: DataFrame) -> DataFrame:
    """Compare each visitor's logged hits with the hits their visits report, and summarise per site and day.

    The logs are unioned and summed per visitor, which is equivalent to a full outer join with one shuffle.
    """
    keys = [*USER_SITE_KEYS, "day"]
    logged = hits.select(
        *USER_SITE_KEYS, F.col("event_date").alias("day"), F.lit(1).alias("logged")
    )
    net_hits = F.coalesce(F.col("sign").cast("long") * F.col("hits"), F.lit(0))
    reported = visits.select(
        *USER_SITE_KEYS, F.col("start_date").alias("day"), net_hits.alias("reported")
    )
    combined = logged.unionByName(reported, allowMissingColumns=True).dropna(
        subset=keys
    )
    visitor_totals = combined.groupBy(*keys).agg(
        F.sum("logged").alias("logged"), F.sum("reported").alias("reported")
    )
    return visitor_totals.groupBy("counter_id", "day").agg(
        F.count_if(F.col("logged") == F.col("reported")).alias("agreeing_users"),
        F.count_if(F.col("logged") != F.col("reported")).alias("differing_users"),
        F.count_if(F.isnull("reported")).alias("hit_only_users"),
        F.count_if(F.isnull("logged")).alias("visit_only_users"),
        total("logged").alias("logged_hits"),
        total("reported").alias("reported_hits"),
    )


def _encode_value(index: int, field: StructField) -> Column:
    """Encode a column as a common struct type: integers, dates and timestamps as a long, other types as a string."""
    number, text = F.lit(None), F.lit(None)
    if isinstance(field.dataType, TimestampType):
        number = F.unix_micros(field.name)
    elif isinstance(field.dataType, DateType):
        number = F.unix_date(field.name)
    elif isinstance(field.dataType, IntegralType):
        number = F.col(field.name)
    else:
        text = F.col(field.name)
    return F.struct(
        F.lit(index).alias("place"),
        number.cast("long").alias("number"),
        text.cast("string").alias("text"),
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute each column's row, null, empty string and exact distinct counts and top value frequency in one scan."""
    cells = df.select(
        F.inline(
            F.array(
                *(_encode_value(index, field) for index, field in enumerate(df.schema))
            )
        )
    )
    value_counts = cells.groupBy("place", "number", "text").agg(
        row_count().alias("rows")
    )
    # Add a zero-count row per column so that an empty table still reports all of its columns.
    placeholders = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        F.col("id").cast("int").alias("place"), F.lit(0).alias("rows")
    )
    is_null = F.isnull("number") & F.isnull("text")
    frequency = F.col("rows")
    profile = (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("place")
        .agg(
            total(frequency).alias("row_count"),
            total(F.when(is_null, frequency)).alias("null_count"),
            total(F.when(F.col("text") == "", frequency)).alias("empty_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.max(F.when(is_null, 0).otherwise(frequency)).alias("top_value_rows"),
        )
    )
    name_columns = F.lit(table_name).alias("table_name"), F.lit(df.columns)[
        F.col("place")
    ].alias("column_name")
    return profile.select(*name_columns, *profile.columns[1:])
