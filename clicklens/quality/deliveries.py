"""Pre-load data quality checks for a delivery. Parsing is permissive, so malformed and duplicate lines are counted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count
from clicklens.sources import tsv
from clicklens.sources.scratch import materialize_measured

# Categorical columns (codes and flags) whose distributions should be stable across deliveries.
CODED_HIT_COLUMNS = (
    "java_enable",
    "good_event",
    "counter_id",
    "region_id",
    "counter_class",
    "os",
    "user_agent",
)
CODED_VISIT_COLUMNS = ("counter_id", "sign", "is_new", "is_bounce")


def _count_rows_by_lateness(lines: DataFrame, layout: tsv.FileLayout) -> DataFrame:
    file_date = F.regexp_extract("file_name", "[0-9]{4}-[0-9]{2}-[0-9]{2}", 0)
    arrival_date = F.when(~file_date.startswith("0000"), file_date.try_cast("date"))
    parsed_df = tsv.parse(lines.select("file_name", "line"), layout)
    file_counts_df = parsed_df.groupBy("file_name", layout.date_column).agg(
        row_count().alias("rows")
    )
    return (
        file_counts_df.groupBy(
            F.datediff(arrival_date, layout.date_column).alias("days_late")
        )
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_distinct("file_name").alias("files"),
        )
        .select(F.lit(layout.source).alias("source"), "*")
    )


def measure_lateness(hit_lines: DataFrame, visit_lines: DataFrame) -> DataFrame:
    """Count rows and files by days between the event date and the arrival date (the first date in the file name).

    ``arrived_share`` is the cumulative fraction of a source's rows received within that many days, which
    shows how long to wait for late-arriving data. Rows missing either date form a null group that is excluded
    from the shares. The window has one row per ``days_late`` value, so its size is bounded by the date range.
    """
    counts_df = _count_rows_by_lateness(hit_lines, tsv.HIT_LAYOUT).unionByName(
        _count_rows_by_lateness(visit_lines, tsv.VISIT_LAYOUT)
    )
    has_dates = F.isnotnull("days_late")
    source_window = Window.partitionBy("source")
    dated_row_count = F.sum(F.when(has_dates, F.col("row_count")))
    cumulative_share = dated_row_count.over(
        source_window.orderBy("days_late")
    ) / dated_row_count.over(source_window)
    return counts_df.withColumn("arrived_share", F.when(has_dates, cumulative_share))


def _value_counts(
    stored_df: DataFrame, delivered_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count ``stored`` and ``delivered`` rows per column and value. Null is always included, even with zero counts."""

    def unpivot_with_flags(
        df: DataFrame, stored_flag: int, delivered_flag: int
    ) -> DataFrame:
        codes_df = df.select(*(F.col(name).cast("long") for name in columns))
        flags = {"stored": F.lit(stored_flag), "delivered": F.lit(delivered_flag)}
        return codes_df.unpivot([], list(columns), "column_name", "value").withColumns(
            flags
        )

    null_row_df = stored_df.sparkSession.range(1).select(
        *(F.lit(None).alias(name) for name in columns)
    )
    combined_df = (
        unpivot_with_flags(stored_df, 1, 0)
        .unionByName(unpivot_with_flags(delivered_df, 0, 1))
        .unionByName(unpivot_with_flags(null_row_df, 0, 0))
    )
    return combined_df.groupBy("column_name", "value").agg(
        *(F.sum(side).alias(side) for side in ("stored", "delivered"))
    )


def measure_drift(
    stored_df: DataFrame,
    lines: DataFrame,
    layout: tsv.FileLayout,
    columns: Sequence[str],
) -> DataFrame:
    """Measure distribution drift between a delivery and the stored table for each of the integer ``columns``.

    ``distance`` is the total variation distance, from 0 to 1, treating null as a value. ``top_value`` is the
    value whose share changed most (ties go to the lowest value, nulls last), and ``top_change`` is its delivered
    share minus its stored share. All three are null if either input is empty. ``new_values`` counts the distinct
    non-null values that are absent from the stored table.
    """

    def total_rows(side: str) -> Column:
        return F.sum(F.when(F.col("column_name") == columns[0], F.col(side)))

    value_counts_df = _value_counts(
        stored_df, tsv.parse(lines.select("line"), layout), columns
    )
    counts_df, totals = materialize_measured(
        value_counts_df,
        "values",
        stored=total_rows("stored"),
        delivered=total_rows("delivered"),
    )

    # Scaling by the common denominator turns share differences into integers, so ties compare exactly.
    decimal_counts = {side: F.col(side).cast("decimal(19, 0)") for side in totals}
    scaled_change = (
        decimal_counts["delivered"] * totals["stored"]
        - decimal_counts["stored"] * totals["delivered"]
    )
    denominator = F.lit(float(totals["stored"] * totals["delivered"]) or None).cast(
        "double"
    )
    largest_change = F.min(
        F.struct(
            -F.abs(scaled_change),
            F.isnull("value"),
            "value",
            scaled_change.alias("change"),
        )
    )
    return (
        counts_df.groupBy("column_name")
        .agg(
            (F.sum(F.abs(scaled_change)).cast("double") / denominator / 2).alias(
                "distance"
            ),
            F.when(denominator.isNotNull(), largest_change["value"]).alias("top_value"),
            (largest_change["change"].cast("double") / denominator).alias("top_change"),
            F.count_if(F.isnotnull("value") & (F.col("stored") == 0)).alias(
                "new_values"
            ),
        )
        .select(F.lit(layout.source).alias("source"), "*")
    )
