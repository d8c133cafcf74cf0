"""Full loads that overwrite the previous output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count
from clicklens.sources import tsv
from clicklens.sources.outputs import write_output


class LoadReconciliationError(RuntimeError):
    """Written row counts do not reconcile with the input, for example because it changed during the load."""


def ingest_files(
    spark: SparkSession,
    source: str,
    table: str,
    layout: tsv.FileLayout,
    quotes: bool = True,
) -> DataFrame:
    """Load every line under ``source`` permissively into a date-partitioned table, and read it back."""
    return write_output(
        tsv.read_files(spark, source, layout, quotes=quotes), table, layout.date_column
    )


def quarantine_rows(lines: DataFrame, layout: tsv.FileLayout) -> DataFrame:
    """Return the malformed lines in the quarantine schema."""
    source = F.lit(layout.source).alias("source")
    return tsv.malformed(lines, layout).select(
        source, "line_id", "file_name", "reason", "bad_column", "line"
    )


def ingest_strictly(lines: DataFrame, layout: tsv.FileLayout, output: str) -> DataFrame:
    """Write valid lines to ``output/accepted/<source>`` and malformed ones to ``output/quarantine/<source>``.

    Returns the quarantined rows, after checking that accepted, quarantined and blank lines add up to the input.
    """
    rejected = write_output(
        quarantine_rows(lines, layout), f"{output}/quarantine/{layout.source}"
    )
    valid_rows = tsv.accepted(lines.select("line"), layout)
    accepted = write_output(
        valid_rows, f"{output}/accepted/{layout.source}", layout.date_column
    )

    num_lines, num_blank = lines.agg(
        row_count(), F.count_if(tsv.is_blank(F.col("line")))
    ).first()
    num_written = accepted.select().unionAll(rejected.select()).count()
    if num_written + num_blank != num_lines:
        raise LoadReconciliationError(
            f"{layout.source}: {num_lines} lines, but {num_written} written and {num_blank} blank"
        )
    return rejected
