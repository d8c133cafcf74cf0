"""Filter and repeat rows by their position in Parquet files to avoid shuffling document text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count
from clicklens.llm.rows import repeat_rows, row_key
from clicklens.operators.joins import size_aware_join
from clicklens.sources.scratch import materialize, materialize_measured


def ensure_row_positions(df: DataFrame) -> DataFrame:
    """Return ``df`` if each of its rows maps to one row of a Parquet file, otherwise a materialized copy."""
    plan = node = df._jdf.queryExecution().analyzed()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    is_parquet_scan = (
        node.nodeName() == "LogicalRelation" and node.relation().toString() == "parquet"
    )
    return df if is_parquet_scan and plan.deterministic() else materialize(df, "rows")


def row_position(df: DataFrame) -> Column:
    """Return a struct of ``file`` (path hash) and ``row`` (index). ``df`` must come from ``ensure_row_positions``."""
    metadata = df.metadataColumn("_metadata")
    return F.struct(
        F.xxhash64(metadata["file_path"]).alias("file"),
        metadata["row_index"].alias("row"),
    )


def take_rows(df: DataFrame, selection: DataFrame, most: int) -> DataFrame:
    """Return ``times`` copies of the ``row`` struct at each ``place`` in ``selection``, numbered by ``repeat``.

    The counts are encoded as bitmaps, one per bit of ``most``, the maximum count. The bitmaps are broadcast
    if small enough, which holds for tens of millions of rows. The rows are only shuffled beyond that.
    """
    block = "named_struct('file', place.file, 'part', place.row >> 12) AS block"
    word = "(place.row >> 6) & 63"
    bit = "place.row & 63"
    planes = range(max(1, most.bit_length()))
    bitmaps = ", ".join(
        f"bit_or(shiftleft(bigint(getbit(times, {plane})), int({bit})))"
        for plane in planes
    )
    words = selection.filter("times > 0").groupBy(
        F.expr(block), F.expr(f"{word} AS word")
    )
    words = words.agg(F.expr(f"array({bitmaps}) AS planes"))
    blocks = words.groupBy("block").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "planes"))).alias("words")
    )

    indexed = df.select(F.struct("*").alias("row"), row_position(df).alias("place"))
    copies = " + ".join(
        f"shiftleft(bigint(getbit(words[{word}][{plane}], int({bit}))), {plane})"
        for plane in planes
    )
    joined = size_aware_join(indexed.selectExpr("*", block), blocks, ["block"])
    return repeat_rows(
        joined.selectExpr("place", "row", f"{copies} AS times"), "times", most
    ).select("row", "repeat")


def number_repeats(df: DataFrame) -> DataFrame:
    """Return each ``row`` as a struct, with a 0-based ``repeat`` index among its duplicates."""
    df = ensure_row_positions(df)
    grouped = df.select(
        row_key(df).alias("row_key"), row_position(df).alias("place")
    ).groupBy("row_key")
    first_occurrences = grouped.agg(
        F.min("place").alias("place"), row_count().alias("times")
    ).drop("row_key")
    first_occurrences, metrics = materialize_measured(
        first_occurrences, "repeats", most=F.max("times")
    )
    return take_rows(df, first_occurrences, metrics["most"])
