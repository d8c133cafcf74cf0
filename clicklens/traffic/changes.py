"""Attribution of a traffic change to the segments whose share changed most."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.operators.cubes import is_dimension_fixed, iceberg_cube
from clicklens.operators.ranking import descending_order, with_position

DIMENSIONS = ("counter_id", "region_id", "os")
MIN_SHARE = 0.001


def explain_change(
    hits: DataFrame,
    split_date: datetime.date,
    min_share: float = MIN_SHARE,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Rank segments with at least ``min_share`` of the dated hits by their share change from ``split_date`` onward.

    A segment is a combination of values, null included, of the columns named in ``dimensions``. ``score`` is its
    ``share_change`` in standard deviations of sampling noise (a z-score), so a small segment needs a larger relative
    change than a big one. ``position`` ranks by absolute score, breaking ties by fewest dimensions, then by
    ``dimensions`` and their values, nulls last. The result is empty unless both periods have hits.
    """
    is_after = (F.col("event_date") >= split_date).cast("int")
    measures = {"hits_before": 1 - is_after, "hits_after": is_after}
    segments, totals = iceberg_cube(
        hits.filter(F.isnotnull("event_date")), dimensions, measures, min_share
    )
    n_before = totals["hits_before"]
    n_after = totals["hits_after"]

    scaled_diff = (
        F.col("hits_after").cast("decimal(19, 0)") * n_before
        - F.col("hits_before").cast("decimal(19, 0)") * n_after
    )
    scaled_diff = scaled_diff.cast("double")
    totals_product = F.lit(float(n_before * n_after))
    grouped_dimensions = (
        F.when(is_dimension_fixed(i), name) for i, name in enumerate(dimensions)
    )
    scored = segments.filter(totals_product > 0).select(
        F.concat_ws(",", *grouped_dimensions).alias("dimensions"),
        *dimensions,
        *measures,
        F.try_divide(scaled_diff, totals_product).alias("share_change"),
        F.try_divide(scaled_diff, F.sqrt(F.col("rows") * totals_product)).alias(
            "score"
        ),
        # Sorts like the absolute score but avoids the square root, whose rounding could make tied scores differ.
        (scaled_diff * scaled_diff / F.col("rows")).alias("strength"),
        F.bit_count("fixed").alias("narrowness"),
    )
    sort_order = descending_order("strength", "narrowness", "dimensions", *dimensions)
    return with_position(scored, sort_order).drop("strength", "narrowness")
