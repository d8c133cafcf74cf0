"""Infer the mapping from fields in headerless lines to a reference table's columns by profiling their values.

Spark profiles both fields and columns into fixed-size histograms. Univariate profiles distinguish most columns,
but some have similar distributions, such as the same start time in two time zones, or page views and hits.
These differ in how they relate to other values in the row, so pairwise profiles are computed as well.
The inferred mapping is the assignment with the smallest distance between the two sets of profiles.
"""

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampType

from clicklens.functions.aggregates import row_count
from clicklens.functions.assignment import min_cost_assignment
from clicklens.sources import tsv
from clicklens.sources.outputs import write_output
from clicklens.sources.scratch import materialize, temporary_copies

PROFILE_SAMPLE_ROWS = 20_000

_BUCKETS = 256
_PREFIX_LENGTH = 16
# Axes: each value's flag (0, 1 or other), their ordering (or incomparable), and whether they fall on the same day.
_PAIR_HISTOGRAM_SHAPE = (3, 3, 4, 2)
_LESS, _EQUAL, _GREATER, _UNLIKE = range(4)


def _format_as_field(column: StructField) -> Column:
    """Format a typed column as it would appear in a raw log file."""
    if isinstance(column.dataType, TimestampType):
        return F.expr(
            f"timestampadd(SECOND, unix_seconds({column.name}), TIMESTAMP_NTZ '1970-01-01')"
        ).cast("string")
    return F.col(column.name).cast("string")


def _field_features(text: Column) -> Column:
    """Return a field's features, or null if it is empty or null. Values of the same ``kind`` compare by ``number``."""
    is_integer = text.rlike(tsv.INTEGER_PATTERN)
    is_temporal = text.rlike(f"{tsv.DATE_PATTERN}|{tsv.TIMESTAMP_PATTERN}")
    epoch_seconds = F.unix_seconds(
        F.concat(F.rpad(text, 19, " 00:00:00"), F.lit("Z")).try_cast("timestamp")
    )
    kind = F.when(is_integer, "integer").when(is_temporal, "instant").otherwise("text")
    number = (
        F.when(is_integer, text.try_cast("double"))
        .when(is_temporal, epoch_seconds)
        .otherwise(F.length(text))
    )
    length_bin = F.when(is_integer | is_temporal, F.length(text)).otherwise(
        F.floor(2 * F.log2(F.length(text)))
    )
    # A new batch covers different dates than the reference table, so compare only the hour of temporal values.
    value = F.when(is_temporal, text.substr(12, 2)).otherwise(text)
    prefix = F.left(value, F.when(is_integer, 1).otherwise(_PREFIX_LENGTH))
    buckets = (
        F.pmod(F.xxhash64(kind, feature), F.lit(_BUCKETS)).cast("int")
        for feature in (length_bin, prefix, value)
    )
    flag = F.when(text == "0", 0).when(text == "1", 1).otherwise(2)
    features = F.struct(
        kind.alias("kind"),
        number.alias("number"),
        flag.alias("flag"),
        F.array(*buckets).alias("facets"),
    )
    return F.when(~text.isin("", tsv.NULL_TOKEN), features)


def _histogram(df: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Count each combination of column values. ``shape`` bounds the number of rows collected to the driver."""
    group_counts = np.array(
        df.groupBy(*df.columns).count().collect(), np.int64
    ).reshape(-1, len(shape) + 1)
    counts = np.zeros(shape)
    counts[tuple(group_counts[:, :-1].T)] = group_counts[:, -1]
    return counts


def _sqrt_proportions(counts: np.ndarray) -> np.ndarray:
    """Return the square roots of the normalised counts.

    Half the squared Euclidean distance between two results is the squared Hellinger distance of their histograms.
    """
    return np.sqrt(counts / np.maximum(1, counts.sum(axis=-1, keepdims=True)))


def _build_profiles(df: DataFrame, num_fields: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a profile vector for each of the first ``num_fields`` entries in ``fields`` and for each ordered pair."""
    padded_fields = F.slice(
        F.concat("fields", F.array_repeat(F.lit(""), num_fields)), 1, num_fields
    )
    features_df = materialize(
        df.select(F.transform(padded_fields, _field_features).alias("traits")), "traits"
    )
    exploded_df = features_df.select(
        "traits", F.posexplode("traits").alias("field", "own")
    )

    buckets = F.when(F.isnull("own"), F.array(F.lit(0))).otherwise(
        F.array_prepend("own.facets", 1)
    )
    univariate_counts = _histogram(
        exploded_df.select("field", F.posexplode(buckets)), (num_fields, 4, _BUCKETS)
    )

    preceding_fields = F.posexplode(F.slice("traits", 1, F.col("field"))).alias(
        "other_field", "other"
    )
    pairs_df = (
        exploded_df.filter(F.isnotnull("own"))
        .select("field", "own", preceding_fields)
        .filter(F.isnotnull("other"))
    )
    left, right = F.col("own"), F.col("other")
    comparison = F.when(
        left["kind"] == right["kind"],
        F.signum(left["number"] - right["number"]).try_cast("int") + _EQUAL,
    )
    days = [
        F.when(side["kind"] == "instant", F.floor(side["number"] / 86_400))
        for side in (left, right)
    ]
    pair_features = (
        left["flag"],
        right["flag"],
        F.coalesce(comparison, F.lit(_UNLIKE)),
        F.when(days[0] == days[1], 1).otherwise(0),
    )
    pair_features_df = pairs_df.select(
        "field",
        "other_field",
        *(feature.alias(f"part_{i}") for i, feature in enumerate(pair_features)),
    )
    pair_counts = _histogram(
        pair_features_df, (num_fields, num_fields, *_PAIR_HISTOGRAM_SHAPE)
    )
    mirrored_counts = pair_counts.transpose(1, 0, 3, 2, 4, 5)[
        ..., [_GREATER, _EQUAL, _LESS, _UNLIKE], :
    ]
    return _sqrt_proportions(univariate_counts).reshape(
        num_fields, -1
    ), _sqrt_proportions(
        (pair_counts + mirrored_counts).reshape(num_fields, num_fields, -1)
    )


def _sample_rows(df: DataFrame, sample_size: int) -> DataFrame:
    return df.sample(fraction=min(1.0, sample_size / max(1, df.count())), seed=0)


def _match_profiles(
    column_profiles: tuple[np.ndarray, np.ndarray],
    field_profiles: tuple[np.ndarray, np.ndarray],
) -> list[int]:
    """Find the best assignment by univariate distance, then refine it with swaps that also score pairwise distance."""
    (column_univariate, column_pairwise), (field_univariate, field_pairwise) = (
        column_profiles,
        field_profiles,
    )
    distances = np.square(column_univariate[:, None] - field_univariate).sum(axis=2)
    num_columns = len(distances)

    def compute_cost(assignment: list[int]) -> float:
        positions = assignment[:num_columns]
        pairwise_costs = np.square(
            column_pairwise - field_pairwise[np.ix_(positions, positions)]
        )
        return distances[range(num_columns), positions].sum() + pairwise_costs.sum()

    def swap_fields(assignment: list[int], first: int, second: int) -> list[int]:
        return [
            {first: second, second: first}.get(field, field) for field in assignment
        ]

    best = min_cost_assignment(distances)
    best += sorted(set(range(len(field_univariate))) - set(best))
    while True:
        candidate = min(
            [
                best,
                *(swap_fields(best, *pair) for pair in itertools.combinations(best, 2)),
            ],
            key=compute_cost,
        )
        if candidate is best:
            return best[:num_columns]
        best = candidate


def infer_field_mapping(
    lines: DataFrame, reference_df: DataFrame, sample_size: int = PROFILE_SAMPLE_ROWS
) -> dict[str, int]:
    """Map each column of ``reference_df`` to its zero-based field position in the tab-separated ``line``.

    Assumes all lines share one field order. Each column maps to a distinct field; unmatched fields are ignored.
    Both inputs are profiled on a uniform sample of about ``sample_size`` rows; 1,000 is usually enough.
    If either input has no data, the mapping falls back to the reference column order.
    """
    with temporary_copies():
        sampled_lines = _sample_rows(
            lines.filter(~tsv.is_blank(F.col("line"))), sample_size
        )
        fields_df = materialize(
            sampled_lines.select(F.split("line", tsv.SEPARATOR).alias("fields")),
            "fields",
        )
        (modal_field_count,) = fields_df.agg(
            F.mode(F.size("fields"), deterministic=True)
        ).first()
        if modal_field_count is None or reference_df.isEmpty():
            return {
                name: position for position, name in enumerate(reference_df.columns)
            }
        columns_df = _sample_rows(reference_df, sample_size).select(
            F.array(*map(_format_as_field, reference_df.schema)).alias("fields")
        )
        num_columns = len(reference_df.columns)
        positions = _match_profiles(
            _build_profiles(columns_df, num_columns),
            _build_profiles(fields_df, max(num_columns, modal_field_count)),
        )
    return dict(zip(reference_df.columns, positions, strict=True))


def ingest_with_inferred_mapping(
    lines: DataFrame, reference_df: DataFrame, layout: tsv.FileLayout, output_path: str
) -> DataFrame:
    """Load lines into a date-partitioned table, inferring their field order from ``reference_df``.

    Parsing is lenient and treats quotes as literal characters, so a misplaced quote cannot merge adjacent fields.
    Returns each column's one-based ``field`` position with its total and non-null row counts in the written table.
    """
    field_mapping = infer_field_mapping(
        lines, reference_df.select(*layout.schema.names)
    )
    parsed_df = tsv.parse(
        lines.select("line"),
        layout,
        quotes=False,
        positions=list(field_mapping.values()),
    )
    column_stats = (
        F.struct(F.lit(name), F.lit(position + 1), row_count(), F.count(name))
        for name, position in field_mapping.items()
    )
    stats_df = write_output(parsed_df, output_path, layout.date_column).agg(
        F.array(*column_stats).alias("columns")
    )
    report_df = stats_df.select(F.lit(layout.source), F.inline("columns"))
    return report_df.toDF(
        "source", "column_name", "field", "loaded_rows", "filled_rows"
    )
