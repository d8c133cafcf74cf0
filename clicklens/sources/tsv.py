"""Parse and validate headerless TSV hit and visit records.

Parsing is permissive: a field that is invalid for its column type becomes null and the rest of the line
is kept. The parser takes a ``line`` column rather than files, so batch loads, streams and the
quarantine all parse lines the same way and can retain their source metadata.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, StructType, TimestampType

from clicklens.operators.shaping import with_column_evaluated_once
from clicklens.sources import schemas
from clicklens.sources.text import read_text

# File format: the separator, the null token, and the patterns that typed fields must match.
SEPARATOR = "\t"
NULL_TOKEN = "\\N"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

_UNCLOSED_QUOTE = r'(?:\A|\t)"[^"]*\z'
_QUOTABLE_FIELD = r"""(?x)
    \t
    (?: " (?= [^"]+ "(?:\t|\z) | [^"]+ \z ) )?  # drop a quote that closes at the field's end, or never
    ( (?<=") [^"]*                              # and take what it encloses, tabs included;
    | (?: "[^"]*" )? [^\t]* )                   # otherwise take the field as written
"""


@dataclass(frozen=True, eq=False)
class FileLayout:
    """The source name, schema, date column and header of an input file type."""

    source: str
    schema: StructType
    date_column: str
    header: tuple[str, ...]


HIT_LAYOUT = FileLayout("hits", schemas.HITS, "event_date", schemas.HIT_HEADER)
VISIT_LAYOUT = FileLayout("visits", schemas.VISITS, "start_date", schemas.VISIT_HEADER)


def is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


# Keep the per-field SQL expressions short. Codegen puts all fields of a line in one method,
# and the JVM does not JIT-compile methods larger than 8,000 bytes.
def _typed(position: int, data_type: DataType) -> str:
    """Build SQL that casts a field to an integer, date or timestamp, or to null if malformed or out of range."""
    field = f"get(fields, {position})"
    if isinstance(data_type, TimestampType):
        pattern = TIMESTAMP_PATTERN
        value_sql = f"{field} || 'Z'"
    else:
        pattern = DATE_PATTERN if isinstance(data_type, DateType) else INTEGER_PATTERN
        value_sql = field
    return f"CASE WHEN {field} RLIKE r'{pattern}' THEN try_cast({value_sql} AS {data_type.simpleString()}) END"


def _field_text_sql(position: int, quotes: bool) -> str:
    field = f"get(fields, {position})"
    empty_quotes_clause = f"""WHEN {field} IN ('""', '"') THEN ''""" if quotes else ""
    return f"CASE WHEN {field} IN ('', null_token) THEN NULL {empty_quotes_clause} ELSE {field} END"


def _with_fields(
    lines: DataFrame, quotes: bool, null_token: str = NULL_TOKEN
) -> DataFrame:
    line = F.col("line")
    fields = F.split(line, SEPARATOR)
    if quotes:
        quote_aware_fields = F.regexp_extract_all(
            F.concat(F.lit(SEPARATOR), line), F.lit(_QUOTABLE_FIELD), 1
        )
        fields = F.when(line.contains('"'), quote_aware_fields).otherwise(fields)
    split_df = with_column_evaluated_once(
        lines.filter(~is_blank(line)), "fields", fields
    )
    return split_df.withColumn("null_token", F.lit(null_token))


def parse(
    lines: DataFrame,
    layout: FileLayout,
    quotes: bool = True,
    null_token: str = NULL_TOKEN,
    positions: Sequence[int] | None = None,
) -> DataFrame:
    """Parse ``line`` into the layout's columns, keeping the other columns and dropping blank lines.

    Fields map to columns in schema order, unless ``positions`` gives each column's zero-based field index.
    Empty, missing and invalid fields become null, and extra fields are ignored.
    If ``quotes`` is true, enclosing double quotes are stripped and an unclosed quote consumes the
    rest of the line. Otherwise, quotes are treated as literal characters.
    """
    if re.search("[0-9]", null_token):
        raise ValueError(
            f"the null token {null_token!r} could be mistaken for a number or a date"
        )

    def build_field_sql(position: int, data_type: DataType) -> str:
        return (
            _field_text_sql(position, quotes)
            if isinstance(data_type, StringType)
            else _typed(position, data_type)
        )

    passthrough_cols = [f"`{name}`" for name in lines.columns if name != "line"]
    indexed_fields = zip(
        positions or range(len(layout.schema)), layout.schema, strict=True
    )
    field_exprs = (
        f"{build_field_sql(position, field.dataType)} AS {field.name}"
        for position, field in indexed_fields
    )
    return _with_fields(lines, quotes, null_token).selectExpr(
        *passthrough_cols, *field_exprs
    )


def read_files(
    spark: SparkSession, path: str, layout: FileLayout, **options
) -> DataFrame:
    """Read the files under ``path`` as typed rows. ``options`` are passed to ``parse``."""
    return parse(read_text(spark, path).select("line"), layout, **options)


def validate_lines(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Drop blank lines and add ``reason`` and ``bad_column``, which are both null for valid lines.

    The reason is the first of ``header``, ``open_quote``, ``too_few_fields``, ``too_many_fields``
    and ``bad_value`` that applies. For ``bad_value``, ``bad_column`` is the leftmost invalid column.
    """
    num_fields = len(layout.schema)
    bad_value_clauses = " ".join(
        f"WHEN {_typed(position, field.dataType)} IS NULL AND get(fields, {position}) NOT IN ('', null_token) "
        f"THEN 'bad_value:{field.name}'"
        for position, field in enumerate(layout.schema)
        if not isinstance(field.dataType, StringType)
    )
    error_sql = f"""CASE
        WHEN get(fields, 0) = '{layout.header[0]}' THEN 'header'
        WHEN contains(line, '"') AND line RLIKE r'{_UNCLOSED_QUOTE}' THEN 'open_quote'
        WHEN size(fields) < {num_fields} THEN 'too_few_fields'
        WHEN size(fields) > {num_fields} THEN 'too_many_fields'
        {bad_value_clauses}
    END"""
    error_parts = F.split("fault", ":")
    return with_column_evaluated_once(
        _with_fields(lines, quotes=False), "fault", F.expr(error_sql)
    ).select(
        *lines.columns,
        F.get(error_parts, 0).alias("reason"),
        F.get(error_parts, 1).alias("bad_column"),
    )


def malformed(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Return the lines that fail validation, with their rejection reasons."""
    return validate_lines(lines, layout).filter(F.col("reason").isNotNull())


def accepted(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse the lines that pass validation into typed rows."""
    return parse(
        validate_lines(lines, layout)
        .filter(F.col("reason").isNull())
        .select(*lines.columns),
        layout,
    )
