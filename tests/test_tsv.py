"""Tests for parsing raw TSV lines. The malformed lines are synthetic test data."""

import datetime
import re

import pytest
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampType,
)

from clicklens.ingest.definitions import parsed_lines_sql
from clicklens.sources import tables, text, tsv
from clicklens.sources.schemas import build_schema
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    rows_of,
    settings,
    shared_data_dir,
)

SCHEMA = build_schema(
    id=IntegerType(),
    n=LongType(),
    s=ShortType(),
    t=StringType(),
    ts=TimestampType(),
    d=DateType(),
)
LAYOUT = tsv.FileLayout("demo", SCHEMA, "d", ("Id", "N", "S", "T", "Ts", "D"))
TIME = datetime.datetime(2024, 1, 2, 3, 4, 5, tzinfo=datetime.UTC)
DATE = datetime.date(2024, 1, 2)
TRAILING_FIELDS = "2024-01-02 03:04:05\t2024-01-02"

# Each case is (input line, expected row, quarantine reason, offending column).
CASES = [
    (f"1\t5\t7\tok\t{TRAILING_FIELDS}", (1, 5, 7, "ok", TIME, DATE), None, None),
    ("2\t\\N\t\\N\t\\N\t\\N\t\\N", (2, None, None, None, None, None), None, None),
    ("3\t\t\t\t\t", (3, None, None, None, None, None), None, None),
    (
        f"4\t5\t7\tok\t{TRAILING_FIELDS}\tx\ty",
        (4, 5, 7, "ok", TIME, DATE),
        "too_many_fields",
        None,
    ),
    ("5\t5\t7", (5, 5, 7, None, None, None), "too_few_fields", None),
    (
        f"6\t18446744073709551615\t40000\tok\t{TRAILING_FIELDS}",
        (6, None, None, "ok", TIME, DATE),
        "bad_value",
        "n",
    ),
    (
        "7\t5\t7\tok\t0000-00-00 00:00:00\t0000-00-00",
        (7, 5, 7, "ok", None, None),
        "bad_value",
        "ts",
    ),
    (
        f'8\t5\t7\t"open\t{TRAILING_FIELDS}',
        (8, 5, 7, f"open\t{TRAILING_FIELDS}", None, None),
        "open_quote",
        None,
    ),
    (f"9\t5\t7\ta\\tb\t{TRAILING_FIELDS}", (9, 5, 7, "a\\tb", TIME, DATE), None, None),
    (f'10\t5\t7\t""\t{TRAILING_FIELDS}', (10, 5, 7, "", TIME, DATE), None, None),
    (
        f'11\t5\t7\t"q" r\t{TRAILING_FIELDS}',
        (11, 5, 7, '"q" r', TIME, DATE),
        None,
        None,
    ),
    (
        f'12\t-5\t1.5\t" Ünï "\t{TRAILING_FIELDS}',
        (12, -5, None, " Ünï ", TIME, DATE),
        "bad_value",
        "s",
    ),
    (
        "13\t5\t7\tok\t2024-01-02 03:04:05\t2024-02-30",
        (13, 5, 7, "ok", TIME, None),
        "bad_value",
        "d",
    ),
    ("Id\tN\tS\tT\tTs\tD", (None, None, None, "T", None, None), "header", None),
]
BLANK_LINES = ["", "   ", "\t\t"]


def make_lines_df(spark, lines):
    return make_df(spark, "line string", [(line,) for line in lines])


@pytest.fixture
def all_lines(spark):
    return make_lines_df(spark, [line for line, *_ in CASES] + BLANK_LINES)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_field_becomes_null_without_affecting_other_fields(
    spark, all_lines, ansi
):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_same_rows(tsv.parse(all_lines, LAYOUT), [row for _, row, *_ in CASES])


def test_malformed_lines_report_first_failure_reason(all_lines):
    expected = [(line, reason, column) for line, _, reason, column in CASES if reason]
    assert_same_rows(tsv.malformed(all_lines, LAYOUT), expected)


def test_valid_lines_are_accepted(all_lines):
    assert_same_rows(
        tsv.accepted(all_lines, LAYOUT),
        [row for _, row, reason, _ in CASES if not reason],
    )


def test_quotes_are_preserved_when_quoting_is_disabled(spark):
    lines = make_lines_df(
        spark,
        [f'1\t5\t7\t"open\t{TRAILING_FIELDS}', f'2\t"5"\t7\t""\t{TRAILING_FIELDS}'],
    )
    expected = [(1, 5, 7, '"open', TIME, DATE), (2, None, 7, '""', TIME, DATE)]
    assert_same_rows(tsv.parse(lines, LAYOUT, quotes=False), expected)


def test_null_token_is_configurable(spark):
    lines = make_lines_df(spark, ["1\t5\t7\tNULL", "2\t5\t7\t\\N"])
    assert rows_of(tsv.parse(lines, LAYOUT, null_token="NULL"), "t") == [
        (None,),
        ("\\N",),
    ]


def test_enclosing_quotes_are_stripped_from_all_fields(spark):
    lines = make_lines_df(
        spark,
        ['"1"\t"\\N"\t""\t"a\tb\\"\t"2024-01-02 03:04:05"\t"2024-01-02', '2\t5\t7\t"'],
    )
    assert_same_rows(
        tsv.parse(lines, LAYOUT),
        [(1, None, None, "a\tb\\", TIME, DATE), (2, 5, 7, "", None, None)],
    )


def test_codegen_method_size_stays_below_jit_limit(spark, capsys):
    lines = tables.hit_lines(spark, shared_data_dir("sf0.001"))
    for transform in (tsv.parse, tsv.malformed, tsv.accepted):
        transform(lines, tsv.HIT_LAYOUT).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


def test_row_count_is_unaffected_by_column_pruning(all_lines):
    parsed_df = tsv.parse(all_lines, LAYOUT)
    assert parsed_df.count() == len(rows_of(parsed_df, "d")) == len(CASES)


@pytest.mark.parametrize(
    "layout, table", [(tsv.HIT_LAYOUT, "hit_lines"), (tsv.VISIT_LAYOUT, "visit_lines")]
)
def test_read_files_matches_spark_csv_reader(spark, tmp_path, layout, table):
    input_dir = str(tmp_path / "files")
    tables.load(spark, shared_data_dir("sf0.01"), table).select("line").write.text(
        input_dir
    )
    expected = spark.read.option("timeZone", "UTC").csv(
        input_dir, schema=layout.schema, sep="\t", nullValue="\\N"
    )
    assert_same_rows(tsv.read_files(spark, input_dir, layout), expected)


@pytest.mark.parametrize("quotes", [True, False])
def test_parse_matches_reference_sql(spark, data_dir, quotes):
    parsed_df = tsv.parse(
        tables.hit_lines(spark, data_dir), tsv.HIT_LAYOUT, quotes=quotes
    )
    assert_matches_sql(
        parsed_df,
        data_dir,
        f"SELECT * FROM {parsed_lines_sql('hit_lines', tsv.HIT_LAYOUT, quotes)}",
    )


def test_line_ids_preserve_line_order_across_file_splits(spark, tmp_path):
    (tmp_path / "long.txt").write_text(
        "".join(f"{number}\n" for number in range(5_000))
    )
    (tmp_path / "short.txt").write_text("0\n1\n2\n")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        rows = sorted(
            rows_of(
                text.read_lines(spark, str(tmp_path)), "file_name", "line_id", "line"
            )
        )
    assert [int(line) for *_, line in rows] == [*range(5_000), 0, 1, 2]
    assert len({row[:2] for row in rows}) == len(rows)
