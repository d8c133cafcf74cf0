"""Tests for ingesting lines with an unknown field order, using reordered or synthetic lines."""

import itertools
import random

import numpy as np
import pytest

from clicklens import cli
from clicklens.functions.assignment import min_cost_assignment
from clicklens.ingest.binding import infer_field_mapping, ingest_with_inferred_mapping
from clicklens.sources import schemas, tables, tsv
from clicklens.sources.outputs import read_output
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    rows_of,
    shared_data_dir,
    sql_rows,
)


@pytest.mark.parametrize("seed", range(20))
def test_min_cost_assignment_matches_brute_force(seed):
    costs = np.random.default_rng(seed).integers(0, 6 + seed, (4 + seed % 3, 6))
    row_indices = range(len(costs))
    assignment = min_cost_assignment(costs)
    assert len(set(assignment)) == len(costs)
    candidates = itertools.permutations(range(6), len(costs))
    assert costs[row_indices, assignment].sum() == min(
        costs[row_indices, candidate].sum() for candidate in candidates
    )


@pytest.mark.parametrize(
    "layout", [tsv.HIT_LAYOUT, tsv.VISIT_LAYOUT], ids=["hits", "visits"]
)
def test_ingest_like_handles_reordered_and_extra_fields(spark, tmp_path, layout):
    data_dir = shared_data_dir("sf0.01")
    width = len(layout.schema)
    rng = random.Random(layout.source)
    lines = [
        line
        for (line,) in sql_rows(
            data_dir, f"SELECT line FROM {layout.source[:-1]}_lines"
        )
        if line.strip()
    ]
    lines, order = rng.sample(lines, 1_000), rng.sample(range(width + 3), width + 3)
    records = [
        [*(line.split("\t") + [""] * width)[:width], str(n), "collector-1", "0"]
        for n, line in enumerate(lines)
    ]
    (tmp_path / "in.tsv").write_text(
        "\n".join("\t".join(record[i] for i in order) for record in records)
    )
    tables.load(spark, data_dir, f"web_{layout.source}").limit(1_000).write.parquet(
        str(tmp_path / "like")
    )

    paths = {"files": "in.tsv", "like": "like", "output": "table", "save": "report"}
    command = [
        "ingest-like",
        layout.source,
        *(f"--{key}={tmp_path / name}" for key, name in paths.items()),
    ]
    assert cli.execute(spark, cli.parse_args(command)) == 0
    report = rows_of(
        spark.read.parquet(str(tmp_path / "report")),
        "column_name",
        "field",
        "loaded_rows",
    )
    assert report == [
        (name, order.index(i) + 1, 1_000) for i, name in enumerate(layout.schema.names)
    ]
    expected_df = tsv.parse(
        make_df(spark, "line string", zip(lines)), layout, quotes=False
    )
    assert_same_rows(
        read_output(spark, str(tmp_path / "table"), layout.schema), expected_df
    )


@pytest.mark.parametrize("order", [(0, 1, 2), (1, 0, 2)])
def test_similar_columns_are_disambiguated_by_other_fields_in_row(spark, order):
    def make_rows(start_day):
        timestamps = (at(3_600 * hour, start_day) for hour in range(1_200))
        return [(ts, ts + (at(5 * 3_600) - at()), ts.date()) for ts in timestamps]

    reference_df = make_df(
        spark, "local timestamp, shifted timestamp, day date", make_rows(0)
    )
    lines = [
        "\t".join(str(row[i]).removesuffix("+00:00") for i in order)
        for row in make_rows(400)
    ]
    assert (
        tuple(
            infer_field_mapping(
                make_df(spark, "line string", zip(lines)), reference_df
            ).values()
        )
        == order
    )


def test_each_column_maps_to_distinct_field_for_malformed_or_empty_input(
    spark, awkward_data, tmp_path
):
    visits_df = tables.visits(spark, awkward_data)
    empty_df = make_df(spark, schemas.VISITS, [])
    cases = [
        (["1", " ", "x\t2025-99-99", "9" * 400], visits_df, 3),
        ([], visits_df, 0),
        (["1\t2"], empty_df, 1),
    ]
    for lines, reference_df, expected_count in cases:
        report = rows_of(
            ingest_with_inferred_mapping(
                make_df(spark, "line string", zip(lines)),
                reference_df,
                tsv.VISIT_LAYOUT,
                str(tmp_path),
            )
        )
        assert sorted(row[2] for row in report) == list(range(1, 13)) and {
            row[3] for row in report
        } == {expected_count}
