"""Tests for the end-to-end pipelines and the CLI."""

import pyarrow.parquet as pq
import pytest

from clicklens import cli
from clicklens.ingest import queries as deliveries
from clicklens.plans import skew_sweep, taxi_wide_etl, web_traffic
from clicklens.plans.steps import StepFailed
from clicklens.session import job_group
from clicklens.skew.pairs import threshold_sweep
from clicklens.skew.samples import SkewScenario, sample_users
from clicklens.sources import scratch, tables, tsv
from clicklens.sources.outputs import read_output
from clicklens.traffic import reports
from tests.support import assert_same_rows, rows_of, shared_data_dir


@pytest.fixture(scope="module")
def raw_files(tmp_path_factory):
    raw_dir = tmp_path_factory.mktemp("raw")
    for name in ("hit_lines", "visit_lines"):
        lines = pq.read_table(tables.table_path(shared_data_dir("sf0.01"), name))[
            "line"
        ].to_pylist()
        (raw_dir / f"{name}.tsv").write_text("\n".join(lines))
    return str(raw_dir / "hit_lines.tsv"), str(raw_dir / "visit_lines.tsv")


@pytest.fixture
def logs(spark, raw_files):
    return tsv.read_files(spark, raw_files[0], tsv.HIT_LAYOUT), tsv.read_files(
        spark, raw_files[1], tsv.VISIT_LAYOUT
    )


def jobs_in_group(spark, group_id):
    return set(spark.sparkContext.statusTracker().getJobIdsForGroup(group_id))


def run_command(spark, *argv):
    return cli.execute(spark, cli.parse_args([str(arg) for arg in argv]))


def test_web_traffic_pipeline_writes_each_report_in_its_own_job_group(
    spark, raw_files, logs, tmp_path
):
    hits, visits = logs
    scenario = SkewScenario(hit_fraction=0.5, visit_fraction=0.5)
    sql = "SELECT count(DISTINCT Title) AS titles FROM hits_v1"
    expected = {
        "totals": reports.traffic_totals(hits),
        "top_regions": reports.top_regions(hits),
        "visit_stats": reports.visit_stats(visits),
        "visits_by_os": reports.visits_by_os(hits, visits),
        "sweep": threshold_sweep(scenario.hits(hits), scenario.visits(visits)),
        "sql_titles": hits.selectExpr("count(DISTINCT title)"),
    }
    job_ids_before = {name: jobs_in_group(spark, name) for name in expected}
    outputs = web_traffic.run(
        spark, *raw_files, str(tmp_path), scenario, sql_reports={"titles": sql}
    )

    assert outputs.keys() == expected.keys()
    assert all(jobs_in_group(spark, name) - job_ids_before[name] for name in expected)
    for name, report in expected.items():
        assert_same_rows(read_output(spark, f"{tmp_path}/{name}"), report)
    metrics = rows_of(web_traffic.build_dashboard_metrics(outputs))
    assert (
        len(metrics) == 125
        and ("totals", "total_hits", 1, None, float(hits.count())) in metrics
    )


def test_step_failure_reports_step_name_and_preserves_earlier_outputs(
    spark, raw_files, tmp_path
):
    with job_group(spark, "outer", "The caller's own label"):
        with pytest.raises(StepFailed) as exc_info:
            web_traffic.run(
                spark,
                *raw_files,
                str(tmp_path),
                sql_reports={"bad": "SELECT nothing FROM web_hits"},
            )
        assert spark.sparkContext.getLocalProperty("spark.jobGroup.id") == "outer"
    assert spark.sparkContext.getLocalProperty("spark.jobGroup.id") is None
    assert (
        exc_info.value.step_name == "sql_bad"
        and read_output(spark, f"{tmp_path}/sweep").count() == 100
    )


def test_skew_sweep_pipeline_uses_default_scenario(spark, raw_files, logs, tmp_path):
    expected = threshold_sweep(
        SkewScenario().hits(logs[0]), SkewScenario().visits(logs[1])
    )
    assert_same_rows(skew_sweep.run(spark, *raw_files, str(tmp_path)), expected)


def test_taxi_wide_etl_writes_wide_table_and_returns_sorted_summary(spark, tmp_path):
    trips = tables.trips(spark, shared_data_dir("sf0.001"))
    summary = taxi_wide_etl.run(
        spark,
        tables.table_path(shared_data_dir("sf0.001"), "taxi_trips"),
        str(tmp_path),
    )
    wide_df = read_output(spark, f"{tmp_path}/wide")
    assert wide_df.columns == [
        *trips.columns,
        *(f"w_{i}" for i in range(1, 101)),
        "w_total",
        "copy_id",
    ]
    assert wide_df.count() == 10 * trips.count()
    positions = [position for (position,) in rows_of(summary, "position")]
    assert positions == list(range(1, len(positions) + 1))


def test_query_accepts_cli_parameters(spark, tmp_path):
    data_dir = shared_data_dir("sf0.001")
    args = [
        "query",
        "busiest_sites",
        "--data",
        data_dir,
        "--set",
        "k=3",
        "--save",
        tmp_path / "out",
    ]
    assert run_command(spark, *args) == 0
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3


def test_save_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    assert (
        run_command(
            spark,
            "query",
            "top_regions",
            "--data",
            shared_data_dir("sf0.001"),
            "--save",
            tmp_path,
        )
        == 1
    )
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_command_output_can_be_used_as_next_command_input(spark, tmp_path):
    sample_dir = tmp_path / "sample"
    data_dir = shared_data_dir("sf0.01")
    sample_args = [
        "query",
        "sample_users_consistently",
        "--data",
        data_dir,
        "--set",
        f"output={sample_dir}",
    ]
    assert (
        run_command(spark, *sample_args) == 0 and run_command(spark, *sample_args) == 0
    )
    assert (
        run_command(
            spark,
            "query",
            "traffic_totals",
            "--data",
            sample_dir,
            "--save",
            tmp_path / "totals",
        )
        == 0
    )
    expected = reports.traffic_totals(sample_users(tables.hits(spark, data_dir)))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/totals"), expected)


def test_raw_files_can_be_ingested_queried_and_streamed(
    spark, raw_files, logs, tmp_path, capsys
):
    hits, visits = raw_files
    for mode in ("lenient", "raw-quotes", "strict", "resume"):
        assert (
            run_command(
                spark,
                "ingest",
                "hits",
                "--mode",
                mode,
                "--files",
                hits,
                "--output",
                tmp_path / mode,
            )
            == 0
        )
    assert read_output(spark, f"{tmp_path}/lenient").count() == logs[0].count()

    capsys.readouterr()
    assert (
        run_command(
            spark,
            "sql",
            "--hits",
            hits,
            "--visits",
            visits,
            "SELECT count(*) FROM visits_v1",
        )
        == 0
    )
    assert str(logs[1].count()) in capsys.readouterr().out

    output_args = ["--output", tmp_path / "job", "--save", tmp_path / "ranking"]
    assert (
        run_command(spark, "stream", "top-regions", tmp_path / "lenient", *output_args)
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/ranking"), reports.top_regions(logs[0])
    )


@pytest.mark.parametrize(
    "command, query, history",
    [
        ("merge-hits", deliveries.merge_hit_delivery, "web_hits"),
        ("merge-visits", deliveries.upsert_visit_delivery, "web_visits"),
        ("refresh-daily", deliveries.refresh_daily_traffic, "web_hits"),
    ],
)
def test_merge_from_raw_files_matches_merge_from_lines_table(
    spark, raw_files, tmp_path, command, query, history
):
    data_dir = shared_data_dir("sf0.01")
    inputs = [
        "--files",
        raw_files[history == "web_visits"],
        "--history",
        tables.table_path(data_dir, history),
    ]
    assert (
        run_command(
            spark,
            command,
            "monday",
            *inputs,
            "--output",
            tmp_path / "job",
            "--save",
            tmp_path / "out",
        )
        == 0
    )
    expected = query(spark, data_dir).drop("touched", "refreshed")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out").select(*expected.columns), expected
    )


def test_failed_command_returns_nonzero_exit_code(spark, tmp_path, caplog):
    missing_path = tmp_path / "missing"
    assert (
        run_command(
            spark,
            "web-traffic",
            "--hits",
            missing_path,
            "--visits",
            missing_path,
            "--output",
            tmp_path,
        )
        == 1
    )
    assert "step load failed" in caplog.text


def test_list_command_does_not_require_spark_session(capsys):
    assert cli.main(["list"]) == 0
    assert "top_regions" in capsys.readouterr().out


def test_scratch_files_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(3), "numbers").inputFiles()
    )


def test_cluster_session_requires_checkpoint_dir():
    class FakeClusterSession:
        """Stub for a cluster SparkSession with no checkpoint directory configured."""

        master = "yarn"
        conf = {}
        sparkContext = property(lambda self: self)

        def getCheckpointDir(self):
            return None

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_folder(FakeClusterSession())
