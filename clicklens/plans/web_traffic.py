"""Web traffic pipeline: build four reports and the threshold sweep from raw hit and visit files."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.plans.skew_sweep import run_sampled_sweep
from clicklens.plans.steps import step
from clicklens.skew.samples import SkewScenario
from clicklens.sources import tsv
from clicklens.sources.outputs import write_output
from clicklens.sources.scratch import materialize
from clicklens.traffic import reports
from clicklens.traffic.views import register_views

_HIT_COLUMNS = ["watch_id", "event_date", "counter_id", "region_id", "user_id", "os"]
_VISIT_COLUMNS = [
    "visit_id",
    "start_date",
    "counter_id",
    "user_id",
    "duration",
    "page_views",
]


def run(
    spark: SparkSession,
    hits_path: str,
    visits_path: str,
    output_path: str,
    scenario: SkewScenario = SkewScenario(),
    sql_reports: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Write each report to ``<output_path>/<name>`` in its own job group and return the reports by name.

    The files are parsed once into a columnar copy. It holds the six columns of each log that the built-in
    reports need, or all columns if ``sql_reports`` is given. SQL reports query the ``web_hits`` and
    ``web_visits`` views, which always expose the full logs. Raises ``StepFailed`` if a step fails.
    """
    with step(spark, "load", "Parse the hit and visit files"):
        hits = tsv.read_files(spark, hits_path, tsv.HIT_LAYOUT)
        visits = tsv.read_files(spark, visits_path, tsv.VISIT_LAYOUT)
        if sql_reports:
            hits, visits = materialize(hits, "hits"), materialize(visits, "visits")
            register_views(hits, visits)
        else:
            register_views(hits, visits)
            hits, visits = materialize(hits[_HIT_COLUMNS], "hits"), materialize(
                visits[_VISIT_COLUMNS], "visits"
            )

    built_in_reports = {
        "totals": ("Total hits and unique users", lambda: reports.traffic_totals(hits)),
        "top_regions": (
            "The regions with most hits",
            lambda: reports.top_regions(hits),
        ),
        "visit_stats": (
            "Visit durations and page views",
            lambda: reports.visit_stats(visits),
        ),
        "visits_by_os": (
            "Distinct visits per operating system",
            lambda: reports.visits_by_os(hits, visits),
        ),
        "sweep": (
            "The skewed join at every region threshold",
            lambda: run_sampled_sweep(hits, visits, scenario),
        ),
    }
    outputs = {}
    for name, (description, build_report) in built_in_reports.items():
        with step(spark, name, description):
            outputs[name] = write_output(build_report(), f"{output_path}/{name}")
    for name, query in (sql_reports or {}).items():
        with step(spark, f"sql_{name}", query):
            outputs[f"sql_{name}"] = write_output(
                spark.sql(query), f"{output_path}/sql_{name}"
            )
    return outputs


def build_dashboard_metrics(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Combine the built-in reports into a long-format dashboard table with one row per metric value."""

    def unpivot_report(
        report_name: str, metrics: list[str], position: Column, group_id: Column
    ) -> DataFrame:
        projected = outputs[report_name].select(
            position.cast("int").alias("position"),
            group_id.cast("long").alias("group_id"),
            *(F.col(metric).cast("double") for metric in metrics),
        )
        unpivoted = projected.unpivot(
            ["position", "group_id"], metrics, "metric", "value"
        )
        return unpivoted.select(
            F.lit(report_name).alias("report"),
            "metric",
            "position",
            "group_id",
            "value",
        )

    metric_dfs = [
        unpivot_report("totals", ["total_hits", "unique_users"], F.lit(1), F.lit(None)),
        unpivot_report(
            "top_regions", ["hits_count"], F.col("position"), F.col("region_id")
        ),
        unpivot_report(
            "visit_stats",
            ["avg_duration", "avg_pageviews", "max_duration"],
            F.lit(1),
            F.lit(None),
        ),
        unpivot_report("visits_by_os", ["visit_count"], F.col("position"), F.col("os")),
        unpivot_report(
            "sweep", ["group_count"], F.col("threshold") + 1, F.col("threshold")
        ),
    ]
    return reduce(DataFrame.unionByName, metric_dfs)
