"""Skew sweep pipeline: read raw files and compute the skewed join's counts at every region threshold."""

from pyspark.sql import DataFrame, SparkSession

from clicklens.plans.steps import step
from clicklens.skew.pairs import threshold_sweep
from clicklens.skew.samples import SkewScenario
from clicklens.sources import tsv
from clicklens.sources.outputs import write_output


def run_sampled_sweep(
    hits: DataFrame, visits: DataFrame, scenario: SkewScenario
) -> DataFrame:
    """Sample and skew both logs once, then evaluate all thresholds from a single join of the samples."""
    return threshold_sweep(scenario.hits(hits), scenario.visits(visits))


def run(
    spark: SparkSession,
    hits_path: str,
    visits_path: str,
    output_path: str,
    scenario: SkewScenario = SkewScenario(),
) -> DataFrame:
    """Write ``threshold``, ``group_count`` and ``joined_rows`` to ``output_path`` and return them."""
    with step(
        spark,
        "skew_sweep",
        "Join the skewed samples and count groups for every region threshold",
    ):
        hits = tsv.read_files(spark, hits_path, tsv.HIT_LAYOUT)
        visits = tsv.read_files(spark, visits_path, tsv.VISIT_LAYOUT)
        return write_output(run_sampled_sweep(hits, visits, scenario), output_path)
