"""Graph reports over a data folder."""

from pyspark.sql import DataFrame, SparkSession

from clicklens.links import pages, users
from clicklens.sources import tables


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the links that visitors followed, within and across sites."""
    return pages.page_rank(tables.hits(spark, data_dir))


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of clicks from a site's home page to each of its pages."""
    return pages.click_depth(tables.hits(spark, data_dir))


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group visitor ids that are connected by shared client IPs."""
    return users.linked_user_groups(tables.hits(spark, data_dir))
