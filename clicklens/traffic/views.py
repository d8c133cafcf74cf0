"""The two logs by name, for SQL text."""

from pyspark.sql import DataFrame

from clicklens.sources import schemas


def register_views(hits: DataFrame, visits: DataFrame) -> None:
    """Name the logs ``web_hits`` and ``web_visits`` in their session.

    ``hits_v1`` and ``visits_v1`` hold the same rows under the collectors' column names, such as
    ``UserID``, so that SQL written for their exports runs unchanged.
    """
    hits.createOrReplaceTempView("web_hits")
    visits.createOrReplaceTempView("web_visits")
    hits.select(*schemas.HITS.names).toDF(*schemas.HIT_HEADER).createOrReplaceTempView(
        "hits_v1"
    )
    visits.select(*schemas.VISITS.names).toDF(
        *schemas.VISIT_HEADER
    ).createOrReplaceTempView("visits_v1")


def run_sql(hits: DataFrame, visits: DataFrame, text: str, **parameters) -> DataFrame:
    """Run SQL over the views; ``parameters`` fill its ``:name`` markers."""
    register_views(hits, visits)
    return hits.sparkSession.sql(text, args=parameters or None)
