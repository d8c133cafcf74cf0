"""Analysis of the page link graph, whose edges run from a hit's referring page to its viewed page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.addresses import is_home_page, page_of
from clicklens.operators import graphs
from clicklens.sources.scratch import materialize


def _extract_page_links(hits: DataFrame, *group_columns: str) -> DataFrame:
    """Return the distinct pairs of referring and viewed page, either of which may be null."""
    pairs = hits.select(
        *group_columns,
        page_of("referer").alias("source"),
        page_of("url").alias("target")
    )
    return materialize(pairs.distinct(), "moves")


def page_rank(
    hits: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` and ``in_links`` count of every viewed or referring page. Scores sum to 1."""
    links = _extract_page_links(hits)
    pages = (
        links.select(F.explode(F.array("source", "target")).alias("node"))
        .dropna()
        .distinct()
    )
    edges = links.filter(F.col("source") != F.col("target"))
    return graphs.page_rank(pages, edges, iterations, damping).withColumnRenamed(
        "node", "page"
    )


def click_depth(hits: DataFrame) -> DataFrame:
    """Compute the shortest path length from a site's home pages to each of its viewed pages; null if unreachable."""
    links = _extract_page_links(
        hits.filter(F.col("counter_id").isNotNull()), "counter_id"
    )
    pages = materialize(
        links.select("counter_id", F.col("target").alias("node")).dropna().distinct(),
        "pages",
    )
    home_pages = pages.filter(is_home_page(F.col("node")))
    depths = graphs.compute_hop_counts(
        home_pages,
        links.filter(F.col("source") != F.col("target")),
        scope=["counter_id"],
    )
    return pages.join(depths, ["counter_id", "node"], "left").withColumnRenamed(
        "node", "page"
    )
