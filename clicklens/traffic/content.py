"""Content and traffic source reports. A page is a URL without its query string and fragment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.addresses import (
    host_of,
    normalize_phrase,
    page_of,
    query_parameter,
    strict_url_decode,
)
from clicklens.functions.aggregates import most_frequent, row_count
from clicklens.operators.groups import with_group_value
from clicklens.operators.ranking import descending_order, top_k_per_group
from clicklens.operators.shaping import with_column_evaluated_once
from clicklens.sources.scratch import materialize

SEARCH_PARAMETER = "q"


def top_pages_per_counter(hits: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most viewed pages per site, with their unique visitor count and most frequent title.

    Visitors and titles are counted as two grouping sets in a single scan, which avoids a join.
    """
    keys = ["counter_id", "page"]
    page_hits = with_column_evaluated_once(hits, "page", page_of("url")).dropna(
        subset=keys
    )
    views = page_hits.select(
        *keys, "user_id", F.nullif("title", F.lit("")).alias("title")
    )
    view_counts = views.groupingSets(
        [[*keys, "user_id"], [*keys, "title"]], *keys, "user_id", "title"
    ).agg(row_count().alias("views"), (F.grouping("title") == 1).alias("by_user"))
    page_stats = view_counts.groupBy(*keys).agg(
        F.sum(F.when(F.col("by_user"), F.col("views"))).alias("hits"),
        F.count("user_id").alias("unique_users"),
        most_frequent(F.col("title"), F.col("views")).alias("title"),
    )
    ranked = top_k_per_group(
        page_stats, ["counter_id"], descending_order("hits", "page"), k
    )
    return ranked.select(*keys, "position", "hits", "unique_users", "title")


def with_source(hits: DataFrame) -> DataFrame:
    """Add ``source_kind`` and, for an external source, ``source_host``.

    A hit is ``direct`` if it has no referer, ``unknown`` if the referer has no host, ``internal`` if
    the referer host matches the page host, and ``external`` otherwise.
    """
    referring_host = F.col("source_host")
    source_kind = (
        F.when(referring_host == host_of("url"), "internal")
        .when(referring_host.isNotNull(), "external")
        .when(F.col("referer") != "", "unknown")
        .otherwise("direct")
    )
    classified = hits.withColumn("source_host", host_of("referer")).withColumn(
        "source_kind", source_kind
    )
    return classified.withColumn(
        "source_host", F.when(F.col("source_kind") == "external", referring_host)
    )


def traffic_sources(hits: DataFrame) -> DataFrame:
    """Count hits and unique visitors per site and source, with each source's share of the site's hits."""
    sources = (
        with_source(hits)
        .groupBy("counter_id", "source_kind", "source_host")
        .agg(
            row_count().alias("hits"), F.count_distinct("user_id").alias("unique_users")
        )
    )
    with_site_totals = with_group_value(
        materialize(sources, "sources"), ["counter_id"], F.sum, "hits", "site_hits"
    )
    return with_site_totals.withColumn(
        "share", F.col("hits") / F.col("site_hits")
    ).drop("site_hits")


def search_phrases(hits: DataFrame) -> DataFrame:
    """Count hits and unique visitors per site and referer search phrase, skipping phrases with invalid encoding."""
    searches = hits.filter(F.col("referer").contains(f"{SEARCH_PARAMETER}=")).select(
        "counter_id",
        "user_id",
        query_parameter("referer", SEARCH_PARAMETER).alias("encoded"),
    )
    # Pre-aggregate repeated searches before the expensive URL decoding.
    search_counts = searches.groupBy("counter_id", "user_id", "encoded").agg(
        row_count().alias("hits")
    )
    phrases = with_column_evaluated_once(
        search_counts, "phrase", normalize_phrase(strict_url_decode(F.col("encoded")))
    )
    return (
        phrases.filter(F.col("phrase").isNotNull())
        .groupBy("counter_id", "phrase")
        .agg(
            F.sum("hits").alias("hits"),
            F.count_distinct("user_id").alias("unique_users"),
        )
    )
