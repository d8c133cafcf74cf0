"""Recommend unvisited sites using item-based collaborative filtering.

A candidate site's score is the maximum of its popularity score and its affinity scores from the
visitor's sites. For a visitor with n sites, the top k unvisited sites are therefore within the
first n + k entries of each ranking, so truncating the rankings there does not change the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count
from clicklens.operators.groups import with_group_value
from clicklens.operators.joins import skew_join
from clicklens.operators.ranking import descending_order, top_k_per_group, with_position
from clicklens.operators.sequences import with_previous
from clicklens.sources.schemas import USER_SITE_KEYS
from clicklens.sources.scratch import materialize
from clicklens.visitors.audience import filter_dated_hits
from clicklens.visitors.overlap import NO_COOKIE_USER

# Shrinks the affinities of sites with few links, so their visitors fall back on popularity.
_PRIOR_LINKS = 10
_POPULARITY_WEIGHT = 0.5


def compute_site_usage(hits: DataFrame) -> DataFrame:
    """Count active ``days`` per visitor and site, excluding the ID shared by all cookieless visitors."""
    identified_hits = filter_dated_hits(hits).filter(F.col("user_id") != NO_COOKIE_USER)
    return identified_hits.groupBy(*USER_SITE_KEYS).agg(
        F.count_distinct("event_date").alias("days")
    )


def rank_site_neighbours(usage: DataFrame) -> DataFrame:
    """Rank each site's ``neighbour`` sites by ``position``, with their smoothed share of its links as ``affinity``.

    For each visitor, the most used site is linked to all their other sites, and each site is linked to the
    next in a per-visitor pseudorandom order. This captures frequently co-visited sites and, unlike counting
    all pairs, stays linear in the number of sites per visitor, which matters for crawlers.
    """
    hashed = usage.withColumn("place", F.xxhash64(*USER_SITE_KEYS))
    lagged = with_previous(
        hashed, ["user_id"], ["place"], F.shiftright("place", 56), ["counter_id"]
    )
    usage_sort_key = F.struct("days", "place", "counter_id")
    with_main_site = with_group_value(
        materialize(lagged, "chained"), ["user_id"], F.max, usage_sort_key, "main"
    )
    partners = F.explode(F.array("main.counter_id", "previous.counter_id")).alias(
        "partner"
    )
    site = F.col("counter_id")
    partner = F.col("partner")
    symmetric_pairs = (
        F.struct(src.alias("counter_id"), dst.alias("neighbour"))
        for src, dst in ((site, partner), (partner, site))
    )
    links = (
        with_main_site.select(site, partners)
        .filter(site != partner)
        .select(F.inline(F.array(*symmetric_pairs)))
    )
    link_counts = materialize(
        links.groupBy("counter_id", "neighbour").agg(row_count().alias("links")),
        "links",
    )

    ranked = with_position(link_counts, [site, *descending_order("links", "neighbour")])
    site_stats = ranked.groupBy("counter_id").agg(
        F.sum("links").alias("all_links"), F.min("position").alias("first")
    )
    affinity = F.col("links") / (F.col("all_links") + _PRIOR_LINKS)
    position = F.col("position") - F.col("first") + 1
    neighbours = skew_join(ranked, site_stats, ["counter_id"])
    return neighbours.select(
        "counter_id",
        "neighbour",
        affinity.alias("affinity"),
        position.alias("position"),
    )


def _tier(position: Column) -> Column:
    """Bucket positions into exponentially growing tiers: 1-15 is tier 0, 16-31 is tier 1, and so on."""
    return F.length(F.bin(F.greatest(position, F.lit(8)).cast("long"))) - 4


def _related_candidates(usage: DataFrame, k: int) -> DataFrame:
    """Generate candidates from site neighbours, joining by tier to limit fan-out to roughly what a visitor needs."""
    neighbours = materialize(
        rank_site_neighbours(usage).withColumn("tier", _tier(F.col("position"))),
        "neighbours",
    )
    with_site_count = with_group_value(
        usage, ["user_id"], F.count, "counter_id", "sites"
    )
    required_tiers = materialize(
        with_site_count.withColumn(
            "tier", F.explode(F.sequence(F.lit(0), _tier(F.col("sites") + k)))
        ),
        "wanted",
    )
    candidates = skew_join(required_tiers, neighbours, ["counter_id", "tier"]).filter(
        F.col("position") <= F.col("sites") + k
    )
    score = F.col("days") * F.col("affinity")
    return candidates.select(
        "user_id", F.col("neighbour").alias("counter_id"), score.alias("vote")
    )


def _popular_candidates(usage: DataFrame, k: int) -> DataFrame:
    """Return the n + k most popular sites for each visitor with n sites, which covers ``k`` unvisited if available."""
    user_counts = usage.groupBy("counter_id").agg(row_count().alias("users"))
    ranking = with_position(user_counts, descending_order("users", "counter_id"))
    score = _POPULARITY_WEIGHT * F.col("users") / max(usage.count(), 1)
    site_counts = usage.groupBy("user_id").agg(row_count().alias("sites"))
    required_positions = site_counts.withColumn(
        "position", F.explode(F.sequence(F.lit(1), (F.col("sites") + k).cast("int")))
    )
    return skew_join(required_positions, ranking, ["position"]).select(
        "user_id", "counter_id", score.alias("vote")
    )


def recommend_counters(hits: DataFrame, k: int = 5) -> DataFrame:
    """Recommend ``k`` unvisited sites per visitor (all of them if fewer exist), ranked best first by ``position``."""
    usage = materialize(compute_site_usage(hits), "usage")
    visited = usage.select(*USER_SITE_KEYS, F.lit(True).alias("used"))
    candidates = _related_candidates(usage, k).unionByName(
        _popular_candidates(usage, k)
    )
    candidates = candidates.unionByName(visited, allowMissingColumns=True)
    score = F.max("vote").alias("score")
    unvisited = (
        candidates.groupBy(*USER_SITE_KEYS)
        .agg(score, F.count("used").alias("used"))
        .filter(F.col("used") == 0)
    )
    ranked = top_k_per_group(
        unvisited, ["user_id"], descending_order("score", "counter_id"), k
    )
    return ranked.select("user_id", "position", "counter_id")
