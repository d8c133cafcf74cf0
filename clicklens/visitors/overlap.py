"""Audience overlap between sites, computed as a top-k Jaccard similarity join.

Counting shared visitors pairwise is quadratic in the number of sites per visitor, and a crawler may visit
every site. Only visitors with few sites are therefore expanded into pairs, while heavy users (``roamers`` in
column names) are encoded as a bitmap per site. The known pairs give each site a similarity lower bound that
any further candidate must reach. Most sites have too few heavy users to reach it and are pruned. The rest
probe an inverted index from heavy users to sites. A sufficiently similar candidate must share at least one
of a site's rarest heavy users, so only those are probed (prefix filtering). The result is exact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count
from clicklens.operators.groups import with_group_value
from clicklens.operators.joins import skew_join
from clicklens.operators.ranking import top_k_per_group, with_position
from clicklens.sources.schemas import USER_SITE_KEYS
from clicklens.sources.scratch import materialize, materialize_measured

NO_COOKIE_USER = 0
MAX_PAIRED_SITES = 200

_PAIR_KEYS = ["counter_id", "other_counter_id"]
_SITE_COLUMNS = ["counter_id", "audience", "bits"]
_POSTING_LIST_KEYS = ["roamer", "tier"]
_SITES_PER_BLOCK = 1_024
_NEIGHBOURS_PER_PARTNER = 8
_SORT_PREFIX_LENGTH = 16
# Prevents floating-point rounding from pruning a site that meets its bound exactly.
_FLOAT_TOLERANCE_FACTOR = 1 + 1e-9


def get_site_visitors(hits: DataFrame) -> DataFrame:
    """Return the distinct visitors of each site, excluding the ID shared by all cookieless visitors."""
    return (
        hits.select(*USER_SITE_KEYS)
        .dropna()
        .filter(F.col("user_id") != NO_COOKIE_USER)
        .distinct()
    )


def count_shared_visitors(site_visitors: DataFrame) -> DataFrame:
    """Count ``shared_users`` for ordered pairs of distinct sites. The input must exclude heavy users."""
    user_sites = (
        site_visitors.groupBy("user_id")
        .agg(F.collect_list("counter_id").alias("sites"))
        .filter(F.size("sites") > 1)
    )
    pairs = user_sites.select(F.explode("sites").alias("counter_id"), "sites").select(
        "counter_id", F.explode("sites").alias("other_counter_id")
    )
    cross_site_pairs = pairs.filter(F.col("counter_id") != F.col("other_counter_id"))
    return cross_site_pairs.groupBy(*_PAIR_KEYS).agg(row_count().alias("shared_users"))


def _build_heavy_user_bitmaps(roaming: DataFrame) -> DataFrame:
    """Return each site's heavy user count (``roamers``) and bitmap (``bits``, a map of 64-bit words).

    Heavy users are indexed in ascending order of site count.
    """
    user_indices = with_position(
        roaming.groupBy("user_id").count(), [F.col("count"), F.col("user_id")]
    ).drop("count")
    bitmask = F.expr("shiftleft(1L, position % 64)")
    indexed = skew_join(roaming, user_indices, ["user_id"])
    words = indexed.groupBy(
        "counter_id", F.shiftright("position", 6).alias("word")
    ).agg(F.bit_or(bitmask).alias("bits"))
    bitmap = F.map_from_entries(F.sort_array(F.collect_list(F.struct("word", "bits"))))
    return words.groupBy("counter_id").agg(
        F.sum(F.bit_count("bits")).alias("roamers"), bitmap.alias("bits")
    )


def _count_shared_heavy_users(bitmap: Column, other_bitmap: Column) -> Column:
    shared_counts = F.map_values(
        F.map_zip_with(
            bitmap,
            other_bitmap,
            lambda _, left, right: F.bit_count(left.bitwiseAND(right)),
        )
    )
    zero = F.lit(0).cast("long")
    return F.coalesce(
        F.aggregate(
            shared_counts, zero, lambda acc, count: acc + F.coalesce(count, zero)
        ),
        zero,
    )


def _jaccard_similarity(shared_users: Column, other_audience: Column) -> Column:
    return shared_users / (F.col("audience") + other_audience - shared_users)


def _ranking_order() -> list[Column]:
    return [F.desc("similarity"), F.desc("shared_users"), F.asc("other_counter_id")]


def _best(pairs: DataFrame, k: int) -> DataFrame:
    ranked = top_k_per_group(pairs, ["counter_id"], _ranking_order(), k)
    return ranked.select(*_PAIR_KEYS, "position", "shared_users", "similarity")


def _merged(known_pairs: DataFrame, heavy_user_pairs: DataFrame, k: int) -> DataFrame:
    """Merge both sets of pairs, keeping each pair's highest score, and return the top ``k`` per site.

    A pair undercounted by using only heavy users either is in ``known_pairs`` with a higher count or is
    outranked by ``k`` known pairs.
    """
    grouped = (
        known_pairs.drop("position").unionByName(heavy_user_pairs).groupBy(*_PAIR_KEYS)
    )
    return _best(
        grouped.agg(
            *(F.max(name).alias(name) for name in ("shared_users", "similarity"))
        ),
        k,
    )


def _decode_heavy_user_bitmap() -> Column:
    """Decode a site's ``bits`` into an array of heavy user indices, rarest first."""

    def decode_word(entry: Column) -> Column:
        set_bits = F.filter(
            F.sequence(F.lit(0), F.lit(63)),
            lambda bit: F.getbit(entry["value"], bit) == 1,
        )
        return F.transform(set_bits, lambda bit: entry["key"] * 64 + bit)

    return F.flatten(F.transform(F.map_entries("bits"), decode_word))


def _explode_heavy_users(sites: DataFrame) -> DataFrame:
    """Return one row per site and heavy user (``roamer``).

    ``remaining`` is an upper bound on the heavy users shared with a candidate that shares no rarer one.
    """
    exploded = sites.select(
        "*", F.posexplode(_decode_heavy_user_bitmap()).alias("rarer", "roamer")
    )
    return exploded.withColumn("remaining", F.col("roamers") - F.col("rarer"))


def _size_tier(unshared_users: Column) -> Column:
    return F.length(F.bin(unshared_users + 1))


def _best_of_blocks(compared: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches for each row's site within its ``block``, counting only shared heavy users."""

    def score_candidate(candidate: Column) -> Column:
        shared_users = F.when(
            candidate["counter_id"] != F.col("counter_id"),
            _count_shared_heavy_users(F.col("bits"), candidate["bits"]),
        )
        site_fields = (
            candidate[name].alias(name) for name in ("counter_id", "audience")
        )
        return F.struct(
            *site_fields, F.coalesce(shared_users, F.lit(0)).alias("shared")
        )

    def build_sort_key(candidate: Column) -> Column:
        shared_users = candidate["shared"]
        sort_fields = (-_jaccard_similarity(shared_users, candidate["audience"])).alias(
            "distance"
        ), (-shared_users).alias("unshared")
        return F.struct(*sort_fields, candidate["counter_id"].alias("other_counter_id"))

    ranked = F.sort_array(
        F.transform(F.transform("block", score_candidate), build_sort_key)
    )
    top_pairs = compared.select("counter_id", F.inline(F.slice(ranked, 1, k)))
    metrics = (-F.col("unshared")).alias("shared_users"), (-F.col("distance")).alias(
        "similarity"
    )
    return top_pairs.filter(F.col("unshared") < 0).select(*_PAIR_KEYS, *metrics)


def _find_sorted_neighbours(sites: DataFrame, k: int) -> DataFrame:
    """Find likely matches to tighten the bounds by comparing nearby sites when sorted by their rarest heavy users."""
    with_prefix = sites.select(
        *_SITE_COLUMNS,
        F.slice(_decode_heavy_user_bitmap(), 1, _SORT_PREFIX_LENGTH).alias("rarest"),
    )
    numbered = with_position(
        with_prefix, [F.col("rarest"), F.col("audience"), F.col("counter_id")]
    )
    blocks = numbered.groupBy(F.expr(f"position div {_NEIGHBOURS_PER_PARTNER * k}"))
    blocks = blocks.agg(F.collect_list(F.struct(*_SITE_COLUMNS)).alias("block"))
    return _best_of_blocks(blocks.select("block", F.inline("block")), k)


def _build_probes(
    sites: DataFrame, known_pairs: DataFrame, k: int, largest_audience: int
) -> DataFrame:
    """Select the posting lists to probe for matches reaching a site's ``bound``, its ``k``-th best known similarity."""
    bounds = known_pairs.filter(F.col("position") == k).select(
        "counter_id", F.col("similarity").alias("bound")
    )
    sites_with_bounds = sites.join(bounds, "counter_id", "left").fillna(0.0, "bound")
    audience = F.col("audience")
    bound = F.col("bound")
    unpruned_sites = sites_with_bounds.filter(
        _FLOAT_TOLERANCE_FACTOR * F.col("roamers") / audience >= bound
    )
    # A candidate with more unshared visitors than this misses the bound, even if it shares all remaining heavy users.
    max_unshared = F.least(
        F.floor(F.try_divide(_FLOAT_TOLERANCE_FACTOR * F.col("remaining"), bound))
        - audience,
        F.lit(largest_audience),
    )
    prefixes = _explode_heavy_users(unpruned_sites).filter(max_unshared >= 0)
    tiers = F.explode(F.sequence(F.lit(1), _size_tier(max_unshared))).alias("tier")
    return prefixes.select(*_SITE_COLUMNS, "bound", "remaining", "roamer", tiers)


def _build_posting_blocks(sites: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """Build the probed posting lists as ``block`` arrays of bounded size.

    Each heavy user's sites are tiered by how many visitors they cannot share when that user is the rarest
    one a pair has in common. Among sites with identical heavy users, only the smallest can reach the top ``k``.
    """
    hashed_sites = sites.withColumn("roamer_set", F.sha2(F.to_json("bits"), 256))
    smallest_sites = top_k_per_group(
        hashed_sites, ["roamer_set"], [F.col("audience"), F.col("counter_id")], k + 1
    )
    tier = _size_tier(F.col("audience") - F.col("remaining")).alias("tier")
    postings = materialize(
        _explode_heavy_users(smallest_sites).select(
            "counter_id", "remaining", "roamer", tier
        ),
        "postings",
    )
    block_counts = postings.groupBy(*_POSTING_LIST_KEYS).agg(
        F.ceil(row_count() / _SITES_PER_BLOCK).alias("blocks")
    )
    probed_lists = block_counts.join(
        probes.select(*_POSTING_LIST_KEYS).distinct(), _POSTING_LIST_KEYS
    )
    postings = materialize(
        skew_join(postings, probed_lists, _POSTING_LIST_KEYS), "postings"
    )
    block_id = F.pmod(F.xxhash64("counter_id"), F.col("blocks")).alias("number")
    blocks = skew_join(postings, sites, ["counter_id"]).groupBy(
        *_POSTING_LIST_KEYS, block_id
    )
    return blocks.agg(
        F.collect_list(F.struct(*_SITE_COLUMNS, "remaining")).alias("block")
    ).drop("number")


def _find_heavy_user_candidates(
    sites: DataFrame, known_pairs: DataFrame, k: int, largest_audience: int
) -> DataFrame:
    """Find candidate pairs that may outrank a site's top ``k`` ``known_pairs``.

    Only shared heavy users are counted. The result may contain duplicates.
    """

    def may_reach_bound(candidate: Column) -> Column:
        max_shared = F.least(F.col("remaining"), candidate["remaining"])
        return _FLOAT_TOLERANCE_FACTOR * _jaccard_similarity(
            max_shared, candidate["audience"]
        ) >= F.col("bound")

    probes = materialize(
        _build_probes(sites, known_pairs, k, largest_audience), "probes"
    )
    probed_blocks = skew_join(
        probes,
        materialize(_build_posting_blocks(sites, probes, k), "blocks"),
        _POSTING_LIST_KEYS,
    )
    candidates = _best_of_blocks(
        probed_blocks.withColumn("block", F.filter("block", may_reach_bound)), k
    )
    rank = F.dense_rank().over(
        Window.partitionBy("counter_id").orderBy(*_ranking_order())
    )
    return (
        candidates.withColumn("place", rank).filter(F.col("place") <= k).drop("place")
    )


def audience_overlap(
    hits: DataFrame, k: int = 5, max_paired_sites: int = MAX_PAIRED_SITES
) -> DataFrame:
    """Return the top ``k`` other sites for each site by Jaccard similarity of their audiences.

    ``max_paired_sites`` is the threshold between pairwise and bitmap counting; it never changes the result.
    """
    with_site_counts = with_group_value(
        materialize(get_site_visitors(hits), "members"),
        ["user_id"],
        F.count,
        "counter_id",
        "sites",
    )
    site_visitors, visitor_stats = materialize_measured(
        with_site_counts.select(
            *USER_SITE_KEYS, (F.col("sites") > max_paired_sites).alias("roams")
        ),
        "members",
        roaming=F.count_if("roams"),
    )
    sites = site_visitors.groupBy("counter_id").agg(row_count().alias("audience"))
    if visitor_stats["roaming"]:
        sites = sites.join(
            _build_heavy_user_bitmaps(
                site_visitors.filter("roams").select(*USER_SITE_KEYS)
            ),
            "counter_id",
            "left",
        )
    sites, audience_stats = materialize_measured(
        sites, "sites", largest=F.max("audience")
    )

    pairs = materialize(
        count_shared_visitors(site_visitors.filter(~F.col("roams"))), "pairs"
    )
    other_sites = sites.toDF(*(f"other_{name}" for name in sites.columns))
    pairs = skew_join(
        skew_join(pairs, sites, ["counter_id"]), other_sites, ["other_counter_id"]
    )
    shared_users = F.col("shared_users")
    if visitor_stats["roaming"]:
        pairs = pairs.withColumn(
            "shared_users",
            shared_users
            + _count_shared_heavy_users(F.col("bits"), F.col("other_bits")),
        )
    known_pairs = _best(
        pairs.withColumn(
            "similarity", _jaccard_similarity(shared_users, F.col("other_audience"))
        ),
        k,
    )
    if not visitor_stats["roaming"]:
        return known_pairs

    heavy_user_sites = sites.filter(F.isnotnull("bits"))
    known_pairs = materialize(
        _merged(known_pairs, _find_sorted_neighbours(heavy_user_sites, k), k), "known"
    )
    return _merged(
        known_pairs,
        _find_heavy_user_candidates(
            heavy_user_sites, known_pairs, k, audience_stats["largest"]
        ),
        k,
    )
