"""Iterative graph algorithms over edge tables with the columns ``source`` and ``target``.

Every iteration is materialized to shared storage, which truncates the lineage and means a lost
executor costs only the tasks it was running. Superseded iterations are deleted. High-degree nodes
are salted to spread them over many tasks.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count, total
from clicklens.operators.groups import with_group_value
from clicklens.operators.hot_keys import HotKeys, get_rows_per_salt, shuffle_partitions
from clicklens.operators.joins import (
    SALT_COLUMN,
    count_join_rows,
    replicate_across_salts,
    add_salt,
    skew_join,
)
from clicklens.operators.shaping import cached
from clicklens.sources.scratch import materialize_measured, release

_LINKS_PER_PARTITION = 100_000
_PRUNE_INTERVAL = 4
_MAX_SHORTCUTS = 2_000_000


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _materialize_and_count(rows: DataFrame, name: str) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_measured(rows, name, size=row_count())
    return materialized, metrics["size"]


def _find_hot_keys(edges: DataFrame, size: int, keys: Sequence[str]) -> HotKeys:
    return (
        HotKeys.of(edges, keys)
        if size > get_rows_per_salt(edges.sparkSession)
        else HotKeys()
    )


def _build_weighted_edges(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, int]:
    """Map edges to node ids and add ``weight``, the fraction of the source's score that each edge carries.

    Every node also gets a zero-weight self-loop, so that it has a row in every iteration.
    """
    edges, edge_count = _materialize_and_count(edges, "edges")
    links = with_group_value(edges, ["source"], F.count, "target", "out_links")
    for endpoint in ("source", "target"):
        node_ids = nodes.select("node", "id").toDF(endpoint, f"{endpoint}_id")
        links = skew_join(
            links,
            node_ids,
            [endpoint],
            hot=_find_hot_keys(edges, edge_count, [endpoint]),
        )
    weighted = links.selectExpr(
        "source_id AS source", "target_id AS target", "1 / out_links AS weight"
    )
    return _materialize_and_count(
        weighted.unionAll(nodes.selectExpr("id", "id", "0D")), "links"
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute PageRank, returning ``node``, ``score`` and ``in_links``.

    Expects distinct ``nodes`` and distinct ``edges`` between them.

    A dangling node distributes its score across all nodes. Each score is a common base score plus
    the node's inflow, so an iteration is one join and one sum over the edges. The base score is
    derived from the total flow, which is measured while the inflow is materialized. The edges are
    mapped to ids, salted, partitioned and cached once, so an iteration shuffles only scores.
    """
    if iterations < 1:
        raise ValueError(f"at least one iteration is needed, not {iterations}")
    nodes, node_count = _materialize_and_count(
        nodes.withColumn("id", F.monotonically_increasing_id()), "nodes"
    )
    links, link_count = _build_weighted_edges(nodes, edges)
    hot_keys = _find_hot_keys(links, link_count, ["source"])
    keys = ["source", SALT_COLUMN] if hot_keys else ["source"]
    num_salts = hot_keys.pieces_of(["source"])
    num_partitions = min(
        shuffle_partitions(nodes.sparkSession), 1 + link_count // _LINKS_PER_PARTITION
    )

    uniform_score = 1 / max(node_count, 1)
    scores = nodes.select(
        F.col("id").alias("source"), F.lit(uniform_score).alias("score")
    )
    aggregates = F.expr("sum(score * weight) AS flow"), F.expr(
        "count_if(weight > 0) AS in_links"
    )
    inflow = scores
    with cached(
        add_salt(links, num_salts)
        .repartition(num_partitions, *keys)
        .sortWithinPartitions(*keys)
    ) as links:
        for _ in range(iterations):
            next_inflow = (
                links.join(
                    replicate_across_salts(scores, num_salts) if hot_keys else scores,
                    keys,
                )
                .groupBy("target")
                .agg(*aggregates)
            )
            previous, (inflow, metrics) = inflow, materialize_measured(
                next_inflow, "inflow", flow=F.sum("flow")
            )
            release(previous)
            base_score = (1 - damping * metrics["flow"]) * uniform_score
            scores = inflow.selectExpr(
                "target AS source",
                f"{base_score}D + {damping}D * flow AS score",
                "in_links",
            )
    return nodes.join(scores.withColumnRenamed("source", "id"), "id").drop("id")


def _double_path_length(
    paths: DataFrame, stride: int, scope: Sequence[str]
) -> DataFrame | None:
    """Extend shortest paths of up to ``stride`` hops to twice that length; return None if there would be too many."""
    join_keys = [*scope, "source"]
    longest = (
        paths.filter(F.col("hops") == stride)
        .select(*scope, "source", "target")
        .toDF(*scope, "origin", "source")
    )
    (join_size,) = (
        count_join_rows(longest, paths, join_keys)
        .agg(total(F.col("join_rows").cast("double")))
        .first()
    )
    if join_size > _MAX_SHORTCUTS:
        return None
    extended = longest.join(paths, join_keys).select(
        *scope, "origin", "target", F.col("hops") + stride
    )
    all_paths = (
        paths.select(*scope, "source", "target", "hops")
        .unionAll(extended)
        .filter("source != target")
    )
    return all_paths.groupBy(*scope, "source", "target").agg(
        F.min("hops").alias("hops")
    )


def compute_hop_counts(
    roots: DataFrame, edges: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``depth`` of every ``node`` reachable from the distinct ``roots`` by breadth-first search.

    The ``scope`` columns identify independent graphs, which are all searched at once. Edges into visited
    nodes are pruned every few iterations. The remainder of a deep graph is sparse, so path doubling is
    applied as long as it stays small, letting each iteration cover more levels.
    """
    source_keys = [*scope, "source"]
    target_keys = [*scope, "target"]
    node_keys = [*scope, "node"]
    paths, path_count = _materialize_and_count(
        edges.withColumn("hops", F.lit(1)), "paths"
    )
    hot_keys = _find_hot_keys(paths, path_count, source_keys)
    new_nodes, new_node_count = _materialize_and_count(
        roots.select(*node_keys, F.lit(0).alias("depth")), "levels"
    )
    older_levels = []
    recent_levels = [new_nodes]
    depth = 0
    stride = 1
    while new_node_count:
        if len(recent_levels) == _PRUNE_INTERVAL:
            visited = _union(recent_levels).select(
                *scope, F.col("node").alias("target")
            )
            pruned = skew_join(
                paths,
                visited,
                target_keys,
                "left_anti",
                hot=_find_hot_keys(paths, path_count, target_keys),
            )
            previous, (paths, path_count) = paths, _materialize_and_count(
                pruned, "paths"
            )
            release(previous)
            if (
                older_levels
                and (doubled := _double_path_length(paths, stride, scope)) is not None
            ):
                (paths, path_count), stride = (
                    _materialize_and_count(doubled, "paths"),
                    2 * stride,
                )
            older_levels = older_levels + recent_levels
            recent_levels = []
            hot_keys = _find_hot_keys(paths, path_count, source_keys)

        frontier = new_nodes.filter(F.col("depth") == depth).withColumnRenamed(
            "node", "source"
        )
        outgoing = skew_join(
            paths, frontier, source_keys, hot=hot_keys
        ).withColumnRenamed("target", "node")
        discovered = outgoing.groupBy(*node_keys).agg(
            F.expr("min(depth + hops) AS depth")
        )
        if recent_levels:
            discovered = discovered.join(_union(recent_levels), node_keys, "left_anti")
        new_nodes, new_node_count = _materialize_and_count(discovered, "levels")
        recent_levels.append(new_nodes)
        depth += stride
    return _union(older_levels + recent_levels)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    low = F.least("source", "target")
    high = F.greatest("source", "target")
    return (
        edges.filter(low < high)
        .select(low.alias("source"), high.alias("target"))
        .distinct()
    )


def _label_by_min_hash(edges: DataFrame, seed: int) -> tuple[DataFrame, HotKeys]:
    """Label each node with the lowest-hash node among itself and its neighbours, and detect high-degree nodes."""
    source_hash = F.xxhash64(F.lit(seed), "source")
    target_hash = F.xxhash64(F.lit(seed), "target")
    endpoints = edges.select(
        F.explode(F.array("source", "target")).alias("node"),
        F.when(source_hash < target_hash, F.col("source"))
        .otherwise(F.col("target"))
        .alias("candidate"),
        F.least(source_hash, target_hash).alias("rank"),
    )
    assignments = endpoints.groupBy("node").agg(
        F.min_by("candidate", "rank").alias("component"), row_count().alias("degree")
    )
    labels, metrics = materialize_measured(
        assignments, "labels", degree=F.max("degree")
    )
    has_hot_keys = metrics["degree"] > get_rows_per_salt(edges.sparkSession)
    return labels.drop("degree"), (
        HotKeys.from_sizes(labels, ["node"], "degree") if has_hot_keys else HotKeys()
    )


def _relabel(
    rows: DataFrame, column: str, labels: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    joined = skew_join(
        rows,
        labels.select("node", "component").toDF(column, "_new"),
        [column],
        "left",
        hot=hot_keys,
    )
    return joined.withColumn(column, F.coalesce("_new", column)).drop("_new")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` that has an edge to another with its ``component``, identified by a member node.

    Uses randomised contraction (Boegeholz, Brand and Todor, ICDE 2020): every node is mapped to the
    lowest-hash node among itself and its neighbours, and the edges are relabelled to match. Each iteration
    is expected to eliminate a constant fraction of the nodes, so even a long chain takes O(log n) iterations.
    The labels of all iterations are then composed in reverse order, starting with the last and smallest.
    """
    edges, edge_count = _materialize_and_count(_canonicalize_edges(edges), "edges")
    contractions = []
    while edge_count or not contractions:
        labels, hot_keys = _label_by_min_hash(edges, seed=len(contractions))
        contractions.append((labels, hot_keys))
        relabelled = _relabel(
            _relabel(edges, "source", labels, hot_keys), "target", labels, hot_keys
        )
        previous, (edges, edge_count) = edges, _materialize_and_count(
            _canonicalize_edges(relabelled), "edges"
        )
        release(previous)

    components, _ = contractions.pop()
    for labels, hot_keys in reversed(contractions):
        components = _relabel(labels, "component", components, hot_keys)
    return components


def _with_bitmap_position(rows: DataFrame, node_col: str) -> DataFrame:
    """Add the bitmap position of the integer ``node_col``: its 64-bit ``word`` index and its ``bit`` mask."""
    return rows.selectExpr(
        "*",
        f"shiftright({node_col}, 6) AS word",
        f"shiftleft(1L, int({node_col} & 63)) AS bit",
    )


def _merge_frontier_bitmaps(
    bitmaps: DataFrame, size: int, scope: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the bitmaps of the frontier nodes of each ``source``, and the scratch table they depend on.

    Bitmaps are first merged once per distinct frontier word. The children of a high-degree node, or the
    nodes of a dense layer, therefore share that work instead of each joining to all of its frontier nodes.
    """
    source_keys = [*scope, "source"]
    pattern_keys = [*scope, "front_word", "pattern"]
    frontiers = bitmaps.filter("front != 0").selectExpr(
        *source_keys, "word AS front_word", "front AS pattern"
    )
    set_bits_expr = (
        "explode(filter(sequence(0, 63), place -> getbit(pattern, place) = 1)) AS place"
    )
    members = frontiers.select(*pattern_keys).distinct().selectExpr("*", set_bits_expr)
    members, member_count = _materialize_and_count(
        members.selectExpr(*pattern_keys, "64 * front_word + place AS source"),
        "members",
    )
    grouped = skew_join(
        members,
        bitmaps,
        source_keys,
        hot=_find_hot_keys(members, member_count, source_keys),
    ).groupBy(*pattern_keys, "word")
    merged = grouped.agg(
        F.bit_or("bits").alias("bits"), F.bit_or("front").alias("front")
    )
    return (
        skew_join(
            frontiers,
            merged,
            pattern_keys,
            hot=_find_hot_keys(frontiers, size, pattern_keys),
        ).select(*bitmaps.columns),
        members,
    )


def _reachable_bitmaps(
    nodes: DataFrame, edges: DataFrame, scope: Sequence[str]
) -> tuple[DataFrame, int]:
    """Compute the nodes reachable from each ``source``, including itself, as ``bits`` per non-empty ``word``.

    ``bits`` marks the nodes closer than the current stride and ``front`` the frontier, exactly one stride away.
    Merging in the frontier's bitmaps doubles the stride. Targets missing from ``nodes`` have no bitmap and
    propagate nothing.
    """
    word_keys = [*scope, "source", "word"]
    self_bits = _with_bitmap_position(nodes, "node").selectExpr(
        *scope, "node AS source", "word", "bit AS bits", "0L AS front"
    )
    partials = self_bits.unionByName(
        _with_bitmap_position(edges, "target").selectExpr(
            *word_keys, "0L AS bits", "bit AS front"
        )
    )
    aggregates = (
        F.expr("bit_or(bits) AS bits"),
        F.expr("bit_or(front) & ~bit_or(bits) AS front"),
    )
    to_release = ()
    while True:
        words = (
            partials.groupBy(*word_keys).agg(*aggregates).filter("bits | front != 0")
        )
        bitmaps, metrics = materialize_measured(
            words, "reach", words=row_count(), open=F.expr("count_if(front != 0)")
        )
        release(*to_release)
        if not metrics["open"]:
            return bitmaps.drop("front"), metrics["words"]
        frontier_bitmaps, members = _merge_frontier_bitmaps(
            bitmaps, metrics["words"], scope
        )
        partials = bitmaps.withColumn("front", F.lit(0)).unionByName(frontier_bitmaps)
        to_release = (bitmaps, members)


def compute_reachable_totals(
    nodes: DataFrame, edges: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """For each integer ``node``, count the other nodes ``reached`` and sum their ``weight`` plus its own.

    Nodes must be distinct and include every edge source; edges to unknown targets are ignored. A node
    reachable by several paths counts once. The iteration count is logarithmic in the depth, and reachable sets
    are stored as bitmaps, so a chain of n consecutive ids takes n**2 / 128 rows, spread over all tasks.
    """
    bitmaps, word_count = _reachable_bitmaps(nodes, edges, scope)
    word_keys = [*scope, "word"]
    weighted = _with_bitmap_position(nodes.filter(F.col("weight") != 0), "node")
    weights = weighted.groupBy(*word_keys).agg(
        F.collect_list(F.struct("bit", "weight")).alias("weights")
    )
    word_weight = F.expr(
        "aggregate(weights, 0L, (so_far, node) -> so_far + if(bits & node.bit = 0, 0, node.weight))"
    )
    return (
        skew_join(
            bitmaps,
            weights,
            word_keys,
            "left",
            hot=_find_hot_keys(bitmaps, word_count, word_keys),
        )
        .groupBy(*scope, F.col("source").alias("node"))
        .agg(
            (F.sum(F.bit_count("bits")) - 1).alias("reached"),
            total(word_weight).alias("weight"),
        )
    )
