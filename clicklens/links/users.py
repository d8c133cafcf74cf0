"""Heuristic grouping of related visitor ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count
from clicklens.operators.graphs import connected_components
from clicklens.operators.groups import with_group_value
from clicklens.operators.joins import skew_join
from clicklens.sources.scratch import materialize


def linked_user_groups(hits: DataFrame) -> DataFrame:
    """Find connected components of visitors that share client IPs, each identified by its minimum user id.

    Each visitor is linked only to the minimum user id for the IP rather than to every other visitor, so
    the edge count stays linear even for a gateway with millions of visitors.
    """
    user_ips = materialize(
        hits.select("user_id", "client_ip").dropna(subset=["user_id"]).distinct(),
        "sightings",
    )
    star_edges = with_group_value(
        user_ips.dropna(), ["client_ip"], F.min, "user_id", "least_user"
    )
    components = connected_components(
        star_edges.select("user_id", "least_user").toDF("source", "target")
    )

    users = (
        user_ips.select(F.col("user_id").alias("node"))
        .distinct()
        .join(components, "node", "left")
    )
    members = materialize(
        users.select(
            F.col("node").alias("user_id"),
            F.coalesce("component", "node").alias("component"),
        ),
        "members",
    )
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"), row_count().alias("group_size")
    )
    return skew_join(members, groups, ["component"]).select(
        "user_id", "group_id", "group_size"
    )
