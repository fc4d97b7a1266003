"""Identity groups: users linked through shared devices or marketing contacts.

Users and link keys (a device id, a lower-cased contact id) form a bipartite
graph.  It is first turned into a user graph without emitting pairs: every
user of a link is joined to the link's smallest user, so a device shared by a
million users gives a million edges, never a trillion.  Connected components
of that graph are then found with the alternating large-star / small-star
operations of Kiveris et al. ("Connected Components in MapReduce and
Beyond", 2014), which settle in O(log^2 n) rounds whatever the graph's
diameter.  Every join on a node splits off the hottest nodes (a component's
centre collects many edges), and each round's edges are written to the shared
checkpoint folder, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorline.config import SkewParams
from anchorline.functions import user_id_from_text
from anchorline.operators.skew import split_hot_join
from anchorline.session import stash


def device_links(devices: DataFrame) -> DataFrame:
    """``(link, user_id)`` for every device id (exact text) and owner."""
    return devices.where(F.col("device_id").isNotNull()).select(
        F.concat(F.lit("d:"), F.col("device_id")).alias("link"), "user_id"
    )


def contact_links(contacts: DataFrame) -> DataFrame:
    """``(link, user_id)`` for every lower-cased contact id with a valid user."""
    return (
        contacts.where(F.col("contact_id").isNotNull())
        .select(
            F.concat(F.lit("c:"), F.lower("contact_id")).alias("link"),
            user_id_from_text(F.col("user_id")).alias("user_id"),
        )
        .where(F.col("user_id").isNotNull())
    )


def _normalized(a: F.Column, b: F.Column) -> list[F.Column]:
    return [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]


def link_edges(links: DataFrame, skew: SkewParams) -> DataFrame:
    """User edges ``(a, b)`` with ``a > b``: each user of a link to the link's smallest user."""
    pairs = links.where(F.col("user_id").isNotNull()).select("link", "user_id").distinct()
    smallest = pairs.groupBy("link").agg(F.min("user_id").alias("_min"))
    joined = split_hot_join(pairs, smallest, "link", skew)
    return joined.where(F.col("user_id") != F.col("_min")).select(
        F.col("user_id").alias("a"), F.col("_min").alias("b")
    ).distinct()


def large_star(edges: DataFrame, skew: SkewParams) -> DataFrame:
    """Connects every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    joined = split_hot_join(both, smallest, "u", skew)
    return joined.where(F.col("v") > F.col("u")).select(*_normalized(F.col("v"), F.col("m"))).distinct()


def small_star(edges: DataFrame, skew: SkewParams) -> DataFrame:
    """Connects a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    joined = split_hot_join(edges, smallest, "a", skew)
    neighbours = joined.where(F.col("b") != F.col("m")).select(*_normalized(F.col("b"), F.col("m")))
    centre = smallest.select(*_normalized(F.col("a"), F.col("m")))
    return neighbours.unionByName(centre).distinct()


def _same(x: DataFrame, y: DataFrame) -> bool:
    return (
        x.join(y, ["a", "b"], "left_anti").limit(1).count() == 0
        and y.join(x, ["a", "b"], "left_anti").limit(1).count() == 0
    )


def connected_components(links: DataFrame, skew: SkewParams, max_rounds: int = 200) -> DataFrame:
    """``(user_id, component, size)``: component is the smallest user id of the group.

    ``links`` holds ``(link, user_id)`` rows; repeats change nothing.
    """
    nodes = stash(links.where(F.col("user_id").isNotNull()).select("user_id").distinct(), "nodes")
    edges = stash(link_edges(links, skew), "edges")
    for _ in range(max_rounds):
        stepped = stash(small_star(stash(large_star(edges, skew), "edges"), skew), "edges")
        if _same(stepped, edges):
            break
        edges = stepped
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    # Settled: every non-minimal node has exactly one edge, to its component's minimum.
    centre = edges.select(F.col("a").alias("user_id"), F.col("b").alias("component"))
    labels = nodes.join(centre, "user_id", "left").select(
        "user_id", F.coalesce(F.col("component"), F.col("user_id")).alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return split_hot_join(labels, sizes, "component", skew).select("user_id", "component", "size")
