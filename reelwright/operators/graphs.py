"""Iterative graph algorithms. Each runs to convergence and materializes its state between iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.kernels.links import merge_links
from reelwright.operators.relational import skew_join, union_all
from reelwright.storage.scratch import materialize

# Past this limit, visited frontiers are compacted into one table to keep query plans small.
_MAX_BFS_FRONTIERS = 16
_MAX_DOUBLINGS = 32


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node in the ``(source, target)`` edges to the minimum node of its connected component.

    Returns ``(node, parent)``; component roots have no row. Alternates the large-star and small-star
    steps of Kiveris et al. (2014), which converge in few iterations even when paths are long.
    """
    links = edges.select(
        F.greatest("source", "target").alias("node"),
        F.least("source", "target").alias("parent"),
    )
    while True:
        links = materialize(
            links.distinct().mapInArrow(merge_links, "node bigint, parent bigint")
        )
        if _is_star_forest(links):
            return links
        links = _small_star(materialize(_large_star(links)))


def _min_parent_per_node(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    with_grandparent = skew_join(
        links,
        _min_parent_per_node(links).withColumnRenamed("node", "parent"),
        ["parent"],
        "left",
    )
    return with_grandparent.select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(links: DataFrame) -> DataFrame:
    reparented_node = F.when(
        F.col("parent") == F.col("lowest"), F.col("node")
    ).otherwise(F.col("parent"))
    joined = skew_join(links, _min_parent_per_node(links), ["node"])
    return joined.select(reparented_node.alias("node"), F.col("lowest").alias("parent"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one link."""
    endpoints = links.select(
        F.posexplode(F.array("node", "parent")).alias("side", "end")
    )
    node_degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return node_degrees.filter((F.col("side") == 0) & (F.col("links") > 1)).isEmpty()


def multi_source_bfs(nodes: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search over ``(id, targets, is_start)``. Assumes short adjacency lists.

    Returns ``(id, depth, start_id)``: the minimum hop count from any start node and the lowest start id at that
    distance, both null for unreachable nodes. Each iteration joins only its frontier to the materialized edges.
    Frontiers are also materialized, so Spark knows their size and shuffles nothing else while they are small.
    """
    nodes = materialize(nodes.select("id", "targets", "is_start"))
    frontier = nodes.filter("is_start").select(
        "id", F.lit(0).alias("depth"), F.col("id").alias("start_id")
    )
    visited = [frontier := materialize(frontier)]
    while not frontier.isEmpty():
        neighbors = nodes.join(frontier, "id").select(
            F.explode("targets").alias("id"), "depth", "start_id"
        )
        aggregations = (F.min("depth") + 1).alias("depth"), F.min("start_id").alias(
            "start_id"
        )
        candidates = materialize(neighbors.groupBy("id").agg(*aggregations))
        already_visited = union_all(visited).join(candidates, "id", "left_semi")
        visited.append(
            frontier := materialize(candidates.join(already_visited, "id", "left_anti"))
        )
        if len(visited) > _MAX_BFS_FRONTIERS:
            visited = [materialize(union_all(visited))]
    return nodes.select("id").join(union_all(visited), "id", "left")


def shortest_hops_by_doubling(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Compute the minimum hop count from ``start_nodes`` to each reachable ``node``, for graphs with long chains.

    Uses pointer doubling: in addition to the edges, each iteration can follow shortcuts twice as long as the previous
    ones, so a chain of n nodes takes about log n iterations. Branches, merges and cycles are all supported.
    """
    edge_sets = [
        materialize(edges.distinct().withColumn("hops", F.lit(1).cast("bigint")))
    ]
    shortcuts = (
        edge_sets[0]
        .groupBy("source")
        .agg(F.min("target").alias("target"), F.min("hops").alias("hops"))
    )
    distances = start_nodes.select(
        F.col("node").alias("target"), F.lit(0).alias("hops")
    )
    while True:
        candidates = union_all(
            [
                distances.withColumn("known", F.col("hops")),
                _extend_paths(distances, union_all(edge_sets)),
            ]
        )
        min_distances = candidates.groupBy("target").agg(
            F.min("hops").alias("hops"),
            (~F.min("hops").eqNullSafe(F.min("known"))).alias("improved"),
        )
        should_double = len(edge_sets) <= _MAX_DOUBLINGS
        state = materialize(
            union_all([min_distances, _extend_paths(shortcuts, shortcuts)])
            if should_double
            else min_distances
        )
        distances = state.filter(F.isnotnull("improved")).select("target", "hops")
        if state.filter("improved").isEmpty():
            return distances.withColumnRenamed("target", "node")
        if should_double:
            shortcuts = state.filter(F.isnull("improved")).drop("improved")
            edge_sets.append(shortcuts)


def _extend_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend each path by one outgoing edge from its target, summing the hop counts."""
    outgoing_edges = edges.select(
        F.col("source").alias("via"), "target", F.col("hops").alias("more")
    )
    joined = skew_join(
        paths.withColumnRenamed("target", "via"), outgoing_edges, ["via"]
    )
    return joined.withColumn("hops", F.col("hops") + F.col("more")).drop("via", "more")
