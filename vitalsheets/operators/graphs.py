"""Graph traversals implemented as iterative joins.

The number of iterations is logarithmic in the path length. Each iteration is materialized to
shared storage, which truncates lineage and limits recomputation when an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalsheets.operators.frames import union_by_name
from vitalsheets.operators.joins import hot_keys, skew_join
from vitalsheets.workspace import materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Find each node's root by following (``node``, ``parent``) edges, one per node.

    Returns ``node``, ``root`` and ``hops`` for every node with a parent. ``root`` and ``hops`` are
    null for a node that is in a cycle or leads into one.

    Uses pointer jumping: each iteration doubles the distance covered by unresolved nodes. A rooted
    path has a node at every distance from its root, so once an iteration resolves no nodes, all
    remaining paths lead into cycles.
    """
    edges = materialize(edges)
    non_roots = edges.select(
        F.col("node").alias("parent"), F.lit(True).alias("goes_on")
    )
    paths = materialize(
        skew_join(
            edges, non_roots, ["parent"], "left", hot=hot_keys(edges, "parent")
        ).select(
            "node",
            F.col("parent").alias("reached"),
            F.lit(1).cast("long").alias("hops"),
            F.col("goes_on").isNull().alias("done"),
        )
    )
    resolved = [paths.where("done")]
    while _some_but_not_all(paths, "done"):
        unresolved = paths.where("NOT done")
        next_paths = union_by_name([unresolved, *resolved]).select(
            F.col("node").alias("reached"),
            F.struct("reached", "hops", "done").alias("next"),
        )
        extended = skew_join(
            unresolved, next_paths, ["reached"], hot=hot_keys(unresolved, "reached")
        )
        paths = materialize(
            extended.selectExpr(
                "node", "next.reached", "hops + next.hops AS hops", "next.done"
            )
        )
        resolved.append(paths.where("done"))
    node_roots = union_by_name(resolved).select(
        "node", F.col("reached").alias("root"), "hops"
    )
    return union_by_name([node_roots, paths.where("NOT done").select("node")])


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Return the transitive closure (``node``, ``ancestor``) of (``node``, ``parent``) edges.

    Expects one edge per node. A node in a cycle is its own ancestor. In each iteration a node
    inherits the ancestors of its farthest known ancestor, doubling the depth covered. Output size
    is O(nodes * depth), so this is intended for hierarchies such as the facility hierarchy.
    """
    depth = 1
    closure = materialize(edges.selectExpr("node", "parent AS ancestor", "1L AS hops"))
    while not (frontier := closure.where(F.col("hops") == depth)).isEmpty():
        next_paths = closure.selectExpr(
            "node AS via", "ancestor", f"hops + {depth} AS hops"
        )
        extended = skew_join(
            frontier.selectExpr("node", "ancestor AS via"), next_paths, ["via"]
        )
        closure = materialize(
            union_by_name([closure, extended])
            .groupBy("node", "ancestor")
            .agg(F.min("hops").alias("hops"))
        )
        depth *= 2
    return closure.select("node", "ancestor")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected edges (``a``, ``b``) with their component's representative.

    Returns ``node`` and ``component`` for every node that has an edge to another node.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration maps every node to the lowest-hash node among itself and its
    neighbours, which shrinks any graph by a constant expected factor. Neighbours are only
    aggregated, so there is no limit on node degree.
    """
    mappings = []
    edges = materialize(_simplify_edges(edges))
    while not edges.isEmpty():
        leaders = materialize(_select_leaders(edges, seed=len(mappings)))
        mappings.append(leaders)
        edges = materialize(_contract_edges(edges, leaders))
    if not mappings:
        return edges.selectExpr("a AS node", "b AS component")

    # Propagate labels back from the last (smallest) iteration so most of these joins stay small.
    labels = mappings.pop()
    for leaders in reversed(mappings):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        hot_hashes = hot_keys(leaders, "component")
        labels = skew_join(
            leaders, final_labels, ["component"], "left", hot=hot_hashes
        ).select("node", F.coalesce("final", "component").alias("component"))
    return labels


def _some_but_not_all(df: DataFrame, flag_col: str) -> bool:
    return bool(df.agg(F.bool_or(flag_col) & ~F.bool_and(flag_col)).first()[0])


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Contract the graph by replacing each edge endpoint with its leader."""
    contracted = edges
    for endpoint in ("a", "b"):
        leader_lookup = leaders.withColumnRenamed("node", endpoint)
        contracted = skew_join(
            contracted, leader_lookup, [endpoint], hot=hot_keys(edges, endpoint)
        )
        contracted = contracted.drop(endpoint).withColumnRenamed("component", endpoint)
    return _simplify_edges(contracted)


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def rank(node_col: str) -> Column:
        # The first iteration ranks by raw id, which collapses any star centred on its lowest id.
        return F.xxhash64(F.lit(seed), node_col) if seed else F.col(node_col)

    min_endpoint = F.when(rank("a") <= rank("b"), F.col("a")).otherwise(F.col("b"))
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("lower_end")
        )
        .groupBy("node")
        .agg(F.min_by("lower_end", rank("lower_end")).alias("component"))
    )
