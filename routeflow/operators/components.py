"""Connected components by randomized contraction.

Each iteration maps every node to a representative (``leader``), the node with the lowest random
rank within two hops, and rewrites the edges to connect representatives. A star collapses in one
iteration, and each iteration removes a constant fraction of the nodes regardless of topology, so
even a long chain needs only a logarithmic number of iterations, each on a smaller graph.
See Łącki, Mirrokni and Włodarczyk, "Connected components at
scale via local contractions" (2018).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeflow.operators.lookup import Lookup
from routeflow.storage import materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected edges ``a``, ``b``, return each non-isolated ``node`` with its component's
    smallest node (``first_node``) and size (``n_nodes``).
    """
    members = component_representatives(edges).table
    components = members.groupBy("leader").agg(
        F.min("node").alias("first_node"), F.count("*").alias("n_nodes")
    )
    return Lookup(components).join(members, ["leader"]).drop("leader")


def component_representatives(edges: DataFrame) -> Lookup:
    """Map each non-isolated ``node`` to ``leader``, an arbitrary representative of its component."""
    mappings = []
    edges, n_edges = _materialize_edges(edges)
    while n_edges:
        mappings.append(Lookup(_select_representatives(edges, seed=len(mappings))))
        edges, n_edges = _materialize_edges(_contract_edges(edges, mappings[-1]))

    resolved = mappings.pop() if mappings else Lookup(edges.toDF("node", "leader"))
    for mapping in reversed(mappings):
        resolved = Lookup(_resolve_representatives(mapping.table, resolved))
    return resolved


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicates, then return the materialized edges and their count."""
    ordered = edges.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize_with_metrics(ordered.distinct(), "edges", F.count("*"))


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def rank_node(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("rank"),
            F.col(node_col).alias("leader"),
        )

    def select_min_rank(df: DataFrame, candidate: Column) -> DataFrame:
        candidates = df.select(endpoints, candidate.alias("offer"))
        return candidates.groupBy("node").agg(F.min("offer")["leader"].alias("leader"))

    endpoints = F.explode(F.array("a", "b")).alias("node")
    one_hop = Lookup(select_min_rank(edges, F.least(rank_node("a"), rank_node("b"))))
    return select_min_rank(
        one_hop.join(edges.select("a", "b", endpoints), ["node"]), rank_node("leader")
    )


def _contract_edges(edges: DataFrame, representatives: Lookup) -> DataFrame:
    # Each iteration replaces endpoint ``a`` with its representative and swaps the endpoints.
    for _ in range(2):
        joined = representatives.join(edges.withColumnRenamed("a", "node"), ["node"])
        edges = joined.selectExpr("b AS a", "leader AS b")
    return edges


def _resolve_representatives(representatives: DataFrame, resolved: Lookup) -> DataFrame:
    """Replace each representative with its final representative from later iterations."""
    members = representatives.selectExpr("node AS member", "leader AS node")
    joined = resolved.join(members, ["node"], "left")
    return joined.selectExpr("member AS node", "coalesce(leader, node) AS leader")
