"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import join_null_safe, join_skew_aware
from starmart.storage.scratch import Scratch, materialize


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a ``leader`` by taking two hops, each to the lowest-ranked node in the closed neighbourhood.

    Seed 0 ranks nodes in their natural order, so a star centred on its smallest node contracts in one pass.
    """

    def rank_node(node_col: str) -> Column:
        rank = F.xxhash64(F.lit(seed), node_col) if seed else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(node_col).alias("node"))

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(rank_node("a"), rank_node("b")).alias("lower"),
    )
    parents = endpoints.groupBy("node").agg(F.min("lower")["node"].alias("via"))
    return join_null_safe(parents, parents.toDF("via", "leader"), ["via"]).drop("via")


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    with_leaders = edges.join(leaders.toDF("a", "leader_a"), "a").join(
        leaders.toDF("b", "leader_b"), "b"
    )
    cross_edges = with_leaders.filter("leader_a <> leader_b")
    return cross_edges.selectExpr(
        "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as an edge list with two non-null columns.

    Returns each ``node`` in the edge list with its ``component`` (the smallest node in it) and ``component_size``.

    Each pass merges every node into its leader, which removes a constant fraction of the nodes on average,
    so even a long chain takes a logarithmic number of progressively smaller passes. No task needs a whole
    component or all neighbours of a high-degree node, and each pass is materialised to limit recomputation
    after executor loss.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.keep(edges.toDF("a", "b"))
        leaders_by_pass = []
        while not leaders_by_pass or not edges.isEmpty():
            leaders_by_pass.append(
                scratch.keep(_choose_leaders(edges, seed=len(leaders_by_pass)))
            )
            edges = scratch.keep(_contract_edges(edges, leaders_by_pass[-1]))
        labels = leaders_by_pass.pop()
        for leaders in reversed(leaders_by_pass):
            joined = leaders.join(labels.toDF("leader", "final"), "leader", "left")
            labels = joined.selectExpr("node", "coalesce(final, leader) AS leader")
        labels = materialize(labels)
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return join_skew_aware(labels, components, "leader").drop("leader")


def with_component(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component`` and ``component_size`` to every row; an isolated node is its own component."""
    components = connected_components(edges).withColumnRenamed("node", node_col)
    joined = nodes.join(components, node_col, "left").fillna({"component_size": 1})
    return joined.withColumn("component", F.coalesce("component", node_col))
