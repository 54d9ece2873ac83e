"""Connected components of large, possibly skewed graphs.

Groups such as "all facilities at one site" are turned into star edges
(each member linked to the group's smallest member), never into all pairs,
so a group of k members costs k edges. Components are then found by
contraction: each task first replaces its own edges by a spanning forest of
stars, and the remaining edges are gathered into tasks of a stated size, which
do the same; then, round by round, each node picks the first among itself and its
neighbours, and all edges are carried over to the picked nodes. Every other
round draws a new random order. Whatever the ids and the shape of the graph,
such a round removes a constant share of the nodes on average, so the number
of rounds grows with the logarithm of the graph. Each round is checkpointed
to the shared folder: the plan stays short and a lost executor only repeats
the current round.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countywatch.operators.joins import materialize

EDGES_PER_TASK = 100_000


def star_edges(members: DataFrame, group_col: str, node_col: str) -> DataFrame:
    """(src, dst) edges linking every member of a group to its smallest member."""
    pairs = members.select(group_col, node_col).where(F.col(group_col).isNotNull()).distinct()
    hub = pairs.groupBy(group_col).agg(F.min(node_col).alias("dst"))
    return (pairs.join(hub, group_col)
            .where(F.col(node_col) != F.col("dst"))
            .select(F.col(node_col).alias("src"), "dst"))


def _task_forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the edges of one task by a star around the smallest node of each component."""
    parent: dict = {}

    def root(node):
        top = node
        while parent[top] != top:
            top = parent[top]
        while parent[node] != top:
            parent[node], node = top, parent[node]
        return top

    for batch in batches:
        for a, b in zip(batch["src"], batch["dst"]):
            parent.setdefault(a, a)
            parent.setdefault(b, b)
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    leaves = [node for node in parent if root(node) != node]
    for i in range(0, len(leaves), 100_000):
        part = leaves[i:i + 100_000]
        yield pd.DataFrame({"src": [root(node) for node in part], "dst": part})


def _picks(edges: DataFrame, round_no: int) -> DataFrame:
    """(node, pick): each node's first among itself and its neighbours in the round's order."""
    def place(col):
        drawn = F.xxhash64(F.col(col), F.lit(round_no)) if round_no % 2 else F.lit(0).cast("long")
        return F.struct(drawn.alias("h"), F.col(col).alias("id"))

    offers = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("node"), place("dst").alias("to")),
        F.struct(F.col("dst").alias("node"), place("src").alias("to")))).alias("o")).select("o.*")
    best = offers.groupBy("node").agg(F.min("to").alias("to"))
    return best.select("node", F.least(F.col("to"), place("node"))["id"].alias("pick"))


def contract(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that has an edge; connected nodes share their root."""
    def tidy(pairs):
        return (pairs.where(F.col("src") != F.col("dst"))
                .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())

    schema = f"src {edges.schema['src'].dataType.simpleString()}, dst {edges.schema['dst'].dataType.simpleString()}"
    edges = materialize(tidy(edges).mapInPandas(_task_forest, schema))
    # Many nearly empty tasks find little; fewer and fuller ones save rounds.
    edges = materialize(edges.coalesce(edges.count() // EDGES_PER_TASK + 1).mapInPandas(_task_forest, schema))
    rounds = []
    while not edges.isEmpty():
        picks = materialize(_picks(edges, len(rounds)))
        rounds.append(picks)
        edges = materialize(tidy(
            edges.join(picks.select(F.col("node").alias("src"), F.col("pick").alias("_s")), "src")
            .join(picks.select(F.col("node").alias("dst"), F.col("pick").alias("_d")), "dst")
            .select(F.col("_s").alias("src"), F.col("_d").alias("dst"))))
    roots = None
    for picks in reversed(rounds):
        if roots is not None:
            later = roots.select(F.col("node").alias("pick"), "root")
            picks = materialize(picks.join(later, "pick", "left").select(
                "node", F.coalesce("root", "pick").alias("root")))
        else:
            picks = picks.select("node", F.col("pick").alias("root"))
        roots = picks
    return roots if roots is not None else edges.select(F.col("src").alias("node"), F.col("dst").alias("root"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): component is the smallest node id reachable.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst``
    columns of the same type (treated as undirected, both ends in ``nodes``).
    """
    roots = contract(edges)
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    linked = roots.join(smallest, "root").select("node", "component")
    return nodes.select("node").distinct().join(linked, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))


def with_component_size(components: DataFrame) -> DataFrame:
    """Add ``size``: the number of nodes in each node's component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select("node", "component", F.col("size").cast("long"))
