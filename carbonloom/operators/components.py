"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration maps every node to the lowest-ranked node among itself and its neighbours, using a
changing pseudo-random ranking. Each ranking shrinks the graph by a constant factor, so the number
of iterations is logarithmic even for a long path graph, and the total cost is a small multiple of
the first iteration's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from carbonloom.operators.joins import join_lookup
from carbonloom.sources.scratch import ScratchSpace


def _normalise_edges(pairs: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    edges = pairs.toDF("a", "b").filter("a != b")
    return edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _node_rank_key(node_column: str, iteration: int) -> Column:
    """Return a (rank, id) sort key for a node. The first ranking orders by node ID.

    Each ranking is used for two iterations, enough to contract a star graph of any size.
    """
    seed = iteration // 2
    rank = xxhash64(lit(seed), node_column) if seed else lit(0)
    return struct(rank.alias("rank"), col(node_column).alias("id"))


def _assign_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each `node` to its `leader`, the lowest-ranked of itself and its neighbours."""
    min_endpoint = least(
        _node_rank_key("a", iteration), _node_rank_key("b", iteration)
    ).alias("lower_end")
    return (
        edges.select(explode(array("a", "b")).alias("node"), min_endpoint)
        .groupBy("node")
        .agg(F.min("lower_end")["id"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    relabelled = join_lookup(edges, leaders.toDF("a", "new_a"), "a")
    relabelled = join_lookup(relabelled, leaders.toDF("b", "new_b"), "b")
    return _normalise_edges(relabelled.select("new_a", "new_b"))


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each `node` with the `smallest` node ID and the `size` of its component.

    `pairs` is a two-column edge list. Nodes that have only self-loops are excluded.
    """
    with ScratchSpace(pairs.sparkSession) as scratch:
        edges = scratch.table(_normalise_edges(pairs))
        leader_mappings = []
        while True:
            leader_mappings.append(
                scratch.table(_assign_leaders(edges, len(leader_mappings)))
            )
            previous_edges, edges = edges, scratch.table(
                _contract_edges(edges, leader_mappings[-1])
            )
            scratch.release(previous_edges)
            if edges.isEmpty():
                break

        # Compose the mappings in reverse order so that each join is against a smaller table.
        roots = leader_mappings.pop()
        for leaders in reversed(leader_mappings):
            joined = join_lookup(
                leaders, roots.toDF("leader", "root"), "leader", "left"
            )
            roots = scratch.table(
                joined.selectExpr("node", "coalesce(root, leader) AS root")
            )
        roots = scratch.keep(roots).toDF("node", "root")

    summary = roots.groupBy("root").agg(
        F.min("node").alias("smallest"), count("*").alias("size")
    )
    return join_lookup(roots, summary, "root").select("node", "smallest", "size")
