"""Connected components of an edge list, as iterated DataFrame joins and aggregations.

The alternating large-star / small-star rounds of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014): each round rewires every node's edges towards the least
node it can see, and after O(log^2 n) rounds every component is a star around its least node.
Each round is a couple of aggregations with map-side combine and joins on node ids, so a
high-degree node is handled by partial aggregation and adaptive skew-join splitting rather
than by one task. Aggregates are materialised before they are joined to their own rows: Spark splits
skewed keys only in joins whose sides it shuffles for the join itself. Lineage is cut with a reliable checkpoint each round, so the plan stays
small and a lost executor costs one round at most.

Node ids may be any orderable type (numbers, strings, structs). Groups of related rows are
linked as stars towards their least member, never as all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.session import cut_lineage


def star_edges(members: DataFrame, group: str, node: str) -> DataFrame:
    """Edges ``(src, dst)`` linking each member of a group to the group's least member."""
    least = cut_lineage(members.groupBy(group).agg(F.min(node).alias("dst")))
    return (
        members.join(least, group, "inner")
        .select(F.col(node).alias("src"), "dst")
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    least = cut_lineage(both.groupBy("src").agg(F.min("dst").alias("m")).withColumn("m", F.least("src", "m")))
    return (
        both.join(least, "src", "inner")
        .where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    # Orient every edge from the larger node to the smaller one.
    down = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    least = cut_lineage(down.groupBy("src").agg(F.min("dst").alias("m")))
    joined = down.join(least, "src", "inner")
    moved = joined.where(F.col("dst") != F.col("m")).select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    kept = joined.select("src", F.col("m").alias("dst"))
    return moved.unionByName(kept).distinct()


def _state(edges: DataFrame) -> tuple:
    """Number of edges and two sums over their hashes: equal for equal sets of edges."""
    one, other = F.xxhash64("src", "dst"), F.xxhash64("dst", "src")
    whole = lambda h: F.sum(h.cast("decimal(20,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), whole(one), whole(other)).first())


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(node, component)`` for every node on an edge; ``component`` is the least node.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type; self-loops are ignored.
    """
    current = cut_lineage(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    state = _state(current)
    for _ in range(max_rounds):
        nxt = cut_lineage(_small_star(_large_star(current)))
        before, state = state, _state(nxt)
        current = nxt
        if state == before:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # Converged: every edge points from a node to its component's least node.
    pointers = current.select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("component"))
    roots = pointers.select(F.col("component").alias("node"), "component").distinct()
    return pointers.unionByName(roots).distinct()


def component_sizes(components: DataFrame) -> DataFrame:
    """Add ``size``: the number of nodes in each node's component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component", "inner")
