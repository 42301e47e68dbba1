"""Connected components of a graph given by its edges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.common import written


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node that `edges` (`a`, `b`) connect it with.

    In each round every node moves to its first neighbour, or stays if it comes first, and
    from there on to that one's own target. Edges are then drawn between targets, until none
    is left. The order by node ends stars at once; of the later rounds, two in three take an
    order by chance, which shortens a path to about a third, whatever its order. Nodes
    without an edge to another aren't returned.
    """
    def between(pairs: DataFrame) -> DataFrame:
        return written(pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())

    edges = between(edges)
    moves = []
    while not edges.isEmpty():
        by_chance = len(moves) > 1 and len(moves) % 3 > 0
        rank_a, rank_b = (F.struct((F.xxhash64(F.lit(len(moves)), end) if by_chance else F.lit(0)).alias("rank"),
                                   F.col(end).alias("node")) for end in "ab")
        both_ways = edges.union(edges.select("b", "a"))
        first = both_ways.groupBy("a").agg(F.min(rank_b).alias("near")).select("a", F.least(rank_a, "near")["node"].alias("to"))
        onward = first.select(F.col("a").alias("to"), F.col("to").alias("end"))
        moved = written(first.join(onward, "to").select(F.col("a").alias("node"), F.col("end").alias("component")))
        moves.append(moved)
        edges = between(edges.join(moved.toDF("a", "to_a"), "a").join(moved.toDF("b", "to_b"), "b")
                        .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")))
    if not moves:
        return edges.toDF("node", "component")

    def followed(later: DataFrame, earlier: DataFrame) -> DataFrame:
        return (earlier.join(later.toDF("component", "end"), "component", "left")
                .select("node", F.coalesce("end", "component").alias("component")))

    labels = reduce(followed, reversed(moves))
    smallest = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return labels.join(smallest, "component").select("node", F.col("smallest").alias("component"))
