"""Connected clusters of phones and identity documents.

Phones and documents are nodes; lead rows and sales are edges. Components are
found with the alternating large-star / small-star algorithm (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014): every round is a few
joins and aggregations over the edge list, and the number of rounds grows with
the logarithm of the component size, not its diameter. Lineage is cut with a
reliable checkpoint every round, so a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 200


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbour-or-self."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(m, "u")
                .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every smaller-or-equal neighbour of a node to the smallest of them."""
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    m = oriented.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    star = oriented.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    self_link = m.select(F.col("u"), F.col("m").alias("v"))
    return star.unionByName(self_link).where(F.col("u") != F.col("v")).distinct()


def _differs(a: DataFrame, b: DataFrame) -> bool:
    """Whether two distinct edge lists differ, with one full outer join."""
    left = a.select("u", "v", F.lit(True).alias("__a"))
    right = b.select("u", "v", F.lit(True).alias("__b"))
    diff = left.join(right, ["u", "v"], "full").where(F.col("__a").isNull() | F.col("__b").isNull())
    return diff.limit(1).count() > 0


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(node, root) for every node on an edge; root is the least node of its component.

    `edges` has text columns `u` and `v`. Raises if the rounds do not converge,
    rather than return a partial answer.
    """
    current = edges.select("u", "v").where(F.col("u") != F.col("v")).distinct().checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint()
        changed = _differs(current, nxt)
        current = nxt
        if not changed:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # After convergence every edge links a node to its component's root.
    roots = current.select(F.col("u").alias("node"), F.col("v").alias("root"))
    lone = (edges.select(F.col("u").alias("node")).unionByName(edges.select(F.col("v").alias("node")))
            .distinct().join(roots, "node", "left_anti"))
    return roots.unionByName(lone.select("node", F.col("node").alias("root")))
