"""Giving each lead one of the agents it may go to, within what every agent can take."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.sources.storage import stored

#: Parts that the rows of one key are dealt into where they are numbered.
PARTS = 512


def numbered(rows: DataFrame, by: str, *keys: str) -> DataFrame:
    """`rows` with `place`, their number from 1 among those with equal `keys`, in no special order.

    `by` tells the rows of a key apart. They are counted in parts, so that a key with very
    many rows (or all rows, without keys) isn't one task's work; only the parts' sizes meet.
    """
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(by), F.lit(PARTS)))
    sizes = dealt.groupBy(*keys, "part").agg(F.count(F.lit(1)).alias("size"))
    earlier = F.sum("size").over(Window.partitionBy(*keys).orderBy("part")) - F.col("size")
    in_part = F.row_number().over(Window.partitionBy(*keys, "part").orderBy(by))
    return (dealt.withColumn("in_part", in_part).join(sizes.withColumn("earlier", earlier).drop("size"), [*keys, "part"])
            .withColumn("place", F.col("earlier") + F.col("in_part")).drop("part", "in_part", "earlier"))


def largest_assignment(pairs: DataFrame, capacities: DataFrame) -> DataFrame:
    """As many leads as possible, each with one agent of its `pairs`, and no agent above its capacity.

    `pairs` has `lead` and `agent`, `capacities` one row of `agent` and `capacity` for each
    agent. Pairs with NULLs, repeated ones and agents without capacity don't matter.

    Agents with room have level 0, and those who could pass a lead of theirs on to an agent
    of level n have level n + 1. Every round finds the lowest level that leads without an
    agent can go to. They take places there, the leads who leave these take places one
    level below, and so on down to the agents with room. At least one more lead has an
    agent after each round, mostly a large share of those who can. Once no level can be
    reached, no other assignment has more leads.
    """
    able = capacities.where("capacity > 0")
    pairs = stored(pairs.select("lead", "agent").dropna().distinct().join(able, "agent", "left_semi"))
    held, turn = stored(pairs.limit(0)), 0
    while True:
        turn += 1
        taken = held.groupBy("agent").agg(F.count(F.lit(1)).alias("taken"))
        room = stored(able.join(taken, "agent", "left").select("agent", (F.col("capacity") - F.coalesce("taken", F.lit(0))).alias("room"))
                      .where("room > 0"))
        waiting = stored(pairs.join(held, "lead", "left_anti"))
        swaps = held.withColumnRenamed("agent", "holder").join(pairs, "lead").where("agent <> holder")
        levels = [room.select("agent")]
        reached = levels[0]
        while waiting.join(levels[-1], "agent", "left_semi").isEmpty():
            above = stored(swaps.join(levels[-1], "agent", "left_semi").select(F.col("holder").alias("agent")).distinct()
                           .join(reached, "agent", "left_anti"))
            if above.isEmpty():
                return held
            levels.append(above)
            reached = reached.unionByName(above)
        came, left = [], []
        for depth in reversed(range(len(levels))):
            # Leads choose by chance, differently in each round, so that they spread over the agents.
            chosen = (waiting.join(levels[depth], "agent", "left_semi").groupBy("lead")
                      .agg(F.min_by("agent", F.xxhash64("lead", "agent", F.lit(turn))).alias("agent")))
            asking = numbered(chosen, "lead", "agent")
            if depth == 0:
                came.append(stored(asking.join(room, "agent").where("place <= room").select("lead", "agent")))
                break
            movable = (swaps.join(levels[depth - 1], "agent", "left_semi").select("lead", F.col("holder").alias("agent")).distinct()
                       .join(levels[depth], "agent", "left_semi"))
            seats = numbered(movable, "lead", "agent").withColumnRenamed("lead", "leaves")
            moves = stored(asking.join(seats, ["agent", "place"]).select("lead", "agent", "leaves"))
            came.append(moves.select("lead", "agent"))
            left.append(moves.select(F.col("leaves").alias("lead")))
            waiting = pairs.join(left[-1], "lead", "left_semi")
        for gone in left:
            held = held.join(gone, "lead", "left_anti")
        for new in came:
            held = held.unionByName(new)
        held = stored(held)
