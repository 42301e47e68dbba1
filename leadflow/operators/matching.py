"""One-to-one matching of events by time, and texts that one typing error apart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.sources.storage import stored

HOUR_US = 3_600_000_000


def _nearest(events: DataFrame, keys: list[str], within_us: int) -> DataFrame:
    """Events with `gap` and `other`, the nearest event of the other side with equal keys, if one is near enough.

    Each hour is searched on its own, with guests from just before and after it, so a key
    with very many events is spread over its hours.
    """
    hours = F.array_distinct(F.array(*(F.floor((F.col("us") + shift) / HOUR_US) for shift in (-within_us, within_us))))
    placed = events.withColumn("hour", F.explode(hours))
    near = []
    for order, sign, first in ((F.col("us"), -1, F.max), (F.desc("us"), 1, F.min)):
        window = Window.partitionBy(*keys, "hour").orderBy(order)
        seen = {side: first(F.when(F.col("side") == side, F.struct(F.col("us"), (sign * F.col("id")).alias("id")))).over(window)
                for side in (0, 1)}
        near.append((sign, F.when(F.col("side") == 0, seen[1]).otherwise(seen[0])))
    placed = placed.withColumns({f"near{i}": column for i, (_, column) in enumerate(near)})
    best = F.least(*(F.when(F.abs(F.col(f"near{i}.us") - F.col("us")) <= within_us, F.struct(
        F.abs(F.col(f"near{i}.us") - F.col("us")).alias("gap"), (sign * F.col(f"near{i}.id")).alias("id")))
        for i, (sign, _) in enumerate(near)))
    return (placed.withColumn("best", best).where((F.col("hour") == F.floor(F.col("us") / HOUR_US)) & F.col("best").isNotNull())
            .select(*events.columns, F.col("best.gap").alias("gap"), F.col("best.id").alias("other")))


def closest_pairs(left: DataFrame, right: DataFrame, keys: list[str], within_us: int) -> DataFrame:
    """Pairs of events with equal `keys` at most `within_us` apart, each event in one pair at most, closest first.

    Both tables have the keys, a unique `id` and a time `us` in microseconds; `within_us`
    is at most half an hour. Returns `left_id`, `right_id` and `gap_us`, the same pairs as
    going through all possible ones by gap, left and right id and taking those whose two
    sides are still free. Such a pair is the best left for both its sides, so every round
    takes all pairs of which this holds, without listing the others. A few rounds do, but
    for chains of events in which each gap is wider than the next one.
    """
    sides = [df.where(F.col("us").isNotNull()).select(*keys, "us", "id", F.lit(side).alias("side")) for side, df in enumerate((left, right))]
    events = reduce(DataFrame.unionByName, sides).dropna(subset=keys)
    rounds = []
    while True:
        found = stored(_nearest(events, keys, within_us))
        ends = [F.when(F.col("side") == side, F.col("id")).otherwise(F.col("other")).alias(name)
                for side, name in enumerate(("left_id", "right_id"))]
        pairs = stored(found.groupBy(*ends, F.col("gap").alias("gap_us")).agg(F.count(F.lit(1)).alias("n")).where("n = 2").drop("n"))
        rounds.append(pairs)
        if pairs.isEmpty():
            return reduce(DataFrame.unionByName, rounds)
        taken = pairs.select(F.inline(F.array(*(F.struct(F.lit(side).alias("side"), F.col(name).alias("id"))
                                                for side, name in enumerate(("left_id", "right_id"))))))
        events = found.drop("gap", "other").join(taken, ["side", "id"], "left_anti")


def _shortened(texts: DataFrame, name: str) -> DataFrame:
    """Each text whole (place 0) and with one character left out, with that character and its place."""
    column = F.col(name)
    without = F.transform(F.sequence(F.lit(1), F.char_length(column)), lambda i: F.struct(
        F.concat(F.substring(column, F.lit(1), i - 1), F.substring(column, i + 1, F.char_length(column))).alias("rest"),
        i.alias("place"), F.substring(column, i, F.lit(1)).alias("char")))
    whole = F.array(F.struct(column.alias("rest"), F.lit(0).alias("place"), F.lit("").alias("char")))
    return texts.select(name, F.inline(F.when(column == "", whole).otherwise(F.concat(whole, without))))


def one_error_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of different texts, from the only column of each table, that one typing error turns into each other.

    An error replaces, drops or adds a character or swaps two neighbours. Two such texts
    are equal once the right character is left out of one or both, so texts meet only where
    these shortened forms agree, and the places tell whether it is one error.
    """
    (a,), (b,) = left.columns, right.columns
    one = _shortened(left.distinct(), a).withColumnsRenamed({"place": "place_a", "char": "char_a"})
    other = _shortened(right.distinct(), b).withColumnsRenamed({"place": "place_b", "char": "char_b"})
    apart = F.abs(F.col("place_a") - F.col("place_b"))
    single = (((F.col("place_a") == 0) != (F.col("place_b") == 0)) | (apart == 0)
              | ((apart == 1) & (F.col("char_a") == F.col("char_b"))))
    return one.join(other, "rest").where(single & (F.col(a) != F.col(b))).select(a, b).distinct()
