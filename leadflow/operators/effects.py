"""Two-way effects: what each of two kinds of things contributes to the same outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.sources.storage import stored

#: Rounds are ended once the weighted residual has shrunk by this factor.
PRECISION = 1e-11


def two_way_effects(outcomes: DataFrame, one: str, other: str, value: str, ridge: float = 5.0) -> DataFrame:
    """`one` and its `effect` in the model value = effect of `one` + effect of `other`, by ridge regression.

    The effects minimise the squared errors over all rows of `outcomes` plus `ridge` times
    the squares of all effects, which makes them unique and keeps those with few rows small.
    Rows with equal ends are added up first. The effects of `other` follow from those of
    `one`, so only the latter are sought, by conjugate gradients: each round is a join
    there and back, and takes nothing but two sums to the driver.
    """
    cells = outcomes.groupBy(F.col(one).alias("one"), F.col(other).alias("other")).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(value).cast("double").alias("sum"))
    cells = stored(cells)
    others = stored(cells.groupBy("other").agg((F.sum("n") + ridge).alias("weight"), F.sum("sum").alias("sum")))

    def explained(by_other: DataFrame) -> DataFrame:
        """What effects of `other` (`share`) add up to for each `one`."""
        return cells.join(by_other, "other").groupBy("one").agg(F.sum(F.col("n") * F.col("share")).alias("explained"))

    own = cells.groupBy("one").agg((F.sum("n") + ridge).alias("weight"), F.sum("sum").alias("sum"))
    left = F.col("sum") - F.col("explained")
    state = stored(own.join(explained(others.select("other", (F.col("sum") / F.col("weight")).alias("share"))), "one")
                   .select("one", "weight", F.lit(0.0).alias("effect"), left.alias("left"), (left / F.col("weight")).alias("step")))
    size = F.sum(F.col("left") * F.col("left") / F.col("weight"))
    now = first = state.agg(size).first()[0] or 0.0
    while now > first * PRECISION ** 2:
        shares = (cells.join(state.select("one", "step"), "one").groupBy("other").agg(F.sum(F.col("n") * F.col("step")).alias("step"))
                  .join(others, "other").select("other", (F.col("step") / F.col("weight")).alias("share")))
        tried = stored(state.join(explained(shares), "one").withColumn("change", F.col("weight") * F.col("step") - F.col("explained")))
        length = now / tried.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        moved = tried.withColumns({"effect": F.col("effect") + length * F.col("step"), "left": F.col("left") - length * F.col("change")})
        before, now = now, moved.agg(size).first()[0]
        state = moved.select("one", "weight", "effect", "left", (F.col("left") / F.col("weight") + now / before * F.col("step")).alias("step"))
    return state.select(F.col("one").alias(one), "effect")
