"""Approximate and sampled summaries of the large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Estimated distinct non-NULL `col` per group, plus the exact row count.

    One pass with a theta sketch, which counts up to 4,096 values exactly and is about
    2% off beyond. It leaves empty text out, so that is counted beside it.
    """
    sketch = F.theta_sketch_estimate(F.theta_sketch_agg(col, 12))
    empty = F.coalesce(F.max((F.col(col) == "").cast("long")), F.lit(0))
    return df.groupBy(*keys).agg((F.coalesce(sketch, F.lit(0)) + empty).alias("phones"), F.count(F.lit(1)).alias("attempts"))


def approx_quantiles(df: DataFrame, key: str, col: str, probs: tuple[float, ...] = (0.5, 0.9, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of `col` per group (rank error about 1/accuracy)."""
    agg = df.where(F.col(col).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("calls"),
        F.percentile_approx(col, list(probs), accuracy).alias("__q"))
    names = [f"p{int(round(p * 100))}" for p in probs]
    return agg.select(key, "calls", *[F.col("__q")[i].cast("int").alias(n) for i, n in enumerate(names)])


def seeded_uniform(seed: int, key: str) -> F.Column:
    """A value in [0, 1) fixed by the seed and the row's key, the same on every run."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    return (F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52))


def bernoulli_sample(df: DataFrame, key: str, rate: float, seed: int) -> DataFrame:
    """Keep each row independently with probability `rate`, reproducibly per key."""
    return df.where(seeded_uniform(seed, key) < F.lit(rate))
