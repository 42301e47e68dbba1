"""Next week's daily attempts and effective contacts per call campaign.

A seasonal forecast: each future day takes the mean of the same weekday over the whole
history, in which a day's weight halves every `half_life` weeks. A campaign that dials
less on Sundays is forecast to do so again. All arithmetic is grouped by campaign in Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.expressions import flag


def daily_history(attempts: DataFrame) -> DataFrame:
    """Attempts and effective contacts per (campaign, day), one row per attempt id."""
    return (attempts.select("call_id", "campaign", "call_ts", "effective").distinct()
            .where(F.col("call_ts").isNotNull())
            .groupBy("campaign", F.to_date("call_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("attempts"), F.sum(flag("effective")).alias("effective")))


def weekday_forecast(attempts: DataFrame, horizon: int = 7, half_life: int = 4) -> DataFrame:
    """Forecast `horizon` days after each campaign's last day of history."""
    daily = daily_history(attempts)
    last = daily.groupBy("campaign").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    # Fill days without attempts with zeros within the history.
    window_days = last.select("campaign", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    hist = (window_days.join(daily, ["campaign", "day"], "left")
            .select("campaign", "last_day", "day", F.coalesce("attempts", F.lit(0)).alias("attempts"),
                    F.coalesce("effective", F.lit(0)).alias("effective")))
    weight = F.pow(F.lit(0.5), F.date_diff("last_day", "day") / (7.0 * half_life))
    profile = hist.groupBy("campaign", F.dayofweek("day").alias("dow")).agg(*(
        (F.sum(F.col(c) * weight) / F.sum(weight)).alias(f"{c}_forecast") for c in ("attempts", "effective")))
    future = (last.select("campaign", F.explode(F.sequence(
        F.date_add("last_day", 1), F.date_add("last_day", horizon))).alias("day"))
              .withColumn("dow", F.dayofweek("day")))
    return (future.join(profile, ["campaign", "dow"], "inner")
                  .select("campaign", "day", F.round("attempts_forecast", 2).alias("attempts_forecast"),
                          F.round("effective_forecast", 2).alias("effective_forecast")))
