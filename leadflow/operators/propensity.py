"""Sale propensity: a logistic regression over lead and call features.

Training rows are the de-duplicated leads of earlier months, labelled by
whether the month's attribution credited them; features come from the lead row
and the lead's own attempts of that month. Everything runs in Spark ML, so the
model is fitted over the partitioned training set, never on the driver.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.config import CampaignConfig
from leadflow.functions.expressions import flag
from leadflow.operators.attribution import attribute_sales, month_sales
from leadflow.operators.calls import best_call, count_attempts, filter_calls
from leadflow.operators.leads import campaign_lead_rows
from leadflow.sources.tables import Sources

CATEGORICAL = ("segment", "zone", "best_status")
NUMERIC = ("arpu", "attempts", "managed", "contacted", "effective", "lead_rows", "docs")


def lead_features(src: Sources, cfg: CampaignConfig) -> DataFrame:
    """One row per de-duplicated lead of `cfg.period` with model features."""
    rows = campaign_lead_rows(src.leads, cfg)
    leads = rows.groupBy("phone").agg(
        F.max("doc_id").alias("doc_id"), F.max("segment").alias("segment"), F.max("zone").alias("zone"),
        F.avg("arpu").alias("arpu"), F.count(F.lit(1)).alias("lead_rows"),
        F.count_distinct("doc_id").alias("docs"))
    calls = filter_calls(src.attempts, cfg.period, cfg.call_campaign)
    best = best_call(calls).select("phone", F.col("status").alias("best_status"),
                                   "managed", "contacted", "effective")
    out = (leads.join(count_attempts(calls), "phone", "left").join(best, "phone", "left"))
    return out.select(
        "phone", "doc_id",
        *[F.coalesce(F.col(c), F.lit("none")).alias(c) for c in CATEGORICAL],
        F.coalesce(F.col("arpu"), F.lit(0.0)).cast("double").alias("arpu"),
        F.log1p(F.coalesce(F.col("attempts"), F.lit(0))).cast("double").alias("attempts"),
        *[flag(c).cast("double").alias(c) for c in ("managed", "contacted", "effective")],
        F.col("lead_rows").cast("double"), F.col("docs").cast("double"))


def labelled(src: Sources, cfg: CampaignConfig) -> DataFrame:
    """Features of a month with label 1.0 when the month credited a sale to the lead."""
    feats = lead_features(src, cfg)
    sold = attribute_sales(month_sales(src.sales, cfg), feats.select("phone", "doc_id")).select(
        "phone", F.lit(1.0).alias("label"))
    return feats.join(sold, "phone", "left").withColumn("label", F.coalesce("label", F.lit(0.0)))


def propensity_scores(src: Sources, cfg: CampaignConfig, train_periods: tuple[str, ...]) -> DataFrame:
    """Score `cfg.period`'s leads with a model trained on `train_periods`.

    No sale of the scored month is read: its rows only supply features.
    """
    train = None
    for p in train_periods:
        part = labelled(src, cfg.for_period(p) if p != cfg.period else cfg)
        train = part if train is None else train.unionByName(part)
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep", stringOrderType="alphabetAsc")
              for c in CATEGORICAL]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                                outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[*NUMERIC, *[f"{c}_vec" for c in CATEGORICAL]],
                                  outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                                     elasticNetParam=0.0, standardization=True, maxIter=50))
    train = train.persist()
    try:
        model = Pipeline(stages=stages).fit(train)
    finally:
        train.unpersist()
    score = 1 / (1 + F.exp(-linear_margin(model)))
    return lead_features(src, cfg).select("phone", score.alias("score"))


def linear_margin(model: PipelineModel) -> Column:
    """The fitted model's linear part as plain column arithmetic.

    Coefficients are those of the numbers, then for each category those of its values in
    the indexer's order and one for values that training didn't have.
    """
    fitted = model.stages[-1]
    weights = iter(fitted.coefficients.toArray().tolist())
    margin = F.lit(float(fitted.intercept))
    for name in NUMERIC:
        margin += F.col(name) * next(weights)
    for name, indexer in zip(CATEGORICAL, model.stages):
        known = [(value, next(weights)) for value in indexer.labels]
        part = F.lit(next(weights))
        for value, weight in known:
            part = F.when(F.col(name) == value, weight).otherwise(part)
        margin += part
    if next(weights, None) is not None:
        raise ValueError("the model has more coefficients than features")
    return margin
