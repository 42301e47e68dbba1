"""Customers across campaigns and months: who is dialled by two campaigns, and whom to call next month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.config import CampaignConfig, DEFAULT_CONFIG, PLACEHOLDER_DOCS
from leadflow.functions.expressions import valid_phone
from leadflow.operators.identity import connected_components
from leadflow.plans.followup import do_not_call_statuses
from leadflow.sources.tables import Sources

#: The most phones that one person's document has.
MAX_PHONES_PER_DOC = 50
#: Sketches of 2^13 phones are about 1% off.
SKETCH_SIZE = 13


def identity_nodes(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """`kind` ('phone' or 'document'), `value` and `cluster` of all phones and the documents that link them.

    Leads link their phone with their mobile and document, and sales their phone with their
    document. Placeholder documents, and documents on more than 50 phones, link nothing. A
    cluster is named after its least phone.
    """
    phones = lambda df, name: df.where(valid_phone(name, cfg.phone_length))
    as_phone, as_doc = (lambda name: F.concat(F.lit("0"), F.col(name))), (lambda name: F.concat(F.lit("1"), F.col(name)))
    held = (phones(src.leads, "phone").select("phone", "doc_id")
            .unionByName(phones(src.sales, "sale_phone").select(F.col("sale_phone").alias("phone"), "doc_id")).distinct())
    docs = held.where(F.col("doc_id").isNotNull() & ~F.col("doc_id").isin(*PLACEHOLDER_DOCS))
    busy = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > MAX_PHONES_PER_DOC).select("doc_id")
    by_doc = docs.join(busy, "doc_id", "left_anti").select(as_phone("phone").alias("u"), as_doc("doc_id").alias("v"))
    by_mobile = phones(phones(src.leads, "phone"), "mobile").select(as_phone("phone").alias("u"), as_phone("mobile").alias("v"))
    alone = held.select("phone").unionByName(phones(src.leads, "mobile").select(F.col("mobile").alias("phone"))).distinct()
    nodes = connected_components(by_doc.unionByName(by_mobile).unionByName(alone.select(as_phone("phone").alias("u"), as_phone("phone").alias("v"))))
    return nodes.select(F.when(F.col("node").startswith("0"), "phone").otherwise("document").alias("kind"),
                        F.expr("substring(node, 2)").alias("value"), F.expr("substring(root, 2)").alias("cluster"))


def next_month_leads(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """One number to call for each customer who never bought nor asked not to be called.

    A customer is a cluster of phones and documents. Of their lead phones, the one with the
    most effective calls is taken, then the latest loaded, then the least.
    """
    nodes = identity_nodes(src, cfg).checkpoint()
    phones = nodes.where("kind = 'phone'").select(F.col("value").alias("phone"), "cluster")
    documents = nodes.where("kind = 'document'").select(F.col("value").alias("doc_id"), "cluster")
    refused = (src.attempts.select("phone", "status").unionByName(src.dialer.select("phone", "status"))
               .join(do_not_call_statuses(src, cfg), "status", "left_semi").select("phone"))
    out = (phones.join(refused.unionByName(src.sales.select(F.col("sale_phone").alias("phone"))).distinct(), "phone", "left_semi")
           .select("cluster").unionByName(documents.join(src.sales.select("doc_id").distinct(), "doc_id", "left_semi").select("cluster")))
    effective = (src.attempts.where("effective = 1").select("phone", "call_id").distinct().groupBy("phone")
                 .agg(F.count(F.lit(1)).alias("effective_calls")))
    leads = src.leads.groupBy("phone").agg(F.max("loaded_at").alias("loaded_at"), F.max("period").alias("last_period"))
    best_last = F.struct("effective_calls", "loaded_at")
    ranked = (phones.join(leads, "phone").join(out.distinct(), "cluster", "left_anti").join(effective, "phone", "left")
              .fillna(0, ["effective_calls"]).withColumn("rank", best_last))
    best = ranked.groupBy("cluster").agg(F.max("rank").alias("rank"))
    return (ranked.join(best, ["cluster", "rank"]).groupBy("cluster").agg(F.min(F.struct("phone", "effective_calls", "last_period")).alias("lead"))
            .select("cluster", "lead.*"))


def store_daily_phones(attempts: DataFrame, out: str) -> None:
    """Store one sketch of the phones that each campaign dialled on each day; days stored before are replaced."""
    (attempts.where(F.col("phone").isNotNull() & F.col("call_ts").isNotNull())
     .groupBy("campaign", F.to_date("call_ts").alias("day"))
     .agg(F.theta_sketch_agg(F.xxhash64("phone"), SKETCH_SIZE).alias("phones"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(out))


def campaign_overlap(spark: SparkSession, stored_phones: str, ranges: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Phones that pairs of campaigns dialled in each range of days, and those both did, from stored sketches alone.

    The numbers are about 1% off the phones that the two dialled together, and exact for a
    few thousand.
    """
    days = (spark.createDataFrame(ranges, "from_day date, to_day date")
            .withColumn("day", F.explode(F.sequence("from_day", "to_day"))))
    sketches = spark.read.schema("campaign string, phones binary, day date").parquet(stored_phones)
    merged = (sketches.join(F.broadcast(days), "day").groupBy("from_day", "to_day", "campaign")
              .agg(F.theta_union_agg("phones", SKETCH_SIZE).alias("phones")))
    one, other = (merged.select("from_day", "to_day", F.col("campaign").alias(f"campaign_{side}"), F.col("phones").alias(side)) for side in "ab")
    count = F.theta_sketch_estimate
    return one.join(other, ["from_day", "to_day"]).where("campaign_a < campaign_b").select(
        "from_day", "to_day", "campaign_a", "campaign_b", count("a").alias("phones_a"), count("b").alias("phones_b"),
        count(F.theta_intersection("a", "b")).alias("shared"))
