"""Crediting home sales to leads: by phone first, by identity document otherwise."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.config import CampaignConfig
from leadflow.operators.leads import campaign_lead_rows, filter_leads

SALE_VALUES = ("plan", "internet", "voice", "tv")


def filter_sales(sales: DataFrame, start: dt.datetime, end: dt.datetime, col: str = "sale_ts") -> DataFrame:
    """Sale rows with `start <= col <= end` (closed range; a time on the last day is out)."""
    return sales.where(F.col(col).between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")))


def month_sales(sales: DataFrame, cfg: CampaignConfig) -> DataFrame:
    return filter_sales(sales, cfg.sales_start, cfg.sales_end)


def match_by_phone(sales: DataFrame, leads: DataFrame) -> DataFrame:
    """Pairs of sale rows and leads whose phone equals the sale phone."""
    return (sales.join(leads.select("phone"), sales["sale_phone"] == leads["phone"], "inner")
                 .select("phone", *SALE_VALUES, "sale_ts"))


def unmatched_sales(sales: DataFrame, known_phones: DataFrame, key: str = "phone") -> DataFrame:
    """Sale rows whose phone is NULL or equals no known phone (an anti-join)."""
    known = known_phones.select(F.col(key).alias("__known")).distinct()
    return sales.join(known, sales["sale_phone"] == known["__known"], "left_anti")


def match_by_document(sales: DataFrame, leads: DataFrame) -> DataFrame:
    """Every pair of a sale row and a lead sharing its identity document.

    Many-to-many by design: a document held by several leads credits each.
    """
    return (sales.where(F.col("doc_id").isNotNull())
                 .join(leads.select("phone", F.col("doc_id").alias("__doc")),
                       F.col("doc_id") == F.col("__doc"), "inner")
                 .select("phone", "doc_id", *SALE_VALUES, "sale_ts"))


def consolidate_sales(matches: DataFrame, extra: bool = False) -> DataFrame:
    """One sale per credited phone: plan and each product maximised separately."""
    aggs = [F.max(c).alias(c) for c in SALE_VALUES]
    if extra:
        aggs = [F.count(F.lit(1)).alias("sale_rows"), F.min("sale_ts").alias("first_sale_ts"), *aggs]
    return matches.groupBy("phone").agg(*aggs)


def attribute_sales(sales: DataFrame, leads: DataFrame, detail: bool = False) -> DataFrame:
    """Credit in-range sale rows to de-duplicated leads; one row per credited phone.

    `sales` are already restricted to the month. A sale credits the lead with its
    phone; a sale whose phone is NULL or no lead phone credits every lead holding
    its document. The document branch first reduces the unmatched sales to one
    row per document (maxima, minima and counts are associative, so the result is
    unchanged): a placeholder document shared by thousands of leads then meets
    one sale row, not one per sale, and the join emits at most one row per lead.

    With `detail`, also returns `sale_rows` (credited sale rows, i.e. phone and
    document pairs) and `first_sale_ts` (the least credited sale time).
    """
    by_phone = (match_by_phone(sales, leads)
                .select("phone", *SALE_VALUES, "sale_ts", F.lit(1).cast("long").alias("n")))
    per_doc = (unmatched_sales(sales, leads).where(F.col("doc_id").isNotNull())
               .groupBy("doc_id")
               .agg(*[F.max(c).alias(c) for c in SALE_VALUES], F.min("sale_ts").alias("sale_ts"),
                    F.count(F.lit(1)).alias("n")))
    by_doc = (per_doc.join(leads.select("phone", F.col("doc_id").alias("__doc")),
                           F.col("doc_id") == F.col("__doc"), "inner")
                     .select("phone", *SALE_VALUES, "sale_ts", "n"))
    merged = by_phone.unionByName(by_doc).groupBy("phone").agg(
        F.sum("n").alias("sale_rows"), F.min("sale_ts").alias("first_sale_ts"),
        *[F.max(c).alias(c) for c in SALE_VALUES])
    return merged if detail else merged.drop("sale_rows", "first_sale_ts")


def sold_mobile_pairs(sales: DataFrame, leads: DataFrame, cfg: CampaignConfig,
                      lead_rows: DataFrame | None = None) -> DataFrame:
    """Distinct (campaign, mobile) of the month's lead rows credited with a sale.

    Lead rows are the period's rows with a valid phone, not de-duplicated (the
    campaign's rows unless `lead_rows` is given). A sale credits the mobile of
    every lead row whose phone is its sale phone; a sale whose phone is no phone
    of any lead row of the period credits the mobile of every lead row with its
    document. Both branches are semi-joins against distinct keys, so repeated
    sales or shared documents never multiply rows.
    """
    rows = (campaign_lead_rows(leads, cfg) if lead_rows is None else lead_rows).select(
        "campaign", "phone", "mobile", "doc_id")
    in_range = filter_sales(sales, cfg.sales_start, cfg.sales_end)
    sale_phones = in_range.where(F.col("sale_phone").isNotNull()).select(F.col("sale_phone").alias("phone")).distinct()
    period_phones = filter_leads(leads, cfg.period).where(F.col("phone").isNotNull()).select("phone")
    doc_keys = (unmatched_sales(in_range, period_phones).where(F.col("doc_id").isNotNull())
                .select("doc_id").distinct())
    by_phone = rows.join(sale_phones, "phone", "left_semi").select("campaign", "mobile")
    by_doc = rows.join(doc_keys, "doc_id", "left_semi").select("campaign", "mobile")
    return by_phone.unionByName(by_doc).where(F.col("mobile").isNotNull()).distinct()


def sold_mobiles(sales: DataFrame, leads: DataFrame, cfg: CampaignConfig) -> DataFrame:
    """Distinct mobiles of the campaign's lead rows credited with a sale of the month."""
    return sold_mobile_pairs(sales, leads, cfg).select("mobile").distinct()
