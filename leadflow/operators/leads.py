"""Lead populations: filtered rows, de-duplicated leads, key sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.config import CampaignConfig
from leadflow.functions.expressions import valid_phone


def filter_leads(leads: DataFrame, period: str, campaign: str | None = None) -> DataFrame:
    """Lead rows of one period, and of one campaign when given (exact text)."""
    cond = F.col("period") == F.lit(period)
    if campaign is not None:
        cond = cond & (F.col("campaign") == F.lit(campaign))
    return leads.where(cond)


def valid_phones(df: DataFrame, col: str = "phone", length: int = 10) -> DataFrame:
    """Rows whose phone has exactly `length` UTF-8 bytes, untrimmed; NULL fails."""
    return df.where(valid_phone(col, length))


def campaign_lead_rows(leads: DataFrame, cfg: CampaignConfig) -> DataFrame:
    """Lead rows of the period and lead campaign with a valid phone, repeats kept."""
    return valid_phones(filter_leads(leads, cfg.period, cfg.lead_campaign), "phone", cfg.phone_length)


def dedupe_leads(lead_rows: DataFrame) -> DataFrame:
    """One lead per phone, keeping the greatest identity document (binary text order).

    A partial aggregate runs before the shuffle, so a phone repeated many times
    reaches the reducer as one row per map task.
    """
    return lead_rows.groupBy("phone").agg(F.max("doc_id").alias("doc_id"))


def campaign_leads(leads: DataFrame, cfg: CampaignConfig) -> DataFrame:
    """De-duplicated leads of the period and lead campaign: (phone, doc_id)."""
    return dedupe_leads(campaign_lead_rows(leads, cfg))


def distinct_keys(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    """Distinct non-NULL values of one column."""
    return df.where(F.col(col).isNotNull()).select(F.col(col).alias(alias or col)).distinct()


def period_phones(leads: DataFrame, period: str) -> DataFrame:
    """Every non-NULL phone of any lead row of the period (any campaign or length)."""
    return distinct_keys(filter_leads(leads, period), "phone")


def period_mobiles(leads: DataFrame, period: str) -> DataFrame:
    """Every non-NULL mobile of any lead row of the period."""
    return distinct_keys(filter_leads(leads, period), "mobile")


def flag_membership(df: DataFrame, keys: DataFrame, left_on: str, key_col: str, flag: str) -> DataFrame:
    """Add a boolean column telling whether `left_on` occurs among the distinct `keys`."""
    marked = keys.select(F.col(key_col).alias("__key")).distinct().withColumn("__hit", F.lit(True))
    return (df.join(marked, F.col(left_on) == F.col("__key"), "left")
              .withColumn(flag, F.coalesce(F.col("__hit"), F.lit(False)))
              .drop("__key", "__hit"))
