"""The raw dialer log: range filter, latest call, long effective calls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.operators.calls import LATEST_CALL_KEYS, first_per_key


def filter_dialer_log(log: DataFrame, start: dt.datetime, end: dt.datetime, campaign_id: str) -> DataFrame:
    """Dialer rows of one campaign with `start <= call_ts < end`, repeats kept."""
    return log.where(
        (F.col("campaign_id") == F.lit(campaign_id))
        & (F.col("call_ts") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("call_ts") < F.lit(end).cast("timestamp_ntz"))
    )


def latest_call(calls: DataFrame) -> DataFrame:
    """The latest call per non-NULL phone; ties by status then duration, NULL first."""
    return first_per_key(calls.where(F.col("phone").isNotNull()), ["phone"], LATEST_CALL_KEYS,
                         ["status", "duration_s", "call_ts"])


def is_long_effective(contact_type: str, effective_type: str, min_s: int) -> F.Column:
    """Effective contact type and a duration (NULL as 0) of at least `min_s` seconds."""
    return F.coalesce(
        (F.col(contact_type) == F.lit(effective_type))
        & (F.coalesce(F.col("duration_s"), F.lit(0)) >= F.lit(min_s)),
        F.lit(False),
    )
