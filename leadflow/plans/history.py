"""The monthly dashboard as it stood at the end of each day, from one pass over the month.

What is known of a lead changes on a few days only: when it is loaded, when a better call
is made, when a sale is made that its phone or document is credited with. Each state is
valid from one such day until the next. Leads are counted by these two days, and a day's
dashboard adds up the counts that are valid on it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.config import CampaignConfig, DEFAULT_CONFIG
from leadflow.operators.attribution import SALE_VALUES, month_sales
from leadflow.operators.calls import BEST_CALL_KEYS, CALL_COLUMNS, calls_for_leads, order_struct
from leadflow.operators.leads import campaign_lead_rows
from leadflow.operators.metrics import metric_columns, unpivot_metrics
from leadflow.plans.reports import month_calls, tagged_taxonomy
from leadflow.sources.tables import Sources


def _maxima(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*(F.max(name).alias(name) for name in SALE_VALUES))


def _lead_states(src: Sources, cfg: CampaignConfig, first: dt.date, last: dt.date) -> DataFrame:
    """`phone`, `day` and what becomes known on it: the lead's `doc_id`, `best` call, and sales by phone and by document."""
    def known(rows: DataFrame, ts: str) -> DataFrame:
        return rows.withColumn("day", F.greatest(F.to_date(ts), F.lit(first))).where(F.col("day") <= F.lit(last))

    so_far = Window.partitionBy("phone").orderBy("day")
    leads = (known(campaign_lead_rows(src.leads, cfg), "loaded_at").groupBy("phone", "day").agg(F.max("doc_id").alias("doc_id"))
             .withColumn("doc_id", F.max("doc_id").over(so_far)))
    lead_days = leads.groupBy("phone").agg(F.min("day").alias("lead_day"))

    calls = known(calls_for_leads(month_calls(src, cfg), leads), "call_ts")
    payload = [name for name in CALL_COLUMNS if name != "phone"]
    best = (calls.groupBy("phone", "day").agg(F.min(order_struct(calls, BEST_CALL_KEYS, payload)).alias("best"))
            .withColumn("best", F.min("best").over(so_far)))

    sales = known(month_sales(src.sales, cfg), "sale_ts").join(
        lead_days.withColumnRenamed("phone", "sale_phone"), "sale_phone", "left")
    running = [F.max(name).over(so_far).alias(name) for name in SALE_VALUES]
    by_phone = (_maxima(sales.where(F.col("lead_day").isNotNull()).withColumnRenamed("sale_phone", "phone"), "phone", "day")
                .select("phone", "day", F.struct(*running).alias("by_phone")))

    # A sale counts for the leads with its document only until its own phone becomes a lead.
    end = F.date_add(F.lit(last), 1)
    open_until = F.date_sub(F.coalesce("lead_day", end), 1)
    by_doc_day = _maxima(_maxima(sales.where(F.col("doc_id").isNotNull() & (F.col("day") <= open_until)).withColumn("until", open_until),
                                 "doc_id", "day", "until")
                         .withColumn("day", F.explode(F.sequence("day", "until"))), "doc_id", "day")
    held = leads.select("phone", "doc_id", F.col("day").alias("since"), F.lead("day", 1).over(so_far).alias("until"))
    credited = (held.join(by_doc_day, "doc_id").where((F.col("day") >= F.col("since")) & (F.col("day") < F.coalesce("until", end)))
                .select("phone", "day", F.struct(F.lit(True).alias("sold"), *SALE_VALUES).alias("by_doc")))
    none = F.struct(F.lit(False).alias("sold"), *(F.lit(None).cast(credited.schema["by_doc"].dataType[name].dataType).alias(name)
                                                  for name in SALE_VALUES))
    lapsed = credited.select("phone", F.date_add("day", 1).alias("day"), none.alias("by_doc")).where(F.col("day") <= F.lit(last))
    by_doc = credited.unionByName(lapsed).groupBy("phone", "day").agg(F.max("by_doc").alias("by_doc"))

    kinds = {"is_lead": leads.select("phone", "day", F.lit(True).alias("is_lead")), "best": best, "by_phone": by_phone, "by_doc": by_doc}
    changes = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), kinds.values())
    return changes.groupBy("phone", "day").agg(*(F.first(name, ignorenulls=True).alias(name) for name in kinds))


def dashboard_by_day(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """The 31 metrics for each day of the sales range, from the leads, calls and sales known when it ended.

    `change` is the difference to the day before, NULL on the first day.
    """
    first, last = cfg.sales_start.date(), cfg.sales_end.date()
    so_far = Window.partitionBy("phone").orderBy("day")
    states = _lead_states(src, cfg, first, last)
    filled = states.select("phone", "day", F.lead("day", 1).over(so_far).alias("until"),
                           *(F.last(name, ignorenulls=True).over(so_far).alias(name) for name in ("is_lead", "best", "by_phone", "by_doc")))

    def sale(name: str) -> Column:
        return F.greatest(F.col(f"by_phone.{name}"), F.col(f"by_doc.{name}")).alias(name)

    leads = filled.where("is_lead").select(
        "day", F.date_sub(F.coalesce("until", F.date_add(F.lit(last), 1)), 1).alias("until"),
        *(F.col(f"best.p_{name}").alias(name) for name in ("status", "managed", "contacted", "effective")),
        (F.col("by_phone").isNotNull() | F.coalesce("by_doc.sold", F.lit(False))).alias("sold"), *map(sale, SALE_VALUES))
    counts = leads.join(tagged_taxonomy(src, cfg), "status", "left").groupBy("day", "until").agg(
        *(column.alias(f"m{m}") for m, column in metric_columns(cfg.rules).items()))
    names = [name for name in counts.columns if name not in ("day", "until")]
    valid = (counts.withColumn("day", F.explode(F.sequence("day", "until"))).groupBy("day")
             .agg(*(F.sum(name).alias(name) for name in names)))
    days = src.leads.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    rows = unpivot_metrics(days.join(valid, "day", "left"), keep=("day",), names=cfg.rules.metric_names)
    before = F.lag("value").over(Window.partitionBy("metric_id").orderBy("day"))
    return rows.withColumn("change", F.col("value") - before)
