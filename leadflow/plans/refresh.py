"""Scheduled refreshes: one period's reports, and the dashboard of every period.

Outputs are Parquet tables partitioned by `period`, written with dynamic
partition overwrite: a run replaces exactly the partitions it produced, other
periods stay untouched, and a failed job leaves the previous files in place
because nothing is moved until the job commits.
"""

from __future__ import annotations

import re

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.config import CampaignConfig, DEFAULT_CONFIG
from leadflow.functions.expressions import period_of, valid_phone
from leadflow.operators.attribution import SALE_VALUES, filter_sales
from leadflow.operators.calls import CALL_COLUMNS, best_call, filter_calls
from leadflow.operators.leads import filter_leads
from leadflow.operators.metrics import metric_columns, unpivot_metrics
from leadflow.plans.reports import campaign_dashboard, disposition_report, sales_origin, tagged_taxonomy
from leadflow.sources.storage import path_exists
from leadflow.sources.tables import Sources

REFRESH_SCHEMA = "report string, name string, value bigint, period string"
BACKFILL_SCHEMA = "metric_id int, metric string, value bigint, run int, period string"
RUN_SCHEMA = "run int, finished boolean"


def _write_partitions(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("period").parquet(path))


def month_inputs(src: Sources, cfg: CampaignConfig) -> Sources:
    """The month's slice of every source, persisted so each source is scanned once."""
    keep = StorageLevel.MEMORY_AND_DISK
    return Sources(
        leads=filter_leads(src.leads, cfg.period).persist(keep),
        attempts=filter_calls(src.attempts, cfg.period, cfg.call_campaign).persist(keep),
        dialer=src.dialer,
        dispositions=src.dispositions.persist(keep),
        sales=filter_sales(src.sales, cfg.sales_start, cfg.sales_end).persist(keep),
    )


def refresh_rows(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """The period's dashboard, sales-origin and disposition rows as (report, name, value)."""
    dash = campaign_dashboard(src, cfg).select(F.lit("dashboard").alias("report"),
                                               F.col("metric").alias("name"), "value")
    origin = sales_origin(src, cfg).select(F.lit("origin").alias("report"), F.col("plan").alias("name"),
                                           F.col("total_sales").alias("value"))
    disp = disposition_report(src, cfg).select(F.lit("disposition").alias("report"),
                                               F.col("label").alias("name"), F.col("leads").alias("value"))
    return dash.unionByName(origin).unionByName(disp).withColumn("period", F.lit(cfg.period))


def refresh_period(spark: SparkSession, src: Sources, out: str,
                   cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """Recompute one period and replace only its partition of `out`.

    The dashboard always has 31 rows, so the period's partition is never empty
    and a rerun always replaces the previous rows. Returns the stored rows.
    """
    month = month_inputs(src, cfg)
    try:
        _write_partitions(refresh_rows(month, cfg), out)
    finally:
        for df in (month.leads, month.attempts, month.dispositions, month.sales):
            df.unpersist()
    stored = spark.read.schema(REFRESH_SCHEMA).parquet(out)
    return stored.where(F.col("period") == F.lit(cfg.period)).select("period", "report", "name", "value")


def dashboard_by_period(src: Sources, periods: list[str], cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """The 31-metric dashboard of many periods in one pass, keyed by period.

    Each period uses its own month: leads and attempts of that period, and
    sales from the month's first day 00:00 to its last day 00:00 inclusive.
    Leads, best calls and attributions are computed per (period, phone), so all
    months share the same shuffles. Every period in `periods` gets 31 rows. The periods
    are literals in the filters, so only their months are read.
    """
    wanted = F.col("period").isin(periods)
    months = [p for p in periods if re.fullmatch("[1-9][0-9]{3}(0[1-9]|1[0-2])", p)] or [cfg.period]
    first, last = cfg.for_period(min(months)).sales_start, cfg.for_period(max(months)).sales_end
    rows = src.leads.where(wanted & (F.col("campaign") == F.lit(cfg.lead_campaign))
                           & valid_phone("phone", cfg.phone_length))
    leads = rows.groupBy("period", "phone").agg(F.max("doc_id").alias("doc_id"))
    calls = src.attempts.where(wanted & (F.col("campaign") == F.lit(cfg.call_campaign)) & F.col("phone").isNotNull())
    best = best_call(calls.select("period", *CALL_COLUMNS), keys=("period", "phone"))
    month_end = F.last_day("sale_ts").cast("timestamp_ntz")
    sales = (filter_sales(src.sales, first, last).where(F.col("sale_ts") <= month_end)
             .withColumn("period", period_of("sale_ts")).where(wanted))
    lead_keys = leads.select("period", "phone")
    by_phone = sales.join(lead_keys.withColumnRenamed("phone", "sale_phone"), ["period", "sale_phone"], "inner") \
                    .select("period", F.col("sale_phone").alias("phone"), *SALE_VALUES)
    per_doc = (sales.join(lead_keys.withColumnRenamed("phone", "sale_phone"), ["period", "sale_phone"], "left_anti")
               .where(F.col("doc_id").isNotNull()).groupBy("period", "doc_id")
               .agg(*[F.max(c).alias(c) for c in SALE_VALUES]))
    by_doc = per_doc.join(leads, ["period", "doc_id"], "inner").select("period", "phone", *SALE_VALUES)
    sold = by_phone.unionByName(by_doc).groupBy("period", "phone").agg(*[F.max(c).alias(c) for c in SALE_VALUES])
    enriched = (leads.join(best, ["period", "phone"], "left")
                     .join(tagged_taxonomy(src, cfg), "status", "left")
                     .join(sold.withColumn("sold", F.lit(True)), ["period", "phone"], "left")
                     .withColumn("sold", F.coalesce(F.col("sold"), F.lit(False))))
    cols = metric_columns(cfg.rules)
    wide = enriched.groupBy("period").agg(*[cols[m].alias(f"m{m}") for m in sorted(cols)])
    every = src.leads.sparkSession.createDataFrame([(p,) for p in periods], "period string")
    return unpivot_metrics(every.join(wide, "period", "left"), keep=("period",), names=cfg.rules.metric_names)


def backfill_periods(spark: SparkSession, src: Sources, out: str, cfg: CampaignConfig = DEFAULT_CONFIG,
                     batch_periods: int = 6) -> DataFrame:
    """Store the dashboard of every period of the lead table, one partition each, and return them.

    Every run computes all periods again and replaces them, `batch_periods` at a time, each
    batch one job that commits its partitions. If the run before stopped half-way, this one
    goes on with the periods that it left. Runs are listed in `<out>_runs`, and every row
    has the number of its run.
    """
    def listed(run: int, finished: bool) -> None:
        spark.createDataFrame([(run, finished)], RUN_SCHEMA).coalesce(1).write.mode("append").parquet(f"{out}_runs")

    runs = {}
    if path_exists(spark, f"{out}_runs"):
        runs = {row.run: row.finished for row in spark.read.schema(RUN_SCHEMA).parquet(f"{out}_runs").orderBy("finished").collect()}
    wanted = src.leads.select("period").where(F.col("period").isNotNull()).distinct()
    run = max(runs, default=0)
    if not runs or runs[run]:
        run += 1
        listed(run, False)
    elif path_exists(spark, out):
        done = spark.read.schema(BACKFILL_SCHEMA).parquet(out).where(F.col("run") == run).select("period").distinct()
        wanted = wanted.join(done, "period", "left_anti")
    # The list of months is small (one value per month), so it is safe to bring
    # to the driver and split into batches.
    todo = sorted(r["period"] for r in wanted.collect())
    for i in range(0, len(todo), batch_periods):
        _write_partitions(dashboard_by_period(src, todo[i:i + batch_periods], cfg).select(
            "metric_id", "metric", "value", F.lit(run).alias("run"), "period"), out)
    listed(run, True)
    return spark.read.schema(BACKFILL_SCHEMA).parquet(out).where(F.col("run") == run).select("period", "metric_id", "metric", "value")
