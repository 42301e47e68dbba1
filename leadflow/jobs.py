"""Runnable jobs: each reads the raw sources below a folder and returns the
result of one report or analysis as a DataFrame.

Every job takes `(spark, source_dir)`, plus an optional `CampaignConfig`; the
default configuration is the July 2026 home cross-sell month. In place of the folder,
reports and analyses also take the `Sources` that `load_sources` reads from a database. Jobs that write
(exports, refreshes, streams) keep their files below the cluster's shared
checkpoint folder and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.config import CampaignConfig, CampaignRules, DEFAULT_CONFIG, PORTFOLIO
from leadflow.functions.expressions import valid_phone
from leadflow.operators import attribution as att
from leadflow.operators import calls as cl
from leadflow.operators import dialer as dl
from leadflow.operators import propensity, sketches
from leadflow.operators.forecast import weekday_forecast
from leadflow.operators.leads import campaign_leads
from leadflow.operators.metrics import funnel_counts as _funnel, reason_counts as _reasons
from leadflow.operators.metrics import sales_by_plan_group as _plan_groups
from leadflow.operators.taxonomy import collapse_taxonomy as _collapse, tag_reasons as _tag
from leadflow.plans import analysis as an
from leadflow.plans import customers as cu
from leadflow.plans import floor as fl
from leadflow.plans import followup as fu
from leadflow.plans import refresh as rf
from leadflow.plans import reports as rp
from leadflow.plans.history import dashboard_by_day
from leadflow.plans.paths import paths_to_sale as _paths
from leadflow.sources import sinks
from leadflow.sources.storage import resumable_path, work_path
from leadflow.sources.tables import RAW_TABLES, SCHEMAS, Sources, load_sources, read_raw, read_source, table_path
from leadflow.streaming import jobs as st

C = DEFAULT_CONFIG


def _src(spark: SparkSession, source_dir: str | Sources) -> Sources:
    return source_dir if isinstance(source_dir, Sources) else load_sources(spark, source_dir)


# ------------------------------------------------------------ building blocks


def dedupe_leads(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    """One lead per valid phone of the month's campaign, greatest document kept."""
    return campaign_leads(_src(spark, source_dir).leads, cfg)


def best_call(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    """Best attempt per phone of the month's call campaign."""
    return cl.best_call(rp.month_calls(_src(spark, source_dir), cfg))


def latest_call(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    """Latest dialer-log call per phone of the dialer campaign in the month."""
    src = _src(spark, source_dir)
    return dl.latest_call(dl.filter_dialer_log(src.dialer, cfg.dialer_start, cfg.dialer_end, cfg.dialer_campaign))


def collapse_taxonomy(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    """One taxonomy row per status."""
    return _collapse(_src(spark, source_dir).dispositions)


def count_attempts(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    """Attempts per phone of the month's call campaign."""
    return cl.count_attempts(rp.month_calls(_src(spark, source_dir), cfg))


def dedupe_dial_attempts(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    """One row per attempt id."""
    return cl.dedupe_attempts(_src(spark, source_dir).attempts)


def tag_reasons(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    """No-sale reason ids met by each taxonomy status's label."""
    return _tag(_collapse(_src(spark, source_dir).dispositions), cfg.rules.reasons).select("status", "label", "reasons")


def bucket_plans(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    return an.bucket_plans(_src(spark, source_dir), cfg)


def contact_stages(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    return an.contact_stages(_src(spark, source_dir), cfg)


def dialer_calls_in_range(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    return an.dialer_calls_in_range(_src(spark, source_dir), cfg)


def long_effective_calls(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    return an.long_effective_calls(_src(spark, source_dir), cfg)


def match_by_phone(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    """Pairs of in-range sale rows and leads with the sale's phone."""
    src = _src(spark, source_dir)
    return att.match_by_phone(att.month_sales(src.sales, cfg), campaign_leads(src.leads, cfg))


def match_by_document(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    """Pairs of unmatched in-range sale rows and leads sharing the document."""
    src = _src(spark, source_dir)
    leads = campaign_leads(src.leads, cfg)
    return att.match_by_document(att.unmatched_sales(att.month_sales(src.sales, cfg), leads), leads)


def unmatched_sales(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    """In-range sale rows whose phone is no lead phone."""
    src = _src(spark, source_dir)
    return att.unmatched_sales(att.month_sales(src.sales, cfg), campaign_leads(src.leads, cfg))


def attribute_sales(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    """One consolidated sale per credited lead phone."""
    src = _src(spark, source_dir)
    return att.attribute_sales(att.month_sales(src.sales, cfg), campaign_leads(src.leads, cfg))


def consolidate_sales(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    """Credited sale per phone with the number of credited rows and the first sale time."""
    src = _src(spark, source_dir)
    out = att.attribute_sales(att.month_sales(src.sales, cfg), campaign_leads(src.leads, cfg), detail=True)
    return out.select("phone", "sale_rows", "first_sale_ts", *att.SALE_VALUES)


def sold_mobiles(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    """Mobiles of the month's campaign lead rows credited with a sale."""
    src = _src(spark, source_dir)
    return att.sold_mobiles(src.sales, src.leads, cfg)


def enrich_leads(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    """Every de-duplicated lead with best call, label and consolidated sale."""
    out = rp.enriched_leads(_src(spark, source_dir), cfg)
    return out.select("phone", "doc_id", "status", "managed", "contacted", "effective", "label",
                      "plan", "internet", "voice", "tv", "sold")


def funnel_counts(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    return _funnel(rp.enriched_leads(_src(spark, source_dir), cfg))


def sales_by_plan_group(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    return _plan_groups(rp.enriched_leads(_src(spark, source_dir), cfg), cfg.rules)


def reason_counts(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    return _reasons(rp.enriched_leads(_src(spark, source_dir), cfg), cfg.rules)


def metrics_wide(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    return rp.metrics_wide(_src(spark, source_dir), cfg)


# ------------------------------------------------------------ reports


def campaign_dashboard(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    return rp.campaign_dashboard(_src(spark, source_dir), cfg)


def sales_origin(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    return rp.sales_origin(_src(spark, source_dir), cfg)


def disposition_report(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    return rp.disposition_report(_src(spark, source_dir), cfg)


def lead_export(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    return rp.lead_export(_src(spark, source_dir), cfg)


def effective_contacts(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    return rp.effective_contacts(_src(spark, source_dir), cfg)


def sales_coverage(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    return rp.sales_coverage(_src(spark, source_dir), cfg)


def disposition_report_simple(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    return rp.disposition_report_simple(_src(spark, source_dir), cfg)


def dashboard_payload(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C,
                      as_of: dt.datetime | None = None) -> DataFrame:
    return rp.dashboard_payload(_src(spark, source_dir), cfg, as_of)


def export_control_totals(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    return an.export_control_totals(_src(spark, source_dir), cfg)


def lead_export_all_campaigns(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    return an.lead_export_all_campaigns(_src(spark, source_dir), cfg)


# ------------------------------------------------------------ analyses


def _analysis(name: str):
    def job(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
        return getattr(an, name)(_src(spark, source_dir), cfg)
    job.__name__ = name
    job.__doc__ = getattr(an, name).__doc__
    return job


funnel_by_period_campaign = _analysis("funnel_by_period_campaign")
disposition_trend_daily = _analysis("disposition_trend_daily")
attempts_to_first_contact = _analysis("attempts_to_first_contact")
repeat_assignment_leads = _analysis("repeat_assignment_leads")
sale_attribution_audit = _analysis("sale_attribution_audit")
shared_document_leads = _analysis("shared_document_leads")
call_source_reconciliation = _analysis("call_source_reconciliation")
agent_performance = _analysis("agent_performance")
handling_time_by_contact_type = _analysis("handling_time_by_contact_type")
hourly_contact_rate = _analysis("hourly_contact_rate")
lead_call_history = _analysis("lead_call_history")
unworked_leads = _analysis("unworked_leads")
sales_outside_base = _analysis("sales_outside_base")
time_to_sale = _analysis("time_to_sale")
zone_conversion = _analysis("zone_conversion")
segment_funnel = _analysis("segment_funnel")
status_transition_counts = _analysis("status_transition_counts")
attempts_histogram = _analysis("attempts_histogram")
sales_by_month_plan = _analysis("sales_by_month_plan")
late_rows_report = _analysis("late_rows_report")
best_vs_latest_disposition = _analysis("best_vs_latest_disposition")
phone_normalization_impact = _analysis("phone_normalization_impact")
reason_by_zone = _analysis("reason_by_zone")
cumulative_daily_sales = _analysis("cumulative_daily_sales")
effective_contact_reconciliation = _analysis("effective_contact_reconciliation")
heavy_dialled_phones = _analysis("heavy_dialled_phones")
source_quality_counts = _analysis("source_quality_counts")
unknown_statuses = _analysis("unknown_statuses")


def approx_distinct_phones(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    """Estimated distinct dialled phones and exact attempts per (period, call campaign)."""
    return sketches.approx_distinct(_src(spark, source_dir).attempts, ["period", "campaign"], "phone")


def approx_duration_quantiles(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    """Approximate median, 90th and 99th percentile call duration per contact type."""
    src = _src(spark, source_dir)
    typed = src.dialer.join(_collapse(src.dispositions).select("status", "contact_type"), "status", "left")
    return sketches.approx_quantiles(typed, "contact_type", "duration_s")


def sampled_quality_audit(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C,
                          rate: float = 0.02, seed: int = 7) -> DataFrame:
    """A reproducible 2% sample of long effective calls with an agent, for review."""
    src = _src(spark, source_dir)
    calls = (an.dialer_calls_in_range(src, cfg).where(F.col("agent_user").isNotNull())
             .select("log_id", "agent_user", "phone", "status", "duration_s", "call_ts").distinct())
    typed = calls.join(_collapse(src.dispositions).select("status", "contact_type"), "status", "left")
    cands = typed.where(dl.is_long_effective("contact_type", cfg.effective_type, cfg.min_duration_s))
    return sketches.bernoulli_sample(cands, "log_id", rate, seed).select(
        "log_id", "agent_user", "phone", "status", "duration_s", "call_ts")


def daily_contacts_forecast(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    """Next week's daily attempts and effective contacts per call campaign."""
    return weekday_forecast(_src(spark, source_dir).attempts)


def lead_identity_clusters(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    """Phones grouped into customers by the documents and mobiles of leads and sales."""
    phones = cu.identity_nodes(_src(spark, source_dir), cfg).where("kind = 'phone'").select(F.col("value").alias("phone"), "cluster")
    return phones.join(phones.groupBy("cluster").agg(F.count(F.lit(1)).alias("size")), "cluster").select("phone", "cluster", "size")


def sale_propensity_scores(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C,
                           train_periods: tuple[str, ...] = ("202605", "202606")) -> DataFrame:
    """Sale propensity of the month's leads, learned from earlier months."""
    return propensity.propensity_scores(_src(spark, source_dir), cfg, train_periods)


def conform_sources(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C,
                    out: str | None = None) -> DataFrame:
    """Store the source system's own extracts under working names and types, ready for every other job.

    Extra columns are kept. Returns one row for each stored column: its table, name and
    type, the table's rows and how many of them have a value.
    """
    out = out or work_path(spark, "conformed", fresh=True)
    parts = []
    for name in RAW_TABLES:
        read_raw(spark, name, source_dir).write.parquet(table_path(out, name))
        stored = spark.read.parquet(table_path(out, name))
        filled = stored.agg(F.count(F.lit(1)).alias("rows"), *[F.count(f"`{c}`").alias(f"n{i}") for i, c in enumerate(stored.columns)])
        columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("data_type"), F.col(f"n{i}").alias("filled"))
                            for i, (c, kind) in enumerate(stored.dtypes)])
        parts.append(filled.select(F.lit(name).alias("table_name"), "rows", F.inline(columns))
                     .select("table_name", "column_name", "data_type", "rows", "filled"))
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------ follow-up


def next_call_list(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    """The month's leads still worth dialling, in the order to call them."""
    return fu.next_call_list(_src(spark, source_dir), cfg)


def assign_call_list(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    """The next calls dealt to agents within a day's work, to agents whom the customers know where possible."""
    return fu.assign_call_list(_src(spark, source_dir), cfg)


def agent_sale_credit(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    """Every home sale with the agent who last reached the customer before it."""
    return fu.agent_sale_credit(_src(spark, source_dir), cfg)


def do_not_call_audit(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    """Customers who asked not to be called again, and the calls they got afterwards."""
    return fu.do_not_call_audit(_src(spark, source_dir), cfg)


def agent_shifts(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    """Every agent's working shifts, with calls and talk time."""
    return fu.agent_shifts(_src(spark, source_dir), cfg)


def assignment_cohorts(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    """Purchases of leads by the month of their first assignment, month by month."""
    return fu.assignment_cohorts(_src(spark, source_dir), cfg)


def campaign_portfolio_dashboard(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C,
                                 portfolio: tuple[CampaignRules, ...] = PORTFOLIO) -> DataFrame:
    """Funnel, sales and no-sale reasons of several lead campaigns, each by its own rules."""
    return fu.campaign_portfolio_dashboard(_src(spark, source_dir), portfolio, cfg)


# ------------------------------------------------------------ calling floor


def match_bookings_to_calls(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    """Every call that an agent booked by hand with its call in the dialer log, and those without."""
    return fl.match_bookings(read_source(spark, "agent_bookings", source_dir), read_source(spark, "dialer_log", source_dir))


def credit_shop_orders(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    """Orders taken in shops with the lead they belong to, typing errors in documents allowed for."""
    return fl.credit_shop_orders(read_source(spark, "shop_orders", source_dir),
                                 read_source(spark, "lead_assignments", source_dir), cfg.phone_length)


def agents_on_call(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    """How many agents were on a call at the same time, hour by hour."""
    return fl.agents_on_call(read_source(spark, "dialer_log", source_dir))


def first_contact_curve(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    """The chance to reach a customer by the first, second or any later attempt."""
    return fl.first_contact_curve(read_source(spark, "dial_attempts", source_dir))


def abnormal_call_days(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    """Days on which a campaign's attempts or contacts were far from usual."""
    return fl.abnormal_call_days(read_source(spark, "dial_attempts", source_dir))


def dashboard_history(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    """The month's dashboard as it stood at the end of each day."""
    return dashboard_by_day(_src(spark, source_dir), cfg)


def agent_skill(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    """Agents' rates of effective contacts, allowing for how hard their customers are to win over."""
    return fl.agent_skill(read_source(spark, "dialer_log", source_dir), read_source(spark, "dispositions", source_dir), cfg.effective_type)


def paths_to_sale(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    """Sequences of dispositions that buyers share before they buy, and how rare these are among others."""
    return _paths(read_source(spark, "dial_attempts", source_dir), read_source(spark, "home_sales", source_dir))


def next_month_leads(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C) -> DataFrame:
    """One number for each customer of all months who neither bought nor asked not to be called."""
    return cu.next_month_leads(_src(spark, source_dir), cfg)


# ------------------------------------------------------------ jobs that write


#: The quarter's months and the quarter.
OVERLAP_RANGES = [(dt.date(2026, 5, 1), dt.date(2026, 5, 31)), (dt.date(2026, 6, 1), dt.date(2026, 6, 30)),
                  (dt.date(2026, 7, 1), dt.date(2026, 7, 31)), (dt.date(2026, 5, 1), dt.date(2026, 7, 31))]


def campaign_overlap(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C, out: str | None = None,
                     ranges: list[tuple[dt.date, dt.date]] = OVERLAP_RANGES) -> DataFrame:
    """How many customers two call campaigns both dialled in ranges of days, from daily summaries stored in `out`."""
    out = out or work_path(spark, "daily_phones", fresh=True)
    cu.store_daily_phones(read_source(spark, "dial_attempts", source_dir), out)
    return cu.campaign_overlap(spark, out, ranges)


EXPORT_TEXT_COLUMNS = ["period", "campaign", "phone", "mobile", "doc_id", "label", "status",
                       "call_ts", "attempts", "sold"]


def write_lead_export_csv(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C,
                          out: str | None = None) -> DataFrame:
    """Write the lead export as delimited files and return them read back as text.

    The export's control totals are stored in `<out>_totals`.
    """
    out = out or work_path(spark, "lead_export", fresh=True)
    export = rp.lead_export(_src(spark, source_dir), cfg)
    totals = sinks.write_csv(export, out)
    sinks.write_totals(spark, totals, out + "_totals")
    text = sinks.read_csv_text(spark, out, list(export.columns))
    return text.select(*EXPORT_TEXT_COLUMNS)


def write_dashboard_json(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C,
                         out: str | None = None, as_of: dt.datetime | None = None) -> DataFrame:
    """Write the dashboard document as JSON and return the stored text."""
    out = out or work_path(spark, "dashboard_json", fresh=True)
    sinks.write_json(rp.dashboard_payload(_src(spark, source_dir), cfg, as_of), out)
    return spark.read.text(out).select(F.col("value").alias("json"))


def refresh_period(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C,
                   out: str | None = None) -> DataFrame:
    """Recompute one period's reports and replace only its partition."""
    out = out or work_path(spark, "refresh")
    return rf.refresh_period(spark, _src(spark, source_dir), out, cfg)


def backfill_periods(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C,
                     out: str | None = None) -> DataFrame:
    """Store the dashboard of every assignment period, one partition per period; a stopped run goes on where it was."""
    out = out or resumable_path(spark, "backfill", source_dir, cfg)
    return rf.backfill_periods(spark, _src(spark, source_dir), out, cfg)


def quarantine_invalid_leads(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C,
                             out: str | None = None) -> DataFrame:
    """Split lead rows into usable rows and a quarantine with the failed check.

    Both are partitions of one table, `usable=true` and `usable=false`, written in one
    pass over the leads; the stored quarantine is returned.
    """
    out = out or work_path(spark, "lead_quality", fresh=True)
    leads = read_source(spark, "lead_assignments", source_dir)
    reason = (F.when(F.col("phone").isNull(), F.lit("phone_null"))
               .when(~valid_phone("phone", cfg.phone_length), F.lit("phone_not_10_bytes"))
               .when(F.col("campaign").isNull(), F.lit("campaign_null")))
    tagged = leads.withColumn("reason", reason).withColumn("usable", F.col("reason").isNull())
    tagged.write.partitionBy("usable").parquet(out)
    schema = T.StructType([*SCHEMAS["lead_assignments"].fields, T.StructField("reason", T.StringType()),
                           T.StructField("usable", T.BooleanType())])
    stored = spark.read.schema(schema).parquet(out).where("NOT usable")
    return stored.select("period", "campaign", "phone", "mobile", "doc_id", "reason")


def latest_lead_snapshot(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C,
                         out: str | None = None) -> DataFrame:
    """Upsert every lead load into the current lead table and return it."""
    out = out or resumable_path(spark, "lead_snapshot", source_dir, cfg)
    table = st.lead_snapshot_stream(spark, source_dir, out + "/table", out + "/checkpoint")
    return table.current()


def streaming_best_call_upsert(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C,
                               out: str | None = None) -> DataFrame:
    """Best calls kept by upserting each batch of arriving attempts."""
    out = out or resumable_path(spark, "best_call_stream", source_dir, cfg)
    return st.best_call_upsert(spark, source_dir, out + "/table", out + "/checkpoint", cfg).current()


def streaming_funnel_counts(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C,
                            out: str | None = None) -> DataFrame:
    """Funnel counts kept current as attempts arrive."""
    out = out or resumable_path(spark, "funnel_stream", source_dir, cfg)
    return st.funnel_counts_stream(spark, source_dir, out + "/tables", out + "/checkpoint", cfg).current()


def streaming_hourly_dialer_counts(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C,
                                   out: str | None = None) -> DataFrame:
    """Hourly dialer calls and long effective calls per campaign, late rows included."""
    out = out or resumable_path(spark, "hourly_dialer_stream", source_dir, cfg)
    return st.hourly_dialer_counts(spark, source_dir, out + "/table", out + "/checkpoint", cfg).current()


def incremental_sale_attribution(spark: SparkSession, source_dir: str, cfg: CampaignConfig = C,
                                 out: str | None = None) -> DataFrame:
    """Credited sales kept current by merging arriving sale rows."""
    out = out or resumable_path(spark, "sale_attribution_stream", source_dir, cfg)
    return st.sale_attribution_stream(spark, source_dir, out + "/table", out + "/checkpoint", cfg).current()
