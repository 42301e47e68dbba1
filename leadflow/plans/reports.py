"""The campaign reports: dashboard, sales by plan, performance by disposition,
lead export, effective contacts, sales coverage and the dashboard document.

Each report takes the conformed `Sources` and a `CampaignConfig` and returns a
lazy DataFrame; nothing runs until a sink or a caller asks for rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.config import BREAKDOWN_KEYS, CampaignConfig, DEFAULT_CONFIG, PAYLOAD_KEYS
from leadflow.functions.expressions import flag, refresh_stamp, yes_no
from leadflow.operators.attribution import attribute_sales, filter_sales, month_sales, sold_mobile_pairs
from leadflow.operators.calls import best_call, count_attempts, filter_calls
from leadflow.operators.dialer import filter_dialer_log, is_long_effective, latest_call
from leadflow.operators.leads import (campaign_lead_rows, campaign_leads, distinct_keys, filter_leads,
                                      flag_membership, period_mobiles)
from leadflow.operators.metrics import (coverage_by_plan, dashboard_wide, disposition_stats, enrich_leads,
                                        unpivot_metrics, with_totals)
from leadflow.operators.taxonomy import (collapse_taxonomy, lookup_disposition,
                                         reason_column, tag_reasons)
from leadflow.sources.tables import SCHEMAS, Sources

LEAD_COLUMNS = tuple(f.name for f in SCHEMAS["lead_assignments"].fields)


def month_calls(src: Sources, cfg: CampaignConfig) -> DataFrame:
    return filter_calls(src.attempts, cfg.period, cfg.call_campaign)


def tagged_taxonomy(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """Collapsed taxonomy with one boolean per no-sale reason, ready to broadcast."""
    tax = tag_reasons(collapse_taxonomy(src.dispositions), cfg.rules.reasons)
    return tax.select("status", "label", *[reason_column(m) for m in cfg.rules.reasons])


def enriched_leads(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """De-duplicated leads with best call, label, reason tags and consolidated sale."""
    leads = campaign_leads(src.leads, cfg)
    best = best_call(month_calls(src, cfg))
    sold = attribute_sales(month_sales(src.sales, cfg), leads)
    return enrich_leads(leads, best, tagged_taxonomy(src, cfg), sold)


def metrics_wide(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """The 31 metrics as one row m1..m31 with household and service totals."""
    return with_totals(dashboard_wide(enriched_leads(src, cfg), cfg.rules))


def campaign_dashboard(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """The monthly KPI dashboard: always 31 (metric_id, metric, value) rows."""
    return unpivot_metrics(dashboard_wide(enriched_leads(src, cfg), cfg.rules), names=cfg.rules.metric_names)


def sales_origin(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """Credited leads per plan, inside and outside the assigned base.

    The credited phones come from the base itself, so `out_of_base` is 0 by
    construction; `sales_coverage` gives the real split over raw sale rows.
    """
    leads = campaign_leads(src.leads, cfg)
    credited = attribute_sales(month_sales(src.sales, cfg), leads)
    flagged = flag_membership(credited, leads, "phone", "phone", "in_base")
    return coverage_by_plan(flagged, cfg.campaign_label).orderBy(F.desc("total_sales"), F.asc_nulls_first("plan"))


def worked_lead_rows(src: Sources, cfg: CampaignConfig, rows: DataFrame | None = None) -> DataFrame:
    """Lead rows whose mobile was dialled, with best call, attempts, label (NULL
    when unknown) and the sold flag. Lead rows are not de-duplicated; they are
    the campaign's valid rows unless `rows` (any campaigns of the period) is
    given, in which case sales are credited per campaign."""
    rows = campaign_lead_rows(src.leads, cfg) if rows is None else rows
    calls = month_calls(src, cfg)
    best = best_call(calls, count_as="attempts").select(
        F.col("phone").alias("mobile"), F.col("status").alias("best_status"),
        F.col("call_ts").alias("best_call_ts"), F.col("managed").alias("best_managed"),
        F.col("contacted").alias("best_contacted"), F.col("effective").alias("best_effective"), "attempts")
    worked = rows.join(best, "mobile", "inner")
    tax = collapse_taxonomy(src.dispositions).select(F.col("status").alias("best_status"), "label")
    worked = worked.join(tax, "best_status", "left")
    sold = sold_mobile_pairs(src.sales, src.leads, cfg, rows).withColumn("sold", F.lit(True))
    return (worked.join(sold, ["campaign", "mobile"], "left")
                  .withColumn("sold", F.coalesce(F.col("sold"), F.lit(False))))


def disposition_report(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """Called lead rows grouped by the label of each lead's best call."""
    worked = worked_lead_rows(src, cfg).select(
        "mobile", "label", "attempts", F.col("best_contacted").alias("contacted"), "sold")
    return disposition_stats(worked, cfg.untyped_label).orderBy(F.desc("leads"), F.asc_nulls_first("label"))


def lead_export(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG, ordered: bool = True,
                rows: DataFrame | None = None) -> DataFrame:
    """One row per called lead row: every lead column, then the best call's label,
    status and time, the attempt count, the stage flags and the sale (SI/NO).

    Ordered by phone through a range-partitioned sort, so the export is written
    in order by many tasks at once."""
    worked = worked_lead_rows(src, cfg, rows)
    out = worked.select(
        *LEAD_COLUMNS,
        F.coalesce(F.col("label"), F.lit(cfg.untyped_label)).alias("label"),
        F.col("best_status").alias("status"),
        F.col("best_call_ts").alias("call_ts"),
        F.col("attempts").cast("long").alias("attempts"),
        flag("best_contacted").cast("int").alias("contacted"),
        flag("best_effective").cast("int").alias("effective"),
        yes_no(F.col("sold")).alias("sold"),
    )
    return out.orderBy("phone") if ordered else out


def effective_contacts(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lead rows whose latest dialer call of the month was effective and long.

    The latest call is ranked over all of the campaign's calls in range first;
    the type and duration test applies to that one call afterwards.
    """
    rows = campaign_lead_rows(src.leads, cfg).select("phone", "doc_id")
    latest = latest_call(filter_dialer_log(src.dialer, cfg.dialer_start, cfg.dialer_end, cfg.dialer_campaign))
    joined = rows.join(latest, "phone", "inner")
    typed = lookup_disposition(joined, collapse_taxonomy(src.dispositions), "inner", ("label", "contact_type"))
    return (typed.where(is_long_effective("contact_type", cfg.effective_type, cfg.min_duration_s))
                 .select("phone", "doc_id", "status", "label", "duration_s", "call_ts"))


def sales_coverage(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """All sale rows of the month by plan, split by whether the sale phone is a
    mobile of the period's assigned leads (any campaign, any phone length)."""
    in_range = filter_sales(src.sales, cfg.sales_start, cfg.sales_end, "sale_ts_alt")
    flagged = flag_membership(in_range, period_mobiles(src.leads, cfg.period), "sale_phone", "mobile", "in_base")
    return (coverage_by_plan(flagged, cfg.campaign_label, counted=F.col("sale_phone").isNotNull())
            .orderBy(F.desc("total_sales"), F.asc_nulls_first("plan")))


def disposition_report_simple(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """All of the period's lead rows grouped by best-call label; each lead row
    counts as one attempt and sales are phone matches of any date."""
    rows = filter_leads(src.leads, cfg.period).select("mobile")
    best = best_call(month_calls(src, cfg)).select(F.col("phone").alias("mobile"), "status", "contacted")
    worked = rows.join(best, "mobile", "inner")
    worked = lookup_disposition(worked, collapse_taxonomy(src.dispositions), "left")
    sale_phones = distinct_keys(src.sales, "sale_phone", "mobile")
    worked = flag_membership(worked, sale_phones, "mobile", "mobile", "sold")
    return (disposition_stats(worked.withColumn("attempts", F.lit(1)), None)
            .orderBy(F.desc("leads"), F.asc_nulls_first("label")))


def nest_rows(df: DataFrame, sort_desc: str, name: str) -> DataFrame:
    """A small report as one ordered array of records (largest `sort_desc` first).

    Only for reports with few rows (one per plan or label): the array is one value.
    """
    fields = [F.col(c) for c in df.columns]
    keyed = F.struct((-F.col(sort_desc)).alias("__k"), *fields)
    return df.agg(F.transform(F.array_sort(F.collect_list(keyed)),
                              lambda r: F.struct(*[r[c].alias(c) for c in df.columns])).alias(name))


def dashboard_payload(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG,
                      as_of: dt.datetime | None = None) -> DataFrame:
    """The dashboard document as one row: refresh stamp, headline metrics, the
    no-sale breakdown, totals, sales by plan and performance by disposition."""
    as_of = as_of or dt.datetime.now()
    wide = metrics_wide(src, cfg)
    doc = wide.select(
        refresh_stamp(F.lit(as_of).cast("timestamp_ntz")).alias("fechaActualizacion"),
        *[F.col(f"m{m}").alias(PAYLOAD_KEYS[m]) for m in range(1, 13)],
        F.col("m13").alias("totalHogares"),
        F.col("households_total").alias("totalHogaresSoloArroba"),
        F.col("services_total").alias("totalServicios"),
        F.col("m13").alias(PAYLOAD_KEYS[13]),
        F.col("m14").alias(PAYLOAD_KEYS[14]),
        F.struct(*[F.col(f"m{m}").alias(key) for m, key in BREAKDOWN_KEYS.items()]).alias("noVentaDesglose"),
    )
    origin = nest_rows(sales_origin(src, cfg), "total_sales", "origenVentas")
    detail = nest_rows(disposition_report(src, cfg), "leads", "detalleTipificacion")
    return doc.crossJoin(origin).crossJoin(detail)
