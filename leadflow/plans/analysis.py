"""Analyses around the campaign reports: funnels by month and segment, call
sequences, reconciliations, attribution audits and data-quality counts.

Like the reports, each takes the conformed `Sources` and a `CampaignConfig`
and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.config import CampaignConfig, DEFAULT_CONFIG
from leadflow.functions.expressions import flag, period_of, plan_group, safe_ratio, service_count, valid_phone
from leadflow.operators.attribution import (attribute_sales, match_by_document, match_by_phone, month_sales,
                                            unmatched_sales)
from leadflow.operators.calls import CALL_COLUMNS, best_call, count_attempts, dedupe_attempts, first_contacts
from leadflow.operators.dialer import filter_dialer_log, is_long_effective, latest_call
from leadflow.operators.leads import campaign_lead_rows, campaign_leads, distinct_keys, filter_leads
from leadflow.operators.taxonomy import collapse_taxonomy, lookup_disposition
from leadflow.plans.reports import effective_contacts, enriched_leads, lead_export, month_calls
from leadflow.sources.tables import Sources


def _dedupe_dialer(log: DataFrame, *cols: str) -> DataFrame:
    """One row per dialer log id; rows sharing a log_id are identical copies,
    so a `distinct` over the needed columns (log_id among them) is enough."""
    keep = ["log_id", *[c for c in cols if c != "log_id"]] if cols else log.columns
    return log.select(*keep).distinct()


def _taxonomy(src: Sources, *cols: str) -> DataFrame:
    return collapse_taxonomy(src.dispositions).select("status", *cols)


# ---------------------------------------------------------------- funnels


def funnel_by_period_campaign(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """Funnel counts for every (period, lead campaign) at once.

    Leads are distinct valid phones per (period, campaign); each meets the best
    call of its own period among the call campaign's attempts. Best calls are
    ranked per (period, phone) in one pass over all months, and every
    (period, campaign) pair of the lead table appears, with zeros if need be.
    """
    rows = src.leads.where(F.col("period").isNotNull() & F.col("campaign").isNotNull())
    groups = rows.select("period", "campaign").distinct()
    leads = rows.where(valid_phone("phone", cfg.phone_length)).select("period", "campaign", "phone").distinct()
    calls = src.attempts.where((F.col("campaign") == F.lit(cfg.call_campaign)) & F.col("phone").isNotNull())
    best = best_call(calls.select("period", *CALL_COLUMNS), keys=("period", "phone")).select(
        "period", "phone", "managed", "contacted", "effective")
    counted = (leads.join(best, ["period", "phone"], "left")
                    .groupBy("period", "campaign")
                    .agg(F.count(F.lit(1)).alias("leads"),
                         F.sum(flag("managed")).cast("long").alias("managed"),
                         F.sum(flag("contacted")).cast("long").alias("contacted"),
                         F.sum(flag("effective")).cast("long").alias("effective")))
    return (groups.join(counted, ["period", "campaign"], "left")
                  .select("period", "campaign",
                          *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                            for c in ("leads", "managed", "contacted", "effective")]))


def _lead_attribute(src: Sources, cfg: CampaignConfig, attr: str) -> DataFrame:
    """De-duplicated leads with the greatest non-NULL `attr` of their lead rows."""
    return (campaign_lead_rows(src.leads, cfg).groupBy("phone")
            .agg(F.max("doc_id").alias("doc_id"), F.max(attr).alias(attr)))


def segment_funnel(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """Funnel counts per mobile customer segment of the month's leads."""
    leads = _lead_attribute(src, cfg, "segment")
    best = best_call(month_calls(src, cfg))
    return (leads.join(best, "phone", "left").groupBy("segment")
            .agg(F.count(F.lit(1)).alias("leads"),
                 F.sum(flag("managed")).cast("long").alias("managed"),
                 F.sum(flag("contacted")).cast("long").alias("contacted"),
                 F.sum(flag("effective")).cast("long").alias("effective")))


def zone_conversion(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """Leads, effective contacts and sold leads per sales zone."""
    leads = _lead_attribute(src, cfg, "zone")
    best = best_call(month_calls(src, cfg)).select("phone", "effective")
    sold = attribute_sales(month_sales(src.sales, cfg), leads.select("phone", "doc_id")).select(
        "phone", F.lit(True).alias("sold"))
    agg = (leads.join(best, "phone", "left").join(sold, "phone", "left").groupBy("zone")
           .agg(F.count(F.lit(1)).alias("leads"),
                F.count_if(flag("effective") == 1).alias("effective"),
                F.count_if(F.coalesce(F.col("sold"), F.lit(False))).alias("sold")))
    return agg.withColumn("conversion_pct", safe_ratio("sold", "leads", 100))


def reason_by_zone(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """Effective contacts per (zone, no-sale reason); zero counts are left out."""
    zones = _lead_attribute(src, cfg, "zone").select("phone", "zone")
    effective = enriched_leads(src, cfg).where(flag("effective") == 1)
    ids = F.array(*[F.when(F.col(f"r{m}"), F.lit(m)) for m in sorted(cfg.rules.reasons)])
    tagged = effective.join(zones, "phone", "left").select(
        "zone", F.explode(F.filter(ids, lambda x: x.isNotNull())).alias("metric_id"))
    return tagged.groupBy("zone", F.col("metric_id").cast("int").alias("metric_id")).agg(
        F.count(F.lit(1)).alias("leads"))


def attempts_histogram(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """How many valid leads had 0, 1, 2, ... attempts in the month."""
    leads = campaign_leads(src.leads, cfg).select("phone")
    counts = count_attempts(month_calls(src, cfg))
    per_lead = leads.join(counts, "phone", "left").select(
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"))
    return per_lead.groupBy("attempts").agg(F.count(F.lit(1)).alias("leads"))


def unworked_leads(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """Valid leads never dialled in the period's call campaign."""
    dialled = month_calls(src, cfg).select("phone")
    return campaign_leads(src.leads, cfg).join(dialled, "phone", "left_anti")


def contact_stages(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """The funnel stage each de-duplicated lead reached with its best call."""
    from leadflow.operators.calls import contact_stage
    best = best_call(month_calls(src, cfg)).withColumn("has_call", F.lit(True))
    joined = campaign_leads(src.leads, cfg).join(best, "phone", "left")
    return joined.select("phone", contact_stage("has_call").alias("stage"))


def repeat_assignment_leads(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """Valid phones assigned in two or more periods, and whether any sale used them."""
    rows = src.leads.where(valid_phone("phone", cfg.phone_length))
    per_phone = (rows.groupBy("phone")
                 .agg(F.count_distinct("period").alias("periods"),
                      F.min("period").alias("first_period"), F.max("period").alias("last_period"),
                      F.count_distinct("campaign").alias("campaigns"))
                 .where(F.col("periods") >= 2))
    sold = distinct_keys(src.sales, "sale_phone", "phone").withColumn("sold", F.lit(True))
    return (per_phone.join(sold, "phone", "left")
                     .withColumn("sold", F.coalesce(F.col("sold"), F.lit(False))))


# ---------------------------------------------------------------- sales


def sale_attribution_audit(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every in-range sale row with how it was credited and to how many leads."""
    leads = campaign_leads(src.leads, cfg)
    phones = leads.select(F.col("phone").alias("sale_phone"), F.lit(True).alias("__by_phone"))
    docs = (leads.where(F.col("doc_id").isNotNull()).groupBy("doc_id")
            .agg(F.count(F.lit(1)).alias("__doc_leads")))
    sales = month_sales(src.sales, cfg).join(phones, "sale_phone", "left").join(docs, "doc_id", "left")
    by_phone = F.coalesce(F.col("__by_phone"), F.lit(False))
    return sales.select(
        "sale_phone", "doc_id", "sale_ts", "plan",
        F.when(by_phone, F.lit("phone")).when(F.col("__doc_leads").isNotNull(), F.lit("document"))
         .otherwise(F.lit("none")).alias("match"),
        F.when(by_phone, F.lit(1)).otherwise(F.coalesce(F.col("__doc_leads"), F.lit(0)))
         .cast("long").alias("leads_credited"),
    )


def sales_outside_base(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """In-range sale rows credited to no lead, by neither phone nor document."""
    leads = campaign_leads(src.leads, cfg)
    no_phone = unmatched_sales(month_sales(src.sales, cfg), leads)
    docs = distinct_keys(leads, "doc_id", "__doc")
    return no_phone.join(docs, no_phone["doc_id"] == docs["__doc"], "left_anti")


def shared_document_leads(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """Identity documents held by two or more de-duplicated lead phones."""
    return (campaign_leads(src.leads, cfg).where(F.col("doc_id").isNotNull())
            .groupBy("doc_id").agg(F.count(F.lit(1)).alias("phones"))
            .where(F.col("phones") >= 2))


def time_to_sale(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """Days from a lead's first attempt of the month to its earliest phone-matched sale."""
    leads = campaign_leads(src.leads, cfg)
    first_sale = match_by_phone(month_sales(src.sales, cfg), leads).groupBy("phone").agg(
        F.min("sale_ts").alias("sale_ts"))
    first_call = month_calls(src, cfg).groupBy("phone").agg(F.min("call_ts").alias("first_call_ts"))
    joined = first_sale.join(first_call, "phone", "inner")
    return joined.select("phone", "first_call_ts", "sale_ts",
                         F.datediff(F.to_date("sale_ts"), F.to_date("first_call_ts")).cast("int").alias("days"))


def cumulative_daily_sales(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """Credited phones per day of their first credited sale, with a running total.

    The calendar has one row per day of the sales range, so its window runs over
    at most 31 rows.
    """
    leads = campaign_leads(src.leads, cfg)
    credited = attribute_sales(month_sales(src.sales, cfg), leads, detail=True)
    per_day = credited.groupBy(F.to_date("first_sale_ts").alias("day")).agg(F.count(F.lit(1)).alias("sold"))
    spark = per_day.sparkSession
    calendar = spark.range(1).select(F.explode(F.sequence(
        F.lit(cfg.sales_start.date()), F.lit(cfg.sales_end.date()))).alias("day"))
    daily = calendar.join(per_day, "day", "left").select("day", F.coalesce("sold", F.lit(0)).cast("long").alias("sold"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative", F.sum("sold").over(running).cast("long"))


def sales_by_month_plan(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sale rows, households and services per sale month and plan group."""
    return (src.sales.where(F.col("sale_ts").isNotNull())
            .groupBy(period_of("sale_ts").alias("month"), plan_group("plan", cfg.rules.plan_groups).alias("plan_group"))
            .agg(F.count(F.lit(1)).alias("sale_rows"),
                 F.count_if(F.coalesce(F.col("internet") == 1, F.lit(False))).alias("households"),
                 F.sum(service_count()).cast("long").alias("services")))


def bucket_plans(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """Plan group and service count of every sale row."""
    return src.sales.select("sale_phone", "plan", plan_group("plan", cfg.rules.plan_groups).alias("plan_group"),
                            service_count().cast("int").alias("services"))


# ---------------------------------------------------------------- calls


def attempts_to_first_contact(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per dialled phone: attempts, attempts before the first contact, and its time."""
    return first_contacts(dedupe_attempts(month_calls(src, cfg), "phone", "contacted", "call_ts"), ["phone"])


def lead_call_history(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per dialled phone, the ordered array of its attempt statuses.

    Attempts are sorted per phone and hour, and the hours are then joined in order.
    """
    calls = dedupe_attempts(month_calls(src, cfg), "phone", "call_ts", "status")
    ordered = F.array_sort(F.collect_list(F.struct("call_ts", "call_id", "status")))
    hourly = calls.groupBy("phone", F.date_trunc("hour", "call_ts").alias("chunk")).agg(
        F.transform(ordered, lambda r: r["status"]).alias("statuses"),
        F.min("call_ts").alias("first_ts"), F.max("call_ts").alias("last_ts"))
    chunks = F.array_sort(F.collect_list(F.struct("chunk", "statuses")))
    return hourly.groupBy("phone").agg(
        F.flatten(F.transform(chunks, lambda r: r["statuses"])).alias("statuses"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def status_transition_counts(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """How often one status follows another in consecutive attempts on a phone.

    Each phone's attempts are cut into hourly chunks and ordered inside each
    chunk by one window over (phone, hour); that gives every transition inside
    a chunk. The first and last attempt of each chunk (at most two rows per
    chunk) are then ordered per phone to give the transitions across chunks. A
    heavily dialled number is spread over many tasks, and the counts equal
    those of ordering all of its attempts at once.
    """
    calls = dedupe_attempts(month_calls(src, cfg), "phone", "status", "call_ts").select(
        "phone", "status", F.struct("call_ts", "call_id").alias("pos"),
        F.date_trunc("hour", "call_ts").alias("chunk"))
    inside_w = Window.partitionBy("phone", "chunk").orderBy("pos")
    ranked = calls.select(
        "phone", "status", "pos",
        F.lag("status").over(inside_w).alias("from_status"),
        F.row_number().over(inside_w).alias("__n"),
        F.lead("pos").over(inside_w).isNull().alias("__last"))
    inside = ranked.where(F.col("__n") > 1).select("from_status", F.col("status").alias("to_status"))
    across_w = Window.partitionBy("phone").orderBy("pos")
    edges = (ranked.where((F.col("__n") == 1) | F.col("__last"))
                   .select("status", "__n", F.lag("status").over(across_w).alias("from_status"),
                           F.row_number().over(across_w).alias("__m")))
    across = edges.where((F.col("__n") == 1) & (F.col("__m") > 1)).select(
        "from_status", F.col("status").alias("to_status"))
    return inside.unionByName(across).groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"))


def disposition_trend_daily(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """Attempts, contacts and effective contacts per day and disposition label."""
    rows = lookup_disposition(src.attempts, collapse_taxonomy(src.dispositions), "left")
    return rows.groupBy(F.to_date("call_ts").alias("day"), "label").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(flag("contacted")).cast("long").alias("contacts"),
        F.sum(flag("effective")).cast("long").alias("effective"))


def hourly_contact_rate(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """Contact and effective-contact rates by ISO weekday and hour of day."""
    calls = dedupe_attempts(src.attempts.where(F.col("campaign") == F.lit(cfg.call_campaign)),
                            "call_ts", "contacted", "effective")
    agg = calls.groupBy((F.weekday("call_ts") + 1).cast("int").alias("weekday"),
                        F.hour("call_ts").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(flag("contacted")).cast("long").alias("contacted"),
        F.sum(flag("effective")).cast("long").alias("effective"))
    return agg.withColumns({
        "contact_rate": F.col("contacted") / F.col("attempts"),
        "effective_rate": F.col("effective") / F.col("attempts"),
    })


def heavy_dialled_phones(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG, top: int = 20) -> DataFrame:
    """The `top` most dialled numbers over all attempts, with their share of all attempts."""
    calls = dedupe_attempts(src.attempts.where(F.col("phone").isNotNull()), "phone")
    per_phone = calls.groupBy("phone").agg(F.count(F.lit(1)).alias("attempts"))
    total = calls.agg(F.count(F.lit(1)).alias("__total"))
    ranked = per_phone.orderBy(F.desc("attempts"), F.asc("phone")).limit(top)
    return ranked.crossJoin(total).select(
        "phone", "attempts", (F.col("attempts") / F.col("__total")).alias("share"))


def call_source_reconciliation(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per day, booked attempts against raw dialer calls, and the phones in each."""
    att = dedupe_attempts(src.attempts.where((F.col("campaign") == F.lit(cfg.call_campaign))
                                             & F.col("phone").isNotNull()), "phone", "call_ts")
    log = _dedupe_dialer(src.dialer.where((F.col("campaign_id") == F.lit(cfg.dialer_campaign))
                                          & F.col("phone").isNotNull()), "phone", "call_ts")
    att = att.select(F.to_date("call_ts").alias("day"), "phone")
    log = log.select(F.to_date("call_ts").alias("day"), "phone")
    counts = (att.groupBy("day").agg(F.count(F.lit(1)).alias("attempts"))
              .join(log.groupBy("day").agg(F.count(F.lit(1)).alias("log_calls")), "day", "full"))
    phones = (att.distinct().withColumn("a", F.lit(True))
              .join(log.distinct().withColumn("l", F.lit(True)), ["day", "phone"], "full")
              .groupBy("day").agg(
                  F.count_if(F.col("a").isNotNull() & F.col("l").isNotNull()).alias("phones_both"),
                  F.count_if(F.col("a").isNotNull() & F.col("l").isNull()).alias("phones_attempts_only"),
                  F.count_if(F.col("a").isNull() & F.col("l").isNotNull()).alias("phones_log_only")))
    return counts.join(phones, "day", "left").select(
        "day", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
                 ("attempts", "log_calls", "phones_both", "phones_attempts_only", "phones_log_only")])


def best_vs_latest_disposition(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per lead, the best-ranked attempt's status against the latest dialer call's."""
    leads = campaign_leads(src.leads, cfg).select("phone")
    best = best_call(month_calls(src, cfg)).select("phone", F.col("status").alias("best_status"))
    latest = latest_call(filter_dialer_log(src.dialer, cfg.dialer_start, cfg.dialer_end, cfg.dialer_campaign)
                         ).select("phone", F.col("status").alias("latest_status"))
    joined = leads.join(best, "phone").join(latest, "phone")
    return joined.withColumn("same", F.coalesce(F.col("best_status") == F.col("latest_status"), F.lit(False)))


# ---------------------------------------------------------------- dialer log


def dialer_calls_in_range(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    return filter_dialer_log(src.dialer, cfg.dialer_start, cfg.dialer_end, cfg.dialer_campaign)


def long_effective_calls(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """Dialer calls of the month with an effective contact type and a long duration."""
    calls = dialer_calls_in_range(src, cfg)
    typed = calls.join(_taxonomy(src, "contact_type"), "status", "left")
    return (typed.where(is_long_effective("contact_type", cfg.effective_type, cfg.min_duration_s))
                 .select("log_id", "phone", "status", "duration_s", "call_ts"))


def agent_performance(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """Calls, effective and long effective contacts and handling time per agent."""
    calls = _dedupe_dialer(dialer_calls_in_range(src, cfg).where(F.col("agent_user").isNotNull()),
                           "agent_user", "status", "duration_s")
    typed = calls.join(_taxonomy(src, "contact_type"), "status", "left")
    effective = F.coalesce(F.col("contact_type") == F.lit(cfg.effective_type), F.lit(False))
    return typed.groupBy("agent_user").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(effective).alias("effective"),
        F.count_if(effective & F.coalesce(F.col("duration_s") >= cfg.min_duration_s, F.lit(False))).alias(
            "long_effective"),
        F.avg("duration_s").alias("avg_duration_s"),
        F.sum("duration_s").cast("long").alias("talk_s"))


def handling_time_by_contact_type(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """Call counts and handling time per (contact type, label) over the whole log."""
    typed = _dedupe_dialer(src.dialer, "status", "duration_s").join(
        _taxonomy(src, "contact_type", "label"), "status", "left")
    return typed.groupBy("contact_type", "label").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count("duration_s").alias("timed_calls"),
        F.avg("duration_s").alias("avg_duration_s"),
        F.max("duration_s").alias("max_duration_s"))


def effective_contact_reconciliation(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flag-based effective contacts against the dialer's type-and-duration count."""
    leads = campaign_leads(src.leads, cfg).select("phone")
    best = best_call(month_calls(src, cfg)).select("phone", "effective")
    flagged = leads.join(best, "phone", "left").withColumn("__eff", flag("effective") == 1)
    long_rows = effective_contacts(src, cfg)
    long_phones = long_rows.select("phone").distinct().withColumn("__long", F.lit(True))
    per_lead = flagged.join(long_phones, "phone", "left")
    lead_side = per_lead.agg(
        F.sum(flag("effective")).cast("long").alias("flag_effective"),
        F.count_if(F.col("__eff") & F.col("__long").isNotNull()).alias("both_phones"))
    long_side = long_rows.agg(F.count(F.lit(1)).alias("long_effective_rows"),
                              F.count_distinct("phone").alias("long_effective_phones"))
    return lead_side.crossJoin(long_side).select(
        F.coalesce("flag_effective", F.lit(0)).cast("long").alias("flag_effective"),
        "long_effective_rows", "long_effective_phones", "both_phones")


# ---------------------------------------------------------------- exports


def lead_export_all_campaigns(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """The lead export for every lead campaign of the period in one job.

    Rather than one run per campaign, lead rows of all campaigns are joined in a
    single pass and sales are credited per (campaign, mobile).
    """
    rows = (filter_leads(src.leads, cfg.period).where(F.col("campaign").isNotNull())
            .where(valid_phone("phone", cfg.phone_length)))
    out = lead_export(src, cfg, ordered=False, rows=rows)
    return out.select("campaign", "phone", "mobile", "label", "attempts", "contacted", "effective", "sold")


def export_control_totals(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows of the lead export and rows marked sold."""
    return lead_export(src, cfg, ordered=False).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("sold") == "SI").alias("sold_rows"))


# ---------------------------------------------------------------- data quality


def _table_checks(df: DataFrame, table: str, tests: dict[str, F.Column], copy_key: str | None = None) -> DataFrame:
    """Failing-row counts of one table, plus its repeated rows, in one pass.

    Rows are grouped by `copy_key` when rows sharing it are known copies (only
    the key and the 0/1 flags are shuffled), otherwise by every column; each
    group then counts its size times its flags, and its size minus one as
    repeats.
    """
    keys = [copy_key] if copy_key else [c for c in df.columns if not c.startswith("__")]
    flagged = df.select(*keys, *[F.coalesce(t, F.lit(False)).cast("int").alias(n) for n, t in tests.items()])
    groups = flagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"), *[F.max(n).alias(n) for n in tests])
    totals = groups.agg(*[F.coalesce(F.sum(F.col("__n") * F.col(n)), F.lit(0)).cast("long").alias(n) for n in tests],
                        F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("long").alias("repeated_row"))
    names = [*tests, "repeated_row"]
    entries = [F.struct(F.lit(table).alias("table_name"), F.lit(n).alias("check"), F.col(n).alias("rows"))
               for n in names]
    return totals.select(F.inline(F.array(*entries)))


def source_quality_counts(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """Failing-row counts per (table, check) over the raw sources; zeros listed.

    Every table is read once. Attempt and dialer rows that share their id are
    copies of one row, so they are grouped by id; the small tables by every column.
    """
    known = collapse_taxonomy(src.dispositions).select(F.col("status").alias("__known"), F.lit(True).alias("__k"))
    att = src.attempts.join(known,
                            F.col("status") == F.col("__known"), "left")
    parts = [
        _table_checks(src.leads, "lead_assignments", {
            "phone_not_10_bytes": ~valid_phone("phone", cfg.phone_length),
            "doc_id_null": F.col("doc_id").isNull()}),
        _table_checks(att, "dial_attempts", {
            "phone_null": F.col("phone").isNull(),
            "status_unknown": F.col("status").isNotNull() & F.col("__k").isNull(),
            "period_mismatch": F.col("period") != period_of("call_ts")}, copy_key="call_id"),
        _table_checks(src.dialer, "dialer_log", {
            "phone_null": F.col("phone").isNull(), "duration_null": F.col("duration_s").isNull()},
            copy_key="log_id"),
        _table_checks(src.sales, "home_sales", {
            "sale_phone_null": F.col("sale_phone").isNull(),
            "sale_phone_not_10_bytes": ~valid_phone("sale_phone", cfg.phone_length)}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unknown_statuses(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """Statuses used by attempts or the dialer log that the taxonomy lacks."""
    known = src.dispositions.select("status").distinct()

    def unknown(df: DataFrame, source: str) -> DataFrame:
        return (df.where(F.col("status").isNotNull()).join(known, "status", "left_anti")
                  .groupBy("status").agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit(source).alias("source"), "status", "rows"))

    return unknown(src.attempts, "dial_attempts").unionByName(unknown(src.dialer, "dialer_log"))


def late_rows_report(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows outside their period: late lead loads, attempts booked to another
    month, sales whose second date falls in another month than the first."""
    month_start = F.try_to_timestamp(F.col("period"), F.lit("yyyyMM")).cast("timestamp_ntz")
    leads = (src.leads.where(F.col("loaded_at").isNotNull() & month_start.isNotNull()
                             & (F.col("loaded_at") >= month_start))
             .groupBy("period").agg(F.count(F.lit(1)).alias("late"))
             .select(F.lit("lead_assignments").alias("table_name"), "period", "late"))
    att = (src.attempts.where(F.col("call_ts").isNotNull() & (period_of("call_ts") != F.col("period")))
           .groupBy("period").agg(F.count(F.lit(1)).alias("late"))
           .select(F.lit("dial_attempts").alias("table_name"), "period", "late"))
    sales = (src.sales.where(F.col("sale_ts").isNotNull() & F.col("sale_ts_alt").isNotNull()
                             & (period_of("sale_ts_alt") != period_of("sale_ts")))
             .groupBy(period_of("sale_ts").alias("period")).agg(F.count(F.lit(1)).alias("late"))
             .select(F.lit("home_sales").alias("table_name"), "period", "late"))
    return leads.unionByName(att).unionByName(sales)


def phone_normalization_impact(src: Sources, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per period: lead rows, rows with a valid phone, and invalid rows that a
    space and +57 clean-up would make valid."""
    valid = valid_phone("phone", cfg.phone_length)
    cleaned = F.regexp_replace(F.regexp_replace(F.col("phone"), " ", ""), r"^\+57", "")
    recoverable = ~valid & F.col("phone").isNotNull() & cleaned.rlike(r"^[0-9]{%d}\z" % cfg.phone_length)
    return src.leads.groupBy("period").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(valid).alias("valid"),
        F.count_if(F.coalesce(recoverable, F.lit(False))).alias("recoverable"))
