"""Conditional aggregates of the dashboard and the plan and disposition reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.config import DashboardRules, METRIC_NAMES, OTHER_PLAN_GROUP
from leadflow.functions.expressions import flag, plan_group, safe_ratio, service_count, sql_text
from leadflow.operators.taxonomy import reason_column


def enrich_leads(leads: DataFrame, best: DataFrame, taxonomy: DataFrame, sold: DataFrame) -> DataFrame:
    """Every de-duplicated lead with its best call, taxonomy columns and sale, called or not.

    `taxonomy` is the collapsed (and possibly reason-tagged) taxonomy; it is
    joined by status after the best call, so an uncalled lead or an unknown
    status gets NULLs. `sold` is one row per credited phone.
    """
    calls = best.withColumn("has_call", F.lit(True))
    sale = sold.withColumn("sold", F.lit(True))
    out = (leads.join(calls, "phone", "left")
                .join(taxonomy, "status", "left")
                .join(sale, "phone", "left"))
    return out.withColumns({
        "has_call": F.coalesce(F.col("has_call"), F.lit(False)),
        "sold": F.coalesce(F.col("sold"), F.lit(False)),
    })


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _sum0(expr: Column) -> Column:
    return F.coalesce(F.sum(expr), F.lit(0)).cast("long")


def metric_sql(rules: DashboardRules) -> dict[int, str]:
    """The 31 metrics as SQL aggregate expressions over enriched, reason-tagged
    leads (flags NULL as 0; plan groups by exact text; reasons need effective)."""
    mg, ct, ef = "coalesce(managed, 0)", "coalesce(contacted, 0)", "coalesce(effective, 0)"
    group = ("CASE " + " ".join(f"WHEN plan IN ({', '.join(sql_text(c) for c in codes)}) THEN {sql_text(g)}"
                                for g, codes in rules.plan_groups.items())
             + f" ELSE {sql_text(OTHER_PLAN_GROUP)} END")
    services = "coalesce(internet, 0) + coalesce(voice, 0) + coalesce(tv, 0)"
    out = {
        1: "count(1)",
        2: f"coalesce(sum({mg}), 0)",
        3: f"coalesce(sum({ct}), 0)",
        4: f"coalesce(sum({ef}), 0)",
        5: f"count_if({ct} = 1 AND {ef} = 0)",
        6: f"count_if({mg} = 1 AND {ct} = 0)",
        13: "count_if(coalesce(sold, false))",
    }
    for name, (households, svc) in rules.sales_metrics().items():
        in_group = f"coalesce(sold, false) AND ({group}) = {sql_text(name)}"
        out[households] = f"count_if({in_group} AND coalesce(internet = 1, false))"
        out[svc] = f"coalesce(sum(CASE WHEN {in_group} THEN {services} ELSE 0 END), 0)"
    for m in rules.reasons:
        out[m] = f"count_if({ef} = 1 AND coalesce({reason_column(m)}, false))"
    return out


def metric_columns(rules: DashboardRules = DashboardRules()) -> dict[int, Column]:
    """Aggregate columns of the 31 metrics, as bigint."""
    return {m: F.expr(f"CAST({e} AS BIGINT)") for m, e in metric_sql(rules).items()}


def dashboard_wide(enriched: DataFrame, rules: DashboardRules = DashboardRules()) -> DataFrame:
    """One row with bigint columns m1..m31; an empty input gives zeros."""
    cols = metric_columns(rules)
    return enriched.agg(*[cols[m].alias(f"m{m}") for m in sorted(cols)])


def _inline(rows: list[str]) -> Column:
    return F.expr(f"inline(array({', '.join(rows)}))")


def unpivot_metrics(wide: DataFrame, keep: tuple[str, ...] = (), names: dict[int, str] = METRIC_NAMES) -> DataFrame:
    """The wide metric row as 31 (metric_id, metric, value) rows in catalogue order;
    `keep` columns are repeated on every row."""
    return wide.select(*keep, _inline([
        f"named_struct('metric_id', {m}, 'metric', {sql_text(name)}, 'value', CAST(coalesce(m{m}, 0) AS BIGINT))"
        for m, name in names.items()]))


def pivot_metrics(long: DataFrame) -> DataFrame:
    """(metric_id, value) rows back to one wide row m1..m31; missing or NULL is 0."""
    return long.agg(*[
        F.coalesce(F.max(F.when(F.col("metric_id") == m, F.col("value"))), F.lit(0)).cast("long").alias(f"m{m}")
        for m in METRIC_NAMES
    ])


def with_totals(wide: DataFrame) -> DataFrame:
    """Household (m7+m9+m11) and service (m8+m10+m12) totals across plan groups."""
    return wide.withColumns({
        "households_total": F.col("m7") + F.col("m9") + F.col("m11"),
        "services_total": F.col("m8") + F.col("m10") + F.col("m12"),
    })


FUNNEL_COLUMNS = ("delivered", "managed", "contacted", "effective",
                  "contacted_not_effective", "managed_not_contacted")


def funnel_counts(enriched: DataFrame) -> DataFrame:
    """Metrics 1-6 as one row with named columns."""
    cols = metric_columns()
    return enriched.agg(*[cols[m].alias(name) for m, name in zip(range(1, 7), FUNNEL_COLUMNS)])


def sales_by_plan_group(enriched: DataFrame, rules: DashboardRules = DashboardRules()) -> DataFrame:
    """Households and services per plan group, plus all sold leads (services NULL)."""
    wide = enriched.agg(*[c.alias(f"m{m}") for m, c in metric_columns(rules).items() if 7 <= m <= 13])
    rows = [F.struct(F.lit(g).alias("plan_group"), F.col(f"m{h}").alias("households"),
                     F.col(f"m{s}").alias("services"))
            for g, (h, s) in rules.sales_metrics().items()]
    rows.append(F.struct(F.lit("all").alias("plan_group"), F.col("m13").alias("households"),
                         F.lit(None).cast("long").alias("services")))
    return wide.select(F.inline(F.array(*rows)))


def reason_counts(enriched: DataFrame, rules: DashboardRules = DashboardRules()) -> DataFrame:
    """Effective contacts per no-sale reason 14-31, zero counts kept."""
    cols = metric_columns(rules)
    wide = enriched.agg(*[cols[m].alias(f"m{m}") for m in rules.reasons])
    return wide.select(_inline([
        f"named_struct('metric_id', {m}, 'metric', {sql_text(rules.metric_names[m])}, 'leads', m{m})"
        for m in rules.reasons]))


def coverage_by_plan(flagged: DataFrame, label: str, counted: Column | None = None,
                     flag_col: str = "in_base") -> DataFrame:
    """Per plan: total, inside the base, outside it, and both shares in percent.

    `counted` selects the rows that count (all rows when None). Shares are exact
    decimals rounded half up to 2 places, NULL when the total is 0.
    """
    counted = F.lit(True) if counted is None else counted
    agg = flagged.groupBy("plan").agg(
        _count_if(counted).alias("total_sales"),
        _count_if(counted & F.col(flag_col)).alias("in_base"),
    )
    return agg.select(
        F.lit(label).alias("campaign"), "plan", "total_sales", "in_base",
        safe_ratio("in_base", "total_sales", 100).alias("in_base_pct"),
        (F.col("total_sales") - F.col("in_base")).alias("out_of_base"),
        safe_ratio(F.col("total_sales") - F.col("in_base"), "total_sales", 100).alias("out_of_base_pct"),
    )


def disposition_stats(worked: DataFrame, untyped_label: str | None) -> DataFrame:
    """Per label: distinct leads (mobiles), attempts, contacts, sales and ratios.

    `worked` holds one row per lead row with `mobile`, `label`, `attempts`,
    `contacted` and `sold`. Grouping happens on the raw label; a NULL label is
    shown as `untyped_label` afterwards, when given.
    """
    agg = worked.groupBy("label").agg(
        F.count_distinct("mobile").alias("leads"),
        _sum0(F.col("attempts")).alias("attempts"),
        _sum0(flag("contacted")).alias("contacts"),
        _count_if(F.col("sold")).alias("sales"),
    )
    label = F.col("label") if untyped_label is None else F.coalesce(F.col("label"), F.lit(untyped_label))
    return agg.select(
        label.alias("label"), "leads", "attempts",
        safe_ratio("attempts", "leads").alias("attempts_per_lead"),
        "contacts", "sales",
        safe_ratio("sales", "leads", 100).alias("conversion_pct"),
    )
