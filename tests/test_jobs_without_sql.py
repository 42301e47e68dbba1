"""Jobs without a single fixed answer, checked against brute force, round
trips or held-out accuracy."""

import math
import os
import uuid

import pytest
from pyspark.sql import functions as F

from leadflow import jobs
from leadflow.plans.reference_sql import reference_sql
from leadflow.sources.tables import SOURCE_NAMES, load_sources
from compare import diff, duckdb_rows


def folder(root, scale="sf0.01"):
    return os.path.join(root, scale)


def fresh(spark, name):
    root = spark.sparkContext.getCheckpointDir().rstrip("/")
    return f"{root}/tests/{name}-{uuid.uuid4().hex[:8]}"


def test_approx_distinct_phones_within_tolerance(spark, data_root):
    src = folder(data_root)
    got = {(r.period, r.campaign): (r.phones, r.attempts)
           for r in jobs.approx_distinct_phones(spark, src).collect()}
    exact = {(r.period, r.campaign): (r.n, r.a) for r in load_sources(spark, src).attempts
             .groupBy("period", "campaign").agg(F.count_distinct("phone").alias("n"), F.count("*").alias("a"))
             .collect()}
    assert got.keys() == exact.keys()
    for k, (n, a) in exact.items():
        est, attempts = got[k]
        assert attempts == a
        assert est == n if n < 100 else abs(est - n) <= 0.05 * n


def test_approx_duration_quantiles_rank_error(spark, data_root):
    src = folder(data_root)
    got = {r.contact_type: r for r in jobs.approx_duration_quantiles(spark, src).collect()}
    sources = load_sources(spark, src)
    from leadflow.operators.taxonomy import collapse_taxonomy
    typed = sources.dialer.join(collapse_taxonomy(sources.dispositions), "status", "left") \
        .where(F.col("duration_s").isNotNull())
    groups = {}
    for r in typed.select("contact_type", "duration_s").collect():
        groups.setdefault(r.contact_type, []).append(r.duration_s)
    assert set(groups) == set(got)
    for t, values in groups.items():
        values.sort()
        n = len(values)
        assert got[t].calls == n
        for q, v in ((0.5, got[t].p50), (0.9, got[t].p90), (0.99, got[t].p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sampled_quality_audit_is_reproducible_and_near_rate(spark, data_root):
    src = folder(data_root, "sf0.1")
    a = jobs.sampled_quality_audit(spark, src, rate=0.2, seed=11).collect()
    b = jobs.sampled_quality_audit(spark, src, rate=0.2, seed=11).collect()
    assert sorted(a) == sorted(b) and len({r.log_id for r in a}) == len(a)
    cands = jobs.long_effective_calls(spark, src).where(F.col("log_id").isNotNull())
    n = jobs.dialer_calls_in_range(spark, src).where(F.col("agent_user").isNotNull()) \
        .join(cands.select("log_id"), "log_id", "left_semi").dropDuplicates(["log_id"]).count()
    sd = math.sqrt(n * 0.2 * 0.8)
    assert abs(len(a) - 0.2 * n) <= 3 * sd + 1


def _union_find_clusters(spark, src):
    """Brute-force clusters on the driver, for a small test table only."""
    s = load_sources(spark, src)
    leads = s.leads.select("phone", "mobile", "doc_id").collect()
    sales = s.sales.select("sale_phone", "doc_id").collect()
    ok = lambda p: p is not None and len(p.encode()) == 10
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    doc_phones = {}
    for r in leads:
        if ok(r.phone) and r.doc_id is not None:
            doc_phones.setdefault(r.doc_id, set()).add(r.phone)
    for r in sales:
        if ok(r.sale_phone) and r.doc_id is not None:
            doc_phones.setdefault(r.doc_id, set()).add(r.sale_phone)
    phones = set()
    for r in leads:
        if ok(r.phone):
            phones.add(r.phone)
            find("0" + r.phone)
            if ok(r.mobile):
                union("0" + r.phone, "0" + r.mobile)
        if ok(r.mobile):
            phones.add(r.mobile)
            find("0" + r.mobile)
    for r in sales:
        if ok(r.sale_phone):
            phones.add(r.sale_phone)
            find("0" + r.sale_phone)
    for d, ps in doc_phones.items():
        if d in ("0", "1", "9999999999") or len(ps) > 50:
            continue
        for p in ps:
            union("0" + p, "1" + d)
    sizes = {}
    for p in phones:
        sizes[find("0" + p)] = sizes.get(find("0" + p), 0) + 1
    return {p: (find("0" + p)[1:], sizes[find("0" + p)]) for p in phones}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_identity_clusters_match_union_find(spark, data_root, scale):
    src = folder(data_root, scale)
    got = {r.phone: (r.cluster, r.size) for r in jobs.lead_identity_clusters(spark, src).collect()}
    assert got == _union_find_clusters(spark, src)


def test_propensity_scores_rank_july_sales(spark, data_root):
    src = folder(data_root)
    scores = jobs.sale_propensity_scores(spark, src)
    leads = jobs.dedupe_leads(spark, src)
    assert scores.count() == leads.count() == scores.select("phone").distinct().count()
    sold = jobs.attribute_sales(spark, src).select("phone", F.lit(1).alias("y"))
    rows = scores.join(sold, "phone", "left").select("score", F.coalesce("y", F.lit(0)).alias("y")).collect()
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    pos = [r.score for r in rows if r.y == 1]
    neg = [r.score for r in rows if r.y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) >= 0.60


def test_forecast_covers_next_week_per_campaign(spark, data_root):
    src = folder(data_root, "sf0.001")
    out = jobs.daily_contacts_forecast(spark, src).collect()
    campaigns = {r.campaign for r in load_sources(spark, src).attempts.select("campaign").distinct().collect()}
    per = {}
    for r in out:
        per.setdefault(r.campaign, set()).add(r.day)
        assert r.attempts_forecast >= 0 and r.effective_forecast >= 0
    assert set(per) == campaigns and all(len(d) == 7 for d in per.values())


def test_csv_export_round_trip_and_totals(spark, data_root):
    src = folder(data_root, "odd")
    out = fresh(spark, "export")
    text = jobs.write_lead_export_csv(spark, src, out=out).collect()
    assert diff(text, duckdb_rows(reference_sql("write_lead_export_csv"), src)) == ""
    raw = b"".join(open(os.path.join(out.replace("file:", ""), f), "rb").read()
                   for f in sorted(os.listdir(out.replace("file:", ""))) if f.startswith("part-"))
    assert raw.count(b"\r\n") >= len(text) and b"period;campaign;phone;mobile" in raw
    totals = spark.read.json(out + "_totals").collect()[0]
    export = jobs.lead_export(spark, src)
    assert (totals.rows, totals.sold_rows) == (export.count(), export.where("sold = 'SI'").count())


def test_dashboard_json_keeps_nulls_and_numbers(spark, data_root):
    import json
    src = folder(data_root, "sf0.001")
    docs = [json.loads(r.json) for r in jobs.write_dashboard_json(spark, src, out=fresh(spark, "json")).collect()]
    assert len(docs) == 1
    doc = docs[0]
    assert isinstance(doc["baseEntregada"], int) and "noVentaDesglose" in doc
    origin = doc["origenVentas"]
    assert all("plan" in o for o in origin) and any(o["plan"] is None for o in origin)
    assert doc["totalHogaresSoloArroba"] == doc["ventasHogares5116"] + doc["ventasHogares5143"] + doc["ventasHogaresOtrasPtar"]


def test_backfill_resumes_without_duplicates(spark, data_root):
    src = folder(data_root, "sf0.001")
    out = fresh(spark, "backfill")
    from leadflow.plans.refresh import backfill_periods
    sources = load_sources(spark, src)
    partial = sources.leads.where("period = '202607'")
    from leadflow.sources.tables import Sources
    backfill_periods(spark, Sources(partial, sources.attempts, sources.dialer, sources.dispositions,
                                    sources.sales), out)
    full = backfill_periods(spark, sources, out).collect()
    again = backfill_periods(spark, sources, out).collect()
    assert diff(full, again) == ""
    assert diff(full, duckdb_rows(reference_sql("backfill_periods"), src)) == ""


def _split_source(spark, src, dest, name, parts=4):
    """Copy one source into several shuffled files so a stream sees many batches."""
    df = spark.read.parquet(f"{src}/{name}.parquet")
    df.withColumn("__r", F.rand(5)).orderBy("__r").drop("__r").repartition(parts).write.parquet(f"{dest}/{name}.parquet")


@pytest.mark.parametrize("name,source,reference", [
    ("streaming_best_call_upsert", "dial_attempts", "best_call"),
    ("streaming_funnel_counts", "dial_attempts", "funnel_counts"),
    ("streaming_hourly_dialer_counts", "dialer_log", "streaming_hourly_dialer_counts"),
    ("incremental_sale_attribution", "home_sales", "attribute_sales"),
    ("latest_lead_snapshot", "lead_assignments", "latest_lead_snapshot"),
])
def test_streams_over_many_batches_equal_batch_result(spark, data_root, name, source, reference):
    src = folder(data_root, "odd")
    dest = fresh(spark, "split").replace("file:", "")
    for t in SOURCE_NAMES:
        if t == source:
            _split_source(spark, src, dest, t)
        else:
            spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{dest}/{t}.parquet")
    got = getattr(jobs, name)(spark, dest, out=fresh(spark, name)).collect()
    assert diff(got, duckdb_rows(reference_sql(reference), src)) == ""
