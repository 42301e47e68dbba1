"""Source readers, conforming raw extracts, the metric pivot, and streams that
stop and resume from their checkpoint."""

import os
import shutil
import uuid
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import diff, duckdb_rows
from leadflow import jobs
from leadflow.config import DEFAULT_CONFIG, METRIC_NAMES
from leadflow.operators.metrics import pivot_metrics
from leadflow.plans.reference_sql import reference_sql
from leadflow.plans import refresh
from leadflow.plans.refresh import dashboard_by_period
from leadflow.sources.tables import SCHEMAS, SOURCE_NAMES, conform, load_sources, read_source
from leadflow.streaming import jobs as st
from leadflow.streaming.tables import MergedTable


def fresh(spark, name):
    root = spark.sparkContext.getCheckpointDir().rstrip("/").replace("file:", "")
    return f"{root}/tests/{name}-{uuid.uuid4().hex[:8]}"


def test_conform_renames_raw_columns_and_keeps_extras(spark):
    # Made-up raw extract with spaces, an accented name and a numeric period.
    raw = spark.createDataFrame(
        [(202607, "CAMP", "3001234567", " 123", "x")],
        "periodo int, `NombreCampaña` string, telenum string, `NUMERO ID` string, extra string")
    mapping = {"periodo": "period", "NombreCampaña": "campaign", "telenum": "phone", "NUMERO ID": "doc_id"}
    out = conform(raw, mapping, SCHEMAS["lead_assignments"])
    assert out.columns[:11] == [f.name for f in SCHEMAS["lead_assignments"].fields]
    assert out.columns[11:] == ["extra"]
    row = out.collect()[0]
    assert (row.period, row.campaign, row.phone, row.doc_id, row.mobile, row.extra) == \
        ("202607", "CAMP", "3001234567", " 123", None, "x")


def test_conformed_extracts_feed_the_other_jobs(spark, data_root):
    out = fresh(spark, "conformed")
    stored = jobs.conform_sources(spark, os.path.join(data_root, "sf0.01"), out=out).collect()
    types = {(r.table_name, r.column_name): r.data_type for r in stored}
    assert types["dial_attempts", "period"] == "string" and types["lead_assignments", "lote_carga"] == "int"
    assert all(r.filled for r in stored)
    assert jobs.campaign_dashboard(spark, out).where("metric_id = 1").first().value > 0


def test_missing_columns_are_an_error(spark):
    with pytest.raises(ValueError, match="phone"):
        conform(spark.range(1).withColumnRenamed("id", "log_id"), {}, SCHEMAS["dialer_log"], required=True)


def test_jdbc_source_reads_in_parallel(spark, data_root):
    # An embedded in-memory Derby database inside this JVM; no server or port.
    url = f"jdbc:derby:memory:leadflow{uuid.uuid4().hex[:6]};create=true"
    src = spark.read.parquet(os.path.join(data_root, "sf0.001", "dialer_log.parquet"))
    src.write.jdbc(url, "DIALER_LOG", mode="overwrite", properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    lo, hi = src.agg(F.min("log_id"), F.max("log_id")).collect()[0]
    df = read_source(spark, "dialer_log", url, fmt="jdbc", options={
        "dbtable": "DIALER_LOG", "driver": "org.apache.derby.jdbc.EmbeddedDriver",
        "partitionColumn": "log_id", "lowerBound": str(lo), "upperBound": str(hi), "numPartitions": "4"})
    assert df.rdd.getNumPartitions() == 4
    assert diff(df.collect(), src.collect()) == ""


def test_pivot_metrics_round_trip(spark):
    rows = [(m, m * 10) for m in METRIC_NAMES if m not in (5, 6)] + [(6, None)]
    wide = pivot_metrics(spark.createDataFrame(rows, "metric_id int, value bigint")).collect()[0]
    assert wide.m1 == 10 and wide.m5 == 0 and wide.m6 == 0 and wide.m31 == 310


def _copy_split(spark, src, dest, name, parts):
    df = spark.read.parquet(f"{src}/{name}.parquet").withColumn("__r", F.rand(3))
    tmp = dest + "_all"
    df.orderBy("__r").drop("__r").repartition(parts).write.parquet(tmp)
    return sorted(os.path.join(tmp, f) for f in os.listdir(tmp) if f.endswith(".parquet"))


def _stage(files, folder):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(f, folder)


def _prepare(spark, data_root, name, parts=4):
    src = os.path.join(data_root, "odd")
    work = fresh(spark, "restart")
    files = _copy_split(spark, src, f"{work}/split", name, parts)
    for t in SCHEMAS:
        if t != name:
            spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{work}/in/{t}.parquet")
    return src, work, files


def test_funnel_stream_resumes_without_double_counting(spark, data_root):
    src, work, files = _prepare(spark, data_root, "dial_attempts")
    _stage(files[:2], f"{work}/in/dial_attempts.parquet")
    st.funnel_counts_stream(spark, f"{work}/in", f"{work}/out", f"{work}/ckpt", DEFAULT_CONFIG)
    _stage(files[2:] + files[:1], f"{work}/in/dial_attempts.parquet")   # a file seen again
    table = st.funnel_counts_stream(spark, f"{work}/in", f"{work}/out", f"{work}/ckpt", DEFAULT_CONFIG)
    assert diff(table.current().collect(), duckdb_rows(reference_sql("funnel_counts"), src)) == ""


def test_hourly_dialer_stream_keeps_dedupe_state_across_restarts(spark, data_root):
    src, work, files = _prepare(spark, data_root, "dialer_log")
    _stage(files[:1], f"{work}/in/dialer_log.parquet")
    st.hourly_dialer_counts(spark, f"{work}/in", f"{work}/out", f"{work}/ckpt", DEFAULT_CONFIG)
    _stage(files[1:], f"{work}/in/dialer_log.parquet")
    table = st.hourly_dialer_counts(spark, f"{work}/in", f"{work}/out", f"{work}/ckpt", DEFAULT_CONFIG)
    assert diff(table.current().collect(),
                duckdb_rows(reference_sql("streaming_hourly_dialer_counts"), src)) == ""


def test_every_batch_leaves_one_row_for_each_key(spark, data_root):
    src, work, files = _prepare(spark, data_root, "dial_attempts")
    _stage(files, f"{work}/in/dial_attempts.parquet")
    sizes = []

    def check(best, batch_id):
        sizes.append(best.count())
        assert best.select("phone").distinct().count() == sizes[-1]

    table = st.best_call_upsert(spark, f"{work}/in", f"{work}/out", f"{work}/ckpt", max_files=1, on_update=check)
    assert len(sizes) == len(files) and sizes == sorted(sizes)
    assert diff(table.current().collect(), duckdb_rows(reference_sql("best_call"), src)) == ""


def test_a_repeated_batch_changes_nothing_and_mends_lost_buckets(spark):
    path = fresh(spark, "merged")
    table = MergedTable(spark, path, T.StructType([T.StructField("k", T.LongType()), T.StructField("n", T.LongType())]), ("k",),
                        lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")), buckets=4)
    batch = lambda *keys: spark.createDataFrame([(k, 1) for k in keys], "k long, n long")
    table.merge(batch(*range(20)), 0)
    for _ in range(2):
        table.merge(batch(3, 4, 50), 1)
    assert {tuple(row) for row in table.current().collect()} == {(k, 1 + (k in (3, 4))) for k in (*range(20), 50)}
    whole = sorted(table.current().collect())
    shutil.rmtree(f"{path}/bucket={table.rows().where('k = 3').first().bucket}")  # as if the last batch had stopped while it replaced it
    assert len(table.current().collect()) < 21
    table.merge(batch(3, 4, 50), 1)
    assert sorted(table.current().collect()) == whole
    table.merge(batch(), 2)
    assert sorted(table.current().collect()) == whole


def test_backfill_reads_only_its_months(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = dashboard_by_period(load_sources(spark, folder), ["202606", "202607"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("In(period, [202606,202607])") >= 2 and "GreaterThanOrEqual(sale_ts,2026-06-01T00:00)" in plan


def test_backfill_goes_on_after_a_stop_and_computes_again_when_finished(spark, data_root, monkeypatch):
    sources = load_sources(spark, os.path.join(data_root, "sf0.001"))
    out = fresh(spark, "backfill")
    periods = sorted(row.period for row in sources.leads.select("period").distinct().collect())
    real, asked = refresh.dashboard_by_period, []

    def stopping(src, todo, cfg):
        asked.append(todo)
        if len(asked) == 2:
            raise RuntimeError("stopped")
        return real(src, todo, cfg)

    monkeypatch.setattr(refresh, "dashboard_by_period", stopping)
    with pytest.raises(RuntimeError):
        refresh.backfill_periods(spark, sources, out, batch_periods=1)
    first = refresh.backfill_periods(spark, sources, out, batch_periods=1).collect()
    assert asked == [[periods[0]], [periods[1]], *([period] for period in periods[1:])]
    assert len(first) == 31 * len(periods)
    sold = lambda rows: sum(row.value for row in rows if row.metric_id == 13)
    second = refresh.backfill_periods(spark, replace(sources, sales=sources.sales.limit(0)), out).collect()
    assert asked[-1] == periods and len(second) == len(first) and sold(second) == 0 < sold(first)
    third = refresh.backfill_periods(spark, replace(sources, leads=sources.leads.where("period = '202607'")), out).collect()
    assert {row.period for row in third} == {"202607"}


def test_parquet_without_a_declared_column_is_an_error(spark, data_root, tmp_path):
    sales = spark.read.parquet(os.path.join(data_root, "sf0.001", "home_sales.parquet"))
    sales.drop("plan").write.parquet(f"{tmp_path}/home_sales.parquet")
    with pytest.raises(ValueError, match="plan"):
        read_source(spark, "home_sales", str(tmp_path))


def test_reports_from_sources_in_another_format_and_with_raw_names(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    for name in SOURCE_NAMES:
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        table.withColumnsRenamed({"phone": "telenum"}).write.orc(f"{tmp_path}/{name}.parquet")
    sources = load_sources(spark, str(tmp_path), "orc", options={"dial_attempts": {"mergeSchema": "false"}},
                           mappings={name: {"telenum": "phone"} for name in SOURCE_NAMES})
    for job in (jobs.campaign_dashboard, jobs.disposition_report, jobs.agent_performance):
        assert sorted(job(spark, sources).collect(), key=str) == sorted(job(spark, folder).collect(), key=str)
