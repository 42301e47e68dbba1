"""Physical plans: no Python in the hot path, top-1 limits before the shuffle,
filters and column pruning at the scan."""

import os

from leadflow import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    for name in ("campaign_dashboard", "lead_export", "disposition_report", "effective_contacts",
                 "status_transition_counts", "attempts_to_first_contact"):
        text = plan(getattr(jobs, name)(spark, src))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_best_call_reduces_rows_before_shuffle(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    for name in ("best_call", "latest_call"):
        text = plan(getattr(jobs, name)(spark, src))
        before_shuffle = text.split("Exchange hashpartitioning")[1]
        assert "partial_min" in before_shuffle, name


def test_best_call_does_not_depend_on_session_time_zone(spark, data_root):
    src = os.path.join(data_root, "odd")
    utc = jobs.best_call(spark, src).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = jobs.best_call(spark, src).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(map(repr, utc)) == sorted(map(repr, other))


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    text = plan(jobs.count_attempts(spark, src))
    assert "EqualTo(period,202607)" in text and "EqualTo(campaign,HOME)" in text
    assert "ReadSchema: struct<phone:string,period:string,campaign:string>" in text
