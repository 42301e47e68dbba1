"""Hand-built inputs with the awkward rows: ties, NULLs, shared documents,
accents, byte lengths and range edges."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from leadflow.config import DashboardRules, METRIC_NAMES, REASON_RULES
from leadflow.functions.expressions import fold_text, safe_ratio, valid_phone
from leadflow.operators.attribution import attribute_sales, month_sales, sold_mobiles
from leadflow.operators.calls import best_call
from leadflow.operators.dialer import latest_call
from leadflow.operators.taxonomy import collapse_taxonomy, tag_reasons
from leadflow.plans.refresh import dashboard_by_period
from leadflow.plans.reports import campaign_dashboard
from leadflow.sources.tables import SCHEMAS, Sources
from leadflow.config import DEFAULT_CONFIG as CFG

T = dt.datetime


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def lead(phone, doc="D1", mobile=None, campaign="XSELL_MOBILE_NO_HOME", period="202607"):
    return (period, campaign, phone, mobile or phone, doc, "N", "A", "Z00", "PREPAGO", 1.0, T(2026, 6, 30))


def attempt(cid, phone, status, prio, ts, m=1, c=0, e=0, period="202607", campaign="HOME"):
    return (cid, phone, period, campaign, status, m, c, e, prio, ts)


def sale(phone, doc, ts, plan="5116", i=1, v=0, t=0):
    return (phone, doc, ts, ts, plan, i, v, t)


def test_best_call_null_priority_wins_then_latest_then_status(spark):
    rows = [
        attempt(1, "3000000001", "B", 1, T(2026, 7, 5)),
        attempt(2, "3000000001", "NA", None, T(2026, 7, 1)),
        attempt(3, "3000000002", "B", 2, T(2026, 7, 1)),
        attempt(4, "3000000002", "AM", 2, T(2026, 7, 9)),
        attempt(5, "3000000003", "VTA", 1, T(2026, 7, 9)),
        attempt(6, "3000000003", None, 1, T(2026, 7, 9)),
    ]
    got = {r.phone: r.status for r in best_call(frame(spark, "dial_attempts", rows)).collect()}
    assert got == {"3000000001": "NA", "3000000002": "AM", "3000000003": None}


def test_latest_call_ranks_before_filtering(spark):
    rows = [(1, "3000000001", "OBHOME01", "VTA", 300, T(2026, 7, 2), "a"),
            (2, "3000000001", "OBHOME01", "NA", None, T(2026, 7, 3), None),
            (2, "3000000001", "OBHOME01", "NA", None, T(2026, 7, 3), None)]
    got = latest_call(frame(spark, "dialer_log", rows)).collect()
    assert [(r.status, r.duration_s) for r in got] == [("NA", None)]


def test_valid_phone_counts_bytes_not_characters(spark):
    df = spark.createDataFrame([("3001234567",), ("300123456٧",), (" 300123456",), (None,), ("+573001234",)], "p string")
    got = [r.ok for r in df.select(valid_phone("p").alias("ok")).collect()]
    assert got == [True, False, True, False, True]


def test_fold_text_ignores_case_and_accents(spark):
    df = spark.createDataFrame([("Desconfía de trámites",), ("90 DÍAS ñ",)], "s string")
    assert [r.f for r in df.select(fold_text("s").alias("f")).collect()] == ["DESCONFIA DE TRAMITES", "90 DIAS N"]


def test_safe_ratio_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(23, 160), (201, 200), (1, 0)], "n long, d long")
    got = [r.x for r in df.select(safe_ratio("n", "d", 100).alias("x")).collect()]
    assert got == [14.38, 100.5, None]


def test_attribution_phone_first_then_every_lead_of_the_document(spark):
    leads = spark.createDataFrame([("3000000001", "D1"), ("3000000002", "D9"), ("3000000003", "D9")],
                                  "phone string, doc_id string")
    sales = frame(spark, "home_sales", [
        sale("3000000001", "D9", T(2026, 7, 3), "900"),
        sale("3000000001", "D1", T(2026, 7, 4), "5143", 0, 1, 0),
        sale("3999999999", "D9", T(2026, 7, 5), "5116"),
        sale(None, "D9", T(2026, 7, 6), "5116_F", 0, 0, 1),
        sale("3000000002", "D1", T(2026, 7, 31, 14, 0), "5143"),
    ])
    got = {r.phone: (r.plan, r.internet, r.voice, r.tv)
           for r in attribute_sales(month_sales(sales, CFG), leads).collect()}
    # Plans compare as text, so '900' beats '5143'; products are maximised separately.
    assert got == {"3000000001": ("900", 1, 1, 0),
                   "3000000002": ("5116_F", 1, 0, 1),
                   "3000000003": ("5116_F", 1, 0, 1)}


def test_sold_mobiles_skips_documents_of_sales_on_any_period_phone(spark):
    leads = frame(spark, "lead_assignments", [
        lead("3000000001", "D1", mobile="3100000001"),
        lead("3000000002", "D1", mobile="3100000002"),
        lead("3000000009", "D5", campaign="OTHER"),
    ])
    sales = frame(spark, "home_sales", [sale("3000000009", "D1", T(2026, 7, 2))])
    assert sold_mobiles(sales, leads, CFG).collect() == []
    sales = frame(spark, "home_sales", [sale("3777777777", "D1", T(2026, 7, 2))])
    assert sorted(r.mobile for r in sold_mobiles(sales, leads, CFG).collect()) == ["3100000001", "3100000002"]


def test_tag_reasons_are_independent_and_accent_blind(spark):
    tax = spark.createDataFrame([
        ("A", "CONTACTO EFECTIVO-NO VENTA-NO LE PARECE ATRACTIVA LA OFERTA-PRECIO", "CONTACTOS EFECTIVOS"),
        ("B", "Contacto efectivo-No venta-Desconfía de trámites", "CONTACTOS EFECTIVOS"),
        ("C", "CONTACTO EFECTIVO-CONSULTA MINTIC", "CONTACTOS EFECTIVOS"),
        ("D", None, None)], SCHEMAS["dispositions"])
    got = {r.status: r.reasons for r in tag_reasons(collapse_taxonomy(tax)).collect()}
    assert got == {"A": [14, 15, 16], "B": [14, 30], "C": [], "D": []}


def test_dashboard_on_empty_input_is_31_zeros(spark):
    empty = {n: spark.createDataFrame([], SCHEMAS[n]) for n in SCHEMAS}
    src = Sources(empty["lead_assignments"], empty["dial_attempts"], empty["dialer_log"],
                  empty["dispositions"], empty["home_sales"])
    rows = campaign_dashboard(src, CFG).collect()
    assert [(r.metric_id, r.metric, r.value) for r in rows] == [(m, n, 0) for m, n in METRIC_NAMES.items()]


def test_dashboard_counts_shared_document_credit_for_each_lead(spark):
    src = Sources(
        leads=frame(spark, "lead_assignments", [lead("3000000001", "D9"), lead("3000000002", "D9"),
                                                lead("3000000002", "D1"), lead("30000000", "D9")]),
        attempts=frame(spark, "dial_attempts", [attempt(1, "3000000001", "NVPR", 2, T(2026, 7, 2), 1, 1, 1)]),
        dialer=frame(spark, "dialer_log", []),
        dispositions=frame(spark, "dispositions", [("NVPR", "CONTACTO EFECTIVO-NO VENTA-NO LE PARECE ATRACTIVA LA OFERTA-PRECIO", "CONTACTOS EFECTIVOS")]),
        sales=frame(spark, "home_sales", [sale(None, "D9", T(2026, 7, 10), "5116", 1, 1, 1)]),
    )
    m = {r.metric_id: r.value for r in campaign_dashboard(src, CFG).collect()}
    # Lead 3000000002 keeps its greatest document 'D9', so both leads are credited.
    assert (m[1], m[2], m[4], m[7], m[8], m[13], m[14], m[15], m[16]) == (2, 1, 1, 2, 6, 2, 1, 1, 1)


def test_dashboard_by_other_plan_groups_and_reasons(spark):
    src = Sources(
        leads=frame(spark, "lead_assignments", [lead(f"300000000{i}", f"D{i}") for i in range(4)]),
        attempts=frame(spark, "dial_attempts", [attempt(1, "3000000001", "MOVING", 2, T(2026, 7, 2), 1, 1, 1)]),
        dialer=frame(spark, "dialer_log", []),
        dispositions=frame(spark, "dispositions", [("MOVING", "CONTACTO EFECTIVO-Se muda de país", "CONTACTOS EFECTIVOS")]),
        sales=frame(spark, "home_sales", [sale(f"300000000{i}", None, T(2026, 7, 10), plan, 1, 1, 0)
                                          for i, plan in enumerate(("900", "5116", "5143", "901"))]))
    rules = DashboardRules(plan_groups={"fibre": ("900", "901"), "cable": ("5143",)}, reasons=REASON_RULES | {20: ("any", ("SE MUDA",))},
                           metric_names=METRIC_NAMES | {7: "Fibre households", 20: "Moves house"})
    cfg = replace(CFG, rules=rules)
    rows = {r.metric_id: (r.metric, r.value) for r in campaign_dashboard(src, cfg).collect()}
    assert [rows[m][1] for m in range(7, 14)] == [2, 4, 1, 2, 1, 2, 4]
    assert rows[7][0] == "Fibre households" and rows[20] == ("Moves house", 1) and rows[16][1] == 0
    assert {r.period: r.value for r in dashboard_by_period(src, ["202607"], cfg).where("metric_id = 20").collect()} == {"202607": 1}
    with pytest.raises(ValueError, match="two plan groups"):
        DashboardRules(plan_groups={"fibre": ("900",)})
    with pytest.raises(ValueError, match="20"):
        DashboardRules(reasons={m: rule for m, rule in REASON_RULES.items() if m != 20})


def test_ratio_is_rounded_once_beyond_ten_thousand_rows(spark):
    pairs = [(n, d) for d in (10001, 20001, 123457, 9_999_999) for n in (0, 1, d // 2, d // 2 + 1, d // 3, d)]
    rows = spark.createDataFrame(pairs + [(5, 0)], "n long, d long").select("n", "d", safe_ratio("n", "d", 100).alias("x")).collect()
    assert all(r.x == (None if r.d == 0 else (20000 * r.n + r.d) // (2 * r.d) / 100) for r in rows)
    assert next(r.x for r in rows if (r.n, r.d) == (5001, 10001)) == 50.0


def test_export_with_line_breaks_reads_back(spark, tmp_path):
    from leadflow.sources.sinks import read_csv_text, write_csv
    texts = ["a\nb", "a\r\nb", 'say "so"; yes', "  outer  ", "plain", ""]  # awkward on purpose
    df = spark.createDataFrame([(str(i), text, "SI") for i, text in enumerate(texts)], "id string, address string, sold string")
    assert write_csv(df, f"{tmp_path}/out") == {"rows": 6, "sold_rows": 6}
    back = {r.id: r.address for r in read_csv_text(spark, f"{tmp_path}/out", df.columns).collect()}
    assert back == {str(i): text for i, text in enumerate(texts)}
