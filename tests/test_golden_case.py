"""A few dozen hand-built rows with results worked out by hand for every report."""

import datetime as dt

import pytest

from leadflow.config import CampaignConfig
from leadflow.operators.attribution import attribute_sales, month_sales, sold_mobiles
from leadflow.operators.leads import campaign_leads
from leadflow.plans import reports as R
from leadflow.sources.tables import SCHEMAS, Sources

CFG = CampaignConfig(period="202401", lead_campaign="XSELL", call_campaign="HOME", dialer_campaign="OUT1",
                     campaign_label="XSELL_HOME",
                     sales_start=dt.datetime(2024, 1, 1), sales_end=dt.datetime(2024, 1, 31),
                     dialer_start=dt.datetime(2024, 1, 1), dialer_end=dt.datetime(2024, 2, 1))
PRICE = "NO VENTA-NO LE PARECE ATRACTIVA LA OFERTA-PRECIO"


def P(n):
    return f"300000000{n}"


def d(month, day, hour=0):
    return dt.datetime(2024, month, day, hour)


@pytest.fixture(scope="module")
def src(spark):
    lead = lambda period, campaign, phone, doc: (period, campaign, phone, phone, doc, None, None, None, None, None, d(1, 1))
    leads = [lead("202401", "XSELL", P(1), "D1"), lead("202401", "XSELL", P(1), "D9"),
             lead("202401", "XSELL", P(2), "D2"), lead("202401", "XSELL", P(3), "D3"),
             lead("202401", "XSELL", P(4), "D3"), lead("202401", "XSELL", P(5), "D5"),
             lead("202401", "OTHER", P(6), "D6"), lead("202401", "XSELL", "300000007", "D7"),
             lead("202312", "XSELL", P(8), "D8")]
    call = lambda i, phone, status, m, c, e, prio, ts: (i, phone, "202401", "HOME", status, m, c, e, prio, ts)
    calls = [call(1, P(1), "NP", 1, 1, 1, 1, d(1, 5)), call(2, P(1), "NA", 1, 0, 0, 5, d(1, 20)),
             call(3, P(2), "NA", 1, 0, 0, 2, d(1, 6)), call(4, P(2), "OK", 1, 1, 1, 2, d(1, 7)),
             call(5, P(3), "NA", 1, 0, 0, None, d(1, 8)), call(6, P(3), "OK", 1, 1, 1, 1, d(1, 9)),
             call(7, P(4), "ZZ", 1, 1, 0, 3, d(1, 10)), call(8, P(6), "OK", 1, 1, 1, 1, d(1, 11))]
    taxonomy = [("OK", "VENTA-EFECTIVA", "CONTACTOS EFECTIVOS"), ("NP", PRICE, "CONTACTOS EFECTIVOS"),
                ("NP", "NO VENTA-CARTERA", "CONTACTOS EFECTIVOS"), ("NA", "NO CONTESTA", "NO CONTACTOS")]
    sale = lambda phone, doc, ts, plan, i, v, t: (phone, doc, ts, ts, plan, i, v, t)
    sales = [sale(P(1), "D1", d(1, 10), "5116", 1, 0, 0), sale(P(1), "D1", d(1, 12), "5143", 0, 1, 1),
             sale("3999999999", "D3", d(1, 15), "5116_F", 1, 1, 0), sale(P(6), "D2", d(1, 16), None, 0, 0, 1),
             sale(P(5), "D5", d(1, 31, 15), "5116", 1, 0, 0), sale(None, "D0", d(1, 18), "5116", 1, 0, 0)]
    log = lambda i, phone, status, dur, ts: (i, phone, "OUT1", status, dur, ts, None)
    dialer = [log(1, P(1), "NP", 180, d(1, 5)), log(2, P(1), "NA", 5, d(2, 1)), log(3, P(2), "OK", 400, d(1, 6)),
              log(4, P(2), "OK", 179, d(1, 7)), log(5, P(3), "OK", None, d(1, 8)), log(6, P(4), "ZZ", 600, d(1, 10))]
    mk = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    return Sources(mk("lead_assignments", leads), mk("dial_attempts", calls), mk("dialer_log", dialer),
                   mk("dispositions", taxonomy), mk("home_sales", sales))


def test_attribution_on_deduplicated_and_raw_leads(src):
    credited = {tuple(r) for r in attribute_sales(month_sales(src.sales, CFG), campaign_leads(src.leads, CFG)).collect()}
    assert credited == {(P(1), "5143", 1, 1, 1), (P(2), None, 0, 0, 1), (P(3), "5116_F", 1, 1, 0),
                        (P(4), "5116_F", 1, 1, 0)}
    assert sorted(r.mobile for r in sold_mobiles(src.sales, src.leads, CFG).collect()) == [P(1), P(3), P(4)]


def test_dashboard(src):
    got = [r.value for r in R.campaign_dashboard(src, CFG).collect()]
    assert got == [5, 4, 3, 2, 1, 1, 2, 4, 1, 3, 0, 1, 4, 1, 1, 1] + [0] * 15


def test_sales_origin_and_coverage(src):
    origin = {(r.plan, r.total_sales, r.in_base, r.in_base_pct, r.out_of_base, r.out_of_base_pct)
              for r in R.sales_origin(src, CFG).collect()}
    assert origin == {("5116_F", 2, 2, 100.0, 0, 0.0), ("5143", 1, 1, 100.0, 0, 0.0), (None, 1, 1, 100.0, 0, 0.0)}
    coverage = {(r.plan, r.total_sales, r.in_base, r.in_base_pct, r.out_of_base, r.out_of_base_pct)
                for r in R.sales_coverage(src, CFG).collect()}
    assert coverage == {("5116", 1, 1, 100.0, 0, 0.0), ("5116_F", 1, 0, 0.0, 1, 100.0),
                        ("5143", 1, 1, 100.0, 0, 0.0), (None, 1, 1, 100.0, 0, 0.0)}


def test_disposition_reports(src):
    full = {tuple(r) for r in R.disposition_report(src, CFG).collect()}
    assert full == {(PRICE, 1, 4, 4.0, 2, 2, 200.0), ("VENTA-EFECTIVA", 1, 2, 2.0, 1, 0, 0.0),
                    ("NO CONTESTA", 1, 2, 2.0, 0, 1, 100.0), ("Sin Tipificacion", 1, 1, 1.0, 1, 1, 100.0)}
    simple = {tuple(r) for r in R.disposition_report_simple(src, CFG).collect()}
    assert simple == {("VENTA-EFECTIVA", 2, 2, 1.0, 2, 1, 50.0), (PRICE, 1, 2, 2.0, 2, 2, 200.0),
                      ("NO CONTESTA", 1, 1, 1.0, 0, 0, 0.0), (None, 1, 1, 1.0, 1, 0, 0.0)}


def test_lead_export_and_effective_contacts(src):
    rows = [(r.phone, r.doc_id, r.label, r.status, r.call_ts, r.attempts, r.contacted, r.effective, r.sold)
            for r in R.lead_export(src, CFG).collect()]
    assert sorted(rows) == sorted([
        (P(1), "D1", PRICE, "NP", d(1, 5), 2, 1, 1, "SI"), (P(1), "D9", PRICE, "NP", d(1, 5), 2, 1, 1, "SI"),
        (P(2), "D2", "VENTA-EFECTIVA", "OK", d(1, 7), 2, 1, 1, "NO"),
        (P(3), "D3", "NO CONTESTA", "NA", d(1, 8), 2, 0, 0, "SI"),
        (P(4), "D3", "Sin Tipificacion", "ZZ", d(1, 10), 1, 1, 0, "SI")])
    assert [r.phone for r in R.lead_export(src, CFG).collect()] == sorted(r[0] for r in rows)
    eff = {tuple(r) for r in R.effective_contacts(src, CFG).collect()}
    assert eff == {(P(1), "D1", "NP", PRICE, 180, d(1, 5)), (P(1), "D9", "NP", PRICE, 180, d(1, 5))}


def test_dashboard_document(src):
    doc = R.dashboard_payload(src, CFG, as_of=dt.datetime(2024, 2, 1, 15, 4, 5)).collect()[0]
    assert (doc.totalHogares, doc.totalHogaresSoloArroba, doc.totalServicios) == (4, 3, 8)
    assert len(doc.origenVentas) == 3 and len(doc.detalleTipificacion) == 4
    assert doc.fechaActualizacion == "01/02/2024 03:04:05 PM"
    assert doc.detalleTipificacion[0].label == PRICE or doc.detalleTipificacion[0].leads == 1
