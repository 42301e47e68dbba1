"""Customers of several months and campaigns, and agents' skill, against brute force."""

import datetime as dt
import os

import duckdb
import numpy as np
import pytest

from leadflow import jobs
from leadflow.config import PLACEHOLDER_DOCS
from leadflow.operators.effects import two_way_effects
from leadflow.plans import customers


def tables(data_root, scale, *names):
    return [duckdb.connect().execute(f"SELECT * FROM read_parquet('{data_root}/{scale}/{name}.parquet')").fetchdf().replace({np.nan: None})
            .to_dict("records") for name in names]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_next_month_leads(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    leads, attempts, log, dispositions, sales = tables(data_root, scale, "lead_assignments", "dial_attempts", "dialer_log", "dispositions", "home_sales")
    cluster = {row.phone: row.cluster for row in jobs.lead_identity_clusters(spark, folder).collect()}
    holders = {}
    for phone, doc in [(row["phone"], row["doc_id"]) for row in leads] + [(row["sale_phone"], row["doc_id"]) for row in sales]:
        if phone in cluster and doc is not None and doc not in PLACEHOLDER_DOCS:
            holders.setdefault(doc, set()).add(phone)
    owner = {doc: cluster[min(phones)] for doc, phones in holders.items() if len(phones) <= 50}
    labels = {}
    for row in dispositions:
        labels[row["status"]] = max(labels.get(row["status"], ""), row["label"] or "")
    fold = lambda text: text.upper().translate(str.maketrans("ÁÉÍÓÚÜÑ", "AEIOUUN"))
    refused = {status for status, label in labels.items() if "CLIENTE PIDE NO VOLVER A LLAMAR" in fold(label)}
    out = {cluster.get(row["phone"]) for row in attempts + log if row["status"] in refused}
    out |= {cluster.get(row["sale_phone"]) for row in sales} | {owner.get(row["doc_id"]) for row in sales}
    effective, loaded, last = {}, {}, {}
    for row in attempts:
        if row["effective"] == 1:
            effective.setdefault(row["phone"], set()).add(row["call_id"])
    for row in leads:
        if row["phone"] in cluster:
            loaded[row["phone"]] = max(row["loaded_at"], loaded.get(row["phone"], row["loaded_at"]))
            last[row["phone"]] = max(row["period"], last.get(row["phone"], ""))
    best = {}
    for phone in sorted(loaded):
        rank = len(effective.get(phone, ())), loaded[phone]
        if cluster[phone] not in out and (cluster[phone] not in best or rank > best[cluster[phone]][0]):
            best[cluster[phone]] = rank, phone
    expected = {(name, phone, rank[0], last[phone]) for name, (rank, phone) in best.items()}
    found = jobs.next_month_leads(spark, folder).collect()
    assert len(found) == len(expected) > 0 and {tuple(row) for row in found} == expected


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_campaign_overlap_is_near_the_exact_numbers(spark, data_root, scale, tmp_path):
    ranges = [*jobs.OVERLAP_RANGES, (dt.date(2026, 7, 4), dt.date(2026, 7, 4)), (dt.date(2020, 1, 1), dt.date(2020, 1, 2))]
    attempts = spark.read.parquet(f"{data_root}/{scale}/dial_attempts.parquet")
    for _ in range(2):  # storing days again replaces them
        customers.store_daily_phones(attempts, f"{tmp_path}/phones")
    found = {tuple(row)[:4]: tuple(row)[4:] for row in customers.campaign_overlap(spark, f"{tmp_path}/phones", ranges).collect()}
    phones = {}
    for row in attempts.selectExpr("campaign", "phone", "to_date(call_ts) AS day").where("phone IS NOT NULL").distinct().collect():
        for span in ranges:
            if span[0] <= row.day <= span[1]:
                phones.setdefault((span, row.campaign), set()).add(row.phone)
    pairs = {(*span, one, other): (a, b) for (span, one), a in phones.items() for (same, other), b in phones.items() if span == same and one < other}
    assert found.keys() == pairs.keys()
    for key, (a, b) in pairs.items():
        assert all(abs(guess - exact) <= 1 + 0.05 * len(a | b) for guess, exact in zip(found[key], (len(a), len(b), len(a & b))))


def fitted(rows, ridge):
    """The effects of the first column's values, from all normal equations at once."""
    ends = [sorted({row[side] for row in rows}) for side in (0, 1)]
    matrix = np.zeros((len(rows), len(ends[0]) + len(ends[1])))
    for i, (one, other, _) in enumerate(rows):
        matrix[i, ends[0].index(one)] = matrix[i, len(ends[0]) + ends[1].index(other)] = 1
    solved = np.linalg.solve(matrix.T @ matrix + ridge * np.eye(matrix.shape[1]), matrix.T @ np.array([row[2] for row in rows], float))
    return dict(zip(ends[0], solved))


def test_two_way_effects(spark):
    draw = np.random.default_rng(2)
    rows = [(f"a{draw.integers(7)}", f"p{int(draw.exponential(9))}", float(draw.normal())) for _ in range(400)] + [("lone", "only", 3.0)]
    found = two_way_effects(spark.createDataFrame(rows, "one string, other string, value double"), "one", "other", "value", 2.0).collect()
    expected = fitted(rows, 2.0)
    assert len(found) == len(expected) and all(abs(row.effect - expected[row.one]) < 1e-9 for row in found)
    flat = spark.createDataFrame([("a", "b", 0.0), ("c", "b", 0.0)], "one string, other string, value double")
    assert {tuple(row) for row in two_way_effects(flat, "one", "other", "value").collect()} == {("a", 0.0), ("c", 0.0)}
    assert two_way_effects(flat.limit(0), "one", "other", "value").count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_agent_skill(spark, data_root, scale):
    log, dispositions = tables(data_root, scale, "dialer_log", "dispositions")
    kinds = {}
    for row in dispositions:
        kinds[row["status"]] = max(kinds.get(row["status"], ""), row["contact_type"] or "")
    calls = {row["log_id"]: (row["agent_user"], row["phone"], float(kinds.get(row["status"]) == "CONTACTOS EFECTIVOS"))
             for row in log if row["agent_user"] is not None and row["phone"] is not None}
    mean = np.mean([y for *_, y in calls.values()])
    if len({phone for _, phone, _ in calls.values()}) > 3000:
        pytest.skip("too many phones to solve at once")
    effects = fitted([(agent, phone, y - mean) for agent, phone, y in calls.values()], 5.0)
    found = {row.agent_user: row for row in jobs.agent_skill(spark, os.path.join(data_root, scale)).collect()}
    assert found.keys() == effects.keys()
    for agent, effect in effects.items():
        own = [y for name, _, y in calls.values() if name == agent]
        assert found[agent].calls == len(own) and abs(found[agent].raw_rate - np.mean(own)) < 1e-12
        assert abs(found[agent].adjusted_rate - mean - effect) < 1e-8
