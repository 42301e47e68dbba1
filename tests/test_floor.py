"""Matched bookings, typing errors, busy agents and the dashboard's history against brute force."""

import datetime as dt
import itertools
import os
import random

import duckdb
import pytest

from compare import TABLES, diff
from leadflow import jobs
from leadflow.operators.matching import closest_pairs, one_error_apart
from leadflow.plans.floor import agents_on_call
from leadflow.plans.reference_sql import reference_sql
from leadflow.sources.tables import SCHEMAS


def matched(left, right, within):
    """Pairs taken one after the other from all possible ones, closest first."""
    pairs = sorted((abs(a_us - b_us), a, b) for a, key, a_us in left for b, other, b_us in right
                   if key is not None and key == other and abs(a_us - b_us) <= within)
    taken, out = set(), set()
    for gap, a, b in pairs:
        if ("a", a) not in taken and ("b", b) not in taken:
            taken |= {("a", a), ("b", b)}
            out.add((a, b, gap))
    return out


def test_closest_pairs_with_ties_and_chains(spark):
    draw = random.Random(3)
    hour = 3_600_000_000
    for spread in (30, 400):
        sides = [[(i, draw.choice(["x", "x", "y", None]), hour + draw.randrange(-spread, spread)) for i in range(60)] for _ in "ab"]
        frames = [spark.createDataFrame(side, "id long, key string, us long") for side in sides]
        found = {tuple(row) for row in closest_pairs(*frames, ["key"], 40).collect()}
        assert found == matched(*sides, 40)
    chain = [[(i, "x", 1000 * i * i) for i in range(start, 12, 2)] for start in (0, 1)]  # each gap is wider than the one before
    frames = [spark.createDataFrame(side, "id long, key string, us long") for side in chain]
    assert {tuple(row) for row in closest_pairs(*frames, ["key"], 10 ** 6).collect()} == matched(*chain, 10 ** 6)
    assert closest_pairs(frames[0].limit(0), frames[1], ["key"], 40).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matched_bookings_of_given_tables(spark, data_root, scale):
    tables = [spark.read.parquet(f"{data_root}/{scale}/{name}.parquet").collect() for name in ("agent_bookings", "dialer_log")]
    start = dt.datetime(2026, 1, 1)
    us = lambda ts: (ts - start) // dt.timedelta(microseconds=1)
    booked, calls = {row.booking_id: row for row in tables[0]}, {row.log_id: row for row in tables[1] if row.agent_user is not None}
    by_key = {}
    for side, rows, ts in ((0, booked, "booked_ts"), (1, calls, "call_ts")):
        for i, row in rows.items():
            if row.phone is not None and row.agent_user is not None:
                by_key.setdefault((row.phone, row.agent_user), ([], []))[side].append((i, "same", us(row[ts])))
    expected = {(a, b, "paired", gap, booked[a].status is not None and booked[a].status == calls[b].status)
                for left, right in by_key.values() for a, b, gap in matched(left, right, 60_000_000)}
    pairs = {(a, b) for a, b, *_ in expected}
    expected |= {(a, None, "no_call", None, None) for a in booked.keys() - {a for a, _ in pairs}}
    expected |= {(None, b, "not_booked", None, None) for b in calls.keys() - {b for _, b in pairs}}
    found = jobs.match_bookings_to_calls(spark, f"{data_root}/{scale}").collect()
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected


def errors(text, letters):
    """All texts that one typing error makes of `text`."""
    out = {text[:i] + text[i + 1:] for i in range(len(text))}
    out |= {text[:i] + c + text[i + n:] for i in range(len(text) + 1) for c in letters for n in (0, 1)}
    out |= {text[:i] + text[i + 1] + text[i] + text[i + 2:] for i in range(len(text) - 1)}
    return out - {text}


def test_one_typing_error(spark):
    letters = "aé1"
    words = ["".join(word) for size in range(5) for word in itertools.product(letters, repeat=size)]
    left = spark.createDataFrame([(word,) for word in words + ["aa", None]], "typed string")
    right = spark.createDataFrame([(word,) for word in words[::3] + ["aa"]], "meant string")
    assert sorted(tuple(row) for row in one_error_apart(left, right).collect()) == sorted(
        {(word, meant) for word in words for meant in errors(word, letters) & {*words[::3], "aa"}})


def test_busy_agents_over_hours_and_overlaps(spark):
    at = lambda hour, minute, second=0: dt.datetime(2026, 7, 1, hour, minute, second)
    rows = [("a", at(9, 50), 1200), ("a", at(9, 55), 60), ("a", at(10, 10), 60), ("b", at(10, 0), 30), ("b", at(10, 0, 30), 30), ("c", at(10, 1), 60),
            ("c", at(10, 1), 60), ("d", at(23, 59, 30), 90), (None, at(10, 0), 60), ("e", at(10, 0), 0), ("e", at(10, 0), None)]
    log = spark.createDataFrame([(i, "1", "X", "S", seconds, ts, agent) for i, (agent, ts, seconds) in enumerate(rows)], SCHEMAS["dialer_log"])
    assert [tuple(row) for row in agents_on_call(log).orderBy("hour").collect()] == [
        (at(9, 0), 1, at(9, 50), 600.0), (at(10, 0), 2, at(10, 0), 660.0 + 60 + 60),
        (at(23, 0), 1, at(23, 59, 30), 30.0), (dt.datetime(2026, 7, 2), 1, dt.datetime(2026, 7, 2), 60.0)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_dashboard_history_equals_each_days_own_dashboard(spark, data_root, scale):
    con, folder = duckdb.connect(), os.path.join(data_root, scale)
    limits = {"lead_assignments": "loaded_at", "dial_attempts": "call_ts", "home_sales": "sale_ts"}
    expected, before = [], {}
    for day in range(1, 32):
        midnight = dt.date(2026, 7, day) + dt.timedelta(days=1)
        for name in TABLES:
            known = f"WHERE {limits[name]} < TIMESTAMP '{midnight}'" if name in limits else ""
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet') {known}")
        rows = con.execute(reference_sql("campaign_dashboard")).fetchall()
        expected += [(dt.date(2026, 7, day), *row, row[2] - before[row[0]] if before else None) for row in rows]
        before = {row[0]: row[2] for row in rows}
    assert diff(jobs.dashboard_history(spark, folder).collect(), expected) == ""
