"""Paths to a sale against counting every sequence of every phone."""

import os
import random
from collections import Counter
from itertools import product

import pytest

from leadflow import jobs
from leadflow.plans.paths import needed_calls, paths_to_sale


def grown(sequences, enough):
    """Sequences found in enough of `sequences`, by trying each continuation on every one of them."""
    def holds(path, sequence):
        rest = iter(sequence)
        return all(status in rest for status in path)

    found, level = Counter(), [()]
    letters = sorted({status for sequence in sequences for status in sequence})
    while level:
        counts = {(*path, status): sum(holds((*path, status), sequence) for sequence in sequences) for path in level for status in letters}
        level = [path for path, count in counts.items() if enough(count)]
        found.update({path: counts[path] for path in level})
        letters = [status for status in letters if (status,) in found]
    return found, holds


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_paths_of_given_tables(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    sales = {}
    for row in spark.read.parquet(f"{folder}/home_sales.parquet").collect():
        sales.setdefault(row.sale_phone, []).append(row.sale_ts)
    calls = {row.call_id: row for row in spark.read.parquet(f"{folder}/dial_attempts.parquet").collect()
             if row.phone is not None and row.status is not None}
    buyers, others = {}, {}
    for row in sorted(calls.values(), key=lambda row: (row.call_ts, row.call_id)):
        days = [ts.date() for ts in sales.get(row.phone, []) if ts]
        if row.phone not in sales:
            others.setdefault(row.phone, []).append(row.status)
        elif days and row.call_ts.date() <= min(days):
            buyers.setdefault(row.phone, []).append(row.status)
    found, holds = grown([*buyers.values()], lambda count: count >= 5 and 100 * count >= 10 * len(buyers))
    got = {tuple(row.path): row for row in jobs.paths_to_sale(spark, folder).collect()}
    assert {path: row.buyers for path, row in got.items()} == found and found
    for path, row in got.items():
        n = sum(holds(path, sequence) for sequence in others.values())
        assert row.others == n and (row.lift is None) == (n == 0)
        assert not n or abs(row.lift - (row.buyers / len(buyers)) / (n / len(others))) < 1e-9


def test_paths_within_and_across_hours(spark):
    at = lambda hour, minute: f"2026-07-01 {hour:02}:{minute:02}:00"
    sequences = {"p": "ab" * 3, "q": "aabb", "r": "ba", "s": "aba"}
    rows = [(100 * i + j, phone, status, at(9 + j // 2, j)) for i, (phone, text) in enumerate(sequences.items()) for j, status in enumerate(text)]
    attempts = spark.createDataFrame(rows + rows[:3], "call_id long, phone string, status string, call_ts string").withColumn(
        "call_ts", jobs.F.col("call_ts").cast("timestamp_ntz"))
    sales = spark.createDataFrame([(phone, at(0, 0)) for phone in "pqr"] + [("r", None), ("x", None)], "sale_phone string, sale_ts string").withColumn(
        "sale_ts", jobs.F.col("sale_ts").cast("timestamp_ntz"))
    found = {"".join(row.path): (row.buyers, row.others) for row in paths_to_sale(attempts, sales, 2, 10).collect()}
    assert found == {"a": (3, 1), "b": (3, 1), "ab": (2, 1), "ba": (2, 1), "aa": (2, 1), "bb": (2, 0), "aab": (2, 0), "abb": (2, 0), "aabb": (2, 0)}
    assert paths_to_sale(attempts.limit(0), sales).count() == 0


def test_needed_calls_hold_the_same_short_paths():
    def paths(calls, longest):
        found = {""}
        for letter in calls:
            found |= {path + letter for path in found if len(path) < longest}
        return found

    draw = random.Random(1)
    for longest, _ in product(range(1, 6), range(40)):
        calls = "".join(draw.choices("abcd", [8, 4, 2, 1], k=draw.randrange(60)))
        assert paths(needed_calls(calls, longest), longest) == paths(calls, longest)
    assert needed_calls("aaab" * 50_000, 5) == needed_calls("aaab" * 5, 5)


def test_paths_of_a_phone_with_very_many_calls(spark):
    attempts = spark.range(40_000).selectExpr(
        "id AS call_id", "IF(id < 30, concat('p', id % 6), 'busy') AS phone", "IF(id % 7 < 5, 'a', 'b') AS status",
        "timestamp_ntz'2026-07-01 00:00:00' + make_dt_interval(0, 0, id) AS call_ts")
    sales = spark.sql("SELECT concat('p', id) AS sale_phone, timestamp_ntz'2026-07-02 00:00:00' AS sale_ts FROM range(6)")
    sequences = {}
    for i in range(30):
        sequences.setdefault(i % 6, []).append("a" if i % 7 < 5 else "b")
    found, _ = grown([*sequences.values()], lambda count: count >= 2)
    got = {tuple(row.path): (row.buyers, row.others) for row in paths_to_sale(attempts, sales, 2, 10).collect()}
    assert got == {path: (count, 1) for path, count in found.items()} and len(max(got, key=len)) > 3
