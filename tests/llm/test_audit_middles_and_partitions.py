"""The filter audit, rearranged texts and learned partitions against brute force on small, odd rows."""

import hashlib
import itertools
import re
from collections import Counter

import numpy as np
import pytest

from leadflow.llm import jobs
from leadflow.llm.fill_in_middle import LineSkipList, fill_in_middle, restored
from leadflow.llm.filter_audit import count_failures, filter_interactions, shapley_weights
from leadflow.llm.learned_partitions import halve, learn_router, near_vectors, neighbours

ODD_TEXTS = [None, "", "\n", "\n\n", "one", "one\n", "\none", "é\nüñ\n\n日本語\r\n end", "a <P> b\nc", "x\n" * 5000, "long " * 200_000,
             "\n" * 100_000 + "tail", "< P>\n<S\n>"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def units(text):
    return re.findall(r"[^\n]*\n|[^\n]+", text)


@pytest.mark.parametrize("text", [text or "" for text in ODD_TEXTS], ids=range(len(ODD_TEXTS)))
def test_skip_list_finds_every_boundary(text):
    lines = LineSkipList(text)
    ends = np.cumsum([0, *map(len, units(text))])
    assert len(lines) == len(ends) - 1
    for line in {0, 1, 15, 16, 17, 255, 256, 257, len(lines) // 3, len(lines) - 1, len(lines)} & set(range(len(ends))):
        assert lines.chars_before(line) == ends[line]


def expected_middle(doc_id, text, percent=100):
    text, lines = text or "", units(text or "")
    digest = sha(f"7:{'' if doc_id is None else doc_id}")
    first, second, rate, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    start, end = sorted((first % (len(lines) + 1), second % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:start], lines[start:end], lines[end:]))
    if not text or re.search("<[PSM]>", text) or rate % 100 >= percent:
        return len(lines), "plain", None, None, text
    if order % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_of_odd_texts(spark):
    rows = [(i, text, "kept") for i, text in enumerate(ODD_TEXTS * 3)] + [(None, "no\nid\n", None), (3, "again\n1", None), (3, "again\n1", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, filled string")  # a clashing name
    for percent in (100, 30):
        found = fill_in_middle(docs, percent=percent).withColumn("back", restored("filled.text", "filled.form")).collect()
        assert Counter((row.doc_id, tuple(row.filled)) for row in found) == Counter(
            (doc_id, expected_middle(doc_id, text, percent)) for doc_id, text, _ in rows)
        assert all(row.back == (row.text or "") for row in found)
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_middles_of_given_documents(spark, data_root):
    folder = f"{data_root}/odd"
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for row in jobs.middles_filled_in(spark, folder).collect():
        *fields, text = expected_middle(row.doc_id, texts[row.doc_id])
        assert tuple(row)[1:] == (*fields, sha(text), sha(texts[row.doc_id] or ""))


def audited(docs, labels):
    """All steps of all orders by removing document after document."""
    marks, seen, rows = {}, {}, []
    for doc_id, quality, toxic in labels:
        old = marks.get(doc_id, (False, False))
        marks[doc_id] = (old[0] or quality == 1, old[1] or toxic == 1)
    for doc_id, text, _ in docs:
        if doc_id is not None:
            seen[text or ""] = min(doc_id, seen.get(text or "", doc_id))
    for doc_id, text, part in docs:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": doc_id is not None and seen[text] < doc_id}
        rows.append((part or "", "".join(name for name in fails if fails[name]), *(marks.get(doc_id, (False, False)) if doc_id is not None else (False, False))))
    expected = set()
    for part in {row[0] for row in rows}:
        own, shares, steps = [row for row in rows if row[0] == part], Counter(), []
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                removed = [row for row in left if name in row[1]]
                left = [row for row in left if name not in row[1]]
                shares[name] += len(removed)
                steps.append((name, part, "".join(order), step, len(left), len(removed), sum(name in row[1] for row in own) - len(removed),
                              sum(row[1] == name for row in own), sum(row[2] for row in removed), sum(row[3] for row in removed)))
        expected |= {(*row, shares[name]) for name, *row in steps}
    return expected


def test_audit_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(250))
    docs = [(1, long, "aa"), (2, long, "aa"), (2, long, "aa"), (3, long, None), (4, long + " $", "aa"), (5, "AB ab AB ab AB", ""), (6, None, "aa"),
            (7, "", "aa"), (8, "é" * 40 + " A", "bb"), (None, long, "bb"), (None, "", "bb"), (9, long.upper(), "bb"), (10, "w " * 300, "bb"),
            (11, "a b\x1cc " * 250, "bb"), (12, "w " * 300, "aa")] + [(100 + i, "hot copy", "aa") for i in range(300)]
    labels = [(1, 1, 0), (2, 0, 1), (2, 1, None), (6, None, 1), (9, 1, 1), (12, 1, 0), (99, 1, 1), (None, 1, 1), (150, 1, 1)]
    frame = spark.createDataFrame([(*row, 1, None) for row in docs], "doc_id long, text string, lang string, toxic int, part string")
    counts = count_failures(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert {tuple(row) for row in filter_interactions(counts).collect()} == audited(docs, labels)
    assert filter_interactions(counts.limit(0)).count() == 0


def test_shapley_weights_are_those_of_all_orders():
    for filters in (2, 3, 5):
        removed = np.random.default_rng(filters).integers(0, 99, 1 << filters)
        removed[0], shares = 0, [0] * filters
        for order in itertools.permutations(range(filters)):
            before = 0
            for name in order:
                shares[name] += int(removed[before | 1 << name] - removed[before])
                before |= 1 << name
        assert shares == [int(np.dot(weights, removed)) for weights in shapley_weights(filters)]


def nearest(ids, vectors, query, k):
    sizes = np.linalg.norm(vectors, axis=1)
    scores = vectors @ vectors[query] / sizes / sizes[query]
    return [(ids[i], scores[i]) for i in np.lexsort((ids, -scores.round(12))) if ids[i] != ids[query]][:k]


def test_partitions_are_equal_in_size_and_keep_neighbours():
    draw = np.random.default_rng(3)
    centres = np.repeat(draw.normal(size=(8, 16)), 100, axis=0)
    vectors = centres + 0.2 * draw.normal(size=centres.shape)
    near = neighbours(vectors, vectors, 10, first=0)
    parts = halve(near, 3)
    assert set(np.bincount(parts)) == {100} and (parts[near] == parts[:, None]).mean() > 0.9


def test_clustered_vectors_are_found_in_few_partitions(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(16, 24))
    vectors = (centres[draw.integers(0, 16, 3000)] + 0.25 * draw.normal(size=(3000, 24))) * draw.uniform(0.5, 2, (3000, 1))
    vectors[1000:1500] = vectors[7]  # one very common vector
    router = learn_router(vectors)
    assert (router.reached(vectors)[1] < router.share).sum(axis=1).mean() < 0.5 * router.weights.shape[1]
    df = spark.createDataFrame([(i, vector.tolist()) for i, vector in enumerate(vectors)], "vec_id long, vector array<double>")
    found = near_vectors(df.where("vec_id % 20 = 0"), df, k=5, stored_rows=200, asked_rows=30).collect()
    by_query = {query: [row for row in found if row.query_id == query] for query in range(0, 3000, 20)}
    hits = 0
    for query, rows in by_query.items():
        expected = dict(nearest(np.arange(3000), vectors, query, 5))
        hits += len(expected.keys() & {row.vec_id for row in rows})
        assert sorted(row.rank for row in rows) == [1, 2, 3, 4, 5]
        assert all(abs(row.score - expected[row.vec_id]) < 1e-12 for row in rows if row.vec_id in expected)
    assert hits >= 0.9 * 5 * len(by_query)
    assert [row.vec_id for row in sorted(by_query[1200], key=lambda row: row.rank)] == [7, 1000, 1001, 1002, 1003]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 3.0]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [inf, 1.0]),
            (8, [None, 1.0]), (9, [1.0]), (None, [1.0, 1.0]), (10, [])]
    df = spark.createDataFrame([(*row, 0) for row in rows], "vec_id long, vector array<float>, rank int")
    found = {tuple(row) for row in near_vectors(df, df).collect()}
    assert found == {(1, 1, 2, 1.0), (1, 2, 3, 0.0), (2, 1, 1, 1.0), (2, 2, 3, 0.0), (3, 1, 1, 0.0), (3, 2, 2, 0.0)}
    assert near_vectors(df, df.limit(0)).count() == 0 and near_vectors(df.limit(0), df).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.1"])
def test_recall_on_given_embeddings(spark, data_root, scale):
    rows = [row for row in spark.read.parquet(f"{data_root}/{scale}/embeddings.parquet").collect()
            if row.embedding and np.isfinite(np.array(row.embedding, float)).all()]
    ids, vectors = np.array([row.vec_id for row in rows]), np.array([row.embedding for row in rows], float)
    expected = {(ids[i], near) for i in np.flatnonzero(ids % 50 == 0) for near, _ in nearest(ids, vectors, i, 5)}
    found = {(row.query_id, row.vec_id) for row in jobs.near_embeddings(spark, f"{data_root}/{scale}").collect()}
    assert len(found) == len(expected) and len(found & expected) >= 0.9 * len(expected)
