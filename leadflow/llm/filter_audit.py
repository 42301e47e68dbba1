"""How the filters of a corpus overlap: what each removes in every order, and its fair share.

A document's failed filters form a bit mask. The counts of masks tell how many documents
any set of filters (a coalition) removes, and differences between coalitions what a filter
removes at any step of any order. A filter's fair share is its Shapley value: of all ways
to give every filter one share so that they add up to what all filters remove together,
the one whose sums fit the coalitions best by least squares, weighted by the Shapley
kernel. The normal equations are solved in fractions, so the shares are exact.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from fractions import Fraction
from hashlib import sha256
from itertools import permutations
from math import comb, factorial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.common import id_type

#: Few words, few distinct words, many capitals, a symbol of code or markup, a copy of an earlier document.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
UPPER, SYMBOLS, CONTINUATION = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|", bytes(range(0x80, 0xC0))


def text_failures(text: bytes) -> int:
    """Bits of the filters A to D that a text in UTF-8 fails; words end at ASCII white space."""
    words = text.split()
    points, small, bare = (len(text.translate(None, dropped)) for dropped in (CONTINUATION, UPPER, SYMBOLS))
    fails = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * (len(text) - small) > 3 * points, bare < len(text))
    return sum(fail << bit for bit, fail in enumerate(fails))


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        failed, digests = [], []
        for text in batch["text"]:
            data = text.as_buffer().to_pybytes()
            failed.append(text_failures(data))
            digests.append(sha256(data).digest())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], pa.array(failed, pa.int32()), pa.array(digests, pa.binary())],
                                         ["doc_id", "part", "failed", "digest"])


def count_failures(docs: DataFrame, labels: DataFrame, part_col: str = "lang") -> DataFrame:
    """Documents (`n`) counted by `part`, the bits of the filters that they `failed`, `good` and `toxic`.

    The part is the value of `part_col`, or '' for null; a null text is empty. A document
    fails the last filter if one with a smaller doc_id has the same text; rows without an
    id don't fail it, nor do others because of them. Repeated rows count each. `labels` gives
    quality and toxic by doc_id; documents without a label are neither good nor toxic, and
    where labels repeat a doc_id, 1 counts. Other columns take no part.
    """
    rows = docs.select("doc_id", F.coalesce(F.col(f"`{part_col}`").cast("string"), F.lit("")).alias("part"),
                       F.coalesce("text", F.lit("")).alias("text"))
    profiles = rows.mapInArrow(_profile, f"doc_id {id_type(rows)}, part string, failed int, digest binary")
    marks = labels.groupBy("doc_id").agg(*(F.coalesce(F.max(label) == 1, F.lit(False)).alias(name)
                                           for label, name in (("quality", "good"), ("toxic", "toxic"))))
    known = profiles.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    # Equal texts fail the same filters, so a group of copies shrinks to a few rows before its first document is sought.
    kinds = ["digest", "part", "failed", "good", "toxic"]
    texts = (known.groupBy("doc_id", *kinds).agg(F.count("*").alias("n"))
             .groupBy(*kinds).agg(F.sum("n").alias("n"), F.sum(F.when(F.col("doc_id").isNotNull(), F.col("n"))).alias("with_id"),
                                  F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first")))
    earliest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    copies = F.coalesce(F.col("with_id") - F.when(F.col("first.doc_id") == earliest, F.col("first.n")).otherwise(0), F.lit(0))
    split = texts.withColumn("copies", copies).select("part", "good", "toxic", F.inline(F.array(
        F.struct("failed", (F.col("n") - F.col("copies")).alias("n")),
        F.struct(F.col("failed").bitwiseOR(COPY).alias("failed"), F.col("copies").alias("n")))))
    return split.where("n > 0").groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n"))


def shapley_weights(filters: int) -> list[list[int]]:
    """For each filter, the weight of every coalition's removals in its Shapley value times filters!.

    Solves, for all right-hand sides at once, the normal equations of the kernel-weighted
    fit and the condition that the shares add up to the removals of the full coalition.
    """
    full = (1 << filters) - 1
    kernel = {c: Fraction(filters - 1, comb(filters, size) * size * (filters - size))
              for c in range(1, full) for size in [c.bit_count()]}
    within = [[c >> i & 1 for c in range(full + 1)] for i in range(filters)]
    rows = [[*(sum(w * within[i][c] * within[j][c] for c, w in kernel.items()) for j in range(filters)), Fraction(1),
             *(kernel.get(c, 0) * within[i][c] for c in range(full + 1))] for i in range(filters)]
    rows.append([*[Fraction(1)] * filters, Fraction(0), *(Fraction(c == full) for c in range(full + 1))])
    for i in range(filters + 1):
        pivot = next(j for j in range(i, filters + 1) if rows[j][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [value / rows[i][i] for value in rows[i]]
        for j in range(filters + 1):
            if j != i:
                rows[j] = [value - rows[j][i] * own for value, own in zip(rows[j], rows[i])]
    return [[int(value * factorial(filters)) for value in row[filters + 1:]] for row in rows[:filters]]


def filter_interactions(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """For every part of `counts` (see `count_failures`), order of `filters` and step, what the step's filter does.

    Returns `part`; `filter_order`; `step`, from 1; the documents `kept` after it; those
    `removed` by it; those `redundant` to it, which fail it but were removed before;
    `unique_fails`, which fail no other filter; `good_lost` and `toxic_lost`, of those
    removed; and `shapley`, its removals summed over all orders. A part without documents
    has no rows.
    """
    bits = {name: 1 << i for i, name in enumerate(filters)}
    full = (1 << len(filters)) - 1
    steps = [{"filter_order": "".join(order), "step": i + 1, "filter": filters.index(name), "bit": bits[name],
              "before": sum(bits[earlier] for earlier in order[:i])}
             for order in permutations(filters) for i, name in enumerate(order)]
    gone = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    removals = (counts.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(full)))).groupBy("part", "coalition")
                .agg(F.sum("n").alias("total"), *(F.sum(F.when(which, F.col("n")).otherwise(0)).alias(name) for which, name in (
                    (gone, "all"), (gone & F.col("good"), "good"), (gone & F.col("toxic"), "toxic")))))
    tables = removals.groupBy("part").agg(F.first("total").alias("total"), *(
        F.transform(F.array_sort(F.collect_list(F.struct("coalition", name))), lambda row: row[name]).alias(name)
        for name in ("all", "good", "toxic")))
    shares = F.array(*(F.aggregate(F.zip_with("all", F.lit(weights), lambda removed, weight: removed * weight), F.lit(0).cast("long"),
                                   lambda total, value: total + value) for weights in shapley_weights(len(filters))))
    listed = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, filter: int, bit: int, before: int>>")
    after = F.col("before") + F.col("bit")

    def at(name: str, coalition) -> F.Column:
        return F.element_at(name, coalition + 1)

    removed = at("all", after) - at("all", F.col("before"))
    return (tables.withColumn("shares", shares).select("*", F.inline(listed)).select(
        "part", "filter_order", "step", (F.col("total") - at("all", after)).alias("kept"), removed.alias("removed"),
        (at("all", F.col("bit")) - removed).alias("redundant"),
        (at("all", F.lit(full)) - at("all", F.lit(full) - F.col("bit"))).alias("unique_fails"),
        *((at(name, after) - at(name, F.col("before"))).alias(f"{name}_lost") for name in ("good", "toxic")),
        F.element_at("shares", F.col("filter") + 1).alias("shapley")))
