"""Approximate nearest vectors by cosine, searched in learned partitions.

From a bounded sample, a graph of nearest neighbours is cut into partitions of equal
size, and a small classifier learns to tell in which of them a vector's neighbours lie.
Every vector is stored in its most probable partition, and a query goes to its most
probable ones until their chances add up to a share that found enough of the neighbours
of sampled vectors left out of the training. What is stored there is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.common import saved

FOUND = "query_id long, vec_id long, score double"


def neighbours(queries: np.ndarray, stored: np.ndarray, k: int, first: int | None = None) -> np.ndarray:
    """The rows of `stored` with the k largest inner products with each query; query i isn't compared with row `first` + i."""
    near = []
    for start in range(0, len(queries), 1024):
        scores = queries[start:start + 1024] @ stored.T
        if first is not None:
            scores[np.arange(len(scores)), first + start + np.arange(len(scores))] = -np.inf
        near.append(np.argpartition(-scores, k - 1, axis=1)[:, :k])
    return np.concatenate(near)


def halve(near: np.ndarray, levels: int, rounds: int = 60) -> np.ndarray:
    """A partition from 0 to 2^levels - 1, equal in size, for each node of the graph whose row i lists the neighbours of i.

    Each level spreads random values along the edges, which brings those of well-linked
    nodes close to each other, and parts the nodes at the median.
    """
    draw, parts = np.random.default_rng(levels), np.zeros(len(near), np.int64)
    ends = np.repeat(np.arange(len(near)), near.shape[1]), near.ravel()
    ends = np.concatenate(ends), np.concatenate(ends[::-1])
    for _ in range(levels):
        one, other = (side[parts[ends[0]] == parts[ends[1]]] for side in ends)
        links = np.bincount(one, minlength=len(near)) + 1e-9
        weight = np.bincount(parts, links)
        value = draw.normal(size=len(near))
        for _ in range(rounds):
            value -= (np.bincount(parts, value * links) / weight)[parts]
            value += np.bincount(one, value[other], len(near)) / links
            value /= np.sqrt(np.bincount(parts, value ** 2))[parts] + 1e-300
        order = np.lexsort((value, parts))
        starts, sizes = np.searchsorted(parts[order], parts[order]), np.bincount(parts)[parts[order]]
        parts[order] = 2 * parts[order] + (np.arange(len(near)) - starts >= sizes // 2)
    return parts


@dataclass(frozen=True)
class Router:
    """`weights` of a linear classifier, the last row its bias, and the `share` of chances that a query's partitions must reach."""

    weights: np.ndarray
    share: float

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        size = np.linalg.norm(vectors, axis=1, keepdims=True)
        margins = vectors / size @ self.weights[:-1] + self.weights[-1]
        raised = np.exp(margins - margins.max(axis=1, keepdims=True))
        return raised / raised.sum(axis=1, keepdims=True)

    def reached(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The partitions of each vector, most probable first, and the chance that those before have together."""
        chances = self.chances(vectors)
        order = np.argsort(-chances, axis=1, kind="stable")
        ranked = np.take_along_axis(chances, order, axis=1)
        return order, np.cumsum(ranked, axis=1) - ranked


def learn_router(sample: np.ndarray, levels: int = 5, recall: float = 0.98, linked: int = 16, steps: int = 300) -> Router:
    """A router to at most 2^levels partitions, fewer if the sample hasn't 128 vectors for each.

    A fifth of the sample only measures which share of chances finds `recall` of the
    nearest neighbours there; vectors of few neighbours or partitions are all searched.
    """
    levels = max(0, min(levels, int(np.log2(max(1, len(sample)) / 128))))
    if not levels:
        return Router(np.zeros((sample.shape[1] + 1, 1)), 1.0)
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    left_out, taught = sample[::5], np.delete(sample, np.s_[::5], axis=0)
    near = neighbours(taught, taught, linked, first=0)
    parts = halve(near, levels)
    targets = np.stack([np.bincount(row, minlength=1 << levels) / linked for row in parts[near]])
    inputs = np.hstack([taught, np.ones((len(taught), 1))])
    weights, speed = np.zeros((2, inputs.shape[1], 1 << levels))
    for _ in range(steps):
        raised = np.exp(inputs @ weights)
        speed = 0.9 * speed + 4 * inputs.T @ (targets - raised / raised.sum(axis=1, keepdims=True)) / len(inputs)
        weights = weights + speed
    router = Router(weights, 1.0)
    homes = router.chances(taught).argmax(axis=1)
    order, before = router.reached(left_out)
    place = np.argsort(order, axis=1)
    needed = np.take_along_axis(before, np.take_along_axis(place, homes[neighbours(left_out, taught, 5)], axis=1), axis=1)
    return Router(weights, float(np.quantile(needed, recall)) + 1e-9)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _with_partitions(vectors: DataFrame, router: Router, everywhere: bool) -> DataFrame:
    """`vectors` with `partition`: the most probable one or, for each row of a query, all it is sent to."""

    @F.arrow_udf("array<int>")
    def partitions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            order, before = router.reached(_matrix(batch))
            taken = before < router.share if everywhere else before < 0
            taken[:, 0] = True
            yield pa.ListArray.from_arrays(np.append(0, np.cumsum(taken.sum(axis=1))).astype(np.int32), order[taken].astype(np.int32))

    return vectors.withColumn("partition", F.explode(partitions("vector")))


def _compare(queries: pa.Table, stored: pa.Table, k: int) -> pa.Table:
    """The k nearest stored vectors of each query, or more where rounding leaves their order open."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if queries.num_rows and stored.num_rows:
        ids, own_ids = stored["vec_id"].to_numpy(), queries["query_id"].to_numpy()
        vectors, asked = (_matrix(column.combine_chunks()) for column in (stored["vector"], queries["query"]))
        sizes, lengths = (np.sqrt((rows * rows).sum(axis=1)) for rows in (vectors, asked))
        units = vectors / sizes[:, None]
        for start in range(0, len(asked), 256):
            rough = asked[start:start + 256] / lengths[start:start + 256, None] @ units.T
            rough[own_ids[start:start + 256, None] == ids] = -np.inf
            kth = -np.partition(-rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
            query, place = np.nonzero((rough >= kth[:, None] - 1e-9) & (rough > -np.inf))
            query += start
            exact = (asked[query] * vectors[place]).sum(axis=1) / (lengths[query] * sizes[place])
            best = np.lexsort((ids[place], -exact, query))
            rank = np.arange(len(best)) - np.searchsorted(query[best], query[best])
            best = best[rank < k]
            found.append((own_ids[query[best]], ids[place[best]], exact[best]))
    return pa.table([np.concatenate(column) for column in zip(*found)], ["query_id", "vec_id", "score"])


def _in_blocks(rows: DataFrame, own: str, other: str, block_rows: dict[str, int]) -> DataFrame:
    """`rows` once for each block of the other side, with a block of their own by a hash of the id."""
    blocks = {side: F.ceil(F.coalesce(F.col(f"{side}_rows"), F.lit(1)) / rows_each).cast("int") for side, rows_each in block_rows.items()}
    return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), blocks[own]).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), blocks[other] - 1)))
            .select("partition", "asked", "stored", "vec_id", "vector"))


def near_vectors(queries: DataFrame, vectors: DataFrame, k: int = 5, sample_rows: int = 8_192,
                 stored_rows: int = 32_768, asked_rows: int = 8_192) -> DataFrame:
    """For each query about the k vectors with the largest cosine: `query_id`, `rank`, `vec_id`, `score`.

    Both tables have `vec_id` long and `vector`, an array of numbers. Ranks start at 1, ties
    go to smaller ids, scores are exact, and a query doesn't find vectors with its own id;
    fewer than k rows come back if no more are found. Rows without an id, vectors that are
    null, zero or hold a null or non-finite component, and those of another length than
    most of the sample take no part. Repeated rows are one. Other columns take no part.

    The partitions are learned from at most `sample_rows` vectors, drawn by a hash of the
    id; the larger `vectors` is, the more there should be. All vectors are stored, in
    groups of about `stored_rows`, each compared with about `asked_rows` queries at once.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    queries, vectors = (df.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).where(whole).distinct()
                        for df in (queries, vectors))
    # Of equal vectors only the first k and the query itself can be among its nearest.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    vectors = vectors.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy")
    vectors = saved(vectors)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toArrow()["vector"].combine_chunks()
    lengths = sample.value_lengths().to_numpy()
    if not len(lengths):
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length = int(np.bincount(lengths).argmax())
    router = learn_router(_matrix(sample.filter(pa.array(lengths == length))))
    asked, stored = (saved(_with_partitions(df.where(F.size("vector") == length), router, everywhere))
                     for df, everywhere in ((queries, True), (vectors, False)))
    sizes = (asked.groupBy("partition").agg(F.count("*").alias("asked_rows"))
             .join(stored.groupBy("partition").agg(F.count("*").alias("stored_rows")), "partition", "full"))
    limits = {"asked": asked_rows, "stored": stored_rows}
    asked, stored = (_in_blocks(df.join(F.broadcast(sizes), "partition"), own, other, limits)
                     for df, own, other in ((asked, "asked", "stored"), (stored, "stored", "asked")))
    group = ("partition", "asked", "stored")
    found = (asked.select(*group, F.col("vec_id").alias("query_id"), F.col("vector").alias("query")).groupBy(*group)
             .cogroup(stored.groupBy(*group)).applyInArrow(partial(_compare, k=k), FOUND))
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
