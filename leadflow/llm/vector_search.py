"""Exact search for the vectors with the largest inner products, with a KD-tree in each shard.

Median splits deal vectors that lie close together into the same cell, and each cell has the
tight bounding box of all its vectors. A query first searches the cell whose box allows the
largest inner product. Its kth best score there goes with it to those cells, and only those,
whose boxes allow as much. Cells too large for one task are several shards.

Each shard builds a tree by median splits whose nodes have tight boxes, too. A query visits
nodes in order of what their boxes allow, down to its kth best score so far.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.common import saved

LEAF_ROWS = 256
#: Bounds of the cells and of the vectors for each that their splits are learned from. Neither affects results.
MOST_CELLS, SAMPLE_FOR_EACH = 512, 16
#: Components in one shard.
SHARD_VALUES = 1 << 23
LOWEST = -(1 << 62)
FOUND = "query_id long, vec_id long, score long"


class KDTree:
    """`nodes` hold the slice of `order` below them and their children, if any; `low` and `high` their boxes."""

    def __init__(self, vectors: np.ndarray):
        self.order, self.nodes, low, high = np.arange(len(vectors)), [(0, len(vectors), None)], [], []
        for start, end, _ in self.nodes:
            own = vectors[self.order[start:end]]
            low.append(own.min(axis=0))
            high.append(own.max(axis=0))
            if end - start > LEAF_ROWS:
                middle = (end - start) // 2
                widest = own[:, (high[-1] - low[-1]).argmax()]
                self.order[start:end] = self.order[start:end][np.argpartition(widest, middle)]
                self.nodes[len(low) - 1] = (start, end, len(self.nodes))
                self.nodes += [(start, start + middle, None), (start + middle, end, None)]
        self.low, self.high = np.array(low), np.array(high)
        self.vectors = vectors[self.order]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest inner product of each query with any point in each node's box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, bounds: np.ndarray, ids: np.ndarray, own_id: int, k: int,
               least: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors that score `least` or more, ties to smaller ids."""
        best_ids, best = ids[:0], np.empty(0, query.dtype)
        waiting = [(-bounds[0], 0)]
        while waiting and -waiting[0][0] >= least:
            start, end, child = self.nodes[heapq.heappop(waiting)[1]]
            if child is not None:
                for node in (child, child + 1):
                    heapq.heappush(waiting, (-bounds[node], node))
                continue
            scores = self.vectors[start:end] @ query
            good = np.flatnonzero(scores >= least)
            good = good[ids[start + good] != own_id]
            if len(good):
                best_ids, best = np.append(best_ids, ids[start + good]), np.append(best, scores[good])
                top = np.lexsort((best_ids, -best))[:k]
                best_ids, best = best_ids[top], best[top]
                if len(best) == k:
                    least = max(least, best[-1])
        return best_ids, best


def _matrix(table: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    flat = pa.table(table)[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, -1)


def _numbers(*arrays: np.ndarray) -> list[np.ndarray]:
    """The arrays, the first being queries, as floating-point numbers where sums of products are exact in these."""
    query, *others = (max(int(array.max()), -int(array.min())) for array in arrays)
    largest = query * max(others) * arrays[0].shape[1]
    if largest >= 1 << 62:
        raise ValueError("components are too large: inner products may not fit into 64 bits")
    return [array.astype(np.float64) for array in arrays] if largest < 1 << 53 else list(arrays)


def _splits(vectors: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and median of each split of a full binary tree; the halves of split i are 2i + 1 and 2i + 2."""
    parts, positions, medians = [vectors], [], []
    for i in range(cells - 1):
        own = parts[i]
        widest = int((own.max(axis=0) - own.min(axis=0)).argmax()) if len(own) else 0
        median = float(np.median(own[:, widest])) if len(own) else 0.0
        upper = own[:, widest] >= median
        parts += [own[~upper], own[upper]]
        positions.append(widest)
        medians.append(median)
    return np.array(positions, int), np.array(medians)


def _deal(batches: Iterator[pa.RecordBatch], splits: dict[int, tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """The vectors with their cell; those of a length without splits share one."""
    for batch in batches:
        for size in pc.unique(batch["size"]).to_pylist():
            own = batch.filter(pc.equal(batch["size"], size))
            node = np.zeros(own.num_rows, int)
            if size in splits:
                (positions, medians), vectors = splits[size], _matrix(own, "vector")
                while len(node) and node[0] < len(positions):
                    node = 2 * node + 1 + (vectors[np.arange(len(node)), positions[node]] >= medians[node])
                node -= len(positions)
            yield own.append_column("cell", pa.array(node, pa.int32()))


def _route(queries: pa.Table, boxes: pa.Table) -> pa.Table:
    """The queries with `cells`: those that can hold `least`, or the most promising one where this is null."""
    cells = []
    if queries.num_rows and boxes.num_rows:
        asked, low, high = _numbers(*(_matrix(*column) for column in ((queries, "query"), (boxes, "low"), (boxes, "high"))))
        names, least = boxes["cell"].to_numpy(), queries["least"].to_pylist()
        for start in range(0, len(asked), 1024):
            some = asked[start:start + 1024]
            for i, bounds in enumerate(np.maximum(some, 0) @ high.T + np.minimum(some, 0) @ low.T, start):
                cells.append(names[[bounds.argmax()] if least[i] is None else bounds >= least[i]])
    else:
        queries = queries.slice(0, 0)
    return queries.append_column("cells", pa.array(cells, pa.list_(pa.int32())))


def _search(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    found = [np.empty(0, np.int64)] * 3
    if queries.num_rows and vectors.num_rows:
        asked, stored = _numbers(_matrix(queries, "query"), _matrix(vectors, "vector"))
        tree = KDTree(stored)
        ids = vectors["vec_id"].to_numpy()[tree.order]
        own_ids, least = queries["query_id"].to_numpy(), queries["least"].to_numpy()
        parts = []
        for start in range(0, len(asked), 1024):
            for i, bounds in enumerate(tree.bounds(asked[start:start + 1024]), start):
                near, scores = tree.search(asked[i], bounds, ids, own_ids[i], k, least[i])
                parts.append((np.full(len(near), own_ids[i]), near, scores.astype(np.int64)))
        found = [np.concatenate(column) for column in zip(*parts)]
    return pa.table(found, ["query_id", "vec_id", "score"])


def _best_of_shards(queries: DataFrame, vectors: DataFrame, boxes: DataFrame, k: int, blocks: int) -> DataFrame:
    """The k best of each shard that a query is sent to; shards meet the queries block by block."""
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    routed = (dealt.groupBy("size", "block").cogroup(boxes.withColumn("block", every_block).groupBy("size", "block"))
              .applyInArrow(_route, "query_id long, query array<long>, size int, least long, block int, cells array<int>"))
    shards = boxes.select("size", "cell", "shards")
    asked = (routed.withColumn("cell", F.explode("cells")).drop("cells").fillna(LOWEST, ["least"]).join(shards, ["size", "cell"])
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))))
    stored = (vectors.join(shards, ["size", "cell"]).withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.col("shards")).cast("int"))
              .withColumn("block", every_block))
    keys = ("size", "cell", "shard", "block")
    return asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(partial(_search, k=k), FOUND)


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 10, cell_rows: int = 8_192,
                    block_rows: int = 32_768) -> DataFrame:
    """For each query the k vectors with the largest inner products: `query_id`, `rank`, `vec_id`, `score`.

    Both tables have `vec_id` long and `vector` array<long>. Ranks start at 1, and ties
    go to smaller ids. A query doesn't find vectors with its own id, and fewer than k
    rows come back if there are no more. Rows without an id, a vector or one of its
    components take no part, nor do vectors of another length than the query's. A
    repeated vector is found as often as it is there; of queries with the same id the one
    with the greatest vector counts. Other columns take no part. Components so large that an
    inner product might not fit into 64 bits are an error.
    """
    whole = (F.col("vec_id").isNotNull() & (F.size("vector") > 0)
             & ~F.coalesce(F.exists("vector", lambda x: x.isNull()), F.lit(True)))
    queries, vectors = (df.select("vec_id", "vector").where(whole) for df in (queries, vectors))
    queries = queries.groupBy(F.col("vec_id").alias("query_id")).agg(F.max("vector").alias("query")).withColumn("size", F.size("query"))
    vectors = vectors.withColumn("size", F.size("vector"))
    cells = 1 << min(MOST_CELLS.bit_length() - 1, (vectors.count() // cell_rows).bit_length())
    blocks = max(1, -(-queries.count() // block_rows))

    sample = {}
    if cells > 1:
        for row in vectors.orderBy(F.xxhash64("vec_id"), "vector").limit(cells * SAMPLE_FOR_EACH).collect():
            sample.setdefault(row["size"], []).append(row["vector"])
    splits = {size: _splits(np.array(rows), cells) for size, rows in sample.items()}
    dealt = vectors.mapInArrow(partial(_deal, splits=splits), "vec_id long, vector array<long>, size int, cell int")
    sides = (dealt.select("size", "cell", F.posexplode("vector")).groupBy("size", "cell", "pos")
             .agg(F.min("col").alias("low"), F.max("col").alias("high"), F.count("*").alias("rows")))
    boxes = saved(sides.groupBy("size", "cell").agg(F.max("rows").alias("rows"), F.array_sort(F.collect_list(F.struct("pos", "low", "high"))).alias("box"))
                  .select("size", "cell", F.col("box.low").alias("low"), F.col("box.high").alias("high"),
                          F.ceil(F.col("rows") * F.col("size") / SHARD_VALUES).cast("int").alias("shards")))

    first = _best_of_shards(queries.withColumn("least", F.lit(None).cast("long")), dealt, boxes, k, blocks)
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    kth = first.withColumn("rank", best).where(F.col("rank") == k).select("query_id", F.col("score").alias("least"))
    known = queries.join(kth, "query_id", "left").fillna(LOWEST, ["least"])
    return (_best_of_shards(known, dealt, boxes, k, blocks).withColumn("rank", best).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
