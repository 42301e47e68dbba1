"""Near-duplicate documents: an inverted join of MinHash signatures, confirmed on full sets.

Documents with equal shingle sets form a class, and only classes are compared. A class is
posted under the values of its signature's coordinates. Two sets that are similar enough
agree in at least `MATCHES` of the `COORDINATES`, so each class may skip all but
`COORDINATES - MATCHES + 1` of its values and still meet every partner; it skips the most
frequent ones, which passages in very many documents produce. In each posting list
collisions are counted over whole signatures and classes above the threshold are chained
into clusters, whose full shingle sets then decide which documents are linked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.common import documents, id_type, saved
from leadflow.llm.components import connected_components

#: A pair of similarity 0.75 agrees in fewer than 16 of 32 coordinates once in 1,700 times, one of 0.8 in 30,000.
COORDINATES, MATCHES = 32, 16
#: Values that fewer classes share are all as good as rare.
FREQUENT = 64
#: Longer posting lists and larger clusters are compared in blocks of these sizes.
LIST_ROWS, BLOCK_SHINGLES = 8_192, 1 << 18

_random = np.random.default_rng(20).integers(0, 1 << 63, (4, 1 << 12), np.uint64) * np.uint64(2) + np.uint64(1)
BYTES, PLACES, WORDS = _random[0, :256], _random[1], _random[2, :8]
TIMES, FLIPS = _random[3, :COORDINATES, None], _random[3, COORDINATES:2 * COORDINATES, None]
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * WORDS[6]
    return values ^ values >> np.uint64(29)


def shingles(text: str, words: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct `words`-word sequences of `text`, A-Z in lower case.

    A text of fewer words is one sequence, and one without words has none.
    """
    data = np.frombuffer(text.encode().lower() + b" ", np.uint8)
    blank = BLANK[data]
    starts = np.flatnonzero(~blank & np.append(True, blank[:-1]))
    if not len(starts):
        return np.empty(0, np.uint64)
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(data)]])))
    letters = np.where(blank, np.uint64(0), BYTES[data] * PLACES[place % len(PLACES)])
    hashes = _mixed(np.add.reduceat(letters, starts))
    words = min(words, len(hashes))
    last = len(hashes) - words + 1
    return np.unique(_mixed(sum(hashes[i:i + last] * WORDS[i] for i in range(words))))


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest hash of a set under each coordinate's hash function, in 32 bits."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for start in range(0, len(found), 4096):
        least = np.minimum(least, ((found[start:start + 4096] ^ FLIPS) * TIMES).min(axis=1))
    return (least >> np.uint64(8)).astype(np.uint32)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    coordinate = np.arange(COORDINATES, dtype=np.int64) << 32
    for batch in batches:
        sets = [shingles(text.as_py()) for text in batch["text"]]
        values = [signature(found) | coordinate for found in sets]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(map(len, sets), pa.int64()),
             pa.array([blake2b(found.tobytes(), digest_size=16).digest() for found in sets], pa.binary()),
             pa.array(values, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_hash", "coordinates"])


def _chains(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Connected parts of 0 to `size` - 1 as (first, others); near(x, rest) marks those of `rest` linked with x.

    Everything is compared with what isn't reached yet only, so a part that hangs together costs little.
    """
    rest = np.arange(size)
    while len(rest):
        first, rest, reached = rest[0], rest[1:], []
        waiting = [first]
        while waiting and len(rest):
            linked = near(waiting.pop(), rest)
            reached.append(rest[linked])
            waiting.extend(rest[linked])
            rest = rest[~linked]
        if any(map(len, reached)):
            yield first, np.concatenate(reached)


def _edges(ids: pa.Array, parts: Iterator[tuple[int, np.ndarray]]) -> pa.Table:
    pairs = [(np.full(len(others), first), others) for first, others in parts] or [(np.empty(0, int),) * 2]
    return pa.table([ids.take(pa.array(np.concatenate(side))) for side in zip(*pairs)], ["a", "b"])


def _collide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows sorted by `list` and id, edges that tie the members of each list that agree often enough to the first of them.

    Lists that share their members thus give the same few edges.
    """
    def joined(lists: pa.Table) -> Iterator[pa.RecordBatch]:
        keys = lists["list"].to_numpy()
        marks = np.frombuffer(b"".join(lists["marks"].to_pylist()), np.uint8).reshape(-1, COORDINATES)
        ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], True)) + 1
        starts = np.append(0, ends[:-1])
        pairs = []
        for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
            own = marks[start:end]
            pairs += [(start + first, start + others) for first, others in _chains(
                end - start, lambda x, rest: (own[rest] == own[x]).sum(axis=1) >= MATCHES)]
        yield from _edges(lists["doc_id"].combine_chunks(), pairs).to_batches()

    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        keys = table["list"].to_numpy()
        whole = int(np.searchsorted(keys, keys[-1]))
        if whole:
            yield from joined(table[:whole])
        rest = table[whole:]
    if rest is not None and rest.num_rows:
        yield from joined(rest)


def candidate_clusters(classes: DataFrame) -> DataFrame:
    """`node` and `component` of the classes (`doc_id`, `coordinates`) that collide often enough with others."""
    values = classes.select("doc_id", F.explode("coordinates").alias("value"))
    frequent = values.groupBy("value").agg(F.count("*").alias("n")).where(F.col("n") > FREQUENT)
    common = (values.join(frequent, "value").groupBy("doc_id")
              .agg(F.map_from_entries(F.collect_set(F.struct("value", "n"))).alias("common")))
    counted = classes.join(common, "doc_id", "left")
    ranked = F.array_sort(F.transform("coordinates", lambda v: F.struct(
        F.coalesce(F.element_at("common", v), F.lit(0)).alias("n"), v.alias("value"))))
    marks = F.unhex(F.array_join(F.transform("coordinates", lambda v: F.lpad(F.hex(v.bitwiseAND(255)), 2, "0")), ""))
    posted = (counted.select("doc_id", marks.alias("marks"), F.slice(ranked, 1, COORDINATES - MATCHES + 1).alias("kept"))
              .select("doc_id", "marks", F.explode("kept").alias("kept"))
              .select("doc_id", "marks", F.col("kept.value").alias("value"),
                      F.ceil(F.col("kept.n") / LIST_ROWS).cast("int").alias("blocks")))
    lists = _in_blocks(posted, F.xxhash64("doc_id")).select(F.xxhash64("value", "row", "column").alias("list"), "doc_id", "marks")
    edges = (lists.repartition("list").sortWithinPartitions("list", "doc_id")
             .mapInArrow(_collide, f"a {id_type(classes)}, b {id_type(classes)}"))
    return connected_components(edges)


def _in_blocks(rows: DataFrame, by) -> DataFrame:
    """Each row once for every pair of blocks (`row`, `column`) of its group that it takes part in."""
    own = F.pmod(by, F.greatest("blocks", F.lit(1))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.greatest("blocks", F.lit(1)) - 1))
    return (rows.withColumn("own", own).withColumn("other", other)
            .withColumn("row", F.least("own", "other")).withColumn("column", F.greatest("own", "other")).drop("own", "other"))


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([shingles(text.as_py()).tobytes() for text in batch["text"]], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["component"], batch["blocks"], found],
                                         ["doc_id", "component", "blocks", "shingles"])


def _confirm(cluster: pa.Table, percent: int) -> pa.Table:
    """Edges that chain the sets of a cluster whose intersection is at least `percent` of their union."""
    cluster = cluster.sort_by("doc_id")
    sets = [np.frombuffer(found, np.uint64) for found in cluster["shingles"].to_pylist()]
    sizes = np.array([*map(len, sets)])
    ends = np.cumsum(sizes)
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    owners = np.repeat(np.arange(len(sets)), sizes)[np.argsort(numbers, kind="stable")]
    bounds = np.append(0, np.cumsum(np.bincount(numbers)))

    def near(x: int, rest: np.ndarray) -> np.ndarray:
        own = numbers[ends[x] - sizes[x]:ends[x]]
        starts, lengths = bounds[own], bounds[own + 1] - bounds[own]
        at = np.repeat(starts - np.append(0, np.cumsum(lengths)[:-1]), lengths) + np.arange(lengths.sum())
        shared = np.bincount(owners[at], minlength=len(sets))[rest]
        return 100 * shared >= percent * (sizes[x] + sizes[rest] - shared)

    return _edges(cluster["doc_id"].combine_chunks(), _chains(len(sets), near))


def near_duplicates(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents that links of `percent` similarity connect, each with one that stays.

    A document's set has its distinct 5-word sequences, and similarity is the size of the
    intersection of two sets in percent of their union. `percent` must be 75 or more.
    Returns `doc_id`, `n_shingles`, `component_id` (the smallest doc_id that links lead
    to, its own included) and `kept` (whether that is its own).

    A text that is null or without words is linked with nothing. Rows that repeat a
    doc_id are one document, with the links of all its texts. Rows without an id belong
    to the group of their text, if another row has it, and stay otherwise. Other columns
    take no part.
    """
    rows = documents(docs, id_col, text_col)
    kind = id_type(rows)
    sketches = saved(rows.mapInArrow(_sketch, f"doc_id {kind}, n_shingles long, set_hash binary, coordinates array<long>"))
    filled = sketches.where("n_shingles > 0")
    classes = saved(filled.groupBy("set_hash").agg(F.min("doc_id").alias("doc_id"), F.first("coordinates").alias("coordinates"),
                                                   F.first("n_shingles").alias("n_shingles")).where("doc_id IS NOT NULL"))
    clusters = candidate_clusters(classes).withColumnsRenamed({"node": "doc_id"})
    members = saved(clusters.join(classes.select("doc_id", "n_shingles"), "doc_id"))
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    texts = rows.join(members.select("doc_id", "component").distinct().join(blocks, "component"), "doc_id")
    sets = texts.mapInArrow(_shingled, f"doc_id {kind}, component {kind}, blocks int, shingles binary").where("length(shingles) > 0")
    edges = (_in_blocks(sets, F.xxhash64("doc_id")).groupBy("component", "row", "column")
             .applyInArrow(lambda cluster: _confirm(cluster, percent), f"a {kind}, b {kind}"))
    linked = connected_components(edges)
    groups = (classes.join(linked, F.col("doc_id") == F.col("node"), "left")
              .select("set_hash", F.coalesce("component", "doc_id").alias("component_id")))
    return (sketches.join(groups, "set_hash", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
