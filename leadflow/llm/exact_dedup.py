"""Exact deduplication by merging sorted runs of text digests in a tree.

Every partition sorts the digests of its texts into a run with one entry for each
digest. In each round up to `fan_in` neighbouring runs meet and are merged, split by
digest so that no task gets a whole run; entries for the same digest become one. A
text with very many copies so sends one entry from each run and round, whatever the
number of its rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.common import documents, id_type, saved

#: An entry of a run.
ENTRY = ("run", "digest", "n_bytes", "keep_id", "group_size")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text.as_py().lower() for text in batch["text"]]  # of bytes, lower() changes A-Z only
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary()),
             pa.array(map(len, texts), pa.int64())], ["doc_id", "digest", "n_bytes"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry for each run and digest of sorted entries; the last may go on in the next batch."""
    rest = []
    for batch in batches:
        merged = (pa.Table.from_batches([*rest, batch]).group_by(["run", "digest"], use_threads=False)
                  .aggregate([("n_bytes", "min"), ("n_bytes", "max"), ("keep_id", "max"), ("group_size", "sum")]))
        if merged["n_bytes_min"] != merged["n_bytes_max"]:
            raise ValueError("texts of different lengths share a digest")
        merged = (merged.select(["run", "digest", "n_bytes_min", "keep_id_max", "group_size_sum"])
                  .rename_columns(list(ENTRY)).cast(batch.schema)  # grouping forgets which columns are never null
                  .sort_by([("run", "ascending"), ("digest", "ascending")]).combine_chunks())  # and may change the order
        yield from merged[:-1].to_batches()
        rest = merged[-1:].to_batches()
    yield from rest


def merge_runs(entries: DataFrame, runs: int, fan_in: int) -> DataFrame:
    """`entries` of the runs 0 to `runs` - 1 merged into one run, spread over partitions by digest."""
    schema = ", ".join(f"{c} {entries.schema[c].dataType.simpleString()}" for c in ENTRY)
    merged = entries.select(*ENTRY).sortWithinPartitions("run", "digest").mapInArrow(_merge, schema)
    while runs > 1:
        runs = -(-runs // fan_in)
        merged = (merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                  .repartition("run", "digest").sortWithinPartitions("run", "digest").mapInArrow(_merge, schema))
    return merged.drop("run", "n_bytes")


def exact_duplicates(docs: DataFrame, fan_in: int = 16, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """For each row of `docs` the copies of its text and whether it is the one that stays.

    Texts are equal when identical after lower-casing A-Z only; a null text is an empty
    one. Returns `doc_id`, `keep_id` (the largest doc_id with that text), `group_size`,
    `kept` and `digest` (SHA-256 of the lower-cased text). Rows that repeat a doc_id and
    text share one decision. A row without an id goes if a copy has one and stays
    otherwise. Other columns take no part. Texts that aren't valid UTF-8 are compared by
    their bytes.
    """
    rows = documents(docs, id_col, text_col).withColumn("text", F.col("text").cast("binary"))  # may not be valid UTF-8
    rows = saved(rows.mapInArrow(_digests, f"doc_id {id_type(rows)}, digest binary, n_bytes long")
                 .withColumn("run", F.spark_partition_id()))
    runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    entries = rows.select("digest", "run", "n_bytes", F.col("doc_id").alias("keep_id"),
                          F.lit(1).cast("long").alias("group_size"))
    copies = merge_runs(entries, runs, fan_in).where("group_size > 1")
    return (rows.join(copies, "digest", "left")
            .select("doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
                    .alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"), "digest")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))))
