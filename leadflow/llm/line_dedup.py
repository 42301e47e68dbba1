"""Line deduplication: lines that many documents share stay in one document only.

Lines are exploded and hashed, and documents are counted for each hash. Only hashes and
positions are shuffled, with the repeats of a line in one document counted first; texts
meet the positions of their dropped lines once, at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.common import documents, fold_ascii, saved

BLANKS = " \t\n\x0b\x0c\r"


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Each document with the lines removed that at least `min_docs` documents hold.

    Lines are equal when they are so without blanks at their ends and with A-Z in lower
    case; those under `min_chars` characters always stay. The document with the largest
    id keeps all its lines of that kind. Returns `doc_id`, `text` with the lines left,
    `n_lines` before and `n_dropped`.

    A null or empty text is one empty line. Rows that repeat an id and its text count as
    one document and lose the same lines. Rows without an id count as one document, too,
    and keep a line only if no document with an id has it. Other columns take no part.
    """
    rows = documents(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))
    lines = (rows.select("doc_id", "text_hash", F.posexplode(F.split(fold_ascii(F.col("text")), "\n"))
                         .alias("position", "line"))
             .withColumn("line", F.btrim("line", F.lit(BLANKS)))
             .where(F.char_length("line") >= min_chars)
             .select("doc_id", "text_hash", "position", F.xxhash64("line").alias("hash"),
                     F.xxhash64(F.lit("second"), F.col("line")).alias("hash2")))
    held = lines.groupBy("hash", "hash2", "doc_id", "text_hash").agg(F.collect_list("position").alias("positions"))
    # Saved, so that the join below deals its rows out anew and can split those of a very common line.
    shared = saved(held.groupBy("hash", "hash2").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_id"))
                   .where(F.col("n_docs") >= min_docs).drop("n_docs"))
    dropped = (held.join(shared, ["hash", "hash2"]).where(~F.col("doc_id").eqNullSafe(F.col("last_id")))
               .groupBy("doc_id", "text_hash")
               .agg(F.array_distinct(F.flatten(F.collect_list("positions"))).alias("dropped"))
               .withColumnsRenamed({"doc_id": "from_id", "text_hash": "from_hash"}))
    split = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("dropped"))
    return (rows.join(dropped, F.col("doc_id").eqNullSafe(F.col("from_id"))
                      & (F.col("text_hash") == F.col("from_hash")), "left")
            .select("doc_id",
                    F.when(F.col("dropped").isNull(), F.col("text"))
                    .otherwise(F.array_join(F.transform(left, lambda i: F.get(split, i)), "\n")).alias("text"),
                    F.size(split).cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped")))
