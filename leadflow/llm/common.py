"""Steps that several corpus operators share."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.sources.storage import shared_root, work_path
from leadflow.sources.tables import table_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a corpus folder; Spark's reader opens it on any file system."""
    return spark.read.parquet(table_path(folder, name))


def documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only what the text operators need, as columns `doc_id` and `text` (null text: empty)."""
    return docs.select(F.col(f"`{id_col}`").alias("doc_id"),
                       F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))


def id_type(df: DataFrame) -> str:
    """The SQL type of `doc_id`."""
    return df.schema["doc_id"].dataType.simpleString()


def saved(df: DataFrame) -> DataFrame:
    """Written to the shared checkpoint folder and read back from there.

    Later steps then neither repeat the work nor depend on executors that may be lost.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Like `saved`, as a table whose size the planner reads from its files.

    A checkpoint keeps the estimate of the plan behind it, which every join multiplies, so
    rounds that build on each other need this.
    """
    path = work_path(df.sparkSession, "rounds", fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold_ascii(text: Column) -> Column:
    """A-Z in lower case and every other character as it is."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def tokenizer_file(path: str | None, name: str) -> str:
    """`path`, or the file `name` in the folder that TOKENIZER_DIR names on this machine."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """`docs` with their `labels` for at most `rows` of these, drawn by a hash of `doc_id`.

    The draw is the same in every run, and as its size is bound, it can be broadcast.
    """
    drawn = labels.where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), *labels.columns).limit(rows)
    return docs.join(F.broadcast(drawn), "doc_id")
