"""From raw documents to training sequences, one written stage after the other.

Documents with toxic texts go, then exact copies and near copies but for one of each
group; secrets are blanked out in what is left, and it is packed into sequences of tokens.
Every stage reads what the one before has written, so a run that fails loses one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.common import read_table, written
from leadflow.llm.exact_dedup import exact_duplicates
from leadflow.llm.jobs import TOXIC_FROM, held_out
from leadflow.llm.near_dedup import near_duplicates
from leadflow.llm.packing import pack_documents
from leadflow.llm.secret_scan import find_secrets, redact_secrets
from leadflow.llm.toxicity import learn_grammar, score_toxicity
from leadflow.sources.storage import work_path


def _new_column(docs: DataFrame, name: str) -> str:
    """`name`, longer if `docs` has such a column in upper or lower case."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """The documents that a grammar learned from `labels` doesn't find toxic; null and empty texts stay."""
    grammar = learn_grammar(docs, read_table(spark, corpus_dir, "labels").where(~held_out()))
    score = _new_column(docs, "toxicity")
    return score_toxicity(docs, grammar, out_col=score).where(F.col(score) < TOXIC_FROM).drop(score)


def _drop_copies(docs: DataFrame, find: Callable[..., DataFrame], without_id: int) -> DataFrame:
    """The rows of `docs` that `find` keeps; `without_id` is added to the numbers of rows that lack a doc_id.

    Every row gets a number, since rows may repeat an id or have none. They are written with
    it, so that it stays the same when they are read again, also after executors are lost.
    """
    row = _new_column(docs, "row")
    number = F.monotonically_increasing_id() + F.when(F.col("doc_id").isNull(), without_id).otherwise(0)
    docs = written(docs.withColumn(row, number))
    copies = find(docs, id_col=row).where("NOT kept").select(F.col("doc_id").alias(row))
    return docs.join(copies, row, "left_anti").drop(row)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """One row of each text, with a doc_id if any has one, whether or not rows repeat ids."""
    return _drop_copies(docs, exact_duplicates, -1 << 62)  # the largest number stays


def drop_near_copies(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """One row of each group of near copies, with a doc_id if any has one; texts without words stay."""
    return _drop_copies(docs, near_duplicates, 1 << 62)  # the smallest number stays


def blank_secrets(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret and `n_chars` counted again for their texts.

    The spans are written before texts are changed, since each task would otherwise hold two
    Python workers at once, whose memory an executor doesn't get back while they are in use.
    """
    spans = _new_column(docs, "spans")
    clean = redact_secrets(written(find_secrets(docs, out_col=spans)), spans_col=spans)
    if "n_chars" in docs.columns:
        changed = F.size(spans) > 0
        clean = clean.withColumn("n_chars", F.when(changed, F.char_length("text")).otherwise(F.col("n_chars"))
                                 .cast(docs.schema["n_chars"].dataType))
    return clean.drop(spans)


def pack(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """The token ids of all documents as pieces of training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secrets", blank_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Apply all stages to `documents` below `corpus_dir`; each is written to the shared folder and read again."""
    docs = read_table(spark, corpus_dir, "documents")
    folder = work_path(spark, "corpus", fresh=True)
    for name, stage in STAGES:
        stage(spark, docs, corpus_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
