"""One job for each corpus operator: `(spark, corpus_dir) -> DataFrame`.

Each applies its operator with production settings to a whole table below `corpus_dir`
and returns a digest of the result for every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.common import read_table
from leadflow.llm.exact_dedup import exact_duplicates
from leadflow.llm.fill_in_middle import fill_in_middle, restored
from leadflow.llm.filter_audit import count_failures, filter_interactions
from leadflow.llm.language_id import identify_languages, learn_languages
from leadflow.llm.learned_partitions import near_vectors
from leadflow.llm.line_dedup import drop_shared_lines
from leadflow.llm.near_dedup import near_duplicates
from leadflow.llm.packing import pack_documents
from leadflow.llm.secret_scan import BASE_RULES, find_secrets
from leadflow.llm.sharding import balanced_shards
from leadflow.llm.tokens import decode_documents, encode_documents
from leadflow.llm.toxicity import learn_grammar, score_toxicity
from leadflow.llm.vector_search import nearest_vectors

#: From this toxicity score on a document counts as toxic.
TOXIC_FROM = 0.3


def held_out() -> Column:
    """Whether a document is in the fold, one of four by a hash of the id, that never teaches a model."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def even_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Deal all documents into 24 shards of equal row counts that keep equal texts together."""
    return balanced_shards(read_table(spark, corpus_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Link documents that share three quarters of their 5-word shingles; one of each group stays."""
    return near_duplicates(read_table(spark, corpus_dir, "documents"))


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Learn a toxicity grammar from the labels outside the held-out fold and score every document."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    grammar = learn_grammar(docs, read_table(spark, corpus_dir, "labels").where(~held_out()))
    return score_toxicity(docs, grammar).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def predicted_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Learn languages from the documents outside the held-out fold and name every document's."""
    docs = read_table(spark, corpus_dir, "documents")
    model = learn_languages(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("language.name").alias("lang_pred"), "language.score",
        "language.ambiguous")


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, by inner product of components in 1/1024."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (read_table(spark, corpus_dir, "embeddings").where(finite)
               .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector")))
    return nearest_vectors(vectors.where(F.col("vec_id") % 100 == 0), vectors)


def token_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE, decode the ids, and fingerprint both."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return decode_documents(encode_documents(docs)).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row for each piece."""
    return pack_documents(read_table(spark, corpus_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def exact_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """For every document its exact copies and whether it is the one that stays."""
    return exact_duplicates(read_table(spark, corpus_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Where every document holds secrets, with counts and a fingerprint of the base kinds."""
    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(of(rule.kind)).cast("long").alias(f"n_{rule.kind}") for rule in BASE_RULES]
    return find_secrets(read_table(spark, corpus_dir, "documents").select("doc_id", "text")).select(
        "doc_id", *counts, F.sha2(listed(of(*(rule.kind for rule in BASE_RULES))), 256).alias("base_sha256"),
        listed("spans").alias("spans"))


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Drop lines that three or more documents share, and fingerprint what is left of each."""
    return drop_shared_lines(read_table(spark, corpus_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The five embeddings nearest to every fiftieth one by cosine, found in learned partitions."""
    vectors = read_table(spark, corpus_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return near_vectors(vectors.where(F.col("vec_id") % 50 == 0), vectors)


def filter_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """What five quality filters remove from each language in every order, and what good and toxic documents go with it."""
    return filter_interactions(count_failures(*(read_table(spark, corpus_dir, name) for name in ("documents", "labels"))))


def middles_filled_in(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Rearrange all documents for filling in the middle, rebuild their texts, and fingerprint both."""
    docs = fill_in_middle(read_table(spark, corpus_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.col("filled.n_lines").alias("n"), "filled.form", "filled.prefix_chars", "filled.middle_chars",
                       F.sha2("filled.text", 256).alias("output_sha256"),
                       F.sha2(restored("filled.text", "filled.form"), 256).alias("restored_sha256"))
