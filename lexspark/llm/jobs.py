"""The corpus jobs: each takes a session and a table folder and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexspark.llm import bpe, language_id, packing, quality_model, quality_rules, repeats, sharding, simhash, vector_search, word_trie
from lexspark.llm.memory import small_batches
from lexspark.plans.workspace import stored
from lexspark.sources.tables import read_table


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    small_batches(spark)
    return read_table(spark, folder, "documents")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document: texts whose SimHashes differ in three bits or fewer are one group."""
    found = simhash.near_duplicates(_documents(spark, folder))
    return found.select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id")
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, the text measures, ``base_failed`` and ``kept`` for every document."""
    judged = quality_rules.judge(_documents(spark, folder))
    return judged.select("doc_id", *(f"verdict.{c}" for c in [*quality_rules.MEASURES, "base_failed", "kept"]))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its sequence of at most 1,024 tokens and its place in it."""
    pieces = packing.token_pieces(_documents(spark, folder))
    pieces = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-pieces")
    return packing.pack(pieces).select(F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def _remainder(n: int):
    """crc32 of the doc_id's digits modulo ``n``, which splits documents into training and held-out ones."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % n


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every document; a quarter of the documents is held out from training."""
    docs = _documents(spark, folder)
    held_out = _remainder(4) == 2
    model = language_id.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), model).alias("found"))
    known = F.col("found.has_letters") & F.col("found.nearest").isNotNull()
    return found.select(
        "doc_id", "held_out", F.when(known, F.col("found.nearest")).otherwise(language_id.UNDETERMINED).alias("lang_pred"),
        F.when(known, F.col("found.cosine")).otherwise(0.0).alias("score"), (F.col("found.lang") == language_id.UNDETERMINED).alias("rejected"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document; labels of a fifth of the documents are held out from training."""
    docs, labels = _documents(spark, folder), read_table(spark, folder, "labels")
    held_out = _remainder(5) == 0
    ranker = quality_model.fit(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_model.quality(F.col("text"), ranker).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality_model.THRESHOLD).cast("int"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every document, without passages of 200 bytes or more that occur twice."""
    found = repeats.remove_repeats(_documents(spark, folder))
    return found.select(
        "doc_id", "repeats.n_bytes", "repeats.n_removed", F.size("repeats.spans").cast("bigint").alias("n_spans"), F.sha2("repeats.kept", 256).alias("kept_sha256")
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every document: its token ids, and its bytes decoded from them."""
    decoded = bpe.decode(bpe.encode(_documents(spark, folder)))
    return decoded.select(
        F.col("id").alias("doc_id"), (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenizer_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every document, as its tokenizer file encodes and decodes it."""
    decoded = word_trie.decode(word_trie.encode(_documents(spark, folder)))
    return decoded.select(
        F.col("id").alias("doc_id"), (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """``query_id, rank, vec_id, score``: the five nearest other vectors of every fiftieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    found = vector_search.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 24 shards whose row counts differ by one at most; equal texts stay together where they fit."""
    docs = _documents(spark, folder).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"), F.xxhash64("text").alias("text_hash"),
    )
    found = sharding.balanced_shards(docs, F.struct("text_hash", "size"))
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
