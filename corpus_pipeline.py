"""From raw documents to packed training sequences.

``run`` applies the stages in order. Each stage's result is written as a table
before the next one reads it, so a lost executor or a failed stage never sends
the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexspark.llm import packing, quality_model, quality_rules, repeats, simhash
from lexspark.llm.memory import small_batches
from lexspark.plans.workspace import stored
from lexspark.sources.tables import read_table

# Short documents are welcome here, as long as they hold a word.
MIN_WORDS = 1


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the ranking learned from the ``labels`` table does not reject."""
    small_batches(spark)
    ranker = quality_model.fit(docs, read_table(spark, folder, "labels"))
    return docs.where(quality_model.quality(F.col("text"), ranker) >= quality_model.THRESHOLD)


def keep_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that break no quality rule."""
    small_batches(spark)
    judged = quality_rules.judge(docs, min_words=MIN_WORDS, into="_verdict")
    return judged.where("_verdict.kept").drop("_verdict")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    small_batches(spark)
    return simhash.one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages of 200 bytes or more that occur twice; ``n_chars`` follows the new text."""
    small_batches(spark)
    cut = repeats.without_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in sequences of at most 1,024, one row for each piece of a document."""
    small_batches(spark)
    pieces = stored(packing.token_pieces(docs), "token-pieces")
    return packing.pack(pieces).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_by_rules),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the ``documents`` table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
