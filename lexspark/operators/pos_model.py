"""Suggesting a part of speech for senses that have none.

A multinomial logistic regression (Spark ML) over hashed phrase features of
the sense's glosses, definitions and reversals and its entry's morph type.
Training, held-out scoring and prediction are Spark ML stages, so the work is
distributed like any other aggregation; the label itself is never a feature.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["lexicon_id", "entry_id", "sense_ord"]


def _phrase(c):
    """Lower-cased text with parenthesised asides and surrounding space removed."""
    return F.lower(F.trim(F.regexp_replace(c, r"\([^)]*\)", "")))


def sense_features(senses: DataFrame, entries: DataFrame) -> DataFrame:
    """``lexicon_id, entry_id, sense_ord, pos, tokens`` for every sense.

    Tokens are whole phrases, not bags of words: each gloss per language, the
    head phrase of each definition (the text before its first comma, which is
    where a definition names what the sense is), each reversal term and the
    entry's morph type. Free definition prose and headwords are left out: they
    vary from lexicon to lexicon and mostly add noise.
    """
    empty = F.array().cast("array<struct<key:string,value:string>>")

    def phrases(prefix: str, m, head_only: bool = False):
        def one(kv):
            text = F.split(kv["value"], ",").getItem(0) if head_only else kv["value"]
            return F.concat(F.lit(prefix), kv["key"], F.lit(":"), _phrase(text))

        return F.transform(F.coalesce(F.map_entries(m), empty), one)

    e = entries.select("lexicon_id", "entry_id", "morph_type")
    s = senses.join(e, ["lexicon_id", "entry_id"], "left")
    tokens = F.concat(
        phrases("g:", F.col("gloss")),
        phrases("d:", F.col("def"), head_only=True),
        phrases("r:", F.col("reverse")),
        F.array(F.concat(F.lit("m:"), F.coalesce(F.col("morph_type"), F.lit("")))),
    )
    return s.select(*KEYS, "pos", tokens.alias("tokens"))


def train_and_suggest(features: DataFrame, holdout: float = 0.1, seed: int = 7) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fit on labelled senses minus a random ``holdout`` share; return suggestions, held-out rows and a report.

    Suggestions: ``lexicon_id, entry_id, sense_ord, predicted_pos, score`` for
    senses without a part of speech. Held-out: keys, true and predicted label.
    Report: one row with held-out accuracy and the majority-label baseline.
    """
    labelled = features.where(F.col("pos").isNotNull())
    # A hash of the sense key, not rand(): the split stays the same when a
    # lost partition is recomputed in another row order.
    u = F.pmod(F.xxhash64(F.lit(seed), *KEYS), F.lit(1_000_000)) / F.lit(1_000_000.0)
    split = labelled.withColumn("_u", u)
    train = split.where(F.col("_u") >= holdout).drop("_u")
    test = split.where(F.col("_u") < holdout).drop("_u")
    indexer = StringIndexer(inputCol="pos", outputCol="label", handleInvalid="keep")
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 16)
    nb = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", maxIter=40, regParam=0.02)
    model = Pipeline(stages=[indexer, tf, nb]).fit(train)
    labels = model.stages[0].labels
    to_label = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)

    def scored(df):
        p = model.transform(df.withColumn("pos", F.coalesce(F.col("pos"), F.lit(labels[0]))))
        return p.select(*KEYS, to_label.alias("predicted_pos"), F.array_max(vector_to_array("probability")).alias("score"))

    unlabelled = features.where(F.col("pos").isNull())
    suggestions = scored(unlabelled)
    held = scored(test).join(test.select(*KEYS, F.col("pos").alias("true_pos")), KEYS)
    per_label = held.groupBy("true_pos").agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("predicted_pos") == F.col("true_pos")).cast("long")).alias("hits")
    )
    report = per_label.agg(
        F.sum("n").alias("n_held_out"),
        (F.sum("hits") / F.sum("n")).alias("accuracy"),
        (F.max("n") / F.sum("n")).alias("baseline"),
    )
    return suggestions, held, report
