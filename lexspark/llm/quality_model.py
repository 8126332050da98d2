"""A quality score learned from preferences between documents.

A Bradley-Terry model holds that document a is preferred to document b with
probability ``sigmoid(s(a) - s(b))``. The score ``s`` is linear in features of
the text, so fitting it is a logistic regression on feature differences, with
no constant. Pairs of one good and one bad labelled document are the
preferences, and every labelled document is in some of them. The acceptance threshold is a quantile of the scores: the share of
bad documents among all labelled ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexspark.llm.memory import spare_memory
from lexspark.plans.workspace import stored

FEATURES = ["log_words", "word_length", "capitals", "exclamations", "bars", "symbols", "digits", "repeated_next", "distinct_words", "repeated_lines"]
# A document at the threshold quantile gets this score.
THRESHOLD = 0.3
# Documents that are paired with each other in one task, on average, and how many of the rarer class at least.
GROUP_ROWS = 4096
FEWEST = 64
# Pairs for each document of a group's larger class.
PAIRS = 4
PENALTY = 1e-3
# Quantiles are exact up to this many documents, and off by one in this many beyond.
ACCURACY = 100_000


def features(text: str | None) -> list[float]:
    """The ``FEATURES`` of one whole text; every share is 0 where there is nothing to divide by."""
    raw = (text or "").encode()
    words = raw.split()
    n, counts = max(1, len(words)), np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    letters = max(1, counts[65:91].sum() + counts[97:123].sum())
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return [
        np.log1p(len(words)),
        min(20.0, (len(raw) - counts[[32, 9, 10, 11, 12, 13]].sum()) / n),
        counts[65:91].sum() / letters,
        counts[33] / n,
        counts[124] / n,
        counts[[35, 36, 37, 38, 42, 60, 62, 94, 126]].sum() / n,
        counts[48:58].sum() / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        len(set(words)) / n**0.85,
        1 - len(set(lines)) / max(1, len(lines)),
    ]


@dataclass
class Ranker:
    """Feature scaling, weights of the standardised features, and the score at the threshold."""

    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0

    def scaled(self, x: np.ndarray) -> np.ndarray:
        return (np.clip(x, self.low, self.high) - self.mean) / self.scale

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.scaled(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; ``THRESHOLD`` at the threshold quantile."""
        return 1 / (1 + np.exp(-np.clip(self.raw(x) - self.threshold + np.log(THRESHOLD / (1 - THRESHOLD)), -500, 500)))


def preferences(rows: DataFrame, ranker: Ranker, good: int, bad: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``features, label``: scaled feature differences of pairs of a good and a bad document, in random order (label 1: good first).

    All ``rows`` are dealt at random into groups of about ``group_rows``, and
    every document of a group is in at least one pair there. The rarer class is
    dealt several times if need be, so that each group has ``FEWEST`` of it on average.
    """
    groups = 1 + (good + bad) // group_rows
    copies = 1 if groups == 1 else max(1, -(-FEWEST * groups // min(good, bad)))
    times = F.when(F.col("label") == int(good < bad), copies).otherwise(1)
    dealt = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), times))).withColumn("_group", F.floor(F.rand(0) * groups))

    def pairs(group: pa.Table) -> pa.Table:
        x, label = ranker.scaled(matrix(group.column("x").combine_chunks())), group.column("label").to_numpy()
        first, second = x[label == 1], x[label == 0]
        i = np.arange(PAIRS * max(len(first), len(second)) if len(first) and len(second) else 0)
        if not len(i):
            return pa.table({"d": pa.array([], pa.list_(pa.float64())), "label": pa.array([], pa.float64())})
        d = first[i % len(first)] - second[np.random.default_rng(0).permutation(i % len(second))]
        return pa.table({"d": pa.array(list(np.where(i % 2, 1, -1)[:, None] * d), pa.list_(pa.float64())), "label": (i % 2).astype(float)})

    found = dealt.select("_group", "label", "x").groupBy("_group").applyInArrow(pairs, "d array<double>, label double")
    return stored(found, "preferences").select(array_to_vector("d").alias("features"), "label")


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Ranker:
    """Learn the ranking from all documents whose label is 1 (good) or 0 (bad).

    Rows without an id or a label are ignored. Without labelled documents of
    both classes no ranking can be learned: every weight is then 0 and every
    document is accepted.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("_id")).agg(F.min(label_col).alias("label"))
    # Measured before the join, so that no text is shuffled.
    measured = docs.select(F.col(id_col).alias("_id"), text_features(F.col(text_col)).alias("x"))
    rows = stored(measured.join(known, "_id").select("label", "x"), "labelled-features")
    columns = [F.get("x", F.lit(i)) for i in range(len(FEATURES))]
    ends = [F.percentile_approx(c, [0.001, 0.999], ACCURACY) for c in columns]
    good, bad, ends = rows.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0), F.array(*ends)).first()
    if not good or not bad:
        none = np.zeros(len(FEATURES))
        return Ranker(none, none, none, none + 1, none)
    low, high = np.array(ends, float).T
    clipped = [F.least(F.greatest(c, F.lit(float(a))), F.lit(float(z))) for c, a, z in zip(columns, low, high)]
    mean, scale = rows.agg(F.array(*map(F.avg, clipped)), F.array(*map(F.stddev_pop, clipped))).first()
    ranker = Ranker(low, high, np.array(mean), np.array(scale) + 1e-9, np.zeros(len(FEATURES)))
    regression = LogisticRegression(family="binomial", fitIntercept=False, standardization=False, regParam=PENALTY, tol=1e-8)
    ranker.weights = regression.fit(preferences(rows, ranker, good, bad)).coefficients.toArray()

    @F.arrow_udf("double")
    def raw(x: pa.Array) -> pa.Array:
        return pa.array(ranker.raw(matrix(x)), pa.float64())

    # Halfway between the last score that the share of bad documents covers and the next one.
    around = [(bad - 0.5) / (good + bad), (bad + 0.5) / (good + bad)]
    ranker.threshold = float(np.mean(rows.select(raw("x").alias("raw")).agg(F.percentile_approx("raw", around, ACCURACY)).first()[0]))
    return ranker


def matrix(x: pa.Array) -> np.ndarray:
    """One row of features for each list in ``x``."""
    return x.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))


def text_features(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return measured(text)


def quality(text: Column, ranker: Ranker) -> Column:
    """The score of each text, 0 to 1; null and empty texts are scored as texts without words."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        spare_memory()
        x = np.array([features(t.as_py()) for t in texts], float).reshape(-1, len(FEATURES))
        return pa.array(ranker.score(x), pa.float64())

    return scored(text)
