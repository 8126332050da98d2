"""Language identification by the nearest of several centroids per language.

A text becomes a vector of its letter trigrams: lower case, anything but
letters as one space, trigrams of UTF-8 bytes hashed into ``BUCKETS`` places,
weighted by TF-IDF and scaled to length one. Each language is described by a few
centroids, found by clustering its training vectors, so that different kinds of
text in one language keep a centroid of their own. A text gets the language of
the centroid with the greatest cosine. It is rejected if even that one is
farther than ``max_distance`` (one minus the cosine).

Document frequencies cover all training documents. Only the clustering runs on
a sample, of about ``FIT_ROWS`` different texts per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexspark.llm.memory import spare_memory

BUCKETS = 4096
CENTROIDS = 4
FIT_ROWS = 400
MAX_DISTANCE = 0.95
UNDETERMINED = "und"
# ASCII bytes that are no letters become spaces; bytes beyond ASCII are parts of letters.
LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
# Vectors that are held in full at once.
AT_ONCE = 256


def trigram_counts(text: str | None) -> np.ndarray:
    """How often each hashed trigram occurs in the whole text."""
    words = b" ".join((text or "").lower().encode().translate(LETTERS_ONLY).split())
    b = np.frombuffer(b" " + words + b" ", np.uint8).astype(np.uint32)
    codes = (b[:-2] << np.uint32(16) | b[1:-1] << np.uint32(8) | b[2:]) * np.uint32(2654435761)
    return np.bincount(codes >> np.uint32(32 - BUCKETS.bit_length() + 1), minlength=BUCKETS)


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; rows of zeros stay."""
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def vectors(texts: list[str | None], idf: np.ndarray) -> np.ndarray:
    return unit(np.log1p(np.array([trigram_counts(t) for t in texts], np.float32).reshape(-1, BUCKETS)) * idf.astype(np.float32))


def cluster(x: np.ndarray, k: int = CENTROIDS, rounds: int = 15, seed: int = 0) -> np.ndarray:
    """At most ``k`` unit centroids of unit vectors, by k-means with cosines; the first ones lie far apart."""
    rng = np.random.default_rng(seed)
    at = [int(rng.integers(len(x)))]
    while len(at) < min(k, len(x)):
        at.append(int((x @ x[at].T).max(axis=1).argmin()))
    centres = x[at]
    for _ in range(rounds):
        own = (x @ centres.T).argmax(axis=1)
        centres = unit(np.array([x[own == c].mean(axis=0) for c in np.unique(own)]))
    return centres


@dataclass
class Centroids:
    """``centres[i]`` is a unit vector of language ``languages[i]``."""

    languages: list[str]
    centres: np.ndarray
    idf: np.ndarray

    def nearest(self, texts: list[str | None]) -> tuple[list[str | None], np.ndarray]:
        """The language of the nearest centroid and its cosine, for each text."""
        if not self.languages:
            return [None] * len(texts), np.zeros(len(texts))
        found, cosines = [], []
        for a in range(0, len(texts), AT_ONCE):
            near = vectors(texts[a : a + AT_ONCE], self.idf) @ self.centres.T
            best = near.argmax(axis=1)
            found += [self.languages[i] for i in best]
            cosines.append(near[np.arange(len(near)), best])
        return found, np.clip(np.concatenate([np.zeros(0), *cosines]).astype(float), 0.0, 1.0)


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", fit_rows: int = FIT_ROWS, centroids: int = CENTROIDS) -> Centroids:
    """Learn the centroids of every language in ``lang_col``; rows without a text or a language are ignored."""
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")

    def document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS, np.int64)
        for b in batches:
            for t in b.column("text"):
                seen += trigram_counts(t.as_py()) > 0
        yield pa.RecordBatch.from_arrays([pa.array(range(BUCKETS), pa.int32()), pa.array(seen)], names=["bucket", "n"])

    found = known.select("text").mapInArrow(document_frequencies, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n")).collect()
    copies = known.groupBy("lang", F.xxhash64("text").alias("hash")).count()
    counted = copies.groupBy("lang").agg(F.sum("count").alias("rows"), F.count(F.lit(1)).alias("texts")).collect()
    df = np.zeros(BUCKETS)
    df[[r[0] for r in found]] = [r[1] for r in found]
    idf = np.log((1 + sum(r["rows"] for r in counted)) / (1 + df)) + 1

    # Equal texts are drawn together and count once; each language keeps about fit_rows different ones.
    share = F.lit(0.0)
    for r in counted:
        share = F.when(F.col("lang") == r["lang"], F.lit(min(1.0, fit_rows / r["texts"]))).otherwise(share)
    sample = known.where(F.pmod(F.xxhash64("text", "lang"), F.lit(1 << 20)) < share * (1 << 20)).dropDuplicates(["text", "lang"])

    def centres(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centre": list(cluster(vectors(group["text"].tolist(), idf), centroids).astype(float))})

    learned = sorted(sample.groupBy("lang").applyInPandas(centres, "lang string, centre array<double>").collect())
    return Centroids([r["lang"] for r in learned], np.array([r["centre"] for r in learned], np.float32).reshape(-1, BUCKETS), idf)


def identify(text: Column, model: Centroids, max_distance: float = MAX_DISTANCE) -> Column:
    """A struct of ``nearest``, ``cosine``, ``has_letters`` and ``lang`` for each text.

    ``nearest`` is the language of the nearest centroid. ``lang`` is the same,
    or ``und`` for a text that is null, has no letter or lies too far from
    every centroid. Ties go to the language first in the alphabet.
    """

    @F.arrow_udf("nearest string, cosine double, has_letters boolean, lang string")
    def found(texts: pa.Array) -> pa.Array:
        spare_memory()
        rows = texts.to_pylist()
        nearest, cosine = model.nearest(rows)
        letters = [any(map(str.isalpha, t or "")) for t in rows]
        lang = [n if n and ok and 1 - c <= max_distance else UNDETERMINED for n, c, ok in zip(nearest, cosine, letters)]
        return pa.StructArray.from_arrays(
            [pa.array(nearest, pa.string()), pa.array(cosine), pa.array(letters, pa.bool_()), pa.array(lang, pa.string())],
            names=["nearest", "cosine", "has_letters", "lang"],
        )

    return found(text)
