import random

import numpy as np

from lexspark.llm import quality_model


def made_up_documents(n=300):
    """Good prose and two kinds of bad text, with labels."""
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(500)]
    rows = []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randint(20, 200))]
        bad = i % 4 == 0
        if bad:
            text = [w.upper() + "!!" for w in text] if i % 8 else [w + "***" for w in text]
        rows.append((i, " ".join(text), int(not bad)))
    return rows


def test_held_out_documents_are_ranked_right(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id int, text string")
    odd = [(None, 1), (1000, 0), (5, None), (7, 9)]
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 3 and i not in (5, 7)] + odd, "doc_id int, quality int")
    ranker = quality_model.fit(docs, labels)
    scored = docs.select("doc_id", quality_model.quality(docs["text"], ranker).alias("score")).collect()
    right = [(r["score"] >= quality_model.THRESHOLD) == bool(rows[r["doc_id"]][2]) for r in scored if r["doc_id"] % 3 == 0]
    assert sum(right) / len(right) > 0.97
    assert all(0 <= r["score"] <= 1 for r in scored)


def test_odd_texts_get_a_score_and_no_labels_accept_all(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 300_000), (3, "\n\n")], "doc_id int, text string")
    ranker = quality_model.fit(docs, spark.createDataFrame([], "doc_id int, quality int"))
    scores = [r[0] for r in docs.select(quality_model.quality(docs["text"], ranker)).collect()]
    assert all(quality_model.THRESHOLD <= s <= 1 for s in scores)
    assert docs.where("doc_id > 9").select(quality_model.quality(docs["text"], ranker)).collect() == []


def test_every_labelled_document_counts(spark):
    """More made-up documents of one class than of the other, by far; those with the last ids are the longest."""
    rows = [(i, "ab " * (1 + i // 100) + "!" * (i % 60 == 0), int(i % 60 != 0)) for i in range(12_000)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id int, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id int, quality int")
    ranker = quality_model.fit(docs, labels)
    x = np.array([quality_model.features(t) for _, t, _ in rows])
    assert np.allclose(ranker.mean, np.clip(x, ranker.low, ranker.high).mean(axis=0), rtol=1e-9)
    assert (ranker.raw(x) < ranker.threshold).sum() == 200


def test_all_documents_are_paired_in_every_group(spark):
    """Three bad documents among many good ones, in several groups; each first feature is the document's number."""
    n = len(quality_model.FEATURES)
    rows = spark.createDataFrame([(int(i > 2), [float(i)] + [0.0] * (n - 1)) for i in range(1000)], "label int, x array<double>")
    plain = quality_model.Ranker(np.full(n, -1e9), np.full(n, 1e9), np.zeros(n), np.ones(n), np.zeros(n))
    found = quality_model.preferences(rows, plain, 997, 3, group_rows=100).collect()
    gaps = {int(abs(r["features"][0])) for r in found}
    assert all({i, i - 1, i - 2} & gaps for i in range(3, 1000))
    assert all((r["features"][0] > 0) == bool(r["label"]) for r in found)
