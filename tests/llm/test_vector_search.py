import numpy as np
import pytest

from lexspark.llm import vector_search

SCHEMA = "vec_id bigint, embedding array<float>, score int"


def by_comparison(rows, queries, k):
    ids = np.array([i for i, _, _ in rows])
    x = np.array([v for _, v, _ in rows], np.float32).astype(float)
    norm = np.linalg.norm(x, axis=1)
    found = {}
    for q in queries:
        at = int(np.flatnonzero(ids == q)[0])
        score = x @ x[at] / (norm * norm[at])
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != q][:k]
        found[q] = [(int(ids[j]), float(score[j])) for j in order]
    return found


@pytest.mark.parametrize("block", [4096, 60])
def test_recall_and_scores(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK", block)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 24))
    rows = [(i, (centres[i % 12] + 0.6 * rng.normal(size=24)).tolist(), 0) for i in range(900)]
    rows += [(900 + i, rows[0][1], 0) for i in range(200)]  # one very common vector
    # Rows that take no part.
    odd = [(2000, None, 0), (2001, [0.0] * 24, 0), (2002, [float("nan")] * 24, 0), (2003, [None] + [1.0] * 23, 0), (2004, [1.0], 0), (None, [1.0] * 24, 0)]
    vectors = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    found = {}
    for r in vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), 5).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["id"], r["score"])
    expected = by_comparison(rows, range(0, 1100, 20), 5)
    assert sorted(found) == sorted(expected) and all(sorted(f) == [1, 2, 3, 4, 5] for f in found.values())
    hits = sum(len({i for i, _ in expected[q]} & {i for i, _ in found[q].values()}) for q in found)
    assert hits >= 0.9 * 5 * len(expected)
    assert [i for i, _ in (found[0][k] for k in range(1, 6))] == [900, 901, 902, 903, 904]
    scores = {q: dict(by_comparison(rows, [q], len(rows))[q]) for q in list(found)[:5]}
    assert all(abs(scores[q][i] - s) < 1e-12 for q in scores for i, s in found[q].values())


def test_few_repeated_or_no_vectors(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [1.0, 1.0], 0), (2, [1.0, 1.0], 0), (3, [-1e30, 0.0], 0)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = vector_search.nearest(vectors, vectors.where("vec_id = 1"), 5).orderBy("rank").collect()
    assert [(r["rank"], r["id"], round(r["score"], 6)) for r in found] == [(1, 2, 0.707107), (2, 3, -1.0)]
    none = vectors.where("vec_id > 9")
    assert vector_search.nearest(none, none, 5).collect() == []


def test_probes_fit_the_whole_sample_when_tight_groups_come_first():
    rng = np.random.default_rng(2)
    tight = np.repeat(rng.normal(size=(50, 16)), 12, axis=0) + 0.001 * rng.normal(size=(600, 16))
    x = vector_search.unit(np.concatenate([tight, rng.normal(size=(5400, 16))]))
    centres = vector_search.centroids(x, 70)
    probes = vector_search.lists_to_probe(x, centres, 5)
    near = x @ x.T
    np.fill_diagonal(near, -np.inf)
    best = np.argpartition(-near, 4, axis=1)[:, :5]
    place = np.argsort(np.argsort(-(x @ centres.T), axis=1), axis=1)
    held = np.take_along_axis(place, (x @ centres.T).argmax(axis=1)[best], axis=1) < probes
    assert held.mean() >= 0.93
