"""Approximate nearest neighbours by cosine with an adaptive dimension scan.

Vectors are scaled to length one and dealt into lists around centroids. A query
probes the lists whose centroids are nearest, as many as a sample shows to be
needed for the wanted recall: few where vectors form clusters, more where they do not. Inside a list, vectors are compared
in a randomly rotated space, some dimensions at a time. After a rotation, the
squared distance over the first t of d dimensions is about t/d of the whole, so
a test on it tells early that a candidate lies farther than the nearest ones
known; such candidates are dropped and only the rest is compared in full.

Crowded lists are split: their vectors and the queries that probe them are dealt
into blocks, and every pair of blocks is one bounded unit of work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexspark.plans.workspace import stored

# The centroids are fitted on about this many vectors, or this many a list if that is more; every vector is indexed.
FIT_ROWS = 20_000
FIT_ROWS_A_LIST = 8
# Numbers in one matrix of products between vectors and centroids.
PRODUCTS = 1 << 23
# The share of true neighbours that the probed lists must hold, measured on the sample with this many queries.
RECALL = 0.96
RECALL_QUERIES = 500
BLOCK = 4096
# Dimensions added at a time, and how many standard errors a candidate may lie beyond the known distance.
COLUMNS = 16
TOLERANCE = 2.1


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` of rows with an id and a vector that has a direction: not null or zero, without null or non-finite parts."""
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.where(F.col("id").isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0))


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, without overflow for very large or small parts."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def in_blocks(x: np.ndarray, others: int) -> Iterator[np.ndarray]:
    """``x`` in blocks of rows whose products with ``others`` vectors fit into one matrix."""
    step = max(1, PRODUCTS // others)
    return (x[i : i + step] for i in range(0, len(x), step))


def nearest_list(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([(b @ centres.T).argmax(axis=1) for b in in_blocks(x, len(centres))])


def centroids(x: np.ndarray, lists: int, rounds: int = 10, seed: int = 0) -> np.ndarray:
    """Unit centroids of unit vectors by k-means with cosines; empty ones are dropped."""
    centres = np.unique(x[np.random.default_rng(seed).choice(len(x), min(lists, len(x)), replace=False)], axis=0)
    for _ in range(rounds):
        own = nearest_list(x, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        centres = unit(sums[np.linalg.norm(sums, axis=1) > 1e-9])
    return centres


def lists_to_probe(x: np.ndarray, centres: np.ndarray, k: int, recall: float = RECALL, seed: int = 0) -> int:
    """The fewest nearest lists that hold ``recall`` of the ``k`` nearest neighbours within the sample ``x``.

    The measuring queries are drawn from all of ``x``, as its first rows may all lie in tight groups.
    """
    at = np.random.default_rng(seed).choice(len(x), min(RECALL_QUERIES, len(x)), replace=False)
    own_list, places = nearest_list(x, centres), []
    for some in in_blocks(at, max(len(x), len(centres))):
        near = x[some] @ x.T
        near[np.arange(len(some)), some] = -np.inf
        best = np.argsort(-near, axis=1)[:, : min(k, max(1, len(x) - 1))]
        place = np.argsort(np.argsort(-(x[some] @ centres.T), axis=1), axis=1)
        places.append(np.take_along_axis(place, own_list[best], axis=1))
    return 1 + int(np.quantile(np.concatenate(places), recall, method="higher"))


def scan(queries: np.ndarray, rows: np.ndarray, same: np.ndarray, ids: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """For each query the positions in ``rows`` that may be among its ``k`` nearest.

    All are unit vectors in the rotated space. ``same[i]`` is the id of query i,
    which is not compared with itself. The first rows give the distance to beat.
    """
    dims = rows.shape[1]
    for q, own in zip(queries, same):
        others = np.flatnonzero(ids != own)
        head, rest = others[: 8 * k], others[8 * k :]
        known = np.sort(((rows[head] - q) ** 2).sum(axis=1))
        limit = known[k - 1] if len(known) >= k else np.inf
        part = np.zeros(len(rest))
        for t in range(0, dims, COLUMNS):
            end = min(dims, t + COLUMNS)
            part = part + ((rows[rest, t:end] - q[t:end]) ** 2).sum(axis=1)
            slack = (1 + TOLERANCE / np.sqrt(end)) ** 2 if end < dims else 1.0
            near = part <= limit * end / dims * slack + 1e-9
            rest, part = rest[near], part[near]
        yield np.concatenate([head, rest])


def nearest(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding", recall: float = RECALL) -> DataFrame:
    """``query_id, rank, id, score``: for each query its ``k`` nearest other vectors found, by cosine.

    Rows without a usable vector or an id take no part, nor do vectors of
    another length than most. Equal scores are ranked by the smaller id. A
    repeated id counts once, with its best score. Queries with fewer than ``k``
    other vectors get all of those found.
    """
    rows = stored(usable(vectors, id_col, vector_col), "vectors")
    sizes = {r[0]: r[1] for r in rows.groupBy(F.size("vector")).count().collect()}
    if not sizes:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id", F.lit(0.0).alias("score")).limit(0)
    dims = max(sizes, key=lambda d: (sizes[d], d))
    rows = rows.where(F.size("vector") == dims)
    # As many lists as a list has vectors: both grow with the square root of the table.
    lists = max(1, int(sizes[dims] ** 0.5))
    fit_rows = max(FIT_ROWS, FIT_ROWS_A_LIST * lists)
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < F.lit(int(min(1.0, fit_rows / sizes[dims]) * (1 << 30)) + 1)
    sample = rows.where(share).select("vector").limit(2 * fit_rows).toArrow().column("vector").combine_chunks()
    sample = unit(matrix(sample, dims))
    centres = centroids(sample, lists)
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(dims, dims)))[0]
    probes = lists_to_probe(sample, centres, k, recall)
    id_type = rows.schema["id"].dataType.simpleString()

    def deal(count: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            step = max(1, PRODUCTS // len(centres))
            for b in (batch.slice(i, step) for batch in batches for i in range(0, len(batch), step)):
                if len(b):
                    near = unit(matrix(b.column("vector"), dims)) @ centres.T
                    own = np.argpartition(-near, count - 1, axis=1)[:, :count] if count < len(centres) else np.tile(np.arange(len(centres)), (len(b), 1))
                    at = pa.array(np.repeat(np.arange(len(b)), own.shape[1]))
                    yield pa.RecordBatch.from_arrays([b.column("id").take(at), b.column("vector").take(at), pa.array(own.ravel(), pa.int32())], names=["id", "vector", "list"])

        return run

    schema = f"id {id_type}, vector array<double>, list int"
    listed = stored(rows.mapInArrow(deal(1), schema), "listed-vectors")
    asked = rows.join(usable(queries, id_col, vector_col).select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    asked = stored(asked.mapInArrow(deal(probes), schema), "probes")
    blocks = lambda df, name: df.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))
    both = blocks(listed, "row_blocks").join(blocks(asked, "query_blocks"), "list")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each row once for every block of the other side; lists are few, so their block counts fit anywhere."""
        mine = F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        return df.join(F.broadcast(both), "list").select("id", "vector", "list", mine, every)

    def compare(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        found: list[tuple] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(candidates) and len(wanted):
            x, q = (matrix(t.column("vector").combine_chunks(), dims) for t in (candidates, wanted))
            ids, own = candidates.column("id").to_numpy(), wanted.column("id").to_numpy()
            norms = np.linalg.norm(x, axis=1)
            for i, near in enumerate(scan(unit(q) @ rotation, unit(x) @ rotation, own, ids, k)):
                score = x[near] @ q[i] / (norms[near] * np.linalg.norm(q[i]))
                best = np.lexsort((ids[near], -score))
                # A repeated id may stand before others, so keep k different ones.
                best = best[np.sort(np.unique(ids[near][best], return_index=True)[1])[:k]]
                found.append((np.full(len(best), own[i]), ids[near][best], score[best]))
        query, id_, score = (np.concatenate(c) for c in zip(*found))
        return pa.table({"query_id": query, "id": id_, "score": score})

    keys = ["list", "row_blocks", "query_blocks"]
    pairs = dealt(listed, "row_blocks", "query_blocks").groupBy(*keys).cogroup(dealt(asked, "query_blocks", "row_blocks").groupBy(*keys))
    found = pairs.applyInArrow(compare, f"query_id {id_type}, id {id_type}, score double")
    best = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
