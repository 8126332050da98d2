"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has 64 bits; two texts are linked when theirs differ in at most
``max_distance`` bits. To find those pairs without comparing all of them, each
fingerprint is mapped to its vector of bit counts per two-bit segment. One
differing bit changes one count by one, so the Manhattan distance between two
such vectors never exceeds the number of differing bits. The vectors are laid
on a grid: the segments form ``max_distance + 3`` groups, and two vectors within
``max_distance`` agree exactly on at least three of them. Each fingerprint
therefore joins one cell for every choice of three groups. Inside a cell, pairs
pass the Manhattan bound first and the exact bit comparison after it.

Texts with one fingerprint count once. A cell returns links that connect its
members, never all its pairs, and a crowded cell is split into blocks that are
compared two by two in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexspark.llm.memory import spare_memory
from lexspark.operators.components import components
from lexspark.plans.workspace import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
LOW_BITS = 0x5555555555555555
SEGMENTS = 32
# Fingerprints of one cell that are compared within one task.
BLOCK = 4096
# Shingle hashes whose bits are counted at once.
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as a signed 64-bit number; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Each run of ``shingle_words`` words (the whole text, if shorter) is hashed,
    repeats included. A bit is set if it is set in over half the hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    set_bits = np.zeros(64, np.int64)
    for start in range(0, n, HASHES_AT_ONCE):
        stop = min(n, start + HASHES_AT_ONCE)
        runs = zip(*(words[start + k : stop + k] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(r), HASH_SEED) for r in runs], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id, fingerprint`` (a signed 64-bit number) for every row; a null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            spare_memory()
            found = pa.array((fingerprint(t.as_py(), shingle_words) for t in b.column("text")), pa.int64())
            yield pa.RecordBatch.from_arrays([b.column("id"), found], names=["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint bigint")


def segment_counts(fp: Column) -> Column:
    """The bit count of every two-bit segment, each written as that many low bits of the segment.

    In this form the Manhattan distance of two vectors is the number of bits
    in which their codes differ.
    """
    high = F.shiftrightunsigned(fp, 1)
    either = fp.bitwiseOR(high).bitwiseAND(F.lit(LOW_BITS))
    both = fp.bitwiseAND(high).bitwiseAND(F.lit(LOW_BITS))
    return either.bitwiseOR(F.shiftleft(both, 1))


def grid_masks(max_distance: int = MAX_DISTANCE) -> list[int]:
    """Signed masks over the segment counts, one for each choice of three of the ``max_distance + 3`` groups."""
    groups = max_distance + 3
    bits = [sum(3 << 2 * s for s in range(g, SEGMENTS, groups)) for g in range(groups)]
    masks = (sum(c) for c in combinations(bits, 3))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked_within(fp: np.ndarray, counts: np.ndarray, cell: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (index pairs) that connect all members of each cell that lie within ``max_distance``, directly or in steps.

    ``cell`` is sorted. Members are compared at growing distance in the sorted
    order, all cells at once, and pairs that are already connected are skipped,
    so there are fewer links than members.
    """
    label = np.arange(len(fp))
    left, right = [], []
    at, lag = np.arange(len(fp)), 1
    while True:
        at = at[at + lag < len(fp)]
        at = at[cell[at] == cell[at + lag]]
        if not len(at):
            return np.array(left, np.int64), np.array(right, np.int64)
        near = at[np.bitwise_count(counts[at] ^ counts[at + lag]) <= max_distance]
        near = near[np.bitwise_count(fp[near] ^ fp[near + lag]) <= max_distance]
        near = near[label[near] != label[near + lag]]
        for i in near.tolist():
            a, b = i, i + lag
            while label[a] != a:
                a = label[a]
            while label[b] != b:
                b = label[b]
            if a != b:
                label[max(a, b)] = min(a, b)
                left.append(i)
                right.append(i + lag)
        while len(near) and (label[label] != label).any():
            label = label[label]
        lag += 1


def links(prints: DataFrame, max_distance: int = MAX_DISTANCE, block: int = BLOCK) -> DataFrame:
    """``src, dst``: pairs of fingerprints within ``max_distance`` bits that connect all such pairs.

    ``prints`` holds distinct fingerprints in column ``fingerprint``.
    """
    masked = [F.xxhash64(F.lit(k), F.col("counts").bitwiseAND(F.lit(m))) for k, m in enumerate(grid_masks(max_distance))]
    cells = prints.select("fingerprint", segment_counts(F.col("fingerprint")).alias("counts")).select(
        "fingerprint", F.explode(F.array(*masked)).alias("cell")
    )
    crowded = cells.groupBy("cell").count().where(F.col("count") > block)
    crowded = crowded.select("cell", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    # A member of block i of n goes to the n pairs of blocks that hold i.
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.xxhash64("cell", F.least(own, j), F.greatest(own, j)))
    dealt = cells.join(crowded, "cell", "left").select(
        "fingerprint", F.explode(F.when(F.col("blocks").isNull(), F.array("cell")).otherwise(pairs)).alias("cell")
    )

    def flush(cell: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
        high = fp >> np.uint64(1)
        low = np.uint64(LOW_BITS)
        counts = ((fp | high) & low) | ((fp & high & low) << np.uint64(1))
        a, b = linked_within(fp, counts, cell, max_distance)
        return pa.RecordBatch.from_arrays([pa.array(fp[a].view(np.int64)), pa.array(fp[b].view(np.int64))], names=["src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, fp = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            cell = np.concatenate([cell, batch.column("cell").to_numpy()])
            fp = np.concatenate([fp, batch.column("fingerprint").to_numpy().view(np.uint64)])
            if len(cell) and cell[0] != cell[-1]:  # all but the last cell are complete
                end = np.searchsorted(cell, cell[-1])
                yield flush(cell[:end], fp[:end])
                cell, fp = cell[end:], fp[end:]
        yield flush(cell, fp)

    return dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "src bigint, dst bigint")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``id, fingerprint, component``: every row with its SimHash and its group of near-duplicates.

    ``component`` is the smallest id that can be reached over links, the row's
    own included. Texts without words, null texts among them, have fingerprint 0
    and are linked like any others. Repeated rows stay; a null id keeps its row
    and its group takes the smallest id that is not null. No rows give no rows.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    reached = components(links(distinct, max_distance)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(reached, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("smallest"))
    found = grouped.join(smallest, "component").select("fingerprint", F.col("smallest").alias("component"))
    return prints.join(found, "fingerprint").select("id", "fingerprint", "component")


def one_of_each(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest id.

    A null id counts as the largest. Rows that share an id are told apart by
    their other values; of rows that are equal throughout, one stays.
    """
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"))
    # A name that no column has. One key column for both steps, so the texts are shuffled once.
    name = "_key" + "_" * max(map(len, docs.columns))
    found = near_duplicates(docs.select(key.alias(name), text_col), name, text_col, shingle_words, max_distance)
    chosen = found.where(F.col("id") == F.col("component")).select(F.col("id").alias(name))
    return docs.withColumn(name, key).join(chosen, name, "left_semi").dropDuplicates([name]).select(*(f"`{c}`" for c in docs.columns))
