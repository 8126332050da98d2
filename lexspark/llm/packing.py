"""Packing token pieces into as few sequences of a fixed length as best-fit decreasing finds.

Best-fit decreasing takes the pieces from longest to shortest and puts each
into the open sequence with the least room that still holds it. Which pieces
share a sequence depends on the piece lengths alone, so the packing is planned
from the number of pieces of each length: at most ``max_tokens`` numbers,
however many pieces there are. The plan treats equal pieces and equally full
sequences together. Spark then numbers the pieces of each length, in parts of
bounded size, and looks up each piece's place in the plan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexspark.llm.parts import slices
from lexspark.llm.tokens import encoder, vocabulary_path
from lexspark.plans.workspace import stored

MAX_TOKENS = 1024
END_TOKEN = 2
# Text that a task turns into token ids at a time, about.
TEXT_BYTES = 1 << 20
# Pieces of one length that are numbered within one task, about.
NUMBERED_TOGETHER = 100_000
RUN_SCHEMA = "_length bigint, _first bigint, _last bigint, _each bigint, _sequence bigint, _used bigint"


def token_pieces(
    docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text", max_tokens: int = MAX_TOKENS, end_token: int = END_TOKEN
) -> DataFrame:
    """``id, piece, start, length, ids``: each text as token ids with ``end_token`` after them.

    A text of more than ``max_tokens`` ids is cut; its pieces are full except
    the first, which takes the remainder. ``ids`` holds little-endian unsigned
    32-bit numbers. A null text counts as empty and gives the end token alone.
    """
    path = vocabulary_path("byte_bpe_50k.json", tokenizer)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, piece int, start bigint, length bigint, ids binary"
    end = np.array([end_token], "<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(path)
        for b, _ in slices(batches, "text", TEXT_BYTES):
            row, piece, start, length, ids = [], [], [], [], []
            for i, text in enumerate(b.column("text")):
                own = np.concatenate([enc.encode_to_numpy(text.as_py() or "").astype("<u4", copy=False), end])
                cuts = [0, *range(len(own) % max_tokens or max_tokens, len(own) + 1, max_tokens)] if len(own) > max_tokens else [0, len(own)]
                for k, (a, z) in enumerate(zip(cuts, cuts[1:])):
                    row.append(i)
                    piece.append(k)
                    start.append(a)
                    length.append(z - a)
                    ids.append(own[a:z].tobytes())
            yield pa.RecordBatch.from_arrays(
                [b.column("id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                names=["id", "piece", "start", "length", "ids"],
            )

    return rows.mapInArrow(run, schema)


class OpenSequences:
    """Ranges of open sequences by the room left in them, with a segment tree over the amounts of room."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.leaves)
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int) -> None:
        at = room + self.leaves
        self.any[at] = bool(self.ranges[room])
        while at > 1:
            at //= 2
            self.any[at] = self.any[2 * at] or self.any[2 * at + 1]

    def put(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.ranges[room].append((first, count))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        got = self.ranges[room].pop()
        self._mark(room)
        return got

    def tightest(self, size: int) -> int | None:
        """The least room of at least ``size`` that some open sequence has."""
        at = size + self.leaves
        while not self.any[at]:
            while at & 1:  # a right child: its parent's subtree is done
                at //= 2
            if at == 0:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.any[2 * at] else 2 * at + 1
        return at - self.leaves


def best_fit_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over ``counts`` pieces of each length, as runs of equal pieces.

    A run ``(length, first, last, per_sequence, first_sequence, used)`` puts
    pieces ``first`` to ``last`` of that length, ``per_sequence`` at a time,
    into consecutive sequences that each hold ``used`` tokens before.
    """
    sequences, runs, opened = OpenSequences(capacity), [], 0
    for size in sorted(counts, reverse=True):
        done, left = 0, counts[size]
        while left:
            room = sequences.tightest(size)
            if room is None:
                new = -(-left // (capacity // size))
                sequences.put(capacity, opened, new)
                opened, room = opened + new, capacity
            first, count = sequences.take(room)
            each = min(left, room // size)
            filled = min(count, left // each)
            runs.append((size, done, done + filled * each - 1, each, first, capacity - room))
            sequences.put(room, first + filled, count - filled)
            sequences.put(room - each * size, first, filled)
            done, left = done + filled * each, left - filled * each
    return runs


def pack(pieces: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the piece's place in that sequence, gapless from 0.

    ``pieces`` needs ``id`` and ``length`` (1 to ``max_tokens``) and is read
    twice, so pass a stored table. Its other columns are kept. Repeated rows
    are packed one by one; no rows give no rows.
    """
    parts = 1 + pieces.count() // NUMBERED_TOGETHER
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64("id", "piece"), F.lit(parts)))
    counts = stored(dealt.groupBy("length", "_part").count(), "piece-lengths")
    totals = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("count")).collect()}
    plan = pieces.sparkSession.createDataFrame(best_fit_runs(totals, max_tokens), RUN_SCHEMA)
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("length", "_part").orderBy("id", "piece")) - 1
    numbered = dealt.withColumn("_number", number).join(first, ["length", "_part"]).withColumn("_number", F.col("_number") + F.col("_before"))
    # The plan has a few runs for each length, whatever the number of pieces.
    placed = numbered.join(F.broadcast(plan), (F.col("length") == F.col("_length")) & F.col("_number").between(F.col("_first"), F.col("_last")))
    nth = F.col("_number") - F.col("_first")
    return placed.select(
        *pieces.columns,
        (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
        (F.col("_used") + nth % F.col("_each") * F.col("length")).alias("offset"),
    )
