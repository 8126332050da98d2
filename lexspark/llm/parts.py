"""Documents in parts: bounded batches of rows that put questions to the whole corpus.

Some operators must know for each piece of a text how the rest of the corpus
uses it. Exploding every piece into a row of its own would move many times the
size of the texts. Instead the rows are stored once in parts of a few megabytes.
Each part asks once for every distinct piece it holds: all questions about one
piece meet in one bucket, which answers each part, and the part's rows then meet
their answers. A very common piece is asked for once per part, however often it
occurs, and the number of buckets follows the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexspark.llm.memory import spare_memory
from lexspark.plans.workspace import stored

PART_BYTES = 8 << 20
BUCKET_BYTES = 64 << 20


def packed(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as out:
        out.write_batch(rows)
    return sink.getvalue().to_pybytes()


def unpacked(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def slices(batches: Iterator[pa.RecordBatch], text_col: str, part_bytes: int = PART_BYTES) -> Iterator[tuple[pa.RecordBatch, int]]:
    """The rows of all ``batches`` in pieces of about ``part_bytes`` bytes of text, with that number; a longer text is alone."""
    held: list[pa.RecordBatch] = []
    size = 0
    whole = lambda: pa.Table.from_batches(held).combine_chunks().to_batches()[0]
    for b in batches:
        spare_memory()
        ends = np.cumsum(pc.fill_null(pc.binary_length(b.column(text_col)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at, before = 0, 0
        while at < len(ends):
            end = max(at + (not held), int(np.searchsorted(ends, before + part_bytes - size, "right")))
            if end > at:
                held.append(b.slice(at, end - at))
                size, before = size + int(ends[end - 1]) - before, int(ends[end - 1])
            if end < len(ends):
                yield whole(), size
                held, size = [], 0
            at = end
    if held:
        yield whole(), size
    held.clear()
    spare_memory()


def part_numbers() -> Iterator[int]:
    """Numbers that no other task of the same stage gives."""
    number = TaskContext.get().partitionId() << 32
    while True:
        yield number
        number += 1


def in_parts(docs: DataFrame, text_col: str = "text", part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` stored as ``part, n_bytes, rows``: whole rows, packed, with the bytes of text among them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = part_numbers()
        for rows, n_bytes in slices(batches, text_col, part_bytes):
            yield pa.RecordBatch.from_pydict({"part": [next(numbers)], "n_bytes": [n_bytes], "rows": [packed(rows)]})

    return stored(docs.mapInArrow(run, "part bigint, n_bytes bigint, rows binary"), "parts")


def bucket_count(parts: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> int:
    return 1 + (parts.agg(F.sum("n_bytes")).first()[0] or 0) // bucket_bytes


def bucket_cuts(sorted_names: np.ndarray, buckets: int) -> Iterator[tuple[int, int, int]]:
    """``bucket, start, end`` for each bucket that has some of the sorted 64-bit names; a bucket is a range of names."""
    own = (sorted_names >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]]) if len(own) else np.zeros(0, int)
    for a, z in zip(starts.tolist(), [*starts[1:].tolist(), len(own)]):
        yield int(own[a]), a, z
