"""Removal of long passages that occur more than once in a corpus.

A byte goes if a string of ``length`` bytes around it also starts anywhere else,
in another text or the same one. Suffix sorting finds such strings by putting
suffixes into buckets by their first bytes and refining each bucket by the
buckets of the positions further on. This module refines buckets the same way:

- The bucket identifier of a string is a 64-bit name. The name of 16 bytes is
  made from the names of two 8-byte strings, the second one found 8 bytes later,
  and so on: each round reuses the identifiers of the round before and doubles
  the length. Identifiers are equal for equal strings everywhere, so a
  refinement needs no shuffle.
- First come buckets of ``GRAM`` bytes. Every string of ``length`` bytes is
  represented by its ``GRAM``-byte substring with the smallest name, so equal
  strings share it and neighbouring strings mostly do too. Neighbours with one
  representative form a run. Runs whose bucket has no other member are unique
  and are dropped.
- A run that occurs elsewhere as a whole is repeated as a whole. Only in a bucket
  with different runs is each string of ``length`` bytes given its own bucket,
  once for every different run.

Questions and answers between texts travel as described in ``parts``. Two
different strings get one name with a chance of about 1 in 2**64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from lexspark.llm.memory import spare_memory
from lexspark.llm.parts import BUCKET_BYTES, PART_BYTES, bucket_count, bucket_cuts, in_parts, unpacked
from lexspark.plans.workspace import stored

LENGTH = 200
GRAM = 64
# Short texts are handled together, in blocks of about this many bytes.
BLOCK_BYTES = 1 << 17
# The low bits of a packed name hold its position in the block, so a block has fewer than 2**28 bytes or one text.
POSITION = np.uint64((1 << 28) - 1)

ASK = "part bigint, kind string, bucket int, names binary, hints binary, twice binary"
ANSWER = "part bigint, kind string, names binary"
KINDS = ["repeated", "elsewhere", "mixed", "string"]


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One name for two in a row."""
    z = a * np.uint64(0x9E3779B97F4A7C15) + b
    z ^= z >> np.uint64(32)
    z *= np.uint64(0xD6E8FEB86659FD93)
    z ^= z >> np.uint64(32)
    return z


def gram_names(raw: bytes) -> np.ndarray:
    """The name of the ``GRAM`` bytes that start at each byte (zeros follow the end)."""
    names = np.ndarray(len(raw) + GRAM, "<u8", raw + bytes(GRAM + 8), strides=(1,)).copy()
    span = 8
    while span < GRAM:
        names = joined(names[:-span], names[span:])
        span *= 2
    return names[: len(raw)]


def span_names(names: np.ndarray, start: np.ndarray, end: np.ndarray, longest: int) -> np.ndarray:
    """Names of the strings from ``start`` to ``end``, of ``GRAM`` to ``longest`` bytes, made from the gram names inside."""
    z = (end - start).astype(np.uint64)
    for k in range(-(-longest // GRAM)):
        z = joined(z, names[np.minimum(start + k * GRAM, end - GRAM)])
    return z


def smallest_at(names: np.ndarray, width: int) -> np.ndarray:
    """The position of the smallest of each ``width`` names in a row, the first one if equal."""
    low = (names & ~POSITION) | np.arange(len(names), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if width > span:
        low = np.minimum(low[: span - width], low[width - span :])
    return (low & POSITION).astype(np.int64)


class Block(NamedTuple):
    """Texts in a row. Run i has the strings that start at ``low[i]`` to ``high[i]``."""

    raw: bytes
    ends: list[int]
    names: np.ndarray
    low: np.ndarray
    high: np.ndarray
    gram: np.ndarray
    run: np.ndarray


def blocks(texts: list[bytes], length: int) -> Iterator[Block]:
    at = 0
    while at < len(texts):
        size, end = len(texts[at]), at + 1
        while end < len(texts) and size + len(texts[end]) <= BLOCK_BYTES:
            size, end = size + len(texts[end]), end + 1
        raw, ends = b"".join(texts[at:end]), np.cumsum([len(t) for t in texts[at:end]]).tolist()
        begins = [0, *ends[:-1]]
        starts = np.concatenate([np.arange(b, max(b, e - length + 1)) for b, e in zip(begins, ends)])
        none = np.zeros(0, np.int64)
        if len(starts):
            names = gram_names(raw)
            first = smallest_at(names, length - GRAM + 1)[starts]
            new = np.flatnonzero(np.r_[True, first[1:] != first[:-1]])
            low, high = starts[new], starts[np.r_[new[1:], len(starts)] - 1]
            run = span_names(names, low, high + length, 2 * length - GRAM)
            yield Block(raw, ends, names, low, high, names[first[new]], run)
        else:
            yield Block(raw, ends, none.astype(np.uint64), none, none, none.astype(np.uint64), none.astype(np.uint64))
        at = end


def within(values: np.ndarray, sorted_set: np.ndarray) -> np.ndarray:
    if not len(sorted_set):
        return np.zeros(len(values), bool)
    return sorted_set[np.minimum(np.searchsorted(sorted_set, values), len(sorted_set) - 1)] == values


def _texts(data: bytes, text_col: str) -> tuple[pa.Table, list[bytes]]:
    spare_memory()
    rows = unpacked(data)
    return rows, [t or b"" for t in rows.column(text_col).cast(pa.binary()).to_pylist()]


def _questions(part: int, kind: str, names: np.ndarray, hints: np.ndarray, twice: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Rows of ``ASK`` for sorted distinct ``names``."""
    cuts = list(bucket_cuts(names, buckets))
    columns = {"names": names, "hints": hints, "twice": twice}
    return pa.RecordBatch.from_arrays(
        [pa.array([part] * len(cuts), pa.int64()), pa.array([kind] * len(cuts), pa.string()), pa.array([b for b, _, _ in cuts], pa.int32())]
        + [pa.array([c[a:z].tobytes() for _, a, z in cuts], pa.binary()) for c in columns.values()],
        names=["part", "kind", "bucket", *columns],
    )


def _ask_count(part: int, kind: str, names: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Does each of these names occur twice? They may repeat."""
    names, count = np.unique(names, return_counts=True)
    return _questions(part, kind, names, np.zeros(0, np.uint64), count > 1, buckets)


def _ask_mixed(part: int, grams: np.ndarray, runs: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Does each of these grams represent different runs? The hint is the name of one of its runs."""
    order = np.lexsort((runs, grams))
    grams, runs = grams[order], runs[order]
    first = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]]) if len(grams) else np.zeros(0, int)
    last = np.r_[first[1:], len(grams)] - 1 if len(grams) else first
    return _questions(part, "mixed", grams[first], runs[first], runs[first] != runs[last], buckets)


def answer(asked: pa.Table) -> pa.Table:
    """Rows of ``ANSWER`` for the questions of one kind that meet in one bucket.

    ``repeated`` and ``string`` list a part's names that occur at least twice.
    ``elsewhere`` lists those of them that another part stands for; the part
    with the smallest number stands for all. ``mixed`` lists a part's grams
    with different runs.
    """
    spare_memory()
    if not len(asked):
        return pa.table({"part": pa.array([], pa.int64()), "kind": pa.array([], pa.string()), "names": pa.array([], pa.binary())})
    column = lambda c, kind: np.concatenate([np.frombuffer(x, kind) for x in asked.column(c).to_pylist()])
    kind, sizes = asked.column("kind")[0].as_py(), [len(x) // 8 for x in asked.column("names").to_pylist()]
    part = np.repeat(asked.column("part").to_numpy(), sizes)
    names, twice = column("names", np.uint64), column("twice", bool)
    order = np.lexsort((part, names))
    names, twice, part = names[order], twice[order], part[order]
    first = np.r_[True, names[1:] != names[:-1]]
    start, at = np.flatnonzero(first), np.cumsum(first) - 1
    if kind == "mixed":
        hints = column("hints", np.uint64)[order]
        found = np.logical_or.reduceat(twice | (hints != hints[start][at]), start)[at]
        answers = [(kind, found)]
    else:
        found = np.logical_or.reduceat(twice | ~first, start)[at]
        answers = [(kind, found), ("elsewhere", found & ~first)][: 1 + (kind == "repeated")]
    out = []
    for kind, chosen in answers:
        p, n = part[chosen], names[chosen]
        by_part = np.argsort(p, kind="stable")
        p, n = p[by_part], n[by_part]
        cuts = np.flatnonzero(np.r_[True, p[1:] != p[:-1]]).tolist() if len(p) else []
        out += [(int(p[a]), kind, n[a:z].tobytes()) for a, z in zip(cuts, [*cuts[1:], len(p)])]
    cols = list(zip(*out)) or [(), (), ()]
    return pa.table({"part": pa.array(cols[0], pa.int64()), "kind": pa.array(cols[1], pa.string()), "names": pa.array(cols[2], pa.binary())})


def _answers(table: pa.Table) -> dict[str, np.ndarray]:
    """The sorted names of each kind of answer that a part got."""
    got: dict[str, list[np.ndarray]] = {k: [np.zeros(0, np.uint64)] for k in KINDS}
    for kind, names in zip(table.column("kind").to_pylist(), table.column("names").to_pylist()):
        got[kind].append(np.frombuffer(names, np.uint64))
    return {k: np.sort(np.concatenate(v)) for k, v in got.items()}


def _single_strings(b: Block, got: dict[str, np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and name of every string that needs a bucket of its own: its gram has different runs, and no other part stands for its run."""
    chosen = np.flatnonzero(within(b.gram, got["mixed"]) & ~within(b.run, got["elsewhere"]))
    starts = np.concatenate([np.zeros(0, np.int64), *(np.arange(b.low[i], b.high[i] + 1) for i in chosen)])
    return starts, span_names(b.names, starts, starts + length, length) if len(starts) else np.zeros(0, np.uint64)


def _removed(b: Block, got: dict[str, np.ndarray], length: int) -> np.ndarray | None:
    """Which bytes of the block lie in a repeated string; None if none does."""
    whole = within(b.run, got["repeated"])
    starts, names = _single_strings(b, got, length)
    starts = starts[within(names, got["string"])]
    if not whole.any() and not len(starts):
        return None
    step = np.zeros(len(b.raw) + 1, np.int32)
    step[b.low[whole]] += 1
    step[b.high[whole] + length] -= 1
    step[starts] += 1
    step[starts + length] -= 1
    return np.cumsum(step[:-1]) > 0


def remove_repeats(
    docs: DataFrame, text_col: str = "text", length: int = LENGTH, into: str = "repeats", part_bytes: int = PART_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """``docs`` with the struct ``into``: ``n_bytes, n_removed, spans, kept``.

    ``spans`` lists the removed byte ranges (``start`` included, ``end`` not),
    ``kept`` holds the other bytes. All rows and columns stay as they are. A
    null text counts as empty; a text shorter than ``length`` bytes keeps all.
    Of a text that occurs twice and is long enough, nothing is kept in either
    place. ``length`` is at least ``GRAM``. Smaller parts and buckets need less
    memory and more questions; they change no result.
    """
    if length < GRAM:
        raise ValueError(f"length must be at least {GRAM}")
    parts = in_parts(docs, text_col, part_bytes)
    buckets = bucket_count(parts, bucket_bytes)

    def ask_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data in zip(batch.column("part").to_pylist(), batch.column("rows")):
                found = [(b.gram, b.run) for b in blocks(_texts(data.as_py(), text_col)[1], length)]
                grams, runs = (np.concatenate(x) for x in zip(*found))
                del found
                yield _ask_count(part, "repeated", runs, buckets)
                yield _ask_mixed(part, grams, runs, buckets)
        # The worker stays for the next stage.
        spare_memory()

    asked = parts.select("part", "rows").mapInArrow(ask_runs, ASK)
    runs = stored(asked.groupBy("kind", "bucket").applyInArrow(answer, ANSWER), "repeated-runs")

    def ask_strings(rows: pa.Table, answers: pa.Table) -> pa.Table:
        got = _answers(answers)
        names = [_single_strings(b, got, length)[1] for b in blocks(_texts(rows.column("rows")[0].as_py(), text_col)[1], length)]
        return pa.Table.from_batches([_ask_count(rows.column("part")[0].as_py(), "string", np.concatenate(names), buckets)])

    to_compare = runs.where("kind <> 'repeated'")
    asked = parts.select("part", "rows").groupBy("part").cogroup(to_compare.groupBy("part")).applyInArrow(ask_strings, ASK)
    strings = asked.groupBy("bucket").applyInArrow(answer, ANSWER)
    result = pa.struct(
        [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())]
    )

    def finish(rows: pa.Table, answers: pa.Table) -> pa.Table:
        got = _answers(answers)
        table, texts = _texts(rows.column("rows")[0].as_py(), text_col)
        out = []
        for b in blocks(texts, length):
            gone = _removed(b, got, length)
            for start, end in zip([0, *b.ends[:-1]], b.ends):
                if gone is None or not gone[start:end].any():
                    out.append((end - start, 0, [], b.raw[start:end]))
                    continue
                own = gone[start:end]
                edges = np.flatnonzero(np.diff(np.r_[False, own, False].astype(np.int8))).reshape(-1, 2)
                kept = np.frombuffer(b.raw, np.uint8)[start:end][~own].tobytes()
                out.append((end - start, int(own.sum()), [{"start": s, "end": e} for s, e in edges.tolist()], kept))
        columns = [pa.array(c, f.type) for c, f in zip(zip(*out), result)]
        return table.append_column(into, pa.StructArray.from_arrays(columns, fields=list(result)))

    schema = StructType([*docs.schema.fields, StructField(into, from_arrow_type(result))])
    return parts.select("part", "rows").groupBy("part").cogroup(runs.unionByName(strings).groupBy("part")).applyInArrow(finish, schema)


def without_repeats(docs: DataFrame, text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` with the repeated passages cut from ``text_col``; null texts stay null.

    Where a cut went through a character, the rest of that character goes too.
    """

    @F.arrow_udf("string")
    def whole_characters(kept: pa.Array) -> pa.Array:
        spare_memory()
        return pa.array([k.as_py().decode(errors="ignore") for k in kept], pa.string())

    # Each text is held beside what is kept of it, and earlier steps may have filled the executors.
    found = remove_repeats(docs, text_col, length, "_repeats", PART_BYTES // 2, BUCKET_BYTES // 4)
    text = F.when(F.col("_repeats.n_removed") > 0, whole_characters(F.col("_repeats.kept"))).otherwise(F.col(text_col))
    return found.withColumn(text_col, text).drop("_repeats")
