"""Byte-level BPE encoding that encodes each distinct word once, and decoding.

Texts are split into pre-tokens ("words"), and a word's ids do not depend on
its neighbours. Each part of the corpus keeps the positions of its words as
numbers into the part's own word list. The word lists meet in buckets of words,
where each distinct word of the corpus is encoded once. The ids go back to the
parts, which put them together by position. ``parts`` describes this exchange. A
frequent word travels once per part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexspark.llm.memory import spare_memory
from lexspark.llm.parts import BUCKET_BYTES, PART_BYTES, packed, part_numbers, slices, unpacked
from lexspark.llm.tokens import SPLIT_PATTERN, encoder, read_ranks, vocabulary_path
from lexspark.plans.workspace import stored

WORDS = regex.compile(SPLIT_PATTERN)
# Larger parts repeat fewer words.
ENCODE_PART_BYTES = 3 * PART_BYTES
LISTS = "kind string, part bigint, bucket int, rows binary, places binary, words binary"
REPLY = "part bigint, bucket int, words binary"


class Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def arrays(**columns: np.ndarray | bytes) -> bytes:
    """Arrays, packed in one row."""
    return packed(pa.RecordBatch.from_pydict({k: [v if isinstance(v, bytes) else v.tobytes()] for k, v in columns.items()}))


def array(data: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(data.column(column)[0].as_py(), kind)


def strings(joined: bytes, lengths: np.ndarray) -> pa.Array:
    offsets = np.r_[0, np.cumsum(lengths)].astype("<i8")
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(joined)])


def word_lists(part: int, ids: pa.Array, texts: pa.Array, buckets: int) -> Iterator[dict]:
    """One row with the part's texts as word numbers, and one row for each bucket of its distinct words.

    Words found once are listed in the order of the texts, so 0 is enough to
    say "the next of them"; the others are numbered from 1, most frequent first.
    """
    seen = Numbers()
    found = [np.fromiter(map(seen.__getitem__, WORDS.findall(t.as_py() or "")), np.uint32) for t in texts]
    flat = np.concatenate(found)
    count = np.bincount(flat, minlength=len(seen))
    order = np.argsort(-count, kind="stable")
    often = int((count > 1).sum())
    place = np.zeros(len(seen), np.uint32)
    place[order[:often]] = np.arange(1, often + 1)
    places = place[flat]
    every = [w.encode() for w in seen]
    listed = [every[i] for i in order]
    own = np.array([xxhash.xxh32_intdigest(w) % buckets for w in listed], "<u4")
    planes = {f"byte_{k}": (places >> np.uint32(8 * k)).astype(np.uint8) for k in range(4)}
    yield {
        "kind": "texts", "part": part, "rows": packed(pa.RecordBatch.from_arrays([ids], names=["id"])),
        "places": arrays(counts=np.array([len(f) for f in found], "<u4"), **planes), "words": arrays(buckets=own),
    }
    for bucket in np.unique(own).tolist():
        words = [listed[i] for i in np.flatnonzero(own == bucket)]
        yield {"kind": "words", "part": part, "bucket": bucket, "words": arrays(joined=b"".join(words), lengths=np.array([len(w) for w in words], "<u4"))}


def encode(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text", part_bytes: int = ENCODE_PART_BYTES) -> DataFrame:
    """``id, ids`` for every row: the token ids of the whole text, as little-endian unsigned 32-bit numbers.

    ``vocabulary`` is a rank or tokenizer file (see ``tokens``); special tokens
    in a text are ordinary text. A null text counts as empty and has no ids.
    Repeated rows and null row ids are kept.
    """
    path = vocabulary_path("byte_bpe_50k.tiktoken", vocabulary)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    buckets = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (BUCKET_BYTES // 2)
    types = {"kind": pa.string(), "part": pa.int64(), "bucket": pa.int32(), "rows": pa.binary(), "places": pa.binary(), "words": pa.binary()}

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = part_numbers()
        for own, _ in slices(batches, "text", part_bytes):
            for row in word_lists(next(numbers), own.column("id"), own.column("text"), buckets):
                yield pa.RecordBatch.from_arrays([pa.array([row.get(c)], t) for c, t in types.items()], names=list(types))

    lists = stored(rows.mapInArrow(split, LISTS), "word-lists", "kind")

    def encode_words(asked: pa.Table) -> pa.Table:
        spare_memory()
        lists = [unpacked(x) for x in asked.column("words").to_pylist()]
        words = pa.concat_arrays([strings(t.column("joined")[0].as_py(), array(t, "lengths", "<u4")) for t in lists]).dictionary_encode()
        enc = encoder(path)
        ids = pa.array([enc.encode_to_numpy(w.as_py().decode()).astype("<u4", copy=False).tobytes() for w in words.dictionary], pa.large_binary())
        answers, at = [], 0
        for t in lists:
            n = len(array(t, "lengths", "<u4"))
            own = ids.take(words.indices.slice(at, n))
            answers.append(arrays(joined=b"".join(own.to_pylist()), lengths=pc.binary_length(own).to_numpy().astype("<u4")))
            at += n
        return pa.table({"part": asked.column("part"), "bucket": asked.column("bucket"), "words": pa.array(answers, pa.binary())})

    answers = lists.where("kind = 'words'").select("part", "bucket", "words").groupBy("bucket").applyInArrow(encode_words, REPLY)

    def join_ids(texts: pa.Table, words: pa.Table) -> pa.Table:
        spare_memory()
        row = texts.to_pylist()[0]
        places, own = unpacked(row["places"]), array(unpacked(row["words"]), "buckets", "<u4")
        # Put the buckets' answers back into the order of the part's word list.
        answers = [unpacked(x["words"]) for x in sorted(words.to_pylist(), key=lambda x: x["bucket"])]
        ids = np.concatenate([np.zeros(0, "<u4"), *(array(t, "joined", "<u4") for t in answers)])
        length = np.concatenate([np.zeros(0, np.int64), *(array(t, "lengths", "<u4").astype(np.int64) // 4 for t in answers)])
        back = np.argsort(np.argsort(own, kind="stable"), kind="stable")
        start, length = (np.cumsum(length) - length)[back], length[back]
        flat = np.empty((len(places.column("byte_0")[0].as_py()), 4), np.uint8)
        for k in range(4):
            flat[:, k] = array(places, f"byte_{k}", np.uint8)
        flat = flat.view("<u4").ravel()
        once = np.flatnonzero(flat == 0)
        flat[once] = np.arange(len(own) - len(once) + 1, len(own) + 1)
        out, at = [], 0
        for n in array(places, "counts", "<u4").tolist():
            out.append(gathered(ids, start, length, flat[at : at + n] - 1))
            at += n
        return pa.table({"id": unpacked(row["rows"]).column("id"), "ids": pa.array(out, pa.binary())})

    texts = lists.where("kind = 'texts'").select("part", "rows", "places", "words").groupBy("part")
    schema = f"id {rows.schema['id'].dataType.simpleString()}, ids binary"
    return texts.cogroup(answers.groupBy("part")).applyInArrow(join_ids, schema)


def gathered(values: np.ndarray, start: np.ndarray, length: np.ndarray, at: np.ndarray) -> bytes:
    """The runs of ``values`` numbered ``at``, one after the other; run i begins at ``start[i]``."""
    n = length[at]
    before = np.cumsum(n) - n
    return values[np.repeat(start[at] - before, n) + np.arange(n.sum())].tobytes()


def decode(encoded: DataFrame, vocabulary: str | None = None, ids_col: str = "ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with the column ``into``: the bytes that the ids of each row stand for.

    The token table, of one row per vocabulary entry, is looked up inside each
    task. Null ids give null. An id that the vocabulary lacks is an error.
    """
    ranks = read_ranks(vocabulary_path("byte_bpe_50k.tiktoken", vocabulary))
    length = np.full(max(ranks.values()) + 1, -1, np.int64)
    length[list(ranks.values())] = [len(t) for t in ranks]
    missing = length < 0
    start = np.cumsum(np.maximum(length, 0)) - np.maximum(length, 0)
    joined = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)

    @F.arrow_udf("binary")
    def decoded(column: pa.Array) -> pa.Array:
        spare_memory()
        out = []
        for x in column:
            ids = np.frombuffer(x.as_py(), "<u4") if x.is_valid else None
            if ids is not None and len(ids) and (ids.max() >= len(length) or missing[ids].any()):
                raise ValueError("an id is not in the vocabulary")
            out.append(None if ids is None else gathered(joined, start, length, ids))
        return pa.array(out, pa.binary())

    return encoded.withColumn(into, decoded(F.col(ids_col)))
