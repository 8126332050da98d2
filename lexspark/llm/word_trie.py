"""BPE encoding by a walk over the trie of distinct words, and decoding.

The last token of an encoded word depends only on the word's bytes up to there,
and what precedes that token is encoded as if it stood alone. So one token per
trie node, the last one of the prefix that the node stands for, describes the
encodings of all words. In byte order the distinct words are the trie's leaves
as a depth-first walk meets them: the walk keeps the last tokens along the path
to the current word, and goes on from the point where the next word branches
off. A prefix that many words share is thus encoded once.

Every task does this for the words of the texts it reads, a few megabytes at a
time. Nothing is shuffled, and memory doesn't grow with the corpus.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from lexspark.llm.bpe import WORDS, Numbers, gathered
from lexspark.llm.memory import spare_memory
from lexspark.llm.parts import PART_BYTES, slices
from lexspark.llm.tokens import SPLIT_PATTERN, printable_bytes, vocabulary_path

# What the walk can follow: a plain byte-level tokenizer file.
PLAIN_PARTS = {"normalizer": None, "post_processor": None}
PLAIN_MODEL = {"dropout": None, "unk_token": None, "continuing_subword_prefix": None, "end_of_word_suffix": None, "byte_fallback": False, "ignore_merges": False}
PAIRS_KEPT = 1 << 20
# Splits a text exactly as tokenizers does, but takes three times as long as WORDS.
LIBRARY_WORDS = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")


class Vocabulary:
    """Tokens, merges and special tokens of a ``tokenizers`` file with a byte-level BPE model."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, added = spec["model"], spec["added_tokens"]
        odd = [k for k, v in PLAIN_PARTS.items() if spec.get(k) != v] + [k for k, v in PLAIN_MODEL.items() if (model.get(k) or None) != (v or None)]
        odd += ["pre_tokenizer"] * (spec["pre_tokenizer"].get("type") != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"])
        odd += ["added_tokens"] * any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)
        if odd:
            raise ValueError(f"{path}: not a plain byte-level BPE tokenizer ({', '.join(odd)})")
        self.special = {t["content"]: t["id"] for t in added}
        byte_of = printable_bytes()
        ids = model["vocab"]
        self.bytes_of = {i: bytes(byte_of[c] for c in token) for token, i in ids.items() if token not in self.special}
        self.bytes_of |= {i: content.encode() for content, i in self.special.items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        # For each token the number of its merge, and the two tokens that it joins; single bytes have none.
        self.rank = dict.fromkeys(self.bytes_of, -1)
        self.parts: dict[int, tuple[int, int]] = {}
        self.joined: dict[tuple[int, int], int] = {}
        for k, (a, b) in enumerate(merges):
            token, pair = ids[a + b], (ids[a], ids[b])
            if token in self.parts:
                raise ValueError(f"{path}: two merges give the token {a + b!r}")
            self.rank[token], self.parts[token], self.joined[pair] = k, pair, k
        whole = {i for i, t in self.bytes_of.items() if len(t) == 1}
        for token, (a, b) in self.parts.items():
            if a in whole and b in whole and self._apart(a, b, self.rank[token]):
                whole.add(token)
        # Every ending of a token, with the token that it is itself, if any.
        self.endings: dict[bytes, int | None] = {}
        for i in whole:
            own = self.bytes_of[i]
            for k in range(1, len(own)):
                self.endings.setdefault(own[k:], None)
            self.endings[own] = i
        self.stay_apart = lru_cache(PAIRS_KEPT)(self._apart)

    def _apart(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether the bytes of two tokens, put together, are merged into just these two before merge number ``before``.

        The tokens' own merges are undone, newest first. The two would have grown
        together if the tokens that touch at any time had a merge of their own
        that came before the merge just undone; of equal merges the left one
        comes first.
        """
        while True:
            if self.joined.get((left, right), before) < before:
                return False
            if self.rank[left] > self.rank[right]:
                before, left = self.rank[left], self.parts[left][1]
            elif self.rank[right] >= 0:
                before, right = self.rank[right] + 1, self.parts[right][0]
            else:
                return True

    def last_token(self, word: bytes, end: int, last: list[int]) -> int:
        """The last token of ``word[:end]``; ``last[k]`` is that of ``word[:k]`` for every smaller k."""
        for start in range(end - 1, -1, -1):
            token = self.endings.get(word[start:end], -1)
            if token == -1:
                break
            if token is not None and (start == 0 or self.stay_apart(last[start], token)):
                return token
        raise ValueError(f"no token of the vocabulary ends {word[:end]!r}")

    def encode(self, words: list[bytes]) -> Iterator[tuple[int, list[int]]]:
        """The place of each word in ``words`` and its token ids, in the order of the walk."""
        before, last = b"", [0]
        for place in sorted(range(len(words)), key=words.__getitem__):
            word = words[place]
            del last[len(commonprefix((before, word))) + 1 :]
            for end in range(len(last), len(word) + 1):
                last.append(self.last_token(word, end, last))
            before, at, ids = word, len(word), []
            while at:
                ids.append(last[at])
                at -= len(self.bytes_of[last[at]])
            yield place, ids[::-1]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def has_new_characters(text: str) -> bool:
    """Whether this Python's Unicode table lacks a character of ``text``; on others, all tables agree what is a letter."""
    return any(unicodedata.category(c) == "Cn" for c in set(text))


def words_of(text: str, special: re.Pattern | None) -> list[str]:
    """The words of a text in order; special tokens are words of their own."""
    found = []
    for k, piece in enumerate(special.split(text) if special else [text]):
        if k % 2:
            found.append(piece)
        elif not piece.isascii() and has_new_characters(piece):
            found += [word for word, _ in LIBRARY_WORDS.pre_tokenize_str(piece)]
        else:
            found += WORDS.findall(piece)
    return found


def encode(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text", part_bytes: int = 2 * PART_BYTES) -> DataFrame:
    """``id, ids`` for every row: the token ids of the whole text, as little-endian unsigned 32-bit numbers.

    ``tokenizer`` is a ``tokenizers`` file with a byte-level BPE model. A special
    token's string in a text gives that token, as the library has it. A null
    text counts as empty and has no ids. Repeated rows and null row ids are
    kept; no rows give no rows.
    """
    path = vocabulary_path("byte_bpe_50k.json", tokenizer)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(path)
        longest_first = sorted(known.special, key=len, reverse=True)
        special = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None
        for own, _ in slices(batches, "text", part_bytes):
            numbers = Numbers()
            found = [np.fromiter(map(numbers.__getitem__, words_of(t.as_py() or "", special)), np.int64) for t in own.column("text")]
            listed = list(numbers)
            numbers.clear()
            ids: list[list[int]] = [[known.special[w]] if w in known.special else [] for w in listed]
            ordinary = [i for i, e in enumerate(ids) if not e]
            for place, e in known.encode([listed[i].encode() for i in ordinary]):
                ids[ordinary[place]] = e
            length = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter((t for e in ids for t in e), "<u4", int(length.sum()))
            start = np.cumsum(length) - length
            encoded = pa.array([gathered(flat, start, length, f) for f in found], pa.binary())
            yield pa.RecordBatch.from_arrays([own.column("id"), encoded], names=["id", "ids"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, tokenizer: str | None = None, ids_col: str = "ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with the column ``into``: the text that the ids of each row stand for, special tokens included.

    Bytes that are no UTF-8 become U+FFFD. Null ids give null. An id that the
    vocabulary lacks is an error.
    """
    path = vocabulary_path("byte_bpe_50k.json", tokenizer)

    @F.arrow_udf("string")
    def decoded(column: pa.Array) -> pa.Array:
        spare_memory()
        token = vocabulary(path).bytes_of
        try:
            return pa.array(
                [b"".join(map(token.__getitem__, np.frombuffer(x.as_py(), "<u4").tolist())).decode(errors="replace") if x.is_valid else None for x in column],
                pa.string(),
            )
        except KeyError as missing:
            raise ValueError(f"id {missing} is not in the vocabulary") from None

    return encoded.withColumn(into, decoded(F.col(ids_col)))
