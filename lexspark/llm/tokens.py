"""Byte-level BPE vocabularies: reading their files and encoding texts inside Spark tasks."""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import tiktoken

# How byte-level BPE vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(name: str, path: str | None) -> str:
    """``path``, or the file ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def printable_bytes() -> dict[str, int]:
    """The byte behind each character of a JSON vocabulary, which writes every byte as a printable one.

    A byte that is a printable character stands for itself, the others for the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def read_ranks(path: str) -> dict[bytes, int]:
    """The bytes and id of every ordinary token in a ``.tiktoken`` rank file or a ``.json`` tokenizer file."""
    if path.endswith(".tiktoken"):
        with open(path, "rb") as f:
            return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"] for t in spec.get("added_tokens", []) if t.get("special")}
    byte_of = printable_bytes()
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    merged = [i if isinstance(i, list) else i.split(" ") for i in spec["model"]["merges"]]
    order = [spec["model"]["vocab"][a + b] for a, b in merged]
    if order != sorted(order):
        raise ValueError(f"{path}: ids do not follow the order of merges")
    return ranks


@lru_cache(maxsize=4)
def encoder(path: str) -> tiktoken.Encoding:
    """The encoder of a vocabulary file, built once per process; it knows no special tokens."""
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
