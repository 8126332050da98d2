"""Rows of the corpus jobs compared with plain Python over a small table made up for the test."""

import hashlib
import os
import random
import re
import struct
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers
import xxhash

from lexspark.llm import jobs


def made_up_texts():
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 8))) for _ in range(200)]
    some = lambda n: " ".join(rng.choice(words) for _ in range(n))
    long, passage = some(300), some(60)
    near = long.split(" ")
    near[7] = "changed"
    return [None, "", " \n", "One two", long, long, long.upper(), " ".join(near), some(30) + passage, passage + some(20), "x" * 450, "日本語 text 🙂\n" * 3]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def folder(texts, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    pq.write_table(pa.table({"doc_id": pa.array(range(3, 3 + len(texts)), pa.int64()), "text": pa.array(texts, pa.string())}), path / "documents.parquet")
    return str(path)


def rows(found, *columns):
    """``{doc_id: columns}``; every document has one row."""
    collected = found.select("doc_id", *columns).collect()
    by_id = {r[0]: tuple(r)[1:] for r in collected}
    assert len(by_id) == len(collected)
    return by_id


def sha(data):
    return hashlib.sha256(data).hexdigest()


def test_near_duplicate_groups(spark, folder, texts):
    prints = {}
    for i, text in enumerate(texts, 3):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    wanted = {i: (f"{p:016x}", group[i]) for i, p in prints.items()}
    assert rows(jobs.near_duplicate_groups(spark, folder), "fingerprint", "component_id") == wanted


def test_repeated_passages(spark, folder, texts):
    raw = {i: (t or "").encode() for i, t in enumerate(texts, 3)}
    seen = Counter(b[k : k + 200] for b in raw.values() for k in range(len(b) - 199))
    wanted = {}
    for i, b in raw.items():
        gone = bytearray(len(b))
        for k in range(len(b) - 199):
            if seen[b[k : k + 200]] > 1:
                gone[k : k + 200] = b"\1" * 200
        wanted[i] = (len(b), sum(gone), len(re.findall(b"\1+", gone)), sha(bytes(x for x, g in zip(b, gone) if not g)))
    assert rows(jobs.repeated_passages(spark, folder), "n_bytes", "n_removed", "n_spans", "kept_sha256") == wanted


def test_tokenizer_round_trip(spark, folder, texts):
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    wanted = {}
    for i, text in enumerate(texts, 3):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        wanted[i] = (len(ids), sha(struct.pack(f"<{len(ids)}I", *ids)), sha(tokenizer.decode(ids, skip_special_tokens=False).encode()))
    assert rows(jobs.tokenizer_round_trip(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256") == wanted


def test_document_shards(spark, folder, texts):
    found = rows(jobs.document_shards(spark, folder), "size", "text_crc32", "law", "grown_shard", "shard", "slot")
    raw = {i: (t or "").encode() for i, t in enumerate(texts, 3)}
    assert {i: r[:4] for i, r in found.items()} == {i: (len(b) + 8, zlib.crc32(b), "rows", None) for i, b in raw.items()}
    # There are fewer documents than shards, so each has a shard of its own.
    assert len({r[4] for r in found.values()}) == len(texts) and {r[5] for r in found.values()} == {0}
