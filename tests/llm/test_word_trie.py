import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from lexspark.llm import word_trie


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_texts():
    """Texts made up for the test: odd white space, special tokens, new and rare characters, long words."""
    rng = random.Random(2)
    texts = [None, "", " ", "a", " \n\n x", "don't  stop", "a <|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext", "x  <|endoftext|>  y", " " * 500 + "x"]
    texts += ["\x1c\x1d a\x85b  c", "日本語 テスト １２", "é" * 1000, "a" * 5000, "ab" * 3000, "՘࢏₏", "a\U000323b0b 1\U00010940", "�\x00\x7f", "é é"]
    pool = [chr(c) for c in [*range(1, 700), *range(0x2000, 0x2070), 0x3000, 0x661, 0x1F600, 0xFEFF]]
    texts += ["".join(rng.choice(pool) for _ in range(rng.randint(1, 300))) for _ in range(80)]
    texts += ["".join(rng.choice("aaabbehtnior '\n") for _ in range(300)) for _ in range(80)]
    return texts + ["same text"] * 3


def test_ids_and_decoded_text_equal_the_library(spark):
    library = Tokenizer.from_file(path())
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id int, text string, ids int").repartition(3)
    found = {r["id"]: r for r in word_trie.decode(word_trie.encode(docs, part_bytes=5000)).collect()}
    assert len(found) == len(texts)
    for i, t in enumerate(texts):
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == ids, t
        assert found[i]["decoded"] == library.decode(ids, skip_special_tokens=False) == (t or "")


def test_every_token_and_random_letters_encode_as_in_the_library():
    library, own = Tokenizer.from_file(path()), word_trie.vocabulary(path())
    rng = random.Random(3)
    words = {w for t in own.bytes_of.values() if re.fullmatch(rb" ?[a-zA-Z]+", t) for w in [t]}
    words |= {"".join(rng.choice("aeinorstlh") for _ in range(rng.randint(1, 30))).encode() for _ in range(20_000)}
    words = sorted(words, key=lambda w: hash(w))
    for place, ids in own.encode(words):
        assert ids == library.encode(words[place].decode(), add_special_tokens=False).ids


def test_a_shared_prefix_is_encoded_once(monkeypatch):
    own, calls = word_trie.vocabulary(path()), []
    last_token = own.last_token
    monkeypatch.setattr(own, "last_token", lambda word, end, last: calls.append(word[:end]) or last_token(word, end, last))
    list(own.encode([b"interest", b"internal", b"in", b"interested", b"intern"]))
    assert sorted(calls) == sorted({w[:k] for w in [b"interested", b"internal"] for k in range(1, len(w) + 1)})


def test_no_rows_null_ids_and_unknown_ids(spark):
    assert word_trie.encode(spark.createDataFrame([], "doc_id int, text string")).collect() == []
    rows = spark.createDataFrame([(None,), (bytearray(),), (bytearray(b"\xa2\x00\x00\x00"),)], "ids binary")
    # Token 0xa2 is a lone byte above 0x7f, so no character.
    assert [r["decoded"] for r in word_trie.decode(rows).collect()] == [None, "", "�"]
    with pytest.raises(Exception, match="not in the vocabulary"):
        word_trie.decode(spark.createDataFrame([(bytearray(b"\xff\xff\xff\x7f"),)], "ids binary")).collect()
