import os
import random

import numpy as np
import pytest
import tiktoken

from lexspark.llm import bpe, tokens


def made_up_texts():
    rng = random.Random(1)
    texts = [None, "", " ", "a", " \n\n x", "don't  stop", "<|endoftext|>", " " * 500 + "x", "\x1c\x1d a\x85b  c", "日本語 テスト １２", "é" * 1000, "a" * 20_000]
    pool = [chr(c) for c in [*range(700), *range(0x2000, 0x2070), 0x3000, 0x661, 0x1F600, 0xFEFF]]
    texts += ["".join(rng.choice(pool) for _ in range(rng.randint(1, 300))) for _ in range(60)]
    return texts + ["".join(rng.choice(" '\n\tstredllvemA1!é") for _ in range(200)) for _ in range(30)] + ["same text"] * 3


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=tokens.read_ranks(path), special_tokens={})
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id int, text string, ids int").repartition(3)
    found = {r["id"]: r for r in bpe.decode(bpe.encode(docs, part_bytes=5000)).collect()}
    assert len(found) == len(texts)
    for i, t in enumerate(texts):
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == library.encode_ordinary(t or "")
        assert bytes(found[i]["decoded"]) == (t or "").encode()


def test_both_vocabulary_files_have_the_same_tokens():
    folder = os.environ["TOKENIZER_DIR"]
    assert tokens.read_ranks(os.path.join(folder, "byte_bpe_50k.json")) == tokens.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))


def test_no_rows_null_ids_and_unknown_ids(spark):
    assert bpe.encode(spark.createDataFrame([], "doc_id int, text string")).collect() == []
    rows = spark.createDataFrame([(None,), (bytearray(),)], "ids binary")
    assert [r["decoded"] for r in bpe.decode(rows).collect()] == [None, b""]
    with pytest.raises(Exception, match="not in the vocabulary"):
        bpe.decode(spark.createDataFrame([(bytearray(b"\xff\xff\xff\x7f"),)], "ids binary")).collect()
