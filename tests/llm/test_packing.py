import os
import random

import numpy as np
from tokenizers import Tokenizer

from lexspark.llm import packing


def one_by_one(lengths, capacity):
    """Best-fit decreasing, a piece at a time: how full the sequences are, sorted."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [(room, i) for i, room in enumerate(rooms) if room >= n]
        if fits:
            room, i = min(fits)
        else:
            i = len(rooms)
            rooms.append(capacity)
        rooms[i] -= n
    return sorted(capacity - room for room in rooms)


def test_plan_equals_packing_one_piece_at_a_time():
    rng = random.Random(2)
    for capacity in (1, 7, 64, 100):
        for size in (0, 1, 5, 300):
            lengths = [rng.randint(1, capacity) for _ in range(size)]
            counts = {n: lengths.count(n) for n in lengths}
            contents = {}
            for n, first, last, each, sequence, used in packing.best_fit_runs(counts, capacity):
                for k in range(last - first + 1):
                    held = contents.setdefault(sequence + k // each, [])
                    assert sum(held) == used + k % each * n
                    held.append(n)
            assert sorted(map(sum, contents.values())) == one_by_one(lengths, capacity)


def test_pieces_and_places(spark):
    # Made up: repeated words, an empty and a null text, a special token's string and a text of many pieces.
    texts = ["some words here", "some words here", "", None, "a <|endoftext|> b", "é́   １２", "many words " * 2000, " " * 5000]
    rows = [(i % 7, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, piece string")
    pieces = packing.token_pieces(docs, max_tokens=100)
    placed = packing.pack(pieces.checkpoint(), max_tokens=100).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    expected = sorted((i, tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, t, _ in rows)
    texts_found = {}
    for r in sorted(placed, key=lambda r: (r["id"], r["piece"])):
        assert r["length"] == len(r["ids"]) // 4 <= 100
        if r["piece"]:
            assert r["length"] == 100
        texts_found.setdefault((r["id"], r["piece"], r["start"]), []).append(np.frombuffer(r["ids"], "<u4").tolist())
    assert sum(r["length"] for r in placed) == sum(len(ids) for _, ids in expected)
    for i in range(1, 7):
        own = [ids[0] for (doc, _, _), ids in sorted(texts_found.items()) if doc == i]
        assert sum(own, []) == next(ids for doc, ids in expected if doc == i)
    sequences = {}
    for r in placed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))]
        assert sum(n for _, n in held) <= 100
    assert len(sequences) == len(one_by_one([r["length"] for r in placed], 100))


def test_numbering_in_parts_and_no_rows(spark, monkeypatch):
    monkeypatch.setattr(packing, "NUMBERED_TOGETHER", 10)
    pieces = spark.range(200).selectExpr("id", "0 piece", "id % 3 + 1 length").checkpoint()
    placed = packing.pack(pieces, 8).collect()
    assert len({(r["sequence_id"], r["offset"]) for r in placed}) == 200
    assert len({r["sequence_id"] for r in placed}) == -(-sum(r["length"] for r in placed) // 8)
    assert packing.pack(pieces.where("id < 0"), 8).collect() == []
