import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lexspark.llm import repeats


def by_counting(texts, length):
    """The kept bytes of each text, by counting every string of ``length`` bytes."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + length] for b in raw for i in range(len(b) - length + 1))
    kept = []
    for b in raw:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept.append(bytes(x for x, g in zip(b, gone) if not g))
    return kept


def made_up_texts(seed, length):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    some = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, base = some(80), some(200)
    texts = [None, "", some(3), "a" * 1000, "ab" * 300, "a" * length, "x" + "a" * (length - 1), passage, passage]
    for _ in range(15):
        edited = base.split(" ")
        for _ in range(rng.randint(0, 4)):
            edited[rng.randrange(len(edited))] = rng.choice(words)
        texts += [some(rng.randint(1, 200)), " ".join(edited), some(20) + base[100 : 100 + length // 2] + some(40) + passage]
        texts.append(some(rng.randint(0, 60)) + passage[rng.randint(0, 50) : rng.randint(200, 400)] + some(rng.randint(0, 60)))
    return texts


@pytest.mark.parametrize("seed, length", [(1, 200), (2, 100)])
def test_kept_bytes_equal_a_count_of_all_strings(spark, seed, length):
    texts = made_up_texts(seed, length)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id int, text string, part int").repartition(3)
    found = {r["doc_id"]: r for r in repeats.remove_repeats(docs, length=length, part_bytes=20_000).collect()}
    kept = by_counting(texts, length)
    assert [bytes(found[i]["repeats"]["kept"]) for i in range(len(texts))] == kept
    for i, t in enumerate(texts):
        own, raw = found[i]["repeats"], (t or "").encode()
        assert found[i]["text"] == t and found[i]["part"] == i
        assert own["n_bytes"] == len(raw) and own["n_removed"] == len(raw) - len(kept[i])
        rest, at = b"", 0
        for s in own["spans"]:
            assert at < s["start"] < s["end"] or at == s["start"] == 0
            rest, at = rest + raw[at : s["start"]], s["end"]
        assert rest + raw[at:] == kept[i]


def test_texts_without_their_repeats(spark):
    shared = "".join(chr(0xE0 + i % 30) for i in range(150))
    rows = [(1, "x" + shared + "tail"), (2, "y" + shared), (3, None), (4, "")]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id int, text string"), length=199)
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {1: "xtail", 2: "y", 3: None, 4: ""}


def test_no_rows_and_too_short_a_length(spark):
    none = spark.createDataFrame([], "doc_id int, text string")
    assert repeats.remove_repeats(none).collect() == []
    with pytest.raises(ValueError):
        repeats.remove_repeats(none, length=10)


def test_runs_that_differ_in_any_half_of_their_names_are_different():
    gram = np.array([7], np.uint64)
    for other in (5 << 32 | 2, 6 << 32 | 1):
        asked = [repeats._ask_mixed(part, gram, np.array([run], np.uint64), 1) for part, run in enumerate((5 << 32 | 1, other))]
        assert sorted(repeats.answer(pa.Table.from_batches(asked)).column("part").to_pylist()) == [0, 1]
