from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lexspark.llm import sharding


def places(found, n, shards):
    """Checks sizes and slots; returns the shards of each text."""
    slots, texts = defaultdict(list), defaultdict(set)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        texts[r["text"]].add(r["shard"])
    sizes = [len(slots[s]) for s in range(shards)]
    assert sum(sizes) == n and max(sizes) - min(sizes) <= 1 and set(slots) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return texts


@pytest.mark.parametrize("together", [100_000, 50])
def test_even_shards_that_keep_equal_texts_together(spark, monkeypatch, together):
    monkeypatch.setattr(sharding, "NUMBERED_TOGETHER", together)
    # A third of all rows is one text; most others come in small groups.
    rows = [(i, "hot" if i % 3 == 0 else f"text {i // 7}" if i % 5 else f"single {i}", "x") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, slot string").repartition(3)
    texts = places(sharding.balanced_shards(docs, F.col("text"), 6).collect(), 1500, 6)
    groups = [t for t, n in Counter(t for _, t, _ in rows).items() if n > 1 and t != "hot"]
    assert sum(len(texts[t]) == 1 for t in groups) >= 0.95 * len(groups)


def test_groups_below_a_quarter_of_a_shard_are_not_split(spark, monkeypatch):
    monkeypatch.setattr(sharding, "NUMBERED_TOGETHER", 20)
    rows = [(i, f"text {i // 90}" if i < 540 else f"single {i}") for i in range(2400)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(3)
    texts = places(sharding.balanced_shards(docs, F.col("text"), 6).collect(), 2400, 6)
    assert [len(texts[f"text {i}"]) for i in range(6)] == [1] * 6


def test_nulls_repeated_rows_and_fewer_rows_than_shards(spark):
    docs = spark.createDataFrame([(None, None), (1, None), (2, "a"), (2, "a"), (3, "")], "doc_id int, text string")
    places(sharding.balanced_shards(docs, F.col("text"), 8).collect(), 5, 8)
    assert sharding.balanced_shards(docs.where("doc_id > 9"), F.col("text"), 8).collect() == []


def test_quotas_admit_swaps_and_free_room():
    admitted = {(a, b): share for a, b, share in sharding.quotas({(0, 1): 10, (1, 0): 4, (2, 1): 5}, {0: 20, 1: 18, 2: 20}, 20, 3)}
    assert admitted[1, 0] == 1.0
    assert abs(admitted[0, 1] * 10 + admitted[2, 1] * 5 - (4 + 2)) < 1e-9


def test_a_round_without_moves_does_not_end_the_gathering(spark):
    # Half of the asked moves are admitted. Group 2 is not drawn in the first round, but in the second.
    linked = spark.createDataFrame([(2, 0)] * 3 + [(2, 1)] * 2, "_group bigint, _shard int")
    assert {r["_shard"] for r in sharding.propagate(linked, 4, 2).collect()} == {0}


def test_columns_named_like_helpers_stay(spark):
    names = ["_group", "_shard", "c0", "a.b", "_lanes"]
    rows = [(i, i // 2, -i, f"t{i}", "x") for i in range(40)]
    found = sharding.balanced_shards(spark.createDataFrame(rows, names), F.col("_shard"), 4)
    assert found.columns == [*names, "shard", "slot"]
    assert sorted(tuple(r)[:5] for r in found.collect()) == rows


def test_gathering_goes_on_until_every_group_is_together(spark):
    # Each group starts in all of 12 shards, so it takes many rounds of swaps.
    linked = spark.createDataFrame([(g, s) for g in range(60) for s in range(12)], "_group bigint, _shard int").repartition(2)
    shards = {}
    for r in sharding.propagate(linked, 80, 12).collect():
        shards.setdefault(r["_group"], set()).add(r["_shard"])
    assert sum(len(s) == 1 for s in shards.values()) >= 55
