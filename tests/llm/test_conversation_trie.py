import random
import re

import pytest
from pyspark.sql import functions as F

from lexspark.llm import conversation_trie as trie

TURNS = "conv_id long, turn int, role string, text string, depth int"


def plain_trie(sequences):
    """Every node and every conversation's end, found by listing all prefixes; ``sequences`` maps an id to its turns."""
    members = {}
    for c, turns in sequences.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    words = lambda p: len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
    nodes = {}
    for p, convs in members.items():
        beneath = [q for q in members if q[: len(p)] == p]
        leaf = [q for q in beneath if not any(len(r) == len(q) + 1 and r[: len(q)] == q for r in beneath)]
        nodes[min(convs), len(p)] = (
            min(members[p[:-1]]) if p else None, len(convs), sum(len(q) == len(p) + 1 for q in beneath), len(leaf),
            sum((len(members[q]) - 1) * words(q) for q in beneath),
        )
    return nodes, {c: (min(members[tuple(t)]), len(t)) for c, t in sequences.items()}


def found(spark, rows, ids):
    turns = trie.in_order(spark.createDataFrame(rows, TURNS))
    nodes, ends = trie.build_trie(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    nodes = [(tuple(r[:2]), tuple(r[2:])) for r in nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens").collect()]
    assert len(nodes) == len(dict(nodes))
    return dict(nodes), {r["conv_id"]: (r["end_conv_id"], r["depth"]) for r in ends.collect()}


@pytest.mark.parametrize("seed, longest", [(1, 1), (2, 3), (3, 11)])
def test_nodes_and_ends_equal_a_list_of_all_prefixes(spark, seed, longest):
    """Conversations made up for the test, with copies, common openings, nulls, repeated turn numbers and none at all."""
    rng = random.Random(seed)
    rows, ids = [], [*range(40), 99]
    for c in range(40):
        copy = rng.random() < 0.3
        own = random.Random(7) if copy else rng
        for t in range(own.randint(0, longest)):
            rows.append((c, None if t == 0 else t // 2 * 2, own.choice(["user", None]), own.choice(["a b", "", None, "c\x1cd  e", "ab"]), t))
    sequences = {c: [] for c in ids}
    for c, turn, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        sequences[c].append((role or "", text or ""))
    rng.shuffle(rows)
    assert found(spark, rows, ids) == plain_trie(sequences)


def test_without_turns_and_without_conversations(spark):
    assert found(spark, [], [5, 3]) == ({(3, 0): (None, 2, 0, 1, 0)}, {5: (3, 0), 3: (3, 0)})
    assert found(spark, [], []) == ({}, {})


def test_a_group_over_many_ranges_is_numbered_without_gaps(spark):
    one = spark.range(5000, numPartitions=7).select(F.lit(1).alias("conv_id"), F.lit(None).cast("int").alias("turn"), F.lit("user").alias("role"), F.lit("x").alias("text"))
    places = trie.in_order(one).agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()
    assert tuple(places) == (1, 5000, 5000)
