import random

import xxhash

from lexspark.llm import simhash


def plain_fingerprint(text):
    """The definition, one bit at a time."""
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_comparison(prints, most=3):
    """Smallest id reachable over pairs within ``most`` bits, by comparing all pairs."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= most and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def made_up_texts():
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefgÉ") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    texts = [None, "", " \n\t", "one", "One", "two words", "A b c d"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randint(100, 500))]
        texts += [" ".join(base), " ".join(base)]
        for _ in range(4):
            base = base.copy()
            base[rng.randrange(len(base))] = rng.choice(words)
            texts.append(" ".join(base))
    return texts


def test_groups_equal_a_comparison_of_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    found = {r["id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r["fingerprint"] % 2**64 for i, r in found.items()} == prints
    expected = groups_by_comparison(prints)
    assert {i: r["component"] for i, r in found.items()} == expected
    assert len(set(expected.values())) < len(texts) - 20


def test_split_cells_link_the_same_groups(spark):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    values = {centre}
    while len(values) < 300:
        values.add(rng.choice(sorted(values)) ^ 1 << rng.randrange(64))
    values |= {rng.getrandbits(64) for _ in range(50)}
    signed = [(v - 2**64 if v >> 63 else v,) for v in values]
    prints = spark.createDataFrame(signed, "fingerprint bigint")
    reach = {r["node"]: r["component"] for r in simhash.components(simhash.links(prints, block=20)).collect()}
    expected = groups_by_comparison({v: v % 2**64 for (v,) in signed})
    assert {v: reach.get(v, v) for (v,) in signed} == expected
    assert simhash.links(prints, block=20).count() < 20 * 20 * 300


def test_long_text_is_hashed_whole():
    words = [str(i) for i in range(100_000)]
    assert simhash.fingerprint(" ".join(words)) % 2**64 == plain_fingerprint(" ".join(words))


def test_one_row_of_each_group_stays(spark):
    long = " ".join(f"word{i}" for i in range(200))
    rows = [(5, long, 1), (3, long, 2), (3, long, 2), (None, long, 3), (7, None, 4), (8, "", 5), (9, "other text here", 6), (9, "not at all the same", 7)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, `a.fingerprint` int")
    kept = sorted(tuple(r) for r in simhash.one_of_each(docs).collect())
    assert kept == [(3, long, 2), (7, None, 4), (9, "not at all the same", 7), (9, "other text here", 6)]


def test_columns_named_like_helpers_stay(spark):
    docs = spark.createDataFrame([(1, "a b c", 5, 6, 7), (2, "a b c", 8, 9, 0)], "doc_id int, text string, _id int, _row int, _key int")
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [(1, "a b c", 5, 6, 7)]


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id int, text string")
    assert simhash.near_duplicates(none).collect() == []
    assert simhash.one_of_each(none).collect() == []
