"""Dividing documents into equally large shards that keep linked documents together.

Documents with the same ``group`` are linked. Balanced label propagation starts
from shards by hash and repeats one round: every group looks for the shard with
room that holds most of its members, and the others ask to move there. Two shards always
exchange as many documents as both sides ask for; beyond that, a shard admits
newcomers only while it has room. Each move joins a document with more of its
group, so fewer links are cut after every round. Rounds go on until hardly any
document may still move.

Documents without links take no part in this. They fill the shards at the end,
together with the few documents by which a shard is over its even share.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexspark.plans.workspace import stored

SHARDS = 24
# Gathering is settled when a round would move less than this share of the linked documents.
SETTLED = 0.001
# Room above the even share while groups gather. What a shard then has too much moves on, group by group.
SLACK = 0.1
# Rows that are numbered within one task, about. A group of more rows is numbered in several tasks.
NUMBERED_TOGETHER = 100_000


def quotas(wanted: dict[tuple[int, int], int], rows: dict[int, int], room: int, shards: int) -> list[tuple[int, int, float]]:
    """``from, to, share``: the share of the moves from one shard to another that is admitted.

    ``wanted`` counts the moves asked for, ``rows`` the linked documents that
    each shard holds, and ``room`` is how many it should hold at most.
    """
    swaps = {(a, b): min(n, wanted.get((b, a), 0)) for (a, b), n in wanted.items()}
    more = dict.fromkeys(range(shards), 0)
    for (a, b), n in wanted.items():
        more[b] += n - swaps[a, b]
    free = {b: min(1.0, max(0.0, room - rows.get(b, 0)) / n) if n else 0.0 for b, n in more.items()}
    return [(a, b, (swaps[a, b] + (n - swaps[a, b]) * free[b]) / n) for (a, b), n in wanted.items()]


def propagate(linked: DataFrame, room: int, shards: int, settled: float = SETTLED) -> DataFrame:
    """``linked`` (with ``_group`` and ``_shard``) after rounds of moves.

    Members of a group that share a shard move together, to others of the group.
    So every move leaves a group in fewer shards, and moves run out. The last round
    is the one that expects to move under ``settled`` of the documents, or no group.
    """
    rows = dict(linked.groupBy("_shard").count().collect())
    for turn in count():
        held = linked.groupBy("_group", "_shard").count()
        has_room = F.col("_shard").isin([s for s in range(shards) if rows.get(s, 0) < room])
        best = held.groupBy("_group").agg(F.max_by("_shard", F.struct(has_room, "count", F.xxhash64("_group", "_shard"))).alias("_best"))
        asked = stored(linked.join(best, "_group"), "asked-moves")
        moves = asked.where("_shard <> _best").groupBy("_shard", "_best", "_group").count().groupBy("_shard", "_best")
        wanted = {(a, b): (n, groups) for a, b, n, groups in moves.agg(F.sum("count"), F.count(F.lit(1))).collect()}
        shares = quotas({pair: n for pair, (n, _) in wanted.items()}, rows, room, shards)
        documents, groups = (sum(share * wanted[a, b][i] for a, b, share in shares) for i in (0, 1))
        if groups < 0.5 or documents < settled * sum(rows.values()):
            return asked.drop("_best")
        # One row for each pair of shards.
        admitted = F.broadcast(linked.sparkSession.createDataFrame(shares, "_shard int, _best int, _share double"))
        drawn = F.pmod(F.xxhash64("_group", F.lit(turn)), F.lit(1 << 30)) < F.col("_share") * (1 << 30)
        moved = asked.join(admitted, ["_shard", "_best"], "left").withColumn("_to", F.when(drawn, F.col("_best")).otherwise(F.col("_shard")))
        for r in moved.where("_to <> _shard").groupBy("_shard", "_to").count().collect():
            rows[r[0]] = rows.get(r[0], 0) - r[2]
            rows[r[1]] = rows.get(r[1], 0) + r[2]
        linked = moved.select(*(c for c in linked.columns if c != "_shard"), F.col("_to").alias("_shard"))


def numbered(rows: DataFrame, within: str, order: list[str]) -> DataFrame:
    """``rows`` (stored) with ``_number``, gapless from 0 among those with equal ``within``; equal ``_group`` values stay together.

    A group with ``_lanes`` above 1 is dealt over that many consecutive parts of its own.
    """
    parts = 1 + rows.count() // NUMBERED_TOGETHER
    own = F.when(F.col("_lanes") > 1, F.col("_group")).otherwise(0)
    lane = F.pmod(F.xxhash64(*order), F.col("_lanes"))
    dealt = rows.withColumn("_part", F.struct(F.pmod(F.xxhash64("_group"), F.lit(parts)).alias("at"), own.alias("own"), lane.alias("lane")))
    before = Window.partitionBy(within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = dealt.groupBy(within, "_part").count().select(within, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy(within, "_part").orderBy("_group", *order)) - 1
    return dealt.withColumn("_number", number).join(first, [within, "_part"]).withColumn("_number", F.col("_number") + F.col("_before")).drop("_part", "_before")


def balanced_shards(docs: DataFrame, group: Column, shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in it, gapless from 0.

    Shards differ by one row at most. Rows with equal ``group`` are linked; null
    is a group like any other. Repeated rows count one by one. A group that
    would take more than a quarter of a shard is kept together in pieces of
    that size. ``docs`` is stored, so pass only the columns that are needed;
    columns of its own named ``shard`` or ``slot`` are replaced, all others keep
    their names, whatever these are.
    """
    docs = docs.drop("shard", "slot")
    # Numbered names can't clash with those of the helper columns.
    names = {f"c{i}": name for i, name in enumerate(docs.columns)}
    columns = list(names)
    own_columns = [F.col(f"`{name.replace('`', '``')}`").alias(c) for c, name in names.items()]
    rows = stored(docs.select(*own_columns, F.xxhash64(group).alias("_group")), "documents-to-shard")
    total = rows.count()
    limit = max(1, total // (4 * shards))
    sizes = rows.groupBy("_group").agg(F.count(F.lit(1)).alias("_size")).where("_size > 1")
    own = F.xxhash64(*columns)
    piece = F.when(F.col("_size") > limit, F.xxhash64("_group", F.pmod(own, F.ceil(F.col("_size") / limit)))).otherwise(F.col("_group"))
    lanes = F.ceil(F.least(F.coalesce("_size", F.lit(1)), F.lit(limit)) / NUMBERED_TOGETHER)
    started = rows.join(sizes, "_group", "left").select(
        *columns, piece.alias("_group"), lanes.alias("_lanes"), F.col("_size").isNotNull().alias("_linked"), F.pmod(F.xxhash64(own), F.lit(shards)).cast("int").alias("_shard")
    )
    started = stored(started, "first-shards")
    linked = stored(propagate(started.where("_linked"), int((1 + SLACK) * total / shards), shards), "gathered-documents")

    share = [total // shards + (s < total % shards) for s in range(shards)]
    held = dict(linked.groupBy("_shard").count().collect())
    stay = [min(held.get(s, 0), share[s]) for s in range(shards)]
    listed = lambda values: F.array(*map(F.lit, values))
    in_shard = numbered(linked, "_shard", columns).withColumn("_stays", F.col("_number") < F.get(listed(stay), F.col("_shard")))
    in_shard = stored(in_shard, "numbered-documents")
    # The others fill the free slots of shard 0, then those of shard 1, and so on.
    free = [sum(share[:s]) - sum(stay[:s]) for s in range(shards)]
    others = in_shard.where("not _stays").select(*columns, "_group", "_lanes").unionByName(started.where("not _linked").select(*columns, "_group", "_lanes"))
    filling = numbered(stored(others.withColumn("_all", F.lit(0)), "filling-documents"), "_all", columns)
    shard = F.size(F.filter(listed(free), lambda first: first <= F.col("_number"))) - 1
    filling = filling.withColumn("shard", shard).select(
        *columns, "shard", (F.col("_number") - F.get(listed(free), F.col("shard")) + F.get(listed(stay), F.col("shard"))).alias("slot")
    )
    placed = in_shard.where("_stays").select(*columns, F.col("_shard").alias("shard"), F.col("_number").alias("slot")).unionByName(filling)
    return placed.withColumnsRenamed(names)
