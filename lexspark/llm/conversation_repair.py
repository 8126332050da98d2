"""Finding the cheapest edits that give conversations a proper structure.

A proper conversation has an optional system turn and then pairs of a user's and
an assistant's turn; blank and repeated turns must go. What the rest of a
conversation costs to repair depends only on whose turn came last, so dynamic
programming from the end needs four costs per turn. These vectors are kept only
at checkpoints, about as many as the square root of the number of turns. The
blocks between them are computed again when the edits are chosen on the way
forward, so no step holds more than one block or one conversation's checkpoints.
Blocks are rows of their own, and Spark works on all of them at once.
"""

from __future__ import annotations

from itertools import product
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexspark.llm.conversation_trie import in_order
from lexspark.plans.workspace import stored

SPACE = r"\x20\x09-\x0D"
# Whose turn came last, by initial, and which initials may follow; "" is the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
STATES = list(FOLLOWS)
INITIALS = "sua"
# What a new or corrected turn is: the assistant's after the user's, else the user's.
TURN = {s: "a" if s == "u" else "u" for s in STATES}
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
# Cost of what is still missing after the last turn.
AT_END = {"": 0, "s": 2 * INSERT, "u": INSERT, "a": 0}
# The least number of turns between checkpoints.
BLOCK_TURNS = 16


def _edits(initial: str, kind: str, state: str) -> list[tuple[str, int, str]]:
    """``edit, cost, next state`` for one turn, in the order of the letters; ``kind`` is x (must go), t (truncated) or k."""
    worse = TRUNCATED * (kind == "t")
    keep = [("K", worse, initial)] if initial in FOLLOWS[state] else []
    return [("D", DELETE, state)] + (keep + [("R", REROLE + worse, TURN[state])]) * (kind != "x")


EDITS = {i + k: {s: _edits(i, k, s) for s in STATES} for i, k in product(INITIALS + "-", "xtk")}


def before(turn: str, after: dict[str, float]) -> dict[str, float]:
    """The costs before a turn, by state, from those after it; turns may be inserted before it."""
    costs = {s: min(cost + after[then] for _, cost, then in edits) for s, edits in EDITS[turn].items()}
    for _ in range(2):
        costs = {s: min(cost, INSERT + costs[TURN[s]]) for s, cost in costs.items()}
    return costs


def turns_of(block: str) -> list[str]:
    return [block[i : i + 2] for i in range(0, len(block), 2)]


def passage_costs(block: str) -> list[float]:
    """What a block costs from each state before it to each state after it."""
    by_end = []
    for end in STATES:
        costs = {s: 0 if s == end else inf for s in STATES}
        for turn in reversed(turns_of(block)):
            costs = before(turn, costs)
        by_end.append(costs)
    return [costs[s] for s in STATES for costs in by_end]


def checkpoints(passages: list[list[float]]) -> list[list[float]]:
    """The cost vector before the first block, then that after each block, from the blocks' passage costs in order."""
    found = [[AT_END[s] for s in STATES]]
    for costs in reversed(passages):
        found.append([min(c + a for c, a in zip(costs[4 * i : 4 * i + 4], found[-1])) for i in range(4)])
    return found[::-1]


def cheapest_edits(block: str, after: list[float], is_last: bool, starts: list[str]) -> list[tuple[list[tuple[str, int | None, str | None]], str]]:
    """For each state in ``starts``, the first in letter order of the cheapest edits of a block, and the state after it.

    An edit is ``letter, turn in the block, new role's initial``.
    """
    turns = turns_of(block)
    vectors = [dict(zip(STATES, after))]
    for turn in reversed(turns):
        vectors.append(before(turn, vectors[-1]))
    vectors.reverse()
    found = []
    for state in starts:
        edits, at = [], 0
        while at < len(turns) or is_last and state in ("s", "u"):
            options = [("I", INSERT, TURN[state], at)]
            if at < len(turns):
                options += [(*edit, at + 1) for edit in EDITS[turns[at]][state]]
            letter, _, then, next_at = min(o for o in options if o[1] + vectors[o[3]][o[2]] == vectors[at][state])
            edits.append((letter, None if letter == "I" else at, then if letter in "IR" else None))
            state, at = then, next_at
        found.append((edits, state))
    return found


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _passages(blocks: pa.Array) -> pa.Array:
    return pa.array([passage_costs(b.as_py()) for b in blocks], pa.list_(pa.float64()))


@F.arrow_udf(T.ArrayType(T.ArrayType(T.DoubleType())))
def _checkpoints(passages: pa.Array) -> pa.Array:
    return pa.array([checkpoints(p.as_py()) for p in passages], pa.list_(pa.list_(pa.float64())))


@F.arrow_udf(T.ArrayType(T.StringType()))
def _states_after(blocks: pa.Array, after: pa.Array, is_last: pa.Array) -> pa.Array:
    rows = zip(blocks.to_pylist(), after.to_pylist(), is_last.to_pylist())
    return pa.array([[state for _, state in cheapest_edits(*row, STATES)] for row in rows], pa.list_(pa.string()))


@F.arrow_udf(T.ArrayType(T.StringType()))
def _states_before(after: pa.Array) -> pa.Array:
    """The state before each block of a conversation, from the states after it, by that before it."""
    found = []
    for blocks in after.to_pylist():
        states = [""]
        for by_start in blocks[:-1]:
            states.append(by_start[STATES.index(states[-1])])
        found.append(states)
    return pa.array(found, pa.list_(pa.string()))


EDIT = pa.struct([("edit", pa.string()), ("turn", pa.int32()), ("initial", pa.string())])


@F.arrow_udf(T.ArrayType(T.StructType().add("edit", "string").add("turn", "integer").add("initial", "string")))
def _edits_of(blocks: pa.Array, after: pa.Array, is_last: pa.Array, start: pa.Array) -> pa.Array:
    rows = zip(blocks.to_pylist(), after.to_pylist(), is_last.to_pylist(), start.to_pylist())
    chosen = [cheapest_edits(b, a, z, [s])[0][0] for b, a, z, s in rows]
    return pa.array([[dict(zip(("edit", "turn", "initial"), e)) for e in edits] for edits in chosen], pa.list_(EDIT))


def faults(turns: DataFrame) -> DataFrame:
    """``conv_id, position, initial, fault``: of every turn the role's first character and its first fault, if any.

    Faults are ``blank`` (white space only), ``duplicate`` (role and text were
    there earlier) and ``truncated`` (the text doesn't end in ``.``, ``!`` or ``?``).
    """
    digest = F.sha2(F.concat_ws(":", F.octet_length("role").cast("string"), "role", "text"), 256)
    marks = turns.select(
        "conv_id", "position", F.substring("role", 1, 1).alias("initial"), digest.alias("digest"),
        F.col("text").rlike(f"[^{SPACE}]").alias("speaks"), F.col("text").rlike(rf"[.!?][{SPACE}]*\z").alias("ends"),
    )
    first = marks.groupBy("conv_id", "digest").agg(F.min("position").alias("first"))
    fault = F.when(~F.col("speaks"), "blank").when(F.col("first") < F.col("position"), "duplicate").when(~F.col("ends"), "truncated")
    return marks.join(first, ["conv_id", "digest"]).select("conv_id", "position", "initial", fault.alias("fault"))


def repair(turns: DataFrame, conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and its cheapest edits.

    ``turns`` has ``conv_id, turn, role, text`` and is read by turn, null first;
    null roles and texts count as empty. ``conversations`` has the ids of all
    conversations, those without turns included. Other columns are ignored.

    Report, one row per conversation: ``gaps`` (turn numbers missing between the
    least and the greatest), ``blank``, ``duplicate`` and ``truncated`` turns (see
    ``faults``), ``illegal`` neighbours (roles that may not follow each other),
    and the ``cost`` of the edits. All are 0 without turns.

    Edits, one row each, in the order of ``block, step``: ``edit`` is K (keep), R
    (give the turn to the user or the assistant), D (delete) or I (insert an empty
    turn), and ``position`` the turn's place in its conversation, null if inserted.
    ``role`` and ``text`` are those of the repaired turn, or of the deleted one.
    Of equally cheap edits those that come first by their letters are taken.
    """
    numbers = turns.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).cast("bigint").alias("gaps"))
    turns = stored(in_order(turns), "ordered-turns")
    marks = stored(faults(turns), "turn-faults")

    # Blocks of turns, two letters a turn: whose it is, and whether it must go or is truncated.
    initial = F.when(F.col("initial").isin(*INITIALS), F.col("initial")).otherwise("-")
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", "t").otherwise("k")
    length = F.greatest(F.lit(block_turns), F.ceil(F.sqrt(F.max("position")))).cast("bigint")
    sizes = marks.groupBy("conv_id").agg(length.alias("per_block"), F.max("position").alias("n"))
    placed = marks.join(sizes, "conv_id").withColumn("block", F.expr("(position - 1) div per_block"))
    letters = F.array_sort(F.collect_list(F.struct("position", F.concat(initial, kind).alias("letters"))))
    blocks = placed.groupBy("conv_id", "block").agg(
        F.array_join(F.transform(letters, lambda x: x["letters"]), "").alias("letters"), F.min("position").alias("first"), (F.max("position") == F.max("n")).alias("is_last")
    )
    blocks = stored(blocks, "turn-blocks")

    in_blocks = lambda column: F.transform(F.array_sort(F.collect_list(F.struct("block", column))), lambda x: x[column])
    passages = blocks.select("conv_id", "block", _passages("letters").alias("costs")).groupBy("conv_id").agg(in_blocks("costs").alias("costs"))
    vectors = stored(passages.select("conv_id", _checkpoints("costs").alias("vectors")), "checkpoints")
    after = vectors.select("conv_id", F.posexplode(F.slice("vectors", 2, F.size("vectors") - 1)).alias("block", "after"))
    known = stored(blocks.join(after.withColumn("block", F.col("block").cast("bigint")), ["conv_id", "block"]), "blocks-with-costs")
    states = known.select("conv_id", "block", _states_after("letters", "after", "is_last").alias("states")).groupBy("conv_id").agg(in_blocks("states").alias("states"))
    start = states.select("conv_id", F.posexplode(_states_before("states")).alias("block", "state")).withColumn("block", F.col("block").cast("bigint"))
    chosen = known.join(start, ["conv_id", "block"]).select("conv_id", "block", "first", F.posexplode(_edits_of("letters", "after", "is_last", "state")).alias("step", "e"))
    chosen = stored(chosen.select("conv_id", "block", "step", "e.edit", (F.col("first") + F.col("e.turn")).alias("position"), "e.initial"), "edits")

    # Inserted turns have no row to look up.
    role = F.when(F.col("initial") == "u", "user").when(F.col("initial") == "a", "assistant")
    edits = chosen.where("edit <> 'I'").join(turns, ["conv_id", "position"]).withColumn("role", F.coalesce(role, "role")).drop("initial")
    inserted = chosen.where("edit = 'I'").withColumn("role", role).withColumn("text", F.lit("")).drop("initial")

    previous = marks.select("conv_id", (F.col("position") + 1).alias("position"), F.col("initial").alias("previous"))
    pair = F.concat("previous", "initial")
    illegal = marks.join(previous, ["conv_id", "position"]).where(~pair.isin("su", "ua", "au")).groupBy("conv_id").agg(F.count(F.lit(1)).alias("illegal"))
    counts = marks.groupBy("conv_id").agg(*(F.count(F.when(F.col("fault") == f, 1)).alias(f) for f in ("blank", "duplicate", "truncated")))
    report = conversations.select("conv_id").distinct().join(counts, "conv_id", "left").join(illegal, "conv_id", "left")
    report = report.join(vectors.select("conv_id", F.col("vectors")[0][0].cast("bigint").alias("cost")), "conv_id", "left")
    return report.join(numbers, "conv_id", "left").fillna(0), edits.unionByName(inserted)
