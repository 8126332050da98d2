"""The trie of conversations that begin alike, built by halving their depth.

A node of the trie is a distinct sequence of first turns. Reading it off turn by
turn would take as many steps as the longest conversation has turns. Instead,
all sequences are cut at half the depth. Equal upper halves get one name, the
smallest conversation that has them; the named halves form the upper trie, and
what follows below each name is one lower forest. Upper trie and lower forests
are cut in the same way, all of them in the same Spark job, until every piece is
one turn deep: these are the nodes. Totals over subtrees go back through the same
cuts: what a lower forest holds is grafted onto the name that it hangs from. A
trie of depth d takes log2(d) steps each way.

A piece is stored once for each different course it takes, with the number of
conversations on it. So copies and common openings are combined before rows are
shuffled, and no group is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexspark.operators.numbering import numbered
from lexspark.plans.workspace import stored

WORD = r"[^\x20\x09-\x0D]+"
NODE = ["conv_id", "depth"]


def in_order(turns: DataFrame) -> DataFrame:
    """``conv_id, position, role, text``: each conversation's rows from 1 on by ``turn``, null first; null role and text become empty."""
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    return numbered(rows, ["conv_id"], order, "position").select("conv_id", "position", "role", "text")


def _blocks(rows: DataFrame, sizes: list[int], lower: bool, *sums: Column) -> DataFrame:
    """``conv_id, size, start`` and ``sums`` over each conversation's rows at depth ``start + 1`` to ``start + size``.

    These are the halves that a cut makes: the upper ones, or the ``lower``.
    """
    start = F.expr("(depth - 1) div size * size")
    halves = rows.select("*", F.explode(F.array(*map(F.lit, sizes))).alias("size")).withColumn("start", start)
    return halves.where(F.expr("start div size % 2") == int(lower)).groupBy("conv_id", "size", "start").agg(*sums)


def build_trie(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node where each conversation ends.

    ``turns`` has ``conv_id, position, role, text`` with positions from 1 on (see
    ``in_order``), ``conversations`` the ids of all conversations, those without
    turns included. Turns are equal if role and text are; other columns are ignored.

    Nodes: ``conv_id`` (the smallest conversation that begins so) and ``depth``,
    which identify the node; ``parent_conv_id`` (its parent at ``depth - 1``),
    ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens``: words that need
    not be read again in the node's subtree if equal beginnings are read once. The
    node's last turn is that of conversation ``conv_id`` at position ``depth``. The
    root has depth 0 and no parent. Without conversations there are no rows.

    Ends: ``conv_id, end_conv_id, depth``, one row per conversation.
    """
    digest = F.sha2(F.concat_ws(":", F.octet_length("role").cast("string"), "role", "text"), 256)
    steps = turns.select("conv_id", F.col("position").alias("depth"), digest.alias("digest"), F.regexp_count("text", F.lit(WORD)).alias("words"))
    # As every depth occurs once in a conversation, the combined hashes of (depth, turn) name a sequence of turns.
    steps = stored(steps.select("conv_id", "depth", "words", *(F.xxhash64(F.lit(k), "depth", "digest").alias(f"h{k}") for k in (1, 2))), "turn-digests")
    hashes = [F.bit_xor(h).alias(h) for h in ("h1", "h2")]
    ids = conversations.select("conv_id").distinct()
    root, n_all = ids.agg(F.min("conv_id"), F.count(F.lit(1))).first()
    deepest = steps.agg(F.max("depth")).first()[0] or 0
    sizes = [1 << k for k in range((deepest - 1).bit_length())][::-1] if deepest else []

    # Equal conversations are one sequence from here on.
    whole = stored(steps.groupBy("conv_id").agg(F.max("depth").alias("last"), *hashes), "whole-conversations")
    distinct = whole.groupBy("last", "h1", "h2").agg(F.min("conv_id").alias("first_id"), F.count(F.lit(1)).alias("n_convs"))
    sequence = F.col("first_id").alias("conv_id")
    rows = stored(distinct.select(sequence, F.lit(0).cast("bigint").alias("start"), F.lit(root).alias("root"), "last", "n_convs", F.col("first_id").alias("ends")), "sequences")
    own_steps = steps.join(rows.select("conv_id"), "conv_id", "left_semi")
    upper = stored(_blocks(own_steps, sizes, False, *hashes), "upper-halves") if sizes else None
    tops = rows.select("conv_id", "start")
    cuts = {}
    for size in sizes:
        middle = F.col("start") + size
        halves = upper.where(F.col("size") == size).drop("size")
        reaching = rows.where(F.col("last") >= middle).join(halves, ["conv_id", "start"])
        same = ["root", "start", "h1", "h2"]
        names = reaching.groupBy(*same).agg(
            F.min("conv_id").alias("name"), F.sum("n_convs").alias("named_convs"), F.max(F.when(F.col("last") == middle, F.col("ends"))).alias("named_ends")
        )
        names = stored(names, "cut-names")
        named = reaching.join(names.select(*same, "name"), same).drop("h1", "h2")
        short = rows.where(F.col("last") < middle).withColumn("name", F.lit(None).cast(named.schema["name"].dataType))
        cuts[size] = stored(named.unionByName(short), "cuts")
        rows = (
            names.select(F.col("name").alias("conv_id"), "start", "root", middle.alias("last"), F.col("named_convs").alias("n_convs"), F.col("named_ends").alias("ends"))
            .unionByName(cuts[size].where("name is null").drop("name"))
            .unionByName(cuts[size].where(F.col("last") > middle).where("name is not null").withColumn("root", F.col("name")).withColumn("start", middle).drop("name"))
        )

    nodes = rows.select("conv_id", F.col("last").alias("depth"), F.col("root").alias("parent_conv_id"), "n_convs", "ends")
    children = nodes.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, NODE, "left").fillna(0, ["n_children"]).join(own_steps.select(*NODE, "words"), NODE)
    own = [(F.col("n_children") == 0).cast("bigint").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")]
    nodes = stored(nodes.select("*", *own).drop("words"), "trie-nodes")

    totals = ["n_leaves", "saved_tokens"]
    below = tops.select("*", *(F.lit(0).cast("bigint").alias(c) for c in totals))
    lower = stored(_blocks(nodes, sizes, True, *(F.sum(c).alias(f"forest_{c}") for c in totals)), "lower-forests") if sizes else None
    for size in sizes:
        middle = F.col("start") + size
        forests = lower.where(F.col("size") == size).select("conv_id", (F.col("start") - size).alias("start"), *(f"forest_{c}" for c in totals))
        at = below.join(cuts[size].select("conv_id", "start", "last", "name"), ["conv_id", "start"]).join(forests, ["conv_id", "start"], "left")
        # A sequence that reaches the cut brings what lies below it to the cut's name, and goes on in the lower forest.
        grafted = F.struct(F.coalesce("name", "conv_id").alias("conv_id"), F.col("start"), *(
            (F.col(c) + F.when(F.col("name").isNotNull(), F.coalesce(f"forest_{c}", F.lit(0))).otherwise(0)).alias(c) for c in totals
        ))
        onward = F.when(F.col("last") > middle, F.struct("conv_id", middle.alias("start"), *totals))
        both = at.select(F.explode(F.filter(F.array(grafted, onward), lambda x: x.isNotNull())).alias("x")).select("x.*")
        below = stored(both.groupBy("conv_id", "start").agg(*(F.sum(c).alias(c) for c in totals)), "grafted-totals")

    below = below.select("conv_id", (F.col("start") + 1).alias("depth"), *(F.col(c).alias(f"below_{c}") for c in totals))
    full = nodes.join(below, NODE).select(*NODE, "parent_conv_id", "n_convs", "n_children", *((F.col(c) + F.col(f"below_{c}")).alias(c) for c in totals))
    top = nodes.agg(
        F.count(F.when(F.col("depth") == 1, 1)).alias("n_children"), F.greatest(F.coalesce(F.sum("n_leaves"), F.lit(0)), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"),
    ).where(F.lit(n_all > 0))
    id_type = ids.schema["conv_id"].dataType
    top = top.select(
        F.lit(root).cast(id_type).alias("conv_id"), F.lit(0).cast("bigint").alias("depth"), F.lit(None).cast(id_type).alias("parent_conv_id"),
        F.lit(n_all).cast("bigint").alias("n_convs"), "n_children", *totals,
    )
    at_node = nodes.where("ends is not null").select(F.col("ends").alias("first_id"), F.col("conv_id").alias("end_conv_id"), "depth")
    ends = whole.join(distinct.drop("n_convs"), ["last", "h1", "h2"]).select("conv_id", "first_id").join(at_node, "first_id").drop("first_id")
    turnless = ids.join(whole, "conv_id", "left_anti").select("conv_id", F.lit(root).cast(id_type).alias("end_conv_id"), F.lit(0).cast("bigint").alias("depth"))
    return full.unionByName(top), ends.unionByName(turnless)
