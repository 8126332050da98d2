"""Graph jobs over entry-level relations: closure, components and cycles.

All three are iterative DataFrame jobs: every round is a join and an
aggregation keyed by node, and the working set is cut from its lineage with
``checkpoint()`` (reliable, in the session's checkpoint folder) so plans stay
small however many rounds are needed. Nodes are ``(lexicon_id, entry_id)``;
no edge crosses a lexicon, so every join key includes ``lexicon_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexspark.operators.components import components
from lexspark.plans.workspace import base_dir


def resolved_edges(lex: DataFrame, relations: DataFrame, types: list[str] | None = None) -> DataFrame:
    """``lexicon_id, src, dst``: distinct entry-level edges whose ref is another current entry of the lexicon."""
    r = relations.where(F.col("sense_ord").isNull() & F.col("ref").isNotNull() & (F.col("ref") != F.col("entry_id")))
    if types is not None:
        r = r.where(F.col("type").isin(types))
    ids = lex.select("lexicon_id", F.col("entry_id").alias("dst"))
    return r.select("lexicon_id", F.col("entry_id").alias("src"), F.col("ref").alias("dst")).distinct().join(ids, ["lexicon_id", "dst"], "left_semi")


def _cut(df: DataFrame) -> DataFrame:
    base_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def closure(edges: DataFrame) -> DataFrame:
    """``lexicon_id, entry_id, ancestor_id, depth``: every node reachable in one or more steps, at its shortest depth.

    Breadth-first: each round extends only the pairs found in the previous
    round and keeps those not seen before, so each pair is produced once.
    """
    edges = _cut(edges.select("lexicon_id", "src", "dst").distinct())
    e = edges.select("lexicon_id", F.col("src").alias("mid"), F.col("dst").alias("ancestor_id"))
    frontier = edges.select("lexicon_id", F.col("src").alias("entry_id"), F.col("dst").alias("ancestor_id"), F.lit(1).alias("depth"))
    found = frontier
    while True:
        step = (
            frontier.select("lexicon_id", "entry_id", F.col("ancestor_id").alias("mid"), "depth")
            .join(e, ["lexicon_id", "mid"])
            .where(F.col("ancestor_id") != F.col("entry_id"))
            .groupBy("lexicon_id", "entry_id", "ancestor_id")
            .agg((F.min("depth") + 1).alias("depth"))
        )
        new = _cut(step.join(found, ["lexicon_id", "entry_id", "ancestor_id"], "left_anti"))
        if new.isEmpty():
            break
        found, frontier = found.unionByName(new), new
    return found.select("lexicon_id", "entry_id", "ancestor_id", F.col("depth").cast("int").alias("depth"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``lexicon_id, entry_id, component_id, size`` for components of two or more nodes, edges undirected."""
    node = lambda c: F.struct("lexicon_id", F.col(c).alias("id"))
    labels = components(edges.select(node("src").alias("src"), node("dst").alias("dst")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(
        "node.lexicon_id", F.col("node.id").alias("entry_id"), F.col("component.id").alias("component_id"), F.col("size").cast("bigint").alias("size")
    )


def _trim(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Drop nodes without an incoming or an outgoing edge (they lie on no cycle), repeatedly."""
    while True:
        has_out = edges.select("lexicon_id", F.col("src").alias("node")).distinct()
        has_in = edges.select("lexicon_id", F.col("dst").alias("node")).distinct()
        kept = _cut(nodes.join(has_out, ["lexicon_id", "node"], "left_semi").join(has_in, ["lexicon_id", "node"], "left_semi"))
        new_edges = _cut(
            edges.join(kept.withColumnRenamed("node", "src"), ["lexicon_id", "src"], "left_semi")
            .join(kept.withColumnRenamed("node", "dst"), ["lexicon_id", "dst"], "left_semi")
        )
        if new_edges.count() == edges.count():
            return kept, new_edges
        nodes, edges = kept, new_edges
    return nodes, edges


def strongly_connected(edges: DataFrame) -> DataFrame:
    """``lexicon_id, entry_id, cycle_id, size`` for strongly connected sets of two or more nodes.

    Forward-backward colouring: after trimming, each node takes the smallest
    label that reaches it along the edges; a label's root (the node with that
    id) and the nodes of that colour that reach the root backwards form one
    strongly connected set. Those are removed and the rest is coloured again.
    """
    e = _cut(edges.select("lexicon_id", "src", "dst").distinct())
    nodes = e.select("lexicon_id", F.col("src").alias("node")).unionByName(e.select("lexicon_id", F.col("dst").alias("node"))).distinct()
    done = None
    while True:
        nodes, e = _trim(nodes, e)
        if nodes.isEmpty():
            break
        fwd = e.select("lexicon_id", F.col("dst").alias("node"), F.col("src").alias("other"))
        colour = _forward_min(nodes, fwd)
        same = (
            e.join(colour.select("lexicon_id", F.col("node").alias("src"), F.col("label").alias("cs")), ["lexicon_id", "src"])
            .join(colour.select("lexicon_id", F.col("node").alias("dst"), F.col("label").alias("cd")), ["lexicon_id", "dst"])
            .where(F.col("cs") == F.col("cd"))
            .select("lexicon_id", "src", "dst", F.col("cs").alias("c"))
        )
        scc = _backward_from_roots(colour, same)
        done = scc if done is None else done.unionByName(scc)
        done = _cut(done)
        nodes = _cut(nodes.join(scc.select("lexicon_id", "node"), ["lexicon_id", "node"], "left_anti"))
        e = _cut(
            e.join(scc.select("lexicon_id", F.col("node").alias("src")), ["lexicon_id", "src"], "left_anti")
            .join(scc.select("lexicon_id", F.col("node").alias("dst")), ["lexicon_id", "dst"], "left_anti")
        )
    if done is None:
        return e.sparkSession.createDataFrame([], "lexicon_id string, entry_id string, cycle_id string, size bigint")
    sizes = done.groupBy("lexicon_id", "c").agg(F.count(F.lit(1)).alias("size"), F.min("node").alias("cycle_id"))
    return done.join(sizes, ["lexicon_id", "c"]).where(F.col("size") >= 2).select(
        "lexicon_id", F.col("node").alias("entry_id"), "cycle_id", F.col("size").cast("bigint").alias("size")
    )


def _forward_min(nodes: DataFrame, fwd: DataFrame) -> DataFrame:
    """Each node's smallest label among itself and the nodes that reach it (no pointer jumping on directed edges)."""
    labels = _cut(nodes.select("lexicon_id", "node", F.col("node").alias("label")))
    while True:
        pulled = fwd.join(labels.withColumnRenamed("node", "other"), ["lexicon_id", "other"]).groupBy("lexicon_id", "node").agg(
            F.min("label").alias("pulled")
        )
        step = _cut(
            labels.join(pulled, ["lexicon_id", "node"], "left").select(
                "lexicon_id", "node", F.least("label", F.coalesce("pulled", "label")).alias("label"), F.col("label").alias("old")
            )
        )
        changed = not step.where(F.col("label") != F.col("old")).isEmpty()
        labels = step.select("lexicon_id", "node", "label")
        if not changed:
            break
    return labels


def _backward_from_roots(colour: DataFrame, same: DataFrame) -> DataFrame:
    """``lexicon_id, node, c``: nodes of colour c that reach the root c along edges of that colour."""
    reached = _cut(colour.where(F.col("node") == F.col("label")).select("lexicon_id", "node", F.col("label").alias("c")))
    frontier = reached
    back = same.select("lexicon_id", F.col("dst").alias("node"), F.col("src").alias("prev"), "c")
    while True:
        step = frontier.join(back, ["lexicon_id", "node", "c"]).select("lexicon_id", F.col("prev").alias("node"), "c").distinct()
        new = _cut(step.join(reached, ["lexicon_id", "node", "c"], "left_anti"))
        if new.isEmpty():
            break
        reached = _cut(reached.unionByName(new))
        frontier = new
    return reached
