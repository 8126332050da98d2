"""Connected components of a graph whose edges are rows.

Alternates two steps until the edges form stars. In a large-star step every
node links its larger neighbours to the smallest node around it; in a
small-star step it links its smaller neighbours there. Each step is one
aggregation with a map-side partial minimum and one join with a side that has
one row per node, so a hub with a large share of all edges is counted in parts
and its join partition can be split. The number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexspark.plans.workspace import base_dir


def _large_star(e: DataFrame) -> DataFrame:
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
    return (
        both.where(F.col("dst") > F.col("src"))
        .join(low, "src")
        .select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    low = e.groupBy("src").agg(F.min("dst").alias("low"))
    moved = e.join(low, "src").where(F.col("dst") != F.col("low")).select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.unionByName(low.select("src", F.col("low").alias("dst"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that has an edge to another node.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type; direction,
    repeats, self links and rows with a null end do not matter. ``component``
    is the smallest node that can be reached, the node itself included.
    """
    base_dir(edges.sparkSession)
    e = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
        .checkpoint()
    )

    def state(d: DataFrame):
        return d.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()

    before = state(e)
    while before[0]:
        e = _small_star(_large_star(e)).checkpoint()
        after = state(e)
        if after == before:
            break
        before = after
    roots = e.select(F.col("dst").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return e.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(roots)
