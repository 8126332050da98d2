"""Numbering the rows of large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexspark.plans.workspace import stored


def numbered(df: DataFrame, group: list[str], order: list, into: str) -> DataFrame:
    """``df`` with the column ``into``: 1, 2, ... within each ``group``, by ``order`` (columns or names).

    A window over the group alone would bring all of it to one task. Here the
    rows are dealt into ranges by group and order, numbered within their range,
    and moved on by what earlier ranges hold of the group. Only groups that lie in
    several ranges need that, fewer than there are ranges. Rows that ``order``
    leaves equal are numbered in any order. Group columns must not be null.
    """
    spread = df.withColumn("_row", F.monotonically_increasing_id())
    ranges = spread.repartitionByRange(*group, *order, "_row").withColumn("_range", F.spark_partition_id())
    placed = stored(ranges.drop("_row"), "numbering")
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select(*group, "_range", F.sum("_n").over(earlier).alias("_before")).where("_before > 0")
    own = F.row_number().over(Window.partitionBy(*group, "_range").orderBy(*order))
    moved = placed.withColumn(into, own).join(before, [*group, "_range"], "left")
    return moved.select(*df.columns, (F.col(into) + F.coalesce("_before", F.lit(0))).cast("bigint").alias(into))
