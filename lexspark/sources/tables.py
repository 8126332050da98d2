"""Reading the corpus tables from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet``. Reads are lazy, so Catalyst prunes
columns and pushes filters into the scan of each query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


FRAGMENT_PARTITIONS = "spark.lexspark.fragmentPartitions"


def lift_records(spark: SparkSession, folder: str) -> DataFrame:
    """The raw fragments.

    A table stored as one large row group is read by one task, and its XML is
    then parsed on one core. Set ``spark.lexspark.fragmentPartitions`` on the
    session to deal the fragments into that many partitions first.
    """
    records = read_table(spark, folder, "lift_records")
    partitions = spark.conf.get(FRAGMENT_PARTITIONS, None)
    return records.repartition(int(partitions), "record_id") if partitions else records


def lift_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lift_files")


def entry_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "entry_revisions")


def entry_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "entry_sheet")


def sense_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sense_sheet")


def range_values(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "range_values")
