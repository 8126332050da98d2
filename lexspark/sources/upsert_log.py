"""Keyed tables kept as an upsert log of Parquet batches.

Each write of changed rows goes into its own ``batch_id=<n>`` folder of the
table; rewriting the same batch id overwrites that folder, so a replayed batch
is idempotent. The current table is, per key, the row of the greatest batch
id. Plain Parquet is enough: no table format or metastore is needed, and a
reader always sees whole batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Write ``rows`` as batch ``batch_id`` of the log at ``table`` (replacing that batch if it exists)."""
    rows.withColumn("_written", F.current_timestamp()).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def next_batch_id(spark: SparkSession, table: str) -> int:
    """One more than the greatest batch id written so far; 0 for a new table."""
    try:
        last = spark.read.parquet(table).agg(F.max("batch_id")).first()[0]
    except AnalysisException:
        return 0
    return 0 if last is None else int(last) + 1


def upsert(rows: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Upsert ``rows`` into the log at ``table`` on ``keys`` and return the current table."""
    spark = rows.sparkSession
    write_batch(rows, table, next_batch_id(spark, table))
    return read_current(spark, table, keys)


def read_current(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The current table of the log: per key, the row of the latest batch."""
    log = spark.read.parquet(table)
    cols = [c for c in log.columns if c not in keys and c not in ("batch_id", "_written")]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("r")).select(*keys, "r.*")
