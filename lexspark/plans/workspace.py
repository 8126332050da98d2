"""Where jobs keep checkpoints, state tables and written outputs.

The base folder is the session's ``spark.checkpoint.dir``; on a cluster, set
it to storage that all executors share. A session without it uses a folder
under ``spark.sql.warehouse.dir``, which Spark always has and which a cluster
shares for its tables. Each call of ``job_dir`` returns a new subfolder unless
the caller names one, so independent runs never share checkpoints by accident;
pass the same folder again to resume a stopped job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def base_dir(spark: SparkSession) -> str:
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        d = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/lexspark-work"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def job_dir(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """The folder for one run of job ``name``: ``folder`` if given, else a new one under the base."""
    if folder is not None:
        return folder.rstrip("/")
    return f"{base_dir(spark)}/lexspark/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """``df`` written once as a compressed Parquet table in a new job folder, and read back.

    This cuts the lineage: later steps, and retries after a lost executor,
    read the table and do not compute ``df`` again.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    df.write.option("compression", "zstd").partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
