"""Structured Streaming jobs over the entry revision feed.

The feed is read with ``readStream`` (a Parquet file source, schema given) and
written with checkpointed sinks, so a stopped job resumes where it left off.
An edit may arrive at any time after it was made, and more than once. Nothing
is therefore dropped by age: every row lands in a table, and a redelivered row
is dropped when that table is read. The latest revision of each entry needs no
such step, because a copy never changes a maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexspark.operators.revisions import distinct_revisions, normalized_op
from lexspark.sources.upsert_log import read_current, write_batch


def revision_stream(spark: SparkSession, folder: str, table: str = "entry_revisions", max_files_per_trigger: int | None = None) -> DataFrame:
    """The revision feed ``<folder>/<table>.parquet``, one file or a folder of files, as a stream of all its rows."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    if at.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(at).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def land_revisions(spark: SparkSession, folder: str, out: str, columns: list[str]) -> DataFrame:
    """Stream ``columns`` (``revision_id`` among them) of the whole feed into a table under ``out``; returns each revision once."""
    feed = revision_stream(spark, folder).select(*columns)
    q = (
        feed.writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .option("path", f"{out}/landed")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return distinct_revisions(spark.read.schema(feed.schema).parquet(f"{out}/landed"))


def entry_winners(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Stream the feed into the per-entry winning revision (greatest revised_at, then revision_id).

    The state table holds one small row per entry (``revision_id, revised_at,
    op``) and is upserted each batch; a replayed batch overwrites its own
    folder. The revision text is not kept in the stream's state, which would
    otherwise hold a whole fragment per edited entry; ``with_revision_text``
    fetches it for the winners at the end.
    """
    winners = revision_stream(spark, folder).groupBy("lexicon_id", "entry_id").agg(
        F.max_by(
            F.struct("revision_id", "revised_at", normalized_op().alias("op")),
            F.struct("revised_at", "revision_id"),
        ).alias("w")
    ).select("lexicon_id", "entry_id", "w.*")
    q = (
        winners.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, f"{out}/table", batch_id))
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return read_current(spark, f"{out}/table", ["lexicon_id", "entry_id"])


def with_revision_text(winners: DataFrame, revisions: DataFrame) -> DataFrame:
    """``winners`` with ``xml``, the text of each winning revision, looked up by ``revision_id``.

    Only upserts carry text. Revision ids are unique (copies of a redelivered
    edit are identical), so the lookup is an equi-join on a key no group can
    dominate; copies are dropped after the join, among the winners only.
    """
    texts = revisions.where(F.col("xml").isNotNull()).select("revision_id", "xml")
    found = texts.join(winners.select("revision_id"), "revision_id", "left_semi").dropDuplicates(["revision_id"])
    return winners.join(found, "revision_id", "left")
