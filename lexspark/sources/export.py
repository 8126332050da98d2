"""Sinks: flat CSV tables, JSON Lines and standalone LIFT XML files.

All writers are DataFrame writes. XML files are assembled from rows: for each
output file a header row (declaration, root start tag, copied header), the
``to_xml`` text of its entries and a footer row, hash-partitioned by file and
sorted within the partition, then written with ``partitionBy`` so each file is
written by exactly one task and needs no driver-side concatenation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexspark.functions.schema import ENTRY_DDL
from lexspark.functions.text import guard_formula, unguard_formula

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}
JSON_CELL = {"ignoreNullFields": "false"}


def json_cells(df: DataFrame, nested: list[str]) -> DataFrame:
    """Nested columns as JSON text (maps as objects, lists as arrays); NULL stays NULL."""
    return df.select(*[F.to_json(F.col(c), JSON_CELL).alias(c) if c in nested else F.col(c) for c in df.columns])


def write_csv(df: DataFrame, path: str, guarded: list[str] = ("headword", "entry_id")) -> None:
    """UTF-8 CSV with a header row and doubled quotes; ``guarded`` columns get the formula guard in the file only."""
    out = df.select(*[guard_formula(F.col(c)).alias(c) if c in guarded else F.col(c) for c in df.columns])
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark, path: str, schema: str, guarded: list[str] = ("headword", "entry_id")) -> DataFrame:
    """Read a table written by ``write_csv`` with its schema, undoing the formula guard."""
    df = spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
    return df.select(*[unguard_formula(F.col(c)).alias(c) if c in guarded else F.col(c) for c in df.columns])


def entry_json(entry: Column) -> Column:
    """One entry as a JSON object in the nested shape of the parsed entry."""
    return F.to_json(entry.dropFields("_corrupt_record"), JSON_CELL)


def write_json_lines(rows: DataFrame, path: str) -> None:
    """``lexicon_id, json`` rows as JSON Lines, one folder per lexicon.

    Rows are grouped by lexicon first, so the number of files does not grow with
    the number of tasks; Spark splits the group of a very large lexicon.
    """
    rows.select("lexicon_id", "json").hint("rebalance", "lexicon_id").write.mode("overwrite").partitionBy("lexicon_id").text(path)


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _lines(spark, path: str) -> DataFrame:
    """``value, lexicon_id`` of text files in ``lexicon_id=<id>`` folders.

    Spark lists many folders with a task for each, which takes far longer to
    start than to run. Here a few tasks for each core share them.
    """
    usual = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(usual), 4 * spark.sparkContext.defaultParallelism)))
    try:
        return spark.read.schema("value string, lexicon_id string").text(path)
    finally:
        spark.conf.set(LISTING_TASKS, usual)


def read_json_lines(spark, path: str) -> DataFrame:
    """Entry records from JSON Lines folders (``lexicon_id=<id>``), with ``_corrupt_record`` for lines that do not parse.

    Each line is parsed with the whole schema, whichever columns are used, so
    what counts as corrupt does not depend on them. Blank lines are no records.
    """
    lines = _lines(spark, path).where(~F.col("value").rlike(r"^\s*$"))
    record = F.from_json("value", ENTRY_DDL, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    return lines.select("lexicon_id", F.col("_metadata.file_path").alias("source_file"), F.inline(F.array(record)))


def _xml_attr(c: Column) -> Column:
    """Escape text for a double-quoted XML attribute."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit('"'), F.lit("&quot;"))
    return out


def lift_file_rows(entries: DataFrame, lexicons: DataFrame) -> DataFrame:
    """Rows of standalone LIFT files: header, entries sorted by id, footer, per ``(lexicon_id, shard)``.

    ``entries``: ``lexicon_id, shard, entry_id, xml`` (an entry element each).
    ``lexicons``: ``lexicon_id, producer, lift_version, header_xml``.
    Returns ``lexicon_id, shard, section, entry_id, line`` (section 0 header,
    1 entry, 2 footer).
    """
    shards = entries.select("lexicon_id", "shard").distinct().join(lexicons, "lexicon_id", "left")
    producer = F.when(F.col("producer").isNotNull(), F.concat(F.lit(' producer="'), _xml_attr(F.col("producer")), F.lit('"'))).otherwise(F.lit(""))
    version = _xml_attr(F.coalesce(F.col("lift_version"), F.lit("0.13")))
    head = shards.select(
        "lexicon_id", "shard", F.lit(0).alias("section"), F.lit("").alias("entry_id"),
        F.concat(
            F.lit('<?xml version="1.0" encoding="UTF-8"?>\n<lift'), producer, F.lit(' version="'), version, F.lit('">'),
            F.when(F.col("header_xml").isNotNull(), F.concat(F.lit("\n"), F.col("header_xml"))).otherwise(F.lit("")),
        ).alias("line"),
    )
    foot = shards.select("lexicon_id", "shard", F.lit(2).alias("section"), F.lit("").alias("entry_id"), F.lit("</lift>").alias("line"))
    body = entries.select("lexicon_id", "shard", F.lit(1).alias("section"), "entry_id", F.col("xml").alias("line"))
    return head.unionByName(body).unionByName(foot)


def write_lift_files(rows: DataFrame, path: str) -> None:
    """Write ``lift_file_rows`` output: one file per ``(lexicon_id, shard)`` folder, lines in order."""
    (
        rows.repartition("lexicon_id", "shard")
        .sortWithinPartitions("lexicon_id", "shard", "section", "entry_id")
        .select("lexicon_id", "shard", "line")
        .write.mode("overwrite")
        .partitionBy("lexicon_id", "shard")
        .text(path)
    )


def entry_xml(entry: Column) -> Column:
    """One nested entry as an ``<entry>`` element."""
    return F.to_xml(entry, {"rowTag": "entry"})
