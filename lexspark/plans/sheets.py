"""Jobs over the entry and sense spreadsheets, each a function of ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexspark.operators import conflicts as CO
from lexspark.operators import current as C
from lexspark.operators import nest as NE
from lexspark.operators import sheets as OS
from lexspark.plans.workspace import job_dir
from lexspark.sources import sheets as SS
from lexspark.sources import tables as T


def read_sheet_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The typed entries table of the entry sheets (legacy cells converted, guard undone).

    Writes, under ``out``, the typed entry and sense tables (``entries``,
    ``senses``) and ``quarantine``: one row per cell that did not parse, with
    the column name and the whole raw row. Returns the written entries table.
    """
    out = job_dir(spark, "read_sheet_tables", out)
    es, ss = T.entry_sheet(spark, folder), T.sense_sheet(spark, folder)
    SS.typed_entry_rows(es).write.mode("overwrite").parquet(f"{out}/entries")
    SS.typed_sense_rows(ss).write.mode("overwrite").parquet(f"{out}/senses")
    typed_e, typed_s = spark.read.parquet(f"{out}/entries"), spark.read.parquet(f"{out}/senses")
    SS.quarantine(typed_e, es).unionByName(SS.quarantine(typed_s, ss)).write.mode("overwrite").parquet(f"{out}/quarantine")
    return typed_e.select(*SS.ENTRY_TABLE_COLUMNS)


def read_sense_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The typed senses table of the sense sheets."""
    return SS.typed_sense_rows(T.sense_sheet(spark, folder)).drop("_bad")


def sheet_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Entry and sense sheet rows with cells that do not parse, one row per cell."""
    es, ss = T.entry_sheet(spark, folder), T.sense_sheet(spark, folder)
    return SS.quarantine(SS.typed_entry_rows(es), es).unionByName(SS.quarantine(SS.typed_sense_rows(ss), ss))


def migrate_legacy_sheets(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Legacy entry and sense sheet rows with nested cells rewritten as JSON.

    Writes the migrated sheets under ``out`` (``entries`` and ``senses``: every
    column of the legacy rows, nested cells now JSON) and, under ``quarantine``,
    the text of every cell that could not be read. Returns the entry rows'
    converted cells.
    """
    out = job_dir(spark, "migrate_legacy_sheets", out)
    SS.migrate_legacy(T.entry_sheet(spark, folder), list(SS.ENTRY_NESTED)).write.mode("overwrite").parquet(f"{out}/entries")
    SS.migrate_legacy(T.sense_sheet(spark, folder), list(SS.SENSE_NESTED)).write.mode("overwrite").parquet(f"{out}/senses")
    bad = [
        spark.read.parquet(f"{out}/{sheet}").select(F.lit(sheet).alias("sheet"), "sheet_row_id", "lexicon_id", F.explode("unreadable").alias("column", "cell"))
        for sheet in ("entries", "senses")
    ]
    bad[0].unionByName(bad[1]).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/entries").select("sheet_row_id", "lexicon_id", "entry_id", *SS.ENTRY_NESTED)


def migrate_legacy_sense_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy sense sheet rows with nested cells rewritten as JSON."""
    return SS.migrate_legacy_senses(T.sense_sheet(spark, folder))


def chosen_sheet_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The chosen entry row per entry and the chosen sense row per sense id."""
    entries = SS.chosen_entries(SS.typed_entry_rows(T.entry_sheet(spark, folder)).drop("_bad"))
    senses = SS.chosen_senses(SS.typed_sense_rows(T.sense_sheet(spark, folder)).drop("_bad"))
    return entries, senses


def attach_senses(spark: SparkSession, folder: str) -> DataFrame:
    entries, senses = chosen_sheet_tables(spark, folder)
    return OS.attach_senses(entries, senses)


def orphan_sense_rows(spark: SparkSession, folder: str) -> DataFrame:
    entries, senses = chosen_sheet_tables(spark, folder)
    return OS.orphan_sense_rows(entries, senses)


def guard_formulas(spark: SparkSession, folder: str, undo: bool = False) -> DataFrame:
    return SS.guard_formulas(T.entry_sheet(spark, folder), undo)


def derive_guids(spark: SparkSession, folder: str) -> DataFrame:
    return OS.derive_guids(T.entry_sheet(spark, folder))


def nullify_empty(spark: SparkSession, folder: str) -> DataFrame:
    typed = read_sheet_tables(spark, folder).drop("lexicon_id", "variant_of")
    return OS.nullify_empty(typed)


def nest_notes(spark: SparkSession, folder: str) -> DataFrame:
    entries, _ = chosen_sheet_tables(spark, folder)
    return NE.nest_notes(entries, NE.lexicon_languages(T.lift_files(spark, folder)))


def nest_relations(spark: SparkSession, folder: str) -> DataFrame:
    entries, _ = chosen_sheet_tables(spark, folder)
    return NE.nest_relations(entries)


def nest_custom_fields(spark: SparkSession, folder: str) -> DataFrame:
    entries, _ = chosen_sheet_tables(spark, folder)
    return NE.nest_custom_fields(entries, NE.lexicon_languages(T.lift_files(spark, folder)))


def nest_senses(spark: SparkSession, folder: str) -> DataFrame:
    return NE.nest_senses(attach_senses(spark, folder))


def nested_sheet_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Whole nested entries from the chosen sheet rows, with summary columns and ``entry``."""
    entries, senses = chosen_sheet_tables(spark, folder)
    return NE.nest_entries(entries, OS.attach_senses(entries, senses), T.lift_files(spark, folder))


def nest_entries(spark: SparkSession, folder: str) -> DataFrame:
    return nested_sheet_entries(spark, folder).drop("entry")


def sheet_vs_xml_diff(spark: SparkSession, folder: str) -> DataFrame:
    from lexspark.plans.corpus import entries_table

    entries, _ = chosen_sheet_tables(spark, folder)
    return OS.sheet_vs_xml_diff(entries, entries_table(spark, folder))


def sheet_edit_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Values that the sheets or the lexicon changed since the sheets were made, and whether the changes conflict."""
    entries = SS.chosen_entries(SS.typed_entry_rows(T.entry_sheet(spark, folder)))
    senses = SS.chosen_senses(SS.typed_sense_rows(T.sense_sheet(spark, folder)))
    versions = C.ok_versions(T.lift_records(spark, folder), T.lift_files(spark, folder))
    return CO.sheet_edit_conflicts(entries, senses, versions, T.entry_revisions(spark, folder))


def merge_sheet_edits(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Sheet edits upserted into the current entries; the merged table is kept under ``out``.

    The merged rows are upserted on ``(lexicon_id, entry_id)`` into the table
    ``<out>/merged`` (an upsert log, see ``lexspark.sources.upsert_log``), so
    running again with newer sheets replaces only the keys they touch. Returns
    the current merged table.
    """
    from lexspark.plans.corpus import entries_table
    from lexspark.sources.upsert_log import upsert

    out = job_dir(spark, "merge_sheet_edits", out)
    merged = OS.merge_sheet_edits(T.entry_sheet(spark, folder), entries_table(spark, folder))
    return upsert(merged, f"{out}/merged", ["lexicon_id", "entry_id"])
