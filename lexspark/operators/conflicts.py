"""Spreadsheet edits compared with the version they started from and with the lexicon of today.

A spreadsheet is filled from a lexicon and edited for a while, and the lexicon
goes on changing. Each value of an entry therefore has three sides: ``base`` (the
version that was in force when the sheet row was last edited), ``sheet`` and
``now``. Only a value that both sides changed, and changed differently, needs an
editor's decision.

The three sides of an entry meet in one row. Its values are then exploded and
grouped below the keys by which the rows already lie together, so comparing them
needs no further shuffle, and entries without a sheet row are dropped first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexspark.functions import nested as N
from lexspark.functions.dates import iso_instant
from lexspark.functions.schema import REL_MAP_DDL
from lexspark.functions.text import nfc, utrim
from lexspark.operators import extract as X
from lexspark.operators.revisions import apply_revisions, winning_revisions
from lexspark.operators.sheets import listed_senses
from lexspark.plans.workspace import stored
from lexspark.sources.lift import fragment_heads, parse_entries

KEYS = ["lexicon_id", "entry_id"]
VALUE = "struct<sense_id:string,field:string,item:string,value:string>"
ENTRY_CELLS = ["headword", "morph_type", "pronunciation", "variant_of", "other_forms", "note"]
SENSE_CELLS = ["pos", "gloss", "def", "reverse", "note"]
# One side of an entry: its own cells, and those of its senses in order.
TEXTS = "map<string,string>"
CELLS = (
    f"struct<row:struct<headword:string,morph_type:string,pronunciation:string,variant_of:{REL_MAP_DDL},other_forms:{TEXTS},note:{TEXTS}>,"
    f"senses:array<struct<sense_id:string,row:struct<pos:string,gloss:{TEXTS},def:{TEXTS},reverse:{TEXTS},note:{TEXTS}>>>>"
)


def _value(sense_id: Column, field: Column | str, item: Column, value: Column) -> Column:
    field = F.lit(field) if isinstance(field, str) else field
    return F.struct(sense_id.alias("sense_id"), field.alias("field"), item.alias("item"), value.alias("value")).cast(VALUE)


def _of_map(sense_id: Column, field: str, values: Column) -> Column:
    return N.each(F.map_entries(values), lambda x, _: _value(sense_id, field, x["key"], x["value"]), VALUE)


def entry_cell_values(row: Column) -> Column:
    """The single values in the entry cells of ``row``, each with its field and map key.

    A relation has a value for its type, its summary and each trait name. A trait
    named like one of the first two is left out.
    """
    none = F.lit(None).cast("string")

    def relation(x: Column, _: Column) -> Column:
        traits = F.filter(F.map_entries(x["value"]["traits"]), lambda t: ~t["key"].isin("type", "summary"))
        return F.concat(
            F.array(*(_value(none, f"variant_of.{part}", x["key"], x["value"][part]) for part in ("type", "summary"))),
            N.each(traits, lambda t, _: _value(none, F.concat(F.lit("variant_of."), t["key"]), x["key"], F.array_join(t["value"], ", ")), VALUE),
        )

    return F.concat(
        F.array(*(_value(none, name, none, row[name]) for name in ENTRY_CELLS[:3])),
        N.flat_each(F.map_entries(row["variant_of"]), relation, VALUE),
        _of_map(none, "other_forms", row["other_forms"]),
        _of_map(none, "note", row["note"]),
    )


def sense_cell_values(sense_id: Column, row: Column) -> Column:
    """The single values in the sense cells of ``row``."""
    pos = F.array(_value(sense_id, "pos", F.lit(None).cast("string"), row["pos"]))
    return F.concat(pos, *(_of_map(sense_id, name, row[name]) for name in SENSE_CELLS[1:]))


def _without_faults(sense: Column) -> Column:
    return F.struct(sense["sense_id"].alias("sense_id"), sense["row"].dropFields("_bad").alias("row"))


def cells(entry: Column) -> Column:
    """The ``CELLS`` of a parsed entry and its senses."""
    senses = F.filter(entry["sense"], lambda s: F.coalesce(s["_id"], F.lit("")) != "")
    rows = F.transform(senses, lambda s: F.struct(s["_id"].alias("sense_id"), F.struct(*X.sense_values(s)).alias("row")))
    return F.struct(F.struct(*X.entry_values(entry)[:6]).alias("row"), rows.alias("senses")).cast(CELLS)


def edited_versions(versions: DataFrame, edits: DataFrame) -> DataFrame:
    """For each entry of ``edits`` (keys and ``edited_at``): ``base_xml``, and ``xml`` and ``instant`` of its newest version.

    The base is the newest version that is not later than the edit, or the oldest
    one if all are later. Versions without a time are older than all others, and
    an edit without a time comes right after them. Equal texts are one version,
    placed where the text was first stored.
    """
    # The joined rows lie together by entry, so neither grouping moves them again.
    texts = versions.select(*KEYS, "xml", "rank", "record_id").join(edits, KEYS).groupBy(*KEYS, F.sha2("xml", 256).alias("digest")).agg(
        F.min_by("rank", "record_id").alias("rank"), F.max("rank").alias("last"), F.first("xml").alias("xml"), F.first("edited_at").alias("edited_at")
    )
    instant = F.col("rank.instant")
    known = F.coalesce(instant.isNull() | (instant <= F.col("edited_at")), F.lit(False))
    return texts.groupBy(*KEYS).agg(
        F.coalesce(F.max_by("xml", F.when(known, F.col("rank"))), F.min_by("xml", "rank")).alias("base_xml"),
        F.max_by("xml", "last").alias("xml"),
        F.max("last").alias("last"),
    ).select(*KEYS, "base_xml", "xml", F.col("last.instant").alias("instant"))


def sheet_edit_conflicts(entries: DataFrame, senses: DataFrame, versions: DataFrame, revisions: DataFrame) -> DataFrame:
    """One row per value that the sheet or the lexicon changed since the version that the sheet row was made from.

    ``entries`` and ``senses`` are the chosen typed sheet rows with ``_bad``,
    ``versions`` the well-formed fragments with their rank, ``revisions`` the edits
    made in the lexicon since its export. Values are compared composed (NFC) and
    without white space at their ends; an empty one is NULL, as is one whose
    entry, sense or map key is missing. ``outcome`` is

    - ``sheet`` or ``lexicon`` if only that side changed the value,
    - ``same`` if both made the same change,
    - ``conflict`` if they made different ones.

    Nothing is said about cells that don't parse (for a sense list: all senses of
    the entry), about listed senses without a row or an id, and about live entries
    whose XML is missing or malformed.
    """
    entries = entries.where(F.col("entry_id").isNotNull())
    edited_at = iso_instant(F.coalesce(N.nonempty(F.col("date_modified")), F.col("date")))
    edits = entries.select(*KEYS, edited_at.alias("edited_at"))
    # Both the base and today's state come from this one pass over the fragments.
    stored_versions = stored(edited_versions(versions, edits), "edited-versions")
    feed = winning_revisions(revisions.join(edits, KEYS, "left_semi"))
    now = apply_revisions(stored_versions.select(*KEYS, "instant", "xml"), feed).select(*KEYS, "state", F.col("xml").alias("now_xml"))

    listed = listed_senses(entries).where("sense_id <> ''").select(*KEYS, "sense_id").distinct()
    rows = senses.select("lexicon_id", "sense_id", F.struct(*SENSE_CELLS, "_bad").alias("row"))
    listed = listed.join(rows, ["lexicon_id", "sense_id"], "left").groupBy(*KEYS).agg(F.collect_list(F.struct("sense_id", "row")).alias("listed"))

    sides = (
        entries.select(*KEYS, F.struct(*ENTRY_CELLS).alias("sheet"), "_bad").join(listed, KEYS, "left")
        .join(stored_versions.select(*KEYS, "base_xml"), KEYS, "left").join(now, KEYS, "left")
    )
    # The head of the XML has an id of its own.
    heads = fragment_heads(sides.withColumnRenamed("entry_id", "_entry_id"), "now_xml")
    sides = heads.where("state is null or state = 'deleted' or status = 'ok'").drop("entry_id").withColumnRenamed("_entry_id", "entry_id")
    parsed = parse_entries(parse_entries(sides, "base_xml", "base"), "now_xml", "now")

    of_sheet = F.struct(F.col("sheet").alias("row"), F.transform(F.filter("listed", lambda s: s["row"].isNotNull()), _without_faults).alias("senses")).cast(CELLS)

    # One row for each side, so that all sides are taken apart by the same expressions.
    sides = {"base": cells(F.col("base")), "sheet": of_sheet, "now": cells(F.col("now"))}
    each_side = parsed.select(*KEYS, "_bad", "listed", F.inline(F.array(*(F.struct(F.lit(side).alias("side"), c.alias("cells")) for side, c in sides.items()))))
    ids = F.transform("cells.senses", lambda s: s["sense_id"])
    first = F.filter("cells.senses", lambda s, i: F.array_position(ids, s["sense_id"]) == i + 1)
    values = F.concat(entry_cell_values(F.col("cells.row")), N.flat_each(first, lambda s, _: sense_cell_values(s["sense_id"], s["row"]), VALUE))

    cell = F.substring_index("field", ".", 1)
    silent = F.exists("listed", lambda s: (s["sense_id"] == F.col("sense_id")) & (s["row"].isNull() | F.array_contains(s["row"]["_bad"], cell)))
    unread = F.when(F.col("sense_id").isNull(), F.array_contains("_bad", cell)).otherwise(F.array_contains("_bad", F.lit("sense")) | F.coalesce(silent, F.lit(False)))
    one = each_side.select(*KEYS, "_bad", "listed", "side", F.inline(values)).where(~F.coalesce(unread, F.lit(False)))
    three = one.groupBy(*KEYS, "sense_id", "field", "item").agg(*(F.max(F.when(F.col("side") == side, F.col("value"))).alias(side) for side in sides))
    # Most values are equal on all sides; only the others are normalised.
    unequal = three.where(~(F.col("base").eqNullSafe(F.col("sheet")) & F.col("base").eqNullSafe(F.col("now"))))
    base, sheet, now = (F.col(f"{side}_value") for side in sides)
    cleaned = unequal.select(*KEYS, "sense_id", "field", "item", *(N.nonempty(utrim(nfc(side))).alias(f"{side}_value") for side in sides))
    outcome = (
        F.when(now.eqNullSafe(base), "sheet").when(sheet.eqNullSafe(base), "lexicon").when(sheet.eqNullSafe(now), "same").otherwise("conflict")
    )
    return cleaned.where(~(base.eqNullSafe(sheet) & base.eqNullSafe(now))).withColumn("outcome", outcome)
