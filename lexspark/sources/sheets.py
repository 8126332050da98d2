"""Flat entry and sense spreadsheets: typing, legacy migration and version choice.

Sheet cells are text. Current sheets hold JSON cells; legacy sheets hold
Python literals (tuples, ``None``, ``\\xa0`` escapes) that JSON readers do not
accept. Legacy cells are rewritten to JSON by a small Arrow-batched helper
(the standard library's ``ast.literal_eval``); everything else is
``from_json`` with a fixed schema.
"""

from __future__ import annotations

import ast
import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexspark.functions.dates import iso_instant
from lexspark.functions.schema import REL_MAP_DDL
from lexspark.functions.text import guard_formula, unguard_formula

ENTRY_CELLS = ["headword", "entry_id", "morph_type", "pronunciation", "variant_of", "these_vars", "other_forms", "note", "sense", "date", "date_modified"]
SENSE_CELLS = ["sense_id", "pos", "gloss", "def", "reverse", "note", "these_vars"]

# Nested cells and the schema each parses to.
ENTRY_NESTED = {
    "variant_of": REL_MAP_DDL,
    "other_forms": "map<string,string>",
    "note": "map<string,string>",
    "sense": "array<string>",
}
SENSE_NESTED = {
    "gloss": "map<string,string>",
    "def": "map<string,string>",
    "reverse": "map<string,string>",
    "note": "map<string,string>",
}


def is_legacy(sheet_file: Column) -> Column:
    return sheet_file.contains("legacy")


def _legacy_value(v, relation_map: bool):
    if isinstance(v, tuple):
        return [_legacy_value(x, False) for x in v]
    if isinstance(v, list):
        return [_legacy_value(x, False) for x in v]
    if isinstance(v, dict):
        if relation_map:
            return {k: _legacy_relation(r) for k, r in v.items()}
        return {k: _legacy_value(x, False) for k, x in v.items()}
    return v


def _legacy_relation(rel):
    if not isinstance(rel, dict):
        return rel
    traits = {}
    for name, value in rel.items():
        if name in ("type", "summary"):
            continue
        if isinstance(value, (tuple, list)):
            traits[name] = [str(x) for x in value]
        elif value is None:
            traits[name] = []
        else:
            traits[name] = [str(value)]
    return {"type": rel.get("type"), "traits": traits, "summary": rel.get("summary")}


def legacy_cell_to_json(cell: str | None, relation_map: bool = False) -> str | None:
    """A Python-literal cell as JSON text; NULL for an empty cell or ``None``.

    Raises ``ValueError`` when the cell is not a Python literal.
    """
    if cell is None or cell.strip() == "":
        return None
    v = ast.literal_eval(cell.strip())
    if v is None:
        return None
    return json.dumps(_legacy_value(v, relation_map), ensure_ascii=False)


def legacy_notes_to_json(cell: str | None) -> str | None:
    """A legacy note cell as JSON text, each list value joined to one text with ' ,'."""
    notes = json.loads(legacy_cell_to_json(cell) or "null")
    if isinstance(notes, dict):
        notes = {k: " ,".join(map(str, v)) if isinstance(v, list) else v for k, v in notes.items()}
    return None if notes is None else json.dumps(notes, ensure_ascii=False)


def _convert_series(s: pd.Series, convert) -> pd.Series:
    def one(cell):
        try:
            return convert(cell)
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            return "\x00unparsable"

    return s.map(one)


@F.pandas_udf(T.StringType())
def legacy_to_json(cells: pd.Series) -> pd.Series:
    """Python-literal cells to JSON text; unparsable cells become the marker ``\\x00unparsable``."""
    return _convert_series(cells, legacy_cell_to_json)


@F.pandas_udf(T.StringType())
def legacy_relations_to_json(cells: pd.Series) -> pd.Series:
    """Legacy ``variant_of`` cells to JSON with each relation as ``{type, traits, summary}``."""
    return _convert_series(cells, lambda cell: legacy_cell_to_json(cell, True))


@F.pandas_udf(T.StringType())
def legacy_note_texts_to_json(cells: pd.Series) -> pd.Series:
    """Legacy ``note`` cells to JSON with one text per key."""
    return _convert_series(cells, legacy_notes_to_json)


UNPARSABLE = "\x00unparsable"


def _json_cell(c: str, legacy: Column) -> Column:
    only_legacy = F.when(legacy, F.col(c))
    conv = {"variant_of": legacy_relations_to_json, "note": legacy_note_texts_to_json}.get(c, legacy_to_json)(only_legacy)
    return F.when(legacy, conv).otherwise(F.when(F.trim(F.col(c)) != "", F.col(c)))


def migrate_legacy(sheet: DataFrame, cells: list[str]) -> DataFrame:
    """Legacy rows with their nested ``cells`` rewritten as JSON.

    A cell that is no Python literal becomes NULL; its text is kept in
    ``unreadable``, a map from cell name to text.
    """
    legacy = sheet.where(is_legacy(F.col("sheet_file")))
    out = legacy.select("*", *[legacy_relations_to_json(F.col(c)).alias(f"_j_{c}") if c == "variant_of" else legacy_to_json(F.col(c)).alias(f"_j_{c}") for c in cells])
    unreadable = F.filter(
        F.array(*[F.when(F.col(f"_j_{c}") == UNPARSABLE, F.struct(F.lit(c).alias("key"), F.col(c).alias("value"))) for c in cells]), lambda x: x.isNotNull()
    )
    return out.select(
        *[c for c in sheet.columns if c not in cells],
        *[F.when(F.col(f"_j_{c}") != UNPARSABLE, F.col(f"_j_{c}")).alias(c) for c in cells],
        F.map_from_entries(unreadable).alias("unreadable"),
    )


def migrate_legacy_entries(entry_sheet: DataFrame) -> DataFrame:
    """Legacy entry rows: ``sheet_row_id, lexicon_id, entry_id`` and the nested cells as JSON."""
    m = migrate_legacy(entry_sheet, ["variant_of", "other_forms", "note", "sense"])
    return m.select("sheet_row_id", "lexicon_id", "entry_id", "variant_of", "other_forms", "note", "sense")


def migrate_legacy_senses(sense_sheet: DataFrame) -> DataFrame:
    """Legacy sense rows with gloss, def, reverse and note as JSON."""
    m = migrate_legacy(sense_sheet, ["gloss", "def", "reverse", "note"])
    return m.select("sheet_row_id", "lexicon_id", "sheet_file", "sense_id", "gloss", "def", "reverse", "note")


def _typed(sheet: DataFrame, nested: dict[str, str], keep: list[str]) -> DataFrame:
    """Rows with nested cells parsed; adds ``_bad``, the names of cells that did not parse."""
    legacy = is_legacy(F.col("sheet_file"))
    js = sheet.select("*", *[_json_cell(c, legacy).alias(f"_j_{c}") for c in nested])
    parsed = js.select(
        "*",
        *[
            F.when(F.col(f"_j_{c}") != UNPARSABLE, F.from_json(F.col(f"_j_{c}"), ddl, {"mode": "PERMISSIVE"})).alias(f"_p_{c}")
            for c, ddl in nested.items()
        ],
    )
    bad = F.filter(
        F.array(*[F.when(F.col(f"_j_{c}").isNotNull() & F.col(f"_p_{c}").isNull() & (F.col(f"_j_{c}") != "null"), F.lit(c)) for c in nested]),
        lambda x: x.isNotNull(),
    )
    return parsed.select(*keep, *[F.col(f"_p_{c}").alias(c) for c in nested], bad.alias("_bad"))


def typed_entry_rows(entry_sheet: DataFrame) -> DataFrame:
    """Entry sheet rows typed, with the formula guard undone and ``_bad`` listing unparsable cells."""
    t = _typed(
        entry_sheet,
        ENTRY_NESTED,
        ["sheet_row_id", "lexicon_id", "sheet_file", "row_no", "headword", "entry_id", "morph_type", "pronunciation", "date", "date_modified"],
    )
    return t.select(
        "sheet_row_id", "lexicon_id", "sheet_file", "row_no",
        unguard_formula(F.col("headword")).alias("headword"), unguard_formula(F.col("entry_id")).alias("entry_id"),
        "morph_type", "pronunciation", "variant_of", "other_forms", "note", "sense", "date", "date_modified", "_bad",
    )


ENTRY_TABLE_COLUMNS = [
    "sheet_row_id", "lexicon_id", "headword", "entry_id", "morph_type", "pronunciation", "variant_of",
    "other_forms", "note", "sense", "date", "date_modified",
]


def read_entry_sheet(entry_sheet: DataFrame) -> DataFrame:
    """The typed entries table: one row per sheet row, columns of the flat entries table."""
    return typed_entry_rows(entry_sheet).select(*ENTRY_TABLE_COLUMNS)


def typed_sense_rows(sense_sheet: DataFrame) -> DataFrame:
    """Sense sheet rows typed: gloss, def, reverse and note as maps; ``_bad`` lists unparsable cells."""
    return _typed(sense_sheet, SENSE_NESTED, ["sheet_row_id", "lexicon_id", "sheet_file", "row_no", "sense_id", "pos"])


def quarantine(typed: DataFrame, raw: DataFrame) -> DataFrame:
    """Rows with at least one unparsable cell: ``sheet_row_id, lexicon_id, sheet_file, column, cell``."""
    bad = typed.where(F.size("_bad") > 0).select("sheet_row_id", F.explode("_bad").alias("column"))
    cells = raw.select("sheet_row_id", "lexicon_id", "sheet_file", F.to_json(F.struct(*[c for c in raw.columns])).alias("row"))
    return bad.join(cells, "sheet_row_id").select("sheet_row_id", "lexicon_id", "sheet_file", "column", "row")


def chosen_entries(typed_entries: DataFrame) -> DataFrame:
    """Per ``(lexicon_id, entry_id)`` the row with the latest ``date_modified`` (NULL oldest), ties to the greater row id."""
    ranked = typed_entries.where(F.col("entry_id").isNotNull())
    rank = F.struct(iso_instant(F.col("date_modified")).alias("t"), F.col("sheet_row_id"))
    cols = [c for c in ranked.columns if c not in ("lexicon_id", "entry_id")]
    return ranked.groupBy("lexicon_id", "entry_id").agg(F.max_by(F.struct(*cols), rank).alias("r")).select(
        "lexicon_id", "entry_id", "r.*"
    )


def chosen_senses(typed_senses: DataFrame) -> DataFrame:
    """Per ``(lexicon_id, sense_id)`` the row with the greatest ``sheet_row_id``."""
    s = typed_senses.where(F.col("sense_id").isNotNull())
    cols = [c for c in s.columns if c not in ("lexicon_id", "sense_id")]
    return s.groupBy("lexicon_id", "sense_id").agg(F.max_by(F.struct(*cols), F.col("sheet_row_id")).alias("r")).select(
        "lexicon_id", "sense_id", "r.*"
    )


def guard_formulas(entry_sheet: DataFrame, undo: bool = False) -> DataFrame:
    """``headword`` and ``entry_id`` with the spreadsheet formula guard added (or removed with ``undo``)."""
    f = unguard_formula if undo else guard_formula
    return entry_sheet.select("sheet_row_id", f(F.col("headword")).alias("headword"), f(F.col("entry_id")).alias("entry_id"))
