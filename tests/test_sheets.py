"""Spreadsheet jobs, compared with a plain-Python reading of the same tables."""

import pytest

import brute
from lexspark.plans import sheets


def _payload(p):
    if p is None:
        return None
    traits = tuple(sorted((k, tuple(v)) for k, v in p["traits"].items())) if p["traits"] else None
    return (p["type"], traits, p["summary"])


def _freeze(m, value=lambda v: v):
    if m is None:
        return None
    return tuple(sorted((k, value(v)) for k, v in m.items()))


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_read_sheet_tables(spark, folder, scratch):
    got = {
        (r.sheet_row_id, r.lexicon_id, r.headword, r.entry_id, r.morph_type, r.pronunciation, _freeze(r.variant_of, _payload),
         _freeze(r.other_forms), _freeze(r.note), tuple(r.sense) if r.sense is not None else None, r.date, r.date_modified)
        for r in sheets.read_sheet_tables(spark, folder, scratch).collect()
    }
    want = {
        (e["sheet_row_id"], e["lexicon_id"], e["headword"], e["entry_id"], e["morph_type"], e["pronunciation"],
         _freeze(e["variant_of"]), _freeze(e["other_forms"]), _freeze(e["note"]),
         tuple(e["sense"]) if e["sense"] is not None else None, e["date"], e["date_modified"])
        for e in brute.sheet_entries(folder).values()
    }
    assert got == want
    senses = spark.read.parquet(f"{scratch}/senses")
    assert senses.count() == len(brute.sheet_senses(folder))


def test_attach_senses(spark, folder):
    def rec(s):
        return (s["sense_id"], s["pos"], _freeze(s["gloss"]), _freeze(s["def"]), _freeze(s["reverse"]), _freeze(s["note"]))

    got = {
        (r.lexicon_id, r.entry_id): None if r.senses is None else tuple(rec(s.asDict()) for s in r.senses)
        for r in sheets.attach_senses(spark, folder).collect()
    }
    want = {k: None if v is None else tuple(rec(s) for s in v) for k, v in brute.attach_senses(folder).items()}
    assert got == want


def test_orphan_sense_rows(spark, folder):
    assert {tuple(r) for r in sheets.orphan_sense_rows(spark, folder).collect()} == brute.orphan_sense_rows(folder)


def test_nest_notes(spark, folder):
    assert {tuple(r) for r in sheets.nest_notes(spark, folder).collect()} == brute.nest_notes(folder)


def test_nest_relations(spark, folder):
    got = {
        (r.lexicon_id, r.entry_id, r.key, r.type, r.ref, tuple((t.name, t.value) for t in r.traits), r.summary)
        for r in sheets.nest_relations(spark, folder).collect()
    }
    assert got == brute.nest_relations(folder)


def test_nest_custom_fields(spark, folder):
    assert {tuple(r) for r in sheets.nest_custom_fields(spark, folder).collect()} == brute.nest_custom_fields(folder)


def test_merge_sheet_edits(spark, folder, scratch):
    got = {tuple(r) for r in sheets.merge_sheet_edits(spark, folder, scratch).collect()}
    assert got == brute.merge_sheet_edits(folder, brute.current(folder))


def test_sheet_vs_xml_diff(spark, folder):
    got = {(r.lexicon_id, r.entry_id, r.status, tuple(r.changed)) for r in sheets.sheet_vs_xml_diff(spark, folder).collect()}
    assert got == brute.sheet_vs_xml_diff(folder, brute.current(folder))


def test_nullify_empty(spark, folder):
    got = {
        (r.sheet_row_id, r.headword, r.entry_id, r.morph_type, r.pronunciation, _freeze(r.other_forms), _freeze(r.note),
         tuple(r.sense) if r.sense is not None else None, r.date, r.date_modified)
        for r in sheets.nullify_empty(spark, folder).collect()
    }
    assert got == brute.nullify_empty(folder)


def test_migrate_legacy_sheets(spark, folder, scratch):
    import json

    cells = ["variant_of", "other_forms", "note", "sense"]
    got = {
        r.sheet_row_id: {c: (json.loads(r[c]) if r[c] is not None else None) for c in cells}
        for r in sheets.migrate_legacy_sheets(spark, folder, scratch).collect()
    }
    assert got == brute.legacy_cells(folder, "entry_sheet", cells)
    sense_cells = ["gloss", "def", "reverse", "note"]
    senses = {
        r.sheet_row_id: {c: (json.loads(r[c]) if r[c] is not None else None) for c in sense_cells}
        for r in spark.read.parquet(f"{scratch}/senses").collect()
    }
    assert senses == brute.legacy_cells(folder, "sense_sheet", sense_cells)


def test_nest_senses(spark, folder):
    def pairs(a):
        return None if a is None else tuple((x.lang, x.text) for x in a)

    got = {
        (r.lexicon_id, r.entry_id, r.sense_ord, r.sense_id, r.pos, pairs(r.gloss), pairs(r.definition), pairs(r.reversal),
         None if r.notes is None else tuple((n.type, n.text) for n in r.notes))
        for r in sheets.nest_senses(spark, folder).collect()
    }
    assert got == brute.nest_senses(folder)


def test_nest_entries(spark, folder):
    assert {tuple(r) for r in sheets.nest_entries(spark, folder).collect()} == brute.nest_entries(folder)
