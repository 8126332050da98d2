"""Spreadsheet edits written back into whole XML entries."""

import glob
import os
import xml.etree.ElementTree as ET

import pytest

from lexspark.functions.entryedit import edit_entry

# An entry made up for the test.
ENTRY = """<entry id="e" dateModified="2020-01-01"><lexical-unit><form lang="qaa"><text>old</text></form></lexical-unit>
<citation><form lang="qaa"><text>cited</text></form></citation><trait name="morph-type" value="stem"/><etymology type="x"/>
<note><form lang="en"><text>see <span>this</span></text></form><form lang="pt"><text>b</text></form></note><note type="x"><form lang="en"><text>gone</text></form></note>
<relation type="t" ref="r" order="2"><trait name="kind" value="a"/><trait name="kind" value="b"/></relation><relation type="t" ref=""/>
<sense id="s1"><gloss lang="en"><text>one</text></gloss><gloss lang="pt"><text>um</text></gloss><example source="z"><form lang="qaa"><text>ex</text></form></example></sense>
<sense id="s2"><example/></sense><sense id="s1"><gloss lang="en"><text>again</text></gloss></sense></entry>"""


def row(**cells):
    names = ["headword", "morph_type", "pronunciation", "variant_of", "other_forms", "note", "date", "date_modified"]
    return dict.fromkeys(names) | {"_bad": []} | cells


def test_only_changed_values_are_touched():
    sense = lambda **cells: dict.fromkeys(["pos", "gloss", "def", "reverse", "note"]) | {"_bad": []} | cells
    relations = {"r": {"type": "t", "traits": {"kind": ["a"]}, "summary": "new"}, "null": {"type": "t", "traits": None, "summary": None}}
    listed = [
        {"sense_id": "s3", "row": sense(pos="Noun", **{"def": {"en": "d", "pt": "e"}})}, {"sense_id": "s1", "row": sense(gloss={"en": "one", "fr": "un"})},
        {"sense_id": "s1", "row": None}, {"sense_id": "s4", "row": None},
    ]
    cells = row(headword="new <&>", morph_type="stem", note={"Note": "see this, b", "y": "1"}, variant_of=relations, other_forms={"f": "v"}, date_modified="2021")
    xml, removed = edit_entry(ENTRY, cells, listed, "qaa", "en")
    entry = ET.fromstring(xml)
    text = lambda path: ["".join(t.itertext()) for t in entry.findall(path)]
    assert text("lexical-unit/form/text") == ["new <&>"] and text("citation/form/text") == ["cited"] and entry.find("etymology") is not None
    assert [n.get("type") for n in entry.findall("note")] == [None, "y"] and entry.find("note/form/text/span") is not None
    assert [(r.get("ref"), r.get("order")) for r in entry.findall("relation")] == [("r", "2"), ("", None)]
    assert [t.get("value") for t in entry.findall("relation/trait")] == ["a"] and text("relation/field/form/text") == ["new"]
    assert [s.get("id") for s in entry.findall("sense")] == ["s3", "s1", "s1"] and len(entry.findall("sense/definition")) == 1
    assert text("sense/gloss/text") == ["one", "un", "again"] and text("sense/example/form/text") == ["ex"]
    assert len(removed) == 1 and ET.fromstring(removed[0]).get("id") == "s2"


def test_cells_that_do_not_parse_change_nothing():
    bad = ["variant_of", "other_forms", "note", "sense"]
    xml, removed = edit_entry(ENTRY, row(headword="old", morph_type="stem", date_modified="2020-01-01", _bad=bad), None, "qaa", "en")
    assert ET.canonicalize(xml) == ET.canonicalize(ENTRY) and removed == []


def _clean(value):
    """A table value without numbers in keys, empty values and white space at the ends."""
    if isinstance(value, dict):
        found = [(k.rstrip("0123456789").removesuffix("_") if k.rstrip("0123456789").endswith("_") else k, _clean(v)) for k, v in value.items()]
        return sorted((f for f in found if f[1]), key=repr) or None
    return (value.strip() or None) if isinstance(value, str) else value
