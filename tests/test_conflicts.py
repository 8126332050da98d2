"""Spreadsheet edits compared with the version they started from and the lexicon of today."""

import datetime as dt

import pytest

from lexspark.operators import conflicts
from lexspark.operators import current as C
from lexspark.plans import sheets
from lexspark.sources import sheets as SS

RECORDS = "record_id bigint, file_id bigint, lexicon_id string, source_file string, byte_offset bigint, xml string"
REVISIONS = "revision_id bigint, lexicon_id string, entry_id string, op string, revised_at timestamp, xml string"
SENSE_ROWS = "sheet_row_id bigint, lexicon_id string, sheet_file string, row_no int, sense_id string, pos string, gloss string, def string, reverse string, note string"
ENTRY_ROWS = (
    "sheet_row_id bigint, lexicon_id string, sheet_file string, row_no int, headword string, entry_id string, morph_type string, pronunciation string, "
    "variant_of string, other_forms string, note string, sense string, date string, date_modified string"
)


def day(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def entry(entry_id, modified, headword, inner=""):
    """The XML of an entry made up for the test."""
    when = f' dateModified="{modified}T00:00:00Z"' if modified else ""
    return f'<entry id="{entry_id}"{when}><lexical-unit><form lang="qaa"><text>{headword}</text></form></lexical-unit>{inner}</entry>'


def sense(sense_id, gloss):
    return f'<sense id="{sense_id}"><gloss lang="en"><text>{gloss}</text></gloss></sense>'


@pytest.fixture()
def compare(spark):
    """Runs the comparison over made-up versions, sheet rows and revisions; returns ``{(entry, sense, field, item): (base, sheet, now, outcome)}``."""

    def run(versions, entry_rows, sense_rows=(), revisions=()):
        records = spark.createDataFrame([(i, 1, "lex", "f.lift", i, x) for i, x in enumerate(versions)], RECORDS)
        files = spark.createDataFrame([(1, day("2024-01-01"))], "file_id bigint, exported_at timestamp")
        cells = ["headword", "entry_id", "morph_type", "pronunciation", "variant_of", "other_forms", "note", "sense", "date", "date_modified"]
        rows = spark.createDataFrame([(i, "lex", "entries.csv", i, *(r.get(c) for c in cells)) for i, r in enumerate(entry_rows)], ENTRY_ROWS)
        sense_cells = ["sense_id", "pos", "gloss", "def", "reverse", "note"]
        senses = spark.createDataFrame([(i, "lex", "senses.csv", i, *(r.get(c) for c in sense_cells)) for i, r in enumerate(sense_rows)], SENSE_ROWS)
        feed = spark.createDataFrame([(i, "lex", *r) for i, r in enumerate(revisions)], REVISIONS)
        found = conflicts.sheet_edit_conflicts(
            SS.chosen_entries(SS.typed_entry_rows(rows)), SS.chosen_senses(SS.typed_sense_rows(senses)), C.ok_versions(records, files), feed
        ).collect()
        by_key = {(r["entry_id"], r["sense_id"], r["field"], r["item"]): (r["base_value"], r["sheet_value"], r["now_value"], r["outcome"]) for r in found}
        assert len(by_key) == len(found)
        return by_key

    return run


def test_all_four_outcomes(compare):
    note = lambda t: f'<note><form lang="en"><text>{t}</text></form></note>'
    trait = lambda v: f'<trait name="morph-type" value="{v}"/>'
    old = entry("e", "2024-01-01", "a", trait("stem") + note("n") + sense("s", "one"))
    new = entry("e", "2024-03-01", "b", trait("root") + note("m") + sense("s", "one"))
    row = {"entry_id": "e", "headword": "c", "morph_type": "root", "note": '{"Note": "n"}', "sense": '["s"]', "date_modified": "2024-02-01T00:00:00Z"}
    assert compare([old, new], [row], [{"sense_id": "s", "gloss": '{"en": "uno"}'}]) == {
        ("e", None, "headword", None): ("a", "c", "b", "conflict"),
        ("e", None, "morph_type", None): ("stem", "root", "root", "same"),
        ("e", None, "note", "Note"): ("n", "n", "m", "lexicon"),
        ("e", "s", "gloss", "en"): ("one", "uno", "one", "sheet"),
    }


def test_the_base_is_the_version_in_force_at_the_edit(compare):
    versions = [entry(e, when, word) for e in "abcd" for when, word in [("2024-01-01", "first"), ("2024-03-01", "second"), (None, "undated")]]
    times = {"a": "2024-02-01T00:00:00Z", "b": "2024-03-01T00:00:00Z", "c": "2023-01-01T00:00:00Z", "d": None}
    found = compare(versions, [{"entry_id": e, "headword": "edited", "date_modified": t} for e, t in times.items()])
    assert {k[0]: v[0] for k, v in found.items()} == {"a": "first", "b": "second", "c": "undated", "d": "undated"}
    # All versions are later than the edit.
    assert list(compare(versions[:2], [{"entry_id": "a", "headword": "x", "date": "2020-01-01"}]).values()) == [("first", "x", "second", "conflict")]


def test_revisions_and_deletions_count_as_the_lexicon_of_today(compare):
    versions = [entry(e, "2024-01-01", "old") for e in ("edited", "deleted", "broken", "blank")]
    later = day("2024-05-01")
    revisions = [
        ("edited", "upsert", later, entry("other", None, "new")), ("deleted", " Delete", later, None), ("broken", "upsert", later, "<entry><sense>"),
        ("blank", "upsert", later, None), ("added", "upsert", later, entry("added", None, "new")),
    ]
    names = ["edited", "deleted", "broken", "blank", "added", "only-sheet"]
    found = compare(versions, [{"entry_id": e, "headword": "old", "date_modified": "2024-02-01"} for e in names], revisions=revisions)
    assert {k[0]: v for k, v in found.items()} == {
        "edited": ("old", "old", "new", "lexicon"), "deleted": ("old", "old", None, "lexicon"),
        "added": (None, "old", "new", "conflict"), "only-sheet": (None, "old", None, "sheet"),
    }


def test_relations_are_compared_part_by_part(compare):
    relation = '<relation type="t" ref="r"><trait name="kind" value="a"/><trait name="kind" value="b"/></relation>'
    cell = '{"r": {"type": "t", "traits": {"kind": ["a"], "new": ["x", "y"]}, "summary": "s"}}'
    assert compare([entry("e", "2024-01-01", "w", relation)], [{"entry_id": "e", "headword": "w", "variant_of": cell, "date_modified": "2024-02-01"}]) == {
        ("e", None, "variant_of.kind", "r"): ("a, b", "a", "a, b", "sheet"),
        ("e", None, "variant_of.new", "r"): (None, "x, y", None, "sheet"),
        ("e", None, "variant_of.summary", "r"): (None, "s", None, "sheet"),
    }


def test_what_the_sheet_cannot_say_is_left_out(compare):
    inner = sense("s1", "one") + sense("s1", "again") + sense("s2", "two") + sense("s3", "three") + sense("", "none") + sense("gone", "out")
    versions = [entry(e, "2024-01-01", "café", inner) for e in ("listed", "unread")]
    same = {"headword": " café ", "date_modified": "2024-02-01", "morph_type": ""}
    rows = [same | {"entry_id": "listed", "sense": '["s1", "s1", "s2", "s3"]'}, same | {"entry_id": "unread", "sense": "[broken", "other_forms": "{broken"}]
    # Sense s2 has no row, and the gloss of s3 does not parse; the sheet dropped the sense "gone".
    found = compare(versions, rows, [{"sense_id": "s1", "gloss": '{"en": "one"}'}, {"sense_id": "s3", "pos": "Noun", "gloss": "{broken"}])
    assert found == {("listed", "s3", "pos", None): (None, "Noun", None, "sheet"), ("listed", "gone", "gloss", "en"): ("out", None, "out", "sheet")}


def test_odd_tables(spark, odd):
    found = sheets.sheet_edit_conflicts(spark, odd).collect()
    keys = {(r["lexicon_id"], r["entry_id"], r["sense_id"], r["field"], r["item"]) for r in found}
    assert found and len(keys) == len(found)
    for r in found:
        base, sheet, now = r["base_value"], r["sheet_value"], r["now_value"]
        assert r["outcome"] == ("sheet" if now == base else "lexicon" if sheet == base else "same" if sheet == now else "conflict")
        assert not (base == sheet == now) and "" not in (base, sheet, now)
