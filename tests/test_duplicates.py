"""Merging duplicate entries."""

import datetime as dt
import glob
import os
import random
import unicodedata
import xml.etree.ElementTree as ET

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lexspark.functions.dates import iso_instant
from lexspark.functions.entryedit import merge_entries
from lexspark.operators import extract as X
from lexspark.plans import convert, corpus


def test_the_first_entry_takes_what_the_others_have():
    """Entries made up for the test."""
    entries = [
        '<entry id="a"><citation/><relation ref="b"/><relation ref="z"/><sense id="1"><relation ref="c"/></sense></entry>',
        '<entry id="b"><pronunciation/><note/><sense id="2"><example/><relation ref="gone"/></sense><relation ref="a"/></entry>',
    ]
    merged = ET.fromstring(merge_entries(entries, ["a", "b"], {"gone": "new", "b": "a"}))
    assert merged.get("id") == "a" and [c.tag for c in merged] == ["citation", "relation", "sense", "note", "sense"]
    assert [r.get("ref") for r in merged.iter("relation")] == ["z", "c", "new"]


@pytest.fixture()
def folder(tmp_path):
    """Lexicons made up for the test, where many entries share a guid, or a headword and a gloss."""
    rng, t0, records = random.Random(4), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), []
    for i in range(240):
        word, guid, date = rng.choice(["k\u00e1", "ka\u0301", "Ka", "", *map(str, range(40))]), rng.choice(["", "", "", f"g{rng.randint(0, 99)}"]), rng.choice(["", f' dateCreated="{2000 + i % 9}"'])
        gloss = lambda: "".join(f'<gloss lang="{rng.choice(["en", "pt"])}"><text>{rng.choice(["Sun", "sun", "\u00c9", "e\u0301", "", "a", "b", "c"])}</text></gloss>' for _ in range(rng.randint(0, 2)))
        relation = lambda: f'<relation type="t" ref="{rng.choice(["", "none", *(f"e{rng.randint(0, 239)}" for _ in range(8))])}"/>' * rng.randint(0, 1)
        senses = "".join(f'<sense id="s{i}_{k}">{gloss()}{relation()}</sense>' for k in range(rng.randint(0, 3)))
        xml = f'<entry id="e{i}" guid="{guid}"{date}><lexical-unit><form lang="qaa"><text>{word}</text></form></lexical-unit>{relation()}{senses}</entry>'
        records.append(dict(record_id=i, file_id=i % 2, lexicon_id=f"L{i % 2}", source_file="x", byte_offset=i, ingested_at=t0, xml=xml))
    files = [dict(file_id=k, lexicon_id=f"L{k}", source_file="x", producer=None, lift_version="0.13", exported_at=t0, header_xml=None, doc_lang="qaa", analysis_langs=["en"]) for k in (0, 1)]
    pq.write_table(pa.Table.from_pylist(records), tmp_path / "lift_records.parquet")
    pq.write_table(pa.Table.from_pylist(files), tmp_path / "lift_files.parquet")
    return str(tmp_path)


def test_groups_equal_a_plain_search(spark, folder, scratch):
    lex = corpus.current_lex(spark, folder).checkpoint()
    created = {(r[0], r[1]): r[2] for r in lex.select("lexicon_id", "entry_id", iso_instant("entry._dateCreated")).collect()}
    n_senses = {(r["lexicon_id"], r["entry_id"]): len(r["entry"]["sense"] or []) for r in lex.collect()}
    group = {k: {k} for k in created}
    shared = {}

    def link(value, key):
        other = shared.setdefault((key[0], value), key)
        if group[other] is not group[key]:
            group[other] |= group[key]
            for k in group[key]:
                group[k] = group[other]

    for r in lex.collect():
        if r["entry"]["_guid"]:
            link(r["entry"]["_guid"], (r["lexicon_id"], r["entry_id"]))
    form = lambda s: unicodedata.normalize("NFC", s)
    words = {(r["lexicon_id"], r["entry_id"]): form(r["headword"]) for r in X.headwords(lex).collect() if r["headword"]}
    for r in X.glosses(lex).collect():
        key = r["lexicon_id"], r["entry_id"]
        if r["text"] and r["lang"] is not None and key in words:
            link((words[key], r["lang"], form(form(r["text"]).casefold())), key)
    groups = {id(g): g for g in group.values() if len(g) > 1}.values()
    relations = [(r["lexicon_id"], r["entry_id"], r["ref"]) for r in X.relations(lex).collect()]
    expected = {}
    for g in groups:
        kept = min(g, key=lambda k: (created[k] is not None, created[k] or 0, k[1]))
        merged = {k[1] for k in g if k != kept}
        expected[kept] = (sorted(merged), sum(map(n_senses.get, g)), sum(x == kept[0] and ref in merged and (x, e) not in g for x, e, ref in relations))
    found = convert.merge_duplicate_entries(spark, folder, scratch).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in found} == expected
    assert len(expected) > 5 and any(v[2] for v in expected.values())

    gone = {(r["lexicon_id"], r["merged_id"]) for r in spark.read.parquet(os.path.join(scratch, "redirects")).collect()}
    assert gone == {(k[0], m) for k, v in expected.items() for m in v[0]}
    ids, refs = set(), set()
    for f in glob.glob(os.path.join(scratch, "files", "*", "*", "*.txt")):
        lexicon = f.split("lexicon_id=")[1].split("/")[0]
        for entry in ET.parse(f).getroot().findall("entry"):
            ids.add((lexicon, entry.get("id")))
            refs |= {(lexicon, r.get("ref")) for r in entry.iter("relation")}
            if (lexicon, entry.get("id")) in expected:
                assert len(entry.findall("sense")) == expected[lexicon, entry.get("id")][1]
    assert ids == set(created) - gone and not refs & gone
