"""Edge cases of the entry format, each checked on a small corpus built here.

Every entry, id and text below is made up for the test.
"""

import datetime as dt
import unicodedata

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lexspark.plans import corpus

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
NFD = unicodedata.normalize("NFD", "ká")


def _lu(text, lang="qaa"):
    return f'<lexical-unit><form lang="{lang}"><text>{text}</text></form></lexical-unit>'


FRAGMENTS = [
    # a byte-order mark, CRLF line ends, guid before id, doubled spaces and 'name ="x"'
    (1, "L1", '﻿<entry guid="g1"  id="e1"\r\n dateCreated="2020-01-01T00:00:00Z">' + _lu("one")
     + '<trait  name ="morph-type" value="000"/>\r\n'
     + '<note><form lang="en"><text>a</text></form><form lang="en"><text>b</text></form></note>'
     + '<field type="literal-meaning"><form lang="en"><text>lit</text></form></field>'
     + '<note><form lang="en"><text>second</text></form></note><note><form lang="en"><text>third</text></form></note>'
     + '<relation type="Compare" ref="=e2"/><relation type="_component-lexeme" ref=""/><relation type="Compare" ref=""/>'
     + '<sense id="s1"><grammatical-info value="Noun"><trait name="note" value="a &quot;quoted&quot;, value"/></grammatical-info>'
     + '<gloss lang="en"><text>first</text></gloss><gloss lang="en"><text>last</text></gloss>'
     + '<definition><form lang="en"><text>a <span>nested <span>span</span></span> and &lt;span&gt; kept</text></form></definition>'
     + '<trait name="semantic-domain-ddp4" value="1.1"/><trait name="semantic-domain-ddp4" value="1.1"/>'
     + '<note type="x"><form lang="en"><text>1</text></form></note><note type="x_1"><form lang="en"><text>2</text></form></note>'
     + '<note type="x"><form lang="en"><text>3</text></form></note></sense></entry>'),
    # a malformed fragment between good ones
    (2, "L1", '<entry id="bad"><lexical-unit><form lang="qaa"><text>x</form></lexical-unit></entry>'),
    # an id that starts with '=', with no senses; the headword NA is text
    (3, "L1", '<entry id="=e2" guid="g2">' + _lu("NA") + "</entry>"),
    # a decomposed headword and its composed twin
    (4, "L1", '<entry id="e3" guid="g3">' + _lu(NFD) + "</entry>"),
    (5, "L1", '<entry id="e4" guid="g4">' + _lu("ká") + "</entry>"),
    # the same id in another lexicon never links to L1
    (6, "L2", '<entry id="e1" guid="g5">' + _lu("other") + '<relation type="Compare" ref="=e2"/></entry>'),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    d = tmp_path_factory.mktemp("edge-corpus")
    recs = [
        dict(record_id=r, file_id=1, lexicon_id=lex, source_file=f"{lex}.lift", byte_offset=r, xml=x, ingested_at=T0)
        for r, lex, x in FRAGMENTS
    ]
    files = [dict(file_id=1, lexicon_id="L1", source_file="L1.lift", producer=None, lift_version="0.13", exported_at=T0,
                  header_xml=None, doc_lang="qaa", analysis_langs=["en"])]
    pq.write_table(pa.Table.from_pylist(recs), d / "lift_records.parquet")
    pq.write_table(pa.Table.from_pylist(files), d / "lift_files.parquet")
    return str(d)


def _by_key(df, *key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_good_entries_survive_a_malformed_neighbour(spark, folder):
    cur = _by_key(corpus.current_entries(spark, folder), "lexicon_id", "entry_id")
    assert set(cur) == {("L1", "e1"), ("L1", "=e2"), ("L1", "e3"), ("L1", "e4"), ("L2", "e1")}
    assert cur[("L1", "e1")].guid == "g1" and cur[("L1", "e1")].date_created == "2020-01-01T00:00:00Z"


def test_codes_stay_text_and_layout_does_not_matter(spark, folder):
    mt = _by_key(corpus.morph_types(spark, folder), "lexicon_id", "entry_id")
    assert mt[("L1", "e1")].morph_type == "000"


def test_entities_and_commas_in_attributes_are_kept(spark, folder):
    pos = _by_key(corpus.parts_of_speech(spark, folder), "entry_id", "sense_ord")
    assert [tuple(t) for t in pos[("e1", 0)].traits] == [("note", 'a "quoted", value')]


def test_notes_keep_order_and_join_forms(spark, folder):
    notes = sorted((r.ord, r.type, r.text) for r in corpus.note_texts(spark, folder).collect() if r.entry_id == "e1" and r.sense_ord is None)
    assert notes == [(0, "Note", "a, b"), (1, "Note", "second"), (2, "Note", "third")]


def test_note_keys_take_the_first_free_suffix(spark, folder):
    keys = {(r.sense_ord, r.ord): r.key for r in corpus.number_notes(spark, folder).collect() if r.entry_id == "e1"}
    assert [keys[(None, i)] for i in range(3)] == ["Note", "Note_1", "Note_2"]
    assert [keys[(0, i)] for i in range(3)] == ["x", "x_1", "x_2"]


def test_empty_refs_are_numbered_and_self_closing_relations_have_no_traits(spark, folder):
    keys = sorted((r.ord, r.ref, r.key) for r in corpus.number_empty_refs(spark, folder).collect() if r.lexicon_id == "L1" and r.entry_id == "e1")
    assert keys == [(0, "=e2", "=e2"), (1, None, "null"), (2, None, "null_1")]
    rels = [r for r in corpus.relations(spark, folder).collect() if r.lexicon_id == "L1" and r.entry_id == "e1"]
    assert all(list(r.traits) == [] for r in rels)


def test_markup_is_flattened_and_escaped_markup_kept(spark, folder):
    (d,) = [r for r in corpus.definitions(spark, folder).collect() if r.entry_id == "e1"]
    assert d.text == "a nested span and <span> kept"


def test_repeated_gloss_language_keeps_the_last_in_the_map(spark, folder):
    s = _by_key(corpus.senses_table(spark, folder), "entry_id", "sense_ord")[("e1", 0)]
    assert s.gloss == {"en": "last"}
    assert len([r for r in corpus.glosses(spark, folder).collect() if r.entry_id == "e1"]) == 2


def test_backlinks_match_raw_ids_within_one_lexicon(spark, folder):
    back = _by_key(corpus.entry_backlinks(spark, folder), "lexicon_id", "entry_id")
    assert set(back[("L1", "=e2")].these_vars) == {"e1"}
    assert back[("L1", "e1")].these_vars is None


def test_entry_without_senses_and_text_na(spark, folder):
    e = _by_key(corpus.entries_table(spark, folder), "lexicon_id", "entry_id")[("L1", "=e2")]
    assert e.sense is None and e.headword == "NA"


def test_decomposed_headwords_stay_decomposed_but_group_with_composed(spark, folder):
    hw = _by_key(corpus.headwords(spark, folder), "lexicon_id", "entry_id")
    assert hw[("L1", "e3")].headword == NFD
    groups = corpus.homograph_groups(spark, folder).collect()
    assert [(g.headword_nfc, list(g.entry_ids)) for g in groups] == [("ká", ["e3", "e4"])]


def test_a_repeated_trait_on_one_sense_counts_once_per_domain(spark, folder):
    rows = [tuple(r) for r in corpus.semantic_domain_counts(spark, folder).collect()]
    assert rows == [("L1", "1.1", 1, 1)]


def test_only_texts_with_tags_or_outer_space_are_cleaned(spark):
    from pyspark.sql import functions as F

    from lexspark.functions import text

    usual = ["<text>a b</text>", "<text>a &amp; b</text><text></text>", "<gloss lang='en'> <text>x</text> </gloss>"]
    changed = {"<text> a</text>": "<text>a</text>", "<text>a&#160;</text>": "<text>a</text>", "<text>a <b>c</b></text>": "<text>a c</text>", "<text>a\u2003</text >": "<text>a</text >"}
    rows = spark.createDataFrame([(x,) for x in [*usual, *changed]], "xml string")
    found = rows.select("xml", text.plain_text_elements("xml"), F.col("xml").rlike(text._TEXT_TO_CLEAN)).collect()
    assert {x: (clean, searched) for x, clean, searched in found} == {**{x: (x, False) for x in usual}, **{x: (y, True) for x, y in changed.items()}}


def test_outer_space_that_tags_enclose_is_removed_too(spark):
    from lexspark.functions import text

    wanted = {"<text><b> a</b> c</text>": "<text>a c</text>", "<text>a<i>&#32;</i></text><text> d</text>": "<text>a</text><text>d</text>", "<text><b/></text>": "<text></text>"}
    rows = spark.createDataFrame([(x,) for x in wanted], "xml string")
    assert dict(rows.select("xml", text.plain_text_elements("xml")).collect()) == wanted
