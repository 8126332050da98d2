"""Audit rules on a small corpus built here, where every rule fires at least once.

All entries, ids and texts below are made up for the test.
"""

import collections
import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lexspark.plans import corpus

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _entry(eid, body, guid="g"):
    return f'<entry id="{eid}" guid="{guid}" dateCreated="2020-01-01T00:00:00Z" dateModified="2021-01-01T00:00:00Z">{body}</entry>'


def _lu(text="wa", lang="qaa"):
    return f'<lexical-unit><form lang="{lang}"><text>{text}</text></form></lexical-unit>'


CLEAN = _lu() + '<trait name="morph-type" value="stem"/><sense id="s-clean"><gloss lang="en"><text>water</text></gloss></sense>'

FRAGMENTS = [
    # (record_id, lexicon, xml)
    (1, "L1", _entry("clean", CLEAN)),
    # domains: relation trait, relation field, entry trait, empty field type, note form lang, gloss lang, reversal lang
    (2, "L1", _entry("dom", _lu()
        + '<trait name="bogus" value="x"/>'
        + '<field><form lang="en"><text>no type</text></form></field>'
        + '<note><form lang="xx"><text>n</text></form></note>'
        + '<relation type="Compare" ref="clean"><trait name="dialect-label" value="d"/>'
        + '<field type="oops"><form lang="en"><text>f</text></form></field></relation>'
        + '<sense id="s-dom"><gloss lang="de"><text>Wasser</text></gloss>'
        + '<reversal type="fr"><form lang="fr"><text>eau</text></form></reversal></sense>')),
    (3, "L1", _entry("hw", _lu(lang="en"))),
    # references: self, missing target, empty ref, ref to a sense (fine), sense-level missing target
    (4, "L1", _entry("refs", _lu()
        + '<relation type="Compare" ref="refs"/><relation type="Compare" ref="ghost"/>'
        + '<relation type="Compare" ref=""/><relation type="Compare" ref="s-clean"/>'
        + '<sense id="s-refs"><relation type="Synonym" ref="nowhere"/></sense>')),
    # cardinality
    (5, "L1", _entry("card", _lu() + _lu("wb")
        + '<citation><form lang="qaa"><text>a</text></form><form lang="en"><text>b</text></form></citation>'
        + '<trait name="morph-type" value="stem"/><trait name="morph-type" value="root"/>'
        + '<variant><form lang="qaa"><text>x</text></form><form lang="qaa"><text>y</text></form></variant>'
        + '<pronunciation><form lang="qaa"><text>p</text></form></pronunciation><pronunciation/>'
        + '<sense id="s-card"><grammatical-info value="Noun"/><grammatical-info value="Verb"/>'
        + '<gloss lang="en"><text>a</text><text>b</text></gloss>'
        + '<definition><form lang="en"><text>d1</text></form></definition><definition><form lang="en"><text>d2</text></form></definition>'
        + '<example/></sense>')),
    # unique keys: form lang twice, gloss lang twice, reversal lang twice, field type twice, sense id reused
    (6, "L1", _entry("keys",
        '<lexical-unit><form lang="qaa"><text>k</text></form><form lang="qaa"><text>kk</text></form></lexical-unit>'
        + '<field type="t"><form lang="en"><text>1</text></form></field><field type="t"><form lang="en"><text>2</text></form></field>'
        + '<sense id="s-clean"><gloss lang="en"><text>a</text></gloss><gloss lang="en"><text>b</text></gloss>'
        + '<reversal><form lang="en"><text>r1</text></form></reversal><reversal><form lang="en"><text>r2</text></form></reversal></sense>')),
    # the same entry stored twice with different guids
    (7, "L1", _entry("twice", _lu(), guid="g1")),
    (8, "L1", _entry("twice", _lu(), guid="g2")),
    # structure: a cut-off fragment, an unknown child, missing attributes
    (9, "L1", '<entry id="cut" guid="g"><lexical-unit><form lang="qaa"><text>c'),
    (10, "L1", _entry("struct", _lu()
        + '<etymology><form lang="en"><text>old</text></form></etymology>'
        + '<sense><gloss lang="en"><text>x</text></gloss></sense>'
        + '<sense id="s-st"><trait name="usage-type"/><definition><form><text>no lang</text></form></definition></sense>')),
    # the same ids in another lexicon never link to L1
    (11, "L2", _entry("clean", CLEAN)),
]

RANGES = [
    ("analysis-writing-system", "en"), ("analysis-writing-system", "pt"), ("vernacular-writing-system", "qaa"),
    ("relation-trait", "variant-type"), ("entry-trait", "morph-type"), ("relation-field", "summary"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    d = tmp_path_factory.mktemp("audit-corpus")
    recs = [
        dict(record_id=r, file_id=1 if lex == "L1" else 2, lexicon_id=lex, source_file=f"{lex}.lift", byte_offset=r * 100, xml=x, ingested_at=T0)
        for r, lex, x in FRAGMENTS
    ]
    files = [
        dict(file_id=i, lexicon_id=lex, source_file=f"{lex}.lift", producer=None, lift_version="0.13", exported_at=T0,
             header_xml=None, doc_lang="qaa", analysis_langs=["en", "pt"])
        for i, lex in [(1, "L1"), (2, "L2")]
    ]
    rv = [dict(range_id=r, value_id=v, parent_id=None, abbrev=None, label_en=None, label_pt=None, guid=f"{r}-{v}") for r, v in RANGES]
    pq.write_table(pa.Table.from_pylist(recs), d / "lift_records.parquet")
    pq.write_table(pa.Table.from_pylist(files), d / "lift_files.parquet")
    pq.write_table(pa.Table.from_pylist(rv), d / "range_values.parquet")
    sheet_cols = ["headword", "entry_id", "morph_type", "pronunciation", "variant_of", "these_vars", "other_forms", "note", "sense", "date", "date_modified"]
    es = [dict(sheet_row_id=1, lexicon_id="L1", sheet_file="sheets/L1/entries-v2.csv", row_no=1, **{c: None for c in sheet_cols})]
    es[0].update(entry_id="clean", sense='["s-clean", "s-lost"]')
    ss = [dict(sheet_row_id=1, lexicon_id="L1", sheet_file="sheets/L1/senses-v2.csv", row_no=1, sense_id="s-clean", pos=None,
               gloss=None, reverse=None, note=None, these_vars=None, **{"def": None})]
    def schema(text_cols):
        return pa.schema(
            [("sheet_row_id", pa.int64()), ("lexicon_id", pa.string()), ("sheet_file", pa.string()), ("row_no", pa.int32())]
            + [(c, pa.string()) for c in text_cols]
        )

    pq.write_table(pa.Table.from_pylist(es, schema=schema(sheet_cols)), d / "entry_sheet.parquet")
    sense_cols = ["sense_id", "pos", "gloss", "def", "reverse", "note", "these_vars"]
    pq.write_table(pa.Table.from_pylist(ss, schema=schema(sense_cols)), d / "sense_sheet.parquet")
    return str(d)


def _found(df):
    return collections.Counter((r.entry_id, r.sense_id, r.rule) for r in df.collect())


def test_check_domains(spark, folder):
    assert _found(corpus.check_domains(spark, folder)) == collections.Counter([
        ("dom", None, "entry_trait"), ("dom", None, "empty_field_type"), ("dom", None, "form_lang"),
        ("dom", None, "relation_trait"), ("dom", None, "relation_field"), ("dom", "s-dom", "gloss_lang"),
        ("dom", "s-dom", "reversal_lang"), ("hw", None, "headword_lang"), ("struct", "s-st", "form_lang"),
    ])


def test_check_references(spark, folder):
    assert _found(corpus.check_references(spark, folder)) == collections.Counter([
        ("refs", None, "self_reference"), ("refs", None, "missing_target"), ("refs", None, "empty_ref"),
        ("refs", "s-refs", "missing_target"), ("clean", "s-lost", "missing_sense"),
    ])


def test_check_cardinality(spark, folder):
    got = _found(corpus.check_cardinality(spark, folder))
    assert got == collections.Counter([
        ("card", None, "lexical_unit"), ("card", None, "citation"), ("card", None, "morph_trait"),
        ("card", None, "pronunciation"), ("card", None, "pronunciation_form"), ("card", None, "allomorph_form"),
        ("card", "s-card", "pos"), ("card", "s-card", "definition"), ("card", "s-card", "gloss_text"),
        ("card", "s-card", "example_form"), ("keys", None, "lexical_unit"),
    ])


def test_check_unique_keys(spark, folder):
    got = _found(corpus.check_unique_keys(spark, folder))
    assert got == collections.Counter([
        ("keys", None, "form_lang"), ("keys", None, "field_type"), ("keys", "s-clean", "gloss_lang"),
        ("keys", "s-clean", "reversal_lang"), ("twice", None, "entry_guid"), ("keys", "s-clean", "sense_id"),
    ])


def test_check_structure(spark, folder):
    got = _found(corpus.check_structure(spark, folder))
    assert got == collections.Counter([
        (None, None, "malformed"), ("struct", None, "unknown_child"), ("struct", None, "missing_attribute"),
        ("struct", "s-st", "missing_attribute"), ("struct", "s-st", "missing_attribute"),
    ])


def test_corpus_audit_writes_report_and_counts_and_fails_when_strict(spark, folder, tmp_path):
    out = str(tmp_path / "audit")
    report = corpus.corpus_audit(spark, folder, out)
    rows = report.collect()
    counts = {r.rule: r.n_findings for r in spark.read.parquet(f"{out}/rule_counts").collect()}
    assert sum(counts.values()) == len(rows) > 0
    assert counts == dict(collections.Counter(r.rule for r in rows))
    with pytest.raises(corpus.AuditFailed):
        corpus.corpus_audit(spark, folder, str(tmp_path / "strict"), strict=True)
    assert spark.read.parquet(str(tmp_path / "strict" / "report")).count() == len(rows)


def test_sense_order_check(spark, tmp_path):
    # Entries and sense ids here are made up for the test.
    def entry(eid, orders):
        senses = "".join(f'<sense id="{eid}-{i}"' + ("" if o is None else f' order="{o}"') + "/>" for i, o in enumerate(orders))
        return f'<entry id="{eid}"><lexical-unit><form lang="qaa"><text>w</text></form></lexical-unit>{senses}</entry>'

    cases = [("good", ["0", "1", "2"]), ("none", [None, None]), ("mixed", ["0", None]), ("text", ["0", "one"]),
             ("repeat", ["0", "0"]), ("shifted", ["1", "2"])]
    recs = [dict(record_id=i, file_id=1, lexicon_id="L", source_file="L.lift", byte_offset=i, xml=entry(e, o), ingested_at=T0)
            for i, (e, o) in enumerate(cases)]
    files = [dict(file_id=1, lexicon_id="L", source_file="L.lift", producer=None, lift_version="0.13", exported_at=T0,
                  header_xml=None, doc_lang="qaa", analysis_langs=["en"])]
    pq.write_table(pa.Table.from_pylist(recs), tmp_path / "lift_records.parquet")
    pq.write_table(pa.Table.from_pylist(files), tmp_path / "lift_files.parquet")
    got = {(r.entry_id, r.sense_ord, r.rule, r.order) for r in corpus.sense_order_check(spark, str(tmp_path)).collect()}
    assert got == {
        ("mixed", 1, "order_missing", None), ("text", 1, "order_not_number", "one"), ("repeat", 1, "order_repeated", "0"),
        ("shifted", 0, "order_out_of_place", "1"), ("shifted", 1, "order_out_of_place", "2"),
    }
