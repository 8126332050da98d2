"""Jobs over current entries, compared with a plain-Python reading of the same tables."""

import pytest

import brute
from lexspark.plans import corpus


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
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, brute.current(folder)


def test_current_entries(spark, case):
    folder, cur = case
    got = {(r.lexicon_id, r.entry_id): (r.record_id, r.n_versions) for r in corpus.current_entries(spark, folder).collect()}
    want = {k: (v[0], v[2]) for k, v in cur.items()}
    assert got == want


def test_ingest_status_matches_xml_parser(spark, case):
    folder, _ = case
    got = {r.record_id: (r.status, r.entry_id) for r in corpus.ingest_status(spark, folder).collect()}
    for r in brute.load(folder, "lift_records"):
        e = brute.parse(r["xml"])
        want = ("ok", e.get("id")) if e is not None else ("corrupt", None)
        assert got[r["record_id"]] == want, r["record_id"]


def test_headwords(spark, case):
    folder, cur = case
    got = {tuple(r) for r in corpus.headwords(spark, folder).collect()}
    assert got == brute.headwords(cur)


def test_morph_types(spark, case):
    folder, cur = case
    got = {tuple(r) for r in corpus.morph_types(spark, folder).collect()}
    assert got == brute.morph_types(cur)


def test_relations(spark, case):
    folder, cur = case
    got = {
        (r.lexicon_id, r.entry_id, r.sense_ord, r.sense_id, r.ord, r.type, r.ref, r.rel_order,
         tuple((t.name, t.value) for t in r.traits), r.summary)
        for r in corpus.relations(spark, folder).collect()
    }
    assert got == brute.relation_rows(cur)


def test_note_texts(spark, case):
    folder, cur = case
    got = {tuple(r) for r in corpus.note_texts(spark, folder).collect()}
    assert got == brute.note_rows(cur)


def test_glosses(spark, case):
    folder, cur = case
    got = {tuple(r) for r in corpus.glosses(spark, folder).collect()}
    assert got == brute.glosses(cur)


def test_entries_table(spark, case):
    folder, cur = case
    got = {
        (r.lexicon_id, r.entry_id, r.headword, r.morph_type, r.pronunciation, _freeze(r.variant_of, _payload),
         _freeze(r.other_forms), _freeze(r.note), tuple(r.sense) if r.sense is not None else None, r.date,
         r.date_modified)
        for r in corpus.entries_table(spark, folder).collect()
    }
    assert got == brute.entries_table(cur)


def test_senses_table(spark, case):
    folder, cur = case
    got = {
        (r.lexicon_id, r.entry_id, r.sense_ord, r.sense_id, r.pos, _freeze(r.gloss), _freeze(r["def"]),
         _freeze(r.reverse), _freeze(r.note))
        for r in corpus.senses_table(spark, folder).collect()
    }
    assert got == brute.senses_table(cur)


def test_entry_backlinks(spark, case):
    folder, cur = case
    got = {(r.lexicon_id, r.entry_id, _freeze(r.these_vars, _payload)) for r in corpus.entry_backlinks(spark, folder).collect()}
    assert got == brute.entry_backlinks(cur)


def test_headword_variant_summary(spark, case):
    folder, cur = case
    got = {
        (r.lexicon_id, r.entry_id, r.headword, r.n_variants, tuple(r.variant_ids))
        for r in corpus.headword_variant_summary(spark, folder).collect()
    }
    assert got == brute.headword_variant_summary(cur)


def test_backlinks_are_transpose_of_variant_maps(spark, small):
    vm = {(r.lexicon_id, r.entry_id): r.variant_of for r in corpus.variant_map(spark, small).collect()}
    for r in corpus.entry_backlinks(spark, small).collect():
        for src, rel in (r.these_vars or {}).items():
            assert vm[(r.lexicon_id, src)][r.entry_id] == rel
