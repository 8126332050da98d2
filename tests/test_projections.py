"""Projections of current entries, compared with a plain-Python reading of the same tables."""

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


def _rows(df):
    return {tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect()}


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, brute.current(folder)


@pytest.mark.parametrize(
    "job",
    ["citation_forms", "allomorphs", "custom_fields", "definitions", "reversals", "sense_traits", "number_notes", "number_empty_refs", "fold_punctuation"],
)
def test_flat_projection(spark, case, job):
    folder, cur = case
    assert _rows(getattr(corpus, job)(spark, folder)) == getattr(brute, job)(cur)


def test_pronunciations(spark, case):
    folder, cur = case
    got = {(r.lexicon_id, r.entry_id, r.ord, r.lang, r.text, _freeze(r.fields)) for r in corpus.pronunciations(spark, folder).collect()}
    assert got == brute.pronunciations(cur)


def test_parts_of_speech(spark, case):
    folder, cur = case
    got = {
        (r.lexicon_id, r.entry_id, r.sense_ord, r.sense_id, r.pos, tuple((t.name, t.value) for t in r.traits))
        for r in corpus.parts_of_speech(spark, folder).collect()
    }
    assert got == brute.parts_of_speech(cur)


def test_examples(spark, case):
    folder, cur = case
    got = {
        (
            r.lexicon_id, r.entry_id, r.sense_ord, r.sense_id, r.ord, r.source, r.lang, r.text,
            tuple((t.type, t.lang, t.text) for t in r.translations), tuple((n.type, n.text) for n in r.notes),
        )
        for r in corpus.examples(spark, folder).collect()
    }
    assert got == brute.examples(cur)


def test_relation_traits(spark, case):
    folder, cur = case
    got = {(r.lexicon_id, r.entry_id, r.sense_ord, r.ord, r.name, tuple(r["values"])) for r in corpus.relation_traits(spark, folder).collect()}
    assert got == brute.relation_traits(cur)


def test_sense_backlinks(spark, case):
    folder, cur = case
    got = {
        (r.lexicon_id, r.entry_id, r.sense_ord, r.sense_id, _freeze(r.these_vars, _payload))
        for r in corpus.sense_backlinks(spark, folder).collect()
    }
    assert got == brute.sense_backlinks(cur)


def test_most_cited_entries(spark, case):
    folder, cur = case
    got = {tuple(r) for r in corpus.most_cited_entries(spark, folder).collect()}
    assert got == brute.most_cited_entries(cur)


def test_variants_of_matches_exact_keys_in_one_lexicon(spark, case):
    folder, cur = case
    edges = {}
    for (lex, eid), (_, e, _, _) in cur.items():
        for k, v in (brute.variant_map(e) or {}).items():
            edges.setdefault((lex, k), {})[eid] = v
    lex, target = sorted(edges, key=lambda k: (-len(edges[k]), k[0].encode("utf-8"), k[1].encode("utf-8")))[0]
    got = {(r.lexicon_id, r.entry_id, _payload(r.relation.asDict())) for r in corpus.variants_of(spark, folder, lex, target).collect()}
    assert got == {(lex, src, v) for src, v in edges[(lex, target)].items()}
    assert corpus.variants_of(spark, folder, lex, target.upper() + "́").count() == 0
