"""The published dictionary and the words that it lacks, against plain versions."""

import glob
import os
import re
import unicodedata
from collections import Counter

import pytest

from lexspark.operators import dictionary
from lexspark.operators import extract as X
from lexspark.plans import corpus

nfc = lambda s: unicodedata.normalize("NFC", s)


def words(text):
    letter = lambda c: unicodedata.category(c)[0] == "L"
    runs = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" or c in "-'’" else " " for c in nfc(text or "").lower()).split(" ")
    return [r for r in runs if any(map(letter, r))]


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_words_without_entry(spark, data_dir, sample):
    lex = corpus.current_lex(spark, os.path.join(data_dir, sample)).checkpoint()
    known = {(r["lexicon_id"], w) for table, c in ((X.headwords, "headword"), (X.citation_forms, "citation"), (X.allomorphs, "text")) for r in table(lex).collect() for w in words(r[c])}
    uses, examples = Counter(), Counter()
    for r in X.examples(lex).collect():
        own = [(r["lexicon_id"], w) for w in words(r["text"]) if (r["lexicon_id"], w) not in known]
        uses.update(own)
        examples.update(set(own))
    found = corpus.words_without_entry(spark, os.path.join(data_dir, sample)).collect()
    assert sorted(map(tuple, found)) == sorted((*k, n, examples[k]) for k, n in uses.items()) and found


def test_composed_and_decomposed_words_match(spark):
    # Entries made up for the test.
    form = lambda t: f'<form lang="q"><text>{t}</text></form>'
    entry = f'<entry id="a"><lexical-unit>{form("Ka&#769;-k")}</lexical-unit><sense id="s"><example>{form("K&#225;-k l’a 12 l’a x2, L’A")}</example></sense></entry>'
    from lexspark.sources.lift import parse_entries

    lex = parse_entries(spark.createDataFrame([("L", "a", entry)], "lexicon_id string, entry_id string, xml string"))
    assert sorted(map(tuple, dictionary.words_without_entry(lex).collect())) == [("L", "l’a", 3, 1), ("L", "x2", 1, 1)]


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_published_dictionary(spark, data_dir, scratch, sample):
    folder = os.path.join(data_dir, sample)
    lex = corpus.current_lex(spark, folder).checkpoint()
    numbers = {(r["lexicon_id"], r["entry_id"]): r["homograph_number"] for r in corpus.homograph_numbers(spark, folder).collect()}
    heads = {(r["lexicon_id"], r["entry_id"]): nfc(r["headword"]) for r in X.headwords(lex).collect() if r["headword"]}
    bare = lambda s: "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c)[0] != "M").lower()
    order = sorted(heads, key=lambda k: (k[0], bare(heads[k]), heads[k], numbers.get(k, 0)))
    position, seen = {}, Counter()
    for k in order:
        seen[k[0]] += 1
        position[k] = seen[k[0]]
    entries = {(r["lexicon_id"], r["entry_id"]): r["entry"] for r in lex.collect()}
    made = {k: {"variant-type": set(), "complex-form-type": set()} for k in heads}
    owner = {}
    for k, e in entries.items():
        for i in [k[1], *(s["_id"] for s in e["sense"] or [])]:
            owner.setdefault((k[0], i), set()).add(k)
    for k in heads:
        for r in entries[k]["relation"] or []:
            for target in owner.get((k[0], r["_ref"]), set()) - {k} if r["_type"] == "_component-lexeme" else ():
                for t in r["trait"] or []:
                    if target in made and t["_name"] in made[target]:
                        made[target][t["_name"]].add(k)
    found = corpus.publish_dictionary(spark, folder, scratch).collect()
    listed = lambda ks: [k[1] for k in sorted(ks, key=position.get)]
    assert {(r[0], r[1]): tuple(r[2:7]) for r in found} == {
        k: (position[k], heads[k], numbers.get(k), listed(made[k]["variant-type"]), listed(made[k]["complex-form-type"])) for k in heads
    }
    for r in found:
        at, e = 0, entries[r["lexicon_id"], r["entry_id"]]
        pieces = [r["headword"], *(f["text"][0] for p in e["pronunciation"] or [] for f in p["form"] or [] if f["text"])]
        for s in e["sense"] or []:
            pieces += [g["_value"] for g in (s["grammatical-info"] or [])[:1]] + [t for g in s["gloss"] or [] for t in g["text"] or []]
            pieces += [t for d in s["definition"] or [] for f in d["form"] or [] for t in f["text"] or []]
            pieces += [t for x in s["example"] or [] for f in [*(x["form"] or [])[:1], *(f for t in x["translation"] or [] for f in t["form"] or [])] for t in f["text"] or []]
        for piece in [*pieces, *(heads[r["lexicon_id"], i] for i in r["variants"] + r["complex_forms"])]:
            assert (at := r["article"].find(piece or "", at)) >= 0
            at += len(piece or "")
    for lexicon in glob.glob(os.path.join(scratch, "articles", "lexicon_id=*")):
        text = "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(os.path.join(lexicon, "part-*"))))
        name = re.search("lexicon_id=(.*)", lexicon)[1]
        assert text == "".join(r["article"] + "\n\n" for r in sorted((r for r in found if r["lexicon_id"] == name), key=lambda r: r["position"]))
