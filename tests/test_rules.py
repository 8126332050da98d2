"""Text, date, audit and note rules on made-up entries, with expected values written by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lexspark.functions.dates import iso_instant
from lexspark.functions.text import derive_guid, flatten_markup, guard_formula, unguard_formula
from lexspark.operators import extract as X
from lexspark.operators import quality as Q
from lexspark.operators.current import current_lex

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def tables(spark, *fragments):
    """The fragment and file tables of one lexicon that holds ``fragments``."""
    records = [(i, 1, "L", "L.lift", i, x, T0) for i, x in enumerate(fragments)]
    return (
        spark.createDataFrame(records, "record_id long, file_id long, lexicon_id string, source_file string, byte_offset long, xml string, ingested_at timestamp"),
        spark.createDataFrame(
            [(1, "L", "L.lift", None, "0.13", T0, None, "qaa", ["en"])],
            "file_id long, lexicon_id string, source_file string, producer string, lift_version string, exported_at timestamp, header_xml string, doc_lang string, analysis_langs array<string>",
        ),
    )


def headword(text):
    return f'<lexical-unit><form lang="qaa"><text>{text}</text></form></lexical-unit>'


TEXTS = {
    "foo <b>bar</b> baz": "foo bar baz",
    '<span class="a>b">x</span> <i>y<u>z</u></i>': "x yz",
    "&#160;x&#160;": "x",
    "&#xA0;  x&#32;y\t": "x y",
    "&lt;span&gt;a&lt;/span&gt;": "<span>a</span>",
    "a <![CDATA[<span>b</span> & c]]> <b>d</b>": "a <span>b</span> & c d",
    "000": "000",
}


def test_texts_of_elements(spark):
    fragments = [f'<entry id="e{i}">{headword(t)}<etymology><form lang="x"><text>no</text></form></etymology></entry>' for i, t in enumerate(TEXTS)]
    for elements in ((), ("lexical-unit",)):
        found = {r["entry_id"]: r["headword"] for r in X.headwords(current_lex(*tables(spark, *fragments), *elements)).collect()}
        assert found == {f"e{i}": t for i, t in enumerate(TEXTS.values())}


INSTANTS = {
    "2024-01-01": "2024-01-01T00:00:00",
    "20240101": "2024-01-01T00:00:00",
    "2024-01-01T10:00:00Z": "2024-01-01T10:00:00",
    "2024-01-01T10:00:00+02": "2024-01-01T08:00:00",
    "20240101T100000Z": "2024-01-01T10:00:00",
    "20240101T1000-0130": "2024-01-01T11:30:00",
    "2024-01-01T10:05": "2024-01-01T10:05:00",
    "2024-01-01 10:05:06.5+02:00": "2024-01-01T08:05:06.500000",
    "2024-01-01T10": "2024-01-01T10:00:00",
    "2024-13-01": None,
    "1 January 2024": None,
    "": None,
}


def test_iso_dates(spark):
    rows = spark.createDataFrame([(t,) for t in INSTANTS], "t string").select("t", F.unix_micros(iso_instant("t")).alias("at")).collect()
    micros = {t: v and round(dt.datetime.fromisoformat(v + "+00:00").timestamp() * 1e6) for t, v in INSTANTS.items()}
    assert {r["t"]: r["at"] for r in rows} == micros


def test_one_structure_row_for_an_element_without_both_attributes(spark):
    from lexspark.sources.lift import fragment_heads

    records, _ = tables(spark, f'<entry id="a">{headword("x")}<trait/></entry>')
    found = [(r["rule"], r["entry_id"]) for r in Q.check_structure(fragment_heads(records)).collect()]
    assert found == [("missing_attribute", "a")]


def test_repeated_keys_in_nested_owners(spark):
    two = lambda a, b: f'<form lang="{a}"><text>1</text></form><form lang="{b}"><text>2</text></form>'
    entry = (
        f'<entry id="a">{headword("x")}<pronunciation><field type="tone">{two("en", "en")}</field><field type="tone">{two("en", "fr")}</field></pronunciation>'
        f'<relation type="t" ref="b"><field type="summary">{two("en", "en")}</field></relation>'
        f'<sense id="s"><example><note type="n">{two("pt", "pt")}</note></example></sense></entry>'
    )
    found = sorted((r["rule"], r["sense_id"] or "", r["detail"]) for r in Q.check_unique_keys(current_lex(*tables(spark, entry))).collect())
    assert found == [("field_type", "", "field type: tone"), ("form_lang", "", "field: en"), ("form_lang", "", "field: en"), ("form_lang", "s", "note: pt")]


def test_allowed_lists_are_parameters(spark):
    entry = f'<entry id="a">{headword("x")}<trait name="own" value="1"/><trait name="other" value="2"/></entry>'
    records, files = tables(spark, entry)
    ranges = spark.createDataFrame([("entry-trait", "other")], "range_id string, value_id string")
    found = lambda allowed: [r["detail"] for r in Q.check_domains(current_lex(records, files), files, ranges, allowed).collect()]
    assert found(None) == ["value own"]
    assert found({"entry-trait": ["own"]}) == ["value other"]
    with pytest.raises(ValueError):
        found({"no-such-range": []})


def test_every_text_of_a_chosen_element(spark):
    entry = (
        f'<entry id="a">{headword("x")}<note><form lang="en"><text>n1</text></form><form lang="fr"><text>n2</text></form></note>'
        '<sense id="s"><note type="t"><form lang="en"><text>n3</text></form></note></sense></entry>'
    )
    rows = X.forms_long(current_lex(*tables(spark, entry)), "note").collect()
    assert sorted((r["sense_ord"] is not None, r["lang"], r["text"]) for r in rows) == [(False, "en", "n1"), (False, "fr", "n2"), (True, "en", "n3")]


def test_formula_guard_and_guids(spark):
    values = ["=a", " =a", "a=", "", None, "  =a", "w_1_2", "w", "_x"]
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    found = rows.select(guard_formula("v"), unguard_formula("v"), derive_guid("v")).collect()
    assert [r[0] for r in found] == [" =a", " =a", "a=", "", None, "  =a", "w_1_2", "w", "_x"]
    assert [r[1] for r in found] == ["=a", "=a", "a=", "", None, "  =a", "w_1_2", "w", "_x"]
    assert [r[2] for r in found] == ["", "", "", "", None, "", "1_2", "", "x"]


def test_homograph_numbers_follow_creation(spark):
    from lexspark.operators.stats import homograph_numbers

    dated = {"c": ' dateCreated="2020-01-01"', "a": ' dateCreated="2021-01-01T00:00:00Z"', "b": "", "d": ' dateCreated="2020-01-01T00:30:00+01:00"'}
    fragments = [f'<entry id="{i}"{date}>{headword("k&#225;" if i in "ab" else "ka&#769;")}</entry>' for i, date in dated.items()]
    lex = current_lex(*tables(spark, *fragments, f'<entry id="z">{headword("alone")}</entry>'), "lexical-unit")
    found = {r["entry_id"]: r["homograph_number"] for r in homograph_numbers(X.headwords(lex), lex).collect()}
    assert found == {"b": 1, "d": 2, "c": 3, "a": 4}


def test_damaged_entries_cost_only_themselves(spark, tmp_path):
    from lexspark.sources.lift import read_lift

    good = lambda i: f'<entry id="{i}">{headword("é" + i)}</entry>'
    parts = ['<?xml version="1.0"?>\n<lift version="0.13">\n', good("a"), '\n<entry id="cut"><lexical-unit>', "\n", good("b"), "\n", '<entry id="s"/>', "\n", good("c"), '\n<entry id="last"><sense']
    folder = tmp_path / "lexicon_id=A b%25%2Fx"
    folder.mkdir()
    (folder / "one.lift").write_text("".join(parts), encoding="utf-8")
    data = "".join(parts).encode()
    for block in ("134217728", "40"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
        try:
            heads = fragments_of(spark, str(folder / "one.lift"))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert [(r["entry_id"], r["status"]) for r in heads] == [("a", "ok"), (None, "corrupt"), ("b", "ok"), ("s", "ok"), ("c", "ok"), (None, "corrupt")]
        assert [r["ord"] for r in heads] == list(range(6)) and {r["lexicon_id"] for r in heads} == {"A b%/x"}
        assert all(data[r["byte_offset"] :].startswith(r["xml"].encode()[:12]) for r in heads)
        assert [r["byte_offset"] for r in heads] == [i for i in range(len(data)) if data[i : i + 6] == b"<entry"]
    assert {r["entry_id"] for r in read_lift(spark, str(folder / "one.lift")).where("status = 'ok'").collect()} == {"a", "b", "s", "c"}


def test_tags_that_begin_like_an_entry_do_not_cut_it(spark, tmp_path):
    inner = '<entry-kind>x</entry-kind><entry2/>' * 5
    fragments = [f'<entry id="a">{inner}</entry>', f'<entry id="b">{headword("b")}</entry>', f'<entry\tid="c">{inner}']
    data = "<lift><entry-count>3</entry-count>\n" + "\n".join(fragments)
    (tmp_path / "one.lift").write_text(data)
    for block in ("134217728", "40"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
        try:
            rows = fragments_of(spark, str(tmp_path / "one.lift"))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert [(r["ord"], r["entry_id"], r["status"], r["byte_offset"]) for r in rows] == [
            (0, "a", "ok", data.index(fragments[0])), (1, "b", "ok", data.index(fragments[1])), (2, None, "corrupt", data.index(fragments[2]))
        ]
        assert [r["xml"].strip() for r in rows] == fragments


def test_comments_and_literal_sections_in_texts(spark):
    texts = {
        "foo <!-- c --><b>bar</b> baz": "foo bar baz",
        "<![CDATA[&#x110000; &lt; <span>x</span>]]>": "&#x110000; &lt; <span>x</span>",
        " a<![CDATA[ <i> & ]]><span>b</span> &amp;lt; &#65;": "a <i> & b &lt; A",
    }
    definition = "".join(f'<form lang="l{i}"><text>{t}</text></form>' for i, t in enumerate(texts))
    lex = current_lex(*tables(spark, f'<entry id="a">{headword("x")}<sense id="s"><definition>{definition}</definition></sense></entry>'))
    assert [r["text"] for r in X.definitions(lex).orderBy("form_ord").collect()] == list(texts.values())
    raw = spark.createDataFrame([*((t.replace("b>", "span>"),) for t in texts), ("&#x110000;&#55296;&#65;",), (None,)], "t string")
    assert [r[0] for r in raw.select(flatten_markup("t")).collect()] == [*texts.values(), "&#x110000;&#55296;A", None]


def fragments_of(spark, path):
    from lexspark.sources.lift import fragment_heads, read_lift_files

    return fragment_heads(read_lift_files(spark, path)).orderBy("ord").collect()
