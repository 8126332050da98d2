"""Projections of current entries into flat and long tables.

Every function takes ``lex`` (``lexicon_id, entry_id, entry`` with ``entry`` the
parsed nested struct, as from ``lexspark.operators.current.current_lex``) and
returns a DataFrame. None of them shuffles: each is a projection or a
generator (``posexplode`` / ``inline``) over the row, so they pipeline into the
parse stage and scale with the number of entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexspark.functions import nested as N
from lexspark.functions.schema import FORMS, TYPED

KEYS = ["lexicon_id", "entry_id"]


def _e(field: str) -> Column:
    return F.col("entry")[field]


def senses(lex: DataFrame) -> DataFrame:
    """One row per sense element: ``lexicon_id, entry_id, sense_ord, sense_id, s`` (the sense struct)."""
    return lex.select(*KEYS, F.posexplode(_e("sense")).alias("sense_ord", "s")).select(
        *KEYS, F.col("sense_ord").cast("int").alias("sense_ord"), F.col("s._id").alias("sense_id"), "s"
    )


def headwords(lex: DataFrame) -> DataFrame:
    """Headword and its language: the first form of the first lexical unit."""
    f = N.first_form(_e("lexical-unit"))
    return lex.select(*KEYS, N.form_text(f).alias("headword"), f["_lang"].alias("lang"))


def morph_types(lex: DataFrame) -> DataFrame:
    """Value of the entry's own first ``morph-type`` trait (allomorph traits do not count)."""
    t = F.get(F.filter(_e("trait"), lambda t: t["_name"] == "morph-type"), 0)
    return lex.select(*KEYS, t["_value"].alias("morph_type"))


def citation_forms(lex: DataFrame) -> DataFrame:
    """Citation form of entries that have a citation element; NULLs when it has no form."""
    f = N.first_form(_e("citation"))
    return lex.where(F.size(_e("citation")) > 0).select(
        *KEYS, N.form_text(f).alias("citation"), f["_lang"].alias("lang")
    )


def pronunciations(lex: DataFrame) -> DataFrame:
    """Each pronunciation with the first form and a map of its typed fields."""
    p = lex.select(*KEYS, F.posexplode(_e("pronunciation")).alias("ord", "p"))
    f = N.first_form_of(F.col("p"))
    fields = F.transform(
        F.col("p.field"),
        lambda fl: F.struct(fl["_type"].alias("key"), N.form_text(N.first_form_of(fl)).alias("value")),
    )
    return p.select(
        *KEYS,
        F.col("ord").cast("int").alias("ord"),
        f["_lang"].alias("lang"),
        N.form_text(f).alias("text"),
        N.last_wins_map(fields).alias("fields"),
    )


def allomorphs(lex: DataFrame) -> DataFrame:
    """Form of each ``variant`` element (allomorph) of an entry."""
    v = lex.select(*KEYS, F.posexplode(_e("variant")).alias("ord", "v"))
    f = N.first_form_of(F.col("v"))
    return v.select(*KEYS, F.col("ord").cast("int").alias("ord"), f["_lang"].alias("lang"), N.form_text(f).alias("text"))


def _owner_items(lex: DataFrame, field: str, alias: str) -> DataFrame:
    """Direct children named ``field`` of entries and of their senses, with owner keys and ``ord``.

    Entry-level and sense-level children are gathered into one array per entry
    and exploded by a single generator, so the parsed entry is read once.
    """
    child = lex.schema["entry"].dataType[field].dataType.elementType
    item = T.StructType([
        T.StructField("sense_ord", T.IntegerType()), T.StructField("sense_id", T.StringType()),
        T.StructField("ord", T.IntegerType()), T.StructField(alias, child),
    ])

    def owned(sense_ord: Column, sense_id: Column, children: Column) -> Column:
        return N.each(
            children,
            lambda x, i: F.struct(sense_ord.alias("sense_ord"), sense_id.alias("sense_id"), i.alias("ord"), x.alias(alias)),
            item,
        )

    ent = owned(F.lit(None).cast("int"), F.lit(None).cast("string"), _e(field))
    sen = N.flat_each(_e("sense"), lambda sn, j: owned(j, sn["_id"], sn[field]), item)
    return lex.select(*KEYS, F.inline(F.concat(ent, sen)))


def custom_fields(lex: DataFrame) -> DataFrame:
    """One row per form of each custom field of an entry or sense (a field with no form gives one row)."""
    fl = _owner_items(lex, "field", "fl")
    return fl.select(
        *KEYS, "sense_ord", "sense_id", "ord", F.col("fl._type").alias("type"),
        F.posexplode_outer("fl.form").alias("form_ord", "f"),
    ).select(
        *KEYS, "sense_ord", "sense_id", "ord", F.col("form_ord").cast("int").alias("form_ord"), "type",
        F.col("f._lang").alias("lang"), N.form_text(F.col("f")).alias("text"),
    )


def parts_of_speech(lex: DataFrame) -> DataFrame:
    """Part of speech of each sense (its first grammatical-info) with that element's traits."""
    g = F.get(F.col("s")["grammatical-info"], 0)
    return senses(lex).select(
        *KEYS, "sense_ord", "sense_id", g["_value"].alias("pos"), N.trait_pairs(g["trait"]).alias("traits")
    )


def glosses(lex: DataFrame) -> DataFrame:
    """One row per gloss element; text is its text children joined with '; '."""
    g = senses(lex).select(*KEYS, "sense_ord", "sense_id", F.posexplode("s.gloss").alias("ord", "g"))
    return g.select(
        *KEYS, "sense_ord", "sense_id", F.col("ord").cast("int").alias("ord"),
        F.col("g._lang").alias("lang"), N.gloss_text(F.col("g")).alias("text"),
    )


def definitions(lex: DataFrame) -> DataFrame:
    """One row per form of each definition of a sense."""
    d = senses(lex).select(*KEYS, "sense_ord", "sense_id", F.posexplode("s.definition").alias("def_ord", "d"))
    f = d.select(*KEYS, "sense_ord", "sense_id", "def_ord", F.posexplode("d.form").alias("form_ord", "f"))
    return f.select(
        *KEYS, "sense_ord", "sense_id", F.col("def_ord").cast("int").alias("def_ord"),
        F.col("form_ord").cast("int").alias("form_ord"), F.col("f._lang").alias("lang"),
        F.coalesce(N.form_text(F.col("f")), F.lit("")).alias("text"),
    )


def reversals(lex: DataFrame) -> DataFrame:
    """One row per form of each reversal of a sense, keyed by the form's language."""
    r = senses(lex).select(*KEYS, "sense_ord", "sense_id", F.posexplode("s.reversal").alias("ord", "r"))
    f = r.select(*KEYS, "sense_ord", "sense_id", "ord", F.col("r._type").alias("type"),
                 F.posexplode("r.form").alias("form_ord", "f"))
    return f.select(
        *KEYS, "sense_ord", "sense_id", F.col("ord").cast("int").alias("ord"),
        F.col("form_ord").cast("int").alias("form_ord"), "type", F.col("f._lang").alias("lang"),
        F.coalesce(N.form_text(F.col("f")), F.lit("")).alias("text"),
    )


def examples(lex: DataFrame) -> DataFrame:
    """Example sentences of each sense with source, first form, translations and notes."""
    x = senses(lex).select(*KEYS, "sense_ord", "sense_id", F.posexplode("s.example").alias("ord", "x"))
    f = N.first_form_of(F.col("x"))
    translations = F.flatten(
        F.transform(
            F.coalesce(F.col("x.translation"), F.array().cast(TYPED)),
            lambda t: F.coalesce(
                F.transform(
                    t["form"],
                    lambda fm: F.struct(t["_type"].alias("type"), fm["_lang"].alias("lang"),
                                        F.coalesce(N.form_text(fm), F.lit("")).alias("text")),
                ),
                F.array().cast("array<struct<type:string,lang:string,text:string>>"),
            ),
        )
    )
    notes = F.coalesce(
        F.transform(F.col("x.note"), lambda n: F.struct(n["_type"].alias("type"), N.forms_joined(n["form"]).alias("text"))),
        F.array().cast("array<struct<type:string,text:string>>"),
    )
    return x.select(
        *KEYS, "sense_ord", "sense_id", F.col("ord").cast("int").alias("ord"), F.col("x._source").alias("source"),
        f["_lang"].alias("lang"), N.form_text(f).alias("text"),
        translations.cast("array<struct<type:string,lang:string,text:string>>").alias("translations"),
        notes.alias("notes"),
    )


def sense_traits(lex: DataFrame) -> DataFrame:
    """Traits that are direct children of a sense, repeats kept."""
    t = senses(lex).select(*KEYS, "sense_ord", "sense_id", F.posexplode("s.trait").alias("ord", "t"))
    return t.select(
        *KEYS, "sense_ord", "sense_id", F.col("ord").cast("int").alias("ord"),
        F.col("t._name").alias("name"), F.col("t._value").alias("value"),
    )


def relations(lex: DataFrame) -> DataFrame:
    """Edge table: one row per relation of an entry (sense columns NULL) or of a sense."""
    r = _owner_items(lex, "relation", "r")
    return r.select(
        *KEYS, "sense_ord", "sense_id", "ord", F.col("r._type").alias("type"), N.ref_of(F.col("r")).alias("ref"),
        F.col("r._order").alias("rel_order"), N.trait_pairs(F.col("r.trait")).alias("traits"),
        N.relation_summary(F.col("r")).alias("summary"),
    )


def relation_traits(lex: DataFrame) -> DataFrame:
    """Per relation and distinct trait name, that name's values in order, repeats kept."""
    r = _owner_items(lex, "relation", "r").select(*KEYS, "sense_ord", "ord", N.trait_value_map(F.col("r.trait")).alias("m"))
    return r.select(*KEYS, "sense_ord", "ord", F.explode("m").alias("name", "values"))


def note_texts(lex: DataFrame, fold: bool = False) -> DataFrame:
    """One row per note of an entry or sense: type ('Note' when untyped) and its forms' texts joined with ', '.

    With ``fold`` each form's text has ',' turned into ';' and '"' into an
    apostrophe before the join, so every comma left is a separator.
    """
    n = _owner_items(lex, "note", "n")
    forms = F.col("n.form")
    if fold:
        forms = F.transform(forms, lambda f: F.struct(F.transform(f["text"], lambda t: F.translate(t, ',"', ";'")).alias("text")))
    return n.select(
        *KEYS, "sense_ord", "sense_id", "ord", F.coalesce(F.col("n._type"), F.lit("Note")).alias("type"),
        N.forms_joined(forms).alias("text"),
    )


def number_notes(lex: DataFrame) -> DataFrame:
    """Unique note key per owner, taking the first free suffix (``x, x_1, x`` gives ``x, x_1, x_2``)."""
    ent = lex.select(*KEYS, F.lit(None).cast("int").alias("sense_ord"), _e("note").alias("notes"))
    sen = senses(lex).select(*KEYS, "sense_ord", F.col("s.note").alias("notes"))
    owners = ent.unionByName(sen).where(F.size("notes") > 0)
    keyed = owners.select(
        *KEYS, "sense_ord",
        F.arrays_zip(N.note_bases(F.col("notes")).alias("type"), N.note_keys(F.col("notes")).alias("key")).alias("z"),
    )
    return keyed.select(*KEYS, "sense_ord", F.posexplode("z").alias("ord", "k")).select(
        *KEYS, "sense_ord", F.col("ord").cast("int").alias("ord"), F.col("k.type").alias("type"), F.col("k.key").alias("key")
    )


def number_empty_refs(lex: DataFrame) -> DataFrame:
    """Key of each entry-level relation: its ref, or ``null``, ``null_1``, ... for empty refs."""
    rels = _e("relation")
    z = lex.where(F.size(rels) > 0).select(
        *KEYS, F.arrays_zip(F.transform(rels, N.ref_of).alias("ref"), N.relation_keys(rels).alias("key")).alias("z")
    )
    return z.select(*KEYS, F.posexplode("z").alias("ord", "k")).select(
        *KEYS, F.col("ord").cast("int").alias("ord"), F.col("k.ref").alias("ref"), F.col("k.key").alias("key")
    )


def variant_maps(lex: DataFrame) -> DataFrame:
    """Entries with at least one entry-level relation, with ``variant_of``: key to payload, last edge wins."""
    return lex.where(F.size(_e("relation")) > 0).select(*KEYS, N.variant_map(_e("relation")).alias("variant_of"))


def entry_values(e: Column) -> list[Column]:
    """The values of a parsed entry in the flat entries table; empty strings, arrays and maps are NULL."""
    hw = N.form_text(N.first_form(e["lexical-unit"]))
    mt = F.get(F.filter(e["trait"], lambda t: t["_name"] == "morph-type"), 0)["_value"]
    pr = N.form_text(N.first_form(e["pronunciation"]))
    other = N.last_wins_map(
        F.transform(e["field"], lambda fl: F.struct(fl["_type"].alias("key"), N.form_text(N.first_form_of(fl)).alias("value")))
    )
    sense_ids = N.null_if_empty(F.transform(e["sense"], lambda s: s["_id"]))
    return [
        N.nonempty(hw).alias("headword"),
        N.nonempty(mt).alias("morph_type"),
        N.nonempty(pr).alias("pronunciation"),
        N.variant_map(e["relation"]).alias("variant_of"),
        other.alias("other_forms"),
        N.note_map(e["note"]).alias("note"),
        sense_ids.alias("sense"),
        N.nonempty(e["_dateCreated"]).alias("date"),
        N.nonempty(e["_dateModified"]).alias("date_modified"),
    ]


def entries_table(lex: DataFrame) -> DataFrame:
    """The flat entries table: one row per entry; empty strings, arrays and maps are NULL."""
    return lex.select(*KEYS, *entry_values(F.col("entry")))


def _lang_map(items: Column, lang, text) -> Column:
    return N.last_wins_map(F.transform(items, lambda x: F.struct(lang(x).alias("key"), text(x).alias("value"))))


def sense_values(s: Column) -> list[Column]:
    """The values of a parsed sense in the flat senses table."""
    def_forms = F.flatten(F.transform(s["definition"], lambda d: F.coalesce(d["form"], F.array().cast(FORMS))))
    rev_forms = F.flatten(F.transform(s["reversal"], lambda r: F.coalesce(r["form"], F.array().cast(FORMS))))
    return [
        F.get(s["grammatical-info"], 0)["_value"].alias("pos"),
        _lang_map(s["gloss"], lambda g: g["_lang"], N.gloss_text).alias("gloss"),
        _lang_map(def_forms, lambda f: f["_lang"], lambda f: F.coalesce(N.form_text(f), F.lit(""))).alias("def"),
        _lang_map(rev_forms, lambda f: f["_lang"], lambda f: F.coalesce(N.form_text(f), F.lit(""))).alias("reverse"),
        N.note_map(s["note"]).alias("note"),
    ]


def senses_table(lex: DataFrame) -> DataFrame:
    """The flat senses table: one row per sense element, with language- and type-keyed maps."""
    return senses(lex).select(*KEYS, "sense_ord", "sense_id", *sense_values(F.col("s")))


def sense_rows(e: Column) -> Column:
    """The rows of ``senses_table`` of one parsed entry, without its keys, as an array of structs."""
    return F.transform(e["sense"], lambda s, i: F.struct(i.alias("sense_ord"), s["_id"].alias("sense_id"), *sense_values(s)))


FORM_ELEMENTS = [
    "lexical-unit", "citation", "note", "field", "definition", "reversal", "translation", "variant",
    "pronunciation", "example",
]


def forms_long(lex: DataFrame, element: str | None = None) -> DataFrame:
    """Every text of every form directly inside elements of the chosen kind (all kinds when None).

    ``path`` names the elements from the entry down to the matching one, for
    example ``sense/example/translation``. All element kinds are gathered into
    one array per entry and exploded by one generator, so the parsed entry is
    read once whatever the number of kinds.
    """
    item = f"struct<element:string,sense_ord:int,path:string,elem_ord:int,forms:{FORMS}>"
    no_sense = F.lit(None).cast("int")

    def kind(name: str, path: str, children: Column, sense_ord: Column) -> Column:
        return N.each(
            children,
            lambda x, i: F.struct(
                F.lit(name).alias("element"), sense_ord.alias("sense_ord"), F.lit(path).alias("path"),
                i.alias("elem_ord"), x["form"].cast(FORMS).alias("forms"),
            ),
            item,
        )

    def nested(name: str, path: str, parents: Column, sense_ord: Column) -> Column:
        return N.flat_each(parents, lambda p, _: kind(name, path, p[name], sense_ord), item)

    parts = []
    # Elements directly under the entry, and fields inside its relations and pronunciations.
    for name in ["lexical-unit", "citation", "note", "field", "variant", "pronunciation"]:
        parts.append((name, kind(name, name, _e(name), no_sense)))
    parts.append(("field", nested("field", "relation/field", _e("relation"), no_sense)))
    parts.append(("field", nested("field", "pronunciation/field", _e("pronunciation"), no_sense)))

    # Elements under each sense, and inside its examples and relations.
    def sense_parts(sn: Column, j: Column) -> Column:
        wanted = []
        for name in ["definition", "reversal", "note", "field", "example"]:
            wanted.append((name, kind(name, f"sense/{name}", sn[name], j)))
        for name in ["translation", "note"]:
            wanted.append((name, nested(name, f"sense/example/{name}", sn["example"], j)))
        wanted.append(("field", nested("field", "sense/relation/field", sn["relation"], j)))
        chosen = [c for n, c in wanted if element is None or n == element]
        return F.concat(*chosen) if chosen else F.array().cast(f"array<{item}>")

    chosen = [c for n, c in parts if element is None or n == element]
    chosen.append(N.flat_each(_e("sense"), sense_parts, item))
    out = lex.select(*KEYS, F.inline(F.concat(*chosen)))
    f = out.select(*KEYS, "element", "sense_ord", "path", "elem_ord", F.posexplode("forms").alias("form_ord", "f"))
    t = f.select(*KEYS, "element", "sense_ord", "path", "elem_ord", "form_ord", F.col("f._lang").alias("lang"),
                 F.posexplode("f.text").alias("text_ord", "text"))
    return t.select(
        *KEYS, "element", "sense_ord", "path", F.col("elem_ord").cast("int").alias("elem_ord"),
        F.col("form_ord").cast("int").alias("form_ord"), "lang", F.col("text_ord").cast("int").alias("text_ord"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )
