"""Column expressions over the nested entry struct.

These read one parsed entry (see ``lexspark.functions.schema``) and stay inside
the row: higher-order functions such as ``transform`` and ``filter`` run in the
JVM, so projections built from them need no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexspark.functions.schema import REL_DDL


def _array_of(element_type) -> T.DataType | str:
    return T.ArrayType(element_type) if isinstance(element_type, T.DataType) else f"array<{element_type}>"


def each(items: Column, fn, element_type) -> Column:
    """``fn(item, index)`` for each item; an empty array of ``element_type`` when ``items`` is NULL."""
    return F.coalesce(F.transform(items, fn), F.array().cast(_array_of(element_type)))


def flat_each(items: Column, fn, element_type) -> Column:
    """The arrays ``fn(item, index)`` concatenated in order; never NULL, so it can go into ``concat``."""
    empty = F.array().cast(_array_of(element_type))
    return F.coalesce(F.flatten(F.transform(items, lambda x, i: F.coalesce(fn(x, i), empty))), empty)


def once(value: Column, fn) -> Column:
    """``fn(value)``, with ``value`` worked out once however often ``fn`` uses it."""
    return F.get(F.transform(F.array(value), fn), 0)


def empty_str_array() -> Column:
    return F.array().cast("array<string>")


def form_text(form: Column) -> Column:
    """Text of one form: its text children joined; NULL when it has none."""
    return F.array_join(form["text"], "")


def first_form(multi: Column) -> Column:
    """First form of the first element of a multi-text array, or NULL."""
    return F.get(F.get(multi, 0)["form"], 0)


def first_form_of(element: Column) -> Column:
    """First form of one element (a struct with a ``form`` array), or NULL."""
    return F.get(element["form"], 0)


def forms_joined(forms: Column, sep: str = ", ") -> Column:
    """Texts of all forms of an element joined in order; '' when it has none."""
    return F.coalesce(
        F.array_join(F.transform(forms, lambda f: F.coalesce(form_text(f), F.lit(""))), sep),
        F.lit(""),
    )


def gloss_text(gloss: Column) -> Column:
    """All text children of a gloss joined with '; '; '' when it has none."""
    return F.coalesce(F.array_join(gloss["text"], "; "), F.lit(""))


def trait_pairs(traits: Column) -> Column:
    """Traits as ``(name, value)`` pairs in order; an empty array when absent."""
    return F.coalesce(
        F.transform(traits, lambda t: F.struct(t["_name"].alias("name"), t["_value"].alias("value"))),
        F.array().cast("array<struct<name:string,value:string>>"),
    )


def trait_value_map(traits: Column) -> Column:
    """Trait name to its values in document order; NULL when there are no named traits."""
    named = F.filter(traits, lambda t: t["_name"].isNotNull())
    values = lambda named, name: F.transform(F.filter(named, lambda t: t["_name"] == name), lambda t: t["_value"])
    by_name = lambda named: F.transform(
        F.array_distinct(F.transform(named, lambda t: t["_name"])), lambda n: F.struct(n.alias("key"), values(named, n).alias("value"))
    )
    return once(named, lambda named: F.when(F.size(named) > 0, F.map_from_entries(by_name(named))))


def relation_summary(rel: Column) -> Column:
    """Text of the first form of the first field of type 'summary', or NULL."""
    return form_text(F.get(F.get(F.filter(rel["field"], lambda f: f["_type"] == "summary"), 0)["form"], 0))


def relation_payload(rel: Column) -> Column:
    """The flat-table payload of one relation: type, trait map, summary."""
    return F.struct(
        rel["_type"].alias("type"),
        trait_value_map(rel["trait"]).alias("traits"),
        relation_summary(rel).alias("summary"),
    ).cast(REL_DDL)


def nonempty(c: Column) -> Column:
    """NULL for an empty string."""
    return F.nullif(c, F.lit(""))


def ref_of(rel: Column) -> Column:
    """A relation's target; NULL when the ``ref`` attribute is empty or absent."""
    return nonempty(rel["_ref"])


def relation_keys(rels: Column) -> Column:
    """Key of each relation in order: its ref, or ``null``, ``null_1``, ... for empty refs."""

    def key(r, i):
        n_before = F.size(F.filter(F.slice(rels, 1, i), lambda x: ref_of(x).isNull()))
        empty_key = F.when(n_before == 0, F.lit("null")).otherwise(F.concat(F.lit("null_"), n_before.cast("string")))
        return F.coalesce(ref_of(r), empty_key)

    return F.transform(rels, key)


def last_wins_map(pairs: Column) -> Column:
    """Map from an array of ``(key, value)`` structs; the last pair wins on a repeated key.

    Pairs with a NULL key are left out; an empty result is NULL.
    """
    repeats = lambda kept: F.size(F.array_distinct(F.transform(kept, lambda p: p["key"]))) < F.size(kept)
    last = lambda kept: F.filter(kept, lambda p, i: ~F.exists(F.slice(kept, i + 2, F.size(kept)), lambda q: q["key"] == p["key"]))
    return once(
        F.filter(pairs, lambda p: p["key"].isNotNull()),
        lambda kept: F.when(F.size(kept) > 0, F.map_from_entries(F.when(repeats(kept), last(kept)).otherwise(kept))),
    )


def variant_map(rels: Column) -> Column:
    """An owner's relations as ``key -> {type, traits, summary}``; last edge wins per key."""
    pair = lambda keys: lambda r, i: F.struct(F.get(keys, i).alias("key"), relation_payload(r).alias("value"))
    return last_wins_map(once(relation_keys(rels), lambda keys: F.transform(rels, pair(keys))))


def note_bases(notes: Column) -> Column:
    """Base key of each note: its type, or 'Note' when untyped."""
    return F.transform(notes, lambda n: F.coalesce(n["_type"], F.lit("Note")))


def note_keys(notes: Column) -> Column:
    """Unique keys for an owner's notes: the base if free, else ``base_n`` for the smallest free n >= 1."""
    bases = note_bases(notes)

    def step(acc, b):
        candidates = F.transform(F.sequence(F.lit(1), F.size(acc) + 1), lambda n: F.concat(b, F.lit("_"), n.cast("string")))
        free = F.get(F.filter(candidates, lambda k: ~F.array_contains(acc, k)), 0)
        return F.concat(acc, F.array(F.when(F.array_contains(acc, b), free).otherwise(b)))

    return F.aggregate(bases, empty_str_array(), step)


def note_map(notes: Column) -> Column:
    """Notes as ``key -> text`` with numbered keys; NULL when there are none."""
    pair = lambda keys: lambda n, i: F.struct(F.get(keys, i).alias("key"), forms_joined(n["form"]).alias("value"))
    return last_wins_map(once(note_keys(notes), lambda keys: F.transform(notes, pair(keys))))


def null_if_empty(c: Column) -> Column:
    """NULL for an array or map of size 0 (and for NULL)."""
    return F.when(F.size(c) > 0, c)
