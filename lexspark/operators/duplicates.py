"""Merging entries that record the same word twice in one lexicon."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexspark.functions import nested as N
from lexspark.functions.dates import iso_instant
from lexspark.functions.entryedit import merge_entries
from lexspark.functions.text import nfc, nfc_casefold
from lexspark.operators.extract import KEYS
from lexspark.operators.graph import connected_components
from lexspark.plans.workspace import stored

# What the comparison reads of an entry.
ELEMENTS = ("_guid", "_dateCreated", "lexical-unit", "relation", "sense._id", "sense.gloss", "sense.relation")


def comparable(lex: DataFrame) -> DataFrame:
    """``lexicon_id, entry_id, guid, created, headword, glosses, refs, n_senses`` of each entry, from ``ELEMENTS``."""
    e = F.col("entry")
    refs = lambda owner: N.each(owner["relation"], lambda r, _: N.ref_of(r), "string")
    gloss = "struct<lang:string,text:string>"
    glosses = N.flat_each(e["sense"], lambda s, _: N.each(s["gloss"], lambda g, _: F.struct(g["_lang"].alias("lang"), N.gloss_text(g).alias("text")), gloss), gloss)
    return lex.select(
        *KEYS, e["_guid"].alias("guid"), iso_instant(e["_dateCreated"]).alias("created"), N.form_text(N.first_form(e["lexical-unit"])).alias("headword"),
        glosses.alias("glosses"), F.concat(refs(e), N.flat_each(e["sense"], lambda s, _: refs(s), "string")).alias("refs"),
        F.coalesce(F.size(e["sense"]), F.lit(0)).alias("n_senses"),
    )


def duplicate_groups(facts: DataFrame) -> DataFrame:
    """``lexicon_id, entry_id, kept_id`` for every entry that has duplicates; ``kept_id`` is the group's oldest entry.

    Entries are duplicates if they share a guid, or a headword and a gloss of one
    language, whatever its case. Each is linked to the first entry with the same
    value only, so a value that many entries share makes no more links than entries.
    """
    by_guid = facts.where("guid <> ''").select(*KEYS, F.array(F.col("guid")).alias("shared"))
    worded = facts.where("headword <> ''").select(*KEYS, nfc("headword").alias("headword"), F.explode("glosses").alias("g")).where("g.text <> ''")
    by_word = worded.select(*KEYS, F.array("headword", "g.lang", nfc_casefold("g.text")).alias("shared")).where("g.lang is not null")
    values = stored(by_guid.unionByName(by_word), "shared-values")
    first = values.groupBy("lexicon_id", "shared").agg(F.min("entry_id").alias("dst"), F.max("entry_id").alias("last")).where("dst < last")
    links = values.join(first, ["lexicon_id", "shared"]).select("lexicon_id", F.col("entry_id").alias("src"), "dst")
    members = connected_components(links).join(facts.select(*KEYS, "created"), KEYS)
    oldest = members.groupBy("lexicon_id", "component_id").agg(F.min(F.struct("created", "entry_id"))["entry_id"].alias("kept_id"))
    return members.join(oldest, ["lexicon_id", "component_id"]).select(*KEYS, "kept_id")


def redirected_refs(facts: DataFrame, groups: DataFrame) -> DataFrame:
    """``lexicon_id, entry_id, ref, kept_id``: each relation to an entry that is merged into another, and that one."""
    merged = groups.where("entry_id <> kept_id").select("lexicon_id", F.col("entry_id").alias("ref"), "kept_id")
    return facts.select(*KEYS, F.explode("refs").alias("ref")).join(merged, ["lexicon_id", "ref"])


@F.pandas_udf(T.StringType())
def _merged(entries: pd.Series, own_ids: pd.Series, refs: pd.Series) -> pd.Series:
    return pd.Series([merge_entries(list(e), None if o is None else list(o), {r["ref"]: r["kept_id"] for r in n}) for e, o, n in zip(entries, own_ids, refs)], dtype=object)


def merged_entries(entries: DataFrame, groups: DataFrame, refs: DataFrame) -> DataFrame:
    """``lexicon_id, entry_id, xml`` of all entries that remain: merged, with new references, or as they were.

    ``entries`` has every entry's ``xml``, ``refs`` is that of ``redirected_refs``.
    """
    kept = groups.withColumnRenamed("kept_id", "home")
    homes = entries.join(kept, KEYS, "left").withColumn("home", F.coalesce("home", "entry_id"))
    pointing = refs.join(kept, KEYS, "left").select("lexicon_id", F.coalesce("home", "entry_id").alias("home"), "ref", "kept_id")
    new_refs = pointing.groupBy("lexicon_id", "home").agg(F.collect_set(F.struct("ref", "kept_id")).alias("refs"))
    ids = kept.groupBy("lexicon_id", "home").agg(F.collect_list("entry_id").alias("own_ids"))
    changes = stored(new_refs.join(ids, ["lexicon_id", "home"], "full_outer"), "entry-changes")
    texts = F.array_sort(F.collect_list(F.struct((F.col("entry_id") != F.col("home")).alias("other"), "entry_id", "xml")))
    changed = homes.join(changes.select("lexicon_id", "home"), ["lexicon_id", "home"], "left_semi").groupBy("lexicon_id", "home").agg(texts.alias("texts"))
    changed = changed.join(changes, ["lexicon_id", "home"])
    no_refs = F.array().cast(changes.schema["refs"].dataType)
    xml = _merged(F.transform("texts", lambda t: t["xml"]), "own_ids", F.coalesce("refs", no_refs))
    same = homes.join(changes.select("lexicon_id", "home"), ["lexicon_id", "home"], "left_anti").select(*KEYS, "xml")
    return same.unionByName(changed.select("lexicon_id", F.col("home").alias("entry_id"), xml.alias("xml")))
