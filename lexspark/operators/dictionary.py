"""Dictionaries for readers, and the words that they lack."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexspark.functions import nested as N
from lexspark.functions.text import nfc
from lexspark.operators.extract import KEYS
from lexspark.operators.numbering import numbered
from lexspark.operators.stats import homograph_numbers
from lexspark.plans.workspace import stored

# A run of letters, marks, decimal digits, hyphens and apostrophes.
WORD = r"[\p{L}\p{M}\p{Nd}\-'’]+"


def words_without_entry(lex: DataFrame) -> DataFrame:
    """``lexicon_id, word, n_occurrences, n_examples``: words of example sentences that no headword, citation form or allomorph has.

    Words are compared in NFC and lower case, and hold at least one letter. Known
    forms and sentences go through one aggregation by word, so a frequent word
    costs one row per task and no list of known words is joined.
    """
    e = F.col("entry")
    item = "struct<known:boolean,text:string>"
    texts = lambda elements, known: N.each(elements, lambda x, _: F.struct(F.lit(known).alias("known"), N.form_text(N.first_form_of(x)).alias("text")), item)
    first = lambda elements: F.slice(F.coalesce(elements, F.array().cast(lex.schema["entry"].dataType["citation"].dataType)), 1, 1)
    every = F.concat(
        texts(first(e["lexical-unit"]), True), texts(first(e["citation"]), True), texts(e["variant"], True), N.flat_each(e["sense"], lambda s, _: texts(s["example"], False), item)
    )
    said = lex.select("lexicon_id", F.inline(every)).where("text <> ''")
    found = F.array_sort(F.filter(F.regexp_extract_all(F.lower(nfc("text")), F.lit(WORD), 0), lambda w: w.rlike(r"\p{L}")))
    words = said.select("lexicon_id", "known", found.alias("words"))
    # In the sorted list a word's first place stands for the example.
    each = F.transform("words", lambda w, i: F.struct(w.alias("word"), ((i == 0) | (F.get("words", i - 1) != w)).alias("first")))
    counted = words.select("lexicon_id", "known", F.inline(each)).groupBy("lexicon_id", "word").agg(
        F.max("known").alias("known"), F.count(F.lit(1)).alias("n_occurrences"), F.count(F.when(F.col("first"), 1)).alias("n_examples")
    )
    return counted.where("not known").drop("known")


@F.pandas_udf(T.StringType())
def sort_key(headword: pd.Series) -> pd.Series:
    """The headword in lower case without accents and other combining marks."""
    bare = lambda s: "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c)[0] != "M").lower()
    return headword.map(lambda s: None if s is None else bare(s))


# What a dictionary reads of an entry.
ELEMENTS = (
    "_dateCreated", "lexical-unit", "pronunciation.form", "relation._type", "relation._ref", "relation.trait",
    "sense._id", "sense.grammatical-info", "sense.gloss", "sense.definition", "sense.example",
)


def article_parts(e: Column) -> list[Column]:
    """What a dictionary takes from a parsed entry: ``date_created, headword, lines, sense_ids``, and as ``made_of`` the entries or senses that it is made of."""
    has = lambda r, name: F.coalesce(F.exists(r["trait"], lambda t: t["_name"] == name), F.lit(False))
    links = F.transform(
        F.filter(e["relation"], lambda r: (r["_type"] == "_component-lexeme") & (r["_ref"] != "")),
        lambda r: F.struct(r["_ref"].alias("ref"), has(r, "variant-type").alias("variant"), has(r, "complex-form-type").alias("complex")),
    )
    return [
        e["_dateCreated"].alias("date_created"), N.form_text(N.first_form(e["lexical-unit"])).alias("headword"), _article(e).alias("lines"),
        F.transform(e["sense"], lambda s: s["_id"]).alias("sense_ids"), F.filter(links, lambda r: r["variant"] | r["complex"]).alias("made_of"),
    ]


def articles_in_order(parts: DataFrame) -> DataFrame:
    """``lexicon_id, entry_id, headword, homograph_number, position`` of every entry with a headword."""
    numbers = homograph_numbers(parts, parts).select(*KEYS, "homograph_number")
    own = parts.where("headword <> ''").select(*KEYS, nfc("headword").alias("headword")).join(numbers, KEYS, "left")
    placed = numbered(own.withColumn("_key", sort_key("headword")), ["lexicon_id"], ["_key", "headword", "homograph_number", "entry_id"], "position")
    return placed.select(*KEYS, "headword", "homograph_number", F.col("position").cast("int").alias("position"))


def derived_forms(parts: DataFrame, order: DataFrame) -> DataFrame:
    """``lexicon_id, entry_id, variants, complex_forms``: entries made of each entry or one of its senses, as ``(position, entry_id, headword)`` in order."""
    links = parts.select("lexicon_id", F.col("entry_id").alias("made"), F.inline("made_of"))
    own_ids = F.array_distinct(F.concat(F.array("entry_id"), F.coalesce("sense_ids", N.empty_str_array())))
    ids = parts.select(*KEYS, F.explode(own_ids).alias("ref"))
    pairs = links.join(ids, ["lexicon_id", "ref"]).where("made <> entry_id").groupBy(*KEYS, "made").agg(F.max("variant").alias("variant"), F.max("complex").alias("complex"))
    made = order.select("lexicon_id", F.col("entry_id").alias("made"), F.struct("position", F.col("entry_id").alias("entry_id"), "headword").alias("article"))
    listed = lambda kind: F.array_sort(F.collect_list(F.when(F.col(kind), F.col("article"))))
    return pairs.join(made, ["lexicon_id", "made"]).groupBy(*KEYS).agg(listed("variant").alias("variants"), listed("complex").alias("complex_forms"))


def _article(e: Column) -> Column:
    """The lines of an article, without its number and derived forms."""
    form = lambda x: N.form_text(N.first_form_of(x))
    all_forms = lambda elements: N.flat_each(elements, lambda x, _: N.each(x["form"], lambda f, _: N.form_text(f), "string"), "string")

    def sense(s: Column, i: Column) -> Column:
        pos = F.get(s["grammatical-info"], 0)["_value"]
        examples = N.each(s["example"], lambda x, _: F.concat_ws(" – ", form(x), F.array_join(all_forms(x["translation"]), "; ")), "string")
        glosses = F.array_join(N.each(s["gloss"], lambda g, _: N.gloss_text(g), "string"), "; ")
        parts = F.array(F.concat((i + 1).cast("string"), F.lit(".")), pos, glosses, F.array_join(all_forms(s["definition"]), "; "))
        line = F.array_join(F.filter(parts, lambda p: p != ""), " ")
        return F.concat(F.array(line), F.transform(examples, lambda x: F.concat(F.lit("   "), x)))

    spoken = N.each(e["pronunciation"], lambda p, _: F.concat(F.lit("["), N.forms_joined(p["form"]), F.lit("]")), "string")
    return F.concat(spoken, N.flat_each(e["sense"], sense, "string"))


def dictionary(parts: DataFrame) -> DataFrame:
    """Every entry with a headword as an article in its lexicon's alphabetical order.

    ``position`` counts from 1 in each lexicon, letters before accents and
    homographs by number. ``variants`` and ``complex_forms`` list the entries made
    of this one. ``article`` is text to read. ``parts`` has the ``article_parts`` of each
    entry; it is read several times, so pass a stored table.
    """
    order = stored(articles_in_order(parts), "dictionary-order")
    joined = order.join(parts.select(*KEYS, "lines"), KEYS).join(derived_forms(parts, order), KEYS, "left")
    made = lambda kind: F.coalesce(kind, F.array().cast("array<struct<position:int,entry_id:string,headword:string>>"))
    line = lambda kind, label: F.when(F.size(kind) > 0, F.concat(F.lit(label), F.array_join(F.transform(kind, lambda a: a["headword"]), ", ")))
    title = F.concat_ws(" ", "headword", F.col("homograph_number").cast("string"))
    ids = lambda kind: F.transform(made(kind), lambda a: a["entry_id"]).alias(kind)
    return joined.select(
        *KEYS, "position", "headword", "homograph_number", ids("variants"), ids("complex_forms"),
        F.concat_ws("\n", title, "lines", line("variants", "Variants: "), line("complex_forms", "Complex forms: ")).alias("article"),
    )
