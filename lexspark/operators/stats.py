"""Corpus reports: counts, coverage, inventories, indexes and estimates.

Aggregations are grouped on low-cardinality keys (lexicon, language, part of
speech, ...) after in-row sizes or generators, so Spark's partial aggregation
combines on the map side and only one row per key and task is shuffled.
Where a report joins a long table to a set of ids (``relation_type_counts``),
the long side is pre-aggregated first so a much-cited target cannot skew the
join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexspark.functions import nested as N

from lexspark.functions.dates import has_time_part, iso_instant
from lexspark.functions.text import collapse_lower, nfc, nfc_casefold
from lexspark.operators.extract import KEYS
from lexspark.plans.workspace import stored


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def lexicon_stats(files: DataFrame, status: DataFrame, lex: DataFrame) -> DataFrame:
    """Per lexicon in ``files``: files, fragments, corrupt fragments, current entries, senses, relations, glosses."""
    e = F.col("entry")
    n_files = files.groupBy("lexicon_id").agg(F.count(F.lit(1)).alias("n_files"))
    recs = status.groupBy("lexicon_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("status") == "corrupt", 1)).alias("n_corrupt"),
    )
    sense_rel = F.aggregate(e["sense"], F.lit(0), lambda acc, s: acc + F.coalesce(F.size(s["relation"]), F.lit(0)))
    sense_gloss = F.aggregate(e["sense"], F.lit(0), lambda acc, s: acc + F.coalesce(F.size(s["gloss"]), F.lit(0)))
    ent = lex.groupBy("lexicon_id").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.sum(F.coalesce(F.size(e["sense"]), F.lit(0))).alias("n_senses"),
        F.sum(F.coalesce(F.size(e["relation"]), F.lit(0)) + F.coalesce(sense_rel, F.lit(0))).alias("n_relations"),
        F.sum(F.coalesce(sense_gloss, F.lit(0))).alias("n_glosses"),
    )
    return (
        n_files.join(recs, "lexicon_id", "left")
        .join(ent, "lexicon_id", "left")
        .select(
            "lexicon_id", _zero("n_files"), _zero("n_records"), _zero("n_corrupt"), _zero("n_entries"),
            _zero("n_senses"), _zero("n_relations"), _zero("n_glosses"),
        )
    )


def gloss_language_coverage(senses: DataFrame, glosses: DataFrame) -> DataFrame:
    """Share of each lexicon's senses with a non-empty gloss in each language.

    One pass over the glosses gives, per sense and language, whether any of
    its glosses has text; languages whose glosses are all empty stay with 0.
    A gloss without a language attribute has no language to count under.
    """
    total = senses.groupBy("lexicon_id").agg(F.count(F.lit(1)).alias("total_senses"))
    per_sense = glosses.where(F.col("lang").isNotNull()).groupBy("lexicon_id", "entry_id", "sense_ord", "lang").agg(
        F.max((F.col("text") != "").cast("int")).alias("has")
    )
    have = per_sense.groupBy("lexicon_id", "lang").agg(F.sum("has").alias("n_senses"))
    return have.join(total, "lexicon_id", "left").select(
        "lexicon_id", "lang", _zero("n_senses"), _zero("total_senses"),
        (F.coalesce(F.col("n_senses"), F.lit(0)) / F.col("total_senses")).cast("double").alias("share"),
    )


def pos_distribution(senses: DataFrame) -> DataFrame:
    """Senses and distinct entries per lexicon and part of speech; NULL is its own group."""
    return senses.groupBy("lexicon_id", "pos").agg(
        F.count(F.lit(1)).alias("n_senses"), F.count_distinct("entry_id").alias("n_entries")
    )


def semantic_domain_counts(sense_traits: DataFrame) -> DataFrame:
    """Distinct senses and entries per lexicon filed under each semantic domain."""
    t = sense_traits.where(F.col("name") == "semantic-domain-ddp4").select(
        "lexicon_id", "entry_id", "sense_ord", F.col("value").alias("domain")
    ).distinct()
    return t.groupBy("lexicon_id", "domain").agg(
        F.count(F.lit(1)).alias("n_senses"), F.count_distinct("entry_id").alias("n_entries")
    )


def target_kinds(lex: DataFrame) -> DataFrame:
    """``lexicon_id, id, is_entry, is_sense`` over all entry and sense ids of current entries (one generator)."""
    kind = "struct<id:string,is_entry:boolean,is_sense:boolean>"
    own = F.array(F.struct(F.col("entry_id").alias("id"), F.lit(True).alias("is_entry"), F.lit(False).alias("is_sense")))
    sense_ids = N.each(
        F.col("entry.sense"), lambda sn, _: F.struct(sn["_id"].alias("id"), F.lit(False).alias("is_entry"), F.lit(True).alias("is_sense")), kind
    )
    ids = lex.select("lexicon_id", F.inline(F.concat(own, sense_ids))).where(F.col("id").isNotNull())
    return ids.groupBy("lexicon_id", "id").agg(F.max("is_entry").alias("is_entry"), F.max("is_sense").alias("is_sense"))


def relation_type_counts(relations: DataFrame, lex: DataFrame) -> DataFrame:
    """Relations per lexicon, level and type, split by what their ref resolves to."""
    per_ref = relations.select(
        "lexicon_id", F.when(F.col("sense_ord").isNull(), "entry").otherwise("sense").alias("level"), "type", "ref"
    ).groupBy("lexicon_id", "level", "type", "ref").agg(F.count(F.lit(1)).alias("n"))
    kinds = target_kinds(lex).withColumnRenamed("id", "ref")
    j = per_ref.join(kinds, ["lexicon_id", "ref"], "left")
    n = F.col("n")
    return j.groupBy("lexicon_id", "level", "type").agg(
        F.sum(n).alias("n_relations"),
        F.sum(F.when(F.col("is_entry"), n).otherwise(0)).alias("n_to_entry"),
        F.sum(F.when(F.col("is_sense") & ~F.col("is_entry"), n).otherwise(0)).alias("n_to_sense"),
        F.sum(F.when(F.col("ref").isNull(), n).otherwise(0)).alias("n_empty"),
        F.sum(F.when(F.col("ref").isNotNull() & F.col("is_entry").isNull(), n).otherwise(0)).alias("n_dangling"),
    ).select("lexicon_id", "level", "type", *[_zero(c) for c in ["n_relations", "n_to_entry", "n_to_sense", "n_empty", "n_dangling"]])


def duplicate_fragments(heads: DataFrame) -> DataFrame:
    """Groups of raw fragments of one lexicon with byte-identical text.

    Grouping is on a SHA-256 digest plus length of the text, so the shuffle
    carries fixed-size keys instead of whole fragments.
    """
    keyed = heads.select(
        "lexicon_id", "record_id", "entry_id",
        F.sha2(F.col("xml"), 256).alias("digest"), F.octet_length("xml").alias("n_bytes"),
    )
    g = keyed.groupBy("lexicon_id", "digest", "n_bytes").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.array_sort(F.collect_list("record_id")).alias("record_ids"),
        F.first("entry_id", ignorenulls=True).alias("entry_id"),
    )
    return g.where(F.col("n_copies") >= 2).select(
        "lexicon_id", "entry_id", F.col("n_copies").cast("int").alias("n_copies"), "record_ids"
    )


def file_inventory(files: DataFrame, heads: DataFrame) -> DataFrame:
    """Per export file: fragments, corrupt ones, distinct ids, bytes and whether it starts with a BOM."""
    agg = heads.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("status") == "corrupt", 1)).alias("n_corrupt"),
        F.count_distinct(F.when(F.col("status") == "ok", F.col("entry_id"))).alias("n_ids"),
        F.sum(F.octet_length("xml")).alias("n_bytes"),
        F.min_by(F.col("xml").startswith("﻿"), F.struct("byte_offset", "record_id")).alias("has_bom"),
    )
    return files.select("file_id", "lexicon_id").join(agg, "file_id", "left").select(
        "file_id", "lexicon_id", _zero("n_records"), _zero("n_corrupt"), _zero("n_ids"), _zero("n_bytes"),
        F.coalesce(F.col("has_bom"), F.lit(False)).alias("has_bom"),
    )


def homograph_groups(headwords: DataFrame) -> DataFrame:
    """Headwords (compared in NFC) shared by two or more current entries of a lexicon."""
    h = headwords.where(F.col("headword").isNotNull()).select(*KEYS, nfc(F.col("headword")).alias("headword_nfc"))
    g = h.groupBy("lexicon_id", "headword_nfc").agg(
        F.count(F.lit(1)).alias("n_entries"), F.array_sort(F.collect_list("entry_id")).alias("entry_ids")
    )
    return g.where(F.col("n_entries") >= 2).select(
        "lexicon_id", "headword_nfc", F.col("n_entries").cast("int").alias("n_entries"), "entry_ids"
    )


def homograph_numbers(headwords: DataFrame, created: DataFrame) -> DataFrame:
    """A number (1, 2, ...) for each entry that shares its headword (in NFC) with others of its lexicon.

    Numbers follow the time of creation, an unknown time first, then the entry
    id, so later edits and new entries never change them. ``created`` has
    ``lexicon_id, entry_id, date_created``.
    """
    h = headwords.where(F.col("headword").isNotNull()).select(*KEYS, nfc(F.col("headword")).alias("headword_nfc"))
    group = Window.partitionBy("lexicon_id", "headword_nfc")
    numbered = h.join(created.select(*KEYS, iso_instant("date_created").alias("at")), KEYS).select(
        *KEYS, "headword_nfc", F.row_number().over(group.orderBy(F.col("at").asc_nulls_first(), "entry_id")).alias("homograph_number"),
        F.count(F.lit(1)).over(group).alias("n"),
    )
    return numbered.where("n > 1").drop("n")


def nfc_headword_report(headwords: DataFrame) -> DataFrame:
    """Headwords not stored in Unicode NFC, with their NFC form."""
    h = headwords.where(F.col("headword").isNotNull()).select(*KEYS, "headword", nfc(F.col("headword")).alias("headword_nfc"))
    return h.where(F.col("headword") != F.col("headword_nfc"))


def reversal_index(reversals: DataFrame, headwords: DataFrame) -> DataFrame:
    """English finder list: each reversal term with the headwords (NFC) of the senses carrying it."""
    r = reversals.where((F.col("lang") == "en") & (F.col("text") != "")).select(
        *KEYS, "sense_ord", collapse_lower(F.col("text")).alias("term")
    ).distinct()
    h = headwords.select(*KEYS, nfc(F.col("headword")).alias("hw"))
    j = r.join(h, KEYS, "left")
    return j.groupBy("lexicon_id", "term").agg(
        F.count(F.lit(1)).alias("n_senses"),
        F.array_sort(F.collect_set("hw")).alias("headwords"),
    )


def gloss_concordance(glosses: DataFrame) -> DataFrame:
    """How many lexicons and senses use each English gloss (lower-cased, spaces collapsed)."""
    g = glosses.where((F.col("lang") == "en") & (F.col("text") != "")).select(
        *KEYS, "sense_ord", collapse_lower(F.col("text")).alias("gloss")
    ).distinct()
    return g.groupBy("gloss").agg(
        F.count_distinct("lexicon_id").alias("n_lexicons"), F.count(F.lit(1)).alias("n_senses")
    )


def modification_activity_by_month(current: DataFrame) -> DataFrame:
    """Current entries per lexicon and UTC month ('YYYY-MM') of their last modification."""
    inst = iso_instant(F.col("date_modified"))
    utc_wall_clock = F.convert_timezone(F.current_timezone(), F.lit("UTC"), inst.cast("timestamp_ntz"))
    month = F.date_format(utc_wall_clock, "yyyy-MM")
    return current.select("lexicon_id", month.alias("month")).groupBy("lexicon_id", "month").agg(
        F.count(F.lit(1)).alias("n_entries")
    )


def date_anomalies(current: DataFrame) -> DataFrame:
    """Current entries whose dates are missing, unparsable, date-only or out of order (one row per issue)."""
    base = current.select(
        *KEYS, F.col("date_created").alias("c"), F.col("date_modified").alias("m"),
        iso_instant(F.col("date_created")).alias("ic"), iso_instant(F.col("date_modified")).alias("im"),
    )
    c, m, ic, im = F.col("c"), F.col("m"), F.col("ic"), F.col("im")
    flags = base.select(
        *KEYS, "c", "m", "ic", "im",
        (c.isNotNull() & (c != "")).alias("pc"),
        (m.isNotNull() & (m != "")).alias("pm"),
    )
    pc, pm = F.col("pc"), F.col("pm")
    bad_c, bad_m = pc & ic.isNull(), pm & im.isNull()
    only_c = pc & ic.isNotNull() & ~has_time_part(F.trim(c))
    only_m = pm & im.isNotNull() & ~has_time_part(F.trim(m))

    def which(a, b, what):
        return F.when(a & b, F.lit(f"dateCreated and dateModified {what}")).when(
            a, F.concat(F.lit(f"dateCreated {what}: "), c)
        ).when(b, F.concat(F.lit(f"dateModified {what}: "), m))

    issues = F.array(
        F.struct(F.lit("missing_created").alias("issue"), F.when(~pc, F.lit("dateCreated absent or empty")).alias("detail")),
        F.struct(F.lit("missing_modified").alias("issue"), F.when(~pm, F.lit("dateModified absent or empty")).alias("detail")),
        F.struct(F.lit("unparsable").alias("issue"), which(bad_c, bad_m, "not ISO 8601").alias("detail")),
        F.struct(F.lit("date_only").alias("issue"), which(only_c, only_m, "has no time part").alias("detail")),
        F.struct(
            F.lit("modified_before_created").alias("issue"),
            F.when(im < ic, F.concat(F.lit("modified "), m, F.lit(" before created "), c)).alias("detail"),
        ),
    )
    return flags.select(*KEYS, F.inline(issues)).where(F.col("detail").isNotNull())


# Ranges whose values the current entries use, and where a use is found.
USAGE_RANGES = [
    "morph-type", "grammatical-info", "variant-type", "complex-form-type", "semantic-domain-ddp4", "usage-type",
    "note-type",
]


def used_range_values(lex: DataFrame) -> DataFrame:
    """``range_id, value_id`` pairs used anywhere by current entries.

    Every use is gathered into one array per entry and exploded once; the
    distinct pairs come from one aggregation combined map-side, so a value
    used by a large share of the corpus costs one row per task.
    """
    pair = "struct<range_id:string,value_id:string>"
    e = F.col("entry")

    def traits(ts: Column, names: list[str]) -> Column:
        kept = F.filter(ts, lambda t: t["_name"].isin(names))
        return N.each(kept, lambda t, _: F.struct(t["_name"].alias("range_id"), t["_value"].alias("value_id")), pair)

    def notes(ns: Column) -> Column:
        return N.each(ns, lambda n, _: F.struct(F.lit("note-type").alias("range_id"), n["_type"].alias("value_id")), pair)

    def relation_traits(rels: Column) -> Column:
        return N.flat_each(rels, lambda r, _: traits(r["trait"], ["variant-type", "complex-form-type"]), pair)

    def sense_uses(s: Column, _) -> Column:
        pos = F.array(F.struct(F.lit("grammatical-info").alias("range_id"), F.get(s["grammatical-info"], 0)["_value"].alias("value_id")))
        return F.concat(pos, traits(s["trait"], ["semantic-domain-ddp4", "usage-type"]), notes(s["note"]), relation_traits(s["relation"]))

    uses = F.concat(
        traits(e["trait"], ["morph-type"]), notes(e["note"]), relation_traits(e["relation"]),
        N.flat_each(e["sense"], sense_uses, pair),
    )
    return lex.select(F.inline(uses)).where(F.col("value_id").isNotNull()).distinct()


def unused_range_values(range_values: DataFrame, lex: DataFrame) -> DataFrame:
    """Range values of the usage ranges that no current entry uses anywhere."""
    rv = range_values.where(F.col("range_id").isin(USAGE_RANGES)).select("range_id", "value_id", "label_en").distinct()
    return rv.join(used_range_values(lex), ["range_id", "value_id"], "left_anti")


HEADER_DDL = (
    "ranges array<struct<range:array<struct<_id:string,_href:string>>>>, "
    "fields array<struct<field:array<struct<_tag:string,form:array<struct<_lang:string,text:array<string>>>>>>>"
)


def header_range_catalog(files: DataFrame) -> DataFrame:
    """Ranges and custom field declarations of each export file's header."""
    h = files.where(F.col("header_xml").isNotNull()).select(
        "file_id", "lexicon_id",
        F.from_xml(F.col("header_xml"), HEADER_DDL, {"mode": "PERMISSIVE"}).alias("h"),
    )
    ranges = h.select("file_id", "lexicon_id", F.posexplode(F.flatten(F.transform("h.ranges", lambda r: r["range"]))).alias("ord", "r")).select(
        "file_id", "lexicon_id", F.lit("range").alias("kind"), F.col("ord").cast("int").alias("ord"),
        F.trim(F.col("r._id")).alias("name"), F.col("r._href").alias("detail"),
    )
    fields = h.select("file_id", "lexicon_id", F.posexplode(F.flatten(F.transform("h.fields", lambda r: r["field"]))).alias("ord", "f")).select(
        "file_id", "lexicon_id", F.lit("field").alias("kind"), F.col("ord").cast("int").alias("ord"),
        F.col("f._tag").alias("name"),
        F.regexp_replace(F.array_join(F.get(F.col("f.form"), 0)["text"], ""), r"(?U)^\s+|\s+$", "").alias("detail"),
    )
    return ranges.unionByName(fields)


def entry_search_by_gloss(glosses: DataFrame, headwords: DataFrame, word: str) -> DataFrame:
    """Senses with a gloss containing ``word`` as a whole word (NFC, full case folding)."""
    import unicodedata

    w = unicodedata.normalize("NFC", unicodedata.normalize("NFC", word).casefold())
    quoted = "\\Q" + w.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    pattern = r"(?s)(?<![\p{L}\p{N}])" + quoted + r"(?![\p{L}\p{N}])"
    g = glosses.select(*KEYS, "sense_ord", "ord", "lang", "text", nfc_casefold(F.col("text")).alias("folded"))
    hits = g.where(F.col("folded").rlike(pattern))
    best = hits.groupBy(*KEYS, "sense_ord").agg(F.min_by(F.struct("text", "lang"), F.col("ord")).alias("m"))
    return best.join(headwords.select(*KEYS, "headword"), KEYS, "left").select(
        *KEYS, "sense_ord", "headword", F.col("m.text").alias("matched_gloss"), F.col("m.lang").alias("lang")
    )


def approx_fragment_size_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per lexicon: fragment count, approximate p50/p90/p99 of UTF-8 size, exact maximum."""
    size = F.octet_length("xml").cast("bigint")
    q = records.select("lexicon_id", size.alias("n")).groupBy("lexicon_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.max("n").alias("max_bytes"),
    )
    return q.select(
        "lexicon_id", "n_records", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
        "max_bytes",
    )


def approx_distinct_headwords(headwords: DataFrame) -> DataFrame:
    """Distinct headwords (NFC, case kept) per lexicon.

    Distinct pairs are found by one aggregation with a map-side combine, then
    counted per lexicon, so the figure is exact; ``exact_known`` stays false
    because callers must not rely on that.
    """
    pairs = headwords.where(F.col("headword").isNotNull()).select("lexicon_id", nfc(F.col("headword")).alias("hw")).distinct()
    return pairs.groupBy("lexicon_id").agg(F.count(F.lit(1)).cast("double").alias("approx_distinct")).select(
        "lexicon_id", "approx_distinct", F.lit(False).alias("exact_known")
    )


def approx_gloss_word_counts(glosses: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent English gloss words (lower-cased, split at non-letters and non-digits)."""
    words = glosses.where(F.col("lang") == "en").select(
        F.explode(F.split(F.lower(F.col("text")), r"[^\p{L}\p{N}]+")).alias("word")
    ).where(F.col("word") != "")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).cast("double").alias("approx_count"))
    return counts.orderBy(F.col("approx_count").desc(), F.col("word")).limit(k)


def range_ancestors(range_values: DataFrame, range_id: str) -> DataFrame:
    """``value, ancestor`` for every value of one range and each value above it in the range's tree.

    A value's ``parent_id`` names its parent by ``value_id`` or, failing that,
    by ``abbrev``; both are resolved with equi-joins. The tree is walked with
    the graph closure, so any depth works.
    """
    from lexspark.operators.graph import closure

    v = range_values.where(F.col("range_id") == range_id).select("value_id", "abbrev", "parent_id").distinct()
    by_id = v.select(F.col("value_id").alias("p_key"), F.col("value_id").alias("parent"))
    by_abbrev = v.where(F.col("abbrev").isNotNull()).select(F.col("abbrev").alias("p_key"), F.col("value_id").alias("parent"))
    keys = by_id.unionByName(by_abbrev.join(by_id.select("p_key"), "p_key", "left_anti"))
    edges = v.where(F.col("parent_id").isNotNull()).join(keys, F.col("parent_id") == F.col("p_key")).select(
        F.lit(range_id).alias("lexicon_id"), F.col("value_id").alias("src"), F.col("parent").alias("dst")
    )
    return closure(edges).select(F.col("entry_id").alias("value"), F.col("ancestor_id").alias("ancestor"))


def range_rollup(uses: DataFrame, range_values: DataFrame, range_id: str) -> DataFrame:
    """Senses and entries per lexicon under each value of a hierarchical range, sub-values included.

    ``uses``: ``lexicon_id, entry_id, sense_ord, value``, one row per value a
    sense carries. A sense counts once per value however many of its uses fall
    under it. The ancestors have one row per value of the range, a size fixed by
    the curated range list, so they are broadcast, and a value that most senses
    carry makes no large join group. Senses are counted within their entry first:
    where ``uses`` come grouped by entry, only counts are shuffled. Returns
    ``lexicon_id, value, label_en, n_senses_direct, n_senses_total, n_entries_total``.
    """
    above = range_ancestors(range_values, range_id).groupBy("value").agg(F.collect_set("ancestor").alias("above"))
    placed = uses.where(F.col("value").isNotNull()).join(F.broadcast(above), "value", "left")
    every = F.array_union(F.array("value"), F.coalesce("above", F.array().cast("array<string>")))
    counted = placed.select(*KEYS, "sense_ord", F.col("value").alias("own"), F.explode(every).alias("value"))
    senses = counted.groupBy(*KEYS, "sense_ord", "value").agg(F.max(F.col("own") == F.col("value")).alias("direct"))
    entries = senses.groupBy(*KEYS, "value").agg(F.count(F.lit(1)).alias("n"), F.count_if("direct").alias("n_direct"))
    total = entries.groupBy("lexicon_id", "value").agg(
        F.sum("n").alias("n_senses_total"), F.sum("n_direct").alias("n_senses_direct"), F.count(F.lit(1)).alias("n_entries_total")
    )
    labels = range_values.where(F.col("range_id") == range_id).groupBy(F.col("value_id").alias("value")).agg(F.max("label_en").alias("label_en"))
    return total.join(labels, "value", "left").select(
        "lexicon_id", "value", "label_en",
        F.col("n_senses_direct").cast("bigint").alias("n_senses_direct"),
        F.col("n_senses_total").cast("bigint").alias("n_senses_total"),
        F.col("n_entries_total").cast("bigint").alias("n_entries_total"),
    )


def domain_rollup(sense_traits: DataFrame, range_values: DataFrame, range_id: str = "semantic-domain-ddp4") -> DataFrame:
    """Senses and entries per lexicon under each semantic domain, sub-domains included (``1.1`` also counts under ``1``)."""
    uses = sense_traits.where(F.col("name") == range_id).select(*KEYS, "sense_ord", "value")
    return range_rollup(uses, range_values, range_id).withColumnRenamed("value", "domain")


def pos_rollup(parts_of_speech: DataFrame, range_values: DataFrame) -> DataFrame:
    """Senses and entries per lexicon under each part of speech, subclasses included (Transitive verb also counts under Verb)."""
    uses = parts_of_speech.select(*KEYS, "sense_ord", F.col("pos").alias("value"))
    return range_rollup(uses, range_values, "grammatical-info").withColumnRenamed("value", "pos")
