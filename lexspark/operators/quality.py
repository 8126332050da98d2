"""Data-quality audits of a whole corpus.

Each audit returns ``lexicon_id, entry_id, sense_id, rule, detail``, one row
per fault, so that a corpus can be audited in one pass and the findings
written as a report instead of stopping at the first failure. Per-entry rules
are evaluated inside the row with array functions and emitted with
``inline``, one generator per entry whatever the number of rules. The
id-uniqueness and reference rules group or join on ``(lexicon_id, id)``; the
domain rules make one join on ``(list, value)`` against the allowed values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexspark.functions import nested as N
from lexspark.functions.schema import FORMS, TYPED
from lexspark.functions.xmlcheck import structure_findings_udf
from lexspark.operators.extract import KEYS, senses
from lexspark.plans.workspace import stored

AUDIT_COLUMNS = ["lexicon_id", "entry_id", "sense_id", "rule", "detail"]
FINDING = "struct<sense_id:string,rule:string,detail:string>"


def _finding(rule: str, sense_id: Column, detail: Column) -> Column:
    return F.struct(sense_id.cast("string").alias("sense_id"), F.lit(rule).alias("rule"), detail.alias("detail"))


def _emit(df: DataFrame, findings: Column) -> DataFrame:
    """Rows from an array of findings per entry; NULL findings are skipped."""
    kept = F.filter(findings, lambda f: f.isNotNull())
    return df.select(*KEYS, F.inline(kept)).select(*AUDIT_COLUMNS)


def _n(c: Column) -> Column:
    return F.coalesce(F.size(c), F.lit(0))


def check_structure(heads: DataFrame) -> DataFrame:
    """Malformed fragments, unknown child elements and missing required attributes, over every raw row."""
    none = F.lit(None).cast("string")
    malformed = F.array(F.struct(F.lit("malformed").alias("rule"), *(none.alias(c) for c in ("sense_id", "element", "parent", "attribute"))))
    faults = F.when(F.col("status") == "ok", structure_findings_udf("xml")).otherwise(malformed)
    found = heads.select("lexicon_id", "entry_id", F.col("record_id").cast("string").alias("record"), F.explode(faults).alias("f"))
    detail = F.when(
        F.col("f.rule") == "unknown_child",
        F.concat(F.lit("<"), F.col("f.element"), F.lit("> under <"), F.col("f.parent"), F.lit(">")),
    ).otherwise(F.concat(F.lit("<"), F.col("f.element"), F.lit("> without "), F.col("f.attribute")))
    whole = F.concat(F.lit("record "), F.col("record"), F.lit(" is not a well-formed entry"))
    return found.select(
        "lexicon_id", "entry_id", F.col("f.sense_id").alias("sense_id"), F.col("f.rule").alias("rule"),
        F.when(F.col("f.rule") == "malformed", whole).otherwise(F.concat(detail, F.lit(" in record "), F.col("record"))).alias("detail"),
    )


def check_cardinality(lex: DataFrame) -> DataFrame:
    """Elements whose number of required or optional children breaks the format's rules."""
    e = F.col("entry")
    none = F.lit(None).cast("string")
    lu = e["lexical-unit"]
    entry_rules = F.array(
        F.when(
            (_n(lu) != 1) | (_n(F.get(lu, 0)["form"]) != 1),
            _finding("lexical_unit", none, F.format_string("%d lexical units, first has %d forms", _n(lu), _n(F.get(lu, 0)["form"]))),
        ),
        F.when(
            (_n(e["citation"]) > 1) | F.exists(F.coalesce(e["citation"], F.array().cast(f"array<struct<form:{FORMS}>>")), lambda c: _n(c["form"]) > 1),
            _finding("citation", none, F.format_string("%d citations", _n(e["citation"]))),
        ),
        F.when(
            F.size(F.filter(e["trait"], lambda t: t["_name"] == "morph-type")) > 1,
            _finding("morph_trait", none, F.format_string("%d morph-type traits", F.size(F.filter(e["trait"], lambda t: t["_name"] == "morph-type")))),
        ),
        F.when(_n(e["pronunciation"]) > 1, _finding("pronunciation", none, F.format_string("%d pronunciations", _n(e["pronunciation"])))),
    )
    pron = F.transform(
        e["pronunciation"],
        lambda p, i: F.when(_n(p["form"]) != 1, _finding("pronunciation_form", none, F.format_string("pronunciation %d has %d forms", i, _n(p["form"])))),
    )
    allo = F.transform(
        e["variant"],
        lambda v, i: F.when(_n(v["form"]) > 1, _finding("allomorph_form", none, F.format_string("variant %d has %d forms", i, _n(v["form"])))),
    )

    def sense_rules(s):
        sid = s["_id"]
        base = F.array(
            F.when(_n(s["grammatical-info"]) > 1, _finding("pos", sid, F.format_string("%d grammatical-info", _n(s["grammatical-info"])))),
            F.when(_n(s["definition"]) > 1, _finding("definition", sid, F.format_string("%d definitions", _n(s["definition"])))),
        )
        gl = F.transform(
            s["gloss"],
            lambda g, i: F.when(_n(g["text"]) != 1, _finding("gloss_text", sid, F.format_string("gloss %d (%s) has %d text children", i, g["_lang"], _n(g["text"])))),
        )
        ex = F.transform(
            s["example"],
            lambda x, i: F.when(_n(x["form"]) != 1, _finding("example_form", sid, F.format_string("example %d has %d forms", i, _n(x["form"])))),
        )
        return F.concat(base, F.coalesce(gl, F.array().cast(f"array<{FINDING}>")), F.coalesce(ex, F.array().cast(f"array<{FINDING}>")))

    empty = F.array().cast(f"array<{FINDING}>")
    per_sense = F.flatten(F.coalesce(F.transform(e["sense"], sense_rules), F.array().cast(f"array<array<{FINDING}>>")))
    all_rules = F.concat(entry_rules, F.coalesce(pron, empty), F.coalesce(allo, empty), per_sense)
    return _emit(lex, all_rules)


def _repeats(values: Column) -> Column:
    """Distinct values that occur more than once in an array (NULLs ignored)."""
    vals = F.filter(values, lambda v: v.isNotNull())
    return F.filter(F.array_distinct(vals), lambda v: F.size(F.filter(vals, lambda w: w == v)) > 1)


def _repeat_findings(rule: str, values: Column, sense_id: Column, where: str) -> Column:
    return F.transform(_repeats(values), lambda v: _finding(rule, sense_id, F.concat(F.lit(f"{where}: "), v)))


def _form_langs(el: Column) -> Column:
    return F.coalesce(F.transform(el["form"], lambda f: f["_lang"]), N.empty_str_array())


def check_unique_keys(lex: DataFrame, heads: DataFrame | None = None, check_refs: bool = False) -> DataFrame:
    """Repeated languages, field types, relation refs (optional) and ids used more than once.

    The guids of each entry's versions come from ``lex.guids`` when the
    version choice carried them, else from ``heads``.
    """
    e = F.col("entry")
    none = F.lit(None).cast("string")
    empty = F.array().cast(f"array<{FINDING}>")

    def per_element(items: Column, name: str, sid: Column) -> Column:
        return F.coalesce(
            F.flatten(F.transform(items, lambda el: _repeat_findings("form_lang", _form_langs(el), sid, name))),
            empty,
        )

    def field_rules(fields: Column, sid: Column) -> Column:
        """Of the fields of one owner: languages within a field, and types among them."""
        types = _repeat_findings("field_type", F.transform(fields, lambda f: f["_type"]), sid, "field type")
        return F.concat(per_element(fields, "field", sid), F.coalesce(types, empty))

    def each_owner(owners: Column, rules) -> Column:
        return flat_map(owners, rules, f"array<{FINDING}>")

    def owner_rules(o: Column, sid: Column, is_sense: bool) -> Column:
        parts = [
            per_element(o["note"], "note", sid),
            field_rules(o["field"], sid),
            each_owner(o["relation"], lambda r: field_rules(r["field"], sid)),
            each_owner(o["example"], lambda x: per_element(x["note"], "note", sid)) if is_sense
            else each_owner(o["pronunciation"], lambda p: field_rules(p["field"], sid)),
        ]
        if is_sense:
            parts += [
                per_element(o["definition"], "definition", sid),
                F.coalesce(_repeat_findings("gloss_lang", F.transform(o["gloss"], lambda g: g["_lang"]), sid, "gloss"), empty),
                F.coalesce(
                    _repeat_findings("reversal_lang", F.flatten(F.transform(o["reversal"], _form_langs)), sid, "reversal"), empty
                ),
            ]
        else:
            parts += [per_element(o["lexical-unit"], "lexical-unit", sid), per_element(o["citation"], "citation", sid)]
            if check_refs:
                parts.append(F.coalesce(_repeat_findings("relation_ref", F.transform(o["relation"], N.ref_of), sid, "ref"), empty))
        return F.concat(*parts)

    per_sense = F.flatten(F.coalesce(F.transform(e["sense"], lambda s: owner_rules(s, s["_id"], True)), F.array().cast(f"array<array<{FINDING}>>")))
    has_guids = "guids" in lex.columns
    guid_rule = (
        F.array(F.when(F.size("guids") > 1, _finding("entry_guid", none, F.concat(F.lit("guids "), F.array_join("guids", ", ")))))
        if has_guids else empty
    )
    in_row = _emit(lex, F.concat(owner_rules(e, none, False), per_sense, guid_rule))

    uses = senses(lex).where(F.col("sense_id").isNotNull()).select(*KEYS, "sense_ord", "sense_id")
    w = Window.partitionBy("lexicon_id", "sense_id").orderBy("entry_id", "sense_ord")
    extra = uses.withColumn("use", F.row_number().over(w)).where(F.col("use") > 1).select(
        *KEYS, "sense_id", F.lit("sense_id").alias("rule"),
        F.concat(F.lit("sense id "), F.col("sense_id"), F.lit(" used again")).alias("detail"),
    )
    out = in_row.unionByName(extra)
    guids = None
    if heads is not None and not has_guids:
        guids = heads.where((F.col("status") == "ok") & F.col("entry_id").isNotNull() & (F.col("entry_id") != "")).groupBy(*KEYS).agg(
            F.array_sort(F.collect_set("guid")).alias("guids")
        ).where(F.size("guids") > 1)
    if guids is not None:
        out = out.unionByName(
            guids.select(*KEYS, F.lit(None).cast("string").alias("sense_id"), F.lit("entry_guid").alias("rule"),
                         F.concat(F.lit("guids "), F.array_join("guids", ", ")).alias("detail"))
        )
    return out


def latest_files(files: DataFrame) -> DataFrame:
    """The latest-exported ``lift_files`` row of each lexicon."""
    return files.groupBy("lexicon_id").agg(
        F.max_by(F.struct("doc_lang", "analysis_langs", "producer", "lift_version", "header_xml", "file_id"),
                 F.struct("exported_at", "file_id")).alias("f")
    ).select("lexicon_id", "f.*")


def flat_map(elements: Column, fn, element_type: str) -> Column:
    """``fn`` applied to each element and the resulting arrays concatenated in order.

    Never NULL: an absent array gives an empty one, so that concatenating the
    results of several element kinds does not turn NULL when one kind is
    missing from an entry.
    """
    empty = F.array().cast(element_type)
    return F.coalesce(F.flatten(F.transform(elements, lambda x: F.coalesce(fn(x), empty))), empty)


def forms_of(elements: Column) -> Column:
    """All forms of an array of elements, flattened in order; empty when there are none."""
    return flat_map(elements, lambda x: x["form"], FORMS)


def lang(forms: Column) -> Column:
    return F.transform(forms, lambda f: f["_lang"])


def _fields(items: Column) -> Column:
    return F.coalesce(items, F.array().cast(TYPED))


ITEM = "struct<sense_id:string,rule:string,tag:string,value:string>"

# Which allowed list each range feeds: form languages may be analysis or
# vernacular writing systems; gloss and reversal languages only analysis ones.
RANGE_TAGS = {
    "analysis-writing-system": ["analysis", "writing"],
    "vernacular-writing-system": ["writing"],
    "relation-trait": ["relation-trait"],
    "entry-trait": ["entry-trait"],
    "relation-field": ["relation-field"],
}


def _items(values: Column, sense_id: Column, rule: str, tag: Column | str) -> Column:
    """``(sense_id, rule, tag, value)`` for each of ``values``; an empty array when there are none."""
    t = F.lit(tag) if isinstance(tag, str) else tag
    return F.coalesce(
        F.transform(values, lambda v: F.struct(sense_id.alias("sense_id"), F.lit(rule).alias("rule"), t.alias("tag"), v.alias("value"))),
        F.array().cast(f"array<{ITEM}>"),
    )


def _names(items: Column, attr: str) -> Column:
    return F.transform(items, lambda t: t[attr])


def _rel_attrs(rels: Column, field: str, attr: str) -> Column:
    """``attr`` of every ``field`` child of every relation, flattened."""
    return flat_map(rels, lambda r: _names(r[field], attr), "array<string>")


def _untyped(fields: Column) -> Column:
    return F.transform(F.filter(fields, lambda f: f["_type"].isNull() | (f["_type"] == "")), lambda f: f["_type"])


def domain_items(lex: DataFrame) -> DataFrame:
    """``lexicon_id, entry_id, sense_id, rule, tag, value``: every value that ``check_domains`` checks.

    All rules are gathered into one array per entry and exploded once, so the
    parsed entry is read by a single generator whatever the number of rules.
    ``tag`` names the allowed list; headword languages are checked against
    ``doc:<lexicon_id>`` and field types against ``empty``, which allows nothing.
    """
    e = F.col("entry")
    none = F.lit(None).cast("string")
    other_entry_forms = F.concat(
        forms_of(e["citation"]), forms_of(e["note"]), forms_of(e["field"]), forms_of(e["variant"]),
        forms_of(e["pronunciation"]),
        flat_map(e["pronunciation"], lambda p: forms_of(p["field"]), FORMS),
        flat_map(e["relation"], lambda r: forms_of(r["field"]), FORMS),
    )
    entry_fields = F.concat(
        _fields(e["field"]),
        flat_map(e["pronunciation"], lambda p: p["field"], TYPED),
        flat_map(e["relation"], lambda r: r["field"], TYPED),
    )

    def sense_items(sn):
        sid = sn["_id"]
        other = F.concat(
            forms_of(sn["definition"]), forms_of(sn["note"]), forms_of(sn["field"]), forms_of(sn["example"]),
            flat_map(sn["example"], lambda x: F.concat(forms_of(x["translation"]), forms_of(x["note"])), FORMS),
            flat_map(sn["relation"], lambda r: forms_of(r["field"]), FORMS),
        )
        fields = F.concat(_fields(sn["field"]), flat_map(sn["relation"], lambda r: r["field"], TYPED))
        return F.concat(
            _items(_names(sn["gloss"], "_lang"), sid, "gloss_lang", "analysis"),
            _items(lang(forms_of(sn["reversal"])), sid, "reversal_lang", "analysis"),
            _items(lang(other), sid, "form_lang", "writing"),
            _items(_rel_attrs(sn["relation"], "trait", "_name"), sid, "relation_trait", "relation-trait"),
            _items(_rel_attrs(sn["relation"], "field", "_type"), sid, "relation_field", "relation-field"),
            _items(_untyped(fields), sid, "empty_field_type", "empty"),
        )

    all_items = F.concat(
        _items(lang(forms_of(e["lexical-unit"])), none, "headword_lang", F.concat(F.lit("doc:"), F.col("lexicon_id"))),
        _items(lang(other_entry_forms), none, "form_lang", "writing"),
        _items(_rel_attrs(e["relation"], "trait", "_name"), none, "relation_trait", "relation-trait"),
        _items(_names(e["trait"], "_name"), none, "entry_trait", "entry-trait"),
        _items(_rel_attrs(e["relation"], "field", "_type"), none, "relation_field", "relation-field"),
        _items(_untyped(entry_fields), none, "empty_field_type", "empty"),
        flat_map(e["sense"], sense_items, f"array<{ITEM}>"),
    )
    return lex.select(*KEYS, F.inline(all_items))


def allowed_values(files: DataFrame, range_values: DataFrame, allowed: dict[str, list[str]] | None = None) -> DataFrame:
    """``tag, value`` pairs that pass: range values under their lists' tags, and each lexicon's ``doc_lang``.

    ``allowed`` replaces the values of whole ranges, named as in ``RANGE_TAGS``.
    """
    if unknown := set(allowed or ()) - set(RANGE_TAGS):
        raise ValueError(f"no such range: {', '.join(sorted(unknown))}")
    if allowed:
        own = files.sparkSession.createDataFrame([(r, v) for r, values in allowed.items() for v in values], "range_id string, value_id string")
        range_values = range_values.where(~F.col("range_id").isin(list(allowed))).select("range_id", "value_id").unionByName(own)
    tag_of = F.create_map(*[x for rid, tags in RANGE_TAGS.items() for x in (F.lit(rid), F.array(*[F.lit(t) for t in tags]))])
    ranges = range_values.where(F.col("range_id").isin(list(RANGE_TAGS))).select(
        F.explode(tag_of[F.col("range_id")]).alias("tag"), F.col("value_id").alias("value")
    )
    docs = latest_files(files).select(F.concat(F.lit("doc:"), F.col("lexicon_id")).alias("tag"), F.col("doc_lang").alias("value"))
    return ranges.unionByName(docs).where(F.col("value").isNotNull()).distinct()


def check_domains(lex: DataFrame, files: DataFrame, range_values: DataFrame, allowed: dict[str, list[str]] | None = None) -> DataFrame:
    """Languages, trait names and field types outside the allowed lists.

    Allowed lists come from ``range_values``, or from ``allowed`` for the ranges
    that it names (see ``allowed_values``); the vernacular language of a
    lexicon is the ``doc_lang`` of its latest export file. Every checked value
    is looked up in one left join on ``(tag, value)`` against the allowed
    pairs, a table of the range values plus one row per lexicon, which the
    planner broadcasts while it is small. A value with no match is a finding.
    """
    ok = allowed_values(files, range_values, allowed).withColumn("_ok", F.lit(True))
    found = domain_items(lex).join(ok, ["tag", "value"], "left").where(F.col("_ok").isNull())
    detail = (
        F.when(F.col("rule") == "empty_field_type", F.lit("field without type"))
        .when(F.col("rule") == "headword_lang", F.concat(F.lit("lang "), F.coalesce(F.col("value"), F.lit("(none)")), F.lit(" is not the lexicon's language")))
        .otherwise(F.concat(F.lit("value "), F.coalesce(F.col("value"), F.lit("(none)"))))
    )
    return found.select(*AUDIT_COLUMNS[:2], "sense_id", "rule", detail.alias("detail"))


def known_ids(lex: DataFrame) -> DataFrame:
    """``lexicon_id, ref``: every current entry id and sense id, from one generator over each entry."""
    ids = F.concat(F.array(F.col("entry_id")), N.each(F.col("entry.sense"), lambda s, _: s["_id"], "string"))
    return lex.select("lexicon_id", F.explode(ids).alias("ref")).where(F.col("ref").isNotNull()).distinct()


def check_references(lex: DataFrame, relations: DataFrame, listed_senses: DataFrame | None = None, sense_rows: DataFrame | None = None) -> DataFrame:
    """Self references, refs with no target, empty refs and listed senses with no sense row.

    Each distinct ref is looked up once among the known ids, so a much-cited
    entry is one row there. Only the refs that lead nowhere go back to their
    relations. ``listed_senses`` (``lexicon_id, entry_id, sense_id``) and
    ``sense_rows`` (``lexicon_id, sense_id``) come from the spreadsheet tables,
    when given.
    """
    rel = stored(relations.select(*KEYS, "sense_id", "sense_ord", "ref"), "relation-refs")
    missing = rel.where("ref is not null").select("lexicon_id", "ref").distinct().join(known_ids(lex), ["lexicon_id", "ref"], "left_anti")
    # An entry's reference to itself has a target, so no relation breaks two rules.
    own = F.when(F.col("ref").isNull(), F.lit("empty_ref")).when(F.col("sense_ord").isNull() & (F.col("ref") == F.col("entry_id")), F.lit("self_reference"))
    dangling = rel.join(missing, ["lexicon_id", "ref"]).withColumn("rule", F.lit("missing_target"))
    detail = F.coalesce(F.concat(F.lit("ref "), F.col("ref")), F.lit("ref empty or absent"))
    found = rel.withColumn("rule", own).where("rule is not null").unionByName(dangling)
    out = found.select(*KEYS, "sense_id", "rule", detail.alias("detail"))
    if listed_senses is not None and sense_rows is not None:
        gone = listed_senses.join(sense_rows.select("lexicon_id", "sense_id").distinct(), ["lexicon_id", "sense_id"], "left_anti").select(
            *KEYS, "sense_id", F.lit("missing_sense").alias("rule"), F.concat(F.lit("listed sense "), F.col("sense_id"), F.lit(" has no row")).alias("detail")
        )
        out = out.unionByName(gone)
    return out


SYMMETRIC_TYPES = ["Compare", "synonym"]


def missing_reciprocals(lex: DataFrame, relations: DataFrame, types: list[str] | None = None) -> DataFrame:
    """Relations of a symmetric type whose target does not point back with the same type.

    An endpoint is the owner's id (the sense id for a sense-level relation,
    else the entry id). Each relation is keyed by its lexicon, type and
    unordered pair of endpoints; one aggregation per key shows whether both
    directions exist. A key is specific to two ids, so no key can gather a
    large share of the corpus. Only refs that resolve to a current entry or
    sense are reported; dangling and self refs are left to ``check_references``.
    """
    types = SYMMETRIC_TYPES if types is None else types
    r = relations.where(F.col("type").isin(types) & F.col("ref").isNotNull()).select(
        *KEYS, "sense_ord", "sense_id", "ord", "type", "ref",
        F.coalesce(F.col("sense_id"), F.col("entry_id")).alias("owner"),
    ).where(F.col("owner") != F.col("ref"))
    pair = [F.least("owner", "ref").alias("a"), F.greatest("owner", "ref").alias("b")]
    g = r.groupBy("lexicon_id", "type", *pair).agg(
        F.max((F.col("owner") < F.col("ref")).cast("int")).alias("fwd"),
        F.max((F.col("owner") > F.col("ref")).cast("int")).alias("back"),
        F.collect_list(F.struct(*KEYS[1:], "sense_ord", "sense_id", "ord", "ref")).alias("rels"),
    )
    lonely = g.where((F.col("fwd") + F.col("back")) < 2).select("lexicon_id", "type", F.explode("rels").alias("r"))
    out = lonely.select("lexicon_id", F.col("r.entry_id").alias("entry_id"), "r.sense_ord", "r.sense_id", "r.ord", "type", "r.ref")
    return out.join(known_ids(lex), ["lexicon_id", "ref"], "left_semi").select(
        *KEYS, "sense_ord", "sense_id", "ord", "type", "ref"
    )


ORDER_ITEM = "struct<sense_ord:int,sense_id:string,rule:string,order:string>"


def sense_order_faults(lex: DataFrame) -> DataFrame:
    """Senses whose ``order`` attribute disagrees with the entry's sense sequence.

    Only entries where at least one sense carries ``order`` are checked. Rules:
    ``order_not_number`` (not a non-negative integer), ``order_missing`` (absent
    while a sibling has one), ``order_repeated`` (the same number as an earlier
    sense of the entry) and ``order_out_of_place`` (a number other than the
    sense's 0-based position). Evaluated inside the row, one generator per entry.
    """
    senses_ = F.coalesce(F.col("entry.sense"), F.array().cast(lex.schema["entry"].dataType["sense"].dataType))
    orders = F.transform(senses_, lambda s: s["_order"])
    numbered = F.exists(orders, lambda o: o.isNotNull())

    def faults(s, i):
        o = s["_order"]
        earlier = F.slice(orders, 1, i)
        is_num = o.rlike(r"^\d+$")
        rule = (
            F.when(o.isNull(), F.lit("order_missing"))
            .when(~is_num, F.lit("order_not_number"))
            .when(F.array_contains(earlier, o), F.lit("order_repeated"))
            .when(o.cast("bigint") != i.cast("bigint"), F.lit("order_out_of_place"))
        )
        return F.struct(i.cast("int").alias("sense_ord"), s["_id"].alias("sense_id"), rule.alias("rule"), o.alias("order"))

    items = F.filter(F.transform(senses_, faults), lambda x: x["rule"].isNotNull())
    return lex.where(numbered).select(*KEYS, F.inline(items))
