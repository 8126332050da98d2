"""Choosing the current version of each entry.

An entry can be stored several times: repeated fragments in one file, and
re-exports in later update files. Per ``(lexicon_id, entry_id)`` the version
with the latest instant (dateModified, else dateCreated) wins; ties go to the
file exported later, then the greater byte offset, then the greater record id.

The choice is one aggregation with a map-side partial step, keyed by
``(lexicon_id, entry_id)``. What a job needs of an entry rides along in
``max_by``, so no second join against the raw table is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexspark.functions.dates import iso_instant
from lexspark.sources.lift import fragment_heads, parse_entries, parsed_fragments


def ingest_status(records: DataFrame) -> DataFrame:
    """One row per fragment: ``record_id, lexicon_id, entry_id, status``."""
    return fragment_heads(records.select("record_id", "lexicon_id", "xml")).select(
        "record_id", "lexicon_id", "entry_id", "status"
    )


def version_rank(heads: DataFrame):
    """Sort key of a version; larger is newer. NULL instants sort oldest."""
    instant = iso_instant(F.coalesce(F.col("date_modified"), F.col("date_created")))
    return F.struct(
        instant.alias("instant"),
        F.col("exported_at"),
        F.col("byte_offset"),
        F.col("record_id"),
    )


FRAGMENT = ["record_id", "file_id", "lexicon_id", "source_file", "byte_offset"]


def _usable(heads: DataFrame) -> DataFrame:
    return heads.where((F.col("status") == "ok") & F.col("entry_id").isNotNull() & (F.col("entry_id") != ""))


def _ranked(heads: DataFrame, files: DataFrame) -> DataFrame:
    f = files.select("file_id", "exported_at")
    return heads.join(f, "file_id", "left").withColumn("rank", version_rank(heads))


def ok_versions(records: DataFrame, files: DataFrame, *elements: str) -> DataFrame:
    """Well-formed fragments with a non-empty id, with their file's export time and rank; with ``elements`` also ``entry``, holding these."""
    fragments = records.select(*FRAGMENT, "xml")
    return _ranked(_usable(parsed_fragments(fragments, *elements) if elements else fragment_heads(fragments)), files)


ATTRIBUTES = ["record_id", "guid", "date_created", "date_modified", "source_file", "file_id"]


def _choose(versions: DataFrame, carry: list[str]) -> DataFrame:
    """The best version of each entry: its attributes and the ``carry`` columns, ``n_versions``, ``instant`` and ``guids``.

    ``guids`` lists the distinct guids of all the entry's well-formed versions,
    for the unique-key audit, at no extra pass over the fragments.
    """
    return (
        versions.groupBy("lexicon_id", "entry_id")
        .agg(
            F.max_by(F.struct(*ATTRIBUTES, *carry), F.col("rank")).alias("b"), F.count(F.lit(1)).cast("int").alias("n_versions"),
            F.max("rank").alias("rank"), F.array_sort(F.collect_set("guid")).alias("guids"),
        )
        .select("lexicon_id", "entry_id", "b.*", "n_versions", F.col("rank.instant").alias("instant"), "guids")
    )


def current_versions(records: DataFrame, files: DataFrame) -> DataFrame:
    """One row per entry: the chosen version's attributes, its ``xml``, ``n_versions`` and ``guids``."""
    return _choose(ok_versions(records, files), ["xml"])


def current_entries(records: DataFrame, files: DataFrame) -> DataFrame:
    """The current-entries table: ``lexicon_id, entry_id, guid, date_created, date_modified, record_id, n_versions``."""
    return _choose(ok_versions(records, files), []).select(
        "lexicon_id", "entry_id", "guid", "date_created", "date_modified", "record_id", "n_versions"
    )


def current_lex(records: DataFrame, files: DataFrame, *elements: str) -> DataFrame:
    """Current entries with the parsed entry in column ``entry``.

    Columns: ``lexicon_id, entry_id, record_id, source_file, file_id, date_created,
    instant, guids, entry``.
    With ``elements`` (such as ``relation`` or ``sense.gloss``), only these are
    parsed, and they alone travel to where an entry's versions are compared.
    Without, the text travels, and only the chosen version is parsed.
    """
    columns = ["lexicon_id", "entry_id", "record_id", "source_file", "file_id", "date_created", "instant", "guids"]
    if elements:
        return _choose(ok_versions(records, files, *elements), ["entry"]).select(*columns, "entry")
    return parse_entries(current_versions(records, files).select(*columns, "xml")).drop("xml")


def current_values(records: DataFrame, files: DataFrame, values: list[Column], *elements: str) -> DataFrame:
    """``lexicon_id, entry_id`` of each current entry and the named ``values`` made of it.

    ``values`` are expressions over the parsed ``entry``, whole or with only the
    ``elements`` named, and the fragment's ``xml``. A fragment is parsed once, and
    its values are made at once: they alone travel to where versions are compared,
    and no parsed entry is stored.
    """
    heads = _usable(parsed_fragments(records.select(*FRAGMENT, "xml"), *elements))
    made = heads.select(*FRAGMENT, "entry_id", "guid", "date_created", "date_modified", F.struct(*values).alias("made"))
    return _choose(_ranked(made, files), ["made"]).select("lexicon_id", "entry_id", "made.*")


def entry_version_history(records: DataFrame, files: DataFrame) -> DataFrame:
    """Every distinct stored version of each entry, ranked as ``current_entries`` ranks them.

    Identical texts of one entry are one version, represented by its smallest
    record id. ``version_no`` counts from 1 for the oldest; the newest is current.
    """
    v = ok_versions(records, files)
    # Identical texts are found by SHA-256 digest and byte length, so the
    # shuffle carries fixed-size keys instead of whole fragments.
    reps = v.groupBy("lexicon_id", "entry_id", F.sha2("xml", 256).alias("digest"), F.octet_length("xml").alias("n_bytes")).agg(
        F.min_by(F.struct("record_id", "date_modified", "exported_at", "byte_offset", "rank"), F.col("record_id")).alias("r")
    )
    from pyspark.sql import Window

    w = Window.partitionBy("lexicon_id", "entry_id")
    ranked = reps.select(
        "lexicon_id",
        "entry_id",
        "r.record_id",
        "r.date_modified",
        "r.exported_at",
        F.struct(F.col("r.rank.instant"), F.col("r.exported_at"), F.col("r.byte_offset"), F.col("r.record_id")).alias("k"),
    )
    return ranked.select(
        "lexicon_id",
        "entry_id",
        F.row_number().over(w.orderBy("k")).cast("int").alias("version_no"),
        "record_id",
        "date_modified",
        "exported_at",
        (F.row_number().over(w.orderBy(F.col("k").desc())) == 1).alias("is_current"),
    )


# Elements of an entry and of its senses, by the name under which a change is reported.
ENTRY_PARTS = {
    "lexical_unit": "lexical-unit", "citation": "citation", "traits": "trait", "custom_fields": "field",
    "allomorphs": "variant", "pronunciations": "pronunciation",
}
SENSE_PARTS = {
    "parts_of_speech": "grammatical-info", "definitions": "definition", "examples": "example", "reversals": "reversal",
    "sense_notes": "note", "sense_fields": "field", "sense_traits": "trait", "sense_relations": "relation",
}
CHANGE_FIELDS = ["headword", "morph_type", "senses", "glosses", "notes", "relations", "date_modified", *ENTRY_PARTS, *SENSE_PARTS]


def _fingerprints(e):
    """Comparable values of one parsed entry, in the order of ``CHANGE_FIELDS``; together they cover the whole entry."""
    from lexspark.functions import nested as N

    def of_senses(name):
        return F.to_json(F.transform(e["sense"], lambda s: s[name]))

    morph = F.get(F.filter(e["trait"], lambda t: t["_name"] == "morph-type"), 0)["_value"]
    glosses = F.transform(e["sense"], lambda s: F.transform(s["gloss"], lambda g: F.struct(g["_lang"], N.gloss_text(g))))
    return [
        N.form_text(N.first_form(e["lexical-unit"])),
        morph,
        F.to_json(F.transform(e["sense"], lambda s: s["_id"])),
        F.to_json(glosses),
        F.to_json(e["note"]),
        F.to_json(e["relation"]),
        e["_dateModified"],
        *(F.to_json(e[name]) for name in ENTRY_PARTS.values()),
        *(of_senses(name) for name in SENSE_PARTS.values()),
    ]


def export_changes(records: DataFrame, files: DataFrame) -> DataFrame:
    """What the latest export of each lexicon changed, entry by entry.

    For each lexicon exported at more than one time, the entries in its
    latest-exported file(s) are compared with their best version among the
    earlier files (ranked as ``current_entries`` ranks versions). One
    aggregation per ``(lexicon_id, entry_id)`` picks both versions; each side
    is then parsed once. Returns ``lexicon_id, entry_id, status`` ('added',
    'changed' or 'unchanged') and ``changed``, the names of the differing
    fields in the order of ``CHANGE_FIELDS``.
    """
    times = files.groupBy("lexicon_id").agg(F.max("exported_at").alias("t_last"), F.min("exported_at").alias("t_first"))
    updated = times.where(F.col("t_first") < F.col("t_last")).select("lexicon_id", "t_last")
    v = ok_versions(records, files).join(updated, "lexicon_id")
    is_new = F.col("exported_at") == F.col("t_last")
    both = v.groupBy("lexicon_id", "entry_id").agg(
        F.max_by(F.col("xml"), F.when(is_new, F.col("rank"))).alias("new_xml"),
        F.max_by(F.col("xml"), F.when(~is_new, F.col("rank"))).alias("old_xml"),
    ).where(F.col("new_xml").isNotNull())
    parsed = parse_entries(parse_entries(both, "new_xml", "new"), "old_xml", "old")
    new, old = _fingerprints(F.col("new")), _fingerprints(F.col("old"))
    changed = F.filter(
        F.array(*[F.when(~n.eqNullSafe(o), F.lit(name)) for name, n, o in zip(CHANGE_FIELDS, new, old)]),
        lambda x: x.isNotNull(),
    )
    status = F.when(F.col("old_xml").isNull(), "added").when(F.size(changed) > 0, "changed").otherwise("unchanged")
    return parsed.select(
        "lexicon_id", "entry_id", status.alias("status"),
        F.when(F.col("old_xml").isNull(), F.array().cast("array<string>")).otherwise(changed).alias("changed"),
    )
