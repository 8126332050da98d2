"""Jobs over the XML entry corpus, each a function of ``(spark, folder)``.

``folder`` holds the corpus tables as Parquet (see ``lexspark.sources.tables``).
Every job starts from the raw fragments, chooses the current version of each
entry, parses it once and projects what it needs; Catalyst prunes the scan
to the columns each job reads from the raw table. Jobs that read the parsed
entries many times (the corpus audit) first write them once as a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexspark.operators import current as C
from lexspark.operators import dictionary as DI
from lexspark.operators import extract as X
from lexspark.operators import links as L
from lexspark.operators import quality as Q
from lexspark.operators import stats as S
from lexspark.plans.workspace import job_dir, stored
from lexspark.sources import tables as T


def current_lex(spark: SparkSession, folder: str, *elements: str) -> DataFrame:
    """Current entries with the parsed nested ``entry`` struct, whole or with only the ``elements`` named."""
    return C.current_lex(T.lift_records(spark, folder), T.lift_files(spark, folder), *elements)


def _stored_lex(spark: SparkSession, folder: str, *elements: str) -> DataFrame:
    """``current_lex`` in a table, for jobs that read it more than once: the fragments are then read and parsed once."""
    return stored(current_lex(spark, folder, *elements), "current-entries")


def current_values(spark: SparkSession, folder: str, values: list[Column], *elements: str) -> DataFrame:
    """Current entries with only the ``values`` made of each parsed entry (see ``lexspark.operators.current``)."""
    return C.current_values(T.lift_records(spark, folder), T.lift_files(spark, folder), values, *elements)


def written_current_lex(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Parse the current entries once into the Parquet table ``path`` and return that table.

    For jobs that read the parsed entries several times: parsing XML is the
    costly step, while every later read of the table prunes it to the columns
    it needs. The table also cuts the plan's lineage.
    """
    current_lex(spark, folder).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ingest_status(spark: SparkSession, folder: str) -> DataFrame:
    """One row per raw fragment: ``record_id, lexicon_id, entry_id, status`` ('ok' or 'corrupt')."""
    return C.ingest_status(T.lift_records(spark, folder))


def current_entries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per entry: the chosen version's attributes and how many versions were stored."""
    return C.current_entries(T.lift_records(spark, folder), T.lift_files(spark, folder))


def export_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per lexicon with a later update export: the entries it holds, added, changed or unchanged, and which fields changed."""
    return C.export_changes(T.lift_records(spark, folder), T.lift_files(spark, folder))


def entry_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct stored version of each entry, ranked, with the current one marked."""
    return C.entry_version_history(T.lift_records(spark, folder), T.lift_files(spark, folder))


def headwords(spark: SparkSession, folder: str) -> DataFrame:
    return X.headwords(current_lex(spark, folder, "lexical-unit"))


def morph_types(spark: SparkSession, folder: str) -> DataFrame:
    return X.morph_types(current_lex(spark, folder, "trait"))


def citation_forms(spark: SparkSession, folder: str) -> DataFrame:
    return X.citation_forms(current_lex(spark, folder, "citation"))


def pronunciations(spark: SparkSession, folder: str) -> DataFrame:
    return X.pronunciations(current_lex(spark, folder, "pronunciation"))


def allomorphs(spark: SparkSession, folder: str) -> DataFrame:
    return X.allomorphs(current_lex(spark, folder, "variant"))


def custom_fields(spark: SparkSession, folder: str) -> DataFrame:
    return X.custom_fields(current_lex(spark, folder, "field", "sense._id", "sense.field"))


def parts_of_speech(spark: SparkSession, folder: str) -> DataFrame:
    return X.parts_of_speech(current_lex(spark, folder, "sense._id", "sense.grammatical-info"))


def glosses(spark: SparkSession, folder: str) -> DataFrame:
    return X.glosses(current_lex(spark, folder, "sense._id", "sense.gloss"))


def definitions(spark: SparkSession, folder: str) -> DataFrame:
    return X.definitions(current_lex(spark, folder, "sense._id", "sense.definition"))


def reversals(spark: SparkSession, folder: str) -> DataFrame:
    return X.reversals(current_lex(spark, folder, "sense._id", "sense.reversal"))


def examples(spark: SparkSession, folder: str) -> DataFrame:
    return X.examples(current_lex(spark, folder, "sense._id", "sense.example"))


def sense_traits(spark: SparkSession, folder: str) -> DataFrame:
    return X.sense_traits(current_lex(spark, folder, "sense._id", "sense.trait"))


def forms_long(spark: SparkSession, folder: str, element: str | None = None) -> DataFrame:
    return X.forms_long(current_lex(spark, folder), element)


def relations(spark: SparkSession, folder: str) -> DataFrame:
    return X.relations(current_lex(spark, folder, "relation", "sense._id", "sense.relation"))


def relation_traits(spark: SparkSession, folder: str) -> DataFrame:
    return X.relation_traits(current_lex(spark, folder, "relation", "sense._id", "sense.relation"))


def note_texts(spark: SparkSession, folder: str) -> DataFrame:
    return X.note_texts(current_lex(spark, folder, "note", "sense._id", "sense.note"))


def fold_punctuation(spark: SparkSession, folder: str) -> DataFrame:
    """Note texts with ',' folded to ';' and '"' to an apostrophe inside each form before the join."""
    return X.note_texts(current_lex(spark, folder, "note", "sense._id", "sense.note"), fold=True).select(
        "lexicon_id", "entry_id", "sense_ord", "ord", "text"
    )


def number_notes(spark: SparkSession, folder: str) -> DataFrame:
    return X.number_notes(current_lex(spark, folder, "note", "sense._id", "sense.note"))


def number_empty_refs(spark: SparkSession, folder: str) -> DataFrame:
    return X.number_empty_refs(current_lex(spark, folder, "relation"))


def variant_map(spark: SparkSession, folder: str) -> DataFrame:
    return X.variant_maps(current_lex(spark, folder, "relation"))


def entries_table(spark: SparkSession, folder: str) -> DataFrame:
    return X.entries_table(current_lex(spark, folder))


def senses_table(spark: SparkSession, folder: str) -> DataFrame:
    return X.senses_table(current_lex(spark, folder))


def entry_backlinks(spark: SparkSession, folder: str) -> DataFrame:
    return L.entry_backlinks(current_lex(spark, folder, "lexical-unit", "relation"))


def sense_backlinks(spark: SparkSession, folder: str) -> DataFrame:
    return L.sense_backlinks(current_lex(spark, folder, "relation", "sense._id", "sense.relation"))


def headword_variant_summary(spark: SparkSession, folder: str) -> DataFrame:
    """For each headword, which entries are its variants or are built from it."""
    return L.headword_variant_summary(current_lex(spark, folder, "lexical-unit", "relation"))


def most_cited_entries(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return L.most_cited_entries(current_lex(spark, folder, "lexical-unit", "relation"), k)


def variants_of(spark: SparkSession, folder: str, lexicon_id: str | None = None, target_id: str | None = None) -> DataFrame:
    """Entries pointing at ``target_id`` in ``lexicon_id``.

    Without arguments the target is the most cited entry of the corpus (ties
    by lexicon and id), found by a small aggregation, so the lookup always has
    something to find.
    """
    lex = current_lex(spark, folder, "relation")
    if lexicon_id is None or target_id is None:
        top = (
            L.backlink_edges(lex).groupBy("lexicon_id", "key").count()
            .orderBy(F.col("count").desc(), "lexicon_id", "key").limit(1).collect()
        )
        if not top:
            return L.variants_of(lex, "", "")
        lexicon_id, target_id = top[0]["lexicon_id"], top[0]["key"]
    return L.variants_of(lex, lexicon_id, target_id)


def _heads(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw fragment with its status, id and dates (see ``fragment_heads``)."""
    from lexspark.sources.lift import fragment_heads

    return fragment_heads(T.lift_records(spark, folder))


def lexicon_stats(spark: SparkSession, folder: str) -> DataFrame:
    return S.lexicon_stats(T.lift_files(spark, folder), ingest_status(spark, folder), current_lex(spark, folder))


def gloss_language_coverage(spark: SparkSession, folder: str) -> DataFrame:
    lex = _stored_lex(spark, folder, "sense._id", "sense.gloss")
    return S.gloss_language_coverage(X.senses(lex), X.glosses(lex))


def pos_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return S.pos_distribution(X.parts_of_speech(current_lex(spark, folder, "sense._id", "sense.grammatical-info")))


def semantic_domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    return S.semantic_domain_counts(X.sense_traits(current_lex(spark, folder, "sense._id", "sense.trait")))


def semantic_domain_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Senses and entries per lexicon under each semantic domain, counting sub-domains into their parents."""
    return S.domain_rollup(X.sense_traits(current_lex(spark, folder, "sense._id", "sense.trait")), T.range_values(spark, folder))


def pos_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Senses and entries per lexicon under each part of speech, counting subclasses into their parent class."""
    return S.pos_rollup(X.parts_of_speech(current_lex(spark, folder, "sense._id", "sense.grammatical-info")), T.range_values(spark, folder))


def relation_reciprocity(spark: SparkSession, folder: str) -> DataFrame:
    """Symmetric relations (Compare, synonym) whose target does not point back."""
    lex = current_lex(spark, folder, "relation", "sense._id", "sense.relation")
    return Q.missing_reciprocals(lex, X.relations(lex))


def sense_order_check(spark: SparkSession, folder: str) -> DataFrame:
    """Senses whose order attribute is not a number, repeats, is missing beside numbered siblings, or disagrees with the sense's position."""
    return Q.sense_order_faults(current_lex(spark, folder, "sense._id", "sense._order"))


def relation_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    lex = current_lex(spark, folder, "relation", "sense._id", "sense.relation")
    return S.relation_type_counts(X.relations(lex), lex)


def duplicate_fragments(spark: SparkSession, folder: str) -> DataFrame:
    return S.duplicate_fragments(_heads(spark, folder))


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return S.file_inventory(T.lift_files(spark, folder), _heads(spark, folder))


def words_without_entry(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a lexicon's own example sentences use but no entry covers, as candidates for new entries."""
    return DI.words_without_entry(current_lex(spark, folder, "lexical-unit", "citation", "variant", "sense._id", "sense.example"))


def publish_dictionary(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every lexicon as a dictionary for readers; return one row per article.

    The articles are written as text to ``<out>/articles``, one folder per
    lexicon whose files follow each other in the order of the articles.
    """
    out = job_dir(spark, "publish_dictionary", out)
    parts = stored(current_values(spark, folder, DI.article_parts(F.col("entry")), *DI.ELEMENTS), "article-parts")
    found = stored(DI.dictionary(parts), "articles")
    ordered = found.repartitionByRange("lexicon_id", "position").sortWithinPartitions("lexicon_id", "position")
    ordered.select("lexicon_id", F.concat("article", F.lit("\n")).alias("article")).write.mode("overwrite").partitionBy("lexicon_id").text(f"{out}/articles")
    return found


def homograph_groups(spark: SparkSession, folder: str) -> DataFrame:
    return S.homograph_groups(headwords(spark, folder))


def homograph_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Stable homograph numbers, as dictionaries print them."""
    lex = current_lex(spark, folder, "lexical-unit")
    return S.homograph_numbers(X.headwords(lex), lex)


def nfc_headword_report(spark: SparkSession, folder: str) -> DataFrame:
    return S.nfc_headword_report(headwords(spark, folder))


def reversal_index(spark: SparkSession, folder: str) -> DataFrame:
    lex = _stored_lex(spark, folder, "lexical-unit", "sense._id", "sense.reversal")
    return S.reversal_index(X.reversals(lex), X.headwords(lex))


def gloss_concordance(spark: SparkSession, folder: str) -> DataFrame:
    return S.gloss_concordance(glosses(spark, folder))


def modification_activity_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return S.modification_activity_by_month(current_entries(spark, folder))


def date_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return S.date_anomalies(current_entries(spark, folder))


def unused_range_values(spark: SparkSession, folder: str) -> DataFrame:
    return S.unused_range_values(T.range_values(spark, folder), current_lex(spark, folder))


def header_range_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return S.header_range_catalog(T.lift_files(spark, folder))


def entry_search_by_gloss(spark: SparkSession, folder: str, word: str = "water") -> DataFrame:
    lex = _stored_lex(spark, folder, "lexical-unit", "sense._id", "sense.gloss")
    return S.entry_search_by_gloss(X.glosses(lex), X.headwords(lex), word)


def approx_fragment_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_fragment_size_quantiles(T.lift_records(spark, folder))


def approx_distinct_headwords(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_distinct_headwords(headwords(spark, folder))


def approx_gloss_word_counts(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return S.approx_gloss_word_counts(glosses(spark, folder), k)


class AuditFailed(Exception):
    """Raised by a strict audit that found faults (after writing its report, where it writes one)."""


def _strict(findings: DataFrame, strict: bool) -> DataFrame:
    """``findings`` unchanged; with ``strict`` it first raises ``AuditFailed`` if there is any row."""
    if strict and not findings.isEmpty():
        raise AuditFailed("the audit found faults")
    return findings


def check_structure(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    return _strict(Q.check_structure(_heads(spark, folder)), strict)


def check_cardinality(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    return _strict(Q.check_cardinality(current_lex(spark, folder)), strict)


def check_unique_keys(spark: SparkSession, folder: str, check_refs: bool = False, strict: bool = False) -> DataFrame:
    return _strict(Q.check_unique_keys(_stored_lex(spark, folder), None, check_refs), strict)


def check_domains(spark: SparkSession, folder: str, strict: bool = False, allowed: dict[str, list[str]] | None = None) -> DataFrame:
    """Values outside the allowed lists: those of ``range_values``, or of ``allowed`` (range id to values) where it names a range."""
    lex, files, ranges = current_lex(spark, folder), T.lift_files(spark, folder), T.range_values(spark, folder)
    return _strict(Q.check_domains(lex, files, ranges, allowed), strict)


def _check_references(spark: SparkSession, folder: str, lex: DataFrame) -> DataFrame:
    from lexspark.operators.sheets import listed_senses
    from lexspark.plans import sheets as SH

    entries, senses = SH.chosen_sheet_tables(spark, folder)
    listed = listed_senses(entries).where(F.col("sense_id").isNotNull()).select("lexicon_id", "entry_id", "sense_id")
    return Q.check_references(lex, X.relations(lex), listed, senses)


def check_references(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    return _strict(_check_references(spark, folder, _stored_lex(spark, folder, "relation", "sense._id", "sense.relation")), strict)


def corpus_audit(spark: SparkSession, folder: str, out: str | None = None, strict: bool = False) -> DataFrame:
    """Every structural, cardinality, key, domain and reference finding in one report.

    Writes the report to ``<out>/report`` and the number of findings per rule
    to ``<out>/rule_counts``, then returns the written report. The parsed
    current entries are kept in ``<out>/current_entries`` for the checks. With
    ``strict=True`` it raises ``AuditFailed`` when the report has any row.
    """
    out = job_dir(spark, "corpus_audit", out)
    lex = written_current_lex(spark, folder, f"{out}/current_entries")
    heads = _heads(spark, folder)
    parts = [
        Q.check_structure(heads),
        Q.check_cardinality(lex),
        Q.check_unique_keys(lex, None, False),
        Q.check_domains(lex, T.lift_files(spark, folder), T.range_values(spark, folder)),
        _check_references(spark, folder, lex),
    ]
    report = None
    for df in parts:
        df = df.select(*Q.AUDIT_COLUMNS)
        report = df if report is None else report.unionByName(df)
    report.write.mode("overwrite").parquet(f"{out}/report")
    written = spark.read.parquet(f"{out}/report")
    counts = written.groupBy("rule").agg(F.count(F.lit(1)).alias("n_findings"))
    counts.write.mode("overwrite").parquet(f"{out}/rule_counts")
    if strict:
        n = spark.read.parquet(f"{out}/rule_counts").agg(F.sum("n_findings")).first()[0] or 0
        if n > 0:
            raise AuditFailed(f"{n} findings; report at {out}/report")
    return written


def component_closure(spark: SparkSession, folder: str) -> DataFrame:
    """All direct and indirect components of each complex form, with the shortest depth."""
    from lexspark.operators import graph as G

    lex = _stored_lex(spark, folder, "relation", "sense._id", "sense.relation")
    return G.closure(G.resolved_edges(lex, X.relations(lex), ["_component-lexeme"]))


def relation_components(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of entries connected by any resolved entry-level relation, ignoring direction."""
    from lexspark.operators import graph as G

    lex = _stored_lex(spark, folder, "relation", "sense._id", "sense.relation")
    return G.connected_components(G.resolved_edges(lex, X.relations(lex)))


def relation_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Entries on a directed cycle of resolved entry-level relations."""
    from lexspark.operators import graph as G

    lex = _stored_lex(spark, folder, "relation", "sense._id", "sense.relation")
    return G.strongly_connected(G.resolved_edges(lex, X.relations(lex)))


def pos_suggestion(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Suggested part of speech for senses without one; held-out predictions and accuracy are written to ``out``."""
    from lexspark.operators import pos_model as PM
    out = job_dir(spark, "pos_suggestion", out)
    lex = _stored_lex(spark, folder)
    feats = PM.sense_features(X.senses_table(lex), X.entries_table(lex)).cache()
    suggestions, held, report = PM.train_and_suggest(feats)
    held.write.mode("overwrite").parquet(f"{out}/held_out")
    report.write.mode("overwrite").parquet(f"{out}/report")
    return suggestions
