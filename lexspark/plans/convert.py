"""Conversion jobs: XML corpus to CSV tables and JSON Lines, and back to XML files.

Each is a function of ``(spark, folder)`` plus an optional ``out`` folder
(default: a new run folder under the session's checkpoint folder, see
``lexspark.plans.workspace``). Each writes its files and returns the rows it
wrote, or a summary of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexspark.functions import nested as N
from lexspark.functions.schema import REL_MAP_DDL
from lexspark.functions.text import flatten_markup
from lexspark.operators import current as C
from lexspark.operators import duplicates as D
from lexspark.operators import extract as X
from lexspark.operators import links as L
from lexspark.operators import nest as NE
from lexspark.operators import sheets as OS
from lexspark.operators import writeback as W
from lexspark.operators.quality import latest_files
from lexspark.plans import corpus, sheets
from lexspark.plans.workspace import job_dir, stored
from lexspark.sources import export as E
from lexspark.sources import sheets as SS
from lexspark.sources import tables as T
from lexspark.sources.lift import drop_bom, fragment_heads, parse_entries

# Raw XML that an ingest finishes at a time.
COMMIT_BYTES = 64 << 30
ENTRY_CSV_COLUMNS = [
    "lexicon_id", "headword", "entry_id", "morph_type", "pronunciation", "variant_of", "these_vars", "other_forms",
    "note", "sense", "date", "date_modified",
]
ENTRY_CSV_NESTED = ["variant_of", "these_vars", "other_forms", "note", "sense"]
SENSE_CSV_COLUMNS = ["lexicon_id", "entry_id", "sense_ord", "sense_id", "pos", "gloss", "def", "reverse", "note", "these_vars"]
SENSE_CSV_NESTED = ["gloss", "def", "reverse", "note", "these_vars"]
ENTRY_CSV_DDL = ", ".join(f"`{c}` string" for c in ENTRY_CSV_COLUMNS)
SENSE_CSV_DDL = ", ".join(f"`{c}` {'int' if c == 'sense_ord' else 'string'}" for c in SENSE_CSV_COLUMNS)


def lift_to_csv_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the flat entries and senses tables, with backlinks, as two CSV folders; return the entry rows.

    Nested cells are JSON. In the files only, ids and headwords starting with
    '=' carry the spreadsheet guard; returned rows keep the raw value. The
    returned rows are the written entries file read back with the guard
    undone, so they are exactly what a reader of the files gets.
    """
    out = job_dir(spark, "lift_to_csv_tables", out)
    entry = F.col("entry")
    # Both tables' rows are made where an entry is parsed; no parsed entry is stored.
    flat = stored(corpus.current_values(spark, folder, [*X.entry_values(entry), X.sense_rows(entry).alias("senses")]), "flat-entries")
    linked = flat.select("lexicon_id", "entry_id", "headword", "variant_of", F.col("sense").alias("sense_ids"))
    entries = flat.join(L.entry_backlinks(linked), ["lexicon_id", "entry_id"], "left")
    entry_rows = E.json_cells(entries.select(*ENTRY_CSV_COLUMNS), ENTRY_CSV_NESTED)
    senses = flat.select("lexicon_id", "entry_id", F.inline("senses")).join(
        L.sense_backlinks(linked).drop("sense_id"), ["lexicon_id", "entry_id", "sense_ord"], "left"
    )
    sense_rows = E.json_cells(senses.select(*SENSE_CSV_COLUMNS), SENSE_CSV_NESTED)
    E.write_csv(entry_rows, f"{out}/entries")
    E.write_csv(sense_rows, f"{out}/senses")
    return E.read_csv(spark, f"{out}/entries", ENTRY_CSV_DDL)


def read_csv_tables(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the two tables written by ``lift_to_csv_tables`` back, with nested cells typed."""
    e = E.read_csv(spark, f"{path}/entries", ENTRY_CSV_DDL)
    s = E.read_csv(spark, f"{path}/senses", SENSE_CSV_DDL)
    e = e.select(
        *[c for c in ["lexicon_id", "headword", "entry_id", "morph_type", "pronunciation"]],
        F.from_json("variant_of", REL_MAP_DDL).alias("variant_of"), F.from_json("these_vars", REL_MAP_DDL).alias("these_vars"),
        F.from_json("other_forms", "map<string,string>").alias("other_forms"), F.from_json("note", "map<string,string>").alias("note"),
        F.from_json("sense", "array<string>").alias("sense"), "date", "date_modified",
    )
    s = s.select(
        "lexicon_id", "entry_id", "sense_ord", "sense_id", "pos",
        *[F.from_json(c, "map<string,string>").alias(c) for c in ["gloss", "def", "reverse", "note"]],
        F.from_json("these_vars", REL_MAP_DDL).alias("these_vars"),
    )
    return e, s


def lift_to_json_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every current entry as one JSON record, JSON Lines in one folder per lexicon; return the records."""
    out = job_dir(spark, "lift_to_json_lines", out)
    rows = stored(corpus.current_lex(spark, folder).select("lexicon_id", "entry_id", E.entry_json(F.col("entry")).alias("json")), "entry-json")
    E.write_json_lines(rows, out)
    return rows


def json_lines_to_lex(spark: SparkSession, folder: str, path: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Read JSON Lines entry records back with a fixed schema; lines that do not parse go to a quarantine.

    Without ``path`` the current entries are first exported with
    ``lift_to_json_lines`` and that export is read.
    """
    if path is None:
        path = job_dir(spark, "json_lines_to_lex", None)
        lift_to_json_lines(spark, folder, path)
    quarantine = quarantine or f"{path.rstrip('/')}_quarantine"
    # Only what is returned of a record is stored, not the whole record.
    recs = stored(E.read_json_lines(spark, path).select(
        "lexicon_id",
        F.col("_id").alias("entry_id"),
        F.col("_guid").alias("guid"),
        F.col("_dateCreated").alias("date_created"),
        F.col("_dateModified").alias("date_modified"),
        N.form_text(N.first_form(F.col("`lexical-unit`"))).alias("headword"),
        F.coalesce(F.size("sense"), F.lit(0)).cast("int").alias("n_senses"),
        F.coalesce(F.size("relation"), F.lit(0)).cast("int").alias("n_relations"),
        "source_file", "_corrupt_record",
    ), "json-records")
    bad = recs.where(F.col("_corrupt_record").isNotNull())
    bad.select("lexicon_id", "source_file", F.col("_corrupt_record").alias("text")).write.mode("overwrite").parquet(quarantine)
    return recs.where(F.col("_corrupt_record").isNull()).drop("source_file", "_corrupt_record")


def _shards(entries: DataFrame, entries_per_file: int) -> DataFrame:
    """Add ``shard``: a hash of the entry id modulo the lexicon's file count (its size / ``entries_per_file``).

    The counts are stored first: Spark then knows how small they are, and joins
    them without a shuffle of the entries' texts.
    """
    sizes = entries.groupBy("lexicon_id").agg(F.count(F.lit(1)).alias("n"))
    n_files = F.greatest(F.lit(1), F.ceil(F.col("n") / F.lit(entries_per_file))).cast("int")
    return entries.join(stored(sizes.select("lexicon_id", n_files.alias("n_files")), "lexicon-sizes"), "lexicon_id").withColumn(
        "shard", F.pmod(F.xxhash64("entry_id"), F.col("n_files")).cast("int")
    )


def export_lexicon_files(spark: SparkSession, folder: str, out: str | None = None, entries_per_file: int = 50_000) -> DataFrame:
    """Write each lexicon's current entries as standalone LIFT files; return entries and files per lexicon.

    A lexicon larger than ``entries_per_file`` is split into several files
    (shards by entry id hash), so no single task writes a whole large lexicon.
    Each file has the declaration, the root element with producer and version
    of the lexicon's latest export file, its header and the entries sorted by id.
    """
    out = job_dir(spark, "export_lexicon_files", out)
    lex = corpus.current_lex(spark, folder)
    # The rendered entries are read three times (file sizes, file rows,
    # summary), so they are rendered once into a table beside the files.
    rendered = lex.select("lexicon_id", "entry_id", E.entry_xml(F.col("entry").dropFields("_corrupt_record")).alias("xml"))
    rendered.write.mode("overwrite").parquet(f"{out}_rendered")
    entries = _shards(spark.read.parquet(f"{out}_rendered"), entries_per_file)
    lexicons = latest_files(T.lift_files(spark, folder)).select("lexicon_id", "producer", "lift_version", "header_xml")
    E.write_lift_files(E.lift_file_rows(entries, lexicons), out)
    return entries.groupBy("lexicon_id").agg(
        F.count(F.lit(1)).alias("n_entries"), F.count_distinct("shard").cast("int").alias("n_files")
    )


def csv_sheets_to_lift(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rebuild one LIFT file per lexicon from the entry and sense spreadsheets; return the written entries.

    Listed senses without a sense row are dropped from the files and written
    to ``<out>_missing_senses``.
    """
    out = job_dir(spark, "csv_sheets_to_lift", out)
    entries, senses = sheets.chosen_sheet_tables(spark, folder)
    files = T.lift_files(spark, folder)
    nested = NE.nest_entries(entries, OS.attach_senses(entries, senses), files)
    rows = nested.select("lexicon_id", "entry_id", "n_senses", E.entry_xml(F.col("entry")).alias("xml"))
    lexicons = latest_files(files).select("lexicon_id", F.lit(None).cast("string").alias("producer"), F.lit("0.13").alias("lift_version"), "header_xml")
    E.write_lift_files(E.lift_file_rows(rows.select("lexicon_id", F.lit(0).alias("shard"), "entry_id", "xml"), lexicons), out)
    OS.missing_listed_senses(entries, senses).write.mode("overwrite").parquet(f"{out}_missing_senses")
    return rows


def _current_xml(spark: SparkSession, folder: str) -> DataFrame:
    """``lexicon_id, entry_id, date_created, date_modified, xml``: the stored element of each current entry, written once."""
    element = F.regexp_replace(drop_bom("xml"), r"^\s*<\?xml[^>]*\?>\s*", "")
    current = C.current_versions(T.lift_records(spark, folder), T.lift_files(spark, folder))
    return stored(current.select("lexicon_id", "entry_id", "date_created", "date_modified", element.alias("xml")), "current-xml")


def _write_lexicons(entries: DataFrame, files: DataFrame, path: str, entries_per_file: int) -> None:
    """Standalone LIFT files of the entries' XML, with the header of each lexicon's latest export."""
    lexicons = latest_files(files).select("lexicon_id", "producer", "lift_version", "header_xml")
    E.write_lift_files(E.lift_file_rows(_shards(entries, entries_per_file), lexicons), path)


def merge_duplicate_entries(spark: SparkSession, folder: str, out: str | None = None, entries_per_file: int = 50_000) -> DataFrame:
    """Merge entries that record the same word twice in one lexicon; return one row per merged group.

    Duplicates share a guid, or a headword and a gloss. The oldest entry remains
    with the senses, notes, fields, allomorphs and relations of all, and
    relations to the others lead to it. Written under ``out``: ``files`` (the
    merged lexicons), ``redirects`` (``lexicon_id, merged_id, entry_id``) and
    ``merged_entries`` (the entries that went, whole, as XML).
    """
    out = job_dir(spark, "merge_duplicate_entries", out)
    current = _current_xml(spark, folder)
    facts = stored(D.comparable(parse_entries(current, elements=D.ELEMENTS)), "comparable-entries")
    groups = stored(D.duplicate_groups(facts), "duplicate-groups")
    refs = stored(D.redirected_refs(facts, groups), "redirected-refs")
    gone = groups.where("entry_id <> kept_id")
    gone.select("lexicon_id", F.col("entry_id").alias("merged_id"), F.col("kept_id").alias("entry_id")).write.mode("overwrite").parquet(f"{out}/redirects")
    current.join(gone, ["lexicon_id", "entry_id"]).select("lexicon_id", "entry_id", "kept_id", "xml").write.mode("overwrite").parquet(f"{out}/merged_entries")
    _write_lexicons(stored(D.merged_entries(current.select("lexicon_id", "entry_id", "xml"), groups, refs), "merged-lexicons"), T.lift_files(spark, folder), f"{out}/files", entries_per_file)

    home = groups.withColumnRenamed("kept_id", "home")
    outside = refs.join(home, ["lexicon_id", "entry_id"], "left").where("home is null or home <> kept_id")
    redirected = outside.groupBy("lexicon_id", "kept_id").agg(F.count(F.lit(1)).alias("n_redirected"))
    others = F.array_sort(F.collect_list(F.when(F.col("entry_id") != F.col("kept_id"), F.col("entry_id"))))
    merged = groups.join(facts, ["lexicon_id", "entry_id"]).groupBy("lexicon_id", "kept_id").agg(others.alias("merged_ids"), F.sum("n_senses").alias("n_senses"))
    found = merged.join(redirected, ["lexicon_id", "kept_id"], "left").fillna(0, ["n_redirected"])
    return found.select("lexicon_id", F.col("kept_id").alias("entry_id"), "merged_ids", "n_senses", "n_redirected")


def update_lift_from_sheets(spark: SparkSession, folder: str, out: str | None = None, entries_per_file: int = 50_000) -> DataFrame:
    """Write spreadsheet edits into the full XML entries; return every entry with its source and XML.

    ``source`` is that of ``merge_sheet_edits``. Where the sheet is newer, the
    entry takes the values of its row and of its listed senses' rows, and
    keeps what sheets can't hold: examples, citations, allomorphs, markup and
    elements of other tools. An entry that only a sheet has is built from it.
    Written under ``out``: ``files`` (standalone LIFT files with their
    lexicon's header) and ``removed_senses`` (senses that a sheet no longer
    lists, whole, as XML).
    """
    out = job_dir(spark, "update_lift_from_sheets", out)
    files, keys = T.lift_files(spark, folder), ["lexicon_id", "entry_id"]
    current = _current_xml(spark, folder)
    rows = stored(SS.chosen_entries(SS.typed_entry_rows(T.entry_sheet(spark, folder))), "chosen-entry-rows")
    sense_rows = stored(SS.chosen_senses(SS.typed_sense_rows(T.sense_sheet(spark, folder))), "chosen-sense-rows")
    dates = current.select(*keys, F.lit(None).cast("string").alias("headword"), F.lit(None).cast("string").alias("morph_type"), F.col("date_created").alias("date"), "date_modified")
    sources = stored(OS.merge_sheet_edits(T.entry_sheet(spark, folder), dates).select(*keys, "source"), "entry-sources")
    newer = sources.where("source = 'sheet'")

    edited = stored(W.edit_entries(current.join(newer, keys, "left_semi").select(*keys, "xml"), rows, sense_rows, NE.lexicon_languages(files)), "edited-entries")
    only_sheet = rows.join(newer, keys, "left_semi").join(current, keys, "left_anti").drop("_bad")
    built = NE.nest_entries(only_sheet, OS.attach_senses(only_sheet, sense_rows), files).select(*keys, E.entry_xml(F.col("entry")).alias("xml"))
    kept = current.join(newer, keys, "left_anti").select(*keys, "xml")
    every = stored(kept.unionByName(edited.drop("removed")).unionByName(built), "updated-entries")

    edited.select(*keys, F.explode("removed").alias("xml")).write.mode("overwrite").parquet(f"{out}/removed_senses")
    _write_lexicons(every, files, f"{out}/files", entries_per_file)

    parsed = parse_entries(every, elements=("lexical-unit", "sense._id", "sense.example")).join(sources, keys)
    senses = F.col("entry.sense")
    n_examples = F.aggregate(senses, F.lit(0), lambda n, s: n + F.coalesce(F.size(s["example"]), F.lit(0)))
    return parsed.select(
        *keys, "source", N.nonempty(N.form_text(N.first_form(F.col("entry.lexical-unit")))).alias("headword"),
        F.coalesce(F.size(senses), F.lit(0)).alias("n_senses"), F.coalesce(n_examples, F.lit(0)).alias("n_examples"), "xml",
    )


def flatten_markup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text of each definition form as stored, and the same text with markup removed and trimmed.

    The raw text is cut from the stored fragment with patterns for the
    sense, definition, form and text elements (sibling elements of one kind
    are not nested in the format), so the keys match the parsed definitions.
    """
    v = C.current_versions(T.lift_records(spark, folder), T.lift_files(spark, folder)).select("lexicon_id", "entry_id", drop_bom(F.col("xml")).alias("xml"))
    attrs = r"""(?:[^>"'/]|"[^"]*"|'[^']*'|/(?!>))*"""

    def elements(name):
        return F.lit(rf"(?s)<{name}(?=[\s/>]){attrs}(?:/>|>.*?</{name}\s*>)")

    s = v.select("lexicon_id", "entry_id", F.posexplode(F.regexp_extract_all("xml", elements("sense"), 0)).alias("sense_ord", "sx"))
    d = s.select("lexicon_id", "entry_id", "sense_ord", F.posexplode(F.regexp_extract_all("sx", elements("definition"), 0)).alias("def_ord", "dx"))
    f = d.select("lexicon_id", "entry_id", "sense_ord", "def_ord", F.posexplode(F.regexp_extract_all("dx", elements("form"), 0)).alias("form_ord", "fx"))
    texts = F.regexp_extract_all("fx", F.lit(r"(?s)<text(?:\s[^>]*)?>(.*?)</text\s*>"), 1)
    raw = F.array_join(texts, "")
    return f.select(
        "lexicon_id", "entry_id", F.col("sense_ord").cast("int").alias("sense_ord"), F.col("def_ord").cast("int").alias("def_ord"),
        F.col("form_ord").cast("int").alias("form_ord"), raw.alias("raw"), flatten_markup(raw).alias("clean"),
    )


def ingest_lift_corpus(spark: SparkSession, folder: str, out: str | None = None, commit_bytes: int = COMMIT_BYTES) -> DataFrame:
    """Parse every raw fragment, write the nested entry table and a quarantine, and return each row's status.

    Export files are finished in batches of about ``commit_bytes`` of text. Which
    files make up a batch is written down before it starts, its output is written
    as a whole, and it is then noted as finished. So a rerun after a stop redoes
    only the batch that was interrupted and those after it, and files that are new
    since then make new batches. The fragments' heads are parsed once, into a table
    that is split by batch.
    Outputs under ``out``: ``entries`` (well-formed fragments, parsed, with
    their source file), ``quarantine`` (malformed fragments with their raw
    text) and ``status`` (every fragment's status), each partitioned by
    ``batch``, as a folder for each of many small export files would take longer to
    write than its entries. Returns the ``status`` table, which after a resumed run
    covers every file.
    """
    out = job_dir(spark, "ingest_lift_corpus", out)
    # Starts both tables, so that they can be read before any file is finished.
    spark.createDataFrame([], "file_id bigint, batch bigint").write.mode("append").parquet(f"{out}/_batches")
    spark.createDataFrame([], "batch bigint").write.mode("append").parquet(f"{out}/_done_batches")
    batches = lambda: spark.read.schema("file_id bigint, batch bigint").parquet(f"{out}/_batches")
    records = T.lift_records(spark, folder)
    new = records.join(batches(), "file_id", "left_anti")
    n_bytes = new.agg(F.sum(F.octet_length("xml"))).first()[0]
    if n_bytes is not None:
        last = batches().agg(F.max("batch")).first()[0] or 0
        batch = last + 1 + F.pmod(F.xxhash64("file_id"), F.lit(1 + n_bytes // commit_bytes))
        new.select("file_id").distinct().select("file_id", batch.alias("batch")).write.mode("append").parquet(f"{out}/_batches")
    todo = batches().join(spark.read.schema("batch bigint").parquet(f"{out}/_done_batches"), "batch", "left_anti")
    columns = ["record_id", "file_id", "lexicon_id", "source_file", "byte_offset", "xml", "ingested_at"]
    heads = stored(fragment_heads(records.join(todo, "file_id").select(*columns, "batch")), "fragment-heads", "batch")
    for row in todo.select("batch").distinct().orderBy("batch").collect():
        commit_files(heads.where(F.col("batch") == row["batch"]), out)
    status = "record_id bigint, lexicon_id string, entry_id string, status string"
    return spark.read.schema(status).parquet(f"{out}/status").select("record_id", "lexicon_id", "entry_id", "status")


def commit_files(heads: DataFrame, out: str) -> None:
    """Write all outputs of the batch of export files in ``heads``, then note it as finished."""
    raw = ["batch", "record_id", "file_id", "lexicon_id", "source_file", "byte_offset"]
    parsed = parse_entries(heads.where("status = 'ok'")).select(*raw, "ingested_at", F.col("entry").dropFields("_corrupt_record").alias("entry"))
    tables = {
        "entries": parsed,
        "quarantine": heads.where("status = 'corrupt'").select(*raw, "xml"),
        "status": heads.select("batch", "record_id", "file_id", "lexicon_id", "entry_id", "status"),
    }
    for name, rows in tables.items():
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{out}/{name}")
    heads.select("batch").distinct().write.mode("append").parquet(f"{out}/_done_batches")
