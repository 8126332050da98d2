"""Reading LIFT entry fragments.

Raw input is a table of XML fragments, one ``<entry>`` per row (as cut from
export files at ingest). Parsing is Spark's ``from_xml`` with a fixed schema:
nothing is inferred, unknown elements are ignored, and a malformed fragment only
ever affects its own row.

``fragment_heads`` reads the raw text: it decides whether the fragment is well
formed and gives the id and dates needed to pick versions. ``parse_entries`` reads
the whole entry, or the elements a job needs, after inline tags are removed from its
texts. ``parsed_fragments`` does both, with one parse where the texts hold no tags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexspark.functions.schema import HEAD_DDL, entry_schema
from lexspark.functions.text import plain_text_elements

XML_OPTIONS = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false", "columnNameOfCorruptRecord": "_corrupt_record"}

# The root attributes that tell an entry's versions apart.
HEAD = ("_id", "_guid", "_dateCreated", "_dateModified")

# A document whose root element is <entry>: optional declaration and comments
# before it, and nothing but white space and comments after its end tag.
_ROOT_IS_ENTRY = r"""^\s*(?:<\?xml(?:[^?]|\?(?!>))*\?>\s*)?(?:<!--(?:[^-]|-(?!->))*-->\s*)*<entry(?=[\s/>])"""
_ENDS_AFTER_ROOT = (
    r"""(?s)(?:</entry\s*>|^\s*(?:<\?xml.*?\?>\s*)?(?:<!--.*?-->\s*)*<entry(?:[^>"']|"[^"]*"|'[^']*')*/>)"""
    r"""\s*(?:<!--(?:[^-]|-(?!->))*-->\s*)*$"""
)


def drop_bom(c: Column | str) -> Column:
    """Remove one leading byte-order mark."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.startswith("﻿"), F.substring(col, 2, 2**31 - 1)).otherwise(col)


def _parse_once(df: DataFrame, parsed: Column, name: str) -> DataFrame:
    """Add ``name`` = ``parsed`` so that the parse is evaluated exactly once.

    A filter above a plain projection of ``from_xml`` would be pushed below it
    with the parse copied into the condition; a generator output cannot be.
    """
    return df.select("*", F.inline(F.array(F.struct(parsed.alias(name)))))


def fragment_heads(records: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Validate each fragment and read its root attributes.

    Adds ``status`` ('ok' or 'corrupt'), ``entry_id``, ``guid``,
    ``date_created`` and ``date_modified`` (NULL when corrupt or absent).
    """
    df = _parse_once(records, F.from_xml(drop_bom(xml_col), HEAD_DDL, XML_OPTIONS), "_head")
    return _with_status(df, records.columns, xml_col)


def _with_status(df: DataFrame, columns: list[str], xml_col: str) -> DataFrame:
    """``columns`` of ``df`` and what ``fragment_heads`` adds, from the parse in ``_head``."""
    body = drop_bom(xml_col)
    ok = (
        F.col("_head._corrupt_record").isNull()
        # The usual forms are told without a search.
        & (body.startswith("<entry ") | body.rlike(_ROOT_IS_ENTRY))
        & (body.endswith("</entry>") | body.rlike(_ENDS_AFTER_ROOT))
    )
    ok = F.coalesce(ok, F.lit(False))
    return df.select(
        *columns,
        F.when(ok, "ok").otherwise("corrupt").alias("status"),
        F.when(ok, F.col("_head._id")).alias("entry_id"),
        F.when(ok, F.col("_head._guid")).alias("guid"),
        F.when(ok, F.col("_head._dateCreated")).alias("date_created"),
        F.when(ok, F.col("_head._dateModified")).alias("date_modified"),
    )


def prepare_entry_xml(c: Column | str) -> Column:
    """Raw fragment text made ready for the full parse.

    Drops a byte-order mark and reduces every ``<text>`` element to its trimmed
    text, so every text leaf of the parsed entry follows the shared rules.
    """
    return plain_text_elements(drop_bom(c))


def parse_entries(df: DataFrame, xml_col: str = "xml", name: str = "entry", elements: tuple[str, ...] = ()) -> DataFrame:
    """Add ``name``, the entry parsed from ``xml_col``: whole, or only the ``elements`` named (see ``entry_schema``)."""
    return _parse_once(df, F.from_xml(prepare_entry_xml(xml_col), entry_schema(*elements), XML_OPTIONS), name)


def parsed_fragments(records: DataFrame, *elements: str, xml_col: str = "xml") -> DataFrame:
    """``fragment_heads`` with ``entry`` as from ``parse_entries``, of use where ``status`` is 'ok'.

    One parse gives both. Only where texts were cleaned, the raw text is read a
    second time, for its root attributes and to see whether it is well formed.
    """
    schema = entry_schema(*elements)
    known = entry_schema(*HEAD, *elements) if elements else schema
    body, head = drop_bom(xml_col), [*HEAD, "_corrupt_record"]
    if "text:" in schema.simpleString():
        df = _parse_once(records, prepare_entry_xml(xml_col), "_clean")
        df = _parse_once(df, F.from_xml("_clean", known, XML_OPTIONS), "_parsed")
        same = F.struct(*(F.col("_parsed")[name].alias(name) for name in head))
        df = _parse_once(df, F.when(F.col("_clean") == body, same).otherwise(F.from_xml(body, HEAD_DDL, XML_OPTIONS)), "_head")
    else:
        df = _parse_once(records, F.from_xml(body, known, XML_OPTIONS), "_parsed").withColumn("_head", F.col("_parsed"))
    entry = F.struct(*(F.col("_parsed")[f.name].alias(f.name) for f in schema))
    return _with_status(df.withColumn("entry", entry), [*records.columns, "entry"], xml_col)


def _plain(path: Column) -> Column:
    """A path with its percent escapes decoded."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _in_order(pieces: Column, by: str, between: str) -> Column:
    """The texts of a group's ``(by, value)`` rows in order, with ``between`` in the gaps."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(by, pieces.alias("value")))), lambda x: x["value"]), between)


def read_lift_files(spark, paths, lexicon_id: str | None = None) -> DataFrame:
    """Read whole ``.lift`` files into fragment rows: ``lexicon_id, source_file, ord, byte_offset, xml``.

    Each ``<entry`` start tag begins a fragment; it runs to its closing tag or, if
    it was cut off, to the next start or the end of the file, so a damaged entry
    changes no neighbour. ``ord`` counts the file's fragments from 0,
    ``byte_offset`` is where each begins. A large file is read in blocks, and only
    counts per block are brought together to number its fragments.
    ``lexicon_id`` defaults to the ``lexicon_id=<id>`` folder of the file when
    there is one (as the XML export writes them), else the file path.
    """
    start_tag = "<entry"
    raw = spark.read.option("lineSep", start_tag).text(paths).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), "value", (F.octet_length("value") + len(start_tag)).cast("bigint").alias("n"),
    )
    # Texts such as "<entry-kind" also cut the file; their pieces belong to the fragment before.
    block = Window.partitionBy("source_file", "block").orderBy("row")
    pieces = raw.withColumn("at", F.coalesce(F.sum("n").over(block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    starts = F.col("value").rlike(r"^[\s/>]") & (F.col("block") + F.col("at") > 0)
    pieces = pieces.withColumn("starts", starts.cast("bigint"))
    pieces = pieces.withColumn("nth", F.sum("starts").over(block.rowsBetween(Window.unboundedPreceding, 0)))
    fragments = pieces.groupBy("source_file", "block", "nth").agg(F.min("at").alias("at"), _in_order(F.col("value"), "row", start_tag).alias("body"))

    earlier = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = pieces.groupBy("source_file", "block").agg(F.sum("n").alias("n"), F.sum("starts").alias("starts"))
    before = blocks.select("source_file", "block", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("n", "starts")))
    placed = fragments.join(before, ["source_file", "block"]).select(
        "source_file", "block", "nth", (F.col("starts_before") + F.col("nth") - 1).alias("ord"), (F.col("n_before") + F.col("at")).alias("at"), "body"
    )
    # What precedes the first start of a block is the header, or goes on from an earlier block.
    rest = placed.where("nth = 0 and ord >= 0").groupBy("source_file", "ord").agg(_in_order(F.col("body"), "block", start_tag).alias("rest"))
    found = placed.where("nth > 0").join(rest, ["source_file", "ord"], "left")
    whole = F.concat(F.lit(start_tag), F.concat_ws(start_tag, "body", "rest"))
    closed = F.regexp_extract(whole, r"""(?s)^(<entry(?:[^>"'/]++|"[^"]*+"|'[^']*+'|/(?!>))*+(?:/>|>.*?</entry\s*>))""", 1)
    folder = F.regexp_extract("source_file", r"lexicon_id=([^/]+)/", 1)
    # Folder names are escaped once as names and once more as parts of a path.
    own = F.when(folder != "", _plain(_plain(folder))).otherwise(F.col("source_file"))
    return found.select(
        (own if lexicon_id is None else F.lit(lexicon_id)).alias("lexicon_id"), "source_file", "ord",
        (F.col("at") - len(start_tag)).alias("byte_offset"), F.when(closed != "", closed).otherwise(whole).alias("xml"),
    )


def read_lift(spark, paths, lexicon_id: str | None = None) -> DataFrame:
    """Read ``.lift`` files into parsed entries, one row per ``<entry>``.

    Returns ``lexicon_id, source_file, entry_id, status, entry`` where
    ``status`` is 'ok' or 'corrupt' and ``entry`` is the parsed nested entry
    (NULL for a corrupt fragment). The header is skipped; a file of bare
    entry fragments without a root element reads the same way.
    """
    heads = fragment_heads(read_lift_files(spark, paths, lexicon_id))
    parsed = parse_entries(heads.withColumn("_ok_xml", F.when(F.col("status") == "ok", F.col("xml"))), "_ok_xml")
    return parsed.select(
        "lexicon_id", "source_file", "entry_id", "status",
        F.when(F.col("status") == "ok", F.col("entry").dropFields("_corrupt_record")).alias("entry"),
    )
