"""Column expressions for text cleaning.

All of these are built-in Spark expressions that run inside whole-stage codegen,
except ``nfc`` and ``casefold``, which need Python's Unicode tables and run as
Arrow-batched pandas UDFs.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading and trailing Unicode white space (Java's \s with UNICODE_CHARACTER_CLASS).
_TRIM = r"(?U)^\s+|\s+$"

# Attribute-safe pattern for one start, end or self-closing tag of the given names.
_TAG_BODY = r"""(?:[^>"']|"[^"]*"|'[^']*')*"""


def _tags_pattern(names: list[str]) -> str:
    alt = "|".join(names)
    return rf"</?(?:{alt})(?=[\s/>]){_TAG_BODY}>"


# One tag inside a <text> element, with what precedes it there ($1: the start tag
# or the end of the previous match, $2: characters, comments and CDATA sections).
_TAG_IN_TEXT = (
    r"""(<text(?:\s[^>]*)?(?<!/)>|\G(?!\A))((?:[^<]++|<!--(?s:.*?)-->|<!\[CDATA\[(?s:.*?)\]\]>)*+)"""
    rf"""</?(?!text[\s/>])[\w:.-]+{_TAG_BODY}>"""
)
# Unicode white space, as itself or as a numeric character reference.
_SPACE = (
    r"(?:\s|&#(?:0*(?:9|1[0-3]|32|133|160|5760|819[2-9]|820[0-2]|823[239]|8287|12288)"
    r"|x0*(?:9|[a-dA-D]|20|85|[aA]0|1680|200[0-9aA]|202[89fF]|205[fF]|3000));)+"
)
# Tags that flatten_markup removes from stored text.
MARKUP_TAGS = ["span", "form", "text", "gloss", "reversal"]


def utrim(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, _TRIM, "")


# A <text> element that may hold a tag or start or end with white space: any but
# <text>, characters and named entities without white space at the ends, and </text>.
_TEXT_TO_CLEAN = r"(?U)<text(?!>(?!\s)[^<&]*+(?:&(?!#)[^<&]*+)*+(?<!\s)</text>)"


def has_text_to_clean(c: Column | str) -> Column:
    """False where every ``<text>`` element of raw XML already is as ``plain_text_elements`` leaves it."""
    return (F.col(c) if isinstance(c, str) else c).rlike(_TEXT_TO_CLEAN)


def plain_text_elements(c: Column | str) -> Column:
    """Raw XML whose ``<text>`` elements hold text only, trimmed at both ends.

    Tags inside them, such as ``span`` or ``b``, are removed and the text in the
    tags stays. Entities are still encoded at this point, so an escaped
    ``&lt;span&gt;`` survives as literal text, as does a tag in a CDATA section.
    """
    col = F.col(c) if isinstance(c, str) else c

    def trimmed(xml):
        clean = F.regexp_replace(xml, rf"(?U)(<text(?:\s[^>]*)?>){_SPACE}", "$1")
        clean = F.regexp_replace(clean, rf"(?U){_SPACE}(</text\s*>)", "$1")
        return F.when(has_text_to_clean(xml), clean).otherwise(xml)

    # Most entries need none of this, and most others only lose tags; one quick search tells.
    # The array has the tags removed once for both the search and the result.
    without_tags = F.array(F.regexp_replace(col, _TAG_IN_TEXT, "$1$2"))
    return F.when(has_text_to_clean(col), F.get(F.transform(without_tags, trimmed), 0)).otherwise(col)


def decode_entities(c: Column) -> Column:
    """Decode the five predefined XML entities and numeric character references."""
    out = c
    out = F.regexp_replace(out, "&lt;", "<")
    out = F.regexp_replace(out, "&gt;", ">")
    out = F.regexp_replace(out, "&quot;", '"')
    out = F.regexp_replace(out, "&apos;", "'")
    out = F.when(out.contains("&#"), _decode_numeric(out)).otherwise(out)
    return F.regexp_replace(out, "&amp;", "&")


@F.pandas_udf(T.StringType())
def _decode_numeric(s: pd.Series) -> pd.Series:
    import re

    pat = re.compile(r"&#(x[0-9A-Fa-f]+|[0-9]+);")

    def character(m):
        code = int(m.group(1)[1:], 16) if m.group(1)[0] == "x" else int(m.group(1))
        # References to no character stay as they are.
        return chr(code) if code < 0xD800 or 0xDFFF < code < 0x110000 else m.group()

    return s.map(lambda v: None if v is None else pat.sub(character, v))


def escape_cdata(c: Column) -> Column:
    """XML text without comments, and with its CDATA sections written as ordinary escaped text."""
    pieces = F.split(c, r"<!\[CDATA\[|\]\]>")

    def escaped(piece, i):
        literal = F.replace(F.replace(F.replace(piece, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))
        return F.when(i % 2 == 1, literal).otherwise(F.regexp_replace(piece, "(?s)<!--.*?-->", ""))

    return F.array_join(F.transform(pieces, escaped), "")


def flatten_markup(c: Column | str) -> Column:
    """Remove span, form, text, gloss and reversal tags, decode entities, trim the ends; CDATA sections are literal text."""
    col = F.col(c) if isinstance(c, str) else c
    return utrim(decode_entities(F.regexp_replace(escape_cdata(col), _tags_pattern(MARKUP_TAGS), "")))


def fold_punctuation(c: Column | str) -> Column:
    """Lossy opt-in rewrite: ',' becomes ';' and '"' becomes an apostrophe."""
    col = F.col(c) if isinstance(c, str) else c
    return F.translate(col, ',"', ";'")


def guard_formula(c: Column | str) -> Column:
    """Put one space before a value that starts with '=' so spreadsheets keep it as text."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.startswith("="), F.concat(F.lit(" "), col)).otherwise(col)


def unguard_formula(c: Column | str) -> Column:
    """Undo ``guard_formula``: drop one space that comes right before a leading '='."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.startswith(" ="), F.substring(col, 2, 1 << 30)).otherwise(col)


def derive_guid(c: Column | str) -> Column:
    """Everything after the first '_' of an entry id; '' when there is none."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(col, r"(?s)^[^_]*_(.*)$", 1)


def nullify_empty(c: Column | str) -> Column:
    """NULL for an empty string, array or map; other values unchanged (string version)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nullif(col, F.lit(""))


def null_if_empty_collection(c: Column | str) -> Column:
    """NULL for an array or map of size 0."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.size(col) > 0, col)


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normal form of each value."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


@F.pandas_udf(T.StringType())
def nfc_casefold(s: pd.Series) -> pd.Series:
    """NFC then full Unicode case folding, for case-blind matching."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", unicodedata.normalize("NFC", v).casefold()))


def collapse_lower(c: Column | str) -> Column:
    """Lower-case and collapse runs of white space to one space, trimming the ends."""
    col = F.col(c) if isinstance(c, str) else c
    return utrim(F.regexp_replace(F.lower(col), r"(?U)\s+", " "))
