"""Writing spreadsheet edits back into the XML of current entries."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexspark.functions.entryedit import edit_entry
from lexspark.operators.sheets import KEYS, listed_senses

ENTRY_CELLS = ["headword", "morph_type", "pronunciation", "variant_of", "other_forms", "note", "date", "date_modified", "_bad"]
SENSE_CELLS = ["pos", "gloss", "def", "reverse", "note", "_bad"]
EDITED = T.StructType([T.StructField("xml", T.StringType()), T.StructField("removed", T.ArrayType(T.StringType()))])


@F.pandas_udf(EDITED)
def _edited(xml: pd.Series, row: pd.Series, senses: pd.Series, doc_lang: pd.Series, lang: pd.Series) -> pd.DataFrame:
    found = [edit_entry(x, json.loads(r), json.loads(s or "null"), d, a) for x, r, s, d, a in zip(xml, row, senses, doc_lang, lang)]
    return pd.DataFrame(found, columns=["xml", "removed"])


def edit_entries(entries: DataFrame, rows: DataFrame, sense_rows: DataFrame, languages: DataFrame) -> DataFrame:
    """``lexicon_id, entry_id, xml, removed``: entries with their sheet rows' values put in, and the senses they lose.

    ``entries`` has the XML of entries, ``rows`` and ``sense_rows`` the chosen
    typed sheet rows with ``_bad``, ``languages`` each lexicon's ``doc_lang`` and
    ``analysis_lang``. Entries without a sheet row are left out.
    """
    cells = lambda names: F.to_json(F.struct(*names), {"ignoreNullFields": "false"})
    rows = rows.join(entries.select(*KEYS), KEYS, "left_semi")
    own = sense_rows.select("lexicon_id", "sense_id", F.struct(*SENSE_CELLS).alias("row"))
    listed = listed_senses(rows).join(own, ["lexicon_id", "sense_id"], "left").groupBy(*KEYS).agg(F.array_sort(F.collect_list(F.struct("pos", F.to_json(F.struct("sense_id", "row"), {"ignoreNullFields": "false"}).alias("s")))).alias("senses"))
    senses = F.concat(F.lit("["), F.array_join(F.transform("senses", lambda x: x["s"]), ","), F.lit("]"))
    joined = entries.join(rows.select(*KEYS, cells(ENTRY_CELLS).alias("row")), KEYS).join(listed.select(*KEYS, senses.alias("senses")), KEYS, "left").join(languages, "lexicon_id", "left")
    edited = _edited("xml", "row", "senses", F.coalesce("doc_lang", F.lit("und")), F.coalesce("analysis_lang", F.lit("en")))
    return joined.select(*KEYS, edited.alias("e")).select(*KEYS, "e.*")
