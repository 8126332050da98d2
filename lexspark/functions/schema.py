"""Spark schemas of the lexicon data model.

A LIFT entry is parsed with ``from_xml`` against ``ENTRY_DDL``. Every child
element is an array, even where the format expects one, so that the audits can
count them. Attributes carry a leading underscore, as ``from_xml`` names them.
"""

from __future__ import annotations

from pyspark.sql import types as T

FORMS = "array<struct<_lang:string,text:array<string>>>"
MULTI = f"array<struct<form:{FORMS}>>"
TRAITS = "array<struct<_name:string,_value:string>>"
TYPED = f"array<struct<_type:string,form:{FORMS}>>"
RELS = f"array<struct<_type:string,_ref:string,_order:string,trait:{TRAITS},field:{TYPED}>>"
GLOSSES = "array<struct<_lang:string,text:array<string>>>"
EXAMPLES = f"array<struct<_source:string,form:{FORMS},translation:{TYPED},note:{TYPED}>>"
GRAMMATICAL_INFO = f"array<struct<_value:string,trait:{TRAITS}>>"
SENSE = (
    f"struct<_id:string,_order:string,`grammatical-info`:{GRAMMATICAL_INFO},gloss:{GLOSSES},"
    f"definition:{MULTI},example:{EXAMPLES},reversal:{TYPED},note:{TYPED},field:{TYPED},"
    f"trait:{TRAITS},relation:{RELS}>"
)
VARIANTS = f"array<struct<form:{FORMS},trait:{TRAITS}>>"
PRONUNCIATIONS = f"array<struct<form:{FORMS},field:{TYPED}>>"

ENTRY_FIELDS = (
    f"_id string, _guid string, _dateCreated string, _dateModified string, "
    f"`lexical-unit` {MULTI}, trait {TRAITS}, citation {MULTI}, note {TYPED}, field {TYPED}, "
    f"variant {VARIANTS}, relation {RELS}, pronunciation {PRONUNCIATIONS}, sense array<{SENSE}>"
)
# The same fields as one struct type, for building entries from flat rows.
ENTRY_STRUCT = (
    f"struct<_id:string,_guid:string,_dateCreated:string,_dateModified:string,`lexical-unit`:{MULTI},"
    f"trait:{TRAITS},citation:{MULTI},note:{TYPED},field:{TYPED},variant:{VARIANTS},relation:{RELS},"
    f"pronunciation:{PRONUNCIATIONS},sense:array<{SENSE}>>"
)
# Full entry, as parsed from one fragment.
ENTRY_DDL = ENTRY_FIELDS + ", _corrupt_record string"

# Only the root attributes: enough to validate a fragment and rank its versions.
HEAD_DDL = "_id string, _guid string, _dateCreated string, _dateModified string, _corrupt_record string"

# Relation payload of the flat tables: type, trait name to values, summary.
REL_DDL = "struct<type:string,traits:map<string,array<string>>,summary:string>"
REL_MAP_DDL = f"map<string,{REL_DDL}>"
TRAIT_PAIRS_DDL = "array<struct<name:string,value:string>>"

# Typed flat tables.
ENTRIES_COLUMNS = [
    "lexicon_id", "entry_id", "headword", "morph_type", "pronunciation", "variant_of",
    "other_forms", "note", "sense", "date", "date_modified",
]
SENSES_COLUMNS = ["lexicon_id", "entry_id", "sense_ord", "sense_id", "pos", "gloss", "def", "reverse", "note"]
SENSE_RECORD_DDL = (
    "struct<sense_id:string,pos:string,gloss:map<string,string>,def:map<string,string>,"
    "reverse:map<string,string>,note:map<string,string>>"
)


def ddl_type(ddl: str) -> T.DataType:
    """Parse a DDL type string such as ``map<string,string>`` into a Spark type."""
    return T._parse_datatype_string(ddl)


def entry_schema(*elements: str) -> T.StructType:
    """The schema of an entry with only these elements, such as ``relation`` or ``sense.gloss``; all of them if none is named."""
    full = ddl_type(ENTRY_DDL)
    if not elements:
        return full
    wanted: dict[str, set[str]] = {"_corrupt_record": {""}}
    for e in elements:
        name, _, child = e.partition(".")
        wanted.setdefault(name, set()).add(child)
    kept = []
    for f in full:
        if f.name in wanted and "" not in wanted[f.name]:
            children = [c for c in f.dataType.elementType if c.name in wanted[f.name]]
            f = T.StructField(f.name, T.ArrayType(T.StructType(children)))
        if f.name in wanted:
            kept.append(f)
    return T.StructType(kept)
