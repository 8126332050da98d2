"""Putting the values of flat table rows into the XML of one entry.

Only elements behind changed values are touched. Markup, examples, other
languages and everything else that the flat tables don't show stay as they are.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections.abc import Callable, Iterable

# Characters that XML 1.0 can't hold.
NOT_XML = re.compile("[^\t\n\r\x20-퟿-�\U00010000-\U0010ffff]")


def _texts(holder: ET.Element | None, between: str = "") -> str | None:
    return None if holder is None else between.join("".join(t.itertext()).strip() for t in holder.findall("text"))


def _alike(a: str | None, b: str | None) -> bool:
    return (a or "").strip() == (b or "").strip()


def _write(holder: ET.Element, value: str | None) -> None:
    """One text child with ``value``, in place of all there are."""
    old = holder.findall("text")
    at = list(holder).index(old[0]) if old else 0
    for t in old:
        holder.remove(t)
    new = ET.Element("text")
    new.text = NOT_XML.sub("", value or "")
    holder.insert(at, new)


def _add(parent: ET.Element, tag: str, attributes: dict[str, str | None] | None = None, lang: str | None = None, value: str | None = None) -> ET.Element:
    """A new last child; with ``lang``, it gets a form in that language."""
    child = ET.SubElement(parent, tag, {k: NOT_XML.sub("", v) for k, v in (attributes or {}).items() if v is not None})
    if lang is not None:
        _write(_add(child, "form", {"lang": lang}), value)
    return child


def _set(element: ET.Element, attribute: str, value: str | None) -> None:
    if value is None:
        element.attrib.pop(attribute, None)
    elif not _alike(element.get(attribute), value):
        element.set(attribute, NOT_XML.sub("", value))


def _merge(items: Iterable[tuple], wanted: dict | None, change: Callable, add: Callable, remove: Callable, same: Callable = _alike) -> None:
    """Bring ``(key, value, element)`` items to the ``wanted`` map; of a repeated key the last item counts, one without key isn't shown."""
    items, wanted = [i for i in items if i[0] is not None], wanted or {}
    last = {key: (value, element) for key, value, element in items}
    for key, _, element in items:
        if key not in wanted:
            remove(element)
    for key, value in wanted.items():
        if key not in last:
            add(key, value)
        elif not same(last[key][0], value):
            change(last[key][1], value)


def _first_text(entry: ET.Element, tag: str, value: str | None, lang: str) -> None:
    """Set the text of the first form of the first ``tag`` element."""
    element = entry.find(tag)
    form = None if element is None else element.find("form")
    if _alike(_texts(form), value):
        return
    if element is None:
        _add(entry, tag, lang=lang, value=value)
    else:
        _write(_add(element, "form", {"lang": lang}) if form is None else form, value)


def note_key(base: str, taken: Iterable[str]) -> str:
    """``base`` if it is free, else the first free one of ``base_1``, ``base_2``, ..."""
    n, key = 0, base
    while key in taken:
        n += 1
        key = f"{base}_{n}"
    return key


def _notes(owner: ET.Element, wanted: dict[str, str] | None, lang: str) -> None:
    found: dict[str, ET.Element] = {}
    for note in owner.findall("note"):
        found[note_key(note.get("type", "Note"), found)] = note

    def change(note: ET.Element, value: str) -> None:
        forms = note.findall("form") or [_add(note, "form", {"lang": lang})]
        _write(forms[0], value)
        for form in forms[1:]:
            note.remove(form)

    def add(key: str, value: str) -> None:
        base = re.fullmatch(r"(.*)_\d+", key, re.DOTALL)
        kind = None if key.startswith("Note") else base[1] if base and base[1] in wanted else key
        _add(owner, "note", {"type": kind}, lang, value)

    joined = lambda note: ", ".join(_texts(f) for f in note.findall("form"))
    _merge([(key, joined(note), note) for key, note in found.items()], wanted, change, add, owner.remove)


def _traits(relation: ET.Element) -> dict[str, list[str | None]]:
    found: dict[str, list[str | None]] = {}
    for t in relation.findall("trait"):
        if t.get("name") is not None:
            found.setdefault(t.get("name"), []).append(t.get("value"))
    return found


def _relations(entry: ET.Element, wanted: dict[str, dict] | None, lang: str) -> None:
    summary = lambda r: next((f for f in r.findall("field") if f.get("type") == "summary"), None)
    text = lambda r: None if summary(r) is None else _texts(summary(r).find("form"))
    items, empty = [], 0
    for r in entry.findall("relation"):
        key = r.get("ref") or ("null" if empty == 0 else f"null_{empty}")
        empty += not r.get("ref")
        items.append((key, {"type": r.get("type"), "traits": _traits(r), "summary": text(r)}, r))

    def same(a: dict, b: dict) -> bool:
        return _alike(a["type"], b["type"]) and a["traits"] == (b["traits"] or {}) and _alike(a["summary"], b["summary"])

    def change(r: ET.Element, new: dict) -> None:
        _set(r, "type", new["type"])
        old, traits = _traits(r), new["traits"] or {}
        for t in r.findall("trait"):
            if t.get("name") is not None and old[t.get("name")] != traits.get(t.get("name")):
                r.remove(t)
        for name, values in traits.items():
            if old.get(name) != values:
                for value in values or []:
                    _add(r, "trait", {"name": name, "value": value})
        if _alike(text(r), new["summary"]):
            return
        if new["summary"] is None:
            for f in [f for f in r.findall("field") if f.get("type") == "summary"]:
                r.remove(f)
        elif summary(r) is None:
            _add(r, "field", {"type": "summary"}, lang, new["summary"])
        else:
            form = summary(r).find("form")
            _write(_add(summary(r), "form", {"lang": lang}) if form is None else form, new["summary"])

    def add(key: str, new: dict) -> None:
        change(_add(entry, "relation", {"ref": "" if re.fullmatch(r"null(_\d+)?", key) else key}), new)

    _merge(items, wanted, change, add, entry.remove, same)


def _forms(owner: ET.Element, tag: str, wanted: dict[str, str] | None, kind: Callable[[str], dict]) -> None:
    """The forms of all ``tag`` elements of a sense, by language."""
    parent = {form: element for element in owner.findall(tag) for form in element.findall("form")}

    def remove(form: ET.Element) -> None:
        parent[form].remove(form)
        if not len(parent[form]):
            owner.remove(parent[form])

    _merge([(f.get("lang"), _texts(f), f) for f in parent], wanted, _write, lambda lang, value: _add(owner, tag, kind(lang), lang, value), remove)


def _edit_sense(sense: ET.Element, row: dict, lang: str) -> None:
    bad = row["_bad"] or []
    info = sense.findall("grammatical-info")
    if row["pos"] is None:
        for g in info:
            sense.remove(g)
    elif info:
        _set(info[0], "value", row["pos"])
    else:
        _add(sense, "grammatical-info", {"value": row["pos"]})
    if "gloss" not in bad:
        glosses = [(g.get("lang"), _texts(g, "; "), g) for g in sense.findall("gloss")]
        _merge(glosses, row["gloss"], _write, lambda lang, value: _write(_add(sense, "gloss", {"lang": lang}), value), sense.remove)
    if "def" not in bad:
        _definitions(sense, row["def"])
    if "reverse" not in bad:
        _forms(sense, "reversal", row["reverse"], lambda lang: {"type": lang})
    if "note" not in bad:
        _notes(sense, row["note"], lang)


def _definitions(sense: ET.Element, wanted: dict[str, str] | None) -> None:
    """A sense has one definition, so new languages join the one that is there."""
    known = {f.get("lang") for d in sense.findall("definition") for f in d.findall("form")}
    own = sense.find("definition")
    _forms(sense, "definition", {k: v for k, v in (wanted or {}).items() if k in known}, lambda lang: {})
    new = {k: v for k, v in (wanted or {}).items() if k not in known}
    if new:
        home = own if own is not None and own in list(sense) else _add(sense, "definition")
        for lang, value in new.items():
            _write(_add(home, "form", {"lang": lang}), value)


def _senses(entry: ET.Element, listed: list[dict], lang: str) -> list[ET.Element]:
    """Bring the senses to the listed ones, in their order; returns those that go."""
    own = entry.findall("sense")
    at = list(entry).index(own[0]) if own else len(entry)
    left = list(own)
    for sense in own:
        entry.remove(sense)
    for item in listed:
        sense = next((s for s in left if s.get("id") == item["sense_id"]), None)
        if sense is not None:
            left.remove(sense)
        elif item["row"] is None:
            continue
        else:
            sense = ET.Element("sense", {"id": NOT_XML.sub("", item["sense_id"])})
        if item["row"] is not None:
            _edit_sense(sense, item["row"], lang)
        entry.insert(at, sense)
        at += 1
    return left


def edit_entry(xml: str, row: dict, senses: list[dict] | None, doc_lang: str, lang: str) -> tuple[str, list[str]]:
    """The entry with the values of its flat ``row`` and of its listed ``senses``, and the senses that it loses.

    A missing value removes what is there. Cells named in ``_bad`` change nothing.
    ``senses`` holds ``sense_id`` and ``row`` (null if the sense has none) in order.
    """
    entry = ET.fromstring(xml, ET.XMLParser(target=ET.TreeBuilder(insert_comments=True)))
    bad = row["_bad"] or []
    _set(entry, "dateCreated", row["date"])
    _set(entry, "dateModified", row["date_modified"])
    _first_text(entry, "lexical-unit", row["headword"], doc_lang)
    _first_text(entry, "pronunciation", row["pronunciation"], doc_lang)
    morph = [t for t in entry.findall("trait") if t.get("name") == "morph-type"]
    if row["morph_type"] is None:
        for t in morph:
            entry.remove(t)
    elif morph:
        _set(morph[0], "value", row["morph_type"])
    else:
        _add(entry, "trait", {"name": "morph-type", "value": row["morph_type"]})
    if "other_forms" not in bad:
        write = lambda f, value: _write(_add(f, "form", {"lang": lang}) if f.find("form") is None else f.find("form"), value)
        fields = [(f.get("type"), _texts(f.find("form")), f) for f in entry.findall("field")]
        _merge(fields, row["other_forms"], write, lambda kind, value: _add(entry, "field", {"type": kind}, lang, value), entry.remove)
    if "note" not in bad:
        _notes(entry, row["note"], lang)
    if "variant_of" not in bad:
        _relations(entry, row["variant_of"], lang)
    gone = [] if "sense" in bad else _senses(entry, senses or [], lang)
    for element in (entry, *gone):
        element.tail = None
    return ET.tostring(entry, "unicode"), [ET.tostring(s, "unicode") for s in gone]


def merge_entries(entries: list[str], own_ids: list[str] | None, new_refs: dict[str, str]) -> str:
    """The first entry with the senses, notes, fields, allomorphs and relations of the others after its own.

    References follow ``new_refs``; those to the merged entries' ``own_ids`` go.
    """
    first, *others = (ET.fromstring(e, ET.XMLParser(target=ET.TreeBuilder(insert_comments=True))) for e in entries)
    for other in others:
        first.extend(child for child in other if child.tag in ("sense", "note", "field", "variant", "relation"))
    for owner in (first, *first.findall("sense")):
        for relation in owner.findall("relation"):
            ref = relation.get("ref")
            if ref in (own_ids or ()):
                owner.remove(relation)
            elif ref in new_refs:
                relation.set("ref", new_refs[ref])
    first.tail = None
    return ET.tostring(first, "unicode")
