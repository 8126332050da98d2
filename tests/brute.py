"""A plain-Python reading of the corpus tables, used as the expected answer in tests.

It parses each fragment with ``xml.etree`` and walks the tree with loops, an
implementation independent of the Spark jobs (which use ``from_xml`` and
column expressions). It is only fit for the small sample tables.
"""

from __future__ import annotations

import datetime as dt
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq


def load(folder, name, columns=None):
    return pq.read_table(f"{folder}/{name}.parquet", columns=columns).to_pylist()


def parse(xml):
    if xml.startswith("﻿"):
        xml = xml[1:]
    try:
        e = ET.fromstring(xml)
    except ET.ParseError:
        return None
    return e if e.tag == "entry" else None


def text(el):
    """All descendant text of an element, trimmed."""
    if el is None:
        return None
    return "".join(el.itertext()).strip()


def iso(v):
    if v is None:
        return None
    v = v.strip()
    try:
        if len(v) == 10:
            return dt.datetime.fromisoformat(v + "T00:00:00+00:00")
        t = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
        if t.tzinfo is None:
            t = t.replace(tzinfo=dt.timezone.utc)
        return t
    except ValueError:
        return None


def current(folder):
    """{(lexicon_id, entry_id): (record_id, element, n_versions, row)} for the chosen versions."""
    files = {f["file_id"]: f for f in load(folder, "lift_files")}
    best = {}
    counts = {}
    for r in load(folder, "lift_records"):
        e = parse(r["xml"])
        if e is None or not e.get("id"):
            continue
        key = (r["lexicon_id"], e.get("id"))
        counts[key] = counts.get(key, 0) + 1
        inst = iso(e.get("dateModified") if e.get("dateModified") is not None else e.get("dateCreated"))
        f = files.get(r["file_id"])
        exp = f["exported_at"] if f else None
        rank = (
            (inst is not None, inst.timestamp() if inst else 0),
            (exp is not None, exp.timestamp() if exp else 0),
            r["byte_offset"],
            r["record_id"],
        )
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r, e)
    return {k: (v[1]["record_id"], v[2], counts[k], v[1]) for k, v in best.items()}


def first(el, path):
    return el.find(path) if el is not None else None


def form_text(form):
    if form is None:
        return None
    ts = form.findall("text")
    if not ts:
        return None
    return "".join(text(t) for t in ts)


def headwords(cur):
    out = set()
    for (lex, eid), (_, e, _, _) in cur.items():
        f = first(first(e, "lexical-unit"), "form")
        out.add((lex, eid, form_text(f), f.get("lang") if f is not None else None))
    return out


def morph_types(cur):
    out = set()
    for (lex, eid), (_, e, _, _) in cur.items():
        v = None
        for t in e.findall("trait"):
            if t.get("name") == "morph-type":
                v = t.get("value")
                break
        out.add((lex, eid, v))
    return out


def owners(e):
    """(sense_ord, sense_id, element) for the entry and each of its senses."""
    yield None, None, e
    for i, s in enumerate(e.findall("sense")):
        yield i, s.get("id"), s


def relation_rows(cur):
    out = set()
    for (lex, eid), (_, e, _, _) in cur.items():
        for so, sid, o in owners(e):
            for i, r in enumerate(o.findall("relation")):
                summ = None
                for f in r.findall("field"):
                    if f.get("type") == "summary":
                        summ = form_text(f.find("form"))
                        break
                traits = tuple((t.get("name"), t.get("value")) for t in r.findall("trait"))
                out.add((lex, eid, so, sid, i, r.get("type"), r.get("ref") or None, r.get("order"), traits, summ))
    return out


def note_text(n):
    return ", ".join(form_text(f) or "" for f in n.findall("form"))


def note_rows(cur):
    out = set()
    for (lex, eid), (_, e, _, _) in cur.items():
        for so, sid, o in owners(e):
            for i, n in enumerate(o.findall("note")):
                out.add((lex, eid, so, sid, i, n.get("type") or "Note", note_text(n)))
    return out


def note_keys(notes):
    taken, keys = [], []
    for n in notes:
        base = n.get("type") if n.get("type") is not None else "Note"
        k = base
        j = 1
        while k in taken:
            k = f"{base}_{j}"
            j += 1
        taken.append(k)
        keys.append(k)
    return keys


def rel_keys(rels):
    keys, n = [], 0
    for r in rels:
        if r.get("ref"):
            keys.append(r.get("ref"))
        else:
            keys.append("null" if n == 0 else f"null_{n}")
            n += 1
    return keys


def payload(r):
    traits = {}
    for t in r.findall("trait"):
        if t.get("name") is not None:
            traits.setdefault(t.get("name"), []).append(t.get("value"))
    summ = None
    for f in r.findall("field"):
        if f.get("type") == "summary":
            summ = form_text(f.find("form"))
            break
    return (r.get("type"), tuple(sorted((k, tuple(v)) for k, v in traits.items())) or None, summ)


def variant_map(e):
    rels = e.findall("relation")
    m = {}
    for k, r in zip(rel_keys(rels), rels):
        m[k] = payload(r)
    return m or None


def freeze(m):
    if m is None:
        return None
    return tuple(sorted(m.items()))


def nonempty(v):
    return None if v == "" else v


def entries_table(cur):
    out = set()
    for (lex, eid), (_, e, _, _) in cur.items():
        hw = form_text(first(first(e, "lexical-unit"), "form"))
        mt = next((t.get("value") for t in e.findall("trait") if t.get("name") == "morph-type"), None)
        pr = form_text(first(first(e, "pronunciation"), "form"))
        other = {}
        for f in e.findall("field"):
            if f.get("type") is not None:
                other[f.get("type")] = form_text(f.find("form"))
        notes = e.findall("note")
        nm = {k: note_text(n) for k, n in zip(note_keys(notes), notes)}
        sids = tuple(s.get("id") for s in e.findall("sense")) or None
        out.add(
            (lex, eid, nonempty(hw), nonempty(mt), nonempty(pr), freeze(variant_map(e)), freeze(other or None),
             freeze(nm or None), sids, nonempty(e.get("dateCreated")), nonempty(e.get("dateModified")))
        )
    return out


def senses_table(cur):
    out = set()
    for (lex, eid), (_, e, _, _) in cur.items():
        for i, s in enumerate(e.findall("sense")):
            g = s.find("grammatical-info")
            gl = {}
            for x in s.findall("gloss"):
                if x.get("lang") is not None:
                    gl[x.get("lang")] = "; ".join(text(t) for t in x.findall("text"))
            de = {}
            for d in s.findall("definition"):
                for f in d.findall("form"):
                    if f.get("lang") is not None:
                        de[f.get("lang")] = form_text(f) or ""
            rv = {}
            for r in s.findall("reversal"):
                for f in r.findall("form"):
                    if f.get("lang") is not None:
                        rv[f.get("lang")] = form_text(f) or ""
            notes = s.findall("note")
            nm = {k: note_text(n) for k, n in zip(note_keys(notes), notes)}
            out.add((lex, eid, i, s.get("id"), g.get("value") if g is not None else None, freeze(gl or None),
                     freeze(de or None), freeze(rv or None), freeze(nm or None)))
    return out


def entry_backlinks(cur):
    back = {}
    for (lex, eid), (_, e, _, _) in cur.items():
        for k, v in (variant_map(e) or {}).items():
            if k != eid and (lex, k) in cur:
                back.setdefault((lex, k), {})[eid] = v
    return {(lex, eid, freeze(back.get((lex, eid)))) for (lex, eid) in cur}


def headword_variant_summary(cur):
    back = {}
    for (lex, eid), (_, e, _, _) in cur.items():
        for k in (variant_map(e) or {}):
            if k != eid:
                back.setdefault((lex, k), set()).add(eid)
    hw = {(r[0], r[1]): r[2] for r in headwords(cur)}
    out = set()
    for key in cur:
        ids = tuple(sorted(back.get(key, ()), key=lambda s: s.encode("utf-8")))
        out.add((key[0], key[1], hw[key], len(ids), ids))
    return out


def glosses(cur):
    out = set()
    for (lex, eid), (_, e, _, _) in cur.items():
        for i, s in enumerate(e.findall("sense")):
            for j, g in enumerate(s.findall("gloss")):
                out.add((lex, eid, i, s.get("id"), j, g.get("lang"), "; ".join(text(t) for t in g.findall("text"))))
    return out


def citation_forms(cur):
    out = set()
    for (lex, eid), (_, e, _, _) in cur.items():
        c = e.find("citation")
        if c is None:
            continue
        f = c.find("form")
        out.add((lex, eid, form_text(f), f.get("lang") if f is not None else None))
    return out


def pronunciations(cur):
    out = set()
    for (lex, eid), (_, e, _, _) in cur.items():
        for i, p in enumerate(e.findall("pronunciation")):
            f = p.find("form")
            fields = {}
            for fl in p.findall("field"):
                if fl.get("type") is not None:
                    fields[fl.get("type")] = form_text(fl.find("form"))
            out.add((lex, eid, i, f.get("lang") if f is not None else None, form_text(f), freeze(fields or None)))
    return out


def allomorphs(cur):
    out = set()
    for (lex, eid), (_, e, _, _) in cur.items():
        for i, v in enumerate(e.findall("variant")):
            f = v.find("form")
            out.add((lex, eid, i, f.get("lang") if f is not None else None, form_text(f)))
    return out


def custom_fields(cur):
    out = set()
    for (lex, eid), (_, e, _, _) in cur.items():
        for so, sid, o in owners(e):
            for i, fl in enumerate(o.findall("field")):
                forms = fl.findall("form")
                if not forms:
                    out.add((lex, eid, so, sid, i, None, fl.get("type"), None, None))
                for j, f in enumerate(forms):
                    out.add((lex, eid, so, sid, i, j, fl.get("type"), f.get("lang"), form_text(f)))
    return out


def parts_of_speech(cur):
    out = set()
    for (lex, eid), (_, e, _, _) in cur.items():
        for i, s in enumerate(e.findall("sense")):
            g = s.find("grammatical-info")
            traits = tuple((t.get("name"), t.get("value")) for t in g.findall("trait")) if g is not None else ()
            out.add((lex, eid, i, s.get("id"), g.get("value") if g is not None else None, traits))
    return out


def definitions(cur):
    out = set()
    for (lex, eid), (_, e, _, _) in cur.items():
        for i, s in enumerate(e.findall("sense")):
            for d, de in enumerate(s.findall("definition")):
                for j, f in enumerate(de.findall("form")):
                    out.add((lex, eid, i, s.get("id"), d, j, f.get("lang"), form_text(f)))
    return out


def reversals(cur):
    out = set()
    for (lex, eid), (_, e, _, _) in cur.items():
        for i, s in enumerate(e.findall("sense")):
            for r, rv in enumerate(s.findall("reversal")):
                for j, f in enumerate(rv.findall("form")):
                    out.add((lex, eid, i, s.get("id"), r, j, rv.get("type"), f.get("lang"), form_text(f)))
    return out


def examples(cur):
    out = set()
    for (lex, eid), (_, e, _, _) in cur.items():
        for i, s in enumerate(e.findall("sense")):
            for x, ex in enumerate(s.findall("example")):
                f = ex.find("form")
                tr = tuple(
                    (t.get("type"), tf.get("lang"), form_text(tf)) for t in ex.findall("translation") for tf in t.findall("form")
                )
                notes = tuple((n.get("type"), note_text(n)) for n in ex.findall("note"))
                out.add((lex, eid, i, s.get("id"), x, ex.get("source"), f.get("lang") if f is not None else None, form_text(f), tr, notes))
    return out


def sense_traits(cur):
    out = set()
    for (lex, eid), (_, e, _, _) in cur.items():
        for i, s in enumerate(e.findall("sense")):
            for j, t in enumerate(s.findall("trait")):
                out.add((lex, eid, i, s.get("id"), j, t.get("name"), t.get("value")))
    return out


def relation_traits(cur):
    out = set()
    for (lex, eid), (_, e, _, _) in cur.items():
        for so, _, o in owners(e):
            for i, r in enumerate(o.findall("relation")):
                vals = {}
                for t in r.findall("trait"):
                    vals.setdefault(t.get("name"), []).append(t.get("value"))
                for name, vs in vals.items():
                    out.add((lex, eid, so, i, name, tuple(vs)))
    return out


def number_notes(cur):
    out = set()
    for (lex, eid), (_, e, _, _) in cur.items():
        for so, _, o in owners(e):
            notes = o.findall("note")
            for i, (n, k) in enumerate(zip(notes, note_keys(notes))):
                out.add((lex, eid, so, i, n.get("type") or "Note", k))
    return out


def number_empty_refs(cur):
    out = set()
    for (lex, eid), (_, e, _, _) in cur.items():
        rels = e.findall("relation")
        for i, (r, k) in enumerate(zip(rels, rel_keys(rels))):
            out.add((lex, eid, i, r.get("ref") or None, k))
    return out


def fold_punctuation(cur):
    fold = str.maketrans({",": ";", '"': "'"})
    out = set()
    for (lex, eid), (_, e, _, _) in cur.items():
        for so, _, o in owners(e):
            for i, n in enumerate(o.findall("note")):
                txt = ", ".join((form_text(f) or "").translate(fold) for f in n.findall("form"))
                out.add((lex, eid, so, i, txt))
    return out


def sense_backlinks(cur):
    back = {}
    for (lex, eid), (_, e, _, _) in cur.items():
        for k, v in (variant_map(e) or {}).items():
            back.setdefault((lex, k), {})[eid] = v
    out = set()
    for (lex, eid), (_, e, _, _) in cur.items():
        for i, s in enumerate(e.findall("sense")):
            out.add((lex, eid, i, s.get("id"), freeze(back.get((lex, s.get("id"))))))
    return out


def most_cited_entries(cur, k=5):
    summary = headword_variant_summary(cur)
    by_lex = {}
    for lex, eid, hw, n, _ in summary:
        if n > 0:
            by_lex.setdefault(lex, []).append((-n, eid.encode("utf-8"), eid, hw, n))
    out = set()
    for lex, rows in by_lex.items():
        for rank, (_, _, eid, hw, n) in enumerate(sorted(rows)[:k], start=1):
            out.add((lex, rank, eid, hw, n))
    return out


def _senses(cur):
    for (lex, eid), (_, e, _, _) in cur.items():
        for i, s in enumerate(e.findall("sense")):
            yield lex, eid, i, s


def lexicon_stats(folder, cur):
    import collections

    files = load(folder, "lift_files")
    n_files = collections.Counter(f["lexicon_id"] for f in files)
    recs, bad = collections.Counter(), collections.Counter()
    for r in load(folder, "lift_records"):
        recs[r["lexicon_id"]] += 1
        if parse(r["xml"]) is None:
            bad[r["lexicon_id"]] += 1
    ents, sens, rels, gls = collections.Counter(), collections.Counter(), collections.Counter(), collections.Counter()
    for (lex, eid), (_, e, _, _) in cur.items():
        ents[lex] += 1
        for _, _, o in owners(e):
            rels[lex] += len(o.findall("relation"))
        for s in e.findall("sense"):
            sens[lex] += 1
            gls[lex] += len(s.findall("gloss"))
    return {(lx, n_files[lx], recs[lx], bad[lx], ents[lx], sens[lx], rels[lx], gls[lx]) for lx in n_files}


def pos_distribution(cur):
    n, ents = {}, {}
    for lex, eid, _, s in _senses(cur):
        g = s.find("grammatical-info")
        k = (lex, g.get("value") if g is not None else None)
        n[k] = n.get(k, 0) + 1
        ents.setdefault(k, set()).add(eid)
    return {(k[0], k[1], n[k], len(ents[k])) for k in n}


def semantic_domain_counts(cur):
    sens, ents = {}, {}
    for lex, eid, i, s in _senses(cur):
        for t in s.findall("trait"):
            if t.get("name") == "semantic-domain-ddp4":
                k = (lex, t.get("value"))
                sens.setdefault(k, set()).add((eid, i))
                ents.setdefault(k, set()).add(eid)
    return {(k[0], k[1], len(sens[k]), len(ents[k])) for k in sens}


def relation_type_counts(cur):
    ids, sids = {}, {}
    for (lex, eid), (_, e, _, _) in cur.items():
        ids.setdefault(lex, set()).add(eid)
        for s in e.findall("sense"):
            sids.setdefault(lex, set()).add(s.get("id"))
    c = {}
    for (lex, eid), (_, e, _, _) in cur.items():
        for so, _, o in owners(e):
            for r in o.findall("relation"):
                ref = r.get("ref") or None
                k = (lex, "entry" if so is None else "sense", r.get("type"))
                v = c.setdefault(k, [0, 0, 0, 0, 0])
                v[0] += 1
                if ref is None:
                    v[3] += 1
                elif ref in ids[lex]:
                    v[1] += 1
                elif ref in sids.get(lex, ()):
                    v[2] += 1
                else:
                    v[4] += 1
    return {(*k, *v) for k, v in c.items()}


def duplicate_fragments(folder):
    groups = {}
    for r in load(folder, "lift_records"):
        groups.setdefault((r["lexicon_id"], r["xml"]), []).append(r["record_id"])
    out = set()
    for (lex, xml), ids in groups.items():
        if len(ids) > 1:
            e = parse(xml)
            out.add((lex, e.get("id") if e is not None else None, len(ids), tuple(sorted(ids))))
    return out


def file_inventory(folder):
    by = {}
    for r in load(folder, "lift_records"):
        by.setdefault(r["file_id"], []).append(r)
    out = set()
    for f in load(folder, "lift_files"):
        rows = by.get(f["file_id"], [])
        ok = [parse(r["xml"]) for r in rows]
        ids = {e.get("id") for e in ok if e is not None and e.get("id") is not None}
        first = min(rows, key=lambda r: r["byte_offset"]) if rows else None
        out.add((
            f["file_id"], f["lexicon_id"], len(rows), sum(e is None for e in ok), len(ids),
            sum(len(r["xml"].encode("utf-8")) for r in rows), bool(first and first["xml"].startswith("﻿")),
        ))
    return out


def homograph_groups(cur):
    import unicodedata

    g = {}
    for lex, eid, hw, _ in headwords(cur):
        if hw is not None:
            g.setdefault((lex, unicodedata.normalize("NFC", hw)), []).append(eid)
    return {
        (k[0], k[1], len(v), tuple(sorted(v, key=lambda s: s.encode("utf-8")))) for k, v in g.items() if len(v) > 1
    }


def nfc_headword_report(cur):
    import unicodedata

    return {
        (lex, eid, hw, unicodedata.normalize("NFC", hw))
        for lex, eid, hw, _ in headwords(cur)
        if hw is not None and hw != unicodedata.normalize("NFC", hw)
    }


def _collapse_lower(t):
    import re

    return re.sub(r"\s+", " ", t.lower()).strip()


def reversal_index(cur):
    import unicodedata

    hw = {(r[0], r[1]): r[2] for r in headwords(cur)}
    sens, hws = {}, {}
    for lex, eid, i, s in _senses(cur):
        for rv in s.findall("reversal"):
            for f in rv.findall("form"):
                t = form_text(f)
                if f.get("lang") == "en" and t:
                    k = (lex, _collapse_lower(t))
                    sens.setdefault(k, set()).add((eid, i))
                    h = hw[(lex, eid)]
                    hws.setdefault(k, set())
                    if h is not None:
                        hws[k].add(unicodedata.normalize("NFC", h))
    return {(k[0], k[1], len(v), tuple(sorted(hws[k], key=lambda s: s.encode("utf-8")))) for k, v in sens.items()}


def gloss_concordance(cur):
    lexs, sens = {}, {}
    for lex, eid, i, s in _senses(cur):
        for g in s.findall("gloss"):
            t = "; ".join(text(x) for x in g.findall("text"))
            if g.get("lang") == "en" and t:
                k = _collapse_lower(t)
                lexs.setdefault(k, set()).add(lex)
                sens.setdefault(k, set()).add((lex, eid, i))
    return {(k, len(lexs[k]), len(sens[k])) for k in lexs}


def gloss_language_coverage(cur):
    total, have = {}, {}
    for lex, eid, i, s in _senses(cur):
        total[lex] = total.get(lex, 0) + 1
        for g in s.findall("gloss"):
            lang = g.get("lang")
            have.setdefault((lex, lang), set())
            if "; ".join(text(x) for x in g.findall("text")):
                have[(lex, lang)].add((eid, i))
    return {(k[0], k[1], len(v), total[k[0]], round(len(v) / total[k[0]], 9)) for k, v in have.items() if k[1] is not None}


def modification_activity_by_month(cur):
    c = {}
    for (lex, eid), (_, e, _, _) in cur.items():
        t = iso(e.get("dateModified"))
        m = t.astimezone(dt.timezone.utc).strftime("%Y-%m") if t is not None else None
        c[(lex, m)] = c.get((lex, m), 0) + 1
    return {(k[0], k[1], v) for k, v in c.items()}


def _cell(v, legacy, relation=False):
    """A nested sheet cell as Python values; None for empty, ``None`` or unparsable cells."""
    import ast
    import json

    if v is None or v.strip() == "":
        return None
    try:
        x = ast.literal_eval(v.strip()) if legacy else json.loads(v)
    except (ValueError, SyntaxError):
        return None
    if x is None:
        return None
    if isinstance(x, tuple):
        x = list(x)
    if relation and isinstance(x, dict):
        out = {}
        for k, r in x.items():
            if legacy:
                traits = {
                    n: [str(y) for y in val] if isinstance(val, (tuple, list)) else [str(val)]
                    for n, val in r.items()
                    if n not in ("type", "summary")
                }
            else:
                traits = r.get("traits") or {}
            out[k] = (r.get("type"), tuple(sorted((n, tuple(vs)) for n, vs in traits.items())) or None, r.get("summary"))
        return out
    return x


def _unguard(v):
    return v[1:] if v is not None and v.startswith(" =") else v


def sheet_entries(folder):
    """Typed entry sheet rows keyed by sheet_row_id."""
    out = {}
    for r in load(folder, "entry_sheet"):
        leg = "legacy" in r["sheet_file"]
        out[r["sheet_row_id"]] = dict(
            sheet_row_id=r["sheet_row_id"], lexicon_id=r["lexicon_id"], sheet_file=r["sheet_file"],
            headword=_unguard(r["headword"]), entry_id=_unguard(r["entry_id"]), morph_type=r["morph_type"],
            pronunciation=r["pronunciation"], variant_of=_cell(r["variant_of"], leg, True),
            other_forms=_cell(r["other_forms"], leg), note=_cell(r["note"], leg), sense=_cell(r["sense"], leg),
            date=r["date"], date_modified=r["date_modified"],
        )
    return out


def sheet_senses(folder):
    out = {}
    for r in load(folder, "sense_sheet"):
        leg = "legacy" in r["sheet_file"]
        out[r["sheet_row_id"]] = dict(
            sheet_row_id=r["sheet_row_id"], lexicon_id=r["lexicon_id"], sheet_file=r["sheet_file"], sense_id=r["sense_id"],
            pos=r["pos"], gloss=_cell(r["gloss"], leg), **{"def": _cell(r["def"], leg)}, reverse=_cell(r["reverse"], leg),
            note=_cell(r["note"], leg),
        )
    return out


def chosen_sheet_entries(folder):
    best = {}
    for r in sheet_entries(folder).values():
        if r["entry_id"] is None:
            continue
        t = iso(r["date_modified"])
        rank = ((t is not None, t.timestamp() if t else 0), r["sheet_row_id"])
        k = (r["lexicon_id"], r["entry_id"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return {k: v[1] for k, v in best.items()}


def chosen_sheet_senses(folder):
    best = {}
    for r in sheet_senses(folder).values():
        if r["sense_id"] is None:
            continue
        k = (r["lexicon_id"], r["sense_id"])
        if k not in best or r["sheet_row_id"] > best[k]["sheet_row_id"]:
            best[k] = r
    return best


def attach_senses(folder):
    senses = chosen_sheet_senses(folder)
    out = {}
    for (lex, eid), e in chosen_sheet_entries(folder).items():
        recs = [senses[(lex, s)] for s in (e["sense"] or []) if (lex, s) in senses]
        out[(lex, eid)] = recs or None
    return out


def orphan_sense_rows(folder):
    listed = {(lex, s) for (lex, _), e in chosen_sheet_entries(folder).items() for s in (e["sense"] or [])}
    return {
        (r["sheet_row_id"], lex, sid, r["sheet_file"]) for (lex, sid), r in chosen_sheet_senses(folder).items() if (lex, sid) not in listed
    }


def analysis_langs(folder):
    best = {}
    for f in load(folder, "lift_files"):
        k = f["lexicon_id"]
        rank = (f["exported_at"], f["file_id"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, f)
    return {k: (v[1]["analysis_langs"] or [None])[0] for k, v in best.items()}


def _note_type(key, keys):
    import re

    if key.startswith("Note"):
        return None
    m = re.match(r"^(.*)_\d+$", key, re.S)
    if m and m.group(1) != "" and m.group(1) in keys:
        return m.group(1)
    return key


def nest_notes(folder):
    langs = analysis_langs(folder)
    out = set()
    for (lex, eid), e in chosen_sheet_entries(folder).items():
        for k, v in (e["note"] or {}).items():
            out.add((lex, eid, k, _note_type(k, e["note"]), langs.get(lex) or "en", v))
    return out


def nest_relations(folder):
    import re

    out = set()
    for (lex, eid), e in chosen_sheet_entries(folder).items():
        for k, (typ, traits, summ) in (e["variant_of"] or {}).items():
            ref = "" if re.fullmatch(r"null(_\d+)?", k) else k
            pairs = tuple((n, v) for n, vs in (traits or ()) for v in vs)
            out.add((lex, eid, k, typ, ref, pairs, summ))
    return out


def nest_custom_fields(folder):
    langs = analysis_langs(folder)
    return {
        (lex, eid, k, langs.get(lex) or "en", v)
        for (lex, eid), e in chosen_sheet_entries(folder).items()
        for k, v in (e["other_forms"] or {}).items()
        if k != ""
    }


def merge_sheet_edits(folder, cur):
    xml = {(r[0], r[1]): r for r in entries_table(cur)}
    sheet = {}
    for r in load(folder, "entry_sheet"):
        if r["entry_id"] is None:
            continue
        eid = _unguard(r["entry_id"])
        t = iso(r["date_modified"])
        rank = ((t is not None, t.timestamp() if t else 0), r["sheet_row_id"])
        k = (r["lexicon_id"], eid)
        if k not in sheet or rank > sheet[k][0]:
            sheet[k] = (rank, r)
    out = set()
    for k in set(xml) | set(sheet):
        s = sheet.get(k, (None, None))[1]
        x = xml.get(k)
        st = iso(s["date_modified"] if s["date_modified"] is not None else s["date"]) if s else None
        xt = iso(x[10] if x[10] is not None else x[9]) if x else None
        if s is not None and (x is None or (st is not None and (xt is None or st > xt))):
            out.add((k[0], k[1], "sheet", _unguard(s["headword"]), s["morph_type"], s["date_modified"]))
        else:
            out.add((k[0], k[1], "xml", x[2], x[3], x[10]))
    return out


def semantic_domain_rollup(folder, cur, range_id="semantic-domain-ddp4"):
    def uses(s):
        return {t.get("value") for t in s.findall("trait") if t.get("name") == range_id and t.get("value") is not None}

    return range_rollup(folder, cur, range_id, uses)


def pos_rollup(folder, cur):
    def uses(s):
        g = s.find("grammatical-info")
        return {g.get("value")} if g is not None and g.get("value") is not None else set()

    return range_rollup(folder, cur, "grammatical-info", uses)


def range_rollup(folder, cur, range_id, uses):
    values = [r for r in load(folder, "range_values") if r["range_id"] == range_id]
    ids = {r["value_id"] for r in values}
    by_abbrev = {}
    for r in values:
        if r["abbrev"] is not None and r["abbrev"] not in ids:
            by_abbrev.setdefault(r["abbrev"], set()).add(r["value_id"])
    parents = {}
    for r in values:
        p = r["parent_id"]
        if p is not None:
            parents.setdefault(r["value_id"], set()).update({p} if p in ids else by_abbrev.get(p, set()))
    labels = {}
    for r in values:
        if r["label_en"] is not None:
            labels[r["value_id"]] = max(labels.get(r["value_id"], r["label_en"]), r["label_en"])

    def up(v):
        seen, todo = {v}, [v]
        while todo:
            for p in parents.get(todo.pop(), ()):
                if p not in seen:
                    seen.add(p)
                    todo.append(p)
        return seen

    direct, total, ents = {}, {}, {}
    for lex, eid, i, s in _senses(cur):
        doms = uses(s)
        for d in doms:
            direct[(lex, d)] = direct.get((lex, d), 0) + 1
        for a in set().union(*[up(d) for d in doms]) if doms else ():
            total[(lex, a)] = total.get((lex, a), 0) + 1
            ents.setdefault((lex, a), set()).add(eid)
    return {(k[0], k[1], labels.get(k[1]), direct.get(k, 0), n, len(ents[k])) for k, n in total.items()}


def unused_range_values(folder, cur):
    used = set()
    for (lex, eid), (_, e, _, _) in cur.items():
        for t in e.findall("trait"):
            if t.get("name") == "morph-type":
                used.add(("morph-type", t.get("value")))
        owners_ = [e] + e.findall("sense")
        for o in owners_:
            for n in o.findall("note"):
                used.add(("note-type", n.get("type")))
            for r in o.findall("relation"):
                for t in r.findall("trait"):
                    if t.get("name") in ("variant-type", "complex-form-type"):
                        used.add((t.get("name"), t.get("value")))
        for s in e.findall("sense"):
            g = s.find("grammatical-info")
            if g is not None:
                used.add(("grammatical-info", g.get("value")))
            for t in s.findall("trait"):
                if t.get("name") in ("semantic-domain-ddp4", "usage-type"):
                    used.add((t.get("name"), t.get("value")))
    ranges = {"morph-type", "grammatical-info", "variant-type", "complex-form-type", "semantic-domain-ddp4", "usage-type", "note-type"}
    return {
        (r["range_id"], r["value_id"], r["label_en"])
        for r in load(folder, "range_values")
        if r["range_id"] in ranges and (r["range_id"], r["value_id"]) not in used
    }


def date_anomalies(cur):
    """{(lexicon_id, entry_id, issue)}; details are free text and left out."""
    out = set()
    for (lex, eid), (_, e, _, _) in cur.items():
        c, m = e.get("dateCreated"), e.get("dateModified")
        pc, pm = c not in (None, ""), m not in (None, "")
        ic, im = (iso(c) if pc else None), (iso(m) if pm else None)
        if not pc:
            out.add((lex, eid, "missing_created"))
        if not pm:
            out.add((lex, eid, "missing_modified"))
        if (pc and ic is None) or (pm and im is None):
            out.add((lex, eid, "unparsable"))
        if (pc and ic is not None and len(c.strip()) == 10) or (pm and im is not None and len(m.strip()) == 10):
            out.add((lex, eid, "date_only"))
        if ic is not None and im is not None and im < ic:
            out.add((lex, eid, "modified_before_created"))
    return out


def entry_version_history(folder):
    """{(lexicon_id, entry_id, version_no, record_id, date_modified, exported_at, is_current)}."""
    files = {f["file_id"]: f for f in load(folder, "lift_files")}
    groups = {}
    for r in load(folder, "lift_records"):
        e = parse(r["xml"])
        if e is None or not e.get("id"):
            continue
        key = (r["lexicon_id"], e.get("id"))
        reps = groups.setdefault(key, {})
        if r["xml"] not in reps or r["record_id"] < reps[r["xml"]][0]["record_id"]:
            reps[r["xml"]] = (r, e)
    out = set()
    for (lex, eid), reps in groups.items():
        ranked = []
        for r, e in reps.values():
            inst = iso(e.get("dateModified") if e.get("dateModified") is not None else e.get("dateCreated"))
            f = files.get(r["file_id"])
            exp = f["exported_at"] if f else None
            rank = ((inst is not None, inst.timestamp() if inst else 0), (exp is not None, exp.timestamp() if exp else 0), r["byte_offset"], r["record_id"])
            ranked.append((rank, r, e, exp))
        ranked.sort(key=lambda x: x[0])
        for i, (_, r, e, exp) in enumerate(ranked, start=1):
            exp_n = exp.astimezone(dt.timezone.utc).replace(tzinfo=None) if exp is not None else None
            out.add((lex, eid, i, r["record_id"], e.get("dateModified"), exp_n, i == len(ranked)))
    return out


def sheet_vs_xml_diff(folder, cur):
    sheet_lexicons = {r["lexicon_id"] for r in load(folder, "entry_sheet")}
    xml = {(r[0], r[1]): r for r in entries_table(cur) if r[0] in sheet_lexicons}
    sheet = chosen_sheet_entries(folder)
    names = ["headword", "morph_type", "pronunciation", "note", "other_forms", "sense", "date_modified"]
    out = set()
    for k in set(xml) | set(sheet):
        if k not in xml:
            out.add((k[0], k[1], "only_sheet", ()))
            continue
        if k not in sheet:
            out.add((k[0], k[1], "only_xml", ()))
            continue
        x, s = xml[k], sheet[k]
        xv = dict(zip(names, [x[2], x[3], x[4], x[7], x[6], x[8], x[10]]))
        sv = dict(
            headword=s["headword"], morph_type=s["morph_type"], pronunciation=s["pronunciation"], note=freeze(s["note"]),
            other_forms=freeze(s["other_forms"]), sense=tuple(s["sense"]) if s["sense"] is not None else None,
            date_modified=s["date_modified"],
        )
        changed = tuple(n for n in names if xv[n] != sv[n])
        if changed:
            out.add((k[0], k[1], "changed", changed))
    return out


def nullify_empty(folder):
    def nul(v):
        return None if v == "" or v == {} or v == [] else v

    out = set()
    for r in sheet_entries(folder).values():
        out.add((
            r["sheet_row_id"], nul(r["headword"]), nul(r["entry_id"]), nul(r["morph_type"]), nul(r["pronunciation"]),
            freeze(nul(r["other_forms"])), freeze(nul(r["note"])), tuple(r["sense"]) if nul(r["sense"]) is not None else None,
            nul(r["date"]), nul(r["date_modified"]),
        ))
    return out


def legacy_cells(folder, table, cells):
    """{sheet_row_id: {cell: python value as JSON would hold it}} for legacy rows."""
    import ast

    def plain(v):
        if isinstance(v, (tuple, list)):
            return [plain(x) for x in v]
        if isinstance(v, dict):
            return {k: plain(x) for k, x in v.items()}
        return v

    out = {}
    for r in load(folder, table):
        if "legacy" not in r["sheet_file"]:
            continue
        row = {}
        for c in cells:
            v = r[c]
            x = None if v is None or v.strip() == "" else ast.literal_eval(v.strip())
            if c == "variant_of" and isinstance(x, dict):
                x = {
                    k: {
                        "type": rel.get("type"),
                        "traits": {n: [str(y) for y in val] if isinstance(val, (tuple, list)) else [str(val)] for n, val in rel.items() if n not in ("type", "summary")},
                        "summary": rel.get("summary"),
                    }
                    for k, rel in x.items()
                }
            row[c] = plain(x)
        out[r["sheet_row_id"]] = row
    return out


def nest_senses(folder):
    out = set()
    for (lex, eid), recs in attach_senses(folder).items():
        for i, s in enumerate(recs or []):
            def pairs(m):
                return None if m is None else tuple(sorted(m.items()))

            notes = None if s["note"] is None else tuple((_note_type(k, s["note"]), s["note"][k]) for k in sorted(s["note"]))
            out.add((lex, eid, i, s["sense_id"], s["pos"], pairs(s["gloss"]), pairs(s["def"]), pairs(s["reverse"]), notes))
    return out


def relation_reciprocity(cur, types=("Compare", "synonym")):
    rows = [r for r in relation_rows(cur) if r[5] in types and r[6] is not None]
    ids = {}
    for (lex, eid), (_, e, _, _) in cur.items():
        ids.setdefault(lex, set()).add(eid)
        ids[lex].update(s.get("id") for s in e.findall("sense") if s.get("id") is not None)
    edges = {(r[0], r[5], r[3] if r[3] is not None else r[1], r[6]) for r in rows}
    out = set()
    for lex, eid, so, sid, i, typ, ref, _, _, _ in rows:
        owner = sid if sid is not None else eid
        if owner == ref or (lex, typ, ref, owner) in edges or ref not in ids.get(lex, ()):
            continue
        out.add((lex, eid, so, sid, i, typ, ref))
    return out


def header_range_catalog(folder):
    out = set()
    for f in load(folder, "lift_files"):
        if f["header_xml"] is None:
            continue
        h = ET.fromstring(f["header_xml"])
        for i, r in enumerate(x for rs in h.findall("ranges") for x in rs.findall("range")):
            out.add((f["file_id"], f["lexicon_id"], "range", i, (r.get("id") or "").strip() if r.get("id") is not None else None, r.get("href")))
        for i, fl in enumerate(x for fs in h.findall("fields") for x in fs.findall("field")):
            form = fl.find("form")
            detail = None if form is None or form.find("text") is None else "".join("".join(t.itertext()) for t in form.findall("text")).strip()
            out.add((f["file_id"], f["lexicon_id"], "field", i, fl.get("tag"), detail))
    return out


def entry_search_by_gloss(cur, word):
    import re
    import unicodedata

    def fold(t):
        return unicodedata.normalize("NFC", unicodedata.normalize("NFC", t).casefold())

    pat = re.compile(r"(?<![^\W_])" + re.escape(fold(word)) + r"(?![^\W_])", re.S)
    hw = {(r[0], r[1]): r[2] for r in headwords(cur)}
    out = set()
    for lex, eid, i, s in _senses(cur):
        for g in s.findall("gloss"):
            t = "; ".join(text(x) for x in g.findall("text"))
            if pat.search(fold(t)):
                out.add((lex, eid, i, hw[(lex, eid)], t, g.get("lang")))
                break
    return out


def gloss_word_counts(cur):
    import re

    c = {}
    for lex, eid, i, s in _senses(cur):
        for g in s.findall("gloss"):
            if g.get("lang") == "en":
                for w in re.split(r"[^\w]|_", "; ".join(text(x) for x in g.findall("text")).lower()):
                    if w:
                        c[w] = c.get(w, 0) + 1
    return c


def fragment_sizes(folder):
    by = {}
    for r in load(folder, "lift_records"):
        by.setdefault(r["lexicon_id"], []).append(len(r["xml"].encode("utf-8")))
    return {k: sorted(v) for k, v in by.items()}


def nest_entries(folder):
    files = {}
    for f in load(folder, "lift_files"):
        k = f["lexicon_id"]
        if k not in files or (f["exported_at"], f["file_id"]) > (files[k]["exported_at"], files[k]["file_id"]):
            files[k] = f
    attached = attach_senses(folder)
    out = set()
    for (lex, eid), e in chosen_sheet_entries(folder).items():
        doc = files[lex]["doc_lang"] if lex in files else "und"
        guid = eid.split("_", 1)[1] if "_" in eid else ""
        out.add((
            lex, eid, guid, e["date"], e["date_modified"] if e["date_modified"] is not None else e["date"], e["headword"],
            doc if e["headword"] is not None else None, e["morph_type"], e["pronunciation"], len(attached[(lex, eid)] or []),
            len(e["variant_of"] or {}), len(e["note"] or {}), len([k for k in (e["other_forms"] or {}) if k != ""]),
        ))
    return out


def export_changes(folder):
    files = {f["file_id"]: f for f in load(folder, "lift_files")}
    times = {}
    for f in files.values():
        lo, hi = times.get(f["lexicon_id"], (f["exported_at"], f["exported_at"]))
        times[f["lexicon_id"]] = (min(lo, f["exported_at"]), max(hi, f["exported_at"]))
    best = {}
    for r in load(folder, "lift_records"):
        t = times.get(r["lexicon_id"])
        if t is None or t[0] == t[1]:
            continue
        e = parse(r["xml"])
        if e is None or not e.get("id"):
            continue
        f = files.get(r["file_id"])
        exp = f["exported_at"] if f else None
        side = "new" if exp == t[1] else "old"
        inst = iso(e.get("dateModified") if e.get("dateModified") is not None else e.get("dateCreated"))
        rank = ((inst is not None, inst.timestamp() if inst else 0), (exp is not None, exp.timestamp() if exp else 0), r["byte_offset"], r["record_id"])
        k = (r["lexicon_id"], e.get("id"), side)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, e)

    def forms(el):
        return tuple((f.get("lang"), tuple(text(t) for t in f.findall("text"))) for f in el.findall("form"))

    def prints(e):
        morph = next((t.get("value") for t in e.findall("trait") if t.get("name") == "morph-type"), None)
        return [
            form_text(first(first(e, "lexical-unit"), "form")),
            morph,
            tuple(s.get("id") for s in e.findall("sense")),
            tuple(tuple((g.get("lang"), "; ".join(text(t) for t in g.findall("text"))) for g in s.findall("gloss")) for s in e.findall("sense")),
            tuple((n.get("type"), forms(n)) for n in e.findall("note")),
            tuple(
                (r.get("type"), r.get("ref"), r.get("order"), tuple((t.get("name"), t.get("value")) for t in r.findall("trait")),
                 tuple((f.get("type"), forms(f)) for f in r.findall("field")))
                for r in e.findall("relation")
            ),
            e.get("dateModified"),
            *(tuple(tree(c) for c in e.findall(tag)) for tag in entry_parts.values()),
            *(tuple(tuple(tree(c) for c in s.findall(tag)) for s in e.findall("sense")) for tag in sense_parts.values()),
        ]

    entry_parts = {
        "lexical_unit": "lexical-unit", "citation": "citation", "traits": "trait", "custom_fields": "field",
        "allomorphs": "variant", "pronunciations": "pronunciation",
    }
    sense_parts = {
        "parts_of_speech": "grammatical-info", "definitions": "definition", "examples": "example", "reversals": "reversal",
        "sense_notes": "note", "sense_fields": "field", "sense_traits": "trait", "sense_relations": "relation",
    }

    def tree(el):
        return text(el) if el.tag == "text" else (el.tag, sorted(el.attrib.items()), [tree(c) for c in el])

    names = ["headword", "morph_type", "senses", "glosses", "notes", "relations", "date_modified", *entry_parts, *sense_parts]
    out = set()
    for (lex, eid, side), (_, e) in best.items():
        if side != "new":
            continue
        old = best.get((lex, eid, "old"))
        if old is None:
            out.add((lex, eid, "added", ()))
            continue
        changed = tuple(n for n, a, b in zip(names, prints(e), prints(old[1])) if a != b)
        out.add((lex, eid, "changed" if changed else "unchanged", changed))
    return out
