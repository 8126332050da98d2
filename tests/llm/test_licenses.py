import math
import re
from collections import Counter

from lexspark.llm import licenses

SCHEMA = "path string, text string, license string"


def test_own_notices_and_inheritance(spark):
    # Made-up files.
    files = {
        "LICENSE": "MIT License\n\nReleased under the MIT License.",
        "a.py": "code without a notice",
        "lib/LICENSE.txt": "text\nLicensed under the Apache License, Version 2.0.",
        "lib/x/deep/b.py": "code",
        "lib/x/c.py": "code " * 20_000 + "\nThis work is licensed under the GNU General Public License, version 3.\nmore",
        "lib2/d.py": None,
        "lib2/NOTICE": "we talk about a driving licence here, and about many other things of no legal kind at all",
        "lib2/license_checker.py": "# All rights reserved.",
    }
    rows = [(p, t, "x") for p, t in files.items()] + [("a.py", files["a.py"], "x"), (None, "All rights reserved.", "x")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, SCHEMA).repartition(2)).collect()
    assert len(found) == len(rows)
    assert {r["path"]: (r["license"], r["found_in"]) for r in found if r["path"]} == {
        "LICENSE": ("MIT", "LICENSE"),
        "a.py": ("MIT", ""),
        "lib/LICENSE.txt": ("Apache-2.0", "lib/LICENSE.txt"),
        "lib/x/deep/b.py": ("Apache-2.0", "lib"),
        "lib/x/c.py": ("GPL-3.0-only", "lib/x/c.py"),
        "lib2/d.py": ("MIT", ""),
        "lib2/NOTICE": ("MIT", ""),
        "lib2/license_checker.py": ("LicenseRef-all-rights-reserved", "lib2/license_checker.py"),
    }


def test_whole_texts_headers_and_identifiers(spark):
    # Made-up files with real licence texts.
    full = {p.stem: p.read_text() for p in licenses.TEXTS.glob("*.txt")}
    gpl = licenses.GNU_HEADER.format(name="General Public License", version="either version 3 of the License, or (at your option) any later version")
    mit = full["MIT"][full["MIT"].index("Permission is") :]
    files = {f"{key}/LICENSE": (text, key) for key, text in full.items()} | {
        "mit/LICENSE": ("Copyright (c) 2019 Some Body\n\n" + mit, "MIT"),
        "mit/sub/a.py": ("code", "MIT"),
        "b.py": ("#!/bin/python\n" + "".join(f"# {x}\n" for x in gpl.split("\n")) + "\nimport os\n" * 500, "GPL-3.0-or-later"),
        "c.c": ("/* Frobnicates.\n\n" + gpl + "\n*/\nint main() {}\n", "GPL-3.0-or-later"),
        "d.c": ("// SPDX-License-Identifier: GPL-3.0-only\nint x;", "GPL-3.0-only"),
        "e.c": ("/* SPDX-License-Identifier: (MIT OR Apache-2.0) */", "(MIT OR Apache-2.0)"),
        "f.js": ("/*\n * Copyright Some Body.\n * All rights reserved.\n *\n * " + mit.replace("\n", "\n * ") + "\n */\nf()", "MIT"),
        "g.java": ("// All rights reserved.\n// " + licenses.HEADERS["Apache-2.0"].replace("\n", "\n// "), "Apache-2.0"),
    }
    found = licenses.scan_licenses(spark.createDataFrame([(p, t, "x") for p, (t, _) in files.items()], SCHEMA)).collect()
    assert {r["path"]: r["license"] for r in found} == {p: key for p, (_, key) in files.items()}


def test_relatives_of_a_licence_are_told_apart(spark):
    # Made-up files: real licence texts, changed to what their relatives say.
    full = {p.stem: p.read_text() for p in licenses.TEXTS.glob("*.txt")}
    header = lambda name, number: "/* " + licenses.GNU_HEADER.format(name=name, version=f"either version {number} of the License, or (at your option) any later version") + " */"
    renamed = lambda name: full["GPL-3.0-only"].replace("GNU GENERAL", f"GNU {name.upper()} GENERAL").replace("GNU General", f"GNU {name} General")
    clause = "3. All advertising materials mentioning features or use of this software must display an acknowledgement.\n\n"
    bsd = full["BSD-3-Clause"]
    neither = bsd.index("Neither the name")
    files = {
        "a/LICENSE": (renamed("Affero"), "AGPL-3.0-only"), "b.c": (header("Affero General Public License", 3), "AGPL-3.0-or-later"),
        "c.c": (header("Library General Public License", 2), "LGPL-2.0-or-later"), "d/LICENSE": (bsd[:neither] + clause + bsd[neither:], "BSD-4-Clause"),
        "e/LICENSE": (renamed("Grand"), None), "f.c": (header("Grand General Public License", 3), None), "g/LICENSE": (full["GPL-3.0-only"], "GPL-3.0-only"),
    }
    found = licenses.scan_licenses(spark.createDataFrame([(p, t, "x") for p, (t, _) in files.items()], SCHEMA)).collect()
    assert {r["path"]: r["license"] for r in found} == {p: key for p, (_, key) in files.items()}


def test_scores_are_tf_idf_cosines(spark):
    lines = ["Licensed under the Apache License, Version 2.0", "license of the house", "All rights reserved, all of them"]
    templates = {"A": "Licensed under the Apache License, Version 2.0", "B": "All rights reserved"}
    tokens = lambda t: re.findall(r"[a-z][a-z0-9-]*|[0-9]+(?:\.[0-9]+)*", t.lower())
    texts = [*lines, *templates.values()]
    weight = {w: math.log((len(texts) + 1) / sum(w in tokens(t) for t in texts)) + 1 for t in texts for w in tokens(t)}

    def cosine(a, b):
        a, b = ({w: n * weight[w] for w, n in Counter(tokens(t)).items()} for t in (a, b))
        norm = lambda v: math.sqrt(sum(x * x for x in v.values()))
        return sum(a[w] * b.get(w, 0) for w in a) / norm(a) / norm(b)

    found = licenses.match_notices(spark.createDataFrame([(t,) for t in lines], "line string"), templates, 0.01).collect()
    assert {r["line"] for r in found} == set(lines)
    for r in found:
        scores = {k: cosine(r["line"], t) for k, t in templates.items()}
        assert r["license"] == max(scores, key=scores.get) and abs(r["score"] - scores[r["license"]]) < 1e-9


def test_no_files(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], SCHEMA)).collect() == []
