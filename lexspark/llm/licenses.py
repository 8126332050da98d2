"""Which licence each file of a tree is under.

Whole licence files, the comment that opens a file and paragraphs that speak of
licences or rights are compared with full licence texts and standard headers.
Relatives share most of their words, so a text must also name the licence that
it is taken for. Where none of them matches, single lines are compared with short notices. A
comparison is the cosine of sparse TF-IDF vectors, one row per word, so it is a
join on words. An SPDX-License-Identifier is taken at its word. Files named like
licence files speak for their directory. A file without a notice of its own
takes the licence of the nearest directory above it that has one.
"""

from __future__ import annotations

import math
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexspark.plans.workspace import stored

# Notices as files commonly carry them, by SPDX identifier. LicenseRef- marks the one without an own identifier.
TEMPLATES = {
    "AGPL-3.0-only": "This program is licensed under the GNU Affero General Public License, version 3",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License, CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0, Creative Commons Attribution NonCommercial 4.0 International License",
    "CC-BY-SA-4.0": "Creative Commons Attribution-ShareAlike 4.0 International Public License, CC BY-SA 4.0",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related rights to this work, CC0 1.0",
    "GPL-2.0-only": "This program is licensed under the GNU General Public License, version 2",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0-only": "This library is licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0",
    "LicenseRef-all-rights-reserved": "All rights reserved",
}
# Everybody who licenses a work may also say this, so it counts only where no licence is found.
RESERVED = "LicenseRef-all-rights-reserved"
TEXTS = Path(__file__).parent / "license_texts"
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}
as published by the Free Software Foundation, {version}.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details.

You should have received a copy of the GNU {name} along with this program. If not, see <https://www.gnu.org/licenses/>."""
GNU = {
    "AGPL-3.0": "Affero General Public License", "GPL-2.0": "General Public License", "GPL-3.0": "General Public License",
    "LGPL-2.0": "Library General Public License", "LGPL-2.1": "Lesser General Public License", "LGPL-3.0": "Lesser General Public License",
}
# Licences whose text differs little from another one's.
NEARLY = {"AGPL-3.0-only": "GPL-3.0-only", "BSD-4-Clause": "BSD-3-Clause", "LGPL-2.0-only": "LGPL-2.1-only"}
ADVERTISING = "all advertising materials mentioning features or use"
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}
SPDX = r"SPDX-License-Identifier:\s*(\(*[\w.+-]+\)*(?:\s+(?:AND|OR|WITH)\s+\(*[\w.+-]+\)*)*)"
# Comments and blank lines at the top of a file.
OPENING = r"""\A(?:\s*+(?:(?:#|//|--|;|%)[^\n]*+|/\*(?s:.*?)\*/|<!--(?s:.*?)-->|\"{3}(?s:.*?)\"{3}))++"""
# One or more lines without a letter or digit, such as the bare comment marks between paragraphs.
BREAK = r"\n(?:[^\p{L}\p{N}\n]*+\n)++"
NOTICE = r"(?i)\b(licen[cs]ed?|copyright|rights reserved|spdx)\b"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"
MIN_SCORE = 0.5
# Long English texts share many common words, so whole passages must agree more.
MIN_PASSAGE_SCORE = 0.85


def named_by(license: str, version: bool = False) -> str:
    """A pattern for the words, in lower case, of a text that names ``license``; with ``version`` its number must follow the name."""
    key = license.removesuffix("-only").removesuffix("-or-later")
    if key in GNU:
        number = key.split("-")[1].removesuffix(".0").replace(".", "[.]")
        return rf"\bgnu {GNU[key].lower()}\b" + rf" (?:version )?v?{number}(?: |$)" * version
    if license == "BSD-4-Clause":
        return ADVERTISING
    return f"^(?!.*{ADVERTISING})" if license.startswith("BSD-") else ""


def passage_templates() -> list[tuple[str, str, str]]:
    """``license, text, pattern`` of full licence texts, standard headers and the headers' first paragraphs (see ``named_by``)."""
    headers = list(HEADERS.items())
    for key, name in GNU.items():
        number = key.split("-")[1].removesuffix(".0")
        headers.append((f"{key}-only", GNU_HEADER.format(name=name, version=f"version {number} of the License")))
        headers.append((f"{key}-or-later", GNU_HEADER.format(name=name, version=f"either version {number} of the License, or (at your option) any later version")))
    headers += [(key, text.split("\n\n")[0]) for key, text in headers if "\n\n" in text]
    full = {p.stem: p.read_text(encoding="utf-8") for p in sorted(TEXTS.glob("*.txt"))}
    full |= {key: full[other] for key, other in NEARLY.items()}
    return [(key, text, named_by(key, True)) for key, text in full.items()] + [(key, text, named_by(key)) for key, text in headers]


def words(text: Column) -> Column:
    """Lower-case words and version numbers of a notice."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([a-z][a-z0-9-]*|[0-9]+(?:\.[0-9]+)*)"), 1)


def weighted(notices: DataFrame, idf: DataFrame, unseen: float) -> DataFrame:
    """``notice, word, weight`` of unit length per notice, from ``notice, line``; ``unseen`` is the idf of words that ``idf`` lacks."""
    counts = notices.select("notice", F.explode(words(F.col("line"))).alias("word")).groupBy("notice", "word").count()
    rows = counts.join(idf, "word", "left").withColumn("weight", F.col("count") * F.coalesce("idf", F.lit(unseen)))
    norms = rows.groupBy("notice").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return rows.join(norms, "notice").select("notice", "word", (F.col("weight") / F.col("norm")).alias("weight"))


def compare(notices: DataFrame, templates: list[tuple[str, str, str]], min_score: float, weigh_all: bool) -> DataFrame:
    """``notice, license, score`` of the best template for each of ``notices`` (``notice, line``, without repeats).

    A template is a licence, its text, and a pattern that the notice's words must match.
    Word weights count the texts that have a word: the templates, and with
    ``weigh_all`` the notices too. Equal scores go to the licence first in the alphabet.
    """
    rows = [(str(i), *template) for i, template in enumerate(templates)]
    known = notices.sparkSession.createDataFrame(rows, "notice string, license string, line string, pattern string")
    both = stored(notices.select("notice", F.lit(None).cast("string").alias("license"), "line").unionByName(known.drop("pattern")), "notices")
    counted = both if weigh_all else both.where("license is not null")
    total = counted.count() + 1.0
    seen = counted.select(F.explode(F.array_distinct(words(F.col("line")))).alias("word")).groupBy("word").count()
    idf = stored(seen.select("word", (F.log(F.lit(total) / F.col("count")) + 1).alias("idf")), "word-weights")
    unseen = math.log(total) + 1
    wanted = weighted(both.where("license is not null"), idf, unseen).join(F.broadcast(known.select("notice", "license")), "notice")
    wanted = wanted.select(F.col("notice").alias("template"), "license", "word", F.col("weight").alias("wanted"))
    # As many rows as the templates have words.
    pairs = weighted(both.where("license is null"), idf, unseen).join(F.broadcast(wanted), "word")
    scores = pairs.groupBy("notice", "template", "license").agg(F.sum(F.col("weight") * F.col("wanted")).alias("score")).where(F.col("score") >= min_score)
    said = both.where("license is null").select("notice", F.array_join(words(F.col("line")), " ").alias("said"))
    patterns = known.select(F.col("notice").alias("template"), "pattern")
    scores = scores.join(F.broadcast(patterns), "template").join(said, "notice").where(F.regexp("said", F.col("pattern")))
    best = scores.groupBy("notice").agg(F.min(F.struct((-F.round("score", 9)).alias("worse"), "license", "score")).alias("best"))
    return best.select("notice", "best.license", F.least("best.score", F.lit(1.0)).alias("score"))


def match_notices(lines: DataFrame, templates: dict[str, str] | None = None, min_score: float = MIN_SCORE) -> DataFrame:
    """``line, license, score`` for every distinct line whose cosine with some template is at least ``min_score``.

    Word weights count the distinct lines and the templates that have a word.
    Equal scores go to the licence first in the alphabet.
    """
    distinct = lines.select("line").distinct().select(F.col("line").alias("notice"), "line")
    known = [(key, text, named_by(key, True)) for key, text in sorted((TEMPLATES if templates is None else templates).items())]
    found = compare(distinct, known, min_score, True)
    return found.withColumnRenamed("notice", "line")


def match_passages(passages: DataFrame) -> DataFrame:
    """``path, license, score`` for every path of ``passages`` (``path, line``) with a licence text or standard header; the longest counts.

    Only the templates set the word weights, so the names in many copies of one licence don't outweigh its text.
    """
    keyed = passages.withColumn("notice", F.md5("line"))
    found = compare(keyed.select("notice", "line").dropDuplicates(["notice"]), passage_templates(), MIN_PASSAGE_SCORE, False)
    matched = keyed.select("path", "notice", (-F.length("line")).alias("shorter")).join(found, "notice")
    best = F.min(F.struct("shorter", (-F.round("score", 9)).alias("worse"), "license", "score")).alias("best")
    return matched.groupBy("path").agg(best).select("path", "best.license", "best.score")


def directory(path: Column) -> Column:
    """The path up to its last slash, '' for a file at the top."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def ancestors(folder: Column) -> Column:
    """The folder itself and every folder above it, down to ''."""
    steps = F.split(folder, "/")
    every = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    return F.array_distinct(F.concat(F.array(F.lit("")), every))


def scan_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text", templates: dict[str, str] | None = None, min_score: float = MIN_SCORE) -> DataFrame:
    """``path, license, score, found_in`` for every row of ``files``.

    ``found_in`` is the file itself where its own text has a notice, else the
    directory the licence comes from; all three are null where there is none.
    An SPDX identifier goes before whole passages, those before single lines,
    and a mere reservation of rights comes last. Of a file's passages the longest
    that matches counts, else the best match, then the licence first in the alphabet; the same holds for several
    licence files in one directory. Null
    texts have no notice, null paths no directory. Repeated rows stay.
    """
    rows = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    lines = F.filter(F.transform(F.split("text", r"\n"), lambda x: F.trim(x)), lambda x: x.rlike(NOTICE))
    named = F.coalesce(F.regexp_extract("path", "([^/]*)$", 1).rlike(LICENCE_FILE), F.lit(False))
    speaks = F.col("text").rlike(NOTICE)
    whole = F.array(F.when(named, F.col("text")), F.regexp_extract("text", OPENING, 0))
    passages = F.array_distinct(F.concat(whole, F.filter(F.split("text", BREAK), lambda x: x.rlike(NOTICE))))
    noted = rows.select("path", F.when(speaks, F.array_distinct(lines)).alias("lines"), F.when(named | speaks, passages).alias("passages"))
    noted = stored(noted, "noted-files")
    own = noted.where("lines is not null").select("path", F.explode("lines").alias("line"))
    said = own.select("path", F.regexp_extract("line", SPDX, 1).alias("license"), F.lit(1.0).alias("score")).where("license <> ''")
    alike = match_passages(noted.where("passages is not null").select("path", F.explode("passages").alias("line")).where("line <> ''"))
    short = own.join(match_notices(own, templates, min_score), "line").select("path", "license", "score")
    ranked = [df.withColumn("rank", F.lit(i)) for i, df in enumerate((said, alike, short))]
    matched = ranked[0].unionByName(ranked[1]).unionByName(ranked[2])
    matched = stored(matched.withColumn("rank", F.when(F.col("license") == RESERVED, 3).otherwise(F.col("rank"))), "matched-notices")
    best = F.min(F.struct("rank", (-F.round("score", 9)).alias("worse"), "license", "score")).alias("best")
    by_path = matched.where("path is not null").groupBy("path").agg(best).select("path", "best.rank", "best.license", "best.score")

    by_folder = by_path.where(named).groupBy(directory(F.col("path")).alias("folder")).agg(best).select("folder", "best.license", "best.score")
    folders = noted.where("path is not null").select(directory(F.col("path")).alias("own")).distinct()
    above = folders.select("own", F.explode(ancestors(F.col("own"))).alias("folder")).join(by_folder, "folder")
    nearest = above.groupBy("own").agg(F.max_by(F.struct("folder", "license", "score"), F.length("folder")).alias("up"))

    found = noted.select("path", directory(F.col("path")).alias("own")).join(by_path, "path", "left").join(nearest, "own", "left")
    return found.select(
        "path", F.coalesce("license", "up.license").alias("license"), F.coalesce("score", "up.score").alias("score"),
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("up.folder")).alias("found_in"),
    )
