"""Recognise licence texts and notices by digests of their canonical form.

Everything here is a column expression or a join, so scans run without Python
workers.
"""

from __future__ import annotations

import json
from importlib.resources import files
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Names under which licences are granted.
NAMES = {
    "MIT": ["MIT License", "MIT", "Expat License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GNU GPL version 2", "GPL v2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU GPL version 3", "GPL v3"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "GNU LGPL version 3", "LGPL v3"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "GNU AGPL version 3", "AGPL v3"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
}
CC_TERMS = {"": "", "-SA": "-ShareAlike", "-NC": "-NonCommercial", "-ND": "-NoDerivatives", "-NC-SA": "-NonCommercial-ShareAlike", "-NC-ND": "-NonCommercial-NoDerivatives"}
CC_VERSIONS = ("3.0", "4.0")

# Sentences that grant them.
NOTICES = (
    "{}", "Licensed under {}", "Released under {}", "Distributed under {}", "Available under {}",
    "This work is licensed under {}", "This text is licensed under {}", "This software is released under {}",
)

# Short whole licence texts; the folder license_texts holds longer ones.
TEXTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:\n\n"
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
        "the Software.\n\n"
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
        "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
        "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
        "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS "
        "IN THE SOFTWARE."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.\n\n"
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING '
        "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
        "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
        "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE "
        "USE OR PERFORMANCE OF THIS SOFTWARE."
    ),
}

# Spellings that count as the same, on lower-case text; lines may break within them.
EQUIVALENTS = (
    (r"licence", "license"),
    (r"licensor", "licenser"),
    (r"sub(?:-\s*|\s+)license", "sublicense"),
    (r"non(?:-\s*|\s+)(commercial|infringement)", "non$1"),
    (r"\band/\s*or\b", "or"),
    (r"\b(?:version\s+|v\.?\s?)(?=[0-9])", ""),
    (r"\bthe\b", ""),
    (r"(?m)^[ \t]*\(?[0-9]{1,2}[.)](?=\s)", ""),
    # Whom a BSD licence protects.
    (r"\bneither\s+names?\s+of\s+[^;:]{1,200}?\s+nor\s+names\s+of\s+(?:its|their|any)\s+contributors\b", "neither name nor contributors"),
    (r"\b(?:regents|authors?|copyright\s+(?:holders?|owners?))\s+(and|or)\s+contributors\b", "holder $1 contributors"),
)
TERMS_END = "END OF TERMS AND CONDITIONS"
# A first line that is a licence's name, in its canonical form.
TITLE = r"^ ?(?:(?!(?:under|is|to|by)\b)[\p{L}\p{N}]+ ){1,8}license(?: \p{L}+)? ?$"
# Wrapped sentences can begin a line with "copyright holders", so a line without a sign, year or colon must stand alone.
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\n]*(?:(?:copyright\b|\(c\)|©)[^\n]*(?:[0-9]{4}|all rights reserved)|copyright\s*(?:\(c\)|©|:|<|\[)|©|all rights reserved\W*$)[^\n]*$"
)
COPYRIGHT_PARAGRAPH = r"(?:\A\s*|(?<=\n\n)|(?<=\n\r\n))[^\p{L}\n]*copyright (?!holders?\b|owners?\b|notices?\b|and\b|laws?\b)[^\n]+\n(?=\s*\n)"


def canonical_lines(text: Column) -> Column:
    """The lines of a text that hold words, lower-cased, without punctuation and copyright lines, in one spelling."""
    plain = F.lower(F.coalesce(text, F.lit("")))
    for ignored in (COPYRIGHT_LINE, COPYRIGHT_PARAGRAPH):
        plain = F.regexp_replace(plain, ignored, "")
    for spelled, same in EQUIVALENTS:
        plain = F.regexp_replace(plain, spelled, same)
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")
    return F.filter(F.split(F.regexp_replace(plain, r" *\n[ \n]*", "\n"), "\n"), lambda line: F.trim(line) != "")


def text_digest(lines: Column) -> Column:
    """A digest of canonical lines that does not depend on how they are wrapped, nor on a title above them."""
    titled = (F.size(lines) > 1) & F.get(lines, F.lit(0)).rlike(TITLE)
    body = F.slice(lines, F.when(titled, 2).otherwise(1), F.size(lines))
    return F.sha2(F.trim(F.array_join(F.transform(body, lambda line: F.trim(line)), " ")), 256)


def stored_texts() -> list[tuple[str, str]]:
    """The licences of the folder ``license_texts``, also without the advice that follows their terms.

    A file is named by its licence, with ``+`` before the name of a further text.
    """
    found = []
    for file in sorted(files("matchscope.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        text, license_id = file.read_text(encoding="utf-8"), file.name.removesuffix(".txt").split("+")[0]
        terms, end, _ = text.partition(TERMS_END)
        found += [(license_id, text), (license_id, terms + end), (license_id, terms)]
    return found


def known_licenses(spark: SparkSession, further: DataFrame | None = None) -> DataFrame:
    """Digests of all licence texts and notices, and of ``further`` ones (``license_id``, ``text``): ``digest``, ``license_id``."""
    names = NAMES | {
        f"CC-BY{short}-{version}": [f"CC BY{short} {version}", f"Creative Commons Attribution{long} {version} International License"]
        for (short, long), version in product(CC_TERMS.items(), CC_VERSIONS)
    }
    # A name of one word can be a word of a language, as MIT is in German.
    rows = [
        (license_id, notice.format(name))
        for license_id, known in names.items()
        for name, notice in product(known, NOTICES)
        if " " in notice.format(name)
    ]
    texts = spark.createDataFrame([*rows, *TEXTS.items(), *stored_texts()], "license_id string, text string")
    if further is not None:
        texts = texts.unionByName(further.select("license_id", "text").where("license_id is not null and trim(text) != ''"))
    return texts.select(text_digest(canonical_lines(F.col("text"))).alias("digest"), "license_id").dropDuplicates(["digest"])


def find_licenses(documents: DataFrame, known: DataFrame | None = None, most: int = 100_000) -> DataFrame:
    """Add ``license_id``, the licence whose text or notice a whole document is, and ``notice_ids``, those its lines name.

    Texts are equal if their canonical forms are: case, punctuation, line
    breaks, a title, copyright lines and variant spellings don't count.  ``known`` holds
    a unique ``digest`` and its ``license_id``; it is a list of licences, not
    of documents, and is sent to every task, so more than ``most`` rows are an
    error.  Null and empty texts are no
    licence.
    """
    known = known_licenses(documents.sparkSession) if known is None else known
    listed = {row["digest"]: row["license_id"] for row in known.limit(most + 1).collect()}
    if len(listed) > most:
        raise ValueError(f"more than {most} licence texts are known")
    known = documents.sparkSession.createDataFrame(list(listed.items()), "digest string, license_id string")
    kept = documents.drop("license_id", "notice_ids", "canonical_lines", "digest")
    lined = kept.withColumn("canonical_lines", canonical_lines(F.col("text")))
    digested = lined.withColumn("digest", text_digest(F.col("canonical_lines")))
    whole = digested.join(F.broadcast(known), "digest", "left")
    # Few lines are notices: keep the digests that are listed, then name them.
    lines = F.transform("canonical_lines", lambda line: F.sha2(F.trim(line), 256))
    names = F.from_json(F.lit(json.dumps(listed)), "map<string, string>")
    found = F.array_intersect(lines, F.map_keys(names))
    notices = F.array_sort(F.array_distinct(F.transform(found, lambda digest: names[digest])))
    return whole.withColumn("notice_ids", notices).drop("canonical_lines")


def license_report(documents: DataFrame, further: DataFrame | None = None) -> DataFrame:
    """Per document the licence that it is, the licences that its lines name, and the digest of its canonical text.

    ``further`` adds licence texts (``license_id``, ``text``) to the known ones.
    """
    known = known_licenses(documents.sparkSession, further)
    return find_licenses(documents.select("doc_id", "text"), known).select("doc_id", "license_id", "notice_ids", "digest")
