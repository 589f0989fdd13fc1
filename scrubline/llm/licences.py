"""Licences by canonical digest.

A text is brought to a canonical form: lower case, without copyright lines and
punctuation, and with one spelling for words and names that mean the same. If
its digest is that of a known licence text or notice, the text is that licence
or notice, whatever its layout. Whole texts are looked up, and so is each of
their lines, where notices stand. Everything runs on built-in functions.
"""

from __future__ import annotations

import pathlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names of licences in notices such as "Licensed under the MIT License", by SPDX identifier.
NAMES = {
    "0BSD": "BSD Zero Clause License",
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "Apache-2.0": "Apache License, Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "BSL-1.0": "Boost Software License, Version 1.0",
    "CC-BY-3.0": "CC BY 3.0",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-NC-ND-4.0": "CC BY-NC-ND 4.0",
    "CC-BY-NC-SA-4.0": "CC BY-NC-SA 4.0",
    "CC-BY-ND-4.0": "CC BY-ND 4.0",
    "CC-BY-SA-3.0": "CC BY-SA 3.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC0-1.0": "CC0 1.0",
    "EPL-2.0": "Eclipse Public License, version 2.0",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "ISC": "ISC License",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "MIT": "MIT License",
    "MPL-2.0": "Mozilla Public License, version 2.0",
    "Unlicense": "Unlicense",
}

#: Complete texts of short licences, by SPDX identifier; longer ones come from :func:`full_texts` or the caller.
TEXTS = {
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
}

#: Lines that name a holder or only a licence's title, which differ between copies of one licence. A line that
#: merely happens to start with the word copyright is text.
_HEADING = r"(?m)^\W*(?:(?:copyright\W*(?:\(c\)|©|[0-9]{4}|yyyy|by\b)|\(c\)|©)[^\n]*|all rights reserved\W*|(?:the )?(?:mit|isc|bsd [23]-clause(?: \Wnew\W or \Wrevised\W| \Wsimplified\W)?|bsd zero clause) licen[sc]e(?: \((?:mit|isc)\))?\W*)$"

#: Equivalent spellings in canonical form (lower-case words with single spaces), applied in order.
SPELLINGS = (
    (r"\bhttps\b", "http"),
    (r"\blicence(d?)\b", "license$1"),
    (r"\b(?:the|v|version)\b ?| (?:international|unported)\b", ""),
    (r"^(?:this|all) (?:article|code|content|document|file|page|program|project|software|text|work)s? (?:is|are) ", ""),
    (r"\b(?:distributed|published|released|made available|available|provided) under\b", "licensed under"),
    (r"\bunder terms of ", "under "),
    (r"\bv(?=[0-9])", ""),
    (r"\b([0-9]+)(?: 0)+\b", "$1"),
    (r"\bcreative commons attribution\b", "cc by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:ative)?s\b", "nd"),
    (r"\bgnu (l|a)?(?:esser |ffero )?(?:general public license|gpl)\b", "$1gpl"),
    (r"\b(apache|boost|mozilla|eclipse|mit|isc|bsd)(?: software| public)? license\b", "$1"),
    (r" license$", ""),
)

#: Every known text has one of these in any of its spellings, so texts without them need no canonical form.
MARKERS = (
    r"(?i)licen[cs]e|copyright|permission|public\W+domain|unlicense"
    r"|\b(?:distributed|published|released|available|provided)\W+under\b"
)


def canonical(text: Column) -> Column:
    """Canonical form of a text: texts that differ in layout, case, punctuation, holder or spelling only are equal."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), _HEADING, " "), r"[^\p{L}\p{N}]+", " ")
    form = F.trim(plain)
    for pattern, spelling in SPELLINGS:
        form = F.regexp_replace(form, pattern, spelling)
    return F.trim(form)


def full_texts(spark: SparkSession) -> DataFrame:
    """``licence`` and ``text`` of the complete licence texts in ``licence_texts``; a name's part after ~ tells variants apart."""
    files = sorted((pathlib.Path(__file__).parent / "licence_texts").glob("*.txt"))
    rows = [(path.stem.partition("~")[0], path.read_text("utf-8")) for path in files]
    return spark.createDataFrame(rows, "licence string, text string")


def known_licences(spark: SparkSession, texts: DataFrame | None = None) -> DataFrame:
    """``digest`` and ``licence`` of the built-in notices and texts, and of ``texts`` (licence, text).

    A text without any of ``MARKERS`` could not be found and is refused.
    """
    rows = [(k, f"Licensed under the {name}.") for k, name in NAMES.items()] + list(TEXTS.items())
    known = spark.createDataFrame(rows, "licence string, text string")
    if texts is not None:
        known = known.unionByName(texts.select("licence", "text"))
    refused = F.raise_error(F.concat(F.lit("no word on licence, permission or copyright in "), "licence"))
    text = F.when(F.col("text").rlike(MARKERS), F.col("text")).otherwise(refused)
    return known.select(F.sha2(canonical(text), 256).alias("digest"), "licence").dropDuplicates(["digest"])


def licence_matches(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Known licences that whole texts, or single lines of them, consist of.

    ``known`` comes from :func:`known_licences`. Returns one row per match:
    the id, ``line`` (from 1; 0 for a whole text of several lines) and
    ``licence``. Null and empty texts match nothing. Repeated rows match each
    on their own, as do rows without an id.
    """
    text = F.col(text_col).cast("string")
    lines = F.split(text, r"\r?\n", -1)
    parts = F.when(F.size(lines) > 1, F.concat(F.array(F.regexp_replace(text, r"\r", "")), lines)).otherwise(
        F.concat(F.array(F.lit(None).cast("string")), lines)
    )
    looked_up = docs.where(text.rlike(MARKERS)).select(F.col(id_col).alias("id"), F.posexplode(parts).alias("line", "part")).select(
        "id", "line", F.sha2(canonical(F.col("part")), 256).alias("digest")
    )
    return looked_up.join(known, "digest").select(F.col("id").alias(id_col), "line", "licence")
