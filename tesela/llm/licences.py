"""Known licence texts and notices found by canonical digest.

A text and a known licence are the same if they have the same canonical form:
letter case, punctuation, spacing and copyright lines are dropped and equivalent
spellings made one. Canonical forms are compared by digest in a hash join. A
whole document, each of its paragraphs and each of its lines are looked up, so a
document is found when it is a licence and when it carries a licence notice, on
one line or as the header of a file.
"""

from __future__ import annotations

from functools import reduce
from importlib import resources
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.llm.tables import read_documents

# Full licence texts by SPDX identifier; longer ones are in the folder licence_texts.
LICENCE_TEXTS = {
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
""",
    "BSD-2-Clause": """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
""",
    "Zlib": """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.

3. This notice may not be removed or altered from any source distribution.
""",
}
LICENCE_TEXTS["BSD-3-Clause"] = LICENCE_TEXTS["BSD-2-Clause"].replace(
    "\nTHIS SOFTWARE",
    "\n3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.\n\nTHIS SOFTWARE",
    1,
)

LONG_TEXTS = ["Apache-2.0", "CC-BY-SA-4.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0"]
# Licences are also passed on without what follows this line, the advice on how to apply them.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Paragraphs that state the licence in the usual header of a file.
_APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
    "License. You may obtain a copy of the License at"
)
_APACHE_ADDRESS = "://www.apache.org/licenses/LICENSE-2.0"
_APACHE_REST = (
    'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" '
    "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
    "governing permissions and limitations under the License."
)
HEADERS = [("Apache-2.0", _APACHE_HEADER)]
for _scheme in ("http", "https"):
    HEADERS += [("Apache-2.0", f"{_APACHE_HEADER} {_scheme}{_APACHE_ADDRESS}{rest}") for rest in ("", f" {_APACHE_REST}")]
HEADERS += [
    (
        licence,
        f"{subject} is free software{sign} you can redistribute it and/or modify it under the terms of the GNU {kind} Public License "
        f"as published by the Free Software Foundation{terms}",
    )
    for licence, kind, version in [("GPL-2.0", "General", 2), ("GPL-3.0", "General", 3), ("LGPL-3.0", "Lesser General", 3)]
    for subject in ("This program", "This file", "This software", "This library")
    for sign in (":", ";")
    for terms in (
        f", either version {version} of the License, or (at your option) any later version.",
        f"; either version {version} of the License, or (at your option) any later version.",
        f", version {version}.",
        f"; version {version} of the License.",
    )
]
HEADERS += [
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        f"with this file, You can obtain one at {scheme}://mozilla.org/MPL/2.0/.",
    )
    for scheme in ("http", "https")
]

# Names under which notices mention a licence.
LICENCE_NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL version 3", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL version 3", "LGPLv3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "Zlib": ["zlib License"],
}
VERBS = ["licensed", "released", "distributed", "available", "provided"]
OPENINGS = ["", "this work is ", "this file is ", "this software is ", "this program is ", "this project is "]

# Spellings that count as the second form; both are in lower case without punctuation.
EQUIVALENT = [
    ("licence", "license"),
    ("licencing", "licensing"),
    ("sub license", "sublicense"),
    ("non infringement", "noninfringement"),
    ("acknowledgement", "acknowledgment"),
    ("copyright owner", "copyright holder"),
    ("non commercial", "noncommercial"),
    ("share alike", "sharealike"),
]
_COPYRIGHT_LINE = r"(?m)^\W*(copyright\s*(\(c\)|©|\d{4}|by\b)|\(c\)|©|all rights reserved\W*$).*$"
_COPYRIGHT_SIGNS = ("copyright", "(c)", "©", "all rights reserved")


def _respelled(words: Column) -> Column:
    for spelling, same in EQUIVALENT:
        words = F.replace(words, F.lit(spelling), F.lit(same))
    return words


def _all_lines(text: Column) -> Column:
    """Canonical form of each line of a text; empty for lines without letters or digits and copyright lines."""
    low = F.lower(F.coalesce(text, F.lit("")))
    has_sign = reduce(or_, (F.contains(low, F.lit(s)) for s in _COPYRIGHT_SIGNS))
    low = F.when(has_sign, F.regexp_replace(low, _COPYRIGHT_LINE, "")).otherwise(low)
    words = F.regexp_replace(F.replace(low, F.lit("&"), F.lit(" and ")), r"[^\p{L}\p{N}\n]+", " ")
    return F.transform(F.split(_respelled(words), "\n"), lambda line: F.trim(line))


def canonical_lines(text: Column) -> Column:
    """Canonical form of each line of a text that has letters or digits besides copyright lines."""
    return F.array_remove(_all_lines(text), "")


def _paragraphs(lines: Column) -> Column:
    """Canonical form of each run of two or more lines between empty ones."""
    runs = F.filter(F.split(F.array_join(lines, "\n"), "\n\n+"), lambda run: F.contains(F.trim(run, F.lit("\n")), F.lit("\n")))
    return F.transform(runs, lambda run: _respelled(F.replace(F.trim(run, F.lit("\n")), F.lit("\n"), F.lit(" "))))


def canonical(lines: Column) -> Column:
    """Canonical form of an entire text from that of its lines."""
    return _respelled(F.array_join(lines, " "))


def known_texts() -> list[tuple[str, str]]:
    """``(licence, text)`` of all full texts, with and without their title, and of common notices and headers."""
    out = [*HEADERS]
    for licence in LONG_TEXTS:
        text = resources.files(__package__).joinpath("licence_texts", f"{licence}.txt").read_text(encoding="utf-8")
        terms, end, _ = text.partition(END_OF_TERMS)
        out += [(licence, text), (licence, terms), (licence, terms + end)]
    for licence, text in LICENCE_TEXTS.items():
        out += [(licence, text)] + [(licence, f"{title}\n{text}") for name in LICENCE_NAMES[licence] for title in (name, f"The {name}")]
    for licence, names in LICENCE_NAMES.items():
        out += [(licence, f"{start}{verb} under {the}{name}") for name in names for verb in VERBS for start in OPENINGS for the in ("", "the ")]
        out += [(licence, f"SPDX-License-Identifier: {licence}{end}") for end in ("", "-only", "-or-later")]
    return out


def licence_digests(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """``digest, licence`` of ``(licence, text)`` rows, by default those known here."""
    rows = spark.createDataFrame(texts or known_texts(), "licence string, text string")
    return rows.select(F.sha2(canonical(canonical_lines(F.col("text"))), 256).alias("digest"), "licence").distinct()


def scan_licences(docs: DataFrame, digests: DataFrame) -> DataFrame:
    """``doc_id, licences, is_licence`` of every row of ``docs(doc_id, text)``.

    ``licences`` lists the licences that the text, or a paragraph or line of it, is
    equal to in canonical form, in order and once each; ``is_licence`` says whether the
    entire text is. ``digests`` comes from :func:`licence_digests`. NULL and
    empty texts match nothing. Rows that share a ``doc_id`` share their result;
    a row with a NULL ``doc_id`` gets an empty one.
    """
    every = docs.select("doc_id", _all_lines(F.col("text")).alias("every"))
    lines = every.select("doc_id", "every", F.array_remove("every", "").alias("lines")).where("size(lines) > 0")
    entire = F.struct(F.lit(True).alias("entire"), canonical(F.col("lines")).alias("form"))
    parts = F.concat("lines", _paragraphs(F.col("every")))
    each = F.transform(parts, lambda part: F.struct(F.lit(False).alias("entire"), part.alias("form")))
    digested = lines.select("doc_id", F.explode(F.concat(F.array(entire), each)).alias("part")).select("doc_id", "part.*")
    found = (
        digested.select("doc_id", "entire", F.sha2("form", 256).alias("digest"))
        .join(F.broadcast(digests), "digest")  # a fixed list of licences
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("licence")).alias("licences"), F.max("entire").alias("is_licence"))
    )
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id",
        F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
        F.coalesce("is_licence", F.lit(False)).alias("is_licence"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document is or states."""
    return scan_licences(read_documents(spark, data_dir), licence_digests(spark))
